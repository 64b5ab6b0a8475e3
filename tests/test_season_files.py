"""Season folders of CSV files in several layouts, encodings and column orders; all contents are made up."""

import pytest

from pennant.sources.seasons import scan_seasons

LAYOUTS = [r"/raw/([^/]+)/(\d+)/hits\.csv$", r"/([^/]+)/(\d+)/hits\.csv$", r"/raw/([^/]+)/(\d+)/old_hits\.csv$"]


def put(root, path, text, encoding="utf-8"):
    (root / path).parent.mkdir(parents=True, exist_ok=True)
    (root / path).write_bytes(text.encode(encoding))


def test_first_layout_wins_and_absent_seasons_are_skipped(spark, tmp_path):
    put(tmp_path, "raw/A b/2026/hits.csv", "team,h\n누리,10\n마루,\n")
    put(tmp_path, "A b/2026/hits.csv", "team,h\n누리,99\n")
    put(tmp_path, "A b/2028/hits.csv", "h,team,bb\n12,누리,3\n", "cp949")
    put(tmp_path, "raw/A b/2028/old_hits.csv", "team,h\n누리,98\n")
    put(tmp_path, "raw/B/2026/old_hits.csv", "team,h\n\"a, b\",7\n", "utf-8-sig")
    put(tmp_path, "raw/B/2026/walks.csv", "team,bb\na,7\n")
    rows = scan_seasons(spark, str(tmp_path), LAYOUTS)
    assert set(rows.columns) == {"league", "season", "team", "h", "bb"}
    assert {(r.league, r.season, r.team, r.h, r.bb) for r in rows.collect()} == {
        ("A b", 2026, "누리", "10", None), ("A b", 2026, "마루", None, None),
        ("A b", 2028, "누리", "12", "3"), ("B", 2026, "a, b", "7", None)}


def test_folder_without_season_files_is_an_error(spark, tmp_path):
    put(tmp_path, "other/list.csv", "team,h\na,1\n")
    with pytest.raises(FileNotFoundError):
        scan_seasons(spark, str(tmp_path), LAYOUTS)
