"""Record list pages assembled into season tables.  The pages are made up for the test."""

import datetime as dt

from pennant.plans import pages

URL = "https://records.test/Record/{}/Basic.aspx?league={}&season={}&page={}"
HITTER = URL.format("Hitter", "A", 2024, "{}")


def table(headers, *rows):
    head = "".join(f"<th>{h}</th>" for h in headers)
    body = "".join("<tr>" + "".join(f"<td>{c}</td>" for c in r) + "</tr>" for r in rows)
    return f'<table class="tData"><thead><tr>{head}</tr></thead><tbody>{body}</tbody></table>'


def player(pid, name):
    return f'<a href="/Record/Player/Detail.aspx?playerId={pid}">{name}</a>' if pid else name


BAT = ["순위", "선수명", "팀명", "AVG", "G", "PA", "HR"]


def assembled(spark, tmp_path, fetched):
    day = dt.datetime(2024, 5, 1)
    rows = [(i, url, day + dt.timedelta(days=age), html) for i, url, age, html in fetched]
    folder = tmp_path / f"tables-{len(list(tmp_path.iterdir()))}"
    spark.createDataFrame(rows, "page_id long, url string, fetched_at timestamp, html string").write.parquet(f"{folder}/stored_pages.parquet")
    return {(r.kind, r.player_id or r.player_name, r.team): r for r in pages.assemble_record_tables(spark, str(folder)).collect()}


def test_newest_fetch_with_rows_and_first_listing_count(spark, tmp_path):
    first = table(BAT, ["1", player(7, "김하나"), " Foxes ", "0.301", "1,001", "99", "3"], ["2", player(None, "박둘"), "", "0.250", "9", "30", "-"],
                  ["3", player(8, ""), "Foxes", "0.2", "1", "1", "1"])
    newer = first.replace("0.301", "0.311")
    second = table([BAT[1], BAT[2], "AVG", "OPS"], [player(7, "김하나"), "Foxes", "0.999", "1.2"], [player(7, "김하나"), "Bears", "0.1"],
                   [player(None, "박둘"), "", "0.777", "0.7"])
    pitching = table(["선수명", "팀명", "ERA", "IP", "SO", "WHIP"], [player(9, "최셋"), "Foxes", "3.10", "12 1/3", "10", "1.05"])
    fetched = [
        (1, HITTER.format(1), 0, first), (2, HITTER.format(1), 1, newer), (3, HITTER.format(1), 2, "<html>error</html>"),
        (4, HITTER.format(2), 0, second), (5, URL.format("Pitcher", "A", 2024, 1), 0, pitching),
        (6, URL.format("Hitter", "A", "latest", 1), 0, first), (7, URL.format("Player", "A", 2024, 1), 0, first), (8, None, 0, first),
        (9, HITTER.format(3), 0, None),
    ]
    got = assembled(spark, tmp_path, fetched)
    assert set(got) == {("batting", "7", "Foxes"), ("batting", "7", "Bears"), ("batting", "박둘", ""), ("pitching", "9", "Foxes")}
    row = got["batting", "7", "Foxes"]
    assert (row.avg, row.g, row.pa, row.hr, row.ops, row.era, row.page_id) == (0.311, 1001, 99, 3, None, None, 2)
    assert (got["batting", "7", "Bears"].avg, got["batting", "7", "Bears"].ops, got["batting", "박둘", ""].hr) == (0.1, None, None)
    pitcher = got["pitching", "9", "Foxes"]
    assert (pitcher.era, round(pitcher.ip, 4), pitcher.so, pitcher.whip) == (3.1, 12.3333, 10, 1.05)

    # Fetching a page again unchanged alters only page_id.
    again = assembled(spark, tmp_path, [*fetched, (20, HITTER.format(1), 9, newer)])
    assert {k: r.asDict() | {"page_id": 0} for k, r in again.items()} == {k: r.asDict() | {"page_id": 0} for k, r in got.items()}
    assert again["batting", "7", "Foxes"].page_id == 20


def test_stored_tables(spark, sf001):
    rows = pages.assemble_record_tables(spark, sf001).collect()
    keys = [(r.league, r.season, r.kind, r.player_id, r.player_name, r.team) for r in rows]
    assert rows and len(set(keys)) == len(keys)
    assert all(r.avg is not None for r in rows if r.kind == "batting") and any(r.era is not None for r in rows)
