"""The whole pipeline on small documents with a junk page, a menu, copies and a benchmark item.  All texts are made up."""

import random

from conftest import WORDS

import corpus_pipeline

ITEM = ("A gardener named Ruth plants 14 rows of beans in 3 beds and waters every row 2 times a day for 5 minutes. "
        "How many minutes does Ruth need for all rows in 7 days?")


def page(seed: int, lines: int = 8) -> str:
    rng = random.Random(seed)
    return "\n".join(" ".join(rng.choice(WORDS) + str(rng.randrange(50)) * rng.randrange(2) for _ in range(12)).capitalize() + "."
                     for _ in range(lines))


def junk(seed: int) -> str:
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS).upper() + "!!$$" for _ in range(80))


def test_pipeline_keeps_clean_documents_once(spark, tmp_path):
    menu = "Home and news and contact"
    texts = {i: f"{menu}\n{page(i)}" for i in range(160)}
    texts |= {200 + i: junk(i) for i in range(60)}
    texts |= {300: texts[5], 301: texts[6].replace("river", "brook", 1), 302: f"{page(900)}\n{ITEM.replace('Ruth', 'Omar').replace('14', '23')}"}
    texts |= {303: None, 304: ""}
    spark.createDataFrame([(i, t, "en", "site", len(t or "")) for i, t in texts.items()],
                          "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(i, int(i < 200), 0) for i in range(260) if i in texts], "doc_id long, quality int, toxic int").write.parquet(
        f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, ITEM)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")

    docs, seen = spark.read.parquet(f"{tmp_path}/documents.parquet"), {}
    for name, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, str(tmp_path))
        docs.write.parquet(f"{tmp_path}/{name}")
        docs = spark.read.parquet(f"{tmp_path}/{name}")
        seen[name] = {r.doc_id: r for r in docs.collect()}
    judged, cleaned, single, clean, encoded = seen.values()
    assert set(range(160)) <= set(judged) and not any(200 <= i < 260 for i in judged)
    assert set(cleaned) == set(judged) and cleaned[3].text == page(3)
    assert set(cleaned) - set(single) == {300, 301}
    assert set(single) - set(clean) == {302}
    assert set(encoded) == set(clean) == {r.doc_id for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
