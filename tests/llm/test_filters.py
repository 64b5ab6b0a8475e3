"""Quality classifier, line deduplication and decontamination on small made-up documents."""

import random

from pyspark.sql import functions as F

from pennant.llm import boilerplate, contamination, quality
from pennant.llm.shingle_join import keep_one_of_each_group

WORDS = "river stone light window garden paper morning silver bridge winter table letter forest market".split()


def sentence(rng, n):
    return " ".join(rng.choice(WORDS) for _ in range(n)).capitalize() + "."


def text(seed, n=12):
    rng = random.Random(seed)
    return "\n".join(sentence(rng, rng.randrange(5, 14)) for _ in range(n))


def junk(seed):
    rng = random.Random(seed)
    return " ".join(w.upper() + rng.choice(["!!", "$$$", "###"]) for w in rng.choices(WORDS, k=80))


def test_junk_is_told_from_prose_on_held_out_documents(spark):
    rows = [(i, junk(i) if i % 4 == 0 else text(i), int(i % 4 != 0)) for i in range(400)]
    docs = spark.createDataFrame([r[:2] for r in rows], "doc_id long, text string")
    labels = spark.createDataFrame([(r[0], r[2]) for r in rows], "doc_id long, quality int")
    stats = docs.select("doc_id", quality.text_statistics("text").alias("stats"))
    model = quality.fit(stats.join(quality.learning_labels(labels), F.col("doc_id") == F.col("labelled_id")))
    judged = stats.where(quality.held_out(F.col("doc_id"))).select(
        "doc_id", quality.score_of(model, F.col("stats")).alias("score")).collect()
    assert len(judged) > 50
    assert {r.doc_id for r in quality.keep_good_documents(docs, labels).collect()} >= {r.doc_id for r in judged if r.score > 0.71}
    assert sum((r.score >= quality.KEEP_SCORE) == (r.doc_id % 4 != 0) for r in judged) / len(judged) > 0.95


def test_quality_of_odd_documents(spark, odd_docs, no_docs):
    labels = spark.createDataFrame([(1, 1), (2, None), (5, 0), (5, 0), (None, 1)], "doc_id long, quality int")
    kept = quality.keep_good_documents(odd_docs, labels)
    assert kept.columns == odd_docs.columns
    assert kept.count() <= odd_docs.count()
    assert quality.keep_good_documents(no_docs, labels).count() == 0
    # Without labels there is no evidence against any document.
    assert quality.keep_good_documents(odd_docs, labels.where("false")).count() == odd_docs.count()


def test_lines_common_on_a_site_go_from_that_site_only(spark):
    footer, rare = "All pages of this site end so", "Seen once or twice"
    rows = [(i, f"{text(i, 3)}\n {footer}" + (f"\n{rare}" if i < 2 else ""), "a") for i in range(100)]
    rows += [(1000 + i, text(1000 + i, 3) + (f"\n{footer}" if i < 2 else ""), "b") for i in range(200)]
    got = boilerplate.drop_boilerplate(spark.createDataFrame(rows, "doc_id long, text string, source string"), dropped="gone").collect()
    assert all(footer not in r.text and r.gone == 1 for r in got if r.source == "a")
    assert sum(footer in r.text for r in got) == 2 and sum(rare in r.text for r in got) == 2
    assert {r.doc_id: r.text for r in got if r.source == "b"} == {r[0]: r[1] for r in rows if r[2] == "b"}


def test_near_copies_on_one_site_are_reduced_to_one_whole_copy(spark):
    original = text(5000, 10).split("\n")
    rows = []
    for i in range(30):
        lines = list(original)
        lines[i % 10] = f"{lines[i % 10]} edit{i}"
        rows.append((i, "\n".join(lines), "a"))
    copies = {r[1] for r in rows}
    rows += [(1000 + i, text(1000 + i), "a") for i in range(300)]
    got = boilerplate.drop_boilerplate(spark.createDataFrame(rows, "doc_id long, text string, source string"), keep_copies=True)
    assert {r.doc_id: r.text for r in got.collect()} == {r[0]: r[1] for r in rows}
    left = [r.text for r in keep_one_of_each_group(got).collect() if r.doc_id < 1000]
    assert len(left) == 1 and left[0] in copies


def test_pages_that_are_mostly_menu_lose_the_menu(spark):
    menu = [f"Menu entry {i} of this site" for i in range(8)]
    rows = [(i, "\n".join([*menu, text(i, 1)]), "a") for i in range(300)]
    got = boilerplate.drop_boilerplate(spark.createDataFrame(rows, "doc_id long, text string, source string"), dropped="gone")
    assert {r.doc_id: (r.text, r.gone) for r in got.collect()} == {i: (text(i, 1), 8) for i in range(300)}


def test_line_dedup_equals_counting_by_hand(spark):
    rng = random.Random(8)
    rows = [(i, "\n".join(f" line {int(rng.paretovariate(0.7))} " for _ in range(rng.randrange(6))), rng.choice(["a", "b", None])) for i in range(400)]
    pages, held = {}, {}
    for _, t, site in rows:
        pages[site] = pages.get(site, 0) + 1
        for line in {x.strip() for x in t.split("\n")}:
            held[site, line] = held.get((site, line), 0) + 1
    gone = {k for k, n in held.items() if n >= boilerplate.MIN_PAGES and n > boilerplate.BOILERPLATE_RATIO * pages[k[0]] and k[1]}
    got = boilerplate.drop_boilerplate(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()
    assert {r.doc_id: r.text for r in got} == {
        i: "\n".join(x for x in t.split("\n") if (site, x.strip()) not in gone) for i, t, site in rows}


def test_line_dedup_of_odd_documents(odd_docs, no_docs):
    got = boilerplate.drop_boilerplate(odd_docs)
    assert got.columns == odd_docs.columns
    key = lambda r: (str(r.doc_id), str(r.text))
    assert sorted(map(key, got.collect())) == sorted(map(key, odd_docs.collect()))
    assert boilerplate.drop_boilerplate(no_docs).count() == 0


QUESTION = "A farmer named Ann sells 12 baskets of plums for 30 dollars each and pays 12 cents per basket. How much does Ann earn?"


def test_reworded_question_is_found_and_inconsistent_one_is_not(spark):
    copy = QUESTION.replace("12", "17").replace("30", "45").replace("Ann", "Bob")
    broken = QUESTION.replace("12 baskets", "17 baskets").replace("named Ann", "named Bob").replace("does Ann", "does Cid")
    docs = spark.createDataFrame([(1, f"{text(1)} {QUESTION} {text(2)}"), (2, f"{text(3)} {copy} {text(4)}"),
                                  (3, f"{text(5)} {broken} {text(6)}"), (4, text(7))], "doc_id long, text string")
    items = spark.createDataFrame([(9, QUESTION), (10, "too short"), (None, None)], "item_id long, text string")
    got = {r.doc_id: r for r in contamination.find_contamination(docs, items).collect()}
    assert set(got) == {1, 2}
    assert (got[1].reworded, got[2].reworded) == (False, True)
    assert got[1].coverage > 0.9 and got[1].item_id == 9
    assert {r.doc_id for r in contamination.drop_contaminated(docs, items).collect()} == {3, 4}


def test_one_changed_value_or_a_line_break_does_not_hide_a_question(spark):
    texts = {1: QUESTION.replace("12 baskets", "17 baskets"), 2: QUESTION.replace("does Ann", "does\nAnn"),
             3: QUESTION.replace("does Ann", "does \t\n Ann").replace("12 cents", "15 cents")}
    docs = spark.createDataFrame([(i, f"{text(i)} {t} {text(10 + i)}") for i, t in texts.items()], "doc_id long, text string")
    items = spark.createDataFrame([(9, QUESTION)], "item_id long, text string")
    got = {r.doc_id: r for r in contamination.find_contamination(docs, items).collect()}
    assert {i: r.reworded for i, r in got.items()} == {1: True, 2: False, 3: True}
    assert all(r.coverage == 1.0 for r in got.values())


def test_decontamination_of_odd_documents(spark, odd_docs, no_docs):
    items = odd_docs.select(F.col("doc_id").alias("item_id"), "text").where("doc_id in (1, 2, 3, 4, 8)")
    # Only the item of more than a few words is found, in its copy.
    assert [(r.doc_id, r.item_id) for r in contamination.find_contamination(odd_docs, items).collect()] == [(8, 8)]
    kept = contamination.drop_contaminated(odd_docs, items)
    assert kept.columns == odd_docs.columns and kept.count() == odd_docs.count() - 2
    assert contamination.find_contamination(no_docs, items).count() == 0
    assert contamination.find_contamination(odd_docs, items.where("false")).count() == 0


def test_names_that_begin_sentences_and_short_questions(spark):
    item = ("Tina has 3 dogs. Tina walks every dog 2 times a day for 10 minutes. Tina rests on Sunday. "
            "How many minutes does Tina walk in 6 days?")
    other = item.replace("Tina", "Marco").replace("10", "25").replace(" 3 ", " 5 ")
    items = spark.createDataFrame([(1, item), (2, "What is the capital of France?"), (3, "Yes it is")], "item_id long, text string")
    docs = spark.createDataFrame([
        (1, f"{text(1, 3)} {other} {text(2, 3)}"), (2, f"{text(3, 2)}\nwhat is the capital of France? Paris."),
        (3, "What is the capital of Spain? Yes it is Madrid."), (4, text(4, 20))], "doc_id long, text string")
    got = {(r.doc_id, r.item_id): (r.coverage, r.reworded) for r in contamination.find_contamination(docs, items).collect()}
    assert got == {(1, 1): (1.0, True), (2, 2): (1.0, False)}


def test_long_runs_of_numbers_align_many_times_in_reasonable_time(spark):
    import time
    items = spark.createDataFrame([(1, "1 2 3 4 5 6 7 8 9 10")], "item_id long, text string")
    docs = spark.createDataFrame([(1, " ".join(map(str, range(4000))))], "doc_id long, text string")
    start = time.perf_counter()
    contamination.find_contamination(docs, items).collect()
    assert time.perf_counter() - start < 30
