"""Spelling variants against comparison of all words with all words.  The words are made up."""

import random

from pennant.llm.spelling import spelling_groups, word_counts


def one_edit(a, b):
    if abs(len(a) - len(b)) > 1 or a == b:
        return False
    i = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
    return a[i + (len(a) >= len(b)):] == b[i + (len(b) >= len(a)):]


def expected(n):
    rows = {}
    for w in n:
        near = [v for v in n if one_edit(w, v)]
        best = min(near, key=lambda v: (-n[v], v), default=None)
        rows[w] = (best if best and n[best] >= 2 * n[w] else None, len(near))
    out = {}
    for w, (form, near) in rows.items():
        root = w
        while rows[root][0]:
            root = rows[root][0]
        out[w] = (form, root, n[w], near, n[form] if form else None)
    return out


def result(counts):
    return {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in spelling_groups(counts).collect()}


def test_groups_equal_comparison_of_all_pairs(spark):
    rng = random.Random(4)
    words = {}
    for _ in range(60):
        word = "".join(rng.choices("abcé", k=rng.randrange(5, 10)))
        for _ in range(12):
            words.setdefault(word, rng.choice([3, 3, 4, 7, 20, 100]))
            at = rng.randrange(len(word) + 1)
            changed = word[:at] + rng.choice(["", "a", "é"]) + word[at + rng.randrange(2):]
            word = changed if len(changed) >= 5 else word
    counts = spark.createDataFrame(list(words.items()), "word string, n long").repartition(4)
    assert result(counts) == expected(words)


def test_one_letter_words_of_equal_letters_and_chains(spark):
    words = {"aaaaa": 3, "aaaaaa": 6, "aaaaaaa": 12, "aaaaaaaa": 24, "bbbbb": 5, "bbbbc": 9, "z" * 3000: 3, "z" * 3001: 8}
    got = result(spark.createDataFrame(list(words.items()), "word string, n long"))
    assert got == expected(words)
    assert got["aaaaa"][:2] == ("aaaaaa", "aaaaaaaa")


def test_words_are_counted_over_whole_texts_and_repeated_rows(spark, odd_docs, no_docs):
    # Made-up text: an accented capital stays as it is, digits and marks end a word.
    docs = spark.createDataFrame([("Élève élève Straße2straße", 1), ("Élève ÉLÈVE", 2), ("Élève STRAßE", 3), (None, 4), ("", 5)], "text string, n long")
    assert {r.word: r.n for r in word_counts(docs).collect()} == {"Élève": 3, "straße": 3}
    counts = word_counts(odd_docs)
    assert result(counts) == expected({r.word: r.n for r in counts.collect()})
    assert result(word_counts(no_docs)) == {}
