"""Shingle join, connected components, neighbour search and license scan against brute force."""

import random

import numpy as np
from pyspark.sql import functions as F

from pennant.llm import licenses, neighbours
from pennant.llm.components import connected_components
from pennant.llm.shingle_join import keep_one_of_each_group, similar_groups


def roots_of(nodes, links):
    root = {n: n for n in nodes}

    def find(n):
        while root[n] != n:
            n = root[n]
        return n

    for a, b in links:
        a, b = find(a), find(b)
        root[max(a, b)] = min(a, b)
    return {n: find(n) for n in nodes}


def expected_groups(texts):
    sets = {}
    for i, t in texts.items():
        w = (t or "").lower().split()
        sets[i] = {tuple(w[j:j + 5]) for j in range(len(w) - 4)} if len(w) >= 5 else {tuple(w)} if w else set()
    ids = sorted(sets)
    links = [(a, b) for a in ids for b in ids if a < b and sets[a] and
             100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])]
    return {i: (len(sets[i]), r) for i, r in roots_of(ids, links).items()}


def test_groups_equal_brute_force(spark):
    rng = random.Random(3)
    vocabulary = [f"w{i}" for i in range(400)]
    passage = rng.choices(vocabulary, k=30)
    texts = {}
    for group in range(25):
        base = rng.choices(vocabulary, k=rng.randrange(3, 200))
        for copy in range(rng.randrange(1, 12)):
            words = list(base)
            for _ in range(rng.randrange(0, 1 + len(words) // 25)):
                words[rng.randrange(len(words))] = rng.choice(vocabulary)
            texts[len(texts)] = " ".join(words + (passage if group % 3 == 0 else []))
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string").repartition(5)
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in similar_groups(docs).collect()} == expected_groups(texts)


def test_similarity_of_exactly_three_quarters_links(spark):
    # 8 and 6 shingles, 6 of them shared: 6 / 8.
    words = [f"w{i}" for i in range(12)]
    docs = spark.createDataFrame([(1, " ".join(words)), (2, " ".join(words[:10])), (3, " ".join(words[:9]))], "doc_id long, text string")
    assert {r.doc_id: r.component_id for r in similar_groups(docs).collect()} == {1: 1, 2: 1, 3: 1}
    assert {r.doc_id: r.component_id for r in similar_groups(docs.where("doc_id != 2")).collect()} == {1: 1, 3: 3}


def test_groups_of_odd_documents(odd_docs, no_docs):
    got = [(r.doc_id, r.n_shingles > 0, r.component_id) for r in similar_groups(odd_docs).collect()]
    assert len(got) == odd_docs.count()
    assert {(1, False, 1), (2, False, 2), (3, False, 3), (4, True, 4), (6, True, 5), (None, True, 5), (None, False, None)} <= set(got)
    kept = keep_one_of_each_group(odd_docs)
    assert kept.columns == odd_docs.columns and 6 not in {r.doc_id for r in kept.collect()}
    assert similar_groups(no_docs).count() == 0


def test_components_of_long_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(60)] + [(100, i) for i in range(101, 140)] + [(7, 7), (200, 201), (201, 200)]
    got = {r.node: r.root for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    want = roots_of({n for link in links for n in link}, links)
    assert got == {n: r for n, r in want.items() if n != r}


def test_neighbours_reach_recall_and_exact_scores(spark):
    rng = np.random.default_rng(5)
    points = np.concatenate([rng.normal(size=(900, 16)), np.repeat(rng.normal(size=(1, 16)), 60, axis=0)])
    rows = spark.createDataFrame([(i, p.tolist()) for i, p in enumerate(points)], "vec_id long, vector array<double>")
    got = neighbours.nearest_neighbours(rows, rows.where("vec_id % 20 = 0")).collect()
    found = {}
    for r in got:
        assert abs(r.score - np.linalg.norm(points[r.query_id] - points[r.vec_id])) < 1e-12
        found.setdefault(r.query_id, {})[r.rank] = r.vec_id
    hits = 0
    for q in range(0, len(points), 20):
        distance = np.sqrt(((points - points[q]) ** 2).sum(axis=1))
        distance[q] = np.inf
        best = np.lexsort((np.arange(len(points)), distance))[:10].tolist()
        hits += len(set(best) & set(found[q].values()))
        if q >= 900:  # equal vectors are ordered by id
            assert [found[q][i] for i in range(1, 11)] == best
    assert hits / (10 * len(found)) >= 0.9


def test_neighbours_are_found_in_dense_and_sparse_regions(spark):
    rng = np.random.default_rng(8)
    points = np.concatenate([rng.normal(size=(1000, 12)) * 0.01, 50 + rng.normal(size=(200, 12)), rng.normal(size=(60, 12)) * 100 - 900])
    rows = spark.createDataFrame([(i, p.tolist()) for i, p in enumerate(points)], "vec_id long, vector array<double>")
    found = {}
    for r in neighbours.nearest_neighbours(rows, rows.where("vec_id % 3 = 0")).collect():
        found.setdefault(r.query_id, set()).add(r.vec_id)
    recall = {}
    for q in range(0, len(points), 3):
        distance = np.sqrt(((points - points[q]) ** 2).sum(axis=1))
        distance[q] = np.inf
        assert len(found[q]) == 10
        recall.setdefault((q >= 1000) + (q >= 1200), []).append(len(found[q] & set(np.argsort(distance)[:10].tolist())) / 10)
    assert all(np.mean(r) >= 0.9 for r in recall.values())


def test_few_vectors_are_all_returned(spark):
    rows = spark.createDataFrame([(i, [float(10**i), 1.0]) for i in range(6)], "vec_id long, vector array<double>")
    got = neighbours.nearest_neighbours(rows, rows).collect()
    assert {(r.query_id, r.vec_id) for r in got} == {(a, b) for a in range(6) for b in range(6) if a != b}


def test_unusable_vectors_take_no_part(spark):
    nan, inf = float("nan"), float("inf")
    rows = spark.createDataFrame([(0, [1.0, 0.0]), (1, [0.0, 0.0]), (2, None), (3, [nan, 1.0]), (4, [inf, 1.0]), (5, [None, 1.0]),
                                  (6, [1.0]), (7, [0.5, 0.0]), (8, [1.0, 1.0]), (None, [1.0, 1.0])], "vec_id long, embedding array<float>")
    usable = neighbours.usable(rows, "vec_id", "embedding")
    got = neighbours.nearest_neighbours(usable, usable.where("vec_id = 0")).collect()
    assert [(r["rank"], r.vec_id, r.score) for r in got] == [(1, 7, 0.5), (2, 8, 1.0)]
    assert neighbours.nearest_neighbours(usable.where("false"), usable.where("false")).count() == 0


def test_license_notices_with_changes_are_found_in_place(spark, odd_docs, no_docs):
    texts = {1: "Some text. Licensed under CC BY-NC 4.0. More text.", 2: "Released under\nthe MIT license", 3: "Released on Monday under the bridge",
             4: "words before you may not use this file except in strict compliance with the License. "
                "You may obtain a copy of the Licence at example", 5: "This work is licensed under the GNU General Public License, version 3."}
    got = {r.doc_id: r for r in licenses.find_licenses(spark.createDataFrame(list(texts.items()), "doc_id long, text string")).collect()}
    assert {i: r.license for i, r in got.items()} == {1: "CC-BY-NC-4.0", 2: "MIT", 4: "Apache-2.0", 5: "GPL-3.0"}
    assert texts[1][got[1].start_char:got[1].end_char] == "Licensed under CC BY-NC 4.0."
    assert got[1].coverage == 1.0 and 0.8 <= got[4].coverage < 1.0
    assert licenses.find_licenses(odd_docs).count() == 0 and licenses.find_licenses(no_docs).count() == 0


def test_licenses_that_share_most_words_are_told_apart(spark):
    gnu = "redistribute it and/or modify it under the terms of the GNU {} as published by the Free Software Foundation{} either version {} of the License, or (at your option) any later version."
    bsd = licenses.BSD_CONDITIONS.replace("Redistributions of", "1. Redistributions of").replace("Redistributions in", "2. Redistributions in")
    neither = "3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission. "
    end = 'THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY WARRANTIES ARE DISCLAIMED.'
    texts = {"LGPL-2.1": gnu.format("Lesser General Public License", ";", "2.1"), "LGPL-3.0": gnu.format("Lesser General Public License", ",", "3"),
             "AGPL-3.0": gnu.format("Affero General Public License", ",", "3"), "GPL-3.0": gnu.format("General Public License", ",", "3"),
             "GPL-2.0": gnu.format("General Public License", ";", "2"), "BSD-2-Clause": bsd + end, "BSD-3-Clause": bsd + neither + end,
             "ISC": "Permission to use, copy, modify, and distribute this software for any purpose with or without fee is hereby granted, "
                    "provided that the above copyright notice and this permission notice appear in all copies."}
    rows = spark.createDataFrame(list(enumerate(texts.values())), "doc_id long, text string")
    assert {(r.doc_id, r.license) for r in licenses.find_licenses(rows).collect()} == set(enumerate(texts))


def test_license_texts_are_known_by_their_titles(spark):
    title = "Intro words.\n\n      GNU {} LICENSE\n          Version {}\n\n Copyright (C) Free Software Foundation, Inc."
    texts = {"GPL-2.0": title.format("GENERAL PUBLIC", "2, June 1991"), "GPL-3.0": title.format("GENERAL PUBLIC", "3, 29 June 2007"),
             "LGPL-2.1": title.format("LESSER GENERAL PUBLIC", "2.1, February 1999"),
             "LGPL-3.0": title.format("LESSER GENERAL PUBLIC", "3, 29 June 2007"),
             "AGPL-3.0": title.format("AFFERO GENERAL PUBLIC", "3, 19 November 2007"),
             "CC0-1.0": "Creative Commons Legal Code\n\nCC0 1.0 Universal\n\n    CREATIVE COMMONS CORPORATION IS NOT A LAW FIRM",
             "Unlicense": "This is free and unencumbered software released into the public domain.\n\nAnyone is free to copy it."}
    rows = spark.createDataFrame([*enumerate(texts.values()), (99, "The GNU project and the public domain, June 2007")], "doc_id long, text string")
    assert {(r.doc_id, r.license) for r in licenses.find_licenses(rows).collect()} == set(enumerate(texts))


def test_links_without_rows(spark):
    assert connected_components(spark.createDataFrame([], "a long, b long")).select(F.count("*")).first()[0] == 0
