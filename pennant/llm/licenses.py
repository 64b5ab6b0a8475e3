"""License scan: winnowed template fingerprints pick candidates, banded alignment decides.

Notice and license texts are cut into three-word grams.  Of each two neighbouring grams the
one with the smaller hash is a fingerprint, so any four words in a row hold at least one.
An inverted index leads from a fingerprint to its templates and places.  Where a document
holds a fingerprint, the template is aligned with the words around it inside a narrow band,
which tolerates changed, missing and extra words, and the share of matched words and the span
in the text are reported.  Of overlapping findings the one with most matched words counts,
so the part in which two licenses differ decides.

Words are compared in lower case without punctuation.  Null and empty texts hold no license.
"""

from __future__ import annotations

import re
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from pennant.llm.batches import Words, hash_strings, slices, window_hashes

GRAM_WORDS = 3
# Words by which a copy may run ahead of or behind its template.
BAND = 6
MIN_COVERAGE = 0.8

BSD_CONDITIONS = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following "
    "conditions are met: Redistributions of source code must retain the above copyright notice, this list of conditions and the "
    "following disclaimer. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and "
    "the following disclaimer in the documentation and/or other materials provided with the distribution. ")

# Public license notices, titles and opening paragraphs, by SPDX identifier.
TEMPLATES = [
    ("MIT", "Released under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
            "associated documentation files (the \"Software\"), to deal in the Software without restriction"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("Apache-2.0", "you may not use this file except in compliance with the License. You may obtain a copy of the License at"),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0", "it under the terms of the GNU General Public License as published by the Free Software Foundation, "
                "either version 3 of the License, or (at your option) any later version"),
    ("GPL-2.0", "it under the terms of the GNU General Public License as published by the Free Software Foundation; "
                "either version 2 of the License, or (at your option) any later version"),
    ("LGPL-2.1", "it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation; "
                 "either version 2.1 of the License, or (at your option) any later version"),
    ("LGPL-3.0", "it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation; "
                 "either version 3 of the License, or (at your option) any later version"),
    ("AGPL-3.0", "it under the terms of the GNU Affero General Public License as published by the Free Software Foundation, "
                 "either version 3 of the License, or (at your option) any later version"),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
            "granted, provided that the above copyright notice and this permission notice appear in all copies."),
    ("BSD-2-Clause", BSD_CONDITIONS + "THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS \"AS IS\""),
    ("BSD-3-Clause", BSD_CONDITIONS + "Neither the name of the copyright holder nor the names of its contributors may be used to "
                     "endorse or promote products derived from this software without specific prior written permission."),
    ("BSD-3-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted "
                     "provided that the following conditions are met"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("GPL-2.0", "GNU GENERAL PUBLIC LICENSE Version 2, June 1991"),
    ("GPL-3.0", "GNU GENERAL PUBLIC LICENSE Version 3, 29 June 2007"),
    ("LGPL-2.1", "GNU LESSER GENERAL PUBLIC LICENSE Version 2.1, February 1999"),
    ("LGPL-3.0", "GNU LESSER GENERAL PUBLIC LICENSE Version 3, 29 June 2007"),
    ("AGPL-3.0", "GNU AFFERO GENERAL PUBLIC LICENSE Version 3, 19 November 2007"),
    ("CC0-1.0", "Creative Commons Legal Code CC0 1.0 Universal"),
    ("CC0-1.0", "irrevocably and unconditionally waives, abandons, and surrenders all of Affirmer's Copyright and Related Rights"),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
]

WORD = re.compile(r"[^ \t-\r]+")
NOT_IN_WORD = r"[^\pL\pN]+"


def plain(words: pa.Array) -> pa.Array:
    return pc.replace_substring_regex(pc.utf8_lower(words), NOT_IN_WORD, "")


class TemplateIndex:
    """Inverted index from fingerprints to (template, place)."""

    def __init__(self, templates: list[tuple[str, str]] = TEMPLATES):
        self.names = [name for name, _ in templates]
        self.words = [plain(pa.array(WORD.findall(text))).to_pylist() for _, text in templates]
        self.places = defaultdict(list)
        for t, words in enumerate(self.words):
            grams = window_hashes(hash_strings(pa.array(words, pa.string())), GRAM_WORDS)
            for i in {j + int(np.argmin(grams[j:j + 2])) for j in range(max(1, len(grams) - 1)) if len(grams)}:
                self.places[int(grams[i])].append((t, i))
        self.fingerprints = np.array(sorted(self.places), np.uint64)

    def findings(self, text: str, hits: list[tuple[int, int]]) -> list[dict]:
        """Licenses in a text, given (word number, fingerprint) of its hits."""
        spans = [m.span() for m in WORD.finditer(text)]
        words = plain(pa.array([text[a:b] for a, b in spans])).to_pylist()
        tried, found = set(), []
        for at, fingerprint in hits:
            for t, place in self.places[fingerprint]:
                start = at - place
                if not any((t, start + d) in tried for d in range(-BAND, BAND + 1)):
                    tried.add((t, start))
                    matched, first, last = align(self.words[t], words, start)
                    coverage = matched / max(len(self.words[t]), last - first)
                    if coverage >= MIN_COVERAGE:
                        found.append((-matched, -coverage, first, last, t))
        taken: list[tuple[int, int]] = []
        rows = []
        for matched, coverage, first, last, t in sorted(found):
            if all(last <= a or first >= b for a, b in taken):
                taken.append((first, last))
                rows.append({"license": self.names[t], "coverage": -coverage, "matched_words": -matched,
                             "start_char": spans[first][0], "end_char": spans[last - 1][1]})
        return sorted(rows, key=lambda r: r["start_char"])


def align(template: list[str], words: list[str], start: int) -> tuple[int, int, int]:
    """Most template words matched in order near ``start``, and the word span they cover."""
    low, high = max(0, start - BAND), min(len(words), start + len(template) + BAND)
    # Per document place: (matched words, minus the first matched place, minus the last place + 1).
    empty = (0, 0, 0)
    row = {j: empty for j in range(low - 1, high)}
    for i, word in enumerate(template):
        new = {}
        for j in range(max(low, start + i - BAND), min(high, start + i + BAND + 1)):
            best = max(row.get(j, empty), new.get(j - 1, empty))
            if words[j] == word:
                matched, first, _ = row.get(j - 1, empty)
                best = max(best, (matched + 1, first if matched else -j, -(j + 1)))
            new[j] = best
        row = new or row
    matched, first, last = max(row.values(), default=empty)
    return matched, -first, -last


def find_licenses(docs: DataFrame, templates: list[tuple[str, str]] = TEMPLATES) -> DataFrame:
    """``doc_id``, ``license``, ``coverage``, ``matched_words`` and the character span of every notice found."""
    schema = "doc_id long, license string, coverage double, matched_words int, start_char int, end_char int"
    fields = pa.schema([("doc_id", pa.int64()), ("license", pa.string()), ("coverage", pa.float64()),
                        ("matched_words", pa.int32()), ("start_char", pa.int32()), ("end_char", pa.int32())])

    def scan(batches):
        index = TemplateIndex(templates)
        for part in slices(batches):
            words = Words(part.column("text"))
            grams = window_hashes(hash_strings(plain(words.distinct))[words.codes], GRAM_WORDS)
            at = np.flatnonzero(np.isin(grams, index.fingerprints))
            owner = np.searchsorted(words.bounds, at, side="right") - 1
            at, owner = (x[at + GRAM_WORDS <= words.bounds[owner + 1]] for x in (at, owner))
            for doc in np.unique(owner).tolist():
                hits = at[owner == doc]
                found = index.findings(part.column("text")[doc].as_py(), list(zip(
                    (hits - words.bounds[doc]).tolist(), grams[hits].tolist())))
                ident = part.column("doc_id")[doc].as_py()
                if found:
                    yield pa.RecordBatch.from_pylist([{"doc_id": ident} | f for f in found], fields)

    return docs.select("doc_id", "text").mapInArrow(scan, schema)


def scan_licenses(spark: SparkSession, sf_dir: str) -> DataFrame:
    """License notices in all documents."""
    return find_licenses(spark.read.parquet(f"{sf_dir}/documents.parquet"))
