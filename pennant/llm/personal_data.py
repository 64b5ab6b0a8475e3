"""Personal data in texts: e-mail and IP addresses, card and phone numbers, disguised ones included.

Plain identifiers are found by pattern.  People also write them so that patterns miss them:
``jane [at] example [dot] com``, full-width or look-alike letters, invisible characters, digits
spelled as words.  Each text therefore runs through a few transducers that undo one disguise
each and remember, for every character they write, which source characters it came from.  The same
patterns then search the normalised text, and what they find there is mapped back to the source.
Plain findings always stay; a disguised one is added only if it does not overlap a plain one of
its kind.

Positions count code points, the end is exclusive.  Null and empty texts hold nothing.  Repeated rows
are each reported.
"""

from __future__ import annotations

import hashlib
import re
import unicodedata
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from pennant.llm.batches import slices

Span = tuple[int, int]
KINDS = ("email", "ip", "card", "phone")

LOCAL_PART = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9]){15,}")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
NOT_DIGIT = re.compile("[^0-9]")


def find_emails(text: str) -> Iterator[Span]:
    """Matches of local part, @ and dotted domain.  The search starts from the @, so long runs of letters cost nothing."""
    free = 0
    for m in DOMAIN.finditer(text):
        start = m.start()
        while start > free and text[start - 1] in LOCAL_PART:
            start -= 1
        if start < m.start():
            free = m.end()
            yield start, free


def find_ips(text: str) -> Iterator[Span]:
    for m in IP.finditer(text):
        parts = [p.lstrip("0") for p in m.group().split(".")]
        if all(len(p) <= 3 and int(p or 0) <= 255 for p in parts):
            yield m.span()


def passes_luhn(digits: str) -> bool:
    """The check sum of card numbers: every second digit from the right is doubled."""
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[-1::-2]))) % 10 == 0


def find_cards(text: str) -> Iterator[Span]:
    for m in CARD.finditer(text):
        digits = NOT_DIGIT.sub("", m.group())
        if len(digits) <= 19 and passes_luhn(digits):
            yield m.span()


def find_phones(text: str) -> Iterator[Span]:
    for m in PHONE.finditer(text):
        if 8 <= len(NOT_DIGIT.sub("", m.group())) <= 15:
            yield m.span()


DETECTORS = dict(zip(KINDS, (find_emails, find_ips, find_cards, find_phones)))

# Cyrillic and Greek letters that look like Latin ones, and the letters they imitate.
LOOK_ALIKES = dict(zip("АВЕКМНОРСТУХаеокрстухіјѕԁԛԝΑΒΕΖΗΙΚΜΝΟΡΤΥΧοαν",
                       "ABEKMHOPCTYXaeokpctyxijsdqwABEZHIKMNOPTYXoav", strict=True))


@lru_cache(maxsize=4096)
def plain_character(c: str) -> str:
    """The ASCII character that ``c`` stands for, nothing for invisible characters, else ``c`` itself."""
    if c in LOOK_ALIKES:
        return LOOK_ALIKES[c]
    kind = unicodedata.category(c)
    if kind == "Cf":
        return ""
    if kind == "Nd":
        return str(unicodedata.digit(c))
    if kind == "Zs":
        return " "
    if kind == "Pd" or c == "−":
        return "-"
    simple = unicodedata.normalize("NFKC", c)
    return simple if len(simple) == 1 and simple.isascii() else "." if simple == "。" else c


class Normalised:
    """A text with, for every character, the source characters it came from."""

    def __init__(self, text: str):
        self.text, self.source = text, text
        self.starts = self.ends = None

    def rewrite(self, edits: Iterable[tuple[int, int, str]]) -> bool:
        """Replace the ranges (start, end, replacement), which are in order and apart.  False if there are none."""
        edits = list(edits)
        if not edits:
            return False
        if self.starts is None:
            self.starts = np.arange(len(self.text))
            self.ends = self.starts + 1
        texts, starts, ends, done = [], [], [], 0
        for a, b, new in edits:
            texts += self.text[done:a], new
            starts += self.starts[done:a], np.full(len(new), self.starts[a])
            ends += self.ends[done:a], np.full(len(new), self.ends[b - 1])
            done = b
        self.text = "".join([*texts, self.text[done:]])
        self.starts = np.concatenate([*starts, self.starts[done:]])
        self.ends = np.concatenate([*ends, self.ends[done:]])
        return True

    def changed(self, start: int, end: int) -> Span | None:
        """The source range of a range of this text, or None if the source reads the same there."""
        a, b = int(self.starts[start]), int(self.ends[end - 1])
        return (a, b) if self.source[a:b] != self.text[start:end] else None


# Digits as words in English, German, French and Spanish.
DIGIT_WORDS = {word: str(i) for words in (
    "zero one two three four five six seven eight nine",
    "null eins zwei drei vier fünf sechs sieben acht neun",
    "zéro un deux trois quatre cinq six sept huit neuf",
    "cero uno dos tres cuatro cinco seis siete ocho nueve") for i, word in enumerate(words.split())}
A_DIGIT = "(?:" + "|".join(sorted(DIGIT_WORDS, key=len, reverse=True)) + ")"
A_DOT = "(?:dot|punkt|point|punto)"
# Gaps are bounded, so that long runs of white space take no more than a few steps a character.
GAP = r"\s{0,3}"
# The patterns of disguises read the text in small letters.
# At least three digit words in a row, with nothing but spaces, hyphens or the word for a dot between them.
SPELLED = re.compile(rf"\b{A_DIGIT}(?:[\s-]+(?:{A_DOT}[\s-]+)?{A_DIGIT}){{2,}}\b")
SPELLED_PART = re.compile(rf"({A_DIGIT})\b|[\s-]+({A_DOT})[\s-]+|[\s-]+")
PLUS = re.compile(r"\bplus[\s-]+(?=\(?[0-9])")
# Letters in the place of digits inside a number.
LETTER_DIGIT = re.compile(r"(?<=[0-9])[oil]+(?=[ -]?[0-9])")
BRACKETED_AT = re.compile(rf"[\[({{<]{GAP}(?:at|@|ät|arroba){GAP}[\])}}>]{GAP}")
BRACKETED_DOT = re.compile(rf"[\[({{<]{GAP}(?:{A_DOT}|\.){GAP}[\])}}>]{GAP}")
# A bare "at" counts only before a domain whose dot is spelled too ("meet at example.com" is no address), and
# a bare dot there only before one of the usual endings ("look at the dot on the map").
ENDINGS = "(?:com|org|net|edu|gov|info|io|eu|uk|de|at|ch|fr|es|it|nl|us|ca|au|mx|ar|example|test|invalid)"
LABEL = "[a-z0-9-]+"
BARE_AT = re.compile(rf"(?<=[a-z0-9])\s+at\s+(?={LABEL}{GAP}[\[({{<]{GAP}{A_DOT}{GAP}[\])}}>]"
                     rf"|{LABEL}(?:\s{{1,3}}{A_DOT}\s{{1,3}}{LABEL}){{0,3}}\s{{1,3}}{A_DOT}\s{{1,3}}{ENDINGS}\b)")
BARE_DOT = re.compile(rf"(?<=[a-z0-9])\s+{A_DOT}\s+(?=[a-z0-9])")


def small_letters(text: str) -> str:
    """The text in small letters, as long as it was."""
    small = text.lower()
    return small if len(small) == len(text) else "".join(c.lower() if len(c.lower()) == 1 else c for c in text)


def plain_characters(text: str):
    plain = {c: p for c in set(text) if not c.isascii() and (p := plain_character(c)) != c}
    if plain:
        for m in re.finditer("[" + re.escape("".join(plain)) + "]", text):
            yield m.start(), m.end(), plain[m[0]]


def spelled_digits(text: str):
    for run in SPELLED.finditer(text):
        for part in SPELLED_PART.finditer(run[0]):
            yield run.start() + part.start(), run.start() + part.end(), DIGIT_WORDS[part[1]] if part[1] else "." if part[2] else ""


def letter_digits(text: str):
    for m in LETTER_DIGIT.finditer(text):
        for i in range(*m.span()):
            yield i, i + 1, "0" if text[i] == "o" else "1"


def in_brackets(disguise: re.Pattern, character: str):
    """Edits that replace a bracketed word and the white space around it."""
    def edits(text: str):
        for m in disguise.finditer(text):
            before = text[max(m.start() - 3, 0):m.start()]
            yield m.start() - len(before) + len(before.rstrip()), m.end(), character
    return edits


def replacing(disguise: re.Pattern, character: str):
    return lambda text: ((m.start(), m.end(), character) for m in disguise.finditer(text))


# One transducer for each disguise, in the order in which they are undone.
TRANSDUCERS = (spelled_digits, replacing(PLUS, "+"), letter_digits, in_brackets(BRACKETED_AT, "@"), replacing(BARE_AT, "@"),
               in_brackets(BRACKETED_DOT, "."), replacing(BARE_DOT, "."))


def normalise(text: str) -> Normalised:
    """The text without disguises, linked to its source."""
    out = Normalised(text)
    if not text.isascii():
        out.rewrite(plain_characters(text))
    small = small_letters(out.text)
    for edits in TRANSDUCERS:
        if out.rewrite(edits(small)):
            small = small_letters(out.text)
    return out


def find_personal_data(text: str) -> tuple[dict[str, list[Span]], dict[str, list[Span]]]:
    """Plain findings and added, disguised ones, each by kind and in order."""
    plain = {kind: list(find(text)) for kind, find in DETECTORS.items()}
    added: dict[str, list[Span]] = {kind: [] for kind in KINDS}
    normal = normalise(text)
    if normal.starts is not None:
        for kind, find in DETECTORS.items():
            free = iter([*plain[kind], (len(text), len(text) + 1)])
            nearest = next(free)
            for span in find(normal.text):
                source = normal.changed(*span)
                if source:
                    while nearest[1] <= source[0]:
                        nearest = next(free)
                    if source[1] <= nearest[0]:
                        added[kind].append(source)
    return plain, added


def written(spans: dict[str, list[Span]]) -> str:
    """``kind:start:end`` of all spans, comma-joined in the order of kinds and starts."""
    return ",".join(f"{kind}:{a}:{b}" for kind in KINDS for a, b in sorted(spans[kind]))


def _report(batches):
    for part in slices(batches):
        rows = []
        for text in part.column("text").to_pylist():
            plain, added = find_personal_data(text or "")
            rows.append([*(len(plain[k]) for k in KINDS), hashlib.sha256(written(plain).encode()).hexdigest(),
                         written({k: plain[k] + added[k] for k in KINDS}), sum(map(len, added.values()))])
        types = [pa.int64()] * len(KINDS) + [pa.string(), pa.string(), pa.int64()]
        yield pa.RecordBatch.from_arrays(
            [part.column("doc_id"), *(pa.array(values, kind) for values, kind in zip(zip(*rows), types))],
            ["doc_id", *(f"n_{k}" for k in KINDS), "base_sha256", "spans", "n_disguised"])


def personal_data_spans(docs: DataFrame) -> DataFrame:
    """Per document: number of plain findings by kind, a digest of them, all spans, and how many were disguised."""
    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        _report, f"doc_id {id_type}, {', '.join(f'n_{k} long' for k in KINDS)}, base_sha256 string, spans string, n_disguised long")


def scan_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Personal data in every document."""
    return personal_data_spans(spark.read.parquet(f"{sf_dir}/documents.parquet"))
