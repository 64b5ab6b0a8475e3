"""Personal data against the patterns applied directly.  All names, addresses and numbers are made up for the tests."""

import hashlib
import random
import re
import time

import pytest

from pennant.llm.personal_data import KINDS, find_personal_data, personal_data_spans, written

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def valid(kind, found):
    digits = re.sub("[^0-9]", "", found)
    if kind == "ip":
        return all(int(p) <= 255 for p in found.split("."))
    if kind == "card":
        total = sum(d if i % 2 == 0 else d * 2 - 9 * (d > 4) for i, d in enumerate(map(int, reversed(digits))))
        return 16 <= len(digits) <= 19 and total % 10 == 0
    return kind == "email" or 8 <= len(digits) <= 15


def direct(text):
    return {k: [m.span() for m in re.finditer(p, text) if valid(k, m.group())] for k, p in PATTERNS.items()}


def test_plain_findings_equal_the_patterns():
    rng = random.Random(5)
    pieces = ["@", "@", ".", ".", "-", " ", "+", "a", "b.c", "x@y.z", "1", "25", "256", "4000 0000 0000 000", "2", "(", ")", "+1 555 01",
              "é", "1.2.3.4", "4000000000000002", "_", "%"]
    for _ in range(20_000):
        text = "".join(rng.choices(pieces, k=rng.randrange(1, 14)))
        assert find_personal_data(text)[0] == direct(text), text


@pytest.mark.parametrize("text, kind, disguised", [
    ("Write to jane.roe [at] example [dot] com today", "email", "jane.roe [at] example [dot] com"),
    ("Write to jane at example dot co dot uk, please", "email", "jane at example dot co dot uk"),
    ("jane(at)example.com", "email", "jane(at)example.com"),
    ("é jаne@exаmple.com", "email", "jаne@exаmple.com"),  # Cyrillic а
    ("mail: jane＠example．com!", "email", "jane＠example．com"),
    ("mail: jane@exam​ple.com​!", "email", None),
    ("server one nine two dot one six eight dot one dot two five now", "ip", "one nine two dot one six eight dot one dot two five"),
    ("host 10 dot 0 dot 0 dot 7", "ip", "10 dot 0 dot 0 dot 7"),
    ("card ４０００ ００００ ００００ ０００２ end", "card", "４０００ ００００ ００００ ０００２"),
    ("card 40OO 0000 0000 0002 end", "card", "40OO 0000 0000 0002"),
    ("call plus four nine three zero five five five zero one two three soon", "phone", "plus four nine three zero five five five zero one two three"),
    ("ruf +49 null drei null fünf fünf fünf eins zwei an", "phone", "+49 null drei null fünf fünf fünf eins zwei"),
])
def test_disguised_findings_map_back_to_the_source(text, kind, disguised):
    plain, added = find_personal_data(text)
    assert plain == direct(text)
    if disguised:
        assert [text[a:b] for a, b in added[kind]] == [disguised]
        assert all(not v for k, v in added.items() if k != kind)


@pytest.mark.parametrize("text", [
    "Meet me at example.com at noon.", "Look at the dot on the map (at the top).", "one two three, go", "un six huit",
    "The six 4929348385146307 parts", "Null acht eins. Zwei", "a at b", "point 1 point 2", "jane@example.com (at) work", "",
])
def test_ordinary_text_holds_nothing_more(text):
    assert not any(find_personal_data(text)[1].values())


def test_long_texts_take_time_in_proportion():
    start = time.perf_counter()
    for piece in ("a", " ", "1", "1.", "1 ", "@", "a@", "+1", "one ", "x at ", "(", "(at) ", "é ", "dot ", "- "):
        find_personal_data(piece * 100_000)
    assert time.perf_counter() - start < 30


def test_documents(spark, odd_docs, no_docs):
    texts = {1: "jane@example.com, 10.0.0.7 and jim [at] example [dot] org", 2: None, 3: ""}
    docs = spark.createDataFrame([(i, t, 5, "x") for i, t in texts.items()] + [(1, texts[1], 5, "x")],
                                 "doc_id long, text string, n_email long, spans string")
    rows = personal_data_spans(docs).collect()
    assert len(rows) == 4
    for r in rows:
        plain = direct(texts[r.doc_id] or "")
        assert [r[f"n_{k}"] for k in KINDS] == [len(plain[k]) for k in KINDS]
        assert r.base_sha256 == hashlib.sha256(written(plain).encode()).hexdigest()
        assert r.spans == ("email:0:16,email:31:57,ip:18:26" if r.doc_id == 1 else "")
        assert r.n_disguised == (r.doc_id == 1)
    assert personal_data_spans(odd_docs).count() == odd_docs.count()
    assert personal_data_spans(no_docs).count() == 0
