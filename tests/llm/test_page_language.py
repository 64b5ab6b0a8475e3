"""Page language: text decides where it is long, markup, address and host where it is short."""

import pytest

from pennant.llm.page_language import identify

ENGLISH = "the people of the town were walking to the market with their children and the old dog "
GERMAN = "die leute aus der stadt gingen mit ihren kindern und dem alten hund auf den markt und "


@pytest.fixture(scope="module")
def documents(spark):
    return spark.createDataFrame([(ENGLISH * 5, "en"), (GERMAN * 5, "de"), (None, "en"), ("unbekannt", None)], "text string, lang string")


def page(i, text, lang, host):
    return i, f"<html lang='{lang}'><script>var {GERMAN}</script><body><p>{text}</p></body></html>", f"https://{host}/{i}"


def test_evidence_is_fused(spark, documents):
    pages = [page(i, ENGLISH * 3, "en", "www.a.example") for i in range(30)]
    pages += [page(100 + i, GERMAN * 3, "de-AT", "www.b.example") for i in range(30)]
    pages += [page(200, GERMAN * 3, "en", "www.a.example"), page(201, "", "de", "www.b.example"), page(202, "", "en", "www.a.example"),
              (203, None, None), (204, "", "not an address"), (None, "<html", "http://"), (204, "", "not an address")]
    got = {r.page_id: r for r in identify(spark.createDataFrame(pages, "page_id long, html string, url string"), documents).collect()}
    assert all(got[i].lang == "en" and got[100 + i].lang == "de" for i in range(30))
    assert (got[200].lang, got[200].declared) == ("de", "en")
    assert (got[201].lang, got[202].lang) == ("de", "en")
    assert len(got) == 66 and all(0 < r.probability <= 1 for r in got.values())


def test_no_pages_and_no_known_language(spark, documents):
    pages = spark.createDataFrame([page(1, ENGLISH, "en", "a.example")], "page_id long, html string, url string")
    assert identify(pages.where("false"), documents).count() == 0
    only = identify(pages, documents.where("false")).first()
    assert only.lang is None and only.declared == "en"
