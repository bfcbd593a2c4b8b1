"""Main text of pages written for the test, and the message passing against enumeration."""

from __future__ import annotations

from itertools import product
from math import prod

import pytest

from tallyroll.llm import labelled_pages
from tallyroll.llm.main_text import ArticleModel, extract_main_text, features, page_elements

TEXT = "The keeper of the lighthouse wrote down every ship that passed in the night. "


@pytest.fixture(scope="module")
def model() -> ArticleModel:
    return ArticleModel(labelled_pages.pages())


def test_article_without_its_surroundings(model):
    html = (f'<html><head><title>T</title><script>var a="</p>";</script></head><body><nav><ul><li><a href="/">'
            f'Home</a></li></ul></nav><div class="cookie-banner">{TEXT}</div><article><h1>Ships &amp; nights</h1>'
            f"<p><b>{TEXT}<br>\n  Second\tline<p>{TEXT}<ul><li>one<li>two</ul>"
            f'<div class="ad">Buy now</div></article><div id="comments"><p>{TEXT * 3}</p></div>'
            f"<form>Name <input></form><footer>&copy; us</footer>")
    line = TEXT.strip()
    assert model.main_text(html) == "\n\n".join(
        ["Ships & nights", f"{line} Second line", line, "one", "two"])


@pytest.mark.parametrize("part, text", [
    (f"<p>{TEXT}<svg viewBox='0'/>{TEXT}</p>", f"{TEXT}{TEXT}"),
    (f"<p>{TEXT}<svg><path d='0'/><text>label</text></svg>{TEXT}</p>", f"{TEXT}{TEXT}"),
    (f"<p>{TEXT}<button>Copy</button>{TEXT}</p>", f"{TEXT}{TEXT}"),
    (f"<p>{TEXT}</p><h2>Sources</h2><ul><li><a href='/a'>The log of the keeper</a><li><a href='/b'>A map</a></ul>",
     f"{TEXT.strip()}\n\nSources\n\nThe log of the keeper\n\nA map")])
@pytest.mark.parametrize("head", ["<head><title>T</title></head><body>", "<head><title>T</title><body>",
                                  "<head><meta charset=utf-8><title>T</title>", ""])
def test_whole_article_of_common_pages(model, head, part, text):
    html = (f"<!doctype html><html>{head}<nav><ul><li><a href='/'>Home</a><li><a href='/n'>News</a></ul></nav>"
            f"<article><h1>Ships</h1><p>{TEXT * 2}</p>{part}</article><footer>us</footer>")
    assert model.main_text(html) == f"Ships\n\n{(TEXT * 2).strip()}\n\n{text.strip()}"


@pytest.mark.parametrize("html, text", [
    (None, ""), ("", ""), ("just text", "just text"), (f"<p>{TEXT}</p>", TEXT.strip()),
    ("<script>x()</script>", ""), ("<", "<")])
def test_odd_pages(model, html, text):
    assert model.main_text(html) == text


def test_deep_pages_do_not_overflow(model):
    assert model.main_text("<div>" * 5000 + "</div>" * 5000) == ""


def test_marginals_equal_a_sum_over_all_labellings(model):
    elements = page_elements("<div class=content><p>a few words<p>more</div><ul><li><a href=x>y</a></ul>")
    odds = [2.718281828459045 ** sum(model.odds.get(x, 0.0) for x in looks) for looks in features(elements)]
    weights = {}
    for labels in product((0, 1), repeat=len(elements)):
        weights[labels] = prod(
            (odds[i] if y else 1.0) * model.given[labels[e.parent]][y]
            for i, (y, e) in enumerate(zip(labels, elements)) if i)
    total = sum(weights.values())
    expected = [sum(w for labels, w in weights.items() if labels[i]) / total for i in range(len(elements))]
    assert model.marginals(elements) == pytest.approx(expected, abs=1e-9)


def test_one_row_per_page(spark):
    pages = spark.createDataFrame([(1, f"<main><p>{TEXT}</p></main>"), (2, None), (2, None)],
                                  "page_id long, html string")
    rows = sorted(tuple(r) for r in extract_main_text(pages).collect())
    assert rows == [(1, TEXT.strip()), (2, ""), (2, "")]
