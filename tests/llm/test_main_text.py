"""Main-text extraction on pages that are made up for the test and not among the labelled ones."""

from __future__ import annotations

import itertools
import math
import random
import time

import pytest

from docketlake.llm.main_text import PageTree, default_model, extract_main_text
from tests.conftest import spark  # noqa: F401

TEXT = "The river rose again last night and some houses near the old mill had to be left, a spokesman said on Monday."
OTHER = "Readers wrote that they had seen it coming for years, while others did not agree with that at all, as ever."


@pytest.mark.parametrize("aside", ["div class=comments", "section id=comments", "aside", "div class=sidebar", "form", "nav", "footer", "div class=cookie-notice"])
@pytest.mark.parametrize("page", ["<article><h1>T</h1><p>{0}<p>Hm.</article>{1}", "<article><h1>T</h1><p>{0}</p><p>Hm.</p>{1}</article>"])
def test_other_text_is_left_out(aside, page):
    html = page.format(TEXT, f"<{aside}><p>{OTHER}</p></{aside.split()[0]}>")
    assert default_model().extract(f"<html><head><title>x</title></head><body>{html}</body></html>") == f"T\n{TEXT}\nHm."


def test_head_and_body_tags_may_be_left_out():
    page = f"<html><head><title>x</title><style>p {{}}</style><meta name=a><article><h1>T</h1><p>{TEXT}</p></article>"
    assert default_model().extract(page) == f"T\n{TEXT}"


@pytest.mark.parametrize("page", ["<body>{0}</body>", "{0}", "<html><body><nav><a href=/>Home</a></nav>{0}<footer><p>All rights reserved.</p></footer></body>"])
def test_text_directly_in_the_page_is_kept(page):
    assert default_model().extract(page.format(f"<p>{TEXT}</p><p>It is a long way to the next village, and longer back.</p>")) == (
        f"{TEXT}\nIt is a long way to the next village, and longer back.")


def test_linked_list_items_of_an_article_are_kept():
    items = "<ul><li><a href=/1>The mill in spring</a></li><li><a href=/2>The mill in autumn</a></li><li>Maps</li></ul>"
    page = f"<body><nav>{items}</nav><article><h1>T</h1><p>{TEXT}</p>{items}</article><div class=sidebar>{items}</div></body>"
    assert default_model().extract(page) == f"T\n{TEXT}\nThe mill in spring\nThe mill in autumn\nMaps"


def test_marginals_equal_enumeration():
    model, rng = default_model(), random.Random(5)
    for _ in range(30):
        html, deep = "", 0
        for _ in range(rng.randrange(1, 9)):
            if deep and rng.random() < 0.4:
                html, deep = html + "</div>", deep - 1
            html += f"<div class={rng.choice(['content', 'comment', 'x', 'ad'])}>" + rng.choice(["", "short", TEXT])
            deep += 1
        tree = PageTree(html)
        odds = [sum(model.weights.get(f, 0.0) for f in features) for features in tree.features()]
        totals, n = [0.0] * len(odds), len(odds)
        for labels in itertools.product((0, 1), repeat=n - 1):
            labels = (0, *labels)
            p = 1.0
            for i in range(1, n):
                content = model.content[labels[tree.parents[i]]]
                p *= (content if labels[i] else 1 - content) * (math.exp(odds[i]) if labels[i] else 1.0)
            for i, label in enumerate(labels):
                totals[i] += p * label
            totals[0] += p
        assert model.marginals(tree)[1:] == pytest.approx([t / totals[0] for t in totals[1:]], rel=1e-6, abs=1e-9)


@pytest.mark.parametrize("tag", ["div", "li", "p", "td", "button", "span"])
def test_deep_pages_take_linear_time(tag):
    start = time.time()
    default_model().extract(f"<p><{tag}>" + f"<{tag}><i></b>" * 50_000 + TEXT)
    assert time.time() - start < 30


def test_references_white_space_and_odd_pages(spark):  # noqa: F811
    pages = [(1, "<article><p>a&eacute;&nbsp;\n b</p><script>var x = '<p>no</p>'</script><p>c &lt; d<!-- e --></article>", "old"), (2, None, "old"), (3, "", None), (4, "<p", None)]
    rows = extract_main_text(spark.createDataFrame(pages, "page_id int, html string, text string")).collect()
    assert {r.page_id: r.text for r in rows} == {1: "aé b\nc < d", 2: "", 3: "", 4: ""}
