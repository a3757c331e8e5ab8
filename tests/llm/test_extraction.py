from __future__ import annotations

from itertools import product
from random import Random

import numpy as np
import pytest

from tellerhouse.llm.corpus import read_pages
from tellerhouse.llm.dom import CLUTTER_HINT, CONTENT_HINT, REGION_HINT, DomForest
from tellerhouse.llm.extraction import extract_text, fit_page_model, label_by_markup
from tellerhouse.llm.tree_model import Trees
from tests.llm.support import (
    extract_article_text,
    make_pages,
    random_text,
    sample_folder,
    read_sample_rows,
)
from tests.support.banks import assert_same_rows, collect_rows


def make_synthetic_page(seed: int) -> tuple[str, str]:
    """Return the HTML and main text of a page with no semantic tags or class names.

    Comments and article share one word distribution, so only structure distinguishes them.
    """
    rng = Random(seed)

    def random_paragraphs(max_count: int) -> list[str]:
        return [
            random_text(rng, rng.randint(1, 60)) + "."
            for _ in range(rng.randint(1, max_count))
        ]

    title = random_text(rng, 5)
    article = random_paragraphs(6)
    menu = "<div>" + '<a href="/">home</a> ' * rng.randint(2, 6) + "</div>"
    comments = "".join(
        f"<div><b>name</b><p>{comment}</div>" for comment in random_paragraphs(5)
    )
    html = f"{menu}<div><h1>{title}</h1><p>{'<p>'.join(article)}</div><div>{comments}</div>{menu}"
    return html, "\n\n".join([title, *article])


@pytest.fixture(scope="module")
def model(spark):
    return fit_page_model(
        label_by_markup(read_pages(spark, sample_folder()), max_pages=40)
    )


def test_marginals_match_brute_force_enumeration():
    parents = np.array([-1, 0, 1, 1, 0, -1, 5])
    depths = np.array([0, 1, 2, 2, 1, 0, 1])
    potentials = np.random.default_rng(8).normal(size=(2, 2, 7))
    expected = np.zeros_like(potentials)
    for states in product((0, 1), repeat=7):
        indices = np.array([*states, 1])[parents], states, range(7)
        expected[indices] += np.exp(potentials[indices].sum())
    marginals = Trees(parents, depths).marginals(potentials)
    assert np.allclose(marginals, expected / expected.sum(axis=(0, 1)))


@pytest.mark.parametrize(
    ("html", "blocks"),
    [
        (
            "<P>a<b>b</b>\n c<br>d<p>e &amp;amp; &#233;&lt;p&gt;",
            ["ab c d", "e &amp; é<p>"],
        ),
        (
            '<title>t</title><script>x = "</p>"</script>a<!-- <p>b --><style>p{}</style>',
            ["a"],
        ),
        (
            "<div title='a > b'>1 < 2<ul><li>x<li>y</ul>end</div></div>",
            ["1 < 2", "x", "y", "end"],
        ),
        ('<p hidden>a<p style="display: none">b<p>c<button>d</button><svg/>e', ["ce"]),
        ("<table><tr><td>a<td>b<tr><td>c</table><b><p>d</b>e", ["a", "b", "c", "de"]),
        ("a<script>never closed <p>b", ["a"]),
        ("&#" + "9" * 5000 + "; &#0000000065;<a href='cut off", ["� A"]),
    ],
    ids=range(7),
)
def test_parses_text_blocks_from_malformed_html(html, blocks):
    assert list(DomForest([html]).texts.values()) == blocks


@pytest.mark.parametrize(
    ("names", "hints"),
    [
        ("sidebar", REGION_HINT),
        ("has-sidebar", 0),
        ("page-with-top-ads modal-open", 0),
        ("no-ads post comments-closed", CONTENT_HINT),
        ("modal is-open", CLUTTER_HINT),
        ("casino-ads", CLUTTER_HINT),
    ],
)
def test_hints_ignore_page_state_class_names(names, hints):
    assert DomForest([f'<div class="{names}">']).nodes[1].hints == hints


def test_extracts_articles_from_sample_pages(spark, model):
    expected = [
        (row["page_id"], row["url"], extract_article_text(row["html"]))
        for row in read_sample_rows("pages")
    ]
    assert_same_rows(extract_text(read_pages(spark, sample_folder()), model), expected)


def test_structure_alone_separates_held_out_articles_from_comments(spark):
    examples = [make_synthetic_page(seed) for seed in range(200)]
    rows = [(page_id, text, html) for page_id, (html, text) in enumerate(examples)]
    fitted_model = fit_page_model(
        make_pages(spark, rows[:100]).withColumnRenamed("url", "text")
    )
    extracted = collect_rows(extract_text(make_pages(spark, rows[100:]), fitted_model))
    assert sum(expected == text for _, expected, text in extracted) >= 98


def test_handles_edge_cases_and_empty_input(spark, model):
    lines = [f"Line {i} of a very long story." for i in range(20_000)]
    long_html = f"<nav><a href=/>home</a></nav><article><h1>T</h1><p>{'<p>'.join(lines)}</article>"
    htmls = [
        None,
        "",
        "<",
        "<div>" * 3000,
        "<nav><a href=/>home</a></nav>",
        long_html,
        long_html,
    ]
    extracted = collect_rows(
        extract_text(make_pages(spark, [(None, None, html) for html in htmls]), model)
    )
    texts = [text for *_, text in extracted]
    assert texts[:2] + texts[3:] == [""] * 4 + ["\n\n".join(["T", *lines])] * 2
    assert extract_text(make_pages(spark, []), model).isEmpty()
    with pytest.raises(ValueError):
        fit_page_model(label_by_markup(make_pages(spark, [(1, None, "")])))
