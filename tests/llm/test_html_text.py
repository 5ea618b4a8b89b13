"""Test main-text extraction on synthetic layouts that the decision tree was not trained on."""

import re
from html import unescape
from itertools import product

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import generate_text
from walletscore.llm.html_blocks import ARTICLE, BESIDE, FURNITURE
from walletscore.llm.html_labels import load_labelled_pages
from walletscore.llm.html_text import (
    extract_block_features,
    extract_main_text,
    fit_block_tree,
    is_main_text,
    extract_page_text,
)
from walletscore.llm.queries import page_texts

TREE = fit_block_tree(load_labelled_pages())
TITLE = generate_text(0, 5)
LEAD = generate_text(1, 45)
BODY = generate_text(2, 70)
NOISE = generate_text(3, 50)
ARTICLE_HTML = f"<h1>{TITLE}</h1><p>{LEAD}<p>{BODY}</p>"
LINK_LIST_HTML = "<ul>" + "<li><a href='/x'>Some section</a>" * 4 + "</ul>"
HTML_FRAGMENTS = [" ", *'< > </ p a li = " <!-- &# ; x svg script <p> </p>'.split()]


@pytest.mark.parametrize(
    "html",
    [
        f"<header>{NOISE}</header><main>{ARTICLE_HTML}</main><aside>{NOISE}</aside><footer>{NOISE}",
        f"<div id=cookie-bar>{NOISE}</div><div class='post-body'>{ARTICLE_HTML}</div><p>{NOISE}",
        f"<article>{ARTICLE_HTML}<section class=comments><article>{NOISE}</article></section></article>",
        f"<article>{ARTICLE_HTML}{LINK_LIST_HTML}<form><p>{NOISE}<textarea></article></textarea></form></article>",
        f"<body class=sidebar-left><form><div class='page has-sidebar'><article>{ARTICLE_HTML}",
        f"<div>{LINK_LIST_HTML}</div><div>{ARTICLE_HTML}</div><div>{LINK_LIST_HTML}</div><div>&copy; 2025 Some Press</div>",
        f"<table><tr><td>{LINK_LIST_HTML}<td>{ARTICLE_HTML}<td class=ads>{NOISE}</table>",
        f"<title>{NOISE}</title><script>'</p>{NOISE}'</script><!-- <p>{NOISE} -->{ARTICLE_HTML}<style>p",
        f"<ARTICLE><header><h1>{TITLE}</h1></header><p class=ad>{NOISE}<p>{LEAD}<div>{BODY}",
        f"<article>{ARTICLE_HTML}<p hidden>{NOISE}<p style='display: none'>{NOISE}<svg><text>{NOISE}",
        f"<div><div>{NOISE}</div><div class=x1>{ARTICLE_HTML}</div><div><p>{NOISE}</div></div>",
        f"<div class=content-sidebar-wrap><article>{ARTICLE_HTML}</article><div class=sidebar>{NOISE}",
        f"<div class='widget Blog'><div class=post>{ARTICLE_HTML}</div></div><div class=widget>{NOISE}",
        f"<article class='post comments-open'>{ARTICLE_HTML}<div id=comments>{NOISE}</div></article>",
    ],
    ids=range(14),
)
def test_extracts_only_article_text(html):
    assert extract_page_text(html, TREE) == f"{TITLE}\n\n{LEAD}\n\n{BODY}"


@pytest.mark.parametrize(
    ("html", "text"),
    [
        (
            f"<div class=cookie-modal>{ARTICLE_HTML}</div><article><p>{NOISE}</article>",
            NOISE,
        ),
        (f"<div class=masthead><h1>{TITLE}</h1></div><article></article>", ""),
        (
            f"<article></article><section class=comments><article>{BODY}</article></section>",
            "",
        ),
        (f"<aside>{ARTICLE_HTML}</aside>", ""),
    ],
    ids=["notice", "masthead", "comments", "aside"],
)
def test_boilerplate_is_not_treated_as_page_wrapper(html, text):
    assert extract_page_text(html, TREE) == text


def test_handles_entities_whitespace_and_inline_markup():
    html = """<article><p title="a>b"> x &lt;b&gt;\n\t&amp;amp; &#233;<i>t</i>&#xE9;<br>1 < 2
              <span class=ad>buy</span><svg/> <a href=/>end</a></b></article>"""
    assert extract_page_text(html, TREE) == "x <b> &amp; été 1 < 2 end"


def test_zone_determines_prediction_regardless_of_neighbouring_blocks():
    sizes = (0, 1, 4, 12, 40, 900)
    densities = (0, 0.5, 1)
    for features in product(
        sizes[1:], (False, True), densities, sizes, densities, sizes
    ):
        predictions = [
            is_main_text(TREE, (zone, 0, *features))
            for zone in (ARTICLE, BESIDE, FURNITURE)
        ]
        assert predictions == [True, False, False], features


def test_leave_one_out_accuracy_exceeds_threshold():
    pages, is_correct = load_labelled_pages(), []
    for i, page in enumerate(pages):
        tree = fit_block_tree(pages[:i] + pages[i + 1 :])
        blocks, labels = zip(*page, strict=True)
        predictions = (
            is_main_text(tree, features) for features in extract_block_features(blocks)
        )
        is_correct += [
            pred == label for pred, label in zip(predictions, labels, strict=True)
        ]
    assert sum(is_correct) / len(is_correct) > 0.8


@settings(deadline=None)
@given(st.lists(st.sampled_from(HTML_FRAGMENTS)))
def test_malformed_html_yields_whitespace_normalised_blocks(fragments):
    blocks = extract_page_text("".join(fragments) + "&#" + "9" * 5000, TREE).split(
        "\n\n"
    )
    assert all(block == " ".join(block.split()) for block in blocks)


def test_extracts_articles_from_sample_pages(spark, book):
    expected = {}
    for page in pq.read_table(f"{book}/pages.parquet").to_pylist():
        article = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        blocks = [
            " ".join(unescape(part).split()) for part in re.split("<[^>]*>", article)
        ]
        expected[page["page_id"]] = "\n\n".join(filter(None, blocks))
    actual = page_texts(spark, book).collect()
    assert {row.page_id: row.text for row in actual} == expected
    assert all(row.n_chars == len(row.text) for row in actual)


def test_extraction_preserves_edge_case_rows(spark):
    long_html = "<div>" * 20_000 + "<article>" + f"<p>{LEAD}" * 3000
    rows = [(None, None, None), (1, "u", ""), (1, "u", ""), (2, "v", long_html)]
    pages_df = spark.createDataFrame(
        rows, "page_id long, url string, html string"
    ).coalesce(1)
    expected_texts = ["", "", "", "\n\n".join([LEAD] * 3000)]
    actual = extract_main_text(pages_df.selectExpr("*", "1 AS text")).collect()
    assert actual == [
        (*row[:2], text) for row, text in zip(rows, expected_texts, strict=True)
    ]
    assert extract_main_text(pages_df.limit(0)).collect() == []
