"""Tests for HTML parsing and diff-based boilerplate removal. All sites and pages are synthetic."""

from __future__ import annotations

import html
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tests.llm.corpora import random_sentence, table
from tests.support import assert_same_rows, collect_sorted_rows
from tidemark.llm.extraction import lcs_indices, extract_main_text
from tidemark.llm.markup import FURNITURE, parse_page
from tidemark.llm.queries import page_texts


def run_extraction(spark, rows):
    pages = table(spark, rows, "page_id long, url string, html string")
    return extract_main_text(pages).select("page_id", "text")


def make_non_semantic_page(*lines, title=""):
    """Build a page with no semantic markup to distinguish boilerplate from content."""
    return f"<title>{title}</title>" + "".join(f"<div>{line}</div>" for line in lines)


@pytest.mark.parametrize(
    "markup, lines",
    [
        (
            "<P>a &amp;amp; <b>b</b>c&nbsp;\n d<p>e<br/>f &#x1F642;",
            ["a &amp; bc d", "e", "f 🙂"],
        ),
        (
            '<script>x="</p>"</script><style>p{}</style><!-- <p>no --><p id="a>b">1 < 2',
            ["1 < 2"],
        ),
        (
            "<p>a<span hidden>b</span><svg/><i style='display: none'>c</i> d<script>e",
            ["a d"],
        ),
        ("<nav><ul><li>a<li>b</ul></nav>c<footer>d</footer><form><p>e</form>", ["c"]),
        (
            "<div>a</div><article><header><h1>b</h1><p>c</header><p>d</article>",
            ["b", "d"],
        ),
        (
            "<main><p>a <button>b</button><div id=comments><article>c</article></div></main>",
            ["a"],
        ),
        (
            "<body class=sidebar><form><div class='post has-ads'><p>a</div></form>",
            ["a"],
        ),
        (
            "<div><a href=/>a</a> | <a href=/b>b</a></div><p>See <a href=/c>c</a>.",
            ["See c."],
        ),
        (
            "<div class='cookie-bar'><div>a</div>b</div><div class=road>c</div></div></p>",
            ["c"],
        ),
        ("<a " * 50_000, []),
    ],
    ids=range(10),
)
def test_parses_markup_into_lines(markup, lines):
    page = parse_page(markup)
    assert [
        line for line, role in zip(page.lines, page.roles) if role != FURNITURE
    ] == lines


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(st.integers(0, 5), max_size=25), st.lists(st.integers(0, 5), max_size=25)
)
def test_lcs_indices_form_longest_common_subsequence(left, right):
    lcs_lengths = [[0] * (len(right) + 1) for _ in range(len(left) + 1)]
    for i, left_value in enumerate(left):
        for j, right_value in enumerate(right):
            match_length = lcs_lengths[i][j] + (left_value == right_value)
            lcs_lengths[i + 1][j + 1] = max(
                match_length, lcs_lengths[i][j + 1], lcs_lengths[i + 1][j]
            )
    indices = lcs_indices(left, right)
    remaining = iter(right)
    assert len(indices) == lcs_lengths[-1][-1]
    assert indices == sorted(set(indices))
    assert all(left[index] in remaining for index in indices)


def test_diffing_alone_removes_section_boilerplate_on_large_host(spark):
    rows, expected = [], []
    for page_id in range(300):
        section = ("news", "shop", "help")[page_id % 3]
        article = random_sentence(page_id, 12)
        url = f"http{'s' * (page_id % 2)}://WWW.big.example:80/{section}/{page_id}#top"
        rows.append(
            (
                page_id,
                url,
                make_non_semantic_page(
                    "Big", f"All {section}", article, "Big", "Imprint"
                ),
            )
        )
        expected.append((page_id, article))
    rows.append(
        (300, "https://other.example/news/1", make_non_semantic_page("Big", "Alone"))
    )
    assert_same_rows(run_extraction(spark, rows), [*expected, (300, "Big\nAlone")])


def test_removes_tagged_content_only_if_shared_by_full_neighbour_set(spark):
    def make_page(page_id):
        quote = "<p>A quotation." * (page_id in (1, 2, 3))
        return (
            f"<article><p>Text {page_id}.{quote}<div>Print</div><p>Follow us.</article>"
        )

    actual = dict(
        collect_sorted_rows(
            run_extraction(
                spark, [(n, f"//a.example/{n}", make_page(n)) for n in range(5)]
            )
        )
    )
    assert actual[2] == "Text 2.\nA quotation."
    assert actual[0] == "Text 0."


def test_removes_tagged_content_on_small_hosts_if_shared_by_at_least_two_neighbours(
    spark,
):
    rows, expected = [], []
    for num_pages in (2, 3, 4):
        for i in range(num_pages):
            expected.append(
                (len(rows), f"Text {i}." + "\nFollow us." * (num_pages == 2))
            )
            page = f"<article><p>Text {i}.<p>Follow us.</article>"
            rows.append((len(rows), f"//of{num_pages}.example/{i}", page))
    assert_same_rows(run_extraction(spark, rows), expected)


def test_removes_boilerplate_from_every_page_in_long_run_of_duplicates(spark):
    article = random_sentence(1, 80)
    pages_by_host = {
        "equal": [[article]] * 10,
        "near": [[article, f"Visit {i}"] for i in range(150)],
        # Each page contains all previous pages, but adds too much text to be a near-duplicate.
        "growing": [
            [random_sentence(part, 5 * 2**part) for part in range(size)]
            for size in range(1, 8)
        ],
    }
    rows, expected = [], {}
    for host, pages in pages_by_host.items():
        for position, lines in enumerate(
            [*pages, *[[random_sentence(seed, 30)] for seed in range(50, 54)]]
        ):
            if host != "growing" or position == 0:
                expected[len(rows)] = "\n".join(lines)
            page = make_non_semantic_page("Menu", *lines, "Imprint", title="T")
            rows.append((len(rows), f"//{host}.example/a?visit={position:03d}", page))
    actual = dict(collect_sorted_rows(run_extraction(spark, rows)))
    assert {page_id: actual[page_id] for page_id in expected} == expected


def test_preserves_content_of_duplicate_pages_and_handles_edge_cases(spark):
    article = random_sentence(1, 50)
    long_page_lines = [f"Line {i}" for i in range(30_000)]
    cases = [
        (
            1,
            "http://a.example/1",
            make_non_semantic_page("Menu", article, "Mon", title="T"),
            f"{article}\nMon",
        ),
        (
            2,
            "http://a.example/1",
            make_non_semantic_page("Menu", article, "Tue", title="T"),
            f"{article}\nTue",
        ),
        (
            3,
            "http://a.example/2",
            make_non_semantic_page("Menu", *long_page_lines),
            "\n".join(long_page_lines),
        ),
        (None, "http://a.example/3", make_non_semantic_page("Menu", "Twice"), "Twice"),
        (None, "http://a.example/3", make_non_semantic_page("Menu", "Twice"), "Twice"),
        (4, None, make_non_semantic_page("Menu", "Lost"), "Menu\nLost"),
        (4, "not a url", make_non_semantic_page("Menu", "Found"), "Menu\nFound"),
        (5, "http://a.example/1a", None, ""),
        (6, "http://a.example/1b", "", ""),
    ]
    actual = run_extraction(spark, [case[:3] for case in cases])
    assert_same_rows(actual, [case[::3] for case in cases])


def test_empty_input_returns_no_rows(spark):
    assert collect_sorted_rows(run_extraction(spark, [])) == []
