"""Tests for main text extraction using markup heuristics and template detection by diffing pages."""

from __future__ import annotations

import functools
import html
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from skyledger.llm import extraction, queries
from skyledger.llm.markup import extract_text_lines
from tests.builders import sorted_rows
from tests.llm.builders import generate_text, table

PAGES_SCHEMA = "page_id long, url string, html string"


@settings(max_examples=300)
@given(
    st.lists(st.integers(0, 4), max_size=14), st.lists(st.integers(0, 5), max_size=14)
)
def test_alignment_is_longest_common_subsequence(left, right):
    @functools.cache
    def lcs_length(i: int, j: int) -> int:
        if i == len(left) or j == len(right):
            return 0
        return (
            1 + lcs_length(i + 1, j + 1)
            if left[i] == right[j]
            else max(lcs_length(i + 1, j), lcs_length(i, j + 1))
        )

    pairs = extraction.longest_common_subsequence(left, right)
    assert len(pairs) == lcs_length(0, 0) and all(left[i] == right[j] for i, j in pairs)
    assert all(a < c and b < d for (a, b), (c, d) in zip(pairs, pairs[1:]))


@pytest.mark.parametrize(
    ("page", "text"),
    [
        (
            "<title>t</title><style>p{}</style><script>a='</p>'</script><!-- <p>x --><p>kept",
            "kept",
        ),
        (
            "<P>a &amp; b&nbsp;\n <B>c</B>d &lt;i&gt; &#233;<BR>e<p title='>'>1 < 2",
            "a & b cd <i> é\ne\n1 < 2",
        ),
        (
            "<header>h</header><nav>n</nav><p>a<aside>s</aside><form><p>f</form>b<footer>f",
            "a\nb",
        ),
        (
            "<div class='x ad-top'><div>1</div>2</div><div id=comments><article>c</article></div><p class=read>a",
            "a",
        ),
        (
            "<div class=has-sidebar><p>a<span class=ad>x</span><p hidden>x<p style='display: none'>x</div>",
            "a",
        ),
        (
            "x<article><header><h1>Top</h1><p>by</header><ul><li>a<li>b</ul><footer>f</footer></article>y",
            "Top\na\nb",
        ),
        (
            "<div><a href=/>Home</a> | <a href=/b>News</a></div><p>see <a href=/c>this</a>",
            "see this",
        ),
        (
            "<form><main><table><tr><td>a<td>b<tr><td>c</table></div></main></form><script>unclosed",
            "a\nb\nc",
        ),
        ("<div>" * 20_000 + "deep" + "</b>" * 20_000, "deep"),
        ("a&#" + "9" * 5000 + ";b", "a\N{REPLACEMENT CHARACTER}b"),
    ],
    ids=range(10),
)
def test_removes_boilerplate_using_markup_only(page, text):
    assert extraction.remove_boilerplate(extract_text_lines(page), ()) == text


def make_plain_page(site: str, blocks: list[str]) -> str:
    """Build a page whose template has no tag, class or link that identifies it as boilerplate."""
    header, footer = (
        f"<div>{generate_text((site, part), 12)}</div><p>{generate_text((site, part, 2), 40)}</p>"
        for part in "ab"
    )
    return f"{header}<div><h1>{blocks[0]}</h1>{''.join(f'<p>{block}</p>' for block in blocks[1:])}</div>{footer}"


def make_article_blocks(seed: object) -> list[str]:
    return [
        generate_text((seed, "title"), 6),
        generate_text((seed, 1), 30),
        "A line that every article quotes.",
        generate_text((seed, 2), 30),
    ]


def test_removes_template_per_section_and_preserves_duplicate_articles(cluster_like):
    sections = [
        ("http://a.example/news", 30),
        ("https://A.example/shop", 2),
        ("//b.example/news", 3),
    ]
    url_site_pairs = [
        (f"{site}/{number}?ref=1", site)
        for site, count in sections
        for number in range(count)
    ]
    articles = [make_article_blocks(url) for url, _ in url_site_pairs]
    articles[11] = articles[12] = articles[13] = articles[10]
    articles[21] = [
        *articles[20][:3],
        generate_text("long", 200),
        generate_text("changed", 5),
    ]
    articles[20] = [*articles[21][:4], generate_text("original", 5)]
    pages = [
        (page_id, url, make_plain_page(site, articles[page_id]))
        for page_id, (url, site) in enumerate(url_site_pairs)
    ]
    result = extraction.extract_main_text(table(cluster_like, pages, PAGES_SCHEMA))
    assert sorted_rows(result, "page_id", "text") == list(
        enumerate(map("\n".join, articles))
    )


def test_removes_unmarked_comments_and_preserves_multi_section_article(spark):
    def make_page_row(page_id: int) -> tuple:
        title, first, _, second = make_article_blocks(page_id)
        sections = f"<section><p>{first}</section><div>Our partners</div><section><p>{second}</section>"
        comments = "".join(
            f"<div><p>{generate_text((page_id, commenter, 'says'), 15)}</div>"
            for commenter in range(9)
        )
        return (
            page_id,
            f"http://a.example/{page_id}",
            f"<h1>{title}</h1>By us<div>{sections}</div>You say{comments}",
        )

    result = extraction.extract_main_text(
        table(spark, [make_page_row(0), make_page_row(1)], PAGES_SCHEMA)
    )
    assert sorted_rows(result, "page_id", "text") == [
        (n, "\n".join(make_article_blocks(n)[:2] + make_article_blocks(n)[3:]))
        for n in (0, 1)
    ]


def test_article_tag_keeps_shared_paragraphs_and_drops_shared_widgets(spark):
    pages = [
        (
            n,
            f"http://a.example/{n}",
            f"<article><p>Same.<p>Own {n}.<div>Tell a friend</div>",
        )
        for n in (1, 2)
    ]
    result = extraction.extract_main_text(table(spark, pages, PAGES_SCHEMA))
    assert sorted_rows(result, "text", "shared_lines") == [
        ("Same.\nOwn 1.", 2),
        ("Same.\nOwn 2.", 2),
    ]


def test_handles_edge_case_pages_and_empty_input(spark):
    lines = [f"line {number}" for number in range(20_000)]
    pages = [
        (None, "http://alone.example/", "<p>nameless"),
        (1, None, "<p>no address"),
        (2, "http://a.example/null", None),
        (3, "not a url", ""),
        *[(4, "http://a.example/twice", "<p>menu<p>twice")] * 2,
        (5, "http://a.example/long", "<p>".join(["menu", *lines])),
    ]
    expected_texts = [
        "nameless",
        "no address",
        "",
        "",
        "twice",
        "twice",
        "\n".join(lines),
    ]
    result = extraction.extract_main_text(table(spark, pages, PAGES_SCHEMA))
    assert sorted_rows(result, "page_id", "url", "text") == [
        (*page[:2], text) for page, text in zip(pages, expected_texts)
    ]
    assert extraction.extract_main_text(table(spark, [], PAGES_SCHEMA)).count() == 0


def test_extracts_article_text_from_sample_pages(spark, sample_tables):
    expected = []
    for page_id, page in sorted_rows(
        queries.read_table(spark, sample_tables, "pages"), "page_id", "html"
    ):
        article_html = re.sub(
            "</?b>", "", page.partition("<article>")[2].partition("</article>")[0]
        )
        text = "\n".join(
            filter(
                None,
                (
                    " ".join(html.unescape(fragment).split())
                    for fragment in re.split("<[^>]*>", article_html)
                ),
            )
        )
        expected.append((page_id, text, len(text)))
    assert (
        sorted_rows(
            queries.main_texts(spark, sample_tables), "page_id", "text", "n_chars"
        )
        == expected
    )
