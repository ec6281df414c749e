"""Tests for main text extraction from HTML pages. All sites, adverts and comments are synthetic."""

import html
import random
import re
from functools import cache

import pytest

from starloom.llm.extraction import (
    longest_common_subsequence,
    extract_main_text,
    page_texts,
)
from starloom.llm.markup import FURNITURE, parse_page_lines
from starloom.llm.tables import read_pages
from tests.llm.corpus import LONG_TEXT, generate_text, table, write_corpus


def make_paragraphs(seed):
    return [" ".join(generate_text(f"{seed} {part}", 30).split()) for part in range(3)]


def make_non_semantic_page(*lines):
    """Build a page of plain divs, with no semantic markup to separate content from boilerplate."""
    return "<body>" + "".join(f"<div>{line}</div>" for line in lines)


def extract_texts_by_page(spark, pages):
    return dict(
        extract_main_text(table(spark, "pages", pages))
        .select("page_id", "text")
        .collect()
    )


@pytest.mark.parametrize(
    ("page", "lines"),
    [
        (
            "<title>t</title><script>a='</p>x'</script><style>p{}</style><!-- <p>x --><P>one",
            ["one"],
        ),
        (
            "<p> a\n\t<b>b</b>c<br>d &amp;lt; &#233;&copy;<p>1 < 2 > 0",
            ["a bc d &lt; é©", "1 < 2 > 0"],
        ),
        (
            '<p title="a > b">one</span></p></div><li>two<li class="ad">x<li>three<img alt=x',
            ["one", "two", "three"],
        ),
        (
            "<header>x</header><nav>x</nav><p>one<aside>x</aside><form>x</form><footer>x",
            ["one"],
        ),
        (
            '<div id="cookie-notice"><p>x</div><p hidden>x<p style="display: none">x<p class="shadow">one',
            ["one"],
        ),
        (
            '<div role="navigation">x</div><p><a href="/">x</a> | <a>y</a><p>see <a>this</a>',
            ["see this"],
        ),
        (
            '<form class="with-sidebar"><h1>one</h1><p>two two<div class="comments">x</div></form>',
            ["one", "two two"],
        ),
        (
            "<div>x</div><div><h1>one</h1><p>two two</p></div><div>x</div>",
            ["one", "two two"],
        ),
        (
            "<p>x<article><header><h1>one</h1></header><p>two<article>x</article></article><article>x",
            ["one", "two"],
        ),
        (
            "<h1>one</h1><div>x</div><article><p>two two two</p></article>",
            ["one", "two two two"],
        ),
        ("<div>" * 50_000 + "deep<script>never closed", ["deep"]),
        ("no markup", ["no markup"]),
        (None, []),
    ],
    ids=range(13),
)
def test_parser_labels_boilerplate_from_markup(page, lines):
    assert [
        line for line, role in zip(*parse_page_lines(page)) if role != FURNITURE
    ] == lines


def test_longest_common_subsequence_matches_recursive_reference():
    @cache
    def lcs_length(a, b):
        if not a or not b:
            return 0
        return (
            1 + lcs_length(a[1:], b[1:])
            if a[0] == b[0]
            else max(lcs_length(a[1:], b), lcs_length(a, b[1:]))
        )

    rng = random.Random(1)
    for _ in range(300):
        left, right = (
            tuple(rng.choices(range(5), k=rng.randrange(12))) for _ in range(2)
        )
        indices, right_iter = longest_common_subsequence(left, right), iter(right)
        assert indices == sorted(set(indices)) and all(
            left[index] in right_iter for index in indices
        )
        assert len(indices) == lcs_length(left, right)


def test_diffing_removes_section_templates_across_blocks(spark):
    def make_page_row(page_id):
        section, (first, *rest) = page_id // 2, make_paragraphs(page_id)
        lines = ["Our site", f"Section {section}", first, "Buy now", *rest, "Imprint"]
        return (
            page_id,
            f"http://big.example/{section}/{page_id}",
            make_non_semantic_page(*lines),
        )

    pages = [
        (-1, "http://a.example/", make_non_semantic_page("Our site", "Alone")),
        *map(make_page_row, range(600)),
    ]
    expected = {
        page_id: "\n\n".join(make_paragraphs(page_id)) for page_id in range(600)
    }
    assert extract_texts_by_page(spark, pages) == expected | {-1: "Our site\n\nAlone"}


def test_diffing_skips_duplicates_but_compares_template_heavy_pages(spark):
    duplicates = [
        (
            page_id,
            f"http://a.example/{page_id}",
            make_non_semantic_page("Menu", *make_paragraphs(page_id // 2)),
        )
        for page_id in range(3)
    ]
    whitespace_variants = [
        (
            page_id,
            "http://b.example/",
            make_non_semantic_page("Menu", *make_paragraphs(0)) + " " * page_id,
        )
        for page_id in (3, 4)
    ]
    template_heavy = [
        (
            page_id,
            f"http://c.example/{page_id}",
            make_non_semantic_page(*make_paragraphs(0), f"Note {page_id}"),
        )
        for page_id in (5, 6)
    ]
    texts = extract_texts_by_page(
        spark, duplicates + whitespace_variants + template_heavy
    )
    assert [texts[page_id] for page_id in range(3)] == [
        "\n\n".join(make_paragraphs(page_id // 2)) for page_id in range(3)
    ]
    assert texts[3] == texts[4] == "\n\n".join(["Menu", *make_paragraphs(0)])
    assert (texts[5], texts[6]) == ("Note 5", "Note 6")


def test_repeated_fetches_are_diffed_against_a_different_article(spark):
    def generate_site_cases(host, n_fetches, path_template, extra_line, expect_extra):
        for fetch in range(n_fetches):
            page = make_non_semantic_page(
                "Menu", *make_paragraphs(0), extra_line.format(fetch), "Imprint"
            )
            yield f"http://{host}.example/{path_template.format(fetch)}", page, [
                *make_paragraphs(0),
                *[extra_line.format(fetch)] * expect_extra,
            ]
        yield f"http://{host}.example/m", make_non_semantic_page(
            "Menu", *make_paragraphs(1), "Imprint"
        ), make_paragraphs(1)

    cases = [
        *generate_site_cases(
            "stamps", 20, "a?visit={}", "Fetched at {}", expect_extra=True
        ),
        *generate_site_cases(
            "adverts", 20, "z?visit={}", "<aside>Advert {}</aside>", expect_extra=False
        ),
        *generate_site_cases("before", 600, "a/{}", "Fetched at {}", expect_extra=True),
        *generate_site_cases(
            "behind", 600, "z?visit={}", "Fetched at {}", expect_extra=True
        ),
    ]
    texts = extract_texts_by_page(
        spark, [(page_id, url, page) for page_id, (url, page, _) in enumerate(cases)]
    )
    assert (
        sum(
            texts[page_id] != "\n\n".join(lines)
            for page_id, (*_, lines) in enumerate(cases)
        )
        == 0
    )


def test_fetches_of_longer_revision_do_not_prevent_template_removal(spark):
    def make_lines(page_id):
        return [
            *make_paragraphs(0),
            *make_paragraphs("update") * (page_id % 2),
            f"Fetched at {page_id}",
        ]

    pages = [
        (
            page_id,
            f"http://a.example/a?visit={page_id}",
            make_non_semantic_page("Menu", *make_lines(page_id)),
        )
        for page_id in range(80)
    ]
    texts = extract_texts_by_page(
        spark,
        [
            *pages,
            (
                80,
                "http://a.example/b",
                make_non_semantic_page("Menu", *make_paragraphs(1)),
            ),
        ],
    )
    assert all(
        texts[page_id] == "\n\n".join(make_lines(page_id))
        for page_id in range(0, 80, 2)
    )


def test_repeated_fetches_count_once_in_template_detection(spark):
    def make_lines(page_id):
        return [
            *make_paragraphs(min(page_id, 4)),
            *["A famous quote."] * (page_id >= 3),
            f"Fetched at {page_id}",
        ]

    articles = [
        "<article><p>" + "<p>".join([*make_lines(page_id), "Like us"])
        for page_id in range(24)
    ]
    paths = ["a", "b", "c", "news/1", *["news/2"] * 20]
    pages = [
        (page_id, f"http://a.example/{paths[page_id]}", article)
        for page_id, article in enumerate(articles)
    ]
    assert extract_texts_by_page(spark, pages) == {
        page_id: "\n\n".join(make_lines(page_id)) for page_id in range(24)
    }


def test_short_page_aligns_with_entire_long_page_and_keeps_headline(spark):
    def make_page(headline, link, *blocks):
        return make_non_semantic_page(
            make_paragraphs("site")[0],
            f"<h1>{headline}</h1><p>{'<p>'.join(blocks)}",
            f"<a>{link}</a>",
            "Imprint",
        )

    short_page = make_page("Brief", "Long", "Short.")
    long_page = make_page("Long", "Brief", *make_paragraphs(1))
    texts = extract_texts_by_page(
        spark,
        [(1, "http://a.example/1", short_page), (2, "http://a.example/2", long_page)],
    )
    assert texts == {
        1: "Brief\n\nShort.",
        2: "\n\n".join(["Long", *make_paragraphs(1)]),
    }


def test_removes_article_line_shared_by_all_neighbours_but_keeps_quote(spark):
    def make_lines(page_id):
        return [*make_paragraphs(page_id), *["A famous quote."] * (page_id < 4)]

    articles = [
        "<article><p>" + "<p>".join([*make_lines(page_id), "Like us"])
        for page_id in range(6)
    ]
    pages = [
        (page_id, f"http://a.example/{page_id}", article)
        for page_id, article in enumerate(articles)
    ]
    assert extract_texts_by_page(spark, pages) == {
        page_id: "\n\n".join(make_lines(page_id)) for page_id in range(6)
    }


def test_handles_duplicate_null_and_malformed_rows(
    spark, tmp_path, results_of, no_broadcast
):
    long_lines = LONG_TEXT.split("\n")
    rows = [
        *[(1, "http://a.example/1", make_non_semantic_page("Menu", "One"))] * 2,
        (None, "http://a.example/2", make_non_semantic_page("Menu", *long_lines)),
        (2, None, make_non_semantic_page("Menu", "\U0001d400")),
        (3, "no host", make_non_semantic_page("Menu", "Three")),
        (4, "http://a.example/11", None),
        (5, "http://a.example/12", ""),
    ]
    pages = read_pages(spark, write_corpus(tmp_path, pages=rows))
    actual = results_of(pages, extract_main_text(pages))
    expected = {
        1: "One",
        None: "\n\n".join(long_lines),
        2: "Menu\n\n\U0001d400",
        3: "Menu\n\nThree",
        4: "",
        5: "",
    }
    assert all(
        (row.text, row.n_chars) == (expected[row.page_id], len(expected[row.page_id]))
        for row in actual
    )


def test_extracts_exact_article_text_from_crawled_pages(spark, medium_dir):
    def extract_article_text(page):
        blocks = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        )
        return "\n\n".join(
            " ".join(html.unescape(block).split()) for block in blocks if block.strip()
        )

    expected = {
        row.page_id: extract_article_text(row.html)
        for row in read_pages(spark, medium_dir).collect()
    }
    assert (
        dict(page_texts(spark, medium_dir).select("page_id", "text").collect())
        == expected
    )
