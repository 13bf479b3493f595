"""Tests for main text extraction. All pages and URLs are synthetic."""

from functools import cache

import pytest
from hypothesis import given
from hypothesis import strategies as st

from blotter.llm.alignment import find_lcs_positions
from blotter.llm.html_lines import LineRole, extract_lines
from blotter.llm.page_differencing import extract_main_text
from tests.compare import assert_same_rows

PAGE_SCHEMA = "page_id long, url string, html string"
sequences = st.lists(st.integers(0, 5), max_size=25)


def wrap_in_divs(*lines):
    return "".join(f"<div>{line}</div>" for line in lines)


def extract_texts(spark, pages, **options):
    pages_df = spark.createDataFrame(pages, PAGE_SCHEMA)
    return extract_main_text(pages_df, **options).select("page_id", "text")


@given(sequences, sequences)
def test_alignment_is_longest_common_subsequence(left, right):
    @cache
    def lcs_length(i, j):
        if not (i and j):
            return 0
        if left[i - 1] == right[j - 1]:
            return lcs_length(i - 1, j - 1) + 1
        return max(lcs_length(i - 1, j), lcs_length(i, j - 1))

    positions = find_lcs_positions(left, right)
    right_iter = iter(right)
    assert positions == sorted(set(positions)) and all(
        left[pos] in right_iter for pos in positions
    )
    assert len(positions) == lcs_length(len(left), len(right))


@pytest.mark.parametrize(
    ("markup", "lines"),
    [
        ("plain &amp; simple &lt;p&gt; 1 < 2 &#233;", ["plain & simple <p> 1 < 2 é"]),
        (
            "<P>one\n <b>bo</b>ld<br>two<p>three</P><ul><li>a<li>b</ul>",
            ["one bold", "two", "three", "a", "b"],
        ),
        (
            '<title>t</title><script>x="</p>"</script><style>p{}</style><!-- <p>c -->text',
            ["text"],
        ),
        (
            "<head><meta charset=x><body><p title='a>b'>text<p hidden>no<p>more<svg/>!",
            ["text", "more!"],
        ),
        (
            "<header>site</header><nav><ul><li>menu</nav><p>text<aside>side</aside><footer>f",
            ["text"],
        ),
        (
            '<div class="ad-slot">buy</div><div class="lead">text</div><form>name</form>',
            ["text"],
        ),
        (
            '<div class="has-sidebar"><p>text <span class="ad">buy</span>on</p></div>',
            ["text on"],
        ),
        (
            '<div><a href="/">Home</a> | <a href="/b">News</a></div><p>See <a>this</a>',
            ["See this"],
        ),
        (
            "<div>Hi</div><article><header><h1>Title</h1>by someone</header><p><b>text<br><p>more"
            '<section id="comments"><article><p>first!</article></section></article><p>Bye',
            ["Title", "text", "more"],
        ),
        ("<h1>Title</h1><article><p>text</p></article>", ["Title", "text"]),
        ("<form><main><p>text</p></main>search</form>", ["text"]),
        ("<article><p>text<!-- never closed <p>x", ["text"]),
        ('<p>text<a href="cut', ["text"]),
    ],
)
def test_explicit_markup_separates_content_from_boilerplate(markup, lines):
    assert [
        line.text for line in extract_lines(markup) if line.role != LineRole.FURNITURE
    ] == lines


@pytest.mark.parametrize("block_pages", [1, 7, 1024])
def test_removes_template_per_site_section(any_spark, block_pages):
    pages, expected = [], []
    for page_id in range(45):
        section = ("news", "shop", "wiki")[page_id % 3]
        content = [f"Title {page_id}", f"Text {page_id}"]
        markup = wrap_in_divs(
            "Our site",
            f"All of {section}",
            content[0],
            "Print this",
            content[1],
            "Imprint",
        )
        host = ("https://www.Site.example", "http://site.example:80")[page_id % 2]
        pages.append((page_id, f"{host}/{section}/{page_id}#top", markup))
        expected.append((page_id, "\n".join(content)))
    pages.append((99, "https://other.example/news/1", wrap_in_divs("Our site", "Text")))
    result_df = extract_texts(any_spark, pages, block_pages=block_pages)
    assert_same_rows(result_df, [*expected, (99, "Our site\nText")])


def test_preserves_shared_article_text_and_duplicate_pages(spark):
    def make_article(content):
        return f"<article><p>{content}</p><div>Tell a friend</div><p>A shared quote</p></article>"

    article_pages = [
        (n, f"http://a.example/{n}", make_article(f"Text {n}")) for n in range(3)
    ]
    duplicate_pages = [
        (n, f"http://b.example/{n}", wrap_in_divs("Menu", "Same" if n < 6 else "Own"))
        for n in (4, 5, 6)
    ]
    expected = [(n, f"Text {n}\nA shared quote") for n in range(3)]
    assert_same_rows(
        extract_texts(spark, article_pages + duplicate_pages),
        [*expected, (4, "Same"), (5, "Same"), (6, "Own")],
    )


def test_removes_template_from_duplicates_spanning_multiple_blocks(any_spark):
    def make_duplicate_page(page_id):
        ads = f"<aside>Advert {page_id}</aside>" * (page_id % 3)
        return (
            ads
            + "<nav>Home</nav>" * (1 - page_id % 2)
            + wrap_in_divs("Menu", "Same", "Imprint")
        )

    pages = [
        (n, f"http://a.example/1?utm={n // 2}", make_duplicate_page(n))
        for n in range(20)
    ]
    pages.append(
        (
            20,
            "http://a.example/2",
            "<nav>Home</nav>" + wrap_in_divs("Menu", "Own", "Imprint"),
        )
    )
    pages.append((21, "http://b.example/1", make_duplicate_page(0)))
    result_df = extract_main_text(
        any_spark.createDataFrame(pages, PAGE_SCHEMA), block_pages=7
    )
    expected = [(n, "Same", 3 - n % 2) for n in range(20)]
    assert_same_rows(
        result_df.select("page_id", "text", "n_template_lines"),
        [*expected, (20, "Own", 3), (21, "Menu\nSame\nImprint", 0)],
    )


@pytest.mark.parametrize("block_pages", [3, 1024])
def test_partner_search_skips_pages_with_superset_of_content(spark, block_pages):
    markups = [
        wrap_in_divs("Menu", "News", "Same", "Sport", f"Reply {n}") for n in range(81)
    ]
    markups[0], markups[80] = wrap_in_divs("Menu", "News", "First"), wrap_in_divs(
        "Menu", "Sport", "Last"
    )
    markups[40] = wrap_in_divs("Menu", "News", "Same", "Sport")
    pages = [
        (n, f"http://a.example/{n:02}", markup) for n, markup in enumerate(markups)
    ]
    result_df = extract_texts(spark, pages, block_pages=block_pages)
    assert_same_rows(result_df.filter("page_id = 40"), [(40, "News\nSame\nSport")])


def test_uses_configured_number_of_partners(spark):
    lines = [["Quote"] * (n < 5) + [f"Text {n}"] for n in range(6)]
    pages = [
        (n, f"http://a.example/{n}", wrap_in_divs("Menu", *content))
        for n, content in enumerate(lines)
    ]
    expected = [(n, "\n".join(content)) for n, content in enumerate(lines)]
    assert_same_rows(extract_texts(spark, pages, partners=5, block_pages=2), expected)


def test_returns_one_row_per_edge_case_page(spark):
    large_page_lines = [f"line {n} 🙂" for n in range(60_000)]
    pages = [
        (1, None, "<p>no address"),
        (2, "http://a.example/", None),
        (3, "http://a.example/", ""),
        (None, "::", "<p>no id"),
        (
            4,
            "http://c.example/1",
            "<b>" * 5000 + wrap_in_divs("Menu", *large_page_lines),
        ),
        *[(5, "http://c.example/2", wrap_in_divs("Menu", "twice"))] * 2,
    ]
    pages_df = spark.createDataFrame(pages, PAGE_SCHEMA).selectExpr(
        "*", "1 AS text", "2 AS id"
    )
    texts = [
        "no address",
        "",
        "",
        "no id",
        "\n".join(large_page_lines),
        "twice",
        "twice",
    ]
    expected = [(*page[:2], text, len(text)) for page, text in zip(pages, texts)]
    assert_same_rows(extract_main_text(pages_df).drop("n_template_lines"), expected)
    assert extract_main_text(pages_df.limit(0)).count() == 0
