"""Tests for HTML main-text extraction. All sites and pages are synthetic."""

import html
import re

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from arenamart.llm.html_text import extract_main_text, main_text, induce_site_wrapper
from arenamart.llm.queries import page_texts
from arenamart.llm.tables import read_table
from arenamart.llm.wrapper import Slot
from tests.llm.support import generate_text, make_typed_df
from tests.support import assert_rows_equal

MARKUP_FRAGMENTS = [
    *"< > </ div p a h1 td article <!-- = ' x & script <div> </div> <p> <h1> <article>".split(),
    " ",
]
COOKIE_NOTICE = "We store a small file on your device to remember you."


def generate_line(seed: int, num_words: int) -> str:
    return " ".join(generate_text(seed, num_words).split())


def generate_article(seed: int) -> list[str]:
    return [
        generate_line(100 * seed, 5),
        *(generate_line(100 * seed + i, 40) for i in range(1, 3 + seed % 4)),
    ]


def unmarked_page(seed: int) -> str:
    """Build a page without semantic markup, whose boilerplate is only detectable by comparing it with other pages."""
    headline, *paragraphs = generate_article(seed)
    banner = '<div class="x0">Sale ends soon</div>' * (seed % 2)
    return f"""<html><body><div class="x1">The Daily Example</div>{banner}<div><p>{COOKIE_NOTICE}</p></div>
        <div class="x2"><div class="x3"><h1>{headline}</h1><div>Print this page</div>
        <div class="x4">{"".join(f"<p>{text}" for text in paragraphs)}<p>Thank you for reading.</div></div>
        <div class="x5"><p>{generate_line(-seed - 5000, 15)}</p></div></div><div class="x6">Imprint</div></body></html>"""


@pytest.mark.parametrize(
    ("page", "expected"),
    [
        ("", ""),
        ("plain  text, 1 < 2", "plain text, 1 < 2"),
        (
            "<p>a &amp;lt; b&nbsp;&#233;&#x41;\n c<p>un<b>bro</b>ken<br>next",
            "a &lt; b éA c\nunbroken\nnext",
        ),
        (
            '<title>t</title><script>x="</p>"</script><style>p{}</style><!-- <p>no --><P title="a>b">yes',
            "yes",
        ),
        (
            "<nav>menu</nav><main><p>a <span class=ad>buy</span>b<aside>side</aside><form>q</form></main>out",
            "a b",
        ),
        (
            "<article><header><h1>Head</h1>by me</header><p>body<div id='comments'><p>hi</div></article>",
            "Head\nbody",
        ),
        (
            "<article>teaser</article><article><h1>Head</h1><ul><li>one<li>two</ul></article>",
            "Head\none\ntwo",
        ),
        (
            "<article><p>see <a href=x>this</a> page</p><ul><li><a href=y>more</a></ul></article>",
            "see this page",
        ),
        (
            "<form><div class=menu>m</div><div><h1>Head</h1><p>the whole page</div></form>",
            "Head\nthe whole page",
        ),
        (
            "<p hidden>no<p>yes</span></div><div style='display: none'><p>no</div>",
            "yes",
        ),
        ("<article><table><tr><td>a<td>b<tr><td>c</table>d</article>", "a\nb\nc\nd"),
        (
            "<div class=ad3f9><header><h1>Head</h1></header><p>body</div><div class=topAd2>buy</div>",
            "Head\nbody",
        ),
        (
            "<div class=a><h1>Head</h1><p>short body</div><div class=b>a reader's long remark</div>",
            "Head\nshort body",
        ),
        ("<p>cut off <a href='x", "cut off"),
    ],
)
def test_extracts_main_text_without_site_wrapper(page, expected):
    assert main_text(page) == expected


def test_handles_deep_nesting_many_siblings_and_oversized_entities():
    assert main_text("<div>" * 5_000 + "deep") == "deep"
    assert main_text("<div>wide</div>" * 3_000).split() == ["wide"] * 3_000
    assert main_text("a&#" + "9" * 5_000 + ";b") == "a�b"
    assert (
        Slot.from_json(induce_site_wrapper(["<div>" * 5_000]).to_json()).label == "html"
    )


@settings(deadline=None)
@given(st.lists(st.lists(st.sampled_from(MARKUP_FRAGMENTS)).map("".join), min_size=1))
def test_arbitrary_markup_yields_whitespace_normalized_blocks(pages):
    for page in pages:
        text = main_text(page, induce_site_wrapper(pages))
        assert not text or all(
            block and block == " ".join(block.split()) for block in text.split("\n")
        )


def test_wrapper_removes_boilerplate_from_unseen_pages():
    wrapper = Slot.from_json(
        induce_site_wrapper(map(unmarked_page, range(1, 9))).to_json()
    )
    for seed in range(20, 26):
        assert main_text(unmarked_page(seed), wrapper) == "\n".join(
            generate_article(seed)
        )


def test_extracts_articles_when_every_page_has_a_different_layout():
    def make_page(seed: int) -> str:
        headline, *paragraphs = generate_article(seed)
        return f"<div class=a{seed}><h1>{headline}</h1><p>{'<p>'.join(paragraphs)}</div><div>{generate_line(-seed, 9)}</div>"

    wrapper = induce_site_wrapper(map(make_page, range(1, 9)))
    assert [main_text(make_page(seed), wrapper) for seed in (1, 20)] == [
        "\n".join(generate_article(seed)) for seed in (1, 20)
    ]


def test_near_duplicates_and_common_lines_are_not_treated_as_boilerplate():
    def make_page(blocks: list[str]) -> str:
        return f"<article><h1>{blocks[0]}</h1>{''.join(f'<p>{text}</p>' for text in blocks[1:])}</article>"

    articles = [[*generate_article(1), f"update {i}"] for i in range(12)]
    articles += [
        [*generate_article(seed), "A line that many articles have."]
        for seed in range(2, 5)
    ]
    wrapper = induce_site_wrapper(map(make_page, articles))
    assert [main_text(make_page(blocks), wrapper) for blocks in articles] == [
        "\n".join(blocks) for blocks in articles
    ]


def test_induces_wrapper_per_host_and_handles_edge_cases(spark):
    cases = [
        (
            i,
            f"https://News.example.com/{i}",
            unmarked_page(i),
            "\n".join(generate_article(i)),
        )
        for i in range(1, 60)
    ]
    cases += [
        (70, "http://other.example.com", f"<p>{COOKIE_NOTICE}", COOKIE_NOTICE),
        (71, "http://news.example.com", None, ""),
    ]
    cases += [(None, None, "<p>no host", "no host"), (72, "no url", "", ""), cases[0]]
    pages = make_typed_df(
        spark,
        [case[:3] for case in cases],
        page_id=pa.int64(),
        url=pa.string(),
        html=pa.string(),
    )
    pages = pages.withColumns({name: lit(name) for name in ("host", "text", "wrapper")})
    assert_rows_equal(
        extract_main_text(pages),
        [(page_id, url, text) for page_id, url, _, text in cases],
    )
    assert extract_main_text(pages.limit(0)).isEmpty()


def assert_articles(spark, pages: list[tuple[str, int, str]], **extract_kwargs) -> None:
    """Assert that each (host, article seed, HTML) page extracts to the article generated from its seed."""
    rows = [
        (seed, f"https://{host}.example.com/{i}", page_html)
        for i, (host, seed, page_html) in enumerate(pages)
    ]
    pages_df = make_typed_df(
        spark, rows, page_id=pa.int64(), url=pa.string(), html=pa.string()
    )
    assert_rows_equal(
        extract_main_text(pages_df, **extract_kwargs),
        [(seed, url, "\n".join(generate_article(seed))) for seed, url, _ in rows],
    )


def make_article_html(seed: int, trailing_html: str = "") -> str:
    headline, *paragraphs = generate_article(seed)
    return f"<article><h1>{headline}</h1><p>{'<p>'.join(paragraphs)}</p>{trailing_html}</article>"


def test_removes_boilerplate_from_rare_layouts_and_duplicate_heavy_hosts(spark):
    def make_page(seed: int) -> str:
        rare_layouts = make_article_html(
            seed, "<div>Print this page</div>"
        ), "<div></div>" + make_article_html(seed, COOKIE_NOTICE)
        return rare_layouts[seed % 50] if seed % 50 < 2 else make_article_html(seed)

    pages = [("layouts", seed, make_page(seed)) for seed in range(1, 301)]
    pages += [
        ("copies", seed, unmarked_page(seed)) for seed in [1] * 500 + [2, 3, 4, 5, 6]
    ]
    assert_articles(spark, pages)
    assert_articles(spark, pages, example_pages=1)


def test_wrapper_matches_article_and_notice_after_many_siblings(spark):
    def make_page(seed: int, num_classes: int) -> str:
        texts = [generate_line(-seed, 8), *[""] * (59 + seed)]
        leading_divs = "".join(
            f"<div class=x{i % num_classes}>{text}</div>"
            for i, text in enumerate(texts)
        )
        inner_divs = "".join(
            f"<div class=y{i % num_classes}></div>" for i in range(60 + seed)
        )
        return leading_divs + make_article_html(
            seed, f"{inner_divs}<div class=y0>{COOKIE_NOTICE}</div>"
        )

    assert_articles(
        spark,
        [
            (f"w{num_classes}", seed, make_page(seed, num_classes))
            for num_classes in (1, 2, 99)
            for seed in range(1, 9)
        ],
    )


def test_preserves_repeated_cell_values_in_long_tables():
    cells = [["yes"] * (30 + seed) + ["no"] * (40 - seed) for seed in range(9)]
    pages = [
        make_article_html(seed, f"<table><td>{'<td>'.join(cells[seed])}</table>")
        for seed in range(9)
    ]
    assert main_text(pages[1], induce_site_wrapper(pages)) == "\n".join(
        generate_article(1) + cells[1]
    )


def test_extracts_articles_from_sample_data(spark, small_dir):
    def get_article_text(page: str) -> str:
        blocks = re.split(
            r"<[^>]*>", page.partition("<article>")[2].partition("</article>")[0]
        )
        return "\n".join(
            filter(None, (" ".join(html.unescape(block).split()) for block in blocks))
        )

    pages = read_table(spark, small_dir, "pages").collect()
    expected = [
        (
            page.page_id,
            page.url,
            get_article_text(page.html),
            len(get_article_text(page.html)),
        )
        for page in pages
    ]
    assert_rows_equal(page_texts(spark, small_dir), expected)
