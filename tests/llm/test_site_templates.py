"""Tests for main text extraction and site template removal. All pages are synthetic."""

import html
import re

import pytest

from meterwatch.llm import queries
from meterwatch.llm.html_blocks import ParsedPage
from meterwatch.llm.site_templates import extract_main_text, learn_templates

PAGES_SCHEMA = "url string, html string, host string, template int"


@pytest.mark.parametrize(
    ("markup", "text"),
    [
        ("plain &amp; 1 < 2", "plain & 1 < 2"),
        (
            "<P>one\n  t<b>wo<p>&#x33; &lt;p&gt;<br>four</div>five",
            "one two\n3 <p>\nfour\nfive",
        ),
        ('<title>t</title><script>"</p>"</script><!-- <p>c --><p title="a>b">x', "x"),
        (
            "<header>site</header><article><header><h1>head</h1></header>x</article>y",
            "head\nx",
        ),
        (
            "<article>x<article>reply</article><div id='userComments'>y</div></article>",
            "x",
        ),
        (
            "<div class='has-sidebar'><p>x <span class=ad>buy</span> y<aside>z</aside></div>",
            "x y",
        ),
        ("<form><nav>n</nav><main>x<form>y</form><p hidden>z</main></form>", "x"),
        (
            "<form id=page><div>Search</div><article><p>x<form><p>y</form></article>z</form>",
            "x",
        ),
        (
            "<form><article>x</article><div class=comments><article>y</article></div></form>",
            "x",
        ),
        ("<p>x<form><div>Your name <input></div></form>", "x"),
        (
            "<div><a>Home</a> | <a>News</a></div><p>see <a>this</a> page",
            "see this page",
        ),
        (
            "<article><ul><li class=ad>a<li><a>b</a></ul><table><tr><td>c<td>d",
            "b\nc\nd",
        ),
        ("<![odd[x]]><p>a<svg/>b<!-- never closed <p>c", "ab"),
        ("<nav>only a menu</nav>", ""),
    ],
)
def test_main_text_splits_blocks_and_strips_boilerplate(markup, text):
    assert ParsedPage(markup).main_text()[0] == text


def test_pathological_markup_is_fully_parsed():
    assert (
        ParsedPage("<div><b>x" * 20_000 + "</i>" * 20_000).main_text()[0].count("x")
        == 20_000
    )
    assert (
        ParsedPage(f"a&#{'9' * 5000};" + "<a b='" * 20_001).main_text()[0] == "a\ufffd"
    )


@pytest.mark.parametrize("broadcast_rows", [0, 1000])
def test_removes_unmarked_templates_and_preserves_content(
    table, set_limits, broadcast_rows
):
    set_limits(broadcastRows=broadcast_rows)

    def make_page(number: int, body: str) -> str:
        return f"<div class=c{number}>Welcome<p>to us</div><div>{body}</div><div>Since 1999</div>"

    format_full_text = "Welcome\nto us\n{}\nSince 1999".format
    expected = [
        (None, make_page(0, "no host"), format_full_text("no host")),
        ("http://a.org/none", None, ""),
    ]
    long_text = " ".join(["alone"] * 50_000)
    expected += [
        ("http://lone.org/", make_page(0, long_text), format_full_text(long_text))
    ]
    expected += [
        ("http://copies.org/", make_page(0, "same"), format_full_text("same"))
    ] * 9
    for n in range(10):
        paragraphs = [f"story {n}", "a saying"][: 1 + (n < 3)]
        expected.append(
            (
                f"http://A.org/{n}",
                make_page(n, "<p>".join(paragraphs)),
                "\n".join(paragraphs),
            )
        )
        paragraphs = [f"post {n}", "a motto"][: 1 + (n < 6)]
        article = f"<article><p>{'<p>'.join(paragraphs)}<div>Follow us</div></article>"
        expected.append((f"http://b.org/{n}", article, "\n".join(paragraphs)))

    pages = table([(*row, 1) for row in expected], PAGES_SCHEMA)
    rows = extract_main_text(pages, learn_templates(pages)).collect()
    assert len(rows) == len(expected)
    assert [row.text for row in rows] == [row.host for row in rows]
    assert {row.template_blocks for row in rows if "A.org" in str(row.url)} == {3}


@pytest.mark.parametrize("broadcast_rows", [0, 10_000])
def test_removes_per_section_templates_on_large_host(table, set_limits, broadcast_rows):
    set_limits(broadcastRows=broadcast_rows)

    def make_page(section: int, body: str) -> str:
        return (
            f"<div>Topics of {section}</div><div>{body}</div><div>Desk {section}</div>"
        )

    format_full_text = "Topics of {0}\n{1}\nDesk {0}".format
    expected = [
        (
            "http://other.org/",
            make_page(0, "story 0.0"),
            format_full_text(0, "story 0.0"),
            0,
        )
    ]
    expected += [
        ("http://big.org/copy", make_page(9, "same"), format_full_text(9, "same"), 0)
    ] * 30
    for section, page_count in enumerate([90, 80, 70, 60, 20, 19]):
        for n in range(page_count):
            story = f"story {section}.{n}"
            result = (
                (story, 2)
                if page_count >= 20
                else (format_full_text(section, story), 0)
            )
            expected.append(
                (f"http://big.org/{section}/{n}", make_page(section, story), *result)
            )
    for n in range(50):
        article = f"<article><p>post {n}<p>a motto</article>"
        expected.append(("http://big.org/posts", article, f"post {n}\na motto", 0))

    pages = table(expected, PAGES_SCHEMA)
    rows = extract_main_text(pages, learn_templates(pages)).collect()
    actual = [(row.url, row.html, row.text, row.template_blocks) for row in rows]
    assert sorted(actual) == sorted(expected)


def test_empty_input_returns_no_rows(table):
    empty_df = table([], PAGES_SCHEMA)
    assert extract_main_text(empty_df, learn_templates(empty_df)).collect() == []


def test_extracts_article_text_from_sample_pages(spark, larger_dir):
    actual = {
        row.page_id: row for row in queries.page_texts(spark, larger_dir).collect()
    }
    for page in spark.read.parquet(f"{larger_dir}/pages.parquet").collect():
        article = re.search("<article>(.*)</article>", page.html, re.DOTALL)[1]
        blocks = (
            " ".join(html.unescape(fragment).split())
            for fragment in re.split("<[^>]*>", article)
        )
        text = "\n".join(filter(None, blocks))
        assert (actual[page.page_id].text, actual[page.page_id].n_chars) == (
            text,
            len(text),
        )
