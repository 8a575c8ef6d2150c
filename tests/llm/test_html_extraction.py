"""Tests for main-text extraction across page layouts. All pages are synthetic."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.samples import generate_junk, generate_prose
from tests.support import assert_rows
from tillhouse.llm.html_extraction import extract_main_text, extract_page_text

FIRST, SECOND, OTHER = (" ".join(generate_prose(n, 80).split()) for n in range(3))
MENU_HTML = '<ul><li><a href="/">Home</a><li><a href="/news">News</a></ul>'
ARTICLE_HTML = f"<h1>Headline</h1><p>{FIRST}</p><p>Short.</p><h2>Next</h2><p>{SECOND}</p><p>The end.</p>"
ARTICLE_TEXT = "\n".join(["Headline", FIRST, "Short.", "Next", SECOND, "The end."])
KEYWORDS = " ".join(f"keyword{n}" for n in range(40))


@pytest.mark.parametrize(
    "layout",
    [
        "{story}",
        "<header><h1>Site</h1></header><nav>{menu}</nav><article>{story}</article>"
        "<aside><p>{other}</p></aside><footer>{other}</footer>",
        "<div>{menu}</div><div>Buy now</div><div>{story}</div><div>{keywords}</div><div>© Us</div>",
        '<div class="cookie-banner"><p>{other}</p></div><div class="page has-sidebar">{story}'
        '<div id="commentList"><p>{other}</p></div></div><form><p>{other}</p></form>',
        "<main><article>{story}</article><section><p>{other}</p></section></main>",
        '<article>{story}<section class="comments"><article><p>{other}</article></section>',
        "<div>{menu}</div><div>{story}</div><div><a href=u>A reader</a><p>{other}</p></div>",
        "<div><p>{other}</p></div><div>{menu}</div><div>{story}</div>",
        "<table><tr><td>{menu}<td>{story}<td>Offers</table>",
        "<form><div>{menu}</div><article>{story}</article></form>",
        "<div>{story}</div><div>{menu}</div><article><p>A teaser.</p></article>",
        '<title>T</title><script>a = "</p>{other}"</script><style>p {{}}</style>{story}'
        '<!-- {other} --><p hidden>{other}</p><p style="display: none">{other}</p>',
    ],
)
def test_extracts_article_across_layouts(layout):
    page = layout.format(
        story=ARTICLE_HTML, menu=MENU_HTML, other=OTHER, keywords=KEYWORDS
    )
    assert extract_page_text(page) == ARTICLE_TEXT


def test_short_block_inherits_label_from_neighbours():
    short_block = "<div>In between</div>"
    page = f"{MENU_HTML}{short_block}{MENU_HTML}<p>{FIRST}</p>{short_block}<p>{SECOND}</p>{MENU_HTML}{short_block}"
    assert extract_page_text(page) == f"{FIRST}\nIn between\n{SECOND}"


def test_drops_ads_and_link_lists_from_article_but_keeps_non_prose_paragraphs():
    junk_text = " ".join(generate_junk(1, 90).split())
    page = f'<article><p>{junk_text}<div class="ad">Buy</div><p>See <a href="/x">this</a> too.{MENU_HTML}'
    assert extract_page_text(page) == f"{junk_text}\nSee this too."


def test_handles_entities_whitespace_and_line_breaks():
    page = (
        "<article><p> a &amp;amp; b&nbsp;&#233;\n\t<b>c</b>d<br>e <br> <br>f &lt;p&gt;"
    )
    assert extract_page_text(page) == "a &amp; b é cd e\nf <p>"


@settings(deadline=None)
@given(
    st.lists(
        st.sampled_from([*"<>/&#;![]-'\"= \0a1", "<p>", "</p>", "<a href", "<li>"])
    )
)
def test_tolerates_malformed_html(fragments):
    text = extract_page_text("<article>" + "".join(fragments))
    assert all(line == " ".join(line.split()) for line in text.split("\n"))


def test_returns_one_row_per_edge_case_page(spark):
    deeply_nested_html = "<article>" + "<div><b>" * 20_000 + "<p>far down"
    oversized_entity_html = f"<p>a &#{'9' * 5_000}; b"
    rows = [
        (1, None, ""),
        (2, "", ""),
        (None, MENU_HTML, ""),
        (3, deeply_nested_html, "far down"),
    ]
    rows += [(4, ARTICLE_HTML * 500, "\n".join([ARTICLE_TEXT] * 500))] * 2 + [
        (5, oversized_entity_html, "a � b")
    ]
    schema = "page_id bigint, html string, text string, n_chars string"
    pages_df = spark.createDataFrame(
        [(page_id, html, "extra", "extra") for page_id, html, _ in rows], schema
    )
    assert_rows(
        extract_main_text(pages_df),
        [(page_id, text, len(text)) for page_id, _, text in rows],
    )
    assert extract_main_text(pages_df.limit(0)).isEmpty()
