"""Tests for main text extraction, using synthetic HTML pages."""

import html
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from marketvane.llm.corpus import read_table
from marketvane.llm.main_text import extract_main_text, extract_page_text
from marketvane.llm.plans import page_articles
from tests.llm.texts import assert_rows_preserved
from tests.rows import values

FIRST_PARAGRAPH = "The river rose overnight, and by morning the lower town was under water. Nobody was hurt."
SECOND_PARAGRAPH = "Engineers, who had warned of this for years, say the wall must be raised. Work begins."
BODY = f"<p>{FIRST_PARAGRAPH}</p><p>{SECOND_PARAGRAPH}</p>"
ARTICLE = f"{FIRST_PARAGRAPH}\n{SECOND_PARAGRAPH}"
COMMENT_TEXT = (
    "Well, I say, this is typical, is it not? Nobody listens, nobody cares, nobody acts! "
    * 5
)
LINKS = "".join(f'<li><a href="/{n}">Another story, number {n}.</a>' for n in range(30))


@pytest.mark.parametrize(
    "page",
    [
        f"<div class=a><ul>{LINKS}</ul></div><div class=b>{BODY}</div><div class=c>© Us, Ltd</div>",
        f"<header>{COMMENT_TEXT}</header><main>{BODY}</main><aside>{COMMENT_TEXT}</aside><footer>{COMMENT_TEXT}</footer>",
        f"<article>{BODY}<section id=readerComments><article>{COMMENT_TEXT}</article></section></article>",
        f'<div class="cookie-bar">{COMMENT_TEXT}</div><div>{BODY}<form><p>{COMMENT_TEXT}</form></div>',
        f"<div><p>{FIRST_PARAGRAPH}</p><div class=ad>Buy, buy!</div><ul>{LINKS}</ul><p>{SECOND_PARAGRAPH}</p></div>",
        f'<title>{COMMENT_TEXT}</title><script>a="</p>{COMMENT_TEXT}"</script><style>p{{}}</style><!--x-->{BODY}',
        f'<div><p hidden>{COMMENT_TEXT}</p><p style="display: none">{COMMENT_TEXT}</p>{BODY}</div>',
        f'<body class="has-sidebar"><form><div class="with-ads"><main>{BODY}</main></div></form>',
        f"<div><p><b>{FIRST_PARAGRAPH}<br><p>{SECOND_PARAGRAPH}</i></table>",
        f"<div class=x>Sign up today, it is free.</div><article>{BODY}</article>",
    ],
)
def test_extracts_only_article_text(page):
    assert extract_page_text(page) == ARTICLE


def test_smoothing_keeps_short_blocks_within_article():
    items = "".join(f"<li>item {n}" for n in range(9))
    page = f"<div><h1>Flood</h1><p>{FIRST_PARAGRAPH}<h2>Next</h2><ul>{items}</ul><p>{SECOND_PARAGRAPH}</div><div>End"
    item_texts = [f"item {n}" for n in range(9)]
    assert extract_page_text(page).split("\n") == [
        "Flood",
        FIRST_PARAGRAPH,
        "Next",
        *item_texts,
        SECOND_PARAGRAPH,
    ]


@pytest.mark.parametrize(
    "layout", ["<div>{}{}</div>", "<article>{}<section>{}</section></article>"]
)
def test_keeps_article_lists_and_tables_far_from_paragraphs(layout):
    appendix = (
        "<h2>Levels</h2><ol><li>north<li>south<li>west</ol>"
        "<table><tr><th>day<th>metres<tr><td>Monday<td>4</table>"
        f"<blockquote><p>Never again</p></blockquote><pre>gauge 7</pre><ul>{LINKS}</ul>"
    )
    blocks = "Levels,north,south,west,day,metres,Monday,4,Never again,gauge 7".split(
        ","
    )
    page = f"{layout.format(BODY, appendix)}<div><ul><li>Elsewhere</ul></div>"
    assert extract_page_text(page).split("\n") == [
        FIRST_PARAGRAPH,
        SECOND_PARAGRAPH,
        *blocks,
    ]


def test_excludes_non_article_cells_of_layout_table():
    page = f"<table><tr><td><ul><li>Home<li>Sport</ul><td>{BODY}<tr><td>All rights reserved</table>"
    assert extract_page_text(page) == ARTICLE


@pytest.mark.parametrize("wrapper", ["div", "main"])
def test_prefers_shorter_titled_article_over_unmarked_comments_and_notices(wrapper):
    comments = (
        f"<div class=q><div class=r>Anna</div><p>{COMMENT_TEXT[:170]}</p></div>" * 6
    )
    article = f"<div class=m><h1>Flood</h1><div class=n>{BODY}</div></div>"
    page = f"<div class=k>{COMMENT_TEXT[:250]}</div><{wrapper}>{article}<div class=o>{comments}</div>"
    assert extract_page_text(page) == f"Flood\n{ARTICLE}"


@pytest.mark.parametrize(
    "name", ["post has-comments", "post tag-social category-legal", "no-ads"]
)
def test_descriptive_css_class_does_not_mark_article_as_boilerplate(name):
    page = f'<div class="{name}">{BODY}</div><div class="has-border comments">{COMMENT_TEXT}</div>'
    assert extract_page_text(page) == ARTICLE


def test_keeps_code_with_syntax_highlighting_classes():
    code = '<pre>go() <span class="token comment"># twice</span></pre>'
    assert extract_page_text(f"<div>{BODY}{code}</div>") == f"{ARTICLE}\ngo() # twice"


def test_anchor_id_does_not_mark_heading_as_boilerplate():
    page = f'<div><p>{FIRST_PARAGRAPH}<h2 id="legal-questions">Legal questions</h2><p>{SECOND_PARAGRAPH}</div>'
    assert (
        extract_page_text(page)
        == f"{FIRST_PARAGRAPH}\nLegal questions\n{SECOND_PARAGRAPH}"
    )


def test_decodes_entities_once_and_collapses_whitespace():
    page = "<p>\n Fish&nbsp;&amp;\t<i>ch</i>ips<br>&#8364;3 &amp;lt; <a href=x>&lt;b&gt;</a> "
    assert (
        extract_page_text(f"{page}<br> <br>More</p>")
        == "Fish & chips €3 &lt; <b>\nMore"
    )


def test_handles_deeply_nested_and_long_pages():
    assert extract_page_text("<div>" * 20_000 + BODY) == ARTICLE
    assert extract_page_text(BODY * 5_000).count("\n") == 9_999


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.sampled_from(
            f"<p> </p> <h1> <li> <svg> <![x <a < > x, &#{'9' * 5000}".split()
        )
    )
)
def test_malformed_markup_does_not_raise(fragments):
    assert all(
        line == line.strip()
        for line in extract_page_text("".join(fragments)).split("\n")
    )


def test_sample_page_text_matches_article_element(spark, corpus_dir):
    pages_df = read_table(spark, corpus_dir, "pages").select("page_id", "html")
    rows = values(
        page_articles(spark, corpus_dir).join(pages_df, "page_id"), "html", "text"
    )
    assert len(rows) == pages_df.count()
    for page, text in rows:
        parts = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        )
        blocks = [" ".join(html.unescape(part).split()) for part in parts]
        assert text == "\n".join(filter(None, blocks))


def test_handles_edge_case_rows(odd_docs):
    pages_df = odd_docs.withColumn("html", odd_docs.text)
    result_df = extract_main_text(pages_df)
    assert_rows_preserved(pages_df, result_df, "text")
    for page, text, length in values(result_df, "html", "text", "n_chars"):
        assert text == " ".join((page or "").split()) and length == len(text)
