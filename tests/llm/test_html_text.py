"""Tests for HTML main text extraction. All pages here, including malformed ones, are synthetic."""

import html
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm import corpora
from tillscope.llm import queries
from tillscope.llm.html_text import (
    BAD,
    GOOD,
    NEAR_GOOD,
    SHORT,
    extract_main_text,
    propagate_labels,
    main_text,
)
from tillscope.sources.dataset import read_table
from tillscope.support.frames import create_small_dataframe

FIRST_PARAGRAPH = " ".join(
    ["The ferry is the only way to reach the island in the winter."] * 4
)
SECOND_PARAGRAPH = " ".join(
    ["It was built by the people of the village and it has not failed them."] * 4
)
UNRELATED_PARAGRAPH = " ".join(
    ["This is not a part of the story that the page was made to tell."] * 4
)
LINKS = "<ul>" + "<li><a href='/'>Somewhere else</a>" * 4 + "</ul>"
KEYWORDS = "<div>" + "ferry island winter tickets timetable " * 8 + "</div>"

BOILERPLATE = [
    *(
        f"<{tag}><p>{UNRELATED_PARAGRAPH}</{tag}>"
        for tag in "nav aside footer form noscript template".split()
    ),
    *(
        f"<div class='{name}'><p>{UNRELATED_PARAGRAPH}</div>"
        for name in ["ad", "cookie-notice", "leftSidebar"]
    ),
    f"<section id=comments><h2>Replies</h2><article><p>{UNRELATED_PARAGRAPH}</article></section>",
    f"<p hidden>{UNRELATED_PARAGRAPH}</p><div style='display: none'>{UNRELATED_PARAGRAPH}</div><!-- <p>{UNRELATED_PARAGRAPH} -->",
    f"<script>let a = '</p>{UNRELATED_PARAGRAPH}';</script><style>p {{ color: red }}</style>",
    LINKS,
]


@pytest.mark.parametrize("furniture", BOILERPLATE, ids=lambda markup: markup[:24])
@pytest.mark.parametrize("wrapper", ["article", "div"])
def test_removes_boilerplate_around_and_within_main_text(furniture, wrapper):
    body = f"<h1>Title</h1><p>{FIRST_PARAGRAPH}</p>{furniture}<p>{SECOND_PARAGRAPH}</p>"
    page = f"<title>Tab</title><header>{UNRELATED_PARAGRAPH}</header>{furniture}<{wrapper}>{body}</{wrapper}>"
    assert (
        extract_main_text(page + furniture)
        == f"Title\n\n{FIRST_PARAGRAPH}\n\n{SECOND_PARAGRAPH}"
    )


LAYOUTS = [
    "<form><nav>{other}</nav><article>{title}{text}</article><form>{other}</form></form>",
    "<div class=content-sidebar-wrap><article>{title}{text}</article><aside>{other}</aside></div>",
    "<article class='post comments-open'>{title}{text}<div class=comments>{other}</div></article>",
    "<main><article>{title}{text}</article><section><h2>3 voices</h2>{other}</section></main>",
    "<main><article>{title}{text}</article><article><h2>Read on</h2>{other}</article></main>",
    "<div id=content>{title}{text}<ol class=commentlist><li>{other}</ol></div>",
    "<div id=main><header>{other}</header><article>{title}{text}</article></div>",
    "<article><header>{title}</header>{text}<footer>{other}</footer></article>",
    "<main>{title}<article>{text}</article></main>",
    "<div>{title}<div class=post-body>{text}</div></div>",
    "<h1>The site</h1><article>{title}{text}</article>",
    "<div>{title}{text}</div><div id=comments><article><h1>First</h1>{other}</article></div>",
]


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_common_layouts(layout):
    page = layout.format(
        title="<h1>Title</h1>",
        text=f"<p>{FIRST_PARAGRAPH}</p><p>{SECOND_PARAGRAPH}</p>",
        other=f"<p>{UNRELATED_PARAGRAPH}</p>",
    )
    assert (
        extract_main_text(page) == f"Title\n\n{FIRST_PARAGRAPH}\n\n{SECOND_PARAGRAPH}"
    )


def test_boilerplate_only_page_returns_empty_text():
    teaser = (
        f"<aside><article><h1>Elsewhere</h1><p>{UNRELATED_PARAGRAPH}</article></aside>"
    )
    assert extract_main_text("".join([*BOILERPLATE, teaser])) == ""


def test_classifies_blocks_by_content_without_semantic_markup():
    page = f"{LINKS}<p>Home<p>{FIRST_PARAGRAPH}<p>Short.<p>{SECOND_PARAGRAPH}<p>Share this{KEYWORDS}<p>Imprint"
    assert (
        extract_main_text(page) == f"{FIRST_PARAGRAPH}\n\nShort.\n\n{SECOND_PARAGRAPH}"
    )


def test_extracts_only_main_element_including_short_and_non_english_blocks():
    page = f"<p>{UNRELATED_PARAGRAPH}<main><p>Oui.<p>{FIRST_PARAGRAPH}<pre>{'x = 1; ' * 20}</pre><p>Fin</main><p>{UNRELATED_PARAGRAPH}"
    assert extract_main_text(page).split("\n\n") == [
        "Oui.",
        FIRST_PARAGRAPH,
        ("x = 1; " * 20).strip(),
        "Fin",
    ]


def test_keeps_only_blocks_with_stop_words_between_article_link_lists():
    page = f"<article><h1>Title</h1>{LINKS}<p>{FIRST_PARAGRAPH}{LINKS}{KEYWORDS}<h2>More</h2>{LINKS}<p>Print"
    assert extract_main_text(page) == f"Title\n\n{FIRST_PARAGRAPH}"


def test_extracts_short_article_without_long_blocks():
    assert (
        extract_main_text(f"{LINKS}<p>{FIRST_PARAGRAPH[:121]}{KEYWORDS}")
        == FIRST_PARAGRAPH[:121]
    )


@pytest.mark.parametrize(
    "labels, expected",
    [
        ([GOOD, SHORT, SHORT, GOOD], [GOOD] * 4),
        ([SHORT, GOOD, SHORT, BAD], [BAD, GOOD, BAD, BAD]),
        ([BAD, SHORT, NEAR_GOOD, SHORT, GOOD], [BAD, BAD, GOOD, GOOD, GOOD]),
        ([BAD, NEAR_GOOD, SHORT, NEAR_GOOD], [BAD] * 4),
    ],
)
def test_ambiguous_blocks_inherit_labels_from_nearest_classified_neighbours(
    labels, expected
):
    assert propagate_labels(labels) == expected


@pytest.mark.parametrize(
    "body, expected",
    [
        ("<P>a\n\t b&nbsp;c<br>d<b>e</b> <i>f", "a b c de f"),
        (
            "&lt;p&gt; &amp;amp; &#233;&#xE9;&eacute &what; 1 < 2",
            "<p> &amp; ééé &what; 1 < 2",
        ),
        ("a<br> <br>b<hr>c<table><tr><td>d<td>e", "a\n\nb\n\nc\n\nd\n\ne"),
        ("<p title='a > b'>see <a href=x>it</a> here</div></p></p>", "see it here"),
        (
            "<p>kept<span class=ad>not</span><![if x]><p>cut off<a href='",
            "kept\n\ncut off",
        ),
        ("<p>a<!-- never closed <p>b", "a"),
        ("<p>a<script>never closed <p>b", "a"),
        ("&#" + "9" * 5000 + ";", "\ufffd"),
    ],
    ids=lambda text: text[:24],
)
def test_parses_markup_like_a_browser(body, expected):
    assert extract_main_text(f"<article>{body}") == expected


@settings(deadline=None)
@given(
    st.lists(
        st.sampled_from(
            [*"<>/&#;!-[]?='\" ap1", "<p>", "<main>", "<br>", "<![", "<!--"]
        )
    )
)
def test_handles_arbitrary_malformed_markup(fragments):
    assert all(
        block == " ".join(block.split())
        for block in extract_main_text("".join(fragments)).split("\n\n")
    )


def test_handles_edge_case_pages(spark):
    nested_page = "<div>" * 50_000 + FIRST_PARAGRAPH + "</span>" * 50_000
    pages = [
        None,
        "",
        "<html></html>",
        nested_page,
        nested_page,
        f"<p>{FIRST_PARAGRAPH}" * 5_000,
    ]
    df = create_small_dataframe(
        spark, [(page, "theirs") for page in pages], "html string, text string"
    )
    df = corpora.with_conflicting_columns(df).withColumn("text", main_text("html"))
    expected = [
        "",
        "",
        "",
        FIRST_PARAGRAPH,
        FIRST_PARAGRAPH,
        "\n\n".join([FIRST_PARAGRAPH] * 5_000),
    ]
    assert [row.text for row in df.collect()] == expected
    assert df.limit(0).collect() == []


def test_page_texts_query_extracts_article_from_every_page(spark, medium_shop):
    expected = []
    for page in read_table(spark, medium_shop, "pages").collect():
        blocks = re.split(
            "</?(?:p|h1)>", re.search("(?s)<article>(.*)</article>", page.html)[1]
        )
        blocks = [html.unescape(re.sub("<[^>]*>", " ", block)) for block in blocks]
        blocks = [" ".join(block.split()) for block in blocks]
        text = "\n\n".join(filter(None, blocks))
        expected.append((page.page_id, page.url, text, len(text)))
    assert sorted(queries.page_texts(spark, medium_shop).collect()) == sorted(expected)
