"""Tests that main-text extraction recovers the exact article from a variety of page layouts."""

import html
import math
import re
from xml.etree import ElementTree

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from pitwall.llm import queries
from pitwall.llm.main_text import Page, extract_main_text, main_text
from tests.compare import assert_same_rows
from tests.llm import corpora
from tests.llm.corpora import generate_text

TITLE = generate_text("title", 6)
PARAGRAPHS = [generate_text(length, length) for length in (70, 3, 45, 90, 12, 60)]
BODY = "".join(f"<p>{paragraph}</p>" for paragraph in PARAGRAPHS)
HALVES = [
    "".join(f"<p>{paragraph}" for paragraph in half)
    for half in (PARAGRAPHS[:2], PARAGRAPHS[2:])
]
STORY = f"<h1>{TITLE}</h1>{BODY}"
LINKS = f"<ul>{''.join(f'<li><a href=/{n}>{generate_text(n, 3)}</a>' for n in range(12))}</ul>"
NOTICE = generate_text("notice", 50)
COMMENTS = "".join(
    f"<div><a href=/u>user</a><p>{generate_text(f'remark {n}', 60)}</p></div>"
    for n in range(9)
)
H2_STORY = f"<h2>{TITLE}</h2>{BODY}"
CHAPTER_IDS = [
    "intro",
    "social-policy",
    "side-effects",
    "related-work",
    "market-share",
    "end",
]
CHAPTERS = "".join(
    f"<section id={name}><p>{text}</section>"
    for name, text in zip(CHAPTER_IDS, PARAGRAPHS)
)
THIRDS = "".join(
    f"<div class={name}><p>{'<p>'.join(PARAGRAPHS[start:stop])}</div>"
    for name, start, stop in [("lead", 0, 1), ("body", 1, 5), ("end", 5, 6)]
)

HEAD = "<!DOCTYPE html><head><title>Site</title><script>x = '</p><p>';</script><style>p{}</style></head>"
LAYOUTS = {
    "semantic tags": f"""<header><h1>Site</h1></header><nav>{LINKS}</nav>
        <main><article><header><h1>{TITLE}</h1></header>{BODY}<footer>{NOTICE}</footer></article></main>
        <aside><article><p>{NOTICE}</article></aside>""",
    "class names": f"""<div id="topNav">{LINKS}</div><div class="cookie-bar">{NOTICE}</div>
        <div class="post has-comments">{STORY}</div><div id="comments">{COMMENTS}</div>""",
    "no labels at all": f"<div>{LINKS}</div><div>{NOTICE}</div><div>{STORY}</div><div>{COMMENTS}</div>",
    "meaningless names": f"""<div class="x1"><div class="x2">{LINKS}<p>{NOTICE}</div>
        <div class="x3">{STORY}</div><div class="x4">{COMMENTS}</div></div>""",
    "table": f"""<table><tr><td>{LINKS}<td><b>{TITLE}</b><br>{"<br><br>".join(PARAGRAPHS)}
        <tr><td>(c) 2024</table>""",
    "sections": f"""<main><h1>{TITLE}</h1><section>{HALVES[0]}</section><section>{HALVES[1]}</section></main>
        {LINKS}""",
    "split by an advert": f"""{LINKS}<div><h1>{TITLE}</h1><div class="text">{HALVES[0]}</div>
        <div class="ad-slot">{NOTICE}</div><div class="text">{HALVES[1]}</div></div>{LINKS}""",
    "furniture inside": f"""<article><h1>{TITLE}</h1>{HALVES[0]}<aside>{NOTICE}</aside>{LINKS}{HALVES[1]}
        <form><p>{NOTICE}<button>Send</button></form><div class="comments">{COMMENTS}</div></article>""",
    "one class for all rows": "".join(
        f"<div class=row>{part}</div>" for part in (LINKS, NOTICE, STORY)
    ),
    "unlabelled comments in main": f"<main><div>{STORY}</div><div>{COMMENTS * 3}</div></main>",
    "nested articles": f"<article>{STORY}<div><article><p>{NOTICE}</p></article></div></article>",
    "no element of its own": f"<a href=/>Home</a> | <a href=/n>News</a>{LINKS}{STORY}<div>(c) 2024</div>",
    "wrapped headline": f"{LINKS}<div><div><h2>{TITLE}</h2></div><div id=text>{BODY}</div></div>",
    "form around the page": f"<form><div class='sidebar-layout'>{LINKS}<div>{STORY}</div></div></form>",
    "hidden parts": f"""<div style="DISPLAY: none">{COMMENTS}</div><article>{STORY}<p hidden>{NOTICE}</p>
        <svg><text>1</text></svg><noscript>{NOTICE}</noscript><!-- <p>{NOTICE}</p> --></article>""",
    "chapters named like furniture": f"{LINKS}<article><h1>{TITLE}</h1>{CHAPTERS}</article>",
    "such chapters without an article": f"{LINKS}<div><h1>{TITLE}</h1>{CHAPTERS}</div>",
    "a state in the class": f'{LINKS}<article class="post comments-open">{H2_STORY}</article>',
    "a wrapper named for its sidebar": f"""{LINKS}<div class="content-sidebar-wrap"><div>{H2_STORY}</div>
        <div class="sidebar"><h2>About</h2><p>{NOTICE}</div></div><div>(c) 2024</div>""",
    "no first-level heading in a form": f"<form>{LINKS}<div>{H2_STORY}</div></form>",
    "the body in a nested article": f"<article><h1>{TITLE}</h1><article>{BODY}</article></article>",
    "lead, body and end": f"{LINKS}<div><h1>{TITLE}</h1>{THIRDS}</div><div>{NOTICE}</div>",
    "lead, body and end in the open": f"<nav>{LINKS}</nav><h1>{TITLE}</h1>{THIRDS}<div>(c) 2024</div>",
    "the headline in the lead": f"""{LINKS}<div><h1>{TITLE}</h1>{HALVES[0]}</div>
        <div class=text>{HALVES[1]}</div><div>(c) 2024</div>""",
    "such ids on plain blocks": f"<article><h1>{TITLE}</h1>{CHAPTERS.replace('section', 'div')}</article>",
    "a teaser before the article": f"<div><h2>Offer</h2><p>{NOTICE}</div><article><p>{TITLE}{BODY}</article>",
    "named boxes inside": f"""<article>{STORY}<div class="ad-leaderboard">{NOTICE}</div>
        <div class=notice>{NOTICE}</div><div class=related><h3>More</h3>{LINKS}</div></article>""",
    "an inline advert": f"""<article><h1>{TITLE}</h1>{HALVES[0]}</p><span class="advert">{NOTICE}</span>
        {HALVES[1]}</article>""",
    "share buttons": f"""<article>{STORY}<div class="share-on-networks">Pass it on</div>
        <div><a href=//a.example>One</a> | <a href=//b.example>Other</a></div></article>""",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_only_article_text(layout):
    assert main_text(f"{HEAD}<BODY>{LAYOUTS[layout]}</BODY></html>") == " ".join(
        [TITLE, *PARAGRAPHS]
    )


@pytest.mark.parametrize(
    ("page", "text"),
    [
        ("just  text", "just text"),
        (
            "<p>un<b>bro</b>ken <a href='>'>link</a></p><p>next<br>line",
            "unbroken link next line",
        ),
        (
            "<p>&lt;b&gt; &amp;amp; &eacute;&#233;&#xE9;&nbsp;&nosuch; 1 < 2",
            "<b> &amp; ééé &nosuch; 1 < 2",
        ),
        (f"<p>&#{'0' * 5000}65; &#{'9' * 5000};", "A �"),
        (
            "<article><p>a</div></span>b<ul><li>c<li>d</ul><table><td>e<td>f</table>",
            "ab c d e f",
        ),
        ("<p>cut <a href='x", "cut"),
        ("<p>cut<script>never closed", "cut"),
        (f"<article><h1>Hi</h1></article><div class=ad>{NOTICE}</div>", "Hi"),
        (f"<nav>{LINKS}</nav><article></article><footer>{NOTICE}</footer>", ""),
    ],
    ids=range(9),
)
def test_handles_markup_entities_and_malformed_html(page, text):
    assert main_text(page) == text


@pytest.mark.parametrize(
    "opener", ["<div>", "<b>", "</x>", "<", '<a b="', "<!-- ", "<svg>"]
)
def test_parses_pathological_repetition_in_linear_time(opener):
    assert len(main_text(opener * 50_000 + "deep")) <= 50_004


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(
        st.sampled_from(
            "<p> </p> <div> </div> <a> </a> <li> <h1> <nav> <svg> </svg> < & x y".split()
            + [" "]
        )
    )
)
def test_normalizes_whitespace_for_arbitrary_markup(fragments):
    text = main_text("".join(fragments))
    assert text == " ".join(text.split())


def test_extracts_articles_from_sample_pages(spark, sample_dir):
    expected = []
    for page in corpora.read(sample_dir, "pages"):
        article = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert_same_rows(queries.page_texts(spark, sample_dir), expected)


def test_handles_edge_case_rows(spark):
    long_text = generate_text("long", corpora.LONG_DOC_WORD_COUNT)
    rows = [
        (1, None, None),
        (None, "u", ""),
        (2, "u", "<p>😀"),
        (2, "u", "<p>😀"),
        (3, "u", f"<p>{long_text}"),
    ]
    pages = corpora.with_conflicting_columns(
        corpora.table(spark, "pages", rows), "text n_chars"
    )
    expected_texts = ["", "", "😀", "😀", long_text]
    assert_same_rows(
        extract_main_text(pages),
        [(*row[:2], text, len(text)) for row, text in zip(rows, expected_texts)],
    )
    assert extract_main_text(pages.limit(0)).isEmpty()


def test_prefers_article_with_inline_markup_over_plain_notice():
    fragments = [generate_text(n, 15) for n in range(4)]
    paragraph_html = (
        "<p>{} <a href=/x>see</a> {} <em>so</em> {} <b>too</b> {}</p>".format(
            *fragments
        )
    )
    page = f"<div>{LINKS}</div><div><p>{NOTICE}</div><div><h2>{TITLE}</h2>{paragraph_html * 2}</div>"
    assert main_text(page) == " ".join(
        [TITLE, *["{} see {} so {} too {}".format(*fragments)] * 2]
    )


@pytest.mark.parametrize(
    "part",
    [
        "<table><tr><td><a href=/fr>France</a><td>68<tr><td><a href=/de>Germany</a><td>84</table>",
        "<ul><li><a href=https://a.example>A first source</a><li><a href=https://b.example>Another</a></ul>",
        "<div><h2>Sources</h2><ol><li><a href=/a>A first source</a><li><a href=/b>Another</a></ol></div>",
        "<ul><li><a href=/a>A first source</a> (2019)<li><a href=/b>Another source</a> (2021)</ul>",
    ],
    ids=["table", "other sites", "under a heading", "with years"],
)
def test_preserves_linked_tables_and_citations_in_article(part):
    words = re.sub("<[^>]*>", " ", part).split()
    assert main_text(f"{LINKS}<article>{STORY}{part}</article>") == " ".join(
        [TITLE, *PARAGRAPHS, *words]
    )


def test_densities_and_threshold_match_per_subtree_reference():
    links = "".join(
        f"<li id='item{n}'><a href='/{n}'>{generate_text(n, 3)}</a></li>"
        for n in range(20)
    )
    paragraphs = [
        f"<p id='p{n}'>{text}<a href='/'>{n % 2 * 'more'}</a></p>"
        for n, text in enumerate(PARAGRAPHS)
    ]
    sections = {
        "story": "".join(paragraphs),
        "dense": generate_text("dense", 30),
        "thin": "(c)",
    }
    inner_html = "".join(
        f"<div id='{name}'>{content}</div>" for name, content in sections.items()
    )
    page_html = f"<body id='body'><ul id='links'>{links}</ul><div id='page'>{inner_html}</div></body>"
    body = ElementTree.fromstring(page_html)
    page = Page(page_html)

    def count_chars(*elements):
        return sum(len("".join(element.itertext())) for element in elements)

    def compute_density(element):
        chars = count_chars(element)
        link_chars = count_chars(*element.iter("a"))
        tags = max(len(element.findall(".//*")), 1)
        link_tags = max(len(element.findall(".//a")), 1)
        noise = (
            chars / max(chars - link_chars, 1) * link_chars
            + count_chars(*body.iter("a")) / count_chars(body) * chars
        )
        return (
            chars
            / tags
            * math.log(
                (chars + 1) / max(link_chars, 1) * tags / link_tags,
                math.log(noise + math.e),
            )
        )

    expected = {
        element.get("id"): compute_density(element)
        for element in body.iter()
        if element.get("id")
    }
    actual = {
        node.attributes.get("id", "body"): page.density[node]
        for node in page.nodes
        if node.tag
    }
    assert actual == pytest.approx(expected)
    assert page.densest.attributes["id"] == "story"
    assert page.threshold == pytest.approx(
        min(expected[name] for name in ("story", "page", "body"))
    )
    assert expected["thin"] < page.threshold < expected["dense"]
    assert page.text().endswith(f"more {generate_text('dense', 30)}")
