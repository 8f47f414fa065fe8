"""Test main-text extraction on synthetic pages, with and without semantic markup."""

import random

import pytest

from pricepanel.llm.html_blocks import parse_blocks
from pricepanel.llm.html_text import (
    extract_main_text,
    extract_page_text,
    score_paths,
    build_tag_paths,
)
from tests.comparing import assert_rows_equal
from tests.llm.corpus import generate_text, with_conflicting_columns

FIRST = generate_text(90, 1)
SECOND = generate_text(60, 2)
CHATTER = generate_text(150, 3)
LINKS = "".join(
    f'<li><a href="/{word}">{word}</a>' for word in generate_text(12, 4).split()
)
ARTICLE_HTML = f"<h1>Title</h1><p>{FIRST}<h2>Part two</h2><p>Short.<ul><li>one<li>two</ul><blockquote><p>{SECOND}</blockquote>"
EXPECTED_TEXT = f"Title\n{FIRST}\nPart two\nShort.\none\ntwo\n{SECOND}"


@pytest.mark.parametrize(
    "page",
    [
        f"""<!DOCTYPE html><html><head><title>Site</title><style>p {{}}</style><script>x = "</p>"</script></head><body>
        <header><h1>Site</h1><nav><ul>{LINKS}</ul></nav></header><div class="cookie-notice">We use cookies, OK?</div>
        <main><article>{ARTICLE_HTML}<div class="ad">Buy, now!</div><ul class="x">{LINKS}</ul></article>
        <section id="comments"><article><p>{CHATTER}</p></article></section></main>
        <aside><p>{CHATTER}</aside><form><p>Sign up, please.<input></form><footer>{CHATTER}</footer>""",
        f"""<div class="a"><ul>{LINKS}</ul></div><div class="b">Sale today, only.</div><div class="c">{ARTICLE_HTML}</div>
        <div class="d"><h3>More</h3><p>{generate_text(25, 5)}</div><div class="e">All rights kept.</div>""",
        f'<form><div class="wrap has-sidebar"><div>{ARTICLE_HTML}</div><div class="sideBar">{generate_text(50, 6)}</div></div></form>',
        f"<div><div>{ARTICLE_HTML.replace('<p>', '<div><p>', 1)}</div></div><div><ul>{LINKS}</ul></div></div>",
        f"<table><tr><td><ul>{LINKS}</ul>Since long ago<td>{ARTICLE_HTML}<tr><td>Write to us.</table>",
        f"<article><header>{ARTICLE_HTML.replace('<p>', '</header><p>', 1)}<footer>Tags</footer></article><div>{CHATTER}",
    ],
    ids=[
        "semantic",
        "meaningless names",
        "misleading wrappers",
        "title outside",
        "layout table",
        "article header",
    ],
)
def test_extracts_full_article_without_boilerplate(page):
    assert extract_page_text(page) == EXPECTED_TEXT


TWO_PARAGRAPHS_HTML = f"<p>{FIRST}</p><p>{SECOND}</p>"
TEASER = "<article>Read next: how the harbour, once so busy, fell silent.</article>"
SECTIONS = {
    "related-work": "Studies",
    "discussion": "Discussion",
    "side-effects": "Risks",
    "cookies": "Cookies",
}
COMMENTS_HTML = "".join(
    f"<div><b>reader{i}</b><p>{generate_text(10 * i, i)}</p></div>" for i in (1, 2, 3)
)


@pytest.mark.parametrize(
    ("page", "lines"),
    [
        (
            f"<article><h1>T</h1>{TWO_PARAGRAPHS_HTML}"
            + "".join(
                f'<section id="{name}"><h2>{title}</h2><p>Brief.</section>'
                for name, title in SECTIONS.items()
            ),
            [
                "T",
                FIRST,
                SECOND,
                *(line for title in SECTIONS.values() for line in (title, "Brief.")),
            ],
        ),
        (
            f'<ul>{LINKS}</ul><div class="content with-sidebar"><h2>T</h2>{TWO_PARAGRAPHS_HTML}</div>Call us.',
            ["T", FIRST, SECOND],
        ),
        (
            f'<ul>{LINKS}</ul><div class="sidebar-layout"><h2>T</h2>{TWO_PARAGRAPHS_HTML}</div>',
            ["T", FIRST, SECOND],
        ),
        (
            f"<form><h2>T</h2>{TWO_PARAGRAPHS_HTML}<footer>All rights kept.</footer></form>",
            ["T", FIRST, SECOND],
        ),
        (
            f'<h1>T</h1><article class="post tag-social">{TWO_PARAGRAPHS_HTML}</article><aside>{TEASER}</aside>',
            ["T", FIRST, SECOND],
        ),
        (
            f"<article><h1>T</h1><div>Buy now, and save!</div>{TWO_PARAGRAPHS_HTML}<div>{COMMENTS_HTML}</div></article>",
            ["T", FIRST, SECOND],
        ),
        (
            f"<article><h1>T</h1>{TWO_PARAGRAPHS_HTML}<div><p>Shoes, half price.</div>{COMMENTS_HTML}</article>",
            ["T", FIRST, SECOND],
        ),
        (f"<div>{TWO_PARAGRAPHS_HTML}</div>{TEASER}", [FIRST, SECOND]),
        (
            f'<article><div><p>{CHATTER[:300]}</div>{TWO_PARAGRAPHS_HTML}<div class="x"><pre>a = 1</pre></div><div class="caption">Map',
            [CHATTER[:300].strip(), FIRST, SECOND, "a = 1", "Map"],
        ),
    ],
    ids=[
        "sections named like furniture",
        "wrapper that mentions a sidebar",
        "wrapper named after a sidebar",
        "page-wide form",
        "tagged post",
        "nameless advert and comments",
        "comments without a box",
        "teaser after the story",
        "lead, code and caption in boxes",
    ],
)
def test_tags_and_attributes_are_only_hints(page, lines):
    assert extract_page_text(page).split("\n") == lines


@pytest.mark.parametrize("seed", range(20))
def test_path_scores_match_reference_calculation(seed):
    """The divs are siblings, so a score propagates from one to another through two layout elements."""
    rng = random.Random(seed)
    lengths_by_class = {
        name: rng.choices(range(1, 80), k=rng.randint(1, 5)) for name in "qxzj"
    }
    texts_by_class = {
        name: [generate_text(num_words, rng.random()) for num_words in lengths]
        for name, lengths in lengths_by_class.items()
    }
    page = "".join(
        f'<div class="{name}"><p>{"<p>".join(texts)}</div>'
        for name, texts in texts_by_class.items()
    )
    concatenated = [("".join(texts), len(texts)) for texts in texts_by_class.values()]
    raw_scores = [
        (len(text) * (text.count(",") + text.count(".") + 1) / num_blocks) ** 0.5
        for text, num_blocks in concatenated
    ]
    expected = [max(score / max(raw_scores), 0.3 * 0.3) for score in raw_scores]

    paths = list(dict.fromkeys(build_tag_paths(*parse_blocks(page)).values()))
    assert [
        score for path, score in score_paths(paths).items() if path.tag == "p"
    ] == pytest.approx(expected)
    selected = [
        text
        for texts, score in zip(texts_by_class.values(), expected)
        if score >= 0.5
        for text in texts
    ]
    assert extract_page_text(page).split("\n") == selected


@pytest.mark.parametrize(
    ("page", "text"),
    [
        (
            "<p>a &amp;lt; b&nbsp;&#233;&#x41; &copy &unknown;",
            "a &lt; b éA © &unknown;",
        ),
        (
            "<p> one\n\t<b>tw</b>o<br>three <a href=x>four</a> </p><p> </p><p>five",
            "one two three four\nfive",
        ),
        ("<p><b>bold<br><p>next</i></div></p>", "bold\nnext"),
        (
            "<p>a<!-- <p>b --><span hidden>c</span><i style='display: none'>d</i><svg><text>e</text></svg>f",
            "af",
        ),
        ("<p>1 < 2 <![odd]> holds", "1 < 2 holds"),
        ("<p>Prose<span class='advert'> BUY</span> goes on.", "Prose goes on."),
        ("plain text", "plain text"),
        (f"<nav>{FIRST}</nav><footer>{SECOND}</footer><ul>{LINKS}</ul>", ""),
        ("<script>never closed", ""),
    ],
)
def test_decodes_entities_and_normalizes_whitespace(page, text):
    assert extract_page_text(page) == text


def test_text_ratios_identify_article_without_semantic_markup():
    def make_page_and_text(seed):
        rng = random.Random(seed)

        def make_text(min_words, max_words):
            return generate_text(rng.randint(min_words, max_words), rng.random())

        def wrap_in_div(content):
            return f'<div class="{"".join(rng.choices("qxzjk", k=6))}">{content}</div>'

        tag = rng.choice(["p", "div"])
        article_blocks = [
            ("h1", make_text(3, 8)),
            *((tag, make_text(20, 90)) for _ in range(rng.randint(2, 8))),
            (tag, make_text(1, 3)),
        ]
        article_blocks.insert(
            2, (rng.choice(["h2", "blockquote", "pre"]), make_text(2, 12))
        )
        comments = "".join(
            f"<div><b>{make_text(1, 1)}</b><p>{make_text(5, 50)}</p></div>"
            for _ in range(rng.randrange(12))
        )
        article = wrap_in_div(
            "".join(f"<{name}>{content}</{name}>" for name, content in article_blocks)
        )
        body = wrap_in_div(
            article + wrap_in_div(f"<h3>{make_text(1, 2)}</h3>{comments}")
        ) + wrap_in_div(f"<p>{make_text(10, 50)}<ul>{LINKS}</ul>")
        page = (
            wrap_in_div(f"<ul>{LINKS}</ul>")
            + wrap_in_div(make_text(10, 30))
            + wrap_in_div(body)
            + wrap_in_div(f"<p>{make_text(5, 25)}")
        )
        return page, "\n".join(content for _, content in article_blocks)

    assert (
        sum(
            extract_page_text(page) == text
            for page, text in map(make_page_and_text, range(300))
        )
        >= 297
    )


def test_extract_main_text_handles_edge_case_rows(spark):
    pages = [
        (1, None),
        (2, ""),
        (None, ARTICLE_HTML),
        (3, ARTICLE_HTML),
        (3, ARTICLE_HTML),
        (4, "<div>" * 20_000 + "deep"),
    ]
    pages.append((5, f"<p>{FIRST}" * 2_000))
    pages_df = with_conflicting_columns(
        spark.createDataFrame(pages, "page_id long, html string")
    ).selectExpr("*", "0 AS text")
    texts = [
        "",
        "",
        EXPECTED_TEXT,
        EXPECTED_TEXT,
        EXPECTED_TEXT,
        "deep",
        "\n".join([FIRST] * 2_000),
    ]
    expected = [(page_id, text, "kept") for (page_id, _), text in zip(pages, texts)]
    assert_rows_equal(
        extract_main_text(pages_df).select("page_id", "text", "data"), expected
    )
    assert extract_main_text(pages_df.limit(0)).collect() == []
