"""All pages in these tests are synthetic."""

from __future__ import annotations

import random

import pytest
from hypothesis import given
from hypothesis import strategies as st

from starloom.llm.main_text import (
    TokenWeights,
    find_max_subarray,
    extract_main_text,
    fit_token_weights,
)
from tests.llm.corpus import collect_by_doc_id, documents, generate_text


def page(rng, container_tag: str) -> tuple[str, str]:
    """Generate a page with no class or id hints and return its HTML and article text."""
    paragraphs = [
        generate_text(rng, rng.randint(25, 60)) for _ in range(rng.randint(2, 6))
    ]

    def generate_links() -> str:
        entries = (
            f"<li><a href='/'>{generate_text(rng, 2)}</a></li>"
            for _ in range(rng.randint(3, 8))
        )
        return f"<div><h4>{generate_text(rng, 2)}</h4><ul>{''.join(entries)}</ul></div>"

    body = "".join(f"<p>{paragraph}</p>" for paragraph in paragraphs)
    html = f"<body>{generate_links()}<{container_tag}>{body}</{container_tag}>{generate_links()}<div>{generate_text(rng, 9)}</div>"
    return html, "\n".join(paragraphs)


def pages(spark, html_pages):
    return documents(spark, html_pages).withColumnRenamed("text", "html")


@pytest.fixture(scope="module")
def weights(spark):
    rng = random.Random(1)
    labelled_pages = [page(rng, "article")[0] for _ in range(80)]
    return fit_token_weights(pages(spark, [None, *labelled_pages]), sample_pages=60)


@given(st.lists(st.integers(-5, 5), max_size=12))
def test_max_subarray_matches_brute_force(scores):
    bounds = range(len(scores) + 1)
    max_sum = max(sum(scores[start:end]) for start in bounds for end in bounds)
    assert sum(scores[slice(*find_max_subarray(scores))]) == max_sum


def test_fitted_weights_generalize_to_unlabelled_pages(spark, weights):
    rng = random.Random(2)
    html_pages, articles = zip(*(page(rng, "div") for _ in range(100)))
    assert collect_by_doc_id(
        extract_main_text(pages(spark, html_pages), weights), "text"
    ) == list(articles)


def test_removes_boilerplate_around_and_within_article(weights):
    rng = random.Random(3)
    first = generate_text(rng, 40)
    second = generate_text(rng, 40)
    boilerplate = generate_text(rng, 300)
    html = f"""<!DOCTYPE html><html><head><title>Site</title><style>p > a {{}}</style></head>
        <body class="has-sidebar"><form><div class="with-sidebar sidebar-left">
        <header><h1>Site</h1><nav><a href="/?a>b">Home</a></nav></header>
        <div id="cookieNotice">{boilerplate}</div>
        <main><article><h1>Fish &amp; chips &amp;amp; &#233;</h1><!-- <p>old</p> -->
          <p>{first}<script>var end = "</p>";</script>
          <div class="ad-slot"><p>Buy <a href="/">this</a></p></div><p hidden>unseen</p>
          <p><a href="/">Linked</a>\t in<b>line</b>&nbsp; 1 < 2 {second}<br>End.</p>
        </article><section class="comments"><article><p>{boilerplate}</p></article></section></main>
        <aside>{boilerplate}</aside><div>{boilerplate}</div></div></form><footer>Imprint</footer>"""
    expected = f"Fish & chips &amp; é\n{first}\nLinked inline 1 < 2 {second}\nEnd."
    assert weights.main_text(html) == TokenWeights().main_text(html) == expected


@pytest.mark.parametrize(
    ("markup", "lines"),
    [
        ("<p class='ad'><b>Buy<p>Kept", ["Kept"]),
        ("<p>Kept<span class='ad'><div>Buy</div></span></p>", ["Kept"]),
        ("<ul><li class='ad'><p><b>Buy<li>Kept</ul>", ["Kept"]),
        ("<ul><li class='ad'>Buy<ul><li>this<li>or that</ul><li>Kept</ul>", ["Kept"]),
        ("<table><tr class='ad'><td>Buy<tr><td>One<td>Two</table>", ["One", "Two"]),
        ("<svg><title/></svg><p>Kept</p>", ["Kept"]),
        (
            "<h2 id='binary-search'>Binary search</h2><h2 id='share'>Share</h2>",
            ["Binary search"],
        ),
        ("<section id='binary-search'><p>Kept</section>", ["Kept"]),
        (
            "<section id='social-share'>Post</section><section id='user-comments'>Hi</section>",
            [],
        ),
        ("<pre>x = 1 <span class='token comment'># one</span></pre>", ["x = 1 # one"]),
    ],
)
def test_article_text_is_not_classified_as_boilerplate(weights, markup, lines):
    rng = random.Random(4)
    first = generate_text(rng, 40)
    last = generate_text(rng, 40)
    html = f"<article><p>{first}</p>{markup}<p>{last}</p></article>"
    assert weights.main_text(html).split("\n") == [first, *lines, last]


@pytest.mark.parametrize(
    "names", ["content no-ads", "hasSidebar", "post tag-social category-ads"]
)
def test_ignores_incidental_boilerplate_keywords_in_class_names(weights, names):
    rng = random.Random(5)
    article_text = generate_text(rng, 40)
    boilerplate = generate_text(rng, 90)
    html = f"<div class='{names}'><p>{article_text}</p><div class='{names} sidebar'>{boilerplate}</div></div>"
    assert weights.main_text(html) == article_text


@pytest.mark.parametrize(
    ("header", "lines"),
    [
        (
            "<header>Today<h1>The <i>head</i>line</h1><p>By me</p></header>",
            ["The headline"],
        ),
        (
            "<div class='entry-header'><div><h2>Headline</h2><p>By me</div></div>",
            ["Headline"],
        ),
        ("<h1 class='post-header'>Headline</h1>", ["Headline"]),
        ("<header class='promo'><h1>Buy this</h1></header>", []),
        ("<aside><header><h2>Read on</h2></header></aside>", []),
    ],
)
def test_keeps_only_headline_from_article_header(weights, header, lines):
    article_text = generate_text(random.Random(6), 40)
    html = f"<header><h1>Site</h1></header><article>{header}<p>{article_text}</p></article>"
    assert weights.main_text(html).split("\n") == [*lines, article_text]


def test_nested_articles_are_dropped_as_comments_unless_parent_is_a_wrapper(weights):
    rng = random.Random(7)
    article_text, first, second = (
        generate_text(rng, count) for count in (40, 200, 200)
    )
    nested_articles = (
        f"<article><p>{first}</p></article><article><p>{second}</p></article>"
    )
    comment_html = f"<div itemprop='comment'>{first}</div>"
    assert (
        weights.main_text(
            f"<article><p>{article_text}</p>{nested_articles}{comment_html}</article>"
        )
        == article_text
    )
    assert (
        weights.main_text(f"<article>{nested_articles}</article>")
        == f"{first}\n{second}"
    )


def test_handles_edge_case_pages(spark, weights):
    cases = {
        None: "",
        "": "",
        "<nav>Home</nav><script>x": "",
        "just  text": "just text",
        "<div class='post comments-open'><h1>Title</h1>and text</div>": "Title\nand text",
        "</div></p><P>cut off<a href='": "cut off",
        "<p>big &#" + "9" * 5000 + ";": "big �",
        "<div>" * 50_000 + "deep": "deep",
        "<p>a line" * 50_000: "\n".join(["a line"] * 50_000),
        "<" * 50_000: "<" * 50_000,
    }
    extracted_df = extract_main_text(pages(spark, [*cases] * 2), weights)
    assert collect_by_doc_id(extracted_df, "text") == list(cases.values()) * 2
