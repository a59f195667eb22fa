"""Main text of made-up pages with other layouts than the training table's."""

import os
import random
import re
from html import unescape

import pyarrow.parquet as pq
import pytest

from aidlake.llm import html_text as H

LONG = "Some longer words about the matter at hand that go on for a while and then end here. " * 3
P = f"<p>{LONG}</p>"
T = LONG.strip()
PAGES = {
    "semantic": (f"""<html><head><title>No</title><style>p{{}}</style></head><body class="with-sidebar"><header><h1>Site</h1></header>
        <nav><ul><li><a href=/>Home</a><li><a href=/b>News</a></ul></nav><div class="cookie-notice">We use cookies, {LONG}</div>
        <article><h1>A &amp; B</h1>{P}<p>Short.</p><p>See <a href=/x>this&nbsp;page</a>.</p><aside>{LONG}</aside>{P}
        <script>var t = "</p><p>no</p>";</script><form><label>Mail</label><input></form></article>
        <section id="comments"><h2>Comments</h2><div class="comment">{P}</div></section>
        <footer>&copy; Site, {LONG}</footer></body></html>""", ["A & B", T, "Short.", "See this page.", T]),
    "plain": (f"""<div><a href=1>One</a></div><div><a href=2>Two</a> <a href=3>Three</a></div><div>{LONG}</div><div>{LONG}<br>{LONG}</div>
        <div><a href=4>Older</a></div><div><a href=5>Newer posts</a></div>""", [T, f"{T} {T}"]),
    "roles": (f"""<div role="navigation"><p>Menu</p></div><div role="main"><h2>Head</h2><p>One
        two<b> three</b>four<p>Five{P}<!-- <p>no</p> --><div class="ad">{LONG}</div><div hidden>{LONG}</div></div>
        <div class="sidebar">{P}</div>""", ["Head", "One two threefour", "Five", T]),
    "cut off": (f"<body><nav><a>x</a></nav><article><h1>Head</h1>{P}<p>Last wor", ["Head", T, "Last wor"]),
    "empty": ("", []),
    "no text": ("<html><body><br><img src=x></body></html>", []),
}


@pytest.mark.parametrize("name", PAGES)
def test_layouts(name):
    html, blocks = PAGES[name]
    assert H.main_text(html, H.train()) == "\n\n".join(blocks)


@pytest.mark.parametrize("tag", ["article", "div"])
@pytest.mark.parametrize("name", ["post type-post tag-politics", "content with-sidebar", "post has-comments", "post tag-reviews"])
def test_names_that_only_mention_furniture(tag, name):
    html = f"""<nav><a href=/>Home</a></nav><{tag} class="{name}"><div class="entry-header"><h1>Head</h1></div>{P}{P}<div class="post-comments">{P}</div></{tag}>
        <div class="site-footer widget-area">{P}</div>"""
    assert H.main_text(html, H.train()) == "\n\n".join(["Head", T, T])


def test_paragraphs_of_any_length_and_order():
    rng, tree = random.Random(2), H.train()
    for _ in range(60):
        lengths = [rng.choice([1, 2, 5, 10, 28, 60, 95, 100, 180, 300]) for _ in range(rng.randrange(1, 25))]
        texts = [" ".join(rng.choice(["water", "and", "roads", "of"]) for _ in range(n)) for n in lengths]
        body = "".join(f"<p>{t}</p>" for t in texts)
        for start, end in (("<article>", "</article>"), ("<main><div>", "</div></main>")):
            html = f"<nav><a href=/>Home</a></nav>{start}{body}{end}<footer>{LONG}</footer>"
            assert H.main_text(html, tree) == "\n\n".join(texts)


@pytest.mark.parametrize("name", ["adsbygoogle", "leaderboard-ad", "user-comments", "ad-slot-3", "cookie-notice"])
def test_boxes_inside_and_outside_the_article(name):
    html = f'<article>{P}<div class="{name}">{P}</div>{P}</article><div class="{name}">{P}</div>'
    assert H.main_text(html, H.train()) == f"{T}\n\n{T}"


@pytest.mark.parametrize("name", ["reviews", "legal"])
def test_sections_named_after_their_topic(name):
    html = f'<article>{P}<section id="{name}">{P}</section></article><div id="{name}">{P}</div>'
    assert H.main_text(html, H.train()) == f"{T}\n\n{T}"


def test_articles_of_given_pages_are_whole():
    """On these pages everything inside the article element is main text."""
    pages = pq.read_table(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01", "pages.parquet"))["html"].to_pylist()
    tree, seen = H.train(), 0
    for html in filter(None, pages):
        article = re.search("<article>(.*)</article>", html, re.S)
        if article:
            seen += 1
            plain = re.sub("<[^>]*>", "", re.sub("</?(?:p|br|h[1-6]|li|ul|div)[^>]*>", " ", article[1]))
            assert H.main_text(html, tree).split() == unescape(plain).split()
    assert seen > 100


def test_tree_on_layouts_it_was_not_trained_on():
    pages = H.labelled_blocks(times=8)
    tree = H.train(pages[::2])
    right = [H.decide(tree, row) == (label == 1) for page in pages[1::2]
             for row, label in zip(H.features(page[:, :4]), page[:, 4], strict=True)]
    assert sum(right) >= 0.9 * len(right)
    assert H.train([page * [1, 1, 1, 1, 0] for page in pages]) == 0.0


def test_rows(spark):
    html, blocks = PAGES["semantic"]
    rows = [(1, "u", html), (1, "u", html), (2, None, None), (None, "v", ""), (3, "w", f"<article><p>{'long ' * 200_000}</p></article>")]
    df = spark.createDataFrame([(*r, "x", 1) for r in rows], "page_id long, url string, html string, text string, row int")
    got = H.extract(df).select("row.page_id", "row.url", "text").collect()
    assert sorted(map(tuple, got), key=repr) == sorted(
        [(1, "u", "\n\n".join(blocks))] * 2 + [(2, None, ""), (None, "v", ""), (3, "w", ("long " * 200_000).strip())], key=repr)
    assert H.extract(df.limit(0)).count() == 0
