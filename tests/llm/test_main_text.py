import time

import pytest

from keyflow.llm import main_text as M

TREE = M.train_tree(*M.labelled_table())
BODY = "The river rose for three days and then fell again before the bridge could be closed to traffic"

# Made-up pages with the text that belongs to their article.
PAGES = {
    "semantic": (
        f"<html><head><title>T</title><script>if (a < b) x='</p>';</script></head><body><header>Site name</header><nav><a href='/'>Home</a></nav>"
        f"<div class='ad'>Buy now</div><article><h1>Flood &amp; fall</h1><p>{BODY}<br>again.<p>Short.</p><section id='comments'><p>{BODY}</p></section>"
        f"</article><footer>&copy; Site</footer></body></html>", f"Flood & fall\n{BODY} again.\nShort."),
    "divs": (
        f"<div id=top-menu><a href=1>One</a> <a href=2>Two</a></div><div><p>{BODY}</p><p>{BODY}</p></div><div class='sidebar'>{BODY}</div>",
        f"{BODY}\n{BODY}"),
    "inline markup": ("<main>un<b>bro</b>ken  <i>line</i>\n of&nbsp;text<!-- gone > --> here</main>", "unbroken line of text here"),
    "form and notice": (f"<article><p>{BODY}</p><form><p>Your name</p></form><p class='cookie-notice'>We use cookies</p><p>End</p></article>", f"{BODY}\nEnd"),
    "article header": (f"<article><header><h1>Head</h1></header><p>{BODY}</p></article>", f"Head\n{BODY}"),
    "marked wrapper": (
        f"<body class='no-sidebar'><div class='sidebar-layout'><article class='post comments-open'><h1>Head</h1><p>{BODY}</p></article>"
        f"<div class='sidebar'><p>{BODY}</p></div></div></body>", f"Head\n{BODY}"),
    "marked wrapper without article": (
        f"<div class='content has-sidebar'><div class='post comments-open'><p>{BODY}</p><p>{BODY}</p></div><div id=comments>{BODY}</div></div>",
        f"{BODY}\n{BODY}"),
    "page builder": (
        "<main>" + f"<div class='elementor-widget'><p>{BODY}</p></div>" * 3 + f"<div class='related'><article>{BODY}</article></div></main>",
        f"{BODY}\n{BODY}\n{BODY}"),
    "page in a form": (f"<form id=page><div><p>{BODY}</p></div><div class='search'>Search the site</div></form>", BODY),
    "long comments": (f"<div><p>{BODY}</p></div><div class='comments'>" + f"<article class='comment'>{BODY}</article>" * 9 + "</div>", BODY),
    "notices among links": (
        f"<div><a href=1>One</a></div><div>All rights reserved</div><div><a href=2>Two</a></div><div>Head</div><p>{BODY} {BODY}</p>"
        f"<p><a href=3>{BODY}</a> again</p><p>{BODY} {BODY}</p><div><a href=4>Next</a></div><div><a href=5>Last</a></div><div>Made by hand</div>",
        f"Head\n{BODY} {BODY}\n{BODY} again\n{BODY} {BODY}"),
    "short text among links": ("<div><a href=1>One</a></div><p>Closed today</p><div><a href=2>Two</a></div>", "Closed today"),
    "empty": ("", ""),
    "null": (None, ""),
    "cut off": ("<article><p>whole <a href='x", "whole <a href='x"),
    "unclosed script": ("<article>text<script>var x", "text"),
}


@pytest.mark.parametrize("name", PAGES)
def test_main_text_of_a_page(name):
    page, want = PAGES[name]
    assert M.main_text(page, TREE) == want


def test_the_tree_judges_by_length_links_and_neighbours():
    def used(node):
        return {node[0]} | used(node[2]) | used(node[3]) if isinstance(node, tuple) else set()

    container, words, density, *_ = range(7)
    assert used(TREE) >= {container, words, density}
    assert used(TREE) & {3, 5} and used(TREE) >= {4, 6}  # lengths, and link densities, of the blocks before and after


def test_every_page_comes_back(spark):
    rows = [(i, page, "x") for i, (page, _) in enumerate(PAGES.values())] + [(0, None, "x"), (99, "<p>" + "word " * 200_000, "x")]
    found = M.extract_main_text(spark.createDataFrame(rows, "page_id long, html string, found string"), name="body")
    assert found.columns == ["page_id", "found", "body"]
    texts = sorted((r.page_id, r.body) for r in found.collect())
    assert texts == sorted([*((i, want) for i, (_, want) in enumerate(PAGES.values())), (0, ""), (99, ("word " * 200_000).strip())])


@pytest.mark.parametrize("part", [
    "<a ", "<a '", '<a "', "</script", "<script", "<!", "<!-- ", "</x>", "<div>", "<div></x>", "<b><p class='ad'>", "<", "&", "<a href='x'>"])
def test_broken_markup_takes_time_in_proportion(part):
    """A million characters of it, also after a script and before an ordinary paragraph."""
    many = part * (1_000_000 // len(part))
    for page in (many, f"<script>{many}", f"<div>{many}<p>Some words.</p>", "<div>" * 100_000 + many[:500_000]):
        began = time.process_time()
        M.page_blocks(page)
        assert time.process_time() - began < 10


def test_unclosed_comments_end_with_the_page():
    for page in ("<p>One</p> two <!-- three", "<p>One</p> two <!-- three > four", "<p>One</p> two <!-- a --> <!-- <p>three</p>"):
        assert [b[0] for b in M.page_blocks(page)] == ["One", "two"]
