"""Article text of differently built pages, against texts written down by hand."""

from __future__ import annotations

import pytest

from hoopframe.llm.html_text import read_page

# Pages made up for these tests: each wraps the same article in its own way.
STORY = "<h1>The old mill</h1><p>It stood by the river for years.</p><p>Then the water rose &amp; took it.</p>"
TEXT = "The old mill\n\nIt stood by the river for years.\n\nThen the water rose & took it."
MENU = "<nav><ul><li><a href='/'>Home</a></li><li>Contact us</li></ul></nav>"
FOOT = "<footer>All rights reserved</footer>"
WRAPPERS = {
    "article": "<article>{}</article>", "main": "<main>{}</main>", "div": "<div>{}</div>",
    "sidebar in the name of the wrapper": "<div class='content-sidebar-wrap'><div>{}</div></div>",
    "everything in a form": "<form action='/'><div class='page'>{}</div></form>",
    "nested form and wrapper": "<form><div id='header-and-content'><section>{}</section></div></form>",
    "unknown declaration": "<![foo bar]><div>{}</div><![endif]-->",
    "table layout": "<table><tr><td>{}</td></tr></table>",
    "deep nesting": "<div>" * 700 + "{}" + "</div>" * 700,
    "unclosed elements": "<div><section><b>{}",
}
AROUND = {
    "nothing": "{}", "menu and footer": MENU + "{}" + FOOT,
    "menu in its own box": "<div class='menu'>Home Contact</div>{}<div class='cookie-notice'>We use cookies</div>",
    "comments": "{}<div id='comments'><p>Nice story!</p><p>I was there.</p></div>",
    "scripts": "<script>var a = '<p>no</p>';</script>{}<style>p {{ color: red }}</style>",
}


@pytest.mark.parametrize("wrapper", WRAPPERS)
@pytest.mark.parametrize("around", AROUND)
def test_the_article_and_nothing_else(wrapper, around):
    html = "<html><body>" + AROUND[around].format(WRAPPERS[wrapper].format(STORY)) + "</body></html>"
    assert read_page(html).text_below(None) == TEXT


@pytest.mark.parametrize(("html", "text"), [
    ("<article><div class='post-header'><h1>Up</h1></div><p>Down</p></article>", "Up\n\nDown"),
    ("<div><div class='entry-header'><h2>Up</h2></div><p>Down it went.</p></div>", "Up\n\nDown it went."),
    ("<article><p class='share-price'>It rose.</p><p class='share'>Tell a friend</p></article>", "It rose."),
    ("<div>" * 600 + "<nav><ul><li>Menu</li></ul></nav><p>Text</p>", "Text"),
    ("<p>a</p><![unclosed", "a"), ("<![CDATA[x]]><p>b</p>", "b"), ("", ""), ("<nav>x</nav>", "")])
def test_parts_of_pages(html, text):
    assert read_page(html).text_below(None) == text


def test_deep_and_unclosed_pages_stay_cheap():
    for html in ("<div>" * 60_000 + "x", "<b>" * 60_000 + "<p>y</p>" * 60_000, "<i>x</b>" * 60_000):
        assert read_page(html).text_below(None)
