"""Main text of made-up pages, with and without markup that tells the article apart."""

from __future__ import annotations

from adrecon.llm.main_text import extract_main_text, main_text_of


def test_marked_pages(spark):
    article = ("<article><header><h1>A &amp; B</h1></header><p>One\n two<br>three <b>bo</b>ld.<p>Four &lt;five&gt;"
               "<div class='ad'>Buy</div><aside>Side</aside><ul><li>six</li><li>seven</li></ul>"
               "<section id=comments><article>me too</article></section></article>")
    page = ("<!DOCTYPE html><html><head><title>T</title><style>p{}</style></head><body class='menu'><script>var t='</p>';</script>"
            f"<header>Site</header><nav><ul><li>Home</li></ul></nav><!-- x <p>y -->{article}<div class=cookie-notice>Ok?</div>"
            "<footer>&copy; us</footer></body></html>")
    rows = [(1, "http://a.example/1", page), (1, "http://a.example/1", page), (2, "http://a.example/2", page), (3, None, None),
            (4, "http://a.example/4", ""), (None, "x", "<main>only <i>this</i></main> not this"), (5, "http://a.example/5", "a < b & c")]
    pages = spark.createDataFrame([(*r, "x") for r in rows], "page_id long, url string, html string, text string")
    found = sorted(((r["page_id"], r["text"]) for r in extract_main_text(pages).collect()), key=str)
    text = "A & B\n\nOne two three bold.\n\nFour <five>\n\nsix\n\nseven"
    assert found == sorted([(1, text), (1, text), (2, text), (3, ""), (4, ""), (None, "only this"), (5, "a < b & c")], key=str)
    assert extract_main_text(pages.limit(0)).count() == 0


def test_unmarked_pages_lose_what_their_host_repeats(spark):
    menu = "Home News Sports Weather Contact About Jobs Help Press"
    rows = [(i, f"https://b.example/{i}", f"<body><div>{menu}</div><div>Story {i} tells of things seen nowhere else, number {i}.</div>"
             f"<div>{menu} {i} is how it goes on</div></body>") for i in range(40)]
    rows.append((99, "https://c.example/", f"<div>{menu}</div>"))
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    found = {r["page_id"]: r["text"] for r in extract_main_text(pages).collect()}
    assert found[99] == menu
    assert all(found[i] == f"Story {i} tells of things seen nowhere else, number {i}.\n\n{i} is how it goes on" for i in range(40))


def test_articles_inside_elements_that_usually_lie_around_them():
    article = "<article><h1>Title</h1><p>All of the text.</article>"
    text = "Title\n\nAll of the text."
    for page in (f"<form action='/x'><div class=menu>Home</div>{article}</form>", f"<div class='site no-sidebar'>{article}</div>",
                 f"<div class='site sidebar'>{article}<div id=comments><article>Me too</article></div></div>",
                 f"<ul><li class='share'>Share</ul>{article}", f"<nav>Home<main>{article}</main>",
                 "<form><nav>Home</nav><h1>Title</h1><div>All of the text.</div></form>"):
        assert main_text_of(page, set()) == text, page
    assert main_text_of("<p>A story told at length.</p><div class=related><article>Teaser</article></div>", set()) == "A story told at length."


def test_elements_without_end_tags_end_where_html_ends_them():
    for page in ("<ul><li class=share>Share<li>one</ul>two", "<table><tr><td class=ad>Buy<td>one<tr><td class=ad>Buy</table>two",
                 "<dl><dt class=ad>Buy<dd>one</dl>two", "<div><p class=ad>Buy<p>one</div>two", "<head><title>T</title><body>one<p>two"):
        assert main_text_of(page, set()) == "one\n\ntwo", page


def test_texts_that_few_pages_of_a_host_share_stay(spark):
    menu = "Home News Sports Weather Contact About Jobs Help Press"
    quote = "as the old song has it nobody knows where the river goes"
    stories = {i: f"Story {i} tells of things seen nowhere else, number {i}." for i in range(40)}
    stories |= {i: f"{stories[i]} {quote}" for i in range(4)}
    rows = [(i, f"https://b.example/{i}", f"<div>{menu}</div><h2>Summary</h2><p>{text}</p>" if i < 6 else f"<div>{menu}</div><p>{text}</p>")
            for i, text in stories.items()]
    # One story at many addresses is one page.
    rows += [(100 + i, f"https://b.example/0?from={i}", rows[0][2] + f"<nav>{i}</nav>") for i in range(60)]
    rows += [(200 + i, f"https://d.example/{i}", f"<p>{stories[9]}</p>") for i in range(5)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    found = {r["page_id"]: r["text"] for r in extract_main_text(pages).collect()}
    assert all(found[i] == ("Summary\n\n" if i < 6 else "") + stories[i] for i in range(40))
    assert all(found[100 + i] == found[0] for i in range(60)) and all(found[200 + i] == stories[9] for i in range(5))


def test_quotes_in_attributes():
    for page in ("<p title=it's>One</p><p>Two don't</p>", '<p title="5"" >One</p><p>Two don\'t</p>', "<p title='>' data-id=search>One<p>Two don't",
                 '<p title="class=ad">One</p><p class= "">Two don\'t</p><p class = ad>Buy</p>'):
        assert main_text_of(page, set()) == "One\n\nTwo don't", page


def test_names_inside_an_article_must_say_it_whole():
    page = ("<article><section class=search-results>We searched.</section><p class='related-work'>Others did, too.</p>"
            "<div class=share-buttons>Post it</div><div class='comment-list-2'>Me too</div><div class='box ad'>Buy</div></article>")
    assert main_text_of(page, set()) == "We searched.\n\nOthers did, too."
