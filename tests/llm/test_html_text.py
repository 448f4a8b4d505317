import time

import pytest

from landfall.llm.html_text import extract_text, main_text

PROSE = "It was on this day that the reader of the page was to find the text, and with it all that is worth the time of a visit."
#: A page made up for the test, with all that surrounds an article.
PAGE = f"""<!DOCTYPE html><html><head><title>T</title><style>p{{}}</style><script>var t="</p><p>no";</script></head><body class="has-sidebar">
<header><h2>Site</h2></header><nav><ul><li><a href="/">Home</a></ul></nav><div class="cookie-notice">{PROSE}</div><!-- ad <p>no</p> -->
<article><h1>A &amp; B</h1><p>{PROSE}<p>Short.<p><b>Caf&eacute;<br>au&nbsp;lait</b>&#x21;</p><div class="ad">{PROSE}</div>
<form>Mail <input> <button>Send</button></form><p>{PROSE}</p><p>End.</p></article>
<section id="comments"><p>{PROSE}</p></section><aside>{PROSE}</aside><footer>&copy; {PROSE}</footer> """


def test_article_without_its_surroundings():
    assert main_text(PAGE) == "\n".join(["A & B", PROSE, "Short.", "Café au lait!", PROSE, "End."])


def test_page_without_an_article_element():
    page = f"<div><a href=a>Home</a> <a href=b>News</a></div><h1>Title</h1><div>{PROSE}</div><p>Yes.</p><ul><li><a>x</a></ul>"
    assert main_text(page) == f"Title\n{PROSE}\nYes."


def test_odd_pages(spark):
    pages = [None, "", "<", "<p", "</div></p>", "plain", "<article>" + "<b>" * 3000 + "deep", f"<article><p>{PROSE}<script>x",
             "<article>" + f"<p>{PROSE}</p>" * 500]
    table = spark.createDataFrame([(i, "u", p, 1) for i, p in enumerate(pages)], "page_id long, url string, html string, main_text int")
    found = {r.page_id: r.main_text for r in extract_text(table).collect()}
    assert [found[i] for i in (0, 1, 4, 6, 7)] == ["", "", "", "deep", PROSE]
    assert found[8] == "\n".join([PROSE] * 500)
    assert extract_text(table.limit(0)).count() == 0


@pytest.mark.parametrize("page", [
    '<div class="layout has-sidebar"><article><p>{}</article></div>', '<div class="post no-comments"><p>{}</div>',
    '<article><p class="ad">Buy<p>{}', '<article><ul><li class="promo">Buy<li>{}</ul>', '<article><a name=top><p>{}',
    '<article><p>{} <a href=x>More</article>'])
def test_careless_markup(page):
    assert main_text(page.format(PROSE)).removesuffix(" More") == PROSE


def test_long_pages_with_unclosed_tags_take_no_time():
    start = time.process_time()
    for piece in ("<p>a <b>b", "<div>a</i>", "<li><a>a", "<ul><div>a</p>"):
        main_text("<li><p>" + piece * (250_000 // len(piece)))
    assert time.process_time() - start < 20
