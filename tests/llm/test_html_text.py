"""Main text of pages; all pages here are made up for the tests."""

import pytest

from cardguard.llm.html_text import PageReader, extract_text


def texts(spark, rows):
    pages = spark.createDataFrame([(i, u, h, "x", 1) for i, (u, h) in enumerate(rows)],
                                  "page_id long, url string, html string, text string, low int")
    return {r["page_id"]: r for r in extract_text(pages).collect()}


def test_named_parts_go_and_the_article_stays(spark):
    html = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style><script>var t="</p><p>no";</script></head>
    <body class="has-sidebar"><nav><ul><li><a href="/a>b">Home</a></li></ul></nav><!-- <p>no</p> --><div class="ad">Buy</div>
    <header><h1>Site</h1></header><form><input value="x">Name <button>Go</button></form>
    <article><header><h1>Fish &amp; chips</h1></header><p><b>One
    two.<br><p>Three <span class="ad">ad</span>&lt;four&gt; &eacute;<p class="cookie-notice">We use cookies</p>
    <ul><li>five<li>six</ul><table><tr><td>7<td>8</table>5 < 6<footer>Tags</footer></article>
    <div id="comments"><article class="comment">First!</article></div><aside><article>More</article></aside>
    <footer>&copy; Site</footer></body></html>"""
    out = texts(spark, [("http://a.example/1", html), (None, None), ("x", ""), (None, "<p>cut <i>off</i> here <b cla")])
    assert out[0]["text"].split("\n") == ["Fish & chips", "One two.", "Three <four> é", "five", "six", "7", "8", "5 < 6"]
    assert out[0]["n_chars"] == len(out[0]["text"])
    assert [out[i]["text"] for i in (1, 2, 3)] == ["", "", "cut off here"]
    assert [out[i]["url"] for i in (0, 1, 2)] == ["http://a.example/1", None, "x"]


def test_the_sites_tree_finds_templates_without_names(spark):
    page = ("<div><a>Home</a> <a>News</a></div><div><p>{0} starts here</p><p>{0} goes on</p></div>"
            "<div><div>Call 555 for offers</div></div>")
    rows = [("https://Plain.example/%d" % i, page.format(f"Story {i}")) for i in range(12)]
    rows += [("https://plain.example/copy%d" % i, page.format("Copied story")) for i in range(40)]
    rows += [("https://other.example/1", page.format("Alone"))]
    out = texts(spark, rows)
    assert all(out[i]["text"] == f"Story {i} starts here\nStory {i} goes on" for i in range(12))
    assert all(out[i]["text"] == "Copied story starts here\nCopied story goes on" for i in range(12, 52))
    assert out[52]["text"] == "Home News\nAlone starts here\nAlone goes on\nCall 555 for offers"


def test_texts_repeated_in_articles_stay(spark):
    rows = [("http://b.example/", f"<article><p>Same words</p><p>Text {i}</p></article>") for i in range(30)] * 2
    out = texts(spark, rows)
    assert len(out) == 60 and all(r["text"].startswith("Same words\nText ") for r in out.values())


def test_empty_table(spark):
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    assert extract_text(pages).collect() == []


@pytest.mark.parametrize("html", ["<div>" * 200_000 + "x", "</div>" * 200_000 + "x", "x" + '<a b="' * 200_000,
                                  "x" + "<" * 200_000, "x " * 2_000_000, "<p>x<p>" * 200_000, "x<!--" * 200_000])
def test_very_long_and_broken_pages_take_linear_time(html):
    assert PageReader(html).blocks[0][2].startswith("x")
