"""What belongs to an article stays, whatever its elements are called; what a site repeats is found by counting."""

import collections

from shoppulse.llm import pages


def texts(spark, rows):
    found = pages.extract_pages(spark.createDataFrame(rows, "page_id long, url string, html string"))
    return {r.page_id: r.text for r in found.collect()}


def test_names_within_articles_delete_no_text(spark):
    # Made-up pages of one author.
    page = lambda i: (
        f"<div class=menu>Menu</div><article><h1>Title {i}</h1><div class='byline'><div>By Ann Lee</div></div><div id=menu>Soup {i}</div>"
        f"<section class='related-work'><p>Earlier work {i}</p></section><div class=ad>Buy</div><section id='comments'>first!</section></article>"
    )
    got = texts(spark, [(i, "http://a.example/", page(i)) for i in range(60)])
    assert got == {i: f"Title {i} By Ann Lee Soup {i} Earlier work {i}" for i in range(60)}


def test_unnamed_templates_are_those_of_a_plain_count(spark):
    # Made-up pages: block k stands on every page whose number k + 2 divides; the first holds a nested list.
    blocks = ["<div><ul><li>Home<li>News</ul></div>", *(f"<div>Block {k}</div>" for k in range(1, 30))]
    plain = ["Home News", *(f"Block {k}" for k in range(1, 30))]
    held = {i: [k for k in range(30) if i % (k + 2) == 0] for i in range(100)}
    pages_with = collections.Counter(k for ks in held.values() for k in ks)
    got = texts(spark, [(i, "http://a.example/", f"<p>Story {i}</p>" + "".join(blocks[k] for k in ks)) for i, ks in held.items()])
    for i, ks in held.items():
        assert got[i] == " ".join([f"Story {i}", *(plain[k] for k in ks if pages_with[k] < 5)])


def test_menus_and_footers_are_counted_too():
    _, hashes = pages.read_page("<nav><ul><li>Home</ul></nav><article><p>Text</p></article><footer>Imprint</footer>")
    assert len(hashes) == 3
