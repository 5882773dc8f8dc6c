"""Main text of invented pages, whose parts of the site change from page to page."""

import pytest
from pyspark.sql import functions as F

from tillroll.llm.page_text import extract_main_text, merge_templates, read_page


def article(i, paragraphs=3):
    return [f"Title number {i}"] + [f"Paragraph {j} of text {i}, long enough to be the article &amp; its body." for j in range(paragraphs)]


def tagged(i, parts):
    """A page with named parts, unclosed tags and a script that holds a tag."""
    title, *rest = parts
    menu = "".join(f"<li><a href=/{i}{j}>Menu {i * j}</a>" for j in range(5))
    body = "".join(f"<p><b>{p[:9]}</b>{p[9:]}<br>" for p in rest)
    return (
        f"<!DOCTYPE html><html><head><title>{title}</title><script>var t='</p>'</script></head><body><nav><ul>{menu}</ul></nav><!-- {i} -->"
        f"<div class='ad-box'>Buy {i}!</div><article><h1>{title}</h1>{body}<div class='newsletter'>Sign up {i}<form><input></form></div></article>"
        f"<section id=comments><p>Reader {i} says no.</p></section><footer>&copy; {i}</footer>"
    )


def bare(i, parts):
    """A page of nameless blocks: only other pages tell what belongs to the site."""
    title, *rest = parts
    return (
        f"<html><body><div><div>The Daily Page</div><div><a href=/a>News {i}</a> <a href=/b>Sports</a></div></div><div><h2>{title}</h2>{''.join(f'<p>{p}</p>' for p in rest)}"
        f"<div>All rights reserved by the Daily Page</div></div><div><div>Call us any time</div></div></body></html>"
    )


def plain(parts):
    return " ".join(parts).replace("&amp;", "&")


def test_articles_are_found_by_comparing_pages(spark):
    rows, wanted = [], {}
    for i in range(40):
        make, host = (tagged, "a.example.com") if i % 2 else (bare, "B.example.com")
        parts = article(i, 1 + i % 7)
        rows.append((i, f"https://{host}/{i}", make(i, parts), "old"))
        wanted[i] = plain(parts)
    long = [f"Title", *[f"Sentence {j}." for j in range(30_000)]]
    odd = [
        (100, "https://a.example.com/long", tagged(100, long), plain(long)),
        (101, None, None, ""),
        (102, "not an address", "", ""),
        (103, "https://c.example.com", "just a line &lt;of&gt; text &am", "just a line <of> text &am"),
        (104, "https://a.example.com/menu", "<body><nav>Only a menu</nav>", ""),
        (105, "https://c.example.com", "<", "<"),
    ]
    rows += [(i, url, html, "old") for i, url, html, _ in odd] + rows[:3]
    wanted |= {i: text for i, *_, text in odd}
    pages = spark.createDataFrame(rows, "page_id int, url string, html string, text string").withColumn("host", F.lit("x"))
    found = extract_main_text(pages, "url", "html").collect()
    assert {r["page_id"]: r["text"] for r in found} == wanted and len(found) == len(rows)
    assert extract_main_text(pages.limit(0), "url", "html").collect() == []


def test_copies_of_one_page_keep_their_text(spark):
    parts = article(1)
    pages = spark.createDataFrame([(i, "http://d.example.com", tagged(1, parts)) for i in range(20)], "page_id int, url string, html string")
    assert {r["text"] for r in extract_main_text(pages, "url", "html").collect()} == {plain(parts)}


def test_merged_templates_hold_both_trees():
    def leaf(kind, *children):
        return [kind, 1, 10, 0, 5, 5, list(children)]

    a = leaf("body", leaf("div", leaf("p")), leaf("div", leaf("ul"), leaf("h2")))
    b = leaf("body", leaf("div", leaf("ul"), leaf("table"), leaf("h2")), leaf("footer"))

    def kinds(node):
        return [node[0], node[1], *map(kinds, node[6])]

    assert kinds(merge_templates(a, b)) == ["body", 2, ["div", 1, ["p", 1]], ["div", 2, ["ul", 2], ["table", 1], ["h2", 2]], ["footer", 1]]


@pytest.mark.parametrize("part", ["<", "<a ", "<!--", "<div>", "<p><b>", "</div>", "<a b='", "<script>", "&", "<li>a", "<div><p>a</p></div><ul></ul>"])
def test_broken_pages_take_little_time(part):
    root, _ = read_page(part * 20_000)
    assert root.fold()
