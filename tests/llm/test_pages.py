import json
import random

import pytest

from topicgraph.llm import pages as P


def blocks(html):
    return [text for _, text, _ in P.Page(html).blocks]


def test_odd_markup_is_read():
    assert blocks("") == blocks("<p>") == blocks("<!-- a") == []
    assert blocks("a<br>b &amp;lt; &#233;&nbsp;c <p>d<p>e</b></div>f") == ["a b &lt; é c", "d", "e", "f"]
    assert blocks("1 < 2") == ["1 < 2"]
    assert blocks("<script>if (a<b) '</p>'</script>x<style>p{}</style ><SCRIPT>") == ["x"]
    assert blocks('<p title="a>b">x</p><p title="open>y</p>') == ["x", "y"]
    assert blocks("<ul><li>a<li>b<ul><li>c</ul><li>d</ul>") == ["a", "b", "c", "d"]
    assert blocks("<form><p>no</p></form><p>yes") == ["yes"]
    assert blocks("<div>" * 20_000 + "deep") == ["deep"]
    assert blocks("<p>" + "x " * 200_000) == ["x " * 199_999 + "x"]


def test_repeated_neighbours_are_one_node():
    assert P.Page("<ul><li>a<li>b</ul><p>c<p>d<h2>e</h2><p>f").tree[1] == [["ul", [["li", []]]], ["p", []], ["h2", []], ["p", []]]


def plain_match(a, b):
    """Simple tree matching by its recursive definition."""
    if a[0] != b[0]:
        return 0

    def best(i, j):
        return 0 if not i or not j else max(best(i - 1, j), best(i, j - 1), best(i - 1, j - 1) + plain_match(a[1][i - 1], b[1][j - 1]))

    return 1 + best(len(a[1]), len(b[1]))


def test_matching_equals_its_definition_and_merged_trees_hold_both():
    rng = random.Random(2)

    def tree(depth):
        return [rng.choice("ab"), [tree(depth - 1) for _ in range(rng.randrange(4) if depth else 0)]]

    for _ in range(60):
        a, b = tree(3), tree(3)
        b[0] = a[0]
        size = plain_match(a, b)
        assert P.matched(a, b, {})[0] == size
        nodes = sum(1 for _ in P.walk(a)) + sum(1 for _ in P.walk(b)) - size
        first, second = json.dumps(a), json.dumps(b)
        P.merge(a, b)
        assert sum(1 for _ in P.walk(a)) == nodes
        for one in (first, second):
            assert P.matched(json.loads(one), a, {})[0] == sum(1 for _ in P.walk(json.loads(one)))


def page(body, title="t"):
    return f"<!DOCTYPE html><html><head><title>{title}</title></head><body class='has-sidebar'>{body}</body></html>"


@pytest.fixture(scope="module")
def sites(spark):
    """Made-up pages: a host with article elements, one with plain tables of divs, copies, single pages and odd rows."""
    rows, want = [], []
    for i in range(30):
        text = [f"Title {i} of the day", f"First words about {i} &amp; more.", f"Second <b>bold</b> part {i}"]
        rows.append((f"https://News.example/{i}", page(
            f"<nav><a href=/>Home {i}</a></nav><div class=ad>Buy {i} now, it is a very good thing to buy</div><article><header><h1>{text[0]}</h1></header>"
            f"<p>{text[1]}<p>{text[2]}</p><p>Thank you for reading.</p><div class='comments'><p>I think {i}</p></div></article><aside>Other {i}</aside><footer>&copy; {i}</footer>")))
        want.append(f"Title {i} of the day\nFirst words about {i} & more.\nSecond bold part {i}")
        rows.append((f"http://old.example/{i}?q", page(
            f"<div><div>Welcome to the old site</div><div><a href=a>Back {i}</a></div><table><tr><td><h2>Head {i}</h2>Own text number {i}</td></tr></table><div>Made with care</div></div>")))
        want.append(f"Head {i}\nOwn text number {i}")
        rows.append((f"http://copy.example/{i}", page("<main><p>The same long text on all of these pages.</p></main>")))
        want.append("The same long text on all of these pages.")
    rows += [("http://one.example/", page("<header>Site</header><div id=content><p>Only page</p></div>")), (None, "just text"), ("x", None), ("http://e.example", "")]
    want += ["Only page", "just text", "", ""]
    return spark.createDataFrame([(i, *r, "old", "c") for i, r in enumerate(rows)], "page_id long, url string, html string, text string, host string"), want


def test_main_texts(sites):
    pages, want = sites
    found = P.main_texts(pages.repartition(5))
    assert found.columns == ["page_id", "url", "html", "host", "text"]
    got = {r.page_id: r.text for r in found.collect()}
    assert [got[i] for i in range(len(want))] == want
    assert P.main_texts(pages.limit(0)).count() == 0
