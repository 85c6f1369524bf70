import random
import re

import pytest

from topicgraph.llm import urls as U

RULES = [("org/", "allow"), ("example.org/es/", "block"), ("example.org/en/1", "block"), ("com/fr/", "allow"), ("com/de/", "block")]


def plain(url):
    if url is None or "://" not in url:
        return "", "", None, None
    rest = url.split("://", 1)[1]
    host = re.split("[/?#]", rest, maxsplit=1)[0]
    path = re.split("[?#]", rest[len(host):], maxsplit=1)[0]
    host = "".join(c.lower() if c.isascii() else c for c in host)
    fits = [r for r in RULES if ("." + host).endswith("." + r[0].split("/")[0]) and path.startswith(r[0][r[0].index("/"):])]
    best = max(fits, key=lambda r: len(r[0]), default=(None, None))
    return host, path, *best


def test_parts_and_rules(spark):
    odd = [None, "", "no scheme", "http://", "http://A.Example.ORG/en/12?x=/es/", "x://É.org", "http://b.org?u=://c.com/de/", "http://b.org#/x",
           "https://notorg/", "https://shop.com/de/a", "https://com/fr/", "https://a.example.org/es/1", "https://a.example.org/en/2", "://x.com/de/?", "http://x.net/\n/a"]
    pages = spark.createDataFrame([(i, u, "clash") for i, u in enumerate(odd + odd)], "page_id long, url string, host string")
    rows = U.judge_urls(pages, RULES).collect()
    assert len(rows) == 2 * len(odd)
    for r in rows:
        host, path, rule, verdict = plain(r.url)
        assert (r.host, r.path, r.rule) == (host, path, rule), r.url
        assert r.verdict == verdict if verdict else r.verdict in ("allow", "block")
    assert U.judge_urls(pages.limit(0), RULES).count() == 0


@pytest.fixture(scope="module")
def shop(spark):
    """Made-up urls of one host: its ads are labelled as blocked, its news as allowed."""
    rows = [f"http://s.net/ads/{i}/x" for i in range(300)] + [f"http://s.net/news/{i}" for i in range(300)]
    return spark.createDataFrame([(u,) for u in rows], "url string")


def test_templates_generalise_labelled_branches(shop):
    rules = [("s.net/ads/1", "block"), ("s.net/news/1", "allow")]
    rows = U.judge_urls(shop, rules).collect()
    assert {r.verdict for r in rows if "/ads/" in r.url} == {"block"}
    assert {r.verdict for r in rows if "/news/" in r.url} == {"allow"}
    assert {r.template for r in rows} == {"/ads/*/*", "/news/*"}


def plain_tree(urls, share, at=1, above="", common=0.02, prior=10):
    """Templates and shares of one host's (path, labelled, blocked), by the tree's definition."""
    kids = {}
    for url in urls:
        kids.setdefault((url[0].split("/")[at:] or [""])[0], []).append(url)
    sums = lambda rows: (sum(r[1] for r in rows), sum(r[2] for r in rows))
    l, b = sums(urls)
    branches, rest = [], []
    for name, rows in kids.items():
        labelled, blocked = sums(rows)
        beside = (b - blocked + prior * share) / (l - labelled + prior)
        apart = not labelled or abs(blocked - beside * labelled) - 0.5 > 3 * (labelled * beside * (1 - beside)) ** 0.5
        if apart and name and len(rows) >= common * len(urls):
            branches.append((name, rows))
        else:
            rest += rows
    out = {}
    for name, rows in [*branches, *([("*", rest)] if rest else [])]:
        labelled, blocked = sums(rows)
        own, template = (blocked + prior * share) / (labelled + prior), f"{above}/{name}"
        deeper = [r for r in rows if labelled >= prior and len(r[0].split("/")) > at + 1]
        out |= {r[0]: (template, own) for r in rows if r not in deeper}
        if deeper:
            out |= plain_tree(deeper, own, at + 1, template)
    return out


def test_tree_equals_the_plain_one(spark):
    """Invented paths of up to five segments; labels depend on some of them."""
    rng = random.Random(12)
    urls = []
    for i in range(900):
        path = "".join(f"/{rng.choice(['a', 'b', 'c', str(i)])}" for _ in range(rng.randrange(6))) + (f"/{i}" if i % 3 else f"/x{i}/")
        labelled = int(rng.random() < 0.5 and not path.startswith("/c"))
        urls.append((path, labelled, labelled * int(path.startswith("/a") != ("/b/b" in path))))
    rows = [(host, *u) for host in ("h", "g") for u in urls]
    table = spark.createDataFrame(rows, "host string, path string, labelled long, blocked long").selectExpr("*", "1L as n")
    share = sum(u[2] for u in urls) / sum(u[1] for u in urls)
    want = plain_tree(urls, share)
    got = U.template_shares(table).collect()
    assert len(got) == 2 * len(want) and len({r.template for r in got}) > 5
    for r in got:
        assert r.template == want[r.path][0] and r.blocked_share == pytest.approx(want[r.path][1]), r.path


def test_branches_without_labels_are_not_blocked_for_a_labelled_one(spark):
    """Made-up urls: a rule blocks one language of a host, which says nothing about the others."""
    rows = [f"http://s.net/{lang}/{i}" for lang in ("de", "en", "es") for i in range(100)]
    rows += [f"http://t.net/news/{i}" for i in range(200)]
    pages = spark.createDataFrame([(u,) for u in rows], "url string")
    verdicts = U.judge_urls(pages, [("s.net/de/", "block"), ("t.net/", "allow")]).collect()
    assert {r.verdict for r in verdicts if "/de/" in r.url} == {"block"}
    assert {r.verdict for r in verdicts if "/de/" not in r.url} == {"allow"}
    assert {"/de/*", "/en", "/es"} <= {r.template for r in verdicts}
