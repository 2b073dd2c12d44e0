import random
import re
from urllib.parse import urljoin

from pyspark.sql import functions as F

from contrail.llm.url_filter import judge_pages, page_identity, resolve_link

# Addresses and pages are made up for the test.
RULES = [("block", "net", "/"), ("allow", "example.net", "/en/"), ("block", "example.com", "/de/")]
PAGES = [
    (1, "HTTP://WWW.Example.NET/en/1?x=/#y", None, "allow", "example.net/en/"),
    (2, "https://other.net/1", None, "block", "net/"),
    (3, "https://planet/1", None, "allow", None),
    (4, "https://mirror.org/a", '<link href="https://other.net/1" rel="canonical">', "block", None),
    (5, "https://far.org/b", '<META http-equiv="Refresh" content="0; url=https://mirror.org/a">', "block", None),
    (6, "https://both.org/c", '<link rel=canonical href="http://example.net/en/1?x=/">', "allow", None),
    (7, "https://both.org/c#top", '<link rel="canonical" href="//example.com/de/9">', "allow", None),
    (8, "http://example.com/de/9", None, "block", "example.com/de/"),
    (9, None, None, "allow", None),
    (10, "no address", '<link rel="canonical" href="https://other.net/1">', "allow", None),
    (10, "no address", None, "allow", None),
]


def test_rules_and_aliases(spark):
    pages = spark.createDataFrame([p[:3] for p in PAGES], "page_id long, url string, html string")
    found = judge_pages(pages, RULES).collect()
    assert sorted((r["page_id"], r["verdict"], r["rule"]) for r in found if r["page_id"] < 10) == [(p[0], p[3], p[4]) for p in PAGES[:9]]
    assert [r["verdict"] for r in found if r["page_id"] == 10] == ["allow", "allow"]
    by_id = {r["page_id"]: (r["host"], r["path"]) for r in found}
    assert by_id[1] == ("www.example.net", "/en/1") and by_id[9] == by_id[10] == ("", "")


def test_empty_table(spark):
    assert judge_pages(spark.createDataFrame([], "page_id long, url string, html string"), RULES).collect() == []


def test_links_lead_where_a_browser_goes(spark):
    urls = ["http://a.org/x/y/page.html?q=1#top", "https://a.org", "http://a.org/x/"]
    links = ["../c.html", "c.html", "./c.html", "../../../c", "/r?a=1&b=2", "?id=2", "//b.org/z", "https://b.org/../z", "d/../e/", "#part", "a:b/c"]
    df = spark.createDataFrame([(u, li) for u in urls for li in links], "url string, link string")
    own = page_identity(resolve_link(F.col("url"), F.col("link")))
    for url, link, found, joined in df.select("url", "link", own, page_identity(F.col("url"))).collect():
        if link == "a:b/c":
            assert found is None
        elif link == "#part":
            assert found == joined
        elif "://" not in link:
            scheme, rest = urljoin(url, link).split("://")
            assert found == re.sub(r"/(?=\?|$)", "", rest), (url, link)  # a closing slash makes no difference
    escaped = spark.createDataFrame([("http://a.org/", "/r?a=1&amp;b=2")], "url string, link string")
    assert escaped.select(resolve_link(F.col("url"), F.col("link"))).first()[0] == "http://a.org/r?a=1&b=2"


def test_random_links_spread_verdicts_like_a_search(spark):
    """Against visiting every page that can be reached from each one."""
    rng = random.Random(5)
    hosts = ["a.net", "example.net", "b.org", "c.org", "d.org", "e.org", "f.org"]
    urls = [f"http://{rng.choice(hosts)}/en/{i}" for i in range(150)]
    links = {u: rng.choice(urls) if rng.random() < 0.7 else None for u in urls}
    pages = [(i, u, f"<link rel='canonical' href='{links[u]}'>" if links[u] else None) for i, u in enumerate(urls)]

    def own(url):
        return "allow" if "//example.net" in url else "block" if ".net/" in url else None

    near = {u: {v for v in urls if links[u] == v or links[v] == u} for u in urls}
    expected = {}
    for i, u in enumerate(urls):
        seen, todo = {u}, [u]
        while todo:
            new = near[todo.pop()] - seen
            seen |= new
            todo += new
        expected[i] = own(u) or min(filter(None, map(own, seen)), default="allow")
    found = judge_pages(spark.createDataFrame(pages, "page_id long, url string, html string"), RULES).collect()
    assert {r["page_id"]: r["verdict"] for r in found} == expected and set(expected.values()) == {"allow", "block"}
