"""Rules by a plain reading, and templates learned from the pages that rules settle."""

import random
from collections import Counter, defaultdict

import pytest

from shoplens.llm.urls import RULES, judge_urls, pooled_labels

URLS = [
    "http://a.Example.ORG/es/1", "https://example.org/en/12?x", "https://example.org/en/2#t", "http://x.org", "http://org/", "ftp://shop.com/fr/", "http://com/de/1",
    "http://notexample.org/es/", "http://a.com/DE/", "no scheme", None, "", "x://y://z/a", "http://h.com/fr\n/x", "http://É.COM/de/?q=http://z.org/", "http://a.com/" + "de/" * 5000,
]


def by_hand(url, rules=RULES):
    rest = (url or "").partition("://")
    host_path = rest[2] if rest[1] else ""
    cut = min([host_path.find(c) for c in "?#" if c in host_path] or [len(host_path)])
    host, slash, path = host_path[:cut].partition("/")
    host = "".join(c.lower() if "A" <= c <= "Z" else c for c in host)
    path, best = slash + path, None
    for verdict, rule in rules:
        rule_host, rule_path = rule.split("/")[0], rule[rule.index("/") :]
        if (host == rule_host or host.endswith("." + rule_host)) and path.startswith(rule_path) and (best is None or len(rule) > len(best[1])):
            best = (verdict, rule)
    return host, path, best


def test_rules(spark):
    pages = spark.createDataFrame([(i, u, "x") for i, u in enumerate(URLS)] * 2, "page_id long, url string, host string")
    rows = judge_urls(pages).collect()
    assert len(rows) == 2 * len(URLS)
    for r in rows:
        host, path, best = by_hand(URLS[r.page_id])
        assert (r.host, r.path, r.rule) == (host, path, best and best[1]) and r.verdict == (best[0] if best else "allow")


def test_templates_with_mostly_blocked_pages_are_rejected(spark):
    """Made-up shop: article pages beginning with 1 are blocked by a rule, the others look the same."""
    urls = [f"http://s.test/ads/{n}" for n in range(100, 300)] + [f"http://s.test/{a}/{n}" for a in ("blog", "news") for n in range(200)] + ["http://new.test/ads/1"]
    rules = (("block", "s.test/ads/1"), ("allow", "s.test/blog/"), ("allow", "s.test/news/1"))
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    rows = {urls[r.page_id]: r for r in judge_urls(pages, rules).collect()}
    assert rows["http://s.test/ads/250"].template == "s.test/ads/*" and rows["http://s.test/ads/250"].rule is None
    assert {u.split("/")[3] for u, r in rows.items() if r.verdict == "block"} == {"ads"}
    assert all(r.verdict == "block" for u, r in rows.items() if u.startswith("http://s.test/ads/")) and rows["http://new.test/ads/1"].verdict == "allow"


def apart(n, b, m, c):
    p = (b + c + 1) / (n + m + 2)
    return abs(b / n - c / m) > 2 * (p * (1 - p) * (1 / n + 1 / m)) ** 0.5


def learned(urls, rules):
    """Blocked share of every URL's template, grown page by page with the default parameters."""
    pages = [(*by_hand(u, rules), u) for u in urls]
    count = lambda rows: (sum(r[2] is not None for r in rows), sum(r[2] is not None and r[2][0] == "block" for r in rows))
    labels, blocked = count(pages)
    shares = {}

    def grow(rows, level, share):
        shares.update({r[3]: share for r in rows})
        total, total_blocked = count(rows)
        if len(rows) < 10 or len({r[1] for r in rows}) < 2 or not total:
            return
        segments = defaultdict(list)
        for r in rows:
            if len(parts := r[1].split("/")) > level:
                segments[parts[level]].append(r)
        branches = defaultdict(list)
        for segment, own in segments.items():
            n, b = count(own)
            m, c = total - n, total_blocked - b
            name = "*"
            if len(own) >= 5 and 20 * len(own) >= len(rows):
                name = segment
            elif n >= 5 and m >= 5 and apart(n, b, m, c):
                name = "*+" if b / n > c / m else "*-"
            branches[name] += own
        names = list(branches)
        for name, (n, b) in zip(names, pooled_labels([(x, *count(branches[x])) for x in names], 2.0)):
            grow(branches[name], level + 1, (b + 10 * share) / (n + 10))

    for host in {r[0] for r in pages}:
        own = [r for r in pages if r[0] == host]
        n, b = count(own)
        grow(own, 1, (b + 10 * (blocked + 1) / (labels + 2)) / (n + 10))
    return shares


def test_deep_segments_decide(spark):
    """Made-up host whose paths differ only in the fourth segment."""
    urls = [f"http://h.test/a/b/c/{kind}/{n}" for kind in ("bad", "good") for n in range(100, 400)]
    rules = (("block", "h.test/a/b/c/bad/1"), ("allow", "h.test/a/b/c/good/1"))
    rows = judge_urls(spark.createDataFrame(list(enumerate(urls)), "page_id long, url string"), rules).collect()
    assert Counter((r.verdict, r.path.split("/")[4]) for r in rows) == {("block", "bad"): 300, ("allow", "good"): 300}


def test_rare_segments_with_telling_labels_stay_apart(spark):
    """Made-up users with a sixtieth of all pages each; rules know the pages that begin with 1."""
    urls = [f"http://u.test/user{u}/{n}" for u in range(60) for n in range(100, 240)]
    rules = tuple((("block" if u == 7 else "allow"), f"u.test/user{u}/1") for u in range(60))
    rows = judge_urls(spark.createDataFrame(list(enumerate(urls)), "page_id long, url string"), rules).collect()
    assert {r.host + "/" + r.path.split("/")[1] for r in rows if r.verdict == "block"} == {"u.test/user7"}


@pytest.mark.parametrize("seed", [1, 2])
def test_shares_equal_those_grown_page_by_page(spark, seed):
    """Made-up sites with paths of up to seven segments, repeated URLs and ends at every depth."""
    rng = random.Random(seed)
    tree = lambda: "/".join(rng.choice(["x", "y", "z", str(rng.randrange(400))]) for _ in range(rng.randrange(8)))
    urls = [f"http://{rng.choice('pppq')}.test/{tree()}" for _ in range(1500)] + ["http://p.test/x/y/x/y"] * 90 + ["http://q.test", "none"]
    rules = (("block", "test/x/y"), ("allow", "test/x/z"), ("block", "p.test/y/x/1"), ("allow", "p.test/y/"), ("block", "test/3"), ("allow", "test/1"))
    want = learned(urls, rules)
    rows = judge_urls(spark.createDataFrame(list(enumerate(urls)), "page_id long, url string"), rules).collect()
    assert len(rows) == len(urls) and len({r.template for r in rows}) > 30
    assert {urls[r.page_id]: r.blocked_share for r in rows} == pytest.approx(want)


def test_branches_join_only_if_all_members_stay_alike():
    steps = [(f"b{i}", 200, 20 * i) for i in range(11)]
    groups = {n for n in pooled_labels(steps, 2.0)}
    assert len(groups) >= 5
    assert pooled_labels([("a", 50, 1), ("b", 0, 0), ("c", 40, 1), ("d", 50, 49)], 2.0) == [(90, 2), (0, 0), (90, 2), (50, 49)]


def test_no_pages(spark):
    assert judge_urls(spark.createDataFrame([], "page_id long, url string")).collect() == []
