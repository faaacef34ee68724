"""Url rules against a plain reading of them, and learnt templates."""

from __future__ import annotations

import math
import random
import re
from collections import Counter, defaultdict

from docketflow.llm.queries import SITE_RULES
from docketflow.llm.url_filter import DIFFERENT, LEAST_PURITY, NAMED_PAGES, SMOOTHING, SiteRule, judge_urls

URLS = {
    "http://A.Example.com/en/1?x=/fr/": ("a.example.com", "/en/1", "example.com/en/", "block"),
    "https://www.example.com/en/": ("www.example.com", "/en/", "www.example.com/en/", "allow"),
    "https://myexample.com/en/": ("myexample.com", "/en/", "com/", "allow"),
    "x://net/es/#y://z": ("net", "/es/", "net/es/", "block"),
    "http://com": ("com", "", None, "allow"),
    "http://b.net?/fr/": ("b.net", "", None, "allow"),
    "no scheme": ("", "", None, "allow"),
    "": ("", "", None, "allow"),
    None: ("", "", None, "allow"),
    "http://a.org/É/x\ny#z": ("a.org", "/É/x\ny", None, "allow"),
}


def test_rules_match_hosts_and_paths(spark):
    pages = spark.createDataFrame([(u, None, 1) for u in URLS] * 2, "url string, bad int, rule int")
    rows = judge_urls(pages, SITE_RULES).collect()
    assert len(rows) == 2 * len(URLS)
    for r in rows:
        assert (r.host, r.path, r.rule, r.verdict) == URLS[r.url], r.url
    assert judge_urls(pages.limit(0), SITE_RULES).count() == 0


def test_a_bad_branch_is_rejected_and_its_neighbours_are_not(spark):
    rows = [(f"http://a.org/news/{i}", 0) for i in range(60)]
    rows += [(f"http://a.org/spam/{i}/x{i}", 1) for i in range(60)]
    rows += [(f"http://b.org/{i}", i % 10 == 0) for i in range(60)]
    pages = spark.createDataFrame([(u, int(b)) for u, b in rows], "url string, bad int")
    blocked = {r.url for r in judge_urls(pages, ()).filter("verdict = 'block'").collect()}
    assert blocked == {u for u, _ in rows if "/spam/" in u}


def test_labels_elsewhere_tell_about_hosts_without_any(spark):
    rules = (SiteRule("block", "a.org/pills/"), SiteRule("allow", "a.org/"), SiteRule("block", "b.org/pills/"), SiteRule("allow", "b.org/"))
    urls = [f"http://{host}.org/{part}/{i}" for host in "abc" for part in ("pills", "news") for i in range(40)]
    pages = spark.createDataFrame([(u,) for u in [*urls, "http://d.org/other"]], "url string")
    blocked = {r.url for r in judge_urls(pages, rules).where("verdict = 'block'").collect()}
    assert blocked == {u for u in urls if "/pills/" in u}


def verdicts_by_tree(rows: list[tuple[str, int | None]]) -> set[str]:
    """Rejected urls, from a tree of dictionaries."""
    pages = [(u.split("/")[2], [re.sub("[0-9]+", "*", s) for s in u.split("/")[3:] if s], bad) for u, bad in rows]
    branches = [()] * len(pages)
    for level in range(max(len(p) for _, p, _ in pages)):
        place = lambda i: (pages[i][0], branches[i], pages[i][1][level]) if len(pages[i][1]) > level else None
        support = Counter(map(place, range(len(pages))))
        branches = [
            b if place(i) is None else (*b, pages[i][1][level] if support[place(i)] >= NAMED_PAGES else "*") for i, b in enumerate(branches)
        ]
    own, usual = defaultdict(lambda: [0, 0]), defaultdict(lambda: [0, 0])
    for (host, _, bad), branch in zip(pages, branches, strict=True):
        for depth in range(len(branch) + 1):
            for count in (own[host, branch[:depth]], usual[branch[:depth]]):
                count[0] += bad is not None
                count[1] += bad or 0
    smooth = lambda count, rate: (count[1] + SMOOTHING * rate) / (count[0] + SMOOTHING)
    overall = usual[()][1] / usual[()][0]
    rate = {(host, node): smooth(count, smooth(usual[node], overall)) for (host, node), count in own.items()}
    blocked = set()
    for (url, _), (host, _, _), branch in zip(rows, pages, branches, strict=True):
        standing = rate[host, ()] if own[host, ()][0] else 0
        for depth in range(1, len(branch) + 1):
            above, here, examples = rate[host, branch[: depth - 1]], rate[host, branch[:depth]], usual[branch[:depth]][0]
            if examples and abs(here - above) > DIFFERENT * math.sqrt(above * (1 - above) / examples):
                standing = here
        if 1 - standing < LEAST_PURITY:
            blocked.add(url)
    return blocked


def test_deep_paths_are_judged_as_by_a_plain_tree(spark):
    rng = random.Random(3)
    deep = [(f"http://a.org/x/y/z/v/w/{part}/{i}", int(part == "bad")) for part in ("bad", "good") for i in range(30)]
    mixed = [
        (f"http://{host}.org/" + "/".join(rng.choice(["p", "q", "r7", str(i)]) for _ in range(rng.randrange(7))), None)
        for host in "abcd"
        for i in range(150)
    ]
    mixed = [(u, rng.choice([None, int("/p/q" in u or rng.random() < 0.2)])) for u, _ in mixed]
    rows = deep + list(dict(mixed).items())
    pages = spark.createDataFrame(rows, "url string, bad int")
    blocked = {r.url for r in judge_urls(pages, ()).where("verdict = 'block'").collect()}
    assert blocked == verdicts_by_tree(rows)
    assert {u for u, bad in deep if bad} == {u for u, _ in deep} & blocked and blocked > {u for u, bad in deep if bad}
