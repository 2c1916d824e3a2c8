"""Rules against a plain reading of them, and trees against addresses held out from learning."""

import random
import re

import numpy as np

from casaflow.llm.url_filter import ALLOW, BLOCK, RULES, BoostedTrees, judge_urls

SCHEMA = "page_id long, url string, html string, rule string, risk string"

# made up for the test
ADDRESSES = [
    None, "", "no scheme", "example.com/en/", "http://example.com/en/", "http://EXAMPLE.com/en/x?a=b", "x://com/", "x://com",
    "http://www.example.com/en/1", "http://m.www.example.com/en/1", "http://wwww.example.com/en/1", "http://a.com/EN/",
    "http://notexample.com/en/", "http://a.net/es/", "http://a.net/es", "http://net/fr/#x", "http://a.net?x/es/",
    "http://a.net:80/es/", "http://a.org/://b.com/en/", "http://", "http:///en/", "http://É.com/é/\n/x#y?z", "://a.net/fr/ ",
]


def expected(url):
    match = re.search("://([^/?#]*)([^?#]*)", url or "")
    host, path = (re.sub("[A-Z]", lambda m: m[0].lower(), match[1]), match[2]) if match else ("", "")
    fits = []
    for verdict, rule in RULES:
        name, rest = rule.split("/", 1)
        if (host == name or host.endswith("." + name)) and path.startswith("/" + rest):
            fits.append((len(rule), rule, verdict))
    return host, path, *(max(fits)[1:] if fits else (None, None))


def test_rules_decide_where_they_fit(spark):
    rows = [(i, u, "<p>", "r", "x") for i, u in enumerate(ADDRESSES * 2)] + [(None, ADDRESSES[4], None, None, None)]
    rows.append((99, "http://a.org/" + "long/" * 20_000, "", None, None))
    got = judge_urls(spark.createDataFrame(rows, SCHEMA)).collect()
    assert len(got) == len(rows)
    urls = {i: u for i, u, *_ in rows}
    for r in got:
        host, path, rule, verdict = expected(urls[r["page_id"]])
        assert (r["host"], r["path"], r["rule"]) == (host, path, rule)
        assert r["verdict"] == (verdict or r["verdict"]) and r["verdict"] in (ALLOW, BLOCK) and 0 <= r["risk"] <= 1


def test_without_rows_or_rules(spark):
    assert judge_urls(spark.createDataFrame([], SCHEMA)).count() == 0
    rows = spark.createDataFrame([(1, "http://a.net/es/", None, None, None)], SCHEMA)
    assert judge_urls(rows, rules=()).first()["verdict"] == ALLOW


def test_addresses_like_blocked_ones_are_blocked(spark):
    """Nine in ten hosts with many digits are on the list; the others, which no rule knows, are found by their looks."""
    pick = random.Random(1)
    rules, rows = [], []
    for i in range(1600):
        bad = i % 4 == 0
        host = ("".join(pick.choices("0123456789x-", k=14)) if bad else "".join(pick.choices("abcdefgh", k=9))) + ".org"
        if bad and i % 40:
            rules.append((BLOCK, host + "/"))
        rows += [(2 * i + bad, f"http://{host}/{'a/b/c/d?x=1&y=2' if bad else 'news'}", None, None, None)] * 3
    got = [r for r in judge_urls(spark.createDataFrame(rows, SCHEMA), rules).collect() if r["rule"] is None]
    for bad in (0, 1):
        right = [(r["verdict"] == BLOCK) == bool(bad) for r in got if r["page_id"] % 2 == bad]
        assert len(right) >= 120 and np.mean(right) > 0.9


def test_trees_learn_a_rule_of_two_features():
    x = np.random.default_rng(2).random((4000, 5))
    y = ((x[:, 1] > 0.4) ^ (x[:, 3] > 0.6)).astype(float)
    p = BoostedTrees().fit(x[:3000], y[:3000]).predict(x[3000:])
    assert ((p > 0.5) == y[3000:]).mean() > 0.95
