"""The address trie against a search of all rules; hosts and addresses are made up."""

import os
import random

import duckdb
import pytest
from pyspark.sql import functions as F

from stockwise.llm import queries, url_filter
from stockwise.llm.url_filter import Rule, UrlTrie


def plain(rules, host, path):
    """Rules with whole path segments fit where their text begins the path."""
    fits = [r for r in rules if (host == r.host or host.endswith("." + r.host) or not r.host)
            and (path + "/").startswith(r.path if r.path.endswith("/") else r.path + "/")
            and len(path) >= len(r.path)]
    return max(fits, key=lambda r: (len(r.text), len(r.host), r.verdict == "allow"), default=None)


def test_the_longest_rule_decides():
    chosen = random.Random(3)
    some = lambda values, most: [chosen.choice(values) for _ in range(chosen.randrange(most + 1))]
    host = lambda: ".".join(some(["a", "bb", "ccc"], 4))
    path = lambda: "".join("/" + x for x in some(["a", "bb", "a-b", ""], 4))
    for _ in range(200):
        rules = [Rule(chosen.choice(["allow", "block"]), host(), path()) for _ in range(12)]
        trie = UrlTrie(rules)
        for h, p in [(host(), path()) for _ in range(40)]:
            assert trie.find(h, p) == plain(rules, h, p), (rules, h, p)


def test_odd_addresses(spark):
    rules = [Rule("allow", "com"), Rule("block", "x.com", "/Ads"), Rule("block", "org", "")]
    expected = {
        None: ("", "", None, "allow"), "": ("", "", None, "allow"), "x.com/Ads": ("", "", None, "allow"),
        "http://X.Com/Ads?q=/": ("x.com", "/Ads", "x.com/Ads", "block"),
        "http://x.com/Adsense": ("x.com", "/Adsense", "com/", "allow"),
        "http://ax.com/Ads": ("ax.com", "/Ads", "com/", "allow"),
        "http://x.com": ("x.com", "", None, "allow"), "http://x.com?a://b/": ("x.com", "", None, "allow"),
        "a://É.Org#x": ("É.org", "", "org", "block"), "http://x.com:80/": ("x.com:80", "/", None, "allow"),
        "http:///Ads\nb/": ("", "/Ads\nb/", None, "allow"),
    }
    rows = spark.createDataFrame([(u, "v") for u in expected] * 2, "url string, verdict string")
    found = rows.select("url", url_filter.verdicts(spark, F.col("url"), rules).alias("v")).collect()
    assert len(found) == 2 * len(expected)
    assert {r.url: tuple(r.v) for r in found} == expected
    assert url_filter.allowed(rows, rules).count() == 2 * 9
    assert url_filter.allowed(rows.limit(0), rules).count() == 0


def test_too_many_rules_are_refused(monkeypatch):
    monkeypatch.setattr(url_filter, "MOST_RULES", 2)
    with pytest.raises(ValueError, match="more than 2 rules"):
        UrlTrie([Rule("block", "a")] * 3)


def test_page_verdicts_equal_sql(spark, sf_small):
    duck = duckdb.connect()
    duck.execute(f"create view pages as select * from '{os.path.join(sf_small, 'pages.parquet')}'")
    expected = duck.execute(queries.URL_VERDICTS_SQL).fetchall()
    found = map(tuple, queries.page_url_verdicts(spark, sf_small).collect())
    assert sorted(found, key=repr) == sorted(expected, key=repr)
