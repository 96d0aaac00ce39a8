"""Allow and block lists for web addresses, as one trie over reversed host labels and path segments.

A rule names a host and a path. It fits the addresses of that host and of all its
subdomains whose path begins with the rule's path, segment by segment. Of several
that fit, the longest text of host and path decides; of an allow and a block rule
for the same place, the allow rule. An address that no rule fits gets the verdict
``otherwise``.

The host is what stands between the first ``://`` and the next ``/``, ``?`` or
``#``, in lower case; the path goes on to the next ``?`` or ``#``. A missing
address, or one without ``://``, has neither, and only a rule without host and path
fits it. Repeated addresses are judged alike, other columns are kept, and an empty
table stays empty.

Every worker gets the whole trie, so a list may hold ``MOST_RULES`` rules: about
0.4 GB. A longer one is refused, never cut.
"""

from __future__ import annotations

import re
from collections.abc import Iterable
from typing import NamedTuple

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

MOST_RULES = 1_000_000

#: A path as its segments and the slashes between them.
STEPS = re.compile(r"/|[^/]+")

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


class Rule(NamedTuple):
    verdict: str  # allow or block
    host: str
    path: str = "/"

    @property
    def text(self) -> str:
        return self.host + self.path


class UrlTrie:
    """Nested dictionaries: from host labels, last one first, to the steps of the path. ``None`` leads to a rule."""

    def __init__(self, rules: Iterable[Rule]):
        self.root: dict = {}
        for count, rule in enumerate(rules, 1):
            if count > MOST_RULES:
                raise ValueError(f"more than {MOST_RULES} rules; filter by parts of the list, one after the other")
            node = self.root
            for step in (*labels(rule.host), *STEPS.findall(rule.path)):
                node = node.setdefault(step, {})
            if None not in node or rule.verdict == "allow":
                node[None] = rule

    def find(self, host: str, path: str) -> Rule | None:
        """The longest rule that fits; a longer host decides between equally long ones."""
        steps, best, node = STEPS.findall(path), None, self.root
        for label in (*labels(host), None):
            below = node
            for step in (*steps, None):
                if (rule := below.get(None)) and (best is None or len(rule.text) >= len(best.text)):
                    best = rule
                if (below := below.get(step)) is None or step is None:
                    break
            if label is None or (node := node.get(label)) is None:
                return best


def labels(host: str) -> list[str]:
    return host.split(".")[::-1] if host else []


def host_of(url: Column) -> Column:
    return F.coalesce(F.translate(F.regexp_extract(url, "://([^/?#]*)", 1), UPPER, LOWER), F.lit(""))


def path_of(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, "://[^/?#]*([^?#]*)", 1), F.lit(""))


def verdicts(spark: SparkSession, url: Column, rules: Iterable[Rule], otherwise: str = "allow") -> Column:
    """``host``, ``path``, ``rule`` (its host and path, or null) and ``verdict`` of an address."""
    trie = spark.sparkContext.broadcast(UrlTrie(rules))

    @F.pandas_udf("rule string, verdict string")
    def judge(hosts: pd.Series, paths: pd.Series) -> pd.DataFrame:
        found = map(trie.value.find, hosts, paths)
        return pd.DataFrame([(r.text, r.verdict) if r else (None, otherwise) for r in found],
                            columns=["rule", "verdict"])

    host, path = host_of(url), path_of(url)
    judged = judge(host, path)
    return F.struct(host.alias("host"), path.alias("path"), judged["rule"].alias("rule"),
                    judged["verdict"].alias("verdict"))


def allowed(documents: DataFrame, rules: Iterable[Rule], url: str = "url") -> DataFrame:
    """The rows whose address isn't blocked."""
    return documents.where(verdicts(documents.sparkSession, F.col(url), rules)["verdict"] == "allow")
