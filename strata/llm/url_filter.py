"""Allow and block lists for web addresses.

A rule is a host with a path, such as ``example.org/news/``.  It fits the
host and its subdomains where the address's path starts with the rule's.  The
rules form a trie over the reversed labels of the host, then the segments of the
path; the last segment of a rule may be the beginning of a longer one.  The
longest fitting rule decides (counted in characters; of equal ones that with the
longer host, and a rule given twice blocks).  Where none fits, the verdict is
``default``.

* A null address, or one without ``://``, has an empty host and path; no rule
  fits it.
* The trie is broadcast; rule lists above ``block_rules`` are dealt into several
  tries that are asked in turn, so each has a bounded size.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

import pandas as pd
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLOCK_RULES = 1_000_000
VERDICT = "struct<rule:string,verdict:string>"


def host_of(url: Column) -> Column:
    found = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(found, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def path_of(url: Column) -> Column:
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def trie(rules: Iterable[tuple[str, str]]) -> dict:
    """Nested tables of (verdict, rule): host labels from the last to the first, then ``/`` and path segments.

    The key None of a node holds the rules that end there, by the beginning
    that the next segment must have.
    """
    root: dict = {}
    for verdict, rule in rules:
        host, slash, path = rule.partition("/")
        node = root
        for label in reversed(host.lower().split(".")):
            node = node.setdefault(label, {})
        *whole, last = (slash + path).split("/")
        node = node.setdefault("/", {})
        for segment in whole:
            node = node.setdefault(segment, {})
        ends = node.setdefault(None, {})
        if ends.get(last, ("allow",))[0] != "block":
            ends[last] = verdict, rule
    return root


def judge(host: str, path: str, root: dict) -> tuple[str, str] | None:
    """(verdict, rule) of the longest rule in the trie that fits, or None."""
    best, node = None, root
    for label in reversed(host.split(".")):
        if (node := node.get(label)) is None:
            break
        below = node.get("/")
        for segment in path.split("/"):
            if below is None:
                break
            ends = below.get(None, {})
            for size in range(len(segment) + 1 if ends else 0):
                found = ends.get(segment[:size])
                if found and (best is None or rank(*found) > rank(*best)):
                    best = found
            below = below.get(segment)
    return best


def _asking(shared: Broadcast) -> Callable[..., Column]:
    """Function of host, path and the rule found so far: the better one of that and the trie's."""
    @F.pandas_udf(VERDICT)
    def ask(hosts: pd.Series, paths: pd.Series, so_far: pd.DataFrame) -> pd.DataFrame:
        rows = []
        for host, path, rule, verdict in zip(hosts, paths, so_far["rule"], so_far["verdict"]):
            found = judge(host, path, shared.value)
            better = found and (rule is None or rank(*found) > rank(verdict, rule))
            rows.append((found[1], found[0]) if better else (rule, verdict))
        return pd.DataFrame(rows, columns=["rule", "verdict"])

    return ask


def judge_urls(pages: DataFrame, rules: list[tuple[str, str]], url_col: str = "url", default: str = "allow",
               block_rules: int = BLOCK_RULES) -> DataFrame:
    """``pages`` packed as column row, with host, path, rule and verdict; ``rules`` are (allow or block, host/path)."""
    judged = pages.select(F.struct(*[pages[f"`{c}`"] for c in pages.columns]).alias("row"),
                          host_of(pages[url_col]).alias("host"), path_of(pages[url_col]).alias("path"),
                          F.struct(F.lit(None).cast("string").alias("rule"), F.lit(default).alias("verdict")).alias("found"))
    for at in range(0, len(rules), block_rules):
        shared = pages.sparkSession.sparkContext.broadcast(trie(rules[at: at + block_rules]))
        judged = judged.withColumn("found", _asking(shared)("host", "path", "found"))
    return judged.select("row", "host", "path", "found.rule", "found.verdict")


def rank(verdict: str, rule: str) -> tuple[int, int, bool]:
    """Order of fitting rules: the last one decides."""
    return len(rule), len(rule.partition("/")[0]), verdict == "block"
