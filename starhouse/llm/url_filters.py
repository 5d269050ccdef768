"""Allow and block lists for URLs, matched by a trie over reversed host labels and path segments.

A rule names a host and the start of a path, such as ``example.com/en/``.  It
fits the host and all its subdomains when the URL's path starts with the rule's.
Of several fitting rules the longest decides: first the one with more host
labels, then the one with the longer path.  A rule in both lists blocks.

The rules are one argument, compiled to nested dictionaries and broadcast;
URLs are judged where they are read, without a shuffle.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starhouse.llm.texts import packed_row, read, unpacked

# Rules of a broadcast trie, about 500 bytes each.
MAX_RULES = 1_000_000

ALLOWED = ("com/", "www.example.com/en/")
BLOCKED = ("example.com/en/", "net/es/", "net/fr/")


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased; else empty."""
    return F.translate(_part(url, 1), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; else empty."""
    return _part(url, 2)


def _part(url: Column, group: int) -> Column:
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", group), F.lit(""))


def build_trie(allow: Iterable[str], block: Iterable[str]) -> dict:
    """Host labels from the last to the first, then whole path segments; a node's rules stand under None.

    A node's rules map the rest of a path that is no whole segment to (rule, verdict).
    """
    root: dict = {}
    for verdict, rules in (("allow", allow), ("block", block)):
        for rule in rules:
            host, _, path = rule.partition("/")
            node = root
            for label in reversed(host.lower().split(".")):
                node = node.setdefault(label, {})
            *segments, rest = ("/" + path if "/" in rule else "").split("/")
            node = node.setdefault("/", {})
            for segment in segments:
                node = node.setdefault(segment + "/", {})
            node.setdefault(None, {})[rest] = (rule, verdict)
    return root


def longest_match(trie: dict, host: str, path: str) -> tuple[str | None, str | None]:
    """(rule, verdict) of the longest fitting rule, or (None, None)."""
    paths, node = [], trie
    for label in reversed(host.split(".")):
        node = node.get(label)
        if node is None:
            break
        if "/" in node:
            paths.append(node["/"])
    for node in reversed(paths):
        best, at = None, 0
        while node is not None:
            for rest, found in node.get(None, {}).items():
                if path.startswith(rest, at) and (best is None or at + len(rest) >= best[0]):
                    best = (at + len(rest), found)
            end = path.find("/", at) + 1
            node, at = (node.get(path[at:end]), end) if end else (None, at)
        if best:
            return best[1]
    return None, None


def judge_urls(rows: DataFrame, allow: Iterable[str], block: Iterable[str], url_col: str = "url",
               otherwise: str = "allow") -> DataFrame:
    """``rows`` with ``host``, ``path``, ``rule`` and ``verdict``; earlier columns of these names are replaced.

    A URL that no rule fits, a NULL and a text without ``://`` have no rule and
    get ``otherwise``.  More than a million rules are refused, as they would not fit a broadcast.
    """
    allow, block = list(allow), list(block)
    if len(allow) + len(block) > MAX_RULES:
        raise ValueError(f"{len(allow) + len(block)} rules exceed the {MAX_RULES} that are broadcast; join them instead")
    trie = rows.sparkSession.sparkContext.broadcast(build_trie(allow, block))

    @F.pandas_udf("struct<rule: string, verdict: string>")
    def judge(parts: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        for hosts, paths in parts:
            found = [longest_match(trie.value, h, p) for h, p in zip(hosts, paths, strict=True)]
            yield pd.DataFrame(found, columns=["rule", "verdict"], dtype=object)

    parts = rows.select(packed_row(rows), url_host(rows[url_col]).alias("host"), url_path(rows[url_col]).alias("path"))
    judged = parts.withColumn("found", judge("host", "path"))
    return judged.select(*unpacked(judged, ("host", "path", "rule", "verdict")), "host", "path", "found.rule",
                         F.coalesce("found.verdict", F.lit(otherwise)).alias("verdict"))


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Host, path, deciding rule and verdict of every page's URL."""
    pages = read(spark, data_dir, "pages").select("page_id", "url")
    return judge_urls(pages, ALLOWED, BLOCKED).drop("url")
