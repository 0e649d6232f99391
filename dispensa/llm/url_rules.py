"""URL rules: allow and block entries held in one trie and matched longest first.

The trie's path is the host's labels from the right (``net``, ``example``, ...), then
the path's segments. One walk over a URL's own labels and segments finds every rule
that fits, however many rules there are. The most specific host wins, then the longest
path.
"""

from __future__ import annotations

import string
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dispensa.llm.text import Scratch

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
# Keys of trie nodes that hold no label or segment: the path trie of a host, and the
# unfinished last segments of the rules that end there, with the longest one's length.
_PATHS, _ENDS, _LONGEST = 0, 1, 2


@dataclass(frozen=True)
class UrlRule:
    """``verdict`` for URLs on ``host`` or its subdomains whose path starts with ``path``."""

    host: str
    path: str
    verdict: str

    @property
    def name(self) -> str:
        return self.host + self.path


def host_of(url: Column) -> Column:
    """Text between the first ``://`` and the next ``/``, ``?`` or ``#``, A-Z lower-cased."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, string.ascii_uppercase, string.ascii_lowercase), F.lit(""))


def path_of(url: Column) -> Column:
    """Text from the host's end to the next ``?`` or ``#``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def build_trie(rules: Sequence[UrlRule]) -> dict:
    """Nested dictionaries; a rule equal to an earlier one in host and path replaces it."""
    root: dict = {}
    for rule in rules:
        node = root
        for label in reversed(rule.host.translate(_LOWER).split(".")):
            node = node.setdefault(label, {})
        node = node.setdefault(_PATHS, {})
        *whole, rest = rule.path.split("/")
        for segment in whole:
            node = node.setdefault(segment, {})
        node.setdefault(_ENDS, {})[rest] = (rule.name, rule.verdict)
        node[_LONGEST] = max(len(rest), node.get(_LONGEST, 0))
    return root


def find(trie: dict, host: str, path: str) -> tuple[int, int, str, str] | None:
    """The rule that fits best, or None: the labels of its host, the length of its path, its
    name and its verdict."""
    segments = path.split("/")
    best, node = None, trie
    for depth, label in enumerate(reversed(host.split(".")), 1):
        node = node.get(label)
        if node is None:
            break
        at, found, before = node.get(_PATHS), None, 0
        for segment in segments:
            if at is None:
                break
            ends = at.get(_ENDS, {})
            for n in range(min(len(segment), at.get(_LONGEST, -1)), -1, -1):
                if segment[:n] in ends:
                    found = (depth, before + n, *ends[segment[:n]])
                    break
            at, before = at.get(segment), before + len(segment) + 1
        best = found or best
    return best


def _matches(spark: SparkSession, rules: Sequence[UrlRule], part: int) -> Column:
    """The best rule of one part of the list, as a struct that sorts by how well it fits."""
    shared = spark.sparkContext.broadcast(build_trie(rules))

    @F.pandas_udf("struct<labels int, length int, part int, rule string, verdict string>")
    def match(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        trie = shared.value
        for hosts, paths in batches:
            found = [find(trie, h, p) or (-1, -1, None, None) for h, p in zip(hosts, paths)]
            yield pd.DataFrame([(*f[:2], part, *f[2:]) for f in found],
                               columns=["labels", "length", "part", "rule", "verdict"], dtype=object)

    return match("host", "path")


def judge_urls(pages: DataFrame, rules: Sequence[UrlRule], url: str = "url", default: str = "allow",
               part_rules: int = 1_000_000) -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule`` and ``verdict`` (replacing such columns).

    A URL that no rule fits gets ``default`` and a null ``rule``. A null URL, or one
    without ``://``, has an empty host and path, which no rule fits. Of equal rules the last
    counts; repeated pages are each judged.

    The trie is sent to every executor, so a list of more than ``part_rules`` rules (some
    hundred MB) is matched in parts. Each part's matches are written down before the next
    part is sent, and the best match over all parts decides.
    """
    spark = pages.sparkSession
    kept = [F.col(f"`{c}`") for c in pages.columns if c not in ("host", "path", "rule", "verdict")]
    rows = pages.select(F.struct(*kept).alias("page"), host_of(F.col(url)).alias("host"), path_of(F.col(url)).alias("path"))
    rows = rows.withColumn("match", _matches(spark, rules[:part_rules], 0))
    for part in range(1, -(-len(rules) // part_rules)):
        rows = Scratch(spark, "url_rules").keep(rows, "matches")
        more = _matches(spark, rules[part * part_rules:(part + 1) * part_rules], part)
        rows = rows.withColumn("match", F.greatest("match", more))
    return rows.select("page.*", "host", "path", "match.rule", F.coalesce("match.verdict", F.lit(default)).alias("verdict"))


URL_VERDICT_SQL = """
WITH urls AS (
    SELECT page_id, coalesce(CASE WHEN url LIKE '%://%' THEN substr(url, strpos(url, '://') + 3) END, '') AS rest
    FROM pages
), parts AS (
    SELECT page_id, regexp_extract(rest, '^[^/?#]*') AS raw_host,
           regexp_extract(rest, '^[^/?#]*([^?#]*)', 1) AS path
    FROM urls
), hosts AS (
    SELECT page_id, translate(raw_host, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host, path
    FROM parts
), rules (rule_host, rule_path, rule_verdict) AS (
    VALUES ('net', '/', 'block'), ('example.net', '/en/', 'allow'),
           ('example.com', '/de/', 'block'), ('org', '/fr/', 'allow')
)
SELECT page_id, host, path,
       max_by(rule_host || rule_path, length(rule_host || rule_path)) AS rule,
       coalesce(max_by(rule_verdict, length(rule_host || rule_path)), 'allow') AS verdict
FROM hosts LEFT JOIN rules
  ON (host = rule_host OR ends_with(host, '.' || rule_host)) AND starts_with(path, rule_path)
GROUP BY page_id, host, path
"""
