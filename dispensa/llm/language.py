"""Language of web pages by Bayesian fusion of several kinds of evidence.

The text gives a likelihood per language, from byte trigrams counted in labelled text.
The markup's declared language counts as much as declarations have proved reliable: the
odds of each declaration given a language come from grouped counts over all pages. The
prior is the mix of languages on the page's host, smoothed towards that of its site,
then of its address suffix, then of the whole crawl, so a host with few pages leans on
what it belongs to. A page's own text is left out of its host's counts.

Repeated rows each count as a page. A null or empty page has no text evidence and is placed by its declaration and host; a
null address has the empty host. Without labelled text there are no languages to choose
from, and every page gets a null language.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dispensa.llm.text import Scratch
from dispensa.llm.url_rules import host_of

_BUCKETS = 1 << 16
# Markup that hides what it encloses, by how it opens and what closes it; other tags hide themselves.
_OPENING = re.compile(r"<(script\b|style\b|nav\b|!--|)", re.IGNORECASE)
_CLOSING = {name: re.compile(rf"</{name}\s*>", re.IGNORECASE) for name in ("script", "style", "nav")} | {
    "!--": re.compile("-->"), "": re.compile(">")}
# Trigrams of one text depend on each other; beyond this many they add no certainty.
_EVIDENCE = 60


def trigrams(text: str) -> np.ndarray:
    """Buckets of the byte trigrams of lower-cased text."""
    data = np.frombuffer(" ".join(text.lower().split()).encode("utf-8"), np.uint8).astype(np.uint32)
    if len(data) < 3:
        return np.zeros(0, np.uint32)
    return (data[:-2] * 7919 + data[1:-1] * 271 + data[2:]) % _BUCKETS


def visible_text(html: str | None) -> str:
    """The page without markup, scripts, styles, menus and comments. One that is never closed
    hides only its own tag; that it is not closed is looked up once, so time stays linear."""
    page, kept, at, unclosed = html or "", [], 0, set()
    for opening in _OPENING.finditer(page):
        if opening.start() < at:
            continue
        for name in (opening[1].lower(), ""):
            end = None if name in unclosed else _CLOSING[name].search(page, opening.end())
            if end:
                kept.append(page[at:opening.start()])
                at = end.end()
                break
            unclosed.add(name)
    return " ".join([*kept, page[at:]])


def train(labelled: DataFrame, text: str = "text", label: str = "lang", rows_per_label: int = 1000) \
        -> tuple[list[str], np.ndarray]:
    """Languages and log odds per trigram, from at most ``rows_per_label`` different texts of each.

    The texts are those with the smallest hashes, so the sample is spread over the table
    and the same on every run.
    """
    known = labelled.where(F.col(label).isNotNull() & (F.length(F.trim(text)) > 0)).select(
        F.col(label).alias("label"), F.col(text).alias("text"), F.xxhash64(text).alias("draw"))
    names = sorted(r.label for r in known.select("label").distinct().collect())
    table = np.full((len(names), _BUCKETS), 0.5)
    for k, name in enumerate(names):
        own = known.where(F.col("label") == name)
        # The draws alone settle where the sample ends, so only its texts reach the driver.
        last = own.select("draw").distinct().orderBy("draw").limit(rows_per_label).agg(F.max("draw")).first()[0]
        for row in own.where(F.col("draw") <= last).groupBy("draw").agg(F.min("text").alias("text")).collect():
            table[k] += np.bincount(trigrams(row.text), minlength=_BUCKETS)
    return names, np.log(table / table.sum(axis=1, keepdims=True)).astype(np.float32)


def text_odds(text: str, table: np.ndarray) -> np.ndarray:
    """Probability of each language by the text alone."""
    found = trigrams(text)
    if not len(found):
        return np.full(len(table), 1 / len(table))
    scores = table[:, found].mean(axis=1, dtype=np.float64) * min(len(found), _EVIDENCE)
    odds = np.exp(scores - scores.max())
    return odds / odds.sum()


def _total(names: list[str]) -> Column:
    return F.array(*[F.sum(F.element_at("odds", k + 1)) for k in range(len(names))])


def _smoothed(counts: str, prior: Column, strength: float) -> Column:
    """Shares of ``counts``, as if ``strength`` more pages followed ``prior``."""
    n = F.aggregate(counts, F.lit(0.0), lambda a, x: a + x)
    return F.zip_with(counts, prior, lambda c, p: (c + strength * p) / (n + strength))


def identify_languages(pages: DataFrame, labelled: DataFrame, page_id: str = "page_id", url: str = "url",
                       html: str = "html", label: str = "lang", strength: float = 10.0,
                       rows_per_label: int = 1000) -> DataFrame:
    """One row per page: ``page_id``, ``host``, ``declared``, ``text_language`` (by text
    alone), ``language`` and its ``probability``.

    ``labelled`` has columns ``text`` and ``label``; ``rows_per_label`` bounds how many
    texts the trigram table is fitted on. ``strength`` is the number of pages that each
    level of the prior weighs.
    """
    spark = pages.sparkSession
    declared = F.lower(F.regexp_extract(F.coalesce(F.col(html), F.lit("")), r"(?i)<html\b[^<>]*?\blang\s*=\s*[\"']?([a-z]+)", 1))
    rows = pages.select(F.col(page_id).alias("page_id"), host_of(F.col(url)).alias("host"), declared.alias("declared"),
                        F.col(html).alias("html"))
    names, table = train(labelled, label=label, rows_per_label=rows_per_label)
    if not names:
        nothing = F.lit(None).cast("string")
        return rows.select("page_id", "host", "declared", nothing.alias("text_language"), nothing.alias("language"),
                           F.lit(None).cast("double").alias("probability"))
    shared = spark.sparkContext.broadcast(table)

    @F.pandas_udf("array<double>")
    def by_text(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([text_odds(visible_text(t), shared.value) for t in texts], dtype=object)

    scratch = Scratch(spark, "languages")
    labels = F.split("host", r"\.")
    evidence = scratch.keep(rows.select("page_id", "host", "declared", by_text("html").alias("odds"))
                            .withColumn("suffix", F.element_at(labels, -1))
                            .withColumn("site", F.array_join(F.slice(labels, -F.least(F.size(labels), F.lit(2)), 2), ".")),
                            "evidence")

    # Languages by host, site, suffix and crawl; each level is summed from the one below.
    hosts = scratch.keep(evidence.groupBy("suffix", "site", "host").agg(_total(names).alias("odds")), "hosts")
    sites = hosts.groupBy("suffix", "site").agg(_total(names).alias("odds"))
    suffixes = hosts.groupBy("suffix").agg(_total(names).alias("odds"))
    crawl = hosts.agg(_total(names).alias("odds")).first().odds
    if crawl[0] is None:
        crawl = [1.0] * len(names)
    overall = F.array(*[F.lit((c + 1) / (sum(crawl) + len(names))) for c in crawl])
    by_suffix = suffixes.select("suffix", _smoothed("odds", overall, strength).alias("suffix_prior"))
    by_site = sites.join(by_suffix, "suffix").select("suffix", "site", _smoothed("odds", F.col("suffix_prior"), strength).alias("site_prior"))
    priors = scratch.keep(hosts.join(by_site, ["suffix", "site"]).select("host", F.col("odds").alias("host_odds"), "site_prior"), "priors")

    # How often each language is declared as what.
    declarations = scratch.keep(evidence.groupBy("declared").agg(_total(names).alias("seen")), "declarations")
    given = declarations.select("declared", F.zip_with("seen", F.array(*[F.lit(float(c)) for c in crawl]),
                                                       lambda s, c: (s + 0.5) / (c + 1)).alias("declaration"))

    others = F.zip_with("host_odds", "odds", lambda h, o: F.greatest(h - o, F.lit(0.0)))
    fused = evidence.join(priors, "host").join(given, "declared").withColumn("others", others).withColumn(
        "prior", _smoothed("others", F.col("site_prior"), strength))
    parts = [F.zip_with("odds", "prior", lambda a, b: a * b), F.col("declaration")]
    weighed = fused.withColumn("weights", reduce(lambda a, b: F.zip_with(a, b, lambda x, y: x * y), parts))
    languages = F.array(*[F.lit(n) for n in names])
    best = lambda c: F.element_at(languages, F.array_position(c, F.array_max(c)).cast("int"))
    return weighed.select(
        "page_id", "host", "declared", best(F.col("odds")).alias("text_language"), best(F.col("weights")).alias("language"),
        (F.array_max("weights") / F.aggregate("weights", F.lit(0.0), lambda a, x: a + x)).alias("probability"))
