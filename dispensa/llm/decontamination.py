"""Benchmark decontamination with one Aho-Corasick automaton.

Questions and answers are normalised to lower-case words; every run of ten consecutive
words becomes a pattern over word numbers. Each document is scanned once, however many
patterns there are, and hits are mapped back to character offsets of the original text.

Null and empty texts, and texts without letters or digits, have no words and no hits.
A benchmark item without words has no pattern; one of fewer than ten words is a single
pattern. Equal items share a pattern and are all reported; an item without an id counts
towards hits but is not listed.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import ahocorasick
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WINDOW = 10
# Everything in ASCII but digits and letters separates words; A-Z is lower-cased. UTF-8
# bytes beyond ASCII are parts of words.
_NORMAL = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32
                for b in range(256))
_ORIGINAL_WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")

FOUND = "struct<n_words long, spans array<struct<first_word long, last_word long, start long, stop long>>, items array<string>>"


def normal_words(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8").translate(_NORMAL).split()


class Patterns:
    """The automaton over the windows of some benchmark items."""

    def __init__(self, items: list[tuple[str | None, str | None]]):
        self.numbers: dict[bytes, int] = {}
        owners: dict[tuple[int, ...], set[str]] = {}
        for item, text in items:
            row = tuple(self.numbers.setdefault(w, len(self.numbers) + 1) for w in normal_words(text))
            for i in range(max(1, len(row) - WINDOW + 1) if row else 0):
                owner = owners.setdefault(row[i:i + WINDOW], set())
                if item is not None:
                    owner.add(item)
        self.automaton = ahocorasick.Automaton(ahocorasick.STORE_ANY, ahocorasick.KEY_SEQUENCE)
        for window, names in owners.items():
            self.automaton.add_word(window, (len(window), names))
        if owners:
            self.automaton.make_automaton()
        self.any = bool(owners)

    def scan(self, words: list[bytes]) -> tuple[list[tuple[int, int]], set[str]]:
        """Spans of words hit (first and last, ascending) and the items that hit."""
        spans, items = [], set()
        if not self.any or not words:
            return spans, items
        number = self.numbers.get
        for last, (length, names) in self.automaton.iter(tuple([number(w, 0) for w in words])):
            spans.append((last - length + 1, last))
            items |= names
        return spans, items


def merge_spans(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    merged: list[tuple[int, int]] = []
    for first, last in sorted(spans):
        if merged and first <= merged[-1][1] + 1:
            merged[-1] = (merged[-1][0], max(last, merged[-1][1]))
        else:
            merged.append((first, last))
    return merged


def _scanner(shared):
    """A column function that scans texts and joins its hits to those of earlier parts."""

    @F.pandas_udf(FOUND)
    def scan(batches: Iterator[tuple[pd.Series, pd.DataFrame]]) -> Iterator[pd.DataFrame]:
        patterns = Patterns(shared.value)
        for texts, earlier in batches:
            rows = []
            for text, old_spans, old_items in zip(texts, earlier["spans"], earlier["items"]):
                words = normal_words(text)
                spans, items = patterns.scan(words)
                spans = merge_spans(spans + [(s["first_word"], s["last_word"]) for s in old_spans])
                places = []
                if spans:
                    at = [m.span() for m in _ORIGINAL_WORD.finditer(text)]
                    places = [{"first_word": a, "last_word": b, "start": at[a][0], "stop": at[b][1]} for a, b in spans]
                rows.append((len(words), places, sorted(items.union(old_items))))
            yield pd.DataFrame(rows, columns=["n_words", "spans", "items"])

    return scan


def find_benchmark_text(docs: DataFrame, benchmark: DataFrame, text: str = "text", item_id: str = "item_id",
                        item_text: str = "text", part_bytes: int = 16_000_000) -> DataFrame:
    """``docs`` with a struct column ``found`` (replacing such a column): ``n_words``, the ``spans`` hit (word numbers
    and character offsets, stop excluded) and the ``items`` whose windows occur.

    The benchmark reaches executors in parts of about ``part_bytes`` of text, an automaton
    each, so its size is bounded whatever the table holds; documents are still read once.
    """
    spark = docs.sparkSession
    items = benchmark.select(F.col(item_id).cast("string").alias("item"), F.col(item_text).alias("body"))
    size = items.agg(F.sum(F.octet_length("body"))).first()[0] or 0
    parts = 1 + size // part_bytes
    part = F.pmod(F.xxhash64("item", "body"), F.lit(parts))
    found: Column = F.expr(f"CAST(named_struct('n_words', 0, 'spans', array(), 'items', array()) AS {FOUND})")
    for k in range(parts):
        rows = [tuple(r) for r in items.where(part == k).collect()]
        found = _scanner(spark.sparkContext.broadcast(rows))(F.col(text), found)
    return docs.withColumn("found", found)


def clean_documents(docs: DataFrame, benchmark: DataFrame, text: str = "text", **options) -> DataFrame:
    """``docs`` without those that hold benchmark text."""
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), F.col(text).alias("text"))
    return find_benchmark_text(rows, benchmark, "text", **options).where(F.size("found.spans") == 0).select("row.*")
