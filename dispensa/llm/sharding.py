"""Balanced shards by sampled splitters.

Each row gets one 64-bit sort key: mostly a hash of its text, so equal texts lie side by
side, then a hash of its id, so a text that fills a third of the corpus can still be
divided. A sample drawn in proportion to size estimates the key's quantiles; these split
the rows into many small ranges, and ranges that turn out overfull are sampled again and
subdivided. Running sizes within ranges then place every row, so the shards' sizes differ
by one row at most, and no task ever holds more than a range.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dispensa.llm.text import Scratch

# Bits of the key taken from the id: enough to divide 16 million copies of one text.
_ID_BITS = 24


def _sort_key(text: Column, row_id: Column) -> Column:
    low = F.lit((1 << _ID_BITS) - 1)
    return F.xxhash64(text).bitwiseAND(F.lit(-(1 << _ID_BITS))).bitwiseOR(F.xxhash64(row_id).bitwiseAND(low))


def _range_of(key: Column, bounds: list[int]) -> Column:
    """Index of the range that holds ``key``; ``bounds`` are the ranges' first keys."""
    edges = np.array(bounds, dtype=np.int64)

    @F.pandas_udf("int")
    def locate(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for keys in batches:
            yield pd.Series(np.searchsorted(edges, keys.to_numpy(), side="right"))

    return locate(key)


def _sampled_bounds(rows: DataFrame, total: int, wanted: int, oversample: int, seed: int) -> list[int]:
    """Keys that cut ``rows`` into about ``wanted`` ranges of equal size.

    A row is drawn with the odds ``size * draws / total``, decided by a hash of its key:
    the same rows give the same sample on every run, and the expected sample is
    ``wanted * oversample`` keys whatever the input's size.
    """
    draws = wanted * oversample
    chance = F.col("size") * (draws / max(total, 1))
    luck = F.pmod(F.xxhash64(F.lit(seed), "key", "size"), F.lit(1 << 30)) / float(1 << 30)
    # A row larger than one draw's share counts as often as it is due.
    sample = rows.select("key", (F.floor(chance) + (luck < chance - F.floor(chance)).cast("long")).alias("n"))
    drawn = sample.where("n > 0").groupBy("key").agg(F.sum("n").alias("n")).orderBy("key").collect()
    if not drawn:
        return []
    keys = np.array([r.key for r in drawn], dtype=np.int64)
    weight = np.cumsum([r.n for r in drawn])
    cuts = np.searchsorted(weight, np.arange(1, wanted) * weight[-1] / wanted)
    return np.unique(keys[cuts]).tolist()


def assign_shards(docs: DataFrame, shards: int, row_id: str = "doc_id", text: str = "text",
                  ranges_per_shard: int = 8, oversample: int = 50, overfull: float = 2.0) -> DataFrame:
    """One row per row of ``docs``: its id, ``size`` in bytes, ``text_crc32``, ``shard``
    and ``slot``, the row's place in its shard counted from 0.

    ``size`` is the text's UTF-8 length plus 8, so null and empty texts count too; the
    checksum of a null text is that of an empty one. Shards are equal in size to within
    one row. Rows equal in id and text share a key and stay together. ``ranges_per_shard``
    sets the work per task: raise it with the input.
    """
    spark = docs.sparkSession
    scratch = Scratch(spark, "shards")
    body = F.coalesce(F.col(text), F.lit(""))
    rows = scratch.keep(docs.select(
        F.col(row_id).alias("id"), (F.octet_length(body) + 8).cast("long").alias("size"),
        F.crc32(body.cast("binary")).alias("text_crc32"), _sort_key(body, F.col(row_id)).alias("key")), "rows")

    total = rows.agg(F.sum("size")).first()[0] or 0
    limit = overfull * total / (shards * ranges_per_shard)
    bounds = _sampled_bounds(rows, total, shards * ranges_per_shard, oversample, seed=0)
    for attempt in range(1, 10):
        placed = rows.withColumn("range", _range_of(F.col("key"), bounds))
        sizes = placed.groupBy("range").agg(
            F.sum("size").alias("size"), F.count("*").alias("n"),
            F.min("key").alias("low"), F.max("key").alias("high")).orderBy("range").collect()
        full = [r for r in sizes if r["size"] > limit and r.low < r.high]
        if not full:
            break
        inside = placed.where(F.col("range").isin([r.range for r in full]))
        excess = sum(r["size"] for r in full)
        finer = _sampled_bounds(inside, excess, max(2, round(2 * excess / limit)), oversample, seed=attempt)
        bounds = sorted({*bounds, *finer, *(r.high for r in full)})

    before = spark.createDataFrame(
        [(r.range, int(b), int(n)) for r, b, n in zip(
            sizes, np.cumsum([0] + [r["size"] for r in sizes]), np.cumsum([0] + [r.n for r in sizes]))],
        "range int, bytes_before long, rows_before long")
    in_range = Window.partitionBy("range").orderBy("key", "id", "text_crc32", "size")
    running = in_range.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ordered = placed.select(
        "*", F.row_number().over(in_range).alias("n"), F.sum("size").over(running).alias("bytes"))
    # A row goes to the shard that holds its middle byte.
    middle = F.col("bytes_before") + F.col("bytes") - F.col("size") / 2
    numbered = scratch.keep(ordered.join(F.broadcast(before), "range").select(
        "id", "size", "text_crc32", F.least(F.floor(middle * shards / F.lit(max(total, 1))), F.lit(shards - 1))
        .cast("int").alias("shard"), (F.col("rows_before") + F.col("n")).alias("place")), "placed")
    first = numbered.groupBy("shard").agg(F.min("place").alias("first"))
    return numbered.join(F.broadcast(first), "shard").select(
        F.col("id").alias(row_id), "size", "text_crc32", "shard", (F.col("place") - F.col("first")).alias("slot"))
