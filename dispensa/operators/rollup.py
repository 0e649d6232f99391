"""Daily figures that add up to exact results for any longer period.

A mean of means weighs days instead of lines, and distinct counts of days do not add up. So a
stored day keeps what does merge: the sum and count behind each mean, and for distinct counts
the set of ids itself, as bitmaps.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def mean_parts(value: Column, name: str) -> list[Column]:
    """Aggregates ``<name>_sum`` and ``<name>_n`` of an integer column; nulls do not count."""
    return [F.coalesce(F.sum(value), F.lit(0)).cast("long").alias(f"{name}_sum"), F.count(value).alias(f"{name}_n")]


def weighted_mean(*names: str) -> Column:
    """Aggregate: the mean over all values behind the stored parts of ``names``, every value
    weighing the same; 0 when there are none."""
    total = sum((F.coalesce(F.sum(f"{n}_sum"), F.lit(0)) for n in names), F.lit(0))
    count = sum((F.coalesce(F.sum(f"{n}_n"), F.lit(0)) for n in names), F.lit(0))
    return F.when(count > 0, total.cast("double") / count).otherwise(F.lit(0.0))


def id_sets(rows: DataFrame, keys: Sequence[str], ids: Sequence[str]) -> DataFrame:
    """The distinct values of each id column per key, as rows ``keys, id_column, bucket, members``.

    A bucket covers 32,768 consecutive ids with one bit each, so a set costs a few bytes per
    id where ids are given in sequence, however many rows name them. Null ids are in no set.
    """
    named = rows.select(*keys, F.explode(F.array(*[
        F.struct(F.lit(c).alias("id_column"), F.col(c).cast("long").alias("id")) for c in ids])).alias("_i")).select(*keys, "_i.*")
    placed = named.filter(F.col("id").isNotNull()).distinct().select(
        *keys, "id_column", F.bitmap_bucket_number("id").alias("bucket"), F.bitmap_bit_position("id").alias("_bit"))
    return placed.groupBy(*keys, "id_column", "bucket").agg(F.bitmap_construct_agg("_bit").alias("members"))


def count_distinct_ids(sets: DataFrame, keys: Sequence[str], columns: dict[str, str]) -> DataFrame:
    """Exact distinct counts per ``keys`` over the union of stored sets; ``columns`` maps id
    columns to the names of their counts."""
    merged = sets.groupBy(*keys, "id_column", "bucket").agg(F.bitmap_count(F.bitmap_or_agg("members")).alias("_n"))
    return merged.groupBy(*keys).agg(*[
        F.coalesce(F.sum(F.when(F.col("id_column") == c, F.col("_n"))), F.lit(0)).cast("long").alias(name) for c, name in columns.items()])
