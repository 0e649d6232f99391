"""Operators over raw history tables: one row per observed version of a source row,
with ``row_hash``, ``created_at``, ``updated_at`` and ``is_active`` audit columns.

Choosing the newest version of a key uses ``row_number() == 1``, which Spark plans
as a partial top-1 (``WindowGroupLimit``) before the shuffle, so only one row per
key and map task crosses the network.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

OPEN_END_DATE = "9999-12-31"
EPOCH_DATE = "1970-01-01"

NEWEST_FIRST = ("created_at", "updated_at", "row_hash")


def _keys(key: str | Sequence[str]) -> list[str]:
    return [key] if isinstance(key, str) else list(key)


def dedupe(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Remove exact repeats; ``cols`` may name columns that already identify a copy."""
    return df.dropDuplicates(list(cols)) if cols else df.dropDuplicates()


def newest_per_key(df: DataFrame, key: str | Sequence[str], order: Sequence[str] = NEWEST_FIRST) -> DataFrame:
    """The newest row of every key, ordered by ``order`` descending (a total order
    when it ends in a content column)."""
    present = [c for c in order if c in df.columns]
    w = Window.partitionBy(*_keys(key)).orderBy(*[F.col(c).desc_nulls_last() for c in present])
    return df.withColumn("_rn", F.row_number().over(w)).filter("_rn = 1").drop("_rn")


def current_versions(df: DataFrame, key: str | Sequence[str]) -> DataFrame:
    """Current version of each key: its newest row (created_at, then updated_at), kept
    only when that row is active. A key whose newest row is inactive was deleted."""
    return newest_per_key(df, key).filter(F.col("is_active") == 1)


def number_versions(df: DataFrame, key: str | Sequence[str], order: Sequence[str] = NEWEST_FIRST) -> DataFrame:
    """Add ``version``: 1 for the oldest row of a key, counting up."""
    present = [c for c in order if c in df.columns]
    w = Window.partitionBy(*_keys(key)).orderBy(*[F.col(c).asc_nulls_first() for c in present])
    return df.withColumn("version", F.row_number().over(w).cast("int"))


def scd2_closed(history: DataFrame, key: str, version_cols: Sequence[str] | None = None) -> DataFrame:
    """Closed-style type-2 dimension with date validity ``[valid_from, valid_to)``.

    Version 1 starts at the earlier of 1970-01-01 and its creation day; later versions
    on their creation day. A version ends where the next starts; the last ends on its
    update day when it was touched after creation (a deletion), else stays open until
    9999-12-31. Only open versions are current. Same-day versions give empty
    intervals and are kept.
    """
    h = number_versions(dedupe(history, version_cols), key)
    start = F.when(F.col("version") == 1,
                   F.least(F.lit(EPOCH_DATE).cast("date"), F.to_date("created_at"))
                   ).otherwise(F.to_date("created_at"))
    w = Window.partitionBy(key).orderBy("version")
    h = h.withColumn("valid_from", start)
    nxt = F.lead("valid_from").over(w)
    last_end = F.when(F.col("updated_at") != F.col("created_at"), F.to_date("updated_at")).otherwise(
        F.lit(OPEN_END_DATE).cast("date"))
    h = h.withColumn("valid_to", F.coalesce(nxt, last_end))
    h = h.withColumn("is_current", (F.col("valid_to") == F.lit(OPEN_END_DATE).cast("date")).cast("int"))
    return h


def scd2_open(history: DataFrame, key: str, version_cols: Sequence[str] | None = None,
              created: str | None = None) -> DataFrame:
    """Open-style type-2 dimension: version 1 from 1970-01-01 (or from the business
    date column ``created`` when given), later versions from their creation day; the
    last version is always open and current, deletions are ignored."""
    h = number_versions(dedupe(history, version_cols), key)
    first = F.lit(EPOCH_DATE).cast("date") if created is None else F.to_date(created)
    h = h.withColumn("valid_from", F.when(F.col("version") == 1, first).otherwise(F.to_date("created_at")))
    w = Window.partitionBy(key).orderBy("version")
    h = h.withColumn("valid_to", F.coalesce(F.lead("valid_from").over(w), F.lit(OPEN_END_DATE).cast("date")))
    h = h.withColumn("is_current", F.lead(F.lit(1)).over(w).isNull().cast("int"))
    return h


def validity_intervals(history: DataFrame, key: str, version_cols: Sequence[str] | None = None,
                       close_deleted: bool = False) -> DataFrame:
    """Timestamp validity ``[valid_start, valid_end)`` per version.

    The first version starts at 1970-01-01 00:00, later ones at their created_at; a
    version ends where the next starts, the last is open (null end). With
    ``close_deleted`` a key whose last version is inactive ends at that version's
    updated_at.
    """
    h = number_versions(dedupe(history, version_cols), key)
    start = F.when(F.col("version") == 1, F.lit(EPOCH_DATE).cast("timestamp_ntz")).otherwise(F.col("created_at"))
    w = Window.partitionBy(key).orderBy("version")
    h = h.withColumn("valid_start", start)
    end = F.lead("valid_start").over(w)
    if close_deleted:
        end = F.coalesce(end, F.when(F.col("is_active") == 0, F.col("updated_at")))
    return h.withColumn("valid_end", end)


def point_in_time_join(fact: DataFrame, intervals: DataFrame, key: str, ts: Column | str,
                       dim_cols: Sequence[str], how: str = "left", prefix: str = "") -> DataFrame:
    """As-of lookup: attach the version whose ``[valid_start, valid_end)`` holds ``ts``.

    An equi-join on ``key`` with a range condition; a time on a boundary takes the
    later version because intervals are half-open. ``how='left'`` keeps unmatched
    facts with null attributes, ``'inner'`` drops them. The dimension side has a few
    versions per key, so a hot fact key is split by adaptive skew handling.
    """
    ts_col = F.col(ts) if isinstance(ts, str) else ts
    d = intervals.select(
        F.col(key).alias("_pit_key"), "valid_start", "valid_end",
        *[F.col(c).alias(prefix + c) for c in dim_cols])
    cond = ((F.col(key) == F.col("_pit_key")) & (F.col("valid_start") <= ts_col)
            & (F.col("valid_end").isNull() | (ts_col < F.col("valid_end"))))
    return fact.join(d, cond, how).drop("_pit_key", "valid_start", "valid_end")


def interval_join(left: DataFrame, right: DataFrame, left_key: str, right_key: str,
                  left_span: tuple[str, str] = ("valid_from", "valid_to"),
                  right_span: tuple[str, str] = ("valid_from", "valid_to"), how: str = "left") -> DataFrame:
    """Join rows whose validity intervals overlap strictly (each starts before the
    other ends), on ``left_key == right_key``. The right side's interval columns are
    renamed ``<right_key>_from`` and ``<right_key>_to``; the left side's are kept."""
    rf, rt = right_span
    r = right.withColumnRenamed(rf, f"{right_key}_from").withColumnRenamed(rt, f"{right_key}_to")
    lf, lt = left_span
    cond = ((F.col(left_key) == F.col(right_key)) & (F.col(lf) < F.col(f"{right_key}_to"))
            & (F.col(f"{right_key}_from") < F.col(lt)))
    return left.join(r, cond, how)


def range_join(points: DataFrame, intervals: DataFrame, key: str | Sequence[str], at: str,
               span: tuple[str, str] = ("starts", "ends")) -> DataFrame:
    """Every point with each interval of its key that holds it, both ends included.

    An interval is filed under the one or two time bins it touches, of a width that suits its
    length (a power of two, in days). A point looks into its own bin of each width in use. So a
    key with many intervals compares only those near a point, and a key that most rows share is
    spread over time. The widths are found first; there are at most 32. Reversed intervals hold
    nothing.
    """
    start, end = span
    day = lambda c: F.unix_date(F.to_date(c))
    sized = intervals.filter(F.col(start) <= F.col(end)).withColumn("_width", F.length(F.bin(day(end) - day(start))))
    widths = [w for (w,) in sized.select("_width").distinct().collect()]
    bin_of = lambda c, width: F.call_function("shiftright", day(c), width)
    filed = sized.withColumn("_bin", F.explode(F.array_distinct(F.array(*[bin_of(c, F.col("_width")) for c in span]))))
    looked = points.withColumn("_width", F.explode(F.array(*map(F.lit, widths)).cast("array<int>"))).withColumn(
        "_bin", bin_of(at, F.col("_width")))
    return looked.join(filed, [*_keys(key), "_width", "_bin"]).filter(F.col(at).between(F.col(start), F.col(end))).drop("_width", "_bin")


def merge_live_archive(live: DataFrame, archive: DataFrame, key: str | Sequence[str], ts: str) -> DataFrame:
    """Stack live and archived records and keep the latest of each key by ``ts`` (ties
    prefer the live record); a partial top-1 per key, so copies never move whole."""
    keys = _keys(key)
    stacked = live.withColumn("_live", F.lit(1)).unionByName(archive.select(*live.columns).withColumn("_live", F.lit(0)))
    w = Window.partitionBy(*keys).orderBy(F.col(ts).desc_nulls_last(), F.col("_live").desc())
    return stacked.withColumn("_rn", F.row_number().over(w)).filter("_rn = 1").drop("_rn", "_live")
