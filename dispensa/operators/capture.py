"""Change capture of source extracts into raw history tables.

A history table keeps one row per observed version, with ``row_hash`` (content
fingerprint), ``created_at`` (first seen), ``updated_at`` and ``is_active``. Merging
a new extract retires active versions that left it and appends versions not yet
active, as two joins on ``(key, row_hash)`` and a union - no per-key Python.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dispensa.operators.history import newest_per_key

HISTORY_COLS = ["row_hash", "created_at", "updated_at", "is_active"]


def _keys(key: str | Sequence[str]) -> list[str]:
    return [key] if isinstance(key, str) else list(key)


def windowed_extract(rows: DataFrame, parents: DataFrame, parent_key: str, time_cols: Sequence[str],
                     start: Column, end: Column) -> DataFrame:
    """Rows whose parent has any row with one of ``time_cols`` in ``[start, end)``.

    The qualifying parent keys are found first (a pushed-down range filter on the
    parent table) and applied as a left semi join, so rows keep their repeats and
    rows without a parent are dropped.
    """
    in_window = None
    for c in time_cols:
        cond = (F.col(c) >= start) & (F.col(c) < end)
        in_window = cond if in_window is None else (in_window | cond)
    keys = parents.filter(in_window).select(parent_key).distinct()
    return rows.join(keys, parent_key, "left_semi")


def history_as_of(versions: DataFrame, key: str | Sequence[str], cutoff: Column) -> DataFrame:
    """History as it stood at ``cutoff``: rows created before it, each flagged active
    when it was its key's newest row then and not yet retired by then."""
    keys = _keys(key)
    h = versions.filter(F.col("created_at") < cutoff)
    w = Window.partitionBy(*keys).orderBy(F.col("created_at").desc(), F.col("updated_at").desc(),
                                          F.col("row_hash").desc())
    newest = F.row_number().over(w) == 1
    active = newest & ((F.col("is_active") == 1) | (F.col("updated_at") >= cutoff))
    return h.withColumn("is_active", F.when(active, 1).otherwise(0))


def source_snapshot(versions: DataFrame, key: str | Sequence[str], as_of: Column) -> DataFrame:
    """What a full extract at ``as_of`` would return: each key's newest row created
    before it, unless that row had already been deleted at the source."""
    s = newest_per_key(versions.filter(F.col("created_at") < as_of), key)
    return s.filter(~((F.col("is_active") == 0) & (F.col("updated_at") < as_of)))


def snapshot_merge(history: DataFrame, snapshot: DataFrame, key: str | Sequence[str], as_of: Column,
                   in_scope: Column | None = None, value_cols: Sequence[str] = ()) -> DataFrame:
    """Merge a snapshot (fingerprinted in ``row_hash``) into a history table.

    Active history rows whose ``(key, row_hash)`` is absent from the snapshot are
    retired (``is_active`` 0, ``updated_at`` = ``as_of``); only rows for which
    ``in_scope`` holds may be retired, which is how a partial, windowed extract
    leaves keys outside its window alone. Active rows that stay take
    ``updated_at`` = ``created_at``. Snapshot rows without an active history row of
    equal ``(key, row_hash)`` are appended as new active versions stamped ``as_of``.
    ``in_scope`` may refer to ``_in_snapshot`` (1 when the key occurs in the
    snapshot).
    """
    keys = _keys(key)
    match_cols = keys + ["row_hash"]
    snap_pairs = snapshot.select(*match_cols).distinct().withColumn("_seen", F.lit(1))
    snap_keys = snapshot.select(*keys).distinct().withColumn("_in_snapshot", F.lit(1))

    h = history.join(snap_pairs, match_cols, "left").join(snap_keys, keys, "left")
    scope = F.lit(True) if in_scope is None else F.coalesce(in_scope, F.lit(False))
    retire = (F.col("is_active") == 1) & F.col("_seen").isNull() & scope
    keep_active = (F.col("is_active") == 1) & ~retire
    merged_history = (
        h.withColumn("updated_at", F.when(retire, as_of.cast("timestamp_ntz"))
                     .when(keep_active, F.col("created_at")).otherwise(F.col("updated_at")))
         .withColumn("is_active", F.when(retire, 0).otherwise(F.col("is_active")))
         .drop("_seen", "_in_snapshot"))

    active_pairs = history.filter(F.col("is_active") == 1).select(*match_cols)
    appended = (snapshot.join(active_pairs, match_cols, "left_anti")
                .withColumn("created_at", as_of.cast("timestamp_ntz"))
                .withColumn("updated_at", as_of.cast("timestamp_ntz"))
                .withColumn("is_active", F.lit(1)))
    cols = keys + list(value_cols) + HISTORY_COLS
    return merged_history.select(*cols).unionByName(appended.select(*cols))


def repair_active_flag(history: DataFrame, key: str | Sequence[str]) -> DataFrame:
    """Recompute ``is_active``: 1 only for the newest row of the whole key (created_at,
    updated_at, row_hash) whose created and update times are equal - a version that
    was never retired."""
    keys = _keys(key)
    w = Window.partitionBy(*keys).orderBy(F.col("created_at").desc(), F.col("updated_at").desc(),
                                          F.col("row_hash").desc())
    newest = F.row_number().over(w) == 1
    return history.withColumn(
        "is_active", F.when(newest & (F.col("created_at") == F.col("updated_at")), 1).otherwise(0))
