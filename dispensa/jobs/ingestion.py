"""Ingestion and keyed-table jobs: fingerprints, change capture into history tables,
flag repair, windowed extracts, keyed upserts, delete propagation, incremental loads
and window replacement.

Jobs that write keep their tables under the cluster's shared folder
(``spark.checkpoint.dir``), one folder per source folder. The sales-line history is
a month-partitioned table whose nightly capture rewrites only the months of the lines
it affects; the smaller keyed tables are written as tagged, atomically committed
versions. Either way a rerun after a stop finds what is finished and recomputes the
rest from the same inputs.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dispensa.functions.columns import row_fingerprint as fingerprint
from dispensa.operators.capture import (
    HISTORY_COLS, history_as_of, repair_active_flag as repair_flags, snapshot_merge, source_snapshot,
    windowed_extract)
from dispensa.operators.history import dedupe, newest_per_key
from dispensa.operators.maintenance import (
    PartitionedTable, VersionedTable, high_water_mark, propagate_deletes as drop_deleted, upsert)
from dispensa.plans.order_to_cash import current_lines, current_orders
from dispensa.session import work_root
from dispensa.sources.tables import SCHEMAS, VERSION_KEYS, Tables, table_path, typed_scan

AUDIT = {"row_hash", "created_at", "updated_at", "is_active"}
# Layout version of the written tables; a change to what a job writes gets a new
# number, so tables written by an earlier layout are never read as current.
LAYOUT = "v13"


def _ts(text: str):
    return F.lit(text).cast("timestamp_ntz")


def table_root(spark: SparkSession, name: str, tables_dir: str, root: str | None = None) -> str:
    """Folder of a written table for one source folder: under ``root`` when given,
    else under the shared root of the session."""
    digest = hashlib.sha1(tables_dir.rstrip("/").encode()).hexdigest()[:12]
    return f"{root or work_root(spark)}/{name}/{digest}-{LAYOUT}"


def source_tag(spark: SparkSession, tables_dir: str, names: Sequence[str]) -> str:
    """Name for the present content of the source tables, from their files' names, sizes and
    times of change."""
    jvm, digest = spark.sparkContext._jvm, hashlib.sha1()
    for name in names:
        path = jvm.org.apache.hadoop.fs.Path(table_path(tables_dir, name))
        files = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listFiles(path, True)
        found = []
        while files.hasNext():
            f = files.next()
            found.append(f"{f.getPath().getName()} {f.getLen()} {f.getModificationTime()}")
        digest.update("\n".join([name, *sorted(found)]).encode())
    return f"load-{digest.hexdigest()[:16]}"


def _unique(df: DataFrame, table: str) -> DataFrame:
    return dedupe(df, VERSION_KEYS.get(table))


# --- fingerprint and change capture -----------------------------------------------------

def customer_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each customer version (repeats kept) with a fingerprint of its source columns."""
    c = Tables(spark, tables_dir).customer_versions
    source_cols = [f.name for f in SCHEMAS["customer_versions"].fields if f.name not in AUDIT]
    return c.select("customer_id", "created_at", fingerprint(source_cols).alias("fingerprint"))


def _customer_capture(spark: SparkSession, tables_dir: str, partial: bool) -> DataFrame:
    as_of, cutoff = _ts("2025-07-01 00:00:00"), _ts("2025-01-01 00:00:00")
    versions = _unique(Tables(spark, tables_dir).customer_versions, "customer_versions")
    history = history_as_of(versions, "customer_id", cutoff)
    snapshot = source_snapshot(versions, "customer_id", as_of)
    window_start = F.date_sub(as_of.cast("date"), 60).cast("timestamp_ntz")
    created_in_window = (F.col("created_at") >= window_start) & (F.col("created_at") < as_of)
    scope = None
    if partial:
        snapshot = snapshot.filter(created_in_window)
        scope = created_in_window | (F.col("_in_snapshot") == 1)
    return snapshot_merge(history, snapshot.select("customer_id", "row_hash"), "customer_id", as_of,
                          in_scope=scope).select("customer_id", *HISTORY_COLS)


def customer_snapshot_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _customer_capture(spark, tables_dir, partial=False)


def customer_scoped_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _customer_capture(spark, tables_dir, partial=True)


def order_flag_repair(spark: SparkSession, tables_dir: str) -> DataFrame:
    o = _unique(Tables(spark, tables_dir).order_versions, "order_versions")
    return repair_flags(o, "order_id").select("order_id", *HISTORY_COLS)


def lines_to_reextract(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = Tables(spark, tables_dir)
    as_of = _ts("2025-12-01 00:00:00")
    start = F.date_sub(as_of.cast("date"), 60).cast("timestamp_ntz")
    rows = windowed_extract(s.order_line_versions, s.order_versions, "order_id", ["created", "confirmed"],
                            start, as_of)
    return rows.select("line_id", "order_id", "row_hash", "created_at")


def product_source_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    p = typed_scan(spark, table_path(tables_dir, "product_versions"), SCHEMAS["product_versions"])
    return p.select("product_id", "product_name", "pack_size", "created_at", "is_active")


def order_line_nightly_capture(spark: SparkSession, tables_dir: str, as_of: str = "2025-07-01",
                               prior: str = "2025-06-01", window_days: int = 60, root: str | None = None) -> DataFrame:
    """Nightly capture of sales lines into their history table.

    The history table is partitioned by the month of ``created_at``. 1. It starts as
    the source history before ``prior`` (written once; versions still active there
    carry ``updated_at`` = ``created_at``). 2. The source is read under its declared
    schema; the lines whose order was created or confirmed in the ``window_days`` before
    ``as_of`` are extracted and written to a staging folder for that date. 3. For the
    lines the night affects (those of orders in the window, and those extracted),
    vanished or changed active versions are retired and new versions appended. 4. Their
    active flags are repaired: a row stays active only if it is its line's newest and
    was never retired. Steps 3 and 4 are one write that replaces only the months those
    lines' versions are in. A rerun finds a finished night by its marker; a stopped
    night is recomputed from the same inputs.
    """
    table = PartitionedTable(spark, f"{table_root(spark, 'order_line_history', tables_dir, root)}/table",
                             "created_month")
    tag = f"capture-{as_of}"
    if table.finished(tag):
        return table.read().select("line_id", *HISTORY_COLS)

    src = Tables(spark, tables_dir)
    lines = _unique(src.order_line_versions, "order_line_versions")
    month = F.trunc(F.to_date("created_at"), "month")
    if not table.exists():
        initial = history_as_of(lines, "line_id", _ts(f"{prior} 00:00:00")).withColumn(
            "updated_at", F.when(F.col("is_active") == 1, F.col("created_at")).otherwise(F.col("updated_at")))
        table.replace(initial.select("line_id", "order_id", *HISTORY_COLS).withColumn("created_month", month),
                      None, f"initial-{prior}")
    history = table.read()

    at = _ts(f"{as_of} 00:00:00")
    start = F.date_sub(at.cast("date"), window_days).cast("timestamp_ntz")
    in_window = None
    for c in ["created", "confirmed"]:
        cond = (F.col(c) >= start) & (F.col(c) < at)
        in_window = cond if in_window is None else (in_window | cond)
    window_orders = src.order_versions.filter(in_window).select("order_id").distinct()
    extract = (source_snapshot(lines, "line_id", at).join(window_orders, "order_id", "left_semi")
               .select("line_id", "order_id", "row_hash"))
    staging = f"{table.path}.staging/extract-{as_of}-{uuid.uuid4().hex[:12]}"
    extract.write.mode("errorifexists").parquet(staging)
    extract = spark.read.parquet(staging)

    affected = (history.join(window_orders, "order_id", "left_semi").select("line_id")
                .unionByName(extract.select("line_id")).distinct())
    marked = (history.join(affected, "line_id", "left_semi")
              .join(window_orders.withColumn("_in_window", F.lit(1)), "order_id", "left"))
    merged = snapshot_merge(marked, extract, "line_id", at, in_scope=F.col("_in_window") == 1,
                            value_cols=["order_id"])
    newest = newest_per_key(merged, "line_id").select("line_id", "created_at", "row_hash").withColumn("_newest",
                                                                                                     F.lit(1))
    repaired = (merged.join(newest, ["line_id", "created_at", "row_hash"], "left")
                .withColumn("is_active", F.when((F.col("is_active") == 1) & (F.col("_newest") == 1)
                                                & (F.col("created_at") == F.col("updated_at")), 1).otherwise(0))
                .drop("_newest").withColumn("created_month", month))
    return table.upsert(repaired, affected, "line_id", tag).select("line_id", *HISTORY_COLS)


# --- keyed tables -------------------------------------------------------------------------

def _latest(df: DataFrame, key: str) -> DataFrame:
    return newest_per_key(df, key)


def order_upsert(spark: SparkSession, tables_dir: str, split: str = "2025-06-01", until: str = "2025-07-01",
                 root: str | None = None) -> DataFrame:
    """Keyed order table: the latest header before ``split``, upserted with the latest
    header changed in [split, until). Written as a tagged version, so a rerun leaves
    the table unchanged."""
    o = Tables(spark, tables_dir).order_versions
    table = VersionedTable(spark, table_root(spark, "orders_keyed", tables_dir, root))
    cols = ["order_id", "row_hash", "status", "created_at", "is_active"]
    base = table.commit(_latest(o.filter(F.col("created_at") < _ts(split)), "order_id").select(*cols),
                        f"base-{split}")
    changes = _latest(o.filter((F.col("created_at") >= _ts(split)) & (F.col("created_at") < _ts(until))),
                      "order_id").select(*cols)
    return table.commit(upsert(base, changes, "order_id"), f"upsert-{until}")


def order_delete_propagation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keyed table of the latest active header per order, less orders whose newest
    history row is a deletion at least as new as the stored row."""
    o = Tables(spark, tables_dir).order_versions
    target = _latest(o.filter(F.col("is_active") == 1), "order_id")
    return drop_deleted(target, o, "order_id").select("order_id", "row_hash", "updated_at")


def line_incremental_load(spark: SparkSession, tables_dir: str, split: str = "2025-06-01",
                          lookback_days: int = 60, root: str | None = None) -> DataFrame:
    """Incremental load of active line versions into a keyed line table: the changes
    since the target's high-water mark minus ``lookback_days`` are upserted; an empty
    target loads everything. Each load starts from the table's latest version and is
    committed atomically as the next one, named by the source's newest change: a rerun
    without new changes returns the version it made."""
    lines = Tables(spark, tables_dir).order_line_versions.filter(F.col("is_active") == 1)
    table = VersionedTable(spark, table_root(spark, "lines_keyed", tables_dir, root))
    cols = ["line_id", "row_hash", "quantity", "updated_at"]
    if not table.exists():
        table.commit(_latest(lines.filter(F.col("updated_at") < _ts(split)), "line_id").select(*cols), f"base-{split}")
    newest = high_water_mark(spark, lines)
    tag = "load-" + ("none" if newest is None else newest.strftime("%Y%m%dT%H%M%S%f"))
    if table.committed_path(tag):
        return table.read(tag)
    target = table.read()
    mark = high_water_mark(spark, target)
    changed = lines if mark is None else lines.filter(
        F.col("updated_at") >= F.lit(mark) - F.expr(f"INTERVAL {lookback_days} DAYS"))
    changes = _latest(changed, "line_id").select(*cols)
    return table.commit(upsert(target, changes, "line_id"), tag)


def lines_per_day(order_versions: DataFrame, order_line_versions: DataFrame) -> DataFrame:
    orders = current_orders(order_versions)
    return (current_lines(order_line_versions, orders)
            .groupBy(F.to_date("created").alias("stat_date")).agg(F.count("*").alias("line_count"))
            .filter(F.col("stat_date").isNotNull()))


def daily_lines_window_refresh(spark: SparkSession, tables_dir: str, old_before: str = "2025-11-01",
                               start: str = "2025-11-02", end: str = "2026-01-01", root: str | None = None) -> DataFrame:
    """Daily line counts in a table partitioned by day: built once from the rows created
    before ``old_before``, then refreshed by recomputing the days in [start, end) from
    all rows. Only the window's days are written; a window day without lines ends up
    without a row."""
    s = Tables(spark, tables_dir)
    table = PartitionedTable(spark, f"{table_root(spark, 'lines_per_day', tables_dir, root)}/table", "stat_date")
    tag = f"refresh-{start}-{end}"
    if not table.finished(tag):
        if not table.exists():
            cut = _ts(f"{old_before} 00:00:00")
            old = lines_per_day(s.order_versions.filter(F.col("created_at") < cut),
                                s.order_line_versions.filter(F.col("created_at") < cut))
            table.replace(old, None, f"built-{old_before}")
        lo, hi = F.lit(start).cast("date"), F.lit(end).cast("date")
        days = spark.range(1).select(F.explode(F.sequence(lo, F.date_sub(hi, 1))).alias("stat_date"))
        fresh = lines_per_day(s.order_versions, s.order_line_versions)
        table.replace(fresh.filter((F.col("stat_date") >= lo) & (F.col("stat_date") < hi)), days, tag)
    return table.read().select("stat_date", "line_count")
