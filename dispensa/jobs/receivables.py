"""Stored monthly roll-forward of receivables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dispensa.jobs.ingestion import source_tag, table_root
from dispensa.jobs.nightly import source_mark
from dispensa.operators.maintenance import PartitionedTable
from dispensa.plans import rollforward
from dispensa.plans.rollforward import PAIR, ROLLFORWARD_COLS
from dispensa.session import new_run_folder
from dispensa.sources.tables import Tables

SOURCES = ("order_versions", "order_line_versions", "settlement_lines", "receipt_lines")
_BUCKETS = 64


def receivable_rollforward_monthly(spark: SparkSession, tables_dir: str, as_of: str = "2026-01-01", lookback_days: int = 60,
                                   root: str | None = None) -> DataFrame:
    """Roll-forward of receivables for all months that ended before ``as_of``.

    Two tables are kept: the months in which amounts enter each age band, per pair, and the
    month-end balances. A later run recomputes the entries of pairs with changed events only. Their
    balances follow from the beginning, late events included; all others continue from their last
    stored month. Only months in which a row differs are written.
    """
    folder = table_root(spark, "rollforward", tables_dir, root)
    src = Tables(spark, tables_dir)
    until = f"{as_of[:7]}-01"
    tag = f"{until}-{source_tag(spark, tables_dir, SOURCES)}"
    entries_table = PartitionedTable(spark, f"{folder}/entries", "bucket")
    months = PartitionedTable(spark, f"{folder}/balances", "stat_month")
    if months.last_tag() == tag:
        return months.read().select(*ROLLFORWARD_COLS)
    with_bucket = lambda rows: rows.withColumn("bucket", F.pmod(F.xxhash64(*PAIR), F.lit(_BUCKETS)).cast("int"))
    histories = [getattr(src, name) for name in SOURCES]

    last = months.newest_mark() if months.exists() else None
    if last is None:
        entries = entries_table.replace(with_bucket(rollforward.monthly_entries(rollforward.receivable_events(src))), None, tag)
        return months.replace(rollforward.balances(entries, until), None, tag, source_mark(histories, None, None)).select(*ROLLFORWARD_COLS)

    since = str(spark.range(1).select(F.lit(last).cast("timestamp_ntz") - F.expr(f"INTERVAL {lookback_days} DAYS")).first()[0])
    # Written down: every table below is narrowed by these few pairs.
    touched = new_run_folder(spark, "touched_pairs")
    rollforward.touched_pairs(src, since).write.parquet(touched)
    pairs = spark.read.parquet(touched)
    if entries_table.last_tag() == tag:  # this run was stopped after its first table
        entries = entries_table.read()
    else:
        entries = entries_table.upsert(with_bucket(rollforward.monthly_entries(rollforward.events_of(src, pairs))), pairs, PAIR, tag)

    stored = months.read().select(*ROLLFORWARD_COLS)
    end = stored.agg(F.max("stat_month")).first()[0]
    changed = rollforward.balances(entries.join(pairs, PAIR, "left_semi"), until)
    before = stored.join(pairs, PAIR, "left_semi").select(*ROLLFORWARD_COLS)
    quiet = stored.filter(F.col("stat_month") == F.lit(end)).join(pairs, PAIR, "left_anti")
    later = entries.filter(F.col("stat_month") > F.lit(end)).join(quiet.select(*PAIR), PAIR, "left_semi")
    continued = rollforward.balances(later, until, quiet)
    key = ["stat_month", *PAIR]
    differ = changed.exceptAll(before).select(*key).unionByName(before.exceptAll(changed).select(*key)).distinct()
    fresh = changed.join(differ, key, "left_semi").unionByName(continued)
    mark = source_mark(histories, F.lit(since).cast("timestamp_ntz"), last)
    return months.upsert(fresh, differ.unionByName(continued.select(*key)), key, tag, mark).select(*ROLLFORWARD_COLS)
