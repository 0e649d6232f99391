"""Retail jobs: stores and members, till receipts, prescriptions, their nightly refresh,
the outlet map and the store study."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dispensa.jobs.ingestion import table_root
from dispensa.jobs.nightly import Run, month_of
from dispensa.operators.dimension import Dimension
from dispensa.plans import retail
from dispensa.sources.tables import Tables, read_table


def store_turnover_monthly(spark: SparkSession, tables_dir: str, store_type: str = "community") -> DataFrame:
    return retail.store_turnover_monthly(read_table(spark, tables_dir, "store_turnover"), store_type)


def store_before_after(spark: SparkSession, tables_dir: str, store_type: str = "community",
                       cutoff: str = "2024-11-01") -> DataFrame:
    """Stores of one type before and from ``cutoff``, the first day of a month."""
    return retail.store_before_after(store_turnover_monthly(spark, tables_dir, store_type), cutoff)


def store_movers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return retail.store_movers(store_before_after(spark, tables_dir))


def retail_sales(spark: SparkSession, tables_dir: str, since: str | None = None) -> DataFrame:
    """Till receipt versions; ``since`` keeps only those touched from that time on."""
    return retail.retail_sales(Tables(spark, tables_dir), since)


def prescription_orders(spark: SparkSession, tables_dir: str, since: str | None = None) -> DataFrame:
    return retail.prescription_orders(Tables(spark, tables_dir), since)


def _stored_dimension(spark: SparkSession, tables_dir: str, spec: Dimension, root: str | None) -> DataFrame:
    return spec.refresh(spark, f"{table_root(spark, 'dimensions', tables_dir, root)}/{spec.name}", Tables(spark, tables_dir))


def store_dimension(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """The stored type-2 dimension of stores; each call writes only the stores that changed."""
    return _stored_dimension(spark, tables_dir, retail.STORES, root)


def member_dimension(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """The stored type-2 dimension of loyalty members, kept like the stores."""
    return _stored_dimension(spark, tables_dir, retail.MEMBERS, root)


def _replace_recent(run: Run, name: str, key: str, days: int, build: Callable[..., DataFrame]) -> DataFrame:
    """Replace the versions last touched within ``days`` before the run; the others stay as
    they were written. The first run writes them all.

    The table is partitioned by the month in which a version was first seen, which never
    changes, so a version that was touched again is found and replaced where it lies.
    """
    table = run.table(name, "seen_month")
    if table.finished(run.tag):
        return table.read()
    month = month_of(F.col("created_at"))
    if not table.exists():
        return table.replace(build().withColumn("seen_month", month), None, run.tag)
    start = F.date_sub(run.end, days)
    version = [key, "created_at", "row_hash"]
    fresh = build(start, run.end).withColumn("seen_month", month)
    inside = (F.col("updated_at") >= start) & (F.col("updated_at") < run.end)
    replaced = fresh.select(version).unionByName(table.read().filter(inside).select(version))
    return table.upsert(fresh, replaced, version, run.tag)


def retail_nightly_refresh(spark: SparkSession, tables_dir: str, as_of: str = "2026-01-01", receipt_days: int = 60,
                           prescription_days: int = 7, root: str | None = None) -> DataFrame:
    """Nightly retail refresh; returns the refreshed till receipts.

    Store, member and staff dimensions come first. Then the receipt and prescription versions
    touched lately are written with the master data of this night, while older ones keep the
    names they were written with. A rerun of a stopped night skips what is finished.
    """
    base = table_root(spark, "retail", tables_dir, root)
    run, src = Run(spark, base, as_of), Tables(spark, tables_dir)
    dims = {d.name: d.refresh(spark, f"{base}/{d.name}", src, run.tag) for d in retail.DIMENSIONS}
    masters = retail.latest_masters(src, dims)
    receipts = _replace_recent(run, "retail_sales", "till_receipt_id", receipt_days,
                               lambda *window: retail.retail_sales(src, *window, masters=masters))
    _replace_recent(run, "prescription_orders", "prescription_id", prescription_days,
                    lambda *window: retail.prescription_orders(src, *window, masters=masters))
    start = F.date_sub(run.end, receipt_days)
    return receipts.filter((F.col("updated_at") >= start) & (F.col("updated_at") < run.end)).drop("seen_month")


def outlet_map(spark: SparkSession, tables_dir: str, brand: str = "Bluelantern") -> DataFrame:
    return retail.outlet_map(Tables(spark, tables_dir), brand)
