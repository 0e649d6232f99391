"""Closed daily sales, corrected for source rows that came or changed after the close."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dispensa.jobs.ingestion import table_root
from dispensa.jobs.nightly import month_of
from dispensa.operators.maintenance import PartitionedTable
from dispensa.plans import corrections
from dispensa.plans.corrections import CORRECTION_COLS, DAY
from dispensa.session import new_run_folder
from dispensa.sources.tables import Tables


def late_sales_correction(spark: SparkSession, tables_dir: str, as_of: str = "2026-01-01", first_close: str = "2025-12-01",
                          root: str | None = None) -> DataFrame:
    """Close daily sales at ``as_of`` and return the days before the last close that changed.

    Two tables are kept: ``days``, the sales per day and unit as known at the last close, and
    ``log``, every day that a close restated, with the values before and after. Only orders and
    lines touched since the last close are computed, and only months that hold a changed day are
    written. Where nothing is stored yet, the days are first built as they stood at ``first_close``.

    The log is written before the days. A rerun after a stop restates the days from the log, so
    nothing is logged or added twice; a rerun of a finished close returns its corrections.
    """
    folder = table_root(spark, "closed_sales", tables_dir, root)
    src = Tables(spark, tables_dir)
    days, log = PartitionedTable(spark, f"{folder}/days", "month"), PartitionedTable(spark, f"{folder}/log", "closed")
    time = lambda day: F.lit(day).cast("timestamp_ntz")

    if not days.exists():
        sales = corrections.daily_sales_at(src.order_versions, src.order_line_versions, time(first_close))
        days.replace(sales.withColumn("month", month_of(F.col("stat_date"))), None, first_close, first_close)
    if not days.finished(as_of):
        last = days.newest_mark()
        if as_of <= last:
            raise ValueError(f"sales are closed up to {last} already")
        if not log.finished(as_of):
            # The touched histories are small and each is needed as of both closes, so they are written down.
            work = new_run_folder(spark, "touched_sales")
            for name, history in zip(("orders", "lines"), corrections.touched_sales(src, time(last), time(as_of))):
                history.write.parquet(f"{work}/{name}")
            orders, lines = spark.read.parquet(f"{work}/orders"), spark.read.parquet(f"{work}/lines")
            changes = corrections.changed_days(orders, lines, time(last), time(as_of))
            restated = corrections.restate(days.read().drop("month"), changes).select(
                *CORRECTION_COLS, (F.col("stat_date") < F.lit(last).cast("date")).alias("was_closed"), F.lit(as_of).cast("date").alias("closed"))
            log.replace(restated, spark.range(1).select(F.lit(as_of)), as_of)
        restated = log.read().filter(F.col("closed") == F.lit(as_of).cast("date"))
        fresh = restated.filter("lines_after > 0").select(
            *DAY, F.col("amount_after").alias("amount"), F.col("lines_after").alias("lines"), month_of(F.col("stat_date")).alias("month"))
        days.upsert(fresh, restated, DAY, as_of, as_of)
    elif not log.finished(as_of):  # the first close has nothing to correct
        return spark.createDataFrame([], days.read().schema).selectExpr(
            *DAY, "amount AS amount_before", "amount AS amount_after", "lines AS lines_before", "lines AS lines_after")
    return log.read().filter((F.col("closed") == F.lit(as_of).cast("date")) & F.col("was_closed")).select(*CORRECTION_COLS)
