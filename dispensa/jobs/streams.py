"""Streaming jobs over the tables of one folder, run until the available input is
consumed. Their checkpoints and tables live under the shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dispensa.jobs.ingestion import table_root
from dispensa.streaming import changes


def order_change_capture(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    return changes.order_change_capture(spark, tables_dir, table_root(spark, "order_stream", tables_dir, root))


def stock_move_workload(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    return changes.stock_move_workload(spark, tables_dir, table_root(spark, "stock_move_stream", tables_dir, root))
