"""Warehouse jobs: each reads the raw tables of one warehouse folder and returns one
model as a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dispensa.plans import logistics
from dispensa.sources.tables import Tables


def _src(spark: SparkSession, tables_dir: str) -> Tables:
    return Tables(spark, tables_dir)


def receipt_to_shelf_minutes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return logistics.receipt_to_shelf_minutes(_src(spark, tables_dir))


def inbound_lead_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    return logistics.inbound_lead_times(_src(spark, tables_dir))


def inbound_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    return logistics.inbound_daily(_src(spark, tables_dir))


def inbound_owner_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    return logistics.inbound_owner_workload(_src(spark, tables_dir), "day")


def inbound_owner_monthly(spark: SparkSession, tables_dir: str) -> DataFrame:
    return logistics.inbound_owner_workload(_src(spark, tables_dir), "month")


def inbound_service_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    return logistics.inbound_service(_src(spark, tables_dir), "day")


def inbound_service_monthly(spark: SparkSession, tables_dir: str) -> DataFrame:
    return logistics.inbound_service(_src(spark, tables_dir), "month")


def receipt_delay_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    return logistics.receipt_delay(_src(spark, tables_dir), "day")


def receipt_delay_monthly(spark: SparkSession, tables_dir: str, before: str = "2026-01-01") -> DataFrame:
    return logistics.receipt_delay(_src(spark, tables_dir), "month", before=before)


def lead_time_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return logistics.approx_lead_time_quantiles(_src(spark, tables_dir))


def stock_movements(spark: SparkSession, tables_dir: str) -> DataFrame:
    return logistics.stock_movements(_src(spark, tables_dir)).select(
        "movement_id", "warehouse_id", "owner_id", "product_id", "direction", "storage_category", "created")


def picks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return logistics.picks(_src(spark, tables_dir))


def auto_picks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return logistics.auto_picks(_src(spark, tables_dir))


def auto_putaways(spark: SparkSession, tables_dir: str) -> DataFrame:
    return logistics.auto_putaways(_src(spark, tables_dir))


def putaways(spark: SparkSession, tables_dir: str) -> DataFrame:
    return logistics.putaways(_src(spark, tables_dir))


def wave_boxes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return logistics.wave_boxes(_src(spark, tables_dir))


def trace_scans(spark: SparkSession, tables_dir: str) -> DataFrame:
    return logistics.trace_scans(_src(spark, tables_dir))


def outbound_owner_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    return logistics.outbound_owner_workload(_src(spark, tables_dir), "day")


def outbound_owner_monthly(spark: SparkSession, tables_dir: str) -> DataFrame:
    return logistics.outbound_owner_workload(_src(spark, tables_dir), "month")


def inbound_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return logistics.inbound_line_fact(_src(spark, tables_dir))


def inbound_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    return logistics.inbound_orders(_src(spark, tables_dir))


def inspections(spark: SparkSession, tables_dir: str) -> DataFrame:
    return logistics.inspections(_src(spark, tables_dir))


def waves(spark: SparkSession, tables_dir: str) -> DataFrame:
    return logistics.waves(_src(spark, tables_dir))


def outbound_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    return logistics.outbound_daily(_src(spark, tables_dir))


def device_scans(spark: SparkSession, tables_dir: str) -> DataFrame:
    return logistics.device_scans(_src(spark, tables_dir))


def shelving_backlog(spark: SparkSession, tables_dir: str) -> DataFrame:
    return logistics.shelving_backlog(_src(spark, tables_dir))
