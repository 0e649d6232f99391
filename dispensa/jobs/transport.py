"""Transport jobs: the record tables, the vehicle timeline, and their nightly refresh."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dispensa.jobs.ingestion import table_root
from dispensa.jobs.nightly import Run, month_of, source_mark
from dispensa.plans import transport
from dispensa.sources.tables import Tables

MAIN_WAREHOUSE = 31

# The histories behind each stored record table, its key and the time it is partitioned by.
_STORED = {
    "dispatches": (["dispatches"], "dispatch_id", "created"),
    "transport_notes": (["transport_notes"], "note_id", "created_at"),
    "outbound_orders": (["outbound_orders"], "outbound_order_id", "created"),
    "delivery_orders": (["deliveries_live", "deliveries_archive"], "delivery_id", "created"),
}
_PAIR = ["dispatch_id", "shipment_id"]


def outbound_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    return transport.outbound_orders(Tables(spark, tables_dir))


def dispatches(spark: SparkSession, tables_dir: str) -> DataFrame:
    return transport.dispatches(Tables(spark, tables_dir))


def transport_notes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return transport.transport_notes(Tables(spark, tables_dir))


def delivery_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    return transport.delivery_orders(Tables(spark, tables_dir))


def vehicle_timeline(spark: SparkSession, tables_dir: str, warehouse_id: int = MAIN_WAREHOUSE) -> DataFrame:
    """Shipments of one warehouse, by default the main one."""
    return transport.vehicle_timeline(Tables(spark, tables_dir), warehouse_id)


def _affected_pairs(log: DataFrame, changed: dict[str, DataFrame], records: dict[str, DataFrame]) -> DataFrame:
    """Dispatch and shipment of every timeline row that a changed record can alter.

    A changed note, order or delivery alters the rows it belongs to now and those it
    belonged to before, so all versions of its history count. A dispatch, order or delivery
    reaches its rows through the notes.
    """
    def versions(name: str) -> DataFrame:
        return log.filter(F.col("source_table").isin(_STORED[name][0])).join(
            changed[name].withColumnRenamed(_STORED[name][1], "record_id"), "record_id", "left_semi")

    shipments = versions("outbound_orders").select("shipment_id").unionByName(
        versions("delivery_orders").select("shipment_id")).distinct()
    notes = records["transport_notes"].select(*_PAIR)
    return reduce(DataFrame.unionByName, [
        versions("transport_notes").select(*_PAIR),
        notes.join(changed["dispatches"], "dispatch_id", "left_semi"),
        notes.join(shipments, "shipment_id", "left_semi").select(*_PAIR)]).distinct()


def transport_nightly_refresh(spark: SparkSession, tables_dir: str, as_of: str = "2026-01-01", lookback_days: int = 60,
                              returned_days: int = 60, warehouse_id: int = MAIN_WAREHOUSE, root: str | None = None) -> DataFrame:
    """Nightly transport refresh; returns the timeline of recently created dispatches.

    1. Records touched since the last finished night, less a lookback for rows that were
       loaded late, are brought up to date in the four stored tables; those deleted at the
       source go.
    2. The timeline rows that these records can alter, however old, are computed anew from
       the stored tables and replaced.

    Where a table has not been written yet, it is loaded whole. Each step leaves a marker, so
    a rerun of a stopped night does the unfinished steps only.
    """
    run = Run(spark, table_root(spark, "transport", tables_dir, root), as_of)
    sources = [name for names, _, _ in _STORED.values() for name in names]
    log = Tables(spark, tables_dir).change_log.filter(F.col("source_table").isin(sources))
    # The last table to be written tells how far the last complete night came.
    since = run.since("vehicle_timeline", lookback_days)
    mark = source_mark([log], since, run.previous_mark("vehicle_timeline"))

    changed: dict[str, DataFrame] = {}
    records: dict[str, DataFrame] = {}
    for name, (names, key, time) in _STORED.items():
        if since is not None:
            changed[name] = log.filter(F.col("source_table").isin(names) & (F.col("updated_at") >= since)).select(
                F.col("record_id").alias(key)).distinct()

        def build(keys: DataFrame | None, name=name, names=names, key=key, time=time) -> DataFrame:
            own = log.filter(F.col("source_table").isin(names))
            part = own if keys is None else own.join(keys.withColumnRenamed(key, "record_id"), "record_id", "left_semi")
            return transport.RECORDS[name](Tables.of(change_log=part)).withColumn("month", month_of(F.col(time)))

        records[name] = run.keyed(name, "month", key, build, changed.get(name), mark)

    def rows(pairs: DataFrame | None) -> DataFrame:
        part = records
        if pairs is not None:
            of = lambda name, *on: records[name].join(pairs.select(*on).distinct(), list(on), "left_semi")
            part = {"transport_notes": of("transport_notes", *_PAIR), "dispatches": of("dispatches", "dispatch_id"),
                    "outbound_orders": of("outbound_orders", "shipment_id"), "delivery_orders": of("delivery_orders", "shipment_id")}
        return transport.timeline(part, warehouse_id).withColumn("month", month_of(F.col("created")))

    pairs = None if since is None else _affected_pairs(log, changed, records)
    stored = run.keyed("vehicle_timeline", "month", _PAIR, rows, pairs, mark)
    recent = (F.col("created") >= F.date_sub(run.end, returned_days)) & (F.col("created") < run.end)
    return stored.filter(recent).select(*transport.TIMELINE_COLS)
