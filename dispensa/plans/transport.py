"""Transport: outbound orders of the warehouses, vehicle dispatches, transport notes,
delivery orders, and the timeline that joins them per shipment.

The four record tables are small images of their histories: the current version of every
record. The timeline is written over such tables, so it can be built from the histories or
from stored tables, for all shipments or for a few.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dispensa.functions.columns import decode
from dispensa.operators.history import current_versions, merge_live_archive, newest_per_key
from dispensa.sources.tables import Tables

ORDER_STATUS = {-1: "short of stock", 0: "cancelled", 1: "ordered", 2: "to pick", 3: "to check", 4: "shipped",
                5: "arrived", 6: "awaiting replenishment", 7: "cancelled when shipped"}
DELIVERY, COLLECTION = "delivery", "self-collection"

TIMELINE_COLS = ["dispatch_id", "shipment_id", "vehicle_no", "warehouse_id", "owner_id", "company_name", "department",
                 "created", "printed", "loaded", "signed"]


def outbound_orders(src: Tables) -> DataFrame:
    """Current outbound orders of the warehouses with status and delivery mode by name.
    Orders that share a shipment keep a row each."""
    return current_versions(src.records("outbound_orders"), "record_id").select(
        F.col("record_id").alias("outbound_order_id"), "shipment_id", "warehouse_id", "owner_id",
        decode("status", ORDER_STATUS, "other").alias("status_label"),
        decode(F.coalesce("out_mode", F.lit(0)), {1: DELIVERY, 0: COLLECTION}, "other").alias("mode_label"),
        F.coalesce("department", F.lit("other")).alias("department"), "created", "printed", "updated_at")


def dispatches(src: Tables) -> DataFrame:
    """Current vehicle dispatches, with or without a transport note."""
    return current_versions(src.records("dispatches"), "record_id").select(
        F.col("record_id").alias("dispatch_id"), "warehouse_id", "vehicle_no", "created",
        F.coalesce("is_printed", F.lit(0)).alias("is_printed"), "updated_at")


def note_records(src: Tables) -> DataFrame:
    """Current transport notes with the time each one's version was first seen."""
    return current_versions(src.records("transport_notes"), "record_id").select(
        F.col("record_id").alias("note_id"), "dispatch_id", "shipment_id", "warehouse_id", "owner_id", "company_name",
        "signed", "created_at", "updated_at")


def transport_notes(src: Tables) -> DataFrame:
    """Current transport notes with their owner's name, also those without a dispatch or
    whose dispatch is gone."""
    owners = src.business_units.select(F.col("unit_id").alias("owner_id"), F.col("unit_name").alias("owner_name"))
    return note_records(src).join(owners, "owner_id", "left").select(
        "note_id", "dispatch_id", "shipment_id", "warehouse_id", "owner_id", "owner_name", "company_name", "signed",
        "updated_at")


def delivery_orders(src: Tables) -> DataFrame:
    """Live and archived delivery orders stacked, keeping the latest record of each.

    A delivery that moved to the archive has left a retired row among the live ones; one
    whose record was deleted in both is gone.
    """
    columns = [F.col("record_id").alias("delivery_id"), "shipment_id", "created", "ordered", "loaded", "signed", "updated_at"]
    live, archive = (current_versions(src.records(name), "record_id").select(*columns)
                     for name in ("deliveries_live", "deliveries_archive"))
    return merge_live_archive(live, archive, "delivery_id", "updated_at")


# The record tables that the timeline is made of, by the name they are stored under.
RECORDS: dict[str, Callable[[Tables], DataFrame]] = {
    "dispatches": dispatches, "transport_notes": note_records, "outbound_orders": outbound_orders,
    "delivery_orders": delivery_orders}


def timeline(records: dict[str, DataFrame], warehouse_id: int) -> DataFrame:
    """When each shipment's vehicle was dispatched and its papers printed, and when it was
    loaded and signed for: shipments that left ``warehouse_id`` on a printed dispatch, to
    be delivered and signed by the customer. A shipment with several outbound orders or
    deliveries shows the latest of each; ``records`` holds the tables of ``RECORDS``."""
    here = F.col("warehouse_id") == warehouse_id
    vehicles = records["dispatches"].filter(here & (F.col("is_printed") == 1)).select(
        "dispatch_id", "vehicle_no", "warehouse_id", "created")
    notes = records["transport_notes"].filter(here & F.col("signed").isNotNull())
    notes = newest_per_key(notes, ["dispatch_id", "shipment_id"], ("created_at", "updated_at", "note_id")).select(
        "dispatch_id", "shipment_id", "owner_id", "company_name")
    orders = newest_per_key(records["outbound_orders"].filter(F.col("mode_label") == DELIVERY), "shipment_id",
                            ("created", "outbound_order_id")).select("shipment_id", "department", "printed")
    deliveries = newest_per_key(records["delivery_orders"], "shipment_id", ("created", "delivery_id")).select(
        "shipment_id", "loaded", "signed")
    return (notes.join(vehicles, "dispatch_id").join(orders, "shipment_id").join(deliveries, "shipment_id")
            .select(*TIMELINE_COLS))


def vehicle_timeline(src: Tables, warehouse_id: int) -> DataFrame:
    """The timeline of all shipments, from the histories."""
    return timeline({name: build(src) for name, build in RECORDS.items()}, warehouse_id)
