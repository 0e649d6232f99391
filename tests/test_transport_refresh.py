"""The stored vehicle timeline follows its four inputs from night to night."""

import datetime as dt
import os

from pyspark.sql import functions as F

from dispensa.jobs import transport
from dispensa.operators.maintenance import PartitionedTable
from dispensa.sources.tables import Tables
from records import at, known_at, log


def stored(spark, folder, root, name="vehicle_timeline"):
    return PartitionedTable(spark, transport.table_root(spark, "transport", folder, root) + f"/{name}", "month")


def rows(frame):
    return sorted(frame.drop("month").collect(), key=repr)


def test_late_changes_reach_old_shipments(spark, tmp_path):
    folder, root = str(tmp_path / "tables"), str(tmp_path / "out")

    def night(as_of, **records):
        log(spark, **records).write.mode("append").parquet(f"{folder}/change_log.parquet")
        transport.transport_nightly_refresh(spark, folder, as_of, lookback_days=1, warehouse_id=1, root=root)
        full = transport.vehicle_timeline(spark, folder, 1)
        assert rows(stored(spark, folder, root).read()) == rows(full)
        return {(r.dispatch_id, r.shipment_id): r for r in full.collect()}

    def shipment(k):
        return {"deliveries_live": {"record_id": k, "shipment_id": k, "created": at(1), "loaded": at(2)},
                "dispatches": {"record_id": k, "warehouse_id": 1, "vehicle_no": f"V{k}", "created": at(1), "is_printed": 1},
                "transport_notes": {"record_id": k, "dispatch_id": k, "shipment_id": k, "warehouse_id": 1, "signed": at(2)},
                "outbound_orders": {"record_id": k, "shipment_id": k, "out_mode": 1, "created": at(1), "department": "d"}}

    first = {name: [shipment(k)[name] for k in range(1, 9)] for name in shipment(1)}
    first["transport_notes"][0] = {**shipment(1)["transport_notes"], "signed": None}
    first["dispatches"][1] = {**shipment(2)["dispatches"], "is_printed": None}
    assert sorted(night("2024-02-01", **first)) == [(k, k) for k in range(3, 9)]

    later = {"seen": 20}
    found = night(
        "2024-02-02",
        transport_notes=[{**shipment(1)["transport_notes"], **later, "signed": at(20)},  # signed late
                         {**shipment(4)["transport_notes"], **later, "dispatch_id": 5},  # moved to another vehicle
                         {**shipment(8)["transport_notes"], **later, "active": 0}],
        dispatches=[{**shipment(2)["dispatches"], **later}, {**shipment(3)["dispatches"], **later, "active": 0}],
        outbound_orders=[{**shipment(6)["outbound_orders"], **later, "department": "moved", "shipment_id": 7},
                         {"record_id": 90, "shipment_id": 5, "out_mode": 1, "created": at(19), "department": "new", **later}],
        deliveries_live=[{**shipment(7)["deliveries_live"], **later, "active": 0}],
        deliveries_archive=[{**shipment(7)["deliveries_live"], "seen": 21, "signed": at(3)}])
    assert sorted(found) == [(1, 1), (2, 2), (5, 4), (5, 5), (7, 7)]
    assert found[5, 5].department == "new" and found[7, 7].signed == at(3)

    assert night("2024-02-03") == found
    assert night("2024-02-04", dispatches=[{**shipment(k)["dispatches"], "seen": 29, "active": 0} for k in (1, 2, 5, 7)]) == {}


def test_nights_over_a_growing_history_equal_a_full_build(spark, sf001, tmp_path):
    versions = Tables(spark, sf001).change_log
    folder, root = str(tmp_path / "tables"), str(tmp_path / "out")
    for night in ("2025-09-01", "2025-10-20", "2026-03-01"):
        known_at(versions, "change_log", night).write.mode("overwrite").parquet(f"{folder}/change_log.parquet")
        out = transport.transport_nightly_refresh(spark, folder, night, root=root)
        full = transport.vehicle_timeline(spark, folder)
        assert full.count() > 0 and rows(stored(spark, folder, root).read()) == rows(full)
        start = dt.datetime.fromisoformat(night) - dt.timedelta(days=60)
        assert rows(out) == rows(full.filter((F.col("created") >= F.lit(start)) & (F.col("created") < F.lit(night).cast("timestamp_ntz"))))


def test_a_stopped_night_resumes(spark, sf001, tmp_path):
    root = str(tmp_path)
    transport.transport_nightly_refresh(spark, sf001, "2026-01-01", root=root)
    want = rows(transport.transport_nightly_refresh(spark, sf001, "2026-01-02", root=root))
    for name in ("outbound_orders", "delivery_orders", "vehicle_timeline"):  # as if stopped after the notes
        folder = stored(spark, sf001, root, name).path
        [marker] = [f for f in os.listdir(f"{folder}/_runs") if f.endswith("run-2026-01-02")]
        os.remove(f"{folder}/_runs/{marker}")
    assert rows(transport.transport_nightly_refresh(spark, sf001, "2026-01-02", root=root)) == want
