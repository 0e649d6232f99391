"""Transport, retail and outlet models on small hand-built histories.

All rows here are made up for the tests."""

from decimal import Decimal

from dispensa.plans import retail, transport
from dispensa.sources.tables import SCHEMAS, Tables
from records import at, log


def shipments(spark):
    return Tables.of(change_log=log(
        spark,
        deliveries_live=[{"record_id": 1, "shipment_id": 7, "created": at(2), "seen": 2, "left": 5, "active": 0},
                         {"record_id": 2, "shipment_id": 8, "created": at(2), "loaded": at(3)},
                         {"record_id": 3, "shipment_id": 9, "created": at(2), "active": 0}],
        deliveries_archive=[{"record_id": 1, "shipment_id": 7, "created": at(2), "loaded": at(3), "signed": at(4), "seen": 5}],
        dispatches=[{"record_id": 50, "warehouse_id": 1, "vehicle_no": "V1", "created": at(2), "is_printed": 1},
                    {"record_id": 51, "warehouse_id": 1, "vehicle_no": "V2", "created": at(2)}],
        transport_notes=[{"record_id": 60, "dispatch_id": 50, "shipment_id": 7, "warehouse_id": 1, "signed": at(4)},
                         {"record_id": 61, "dispatch_id": 50, "shipment_id": 8, "warehouse_id": 1},
                         {"record_id": 62, "dispatch_id": 51, "shipment_id": 7, "warehouse_id": 1, "signed": at(4)}],
        outbound_orders=[{"record_id": 70, "shipment_id": 7, "out_mode": 1, "created": at(1), "department": "first", "printed": at(2, 1)},
                         {"record_id": 71, "shipment_id": 7, "out_mode": 1, "created": at(2), "department": "second", "printed": at(2, 1)},
                         {"record_id": 72, "shipment_id": 8, "out_mode": 0, "created": at(2)}]))


def test_archived_delivery_survives_its_retired_live_row(spark):
    got = {r.delivery_id: r.signed for r in transport.delivery_orders(shipments(spark)).collect()}
    assert got == {1: at(4), 2: None}


def test_vehicle_timeline_keeps_printed_signed_deliveries_once(spark):
    rows = transport.vehicle_timeline(shipments(spark), 1).collect()
    assert [(r.dispatch_id, r.shipment_id, r.department, r.printed, r.loaded, r.signed) for r in rows] == \
        [(50, 7, "second", at(2, 1), at(3), at(4))]
    assert transport.vehicle_timeline(shipments(spark), 2).count() == 0


def test_till_receipts_keep_versions_and_fall_back_to_the_branch_tax_number(spark):
    src = Tables.of(change_log=log(
        spark,
        till_receipts=[{"record_id": 1, "store_id": 5, "cashier_id": 6, "member_id": 8, "delivery_status": 2, "left": 3, "active": 0},
                       {"record_id": 1, "store_id": 5, "cashier_id": 6, "is_signed": 1, "delivery_status": 9, "seen": 3}],
        stores=[{"record_id": 5, "store_name": "old"}, {"record_id": 5, "store_name": "new", "branch_tax_no": "B", "seen": 2}],
        staff=[{"record_id": 6, "staff_name": "gone", "active": 0}],
        members=[{"record_id": 8, "member_name": "m", "card_type_id": 99}]))
    rows = sorted(retail.retail_sales(src).collect(), key=lambda r: r.created_at)
    assert [(r.is_active, r.store_name, r.tax_no, r.cashier_name, r.member_name, r.card_type_name, r.sign_label, r.delivery_label)
            for r in rows] == [(0, "new", "B", "gone", "m", None, "unsigned", "under way"),
                               (1, "new", "B", "gone", None, None, "signed", "UNKNOWN")]
    assert retail.retail_sales(src, since="2024-01-04").count() == 0


def test_outlet_ranks(spark):
    rows = [(1, "pharmacy", "Own shop", None, "1"), (2, "pharmacy", "Own shop", None, "1"), (3, "pharmacy", None, None, "1"),
            (4, "institution", "x", "中医诊所", "1"), (5, "institution", "y", "急救中心", "1"), (6, "pharmacy", "z", None, None)]
    frame = spark.createDataFrame(
        [(i, kind, "p", "c", Decimal(1), Decimal(2), name, "street", type_name, status) for i, kind, name, type_name, status in rows],
        SCHEMAS["outlets"])
    got = {r.outlet_id: (r.outlet_type, r.display_rank) for r in retail.outlet_map(Tables.of(outlets=frame), "Own").collect()}
    assert got == {1: ("Own", 1), 3: ("pharmacy", 2), 4: ("中医诊所", 4), 5: ("other", 13)}
