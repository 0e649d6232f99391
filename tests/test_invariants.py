"""Invariants: each model is unique on its key, also over tables with repeated rows
and keys, and repeating a load changes nothing."""

import os

import pytest
from pyspark.sql import functions as F

from dispensa.jobs import ingestion, logistics, transport, wholesale
from dispensa.operators.capture import history_as_of, snapshot_merge, source_snapshot
from dispensa.sources.tables import Tables

KEYS = {
    wholesale.sales_orders: ["order_id"],
    wholesale.sales_lines: ["line_id"],
    wholesale.settlement_lines: ["settlement_line_id"],
    wholesale.receipt_lines: ["receipt_line_id"],
    wholesale.receivable_lines: ["line_id"],
    wholesale.receivable_orders: ["order_id"],
    wholesale.receivable_detail: ["line_id"],
    wholesale.quota_cumulative: ["agreement_id", "created"],
    wholesale.quota_lines: ["agreement_id", "line_id"],
    wholesale.eshop_orders: ["order_id"],
    wholesale.open_credit_bills: ["customer_id", "unit_id", "kind", "source_id"],
    wholesale.sales_daily: ["stat_date", "unit_id", "customer_id", "salesperson_id", "clerk_id", "procurement_type",
                            "source"],
    wholesale.product_sales_daily: ["stat_date", "product_id", "unit_id", "customer_id"],
    wholesale.customer_cash_daily: ["stat_date", "unit_id", "customer_id"],
    wholesale.settlement_daily: ["stat_date", "unit_id", "customer_id", "procurement_type"],
    wholesale.settlement_daily_by_product: ["stat_date", "product_id", "procurement_type"],
    wholesale.customer_cycle_monthly: ["stat_month", "unit_id", "customer_id"],
    wholesale.approval_steps: ["task_id"],
    transport.outbound_orders: ["outbound_order_id"],
    transport.dispatches: ["dispatch_id"],
    transport.transport_notes: ["note_id"],
    transport.delivery_orders: ["delivery_id"],
    transport.vehicle_timeline: ["dispatch_id", "shipment_id"],
    wholesale.product_margin_daily: ["stat_date", "product_id", "unit_id", "customer_id"],
    wholesale.receipt_daily: ["stat_date", "unit_id", "customer_id"],
    wholesale.receivable_aging_daily: ["stat_date", "unit_id", "customer_id"],
    wholesale.eshop_customer_daily: ["stat_date", "unit_id", "customer_id"],
    wholesale.eshop_product_daily: ["stat_date", "unit_id", "product_id"],
    wholesale.eshop_salesperson_daily: ["stat_date", "unit_id", "salesperson_id"],
    wholesale.eshop_unit_monthly: ["stat_month", "unit_id"],
    wholesale.unit_control_monthly: ["stat_month", "unit_id"],
    wholesale.customer_risk_monthly: ["stat_month", "unit_id", "customer_id"],
    wholesale.campaign_anomaly_monthly: ["stat_month", "campaign_id", "unit_id", "customer_id"],
    wholesale.campaign_lifecycle_monthly: ["stat_month", "campaign_id", "unit_id", "segment"],
    wholesale.campaign_acquisition_monthly: ["stat_month", "campaign_id", "unit_id", "product_id"],
    wholesale.campaign_scope: ["campaign_id", "unit_id", "customer_id"],
    wholesale.customer_dimension: ["customer_id"],
    wholesale.customer_dimension_closed: ["customer_id", "version"],
    wholesale.product_dimension_open: ["product_id", "version"],
    wholesale.orders_with_customer: ["order_id"],
    wholesale.eshop_customers: ["unit_id", "customer_id"],
    wholesale.eshop_products: ["unit_id", "product_id"],
    wholesale.company_ancestors: ["unit_id", "ancestor_id"],
    logistics.inbound_lead_times: ["inbound_line_id"],
    logistics.inbound_daily: ["stat_date", "warehouse_id", "owner_id", "category_norm", "operation"],
    logistics.inbound_owner_daily: ["stat_date", "warehouse_id", "owner_id", "category"],
    logistics.inbound_service_daily: ["stat_date", "warehouse_id", "category", "stage"],
    logistics.receipt_delay_daily: ["stat_date", "warehouse_id", "owner_id", "operation"],
    logistics.stock_movements: ["movement_id"],
    logistics.picks: ["movement_id"],
    logistics.wave_boxes: ["wave_id"],
    logistics.outbound_owner_daily: ["stat_date", "warehouse_id", "owner_id", "category"],
    logistics.inbound_orders: ["inbound_id"],
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job", list(KEYS), ids=[j.__name__ for j in KEYS])
def test_unique_on_key(spark, data_root, folder, job):
    df = job(spark, os.path.join(data_root, folder))
    key = KEYS[job]
    dupes = df.groupBy(*key).count().filter("count > 1")
    assert dupes.count() == 0, dupes.limit(3).collect()


def test_repeated_capture_changes_nothing(spark, sf001):
    versions = Tables(spark, sf001).customer_versions.dropDuplicates(["customer_id", "created_at", "row_hash"])
    at = F.lit("2025-07-01 00:00:00").cast("timestamp_ntz")
    history = history_as_of(versions, "customer_id", F.lit("2025-01-01 00:00:00").cast("timestamp_ntz"))
    snapshot = source_snapshot(versions, "customer_id", at).select("customer_id", "row_hash")
    cols = ["customer_id", "row_hash", "created_at", "updated_at", "is_active"]
    once = snapshot_merge(history.select(*cols), snapshot, "customer_id", at).select(*cols)
    twice = snapshot_merge(once, snapshot, "customer_id", at).select(*cols)
    assert once.exceptAll(twice).count() == 0 and twice.exceptAll(once).count() == 0


def test_repeated_upsert_leaves_the_table_unchanged(spark, sf001, tmp_path):
    first = sorted(ingestion.order_upsert(spark, sf001, root=str(tmp_path)).collect())
    again = sorted(ingestion.order_upsert(spark, sf001, root=str(tmp_path)).collect())
    assert first == again


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_type2_dimensions_chain_without_overlap(spark, data_root, folder):
    from pyspark.sql import Window

    d = os.path.join(data_root, folder)
    for job, key, open_last in [(wholesale.customer_dimension_closed, "customer_id", False),
                                (wholesale.product_dimension_open, "product_id", True)]:
        dim = job(spark, d)
        w = Window.partitionBy(key).orderBy("version")
        chained = dim.withColumn("_next_from", F.lead("valid_from").over(w))
        assert chained.filter(F.col("_next_from").isNotNull() & (F.col("_next_from") != F.col("valid_to"))).count() == 0
        assert dim.filter(F.col("valid_from") > F.col("valid_to")).count() == 0
        current = dim.groupBy(key).agg(F.sum("is_current").alias("n"))
        assert current.filter(F.col("n") > 1).count() == 0
        if open_last:
            assert current.filter(F.col("n") != 1).count() == 0
