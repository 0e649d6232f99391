"""Each query with reference SQL returns the same rows as the SQL at sf0.01."""

import os

import pytest

from compare import assert_same
from dispensa.jobs import audit, closing, ingestion, logistics, nightly, receivables, retail, streams, transport, wholesale
from dispensa.sql import reference_sql

JOBS = {
    "sales_lines": wholesale.sales_lines,
    "sales_daily": wholesale.sales_daily,
    "product_sales_daily": wholesale.product_sales_daily,
    "sales_orders": wholesale.sales_orders,
    "point_in_time_join": wholesale.orders_with_customer,
    "scd2_closed": wholesale.customer_dimension_closed,
    "scd2_open": wholesale.product_dimension_open,
    "receivable_lines": wholesale.receivable_lines,
    "receivable_orders": wholesale.receivable_orders,
    "settlement_lines_fact": wholesale.settlement_lines,
    "receipt_lines_fact": wholesale.receipt_lines,
    "receivable_aging_daily": wholesale.receivable_aging_daily,
    "quota_cumulative": wholesale.quota_cumulative,
    "quota_lines": wholesale.quota_lines,
    "warehouse_minutes": logistics.receipt_to_shelf_minutes,
    "office_minutes": wholesale.order_office_minutes,
    "customer_cash_daily": wholesale.customer_cash_daily,
    "settlement_daily": wholesale.settlement_daily,
    "settlement_daily_by_product": wholesale.settlement_daily_by_product,
    "customer_cycle_monthly": wholesale.customer_cycle_monthly,
    "receipt_daily": wholesale.receipt_daily,
    "product_margin_daily": wholesale.product_margin_daily,
    "eshop_customer_daily": wholesale.eshop_customer_daily,
    "eshop_salesperson_daily": wholesale.eshop_salesperson_daily,
    "eshop_product_daily": wholesale.eshop_product_daily,
    "dim_customer": wholesale.customer_dimension,
    "dim_credit_terms": wholesale.credit_terms,
    "dim_storage_category": wholesale.storage_categories,
    "product_status_labels": wholesale.product_status,
    "dim_eshop_customer": wholesale.eshop_customers,
    "dim_eshop_product": wholesale.eshop_products,
    "dim_eshop_buyer": wholesale.eshop_buyers,
    "dim_eshop_salesperson": wholesale.eshop_salespeople,
    "nearest_legal_unit": wholesale.legal_unit_of_nodes,
    "company_tree_closure": wholesale.company_ancestors,
    "dim_business_unit": wholesale.business_unit_dimension,
    "inbound_lead_times": logistics.inbound_lead_times,
    "inbound_daily": logistics.inbound_daily,
    "inbound_owner_daily": logistics.inbound_owner_daily,
    "inbound_owner_monthly": logistics.inbound_owner_monthly,
    "inbound_service_daily": logistics.inbound_service_daily,
    "inbound_service_monthly": logistics.inbound_service_monthly,
    "receipt_delay_daily": logistics.receipt_delay_daily,
    "receipt_delay_monthly": logistics.receipt_delay_monthly,
    "picks": logistics.picks,
    "auto_picks": logistics.auto_picks,
    "putaways": logistics.putaways,
    "wave_boxes": logistics.wave_boxes,
    "trace_scans": logistics.trace_scans,
    "stock_movements": logistics.stock_movements,
    "outbound_owner_daily": logistics.outbound_owner_daily,
    "outbound_owner_monthly": logistics.outbound_owner_monthly,
    "conditional_update": wholesale.repaired_creation_times,
    "eshop_orders": wholesale.eshop_orders,
    "repair_active_flag": ingestion.order_flag_repair,
    "windowed_extract": ingestion.lines_to_reextract,
    "typed_source_scan": ingestion.product_source_scan,
    "snapshot_merge": ingestion.customer_snapshot_merge,
    "scoped_snapshot_merge": ingestion.customer_scoped_merge,
    "keyed_upsert": ingestion.order_upsert,
    "propagate_deletes": ingestion.order_delete_propagation,
    "incremental_load": ingestion.line_incremental_load,
    "replace_window": ingestion.daily_lines_window_refresh,
    "order_line_nightly_capture": ingestion.order_line_nightly_capture,
    "order_change_stream_capture": streams.order_change_capture,
    "stock_move_stream_workload": streams.stock_move_workload,
    "dim_campaign_scope": wholesale.campaign_scope,
    "campaign_anomaly_monthly": wholesale.campaign_anomaly_monthly,
    "campaign_acquisition_monthly": wholesale.campaign_acquisition_monthly,
    "campaign_acquisition_quarterly": wholesale.campaign_acquisition_quarterly,
    "campaign_lifecycle_monthly": wholesale.campaign_lifecycle_monthly,
    "eshop_customer_monthly": wholesale.eshop_customer_monthly,
    "eshop_unit_monthly": wholesale.eshop_unit_monthly,
    "eshop_product_monthly": wholesale.eshop_product_monthly,
    "eshop_salesperson_monthly": wholesale.eshop_salesperson_monthly,
    "customer_risk_monthly": wholesale.customer_risk_monthly,
    "unit_control_monthly": wholesale.unit_control_monthly,
    "wholesale_nightly_refresh": nightly.wholesale_nightly_refresh,
    "logistics_nightly_refresh": nightly.logistics_nightly_refresh,
    "inbound_orders": logistics.inbound_orders,
    "inspections": logistics.inspections,
    "waves": logistics.waves,
    "outbound_daily": logistics.outbound_daily,
    "inbound_lines": logistics.inbound_lines,
    "dim_product": wholesale.product_dimension,
    "device_scans": logistics.device_scans,
    "dim_set_members": wholesale.campaign_set_members,
    "settlement_headers": wholesale.settlement_headers,
    "receipt_headers": wholesale.receipt_headers,
    "auto_putaways": logistics.auto_putaways,
    "receivable_detail": wholesale.receivable_detail,
    "receivable_rollforward_monthly": receivables.receivable_rollforward_monthly,
    "sales_reach_periods": wholesale.sales_reach_periods,
    "customer_control_monthly": wholesale.customer_control_monthly,
    "shelving_backlog": logistics.shelving_backlog,
    "dim_store": retail.store_dimension,
    "dim_member": retail.member_dimension,
    "dispatches": transport.dispatches,
    "outbound_orders": transport.outbound_orders,
    "transport_notes": transport.transport_notes,
    "transport_nightly_refresh": transport.transport_nightly_refresh,
    "late_sales_correction": closing.late_sales_correction,
    "source_integrity_audit": audit.source_integrity_audit,
}

SQL = reference_sql()


WRITING = {"order_line_nightly_capture", "keyed_upsert", "incremental_load", "replace_window",
           "order_change_stream_capture", "stock_move_stream_workload", "wholesale_nightly_refresh",
           "logistics_nightly_refresh", "transport_nightly_refresh", "late_sales_correction", "source_integrity_audit",
           "dim_store", "dim_member", "receivable_rollforward_monthly", "sales_reach_periods", "customer_control_monthly"}


def _run(spark, name, tables_dir, tmp_path):
    assert name in JOBS, f"no job registered for reference SQL {name}"
    if name in WRITING:
        return JOBS[name](spark, tables_dir, root=str(tmp_path))
    return JOBS[name](spark, tables_dir)


@pytest.mark.parametrize("name", sorted(SQL))
def test_matches_reference_sql(spark, sf001, tmp_path, name):
    assert_same(_run(spark, name, sf001, tmp_path), sf001, SQL[name])


@pytest.mark.parametrize("name", sorted(SQL))
def test_matches_reference_sql_on_odd_rows(spark, data_root, tmp_path, name):
    """The same on the small tables with nulls, repeated rows and repeated keys."""
    odd = os.path.join(data_root, "odd")
    assert_same(_run(spark, name, odd, tmp_path), odd, SQL[name])
