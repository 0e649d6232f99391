"""Wholesale jobs: each reads the raw tables of one warehouse folder and returns one
model as a DataFrame (nothing is collected to the driver)."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dispensa.jobs.ingestion import source_tag, table_root
from dispensa.operators.maintenance import PartitionedTable
from dispensa.plans import approvals, campaigns, credit, dimensions, eshop, order_to_cash, periods, summaries
from dispensa.sources.tables import Tables


def _src(spark: SparkSession, tables_dir: str) -> Tables:
    return Tables(spark, tables_dir)


# --- dimensions -----------------------------------------------------------------------

def customer_dimension_closed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dimensions.customer_scd2(_src(spark, tables_dir).customer_versions)


def product_dimension_open(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dimensions.product_scd2(_src(spark, tables_dir).product_versions)


def customer_dimension(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dimensions.dim_customer(_src(spark, tables_dir).customer_versions)


def business_unit_dimension(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dimensions.dim_business_unit(_src(spark, tables_dir).business_units)


def legal_unit_of_nodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dimensions.nearest_legal_unit(_src(spark, tables_dir).business_units)


def company_ancestors(spark: SparkSession, tables_dir: str) -> DataFrame:
    from dispensa.session import work_root

    work_root(spark)
    return dimensions.company_tree_closure(_src(spark, tables_dir).business_units)


def credit_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dimensions.dim_credit_terms(_src(spark, tables_dir).customer_versions)


def storage_categories(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dimensions.dim_storage_category(_src(spark, tables_dir).product_versions)


def product_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dimensions.product_status_labels(_src(spark, tables_dir).product_versions)


def campaign_scope(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = _src(spark, tables_dir)
    return dimensions.dim_campaign_scope(s.campaigns, s.business_units, s.customer_versions)


def eshop_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dimensions.dim_eshop_customer(_src(spark, tables_dir).web_listings)


def eshop_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dimensions.dim_eshop_product(_src(spark, tables_dir).web_listings)


def eshop_salespeople(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dimensions.dim_eshop_salesperson(_src(spark, tables_dir).web_listings)


def eshop_buyers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dimensions.dim_eshop_buyer(_src(spark, tables_dir).web_listings)


# --- facts ------------------------------------------------------------------------------

def sales_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = _src(spark, tables_dir)
    return order_to_cash.sales_orders(s.order_versions, s.customer_versions)


def orders_with_customer(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = _src(spark, tables_dir)
    return order_to_cash.orders_with_customer_version(s.order_versions, s.customer_versions)


def repaired_creation_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    return order_to_cash.repair_creation_time(_src(spark, tables_dir).order_versions)


def sales_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return order_to_cash.sales_lines(_src(spark, tables_dir))


def settlement_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return order_to_cash.settlement_line_fact(_src(spark, tables_dir)).select(*order_to_cash.SETTLEMENT_FACT_COLS)


def settlement_headers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return order_to_cash.settlement_headers(_src(spark, tables_dir))


def receipt_headers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return order_to_cash.receipt_headers(_src(spark, tables_dir))


def receipt_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return order_to_cash.receipt_line_fact(_src(spark, tables_dir)).select(*order_to_cash.RECEIPT_FACT_COLS)


def receivable_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return order_to_cash.receivable_lines(_src(spark, tables_dir))


def receivable_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    return order_to_cash.receivable_orders(order_to_cash.receivable_lines(_src(spark, tables_dir)))


def receivable_detail(spark: SparkSession, tables_dir: str) -> DataFrame:
    return credit.receivable_detail(_src(spark, tables_dir))


def quota_cumulative(spark: SparkSession, tables_dir: str) -> DataFrame:
    return order_to_cash.quota_cumulative(_src(spark, tables_dir))


def quota_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return order_to_cash.quota_lines(_src(spark, tables_dir))


def eshop_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    return order_to_cash.eshop_orders(_src(spark, tables_dir).order_versions)


# --- daily summaries --------------------------------------------------------------------

def sales_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    return summaries.sales_daily(_src(spark, tables_dir))


def product_sales_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    return summaries.product_sales_daily(_src(spark, tables_dir))


def customer_cash_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    return summaries.customer_cash_daily(_src(spark, tables_dir))


def settlement_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    return summaries.settlement_daily(_src(spark, tables_dir))


def product_margin_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    return summaries.product_margin_daily(_src(spark, tables_dir))


def receipt_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    return summaries.receipt_daily(_src(spark, tables_dir))


def receivable_aging_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    return credit.receivable_aging_daily(_src(spark, tables_dir))


def distinct_buyers_monthly(spark: SparkSession, tables_dir: str) -> DataFrame:
    return summaries.approx_distinct_buyers_monthly(_src(spark, tables_dir))


# --- web shop ---------------------------------------------------------------------------

def eshop_customer_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    return eshop.eshop_customer_daily(_src(spark, tables_dir))


def eshop_product_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    return eshop.eshop_product_daily(_src(spark, tables_dir))


def eshop_salesperson_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    return eshop.eshop_salesperson_daily(_src(spark, tables_dir))


def eshop_customer_monthly(spark: SparkSession, tables_dir: str) -> DataFrame:
    return eshop.eshop_customer_monthly(_src(spark, tables_dir))


def eshop_unit_monthly(spark: SparkSession, tables_dir: str) -> DataFrame:
    return eshop.eshop_unit_monthly(_src(spark, tables_dir))


def eshop_product_monthly(spark: SparkSession, tables_dir: str) -> DataFrame:
    return eshop.eshop_product_monthly(_src(spark, tables_dir))


def eshop_salesperson_monthly(spark: SparkSession, tables_dir: str) -> DataFrame:
    return eshop.eshop_salesperson_monthly(_src(spark, tables_dir))


# --- monthly reports --------------------------------------------------------------------

def unit_control_monthly(spark: SparkSession, tables_dir: str) -> DataFrame:
    return credit.unit_control_monthly(_src(spark, tables_dir))


def customer_risk_monthly(spark: SparkSession, tables_dir: str) -> DataFrame:
    return credit.customer_risk_monthly(_src(spark, tables_dir))


def campaign_anomaly_monthly(spark: SparkSession, tables_dir: str) -> DataFrame:
    return campaigns.campaign_anomaly_monthly(_src(spark, tables_dir))


def campaign_lifecycle_monthly(spark: SparkSession, tables_dir: str) -> DataFrame:
    return campaigns.campaign_lifecycle_monthly(_src(spark, tables_dir))


def campaign_acquisition_monthly(spark: SparkSession, tables_dir: str) -> DataFrame:
    return campaigns.campaign_acquisition(_src(spark, tables_dir), "month")


def campaign_acquisition_quarterly(spark: SparkSession, tables_dir: str) -> DataFrame:
    return campaigns.campaign_acquisition(_src(spark, tables_dir), "quarter")


def order_office_minutes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Office minutes (Monday to Friday, 08:00-20:00) from creation to confirmation of
    each current order that has both."""
    from dispensa.functions.worktime import office_minutes

    o = order_to_cash.current_orders(_src(spark, tables_dir).order_versions).filter(
        F.col("created").isNotNull() & F.col("confirmed").isNotNull())
    return o.select("order_id", office_minutes("created", "confirmed").alias("office_minutes"))


def open_credit_bills(spark: SparkSession, tables_dir: str) -> DataFrame:
    return credit.open_credit_bills(_src(spark, tables_dir))


def _stored_days(spark: SparkSession, tables_dir: str, name: str, sources: Sequence[str],
                 build: Callable[[Tables], DataFrame], root: str | None) -> DataFrame:
    """A daily table, kept by month; written anew once the source tables have changed."""
    table = PartitionedTable(spark, f"{table_root(spark, 'days', tables_dir, root)}/{name}", "stat_month")
    tag = source_tag(spark, tables_dir, sources)
    if table.last_tag() == tag:
        return table.read()
    rows = build(_src(spark, tables_dir)).withColumn("stat_month", F.trunc("stat_date", "month"))
    return table.replace(rows, None, tag)


SALES_TABLES = ("order_versions", "order_line_versions")


def customer_control_monthly(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Control report per customer, from the daily figures that it keeps."""
    sources = (*SALES_TABLES, "settlement_lines", "receipt_lines", "product_versions", "quota_terms")
    days = _stored_days(spark, tables_dir, "control_days", sources, periods.control_days, root)
    return periods.customer_control_monthly(days.drop("stat_month"))


def sales_reach_periods(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Distinct buyers, products and orders of longer periods, from the daily sets that it keeps."""
    days = _stored_days(spark, tables_dir, "reach_days", SALES_TABLES, periods.reach_days, root)
    return periods.sales_reach_periods(days.drop("stat_month"))


def customer_cycle_monthly(spark: SparkSession, tables_dir: str) -> DataFrame:
    return credit.customer_cycle_monthly(_src(spark, tables_dir))


def settlement_daily_by_product(spark: SparkSession, tables_dir: str) -> DataFrame:
    return summaries.settlement_daily_by_product(_src(spark, tables_dir))


def approval_steps(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approvals.approval_steps(_src(spark, tables_dir))


def approval_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approvals.approval_daily(approval_steps(spark, tables_dir))


def product_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    levels = dimensions.class_levels(_src(spark, tables_dir).records("product_classes"))
    return dimensions.dim_product_class(*levels)


def product_dimension(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dimensions.dim_product(_src(spark, tables_dir).product_versions)


def campaign_set_members(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dimensions.dim_set_members(_src(spark, tables_dir).campaigns)
