"""First load of the wholesale warehouse: every fact, daily summary and monthly report over
all history, published together."""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import Future, ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession

from dispensa.jobs.ingestion import source_tag, table_root
from dispensa.jobs.nightly import CURRENT
from dispensa.operators.history import current_versions
from dispensa.operators.maintenance import WRITES_AT_ONCE, TableSet
from dispensa.plans import campaigns, credit, dimensions, eshop, order_to_cash, summaries
from dispensa.sources.tables import Tables

SOURCES = ("order_versions", "order_line_versions", "settlement_lines", "receipt_lines", "customer_versions",
           "product_versions", "quota_terms", "campaigns", "web_listings", "business_units", "credit_bills", "change_log")


class Built:
    """Tables of one load by name. Several are written at a time; asking for one that is not finished
    waits for it."""

    def __init__(self, tables: TableSet, tag: str, pool: ThreadPoolExecutor):
        self._tables, self._tag, self._pool = tables, tag, pool
        self._writes: dict[str, Future[DataFrame]] = {}

    def __getitem__(self, name: str) -> DataFrame:
        return self._writes[name].result()

    def write(self, builds: dict[str, Callable[[], DataFrame]]) -> dict[str, DataFrame]:
        """Write a group of tables, each listed after those it is built from, and wait for all."""
        for name, build in builds.items():
            self._writes[name] = self._pool.submit(self._tables.write, self._tag, name, build)
        return {name: self[name] for name in builds}


# What the published tables share; written once, not published.
SHARED: dict[str, Callable[[Tables, Built], DataFrame]] = {
    "line_facts": lambda src, t: order_to_cash.sales_line_fact(src),
    "settlement_facts": lambda src, t: order_to_cash.settlement_line_fact(src, t["line_facts"]),
    "procured_sales": lambda src, t: order_to_cash.procured_sales(src),
    "campaign_scope": lambda src, t: dimensions.dim_campaign_scope(src.campaigns, src.business_units, src.customer_versions),
}

FACTS: dict[str, Callable[[Tables, Built], DataFrame]] = {
    "sales_orders": lambda src, t: order_to_cash.sales_orders(src.order_versions, src.customer_versions),
    "sales_lines": lambda src, t: t["line_facts"].select(*order_to_cash.SALES_LINE_COLS),
    "settlement_lines_fact": lambda src, t: t["settlement_facts"].select(*order_to_cash.SETTLEMENT_FACT_COLS),
    "receipt_lines_fact": lambda src, t: order_to_cash.receipt_line_fact(src).select(*order_to_cash.RECEIPT_FACT_COLS),
    "receivable_lines": lambda src, t: order_to_cash.receivable_lines(src, t["line_facts"]),
    "receivable_orders": lambda src, t: order_to_cash.receivable_orders(t["receivable_lines"]),
    "quota_cumulative": lambda src, t: order_to_cash.quota_cumulative(src, t["procured_sales"]),
    "quota_lines": lambda src, t: order_to_cash.quota_lines(src, t["procured_sales"]),
    "eshop_orders": lambda src, t: order_to_cash.eshop_orders(src.order_versions),
    "open_credit_bills": lambda src, t: credit.open_credit_bills(src, sales=t["line_facts"]),
}

SUMMARIES: dict[str, Callable[[Tables, Built], DataFrame]] = {
    "sales_daily": lambda src, t: summaries.sales_daily(src, sales=t["line_facts"]),
    "product_sales_daily": lambda src, t: summaries.product_sales_daily(src, t["line_facts"]),
    "customer_cash_daily": lambda src, t: summaries.customer_cash_daily(src, t["line_facts"], t["receivable_lines"]),
    "settlement_daily": lambda src, t: summaries.settlement_daily(src, t["line_facts"], t["receivable_lines"]),
    "product_margin_daily": lambda src, t: summaries.product_margin_daily(src, t["settlement_facts"]),
    "receipt_daily": lambda src, t: summaries.receipt_daily(src, t["line_facts"], t["receivable_lines"]),
    "receivable_aging_daily": lambda src, t: credit.receivable_aging_daily(src, t["line_facts"], t["receivable_orders"]),
    "eshop_customer_daily": lambda src, t: eshop.eshop_customer_daily(src),
    "eshop_product_daily": lambda src, t: eshop.eshop_product_daily(src),
    "eshop_salesperson_daily": lambda src, t: eshop.eshop_salesperson_daily(src),
}

REPORTS: dict[str, Callable[[Tables, Built], DataFrame]] = {
    "unit_control_monthly": lambda src, t: credit.unit_control_monthly(src, t["line_facts"]),
    "customer_risk_monthly": lambda src, t: credit.customer_risk_monthly(src, t["receivable_aging_daily"]),
    "eshop_customer_monthly": lambda src, t: eshop.eshop_customer_monthly(src, t["eshop_customer_daily"]),
    "eshop_unit_monthly": lambda src, t: eshop.eshop_unit_monthly(src, t["eshop_customer_daily"]),
    "eshop_product_monthly": lambda src, t: eshop.eshop_product_monthly(src, t["eshop_product_daily"]),
    "eshop_salesperson_monthly": lambda src, t: eshop.eshop_salesperson_monthly(src, t["eshop_salesperson_daily"]),
    "campaign_anomaly_monthly": lambda src, t: campaigns.campaign_anomaly_monthly(
        src, t["product_sales_daily"], t["campaign_scope"]),
    "campaign_lifecycle_monthly": lambda src, t: campaigns.campaign_lifecycle_monthly(
        src, t["product_sales_daily"], t["campaign_scope"]),
    "campaign_acquisition_monthly": lambda src, t: campaigns.campaign_acquisition(
        src, "month", t["product_sales_daily"], t["campaign_scope"]),
    "campaign_acquisition_quarterly": lambda src, t: campaigns.campaign_acquisition(
        src, "quarter", t["product_sales_daily"], t["campaign_scope"]),
}

PUBLISHED = [*FACTS, *SUMMARIES, *REPORTS]


def wholesale_tables(spark: SparkSession, tables_dir: str, root: str | None = None) -> TableSet:
    """The published tables of a warehouse."""
    return TableSet(spark, table_root(spark, "wholesale_load", tables_dir, root))


def wholesale_full_load(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Write all tables over all history and publish them at once; returns their row counts.

    Current rows of the large histories and the facts that others build on are written first,
    so each history is read once and no fact is computed twice. Facts come before summaries
    and summaries before reports. A stopped load leaves readers on the one before; its rerun
    goes on with the first unfinished table, unless the source has changed since. A load of a
    source that is already published writes nothing.
    """
    tables = wholesale_tables(spark, tables_dir, root)
    tag = source_tag(spark, tables_dir, SOURCES)
    if tables.last_tag() != tag:
        source = Tables(spark, tables_dir)
        with ThreadPoolExecutor(WRITES_AT_ONCE) as pool:
            built = Built(tables, tag, pool)
            current = built.write({f"current_{name}": lambda name=name, key=key: current_versions(getattr(source, name), key)
                                   for name, key in CURRENT.items()})
            src = Tables(spark, tables_dir, **{name: current[f"current_{name}"] for name in CURRENT})
            for group in ({**SHARED, **FACTS}, SUMMARIES, REPORTS):
                built.write({name: lambda build=build: build(src, built) for name, build in group.items()})
        tables.publish(tag, PUBLISHED)
    counts = tables.counts()
    return spark.createDataFrame([(name, counts[name]) for name in PUBLISHED], "table_name string, row_count long")
