"""Nightly refresh jobs: history tables to dimensions, keyed facts, daily summaries
and monthly reports, each written as a table under the shared folder.

Facts and summaries are Parquet tables partitioned by month, and a night rewrites
only the months it touches:

- facts: keys whose history (or whose order's history) changed since the previous
  run's high-water mark minus the lookback are recomputed from their own history rows
  only (a semi-join before the per-key window) and upserted; keys that no longer
  produce a row were deleted at the source and are removed;
- daily summaries: the days of the recent window are recomputed and their months
  rewritten, days before the window carried over;
- monthly reports: the recent months are recomputed and replaced.

Every step leaves a run marker when it finishes. A rerun skips finished steps and
redoes an unfinished one from the same inputs, so a stop at any point followed by a
rerun leaves every table as one clean run would.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dispensa.jobs.ingestion import table_root
from dispensa.operators.history import current_versions
from dispensa.operators.maintenance import PartitionedTable, VersionedTable, side_by_side
from dispensa.plans import campaigns, credit, dimensions, eshop, logistics, order_to_cash, summaries
from dispensa.plans.dimensions import current_products
from dispensa.sources.tables import Tables


# Histories of which every fact needs the current rows only, with their keys.
CURRENT = {"order_versions": "order_id", "order_line_versions": "line_id", "settlement_lines": "settlement_line_id",
           "receipt_lines": "receipt_line_id"}


def month_of(c: Column) -> Column:
    return F.trunc(F.to_date(c), "month")


class Run:
    """The tables of one nightly job and the run date that tags their refreshes."""

    def __init__(self, spark: SparkSession, root: str, as_of: str):
        self.spark, self.root, self.as_of = spark, root, as_of
        self.tag = f"run-{as_of}"
        self.end = F.lit(as_of).cast("date")

    def dimension(self, name: str, build: Callable[[], DataFrame]) -> DataFrame:
        """A small table rebuilt whole, as one committed version per run."""
        t = VersionedTable(self.spark, f"{self.root}/{name}")
        done = t.committed_path(self.tag)
        return self.spark.read.parquet(done) if done else t.commit(build(), self.tag)

    def table(self, name: str, part: str) -> PartitionedTable:
        return PartitionedTable(self.spark, f"{self.root}/{name}", part)

    def since(self, name: str, lookback_days: int) -> Column | None:
        """Start of the lookback: the previous run's high-water mark minus the lookback,
        or None (build everything) when the table has no finished run."""
        mark = self.previous_mark(name)
        if not mark:
            return None
        return F.lit(mark).cast("timestamp_ntz") - F.expr(f"INTERVAL {lookback_days} DAYS")

    def previous_mark(self, name: str) -> str | None:
        """High-water mark of the last run before this one that finished the table."""
        t = self.table(name, "")
        return t.last_mark(before=self.tag) if t.exists() else None

    def keyed(self, name: str, part: str, key: Sequence[str] | str, build: Callable[[DataFrame | None], DataFrame],
              changed: DataFrame | None, mark: str | None = None) -> DataFrame:
        t = self.table(name, part)
        if t.finished(self.tag):
            return t.read()
        if changed is None or not t.exists():
            return t.replace(build(None), None, self.tag, mark)
        return t.upsert(build(changed), changed, key, self.tag, mark)

    def window(self, name: str, days: int, build: Callable[[], DataFrame]) -> DataFrame:
        """Daily table (partitioned by month) whose last ``days`` days are recomputed."""
        t = self.table(name, "stat_month")
        if t.finished(self.tag):
            return t.read()
        fresh = build().withColumn("stat_month", F.trunc("stat_date", "month"))
        if not t.exists():
            return t.replace(fresh, None, self.tag)
        start = F.date_sub(self.end, days)
        inside = (F.col("stat_date") >= start) & (F.col("stat_date") < self.end)
        months = self.spark.range(1).select(F.explode(F.sequence(
            F.trunc(start, "month"), F.trunc(F.date_sub(self.end, 1), "month"), F.expr("INTERVAL 1 MONTH")))
            .alias("stat_month"))
        old = t.read()
        carried = old.join(months, "stat_month", "left_semi").filter(~inside)
        return t.replace(fresh.filter(inside).unionByName(carried.select(*fresh.columns)), months, self.tag)

    def recent_months(self, name: str, months_back: int, build: Callable[[], DataFrame],
                      grain: str = "month") -> DataFrame:
        """Monthly or quarterly table whose periods within the last ``months_back`` months,
        counted from the day before the run, are recomputed."""
        period = f"stat_{grain}"
        t = self.table(name, period)
        if t.finished(self.tag):
            return t.read()
        fresh = build()
        if not t.exists():
            return t.replace(fresh, None, self.tag)
        last = F.date_sub(self.end, 1)
        first = F.trunc(F.add_months(F.trunc(last, "month"), -(months_back - 1)), grain)
        periods = self.spark.range(1).select(F.explode(F.sequence(
            first, F.trunc(last, grain), F.expr(f"INTERVAL {3 if grain == 'quarter' else 1} MONTH"))).alias(period))
        return t.replace(fresh.filter(F.col(period) >= first), periods, self.tag)


def _changed_keys(history: DataFrame, key: str, since: Column) -> DataFrame:
    return history.filter(F.col("updated_at") >= since).select(key).distinct()


def _differently_rated(src: Tables, stored: DataFrame, since: Column) -> DataFrame:
    """Stored sales lines that a changed product or procurement agreement shows differently: those
    with another business date now that the product is a device or no longer one, and those of
    the unit and product of an agreement touched since."""
    products = src.product_versions.filter(F.col("updated_at") >= since).select("product_id").distinct()
    devices = current_products(src.product_versions.join(products, "product_id", "left_semi")).select(
        "product_id", (F.col("is_device") == 1).alias("_device"))
    lines = stored.join(products, "product_id", "left_semi").join(devices, "product_id", "left")
    day = F.to_date(F.when(F.coalesce("_device", F.lit(False)), F.col("confirmed")).otherwise(F.col("created")))
    redated = lines.filter(~day.eqNullSafe(F.col("business_date"))).select("line_id")
    terms = src.quota_terms.filter(F.col("updated_at") >= since).select("unit_id", "product_id").distinct()
    return redated.unionByName(stored.join(terms, ["unit_id", "product_id"], "left_semi").select("line_id"))


def source_mark(histories: Sequence[DataFrame], since: Column | None, previous: str | None) -> str | None:
    """Newest update time over the given history tables (one value to the driver).
    After the first run only rows updated since the lookback start can hold a newer
    mark, and that filter reaches the Parquet scan, so old row groups are skipped."""
    marks = []
    for h in histories:
        rows = h if since is None else h.filter(F.col("updated_at") >= since)
        marks.append(rows.agg(F.max("updated_at")).first()[0])
    marks = [m.isoformat(sep=" ") for m in marks if m is not None]
    if previous:
        marks.append(previous)
    return max(marks) if marks else None


def wholesale_nightly_refresh(spark: SparkSession, tables_dir: str, as_of: str = "2026-01-01",
                              lookback_days: int = 60, daily_days: int = 60, aging_days: int = 30,
                              monthly_months: int = 2, root: str | None = None) -> DataFrame:
    """Nightly wholesale refresh; returns the refreshed window of daily sales."""
    run = Run(spark, table_root(spark, "wholesale", tables_dir, root), as_of)
    src = Tables(spark, tables_dir)

    # 1. dimensions, rebuilt before the facts
    dims: dict[str, Callable[[], DataFrame]] = {
        "dim_campaign_scope": lambda: dimensions.dim_campaign_scope(src.campaigns, src.business_units, src.customer_versions),
        "dim_customer": lambda: dimensions.dim_customer(src.customer_versions),
        "dim_credit_terms": lambda: dimensions.dim_credit_terms(src.customer_versions),
        "dim_storage_category": lambda: dimensions.dim_storage_category(src.product_versions),
        "dim_eshop_customer": lambda: dimensions.dim_eshop_customer(src.web_listings),
        "dim_eshop_product": lambda: dimensions.dim_eshop_product(src.web_listings)}
    scope, *_ = side_by_side(*[lambda name=name, build=build: run.dimension(name, build) for name, build in dims.items()])
    # the current rows of each history, found once for all tables built from them
    current = side_by_side(*[
        lambda name=name, key=key: run.dimension(f"current_{name}", lambda: current_versions(getattr(src, name), key))
        for name, key in CURRENT.items()])
    now = Tables(spark, tables_dir, **dict(zip(CURRENT, current)))

    # 2. keyed facts from a lookback, deletions propagated
    since = run.since("sales_lines", lookback_days)
    previous_mark = run.previous_mark("sales_lines")
    changed_orders = changed_lines = changed_settle = changed_receipts = None
    if since is not None:
        changed_orders = _changed_keys(src.order_versions, "order_id", since)
        lines_of_orders = src.order_line_versions.join(changed_orders, "order_id", "left_semi").select("line_id")
        stored_lines = run.table("sales_lines", "created_month").read()
        changed_lines = _changed_keys(src.order_line_versions, "line_id", since).unionByName(
            lines_of_orders).unionByName(_differently_rated(src, stored_lines, since)).distinct()
        # a settlement shows its sale's customer, unit and price, a receipt its settlement's values
        settled_anew = src.settlement_lines.join(
            changed_lines.withColumnRenamed("line_id", "sales_line_id"), "sales_line_id", "left_semi")
        changed_settle = _changed_keys(src.settlement_lines, "settlement_line_id", since).unionByName(
            settled_anew.select("settlement_line_id")).distinct()
        paid_anew = src.receipt_lines.join(changed_settle, "settlement_line_id", "left_semi")
        changed_receipts = _changed_keys(src.receipt_lines, "receipt_line_id", since).unionByName(
            paid_anew.select("receipt_line_id")).distinct()
    mark = source_mark([src.order_versions, src.order_line_versions, src.settlement_lines, src.receipt_lines],
                        since, previous_mark)

    def lines_for(keys: DataFrame | None) -> DataFrame:
        part = now
        if keys is not None:
            lines_h = now.order_line_versions.join(keys, "line_id", "left_semi")
            orders_h = now.order_versions.join(lines_h.select("order_id").distinct(), "order_id", "left_semi")
            part = Tables.of(order_versions=orders_h, order_line_versions=lines_h,
                             product_versions=now.product_versions, quota_terms=now.quota_terms)
        return order_to_cash.sales_line_fact(part).withColumn("created_month", month_of("created"))

    sales = run.keyed("sales_lines", "created_month", "line_id", lines_for, changed_lines, mark)

    def orders_for(keys: DataFrame | None) -> DataFrame:
        rows = now.order_versions if keys is None else now.order_versions.join(keys, "order_id", "left_semi")
        created = order_to_cash.current_orders(rows).select("order_id", month_of("created").alias("created_month"))
        return order_to_cash.sales_orders(rows, now.customer_versions).join(created, "order_id")

    def settlements_for(keys: DataFrame | None) -> DataFrame:
        rows = now.settlement_lines if keys is None else now.settlement_lines.join(keys, "settlement_line_id",
                                                                                  "left_semi")
        return order_to_cash.settlement_line_fact(Tables.of(settlement_lines=rows), sales).withColumn(
            "confirm_month", F.trunc("confirm_date", "month"))

    def receipts_for(keys: DataFrame | None) -> DataFrame:
        rows = now.receipt_lines if keys is None else now.receipt_lines.join(keys, "receipt_line_id", "left_semi")
        return order_to_cash.receipt_line_fact(Tables.of(receipt_lines=rows, settlement_lines=now.settlement_lines)
                                               ).withColumn("paid_month", month_of("paid_at"))

    # 3. receivables: revisit new and open lines, and lines whose settlements or receipts changed
    recv_table = run.table("receivable_lines", "created_month")
    revisit = None
    if changed_lines is not None and recv_table.exists():
        open_lines = recv_table.read().filter((F.col("is_settled") == 0) | (F.col("is_paid") == 0)).select("line_id")
        settle_links = src.settlement_lines.select("settlement_line_id", F.col("sales_line_id").alias("line_id"))
        touched = (changed_settle.unionByName(
            src.receipt_lines.join(changed_receipts, "receipt_line_id", "left_semi").select("settlement_line_id"))
            .join(settle_links, "settlement_line_id").select("line_id"))
        revisit = changed_lines.unionByName(open_lines).unionByName(touched).filter(
            F.col("line_id").isNotNull()).distinct()

    def receivables_for(keys: DataFrame | None) -> DataFrame:
        lines = sales if keys is None else sales.join(keys, "line_id", "left_semi")
        month = lines.select("line_id", "created_month")
        return order_to_cash.receivable_lines(now, lines).join(month, "line_id")

    settlements, receivables, *_ = side_by_side(
        lambda: run.keyed("settlement_lines", "confirm_month", "settlement_line_id", settlements_for, changed_settle, mark),
        lambda: run.keyed("receivable_lines", "created_month", "line_id", receivables_for, revisit, mark),
        lambda: run.keyed("receipt_lines", "paid_month", "receipt_line_id", receipts_for, changed_receipts, mark),
        lambda: run.keyed("sales_orders", "created_month", "order_id", orders_for, changed_orders, mark))
    rec_orders = run.dimension("receivable_orders", lambda: order_to_cash.receivable_orders(receivables))

    # 4. daily summaries: the recent window of days
    def window_sales(name: str) -> DataFrame:
        """Facts of the months that a refresh of the table needs; other partitions stay unread."""
        if not run.table(name, "stat_month").exists():
            return sales
        return sales.filter(F.col("created_month") >= F.trunc(F.date_sub(run.end, daily_days), "month"))

    out, aging, shop_customers, shop_products, shop_staff, days, *_ = side_by_side(
        lambda: run.window("sales_daily", daily_days, lambda: summaries.sales_daily(now, as_of, window_sales("sales_daily"))),
        lambda: run.window("receivable_aging_daily", aging_days,
                           lambda: credit.receivable_aging_daily(now, sales, rec_orders)),
        lambda: run.window("eshop_customer_daily", daily_days, lambda: eshop.eshop_customer_daily(now)),
        lambda: run.window("eshop_product_daily", daily_days, lambda: eshop.eshop_product_daily(now)),
        lambda: run.window("eshop_salesperson_daily", daily_days, lambda: eshop.eshop_salesperson_daily(now)),
        # Campaigns look back to a customer's first purchase, so their days cover all stored facts.
        lambda: run.dimension("campaign_days", lambda: summaries.product_sales_daily(now, sales)),
        lambda: run.window("product_sales_daily", daily_days,
                           lambda: summaries.product_sales_daily(now, window_sales("product_sales_daily"))),
        lambda: run.window("product_margin_daily", daily_days, lambda: summaries.product_margin_daily(now, settlements)),
        lambda: run.window("customer_cash_daily", daily_days,
                           lambda: summaries.customer_cash_daily(now, sales, receivables)),
        lambda: run.window("settlement_daily", daily_days, lambda: summaries.settlement_daily(now, sales, receivables)),
        lambda: run.window("receipt_daily", daily_days, lambda: summaries.receipt_daily(now, sales, receivables)))

    # 5. monthly reports: the recent months, from the stored days
    reports: dict[str, Callable[[], DataFrame]] = {
        "unit_control_monthly": lambda: credit.unit_control_monthly(now, sales),
        "customer_risk_monthly": lambda: credit.customer_risk_monthly(now, aging.drop("stat_month")),
        "eshop_customer_monthly": lambda: eshop.eshop_customer_monthly(now, shop_customers),
        "eshop_unit_monthly": lambda: eshop.eshop_unit_monthly(now, shop_customers),
        "eshop_product_monthly": lambda: eshop.eshop_product_monthly(now, shop_products),
        "eshop_salesperson_monthly": lambda: eshop.eshop_salesperson_monthly(now, shop_staff),
        "campaign_anomaly_monthly": lambda: campaigns.campaign_anomaly_monthly(now, days, scope),
        "campaign_lifecycle_monthly": lambda: campaigns.campaign_lifecycle_monthly(now, days, scope),
        "campaign_acquisition_monthly": lambda: campaigns.campaign_acquisition(now, "month", days, scope),
        "campaign_acquisition_quarterly": lambda: campaigns.campaign_acquisition(now, "quarter", days, scope)}
    side_by_side(*[
        lambda name=name, build=build: run.recent_months(
            name, monthly_months, build, "quarter" if name.endswith("quarterly") else "month")
        for name, build in reports.items()])

    start = F.date_sub(run.end, daily_days)
    return (out.filter((F.col("stat_date") >= start) & (F.col("stat_date") < run.end))
            .select(*[c for c in summaries.SALES_DAILY_COLS]))


def logistics_nightly_refresh(spark: SparkSession, tables_dir: str, as_of: str = "2026-01-01",
                              lookback_days: int = 90, daily_days: int = 60, monthly_months: int = 3,
                              root: str | None = None) -> DataFrame:
    """Nightly warehouse refresh; returns the lead times of lines ordered in the
    lookback window."""
    run = Run(spark, table_root(spark, "logistics", tables_dir, root), as_of)
    src = Tables(spark, tables_dir)
    start = F.date_sub(run.end, lookback_days)
    in_window = ((F.col("ordered") >= start.cast("timestamp_ntz")) & (F.col("ordered") < run.end.cast("timestamp_ntz")))
    recent = logistics.unique_inbound(src).filter(in_window)
    ordered_month = logistics.unique_inbound(src).select("inbound_line_id", month_of("ordered").alias("ordered_month"))

    def lead_times(keys: DataFrame | None) -> DataFrame:
        lines = logistics.unique_inbound(src) if keys is None else recent
        return logistics.inbound_lead_times(src, lines).join(ordered_month, "inbound_line_id")

    changed = recent.select("inbound_line_id") if run.table("inbound_lead_times", "ordered_month").exists() else None
    leads = run.keyed("inbound_lead_times", "ordered_month", "inbound_line_id", lead_times, changed)

    run.window("inbound_daily", daily_days, lambda: logistics.inbound_daily(src))
    run.window("inbound_owner_daily", daily_days, lambda: logistics.inbound_owner_workload(src, "day"))
    run.window("outbound_owner_daily", daily_days, lambda: logistics.outbound_owner_workload(src, "day"))
    run.recent_months("inbound_owner_monthly", monthly_months, lambda: logistics.inbound_owner_workload(src, "month"))
    run.recent_months("outbound_owner_monthly", monthly_months,
                      lambda: logistics.outbound_owner_workload(src, "month"))
    run.recent_months("inbound_service_monthly", monthly_months, lambda: logistics.inbound_service(src, "month"))

    return leads.join(recent.select("inbound_line_id"), "inbound_line_id", "left_semi").select(
        *logistics.LEAD_TIME_COLS)
