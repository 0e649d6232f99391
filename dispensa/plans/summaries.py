"""Daily order-to-cash summaries: sales, product sales, customer cash, settlements,
margins and receipts.

Each summary aggregates the line facts in two steps where a distinct count is
needed: first to the order (or sale line) inside the group, then to the group.
The first step collapses lines map-side, and the second counts orders with plain
sums instead of ``count(distinct)``, which would duplicate every row once per
distinct expression.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dispensa.functions.columns import decimal_ratio, exact_mean, safe_ratio
from dispensa.operators.history import current_versions
from dispensa.plans.order_to_cash import (
    SUM_AMOUNT, SUM_QTY, Tables, paid_time, receipt_line_fact, receivable_lines, sales_line_fact,
    settlement_line_fact)

SUM_PROFIT = T.DecimalType(28, 2)
AS_OF = "2026-01-01"
SALES_DAILY_COLS = ["stat_date", "unit_id", "customer_id", "salesperson_id", "clerk_id", "procurement_type", "source",
                    "sales_amount", "profit", "order_count", "line_count", "ecommerce_amount", "other_amount",
                    "return_amount", "return_orders"]


def _zero(c: Column, dtype: T.DataType) -> Column:
    return F.coalesce(c, F.lit(0)).cast(dtype)


def is_return(sale_type: str = "sale_type") -> Column:
    return F.coalesce(F.col(sale_type) == 2, F.lit(False))


def sales_daily(src: Tables, as_of: str = AS_OF, sales: DataFrame | None = None) -> DataFrame:
    """Confirmed sales per day (of order creation), unit, customer, salesperson,
    clerk, procurement type and order source, for days before ``as_of``."""
    keys = ["stat_date", "unit_id", "customer_id", "salesperson_id", "clerk_id", "procurement_type", "source"]
    lines = (sales if sales is not None else sales_line_fact(src)).filter(
        (F.col("status") == 1) & (F.to_date("created") < F.lit(as_of).cast("date")))
    lines = lines.withColumn("stat_date", F.to_date("created")).withColumn("_ret", is_return())
    per_order = lines.groupBy(*keys, "order_id", "_ret").agg(
        F.sum("amount").alias("_amount"), F.sum("profit").alias("_profit"), F.count("*").alias("_lines"),
        F.sum(F.when(F.col("is_ecommerce") == 1, F.col("amount"))).alias("_ecom"),
        F.sum(F.when(F.col("is_ecommerce") != 1, F.col("amount"))).alias("_other"))
    sale = ~F.col("_ret")
    g = per_order.groupBy(*keys).agg(
        F.sum(F.when(sale, F.col("_amount"))).alias("sales_amount"),
        F.sum(F.when(sale, F.col("_profit"))).alias("profit"),
        F.count_if(sale).alias("order_count"),
        F.sum(F.when(sale, F.col("_lines"))).alias("line_count"),
        F.sum(F.when(sale, F.col("_ecom"))).alias("ecommerce_amount"),
        F.sum(F.when(sale, F.col("_other"))).alias("other_amount"),
        F.sum(F.when(F.col("_ret"), F.col("_amount"))).alias("return_amount"),
        F.count_if(F.col("_ret")).alias("return_orders"))
    return g.select(
        *keys, _zero(F.col("sales_amount"), SUM_AMOUNT).alias("sales_amount"),
        _zero(F.col("profit"), SUM_PROFIT).alias("profit"),
        F.col("order_count").cast("long"), _zero(F.col("line_count"), T.LongType()).alias("line_count"),
        _zero(F.col("ecommerce_amount"), SUM_AMOUNT).alias("ecommerce_amount"),
        _zero(F.col("other_amount"), SUM_AMOUNT).alias("other_amount"),
        _zero(F.col("return_amount"), SUM_AMOUNT).alias("return_amount"),
        F.col("return_orders").cast("long"))


def product_sales_daily(src: Tables, sales: DataFrame | None = None) -> DataFrame:
    """Confirmed sales and returns per day, product, unit and customer. Product
    attributes are not joined, so each line counts once."""
    lines = (sales if sales is not None else sales_line_fact(src)).filter(F.col("status") == 1)
    ret = is_return()
    g = lines.groupBy(F.to_date("created").alias("stat_date"), "product_id", "unit_id", "customer_id").agg(
        F.sum(F.when(~ret, F.col("quantity"))).alias("sales_qty"),
        F.sum(F.when(~ret, F.col("amount"))).alias("sales_amount"),
        F.sum(F.when(ret, F.col("quantity"))).alias("return_qty"),
        F.sum(F.when(ret, F.col("amount"))).alias("return_amount"))
    return g.select("stat_date", "product_id", "unit_id", "customer_id",
                    _zero(F.col("sales_qty"), SUM_QTY).alias("sales_qty"),
                    _zero(F.col("sales_amount"), SUM_AMOUNT).alias("sales_amount"),
                    _zero(F.col("return_qty"), SUM_QTY).alias("return_qty"),
                    _zero(F.col("return_amount"), SUM_AMOUNT).alias("return_amount"))


def customer_cash_daily(src: Tables, sales: DataFrame | None = None,
                        receivables: DataFrame | None = None) -> DataFrame:
    """Per day, unit and customer with confirmed sales: sales, the settlements and
    receipts of the pair's lines dated that day, and the mean days from the day to
    settlement and to payment of the day's lines. Settlements and receipts on days
    without sales are left out."""
    sales = sales if sales is not None else sales_line_fact(src)
    lines = sales.filter(F.col("status") == 1).select(
        "line_id", "unit_id", "customer_id", F.to_date("created").alias("stat_date"), "amount")
    rec = receivables if receivables is not None else receivable_lines(src, sales)
    rec = rec.select("line_id", "is_settled", "settled_at", "is_paid", "paid_at")
    keys = ["stat_date", "unit_id", "customer_id"]
    day = (lines.join(rec, "line_id", "left")
           .withColumn("_ds", F.when(F.col("is_settled") == 1, F.datediff(F.to_date("settled_at"), "stat_date")))
           .withColumn("_dp", F.when(F.col("is_paid") == 1, F.datediff(F.to_date("paid_at"), "stat_date")))
           .groupBy(*keys).agg(F.sum("amount").alias("sales_amount"), exact_mean("_ds", 2).alias("mean_days_settled"),
                               exact_mean("_dp", 2).alias("mean_days_paid")))

    owner = lines.select(F.col("line_id").alias("_line"), "unit_id", "customer_id")
    settle = current_versions(src.settlement_lines, "settlement_line_id")
    settled = (settle.filter(F.col("settle_status") == 1)
               .join(owner, F.col("sales_line_id") == F.col("_line"))
               .groupBy(F.to_date("settle_confirmed").alias("stat_date"), "unit_id", "customer_id")
               .agg(F.sum("amount").alias("settled_amount")))
    links = settle.select(F.col("settlement_line_id").alias("_sl"), F.col("sales_line_id").alias("_line"))
    received = (current_versions(src.receipt_lines, "receipt_line_id").filter(F.col("receipt_status") == 1)
                .join(links, F.col("settlement_line_id") == F.col("_sl"))
                .join(owner, "_line")
                .groupBy(F.to_date(paid_time()).alias("stat_date"), "unit_id", "customer_id")
                .agg(F.sum("amount").alias("received_amount")))
    out = day.join(settled, keys, "left").join(received, keys, "left")
    return out.select(*keys, F.col("sales_amount").cast(SUM_AMOUNT),
                      _zero(F.col("settled_amount"), SUM_AMOUNT).alias("settled_amount"),
                      _zero(F.col("received_amount"), SUM_AMOUNT).alias("received_amount"),
                      "mean_days_settled", "mean_days_paid")


def settlement_daily(src: Tables, sales: DataFrame | None = None, receivables: DataFrame | None = None) -> DataFrame:
    """Confirmed settlement lines linked to a sale line, per confirmation day, the
    sale's unit, customer and procurement type, with the sale lines paid off and
    their mean days from business date to payment. Joins go through the line id, so
    one settlement line counts once."""
    sales = sales if sales is not None else sales_line_fact(src)
    rec = receivables if receivables is not None else receivable_lines(src, sales)
    sale = sales.select(F.col("line_id").alias("_line"), "unit_id", "customer_id", "procurement_type",
                        "business_date")
    paid = rec.filter(F.col("is_paid") == 1).select(F.col("line_id").alias("_line"), "paid_at")
    s = (current_versions(src.settlement_lines, "settlement_line_id").filter(F.col("settle_status") == 1)
         .join(sale, F.col("sales_line_id") == F.col("_line"))
         .join(paid, "_line", "left"))
    keys = ["stat_date", "unit_id", "customer_id", "procurement_type"]
    g = (s.withColumn("_days", F.datediff(F.to_date("paid_at"), "business_date"))
         .groupBy(F.to_date("settle_confirmed").alias("stat_date"), "unit_id", "customer_id", "procurement_type")
         .agg(F.sum("amount").alias("settle_amount"), F.count("*").alias("settle_lines"),
              F.count("paid_at").alias("paid_lines"), exact_mean("_days", 2).alias("mean_days_paid")))
    return g.select(*keys, F.col("settle_amount").cast(SUM_AMOUNT), "settle_lines", "paid_lines", "mean_days_paid")


def product_margin_daily(src: Tables, settlements: DataFrame | None = None) -> DataFrame:
    """Settled quantity, gross, net, cost and both profits per confirmation day,
    product, unit and customer; the cost margin is a ratio of the sums."""
    s = settlements if settlements is not None else settlement_line_fact(src)
    s = s.filter(F.col("has_sale") & F.col("confirm_date").isNotNull())
    g = s.groupBy(F.col("confirm_date").alias("stat_date"), "product_id", "unit_id", "customer_id").agg(
        F.sum("quantity").cast(SUM_QTY).alias("quantity"), F.sum("amount").cast(SUM_AMOUNT).alias("amount"),
        F.sum("net_amount").cast(SUM_AMOUNT).alias("net_amount"), F.sum("cost").cast(SUM_AMOUNT).alias("cost"),
        F.sum("profit_batch").cast(SUM_PROFIT).alias("profit_batch"),
        F.sum("profit_cost").cast(SUM_AMOUNT).alias("profit_cost"))
    return g.withColumn("margin_cost", safe_ratio("profit_cost", "net_amount"))


def receipt_daily(src: Tables, sales: DataFrame | None = None, receivables: DataFrame | None = None) -> DataFrame:
    """Confirmed receipts per payment day and the sale's unit and customer: amount,
    receipts, lines, and sale lines paid off that day with their mean days."""
    sales = sales if sales is not None else sales_line_fact(src)
    rec = receivables if receivables is not None else receivable_lines(src, sales)
    sale = sales.select(F.col("line_id").alias("sales_line_id"), "unit_id", "customer_id", "business_date")
    paid_day = rec.filter(F.col("is_paid") == 1).select(
        F.col("line_id").alias("sales_line_id"), F.to_date("paid_at").alias("_paid_day"))
    r = (receipt_line_fact(src).filter((F.col("is_confirmed") == 1) & F.col("paid_at").isNotNull())
         .join(sale, "sales_line_id").withColumn("stat_date", F.to_date("paid_at")))
    keys = ["stat_date", "unit_id", "customer_id"]
    per_line = (r.groupBy(*keys, "sales_line_id", "receipt_id")
                .agg(F.sum("amount").alias("_amount"), F.count("*").alias("_lines"),
                     F.first("business_date").alias("business_date")))
    receipts = per_line.groupBy(*keys).agg(
        F.sum("_amount").alias("amount"), F.sum("_lines").alias("lines"),
        F.count_distinct("receipt_id").alias("receipts"))
    paid_off = (per_line.select(*keys, "sales_line_id", "business_date").distinct()
                .join(paid_day, "sales_line_id")
                .filter(F.col("_paid_day") == F.col("stat_date"))
                .withColumn("_days", F.datediff("stat_date", "business_date"))
                .groupBy(*keys).agg(F.count("*").alias("paid_off_lines"), exact_mean("_days", 2).alias("mean_days")))
    out = receipts.join(paid_off, keys, "left")
    return out.select(*keys, F.col("amount").cast(SUM_AMOUNT), F.col("receipts").cast("long"),
                      F.col("lines").cast("long"), _zero(F.col("paid_off_lines"), T.LongType()).alias("paid_off_lines"),
                      "mean_days")


def daily_buyer_sketches(src: Tables, sales: DataFrame | None = None, lg_k: int = 14) -> DataFrame:
    """Per day and unit: a mergeable HyperLogLog sketch of the buying customers and the
    exact count of sale lines. Sketches have a fixed size however many customers buy,
    and exact small counts (they keep every value until the sketch fills)."""
    lines = (sales if sales is not None else sales_line_fact(src)).filter(
        (F.col("status") == 1) & (F.col("sale_type") == 1) & F.col("created").isNotNull())
    return (lines.groupBy(F.to_date("created").alias("stat_date"), "unit_id")
            .agg(F.hll_sketch_agg("customer_id", lg_k).alias("buyers_sketch"), F.count("*").alias("lines")))


def approx_distinct_buyers_monthly(src: Tables, sales: DataFrame | None = None, lg_k: int = 14) -> DataFrame:
    """Buying customers per unit and month, estimated by merging the daily sketches
    (relative error about 1% at ``lg_k`` 14), with exact line counts. The same daily
    sketches roll up to any longer period without rereading the lines."""
    daily = daily_buyer_sketches(src, sales, lg_k)
    return (daily.groupBy(F.trunc("stat_date", "month").alias("stat_month"), "unit_id")
            .agg(F.hll_sketch_estimate(F.hll_union_agg("buyers_sketch")).alias("buyers"),
                 F.sum("lines").alias("lines"))
            .filter(F.col("buyers") > 0))


def settlement_daily_by_product(src: Tables, sales: DataFrame | None = None) -> DataFrame:
    """Confirmed settlements of known sales per day, product and procurement type: lines,
    quantity, amounts, cost and profit over it, with the margin as a ratio of sums."""
    s = settlement_line_fact(src, sales).filter(F.col("has_sale") & F.col("confirm_date").isNotNull())
    sums = s.groupBy(F.col("confirm_date").alias("stat_date"), "product_id",
                     F.col("sale_procurement_type").alias("procurement_type")).agg(
        F.count("*").alias("settle_lines"), F.sum("quantity").cast(T.DecimalType(26, 6)).alias("quantity"),
        *[F.sum(c).cast(SUM_AMOUNT).alias(n) for c, n in (
            ("amount", "settle_amount"), ("net_amount", "net_amount"), ("cost", "cost"), ("profit_cost", "profit_cost"))])
    margin = F.when(F.col("net_amount") == 0, F.lit(0)).otherwise(decimal_ratio("profit_cost", "net_amount", precision=20))
    return sums.withColumn("margin_cost", margin.cast(T.DecimalType(20, 4)))
