"""Receivables aging, credit risk and the monthly control report.

Aging is computed from daily net amounts per (unit, customer) with one range frame
per age band over a day index, instead of joining every date to all earlier events
(quadratic per customer). Open orders are a running sum of +1 at an order's creation
day and -1 at the day it is paid off.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dispensa.operators.history import current_versions, newest_per_key
from dispensa.operators.windows import month_index, previous_period, trailing_mean
from dispensa.plans.dimensions import dim_customer
from dispensa.plans.order_to_cash import (
    SUM_AMOUNT, Tables, current_orders, paid_time, receipt_line_fact, receivable_lines, receivable_orders, sales_line_fact,
    settlement_line_fact)

# Upper edges (days, inclusive) of the first five age bands; the sixth is open.
AGE_BAND_EDGES = (365, 730, 1095, 1460, 1825)
# Share of each age band reserved as bad debt.
RESERVE_RATES = ("0", "0.05", "0.30", "0.50", "0.70", "1.00")
RESERVE = T.DecimalType(30, 4)
MEAN = T.DecimalType(30, 6)


def _day_index(c: Column) -> Column:
    return F.datediff(c, F.lit("1970-01-01").cast("date"))


def receivable_aging_daily(src: Tables, sales: DataFrame | None = None,
                           orders: DataFrame | None = None) -> DataFrame:
    """Balance, open orders and six age bands per (unit, customer) on each day it
    bought or paid.

    Events are +amount of each ordinary sale line (any status) on its creation day and
    -amount of each confirmed receipt traced to such a line on its payment day;
    payments are aged from their own date. Every measure is a window frame over the
    pair's daily net amounts, so the cost is linear in the number of event days.
    """
    sales = sales if sales is not None else sales_line_fact(src)
    ordinary = sales.filter(F.col("sale_mode") == 1)
    pair = ["unit_id", "customer_id"]
    sale_ev = ordinary.select(*pair, F.to_date("created").alias("day"), F.col("amount").alias("amt"))

    links = current_versions(src.settlement_lines, "settlement_line_id").select(
        F.col("settlement_line_id").alias("_sl"), F.col("sales_line_id").alias("_line"))
    owner = ordinary.select(F.col("line_id").alias("_line"), *pair)
    pay_ev = (current_versions(src.receipt_lines, "receipt_line_id").filter(F.col("receipt_status") == 1)
              .join(links, F.col("settlement_line_id") == F.col("_sl"))
              .join(owner, "_line")
              .select(*pair, F.to_date(paid_time()).alias("day"), (-F.col("amount")).alias("amt")))
    events = (sale_ev.unionByName(pay_ev).filter(F.col("day").isNotNull())
              .groupBy(*pair, "day").agg(F.sum("amt").alias("net"), F.lit(1).alias("is_event")))

    # open orders: +1 on the creation day, -1 on the day paid off (never before creation)
    rec_orders = orders if orders is not None else receivable_orders(receivable_lines(src, sales))
    paid = rec_orders.filter(F.col("is_paid") == 1).select("order_id", F.to_date("paid_at").alias("_paid_day"))
    order_days = (ordinary.filter(F.col("created").isNotNull())
                  .select("order_id", *pair, F.to_date("created").alias("_created_day")).distinct()
                  .join(paid, "order_id", "left"))
    opened = order_days.select(*pair, F.col("_created_day").alias("day"), F.lit(1).alias("delta"))
    closed = (order_days.filter(F.col("_paid_day").isNotNull())
              .select(*pair, F.greatest("_created_day", "_paid_day").alias("day"), F.lit(-1).alias("delta")))
    deltas = opened.unionByName(closed).groupBy(*pair, "day").agg(F.sum("delta").alias("delta"))

    daily = (events.join(deltas, [*pair, "day"], "full")
             .withColumn("_d", _day_index(F.col("day")))
             .fillna({"delta": 0}))
    w = Window.partitionBy(*pair).orderBy("_d")
    measures = {"balance": F.sum("net").over(w.rangeBetween(Window.unboundedPreceding, 0))}
    lo = 0
    for i, hi in enumerate(AGE_BAND_EDGES, start=1):
        measures[f"band_{i}"] = F.sum("net").over(w.rangeBetween(-hi, -lo))
        lo = hi + 1
    measures["band_6"] = F.sum("net").over(w.rangeBetween(Window.unboundedPreceding, -lo))
    measures["open_orders"] = F.sum("delta").over(w.rangeBetween(Window.unboundedPreceding, 0))
    out = daily.select("*", *[m.alias(n) for n, m in measures.items()]).filter(F.col("is_event") == 1)
    zero = F.lit(0).cast(SUM_AMOUNT)
    return out.select(
        F.col("day").alias("stat_date"), *pair,
        *[F.coalesce(F.col(c).cast(SUM_AMOUNT), zero).alias(c)
          for c in ["balance", "band_1", "band_2", "band_3", "band_4", "band_5", "band_6"]],
        F.col("open_orders").cast("long"))


def reserve(bands: list[Column]) -> Column:
    total = None
    for rate, band in zip(RESERVE_RATES, bands):
        part = band * F.lit(rate).cast(T.DecimalType(3, 2))
        total = part if total is None else total + part
    return total.cast(RESERVE)


def risk_flag(group: Column, over_1y: Column, over_2y: Column, res: Column) -> Column:
    """Risk rules per customer group (money thresholds in currency units)."""
    return (F.when((group == "public hospital") & ((over_1y >= 1_000_000) | (res >= 200_000)), 1)
            .when((group == "public primary care") & ((over_2y > 0) | (res >= 100_000)), 1)
            .when(group.isin("private hospital", "private retail") & ((over_1y >= 100_000) | (res >= 30_000)), 1)
            .otherwise(0))


def customer_risk_monthly(src: Tables, aging: DataFrame | None = None) -> DataFrame:
    """Month-end aging per unit and customer (the month's latest aging row), bad-debt
    reserve, amounts over one and two years, and the risk flag of the customer's
    group."""
    aging = aging if aging is not None else receivable_aging_daily(src)
    keys = ["stat_month", "unit_id", "customer_id"]
    bands = [f"band_{i}" for i in range(1, 7)]
    last = (aging.withColumn("stat_month", F.trunc("stat_date", "month"))
            .groupBy(*keys).agg(F.max_by(F.struct("balance", *bands), "stat_date").alias("_m"))
            .select(*keys, "_m.*"))
    groups = dim_customer(src.customer_versions).select("customer_id", "type_group")
    b = [F.col(c) for c in bands]
    r = (last.join(groups, "customer_id", "left")
         .withColumn("over_1y", (b[1] + b[2] + b[3] + b[4] + b[5]).cast(SUM_AMOUNT))
         .withColumn("over_2y", (b[2] + b[3] + b[4] + b[5]).cast(SUM_AMOUNT))
         .withColumn("reserve", reserve(b)))
    return r.select(*keys, "balance", "over_1y", "over_2y", "reserve", "type_group",
                    risk_flag(F.col("type_group"), F.col("over_1y"), F.col("over_2y"), F.col("reserve"))
                    .alias("is_flagged"))


CONTROL_MEASURES = ["sales_amount", "profit", "settled_amount", "received_amount"]


def unit_control_monthly(src: Tables, sales: DataFrame | None = None) -> DataFrame:
    """Sales, profit, settled and received per unit and month, with the previous
    month's value (0 when absent) and the mean of the four previous months that have
    rows. Settlements and receipts count for their sale's unit; months without sales
    are left out."""
    sales = sales if sales is not None else sales_line_fact(src)
    keys = ["stat_month", "unit_id"]
    s = (sales.filter(F.col("status") == 1)
         .groupBy(F.trunc(F.to_date("created"), "month").alias("stat_month"), "unit_id")
         .agg(F.sum("amount").alias("sales_amount"), F.sum("profit").alias("profit")))
    settled = (settlement_line_fact(src, sales).filter((F.col("settle_status") == 1) & F.col("unit_id").isNotNull())
               .groupBy(F.trunc("confirm_date", "month").alias("stat_month"), "unit_id")
               .agg(F.sum("amount").alias("settled_amount")))
    unit_of = sales.select(F.col("line_id").alias("sales_line_id"), "unit_id")
    received = (receipt_line_fact(src).filter(F.col("is_confirmed") == 1).join(unit_of, "sales_line_id")
                .groupBy(F.trunc(F.to_date("paid_at"), "month").alias("stat_month"), "unit_id")
                .agg(F.sum("amount").alias("received_amount")))
    m = (s.filter(F.col("stat_month").isNotNull()).join(settled, keys, "left").join(received, keys, "left")
         .select(*keys, *[F.coalesce(F.col(c), F.lit(0)).cast(SUM_AMOUNT).alias(c) for c in CONTROL_MEASURES])
         .withColumn("_mi", month_index("stat_month")))
    m = previous_period(m, ["unit_id"], "_mi", CONTROL_MEASURES)
    m = trailing_mean(m, ["unit_id"], "_mi", CONTROL_MEASURES, 4)
    cols = []
    for c in CONTROL_MEASURES:
        cols += [F.col(c), F.col(f"prev_{c}"), F.col(f"mean4_{c}").cast(MEAN).alias(f"mean4_{c}")]
    return m.select(*keys, *cols)


def receivable_detail(src: Tables, sales: DataFrame | None = None) -> DataFrame:
    """Confirmed ordinary sales with order-level and line-level amount, completion
    times and status side by side. A line is paid when every confirmed settlement
    line of it is covered by receipts; the order when all its lines are. Order totals
    come from a partial aggregation joined back by order, so an order with very many
    lines never has to sit in one task."""
    sales = sales if sales is not None else sales_line_fact(src)
    lines = receivable_lines(src, sales)
    ordinary = sales.filter((F.col("status") == 1) & (F.col("sale_mode") == 1)).select(
        "line_id", "unit_id", "customer_id", "business_date")
    d = lines.join(ordinary, "line_id")
    orders = d.groupBy("order_id").agg(
        F.sum("sold").cast(SUM_AMOUNT).alias("order_amount"),
        F.min("is_settled").alias("order_settled"), F.max("settled_at").alias("_settled_at"),
        F.min("is_paid").alias("order_paid"), F.max("paid_at").alias("_paid_at"))

    def status(settled: Column, paid: Column) -> Column:
        return F.when(paid == 1, "paid").when(settled == 1, "settled").otherwise("open")

    return d.join(orders, "order_id").select(
        "order_id", "line_id", "unit_id", "customer_id", "business_date", "order_amount", "order_settled",
        F.when(F.col("order_settled") == 1, F.col("_settled_at")).alias("order_settled_at"),
        "order_paid", F.when(F.col("order_paid") == 1, F.col("_paid_at")).alias("order_paid_at"),
        status(F.col("order_settled"), F.col("order_paid")).alias("order_status"),
        F.col("sold").alias("line_amount"), "settled_amount", "paid_amount", "settled_at", "paid_at",
        status(F.col("is_settled"), F.col("is_paid")).alias("line_status"))


def registered_bills(src: Tables) -> DataFrame:
    """Active bills of the credit control that stem from an order or a settlement line,
    with the sale mode of the order."""
    modes = current_orders(src.order_versions).select("order_id", "sale_mode")
    bills = src.credit_bills.filter((F.col("is_active") == 1) & F.col("kind").isin("order", "settlement_line"))
    return bills.join(modes, "order_id", "left").select(
        "customer_id", "unit_id", "kind", F.coalesce("order_id", "settlement_line_id").alias("source_id"), "salesperson_id",
        F.to_date("billed").alias("bill_date"), F.col("amount").alias("bill_amount"), "sale_mode")


def bill_waivers(src: Tables) -> DataFrame:
    return current_versions(src.records("credit_waivers"), "record_id").select(
        "kind", F.coalesce("order_id", "settlement_line_id").alias("source_id"), "status", "expires")


def open_credit_bills(src: Tables, as_of: str = "2026-01-01", sales: DataFrame | None = None) -> DataFrame:
    """Open bills per customer and source (``kind``: order or settlement_line).

    Bills covered by an approved waiver (status 2) that has not expired by ``as_of`` are
    removed. The bill of a commissioned or consignment order is then replaced by its
    settlement lines (confirmed or draft, not exempt from collection) that are not yet
    received in full, each with its outstanding amount, or shows 0 when it has none. A
    settlement line that also has a bill of its own keeps that one.
    """
    sales = sales if sales is not None else sales_line_fact(src)
    waived = bill_waivers(src).filter((F.col("status") == 2) & (F.col("expires") > F.lit(as_of).cast("timestamp_ntz")))
    bills = registered_bills(src).join(waived, ["kind", "source_id"], "left_anti")
    settle = current_versions(src.settlement_lines, "settlement_line_id").filter(
        F.col("settle_status").isin(1, 2) & (F.coalesce(F.col("collect_flag"), F.lit(0)) != 1))
    received = (current_versions(src.receipt_lines, "receipt_line_id").filter(F.col("receipt_status") == 1)
                .groupBy(F.col("settlement_line_id").alias("_sl")).agg(F.sum("amount").alias("_rec")))
    order_of = sales.select(F.col("line_id").alias("_line"), F.col("order_id").alias("_order"))
    unpaid = (settle.join(received, F.col("settlement_line_id") == F.col("_sl"), "left")
              .join(order_of, F.col("sales_line_id") == F.col("_line"))
              .withColumn("_owed", F.col("amount") - F.coalesce(F.col("_rec"), F.lit(0)))
              .filter(F.col("_owed") != 0)
              .select("_order", "settlement_line_id", F.coalesce(F.to_date("settle_confirmed"),
                                                                   F.to_date("settle_created")).alias("_date"),
                      "_owed"))
    consigned = F.coalesce(F.col("sale_mode").isin(2, 3), F.lit(False)) & (F.col("kind") == "order")
    b = bills.join(unpaid, consigned & (F.col("source_id") == F.col("_order")), "left")
    replaced = F.col("settlement_line_id").isNotNull()
    out = b.select(
        "customer_id", "unit_id", F.when(replaced, F.lit("settlement_line")).otherwise(F.col("kind")).alias("kind"),
        F.when(replaced, F.col("settlement_line_id")).otherwise(F.col("source_id")).alias("source_id"), "salesperson_id",
        F.when(replaced, F.col("_date")).otherwise(F.col("bill_date")).alias("bill_date"),
        F.when(replaced, F.col("_owed")).when(consigned, F.lit(0)).otherwise(F.col("bill_amount"))
        .cast(SUM_AMOUNT).alias("bill_amount"), (~replaced).alias("_own"))
    return newest_per_key(out, ["customer_id", "unit_id", "kind", "source_id"],
                          ("_own", "bill_date", "bill_amount", "salesperson_id")).drop("_own")


def customer_cycle_monthly(src: Tables, sales: DataFrame | None = None) -> DataFrame:
    """Mean days from sale to settlement and to payment per month, unit and customer, over
    all lines and split by procurement. A line counts in the month it was settled or paid
    off in; every line weighs the same, and a mean over no lines is 0."""
    sales = sales if sales is not None else sales_line_fact(src)
    facts = sales.select("line_id", "unit_id", "customer_id", "business_date", "procurement_type")
    done = receivable_lines(src, sales).select("line_id", F.explode(F.array(
        F.struct(F.lit("settled").alias("step"), F.col("settled_at").alias("at")),
        F.struct(F.lit("paid").alias("step"), F.col("paid_at").alias("at")))).alias("e")).select("line_id", "e.*")
    days = (done.filter(F.col("at").isNotNull()).join(facts.filter(F.col("business_date").isNotNull()), "line_id")
            .withColumn("stat_month", F.trunc("at", "month")).withColumn("_days", F.datediff("at", "business_date")))

    def measures(step: str) -> list[Column]:
        here = F.col("step") == step
        mean = lambda rows: F.coalesce(F.avg(F.when(rows, F.col("_days"))), F.lit(0.0))
        return [F.count_if(here).alias(f"{step}_lines"), mean(here).alias(f"days_{step}"),
                mean(here & (F.col("procurement_type") == "procured")).alias(f"days_{step}_procured"),
                mean(here & (F.col("procurement_type") == "none")).alias(f"days_{step}_other")]

    return days.groupBy("stat_month", "unit_id", "customer_id").agg(*measures("settled"), *measures("paid"))
