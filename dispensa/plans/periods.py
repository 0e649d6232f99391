"""Reports over months, quarters and years that are rolled up from stored days: the control
report per customer, and how many buyers, products and orders a unit reaches."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dispensa.operators.rollup import count_distinct_ids, id_sets, mean_parts, weighted_mean
from dispensa.operators.windows import month_index, previous_period, trailing_mean
from dispensa.plans.credit import CONTROL_MEASURES, MEAN
from dispensa.plans.order_to_cash import (
    SUM_AMOUNT, Tables, current_lines, current_orders, receipt_line_fact, receivable_lines, sales_line_fact, settlement_line_fact)

PAIR = ["unit_id", "customer_id"]
# Means of days between a sale and its settlement or payment, and the stored parts behind each.
CYCLES = {f"days_{step}{suffix}": [f"{step}_{kind}" for kind in kinds]
          for step in ("settled", "paid")
          for suffix, kinds in (("", ("procured", "none")), ("_procured", ("procured",)), ("_other", ("none",)))}


def control_days(src: Tables, sales: DataFrame | None = None) -> DataFrame:
    """Per day, unit and customer of the sale: amounts sold, earned, settled and received that
    day, and the days that the lines settled or paid off that day took since their sale, as
    sums and counts. ``sale_lines`` tells days with confirmed sales from others."""
    sales = sales if sales is not None else sales_line_fact(src)
    key = ["stat_date", *PAIR]
    sold = sales.filter(F.col("status") == 1).groupBy(F.to_date("created").alias("stat_date"), *PAIR).agg(
        F.count("*").alias("sale_lines"), F.sum("amount").alias("sales_amount"), F.sum("profit").alias("profit"))
    settled = settlement_line_fact(src, sales).filter((F.col("settle_status") == 1) & F.col("has_sale")).groupBy(
        F.col("confirm_date").alias("stat_date"), *PAIR).agg(F.sum("amount").alias("settled_amount"))
    owner = sales.select(F.col("line_id").alias("sales_line_id"), *PAIR)
    received = receipt_line_fact(src).filter(F.col("is_confirmed") == 1).join(owner, "sales_line_id").groupBy(
        F.to_date("paid_at").alias("stat_date"), *PAIR).agg(F.sum("amount").alias("received_amount"))
    facts = sales.filter(F.col("business_date").isNotNull()).select("line_id", *PAIR, "business_date", "procurement_type")
    done = receivable_lines(src, sales).select("line_id", F.explode(F.array(
        F.struct(F.lit("settled").alias("step"), F.to_date("settled_at").alias("stat_date")),
        F.struct(F.lit("paid").alias("step"), F.to_date("paid_at").alias("stat_date")))).alias("_e")).select("line_id", "_e.*")
    took = done.join(facts, "line_id").withColumn("_days", F.datediff("stat_date", "business_date"))
    cycles = took.groupBy(*key).agg(*[
        part for step in ("settled", "paid") for kind in ("procured", "none")
        for part in mean_parts(F.when((F.col("step") == step) & (F.col("procurement_type") == kind), F.col("_days")), f"{step}_{kind}")])
    # Stacked and summed rather than joined: a day may have any of the four.
    stacked = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), [sold, settled, received, cycles])
    stacked = stacked.filter(F.col("stat_date").isNotNull())
    measures = [c for c in stacked.columns if c not in key]
    return stacked.groupBy(*key).agg(*[
        F.coalesce(F.sum(c), F.lit(0)).cast(SUM_AMOUNT if c in CONTROL_MEASURES else "long").alias(c) for c in measures])


def customer_control_monthly(days: DataFrame) -> DataFrame:
    """The control report per unit and customer from stored days: each measure beside that of
    the month before (0 without one) and the mean of the last four months that have rows.
    Months without sales are left out."""
    months = days.groupBy(F.trunc("stat_date", "month").alias("stat_month"), *PAIR).agg(
        F.sum("sale_lines").alias("_lines"), *[F.sum(c).cast(SUM_AMOUNT).alias(c) for c in CONTROL_MEASURES],
        *[weighted_mean(*parts).alias(name) for name, parts in CYCLES.items()])
    measures = [*CONTROL_MEASURES, *CYCLES]
    m = months.filter(F.col("_lines") > 0).withColumn("_month", month_index("stat_month"))
    m = trailing_mean(previous_period(m, PAIR, "_month", measures), PAIR, "_month", measures, 4)

    def mean4(c: str) -> Column:
        kind = MEAN if c in CONTROL_MEASURES else "double"
        return F.coalesce(F.col(f"mean4_{c}"), F.lit(0)).cast(kind).alias(f"mean4_{c}")

    amounts = [col for c in CONTROL_MEASURES for col in (F.col(c), F.col(f"prev_{c}"), mean4(c))]
    return m.select("stat_month", *PAIR, *amounts, *[col for c in CYCLES for col in (F.col(f"prev_{c}"), mean4(c))])


REACH = {"customer_id": "buyers", "product_id": "products", "order_id": "orders"}


def reach_days(src: Tables) -> DataFrame:
    """Who bought what, per day and unit: the sets of customers, products and orders of
    confirmed sales, and in rows without a set the number of lines."""
    orders = current_orders(src.order_versions).filter(
        (F.col("status") == 1) & (F.col("sale_type") == 1) & F.col("created").isNotNull())
    sales = current_lines(src.order_line_versions, orders).select(F.to_date("created").alias("stat_date"), "unit_id", *REACH)
    lines = sales.groupBy("stat_date", "unit_id").agg(F.count("*").alias("lines"))
    return id_sets(sales, ["stat_date", "unit_id"], list(REACH)).unionByName(lines, allowMissingColumns=True)


def sales_reach_periods(days: DataFrame) -> DataFrame:
    """Exact distinct buyers, products and orders per unit and calendar month, quarter and year
    from stored days, with a row over all units (null ``unit_id``) per period."""
    periods = F.array(*[F.struct(F.lit(p).alias("period_type"), F.trunc("stat_date", p).alias("period_start"))
                        for p in ("month", "quarter", "year")])
    units = F.array(F.struct(F.col("unit_id")), F.struct(F.lit(None).cast("long").alias("unit_id")))
    spread = days.withColumn("_p", F.explode(periods)).withColumn("_u", F.explode(units)).select(
        "_p.*", "_u.unit_id", "id_column", "bucket", "members", "lines")
    key = ["period_type", "period_start", "unit_id"]
    counts = count_distinct_ids(spread.filter(F.col("id_column").isNotNull()), key, REACH)
    lines = spread.groupBy(*key).agg(F.sum("lines").cast("long").alias("lines"))
    same = (counts["period_type"] == lines["period_type"]) & (counts["period_start"] == lines["period_start"]) \
        & counts["unit_id"].eqNullSafe(lines["unit_id"])
    return lines.join(counts, same, "left").select(
        *[lines[c] for c in key], *[F.coalesce(counts[c], F.lit(0)).alias(c) for c in REACH.values()], "lines")
