"""Web-shop funnel: daily and monthly order and line counts per stage.

Stages of an order: base (confirmed ordinary sale outside the marketplaces),
potential (base, customer enrolled and every product listed when ordered), online
(placed through the web shop, confirmed or draft) and self-service (online and not
placed by a salesperson). Enrolment and listing intervals are one row per pair, so
the as-of checks are equi-joins with a range condition that never multiply lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dispensa.functions.columns import safe_ratio
from dispensa.plans.dimensions import dim_eshop_customer, dim_eshop_product
from dispensa.plans.order_to_cash import SUM_AMOUNT, Tables, current_lines, current_orders, line_amount

AMOUNT_SCALE = T.DecimalType(22, 4)


def _valid_at(ts: Column, start: str, end: str) -> Column:
    return (F.col(start) <= ts) & (F.col(end).isNull() | (F.col(end) > ts))


def web_amount(x10000: Column) -> Column:
    return (x10000.cast(T.DecimalType(22, 0)) / F.lit(10000)).cast(AMOUNT_SCALE)


def _order_stages(src: Tables, with_listing: bool = True) -> tuple[DataFrame, DataFrame]:
    """Current orders with their stage flags and amount, and their current lines with
    the line's own listing flag."""
    orders = current_orders(src.order_versions)
    lines = current_lines(src.order_line_versions, orders).select(
        "line_id", "order_id", "unit_id", "product_id", "created", line_amount().alias("amount"))
    if with_listing:
        listed = dim_eshop_product(src.web_listings).select(
            F.col("unit_id").alias("_lu"), F.col("product_id").alias("_lp"),
            F.col("valid_from").alias("_l_from"), F.col("valid_to").alias("_l_to"))
        lines = (lines.join(listed, (F.col("unit_id") == F.col("_lu")) & (F.col("product_id") == F.col("_lp"))
                            & _valid_at(F.col("created"), "_l_from", "_l_to"), "left")
                 .withColumn("listed", F.col("_lu").isNotNull())
                 .drop("_lu", "_lp", "_l_from", "_l_to"))
    else:
        lines = lines.withColumn("listed", F.lit(True))
    per_order = lines.groupBy("order_id").agg(F.sum("amount").alias("order_amount"),
                                              F.bool_and("listed").alias("all_listed"))
    enrolled = dim_eshop_customer(src.web_listings).select(
        F.col("unit_id").alias("_eu"), F.col("customer_id").alias("_ec"),
        F.col("valid_from").alias("_e_from"), F.col("valid_to").alias("_e_to"))
    o = (orders.join(per_order, "order_id", "left")
         .join(enrolled, (F.col("unit_id") == F.col("_eu")) & (F.col("customer_id") == F.col("_ec"))
               & _valid_at(F.col("created"), "_e_from", "_e_to"), "left"))
    base = (F.col("status") == 1) & (F.col("sale_type") == 1) & F.col("marketplace_ref").isNull()
    enrolled_now = F.col("_eu").isNotNull()
    online = F.col("web_order_id").isNotNull() & F.col("status").isin(1, 2)
    o = o.select(
        "order_id", "unit_id", "customer_id", "salesperson_id", "created",
        F.coalesce(F.col("order_amount"), F.lit(0)).cast(SUM_AMOUNT).alias("order_amount"),
        F.coalesce(base, F.lit(False)).alias("is_base"),
        F.coalesce(base & enrolled_now & F.coalesce(F.col("all_listed"), F.lit(True)), F.lit(False))
        .alias("is_potential"),
        F.coalesce(online, F.lit(False)).alias("is_online"),
        F.coalesce(online & (F.coalesce(F.col("placed_by_rep"), F.lit(0)) != 1), F.lit(False)).alias("is_self"),
        enrolled_now.alias("is_enrolled"),
        web_amount(F.col("web_amount_x10000")).alias("web_amount"))
    return o, lines


def _stage_sums(df: DataFrame, keys: list[str], stages: list[str], unit: str, amount: dict[str, Column]) -> DataFrame:
    aggs = []
    for s in stages:
        flag = F.col(f"is_{s}")
        aggs.append(F.count_if(flag).alias(f"{s}_{unit}"))
        aggs.append(F.coalesce(F.sum(F.when(flag, amount[s])), F.lit(0)).cast(SUM_AMOUNT).alias(f"{s}_amount"))
    any_stage = None
    for s in stages:
        any_stage = F.col(f"is_{s}") if any_stage is None else (any_stage | F.col(f"is_{s}"))
    return df.filter(any_stage).groupBy(*keys).agg(*aggs)


def eshop_customer_daily(src: Tables) -> DataFrame:
    o, _ = _order_stages(src)
    o = o.withColumn("stat_date", F.to_date("created"))
    amt = F.col("order_amount")
    return _stage_sums(o, ["stat_date", "unit_id", "customer_id"], ["base", "potential", "online", "self"],
                       "orders", {"base": amt, "potential": amt, "online": amt, "self": F.col("web_amount")})


def eshop_salesperson_daily(src: Tables) -> DataFrame:
    o, _ = _order_stages(src, with_listing=False)
    o = o.withColumn("stat_date", F.to_date("created"))
    amt = F.col("order_amount")
    return _stage_sums(o, ["stat_date", "unit_id", "salesperson_id"], ["base", "online", "self"], "orders",
                       {"base": amt, "online": amt, "self": F.col("web_amount")})


def eshop_product_daily(src: Tables) -> DataFrame:
    """The funnel at line grain per day, unit and product, for orders whose customer
    was enrolled when ordering; a line is potential when its order is base and its
    own product was listed."""
    o, lines = _order_stages(src)
    o = o.filter(F.col("is_enrolled")).select("order_id", "is_base", "is_online", "is_self")
    l = (lines.join(o, "order_id")
         .withColumn("is_potential", F.col("is_base") & F.col("listed"))
         .withColumn("stat_date", F.to_date("created")))
    amt = F.col("amount")
    return _stage_sums(l, ["stat_date", "unit_id", "product_id"], ["base", "potential", "online", "self"], "lines",
                       {s: amt for s in ["base", "potential", "online", "self"]})


def _month_sums(daily: DataFrame, keys: list[str], measures: list[str]) -> DataFrame:
    return (daily.withColumn("stat_month", F.trunc("stat_date", "month"))
            .groupBy("stat_month", *keys)
            .agg(*[F.sum(m).cast(daily.schema[m].dataType).alias(m) for m in measures]))


CUSTOMER_MEASURES = ["base_orders", "base_amount", "potential_orders", "potential_amount", "online_orders",
                     "online_amount", "self_orders", "self_amount"]
# Funnel ratios: name -> (numerator stage, denominator stage).
FOUR_RATIOS = {"potential_rate": ("potential", "base"), "online_rate": ("online", "potential"),
               "self_rate": ("self", "potential"), "self_online_rate": ("self", "online")}
THREE_RATIOS = {"online_rate": ("online", "base"), "self_rate": ("self", "base"),
                "self_online_rate": ("self", "online")}


def _ratios(ratios: dict, suffix: str, unit: str) -> list[Column]:
    return [safe_ratio(f"{a}_{unit}", f"{b}_{unit}").alias(f"{name}_{suffix}") for name, (a, b) in ratios.items()]


def eshop_customer_monthly(src: Tables, daily: DataFrame | None = None) -> DataFrame:
    daily = daily if daily is not None else eshop_customer_daily(src)
    m = _month_sums(daily, ["unit_id", "customer_id"], CUSTOMER_MEASURES)
    return m.select("*", *_ratios(FOUR_RATIOS, "n", "orders"), *_ratios(FOUR_RATIOS, "a", "amount"))


def eshop_unit_monthly(src: Tables, daily: DataFrame | None = None) -> DataFrame:
    """Per unit and month; customers per stage are counted from the monthly
    per-customer sums, so no distinct aggregate is needed."""
    daily = daily if daily is not None else eshop_customer_daily(src)
    per_customer = _month_sums(daily, ["unit_id", "customer_id"], CUSTOMER_MEASURES)
    known = F.col("customer_id").isNotNull()
    m = per_customer.groupBy("stat_month", "unit_id").agg(
        *[F.sum(c).cast(per_customer.schema[c].dataType).alias(c) for c in CUSTOMER_MEASURES],
        *[F.count_if(known & (F.col(f"{s}_orders") > 0)).alias(f"{s}_customers")
          for s in ["base", "potential", "online", "self"]])
    return m.select("*", *_ratios(FOUR_RATIOS, "n", "orders"), *_ratios(FOUR_RATIOS, "a", "amount"),
                    *_ratios(FOUR_RATIOS, "c", "customers"))


PRODUCT_MEASURES = ["base_lines", "base_amount", "potential_lines", "potential_amount", "online_lines",
                    "online_amount", "self_lines", "self_amount"]


def eshop_product_monthly(src: Tables, daily: DataFrame | None = None) -> DataFrame:
    daily = daily if daily is not None else eshop_product_daily(src)
    return _month_sums(daily, ["unit_id", "product_id"], PRODUCT_MEASURES)


SALESPERSON_MEASURES = ["base_orders", "base_amount", "online_orders", "online_amount", "self_orders",
                        "self_amount"]


def eshop_salesperson_monthly(src: Tables, daily: DataFrame | None = None) -> DataFrame:
    daily = daily if daily is not None else eshop_salesperson_daily(src)
    m = _month_sums(daily, ["unit_id", "salesperson_id"], SALESPERSON_MEASURES)
    return m.select("*", *_ratios(THREE_RATIOS, "n", "orders"), *_ratios(THREE_RATIOS, "a", "amount"))
