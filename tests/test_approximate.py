"""Approximate distinct counts and quantiles stay within their stated error of the
exact answers."""

import os

from pyspark.sql import functions as F

from dispensa.jobs import logistics, wholesale
from dispensa.plans.order_to_cash import sales_line_fact
from dispensa.sources.tables import Tables


def test_distinct_buyers_within_five_percent(spark, data_root):
    d = os.path.join(data_root, "sf0.1")
    approx = wholesale.distinct_buyers_monthly(spark, d)
    lines = sales_line_fact(Tables(spark, d)).filter(
        (F.col("status") == 1) & (F.col("sale_type") == 1) & F.col("created").isNotNull())
    exact = (lines.groupBy(F.trunc(F.to_date("created"), "month").alias("stat_month"), "unit_id")
             .agg(F.count_distinct("customer_id").alias("exact"), F.count("*").alias("exact_lines")))
    rows = approx.join(exact, ["stat_month", "unit_id"], "full").collect()
    assert rows
    for r in rows:
        assert r.lines == r.exact_lines
        assert abs(r.buyers - r.exact) <= 0.05 * r.exact


def test_lead_time_quantiles_within_one_percent_of_rank(spark, data_root):
    d = os.path.join(data_root, "sf0.1")
    approx = logistics.lead_time_quantiles(spark, d)
    hours = (Tables(spark, d).inbound_lines
             .filter(F.col("ordered").isNotNull() & F.col("received").isNotNull())
             .select(F.trunc(F.to_date("received"), "month").alias("stat_month"), "warehouse_id",
                     (F.timestamp_diff("MINUTE", "ordered", "received") / 60.0).alias("h")))
    groups = hours.groupBy("stat_month", "warehouse_id").agg(F.sort_array(F.collect_list("h")).alias("hs"))
    got = {(r.stat_month, r.warehouse_id): r for r in approx.collect()}
    for g in groups.collect():
        r = got[(g.stat_month, g.warehouse_id)]
        n = len(g.hs)
        assert r.lines == n
        for value, q in [(r.median_hours, 0.5), (r.p95_hours, 0.95)]:
            ranks = [i + 1 for i, h in enumerate(g.hs) if h == value]
            assert ranks, "the estimate is one of the values"
            target = q * n
            assert min(abs(k - target) for k in ranks) <= max(0.01 * n, 1)
