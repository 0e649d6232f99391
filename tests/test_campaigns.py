"""Campaign reports on a few hand-made sales, with expected rows worked out by hand."""

import datetime as dt
import re
from decimal import Decimal

import pytest

from dispensa.jobs import wholesale
from dispensa.sources.tables import SCHEMAS, Tables

DAILY = "stat_date date, product_id long, unit_id long, customer_id long, sales_amount decimal(28,4), return_amount decimal(28,4)"
SCOPE = "campaign_id long, unit_id long, customer_id long, product_count int"


def table(spark, name, rows):
    return spark.createDataFrame([tuple(r.get(c) for c in SCHEMAS[name].names) for r in rows], SCHEMAS[name])


def campaign(number, starts, ends, products=(7,)):
    return {"campaign_id": number, "unit_id": 1, "starts": starts and dt.datetime.fromisoformat(starts),
            "ends": ends and dt.datetime.fromisoformat(ends), "product_ids": list(products), "is_active": 1}


def inputs(spark, campaigns, sales, scope):
    """Raw tables, daily sales and scope; customers 1 to 3 are shops, 4 is a hospital."""
    day = dt.datetime(2023, 1, 1)
    customers = [{"customer_id": c, "customer_name": str(c), "type_code": 1 if c == 4 else 10, "row_hash": str(c),
                  "created_at": day, "updated_at": day, "is_active": 1} for c in (1, 2, 3, 4)]
    src = Tables.of(campaigns=table(spark, "campaigns", campaigns), customer_versions=table(spark, "customer_versions", customers))
    daily = spark.createDataFrame([(d and dt.date.fromisoformat(d), *keys, Decimal(sold), Decimal(returned))
                                   for d, *keys, sold, returned in sales], DAILY)
    return src, daily, spark.createDataFrame([(*pair, 1) for pair in scope], SCOPE)


SALES = [  # day, product, unit, customer, sales, returns
    ("2024-01-10", 7, 1, 1, 10, 0), ("2024-03-05", 7, 1, 1, 20, -5), ("2024-03-20", 7, 1, 1, 1, 0),
    ("2024-04-02", 7, 1, 2, 30, 0), ("2024-07-01", 7, 1, 2, 40, 0), ("2024-08-01", 7, 1, 3, 50, 0),
    ("2024-03-01", 8, 1, 2, 60, 0), ("2024-03-01", 7, 2, 2, 70, 0), ("2024-03-01", 7, 1, 9, 80, 0),
    ("2024-05-01", 7, 1, 4, 0, -9), (None, 7, 1, 1, 90, 0), ("2024-03-01", None, 1, 1, 90, 0), ("2024-03-01", 7, None, 1, 90, 0),
    ("2024-03-01", 7, 1, None, 90, 0)]
PAIRS = [(1, 1, 1), (1, 1, 2), (1, 1, 3), (1, 1, 4)]


def test_acquisition_sums_up_daily_sales_once(spark, sf001):
    """First purchases and the sales of the period come from one shuffle of the daily sums."""
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = wholesale.campaign_acquisition_monthly(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    sums = re.findall(r"[+:]- (\w*Exchange).*hashpartitioning\(_groupingexpression#\d+, product_id", plan)
    assert sorted(sums) == ["Exchange", "ReusedExchange"]
