"""Daily sales as they stood at a given time, and what late source rows changed since.

Histories keep every version with the time it was seen, so the sales known at an earlier
close can be told from them at any later time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dispensa.operators.history import newest_per_key
from dispensa.plans.order_to_cash import SUM_AMOUNT, line_amount
from dispensa.sources.tables import Tables

DAY = ["stat_date", "unit_id"]
CORRECTION_COLS = [*DAY, "amount_before", "amount_after", "lines_before", "lines_after"]


def standing_at(versions: DataFrame, key: str, at: Column) -> DataFrame:
    """The row of each key that was current at the time ``at``. A deletion counts from the
    time it was stamped, so a row deleted later still stands."""
    newest = newest_per_key(versions.filter(F.col("created_at") < at), key)
    return newest.filter((F.col("is_active") == 1) | (F.col("updated_at") >= at))


def daily_sales_at(orders: DataFrame, lines: DataFrame, at: Column) -> DataFrame:
    """Amount and number of confirmed sale lines per day and unit, as known at ``at``."""
    confirmed = standing_at(orders, "order_id", at).filter((F.col("status") == 1) & F.col("created").isNotNull())
    sold = standing_at(lines, "line_id", at).select("order_id", line_amount().alias("amount"))
    return (sold.join(confirmed.select("order_id", "unit_id", F.to_date("created").alias("stat_date")), "order_id")
            .groupBy(*DAY).agg(F.sum("amount").cast(SUM_AMOUNT).alias("amount"), F.count("*").alias("lines")))


def touched_sales(src: Tables, since: Column, until: Column) -> tuple[DataFrame, DataFrame]:
    """Histories of the orders and lines whose sales may differ between two times.

    Those are the lines seen or stamped in between, and all lines that ever belonged to an
    order seen or stamped in between, whatever their age.
    """
    within = lambda c: (F.col(c) >= since) & (F.col(c) < until)
    touched = within("created_at") | within("updated_at")
    orders, lines = src.order_versions, src.order_line_versions
    changed = orders.filter(touched).select("order_id", F.lit(True).alias("_order_changed")).distinct()
    line_ids = lines.join(changed, "order_id", "left").filter(touched | F.col("_order_changed")).select("line_id").distinct()
    lines = lines.join(line_ids, "line_id", "left_semi")
    return orders.join(lines.select("order_id").distinct(), "order_id", "left_semi"), lines


def changed_days(orders: DataFrame, lines: DataFrame, since: Column, until: Column) -> DataFrame:
    """Change of amount and lines per day and unit between two times; unchanged days are absent."""
    after = daily_sales_at(orders, lines, until)
    before = daily_sales_at(orders, lines, since).select(*DAY, (-F.col("amount")).alias("amount"), (-F.col("lines")).alias("lines"))
    return (after.unionByName(before).groupBy(*DAY)
            .agg(F.sum("amount").cast(SUM_AMOUNT).alias("amount_change"), F.sum("lines").alias("lines_change"))
            .filter("amount_change <> 0 OR lines_change <> 0"))


def restate(stored: DataFrame, changes: DataFrame) -> DataFrame:
    """The changed days with their stored values and their new ones; a day without lines counts 0."""
    amount, lines = F.coalesce("amount", F.lit(0)), F.coalesce("lines", F.lit(0))
    return changes.join(stored, DAY, "left").select(
        *DAY, amount.cast(SUM_AMOUNT).alias("amount_before"), (amount + F.col("amount_change")).cast(SUM_AMOUNT).alias("amount_after"),
        lines.cast("long").alias("lines_before"), (lines + F.col("lines_change")).cast("long").alias("lines_after"))
