"""Monthly roll-forward of receivables: what a customer owed a unit, bought, paid and owes, and
how old that is, for every month since they first dealt.

An amount grows older without anything happening. Its way through the age bands is known on
the day it arises, so each event is entered at once in all months in which it reaches a new band.
Summed up to a month, these entries give that month's bands. A stored month can therefore be
continued from its own balances and the entries of the months after it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dispensa.operators.history import current_versions
from dispensa.plans.credit import AGE_BAND_EDGES
from dispensa.plans.order_to_cash import SUM_AMOUNT, Tables, current_lines, current_orders, line_amount, paid_time

PAIR = ["unit_id", "customer_id"]
BANDS = [f"band_{k}" for k in range(1, len(AGE_BAND_EDGES) + 2)]
# Days after which an amount enters each band.
_ENTRY_DAYS = [0, *(edge + 1 for edge in AGE_BAND_EDGES)]
_ENTERED = [f"entered_{k}" for k in range(1, len(BANDS) + 1)]
ROLLFORWARD_COLS = ["stat_month", *PAIR, "opening", "sold", "received", "closing", *BANDS]


def receivable_events(src: Tables) -> DataFrame:
    """Ordinary sales (any status) on their creation day and the confirmed receipts traced to them on
    their payment day: ``unit_id, customer_id, day, sold, received``. Events without a day are left out."""
    orders = current_orders(src.order_versions).filter(F.col("sale_mode") == 1)
    lines = current_lines(src.order_line_versions, orders).select("line_id", *PAIR, "created", line_amount().alias("amount"))
    links = current_versions(src.settlement_lines, "settlement_line_id").select(
        "settlement_line_id", F.col("sales_line_id").alias("line_id"))
    receipts = current_versions(src.receipt_lines, "receipt_line_id").filter(F.col("receipt_status") == 1)
    paid = receipts.select("settlement_line_id", F.to_date(paid_time()).alias("day"), F.col("amount").alias("received")) \
        .join(links, "settlement_line_id").join(lines.select("line_id", *PAIR), "line_id")
    sold = lines.select(*PAIR, F.to_date("created").alias("day"), F.col("amount").alias("sold"))
    return sold.unionByName(paid.select(*PAIR, "day", "received"), allowMissingColumns=True).filter(
        F.col("day").isNotNull()).fillna(0, ["sold", "received"])


def monthly_entries(events: DataFrame) -> DataFrame:
    """Per pair and month: sold, received, and the amounts that enter each age band."""
    steps = F.array(*[F.struct(F.trunc(F.date_add("day", days), "month").alias("stat_month"), F.lit(k).alias("band"))
                      for k, days in enumerate(_ENTRY_DAYS)])
    moved = events.select(*PAIR, "sold", "received", F.explode(steps).alias("_s")).select(*PAIR, "sold", "received", "_s.*")
    new, net = F.col("band") == 0, F.col("sold") - F.col("received")
    sums = {"sold": F.when(new, F.col("sold")), "received": F.when(new, F.col("received"))} | {
        name: F.when(F.col("band") == k, net) for k, name in enumerate(_ENTERED)}
    return moved.groupBy(*PAIR, "stat_month").agg(
        *[F.coalesce(F.sum(c), F.lit(0)).cast(SUM_AMOUNT).alias(name) for name, c in sums.items()])


def balances(entries: DataFrame, until: str, stored: DataFrame | None = None) -> DataFrame:
    """The roll-forward of every month that ends before ``until`` (a month's first day).

    With ``stored`` balances of one month per pair, the months after it are continued from them;
    ``entries`` then needs to hold only those months.
    """
    end = F.lit(until).cast("date")
    rows = entries.filter(F.col("stat_month") < end).select(
        *PAIR, "stat_month", "sold", "received", *_ENTERED, F.lit(False).alias("carried"))
    if stored is not None:
        # What has ever entered a band is what is in it now and in the older ones.
        reached = [sum((F.col(b) for b in BANDS[k:]), F.lit(0)).cast(SUM_AMOUNT).alias(name) for k, name in enumerate(_ENTERED)]
        rows = rows.unionByName(stored.select(*PAIR, "stat_month", "sold", "received", *reached, F.lit(True).alias("carried")))
    months = rows.groupBy(*PAIR).agg(F.explode(F.sequence(
        F.min("stat_month"), F.date_sub(end, 1), F.expr("INTERVAL 1 MONTH"))).alias("stat_month"))
    amounts = ["sold", "received", *_ENTERED]
    filled = months.join(rows, [*PAIR, "stat_month"], "left").fillna(0, amounts)
    to_date = Window.partitionBy(*PAIR).orderBy("stat_month").rowsBetween(Window.unboundedPreceding, 0)
    total = filled.select(*PAIR, "stat_month", "sold", "received", "carried", *[F.sum(c).over(to_date).alias(c) for c in _ENTERED])
    band = [F.col(a) - (F.col(b) if b else F.lit(0)) for a, b in zip(_ENTERED, [*_ENTERED[1:], None])]
    closing = F.col(_ENTERED[0])
    out = total.filter(~F.coalesce("carried", F.lit(False))).select(
        "stat_month", *PAIR, (closing - F.col("sold") + F.col("received")).alias("opening"), "sold", "received",
        closing.alias("closing"), *[b.alias(name) for b, name in zip(band, BANDS)])
    return out.select("stat_month", *PAIR, *[F.col(c).cast(SUM_AMOUNT).alias(c) for c in ROLLFORWARD_COLS[3:]])


def _with_all_versions(history: DataFrame, key: str, by: str, values: DataFrame) -> DataFrame:
    """Whole histories of the keys of which any version names one of ``values`` in ``by``."""
    keys = history.join(values.select(F.col(values.columns[0]).alias(by)), by, "left_semi").select(key).distinct()
    return history.join(keys, key, "left_semi")


def touched_pairs(src: Tables, since: str) -> DataFrame:
    """Units and customers with an event that may have changed since then, now or before."""
    recent = lambda h: h.filter(F.col("updated_at") >= F.lit(since).cast("timestamp_ntz"))
    receipts = recent(src.receipt_lines).select("receipt_line_id").distinct()
    settlements = recent(src.settlement_lines).select("settlement_line_id").unionByName(
        src.receipt_lines.join(receipts, "receipt_line_id", "left_semi").select("settlement_line_id")).distinct()
    lines = recent(src.order_line_versions).select("line_id").unionByName(
        src.settlement_lines.join(settlements, "settlement_line_id", "left_semi").select(F.col("sales_line_id").alias("line_id"))).distinct()
    orders = recent(src.order_versions).select("order_id").unionByName(
        src.order_line_versions.join(lines, "line_id", "left_semi").select("order_id")).distinct()
    return src.order_versions.join(orders, "order_id", "left_semi").select(*PAIR).distinct()


def events_of(src: Tables, pairs: DataFrame) -> DataFrame:
    """All events of some pairs, from their own orders' histories."""
    ids = src.order_versions.join(pairs, PAIR, "left_semi").select("order_id").distinct()
    lines = _with_all_versions(src.order_line_versions, "line_id", "order_id", ids)
    settlements = _with_all_versions(src.settlement_lines, "settlement_line_id", "sales_line_id", lines.select("line_id").distinct())
    receipts = _with_all_versions(src.receipt_lines, "receipt_line_id", "settlement_line_id",
                                  settlements.select("settlement_line_id").distinct())
    part = Tables.of(order_versions=src.order_versions.join(ids, "order_id", "left_semi"), order_line_versions=lines,
                     settlement_lines=settlements, receipt_lines=receipts)
    return receivable_events(part).join(pairs, PAIR, "left_semi")
