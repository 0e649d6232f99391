"""Retail: till receipts and prescriptions with their master data, the outlet map, and
the store study: monthly turnover per store beside its store type's mean, the change
across a cutoff month, and the stores that moved most.

The study's input is a monthly turnover table (``csv_scan``'s columns: row_no, month, store_id,
store_type, sales, sold_qty, opening_qty, closing_qty, mean_stock, turnover) with any
number of rows per store and month. Every step is a grouped aggregation or a window,
so the study runs over all stores at once instead of one store at a time.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dispensa.functions.columns import decode, flag
from dispensa.operators.dimension import Dimension, Lookup
from dispensa.operators.history import dedupe, newest_per_key, scd2_closed, scd2_open
from dispensa.plans.dimensions import dim_business_unit
from dispensa.sources.tables import VERSION_KEYS, Tables

MEASURES = {"turnover": "turnover", "sales": "sales"}


def _finite(c: Column) -> Column:
    """Infinite (or NaN) ratios are shown as 0."""
    return F.when(F.isnan(c) | (F.abs(c) == F.lit(float("inf"))), F.lit(0.0)).otherwise(c)


def store_turnover_monthly(turnover: DataFrame, store_type: str, stores: Sequence[int] | None = None) -> DataFrame:
    """Per store of ``store_type`` (only ``stores`` when given) and month: summed
    sales, quantities and mean stock, and the store's first turnover ratio (that of its
    row with the smallest ``row_no`` that has one; infinite shown as 0), beside
    the month's mean turnover and mean sales over every row of that store type. Rows
    without stock have an infinite ratio and take no part in the mean turnover."""
    typed = turnover.filter(F.col("store_type") == store_type)
    chosen = typed if stores is None else typed.filter(F.col("store_id").isin(list(stores)))
    per_store = chosen.groupBy("month", "store_id").agg(
        F.sum("sales").alias("sales"), F.sum("sold_qty").alias("sold_qty"),
        F.sum("opening_qty").alias("opening_qty"), F.sum("closing_qty").alias("closing_qty"),
        F.sum("mean_stock").alias("mean_stock"),
        F.min_by("turnover", F.when(F.col("turnover").isNotNull(), F.col("row_no"))).alias("_first"))
    peers = typed.groupBy("month").agg(F.avg(F.when(F.abs("turnover") < float("inf"), F.col("turnover"))).alias("peer_turnover"),
                                       F.avg("sales").alias("peer_sales"))
    return (per_store.join(peers, "month", "left")
            .select("month", "store_id", "sales", "sold_qty", "opening_qty", "closing_qty", "mean_stock",
                    _finite(F.col("_first")).alias("turnover"), "peer_turnover", "peer_sales"))


def _change(before: Column, after: Column) -> list[Column]:
    change = after - before
    pct = F.when(before == 0, F.lit(0.0)).otherwise(change / before * 100)
    direction = F.when(change > 0, "up").when(change < 0, "down").otherwise("flat")
    return [change.alias("change"), pct.alias("change_pct"), direction.alias("direction")]


def store_before_after(monthly: DataFrame, cutoff: str) -> DataFrame:
    """Mean turnover and sales per store before and from ``cutoff`` (a month's first
    day), with change, percent change (0 on a zero base) and direction. A store needs
    both periods; for turnover both means must also be positive. One peer row per
    measure (store_id null) compares the means of the monthly peer means."""
    cut = F.lit(cutoff).cast("date")
    before = F.col("month") < cut
    rows = []
    for measure, column in MEASURES.items():
        per_store = monthly.groupBy("store_id").agg(
            F.avg(F.when(before, F.col(column))).alias("before"), F.avg(F.when(~before, F.col(column))).alias("after"))
        valid = F.col("before").isNotNull() & F.col("after").isNotNull()
        if measure == "turnover":
            valid = valid & (F.col("before") > 0) & (F.col("after") > 0)
        per_store = per_store.filter(valid)
        peer = (monthly.select("month", F.col(f"peer_{column}").alias("v")).distinct()
                .agg(F.avg(F.when(before, F.col("v"))).alias("before"), F.avg(F.when(~before, F.col("v"))).alias("after"))
                .select(F.lit(None).cast("long").alias("store_id"), "before", "after"))
        both = per_store.unionByName(peer)
        rows.append(both.select(F.lit(measure).alias("measure"), "store_id", "before", "after",
                                *_change(F.col("before"), F.col("after"))))
    out = rows[0]
    for r in rows[1:]:
        out = out.unionByName(r)
    return out


def store_movers(before_after: DataFrame) -> DataFrame:
    """Per measure, the store with the largest and the one with the smallest change
    (peer rows excluded; ties by the smaller store id). Both are partial aggregates
    (``max_by``/``min_by``), so no task ever holds all stores of a measure."""
    stores = before_after.filter(F.col("store_id").isNotNull() & F.col("change").isNotNull())
    row = F.struct("store_id", "before", "after", "change")
    g = stores.groupBy("measure").agg(
        F.max_by(row, F.struct(F.col("change"), -F.col("store_id"))).alias("best"),
        F.min_by(row, F.struct(F.col("change"), F.col("store_id"))).alias("worst"))
    best = g.select("measure", F.lit("best").alias("rank"), "best.*")
    worst = g.select("measure", F.lit("worst").alias("rank"), "worst.*")
    return best.unionByName(worst)


# --- till receipts, prescriptions and outlets ---------------------------------------------

VERSION = ["created_at", "row_hash", "updated_at", "is_active"]
DELIVERY_LABELS = {0: "none", 1: "waiting", 2: "under way", 3: "delivered"}

# Institution types in the order in which the map lists them.
OUTLET_TYPES = ("普通诊所", "中医诊所", "综合医院", "中心卫生院", "社区卫生服务站", "中西医结合诊所", "社区卫生服务中心",
                "综合门诊部", "妇幼保健院", "中医（综合）医院")


def _versions(src: Tables, source_table: str, since: Column | str | None, until: Column | str | None) -> DataFrame:
    """Every version, deleted ones included, that was last touched in ``[since, until)``."""
    rows = dedupe(src.records(source_table), VERSION_KEYS["change_log"])
    for bound, inside in ((since, F.col("updated_at").__ge__), (until, F.col("updated_at").__lt__)):
        if bound is not None:
            rows = rows.filter(inside((F.lit(bound) if isinstance(bound, str) else bound).cast("timestamp_ntz")))
    return rows


_CARD_TYPES = Lookup("card_type_id", lambda src: newest_per_key(src.records("card_types"), "record_id").select(
    F.col("record_id").alias("card_type_id"), "card_type_name"), ("card_type_name",))
_UNITS = Lookup("unit_id", lambda src: dim_business_unit(src.business_units), ("unit_name", "province", "city"), "UNKNOWN")

STORES = Dimension(
    "dim_store", "stores", "store_id", scd2_closed,
    {"store_name": "store_name", "store_type": "coalesce(trim(store_type), 'unclassified')",
     "tax_no": "tax_no", "branch_tax_no": "branch_tax_no", "unit_id": "unit_id"}, (_UNITS,), ("is_current",))
MEMBERS = Dimension(
    "dim_member", "members", "member_id", scd2_open,
    {"member_name": "member_name", "card_no": "card_no", "card_type_id": "card_type_id"}, (_CARD_TYPES,))
STAFF = Dimension("dim_staff", "staff", "staff_id", scd2_open, {"staff_name": "staff_name", "staff_code": "staff_code"})
DIMENSIONS = (STORES, MEMBERS, STAFF)


def latest_masters(src: Tables, stored: dict[str, DataFrame] | None = None) -> dict[str, DataFrame]:
    """The last version of every store, member and member of staff by dimension name, from
    ``stored`` dimensions or else the histories. Those deleted since count too: a receipt
    still names the cashier who has left."""
    placeless = replace(STORES, lookups=())  # receipts do not show where a store is
    dims = stored or {d.name: d.build(src) for d in (placeless, MEMBERS, STAFF)}
    return {d.name: newest_per_key(dims[d.name], d.key, ("version",)) for d in DIMENSIONS}


def retail_sales(src: Tables, since: Column | str | None = None, until: Column | str | None = None,
                 masters: dict[str, DataFrame] | None = None) -> DataFrame:
    """Versions of till receipts with store, cashier, member, card type and delivery
    state. The tax number is the store's own, else its branch's."""
    masters = masters or latest_masters(src)
    stores = masters["dim_store"].select("store_id", "store_name", F.coalesce("tax_no", "branch_tax_no").alias("tax_no"))
    cashiers = masters["dim_staff"].select(F.col("staff_id").alias("cashier_id"), F.col("staff_name").alias("cashier_name"))
    members = masters["dim_member"].select("member_id", "member_name", "card_no", "card_type_name")
    receipts = _versions(src, "till_receipts", since, until).select(
        F.col("record_id").alias("till_receipt_id"), *VERSION, "sold", "due", "received", "store_id", "cashier_id",
        "member_id", "is_signed", "delivery_status")
    return (receipts.join(stores, "store_id", "left").join(cashiers, "cashier_id", "left").join(members, "member_id", "left")
            .select("till_receipt_id", *VERSION, "sold", "due", "received", "store_name", "tax_no", "cashier_name",
                    "member_name", "card_no", "card_type_name",
                    decode(flag(F.col("is_signed") == 1), {1: "signed", 0: "unsigned"}).alias("sign_label"),
                    decode(F.coalesce("delivery_status", F.lit(0)), DELIVERY_LABELS).alias("delivery_label")))


def prescription_orders(src: Tables, since: Column | str | None = None, until: Column | str | None = None,
                        masters: dict[str, DataFrame] | None = None) -> DataFrame:
    """Versions of prescription orders with the clerk's and the customer's name."""
    masters = masters or latest_masters(src)
    clerks = masters["dim_staff"].select(F.col("staff_id").alias("clerk_id"), F.col("staff_name").alias("clerk_name"))
    customers = newest_per_key(src.customer_versions, "customer_id").select("customer_id", "customer_name")
    orders = _versions(src, "prescriptions", since, until).select(
        F.col("record_id").alias("prescription_id"), *VERSION, "entered", "prescription_name", "status", "clerk_id", "customer_id")
    return orders.join(clerks, "clerk_id", "left").join(customers, "customer_id", "left").select(
        "prescription_id", *VERSION, "entered", "prescription_name",
        decode("status", {0: "void", 1: "confirmed", 2: "draft"}).alias("status_label"),
        "clerk_id", "clerk_name", "customer_id", "customer_name")


def outlet_map(src: Tables, brand: str) -> DataFrame:
    """Active pharmacies and institutions with coordinates and a display rank: pharmacies
    with ``brand`` in their name come first, then other pharmacies, then institutions by
    type. Outlets of one name at one place are one outlet, that with the smallest id."""
    active = src.outlets.filter(F.col("status") == "1")
    place = ["province", "city", "latitude", "longitude", "outlet_name"]
    known = F.col("outlet_name").isNotNull() & F.col("latitude").isNotNull() & F.col("longitude").isNotNull()
    first = active.withColumn("_unplaced", F.when(~known, F.col("outlet_id"))).groupBy("kind", *place, "_unplaced").agg(
        F.min_by(F.struct("outlet_id", "address", "type_name"), "outlet_id").alias("_o")).select("kind", *place, "_o.*")
    pharmacy, own = F.col("kind") == "pharmacy", F.coalesce(F.contains("outlet_name", F.lit(brand)), F.lit(False))
    listed = F.array_position(F.lit(list(OUTLET_TYPES)), F.coalesce("type_name", F.lit("")))
    label = F.when(pharmacy & own, brand).when(pharmacy, "pharmacy").when(listed > 0, F.col("type_name")).otherwise("other")
    rank = F.when(pharmacy & own, 1).when(pharmacy, 2).when(listed > 0, listed + 2).otherwise(len(OUTLET_TYPES) + 3)
    return first.select("outlet_id", *place, "address", label.alias("outlet_type"), rank.cast("int").alias("display_rank"))
