"""Small hand-built cases for the boundaries and decisions of the operators.

All rows here are made up for the tests."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import Row
from pyspark.sql import functions as F

from dispensa.functions.columns import clean_numeric_id, decimal_ratio, exact_mean, row_fingerprint
from dispensa.functions.worktime import office_minutes, warehouse_minutes
from dispensa.operators.capture import snapshot_merge
from dispensa.operators.history import point_in_time_join, scd2_closed, validity_intervals
from dispensa.operators.maintenance import replace_window, upsert
from dispensa.plans import credit, order_to_cash
from dispensa.sources.tables import SCHEMAS, Tables

T0 = dt.datetime(2024, 1, 10, 9, 0)


def ts(text):
    return dt.datetime.fromisoformat(text)


def table(spark, name, rows):
    schema = SCHEMAS[name]
    full = [tuple(r.get(f.name) for f in schema.fields) for r in rows]
    return spark.createDataFrame(full, schema)


def audit(created, updated=None, active=1, row_hash="h"):
    return {"created_at": ts(created), "updated_at": ts(updated or created), "is_active": active, "row_hash": row_hash}


# --- change capture -----------------------------------------------------------------------

def test_snapshot_merge_keeps_retires_and_appends(spark):
    history = spark.createDataFrame(
        [(1, "a", T0, T0, 1), (2, "b", T0, T0, 1), (3, "c", T0, T0, 1)],
        "customer_id long, row_hash string, created_at timestamp_ntz, updated_at timestamp_ntz, is_active int")
    snapshot = spark.createDataFrame([(1, "a"), (2, "b2"), (4, "d")], "customer_id long, row_hash string")
    at = F.lit("2025-07-01 00:00:00").cast("timestamp_ntz")
    out = {(r.customer_id, r.row_hash): (r.is_active, r.updated_at)
           for r in snapshot_merge(history, snapshot, "customer_id", at).collect()}
    a = dt.datetime(2025, 7, 1)
    assert out[(1, "a")] == (1, T0)          # unchanged: kept
    assert out[(2, "b")] == (0, a)           # changed: retired ...
    assert out[(2, "b2")] == (1, a)          # ... and appended
    assert out[(3, "c")] == (0, a)           # missing: retired
    assert out[(4, "d")] == (1, a)           # new: appended


def test_scoped_merge_leaves_keys_outside_the_window(spark):
    history = spark.createDataFrame(
        [(1, "a", T0, T0, 1)],
        "customer_id long, row_hash string, created_at timestamp_ntz, updated_at timestamp_ntz, is_active int")
    snapshot = spark.createDataFrame([(9, "z")], "customer_id long, row_hash string")
    at = F.lit("2025-07-01 00:00:00").cast("timestamp_ntz")
    scope = (F.col("created_at") >= F.lit("2025-05-02").cast("timestamp_ntz")) | (F.col("_in_snapshot") == 1)
    out = snapshot_merge(history, snapshot, "customer_id", at, in_scope=scope).filter("customer_id = 1").first()
    assert out.is_active == 1


def test_fingerprint_separates_boundaries_and_nulls(spark):
    df = spark.createDataFrame([("ab", "c"), ("a", "bc"), (None, "x"), ("", "x"), ("ab", "c")], "p string, q string")
    fp = [r.f for r in df.select(row_fingerprint(["p", "q"]).alias("f")).collect()]
    assert fp[0] != fp[1] and fp[2] != fp[3] and fp[0] == fp[4]


# --- temporal dimensions ----------------------------------------------------------------

def test_scd2_closed_intervals_of_a_deleted_customer(spark):
    rows = [{"customer_id": 1, "customer_name": "x", "home_unit_id": 1, **audit("2024-01-10 10:00:00", "2024-03-01 08:00:00", 0, "v1")},
            {"customer_id": 1, "customer_name": "y", "home_unit_id": 1, **audit("2024-03-01 08:00:00", "2024-04-02 12:00:00", 0, "v2")}]
    d = scd2_closed(table(spark, "customer_versions", rows), "customer_id").orderBy("version").collect()
    assert [(r.valid_from, r.valid_to) for r in d] == [(dt.date(1970, 1, 1), dt.date(2024, 3, 1)),
                                                       (dt.date(2024, 3, 1), dt.date(2024, 4, 2))]
    assert all(r.is_current == 0 for r in d)


def test_point_in_time_join_takes_the_later_version_on_a_boundary(spark):
    rows = [{"customer_id": 1, "customer_name": "old", "home_unit_id": 1, **audit("2024-01-10 10:00:00", row_hash="a")},
            {"customer_id": 1, "customer_name": "new", "home_unit_id": 1, **audit("2024-03-01 08:00:00", row_hash="b")}]
    versions = validity_intervals(table(spark, "customer_versions", rows), "customer_id")
    facts = spark.createDataFrame([(1, ts("2024-03-01 08:00:00")), (1, ts("2023-01-01 00:00:00"))],
                                  "customer_id long, at timestamp_ntz")
    got = {r.at: r.customer_name for r in point_in_time_join(facts, versions, "customer_id", "at", ["customer_name"])
           .collect()}
    assert got[ts("2024-03-01 08:00:00")] == "new"
    assert got[ts("2023-01-01 00:00:00")] == "old"


# --- working time ---------------------------------------------------------------------

def test_warehouse_and_office_minutes(spark):
    df = spark.createDataFrame([
        (ts("2024-05-06 21:00:00"), ts("2024-05-07 09:00:00")),
        (ts("2024-05-06 07:00:00"), ts("2024-05-08 23:00:00")),
        (ts("2024-05-10 19:00:00"), ts("2024-05-13 09:00:00")),   # Friday to Monday
        (ts("2024-05-10 19:00:00"), ts("2024-05-10 18:00:00"))],  # reversed
        "s timestamp_ntz, e timestamp_ntz")
    r = df.select(warehouse_minutes("s", "e").alias("w"), office_minutes("s", "e").alias("o")).collect()
    assert [x.w for x in r[:2]] == [119, 2518]
    assert r[2].o == 120
    assert (r[3].w, r[3].o) == (0, 0)


# --- windows and aggregates -------------------------------------------------------------


def test_exact_percentiles(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (10.0,)], "x double")
    p = df.agg(F.percentile("x", [0.5, 0.95]).alias("p")).first().p
    assert p[0] == 2.5 and abs(p[1] - 8.95) < 1e-9


def test_exact_rounding_of_means_and_ratios(spark):
    df = spark.createDataFrame([(Decimal("39955.6299"), Decimal("158711.633"), 2125, 1),
                                (Decimal("-1"), Decimal("8"), 2126, 1)], "a decimal(18,4), b decimal(18,4), m long, g int")
    r = df.select(decimal_ratio("a", "b").alias("r"), decimal_ratio("a", "b", 2, 10).alias("r2")).collect()
    assert r[0].r == Decimal("0.2517")
    assert r[1].r2 == Decimal("-0.13")       # -0.125 rounds away from zero
    mean = df.groupBy("g").agg(exact_mean("m", 2, 60).alias("h")).first().h
    assert mean == 35.43                      # (2125 + 2126) / 2 / 60 = 35.425 exactly


def test_clean_numeric_id(spark):
    df = spark.createDataFrame([("\r12\n", 5), (" 12", 5), (None, 5), ("abc", 5), ("-7\t", 5)],
                               "t string, task long")
    got = [r.i for r in df.select(clean_numeric_id("t", "task").alias("i")).collect()]
    assert got == [12, None, 5, None, -7]


# --- keyed tables -------------------------------------------------------------------------

def test_upsert_is_idempotent_and_replace_window_empties_vanished_days(spark):
    target = spark.createDataFrame([(1, "a"), (2, "b")], "k long, v string")
    changes = spark.createDataFrame([(2, "B"), (3, "c")], "k long, v string")
    once = upsert(target, changes, "k")
    twice = upsert(once, changes, "k")
    assert sorted(once.collect()) == sorted(twice.collect()) == [Row(k=1, v="a"), Row(k=2, v="B"), Row(k=3, v="c")]
    days = spark.createDataFrame([(dt.date(2025, 11, 1), 1), (dt.date(2025, 11, 5), 2)], "stat_date date, n long")
    fresh = spark.createDataFrame([(dt.date(2025, 11, 6), 3)], "stat_date date, n long")
    out = replace_window(days, fresh, "stat_date", F.lit("2025-11-02").cast("date"),
                         F.lit("2026-01-01").cast("date")).collect()
    assert sorted(r.stat_date for r in out) == [dt.date(2025, 11, 1), dt.date(2025, 11, 6)]


# --- order to cash ----------------------------------------------------------------------

def _wholesale(spark, lines, settlements=(), receipts=(), orders=None, quotas=()):
    orders = orders or [{"order_id": 10, "unit_id": 1, "customer_id": 100, "clerk_id": 1, "created": ts("2024-01-02 10:00:00"),
                         "confirmed": ts("2024-01-02 11:00:00"), "status": 1, "sale_type": 1, "sale_mode": 1,
                         "credit_status": 3, "source": 1, "storage_id": 1, **audit("2024-01-02 10:00:00")}]
    return Tables.of(order_versions=table(spark, "order_versions", orders),
                     order_line_versions=table(spark, "order_line_versions", lines),
                     settlement_lines=table(spark, "settlement_lines", list(settlements)),
                     receipt_lines=table(spark, "receipt_lines", list(receipts)),
                     product_versions=table(spark, "product_versions", []),
                     quota_terms=table(spark, "quota_terms", list(quotas)))


def _line(line_id, qty, price="1", order_id=10, product_id=7):
    return {"line_id": line_id, "order_id": order_id, "product_id": product_id, "quantity": Decimal(qty),
            "unit_price": Decimal(price), "settle_flag": 0, "tender_won": 0, **audit("2024-01-02 10:00:00")}


def _settlement(sid, line_id, amount):
    return {"settlement_line_id": sid, "settlement_id": sid, "sales_line_id": line_id, "product_id": 7,
            "quantity": Decimal("1"), "amount": Decimal(amount), "net_amount": Decimal(amount), "collect_flag": 0,
            "settle_status": 1, "settle_confirmed": ts("2024-01-05 10:00:00"), "clerk_id": 1,
            **audit("2024-01-05 10:00:00")}


def test_receivable_lines_partial_and_negative_settlement(spark):
    src = _wholesale(spark, [_line(1, "100"), _line(2, "-50")],
                     [_settlement(11, 1, "60"), _settlement(12, 2, "-50")])
    got = {r.line_id: r for r in order_to_cash.receivable_lines(src).collect()}
    assert got[1].is_settled == 0 and got[1].settled_amount == 0 and got[1].settled_at is None
    assert got[2].is_settled == 1 and got[2].settled_amount == Decimal("-50")


def test_quota_lines_within_over_and_zero_quota(spark):
    quota = {"agreement_id": 5, "unit_id": 1, "product_id": 7, "starts": ts("2024-01-01 00:00:00"),
             "ends": ts("2024-12-31 23:59:59"), "control_type": 2, "fixed_days": 30, "months": 1, "cutoff_day": 5,
             "updated_at": T0, "is_active": 1}
    orders = [{"order_id": o, "unit_id": 1, "customer_id": c, "clerk_id": 1, "created": ts(f"2024-01-0{o - 9} 10:00:00"),
               "status": 1, "sale_type": 1, "sale_mode": 1, "credit_status": 3, "source": 1, "storage_id": 1,
               **audit("2024-01-01 10:00:00")} for o, c in [(10, 100), (11, 100), (12, 200)]]
    lines = [_line(1, "10", order_id=10), _line(2, "1", order_id=11), _line(3, "1", order_id=12)]
    src = _wholesale(spark, lines, orders=orders, quotas=[
        {**quota, "customer_id": 100, "quota": Decimal("10")}, {**quota, "customer_id": 200, "quota": Decimal("0")}])
    got = {r.line_id: (r.cumulative_qty, r.quota_status) for r in order_to_cash.quota_lines(src).collect()}
    assert got[1] == (Decimal("10"), "within")
    assert got[2] == (Decimal("11"), "over")
    assert got[3][1] == "within"


def test_aging_bands_of_a_late_part_payment(spark):
    receipt = {"receipt_line_id": 21, "receipt_id": 21, "settlement_line_id": 11, "amount": Decimal("40"),
               "applied": ts("2025-02-05 10:00:00"), "method": 1, "receipt_status": 1, "is_insurance": 0,
               **audit("2025-02-05 10:00:00")}
    src = _wholesale(spark, [_line(1, "100")], [_settlement(11, 1, "100")], [receipt])
    rows = {r.stat_date: r for r in credit.receivable_aging_daily(src).collect()}
    pay_day = rows[dt.date(2025, 2, 5)]           # 400 days after the sale
    assert pay_day.balance == Decimal("60")
    assert (pay_day.band_1, pay_day.band_2) == (Decimal("-40"), Decimal("100"))
    assert rows[dt.date(2024, 1, 2)].open_orders == 1 and pay_day.open_orders == 1


def test_reserve_of_one_hundred_in_each_band(spark):
    df = spark.createDataFrame([tuple(Decimal("100") for _ in range(6))],
                               ", ".join(f"b{i} decimal(28,4)" for i in range(6)))
    got = df.select(credit.reserve([F.col(f"b{i}") for i in range(6)]).alias("r")).first().r
    assert got == Decimal("255")


def test_open_credit_bills_replace_consignment_and_drop_waived(spark):
    orders = [{"order_id": o, "unit_id": 1, "customer_id": 100, "clerk_id": 1, "created": ts("2024-01-02 10:00:00"),
               "status": 1, "sale_type": 1, "sale_mode": mode, "credit_status": 3, "source": 1, "storage_id": 1,
               **audit("2024-01-02 10:00:00")} for o, mode in [(10, 1), (11, 3), (12, 3)]]
    lines = [_line(1, "100", order_id=10), _line(2, "80", order_id=11), _line(3, "50", order_id=12)]
    src = _wholesale(spark, lines, [_settlement(11, 2, "80")], orders=orders)
    src._frames["credit_bills"] = table(spark, "credit_bills", [
        {"bill_id": o, "kind": "order", "order_id": o, "unit_id": 1, "customer_id": 100, "billed": ts("2024-01-02 10:00:00"),
         "amount": Decimal(owed), "is_active": 1} for o, owed in [(10, "100"), (11, "80"), (12, "50")]])
    for expires, order_bill in [("2025-12-31 00:00:00", {("order", 10): Decimal("100")}), ("2030-01-01 00:00:00", {})]:
        src._frames["change_log"] = table(spark, "change_log", [
            {"record_id": 1, "source_table": "credit_waivers", "kind": "order", "order_id": 10, "status": 2,
             "expires": ts(expires), **audit("2024-01-03 10:00:00")}])
        got = {(r.kind, r.source_id): r.bill_amount for r in credit.open_credit_bills(src).collect()}
        assert got == {("settlement_line", 11): Decimal("80"), ("order", 12): Decimal("0"), **order_bill}


def test_product_class_levels_join_on_strict_overlap(spark):
    from dispensa.plans.dimensions import dim_product_class

    schema = "class_id long, parent_id long, class_name string, valid_from date, valid_to date"
    d = dt.date
    leaf = spark.createDataFrame([(1, 10, "leaf", d(2024, 1, 1), d(2024, 6, 1)),
                                  (2, 20, "lonely", d(2024, 1, 1), d(2024, 2, 1))], schema)
    middle = spark.createDataFrame([(10, 100, "mid old", d(1970, 1, 1), d(2024, 3, 1)),
                                    (10, 100, "mid new", d(2024, 3, 1), d(9999, 12, 31)),
                                    (20, 100, "touching", d(2024, 2, 1), d(9999, 12, 31))], schema)
    top = spark.createDataFrame([(100, None, "top", d(2024, 4, 1), d(9999, 12, 31))], schema)
    got = sorted((r.leaf_id, r.middle_name, r.top_name, r.valid_from, r.valid_to)
                 for r in dim_product_class(leaf, middle, top).collect())
    assert got == [(1, "mid new", "top", d(2024, 1, 1), d(2024, 6, 1)),     # leaf interval kept
                   (1, "mid old", None, d(2024, 1, 1), d(2024, 6, 1)),      # top starts after the old middle ends
                   (2, None, None, d(2024, 1, 1), d(2024, 2, 1))]           # merely touching is no overlap
