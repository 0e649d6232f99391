"""Closed-form column functions against brute-force Python on random inputs (seeded),
evaluated in one Spark job each."""

import datetime as dt
import random
from decimal import ROUND_HALF_UP, Decimal

from pyspark.sql import functions as F

from dispensa.functions.columns import decimal_ratio
from dispensa.functions.worktime import office_minutes, warehouse_minutes


def _warehouse_slow(s, e):
    if s is None or e is None or e <= s:
        return 0
    if s.date() == e.date():
        lo = max(s, dt.datetime.combine(s.date(), dt.time(8)))
        hi = min(e, dt.datetime.combine(s.date(), dt.time(21, 59, 59)))
        return max(int((hi - lo).total_seconds() // 60), 0)
    first_lo = max(s, dt.datetime.combine(s.date(), dt.time(8)))
    first = max(int((dt.datetime.combine(s.date(), dt.time(21, 59, 59)) - first_lo).total_seconds() // 60), 0)
    last_hi = min(e, dt.datetime.combine(e.date(), dt.time(21, 59, 59)))
    last = max(int((last_hi - dt.datetime.combine(e.date(), dt.time(8))).total_seconds() // 60), 0)
    return first + last + 840 * ((e.date() - s.date()).days - 1)


def _office_slow(s, e):
    if e <= s:
        return 0
    total, day = 0, s.date()
    while day <= e.date():
        if day.weekday() < 5:
            lo = max(s, dt.datetime.combine(day, dt.time(8)))
            hi = min(e, dt.datetime.combine(day, dt.time(20)))
            total += max(int((hi - lo).total_seconds() // 60), 0)
        day += dt.timedelta(days=1)
    return total


def _random_intervals(n, seed):
    rng = random.Random(seed)
    base = dt.datetime(2024, 1, 1)
    rows = []
    for _ in range(n):
        s = base + dt.timedelta(seconds=rng.randrange(0, 400 * 86400), microseconds=rng.randrange(0, 10 ** 6))
        e = s + dt.timedelta(seconds=rng.randrange(-86400, 20 * 86400), microseconds=rng.randrange(0, 10 ** 6))
        rows.append((s, e))
    return rows


def test_working_minutes_match_minute_by_minute_sums(spark):
    rows = _random_intervals(400, 7)
    df = spark.createDataFrame(rows, "s timestamp_ntz, e timestamp_ntz")
    got = df.select("s", "e", warehouse_minutes("s", "e").alias("w"), office_minutes("s", "e").alias("o")).collect()
    for r in got:
        assert r.w == _warehouse_slow(r.s, r.e), (r.s, r.e)
        assert r.o == _office_slow(r.s, r.e), (r.s, r.e)


def test_decimal_ratio_is_correctly_rounded(spark):
    rng = random.Random(11)
    rows = []
    for _ in range(400):
        a = Decimal(rng.randrange(-10 ** 10, 10 ** 10)) / Decimal(10 ** 4)
        b = Decimal(rng.randrange(1, 10 ** 9)) / Decimal(10 ** 4) * rng.choice([1, -1])
        rows.append((a, b))
    rows += [(Decimal("1"), Decimal("8")), (Decimal("-1"), Decimal("8")), (Decimal("39955.6299"), Decimal("158711.633"))]
    df = spark.createDataFrame(rows, "a decimal(18,4), b decimal(18,4)")
    got = df.select("a", "b", decimal_ratio(F.col("a"), F.col("b"), 4, 20).alias("r")).collect()
    for r in got:
        exact = (abs(r.a) / abs(r.b)).quantize(Decimal("0.0001"), rounding=ROUND_HALF_UP)
        if (r.a < 0) != (r.b < 0):
            exact = -exact
        assert r.r == exact, (r.a, r.b, r.r, exact)
