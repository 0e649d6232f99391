"""Points in intervals against a plain comparison of all pairs."""

import datetime as dt
import random

from dispensa.operators.history import range_join

ORIGIN = dt.datetime(1969, 11, 20)


def found(spark, points, intervals):
    p = spark.createDataFrame(points, "k long, at timestamp_ntz, point long")
    i = spark.createDataFrame(intervals, "k long, starts timestamp_ntz, ends timestamp_ntz, span long")
    return sorted(map(tuple, range_join(p, i, "k", "at").select("point", "span").collect()))


def test_long_short_open_and_odd_intervals(spark):
    rng = random.Random(5)
    hours = lambda most: dt.timedelta(hours=rng.randrange(most))
    points = [(rng.randrange(3), ORIGIN + hours(3000), n) for n in range(400)] + [(None, ORIGIN, 400), (1, None, 401)]
    intervals = [(rng.randrange(3), s := ORIGIN + hours(3000), s + hours(rng.choice([1, 30, 100, 2000])), n) for n in range(300)]
    intervals += [(0, points[0][1], points[0][1], 300), (1, ORIGIN, dt.datetime(9999, 12, 31), 301), (2, ORIGIN + hours(99), ORIGIN - hours(99), 302),
                  (None, ORIGIN, ORIGIN, 303), (1, None, ORIGIN, 304), (1, ORIGIN, None, 305)]
    want = [(p, i) for k, at, p in points for key, s, e, i in intervals if None not in (k, at, s, e) and k == key and s <= at <= e]
    assert found(spark, points, intervals) == sorted(want)
    assert found(spark, points, []) == found(spark, [], intervals) == []


def test_one_key_with_many_intervals(spark):
    day = lambda n: ORIGIN + dt.timedelta(days=n)
    points = [(1, day(n) + dt.timedelta(hours=1), n) for n in range(10_000)]
    intervals = [(1, day(n), day(n + 1), n) for n in range(10_000)]
    assert found(spark, points, intervals) == [(n, n) for n in range(10_000)]
