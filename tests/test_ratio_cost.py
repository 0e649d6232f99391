"""An exact ratio is divided once per row, wherever it is used."""

from pyspark.sql import functions as F

from dispensa.functions.columns import decimal_ratio


def test_a_ratio_needs_one_rounded_division(spark):
    rows = spark.createDataFrame([("0.25174985", "1"), ("-1", "3"), ("99999999.99", "0.01"), ("5", "0")], "a string, b string").select(
        *[F.col(c).cast("decimal(20,8)").alias(c) for c in ("a", "b")])
    ratios = rows.select(F.when(F.col("b") > 0, decimal_ratio("a", "b", 4, 20, 8)).alias("ratio"))
    plan = ratios._jdf.queryExecution().optimizedPlan().toString().lower()
    assert plan.count("floor(") == 1
    assert [r and str(r) for (r,) in ratios.collect()] == ["0.2517", "-0.3333", "9999999999.0000", None]
