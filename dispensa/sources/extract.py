"""Readers for sources outside the Parquet history tables: a relational database
over JDBC and CSV files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def jdbc_extract(spark: SparkSession, url: str, query: str, properties: dict[str, str] | None = None,
                 partition_column: str | None = None, lower: int | None = None, upper: int | None = None,
                 partitions: int = 1, fetch_size: int = 10_000) -> DataFrame:
    """Read a table or a pushed-down query from a relational source.

    ``query`` may be a table name or a ``SELECT``; a select is wrapped as a derived
    table so the database evaluates it. With ``partition_column`` and its bounds the
    read is split into ``partitions`` range queries run by parallel tasks. Decimal
    columns keep the precision the driver reports.
    """
    table = query if not query.lstrip().lower().startswith("select") else f"({query}) extract_source"
    reader = (spark.read.format("jdbc").option("url", url).option("dbtable", table)
              .option("fetchsize", str(fetch_size)))
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    if partition_column is not None:
        reader = (reader.option("partitionColumn", partition_column).option("lowerBound", str(lower))
                  .option("upperBound", str(upper)).option("numPartitions", str(partitions)))
    return reader.load()


# Columns of the monthly store turnover file.
STORE_TURNOVER_SCHEMA = T.StructType([
    T.StructField("month", T.StringType()),
    T.StructField("store_id", T.LongType()),
    T.StructField("store_type", T.StringType()),
    T.StructField("sales", T.DoubleType()),
    T.StructField("sold_qty", T.DoubleType()),
    T.StructField("opening_qty", T.DoubleType()),
    T.StructField("closing_qty", T.DoubleType()),
    T.StructField("mean_stock", T.DoubleType()),
    T.StructField("turnover", T.DoubleType()),
])


def csv_scan(spark: SparkSession, path: str, schema: T.StructType = STORE_TURNOVER_SCHEMA,
             month_column: str = "month", month_format: str = "yyyy-MM") -> DataFrame:
    """Read CSV files with a header under an explicit schema (no inference pass over
    the data) and parse the month column into the first day of that month; rows whose
    month does not parse are kept with a null month."""
    df = spark.read.option("header", "true").option("mode", "PERMISSIVE").schema(schema).csv(path)
    return df.withColumn(month_column, F.to_date(F.try_to_timestamp(F.col(month_column), F.lit(month_format))))
