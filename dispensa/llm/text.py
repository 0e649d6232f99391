"""Text conventions that the operators share, and the folder they write to."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dispensa.session import new_run_folder

# White space between words: space and the five ASCII control characters after it in use.
BLANKS = " \t\n\x0b\f\r"
BLANK_RUN = r"[\x20\x09-\x0D]+"


def ascii_lower(text: Column) -> Column:
    """``text`` with A-Z lower-cased and every other character kept.

    Plain ASCII takes ``lower``, which is many times faster than a table of characters.
    """
    return F.when(F.length(text) == F.octet_length(text), F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase))


def words(text: Column) -> Column:
    """Array of the runs of non-blank characters; empty for null text."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), BLANK_RUN), "")


def lines(text: Column) -> Column:
    """Array of the lines between ``\\n``; null text is one empty line."""
    return F.split(F.coalesce(text, F.lit("")), "\n")


class Scratch:
    """Tables of one run, written to the cluster's shared folder.

    Writing a table and reading it back cuts the lineage: a lost executor costs one
    stage, not the whole job, and Spark plans the next joins by the table's true size.
    """

    def __init__(self, spark: SparkSession, name: str):
        self.spark = spark
        self.folder = new_run_folder(spark, name)
        self._count = 0

    def path(self, name: str) -> str:
        self._count += 1
        return f"{self.folder}/{self._count:03d}-{name}"

    def keep(self, df: DataFrame, name: str) -> DataFrame:
        path = self.path(name)
        # Small row groups let a few large files be read by many tasks.
        df.write.option("parquet.block.size", 16 << 20).parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)
