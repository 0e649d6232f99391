"""Type-2 dimensions described by a specification, built whole or kept up to date.

A specification names the source history, the key, how versions become validity intervals,
the attributes, and the columns looked up in other tables. A stored dimension is refreshed by
key: only keys whose rows really differ are written, in the buckets that hold them.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dispensa.operators.maintenance import PartitionedTable
from dispensa.sources.tables import VERSION_KEYS, Tables

INTERVAL = ["version", "valid_from", "valid_to"]


@dataclass(frozen=True)
class Lookup:
    """Columns taken from another table, by the attribute ``by`` that both sides have; that
    table holds each value once. A missing value or row shows ``default``."""

    by: str
    table: Callable[[Tables], DataFrame]
    columns: tuple[str, ...]
    default: str | None = None


@dataclass(frozen=True)
class Dimension:
    """``versions`` turns a history into numbered versions with validity (``scd2_closed``,
    ``scd2_open``); ``attributes`` maps output names to SQL expressions over the source row."""

    name: str
    source_table: str
    key: str
    versions: Callable[..., DataFrame]
    attributes: dict[str, str]
    lookups: tuple[Lookup, ...] = ()
    flags: tuple[str, ...] = ()

    @property
    def columns(self) -> list[str]:
        return [self.key, *INTERVAL, *self.flags, *self.attributes, *(c for look in self.lookups for c in look.columns)]

    def _looked_up(self, rows: DataFrame, src: Tables) -> DataFrame:
        for look in self.lookups:
            found = look.table(src).select(look.by, *look.columns)
            rows = rows.join(found, look.by, "left")
            if look.default is not None:
                rows = rows.withColumns({c: F.coalesce(c, F.lit(look.default)) for c in look.columns})
        return rows.select(*self.columns)

    def build(self, src: Tables, keys: DataFrame | None = None) -> DataFrame:
        """All versions of every key, or of ``keys`` only."""
        history = src.records(self.source_table)
        if keys is not None:
            history = history.join(keys.withColumnRenamed(self.key, "record_id"), "record_id", "left_semi")
        rows = self.versions(history, "record_id", VERSION_KEYS["change_log"])
        attributes = [F.expr(e).alias(name) for name, e in self.attributes.items()]
        return self._looked_up(rows.select(F.col("record_id").alias(self.key), *INTERVAL, *self.flags, *attributes), src)

    def _candidates(self, stored: DataFrame, src: Tables, since: Column) -> DataFrame:
        """Keys whose history was touched since, or that show a looked-up value of before."""
        touched = src.records(self.source_table).filter(F.col("updated_at") >= since).select(
            F.col("record_id").alias(self.key))
        if self.lookups:
            own = stored.select(self.key, *INTERVAL, *self.flags, *self.attributes)
            stale = self._looked_up(own, src).exceptAll(stored.select(*self.columns))
            touched = touched.unionByName(stale.select(self.key))
        return touched.distinct()

    def refresh(self, spark: SparkSession, path: str, src: Tables, tag: str | None = None, lookback_days: int = 60,
                buckets: int = 16) -> DataFrame:
        """Bring the dimension stored at ``path`` up to date and return it.

        The first refresh builds it whole. A later one rebuilds the keys touched since the
        last, less a lookback for rows loaded late, and keys whose looked-up values changed; of
        these it writes the ones whose rows differ. Nothing is written when none do. ``tag``
        names a scheduled run, which is skipped once it has finished.
        """
        table = PartitionedTable(spark, path, "bucket")
        if tag is not None and table.finished(tag):
            return table.read().select(*self.columns)
        bucket = F.pmod(F.xxhash64(self.key), F.lit(buckets)).cast("int")
        mark = src.records(self.source_table).agg(F.max("updated_at")).first()[0]
        mark = None if mark is None else mark.isoformat(sep=" ")
        last = table.last_mark() if table.exists() else None
        if last is None:
            return table.replace(self.build(src).withColumn("bucket", bucket), None, tag or "load-000001", mark).select(*self.columns)

        stored = table.read().select(*self.columns)
        since = F.lit(last).cast("timestamp_ntz") - F.expr(f"INTERVAL {lookback_days} DAYS")
        keys = self._candidates(stored, src, since)
        fresh, old = self.build(src, keys), stored.join(keys, self.key, "left_semi")
        differ = fresh.exceptAll(old).select(self.key).unionByName(old.exceptAll(fresh).select(self.key)).distinct()
        if differ.isEmpty():
            return stored
        changed = fresh.join(differ, self.key, "left_semi").withColumn("bucket", bucket)
        return table.upsert(changed, differ, self.key, tag or table.next_tag("load"), max(mark or last, last)).select(*self.columns)
