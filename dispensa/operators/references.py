"""References between keyed histories: which are empty, unknown, deleted or matched.

All tables are stacked into one list of present keys with the references each holds, so
every history is read once and all relations are settled by one join, however many there are.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dispensa.operators.history import newest_per_key

_TARGET = ["parent", "reference"]


@dataclass(frozen=True)
class Relation:
    """``child.column`` holds keys of ``parent``."""

    child: str
    column: str
    parent: str

    @property
    def name(self) -> str:
        return f"{self.child}.{self.column}"


def present_keys(history: DataFrame, key: str, relations: Sequence[Relation], table: str | None = None) -> DataFrame:
    """The newest row of each key: ``table``, ``key``, ``is_active`` and its ``refs``.

    ``table`` names the history; without it, the column ``source_table`` tells the tables of
    one shared history apart.
    """
    newest = newest_per_key(history, key if table else ["source_table", key])
    name = F.lit(table) if table else F.col("source_table")
    # a key is only looked up in its own table, so each row carries just its table's references
    refs = [F.when(name == r.child, F.struct(F.lit(r.name).alias("relation"), F.lit(r.parent).alias("parent"),
                                             F.col(r.column).alias("reference")))
            for r in relations if table in (None, r.child)]
    empty = F.expr("CAST(array() AS array<struct<relation string, parent string, reference bigint>>)")
    return newest.select(name.alias("table"), F.col(key).alias("key"), "is_active",
                         (F.array_compact(F.array(*refs)) if refs else empty).alias("refs"))


def references(keys: DataFrame) -> DataFrame:
    """One row per reference that a present, active row holds, empty ones included."""
    return keys.filter("is_active = 1").select("key", F.explode("refs").alias("r")).select("r.relation", "key", *[f"r.{c}" for c in _TARGET])


def referenced(keys: DataFrame) -> DataFrame:
    """Every distinct reference with its number of uses and its ``state``.

    Uses are counted before the join, so a parent that most rows point to, or a column that is
    mostly empty, is one row there.
    """
    used = references(keys).groupBy("relation", *_TARGET).agg(F.count("*").alias("uses"))
    parents = keys.select(F.col("table").alias("parent"), F.col("key").alias("reference"), "is_active")
    state = (F.when(F.col("reference").isNull(), "empty").when(F.col("is_active").isNull(), "unknown")
             .when(F.col("is_active") == 0, "deleted").otherwise("matched"))
    return used.join(parents, _TARGET, "left").select("relation", *_TARGET, "uses", state.alias("state"))


def summary(states: DataFrame, relations: Sequence[Relation]) -> DataFrame:
    """Checked references per relation and how many are in each state; one row per relation,
    also for those that no row uses."""
    count = lambda s: F.sum(F.when(F.col("state") == s, F.col("uses")).otherwise(0)).cast("long").alias(s)
    every = states.sparkSession.range(1).select(
        F.explode(F.array(*[F.lit(r.name) for r in relations])).alias("relation"), F.lit(0).cast("long").alias("uses"), F.lit("matched").alias("state"))
    return states.select("relation", "uses", "state").unionByName(every).groupBy("relation").agg(
        F.sum("uses").cast("long").alias("checked"), *[count(s) for s in ("matched", "empty", "unknown", "deleted")])


def broken(keys: DataFrame, states: DataFrame) -> DataFrame:
    """The single references to unknown or deleted rows: relation, key of the row that holds
    it, the reference and the reason."""
    bad = states.filter(F.col("state").isin("unknown", "deleted")).select("relation", "reference", F.col("state").alias("reason"))
    return references(keys).join(bad, ["relation", "reference"]).select("relation", "key", "reference", "reason")
