"""Line deduplication against an index of line hashes kept in levelled sorted runs.

The index remembers, for every line seen so far, the smallest document id that holds it.
A new batch of documents is compared with all runs by merge joins on the hash; lines that
no run knows become a new run. When a level has collected several runs they are merged
into one run of the next level, so a batch never meets more than a few runs per level.
Runs are bucketed and sorted by hash, one file a bucket: neither a look-up nor a merge moves
them again.

Batches are taken in ascending order of id, so the first document to hold a line is the
one with the smallest id.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dispensa.llm.text import BLANKS, Scratch, ascii_lower, lines

MIN_LENGTH = 10
_HASH = ["h1", "h2"]
# Documents without an id count as one document after all others.
_LAST = (1 << 63) - 1


class LineIndex:
    """The runs of one corpus. ``fan_out`` runs of a level make one run of the next."""

    def __init__(self, spark: SparkSession, scratch: Scratch, fan_out: int = 2, buckets: int | None = None):
        self.spark, self.scratch, self.fan_out = spark, scratch, fan_out
        self.buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
        self.levels: list[list[str]] = [[]]

    def runs(self) -> list[DataFrame]:
        return [self.spark.table(name) for level in self.levels for name in level]

    def _write(self, entries: DataFrame) -> str:
        name = f"line_run_{uuid.uuid4().hex}"
        entries.write.format("parquet").option("path", self.scratch.path(name)) \
            .bucketBy(self.buckets, *_HASH).sortBy(*_HASH).saveAsTable(name)
        return name

    def _merge(self, names: list[str]) -> str:
        """One run of several, bucket by bucket. A line is in one run only, so a full join on the
        hash is their union; unlike a union, it keeps the rows of a bucket in one task."""
        runs = [self.spark.table(name).withColumnRenamed("owner", f"run_{i}") for i, name in enumerate(names)]
        merged = reduce(lambda a, b: a.join(b.hint("merge"), _HASH, "full"), runs)
        return self._write(merged.select(*_HASH, F.coalesce(*[f"run_{i}" for i in range(len(runs))]).alias("owner")))

    def _forget(self, level: list[str]) -> None:
        """Take runs out of the catalog; their files stay until the folder of this use goes."""
        for name in level:
            self.spark.sql(f"DROP TABLE {name}")
        level.clear()

    def close(self) -> None:
        for level in self.levels:
            self._forget(level)

    def owners(self, seen: DataFrame) -> DataFrame:
        """``seen`` (hash, ``first`` and ``last`` id in the batch) with ``known``, the id
        that an earlier batch recorded, or null."""
        found = seen
        for i, run in enumerate(self.runs()):
            found = found.join(run.select(*_HASH, F.col("owner").alias(f"run_{i}")).hint("merge"), _HASH, "left")
        runs = [F.col(c) for c in found.columns if c.startswith("run_")]
        known = reduce(lambda a, b: F.coalesce(a, b), runs, F.lit(None).cast("long"))
        return found.select(*_HASH, "first", "last", known.alias("known"))

    def add(self, entries: DataFrame) -> None:
        """Record lines that no run knows, then merge the levels that are full."""
        self.levels[0].append(self._write(entries.repartition(self.buckets, *_HASH)))
        for k, level in enumerate(self.levels):
            if len(level) < self.fan_out:
                break
            if k + 1 == len(self.levels):
                self.levels.append([])
            self.levels[k + 1].append(self._merge(level))
            self._forget(level)


def _keyed_lines(docs: DataFrame, row_id: str, text: str, min_length: int) -> DataFrame:
    """Lines long enough to compare: document, text hash, position and the key's hash."""
    key = F.btrim(F.col("line"), F.lit(BLANKS))
    rows = docs.select(F.coalesce(F.col(row_id), F.lit(_LAST)).alias("doc"), F.xxhash64(text).alias("body"),
                       F.posexplode(lines(F.col(text))).alias("at", "line"))
    return rows.select("doc", "body", "at", ascii_lower(key).alias("key")).where(F.length("key") >= min_length).select(
        "doc", "body", "at", F.xxhash64("key").alias("h1"), F.xxhash64(F.lit(1), "key").alias("h2"))


def _without(rows: Column, dropped: Column) -> Column:
    """``rows`` without the elements at the ascending positions ``dropped``."""
    starts = F.concat(F.array(F.lit(0)), F.transform(dropped, lambda p: p + 1))
    stops = F.concat(dropped, F.array(F.size(rows)))
    return F.flatten(F.zip_with(starts, stops, lambda a, b: F.slice(rows, a + 1, b - a)))


def _clean_batch(docs: DataFrame, index: LineIndex, row_id: str, text: str, min_length: int, last: bool) -> DataFrame:
    keyed = _keyed_lines(docs, row_id, text, min_length)
    seen = keyed.groupBy(*_HASH).agg(F.min("doc").alias("first"), F.max("doc").alias("last"))
    owned = index.scratch.keep(index.owners(seen), "owned")
    if not last:  # no batch would read its run
        index.add(owned.where("known IS NULL").select(*_HASH, F.col("first").alias("owner")))
    shared = owned.where("known IS NOT NULL OR first < last").select(
        *_HASH, F.coalesce("known", "first").alias("owner"))
    dropped = keyed.join(shared, _HASH).where("doc <> owner").groupBy("doc", "body").agg(
        F.sort_array(F.collect_set("at")).alias("dropped"))
    columns = [F.col(f"`{c}`") for c in docs.columns if c not in ("kept_text", "n_lines", "n_dropped")]
    rows = docs.select(F.struct(*columns).alias("row"), F.coalesce(F.col(row_id), F.lit(_LAST)).alias("doc"),
                       F.xxhash64(text).alias("body"), F.col(text).alias("text"))
    joined = rows.join(dropped, ["doc", "body"], "left").select(
        "row", lines(F.col("text")).alias("lines"), "dropped")
    kept = F.when(F.col("dropped").isNull(), F.col("lines")).otherwise(_without(F.col("lines"), F.col("dropped")))
    return joined.select(
        "row.*", F.array_join(kept, "\n").alias("kept_text"), F.size("lines").cast("long").alias("n_lines"),
        F.coalesce(F.size("dropped"), F.lit(0)).cast("long").alias("n_dropped"))


def drop_repeated_lines(docs: DataFrame, row_id: str = "doc_id", text: str = "text", batches: int = 4,
                        min_length: int = MIN_LENGTH) -> DataFrame:
    """``docs`` with ``kept_text``, ``n_lines`` before dropping and ``n_dropped`` (replacing such columns).

    Lines equal but for case (A-Z) and surrounding blanks, with at least ``min_length``
    characters, stay only in the document with the smallest id that holds one. Within that
    document, repeated lines stay. Null and empty texts are one empty line. Rows that
    share an id are one document; documents without an id are one, after all others.
    """
    spark = docs.sparkSession
    index = LineIndex(spark, Scratch(spark, "line_dedup"))
    cuts = docs.where(F.col(row_id).isNotNull()).approxQuantile(row_id, [k / batches for k in range(1, batches)], 0.01)
    cuts = sorted({int(c) for c in cuts})
    ident, cleaned = F.col(row_id), []
    for low, high in zip([None, *cuts], [*cuts, None]):
        batch = docs if low is None else docs.where((ident > low) | ident.isNull())
        if high is not None:
            batch = batch.where(ident <= high)
        cleaned.append(_clean_batch(batch, index, row_id, text, min_length, last=high is None))
    index.close()
    return reduce(DataFrame.unionByName, cleaned)


KEPT_LINES_SQL = """
WITH split AS (
    SELECT doc_id, unnest(string_split(coalesce(text, ''), chr(10))) AS line,
           generate_subscripts(string_split(coalesce(text, ''), chr(10)), 1) AS pos
    FROM documents
), keyed AS (
    SELECT doc_id, pos, line, translate(trim(line, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)),
                                       'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS key
    FROM split
), owned AS (
    SELECT *, length(key) >= 10 AND doc_id <> min(doc_id) OVER (PARTITION BY key) AS dropped
    FROM keyed
)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (dropped) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY pos) FILTER (NOT dropped), '')) AS kept_sha256
FROM owned
GROUP BY doc_id
"""
