"""Keyed tables on plain Parquet: upsert, delete propagation, incremental loads and
window replacement.

Parquet has no MERGE and a folder must not be overwritten while it is read. Three
shapes cover the jobs:

- :class:`VersionedTable` writes every change of a small table as a new numbered
  version folder. Spark's committer writes ``_SUCCESS`` only after the whole job has
  committed, and readers take the newest version that has it, so a job stopped
  half-way leaves an incomplete folder that nobody reads.
- :class:`PartitionedTable` keeps a large table partitioned (by month) and writes only
  the partitions a change touches, switching to all of them at once.
- :class:`TableSet` publishes many tables of one load together.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from dispensa.operators.history import newest_per_key

# Folder name that Spark gives the partition of rows without a partition value.
NO_DATE = "__HIVE_DEFAULT_PARTITION__"

# Tables that a load or refresh writes at a time: one write seldom keeps a cluster busy to its end.
WRITES_AT_ONCE = 4


def side_by_side(*writes: Callable[[], DataFrame]) -> list[DataFrame]:
    """Results of writes that do not need each other, several of which run at a time."""
    with ThreadPoolExecutor(WRITES_AT_ONCE) as pool:
        return [done.result() for done in [pool.submit(write) for write in writes]]


def _keys(key: str | Sequence[str]) -> list[str]:
    return [key] if isinstance(key, str) else list(key)


def _null_safe_on(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> Column:
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(right[k])
        cond = c if cond is None else (cond & c)
    return cond


def upsert(target: DataFrame, changes: DataFrame, key: str | Sequence[str]) -> DataFrame:
    """Keyed upsert: a change row replaces the stored row with the same key (keys
    compared null-safely); other stored rows stay. Applying the same changes twice
    gives the same table."""
    keys = _keys(key)
    kept = target.join(changes.select(*keys).distinct(), _null_safe_on(target, changes.select(*keys).distinct(), keys),
                       "left_anti")
    return kept.unionByName(changes.select(*target.columns))


def propagate_deletes(target: DataFrame, history: DataFrame, key: str | Sequence[str]) -> DataFrame:
    """Drop stored rows whose key was deleted at the source at least as recently as
    the stored row: the key's newest history row is inactive and its update time is
    not older than the stored row's. Rows merely superseded by a newer active version
    stay; the following upsert brings their change."""
    keys = _keys(key)
    newest = newest_per_key(history, keys)
    deletions = newest.filter(F.col("is_active") == 0).select(
        *[F.col(k).alias(f"_d_{k}") for k in keys], F.col("updated_at").alias("_deleted_at"))
    cond = None
    for k in keys:
        c = F.col(k).eqNullSafe(F.col(f"_d_{k}"))
        cond = c if cond is None else (cond & c)
    cond = cond & (F.col("_deleted_at") >= F.col("updated_at"))
    return target.join(deletions, cond, "left_anti")


def high_water_mark(spark: SparkSession, target: DataFrame, col: str = "updated_at"):
    """Newest ``col`` in the target, or None when it is empty (then everything loads).

    Fetching this single value lets the change filter reach the Parquet scan as a
    pushed-down predicate.
    """
    row = target.agg(F.max(col).alias("m")).first()
    return None if row is None else row["m"]


def replace_window(current: DataFrame, fresh: DataFrame, date_col: str, start: Column, end: Column) -> DataFrame:
    """Rows of ``current`` outside ``[start, end)`` unchanged, rows inside replaced by
    ``fresh``'s rows of the window; a window day without fresh rows ends up empty."""
    inside = (F.col(date_col) >= start) & (F.col(date_col) < end)
    return current.filter(~inside).unionByName(fresh.filter(inside).select(*current.columns))


class VersionedTable:
    """A table stored as numbered, atomically committed version folders.

    Each version carries a tag naming the change that produced it (for example the
    load date). Committing a tag that is already committed returns that version
    unchanged, so a rerun of a finished job is a no-op; a version folder left without
    ``_SUCCESS`` by a stopped job is never read and is skipped by the next number.
    """

    def __init__(self, spark: SparkSession, root: str, partition_by: Sequence[str] = ()):
        self.spark = spark
        self.root = root.rstrip("/")
        self.partition_by = list(partition_by)
        jvm = spark.sparkContext._jvm
        self._Path = jvm.org.apache.hadoop.fs.Path
        self._fs = self._Path(self.root).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    def _versions(self) -> list[tuple[int, str, str, bool]]:
        root = self._Path(self.root)
        if not self._fs.exists(root):
            return []
        out = []
        for status in self._fs.listStatus(root):
            name = status.getPath().getName()
            if status.isDirectory() and name.startswith("version-"):
                parts = name.split("-", 2)
                try:
                    seq = int(parts[1])
                except (IndexError, ValueError):
                    continue
                tag = parts[2] if len(parts) > 2 else ""
                done = self._fs.exists(self._Path(status.getPath(), "_SUCCESS"))
                out.append((seq, tag, status.getPath().toString(), done))
        return sorted(out)

    def latest_path(self) -> str | None:
        committed = [p for _, _, p, done in self._versions() if done]
        return committed[-1] if committed else None

    def committed_path(self, tag: str) -> str | None:
        paths = [p for _, t, p, done in self._versions() if done and t == tag]
        return paths[-1] if paths else None

    def exists(self) -> bool:
        return self.latest_path() is not None

    def read(self, tag: str | None = None) -> DataFrame:
        path = self.latest_path() if tag is None else self.committed_path(tag)
        if path is None:
            raise FileNotFoundError(f"no committed version under {self.root}")
        return self.spark.read.parquet(path)

    def commit(self, df: DataFrame, tag: str) -> DataFrame:
        """Write ``df`` as the next version tagged ``tag`` and return the committed
        table; when ``tag`` is already committed, return that version instead."""
        done = self.committed_path(tag)
        if done is not None:
            return self.spark.read.parquet(done)
        versions = self._versions()
        seq = versions[-1][0] + 1 if versions else 1
        path = f"{self.root}/version-{seq:06d}-{tag}"
        writer = df.write.mode("errorifexists")
        if self.partition_by:
            writer = writer.partitionBy(*self.partition_by)
        writer.parquet(path)
        return self.spark.read.parquet(path)


class _Manifests:
    """Small numbered files under ``_runs`` of a folder; the newest says what readers see.

    A manifest appears under its final name only once it is complete, so readers find
    either the old state or the new one."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path.rstrip("/")
        jvm = spark.sparkContext._jvm
        self._Path = jvm.org.apache.hadoop.fs.Path
        self._fs = self._Path(self.path).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    def _manifests(self) -> dict[str, str]:
        """Manifest names (``<number>-<tag>``) by tag, oldest first."""
        folder = self._Path(f"{self.path}/_runs")
        if not self._fs.exists(folder):
            return {}
        found: dict[str, str] = {}
        for name in sorted(s.getPath().getName() for s in self._fs.listStatus(folder)):
            if name[0].isdigit():
                tag = name.split("-", 1)[1]
                found.pop(tag, None)  # a tag that came back counts where it was last
                found[tag] = name
        return found

    def last_tag(self) -> str | None:
        """Tag of the newest finished refresh."""
        return next(reversed(self._manifests()), None)

    def _load(self, name: str) -> dict:
        stream = self._fs.open(self._Path(f"{self.path}/_runs/{name}"))
        try:
            return json.loads(bytes(stream.readAllBytes()).decode())
        finally:
            stream.close()

    def _switch(self, manifest: dict, tag: str) -> None:
        """Add a manifest under its final name only once it is complete."""
        names = list(self._manifests().values())
        number = int(names[-1].split("-", 1)[0]) + 1 if names else 1
        draft = self._Path(f"{self.path}/_runs/.draft-{uuid.uuid4().hex}")
        out = self._fs.create(draft, False)
        try:
            out.write(bytearray(json.dumps(manifest).encode()))
        finally:
            out.close()
        if not self._fs.rename(draft, self._Path(f"{self.path}/_runs/{number:09d}-{tag}")):
            raise OSError(f"could not commit {tag} to {self.path}")


class PartitionedTable(_Manifests):
    """A Parquet table partitioned by one date column (for example a month), refreshed by
    replacing whole partitions, so a nightly change rewrites only the partitions it
    touches rather than the table.

    A refresh writes its partitions to a new folder, ``data/refresh=<id>``, and then
    switches to all of them at once: it adds one small manifest under ``_runs`` that
    names the folder each partition of the table is read from. Readers follow the newest
    manifest, so a refresh stopped at any point changes nothing, its rerun starts from
    the same table, and a DataFrame read earlier stays valid. The manifest also records
    the refresh's tag, by which a rerun of a finished refresh is skipped, and its
    high-water mark, from which the next one looks back. One job refreshes a table at a
    time; folders that no manifest names any more are left to the owner of the storage.
    """

    def __init__(self, spark: SparkSession, path: str, partition_col: str):
        super().__init__(spark, path)
        self.col = partition_col

    def exists(self) -> bool:
        """True once a refresh has finished."""
        return bool(self._manifests())

    def read(self) -> DataFrame:
        names = list(self._manifests().values())
        if not names:
            raise FileNotFoundError(f"no finished refresh under {self.path}")
        manifest = self._load(names[-1])
        schema = StructType.fromJson(manifest["schema"])
        if not manifest["partitions"]:
            return self.spark.createDataFrame([], schema)
        folders = [f"{self.path}/data/refresh={run}/{part}" for part, run in manifest["partitions"].items()]
        return (self.spark.read.schema(schema).option("basePath", f"{self.path}/data").parquet(*folders)
                .select(*schema.names))

    def finished(self, tag: str) -> bool:
        return tag in self._manifests()

    def next_tag(self, name: str) -> str:
        """A tag for an unscheduled refresh that sorts after all earlier ones."""
        return f"{name}-{len(self._manifests()) + 1:06d}"

    def newest_mark(self) -> str | None:
        """High-water mark of the newest finished refresh, whatever its tag."""
        names = list(self._manifests().values())
        return self._load(names[-1])["mark"] if names else None

    def last_mark(self, before: str | None = None) -> str | None:
        """High-water mark recorded by the newest finished run, or by the newest run
        tagged before ``before`` (runs are tagged so that their names sort by date)."""
        runs = self._manifests()
        tags = sorted(t for t in runs if before is None or t < before)
        return self._load(runs[tags[-1]])["mark"] if tags else None

    def replace(self, rows: DataFrame, touched: DataFrame | None, tag: str, mark: str | None = None) -> DataFrame:
        """Make ``rows`` the whole content of the partitions they hold and of the
        partitions listed in ``touched`` (a one-column DataFrame of partition values);
        other partitions stay as they are. With ``None`` for ``touched``, ``rows`` are the
        whole table. Rows are brought together by partition first, small ones merged and
        large ones split, so a partition gets a few files rather than one from every task."""
        partitions = {}
        if touched is not None and self.exists():
            # a few dates: one per partition that the refresh touches
            values = touched.select(F.col(touched.columns[0]).cast("string")).distinct().collect()
            replaced = {f"{self.col}={NO_DATE if v is None else v}" for (v,) in values}
            current = self._load(list(self._manifests().values())[-1])["partitions"]
            partitions = {part: run for part, run in current.items() if part not in replaced}
        run = f"r{uuid.uuid4().hex[:12]}"
        folder = f"{self.path}/data/refresh={run}"
        rows.hint("rebalance", self.col).write.partitionBy(self.col).parquet(folder)
        written = [s.getPath().getName() for s in self._fs.listStatus(self._Path(folder)) if s.isDirectory()]
        partitions |= {part: run for part in written}
        self._switch({"mark": mark, "schema": rows.schema.jsonValue(), "partitions": partitions}, tag)
        return self.read()

    def upsert(self, fresh: DataFrame, changed_keys: DataFrame, key: Sequence[str] | str, tag: str,
               mark: str | None = None) -> DataFrame:
        """Replace the rows of ``changed_keys`` by ``fresh`` (keys without a fresh row are
        deleted), rewriting only the partitions those keys were or now are in."""
        keys = _keys(key)
        old = self.read()
        changed = changed_keys.select(*keys).distinct()
        was = old.join(changed, keys, "left_semi").select(self.col)
        touched = was.unionByName(fresh.select(self.col)).distinct()
        parts = touched.select(F.col(self.col).alias("_part"))
        kept = (old.join(parts, old[self.col].eqNullSafe(parts["_part"]), "left_semi")
                .join(changed, keys, "left_anti"))
        return self.replace(kept.unionByName(fresh.select(*old.columns)), touched, tag, mark)


class TableSet(_Manifests):
    """Tables that readers see change together.

    A load writes all of them to a folder of its own and then switches to that folder with
    one manifest. Until then readers stay on the load before, whatever stops the new one.
    ``tag`` names what is loaded: a rerun under the same tag keeps the tables that were
    finished, which Spark's ``_SUCCESS`` marker tells, and writes the others.
    """

    def _folder(self, tag: str) -> str:
        return f"{self.path}/data/{tag}"

    def write(self, tag: str, name: str, build: Callable[[], DataFrame]) -> DataFrame:
        """One table of a load, built unless an earlier attempt finished it."""
        path = f"{self._folder(tag)}/{name}"
        if not self._fs.exists(self._Path(f"{path}/_SUCCESS")):
            # what a stopped attempt left here is no table yet
            build().write.mode("overwrite").parquet(path)
        return self.spark.read.parquet(path)

    def publish(self, tag: str, names: Sequence[str]) -> None:
        """Let readers see these tables of the load, each with its number of rows."""
        counts = {n: self.spark.read.parquet(f"{self._folder(tag)}/{n}").count() for n in names}
        self._switch({"folder": self._folder(tag), "rows": counts}, tag)

    def _current(self) -> dict:
        names = list(self._manifests().values())
        if not names:
            raise FileNotFoundError(f"no finished load under {self.path}")
        return self._load(names[-1])

    def counts(self) -> dict[str, int]:
        return self._current()["rows"]

    def read(self, name: str) -> DataFrame:
        """A published table."""
        current = self._current()
        if name not in current["rows"]:
            raise KeyError(f"no table {name!r} in the load under {self.path}")
        return self.spark.read.parquet(f"{current['folder']}/{name}")
