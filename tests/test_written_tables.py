"""Tables that jobs write follow their source over several runs, and readers see all of it."""

import pytest
from pyspark.sql import functions as F

from dispensa.jobs import ingestion, streams
from dispensa.operators.maintenance import PartitionedTable
from dispensa.plans.dimensions import company_tree_closure
from dispensa.sources.tables import SCHEMAS, Tables


def test_every_ancestor_of_a_deep_tree(spark):
    units = spark.createDataFrame([(k, k - 1 if k else None) for k in range(71)], "unit_id long, parent_id long")
    closure = company_tree_closure(units)
    assert closure.count() == 71 * 70 // 2 and closure.agg(F.max("depth")).first()[0] == 70


def test_stream_reads_a_table_stored_as_part_files(spark, sf001, tmp_path):
    folder = str(tmp_path / "tables")
    Tables(spark, sf001).stock_moves.repartition(3).write.parquet(f"{folder}/stock_moves.parquet")
    parts = streams.stock_move_workload(spark, folder, root=str(tmp_path / "parts"))
    single = streams.stock_move_workload(spark, sf001, root=str(tmp_path / "single"))
    assert sorted(parts.collect()) == sorted(single.collect()) and parts.count() > 0


def test_incremental_load_follows_the_source(spark, tmp_path):
    def source(rows):
        day = lambda d: F.lit(d).cast("timestamp_ntz")
        lines = None
        for line, stamp, quantity in rows:
            row = spark.range(1).select(*[
                {"line_id": F.lit(line), "quantity": F.lit(quantity), "row_hash": F.lit(f"{line}-{quantity}"), "created_at": day(stamp),
                 "updated_at": day(stamp), "is_active": F.lit(1)}.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name)
                for f in SCHEMAS["order_line_versions"].fields])
            lines = row if lines is None else lines.unionByName(row)
        lines.write.mode("overwrite").parquet(f"{tmp_path}/tables/order_line_versions.parquet")

    def load():
        found = ingestion.line_incremental_load(spark, f"{tmp_path}/tables", root=str(tmp_path / "out"))
        return sorted((r.line_id, int(r.quantity)) for r in found.collect())

    old = [(1, "2025-01-01", 1), (2, "2025-05-01", 1)]
    source(old)
    assert load() == load() == [(1, 1), (2, 1)]
    source(old + [(3, "2025-07-01", 1)])
    assert load() == [(1, 1), (2, 1), (3, 1)]
    source(old + [(3, "2025-07-01", 1), (2, "2025-07-05", 9)])
    assert load() == load() == [(1, 1), (2, 9), (3, 1)]


def test_a_key_leaves_the_partition_without_a_month(spark, tmp_path):
    table = PartitionedTable(spark, str(tmp_path / "t"), "month")
    rows = lambda *r: spark.createDataFrame(list(r), "id long, v long, month string").withColumn("month", F.col("month").cast("date"))
    table.replace(rows((1, 1, None), (2, 1, "2025-01-01")), None, "first")
    table.upsert(rows((1, 2, "2025-01-01")), rows((1, 2, None)).select("id"), "id", "second")
    assert sorted((r.id, r.v, str(r.month)) for r in table.read().collect()) == [(1, 2, "2025-01-01"), (2, 1, "2025-01-01")]


def test_a_refresh_stopped_before_its_switch_changes_nothing(spark, tmp_path, monkeypatch):
    table = PartitionedTable(spark, str(tmp_path / "t"), "month")
    rows = lambda *r: spark.createDataFrame(list(r), "id long, v long, month string").withColumn("month", F.col("month").cast("date"))
    content = lambda: sorted((r.id, r.v, str(r.month)) for r in table.read().collect())
    table.replace(rows((1, 1, "2025-01-01"), (2, 1, "2025-02-01"), (3, 1, "2025-03-01")), None, "first", "mark-1")
    before, earlier = content(), table.read()
    changes = rows((1, 2, "2025-02-01"), (2, 2, "2025-01-01"))

    def stop(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as stopped:
        stopped.setattr(table, "_switch", stop)
        with pytest.raises(RuntimeError):
            table.upsert(changes, changes.select("id"), "id", "second")
    assert content() == before and not table.finished("second")
    table.upsert(changes, changes.select("id"), "id", "second", "mark-2")
    assert content() == [(1, 2, "2025-02-01"), (2, 2, "2025-01-01"), (3, 1, "2025-03-01")]
    assert earlier.count() == 3 and table.last_mark() == "mark-2" and table.last_mark(before="second") == "mark-1"


def test_a_table_may_become_empty(spark, tmp_path):
    table = PartitionedTable(spark, str(tmp_path / "t"), "month")
    row = spark.sql("SELECT 1L AS id, DATE'2025-01-01' AS month")
    table.replace(row, None, "first")
    assert table.replace(row.where("id > 1"), row.select("month"), "second").count() == 0
    assert table.upsert(row, row.select("id"), "id", "third").count() == 1


def test_window_refresh_writes_only_the_days_of_its_window(spark, sf001, tmp_path):
    found = ingestion.daily_lines_window_refresh(spark, sf001, root=str(tmp_path))
    folders = {}
    for path in found.inputFiles():
        refresh, day = path.split("/")[-3:-1]
        folders.setdefault(refresh, []).append(day.split("=")[1])
    built, refreshed = sorted(folders.values(), key=max)
    assert max(built) < "2025-11-02" <= min(refreshed) and max(refreshed) < "2026-01-01"
