"""A stream's batches follow the amount of data that waits, not the number of its files."""

import datetime as dt
from decimal import Decimal

import pytest

from dispensa.operators.maintenance import PartitionedTable
from dispensa.sources.tables import SCHEMAS
from dispensa.streaming import changes

DAY = dt.datetime(2025, 3, 1, 8)


def write_files(spark, folder, name, rows):
    """Each row becomes one file of the table."""
    schema = SCHEMAS[name]
    filled = [tuple(row.get(c) for c in schema.names) for row in rows]
    spark.createDataFrame(filled, schema).repartition(len(rows)).write.option("maxRecordsPerFile", 1).parquet(
        f"{folder}/{name}.parquet")


def batches(spark, root):
    return len(PartitionedTable(spark, f"{root}/table", "")._manifests())


@pytest.fixture
def moves(spark, tmp_path):
    # movement 3 arrives twice
    write_files(spark, tmp_path, "stock_moves", [
        {"movement_id": k, "warehouse_id": 1, "is_out": 0, "created": DAY, "cases": Decimal(2), "loose": Decimal(1)} for k in (1, 2, 3, 3, 4, 5)])
    return str(tmp_path)


def test_many_small_files_of_moves_are_one_batch(spark, moves, tmp_path):
    root = str(tmp_path / "out")
    [day] = changes.stock_move_workload(spark, moves, root).collect()
    assert (day.moves, day.cases, day.loose) == (5, 10, 5)
    assert batches(spark, root) == 1


def test_more_data_than_a_batch_takes_is_split(spark, moves, tmp_path, monkeypatch):
    monkeypatch.setattr(changes, "BATCH_BYTES", 1)
    root = str(tmp_path / "out")
    [day] = changes.stock_move_workload(spark, moves, root).collect()
    assert (day.moves, day.cases, day.loose) == (5, 10, 5)
    assert batches(spark, root) > 1


def test_many_small_files_of_orders_are_one_batch(spark, tmp_path):
    rows = [{"order_id": k, "row_hash": f"{k}-{seen}", "status": seen, "created_at": DAY + dt.timedelta(days=seen),
             "updated_at": DAY + dt.timedelta(days=seen), "is_active": int((k, seen) != (2, 2))} for k in (1, 2, 3) for seen in (2, 1)]
    write_files(spark, tmp_path, "order_versions", rows)
    root = str(tmp_path / "out")
    stored = changes.order_change_capture(spark, str(tmp_path), root)
    assert sorted(r.row_hash for r in stored.collect()) == ["1-2", "3-2"]
    assert batches(spark, root) == 1


def test_state_partitions_do_not_follow_a_large_session_setting(spark, moves, tmp_path, monkeypatch):
    monkeypatch.setattr(changes, "STATE_PARTITIONS", 2, raising=False)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    assert int(before) > 2
    root = tmp_path / "out"
    [day] = changes.stock_move_workload(spark, moves, str(root)).collect()
    assert (day.moves, day.cases, day.loose) == (5, 10, 5)
    for operator in (0, 1):  # dropping repeats, then counting
        assert len(list((root / "checkpoint" / "state" / str(operator)).glob("[0-9]*"))) == 2
    assert spark.conf.get("spark.sql.shuffle.partitions") == before
