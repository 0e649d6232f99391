"""Jobs that write survive a stop: reruns give the same tables, streams resume from
their checkpoint without losing or double counting rows, and source reads fail on a
schema that does not match the declaration."""

import glob
import os

import duckdb
import pytest
from pyspark.sql import functions as F

from compare import assert_same
from dispensa.jobs import ingestion, streams
from dispensa.operators.maintenance import PartitionedTable
from dispensa.sources.tables import SCHEMAS, SchemaMismatch, typed_scan
from dispensa.sql import reference_sql


def test_typed_scan_fails_on_missing_or_mistyped_columns(spark, tmp_path):
    path = str(tmp_path / "products")
    spark.createDataFrame([(1, "x")], "product_id long, product_name string").write.parquet(path)
    with pytest.raises(SchemaMismatch):
        typed_scan(spark, path, SCHEMAS["product_versions"])
    bad = str(tmp_path / "bad")
    spark.createDataFrame([("1",)], "product_id string").write.parquet(bad)
    with pytest.raises(SchemaMismatch):
        typed_scan(spark, bad, SCHEMAS["product_versions"].__class__([SCHEMAS["product_versions"]["product_id"]]))


def _forget(table_path: str, tag: str) -> None:
    """Take back one finished refresh, as if it had stopped before its switch."""
    [manifest] = glob.glob(os.path.join(table_path, "_runs", f"*-{tag}"))
    os.remove(manifest)


def test_capture_rerun_after_a_stop_gives_the_same_history(spark, sf001, tmp_path):
    root = str(tmp_path)
    first = ingestion.order_line_nightly_capture(spark, sf001, root=root)
    rows = sorted(first.collect())
    # a stop after the staging write: a new run on the same folder finds the committed result
    again = ingestion.order_line_nightly_capture(spark, sf001, root=root)
    assert sorted(again.collect()) == rows
    # a stop before the final write: the initial history exists, the night's marker does not
    other = str(tmp_path / "stopped")
    table = PartitionedTable(spark, ingestion.table_root(spark, "order_line_history", sf001, other) + "/table",
                             "created_month")
    ingestion.order_line_nightly_capture(spark, sf001, root=other)
    _forget(table.path, "capture-2025-07-01")
    resumed = ingestion.order_line_nightly_capture(spark, sf001, root=other)
    assert sorted(resumed.collect()) == rows


def _split_table(src_dir: str, name: str, out_dir: str, parts: int) -> list[str]:
    """Write one table as ``parts`` files made from its rows (a copy for the test)."""
    con = duckdb.connect()
    files = []
    for i in range(parts):
        f = os.path.join(out_dir, f"{name}-{i}.parquet")
        con.execute(f"COPY (SELECT * EXCLUDE (file_row_number) FROM read_parquet('{src_dir}/{name}.parquet', "
                    f"file_row_number = true) WHERE file_row_number % {parts} = {i}) TO '{f}' (FORMAT PARQUET)")
        files.append(f)
    return files


def test_streams_resume_from_their_checkpoint(spark, sf001, tmp_path):
    incoming, staged = tmp_path / "incoming", tmp_path / "staged"
    incoming.mkdir()
    staged.mkdir()
    orders = _split_table(sf001, "order_versions", str(staged), 3)
    moves = _split_table(sf001, "stock_moves", str(staged), 3)
    root = str(tmp_path / "state")
    for k in range(3):
        os.rename(orders[k], incoming / os.path.basename(orders[k]))
        os.rename(moves[k], incoming / os.path.basename(moves[k]))
        order_table = streams.order_change_capture(spark, str(incoming), root=root)
        move_table = streams.stock_move_workload(spark, str(incoming), root=root)
    sql = reference_sql()
    assert_same(order_table, sf001, sql["order_change_stream_capture"])
    assert_same(move_table, sf001, sql["stock_move_stream_workload"])
    assert move_table.agg(F.sum("moves")).first()[0] == spark.read.parquet(
        os.path.join(sf001, "stock_moves.parquet")).select("movement_id").distinct().count()


def test_incremental_night_equals_full_rebuild(spark, sf001, tmp_path):
    from dispensa.jobs import nightly, wholesale

    root = str(tmp_path)
    nightly.wholesale_nightly_refresh(spark, sf001, as_of="2026-01-01", root=root)
    second = nightly.wholesale_nightly_refresh(spark, sf001, as_of="2026-01-02", root=root)
    full = wholesale.sales_daily(spark, sf001).filter(
        F.col("stat_date") >= F.date_sub(F.lit("2026-01-02").cast("date"), 60))
    assert second.exceptAll(full).count() == 0 and full.exceptAll(second).count() == 0
    lines = PartitionedTable(spark, ingestion.table_root(spark, "wholesale", sf001, root) + "/sales_lines", "created_month")
    assert lines.finished("run-2026-01-01") and lines.finished("run-2026-01-02")


def test_stopped_night_resumes_with_the_previous_nights_lookback(spark, sf001, tmp_path):
    from dispensa.jobs import nightly, wholesale

    root = str(tmp_path)
    nightly.wholesale_nightly_refresh(spark, sf001, as_of="2026-01-01", root=root)
    nightly.wholesale_nightly_refresh(spark, sf001, as_of="2026-01-02", root=root)
    # a stop after the line facts of the second night: later steps lose their markers
    base = ingestion.table_root(spark, "wholesale", sf001, root)
    for name in ["settlement_lines", "receipt_lines", "receivable_lines", "sales_daily"]:
        _forget(os.path.join(base, name), "run-2026-01-02")
    resumed = nightly.wholesale_nightly_refresh(spark, sf001, as_of="2026-01-02", root=root)
    full = wholesale.sales_daily(spark, sf001).filter(
        F.col("stat_date") >= F.date_sub(F.lit("2026-01-02").cast("date"), 60))
    assert resumed.exceptAll(full).count() == 0 and full.exceptAll(resumed).count() == 0


def test_partition_replace_empties_a_vanished_month(spark, tmp_path):
    import datetime as dt

    table = PartitionedTable(spark, str(tmp_path / "t"), "m")
    schema = "k long, v string, m date"
    jan, feb, mar = dt.date(2025, 1, 1), dt.date(2025, 2, 1), dt.date(2025, 3, 1)
    table.replace(spark.createDataFrame([(1, "a", jan), (2, "b", feb), (3, "c", mar)], schema), None, "run-1")
    touched = spark.createDataFrame([(jan,), (feb,)], "m date")
    table.replace(spark.createDataFrame([(1, "A", jan)], schema), touched, "run-2")
    got = sorted((r.k, r.v, r.m) for r in table.read().collect())
    assert got == [(1, "A", jan), (3, "c", mar)]
    assert table.finished("run-2") and table.last_mark(before="run-2") is None
