"""Closed daily sales follow late source rows; broken references are quarantined once."""

import os

import pytest
from pyspark.sql import functions as F

from dispensa.jobs import audit, closing
from dispensa.jobs.ingestion import table_root
from dispensa.operators.maintenance import PartitionedTable
from dispensa.plans.corrections import CORRECTION_COLS, DAY, daily_sales_at
from dispensa.sources.tables import Tables
from records import log


def rows(frame):
    return sorted(map(tuple, frame.collect()), key=repr)


def sales_at(spark, folder, day):
    src = Tables(spark, folder)
    return daily_sales_at(src.order_versions, src.order_line_versions, F.lit(day).cast("timestamp_ntz"))


def test_each_close_leaves_the_days_of_a_full_rebuild(spark, sf001, tmp_path):
    closes, root = ["2025-06-01", "2025-06-02", "2025-10-15", "2026-01-01", "2027-01-01"], str(tmp_path)
    days = PartitionedTable(spark, table_root(spark, "closed_sales", sf001, root) + "/days", "month")
    for last, close in zip(closes, closes[1:]):
        found = closing.late_sales_correction(spark, sf001, close, closes[0], root)
        before, after = sales_at(spark, sf001, last), sales_at(spark, sf001, close)
        assert rows(days.read().select(*DAY, "amount", "lines")) == rows(after)
        old = {r[:2]: r[2:] for r in rows(before)}
        new = {r[:2]: r[2:] for r in rows(after)}
        want = [(*k, *(x for pair in zip(old.get(k, (0, 0)), new.get(k, (0, 0))) for x in pair))
                for k in old.keys() | new.keys() if old.get(k) != new.get(k) and str(k[0]) < last]
        assert found.columns == CORRECTION_COLS and set(map(tuple, found.collect())) == set(want)
    assert closing.late_sales_correction(spark, sf001, closes[0], closes[0], root).count() == 0
    with pytest.raises(ValueError):
        closing.late_sales_correction(spark, sf001, "2025-12-01", root=root)


def test_a_close_stopped_after_its_log_is_finished_once(spark, sf001, tmp_path):
    root = str(tmp_path)
    want = rows(closing.late_sales_correction(spark, sf001, root=root))
    folder = table_root(spark, "closed_sales", sf001, root)
    days, changes = PartitionedTable(spark, f"{folder}/days", "month"), PartitionedTable(spark, f"{folder}/log", "closed")
    state, logged = rows(days.read()), rows(changes.read())
    [marker] = [f for f in os.listdir(f"{folder}/days/_runs") if f.endswith("2026-01-01")]
    os.remove(f"{folder}/days/_runs/{marker}")  # as if stopped before the days were restated
    assert want and rows(days.read()) != state
    for _ in range(2):
        assert rows(closing.late_sales_correction(spark, sf001, root=root)) == want
        assert rows(days.read()) == state and rows(changes.read()) == logged


def test_broken_references_are_quarantined_with_their_reason(spark, sf001, tmp_path):
    folder, root = str(tmp_path / "tables"), str(tmp_path / "out")
    source = Tables(spark, sf001)
    for name in audit.KEYS:
        getattr(source, name).limit(0).write.parquet(f"{folder}/{name}.parquet")

    def check(**records):
        log(spark, **records).write.mode("append").parquet(f"{folder}/change_log.parquet")
        audit.source_integrity_audit(spark, folder, root)
        counts = {r[0]: tuple(r)[1:] for r in audit.source_integrity_audit(spark, folder, root).collect()}
        assert len(counts) == 12 and all(sum(c[1:]) == c[0] for c in counts.values())
        return counts, rows(PartitionedTable(spark, table_root(spark, "integrity", folder, root) + "/quarantine", "relation").read()
                            .select("relation", "key", "reference", "reason"))

    receipt = lambda k, member, **more: {"record_id": k, "store_id": 1, "member_id": member, **more}
    counts, bad = check(
        stores=[{"record_id": 1}], members=[{"record_id": 5}, {"record_id": 6}, {"record_id": 6, "seen": 2, "active": 0}],
        till_receipts=[receipt(1, 5), receipt(1, 5), receipt(2, 6), receipt(3, 7), receipt(4, None), receipt(5, 7, active=0),
                       receipt(6, 7), receipt(6, 5, seen=3)])
    assert counts["till_receipts.member_id"] == (5, 2, 1, 1, 1)
    assert counts["till_receipts.store_id"] == (5, 5, 0, 0, 0)
    assert counts["members.card_type_id"] == (1, 0, 1, 0, 0) and counts["order_versions.customer_id"] == (0,) * 5
    assert bad == [("till_receipts.member_id", 2, 6, "deleted"), ("till_receipts.member_id", 3, 7, "unknown")]

    counts, bad = check(members=[{"record_id": 7, "seen": 4}])  # the unknown member arrives
    assert counts["till_receipts.member_id"] == (5, 3, 1, 0, 1) and bad == [("till_receipts.member_id", 2, 6, "deleted")]
