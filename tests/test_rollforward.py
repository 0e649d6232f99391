"""Stored receivable balances continue from month to month and take in late events."""

import os

from dispensa.jobs.receivables import SOURCES, receivable_rollforward_monthly
from dispensa.plans.rollforward import balances, monthly_entries, receivable_events
from dispensa.sources.tables import Tables
from records import known_at


def test_later_runs_equal_a_full_build(spark, data_root, tmp_path):
    source = Tables(spark, os.path.join(data_root, "sf0.001"))
    folder, root = str(tmp_path / "tables"), str(tmp_path / "out")
    counts = []
    for month in ("2025-06-01", "2025-09-01", "2026-01-01"):
        for name in SOURCES:
            known_at(getattr(source, name), name, month).write.mode("overwrite").parquet(f"{folder}/{name}.parquet")
        stored = receivable_rollforward_monthly(spark, folder, month, lookback_days=1, root=root)
        full = balances(monthly_entries(receivable_events(Tables(spark, folder))), month)
        assert sorted(stored.collect(), key=repr) == sorted(full.collect(), key=repr)
        counts.append(stored.count())
    assert 0 < counts[0] < counts[1] < counts[2]
    again = receivable_rollforward_monthly(spark, folder, "2026-01-01", root=root)
    assert sorted(again.inputFiles()) == sorted(stored.inputFiles())
