"""The store study against a brute-force pandas computation over the same
turnover table."""

import math

import numpy as np
import pandas as pd
import pytest

from dispensa.jobs import retail
from dispensa.sources.tables import read_table

CUTOFF = "2024-11-01"


@pytest.fixture(scope="module")
def study(spark, sf001):
    return (read_table(spark, sf001, "store_turnover").toPandas(), retail.store_turnover_monthly(spark, sf001).toPandas(),
            retail.store_before_after(spark, sf001, cutoff=CUTOFF).toPandas(), retail.store_movers(spark, sf001).toPandas())


def test_monthly_matches_pandas(study):
    raw, monthly, _, _ = study
    t = raw[raw.store_type == "community"]
    sums = t.groupby(["month", "store_id"])["sales"].sum()
    ratios = t.sort_values("row_no").groupby(["month", "store_id"])["turnover"].first().replace(np.inf, 0)
    peers = t.replace(np.inf, np.nan).groupby("month")["turnover"].mean()
    assert len(monthly) == len(sums)
    for row in monthly.itertuples():
        assert math.isclose(row.sales, sums[(row.month, row.store_id)], rel_tol=1e-9)
        ratio = ratios[(row.month, row.store_id)]
        assert math.isclose(row.turnover, ratio) or math.isnan(row.turnover) and math.isnan(ratio)
        assert math.isclose(row.peer_turnover, peers[row.month], rel_tol=1e-9)


def test_before_after_and_movers_match_pandas(study):
    _, monthly, before_after, movers = study
    cut = pd.Timestamp(CUTOFF).date()
    m = monthly.copy()
    pre, post = m[m.month < cut], m[m.month >= cut]
    b, a = pre.groupby("store_id")["sales"].mean(), post.groupby("store_id")["sales"].mean()
    stores = sorted(set(b.index) & set(a.index))
    got = before_after[(before_after.measure == "sales") & before_after.store_id.notna()].set_index("store_id")
    assert sorted(got.index.astype(int)) == stores
    for s in stores:
        assert math.isclose(got.loc[s, "change"], a[s] - b[s], rel_tol=1e-9, abs_tol=1e-6)
    changes = {s: a[s] - b[s] for s in stores}
    best = movers[(movers.measure == "sales") & (movers["rank"] == "best")].iloc[0]
    assert math.isclose(best.change, max(changes.values()), rel_tol=1e-9)
