"""Physical plans stay on the JVM and never pair rows blindly: no Python UDF, no
Cartesian product, and a nested-loop join only for the unit-name/city match against
the fixed-size company table."""

import inspect

import pytest

from dispensa.jobs import ingestion, logistics, wholesale

NESTED_LOOP_ALLOWED = {"business_unit_dimension"}
READ_ONLY = [(m, n, f) for m in (wholesale, logistics) for n, f in inspect.getmembers(m, inspect.isfunction)
             if f.__module__ == m.__name__ and not n.startswith("_")]
READ_ONLY += [(ingestion, n, getattr(ingestion, n)) for n in
              ["customer_fingerprints", "customer_snapshot_merge", "customer_scoped_merge", "order_flag_repair",
               "lines_to_reextract", "product_source_scan", "order_delete_propagation"]]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name,job", [(n, f) for _, n, f in READ_ONLY], ids=[n for _, n, _ in READ_ONLY])
def test_plan_shape(spark, sf001, name, job):
    if name == "company_ancestors":
        pytest.skip("iterative job: its plan is a union of checkpointed rounds")
    plan = _plan(job(spark, sf001))
    assert "CartesianProduct" not in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    if name not in NESTED_LOOP_ALLOWED:
        assert "BroadcastNestedLoopJoin" not in plan, name
