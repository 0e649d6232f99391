"""A later night follows changes to products and procurement agreements, not only to orders."""

import os

import pytest
from pyspark.sql import functions as F

from dispensa.jobs import nightly, wholesale
from dispensa.jobs.full_load import SOURCES
from dispensa.sources.tables import SCHEMAS

MONTHLY = ["unit_control_monthly", "customer_risk_monthly", "eshop_customer_monthly", "eshop_unit_monthly",
           "eshop_product_monthly", "eshop_salesperson_monthly", "campaign_anomaly_monthly", "campaign_lifecycle_monthly",
           "campaign_acquisition_monthly", "campaign_acquisition_quarterly"]
DAILY = ["sales_daily", "product_sales_daily", "customer_cash_daily", "settlement_daily", "product_margin_daily", "receipt_daily"]

SHOWN = ["line_id", "business_date", "procurement_type"]


@pytest.fixture(scope="module")
def second_night(spark, data_root, tmp_path_factory):
    """Two nights; between them one product becomes a device and one agreement appears, both for
    lines far older than the lookback. Both changes are made up."""
    top = tmp_path_factory.mktemp("nights")
    folder, root, source = f"{top}/tables", f"{top}/out", os.path.join(data_root, "sf0.001")
    os.mkdir(folder)
    for name in SOURCES:
        os.symlink(f"{source}/{name}.parquet", f"{folder}/{name}.parquet")
    nightly.wholesale_nightly_refresh(spark, folder, as_of="2026-01-01", root=root)
    before = wholesale.sales_lines(spark, folder)
    line = before.filter("procurement_type = 'none' AND status = 1 AND business_date < '2025-01-01'").orderBy("line_id").first()
    before = before.select(*SHOWN).collect()
    stamp = F.lit("2026-01-08").cast("timestamp_ntz")

    products = spark.read.parquet(f"{source}/product_versions.parquet")
    newest = products.filter("is_active = 1 AND is_device = 0").orderBy(F.desc("product_id")).limit(5)
    devices = newest.withColumns({"is_device": F.lit(1), "created_at": stamp, "updated_at": stamp, "row_hash": F.lit("device")})
    terms = spark.read.parquet(f"{source}/quota_terms.parquet")
    added = terms.limit(1).withColumns({
        "agreement_id": F.lit(10 ** 9), "unit_id": F.lit(line.unit_id), "product_id": F.lit(line.product_id), "is_active": F.lit(1),
        "starts": F.lit("2020-01-01").cast("timestamp_ntz"), "ends": F.lit("2030-01-01").cast("timestamp_ntz"), "updated_at": stamp})
    for name, rows in (("product_versions", products.unionByName(devices)), ("quota_terms", terms.unionByName(added))):
        os.remove(f"{folder}/{name}.parquet")
        typed = [F.col(f.name).cast(f.dataType) for f in SCHEMAS[name].fields]
        rows.select(typed).write.parquet(f"{folder}/{name}.parquet")
    nightly.wholesale_nightly_refresh(spark, folder, as_of="2026-01-09", root=root)
    return folder, nightly.Run(spark, nightly.table_root(spark, "wholesale", folder, root), "2026-01-09"), before


def same(stored, full):
    return sorted(stored.select(full.columns).collect(), key=repr) == sorted(full.collect(), key=repr)


def test_old_lines_follow(spark, second_night):
    folder, run, before = second_night
    full = wholesale.sales_lines(spark, folder)
    changed = {tuple(r) for r in full.select(*SHOWN).collect()} - {tuple(r) for r in before}
    old = [was for was in before if was.line_id in {r[0] for r in changed} and str(was.business_date) < "2025-10-01"]
    assert {r[2] for r in changed} >= {"procured"} and old
    assert same(run.table("sales_lines", "created_month").read(), full)


@pytest.mark.parametrize("name", DAILY)
def test_recent_days_equal_a_full_build(spark, second_night, name):
    folder, run, _ = second_night
    recent = lambda df: df.filter("stat_date >= '2025-11-10' AND stat_date < '2026-01-09'")
    assert same(recent(run.table(name, "stat_month").read()), recent(getattr(wholesale, name)(spark, folder)))


@pytest.mark.parametrize("name", MONTHLY)
def test_recent_months_equal_a_full_build(spark, second_night, name):
    folder, run, _ = second_night
    period = "stat_quarter" if name.endswith("quarterly") else "stat_month"
    recent = lambda df: df.filter(F.col(period) >= "2025-12-01" if period == "stat_month" else F.col(period) >= "2025-10-01")
    assert same(recent(run.table(name, period).read()), recent(getattr(wholesale, name)(spark, folder)))
