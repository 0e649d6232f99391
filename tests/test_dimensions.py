"""Stored dimensions and the retail refresh follow their source, writing only what changed."""

import pytest
from pyspark.sql import functions as F

from dispensa.jobs import retail
from dispensa.plans.retail import MEMBERS, STORES, retail_sales
from dispensa.sources.tables import SCHEMAS, Tables
from records import at, log


def units(spark, **cities):
    rows = [(i, name, None, "P", city, 1, 1, None) for i, (name, city) in enumerate(cities.items(), 1)]
    return spark.createDataFrame(rows, SCHEMAS["business_units"])


def rows(frame):
    return sorted(map(tuple, frame.collect()), key=repr)


def test_a_refresh_writes_only_changed_keys(spark, tmp_path):
    stores = [{"record_id": k, "store_name": f"s{k}", "unit_id": 1 + k % 2} for k in range(40)]
    place = units(spark, north="N", south="S")
    path = str(tmp_path / "stores")

    def refresh(records, place=place):
        src = Tables.of(change_log=log(spark, stores=records), business_units=place)
        stored = STORES.refresh(spark, path, src, buckets=40)
        assert rows(stored) == rows(STORES.build(src))
        return stored, {f.split("/bucket=")[1].split("/")[0]: f for f in stored.inputFiles()}

    _, first = refresh(stores)
    assert refresh(stores)[1] == first
    renamed = stores + [{"record_id": 7, "store_name": "new", "unit_id": 2, "seen": 9}]
    stored, second = refresh(renamed)
    assert stored.filter("store_id = 7 AND is_current = 1").first().store_name == "new"
    assert len([b for b in first if second[b] != first[b]]) == 1
    stored, third = refresh(renamed, units(spark, north="N", south="moved"))
    assert {r.city for r in stored.filter("unit_id = 2").collect()} == {"moved"}
    assert any(third[b] == second[b] for b in second)
    # a deletion closes the last version
    gone = [{**r, "active": 0, "left": 20} if r["record_id"] == 9 else r for r in renamed]
    stored, _ = refresh(gone, units(spark, north="N", south="moved"))
    assert str(stored.filter("store_id = 9").first().valid_to) == "2024-01-20"


def test_a_renamed_card_type_shows_in_every_version(spark, tmp_path):
    members = [{"record_id": 1, "card_type_id": 5}, {"record_id": 1, "card_type_id": 5, "card_no": "x", "seen": 3},
               {"record_id": 2, "card_type_id": 99}, {"record_id": 3}]
    names = []
    for cards in ([{"record_id": 5, "card_type_name": "old"}],
                  [{"record_id": 5, "card_type_name": "old"}, {"record_id": 5, "card_type_name": "new", "seen": 8}]):
        src = Tables.of(change_log=log(spark, members=members, card_types=cards))
        stored = MEMBERS.refresh(spark, str(tmp_path / "members"), src)
        names.append([r.card_type_name for r in stored.orderBy("member_id", "version").collect()])
    assert names == [["old", "old", None, None], ["new", "new", None, None]]


def test_old_receipts_keep_the_names_of_their_own_night(spark, tmp_path):
    folder, root = str(tmp_path / "tables"), str(tmp_path / "out")
    units(spark, north="N").write.parquet(f"{folder}/business_units.parquet")
    spark.createDataFrame([], SCHEMAS["customer_versions"]).write.parquet(f"{folder}/customer_versions.parquet")

    def night(as_of, **records):
        log(spark, **records).write.mode("append").parquet(f"{folder}/change_log.parquet")
        return retail.retail_nightly_refresh(spark, folder, as_of, receipt_days=10, root=root)

    night("2024-01-12", stores=[{"record_id": 1, "store_name": "old"}],
          till_receipts=[{"record_id": k, "store_id": 1, "seen": k} for k in (1, 2, 10, 11)])
    recent = night("2024-01-21", stores=[{"record_id": 1, "store_name": "new", "seen": 20}],
                   till_receipts=[{"record_id": 20, "store_id": 1, "seen": 20}])
    assert sorted((r.till_receipt_id, r.store_name) for r in recent.collect()) == [(11, "new"), (20, "new")]
    base = retail.table_root(spark, "retail", folder, root)
    table = retail.Run(spark, base, "2024-01-21").table("retail_sales", "seen_month").read()
    assert sorted((r.till_receipt_id, r.store_name) for r in table.collect()) == [
        (1, "old"), (2, "old"), (10, "old"), (11, "new"), (20, "new")]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_the_refresh_returns_recent_receipts_and_can_be_rerun(spark, data_root, tmp_path, folder):
    source = f"{data_root}/{folder}"
    want = rows(retail_sales(Tables(spark, source)).filter(
        (F.col("updated_at") >= F.lit("2025-11-02").cast("timestamp_ntz")) & (F.col("updated_at") < F.lit("2026-01-01").cast("timestamp_ntz"))))
    for as_of in ("2026-01-01", "2026-01-01"):
        assert rows(retail.retail_nightly_refresh(spark, source, as_of, root=str(tmp_path))) == want
