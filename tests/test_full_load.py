"""The first load writes every table as its own query does, and publishes all at once."""

import os

import pytest

from dispensa.jobs import full_load, wholesale

QUERIES = {name: getattr(wholesale, {"settlement_lines_fact": "settlement_lines", "receipt_lines_fact": "receipt_lines"}.get(name, name))
           for name in full_load.PUBLISHED}


@pytest.fixture(scope="module")
def small(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="module")
def loaded(spark, small, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("load"))
    return root, {r.table_name: r.row_count for r in full_load.wholesale_full_load(spark, small, root).collect()}


def test_it_publishes_thirty_tables(loaded):
    assert len(loaded[1]) == len(full_load.PUBLISHED) == 30


@pytest.mark.parametrize("name", full_load.PUBLISHED)
def test_a_table_equals_its_query(spark, small, loaded, name):
    root, counts = loaded
    table, query = full_load.wholesale_tables(spark, small, root).read(name), QUERIES[name](spark, small)
    assert table.columns == query.columns and table.count() == counts[name]
    assert sorted(table.collect(), key=repr) == sorted(query.collect(), key=repr)


def test_a_stopped_load_leaves_readers_on_the_old_tables(spark, small, tmp_path, monkeypatch):
    folder, root = str(tmp_path / "tables"), str(tmp_path / "out")
    os.mkdir(folder)
    for name in full_load.SOURCES:
        os.symlink(f"{small}/{name}.parquet", f"{folder}/{name}.parquet")
    few = {"sales_orders": full_load.FACTS["sales_orders"]}
    reports = {name: full_load.REPORTS[name] for name in ("eshop_customer_monthly",)}
    monkeypatch.setattr(full_load, "FACTS", few)
    monkeypatch.setattr(full_load, "SUMMARIES", {"eshop_customer_daily": full_load.SUMMARIES["eshop_customer_daily"]})
    monkeypatch.setattr(full_load, "REPORTS", reports)
    monkeypatch.setattr(full_load, "PUBLISHED", ["sales_orders", "eshop_customer_daily", "eshop_customer_monthly"])
    first = full_load.wholesale_full_load(spark, folder, root).collect()
    tables = full_load.wholesale_tables(spark, folder, root)
    files = tables.read("sales_orders").inputFiles()

    # half of the orders are gone from the source, and the load stops before its last table
    os.remove(f"{folder}/order_versions.parquet")
    spark.read.parquet(f"{small}/order_versions.parquet").where("order_id % 2 = 0").write.parquet(f"{folder}/order_versions.parquet")

    def stop(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as stopped:
        stopped.setitem(reports, "eshop_customer_monthly", stop)
        with pytest.raises(RuntimeError):
            full_load.wholesale_full_load(spark, folder, root)
    assert tables.read("sales_orders").inputFiles() == files
    with monkeypatch.context() as resumed:  # what was finished is not built again
        resumed.setitem(few, "sales_orders", stop)
        second = full_load.wholesale_full_load(spark, folder, root).collect()
    assert tables.read("sales_orders").inputFiles() != files
    assert 0 < second[0].row_count < first[0].row_count
    assert full_load.wholesale_full_load(spark, folder, root).collect() == second
