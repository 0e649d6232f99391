"""Check of the references between the source tables before a refresh."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dispensa.jobs.ingestion import source_tag, table_root
from dispensa.operators.maintenance import PartitionedTable, VersionedTable
from dispensa.operators.references import Relation, broken, present_keys, referenced, summary
from dispensa.session import new_run_folder
from dispensa.sources.tables import Tables

KEYS = {
    "order_versions": "order_id", "order_line_versions": "line_id", "product_versions": "product_id",
    "customer_versions": "customer_id", "settlement_lines": "settlement_line_id", "receipt_lines": "receipt_line_id",
}
RELATIONS = [
    Relation("order_line_versions", "order_id", "order_versions"),
    Relation("order_line_versions", "product_id", "product_versions"),
    Relation("order_versions", "customer_id", "customer_versions"),
    Relation("settlement_lines", "sales_line_id", "order_line_versions"),
    Relation("receipt_lines", "settlement_line_id", "settlement_lines"),
]
# Tables whose history is in the shared change log.
RECORD_RELATIONS = [
    Relation("approval_requests", "order_id", "order_versions"),
    Relation("approval_actions", "request_id", "approval_requests"),
    Relation("approval_actions", "task_id", "approval_tasks"),
    Relation("transport_notes", "dispatch_id", "dispatches"),
    Relation("till_receipts", "store_id", "stores"),
    Relation("till_receipts", "member_id", "members"),
    Relation("members", "card_type_id", "card_types"),
]


def source_integrity_audit(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Per relation, the references of current rows that are matched, empty, unknown or deleted.

    ``quarantine`` holds each unknown or deleted reference of the latest check with its reason,
    partitioned by relation. It is replaced as a whole, then the counts are committed, so a rerun
    doubles nothing. A rerun over unchanged source files returns the committed counts.
    """
    folder = table_root(spark, "integrity", tables_dir, root)
    tag = source_tag(spark, tables_dir, [*KEYS, "change_log"])
    counts, quarantine = VersionedTable(spark, f"{folder}/counts"), PartitionedTable(spark, f"{folder}/quarantine", "relation")
    if counts.latest_path() and counts.latest_path() == counts.committed_path(tag):
        return counts.read()

    src, relations = Tables(spark, tables_dir), RELATIONS + RECORD_RELATIONS
    named = {r.child for r in RECORD_RELATIONS} | {r.parent for r in RECORD_RELATIONS} - set(KEYS)
    records = src.change_log.filter(F.col("source_table").isin(sorted(named)))
    stacked = [present_keys(getattr(src, table), key, RELATIONS, table) for table, key in KEYS.items()]
    stacked.append(present_keys(records, "record_id", RECORD_RELATIONS))
    work = new_run_folder(spark, "references")
    reduce(DataFrame.unionByName, stacked).write.parquet(f"{work}/keys")
    keys = spark.read.parquet(f"{work}/keys")
    referenced(keys).write.parquet(f"{work}/states")
    states = spark.read.parquet(f"{work}/states")
    quarantine.replace(broken(keys, states), None, tag)
    return counts.commit(summary(states, relations), tag)
