"""Corpus queries that plain SQL can state return the same rows as DuckDB."""

import os

import duckdb
import pytest

from dispensa.llm import jobs
from dispensa.llm.line_dedup import KEPT_LINES_SQL
from dispensa.llm.url_rules import URL_VERDICT_SQL
from dispensa.session import build_session


@pytest.mark.parametrize("query, table, sql", [
    (jobs.line_digests, "documents", KEPT_LINES_SQL), (jobs.url_verdicts, "pages", URL_VERDICT_SQL)])
def test_same_rows(query, table, sql):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    db = duckdb.connect()
    db.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{folder}/{table}.parquet')")
    spark = build_session("local[4]", shuffle_partitions=4, app="dispensa-llm-tests")
    assert sorted(map(tuple, query(spark, folder).collect())) == sorted(db.execute(sql).fetchall())
