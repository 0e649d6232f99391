"""Structured Streaming jobs over history tables arriving as files.

Both jobs keep their running state in Spark's state store (one row per key,
spread over executors and checkpointed) and upsert each micro-batch's changed keys
into a month-partitioned table, rewriting only the months those keys touch. Each
batch leaves a marker named by its batch id; a batch replayed after a restart finds
its marker and writes nothing, so the sink is exactly-once.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dispensa.operators.maintenance import PartitionedTable
from dispensa.sources.tables import SCHEMAS

# Input of one micro-batch. Each batch costs a fixed number of jobs, so their number has to
# follow the amount of data, not the number of files.
BATCH_BYTES = 1 << 30

# Most partitions of a stream's state, ample for one batch. Each of their tasks reports to
# Spark's driver on all of them, so what the driver receives grows with their number squared.
STATE_PARTITIONS = 200


def table_stream(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One table of a folder, read as a stream under its declared schema: ``name.parquet``,
    a single file or a folder of part files, and any ``name-*.parquet`` that arrive later."""
    return (spark.readStream.schema(SCHEMAS[name]).option("maxBytesPerTrigger", BATCH_BYTES)
            .parquet(f"{tables_dir.rstrip('/')}/{name}{{.parquet,-*.parquet}}"))


def _run(stream: DataFrame, table: PartitionedTable, key: list[str], checkpoint: str, mode: str) -> None:
    def write(batch: DataFrame, batch_id: int) -> None:
        tag = f"batch-{batch_id:09d}"
        if table.finished(tag):
            return
        # an upsert reads the batch several times: run the stateful plan once
        staging = f"{table.path}.staging/{tag}-{uuid.uuid4().hex[:12]}"
        batch.write.parquet(staging)
        rows = table.spark.read.parquet(staging)
        if not table.exists():
            table.replace(rows, None, tag)
        else:
            table.upsert(rows, rows.select(*key), key, tag)

    # a stream copies the session's settings as it starts; one that resumes keeps its partitions
    conf, setting = table.spark.conf, "spark.sql.shuffle.partitions"
    partitions = conf.get(setting)
    conf.set(setting, str(min(int(partitions), STATE_PARTITIONS)))
    try:
        query = (stream.writeStream.outputMode(mode).option("checkpointLocation", checkpoint)
                 .foreachBatch(write).trigger(availableNow=True).start())
    finally:
        conf.set(setting, partitions)
    query.awaitTermination()


def latest_orders_stream(versions: DataFrame) -> DataFrame:
    """Newest row per order so far (greatest created_at, then updated_at, then
    row_hash), kept in the state store; inactive newest rows are kept too so that a
    late, older active row can never bring a deleted order back."""
    newest = F.max(F.struct("created_at", "updated_at", "row_hash", "is_active", "status", "confirmed"))
    return versions.groupBy("order_id").agg(newest.alias("_n")).select("order_id", "_n.*")


def order_change_capture(spark: SparkSession, source_dir: str, target_root: str) -> DataFrame:
    """Fold order header versions arriving as a stream into the current keyed order
    table; orders whose newest row is inactive are left out of the result."""
    table = PartitionedTable(spark, f"{target_root}/table", "created_month")
    stream = latest_orders_stream(table_stream(spark, source_dir, "order_versions")).withColumn(
        "created_month", F.trunc(F.to_date("created_at"), "month"))
    _run(stream, table, ["order_id"], f"{target_root}/checkpoint", "update")
    if not table.exists():
        return stream.sparkSession.createDataFrame([], "order_id long, row_hash string, status int, "
                                                       "confirmed timestamp_ntz, created_at timestamp_ntz")
    return (table.read().filter(F.col("is_active") == 1)
            .select("order_id", "row_hash", "status", "confirmed", "created_at"))


def stock_move_workload(spark: SparkSession, source_dir: str, target_root: str) -> DataFrame:
    """Daily workload per warehouse and direction from stock moves arriving as a
    stream: repeated rows of one movement are dropped by the state store before they
    are counted, and late rows for old days still update their day."""
    moves = table_stream(spark, source_dir, "stock_moves").dropDuplicates(["movement_id"])
    workload = (moves.groupBy(F.to_date("created").alias("stat_date"), "warehouse_id", "is_out")
                .agg(F.count("*").alias("moves"), F.sum("cases").cast("decimal(26,6)").alias("cases"),
                     F.sum("loose").cast("decimal(26,6)").alias("loose")))
    table = PartitionedTable(spark, f"{target_root}/table", "stat_month")
    workload = workload.withColumn("stat_month", F.trunc("stat_date", "month"))
    _run(workload, table, ["stat_date", "warehouse_id", "is_out"], f"{target_root}/checkpoint", "update")
    if not table.exists():
        return spark.createDataFrame([], "stat_date date, warehouse_id long, is_out int, moves long, "
                                         "cases decimal(26,6), loose decimal(26,6)")
    return table.read().select("stat_date", "warehouse_id", "is_out", "moves", "cases", "loose")
