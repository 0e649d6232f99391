"""Declared schemas of the raw warehouse tables and readers that enforce them.

Each table is one Parquet dataset named after the table inside a folder. The
schemas below are the contract with the upstream extract: ids are ``long``,
times are wall-clock ``timestamp_ntz``, money is ``decimal(18,4)``, quantities
``decimal(16,6)`` and unit costs ``decimal(20,10)``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

L = T.LongType()
I = T.IntegerType()
S = T.StringType()
D = T.DoubleType()
TS = T.TimestampNTZType()
MONEY = T.DecimalType(18, 4)
QTY = T.DecimalType(16, 6)
COST = T.DecimalType(20, 10)

AUDIT = [("row_hash", S), ("created_at", TS), ("updated_at", TS), ("is_active", I)]


def _struct(fields) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SCHEMAS: dict[str, T.StructType] = {
    "business_units": _struct([
        ("unit_id", L), ("unit_name", S), ("parent_id", L), ("province", S), ("city", S),
        ("region_code", I), ("is_unit", I), ("finance_class", I)]),
    "customer_versions": _struct([
        ("customer_id", L), ("customer_name", S), ("type_code", I), ("finance_code", I),
        ("is_strategic", I), ("home_unit_id", L), ("credit_control_type", I), ("credit_days", I),
        ("credit_months", I)] + AUDIT),
    "product_versions": _struct([
        ("product_id", L), ("product_name", S), ("scope_code", I), ("class_code", I),
        ("finance_code", I), ("storage_code", I), ("is_device", I), ("pack_size", QTY),
        ("can_buy", I), ("can_sell", I), ("can_return", I), ("is_stopped", I)] + AUDIT),
    "order_versions": _struct([
        ("order_id", L), ("unit_id", L), ("customer_id", L), ("department_id", L),
        ("salesperson_id", L), ("clerk_id", L), ("web_order_id", L), ("tender_ref", S),
        ("marketplace_ref", S), ("created", TS), ("confirmed", TS), ("status", I),
        ("sale_type", I), ("sale_mode", I), ("fix_mode", I), ("credit_status", I), ("source", I),
        ("storage_id", L), ("web_amount_x10000", L), ("placed_by_rep", I)] + AUDIT),
    "order_line_versions": _struct([
        ("line_id", L), ("order_id", L), ("product_id", L), ("batch_id", L), ("quantity", QTY),
        ("unit_price", MONEY), ("amount", MONEY), ("batch_price", COST), ("batch_net_price", COST),
        ("settle_flag", I), ("tender_won", I)] + AUDIT),
    "settlement_lines": _struct([
        ("settlement_line_id", L), ("settlement_id", L), ("sales_line_id", L), ("product_id", L),
        ("quantity", QTY), ("amount", MONEY), ("net_amount", MONEY), ("cost", MONEY),
        ("collect_flag", I), ("settle_status", I), ("settle_created", TS), ("settle_confirmed", TS),
        ("clerk_id", L)] + AUDIT),
    "receipt_lines": _struct([
        ("receipt_line_id", L), ("receipt_id", L), ("settlement_line_id", L), ("amount", MONEY),
        ("applied", TS), ("method", I), ("receipt_status", I), ("receipt_confirmed", TS),
        ("is_insurance", I)] + AUDIT),
    "quota_terms": _struct([
        ("agreement_id", L), ("unit_id", L), ("product_id", L), ("starts", TS), ("ends", TS),
        ("control_type", I), ("fixed_days", I), ("months", I), ("cutoff_day", I),
        ("customer_id", L), ("quota", QTY), ("updated_at", TS), ("is_active", I)]),
    "campaigns": _struct([
        ("campaign_id", L), ("unit_id", L), ("campaign_name", S), ("starts", TS), ("ends", TS),
        ("product_ids", T.ArrayType(L)), ("customer_ids", T.ArrayType(L)),
        ("excluded_ids", T.ArrayType(L)), ("customer_segment", S), ("is_active", I),
        ("updated_at", TS)]),
    "web_listings": _struct([
        ("listing_id", L), ("kind", S), ("unit_id", L), ("customer_id", L), ("product_id", L),
        ("buyer_id", L), ("salesperson_id", L), ("created_at", TS), ("updated_at", TS),
        ("is_active", I)]),
    "inbound_lines": _struct([
        ("inbound_line_id", L), ("inbound_id", L), ("warehouse_id", L), ("owner_id", L),
        ("product_id", L), ("category", S), ("operation", S), ("is_automatic", I),
        ("is_recheck", I), ("inspection_id", L), ("movement_id", L), ("auto_location_id", L),
        ("ordered", TS), ("received", TS), ("inspected", TS), ("shelved", TS),
        ("auto_shelved", TS), ("cases", QTY), ("loose", QTY), ("updated_at", TS)]),
    "stock_moves": _struct([
        ("movement_id", L), ("task_id", L), ("task_type", I), ("source_type", I), ("is_out", I),
        ("warehouse_id", L), ("owner_id", L), ("product_id", L), ("section_id", L),
        ("operator_id", L), ("wave_id", L), ("box_no", S), ("carton_type", S), ("created", TS),
        ("finished", TS), ("cases", QTY), ("loose", QTY), ("pack_size", QTY), ("trace_ref", S),
        ("updated_at", TS)]),
    "store_turnover": _struct([
        ("row_no", L), ("store_id", L), ("month", T.DateType()), ("store_type", S), ("sales", D),
        ("sold_qty", D), ("opening_qty", D), ("closing_qty", D), ("mean_stock", D), ("turnover", D)]),
    "credit_bills": _struct([
        ("bill_id", L), ("kind", S), ("order_id", L), ("settlement_line_id", L), ("unit_id", L), ("customer_id", L),
        ("salesperson_id", L), ("billed", TS), ("amount", MONEY), ("updated_at", TS), ("is_active", I)]),
    "outlets": _struct([
        ("outlet_id", L), ("kind", S), ("province", S), ("city", S), ("latitude", T.DecimalType(10, 6)),
        ("longitude", T.DecimalType(10, 6)), ("outlet_name", S), ("address", S), ("type_name", S), ("status", S)]),
    # The approval, transport and retail systems share one history; ``source_table`` says whose row it is.
    "change_log": _struct(
        [("record_id", L), ("source_table", S)]
        + [(c, L) for c in (
            "request_id", "task_id", "operator_id", "order_id", "settlement_line_id", "unit_id", "parent_id", "dispatch_id",
            "shipment_id", "warehouse_id", "owner_id", "store_id", "cashier_id", "member_id", "card_type_id", "clerk_id",
            "customer_id")]
        + [(c, S) for c in (
            "staff_name", "staff_code", "bill_no", "node", "comment", "kind", "class_name", "vehicle_no", "company_name",
            "department", "store_name", "store_type", "tax_no", "branch_tax_no", "card_type_name", "member_name", "card_no",
            "prescription_name")]
        + [(c, TS) for c in (
            "submitted", "notified", "decided", "expires", "created", "ordered", "printed", "loaded", "signed", "sold", "entered")]
        + [(c, I) for c in ("status", "level", "is_printed", "out_mode", "line_count", "delivery_status", "is_signed")]
        + [("due", MONEY), ("received", MONEY)] + AUDIT),
}

# Columns whose values identify one stored version; rows equal in them are copies
# left by re-run loads, so de-duplicating on them is the same as on whole rows.
VERSION_KEYS: dict[str, list[str]] = {
    "customer_versions": ["customer_id", "created_at", "row_hash"],
    "product_versions": ["product_id", "created_at", "row_hash"],
    "order_versions": ["order_id", "created_at", "row_hash"],
    "order_line_versions": ["line_id", "created_at", "row_hash"],
    "settlement_lines": ["settlement_line_id", "created_at", "row_hash"],
    "receipt_lines": ["receipt_line_id", "created_at", "row_hash"],
    "inbound_lines": ["inbound_line_id"],
    "stock_moves": ["movement_id"],
    "change_log": ["source_table", "record_id", "created_at", "row_hash"],
}


class SchemaMismatch(ValueError):
    """A declared column is missing from the source or stored with another type."""


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def check_schema(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select the declared columns with their declared types, or fail.

    A missing column or a column stored with a different type is an error, never a
    silent null or cast; extra source columns are dropped.
    """
    stored = {f.name: f.dataType for f in df.schema.fields}
    missing = [f.name for f in schema.fields if f.name not in stored]
    if missing:
        raise SchemaMismatch(f"missing declared columns: {missing}")
    mistyped = [
        f"{f.name}: declared {f.dataType.simpleString()}, stored {stored[f.name].simpleString()}"
        for f in schema.fields
        if stored[f.name] != f.dataType
    ]
    if mistyped:
        raise SchemaMismatch("mistyped columns: " + "; ".join(mistyped))
    return df.select(*[f.name for f in schema.fields])


def typed_scan(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a Parquet dataset under a declared schema (see :func:`check_schema`)."""
    return check_schema(spark.read.parquet(path), schema)


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one raw table of the warehouse, checked against its declared schema."""
    return typed_scan(spark, table_path(tables_dir, name), SCHEMAS[name])


class Tables:
    """The raw tables of one warehouse folder, each read on first use under its
    declared schema.

    ``Tables(spark, folder)`` reads Parquet files named after the tables;
    ``Tables.of(name=frame, ...)`` wraps DataFrames that are already built, which is
    how small hand-made inputs are fed to the same model code.
    """

    def __init__(self, spark: SparkSession | None = None, tables_dir: str | None = None, **frames: DataFrame):
        self._spark = spark
        self._dir = tables_dir
        self._frames: dict[str, DataFrame] = dict(frames)

    @classmethod
    def of(cls, **frames: DataFrame) -> Tables:
        return cls(None, None, **frames)

    def records(self, source_table: str) -> DataFrame:
        """History of one source table of the change log; the filter reaches the scan."""
        return self.change_log.filter(F.col("source_table") == source_table)

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        frames = self.__dict__["_frames"]
        if name not in frames:
            if name not in SCHEMAS or self._dir is None:
                raise AttributeError(f"no table {name!r}")
            frames[name] = read_table(self._spark, self._dir, name)
        return frames[name]
