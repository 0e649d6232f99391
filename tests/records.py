"""Change logs made up from a few records, and histories as they stood on a day, for tests."""

import datetime as dt

from pyspark.sql import functions as F

from dispensa.operators.capture import history_as_of
from dispensa.operators.history import dedupe
from dispensa.sources.tables import SCHEMAS, VERSION_KEYS


def at(day, hour=0):
    return dt.datetime(2024, 1, day, hour)


def log(spark, **tables):
    """A change log from lists of rows by source table; ``seen`` and ``active`` set the audit columns."""
    rows = []
    for source, records in tables.items():
        for r in records:
            seen = at(r.get("seen", 1))
            full = {**r, "source_table": source, "created_at": seen, "updated_at": at(r["left"]) if "left" in r else seen,
                    "is_active": r.get("active", 1), "row_hash": repr(sorted(r.items(), key=str))}
            rows.append(tuple(full.get(f.name) for f in SCHEMAS["change_log"].fields))
    return spark.createDataFrame(rows, SCHEMAS["change_log"])


def known_at(versions, name, day):
    """The history table ``name`` as a run on ``day`` would have read it: no row and no stamp is later."""
    now = F.lit(day).cast("timestamp_ntz")
    then = history_as_of(dedupe(versions, VERSION_KEYS[name]), VERSION_KEYS[name][:-2], now)
    touched = F.when(F.col("is_active") == 1, F.col("created_at")).otherwise(F.least(F.col("updated_at"), now))
    return then.withColumn("updated_at", touched).select(*SCHEMAS[name].names).coalesce(1)
