"""Warehouse facts and reports: inbound lead times, workload and service levels,
stock movements, picks, put-aways, waves and trace scans.

Subtotal rows ("all" categories, all owners) come from one aggregation with
grouping sets instead of a second scan per level, and per-activity counts from one
pass that stacks each line's activities (explode) before a single ``groupBy``.
Exact percentiles use Spark's ``percentile``, which keeps a value-count map per
group; the approximate variant keeps a fixed-size sketch instead.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dispensa.functions.columns import clean_numeric_id, exact_mean, normalize_label, whole_minutes
from dispensa.functions.worktime import warehouse_minutes
from dispensa.operators.history import newest_per_key, point_in_time_join
from dispensa.operators.windows import running_total
from dispensa.plans.dimensions import product_intervals, storage_category
from dispensa.sources.tables import Tables

SUM_QTY = T.DecimalType(26, 6)
ALL = "all"
STAGES = ["order_receipt", "receipt_inspect", "inspect_shelf", "receipt_shelf"]


def unique_inbound(src: Tables) -> DataFrame:
    """Inbound lines with re-run copies removed (copies share the line id)."""
    return src.inbound_lines.dropDuplicates(["inbound_line_id"])


def unique_moves(src: Tables) -> DataFrame:
    """Stock moves with re-run copies removed (copies share the movement id)."""
    return src.stock_moves.dropDuplicates(["movement_id"])


def shelf_time() -> Column:
    return F.coalesce(F.col("shelved"), F.col("auto_shelved"))


def _stage_ends() -> dict[str, tuple[Column, Column]]:
    return {"order_receipt": (F.col("ordered"), F.col("received")),
            "receipt_inspect": (F.col("received"), F.col("inspected")),
            "inspect_shelf": (F.col("inspected"), shelf_time()),
            "receipt_shelf": (F.col("received"), shelf_time())}


def _with_stage_minutes(df: DataFrame) -> DataFrame:
    cols = []
    for stage, (s, e) in _stage_ends().items():
        exists = s.isNotNull() & e.isNotNull()
        cols.append(F.when(exists, whole_minutes(s, e)).alias(f"{stage}_min"))
        if stage != "receipt_shelf":
            cols.append(F.when(exists, warehouse_minutes(s, e)).alias(f"{stage}_work"))
    df = df.select("*", *cols)
    # receipt to shelf in working time is the sum of its two stages
    return df.withColumn("receipt_shelf_work", F.when(
        F.col("inspect_shelf_work").isNotNull(),
        F.coalesce(F.col("receipt_inspect_work"), F.lit(0)) + F.col("inspect_shelf_work")))


LEAD_TIME_COLS = ["inbound_line_id", "warehouse_id", "owner_id", "order_receipt_min", "order_receipt_work",
                  "receipt_inspect_min", "receipt_inspect_work", "inspect_shelf_min", "inspect_shelf_work",
                  "receipt_shelf_min", "receipt_shelf_work"]


def inbound_lead_times(src: Tables, lines: DataFrame | None = None) -> DataFrame:
    """Elapsed and working minutes of each inbound line across its four stages."""
    lines = lines if lines is not None else unique_inbound(src)
    return _with_stage_minutes(lines).select(*LEAD_TIME_COLS)


def receipt_to_shelf_minutes(src: Tables) -> DataFrame:
    """Working and elapsed minutes from receipt to manual, else automated, shelving."""
    d = unique_inbound(src)
    s, e = F.col("received"), shelf_time()
    return d.select("inbound_line_id", warehouse_minutes(s, e).alias("working_minutes"),
                    whole_minutes(s, e).alias("elapsed_minutes"))


def _category(df: DataFrame) -> DataFrame:
    return df.withColumn("category_norm", normalize_label("category"))


def inbound_daily(src: Tables) -> DataFrame:
    """Per day, warehouse, owner, category and operation: each activity counted on its
    own date, with receipt speed on the receipt date and shelving speed on the shelf
    date. Rechecks and automatic tasks are left out."""
    d = _category(unique_inbound(src)).filter((F.col("is_recheck") != 1) & (F.col("is_automatic") != 1))
    d = _with_stage_minutes(d)
    acts = {"ordered": F.col("ordered"), "received": F.col("received"), "inspected": F.col("inspected"),
            "shelved": F.col("shelved"), "auto_shelved": F.col("auto_shelved"), "shelf": shelf_time()}
    stacked = d.select("warehouse_id", "owner_id", "category_norm", "operation", "order_receipt_min",
                       "receipt_shelf_min",
                       F.datediff(F.to_date("received"), F.to_date("ordered")).alias("_days"),
                       F.explode(F.array(*[F.struct(F.lit(a).alias("act"), F.to_date(c).alias("stat_date"))
                                           for a, c in acts.items()])).alias("_a"))
    stacked = stacked.select("*", "_a.*").filter(F.col("stat_date").isNotNull())
    act = F.col("act")
    on_receipt = act == "received"
    on_shelf = act == "shelf"
    stacked = stacked.withColumn("_receipt_min", F.when(on_receipt, F.col("order_receipt_min")))
    g = stacked.groupBy("stat_date", "warehouse_id", "owner_id", "category_norm", "operation").agg(
        *[F.count_if(act == a).alias(f"{a}_lines") for a in ["ordered", "received", "inspected", "shelved",
                                                             "auto_shelved"]],
        exact_mean("_receipt_min", 2, 60).alias("mean_receipt_hours"),
        F.count_if(on_receipt & (F.col("_days") <= 2)).alias("received_2d"),
        F.count_if(on_receipt & (F.col("_days") <= 7)).alias("received_7d"),
        F.count_if(on_shelf & (F.col("receipt_shelf_min") <= 1440)).alias("shelved_24h"),
        F.count_if(on_shelf & (F.col("receipt_shelf_min") <= 2880)).alias("shelved_48h"),
        F.count_if(~on_shelf).alias("_activity"))
    return g.filter(F.col("_activity") > 0).drop("_activity")


def _all_label(c: str) -> Column:
    return F.when(F.grouping(c) == 1, F.lit(ALL)).otherwise(F.col(c)).alias(f"_{c}_label")


def _relabel(df: DataFrame, *cols: str) -> DataFrame:
    """Replace grouping columns by their labelled copies (see :func:`_all_label`)."""
    for c in cols:
        df = df.drop(c).withColumnRenamed(f"_{c}_label", c)
    return df


def inbound_owner_workload(src: Tables, grain: str = "day") -> DataFrame:
    """Inbound workload per period of receipt, warehouse, owner and category, plus an
    'all' category row from the same aggregation (grouping sets)."""
    d = _category(unique_inbound(src)).filter(F.col("received").isNotNull())
    period = "stat_date" if grain == "day" else "stat_month"
    day = F.to_date("received")
    d = d.withColumn(period, day if grain == "day" else F.trunc(day, "month")).drop("category").withColumnRenamed(
        "category_norm", "category")
    keys = [period, "warehouse_id", "owner_id"]
    g = d.groupingSets([[*keys, "category"], keys], *keys, "category").agg(
        _all_label("category"),
        F.count("*").alias("received_lines"),
        F.sum("cases").cast(SUM_QTY).alias("received_cases"),
        F.sum("loose").cast(SUM_QTY).alias("received_loose"),
        F.count("inspected").alias("inspected_lines"),
        F.count("shelved").alias("manual_shelved_lines"),
        F.count("auto_shelved").alias("auto_shelved_lines"),
        F.count_distinct("product_id").alias("products"))
    return _relabel(g, "category").select(*keys, "category", "received_lines", "received_cases", "received_loose",
                                           "inspected_lines", "manual_shelved_lines", "auto_shelved_lines",
                                           "products")


def _stacked_stages(src: Tables) -> DataFrame:
    """One row per existing stage of every non-automatic inbound line, dated by the
    stage's end."""
    d = _with_stage_minutes(_category(unique_inbound(src)).filter(F.col("is_automatic") != 1))
    ends = {st: e for st, (_, e) in _stage_ends().items()}
    starts = {st: s for st, (s, _) in _stage_ends().items()}
    items = [F.when(starts[st].isNotNull() & ends[st].isNotNull(), F.struct(
        F.lit(st).alias("stage"), F.to_date(ends[st]).alias("_end_day"),
        F.col(f"{st}_min").alias("_min"), F.col(f"{st}_work").alias("_work")))
        for st in STAGES]
    s = d.select("warehouse_id", F.col("category_norm").alias("category"),
                 F.explode(F.filter(F.array(*items), lambda x: x.isNotNull())).alias("_s"))
    return s.select("warehouse_id", "category", "_s.*")


def inbound_service(src: Tables, grain: str = "day") -> DataFrame:
    """Mean, median and p95 of elapsed and working hours per stage and completion
    period, warehouse and category (plus 'all'), with shares within 24 and 48 hours.
    Every statistic is computed from the detail lines of its period."""
    s = _stacked_stages(src)
    period = "stat_date" if grain == "day" else "stat_month"
    s = s.withColumn(period, F.col("_end_day") if grain == "day" else F.trunc("_end_day", "month"))
    hours, work = F.col("_min") / 60.0, F.col("_work") / 60.0
    s = (s.withColumn("_in24", F.when(F.col("_min") <= 1440, 1).otherwise(0))
         .withColumn("_in48", F.when(F.col("_min") <= 2880, 1).otherwise(0)))
    keys = [period, "warehouse_id", "stage"]
    g = s.groupingSets([[*keys, "category"], keys], *keys, "category").agg(
        _all_label("category"),
        F.count("*").alias("lines"),
        exact_mean("_min", 4, 60).alias("mean_hours"),
        F.percentile(hours, [0.5, 0.95]).alias("_p"),
        exact_mean("_work", 4, 60).alias("mean_work_hours"),
        F.percentile(work, [0.5, 0.95]).alias("_pw"),
        exact_mean("_in24", 4).alias("within_24h"),
        exact_mean("_in48", 4).alias("_w48"))
    return _relabel(g, "category").select(
        period, "warehouse_id", "category", "stage", "lines", "mean_hours",
        F.col("_p")[0].alias("median_hours"), F.col("_p")[1].alias("p95_hours"), "mean_work_hours",
        F.col("_pw")[0].alias("median_work_hours"), F.col("_pw")[1].alias("p95_work_hours"), "within_24h",
        F.when(F.col("stage") == "receipt_shelf", F.col("_w48")).alias("within_48h"))


def receipt_delay(src: Tables, grain: str = "day", before: str | None = None) -> DataFrame:
    """Median and p95 calendar days from order to receipt per receipt period and
    warehouse: by owner and operation, all owners (-1) by operation, and all of both.
    Every received line counts, repeats included."""
    d = src.inbound_lines.filter(F.col("received").isNotNull())
    period = "stat_date" if grain == "day" else "stat_month"
    day = F.to_date("received")
    d = d.withColumn(period, day if grain == "day" else F.trunc(day, "month")).withColumn(
        "days", F.datediff(F.to_date("received"), F.to_date("ordered")).cast("double"))
    if before is not None:
        d = d.filter(F.col(period) < F.lit(before).cast("date"))
    keys = [period, "warehouse_id"]
    g = d.groupingSets([[*keys, "owner_id", "operation"], [*keys, "operation"], keys],
                       *keys, "owner_id", "operation").agg(
        F.when(F.grouping("owner_id") == 1, F.lit(-1).cast("long")).otherwise(F.col("owner_id"))
        .alias("_owner_id_label"),
        _all_label("operation"),
        F.count("*").alias("lines"),
        F.percentile("days", [0.5, 0.95]).alias("_p"))
    return _relabel(g, "owner_id", "operation").select(
        period, "warehouse_id", "owner_id", "operation", "lines",
        F.col("_p")[0].alias("median_days"), F.col("_p")[1].alias("p95_days"))


def approx_lead_time_quantiles(src: Tables, accuracy: int = 10_000) -> DataFrame:
    """Approximate monthly median and p95 of order-to-receipt hours per warehouse
    (a fixed-size quantile sketch per group; rank error about 1/accuracy)."""
    d = src.inbound_lines.filter(F.col("ordered").isNotNull() & F.col("received").isNotNull())
    hours = (whole_minutes("ordered", "received") / 60.0).alias("hours")
    g = (d.select(F.trunc(F.to_date("received"), "month").alias("stat_month"), "warehouse_id", hours)
         .groupBy("stat_month", "warehouse_id")
         .agg(F.count("*").alias("lines"), F.percentile_approx("hours", [0.5, 0.95], accuracy).alias("_p")))
    return g.select("stat_month", "warehouse_id", "lines", F.col("_p")[0].alias("median_hours"),
                    F.col("_p")[1].alias("p95_hours"))


# --- stock movements -------------------------------------------------------------------

def direction(is_out: Column) -> Column:
    return F.when(is_out == 1, "out").otherwise("in")


def stock_movements(src: Tables, moves: DataFrame | None = None) -> DataFrame:
    """Movements with the storage category of the product version valid at the
    movement time; movements without such a version are dropped."""
    moves = moves if moves is not None else unique_moves(src)
    versions = product_intervals(src.product_versions).withColumn(
        "storage_category", storage_category(F.col("storage_code"), F.col("class_code")))
    m = point_in_time_join(moves, versions, "product_id", "created", ["storage_category"], how="inner")
    return m.withColumn("direction", direction(F.col("is_out")))


def picks(src: Tables) -> DataFrame:
    """Manual picks: order (source 2) and wave (source 3) picks of task type 1 and
    replenishment picks (task 2, source 4); cases rounded up from units."""
    m = unique_moves(src).filter(F.col("carton_type").isNull())
    kind = (F.when((F.col("task_type") == 1) & (F.col("source_type") == 2), "order")
            .when((F.col("task_type") == 1) & (F.col("source_type") == 3), "wave")
            .when((F.col("task_type") == 2) & (F.col("source_type") == 4), "replenishment"))
    m = m.withColumn("pick_kind", kind).filter(F.col("pick_kind").isNotNull())
    no_size = F.col("pack_size").isNull() | (F.col("pack_size") == 0)
    cases = F.when(no_size, F.lit(0)).otherwise(F.ceil(F.try_divide(F.col("loose"), F.col("pack_size"))))
    return m.select("movement_id", "warehouse_id", "owner_id", "pick_kind", "loose",
                    cases.cast("long").alias("pick_cases"),
                    F.when(F.col("finished").isNotNull(), whole_minutes("created", "finished")).alias("pick_minutes"))


def auto_picks(src: Tables) -> DataFrame:
    """Automated carton picks: loose cartons (A) count one line with their units;
    other cartons count units divided by pack size."""
    m = unique_moves(src).filter(F.col("carton_type").isNotNull())
    carton = F.upper(F.trim(F.col("carton_type")))
    loose = carton == "A"
    no_size = F.col("pack_size").isNull() | (F.col("pack_size") == 0)
    cases = F.when(loose, F.lit(0)).when(no_size, F.lit(None)).otherwise(
        F.round(F.try_divide(F.col("loose"), F.col("pack_size")), 6))
    return m.select("movement_id", "warehouse_id", "owner_id", carton.alias("carton"),
                    F.when(loose, 1).otherwise(0).alias("loose_lines"),
                    F.when(loose, F.col("loose")).otherwise(F.lit(0)).cast(T.DecimalType(16, 6)).alias("loose_units"),
                    cases.cast(T.DecimalType(24, 6)).alias("cases"))


def putaways(src: Tables) -> DataFrame:
    """Inbound (source 1) and replenishment (source 4) put-aways of task type 3."""
    m = unique_moves(src).filter(F.col("task_type") == 3)
    kind = F.when(F.col("source_type") == 1, "inbound").when(F.col("source_type") == 4, "replenishment")
    m = m.withColumn("kind", kind).filter(F.col("kind").isNotNull())
    return m.select("movement_id", "warehouse_id", "owner_id", "kind", "cases", "loose",
                    F.when(F.col("finished").isNotNull(), whole_minutes("created", "finished")).alias("minutes"))


def auto_putaways(src: Tables) -> DataFrame:
    """Inbound lines shelved by the automated store: location, cases, loose units and
    minutes from inspection to shelving."""
    lines = src.inbound_lines.dropDuplicates(["inbound_line_id"]).filter(F.col("auto_location_id").isNotNull())
    return lines.select(
        "inbound_line_id", "auto_location_id", "warehouse_id", "owner_id", "product_id", "auto_shelved", "cases", "loose",
        F.when(F.col("cases") > 0, 1).otherwise(0).alias("case_lines"),
        F.when(F.col("loose") > 0, 1).otherwise(0).alias("loose_lines"),
        whole_minutes("inspected", "auto_shelved").alias("minutes"))


def wave_boxes(src: Tables) -> DataFrame:
    """Per picking wave: distinct boxes, their sorted list, cases and movements."""
    m = unique_moves(src).filter(F.col("wave_id").isNotNull())
    boxes = F.array_sort(F.collect_set("box_no"))
    return m.groupBy("wave_id").agg(
        F.count_distinct("box_no").alias("boxes"), F.array_join(boxes, ",").alias("box_list"),
        F.coalesce(F.sum("cases"), F.lit(0)).cast(SUM_QTY).alias("cases"),
        F.count("*").alias("movements"))


def trace_scans(src: Tables) -> DataFrame:
    """Trace-code scans with direction and the numeric source id parsed from the
    scanned text (the task id when nothing was scanned)."""
    m = unique_moves(src)
    return m.select("movement_id", direction(F.col("is_out")).alias("direction"),
                    clean_numeric_id("trace_ref", "task_id").alias("source_id"))


def outbound_owner_workload(src: Tables, grain: str = "day") -> DataFrame:
    """Outbound workload per period, warehouse, owner and storage category plus an
    'all' row; distinct boxes are reported on the 'all' row only."""
    m = stock_movements(src).filter(F.col("direction") == "out")
    period = "stat_date" if grain == "day" else "stat_month"
    day = F.to_date("created")
    m = m.withColumn(period, day if grain == "day" else F.trunc(day, "month")).withColumnRenamed(
        "storage_category", "category")
    keys = [period, "warehouse_id", "owner_id"]
    g = m.groupingSets([[*keys, "category"], keys], *keys, "category").agg(
        _all_label("category"),
        F.count_if(F.col("carton_type").isNull()).alias("manual_lines"),
        F.count_if(F.col("carton_type").isNotNull()).alias("auto_lines"),
        F.sum("cases").cast(SUM_QTY).alias("cases"),
        F.sum("loose").cast(SUM_QTY).alias("loose"),
        F.count_distinct("operator_id").alias("operators"),
        F.when(F.grouping("category") == 1, F.count_distinct("box_no")).alias("boxes"))
    return _relabel(g, "category").select(*keys, "category", "manual_lines", "auto_lines", "cases", "loose",
                                     "operators", "boxes")


# --- inbound and outbound headers ---------------------------------------------------------

def inbound_line_fact(src: Tables) -> DataFrame:
    """Inbound lines with their receipt day, calendar days from order to receipt, the
    storage category of the product version valid when ordered ('other' without
    one), and recheck and automatic-task flags."""
    lines = unique_inbound(src)
    versions = product_intervals(src.product_versions).withColumn(
        "storage_category", storage_category(F.col("storage_code"), F.col("class_code")))
    lines = point_in_time_join(lines, versions, "product_id", "ordered", ["storage_category"], prefix="v_")
    return lines.select(
        "inbound_line_id", "inbound_id", "warehouse_id", "owner_id", "product_id", "operation", "ordered",
        F.to_date("ordered").alias("order_date"), "received", F.to_date("received").alias("receive_date"),
        F.datediff(F.to_date("received"), F.to_date("ordered")).alias("days_to_receipt"),
        F.coalesce(F.col("v_storage_category"), F.lit("other")).alias("storage_category"),
        F.coalesce(F.col("is_recheck"), F.lit(0)).alias("is_recheck"),
        F.coalesce(F.col("is_automatic"), F.lit(0)).alias("is_automatic"))


def inbound_orders(src: Tables) -> DataFrame:
    """Inbound order headers: warehouse, owner and operation (of the first line),
    order time, line count, automatic-task flag and a status from the lines' progress:
    'shelved' when every line is shelved, 'received' when every line is received,
    else 'open'."""
    lines = unique_inbound(src)
    first = F.struct("ordered", "inbound_line_id")
    g = lines.groupBy("inbound_id").agg(
        F.min_by(F.struct("warehouse_id", "owner_id", "operation"), first).alias("_h"),
        F.min("ordered").alias("ordered"), F.count("*").alias("lines"),
        F.max(F.coalesce(F.col("is_automatic"), F.lit(0))).alias("is_automatic"),
        F.bool_and(shelf_time().isNotNull()).alias("_shelved"),
        F.bool_and(F.col("received").isNotNull()).alias("_received"))
    status = F.when(F.col("_shelved"), "shelved").when(F.col("_received"), "received").otherwise("open")
    return g.select("inbound_id", "_h.*", "ordered", "lines", "is_automatic", status.alias("status"))


def inspections(src: Tables) -> DataFrame:
    """Per inspection: its lines, first inspection time, and inspected cases and loose
    units."""
    lines = unique_inbound(src).filter(F.col("inspection_id").isNotNull())
    return lines.groupBy("inspection_id").agg(
        F.min_by("warehouse_id", "inbound_line_id").alias("warehouse_id"), F.count("*").alias("lines"),
        F.min("inspected").alias("inspected"),
        F.sum("cases").cast(SUM_QTY).alias("cases"), F.sum("loose").cast(SUM_QTY).alias("loose"))


def waves(src: Tables) -> DataFrame:
    """Picking wave headers: warehouse and owner (of the first move), first creation,
    last finish, movements and distinct boxes."""
    m = unique_moves(src).filter(F.col("wave_id").isNotNull())
    return m.groupBy("wave_id").agg(
        F.min_by(F.struct("warehouse_id", "owner_id"), F.struct("created", "movement_id")).alias("_h"),
        F.min("created").alias("created"), F.max("finished").alias("finished"),
        F.count("*").alias("movements"), F.count_distinct("box_no").alias("boxes")).select(
        "wave_id", "_h.*", "created", "finished", "movements", "boxes")


def outbound_daily(src: Tables) -> DataFrame:
    """Outbound work per day, warehouse and section: manual and automated picks, trace
    scans, distinct boxes, cases, and the mean whole minutes from creation to finish of
    finished picks (rounded to 2 places)."""
    m = (unique_moves(src).filter(F.col("is_out") == 1)
         .withColumn("stat_date", F.to_date("created"))
         .withColumn("_minutes", F.when(F.col("finished").isNotNull(), whole_minutes("created", "finished"))))
    return m.groupBy("stat_date", "warehouse_id", "section_id").agg(
        F.count_if(F.col("carton_type").isNull()).alias("manual_picks"),
        F.count_if(F.col("carton_type").isNotNull()).alias("auto_picks"),
        F.count_if(F.col("trace_ref").isNotNull()).alias("trace_scans"),
        F.count_distinct("box_no").alias("boxes"),
        F.coalesce(F.sum("cases"), F.lit(0)).cast(SUM_QTY).alias("cases"),
        exact_mean("_minutes", 2).alias("mean_pick_minutes"))


def device_scans(src: Tables) -> DataFrame:
    """Scans of medical-device identifiers: moves with scanned text whose product
    version at the move time is a device, with the identifier stripped of CR, LF and
    tab; the direction is outbound only for outgoing moves, else inbound."""
    moves = unique_moves(src).filter(F.col("trace_ref").isNotNull())
    versions = product_intervals(src.product_versions)
    m = point_in_time_join(moves, versions, "product_id", "created", ["is_device"], how="inner", prefix="v_")
    return m.filter(F.col("v_is_device") == 1).select(
        "movement_id", "warehouse_id", "owner_id", "product_id", "created",
        F.when(F.col("is_out") == 1, "out").otherwise("in").alias("direction"),
        F.regexp_replace("trace_ref", "[\\r\\n\\t]", "").alias("device_code"))


def shelving_backlog(src: Tables) -> DataFrame:
    """For each received inbound line, what was already waiting for shelving in its warehouse:
    other lines, their cases, and those of the same owner; and its own wait in whole minutes.

    A line waits from receipt until it is shelved. What waits at a time is what has arrived less
    what has been shelved by then, so one running sum over arrivals and shelvings answers all
    lines, however many wait together. Sums run within days, so a busy warehouse is spread
    over many tasks.
    """
    shelf = F.coalesce("shelved", "auto_shelved")
    lines = unique_inbound(src).filter(F.col("received").isNotNull()).select(
        "inbound_line_id", "warehouse_id", "owner_id", "received", "cases", shelf.alias("shelf"),
        F.coalesce(shelf > F.col("received"), F.lit(False)).alias("waits"))
    # A line that never waits asks too, and moves nothing.
    moves = lines.select("warehouse_id", "owner_id", F.explode(F.array(
        F.struct(F.col("received").alias("at"), F.col("waits").cast("int").alias("n")),
        F.struct(F.when(F.col("waits"), F.col("shelf")).alias("at"), F.lit(-1).alias("n")))).alias("_m"), "cases").select(
        "warehouse_id", "owner_id", "_m.*", (F.col("cases") * F.col("_m.n")).alias("moved")).filter(F.col("at").isNotNull())

    def waiting(keys: list[str], measures: dict[str, str]) -> DataFrame:
        at = moves.groupBy(*keys, "at").agg(*[F.sum(c).alias(c) for c in measures])
        for c, name in measures.items():
            at = running_total(at, keys, "at", c, name, bucket=F.to_date("at"))
        return at.select(*keys, F.col("at").alias("received"), *measures.values())

    here = waiting(["warehouse_id"], {"n": "all_lines", "moved": "all_cases"})
    own = waiting(["warehouse_id", "owner_id"], {"n": "own_lines"})
    itself = F.col("waits").cast("int")
    return lines.join(here, ["warehouse_id", "received"]).join(own, ["warehouse_id", "owner_id", "received"]).select(
        "inbound_line_id", "warehouse_id", "owner_id", "received", (F.col("all_lines") - itself).cast("long").alias("waiting_lines"),
        (F.col("all_cases") - F.col("cases") * itself).cast(SUM_QTY).alias("waiting_cases"),
        (F.col("own_lines") - itself).cast("long").alias("waiting_own"),
        F.when(F.col("waits"), whole_minutes("received", "shelf")).alias("wait_minutes"))
