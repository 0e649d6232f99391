"""Dimension models: customers, products, business units, the company tree, campaign
scope and web-shop enrolments."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dispensa.operators.history import (
    OPEN_END_DATE, current_versions, interval_join, scd2_closed, scd2_open, validity_intervals)

# Customer type codes grouped by ownership and tier, and by campaign segment.
TYPE_GROUPS = {
    "public hospital": (1, 2, 3, 4),
    "public primary care": (5, 6, 7),
    "private hospital": (8, 9),
    "private retail": (10, 11, 12),
}
SEGMENTS = {
    "hospital": (1, 2, 3, 4, 8, 9),
    "primary care": (5, 6, 7),
    "retail": (10, 11, 12),
}
# Product class codes of herbal medicines, and the storage code of cold-chain goods.
HERBAL_CLASS_CODES = (501, 502, 503, 504, 505)
COLD_CHAIN_STORAGE_CODE = 2
# Product status flags and their labels, in display order.
STATUS_LABELS = [("can_buy", "buyable"), ("can_sell", "sellable"), ("can_return", "returnable"),
                 ("is_stopped", "stopped")]


def _grouping(code: Column, groups: dict, default: str) -> Column:
    out = None
    for label, codes in groups.items():
        cond = code.isin(*codes)
        out = F.when(cond, label) if out is None else out.when(cond, label)
    return out.otherwise(default)


def type_group(type_code: Column) -> Column:
    return _grouping(type_code, TYPE_GROUPS, "unknown")


def customer_segment(type_code: Column) -> Column:
    return _grouping(type_code, SEGMENTS, "unknown")


def credit_term(control_type: Column, days: Column, months: Column) -> Column:
    """Credit term: the days value for control by fixed days (2); the months value,
    unconverted, for control by months (1); otherwise null."""
    return F.when(control_type == 2, days).when(control_type == 1, months).cast("int")


def storage_category(storage_code: Column, class_code: Column) -> Column:
    return (F.when(storage_code == COLD_CHAIN_STORAGE_CODE, "cold chain")
            .when(class_code.isin(*HERBAL_CLASS_CODES), "herbal").otherwise("other"))


def current_customers(customer_versions: DataFrame) -> DataFrame:
    return current_versions(customer_versions, "customer_id")


def current_products(product_versions: DataFrame) -> DataFrame:
    return current_versions(product_versions, "product_id")


def dim_customer(customer_versions: DataFrame) -> DataFrame:
    """Current customers with ownership/tier group, campaign segment and strategic flag."""
    c = current_customers(customer_versions)
    return c.select(
        "customer_id", "customer_name", "type_code",
        type_group(F.col("type_code")).alias("type_group"),
        customer_segment(F.col("type_code")).alias("segment"),
        F.coalesce("is_strategic", F.lit(0)).cast("int").alias("is_strategic"),
        "home_unit_id")


def dim_credit_terms(customer_versions: DataFrame) -> DataFrame:
    c = current_customers(customer_versions)
    return c.select(
        "customer_id", "home_unit_id", F.col("credit_control_type").alias("control_type"),
        credit_term(F.col("credit_control_type"), F.col("credit_days"), F.col("credit_months")).alias("credit_term"))


def dim_storage_category(product_versions: DataFrame) -> DataFrame:
    p = current_products(product_versions)
    return p.select("product_id", storage_category(F.col("storage_code"), F.col("class_code")).alias("storage_category"))


def product_status_labels(product_versions: DataFrame) -> DataFrame:
    """Status flags unpivoted into one comma-separated label string per product, as a
    single expression (no per-flag scan)."""
    p = current_products(product_versions)
    parts = [F.when(F.col(c) == 1, F.lit(label)) for c, label in STATUS_LABELS]
    count = sum((F.when(F.col(c) == 1, 1).otherwise(0) for c, _ in STATUS_LABELS), F.lit(0))
    return p.select("product_id", F.concat_ws(",", *parts).alias("labels"), count.cast("int").alias("label_count"))


def customer_scd2(customer_versions: DataFrame) -> DataFrame:
    d = scd2_closed(customer_versions, "customer_id", ["customer_id", "created_at", "row_hash"])
    return d.select("customer_id", "version", "valid_from", "valid_to", "is_current", "customer_name")


def product_scd2(product_versions: DataFrame) -> DataFrame:
    d = scd2_open(product_versions, "product_id", ["product_id", "created_at", "row_hash"])
    return d.select("product_id", "version", "valid_from", "valid_to", "is_current", "storage_code")


def customer_intervals(customer_versions: DataFrame) -> DataFrame:
    return validity_intervals(customer_versions, "customer_id", ["customer_id", "created_at", "row_hash"])


def product_intervals(product_versions: DataFrame) -> DataFrame:
    return validity_intervals(product_versions, "product_id", ["product_id", "created_at", "row_hash"],
                              close_deleted=True)


# --- company tree ---------------------------------------------------------------

def dim_business_unit(units: DataFrame) -> DataFrame:
    """Business units with place filled in: a missing city is the longest known city
    name found inside the unit's name; a missing province comes from a unit in that
    city, a missing region from a unit in that province. The company table has a fixed,
    small size, so the name-contains-city theta join runs as a broadcast nested loop."""
    cities = units.filter(F.col("city").isNotNull()).select(F.col("city").alias("_city")).distinct()
    u = units.filter(F.col("is_unit") == 1)
    found = (u.filter(F.col("city").isNull()).select("unit_id", "unit_name")
             .join(F.broadcast(cities), F.col("unit_name").contains(F.col("_city")), "inner")
             .groupBy("unit_id")
             .agg(F.min_by("_city", F.struct(-F.length("_city"), F.col("_city"))).alias("_found_city")))
    u = u.join(found, "unit_id", "left").withColumn("city_res", F.coalesce("city", "_found_city"))
    prov_by_city = (units.filter(F.col("city").isNotNull() & F.col("province").isNotNull())
                    .groupBy(F.col("city").alias("_pc_city")).agg(F.min("province").alias("_pc_province")))
    u = (u.join(F.broadcast(prov_by_city), F.col("city_res") == F.col("_pc_city"), "left")
         .withColumn("province_res", F.coalesce("province", "_pc_province")))
    region_by_prov = (units.filter(F.col("province").isNotNull() & F.col("region_code").isNotNull())
                      .groupBy(F.col("province").alias("_rp_province")).agg(F.min("region_code").alias("_rp_region")))
    u = (u.join(F.broadcast(region_by_prov), F.col("province_res") == F.col("_rp_province"), "left")
         .withColumn("region_res", F.coalesce("region_code", "_rp_region")))
    return u.select("unit_id", "unit_name", F.col("city_res").alias("city"), F.col("province_res").alias("province"),
                    F.col("region_res").cast("int").alias("region_code"), F.col("parent_id").alias("legal_parent_id"))


def nearest_legal_unit(units: DataFrame, depth: int = 3) -> DataFrame:
    """First ancestor within ``depth`` steps (parent, grandparent, ...) that is a
    business unit; the node itself is not tested. ``depth`` bounded self-joins."""
    nodes = units.select("unit_id", "parent_id", "is_unit")
    cur = nodes.select("unit_id", F.col("parent_id").alias("_a1"))
    found = None
    for d in range(1, depth + 1):
        step = nodes.select(F.col("unit_id").alias(f"_n{d}"), F.col("parent_id").alias(f"_p{d}"),
                            F.col("is_unit").alias(f"_u{d}"))
        cur = cur.join(step, F.col(f"_a{d}") == F.col(f"_n{d}"), "left")
        hit = F.when(F.col(f"_u{d}") == 1, F.struct(F.col(f"_a{d}").alias("id"), F.lit(d).alias("depth")))
        found = hit if found is None else F.coalesce(found, hit)
        cur = cur.withColumn(f"_a{d + 1}", F.col(f"_p{d}"))
    return cur.select("unit_id", found.getField("id").alias("owner_unit_id"),
                      found.getField("depth").cast("int").alias("depth"))


def company_tree_closure(units: DataFrame) -> DataFrame:
    """All (node, ancestor, least depth) pairs, grown one parent step per round until
    no new pair appears. A node is never its own ancestor, so parent cycles stop.
    Each round's frontier is checkpointed to keep the plan short."""
    edges = units.filter(F.col("parent_id").isNotNull()).select(
        F.col("unit_id").alias("_child"), F.col("parent_id").alias("_parent")).distinct()
    closure = (edges.filter(F.col("_child") != F.col("_parent"))
               .select(F.col("_child").alias("unit_id"), F.col("_parent").alias("ancestor_id"),
                       F.lit(1).alias("depth")))
    closure = closure.checkpoint()
    frontier = closure
    while True:
        step = (frontier.join(edges, F.col("ancestor_id") == F.col("_child"))
                .select("unit_id", F.col("_parent").alias("ancestor_id"), (F.col("depth") + 1).alias("depth"))
                .filter(F.col("unit_id") != F.col("ancestor_id")))
        step = step.groupBy("unit_id", "ancestor_id").agg(F.min("depth").alias("depth"))
        new = step.join(closure, ["unit_id", "ancestor_id"], "left_anti").checkpoint()
        if new.isEmpty():
            break
        closure = closure.unionByName(new).checkpoint()
        frontier = new
    return closure.select("unit_id", "ancestor_id", F.col("depth").cast("int"))


# --- campaigns -------------------------------------------------------------------

def dim_campaign_scope(campaigns: DataFrame, units: DataFrame, customer_versions: DataFrame) -> DataFrame:
    """Active campaigns expanded to (campaign, unit, customer).

    Unit 0 means every business unit with a known region; a regional company (child
    of the tree root) means its business units; any other id is itself. With no
    customer list every current customer of the unit is in scope, else the listed
    current customers; excluded ids are removed. The expansion is an equi-join on the
    unit (wildcards) or on the exploded list, never a cross join.
    """
    camp = campaigns.filter(F.col("is_active") == 1)
    roots = units.filter(F.col("parent_id").isNull()).select(F.col("unit_id").alias("_root"))
    regional = (units.join(roots, F.col("parent_id") == F.col("_root"), "left_semi")
                .select(F.col("unit_id").alias("_regional")))
    # Every business unit answers to the campaign unit ids that select it: 0 when its
    # region is known, and its parent when that parent is a regional company.
    biz = units.filter(F.col("is_unit") == 1)
    by_region = biz.join(regional, F.col("parent_id") == F.col("_regional"))
    selectors = (biz.filter(F.col("region_code").isNotNull())
                 .select(F.lit(0).cast("long").alias("_selector"), F.col("unit_id").alias("scope_unit"))
                 .unionByName(by_region.select(F.col("parent_id").alias("_selector"),
                                               F.col("unit_id").alias("scope_unit"))))
    wildcard_units = (camp.join(selectors, F.col("unit_id") == F.col("_selector"))
                      .select("campaign_id", "scope_unit"))
    is_wildcard = camp.join(regional, F.col("unit_id") == F.col("_regional"), "left").select(
        "campaign_id", "unit_id", ((F.col("unit_id") == 0) | F.col("_regional").isNotNull()).alias("_wild"))
    own_unit = is_wildcard.filter(~F.col("_wild")).select("campaign_id", F.col("unit_id").alias("scope_unit"))
    camp_units = wildcard_units.unionByName(own_unit).distinct()

    cust = current_customers(customer_versions).select("customer_id", "home_unit_id")
    meta = camp.select("campaign_id", "customer_ids", "excluded_ids",
                       F.size(F.array_distinct("product_ids")).cast("int").alias("product_count"))
    cu = camp_units.join(meta, "campaign_id")
    wildcard = (cu.filter(F.col("customer_ids").isNull())
                .join(cust, F.col("home_unit_id") == F.col("scope_unit"))
                .select("campaign_id", "scope_unit", "customer_id", "excluded_ids", "product_count"))
    listed_ids = (camp.filter(F.col("customer_ids").isNotNull())
                  .select("campaign_id", F.explode(F.array_distinct("customer_ids")).alias("customer_id"))
                  .join(cust.select("customer_id"), "customer_id", "left_semi"))
    listed = (cu.filter(F.col("customer_ids").isNotNull()).join(listed_ids, "campaign_id")
              .select("campaign_id", "scope_unit", "customer_id", "excluded_ids", "product_count"))
    scope = wildcard.unionByName(listed).filter(
        ~F.coalesce(F.array_contains(F.col("excluded_ids"), F.col("customer_id")), F.lit(False)))
    return (scope.select("campaign_id", F.col("scope_unit").alias("unit_id"), "customer_id", "product_count")
            .dropDuplicates(["campaign_id", "unit_id", "customer_id"]))


# --- web shop ----------------------------------------------------------------------

def dim_eshop_buyer(listings: DataFrame) -> DataFrame:
    return (listings.filter((F.col("kind") == "customer") & F.col("customer_id").isNotNull()
                            & F.col("buyer_id").isNotNull())
            .select("customer_id", "buyer_id").distinct())


def _enrolment(rows: DataFrame, keys: list[str]) -> DataFrame:
    return rows.groupBy(*keys).agg(
        F.min("created_at").alias("valid_from"),
        F.when(F.max(F.col("is_active") == 1), F.lit(None).cast("timestamp_ntz"))
        .otherwise(F.max("updated_at")).alias("valid_to"))


def dim_eshop_customer(listings: DataFrame) -> DataFrame:
    """One enrolment interval per unit and customer: from the first enrolment, open
    while any enrolment row is active, else to the last update."""
    return _enrolment(listings.filter(F.col("kind") == "customer"), ["unit_id", "customer_id"])


def dim_eshop_product(listings: DataFrame) -> DataFrame:
    """One listing interval per unit and product, less products under an active ban."""
    bans = listings.filter((F.col("kind") == "ban") & (F.col("is_active") == 1)).select("unit_id", "product_id")
    listed = _enrolment(listings.filter(F.col("kind") == "product"), ["unit_id", "product_id"])
    return listed.join(bans, [listed.unit_id.eqNullSafe(bans.unit_id), listed.product_id.eqNullSafe(bans.product_id)],
                       "left_anti")


def dim_eshop_salesperson(listings: DataFrame) -> DataFrame:
    """Salesperson assignments intersected with the customer's enrolment interval.

    An active assignment is open-ended; a disabled one ends at the earliest update of
    any assignment row of the same unit and customer. Only strictly overlapping
    intervals are kept (open ends are treated as infinitely late).
    """
    enrol = dim_eshop_customer(listings).select(
        "unit_id", "customer_id", F.col("valid_from").alias("_e_from"), F.col("valid_to").alias("_e_to"))
    assign = listings.filter(F.col("kind") == "salesperson")
    first_update = assign.groupBy("unit_id", "customer_id").agg(F.min("updated_at").alias("_first_update"))
    a = (assign.join(first_update, ["unit_id", "customer_id"])
         .withColumn("_a_to", F.when(F.col("is_active") == 1, F.lit(None).cast("timestamp_ntz"))
                     .otherwise(F.col("_first_update"))))
    j = a.join(enrol, ["unit_id", "customer_id"])
    start = F.greatest("created_at", "_e_from")
    end = F.when(F.col("_a_to").isNull(), F.col("_e_to")).when(F.col("_e_to").isNull(), F.col("_a_to")).otherwise(
        F.least("_a_to", "_e_to"))
    j = j.withColumn("valid_from", start).withColumn("valid_to", end)
    j = j.filter(F.col("valid_to").isNull() | (F.col("valid_from") < F.col("valid_to")))
    return j.select("unit_id", "customer_id", "salesperson_id", "valid_from", "valid_to").distinct()



def dim_product(product_versions: DataFrame) -> DataFrame:
    """Current products with their codes, storage category, status labels and device
    flag, in one pass over the current versions."""
    p = current_products(product_versions)
    parts = [F.when(F.col(c) == 1, F.lit(label)) for c, label in STATUS_LABELS]
    return p.select(
        "product_id", "product_name", "scope_code", "class_code", "finance_code", "storage_code",
        storage_category(F.col("storage_code"), F.col("class_code")).alias("storage_category"),
        F.concat_ws(",", *parts).alias("status_labels"), "is_device", "pack_size")


def dim_set_members(campaigns: DataFrame) -> DataFrame:
    """Members of the active campaigns' customer, exclusion and product sets, one row
    per distinct (campaign, set kind, member)."""
    active = campaigns.filter(F.col("is_active") == 1)
    sets = {"customer": "customer_ids", "excluded": "excluded_ids", "product": "product_ids"}
    out = None
    for kind, column in sets.items():
        rows = active.select("campaign_id", F.lit(kind).alias("set_kind"),
                             F.explode(F.col(column)).alias("member_id")).filter(F.col("member_id").isNotNull())
        out = rows if out is None else out.unionByName(rows)
    return out.distinct()


def class_levels(history: DataFrame) -> list[DataFrame]:
    """Leaf, middle and top level of the product classes, each a closed type-2 dimension."""
    return [scd2_closed(history.filter(F.col("level") == level).withColumnRenamed("record_id", "class_id"), "class_id",
                        ["class_id", "created_at", "row_hash"])
            .select("class_id", "parent_id", "class_name", "valid_from", "valid_to") for level in (1, 2, 3)]


def dim_product_class(leaf: DataFrame, middle: DataFrame, top: DataFrame) -> DataFrame:
    """Three versioned class levels joined on overlapping validity, keeping the leaf's
    interval: each leaf version with the middle-level versions that overlap it, and
    each of those with the top-level versions that overlap the middle one. Inputs are
    closed type-2 dimensions (``class_id``, ``parent_id``, ``class_name``, ``valid_from``,
    ``valid_to``); a level without an overlapping version gives nulls."""
    lv = leaf.select(F.col("class_id").alias("leaf_id"), F.col("parent_id").alias("_to_middle"),
                     F.col("class_name").alias("leaf_name"), "valid_from", "valid_to")
    mid = middle.select(F.col("class_id").alias("middle_id"), F.col("parent_id").alias("_to_top"),
                        F.col("class_name").alias("middle_name"), "valid_from", "valid_to")
    tp = top.select(F.col("class_id").alias("top_id"), F.col("class_name").alias("top_name"), "valid_from",
                    "valid_to")
    j = interval_join(lv, mid, "_to_middle", "middle_id")
    j = interval_join(j, tp, "_to_top", "top_id", left_span=("middle_id_from", "middle_id_to"))
    return j.select("leaf_id", "middle_id", "top_id", "valid_from", "valid_to",
                    (F.col("valid_to") == F.lit(OPEN_END_DATE).cast("date")).cast("int").alias("is_current"),
                    "leaf_name", "middle_name", "top_name")
