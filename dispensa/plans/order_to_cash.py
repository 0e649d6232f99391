"""Order-to-cash facts: sales orders and lines, settlements, receipts, receivables
and volume-procurement quotas, built from the raw history tables.

Every fact starts from the current version of each source key. Lines are joined to
their current order on ``order_id``; settlement and receipt lines are traced to the
sale line through their bridge ids, so no join multiplies a line.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dispensa.functions.columns import decimal_ratio, decode, flag
from dispensa.operators.history import current_versions, point_in_time_join, range_join
from dispensa.operators.windows import running_total
from dispensa.plans.dimensions import current_products, customer_intervals
from dispensa.sources.tables import Tables

AMOUNT = T.DecimalType(18, 4)
SUM_AMOUNT = T.DecimalType(28, 4)
SUM_QTY = T.DecimalType(26, 6)

# Decoded order codes.
STATUS_LABELS = {1: "confirmed", 2: "draft", 3: "void"}
SALE_TYPE_LABELS = {1: "sale", 2: "return"}
SALE_MODE_LABELS = {1: "ordinary", 2: "commissioned", 3: "consignment"}
CREDIT_LABELS = {1: "initial", 2: "pending", 3: "approved", 4: "rejected"}
PAYMENT_TYPES = {1: "advance", 2: "cash", 3: "arrears"}
JUNK_CREATION_BEFORE = "2012-01-01 00:00:00"


def line_amount(quantity: Column | str = "quantity", price: Column | str = "unit_price") -> Column:
    """quantity x unit price, rounded to 4 places."""
    q = F.col(quantity) if isinstance(quantity, str) else quantity
    p = F.col(price) if isinstance(price, str) else price
    return F.round(q * p, 4).cast(AMOUNT)


def paid_time(method: Column | str = "method") -> Column:
    """Payment date of a receipt line: its own date for advances, else the header's
    confirmation."""
    return F.when(F.col(method) == 1, F.col("applied")).otherwise(F.col("receipt_confirmed"))


# --- headers and lines -------------------------------------------------------------

def current_orders(order_versions: DataFrame) -> DataFrame:
    return current_versions(order_versions, "order_id")


ORDER_COLS = ["unit_id", "customer_id", "department_id", "salesperson_id", "clerk_id", "web_order_id", "tender_ref",
              "marketplace_ref", "created", "confirmed", "status", "sale_type", "sale_mode", "credit_status",
              "source", "storage_id", "web_amount_x10000", "placed_by_rep"]


def current_lines(order_line_versions: DataFrame, orders: DataFrame) -> DataFrame:
    """Current lines of current orders, carrying the order's attributes."""
    lines = current_versions(order_line_versions, "line_id").drop("row_hash", "created_at", "updated_at", "is_active")
    return lines.join(orders.select("order_id", *ORDER_COLS), "order_id", "inner")


def procurement_periods(quota_terms: DataFrame) -> DataFrame:
    """Active procurement periods per unit and product, overlapping periods merged, so a
    sale matches at most one and the lookup never multiplies lines."""
    periods = (quota_terms.filter(F.col("is_active") == 1)
               .select("unit_id", "product_id", "starts", "ends").distinct())
    w = Window.partitionBy("unit_id", "product_id").orderBy("starts", "ends")
    prev_end = F.max("ends").over(w.rowsBetween(Window.unboundedPreceding, -1))
    islands = periods.withColumn("_new", F.when(prev_end.isNull() | (F.col("starts") > prev_end), 1).otherwise(0))
    islands = islands.withColumn("_island", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    return (islands.groupBy("unit_id", "product_id", "_island")
            .agg(F.min("starts").alias("p_starts"), F.max("ends").alias("p_ends")).drop("_island"))


def sales_line_fact(src: Tables) -> DataFrame:
    """Wide sales line fact: every current line of a current order with its order's
    attributes, business date, e-commerce flag, amount, profit, margin and procurement
    type."""
    orders = current_orders(src.order_versions)
    lines = current_lines(src.order_line_versions, orders)
    devices = current_products(src.product_versions).select("product_id", F.col("is_device").alias("_is_device"))
    lines = lines.join(devices, "product_id", "left")
    periods = procurement_periods(src.quota_terms).withColumnRenamed("unit_id", "_q_unit").withColumnRenamed(
        "product_id", "_q_product")
    cond = ((F.col("unit_id") == F.col("_q_unit")) & (F.col("product_id") == F.col("_q_product"))
            & (F.col("p_starts") <= F.col("created")) & (F.col("created") <= F.col("p_ends")))
    lines = lines.join(periods, cond, "left")
    batch_known = F.col("batch_price").isNotNull()
    profit = F.when(batch_known, F.round((F.col("unit_price") - F.col("batch_price")) * F.col("quantity"), 2)
                    ).otherwise(F.lit(0)).cast(T.DecimalType(18, 2))
    margin = F.when(batch_known & (F.col("unit_price") != 0),
                    decimal_ratio(F.col("unit_price") - F.col("batch_price"), F.col("unit_price"), input_scale=10)
                    ).otherwise(F.lit(0)).cast(T.DecimalType(10, 4))
    is_device = F.coalesce(F.col("_is_device") == 1, F.lit(False))
    return lines.select(
        "line_id", "order_id", "unit_id", "customer_id", "product_id", "salesperson_id", "clerk_id",
        "department_id", "source", "storage_id", "created", "confirmed", "status", "sale_type", "sale_mode",
        "web_order_id", "marketplace_ref", "placed_by_rep", "web_amount_x10000", "batch_net_price", "settle_flag",
        F.when(is_device, F.to_date("confirmed")).otherwise(F.to_date("created")).alias("business_date"),
        flag(F.col("web_order_id").isNotNull() | F.col("tender_ref").isNotNull()
             | F.col("marketplace_ref").isNotNull()).alias("is_ecommerce"),
        "quantity", "unit_price", line_amount().alias("amount"), profit.alias("profit"), margin.alias("margin"),
        F.when((F.col("tender_won") == 1) | F.col("p_starts").isNotNull(), "procured").otherwise("none")
        .alias("procurement_type"))


SALES_LINE_COLS = ["line_id", "order_id", "unit_id", "customer_id", "product_id", "business_date", "status",
                   "sale_type", "is_ecommerce", "quantity", "amount", "profit", "margin", "procurement_type"]


def sales_lines(src: Tables) -> DataFrame:
    return sales_line_fact(src).select(*SALES_LINE_COLS)


def sales_orders(order_versions: DataFrame, customer_versions: DataFrame) -> DataFrame:
    """Current order headers with decoded codes, channel flags and the customer type
    as of the order's creation."""
    o = current_orders(order_versions)
    o = point_in_time_join(o, customer_intervals(customer_versions), "customer_id", "created", ["type_code"],
                           prefix="cust_")
    return o.select(
        "order_id", "unit_id", "customer_id",
        decode("status", STATUS_LABELS).alias("status_label"),
        decode("sale_type", SALE_TYPE_LABELS).alias("sale_type_label"),
        decode("sale_mode", SALE_MODE_LABELS).alias("sale_mode_label"),
        decode("credit_status", CREDIT_LABELS).alias("credit_label"),
        flag(F.col("web_order_id").isNotNull()).alias("is_web"),
        flag(F.col("tender_ref").isNotNull()).alias("is_tender"),
        flag(F.col("marketplace_ref").isNotNull()).alias("is_marketplace"),
        F.col("cust_type_code").alias("customer_type_code"))


def orders_with_customer_version(order_versions: DataFrame, customer_versions: DataFrame) -> DataFrame:
    """Each current order with the customer version valid at its creation time."""
    o = current_orders(order_versions).select("order_id", "customer_id", "created")
    o = point_in_time_join(o, customer_intervals(customer_versions), "customer_id", "created",
                           ["customer_name", "type_code"], prefix="v_")
    return o.select("order_id", "customer_id", F.col("v_customer_name").alias("customer_name"),
                    F.col("v_type_code").alias("type_code"))


def repair_creation_time(order_versions: DataFrame) -> DataFrame:
    """Junk creation times (before 2012) replaced by the confirmation time when known."""
    o = current_orders(order_versions)
    junk = (F.col("created") < F.lit(JUNK_CREATION_BEFORE).cast("timestamp_ntz")) & F.col("confirmed").isNotNull()
    return o.select("order_id", F.when(junk, F.col("confirmed")).otherwise(F.col("created")).alias("created_fixed"),
                    flag(junk).alias("repaired"))


def eshop_orders(order_versions: DataFrame) -> DataFrame:
    o = current_orders(order_versions).filter(F.col("web_order_id").isNotNull())
    rep = F.coalesce(F.col("placed_by_rep"), F.lit(0))
    return o.select(
        "order_id", "web_order_id", "customer_id",
        (F.col("web_amount_x10000").cast(T.DecimalType(22, 0)) / F.lit(10000)).cast(T.DecimalType(22, 4))
        .alias("web_amount"),
        rep.cast("int").alias("placed_by_rep"),
        flag((rep != 1) & F.col("status").isin(1, 2)).alias("self_service"))


# --- settlements and receipts --------------------------------------------------------

def settlement_line_fact(src: Tables, sales: DataFrame | None = None) -> DataFrame:
    """Current settlement lines linked to their sale: customer, unit and batch net
    price from the sale; profit over batch net cost and over booked cost, each with a
    margin on the net amount; the confirmation day of confirmed settlements."""
    s = current_versions(src.settlement_lines, "settlement_line_id")
    sales = sales if sales is not None else sales_line_fact(src)
    link = sales.select(F.col("line_id").alias("_sl_line"), F.col("customer_id").alias("sale_customer_id"),
                        F.col("unit_id").alias("sale_unit_id"), F.col("batch_net_price").alias("_bnp"),
                        F.col("business_date").alias("sale_business_date"),
                        F.col("procurement_type").alias("sale_procurement_type"))
    s = s.join(link, F.col("sales_line_id") == F.col("_sl_line"), "left")
    profit_batch = F.when(F.col("_bnp").isNotNull(),
                          F.round(F.col("net_amount") - F.col("quantity") * F.col("_bnp"), 2)).cast(T.DecimalType(18, 2))
    profit_cost = F.when(F.col("cost").isNotNull(), F.col("net_amount") - F.col("cost")).cast(AMOUNT)
    s = s.withColumn("profit_batch", profit_batch).withColumn("profit_cost", profit_cost)

    def margin(p: str) -> Column:
        ok = F.col(p).isNotNull() & (F.col("net_amount") != 0)
        return F.when(ok, decimal_ratio(F.col(p), F.col("net_amount"))).otherwise(F.lit(0)).cast(
            T.DecimalType(10, 4))

    return s.select(
        "settlement_line_id", "settlement_id", "sales_line_id", F.col("sale_customer_id").alias("customer_id"),
        F.col("sale_unit_id").alias("unit_id"), "product_id", "quantity", "amount", "net_amount", "cost",
        "collect_flag", "settle_status", "settle_confirmed", "profit_batch", "profit_cost",
        margin("profit_batch").alias("margin_batch"), margin("profit_cost").alias("margin_cost"),
        F.when(F.col("settle_status") == 1, F.to_date("settle_confirmed")).alias("confirm_date"),
        F.col("_sl_line").isNotNull().alias("has_sale"), "sale_business_date", "sale_procurement_type")


SETTLEMENT_FACT_COLS = ["settlement_line_id", "sales_line_id", "customer_id", "unit_id", "net_amount", "profit_batch",
                        "profit_cost", "margin_batch", "margin_cost", "confirm_date"]


def receipt_line_fact(src: Tables) -> DataFrame:
    """Current receipt lines with payment type, confirmation, payment time and the
    sale line reached through the current settlement line."""
    r = current_versions(src.receipt_lines, "receipt_line_id")
    s = current_versions(src.settlement_lines, "settlement_line_id").select(
        F.col("settlement_line_id").alias("_s_id"), F.col("sales_line_id"))
    r = r.join(s, F.col("settlement_line_id") == F.col("_s_id"), "left")
    return r.select(
        "receipt_line_id", "receipt_id", "settlement_line_id", "sales_line_id", "amount",
        decode("method", PAYMENT_TYPES).alias("payment_type"), flag(F.col("receipt_status") == 1).alias("is_confirmed"),
        paid_time().alias("paid_at"))


RECEIPT_FACT_COLS = ["receipt_line_id", "settlement_line_id", "sales_line_id", "amount", "payment_type",
                     "is_confirmed", "paid_at"]


def _headers(lines: DataFrame, key: str, line_key: str, header: dict[str, Column], totals: dict[str, Column]) -> DataFrame:
    """One row per document: header values from its newest current line, totals over all."""
    newest = F.max_by(F.struct(*[c.alias(n) for n, c in header.items()]), F.struct("created_at", "updated_at", line_key))
    return (lines.filter(F.col(key).isNotNull()).groupBy(key)
            .agg(newest.alias("_h"), *[c.alias(n) for n, c in totals.items()]).select(key, "_h.*", *totals))


def settlement_headers(src: Tables) -> DataFrame:
    """Settlements with status, clerk, times and totals over their current lines."""
    return _headers(
        current_versions(src.settlement_lines, "settlement_line_id"), "settlement_id", "settlement_line_id",
        {"created": F.coalesce("settle_created", "settle_confirmed"), "confirmed": F.col("settle_confirmed"),
         "clerk_id": F.col("clerk_id"), "status_label": decode("settle_status", {1: "confirmed", 2: "draft", 3: "void"})},
        {"line_count": F.count("*"), "amount": F.sum("amount").cast(T.DecimalType(28, 4)),
         "net_amount": F.sum("net_amount").cast(T.DecimalType(28, 4))})


def receipt_headers(src: Tables) -> DataFrame:
    """Cash receipts with payment type, status, insurance flag and totals over their
    current lines; refunds count negative."""
    return _headers(
        current_versions(src.receipt_lines, "receipt_line_id"), "receipt_id", "receipt_line_id",
        {"confirmed": F.col("receipt_confirmed"), "payment_type": decode("method", PAYMENT_TYPES),
         "status_label": decode("receipt_status", {0: "void", 1: "confirmed", 2: "void"}),
         "is_insurance": flag(F.col("is_insurance") == 1)},
        {"first_applied": F.min("applied"), "line_count": F.count("*"),
         "amount": F.sum("amount").cast(T.DecimalType(28, 4))})


# --- receivables ------------------------------------------------------------------------

def receivable_lines(src: Tables, sales: DataFrame | None = None) -> DataFrame:
    """Settlement and payment completion per confirmed sale line.

    Settled when a linked confirmed settlement line is exempt from collection, the
    line sold nothing, or the linked amounts cover the sale in absolute value; paid
    when settled and every linked settlement line is exempt, zero or covered by its
    confirmed receipts. Times are the latest linked confirmation or payment; amounts
    show 0 until complete.
    """
    sales = sales if sales is not None else sales_line_fact(src)
    lines = sales.filter(F.col("status") == 1).select(
        "line_id", "order_id", F.col("amount").alias("sold"), F.col("confirmed").alias("_order_confirmed"))
    settle = (current_versions(src.settlement_lines, "settlement_line_id")
              .filter((F.col("settle_status") == 1) & F.col("sales_line_id").isNotNull())
              .select("settlement_line_id", "sales_line_id", "amount", "collect_flag", "settle_confirmed"))
    receipts = (current_versions(src.receipt_lines, "receipt_line_id").filter(F.col("receipt_status") == 1)
                .groupBy("settlement_line_id")
                .agg(F.sum("amount").alias("_r_sum"), F.max(paid_time()).alias("_r_last")))
    settle = settle.join(receipts, "settlement_line_id", "left")
    line_paid = ((F.col("collect_flag") == 1) | (F.col("amount") == 0)
                 | F.coalesce(F.abs(F.col("_r_sum")) >= F.abs(F.col("amount")), F.lit(False)))
    settle = settle.withColumn("_paid", line_paid).withColumn(
        "_paid_time", F.coalesce(F.col("_r_last"), F.col("settle_confirmed")))
    per_line = settle.groupBy(F.col("sales_line_id").alias("line_id")).agg(
        F.max(F.col("collect_flag") == 1).alias("_exempt"),
        F.sum("amount").alias("_s_sum"),
        F.max("settle_confirmed").alias("_s_last"),
        F.min("_paid").alias("_all_paid"),
        F.max("_paid_time").alias("_p_last"),
        F.sum("_r_sum").alias("_r_total"))
    r = lines.join(per_line, "line_id", "left")
    settled = (F.coalesce(F.col("_exempt"), F.lit(False)) | (F.col("sold") == 0)
               | F.coalesce(F.abs(F.col("_s_sum")) >= F.abs(F.col("sold")), F.lit(False)))
    r = r.withColumn("_settled", settled)
    r = r.withColumn("settled_at", F.when(F.col("_settled"), F.coalesce("_s_last", "_order_confirmed")))
    r = r.withColumn("_is_paid", F.col("_settled") & F.coalesce(F.col("_all_paid"), F.lit(True)))
    zero = F.lit(0).cast(SUM_AMOUNT)
    return r.select(
        "line_id", "order_id", "sold",
        flag(F.col("_settled")).alias("is_settled"), "settled_at",
        F.when(F.col("_settled"), F.coalesce(F.col("_s_sum").cast(SUM_AMOUNT), zero)).otherwise(zero)
        .alias("settled_amount"),
        flag(F.col("_is_paid")).alias("is_paid"),
        F.when(F.col("_is_paid"), F.coalesce("_p_last", "settled_at")).alias("paid_at"),
        F.when(F.col("_is_paid"), F.coalesce(F.col("_r_total").cast(SUM_AMOUNT), zero)).otherwise(zero)
        .alias("paid_amount"))


def receivable_orders(receivables: DataFrame) -> DataFrame:
    """Order totals: settled or paid only when every line is, at the latest line time."""
    g = receivables.groupBy("order_id").agg(
        F.count("*").alias("line_count"), F.sum("sold").cast(SUM_AMOUNT).alias("sold"),
        F.min("is_settled").alias("is_settled"), F.max("settled_at").alias("_s"),
        F.min("is_paid").alias("is_paid"), F.max("paid_at").alias("_p"))
    return g.select("order_id", "line_count", "sold", F.col("is_settled").cast("int"),
                    F.when(F.col("is_settled") == 1, F.col("_s")).alias("settled_at"),
                    F.col("is_paid").cast("int"), F.when(F.col("is_paid") == 1, F.col("_p")).alias("paid_at"))


# --- volume procurement -----------------------------------------------------------------

def quota_agreements(quota_terms: DataFrame) -> DataFrame:
    return (quota_terms.filter(F.col("is_active") == 1)
            .select("agreement_id", "unit_id", "product_id", "starts", "ends").distinct())


def procured_sales(src: Tables) -> DataFrame:
    """Confirmed sale lines matched to the agreements whose period holds them; a line
    in two periods of one agreement counts once."""
    orders = current_orders(src.order_versions)
    lines = current_lines(src.order_line_versions, orders).filter(
        (F.col("status") == 1) & F.col("created").isNotNull())
    return (range_join(lines, quota_agreements(src.quota_terms), ["unit_id", "product_id"], "created")
            .select("agreement_id", "unit_id", "product_id", "customer_id", "line_id", "created", "quantity")
            .dropDuplicates(["agreement_id", "line_id"]))


def quota_cumulative(src: Tables, sales: DataFrame | None = None) -> DataFrame:
    """Running confirmed quantity of each agreement from its period start to every sale
    time, all customers (and all periods of the agreement) together. The per-instant
    totals are summed with a running window that is split by month, so one hot
    agreement is spread over many tasks."""
    sales = sales if sales is not None else procured_sales(src)
    per_instant = sales.groupBy("agreement_id", "created").agg(
        F.sum("quantity").alias("_qty"), F.min("unit_id").alias("unit_id"), F.min("product_id").alias("product_id"))
    out = running_total(per_instant, ["agreement_id"], "created", "_qty", "cumulative_qty",
                        bucket=F.trunc(F.col("created").cast("date"), "month"))
    return out.select("agreement_id", "unit_id", "product_id", "created",
                      F.col("cumulative_qty").cast(SUM_QTY).alias("cumulative_qty"))


def quota_lines(src: Tables, sales: DataFrame | None = None) -> DataFrame:
    """Each procured sale line within or over its customer's quota, with contractual
    payment days. The quota is compared with the agreement's cumulative quantity over
    all customers, as the contract terms are written."""
    sales = sales if sales is not None else procured_sales(src)
    cum = quota_cumulative(src, sales).select("agreement_id", "created", "cumulative_qty")
    terms = src.quota_terms.filter(F.col("is_active") == 1)
    best = (terms.groupBy("agreement_id", "customer_id")
            .agg(F.max_by(F.struct("quota", "control_type", "fixed_days", "months", "cutoff_day"), "quota")
                 .alias("_t")))
    j = sales.join(best, ["agreement_id", "customer_id"]).join(cum, ["agreement_id", "created"])
    quota = F.col("_t.quota")
    days = F.when(F.col("_t.control_type") == 2, F.col("_t.fixed_days")).otherwise(
        F.col("_t.months") * 30 - 15 + F.col("_t.cutoff_day"))
    return j.select("agreement_id", "line_id", "customer_id", quota.alias("quota"), "cumulative_qty",
                    F.when((quota > 0) & (F.col("cumulative_qty") > quota), "over").otherwise("within")
                    .alias("quota_status"), days.cast("int").alias("payment_days"))
