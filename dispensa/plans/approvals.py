"""Credit approvals: one row per approval step of a sales order, and a daily summary
of orders approved or rejected with the office time each step took."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dispensa.functions.worktime import office_minutes
from dispensa.operators.history import current_versions, newest_per_key
from dispensa.plans.order_to_cash import current_orders
from dispensa.sources.tables import Tables

# Comment markers of automatic steps and of rejections.
AUTOMATIC_MARKER = "系统自动"
REJECTION_MARKER = "驳回"


def approval_steps(src: Tables) -> DataFrame:
    """Each step of a credit approval: the order with its unit and customer (null when
    the order is not current), when the request was submitted, when the approver was
    notified and when the step was decided, the approver and the comment.

    A step acted on twice shows its latest action. Steps without an action, and those
    whose request, task or approver was deleted, are left out.
    """
    actions = newest_per_key(
        current_versions(src.records("approval_actions"), "record_id").filter(F.col("task_id").isNotNull()),
        "task_id", ("created_at", "updated_at", "record_id")).select("request_id", "task_id", "operator_id", "comment")
    tasks = current_versions(src.records("approval_tasks"), "record_id").select(
        F.col("record_id").alias("task_id"), F.col("node").alias("step"), "notified", "decided")
    requests = current_versions(src.records("approval_requests"), "record_id").select(
        F.col("record_id").alias("request_id"), "order_id", "unit_id", "bill_no", "submitted")
    staff = current_versions(src.records("staff"), "record_id").select(
        F.col("record_id").alias("operator_id"), F.col("staff_name").alias("approver"))
    customers = current_orders(src.order_versions).select("order_id", "customer_id")
    return (actions.join(tasks, "task_id").join(requests, "request_id").join(staff, "operator_id")
            .join(customers, "order_id", "left")
            .select("order_id", "unit_id", "customer_id", "bill_no", "request_id", "task_id", "step", "submitted",
                    "notified", "decided", "approver", "comment"))


def approval_daily(steps: DataFrame, automatic_marker: str = AUTOMATIC_MARKER,
                   rejection_marker: str = REJECTION_MARKER) -> DataFrame:
    """Per decision day, unit and customer, over steps that are not automatic and have
    all three times: orders, orders approved and rejected (the order's latest step
    decides: rejected when its comment carries the rejection marker), steps, and the
    mean of the positive office minutes per step, rounded to whole minutes."""
    s = steps.filter(F.col("submitted").isNotNull() & F.col("notified").isNotNull() & F.col("decided").isNotNull()
                     & ~F.coalesce(F.col("comment").contains(automatic_marker), F.lit(False)))
    rejected = F.coalesce(F.col("comment").contains(rejection_marker), F.lit(False))
    latest = (steps.filter(F.col("decided").isNotNull()).groupBy("order_id")
              .agg(F.max_by(rejected, F.struct("decided", "task_id")).alias("_rejected")))
    per_step = (s.withColumn("stat_date", F.to_date("decided"))
                .withColumn("_minutes", office_minutes("notified", "decided"))
                .withColumn("_positive", F.when(F.col("_minutes") > 0, F.col("_minutes")))
                .join(latest, "order_id", "left"))
    keys = ["stat_date", "unit_id", "customer_id"]
    per_order = per_step.groupBy(*keys, "order_id").agg(
        F.count("*").alias("_steps"), F.sum("_positive").alias("_sum"), F.count("_positive").alias("_n"),
        F.first("_rejected").alias("_rejected"))
    g = per_order.groupBy(*keys).agg(
        F.count("*").alias("orders"),
        F.count_if(~F.coalesce(F.col("_rejected"), F.lit(False))).alias("approved"),
        F.count_if(F.coalesce(F.col("_rejected"), F.lit(False))).alias("rejected"),
        F.sum("_steps").alias("steps"), F.sum("_sum").alias("_total"), F.sum("_n").alias("_count"))
    mean = F.when(F.col("_count") > 0, F.expr("CAST(signum(_total) * ((abs(_total) * 2 + _count) div (2 * _count)) "
                                                "AS BIGINT)"))
    return g.select(*keys, "orders", "approved", "rejected", "steps", mean.alias("mean_step_minutes"))

