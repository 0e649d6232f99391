"""The daily approval summary against a brute-force computation over the same steps,
with office minutes counted day by day."""

import datetime as dt

from dispensa.plans import approvals
from dispensa.sources.tables import Tables


def office_minutes_slow(start, end):
    if end <= start:
        return 0
    total, day = 0, start.date()
    while day <= end.date():
        if day.weekday() < 5:
            lo = max(start, dt.datetime.combine(day, dt.time(8)))
            hi = min(end, dt.datetime.combine(day, dt.time(20)))
            total += max(int((hi - lo).total_seconds() // 60), 0)
        day += dt.timedelta(days=1)
    return total


def test_approval_daily_matches_brute_force(spark, sf001):
    steps = approvals.approval_steps(Tables(spark, sf001)).cache()
    got = {(r.stat_date, r.unit_id, r.customer_id): r for r in approvals.approval_daily(steps).collect()}
    rows = [r for r in steps.collect() if r.submitted and r.notified and r.decided and "系统自动" not in (r.comment or "")]
    latest = {}
    for r in steps.collect():
        if r.decided and (r.order_id not in latest or (r.decided, r.task_id) > latest[r.order_id][0]):
            latest[r.order_id] = ((r.decided, r.task_id), "驳回" in (r.comment or ""))
    groups = {}
    for r in rows:
        groups.setdefault((r.decided.date(), r.unit_id, r.customer_id), []).append(r)
    assert set(groups) == set(got)
    for key, members in groups.items():
        orders = {m.order_id for m in members}
        minutes = [office_minutes_slow(m.notified, m.decided) for m in members]
        positive = [x for x in minutes if x > 0]
        g = got[key]
        assert g.orders == len(orders) and g.steps == len(members)
        assert g.rejected == sum(1 for o in orders if latest[o][1])
        want = None if not positive else int(sum(positive) / len(positive) + 0.5)
        assert g.mean_step_minutes == want
