"""Per-entity activity jobs against reference SQL; approximate ones against
exact answers within their stated error."""

import pytest

from cartwright.plans import event_reports as er
from tests.helpers import assert_matches_sql, duck

JOBS = ["order_current_status", "session_funnel", "repeated_failure_alerts",
        "hourly_category_revenue", "daily_user_activity", "approx_top_products",
        "user_payment_profile", "orphan_payments", "dedup_replayed_events",
        "conversion_funnel", "order_stage_times", "products_viewed_together", "revenue_attribution"]


@pytest.mark.parametrize("name", JOBS)
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_activity_jobs(spark, request, folder, name):
    tables_dir = request.getfixturevalue(folder)
    assert_matches_sql(getattr(er, name)(spark, tables_dir), tables_dir, name)


def test_approx_distinct_users_within_five_percent(spark, sf001):
    got = {r.hour_start.replace(tzinfo=None): r.users for r in er.approx_distinct_users(spark, sf001).collect()}
    exact = duck(sf001).sql(
        "SELECT (to_timestamp((epoch_us(\"timestamp\") // 3600000000) * 3600) AT TIME ZONE 'UTC') AS h, "
        "count(DISTINCT user_id) FROM behavior_events WHERE user_id IS NOT NULL GROUP BY 1").fetchall()
    assert len(got) == len(exact)
    for hour, n in exact:
        assert abs(got[hour] - n) <= 0.05 * n


def test_quantiles_are_values_within_rank_tolerance(spark, sf001):
    con = duck(sf001)
    rows = er.approx_order_value_quantiles(spark, sf001).collect()
    assert rows
    for r in rows:
        values = sorted(v for (v,) in con.execute(
            "SELECT order_total FROM (SELECT DISTINCT event_id, order_total FROM order_events "
            "WHERE status = 'placed' AND order_total IS NOT NULL "
            "AND (\"timestamp\" AT TIME ZONE 'UTC')::DATE = ?)", [r.day]).fetchall())
        n = len(values)
        assert r.orders == n
        for q, got in ((0.5, r.p50), (0.95, r.p95)):
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert ranks, (r.day, got)
            assert min(abs(k - q * n) for k in ranks) <= 0.01 * n + 1

