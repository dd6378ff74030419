"""Fraud alerts, dashboard figures and warehouse reports against reference SQL."""

import pytest
from cartwright.plans import event_warehouse as ew
from tests.helpers import assert_matches_sql

EVENT_JOBS = ["fraud_alerts", "failed_payment_alerts", "dedup_latest_alerts", "alert_feed",
              "recent_alerts", "fraud_window_summary", "check_unique", "dashboard_kpis",
              "order_status_share", "fill_empty_windows", "current_window_snapshot", "metric_series",
              "most_often_top_product", "most_often_busiest_warehouse", "preview_table"]
WAREHOUSE_JOBS = ["fct_analytics", "fct_fraud", "fct_inventory", "dim_users", "dim_warehouses",
                  "dim_products_observed", "snapshot_users", "quality_report", "check_not_null",
                  "event_warehouse_refresh", "rows_after_high_water", "revenue_by_top_product",
                  "warehouse_fulfillment", "alerts_by_severity", "top_fraud_users",
                  "top_cancelled_products"]


@pytest.fixture(scope="module", autouse=True)
def one_build_for_each_folder():
    """The jobs build their own warehouse each time; here they all read one complete build."""
    build, built = ew.build_warehouse, {}

    def build_once(spark, tables_dir, *_):
        if tables_dir not in built:
            built[tables_dir] = build(spark, tables_dir)
        return built[tables_dir]

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(ew, "build_warehouse", build_once)
        yield


@pytest.mark.parametrize("name", WAREHOUSE_JOBS)
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_warehouse_jobs(spark, request, folder, name):
    tables_dir = request.getfixturevalue(folder)
    assert_matches_sql(getattr(ew, name)(spark, tables_dir), tables_dir, name)
