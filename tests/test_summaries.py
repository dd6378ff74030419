"""Window summaries against their reference SQL, on a scale and on the odd copy."""

import pytest

from cartwright.plans import event_reports as er
from tests.helpers import assert_matches_sql

JOBS = ["analytics_summary", "behavior_breakdown", "order_status_breakdown",
        "payment_status_breakdown", "order_revenue", "stock_movement", "fulfillment_rate",
        "product_category_movement", "warehouse_activity", "inventory_summary",
        "top_behavior_keys", "top_inventory_keys", "ranked_breakdowns", "window_leaders",
        "validate_events", "fill_event_defaults"]


@pytest.mark.parametrize("name", JOBS)
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, folder, name):
    tables_dir = request.getfixturevalue(folder)
    assert_matches_sql(getattr(er, name)(spark, tables_dir), tables_dir, name)
