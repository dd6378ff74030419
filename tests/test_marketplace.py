"""Marketplace warehouse relations and analytics against reference SQL."""

import pytest

from cartwright.plans import marketplace as mp
from tests.helpers import assert_matches_sql

JOBS = ["dim_customers", "dim_orders", "dim_sellers", "dim_product_category",
        "dim_products_translated", "fct_payments", "fct_reviews", "fct_orders", "fct_products",
        "seller_monthly_revenue", "delivery_delay_by_state", "review_score_by_category",
        "payment_type_mix", "repeat_customers", "orders_without_payment",
        "order_payment_reconciliation", "seller_review_leaderboard", "marketplace_star_build",
        "customer_cohorts", "shipping_routes", "src_geolocation"]


@pytest.mark.parametrize("name", JOBS)
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_marketplace_jobs(spark, request, folder, name):
    tables_dir = request.getfixturevalue(folder)
    assert_matches_sql(getattr(mp, name)(spark, tables_dir), tables_dir, name)
