"""Late-delivery risks against what happened, and what they may depend on."""

import os

import pytest
from pyspark.sql import functions as F

from cartwright.operators import delivery_risk
from cartwright.plans import marketplace
from cartwright.session import work_folder
from cartwright.sources.tables import read_tables

CUTOFF = "2025-07-01 00:00:00"


def test_late_orders_have_higher_risks(spark):
    tables_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    orders, = read_tables(spark, tables_dir, "raw_orders")
    new = orders.where(F.col("order_purchase_timestamp") >= F.lit(CUTOFF).cast("timestamp_ntz"))
    risks = marketplace.late_delivery_risk(spark, tables_dir).toPandas()
    assert sorted(risks["order_id"]) == sorted(row[0] for row in new.select("order_id").collect())
    assert risks["late_risk"].between(0, 1).all()
    delivered = (new.where("order_status = 'delivered' AND order_delivered_customer_date IS NOT NULL")
                 .select("order_id", delivery_risk.arrived_late().alias("late")).toPandas().merge(risks, on="order_id"))
    assert len(delivered) >= 1000
    ranks, late = delivered["late_risk"].rank(), delivered["late"].astype(bool)
    pairs = (ranks[late].sum() - late.sum() * (late.sum() + 1) / 2) / (late.sum() * (~late).sum())
    print(f"late ranked above others: {pairs:.3f}; mean risk {delivered['late_risk'].mean():.3f}, late {late.mean():.3f}")
    assert pairs >= 0.75
    assert abs(delivered["late_risk"].mean() - late.mean()) <= 0.03


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_risks_need_only_what_is_known_at_purchase(spark, request, folder):
    orders, items, customers, sellers = read_tables(spark, request.getfixturevalue(folder), "raw_orders", "raw_order_items", "raw_customers",
                                                    "raw_sellers")
    new = F.col("order_purchase_timestamp") >= F.lit(CUTOFF).cast("timestamp_ntz")
    later = ["order_approved_at", "order_delivered_carrier_date", "order_delivered_customer_date"]
    # made-up outcomes of the new orders: nothing has happened to them yet
    unknown = orders.withColumns({c: F.when(~new, F.col(c)) for c in later} | {"order_status": F.when(new, "created").otherwise(F.col("order_status"))})
    found = []
    for known in (orders, unknown):
        model = f"{work_folder(spark, 'test-risk')}/model"
        delivery_risk.learn(known, items, customers, sellers, model, CUTOFF)
        scored = delivery_risk.late_risk(spark, model, known.where(new), items.where("order_item_id < 2"), customers, sellers.limit(3))
        found.append({row["order_id"]: row["late_risk"] for row in scored.collect()})
    assert found[0] == pytest.approx(found[1], abs=1e-9)
    assert len(found[0]) == orders.where(new).count()


def test_nothing_to_learn_from_is_an_error(spark, odd):
    tables = read_tables(spark, odd, "raw_orders", "raw_order_items", "raw_customers", "raw_sellers")
    with pytest.raises(ValueError, match="no order was delivered"):
        delivery_risk.learn(*tables, f"{work_folder(spark, 'test-risk')}/model", "1999-01-01")
