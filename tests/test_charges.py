"""Charges counted twice, UK orders, load consolidation, column profiles and the monthly close, worked out by hand."""

from decimal import Decimal as D

import pytest

from freightline.operators import charges
from freightline.plans import jobs
from freightline.plans.pipeline import Pipeline
from raw_rows import dims, eu, rail, raw_df, uk


def keyed(df, *keys):
    return {tuple(r[k] for k in keys) if len(keys) > 1 else r[keys[0]]: r for r in df.collect()}


def test_repeated_charges(spark):
    first = rail(origin="A", destination="B", cost="-10.5")
    same = dict(reversed(first.items())) | {"comments": None}
    rows = raw_df(spark, "rail", [first, rail(origin="a", destination="B", cost="-10.5"), same, {"origin": None}, {}, {}], "landing/rail/b.xlsx") \
        .unionByName(raw_df(spark, "rail", [{"x": "1"}, first], "landing/rail/a.xlsx")) \
        .unionByName(raw_df(spark, "road_uk", [{"x": "1"}, {"x": "1"}]))
    found = {(r.feed, r.source_file, r.first_row_idx): tuple(r)[3:] for r in charges.repeated_charges(rows).collect()}
    assert found == {("rail", "landing/rail/a.xlsx", 2): (3, 2, D("-10.5"), D("-21")), ("road_uk", "landing/road_uk/test.xlsx", 1): (2, 1, None, None)}


def test_uk_orders_and_column_drift(spark, scratch):
    legs = [uk(tonnes="20", cost="100", order_number=" A1 "), uk(tonnes="20", cost=None, order_number="A1", date="2025-04-03"),
            uk(tonnes=None, cost="7", order_number="a1"), uk(order_number=" "), uk(), uk(order_number="A1", date="TBC"), uk(order_number="A1", scope="no")]
    raw_df(spark, "road_uk", legs).write.parquet(f"{scratch}/road_uk_raw.parquet")
    raw_df(spark, "rail", [{"origin": "", "date_delivered": "2025-04-01", "Origin": "5"}, {"origin": None}]).write.parquet(f"{scratch}/rail_raw.parquet")
    raw_df(spark, "road_eu", [eu()]).write.parquet(f"{scratch}/road_eu_raw.parquet")
    registry, capacity = dims(spark)
    registry.write.parquet(f"{scratch}/feed_registry.parquet")
    capacity.write.parquet(f"{scratch}/capacity_assumptions.parquet")
    orders = {r.first_row_idx: r for r in jobs.uk_orders_job(spark, scratch).collect()}
    assert {k: (r.order_number, r.legs, r.tonnes, r.cost_gbp, r.cost_per_tonne) for k, r in orders.items()} == {
        1: ("A1", 2, 20, 100, 5.0), 3: ("a1", 1, None, 7, None), 4: (None, 1, 20, 400, 20.0), 5: (None, 1, 20, 400, 20.0)}
    assert str(orders[1].first_date) == "2025-04-03" and str(orders[1].last_date) == "2025-04-10"

    drift = keyed(jobs.column_drift_job(spark, scratch), "feed", "key")
    assert tuple(drift["rail", "origin"])[3:] == (True, 2, 2, 1, 0, 0, False)
    assert tuple(drift["rail", "Origin"])[3:] == (False, 2, 1, 1, 1, 0, False)
    assert tuple(drift["rail", "date_delivered"])[3:] == (True, 2, 1, 1, 0, 1, False)
    assert tuple(drift["rail", "tonnage_tops"])[3:] == (True, 2, 0, 0, 0, 0, True)
    assert len([k for k in drift if k[0] == "rail"]) == 11


def test_load_consolidation(spark):
    # Three loads of 10 t fill two trucks of 29 t; another day, another carrier and a full truck save nothing.
    rows = [uk(tonnes="10", cost="100"), uk(tonnes="10", cost="100"), uk(tonnes="10", cost="400"), uk(tonnes="10", date="2025-04-11"),
            uk(tonnes="5", cost="0"), uk(tonnes="14.5", carrier="Other"), uk(tonnes="14.5", carrier="Other", cost="200")]
    current = raw_df(spark, "road_uk", rows).unionByName(raw_df(spark, "rail", [rail(destination="X"), rail(destination="X")]))
    found = keyed(charges.load_consolidation(Pipeline.from_current(current, *dims(spark)).movements), "feed", "carrier")
    assert tuple(found["road_uk", "Test Haulage"])[3:4] + tuple(found["road_uk", "Test Haulage"])[5:] == (5, 1, 200.0)
    assert tuple(found["road_uk", "Other"])[3:] == (2, 50.0, 1, 300.0)
    assert found["rail", "Test Rail Co"].loads_saved == 0 and found["rail", "Test Rail Co"].saving_gbp == 0


def test_month_close(spark):
    kpis = spark.createDataFrame(
        [("2025-04", "rail", 2, D(10), D(100), 1), ("2025-04", "rail", 1, None, D(50), 0), ("2025-05", "rail", 1, D(0), D(300), 1), ("2025-07", "rail", 1, D(1), None, 0)],
        "financial_period string, feed string, loads long, total_tonnes decimal(38,9), total_cost_gbp decimal(38,9), loads_under_60pct_util long")
    anomalies = spark.createDataFrame([("2025-04", "rail", "m", D(-5)), ("2025-04", "rail", "m", D(-5)), ("2025-04", "rail", "n", None)],
                                      "financial_period string, feed string, movement_id string, cost_gbp decimal(24,9)")
    flags = spark.sql("select date'2025-05-02' movement_date, 'rail' feed union all select date'2025-05-31', 'rail'")
    found = {r.financial_period: tuple(r)[2:] for r in charges.month_close(kpis, anomalies, flags).collect()}
    assert found == {"2025-04": (3, 10, 150, 15.0, None, 1, 2, 5, 0), "2025-05": (1, 0, 300, None, pytest.approx(1.0), 1, 0, 0, 2),
                     "2025-07": (1, 1, None, None, None, 0, 0, 0, 0)}
