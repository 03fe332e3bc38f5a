"""Reports, worked out by hand on a small fact table and a few raw rows."""

from decimal import Decimal as D

import pytest

from fact_rows import fact, fact_table
from freightline.operators import marts, quality, reports
from freightline.operators.dimensions import assumptions
from freightline.plans import jobs
from freightline.plans.pipeline import Pipeline
from raw_rows import dims, rail, raw_df


def rows(df):
    return [tuple(r) for r in df.collect()]


def by(df, keys=1):
    return {r[0] if keys == 1 else tuple(r)[:keys]: tuple(r)[keys:] for r in df.collect()}


@pytest.fixture(scope="module")
def facts(spark):
    return fact_table(spark, [
        fact("rail", "2025-04", "A-B", "R", 400, 1000, 50), fact("rail", "2025-05", "A-B", "R", 200, 800, 100),
        fact("road_uk", "2025-04", "C-D", "X", 10, 100, 39.5), fact("road_uk", "2025-04", "C-D", "Y", 10, 300, 60),
        fact("road_uk", "2025-05", "C-D", "X", 0, 50, 0), fact("road_uk", "2025-05", "C-D", None, 20, None, 101),
        fact("road_uk", "2025-05", "E-F", "Y", 20, -100, 59.3), fact("road_uk", "2025-05", "C-D", "X", 1000, 9999, 10, scope=False)]).cache()


def test_finance_and_completeness(facts):
    assert rows(reports.finance_cost_per_load(facts)) == [("Rail", "Domestic", 2, 1800, 3, 900), ("Road", "Domestic", 5, 350, D("5.83"), D("87.5"))]
    assert by(reports.feed_completeness(facts)) == {"rail": (2, 0, 0), "road_uk": (6, 1, 2)}
    assert by(reports.feed_summary(facts)) == {
        "rail": (2, 1800, 600, 3.0), "road_uk": (6, 10349, 1060, 10349 / 1060), "ALL": (8, 12149, 1660, 12149 / 1660)}
    assert rows(reports.feed_cost_ratio(facts)) == [("road_uk", "rail", 350 / 60, 3.0, 350 / 60 / 3)]


def test_periods(facts):
    assert rows(reports.period_cost_by_feed(facts)) == [("2025-05", "rail", 1, 800, 200), ("2025-05", "road_uk", 3, -50, 40)]
    assert rows(reports.period_cost_by_feed(facts, "2025-04")) == [("2025-04", "rail", 1, 1000, 400), ("2025-04", "road_uk", 2, 400, 20)]
    monthly = marts.kpi_monthly(facts)
    assert rows(reports.monthly_cost_trend(monthly)) == [
        ("2025-04", "Rail", 1000, D("2.5")), ("2025-04", "Road", 400, 20), ("2025-05", "Rail", 800, 4), ("2025-05", "Road", -50, D("-1.25"))]
    assert rows(reports.monthly_under_utilised(monthly)) == [("2025-04", "rail", 1, 1), ("2025-04", "road_uk", 2, 1), ("2025-05", "rail", 1, 0), ("2025-05", "road_uk", 3, 2)]


def test_utilisation(facts):
    assert rows(reports.utilisation_bands(facts)) == [("rail", 0, 1, 1, 75.0), ("road_uk", 2, 1, 1, 39.7)]
    assert by(reports.utilisation_by_equipment(facts), 2) == {("rail", "WAGON"): (2, 2, 75.0, 0.5), ("road_uk", "FLAT"): (5, 4, 39.7, 0.75)}
    assert by(reports.under_utilised_spend(facts), 2) == {
        ("rail", "A-B"): (1, 1000, 50.0), ("road_uk", "C-D"): (2, 150, 19.75), ("road_uk", "E-F"): (1, -100, 59.3)}
    assert by(reports.utilisation_summary(facts)) == {
        "rail": (2, 75.0, 0.5, 0.0), "road_uk": (4, 39.7, 0.75, 0.5), "ALL": (6, pytest.approx(308.8 / 6), 4 / 6, 2 / 6)}


def test_lanes_and_carriers(facts):
    lanes, carriers = marts.lane_monthly(facts), marts.carrier_monthly(facts)
    assert rows(reports.costliest_lanes(lanes)) == [("A-B", "Rail", 2, 600, 3)]
    assert rows(reports.lane_spend(lanes, 2)) == [("Domestic", "A-B", 2, 1800), ("Domestic", "C-D", 4, 450)]
    assert rows(reports.carrier_spend(carriers)) == [("R", "desk", 2, 1800, 3), ("Y", "desk", 2, 200, D("6.67")), ("X", "desk", 2, 150, 15), (None, "desk", 1, None, None)]
    assert rows(reports.emptiest_carriers(carriers, 2, 1)) == [(None, 1, None), ("X", 2, 19.8)]
    assert by(reports.carrier_concentration(facts), 2) == {
        ("rail", "R"): (1800, 1, 1.0, 1.0), ("road_uk", "Y"): (200, 1, 200 / 350, 200 / 350), ("road_uk", "X"): (150, 2, 150 / 350, 1.0), ("road_uk", None): (0, 3, 0.0, 1.0)}
    assert by(reports.kpi_slice(facts, ["carrier"], ["loads", "total_cost_gbp"])) == {"R": (2, 1800), "X": (2, 150), "Y": (2, 200), None: (1, None)}
    distinct = by(reports.dimension_cardinality(facts), 2)
    assert [distinct[key] for key in [("ALL", "lane"), ("road_uk", "lane"), ("road_uk", "carrier"), ("rail", "customer")]] == [(3,), (2,), (2,), (0,)]


def test_carriers_of_equal_spend_share_a_rank(spark):
    tied = fact_table(spark, [fact("rail", "2025-04", "A-B", c, 1, cost) for c, cost in [("P", 5), ("Q", 5), ("S", 0)]])
    assert by(reports.carrier_concentration(tied), 2) == {("rail", "P"): (5, 1, 0.5, 1.0), ("rail", "Q"): (5, 1, 0.5, 1.0), ("rail", "S"): (0, 3, 0.0, 1.0)}


def test_dimension_reports(spark, facts):
    registry, capacity = dims(spark)
    assert [r[0] for r in rows(reports.feed_listing(registry))] == ["rail", "road_eu", "road_uk"]
    assert rows(reports.providers_per_mode(registry)) == [("Rail", 1, "Test Rail Co"), ("Road", 2, "EU desk, UK desk")]
    assert [r[:3] for r in rows(reports.capacity_listing(capacity))] == [
        ("rail", "WAGON", 75), ("road_eu", "__DEFAULT__", 25), ("road_eu", "EUROLINER", 24), ("road_uk", "FLAT", 29), ("road_uk", "__DEFAULT__", 29)]
    assert rows(reports.capacity_range(capacity)) == [("rail", 1, 75, 75), ("road_eu", 1, 24, 24), ("road_uk", 1, 29, 29)]
    register = assumptions(capacity, registry)
    assert [r[:3] for r in rows(reports.assumption_listing(register))][-3:] == [("provider", "rail", "Rail"), ("provider", "road_eu", "Road"), ("provider", "road_uk", "Road")]
    assert rows(reports.assumption_usage(register, facts, 3)) == [("road_uk", "FLAT", 29, 6), ("rail", "WAGON", 75, 2), ("road_eu", "EUROLINER", 24, 0)]


def test_reports_over_raw_rows(spark):
    trains = raw_df(spark, "rail", [
        {"commodity_group": "coil", "tonnage_tops": "10.4", "route": "R1", "cancellation_revenue": "-5"},
        {"commodity_group": "COIL", "tonnage_tops": "tbc", "route": "R1", "cancellation_revenue": "-5.25"},
        {"commodity_group": "coil ", "route": None, "cancellation_revenue": "7"}, {"route": "R3", "cancellation_revenue": "0"}])
    assert rows(reports.rail_commodity_split(trains)) == [("Coil", 2, 10), (None, 1, None), ("Coil ", 1, None)]
    assert rows(reports.rail_cancellation_routes(trains)) == [("R1", 2, D("-10.25")), (None, 1, 7)]
    legs = raw_df(spark, "road_uk", [{"carrier_name": name, "purchase_cost": cost, "small_coil_test": scope} for name, cost, scope in
                                     [("x", "1.5", "Include"), ("x", "1", "Include"), ("X", "-", None)]])
    assert rows(reports.uk_top_carriers(legs)) == [("x", 2, 3), ("X", 1, None)]
    assert rows(reports.uk_scope_share(legs)) == [("Include", 2, 66.7), (None, 1, 33.3)]
    lines = raw_df(spark, "road_eu", [{"charge_type": kind, "revenue_amount_gbp": amount, "collection_country_code": start, "delivery_country_code": "GB"}
                                      for kind, amount, start in [("Toll", "5", None), ("Freight", "70", "DE"), ("toll", "5", "DE"), ("Toll", "x", None)]])
    assert rows(reports.eu_charge_breakdown(lines)) == [("Freight", 1, 70), ("Toll", 2, 5), ("toll", 1, 5)]
    assert rows(reports.eu_country_lanes(lines)) == [("DE", "GB", 2, 75), (None, "GB", 2, 5)]


def test_audit_reports(spark):
    hits = spark.createDataFrame([("R2", "none", "rail", "f", k, "c", "A-B", cost, 50.25, score) for k, cost, score in [(1, -10.0, 5.0), (2, 4.0, None), (3, 1.0, 5.0)]]
                                 + [("R1", "spike", "rail", "f", 1, "c", "A-B", 15.0, None, 7.0)],
                                 "rule_id string, rule_label string, feed string, source_file string, first_row_idx bigint, carrier string, lane string, "
                                 "cost_gbp double, utilisation_pct double, impact_score double")
    hits = hits.selectExpr("* except (cost_gbp, utilisation_pct, impact_score)", *[f"cast({c} as decimal(24,9)) {c}" for c in ("cost_gbp", "utilisation_pct", "impact_score")])
    assert [(r[0], r[3], r[8]) for r in rows(reports.top_anomalies(hits, 3))] == [("R1", 1, 7), ("R2", 1, 5), ("R2", 3, 5)]
    assert rows(reports.exposure_by_rule(hits)) == [("R1", "spike", 1, 15), ("R2", "none", 3, 15)]
    flags = spark.createDataFrame([("rail", "B"), ("rail", "A"), ("road_uk", "B"), ("road_uk", "C"), ("road_uk", "C")], "feed string, flag_reason string")
    assert rows(reports.dq_by_reason(flags)) == [("B", 2), ("C", 2), ("A", 1)]
    assert rows(reports.dq_by_feed_reason(flags)) == [("rail", "A", 1), ("rail", "B", 1), ("road_uk", "C", 2), ("road_uk", "B", 1)]


def test_reconciliation_reports(spark):
    registry, capacity = dims(spark)
    trains = raw_df(spark, "rail", [rail(cost="1000.4"), rail(cost="500"), rail(date="TBC", cost="99.5")])
    gaps = Pipeline.from_current(trains, registry, capacity).reconciliation
    audit = by(reports.reconciliation_audit(gaps))["rail"]
    assert audit[:5] == (3, 2, 1600, 1500, D("-99.5")) and abs(audit[5]) == pytest.approx(6.219)
    assert rows(reports.reconciled_total(gaps)) == [(1500, 2)]


def test_rail_component_check(spark):
    def charges(haulage, fuel, access, total, cancellation, everything):
        return {"haulage_revenue": haulage, "fuel_surcharge": fuel, "access_charge": access, "total_excl_cancellation": total,
                "cancellation_revenue": cancellation, "total_incl_cancellation": everything}

    trains = raw_df(spark, "rail", [charges("1.1", "2.2", "0", "3.3", "1", "4.3"), charges("1", "2", "0", "4", "0", "4"), charges("1", "2", "0", "3", "0", "4"),
                                    charges("1", "2", None, "9", "0", "4"), charges("tbc", "2", "0", "9", "0", "4")])
    assert by(quality.rail_component_check(trains)) == {"landing/rail/test.xlsx": (5, 2, 1, 1)}


def test_lineage_and_lost_units(spark, corrected_files):
    found = jobs.lineage_drillback_job(spark, corrected_files).collect()
    assert len({r.movement_id for r in found}) == 11
    lines = sorted((r.source_file[-6:], r.first_row_idx, r.row_idx) for r in found)
    assert lines == [("a.xlsx", 1, 1), ("a.xlsx", 2, 2), ("b.xlsx", 1, 1), ("b.xlsx", 2, 2), ("c.xlsx", 1, 1), ("c.xlsx", 2, 2), ("c.xlsx", 3, 3),
                     ("d.xlsx", 1, 1), ("d.xlsx", 2, 2), ("d.xlsx", 2, 3), ("d.xlsx", 4, 4), ("e.xlsx", 1, 1)]
    registry, capacity = dims(spark)
    p = Pipeline.from_current(raw_df(spark, "rail", [rail(), rail(date="TBC")]), registry, capacity)
    units = quality.source_units(p.rail, p.road_uk, p.road_eu, p.capacity)
    assert by(quality.quarantine_report(p.row_keys, units)) == {"landing/rail/test.xlsx": ("rail", 2, 2, 1, 1, 0.5, True)}
