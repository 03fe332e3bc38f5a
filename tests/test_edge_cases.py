"""Hand-derived answers for the rules' edge cases, on rows built in the test."""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from freightline.plans.pipeline import Pipeline
from raw_rows import dims, eu, rail, raw_df, uk

D = Decimal


@pytest.fixture(scope="module")
def pipeline(spark):
    rail_rows = [
        rail(origin="C1"),                                  # 1: plain load
        rail(origin="C2", tonnes="0", cost="500"),          # 2
        rail(origin="C3", tonnes=None, cost="500"),         # 3
        rail(origin="C4", tonnes=None, cost=None),          # 4
        rail(origin="C5", tonnes="0", cost="0"),            # 5
        rail(origin="C6", cost="-300"),                     # 6
        rail(origin="C7a", wagons="0"),                     # 7
        rail(origin="C7b", wagons=None),                    # 7
        rail(origin="C8", cancellation="-250"),             # 8
        rail(origin="C9a", date="TBC"),                     # 9
        rail(origin="C9b", date="45748"),                   # 9
        rail(origin="C9c", date="01/04/2025"),              # 9
        rail(origin="L17", destination="M", tonnes="100", cost="1000"),   # 17: £10/t
        rail(origin="L17", destination="M", tonnes="100", cost="1000"),   # 17: £10/t
        rail(origin="L17", destination="M", tonnes="100", cost="1200"),   # 17: £12/t
        rail(origin="L17", destination="M", tonnes="100", cost="1500"),   # 17: £15/t
        rail(origin="  tab\tpadded ", destination="stoke-on-trent"),      # title-casing
    ]
    uk_rows = [
        uk(origin="U10", equipment="flat", tonnes="31.9", cost="400"),        # 10
        uk(origin="U11", equipment="Low Loader", tonnes="11.59", cost="400"),  # 11
        uk(origin="U12", scope=None),                                          # 12
        uk(origin="U12b", scope=" include "),                                  # scope text is trimmed
    ]
    eu_rows = [
        eu(code="13", weight="24", charge="Freight", amount="1000"),           # 13
        eu(code="13", weight="24.0", charge="Maut", amount="80"),
        eu(code="13", weight="24", charge="Mgmt Fee", amount="20"),
        eu(code="13", weight="24", charge="Fuel Surcharge Adj", amount="-50"),
        eu(code="14", delivery="2025-04-12 10:00:00"),                         # 14
        eu(code="14", delivery="2025-04-12 11:00:00"),
        eu(code="15", delivery="TBC", collection=None, month="2025-04-01 00:00:00"),   # 15
        eu(code="16", town_from=None, country_from=None, town_to="STOKE-ON-TRENT"),   # 16
    ]
    eu_other_file = [eu(code="14", delivery="2025-04-12 10:00:00")]
    registry, capacity = dims(spark)
    current = (raw_df(spark, "rail", rail_rows).unionByName(raw_df(spark, "road_uk", uk_rows))
               .unionByName(raw_df(spark, "road_eu", eu_rows))
               .unionByName(raw_df(spark, "road_eu", eu_other_file, source_file="landing/road_eu/other.xlsx")))
    p = Pipeline.from_current(current, registry, capacity)
    return {
        "movements": {r.movement_id: r for r in p.movements.collect()},
        "anomalies": p.anomalies.collect(),
        "dq": {(r.feed, r.source_file, r.first_row_idx): r.flag_reason for r in p.dq_flags.collect()},
        "lanes": p.lane_median.collect(),
        "kpi": p.movements.where("include_flag").count(),
    }


def movement(res, origin, feed="rail"):
    found = [m for m in res["movements"].values() if m.feed == feed and m.origin == origin]
    assert len(found) == 1, (origin, len(found))
    return found[0]


def hits(res, m):
    return {(a.rule_id): a for a in res["anomalies"] if a.movement_id == m.movement_id}


def flag(res, m):
    return res["dq"].get((m.feed, m.source_file, m.first_row_idx))


def test_plain_rail_load(pipeline):
    m = movement(pipeline, "C1")
    assert m.capacity_tonnes == D("1500") and m.utilisation_pct == D("80.0") and m.cost_per_tonne == D("6.5")
    assert not hits(pipeline, m) and flag(pipeline, m) is None


def test_zero_tonnes_with_cost(pipeline):
    m = movement(pipeline, "C2")
    h = hits(pipeline, m)
    assert set(h) == {"R2_COST_NO_TONNAGE", "R4_UNDER_UTILISED"}
    assert h["R2_COST_NO_TONNAGE"].impact_score == D("500.00")
    assert h["R4_UNDER_UTILISED"].deviation == D("-1") and h["R4_UNDER_UTILISED"].impact_score == D("1000.00")
    assert flag(pipeline, m) == "MISSING_TONNAGE"


def test_null_tonnes_is_not_flagged(pipeline):
    m = movement(pipeline, "C3")
    assert m.has_tonnes is None and not hits(pipeline, m) and flag(pipeline, m) is None
    assert flag(pipeline, movement(pipeline, "C4")) == "MISSING_COST"


def test_no_cost_no_tonnage_and_credit(pipeline):
    m5 = movement(pipeline, "C5")
    assert flag(pipeline, m5) == "NO_COST_NO_TONNAGE" and not hits(pipeline, m5)
    m6 = movement(pipeline, "C6")
    assert hits(pipeline, m6)["R3_CREDIT_OR_CANCELLATION"].impact_score == D("300.00")
    assert flag(pipeline, m6) == "MISSING_COST"


def test_capacity_zero_and_null(pipeline):
    assert flag(pipeline, movement(pipeline, "C7a")) == "NO_CAPACITY_LOOKUP"
    assert flag(pipeline, movement(pipeline, "C7b")) is None


def test_cancellation_credit_scores_cost(pipeline):
    m = movement(pipeline, "C8")
    assert hits(pipeline, m)["R3_CREDIT_OR_CANCELLATION"].impact_score == D("7800.00")


def test_undated_rows_dropped(pipeline):
    for origin in ("C9a", "C9b", "C9c"):
        assert not [1 for m in pipeline["movements"].values() if m.origin == origin]


def test_over_capacity_and_default_capacity(pipeline):
    m10 = movement(pipeline, "U10", "road_uk")
    assert m10.equipment_type == "FLAT" and m10.utilisation_pct == D("110.0")
    assert hits(pipeline, m10)["R5_UTILISATION_OVER_100"].impact_score == D("440.00")
    assert flag(pipeline, m10) == "UTILISATION_OVER_100"
    m11 = movement(pipeline, "U11", "road_uk")
    assert m11.capacity_tonnes == D("29") and m11.utilisation_pct == D("40.0")
    assert "R4_UNDER_UTILISED" not in hits(pipeline, m11)


def test_null_scope_stays_in_fact_only(pipeline):
    m = movement(pipeline, "U12", "road_uk")
    assert m.include_flag is None and not hits(pipeline, m)
    assert movement(pipeline, "U12b", "road_uk").include_flag is True


def test_eu_shipment_rollup(pipeline):
    eu_rows = [m for m in pipeline["movements"].values() if m.feed == "road_eu"]
    ship13 = [m for m in eu_rows if m.cost_gbp == D("1050")]
    assert len(ship13) == 1
    m = ship13[0]
    assert (m.tonnes, m.freight_gbp, m.fuel_gbp) == (D("24"), D("1000"), D("-50"))
    assert m.cost_per_tonne == D("43.75") and m.utilisation_pct == D("100.0")
    assert "R5_UTILISATION_OVER_100" not in hits(pipeline, m)


def test_eu_identity_splits_on_time_and_file(pipeline):
    eu_rows = [m for m in pipeline["movements"].values() if m.feed == "road_eu"]
    # code 14: two delivery times in one file, plus the same line in another file
    assert len([m for m in eu_rows if m.cost_gbp == D("1000") and m.origin == "Delta"]) == 4, \
        sorted((m.source_file, m.first_row_idx, m.cost_gbp) for m in eu_rows)
    assert len(eu_rows) == 6


def test_eu_date_fallback_and_unknown_origin(pipeline):
    eu_rows = [m for m in pipeline["movements"].values() if m.feed == "road_eu"]
    by_lane = {m.lane: m for m in eu_rows}
    m16 = by_lane["? → Stoke-On-Trent"]
    assert m16.is_international is None and m16.trip_type == "Domestic"
    dated = [m for m in eu_rows if str(m.movement_date) == "2025-04-01"]
    assert len(dated) == 1 and dated[0].financial_period == "2025-04"


def test_lane_median_and_spike(pipeline):
    med = {r.lane: r for r in pipeline["lanes"]}["L17 → M"]
    assert med.median_cpt == D("10") and med.loads == 4
    spikes = [a for a in pipeline["anomalies"] if a.lane == "L17 → M" and a.rule_id == "R1_COST_PER_TONNE_SPIKE"]
    assert len(spikes) == 1 and spikes[0].deviation == D("0.5")


def test_title_case(pipeline):
    m = [m for m in pipeline["movements"].values() if m.origin == "Tab\tPadded"]
    assert len(m) == 1 and m[0].destination == "Stoke-On-Trent"


def test_null_as_missing_flags_null_tonnes(spark):
    registry, capacity = dims(spark)
    current = raw_df(spark, "rail", [rail(origin="N1", tonnes=None, cost="500"), rail(origin="N2", wagons=None)])
    p = Pipeline.from_current(current, registry, capacity)
    p.null_as_missing = True
    flags = {r.first_row_idx: r.flag_reason for r in p.dq_flags.collect()}
    assert flags == {1: "MISSING_TONNAGE", 2: "NO_CAPACITY_LOOKUP"}
    assert [a.rule_id for a in p.anomalies.collect()] == ["R2_COST_NO_TONNAGE"]
