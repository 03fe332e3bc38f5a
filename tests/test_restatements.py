"""Corrections: the ledger of loads and the changes of medians, against one run per state of the files."""

from collections import defaultdict
from datetime import timedelta
from functools import reduce

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from freightline.plans import jobs
from freightline.plans.pipeline import Pipeline
from raw_rows import FIRST_LOAD as T0
from raw_rows import LOADS, dims, eu, rail, raw_df, uk


def state(spark, loads):
    """Movements, medians and spikes when exactly these loads are current."""
    frames = [raw_df(spark, feed, rows, f"landing/{feed}/{name}.xlsx", T0 + timedelta(days=days)) for feed, name, days, rows in loads]
    return Pipeline.from_current(reduce(DataFrame.unionByName, frames), *dims(spark))


def test_ledger_adds_up_and_follows_each_load(spark, corrected_files):
    found = {(r.source_file, r.ingested_at, r.financial_period): r for r in jobs.restatement_ledger_job(spark, corrected_files).collect()}
    # All loads side by side, as if each were a file of its own.
    alone = state(spark, [(feed, f"{name}{days}", days, rows) for feed, name, days, rows in LOADS]).movements
    figures = defaultdict(lambda: defaultdict(lambda: [0, 0, 0]))
    for m in alone.select("source_file", "financial_period", "cost_gbp", "tonnes").collect():
        for k, value in enumerate((1, m.cost_gbp or 0, m.tonnes or 0)):
            figures[m.source_file][m.financial_period][k] += value
    expected, before = {}, {}
    for load in LOADS:
        own = figures[f"landing/{load[0]}/{load[1]}{load[2]}.xlsx"]
        replaced = before.get(load[:2], {})
        for period in {*own, *replaced}:
            key = (f"landing/{load[0]}/{load[1]}.xlsx", T0 + timedelta(days=load[2]), period)
            expected[key] = [a - b for a, b in zip(own.get(period, [0] * 3), replaced.get(period, [0] * 3))]
        before[load[:2]] = own
    assert {k: [r.movements_delta, r.cost_delta_gbp, r.tonnes_delta] for k, r in found.items()} == expected
    assert all(r.months_late == (at.year - int(period[:4])) * 12 + at.month - int(period[5:]) for (_, at, period), r in found.items())
    totals = jobs.restatement_ledger_job(spark, corrected_files).groupBy("feed").agg(F.sum("movements_delta"), F.sum("cost_delta_gbp"), F.sum("tonnes_delta"))
    assert sorted(map(tuple, totals.collect())) == sorted(map(tuple, jobs.computed_totals_job(spark, corrected_files).collect()))


@pytest.mark.parametrize("files", [None, ["landing/rail/b.xlsx", "landing/road_eu/d.xlsx"]])
def test_median_changes_equal_two_full_runs(spark, corrected_files, files):
    after, before = {}, {}
    for load in LOADS:
        path = f"landing/{load[0]}/{load[1]}.xlsx"
        if load[:2] in after and (files is None or path in files):
            before[load[:2]] = after[load[:2]]
        elif files is None or path not in files:
            before[load[:2]] = load
        after[load[:2]] = load
    runs = []
    for loads in (before, after):
        p = state(spark, list(loads.values()))
        hits = p.anomalies.where("rule_id = 'R1_COST_PER_TONNE_SPIKE'")
        runs.append(({r.lane: r.median_cpt for r in p.lane_median.collect()},
                     {r.movement_id: (r.lane, r.feed, r.source_file, r.first_row_idx) for r in hits.collect()}))
    (old, was), (new, now) = runs
    expected = {("MEDIAN", lane, None, None, None, old.get(lane), new.get(lane)) for lane in {*old, *new} if old.get(lane) != new.get(lane)}
    for change, here, there in (("HIT_GAINED", now, was), ("HIT_LOST", was, now)):
        expected |= {(change, *hit, old.get(hit[0]), new.get(hit[0])) for key, hit in here.items() if key not in there}
    found = jobs.lane_median_refresh_diff_job(spark, corrected_files, files).collect()
    assert len(found) == len(expected) > 1 and set(map(tuple, found)) == expected


def test_extreme_amounts_are_null_and_listed(spark, scratch):
    rows = [rail(tonnes="100000000000", wagons="0.000001"), rail(tonnes="0.000000001", cost="900000000000000"), rail(), rail(date="TBC")]
    raw_df(spark, "rail", rows).write.parquet(f"{scratch}/rail_raw.parquet")
    raw_df(spark, "road_uk", [uk()]).write.parquet(f"{scratch}/road_uk_raw.parquet")
    raw_df(spark, "road_eu", [eu(amount="900000000000000")] * 2).write.parquet(f"{scratch}/road_eu_raw.parquet")
    registry, capacity = dims(spark)
    registry.write.parquet(f"{scratch}/feed_registry.parquet")
    capacity.write.parquet(f"{scratch}/capacity_assumptions.parquet")
    shipments = {(r.feed, r.first_row_idx): r for r in jobs.shipments_job(spark, scratch).collect()}
    assert len(shipments) == 5 and shipments["rail", 1].utilisation_pct is None and shipments["road_eu", 1].cost_gbp is None
    found = {(r.feed, r.first_row_idx, r.problem) for r in jobs.quarantined_units_job(spark, scratch).collect()}
    assert found == {("rail", 1, "TOO_LARGE"), ("rail", 2, "TOO_LARGE"), ("rail", 4, "NO_DATE"), ("road_eu", 1, "TOO_LARGE")}
    dropped = {r.source_file: r.dropped for r in jobs.quarantine_report_job(spark, scratch).collect()}
    assert dropped["landing/rail/test.xlsx"] == 1 and dropped["landing/road_eu/test.xlsx"] == 0
