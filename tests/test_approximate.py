"""Approximate queries against brute force on the sample tables: within their stated error."""

import math
import os
from collections import defaultdict

import pytest

from freightline.plans import jobs


@pytest.fixture(scope="module")
def folder(data_dir):
    return os.path.join(data_dir, "sf0.01")


def within_rank(values, chosen, target_rank, window):
    s = sorted(values)
    ranks = [i + 1 for i, v in enumerate(s) if v == chosen]
    return bool(ranks) and min(abs(r - target_rank) for r in ranks) <= window


def test_lane_median_approx(spark, folder):
    m = jobs.movements_job(spark, folder).where("include_flag AND has_tonnes AND has_cost")
    values = defaultdict(list)
    for r in m.select("lane", "cost_per_tonne").collect():
        values[r.lane].append(r.cost_per_tonne)
    got = {r.lane: r for r in jobs.lane_median_approx_job(spark, folder).collect()}
    assert set(got) == set(values)
    for lane, vs in values.items():
        n = len(vs)
        assert got[lane].loads == n
        assert within_rank(vs, got[lane].median_cpt, math.ceil(n / 2), max(1, 0.01 * n))


def test_cost_per_tonne_quantiles(spark, folder):
    s = jobs.shipments_job(spark, folder).where("cost_per_tonne IS NOT NULL")
    values = defaultdict(list)
    for r in s.select("mode", "cost_per_tonne").collect():
        values[r.mode].append(r.cost_per_tonne)
    got = {r.mode: r for r in jobs.cost_per_tonne_quantiles_job(spark, folder).collect()}
    assert set(got) == set(values)
    for mode, vs in values.items():
        n = len(vs)
        rounded = [round(v, 2) for v in vs]
        assert got[mode].max_cost_per_tonne == round(max(vs), 2)
        for q, col in ((0.5, "median_cost_per_tonne"), (0.9, "p90_cost_per_tonne")):
            assert within_rank(rounded, getattr(got[mode], col), math.ceil(q * n), max(1, 0.01 * n))


def test_dimension_cardinality_approx(spark, folder):
    exact = {(r.feed, r.dimension): r.distinct_values for r in jobs.dimension_cardinality_job(spark, folder).collect()}
    approx = {(r.feed, r.dimension): r.distinct_values
              for r in jobs.dimension_cardinality_approx_job(spark, folder).collect()}
    assert set(approx) == set(exact)
    for k, v in exact.items():
        if v < 100:
            assert approx[k] == v, k
        else:
            assert abs(approx[k] - v) <= 0.05 * v, k
