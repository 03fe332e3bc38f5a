"""Laws the pipeline keeps on the sample tables: totals tie out and row order does not matter."""

import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from freightline.operators import marts
from freightline.plans.pipeline import Pipeline
from freightline.sources.raw import current_raw
from freightline.sources.tables import read_capacity, read_feed_registry, read_raw_log


@pytest.fixture(scope="module")
def pipeline(spark, data_dir):
    return Pipeline.from_folder(spark, os.path.join(data_dir, "sf0.01"))


def test_reconciliation_gap_is_the_cost_of_undated_movements(pipeline):
    undated = {}
    for feed, df in (("rail", pipeline.rail), ("road_uk", pipeline.road_uk), ("road_eu", pipeline.road_eu)):
        undated[feed] = df.where(F.col("movement_date").isNull()).agg(F.sum("cost_gbp")).first()[0] or Decimal(0)
    for r in pipeline.reconciliation.collect():
        assert r.cost_delta == -undated[r.feed].quantize(Decimal("0.01")), r.feed


def test_rollups_sum_to_in_scope_fact(pipeline):
    scoped = marts.in_scope(pipeline.movements).agg(F.count(F.lit(1)), F.sum("cost_gbp"), F.sum("tonnes")).first()
    for rollup in (marts.lane_monthly, marts.carrier_monthly, marts.kpi_monthly):
        got = rollup(pipeline.movements).agg(F.sum("loads"), F.sum("total_cost_gbp"), F.sum("total_tonnes")).first()
        assert tuple(got) == tuple(scoped)


def test_results_ignore_row_order_and_partitioning(spark, data_dir, pipeline):
    folder = os.path.join(data_dir, "sf0.01")
    shuffled = {f: current_raw(read_raw_log(spark, folder, f).repartition(7).orderBy(F.rand(3)))
                for f in ("rail", "road_uk", "road_eu")}
    other = Pipeline(shuffled, read_feed_registry(spark, folder), read_capacity(spark, folder))
    a = pipeline.shipments
    b = other.shipments
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    ma = pipeline.lane_median
    mb = other.lane_median
    assert ma.exceptAll(mb).count() == 0 and mb.exceptAll(ma).count() == 0
