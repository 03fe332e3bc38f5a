"""Physical plans: dimensions broadcast, filters reach the scan, no Python after ingest."""

import os

from pyspark.sql import functions as F

from freightline.plans.pipeline import Pipeline
from freightline.plans.warehouse import Warehouse


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_shipments_plan(spark, data_dir):
    p = Pipeline.from_folder(spark, os.path.join(data_dir, "sf0.01"))
    text = plan_text(p.shipments)
    assert text.count("BroadcastHashJoin") >= 3
    assert "EvalPython" not in text and "PythonUDF" not in text


def test_marts_and_rules_stay_in_the_jvm(spark, data_dir):
    p = Pipeline.from_folder(spark, os.path.join(data_dir, "sf0.01"))
    for df in (p.anomalies, p.dq_flags, p.reconciliation):
        assert "EvalPython" not in plan_text(df)


def test_published_fact_prunes_columns_and_pushes_filters(spark, data_dir, scratch):
    p = Pipeline.from_folder(spark, os.path.join(data_dir, "sf0.001"))
    wh = Warehouse(spark, os.path.join(scratch, "wh"))
    m = wh.publish(p.movements, "movements", ["financial_period"], ["feed", "lane"])
    q = m.where(F.col("include_flag") & (F.col("financial_period") == "2026-03")).select("feed", "cost_gbp")
    text = plan_text(q)
    assert "PushedFilters: [IsNotNull(include_flag), EqualTo(include_flag,true)]" in text
    assert "PartitionFilters: [isnotnull(financial_period" in text
    assert "ReadSchema: struct<feed:string,cost_gbp:decimal(24,9),include_flag:boolean>" in text
