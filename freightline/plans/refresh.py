"""Full refresh: rebuild every derived table from the current raw rows.

Stages exchange written tables: ``shipments`` is written and read back, the
fact table is derived from it and written, and every mart reads the written
fact table. Each stage's input is therefore a file scan, not a long lineage,
so a lost executor only repeats the stage it was running. All tables land in
one new version folder and readers switch to them together at the end.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame

from freightline.operators import anomalies as A
from freightline.operators import marts
from freightline.plans.pipeline import Pipeline
from freightline.plans.warehouse import Warehouse

MONTH = ["financial_period"]

# Table name, partition columns and clustering columns, in build order.
LAYOUT = {
    "shipments": (MONTH, ["feed", "lane"]),
    "movements": (MONTH, ["feed", "lane"]),
    "lane_monthly": (None, ["feed"]),
    "carrier_monthly": (None, ["feed"]),
    "kpi_monthly": (None, ["feed"]),
    "anomalies": (MONTH, ["rule_id"]),
    "reconciliation": (None, None),
    "dq_flags": (None, ["feed"]),
    "assumptions": (None, None),
}


def full_refresh(pipeline: Pipeline, warehouse: Warehouse) -> dict[str, int]:
    """Write all nine derived tables as one version; returns rows written per table."""
    version = warehouse.new_version()
    folders: dict[str, str] = {}
    counts: dict[str, int] = {}

    def write(name: str, df: DataFrame, in_place: bool = False) -> DataFrame:
        partition_by, sort_by = LAYOUT[name]
        folders[name], counts[name] = warehouse.write(df, name, version, partition_by, sort_by, in_place)
        return warehouse.read_folder(folders[name], df.columns, df.schema)

    shipments = write("shipments", pipeline.shipments)
    movements = write("movements", marts.movements(shipments, pipeline.null_as_missing), in_place=True)
    staged = pipeline.with_movements(movements)
    # The marts depend only on the written fact table (and the raw rows for
    # control totals), so their jobs run concurrently and share the cluster.
    marts_to_write = {
        "lane_monthly": marts.lane_monthly(movements),
        "carrier_monthly": marts.carrier_monthly(movements),
        "kpi_monthly": marts.kpi_monthly(movements),
        "anomalies": A.anomalies(movements, A.lane_median(movements, warehouse.store), pipeline.run_time),
        "reconciliation": staged.reconciliation,
        "dq_flags": staged.dq_flags,
        "assumptions": staged.assumptions,
    }
    with ThreadPoolExecutor(max_workers=len(marts_to_write)) as pool:
        for future in [pool.submit(write, name, df) for name, df in marts_to_write.items()]:
            future.result()
    warehouse.switch(folders)
    return {name: counts[name] for name in LAYOUT}


def published_counts(warehouse: Warehouse) -> dict[str, int]:
    """Rows of each derived table in its published version."""
    published = warehouse.catalog()
    return {name: warehouse.read(name).count() for name in LAYOUT if name in published}


def refresh_report(spark, counts: dict[str, int]) -> DataFrame:
    """``(table_name, row_count)`` per written table."""
    return spark.createDataFrame([(k, int(v)) for k, v in counts.items()], "table_name string, row_count bigint")
