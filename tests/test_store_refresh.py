"""Deriving tables from a raw store: only the payload fields that are read leave the store."""

from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from freightline.plans.pipeline import Pipeline
from freightline.plans.warehouse import Warehouse
from freightline.sources.raw import RawStore
from freightline.sources.tables import read_capacity, read_feed_registry, read_raw_logs


def test_a_store_gives_the_movements_of_its_current_loads(spark, corrected_files, scratch):
    store = RawStore(spark, f"{scratch}/raw")
    store.add_loads(read_raw_logs(spark, corrected_files))
    dims = read_feed_registry(spark, corrected_files), read_capacity(spark, corrected_files)
    found, expected = Pipeline.from_log(store.log(), *dims), Pipeline.from_current(store.read(), *dims)
    assert expected.movements.count() > 0
    assert found.movements.exceptAll(expected.movements).isEmpty() and expected.movements.exceptAll(found.movements).isEmpty()
    shuffles = [step for step in found.movements._jdf.queryExecution().executedPlan().toString().splitlines() if "Exchange" in step]
    assert shuffles and not any("payload_json" in step for step in shuffles)


def test_stored_payloads_are_compressed_with_zstandard(spark, corrected_files, scratch):
    RawStore(spark, f"{scratch}/raw").replace_files(read_raw_logs(spark, corrected_files))
    groups = [pq.ParquetFile(file).metadata.row_group(0) for file in Path(scratch).rglob("*.parquet")]
    assert {group.column(k).compression for group in groups for k in range(group.num_columns)} == {"ZSTD"}


def test_rows_that_lie_together_are_written_without_a_shuffle(spark, scratch):
    rows = spark.range(0, 30, 1, 3).select("id", F.lit("2024-01").alias("month"), F.spark_partition_id().alias("task"))
    folder, count = Warehouse(spark, scratch).write(rows, "months", "v1", ["month"], ["id"], in_place=True)
    tasks = [set(pq.ParquetFile(file).read()["task"].to_pylist()) for file in Path(folder).rglob("*.parquet")]
    assert count == 30 and sorted(map(list, tasks)) == [[0], [1], [2]]
