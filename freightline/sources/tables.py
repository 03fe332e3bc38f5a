"""Reading the input tables: raw logs, landing listing and dimensions."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from freightline.sources.feeds import FEEDS

RAW_COLUMNS = ["feed", "source_file", "ingested_at", "row_idx", "payload_json"]
RAW_SCHEMA = "feed string, source_file string, ingested_at timestamp, row_idx bigint, payload_json string"


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


# Declared schemas of the input tables. Reading with a declared schema skips
# the footer-sampling job Spark otherwise runs to infer one.
TABLE_SCHEMAS = {
    "landing_objects": ("object_name string, generation bigint, size_bytes bigint, uploaded_at timestamp, "
                        "content_type string, md5_hex string"),
    "feed_registry": "feed_id string, mode string, provider string, provider_note string",
    "capacity_assumptions": "feed string, equipment_key string, capacity_tonnes decimal(24,9), basis string",
}


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    schema = TABLE_SCHEMAS.get(name) or (RAW_SCHEMA if name.endswith("_raw") else None)
    reader = spark.read.schema(schema) if schema else spark.read
    return reader.parquet(table_path(folder, name))


def conform_raw(df: DataFrame) -> DataFrame:
    """The raw envelope, in order and with its types."""
    return df.select(
        F.col("feed").cast("string").alias("feed"),
        F.col("source_file").cast("string").alias("source_file"),
        F.col("ingested_at").cast("timestamp").alias("ingested_at"),
        F.col("row_idx").cast("bigint").alias("row_idx"),
        F.col("payload_json").cast("string").alias("payload_json"),
    )


def read_raw_log(spark: SparkSession, folder: str, feed: str) -> DataFrame:
    """One feed's raw log: every load of every file, as delivered."""
    return conform_raw(read_table(spark, folder, FEEDS[feed].log_table))


def read_raw_logs(spark: SparkSession, folder: str, feeds: tuple[str, ...] | None = None) -> DataFrame:
    """The raw logs of all feeds as one DataFrame of envelopes."""
    frames = [read_raw_log(spark, folder, f) for f in (feeds or tuple(FEEDS))]
    return reduce(DataFrame.unionByName, frames)


def read_landing(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "landing_objects").select(
        F.col("object_name").cast("string"),
        F.col("generation").cast("bigint"),
        F.col("size_bytes").cast("bigint"),
        F.col("uploaded_at").cast("timestamp"),
        F.col("content_type").cast("string"),
        F.col("md5_hex").cast("string"),
    )


def read_feed_registry(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "feed_registry").select(
        F.col("feed_id").cast("string"), F.col("mode").cast("string"),
        F.col("provider").cast("string"), F.col("provider_note").cast("string"))


def read_capacity(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "capacity_assumptions").select(
        F.col("feed").cast("string"), F.col("equipment_key").cast("string"),
        F.col("capacity_tonnes").cast("decimal(24,9)"), F.col("basis").cast("string"))
