"""Turn raw documents into packed training sequences.

Each stage takes the documents that the one before kept and returns those it
keeps, with all their columns; the last returns the packed sequences. Between
stages, documents are written as Parquet.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from freightline.llm import decontamination, language_id, near_duplicates, packing, quality
from freightline.llm.storage import materialise
from freightline.session import prepare


def good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that are probably of low quality, as the labelled ones among them show."""
    prepare(spark)
    labels = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", "quality")
    return quality.keep_good(docs, quality.fit(docs, labels))


def known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents whose language cannot be told."""
    prepare(spark)
    return language_id.keep_identified(docs, language_id.fit(docs))


def _numbered(docs: DataFrame) -> DataFrame:
    """The documents with a unique ``_row``, written so that it stays the same: ids can be null or repeated."""
    return materialise(docs.withColumn("_row", F.monotonically_increasing_id()), "numbered")


def one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Of documents that share 80 % of their five-word shingles, keep the one with the smallest id."""
    prepare(spark)
    rows = _numbered(docs)
    groups = near_duplicates.near_duplicates(rows.select(F.col("_row").alias("doc_id"), "text")) \
        .select(F.col("doc_id").alias("_row"), "component_id")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("last"), "doc_id", "_row")).alias("first")
    kept = rows.select("_row", "doc_id").join(groups, "_row").groupBy("component_id").agg(first).select("first._row")
    return rows.join(kept, "_row", "left_semi").select(docs.columns)


def without_benchmark_items(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    prepare(spark)
    benchmark = spark.read.parquet(f"{folder}/benchmark.parquet")
    rows = _numbered(docs)
    leaks = decontamination.benchmark_overlaps(rows.select(F.col("_row").alias("doc_id"), "text"), benchmark) \
        .select(F.col("doc_id").alias("_row")).distinct()
    return rows.join(leaks, "_row", "left_anti").select(docs.columns)


def packed_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Encode the documents and pack them into sequences of 1024 tokens."""
    prepare(spark)
    return packing.pack_documents(docs)


STAGES = [
    ("quality classifier", good_documents),
    ("language ID", known_languages),
    ("near-duplicates", one_of_each_group),
    ("benchmark decontamination", without_benchmark_items),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of a folder of tables."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = materialise(stage(spark, docs, folder), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, folder)
