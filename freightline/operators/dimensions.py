"""Dimension tables: the feed registry and the capacity assumptions.

Both are small, editable lookups. They are broadcast to the join only after
their size is checked against the optimizer's estimate; a dimension that has
grown past the bound is joined by a shuffle instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest dimension, in estimated bytes, that is broadcast to every task.
BROADCAST_BYTE_LIMIT = 32 * 1024 * 1024

CAPACITY_NOTE = "Editable capacity assumption; replace with the fleet specification"


def estimated_bytes(df: DataFrame) -> int:
    """Catalyst's size estimate of ``df`` (from file sizes and the plan), without running it."""
    size = df._jdf.queryExecution().analyzed().stats().sizeInBytes()
    return int(size if isinstance(size, int) else size.toString())


def small_table(df: DataFrame, limit: int = BROADCAST_BYTE_LIMIT) -> DataFrame:
    """Mark ``df`` for broadcast when its estimated size is at most ``limit`` bytes.

    The estimate comes from the plan's statistics, so the check costs no job;
    a larger table is left to a shuffle join.
    """
    return F.broadcast(df) if estimated_bytes(df) <= limit else df


def seed_dimensions(registry: DataFrame, capacity: DataFrame) -> DataFrame:
    """Capacity rows with their feed's registry fields attached."""
    feeds = small_table(registry.select(F.col("feed_id"), "mode", "provider"))
    return (capacity.join(feeds, capacity["feed"] == feeds["feed_id"], "left")
            .select("feed", "equipment_key", "capacity_tonnes", "basis", "mode", "provider"))


def assumptions(capacity: DataFrame, registry: DataFrame) -> DataFrame:
    """Register of non-source inputs: capacity assumptions and provider inferences."""
    caps = capacity.select(
        F.lit("capacity").alias("assumption_type"), "feed", "equipment_key",
        F.col("capacity_tonnes").cast("decimal(24,9)").alias("capacity_tonnes"), "basis",
        F.lit(CAPACITY_NOTE).alias("note"))
    providers = registry.select(
        F.lit("provider").alias("assumption_type"), F.col("feed_id").alias("feed"),
        F.col("mode").alias("equipment_key"), F.lit(None).cast("decimal(24,9)").alias("capacity_tonnes"),
        F.col("provider").alias("basis"), F.col("provider_note").alias("note"))
    return caps.unionByName(providers)
