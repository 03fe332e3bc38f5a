"""Per-group medians that never gather a whole group into one task.

A lane may hold a large share of all movements, so the exact lower median is
found by counting, not by sorting each lane. Loads are first counted by lane and
value. The median rank is then located in steps: among the lane's whole numbers,
among the thousandths of the one that holds it, and among the values of that
thousandth. Every step groups by lane and step, which spreads a busy lane out.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_ACCURACY = 10_000
# Steps per whole number in which the median rank is located before exact values.
STEPS = (1, 1_000)


def _locate(counts: DataFrame, keys: list[str], step: Column) -> DataFrame:
    """The step of each group that holds rank ``k``, with ``k`` counted from that step's start.

    Without a rank yet, it is that of the lower median, and ``n`` the group's size.
    """
    known = [c for c in ("n", "k") if c in counts.columns]
    steps = counts.groupBy(*keys, *known, step.alias("step")).agg(F.sum("c").alias("c"))
    group = Window.partitionBy(*keys)
    if not known:
        steps = steps.withColumn("n", F.sum("c").over(group)).withColumn("k", F.ceil(F.col("n") / 2).cast("bigint"))
    upto = steps.withColumn("upto", F.sum("c").over(group.orderBy("step")))
    before = F.col("upto") - F.col("c")
    return upto.where((before < F.col("k")) & (F.col("k") <= F.col("upto"))) \
        .select(*keys, "n", (F.col("k") - before).alias("k"), "step")


def count_values(df: DataFrame, keys: list[str], value: str, counts: dict[str, Column] | None = None) -> DataFrame:
    """How often each group of ``keys`` has each value ``v``: ``c``, or the counts asked for. NULL values do not count."""
    counts = counts or {"c": F.count(F.lit(1))}
    return df.where(F.col(value).isNotNull()).groupBy(*keys, F.col(value).alias("v")).agg(*[c.alias(name) for name, c in counts.items()])


def median_of_counts(counts: DataFrame, keys: list[str], steps: tuple[int, ...] = STEPS) -> DataFrame:
    """Exact lower median per group of ``keys``, from how often (``c``) it has each value ``v``.

    ``counts`` is read several times, so for large inputs it should be a stored table.
    """
    left = counts
    for per_unit in steps:
        step = F.floor(F.col("v") * per_unit)
        found = _locate(left, keys, step)
        # Joined by group and step, so the next grouping deals the rows out anew.
        left = counts.withColumn("step", step).join(found, [*keys, "step"]).drop("step")
    return _locate(left, keys, F.col("v")).select(*keys, F.col("step").alias("median"), "n")


def lower_median(df: DataFrame, keys: list[str], value: str, steps: tuple[int, ...] = STEPS) -> DataFrame:
    """Exact lower median of ``value`` per group of ``keys``.

    The lower median is the smallest v such that at least half of the group's
    values are at most v, i.e. the value at rank ceil(n / 2). Returns
    ``keys, median, n``. NULL values do not count. What one task ranks of a group
    are its distinct whole numbers, then the distinct values within one step.
    """
    return median_of_counts(count_values(df, keys, value), keys, steps)


def approx_median(df: DataFrame, keys: list[str], value: str,
                  accuracy: int = DEFAULT_ACCURACY) -> DataFrame:
    """Approximate median per group with exact counts; rank error at most n / accuracy."""
    return (df.where(F.col(value).isNotNull()).groupBy(*keys)
            .agg(F.percentile_approx(value, 0.5, accuracy).alias("median"),
                 F.count(F.lit(1)).alias("n")))
