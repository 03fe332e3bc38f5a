"""Measures shared by the rollups and the slice query, each defined once.

Sums stay decimal so money reconciles to the penny; ratios of sums are
weighted (total cost over total tonnes), never means of ratios.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from freightline.functions.columns import SUM_NUM, double_ratio

UTILISATION_UNDER = 60


def loads() -> Column:
    return F.count(F.lit(1)).alias("loads")


def total_tonnes() -> Column:
    return F.sum("tonnes").cast(SUM_NUM).alias("total_tonnes")


def total_cost() -> Column:
    return F.sum("cost_gbp").cast(SUM_NUM).alias("total_cost_gbp")


def cost_per_tonne() -> Column:
    """Total cost over total tonnes; NULL when the tonnes sum is 0 or NULL."""
    return double_ratio(F.sum("cost_gbp").cast(SUM_NUM), F.sum("tonnes").cast(SUM_NUM)).alias("cost_per_tonne")


def avg_cost_per_load() -> Column:
    """Mean of the non-NULL costs."""
    return F.avg("cost_gbp").cast("double").alias("avg_cost_per_load")


def cost_per_load() -> Column:
    """Total cost over all loads; loads with NULL cost still count."""
    return double_ratio(F.sum("cost_gbp").cast(SUM_NUM), F.count(F.lit(1))).alias("cost_per_load")


def avg_utilisation() -> Column:
    """Mean utilisation over loads with a reading from 0 to 100."""
    return F.avg(F.when(F.col("utilisation_in_range"), F.col("utilisation_pct"))).cast("double").alias(
        "avg_utilisation_pct")


def loads_under_60() -> Column:
    """Loads with utilisation below 60, negative readings included."""
    return F.count(F.when(F.col("utilisation_pct") < UTILISATION_UNDER, F.lit(1))).alias("loads_under_60pct_util")


MEASURES = {
    "loads": loads,
    "total_tonnes": total_tonnes,
    "total_cost_gbp": total_cost,
    "cost_per_tonne": cost_per_tonne,
    "avg_cost_per_load": avg_cost_per_load,
    "cost_per_load": cost_per_load,
    "avg_utilisation_pct": avg_utilisation,
    "loads_under_60pct_util": loads_under_60,
}
