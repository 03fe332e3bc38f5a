"""The fact table and its monthly rollups."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from freightline.functions import measures as M


def movements(shipments: DataFrame, null_as_missing: bool = False) -> DataFrame:
    """Every shipment row plus the data flags the marts and rules rely on.

    ``has_tonnes`` and ``has_capacity`` are NULL when their value is NULL, so
    a NULL tonnage does not raise the no-tonnage rule or flag, and a NULL
    capacity is not flagged; ``has_cost`` and ``utilisation_in_range`` are
    never NULL. ``null_as_missing=True`` treats NULL tonnage and capacity as
    missing instead, so those rows are flagged and R2 fires for NULL tonnage.
    """
    tonnes = F.col("tonnes") > 0
    capacity = F.col("capacity_tonnes") > 0
    if null_as_missing:
        tonnes, capacity = F.coalesce(tonnes, F.lit(False)), F.coalesce(capacity, F.lit(False))
    return shipments.withColumns({
        "has_tonnes": tonnes,
        "has_cost": F.col("cost_gbp").isNotNull() & (F.col("cost_gbp") > 0),
        "has_capacity": capacity,
        "utilisation_in_range": F.col("utilisation_pct").isNotNull()
        & F.col("utilisation_pct").between(0, 100),
    })


def in_scope(movements_df: DataFrame) -> DataFrame:
    """Reporting scope: rows whose include flag is true (not false, not NULL)."""
    return movements_df.where(F.col("include_flag"))


LANE_KEYS = ["financial_period", "feed", "mode", "provider", "trip_type", "lane", "origin",
             "destination", "is_international"]
CARRIER_KEYS = ["financial_period", "feed", "mode", "provider", "carrier"]
KPI_KEYS = ["financial_period", "feed", "mode", "provider", "trip_type"]


def lane_monthly(movements_df: DataFrame) -> DataFrame:
    return in_scope(movements_df).groupBy(*LANE_KEYS).agg(
        M.loads(), M.total_tonnes(), M.total_cost(), M.cost_per_tonne(), M.avg_cost_per_load(),
        M.avg_utilisation())


def carrier_monthly(movements_df: DataFrame) -> DataFrame:
    return in_scope(movements_df).groupBy(*CARRIER_KEYS).agg(
        M.loads(), M.total_tonnes(), M.total_cost(), M.cost_per_tonne(), M.avg_utilisation())


def kpi_monthly(movements_df: DataFrame) -> DataFrame:
    return in_scope(movements_df).groupBy(*KPI_KEYS).agg(
        M.loads(), M.total_tonnes(), M.total_cost(), M.cost_per_tonne(), M.cost_per_load(),
        M.avg_utilisation(), M.loads_under_60())
