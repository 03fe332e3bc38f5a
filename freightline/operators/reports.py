"""Report queries over the raw rows, the dimensions, the fact table and the marts.

Each function takes the table it reports on and returns a DataFrame. Top-k
reports sort on the ranked value with tie-breaks on the group keys, so the
same input always gives the same rows; Spark plans them as a bounded
``TakeOrderedAndProject`` rather than a full sort.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from freightline.functions import measures as M
from freightline.functions.columns import (
    NUM, SUM_NUM, decimal_ratio, double_ratio, num, rounded, title, with_payload)
from freightline.operators.marts import in_scope


def _sum_num(c: Column) -> Column:
    return F.sum(c).cast(SUM_NUM)


def _ratio_of_sums(cost: Column, tonnes: Column) -> Column:
    """Weighted ratio of two decimal sums, keeping fourteen decimals before rounding."""
    return decimal_ratio(cost, tonnes)


def _round_double(c: Column, scale: int) -> Column:
    return F.round(c.cast("double"), scale)


def _top(df: DataFrame, k: int, *order: Column) -> DataFrame:
    return df.orderBy(*order).limit(k)


# ---------------------------------------------------------------- raw reports
#
# These take current raw rows, or current rows already reduced to the payload
# fields they read (``current_fields``), which keeps the payload text out of
# the shuffle that removes copies.

RAIL_COMMODITY_KEYS = ["commodity_group", "tonnage_tops"]
RAIL_CANCELLATION_KEYS = ["route", "cancellation_revenue"]
UK_CARRIER_KEYS = ["carrier_name", "purchase_cost"]
UK_SCOPE_KEYS = ["small_coil_test"]
EU_CHARGE_KEYS = ["charge_type", "revenue_amount_gbp"]
EU_COUNTRY_KEYS = ["collection_country_code", "delivery_country_code", "revenue_amount_gbp"]

def rail_commodity_split(current_rail: DataFrame) -> DataFrame:
    """Rail movements and tonnage per commodity, from the current raw rows.

    The commodity text is title-cased without trimming, so 'coil ' and 'Coil'
    stay apart.
    """
    p = with_payload(current_rail, RAIL_COMMODITY_KEYS, prefix="p_")
    return (p.groupBy(title(F.col("p_commodity_group"), trim=False).alias("commodity"))
            .agg(F.count(F.lit(1)).alias("movements"),
                 rounded(F.sum(num("p_tonnage_tops")), 0).alias("total_tonnes"))
            .orderBy(F.col("total_tonnes").desc_nulls_last(), F.col("commodity").asc_nulls_first()))


def rail_cancellation_routes(current_rail: DataFrame, k: int = 15) -> DataFrame:
    """Rail routes with the largest absolute cancellation totals."""
    p = with_payload(current_rail, RAIL_CANCELLATION_KEYS, prefix="p_")
    c = num("p_cancellation_revenue")
    grouped = (p.where(c.isNotNull() & (c != 0)).groupBy(F.col("p_route").alias("route"))
               .agg(F.count(F.lit(1)).alias("movements"), F.sum(c).alias("total")))
    return _top(grouped, k, F.abs("total").desc(), F.col("route").asc_nulls_first()).select(
        "route", "movements", rounded(F.col("total"), 2).alias("cancellation_gbp"))


def uk_top_carriers(current_uk: DataFrame, k: int = 10) -> DataFrame:
    """UK road carriers with the most legs, by raw carrier name."""
    p = with_payload(current_uk, UK_CARRIER_KEYS, prefix="p_")
    grouped = p.groupBy(F.col("p_carrier_name").alias("carrier")).agg(
        F.count(F.lit(1)).alias("legs"), rounded(F.sum(num("p_purchase_cost")), 0).alias("spend_gbp"))
    return _top(grouped, k, F.col("legs").desc(), F.col("carrier").asc_nulls_first())


def uk_scope_share(current_uk: DataFrame) -> DataFrame:
    """Share of UK road legs per raw scope-flag value.

    The total is an uncorrelated scalar subquery, so no task gathers all groups.
    """
    p = with_payload(current_uk, UK_SCOPE_KEYS, prefix="p_")
    total = current_uk.agg(F.count(F.lit(1)).cast("double"))
    grouped = p.groupBy(F.col("p_small_coil_test").alias("small_coil_test")).agg(F.count(F.lit(1)).alias("legs"))
    return (grouped.select("small_coil_test", "legs",
                           F.round(F.lit(100.0) * F.col("legs") / total.scalar(), 1).alias("pct_of_legs"))
            .orderBy(F.col("legs").desc(), F.col("small_coil_test").asc_nulls_first()))


def eu_charge_breakdown(current_eu: DataFrame, k: int = 15) -> DataFrame:
    """EU road bill by raw charge type."""
    p = with_payload(current_eu, EU_CHARGE_KEYS, prefix="p_")
    grouped = p.groupBy(F.col("p_charge_type").alias("charge_type")).agg(
        F.count(F.lit(1)).alias("charge_lines"), rounded(F.sum(num("p_revenue_amount_gbp")), 0).alias("total_gbp"))
    return _top(grouped, k, F.col("total_gbp").desc_nulls_last(), F.col("charge_type").asc_nulls_first())


def eu_country_lanes(current_eu: DataFrame, k: int = 15) -> DataFrame:
    """Busiest EU country pairs by charge amount."""
    p = with_payload(current_eu, EU_COUNTRY_KEYS, prefix="p_")
    grouped = p.groupBy(F.col("p_collection_country_code").alias("from_country"),
                        F.col("p_delivery_country_code").alias("to_country")).agg(
        F.count(F.lit(1)).alias("charge_lines"), rounded(F.sum(num("p_revenue_amount_gbp")), 0).alias("total_gbp"))
    return _top(grouped, k, F.col("total_gbp").desc_nulls_last(), F.col("from_country").asc_nulls_first(),
                F.col("to_country").asc_nulls_first())


# ---------------------------------------------------------------- dimensions

def feed_listing(registry: DataFrame) -> DataFrame:
    return registry.select("feed_id", "mode", "provider", "provider_note").orderBy("mode", "feed_id")


def providers_per_mode(registry: DataFrame) -> DataFrame:
    return (registry.groupBy("mode").agg(
        F.count(F.lit(1)).alias("feeds"),
        F.array_join(F.array_sort(F.collect_list("provider")), ", ").alias("providers"))
        .orderBy("mode"))


def capacity_listing(capacity: DataFrame) -> DataFrame:
    return capacity.select("feed", "equipment_key", "capacity_tonnes", "basis").orderBy(
        "feed", F.col("capacity_tonnes").desc(), "equipment_key")


def capacity_range(capacity: DataFrame) -> DataFrame:
    return (capacity.where(F.col("equipment_key") != "__DEFAULT__").groupBy("feed").agg(
        F.count(F.lit(1)).alias("equipment_types"),
        F.min("capacity_tonnes").alias("min_capacity_t"), F.max("capacity_tonnes").alias("max_capacity_t"))
        .orderBy("feed"))


# ---------------------------------------------------------------- fact table

def feed_completeness(shipments_df: DataFrame) -> DataFrame:
    """Per feed: shipments lacking tonnage or cost, before any scope filter."""
    return shipments_df.groupBy("feed").agg(
        F.count(F.lit(1)).alias("shipments"),
        F.count(F.when(F.col("tonnes") <= 0, 1)).alias("missing_tonnage"),
        F.count(F.when(F.col("cost_gbp").isNull() | (F.col("cost_gbp") <= 0), 1)).alias("missing_or_zero_cost"))


def cost_per_tonne_quantiles(shipments_df: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and P90 (rank error at most n / accuracy) and exact max per mode."""
    q = F.percentile_approx("cost_per_tonne", [0.5, 0.9], accuracy)
    return (shipments_df.where(F.col("cost_per_tonne").isNotNull()).groupBy("mode")
            .agg(q.alias("q"), F.max("cost_per_tonne").alias("mx"))
            .select("mode", rounded(F.col("q")[0], 2, 24).alias("median_cost_per_tonne"),
                    rounded(F.col("q")[1], 2, 24).alias("p90_cost_per_tonne"),
                    rounded(F.col("mx"), 2, 24).alias("max_cost_per_tonne")))


def finance_cost_per_load(movements_df: DataFrame) -> DataFrame:
    """Cost per load and per tonne by mode and trip type, the headline finance view."""
    return (in_scope(movements_df).groupBy("mode", "trip_type").agg(
        F.count(F.lit(1)).alias("loads"),
        rounded(F.sum("cost_gbp"), 0).alias("total_cost_gbp"),
        rounded(_ratio_of_sums(F.sum("cost_gbp"), F.sum("tonnes")), 2).alias("cost_per_tonne"),
        rounded(F.avg("cost_gbp"), 2).alias("avg_cost_per_load"))
        .orderBy(F.col("total_cost_gbp").desc_nulls_last(), "mode", "trip_type"))


def utilisation_bands(movements_df: DataFrame) -> DataFrame:
    u = F.col("utilisation_pct")
    return (in_scope(movements_df).groupBy("feed").agg(
        F.count(F.when(u < 40, 1)).alias("loads_under_40pct"),
        F.count(F.when((u >= 40) & (u < 60), 1)).alias("loads_40_to_60pct"),
        F.count(F.when((u >= 60) & (u <= 100), 1)).alias("loads_60_to_100pct"),
        _round_double(F.avg(F.when(F.col("utilisation_in_range"), u)), 1).alias("avg_utilisation_pct"))
        .orderBy("feed"))


# ---------------------------------------------------------------- marts

def costliest_lanes(lane_monthly_df: DataFrame, k: int = 10, min_tonnes: int = 500) -> DataFrame:
    grouped = (lane_monthly_df.groupBy("lane", "mode")
               .agg(F.sum("loads").alias("loads"), _sum_num(F.col("total_tonnes")).alias("t"),
                    _sum_num(F.col("total_cost_gbp")).alias("c"))
               .where(F.col("t") > min_tonnes)
               .select("lane", "mode", "loads", rounded(F.col("t"), 0).alias("total_tonnes"),
                       rounded(_ratio_of_sums(F.col("c"), F.col("t")), 2).alias("cost_per_tonne")))
    return _top(grouped, k, F.col("cost_per_tonne").desc_nulls_last(), "lane", "mode")


def lane_spend(lane_monthly_df: DataFrame, k: int = 15) -> DataFrame:
    grouped = lane_monthly_df.groupBy("trip_type", "lane").agg(
        F.sum("loads").alias("loads"), rounded(F.sum("total_cost_gbp"), 0).alias("spend_gbp"))
    return _top(grouped, k, F.col("spend_gbp").desc_nulls_last(), "trip_type", "lane")


def carrier_spend(carrier_monthly_df: DataFrame, k: int = 10) -> DataFrame:
    grouped = carrier_monthly_df.groupBy("carrier", "provider").agg(
        F.sum("loads").alias("loads"), rounded(F.sum("total_cost_gbp"), 0).alias("spend_gbp"),
        rounded(_ratio_of_sums(F.sum("total_cost_gbp"), F.sum("total_tonnes")), 2).alias("cost_per_tonne"))
    return _top(grouped, k, F.col("spend_gbp").desc_nulls_last(), F.col("carrier").asc_nulls_first(),
                F.col("provider").asc_nulls_first())


def emptiest_carriers(carrier_monthly_df: DataFrame, k: int = 10, min_loads: int = 50) -> DataFrame:
    """Carriers with the lowest unweighted mean of monthly utilisation; NULL means first."""
    grouped = (carrier_monthly_df.groupBy("carrier")
               .agg(F.sum("loads").alias("loads"),
                    _round_double(F.avg("avg_utilisation_pct"), 1).alias("avg_utilisation_pct"))
               .where(F.col("loads") >= min_loads))
    return _top(grouped, k, F.col("avg_utilisation_pct").asc_nulls_first(), F.col("carrier").asc_nulls_first())


def monthly_cost_trend(kpi_monthly_df: DataFrame) -> DataFrame:
    return (kpi_monthly_df.groupBy("financial_period", "mode").agg(
        rounded(F.sum("total_cost_gbp"), 0).alias("total_cost_gbp"),
        rounded(_ratio_of_sums(F.sum("total_cost_gbp"), F.sum("total_tonnes")), 2).alias("cost_per_tonne"))
        .orderBy("financial_period", "mode"))


def monthly_under_utilised(kpi_monthly_df: DataFrame) -> DataFrame:
    return (kpi_monthly_df.groupBy("financial_period", "feed").agg(
        F.sum("loads").cast("bigint").alias("loads"),
        F.sum("loads_under_60pct_util").cast("bigint").alias("loads_under_60pct"))
        .orderBy("financial_period", "feed"))


# ---------------------------------------------------------------- audit tables

def top_anomalies(anomalies_df: DataFrame, k: int = 10) -> DataFrame:
    top = _top(anomalies_df, k, F.col("impact_score").desc_nulls_last(), "rule_id", "feed", "source_file",
               "first_row_idx")
    return top.select("rule_id", "feed", "source_file", "first_row_idx", "carrier", "lane",
                      rounded(F.col("cost_gbp"), 2, 24).alias("cost_gbp"),
                      rounded(F.col("utilisation_pct"), 1, 24).alias("utilisation_pct"),
                      rounded(F.col("impact_score"), 0, 24).alias("impact_score"))


def exposure_by_rule(anomalies_df: DataFrame) -> DataFrame:
    return (anomalies_df.groupBy("rule_id", "rule_label").agg(
        F.count(F.lit(1)).alias("anomalies"), rounded(F.sum(F.abs("cost_gbp")), 0).alias("exposure_gbp"))
        .orderBy(F.col("exposure_gbp").desc_nulls_last(), "rule_id"))


def reconciliation_audit(reconciliation_df: DataFrame) -> DataFrame:
    return reconciliation_df.select(
        "feed", "raw_rows", "movements",
        rounded(F.col("source_cost_gbp"), 0).alias("source_cost_gbp"),
        rounded(F.col("computed_cost_gbp"), 0).alias("computed_cost_gbp"),
        rounded(F.col("cost_delta"), 2).alias("cost_delta"),
        F.round(F.col("cost_delta_pct") * 100, 3).alias("cost_delta_pct")).orderBy("feed")


def reconciled_total(reconciliation_df: DataFrame) -> DataFrame:
    return reconciliation_df.agg(rounded(F.sum("computed_cost_gbp"), 0).alias("total_cost_gbp"),
                                 F.sum("movements").cast("bigint").alias("total_movements"))


def dq_by_reason(dq_flags_df: DataFrame) -> DataFrame:
    return (dq_flags_df.groupBy("flag_reason").agg(F.count(F.lit(1)).alias("flagged_rows"))
            .orderBy(F.col("flagged_rows").desc(), "flag_reason"))


def dq_by_feed_reason(dq_flags_df: DataFrame) -> DataFrame:
    return (dq_flags_df.groupBy("feed", "flag_reason").agg(F.count(F.lit(1)).alias("flagged_rows"))
            .orderBy("feed", F.col("flagged_rows").desc(), "flag_reason"))


def assumption_listing(assumptions_df: DataFrame) -> DataFrame:
    return assumptions_df.orderBy("assumption_type", "feed", "equipment_key")


def assumption_usage(assumptions_df: DataFrame, movements_df: DataFrame, k: int = 15) -> DataFrame:
    """Movements per capacity assumption, matched on feed and exact equipment name."""
    usage = movements_df.groupBy("feed", F.col("equipment_type").alias("equipment_key")).agg(
        F.count(F.lit(1)).alias("n"))
    caps = assumptions_df.where(F.col("assumption_type") == "capacity")
    joined = caps.join(usage, ["feed", "equipment_key"], "left").select(
        "feed", "equipment_key", "capacity_tonnes",
        F.coalesce("n", F.lit(0)).cast("bigint").alias("loads_using_assumption"))
    return _top(joined, k, F.col("loads_using_assumption").desc(), "feed", "equipment_key")


# ---------------------------------------------------------------- analyses

def period_cost_by_feed(movements_df: DataFrame, period: str | None = None) -> DataFrame:
    """In-scope cost per feed for one period; by default the latest period in the data."""
    by_period = in_scope(movements_df).groupBy("financial_period", "feed").agg(
        F.count(F.lit(1)).alias("loads"), M.total_cost(), M.total_tonnes())
    # One row per period and feed is left, so a single window over them stays small.
    chosen = F.lit(period) if period else F.max("financial_period").over(Window.partitionBy())
    return (by_period.withColumn("_chosen", chosen).where(F.col("financial_period") == F.col("_chosen"))
            .drop("_chosen").orderBy("feed"))


def utilisation_by_equipment(movements_df: DataFrame, dimension: str = "equipment_type") -> DataFrame:
    """Utilisation per feed and equipment type, or per another dimension such as ``lane`` or ``carrier``."""
    valid = F.col("utilisation_in_range")
    grouped = in_scope(movements_df).groupBy("feed", dimension).agg(
        F.count(F.lit(1)).alias("loads"),
        F.count(F.when(valid, 1)).alias("valid_loads"),
        F.avg(F.when(valid, F.col("utilisation_pct"))).cast("double").alias("avg_utilisation_pct"),
        F.count(F.when(valid & (F.col("utilisation_pct") < 60), 1)).alias("under"))
    return grouped.select("feed", dimension, "loads", "valid_loads", "avg_utilisation_pct",
                          F.try_divide(F.col("under").cast("double"),
                                       F.nullif(F.col("valid_loads"), F.lit(0)).cast("double")).alias("share_under_60"))


def under_utilised_spend(movements_df: DataFrame, below_pct: int = 60) -> DataFrame:
    rows = in_scope(movements_df).where(F.col("utilisation_in_range") & (F.col("utilisation_pct") < below_pct))
    return rows.groupBy("feed", "lane").agg(
        F.count(F.lit(1)).alias("loads"), _sum_num(F.col("cost_gbp")).alias("spend_gbp"),
        F.avg("utilisation_pct").cast("double").alias("avg_utilisation_pct"))


def feed_cost_ratio(movements_df: DataFrame, feed_a: str = "road_uk", feed_b: str = "rail",
                    commodity: str | None = None) -> DataFrame:
    """Ratio of cost per tonne between two feeds in one pass; the commodity filter applies to rail only."""
    def side(feed: str) -> Column:
        cond = F.col("feed") == feed
        if commodity is not None and feed == "rail":
            cond = cond & (F.col("commodity") == commodity)
        return cond

    m = in_scope(movements_df)
    sums = m.agg(*[F.sum(F.when(side(f), F.col(c))).alias(f"{c}_{i}")
                   for i, f in enumerate((feed_a, feed_b)) for c in ("cost_gbp", "tonnes")])
    a = double_ratio(F.col("cost_gbp_0"), F.col("tonnes_0"))
    b = double_ratio(F.col("cost_gbp_1"), F.col("tonnes_1"))
    return sums.select(F.lit(feed_a).alias("feed_a"), F.lit(feed_b).alias("feed_b"),
                       a.alias("cost_per_tonne_a"), b.alias("cost_per_tonne_b")).select(
        "*", F.try_divide(F.col("cost_per_tonne_a"), F.nullif(F.col("cost_per_tonne_b"), F.lit(0.0))).alias("ratio"))


def kpi_slice(movements_df: DataFrame, dimensions: list[str] | None = None,
              measures: list[str] | None = None) -> DataFrame:
    """Any standard measure by any movement dimension, over in-scope rows."""
    dims = dimensions or ["customer"]
    names = measures or list(M.MEASURES)
    return in_scope(movements_df).groupBy(*dims).agg(*[M.MEASURES[n]() for n in names])


def feed_summary(movements_df: DataFrame) -> DataFrame:
    """Per feed and for all feeds: movements, cost, tonnes, cost per tonne; no scope filter.

    The total row is summed from the per-feed rows, so it equals their sums.
    """
    per_feed = movements_df.groupBy("feed").agg(
        F.count(F.lit(1)).alias("movements"), M.total_cost(), M.total_tonnes())
    total = per_feed.agg(F.lit("ALL").alias("feed"), F.sum("movements").cast("bigint").alias("movements"),
                         _sum_num(F.col("total_cost_gbp")).alias("total_cost_gbp"),
                         _sum_num(F.col("total_tonnes")).alias("total_tonnes"))
    both = per_feed.unionByName(total)
    return both.select("*", double_ratio(F.col("total_cost_gbp"), F.col("total_tonnes")).alias("cost_per_tonne"))


def carrier_concentration(movements_df: DataFrame) -> DataFrame:
    """Each carrier's share and cumulative share of its feed's in-scope spend.

    The windows run over the per-carrier aggregate, one row per carrier.
    """
    spend = in_scope(movements_df).groupBy("feed", "carrier").agg(
        F.coalesce(_sum_num(F.col("cost_gbp")), F.lit(0).cast(SUM_NUM)).alias("spend_gbp"))
    by_feed = Window.partitionBy("feed")
    ordered = by_feed.orderBy(F.col("spend_gbp").desc())
    running = ordered.rangeBetween(Window.unboundedPreceding, Window.currentRow)
    feed_total = F.sum("spend_gbp").over(by_feed)
    return spend.select(
        "feed", "carrier", "spend_gbp",
        F.rank().over(ordered).cast("bigint").alias("spend_rank"),
        double_ratio(F.col("spend_gbp"), feed_total).alias("share"),
        double_ratio(F.sum("spend_gbp").over(running), feed_total).alias("cumulative_share"))


CARDINALITY_DIMENSIONS = ["lane", "origin", "destination", "carrier", "customer", "equipment_type",
                          "commodity", "region", "financial_period", "source_file"]


def _dimension_values(movements_df: DataFrame) -> DataFrame:
    return movements_df.unpivot("feed", CARDINALITY_DIMENSIONS, "dimension", "value")


def dimension_cardinality(movements_df: DataFrame) -> DataFrame:
    """Exact distinct counts per feed and dimension, plus feed 'ALL'."""
    distinct = _dimension_values(movements_df).distinct()
    per_feed = distinct.groupBy("feed", "dimension").agg(F.count("value").alias("distinct_values"))
    overall = (distinct.select("dimension", "value").distinct().groupBy("dimension")
               .agg(F.count("value").alias("distinct_values"))
               .select(F.lit("ALL").alias("feed"), "dimension", "distinct_values"))
    return per_feed.unionByName(overall)


def dimension_cardinality_approx(movements_df: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Approximate distinct counts from mergeable HLL sketches.

    One sketch per (feed, dimension); the 'ALL' row merges the feeds' sketches
    instead of re-reading the data. Sketches hold hash coupons exactly while
    small, so small counts come out exact.
    """
    sketches = _dimension_values(movements_df).groupBy("feed", "dimension").agg(
        F.hll_sketch_agg("value", lg_config_k).alias("sketch"))
    per_feed = sketches.select("feed", "dimension", F.coalesce(F.hll_sketch_estimate("sketch"), F.lit(0)).alias("distinct_values"))
    overall = sketches.groupBy("dimension").agg(F.hll_union_agg("sketch").alias("sketch")).select(
        F.lit("ALL").alias("feed"), "dimension", F.coalesce(F.hll_sketch_estimate("sketch"), F.lit(0)).alias("distinct_values"))
    return per_feed.unionByName(overall)


def utilisation_summary(movements_df: DataFrame) -> DataFrame:
    """Mean utilisation and shares below 60% and 40%, per feed and for all feeds."""
    valid = in_scope(movements_df).where(F.col("utilisation_in_range"))
    u = F.col("utilisation_pct")
    per_feed = valid.groupBy("feed").agg(
        F.count(F.lit(1)).alias("loads"), _sum_num(u).alias("s"),
        F.count(F.when(u < 60, 1)).alias("u60"), F.count(F.when(u < 40, 1)).alias("u40"))
    total = per_feed.agg(F.lit("ALL").alias("feed"), F.sum("loads").cast("bigint").alias("loads"),
                         _sum_num(F.col("s")).alias("s"), F.sum("u60").cast("bigint").alias("u60"),
                         F.sum("u40").cast("bigint").alias("u40"))
    both = per_feed.unionByName(total)
    n = F.col("loads").cast("double")
    return both.select("feed", "loads",
                       double_ratio(F.col("s"), F.col("loads")).alias("avg_utilisation_pct"),
                       (F.col("u60") / n).alias("share_under_60"), (F.col("u40") / n).alias("share_under_40"))
