"""Data quality: control totals, reconciliation, suspect rows and lineage."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from freightline.functions.columns import SUM_NUM, date_of, double_ratio, num, with_payload
from freightline.operators.charges import payload_entries
from freightline.operators.normalise import (
    EU_IDENTITY, capacity_lookup, eu_charge_lines, feeds_unioned, identity_id, metrics, shipment_identity)
from freightline.sources.feeds import FEEDS


def feed_list(spark: SparkSession) -> DataFrame:
    """The configured feeds, one row each."""
    return spark.createDataFrame([(f,) for f in FEEDS], "feed string")


# Payload keys the control totals read, over all feeds.
CONTROL_KEYS = sorted({s.cost_key for s in FEEDS.values()} | {s.tonnes_key for s in FEEDS.values() if s.tonnes_key})


def control_values() -> tuple[Column, Column]:
    """Source cost and weight of a raw row, from its payload fields."""
    cost = F.lit(None).cast(SUM_NUM)
    tonnes = F.lit(None).cast(SUM_NUM)
    for spec in FEEDS.values():
        cost = F.when(F.col("feed") == spec.feed, num(f"p_{spec.cost_key}")).otherwise(cost)
        if spec.tonnes_key:
            tonnes = F.when(F.col("feed") == spec.feed, num(f"p_{spec.tonnes_key}")).otherwise(tonnes)
    return cost, tonnes


def control_totals(current: DataFrame) -> DataFrame:
    """Source totals per feed, read straight from the current raw payloads.

    One scan of the raw rows for all feeds; every configured feed gets a row,
    with zero rows and NULL sums when it has no current rows.
    """
    p = with_payload(current, CONTROL_KEYS, prefix="p_")
    cost, tonnes = control_values()
    per_feed = p.groupBy("feed").agg(
        F.count(F.lit(1)).alias("raw_rows"),
        F.sum(cost).cast(SUM_NUM).alias("source_cost_gbp"),
        F.sum(tonnes).cast(SUM_NUM).alias("source_tonnes"))
    feeds = F.broadcast(feed_list(current.sparkSession))
    return feeds.join(per_feed, "feed", "left").select(
        "feed", F.coalesce("raw_rows", F.lit(0)).cast("bigint").alias("raw_rows"),
        "source_cost_gbp", "source_tonnes")


def computed_totals(movements_df: DataFrame) -> DataFrame:
    """Totals per feed from the fact table, with no scope filter."""
    return movements_df.groupBy("feed").agg(
        F.count(F.lit(1)).alias("movements"),
        F.sum("cost_gbp").cast(SUM_NUM).alias("computed_cost_gbp"),
        F.sum("tonnes").cast(SUM_NUM).alias("computed_tonnes"))


def reconciliation(control: DataFrame, computed: DataFrame, computed_at=None) -> DataFrame:
    """Tie computed totals back to source totals; a feed with no movements has no row."""
    gap = F.col("computed_cost_gbp") - F.col("source_cost_gbp")
    return control.join(computed, "feed").select(
        "feed", "raw_rows", "movements", "source_cost_gbp", "computed_cost_gbp",
        F.round(gap, 2).cast("decimal(38,2)").alias("cost_delta"),
        double_ratio(gap, F.col("source_cost_gbp")).alias("cost_delta_pct"),
        "source_tonnes", "computed_tonnes",
        (computed_at if computed_at is not None else F.current_timestamp()).alias("computed_at"))


def dq_reasons() -> list[tuple[str, object]]:
    """Data-quality reasons in priority order, each with its test."""
    return [
        ("NO_COST_NO_TONNAGE", ~F.col("has_cost") & ~F.col("has_tonnes")),
        ("MISSING_TONNAGE", ~F.col("has_tonnes")),
        ("MISSING_COST", ~F.col("has_cost")),
        ("NO_CAPACITY_LOOKUP", ~F.col("has_capacity")),
        ("UTILISATION_OVER_100", F.col("utilisation_pct") > 100),
        ("NEGATIVE_COST", F.col("cost_gbp") < 0),
    ]


def dq_flags(movements_df: DataFrame) -> DataFrame:
    """Suspect movements with the first data-quality reason that holds.

    A test on a NULL flag is not true, so NULL tonnage or capacity alone is
    not flagged.
    """
    reason = F.lit(None).cast("string")
    for name, cond in reversed(dq_reasons()):
        reason = F.when(cond, F.lit(name)).otherwise(reason)
    return (movements_df.withColumn("flag_reason", reason).where(F.col("flag_reason").isNotNull())
            .select("feed", "mode", "provider", "movement_id", "source_file", "first_row_idx",
                    "movement_date", "lane", "tonnes", "cost_gbp", "utilisation_pct", "flag_reason"))


RAIL_CHARGE_KEYS = ["haulage_revenue", "fuel_surcharge", "access_charge", "total_excl_cancellation",
                    "cancellation_revenue", "total_incl_cancellation"]


def rail_component_check(current_rail: DataFrame) -> DataFrame:
    """Per rail file: rows whose charges do not add up, compared exactly."""
    p = with_payload(current_rail, RAIL_CHARGE_KEYS, prefix="p_")
    v = {k: num(f"p_{k}") for k in RAIL_CHARGE_KEYS}
    unparsed = F.lit(False)
    for c in v.values():
        unparsed = unparsed | c.isNull()
    parsed = ~unparsed
    components = v["haulage_revenue"] + v["fuel_surcharge"] + v["access_charge"]
    return p.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(unparsed, 1)).alias("unparsed_rows"),
        F.count(F.when(parsed & (components != v["total_excl_cancellation"]), 1)).alias("component_mismatches"),
        F.count(F.when(parsed & ((v["total_incl_cancellation"] - v["cancellation_revenue"])
                                 != v["total_excl_cancellation"]), 1)).alias("cancellation_mismatches"))


def column_drift(current: DataFrame, expected: dict[str, list[str]]) -> DataFrame:
    """Per file and payload key: rows that have it, that fill it, and that hold a number or a date there.

    ``expected`` lists the keys that each feed's normalisation reads. They get a row in
    every file of the feed, and are ``lost`` when no row fills them.
    """
    files = current.groupBy("source_file", "feed").agg(F.count(F.lit(1)).alias("raw_rows"))
    entries = current.select("source_file", F.explode(payload_entries(F.col("payload_json"))).alias("entry")).select("source_file", "entry.*")
    some = lambda test: F.count(F.when(test, 1))
    found = entries.groupBy("source_file", "key").agg(
        F.count(F.lit(1)).alias("present"), F.count("value").alias("filled"), some(num("value").isNotNull()).alias("numeric"),
        some(date_of("value").isNotNull()).alias("dated"))
    wanted = F.coalesce(*[F.when(F.col("feed") == feed, F.array(*map(F.lit, keys))) for feed, keys in expected.items()])
    asked = files.select("source_file", F.explode(wanted).alias("key"), F.lit(True).alias("expected"))
    counts = [F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("present", "filled", "numeric", "dated")]
    return found.join(asked, ["source_file", "key"], "full").join(files, "source_file").select(
        "source_file", "key", "feed", F.coalesce("expected", F.lit(False)).alias("expected"), "raw_rows", *counts) \
        .withColumn("lost", F.col("expected") & (F.col("filled") == 0))


DATE_KEYS = {"rail": "date_delivered", "road_uk": "delivery_date_start"}


def lineage_drillback(current: dict[str, DataFrame], eu_shipments: DataFrame) -> DataFrame:
    """The current raw rows behind each dated movement, from each feed's ``current`` rows.

    A rail row or UK leg is a movement of its own, so only its own date is tested.
    EU lines are joined to the shipment whose identity they share.
    """
    columns = ["feed", "source_file", "first_row_idx", "row_idx", "ingested_at", "payload_json", "movement_id"]
    parts = []
    for feed, key in DATE_KEYS.items():
        dated = current[feed].where(date_of(F.get_json_object("payload_json", f"$.{key}")).isNotNull())
        parts.append(dated.select("*", F.col("row_idx").alias("first_row_idx"),
                                  identity_id(F.lit(feed), F.col("source_file"), F.col("row_idx")).alias("movement_id")).select(*columns))
    lines = shipment_identity(eu_charge_lines(current["road_eu"], keep=("feed", "ingested_at", "payload_json")))
    lines = lines.withColumn("movement_id", identity_id(F.lit("road_eu"), *[F.col(k) for k in EU_IDENTITY]))
    dated = eu_shipments.where(F.col("movement_date").isNotNull()).select("movement_id", "first_row_idx")
    parts.append(lines.join(dated, "movement_id").select(*columns))
    return reduce(DataFrame.unionByName, parts)


def source_units(rail: DataFrame, uk: DataFrame, eu: DataFrame, capacity: DataFrame) -> DataFrame:
    """Every source unit (rail row, UK leg, EU shipment) with whether it ``reached`` the movements.

    ``problem`` says what to review: ``NO_DATE`` for units that were left out for it, and
    ``TOO_LARGE`` for those with an amount or quotient that no column can hold, which is NULL there.
    """
    units = capacity_lookup(feeds_unioned(rail.withColumn("too_large", F.lit(False)), uk.withColumn("too_large", F.lit(False)), eu,
                                          ("too_large",)), capacity)
    measured = metrics()
    lost = [(measured["cost_per_tonne"], "cost_gbp", "tonnes"), (measured["utilisation_pct"], "tonnes", "capacity_tonnes")]
    too_large = reduce(Column.__or__, [quotient.isNull() & F.col(above).isNotNull() & (F.col(below) != 0) for quotient, above, below in lost],
                       F.col("too_large"))
    reached = F.col("movement_date").isNotNull()
    return units.select("feed", "source_file", "first_row_idx", reached.alias("reached"),
                        F.when(~reached, "NO_DATE").when(too_large, "TOO_LARGE").alias("problem"))


def quarantine_report(current: DataFrame, units: DataFrame, threshold: float = 0.01) -> DataFrame:
    """Per current file: units that produced no movement, flagged above a loss threshold."""
    raw_rows = current.groupBy("source_file", "feed").agg(F.count(F.lit(1)).alias("raw_rows"))
    per_file = units.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("units"), F.count(F.when(F.col("reached"), 1)).alias("movements"))
    out = raw_rows.join(per_file, "source_file", "left").select(
        "source_file", "feed", "raw_rows", F.coalesce("units", F.lit(0)).cast("bigint").alias("units"),
        F.coalesce("movements", F.lit(0)).cast("bigint").alias("movements"))
    share = F.try_divide(F.col("dropped").cast("double"), F.nullif(F.col("units"), F.lit(0)).cast("double"))
    return (out.withColumn("dropped", F.col("units") - F.col("movements"))
            .withColumn("dropped_share", share)
            .withColumn("flagged", F.col("dropped_share") > F.lit(threshold)))
