"""Charges seen from another side: counted twice, per order, or avoidable."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from freightline.functions.columns import NUM, SUM_NUM, double_ratio, num, trim_space
from freightline.operators.marts import in_scope
from freightline.sources.feeds import FEEDS


def payload_entries(payload: Column) -> Column:
    """Keys and texts of a flat JSON object, as an array of (key, value)."""
    return F.map_entries(F.from_json(payload, "map<string,string>"))


def repeated_charges(current: DataFrame) -> DataFrame:
    """Contents that two or more current rows of a feed share, and the money counted twice.

    Contents are equal when the same keys have the same texts; key order and null
    keys don't matter. Only their digests are compared, and counted by file first, so
    that a content held by many rows is never gathered.
    """
    filled = F.array_sort(F.filter(payload_entries(F.col("payload_json")), lambda entry: entry.value.isNotNull()))
    cost = F.coalesce(*[F.when(F.col("feed") == spec.feed, num(F.get_json_object("payload_json", f"$.{spec.cost_key}"))) for spec in FEEDS.values()])
    rows = current.select("feed", "source_file", "row_idx", filled.alias("filled"), cost.alias("cost")).where(F.size("filled") > 0)
    rows = rows.withColumn("content", F.sha2(F.to_json("filled"), 256))
    by_file = rows.groupBy("feed", "content", "source_file").agg(
        F.count(F.lit(1)).alias("copies"), F.min("row_idx").alias("row_idx"), F.max("cost").alias("cost"))
    found = by_file.groupBy("feed", "content").agg(
        F.sum("copies").alias("copies"), F.count(F.lit(1)).alias("files"), F.min(F.struct("source_file", "row_idx")).alias("first"),
        F.max("cost").alias("cost_gbp")).where("copies > 1")
    more = (F.col("copies") - 1).cast("decimal(13,0)")  # so the product keeps nine decimals
    return found.select("feed", "first.source_file", F.col("first.row_idx").alias("first_row_idx"), "copies", "files",
                        F.col("cost_gbp").cast(NUM).alias("cost_gbp"), (F.col("cost_gbp") * more).cast(SUM_NUM).alias("excess_gbp"))


def uk_orders(legs: DataFrame) -> DataFrame:
    """UK road at order grain: the order's weight once, its legs' costs summed.

    ``legs`` are normalised UK rows with ``p_order_number``. Undated legs and those
    out of scope are left out. A leg without a number is an order of its own.
    """
    number = F.nullif(trim_space("p_order_number"), F.lit(""))
    dated = in_scope(legs).where(F.col("movement_date").isNotNull()).withColumn("order_number", number)
    alone = F.when(F.col("order_number").isNull(), F.col("first_row_idx"))
    return dated.groupBy("source_file", "order_number", alone.alias("alone")).agg(
        F.min("first_row_idx").alias("first_row_idx"), F.count(F.lit(1)).alias("legs"), F.max("tonnes").alias("tonnes"),
        F.sum("cost_gbp").cast(SUM_NUM).alias("cost_gbp"), F.min("movement_date").alias("first_date"), F.max("movement_date").alias("last_date")) \
        .select("source_file", "first_row_idx", "order_number", "legs", "tonnes", "cost_gbp",
                double_ratio(F.col("cost_gbp"), F.col("tonnes")).alias("cost_per_tonne"), "first_date", "last_date")


def load_consolidation(movements: DataFrame) -> DataFrame:
    """Utilisation per lane and carrier, and what combining the part-filled road loads of a day would save.

    Goods count as divisible: loads of one day, lane, carrier and equipment need as many
    trucks as their tonnes fill, and each truck saved saves their mean cost.
    """
    can_join = (F.col("feed") != "rail") & F.col("has_tonnes") & F.col("has_cost") & F.col("has_capacity") & F.col("utilisation_in_range") \
        & F.col("origin").isNotNull() & F.col("destination").isNotNull()
    if_joined = lambda column: F.when(can_join, F.col(column))
    valid = F.when(F.col("utilisation_in_range"), F.col("utilisation_pct"))
    days = in_scope(movements).groupBy("feed", "lane", "carrier", "equipment_type", "movement_date").agg(
        F.count(F.lit(1)).alias("loads"), F.sum(valid).alias("used"), F.count(valid).alias("readings"),
        F.count(F.when(can_join, 1)).alias("joined"), F.sum(if_joined("tonnes")).alias("tonnes"),
        F.sum(if_joined("cost_gbp")).alias("cost"), F.max(if_joined("capacity_tonnes")).alias("capacity"))
    needed = F.least(F.col("joined"), F.expr("tonnes div capacity") + F.expr("cast(tonnes % capacity > 0 as int)"))
    saved = F.coalesce(F.col("joined") - needed, F.lit(0))
    saving = F.coalesce(saved * double_ratio(F.col("cost"), F.col("joined")), F.lit(0.0))
    return days.groupBy("feed", "lane", "carrier").agg(
        F.sum("loads").alias("loads"), double_ratio(F.sum("used"), F.sum("readings")).alias("avg_utilisation_pct"),
        F.sum(saved).cast("bigint").alias("loads_saved"), F.sum(saving).alias("saving_gbp"))


def month_close(kpis: DataFrame, anomalies: DataFrame, flags: DataFrame) -> DataFrame:
    """Monthly close per feed: spend, change on the month before, under-used loads, anomaly exposure and flagged loads.

    The three tables must be of one refresh, or their months don't belong together.
    """
    keys = ["financial_period", "feed"]
    sums = {"loads": "bigint", "total_tonnes": SUM_NUM, "total_cost_gbp": SUM_NUM, "loads_under_60pct_util": "bigint"}
    months = kpis.groupBy(*keys).agg(*[F.sum(c).cast(kind).alias(c) for c, kind in sums.items()])
    following = F.date_format(F.add_months(F.to_date("financial_period", "yyyy-MM"), 1), "yyyy-MM")
    previous = months.select(following.alias("financial_period"), "feed", F.col("total_cost_gbp").alias("previous"))
    # A movement counts once, however many rules it breaks.
    anomalous = anomalies.groupBy(*keys, "movement_id").agg(F.max(F.abs("cost_gbp")).alias("cost")) \
        .groupBy(*keys).agg(F.count(F.lit(1)).alias("anomalous_loads"), F.sum("cost").alias("exposure_gbp"))
    flagged = flags.groupBy(F.date_format("movement_date", "yyyy-MM").alias("financial_period"), "feed").agg(F.count(F.lit(1)).alias("flagged_loads"))
    none = lambda column, kind: F.coalesce(column, F.lit(0)).cast(kind).alias(column)
    return months.join(previous, keys, "left").join(anomalous, keys, "left").join(flagged, keys, "left").select(
        *keys, "loads", "total_tonnes", "total_cost_gbp", double_ratio(F.col("total_cost_gbp"), F.col("total_tonnes")).alias("cost_per_tonne"),
        double_ratio(F.col("total_cost_gbp") - F.col("previous"), F.col("previous")).alias("cost_change"), "loads_under_60pct_util",
        none("anomalous_loads", "bigint"), none("exposure_gbp", SUM_NUM), none("flagged_loads", "bigint"))
