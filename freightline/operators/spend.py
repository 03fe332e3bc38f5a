"""Why freight spend changes, who charges more than others, and names written in several ways.

Each function takes the fact table. Its rows are summed before anything is
compared, so windows and second groupings see one row per lane and month,
per carrier of a lane, or per spelling.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from freightline.functions.columns import SUM_NUM, double_ratio
from freightline.operators.marts import in_scope

PRICED = "has_tonnes AND has_cost"


def _sum(c: Column | str) -> Column:
    return F.coalesce(F.sum(c), F.lit(0)).cast(SUM_NUM)


def _pence(c: Column) -> Column:
    return F.round(c, 2)


def cost_change_bridge(movements_df: DataFrame) -> DataFrame:
    """Split each month's change in a feed's spend into tonnage moved, rates paid, mix of lanes, and cost without tonnage.

    Volume is what the change in tonnes would cost at last month's average rate,
    rate what the lanes used in both months cost more per tonne, and mix the rest
    of the change in priced loads. All three are NULL when a month has no priced
    load. A month has a row only if the feed moved something in the month before.

    A lane's month counts twice: for itself, and as the month before of the next
    one. So both months meet in one grouping, without a join.
    """
    priced = F.coalesce(F.expr(PRICED), F.lit(False))
    months = in_scope(movements_df).groupBy("feed", "financial_period", "lane").agg(
        _sum(F.when(priced, F.col("tonnes"))).alias("t"), _sum(F.when(priced, F.col("cost_gbp"))).alias("c"),
        F.count(F.when(priced, 1)).alias("n"), _sum(F.when(~priced, F.col("cost_gbp"))).alias("unpriced"))
    following = F.date_format(F.add_months(F.to_date("financial_period", "yyyy-MM"), 1), "yyyy-MM")
    views = F.array(F.struct(F.col("financial_period").alias("period"), F.lit(True).alias("now")),
                    F.struct(following.alias("period"), F.lit(False).alias("now")))
    now = F.col("now")
    lanes = months.select("feed", "lane", "t", "c", "n", "unpriced", F.inline(views)).groupBy("feed", "period", "lane").agg(
        *[_sum(F.when(when, F.col(c))).alias(c + suffix) for c in ("t", "c", "n", "unpriced") for when, suffix in ((now, ""), (~now, "0"))],
        F.max(now).alias("moved"), F.max(~now).alias("moved0"))
    rate = F.when((F.col("n") > 0) & (F.col("n0") > 0), F.col("c").cast("double") - F.col("t").cast("double") * double_ratio(F.col("c0"), F.col("t0")))
    totals = lanes.groupBy("feed", F.col("period").alias("financial_period")).agg(
        *[_sum(c + suffix).alias(c + suffix) for c in ("t", "c", "n", "unpriced") for suffix in ("", "0")],
        F.coalesce(F.sum(rate), F.lit(0.0)).alias("rate"), F.max("moved").alias("moved"), F.max("moved0").alias("moved0"))
    both = (F.col("n") > 0) & (F.col("n0") > 0)
    volume = (F.col("t") - F.col("t0")).cast("double") * double_ratio(F.col("c0"), F.col("t0"))
    change = F.col("c") - F.col("c0")
    unpriced = F.col("unpriced") - F.col("unpriced0")
    return totals.where(F.col("moved") & F.col("moved0")).select(
        "feed", "financial_period", (change + unpriced).cast(SUM_NUM).alias("change_gbp"),
        F.when(both, _pence(volume)).alias("volume_gbp"), F.when(both, _pence(F.col("rate"))).alias("rate_gbp"),
        F.when(both, _pence(change.cast("double") - volume - F.col("rate"))).alias("mix_gbp"), unpriced.cast(SUM_NUM).alias("unpriced_gbp"))


def carrier_rate_gap(movements_df: DataFrame) -> DataFrame:
    """Carriers' rates against those of all others on the same lane and equipment, and what the difference costs.

    Only loads with cost, tonnage, a carrier and both towns count, and only lanes
    with two or more carriers. Loads without an equipment type form a group of their own.
    """
    group = ["feed", "lane", "equipment_type"]
    loads = in_scope(movements_df).where(PRICED).dropna(subset=["carrier", "origin", "destination"])
    carriers = loads.groupBy(*group, "carrier").agg(
        F.count(F.lit(1)).alias("loads"), _sum("tonnes").alias("total_tonnes"), _sum("cost_gbp").alias("total_cost_gbp"))
    everyone = Window.partitionBy(*group)
    others = {c: F.sum(c).over(everyone) - F.col(c) for c in ("total_cost_gbp", "total_tonnes")}
    compared = carriers.withColumns({
        "carriers": F.count(F.lit(1)).over(everyone),
        "cost_per_tonne": double_ratio(F.col("total_cost_gbp"), F.col("total_tonnes")),
        "others_cost_per_tonne": double_ratio(others["total_cost_gbp"], others["total_tonnes"])})
    gap = F.col("total_cost_gbp").cast("double") - F.col("total_tonnes").cast("double") * F.col("others_cost_per_tonne")
    return compared.where(F.col("carriers") > 1).drop("carriers").withColumn("gap_gbp", _pence(gap))


def name_variants(movements_df: DataFrame) -> DataFrame:
    """Carriers, customers and towns written in several ways, each with the spelling most movements use.

    Spellings belong together when their letters and digits are equal, whatever
    the case, spaces and punctuation. All movements count, in scope or not; one
    between two places of the same town counts once for it.
    """
    def named(field: str, values: Column) -> Column:
        return F.transform(values, lambda value: F.struct(F.lit(field).alias("field"), value.alias("spelling")))

    names = F.concat(named("carrier", F.array("carrier")), named("customer", F.array("customer")),
                     named("town", F.array_distinct(F.array("origin", "destination"))))
    spellings = movements_df.select("cost_gbp", F.inline(names)).groupBy("field", "spelling").agg(
        F.count(F.lit(1)).alias("movements"), F.sum("cost_gbp").cast(SUM_NUM).alias("cost_gbp"))
    letters = F.regexp_replace(F.lower("spelling"), r"[^\p{L}\p{Nd}]", "")
    same_name = Window.partitionBy("field", "name")
    return spellings.withColumn("name", letters).where(F.col("name") != "").withColumns({
        "usual_spelling": F.min(F.struct(-F.col("movements"), "spelling")).over(same_name)["spelling"],
        "spellings": F.count(F.lit(1)).over(same_name)}).where(F.col("spellings") > 1) \
        .select("field", "spelling", "usual_spelling", "movements", "cost_gbp")
