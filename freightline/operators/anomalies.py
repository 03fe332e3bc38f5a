"""Anomaly rules R1 to R5 and their money impact score.

All five rules are evaluated in one pass over the in-scope movements: each
row gets an array of the rules it hits, which is exploded, so a movement that
hits several rules yields one row per rule and the fact table is scanned
once. Only R1 needs the lane median, attached by a join on ``lane``.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from freightline.functions.columns import NUM, PRODUCT_OPERAND, ratio
from freightline.operators.marts import in_scope
from freightline.operators.medians import approx_median, count_values, median_of_counts

RULES = {
    "R1_COST_PER_TONNE_SPIKE": "Cost per tonne ≥ 50% above lane median",
    "R2_COST_NO_TONNAGE": "Cost charged against zero / null tonnage",
    "R3_CREDIT_OR_CANCELLATION": "Negative / credit cost (cancellation or rebate)",
    "R4_UNDER_UTILISED": "Load below 40% capacity utilisation",
    "R5_UTILISATION_OVER_100": "Utilisation > 100% — capacity assumption or data error",
}

SPIKE_FACTOR = 1.5
UNDER_UTILISED_PCT = 40
OVER_CAPACITY_PCT = 100

ANOMALY_COLUMNS = [
    "rule_id", "rule_label", "feed", "mode", "provider", "movement_id", "source_file", "first_row_idx",
    "movement_date", "financial_period", "trip_type", "lane", "origin", "destination", "commodity",
    "equipment_type", "carrier", "customer", "tonnes", "cost_gbp", "cost_per_tonne", "capacity_tonnes",
    "utilisation_pct", "baseline", "deviation", "impact_score", "computed_at",
]


def median_input(movements_df: DataFrame) -> DataFrame:
    """The movements whose cost per tonne makes up their lane's median."""
    return in_scope(movements_df).where(F.col("has_tonnes") & F.col("has_cost"))


def lane_median(movements_df: DataFrame, store: Callable[[DataFrame], DataFrame] = lambda df: df) -> DataFrame:
    """Exact lower median cost per tonne of each lane, pooling feeds and periods.

    ``store`` can write a table and read it back. Then movements are counted once, and
    joins know how small the medians are.
    """
    counts = store(count_values(median_input(movements_df), ["lane"], "cost_per_tonne"))
    med = median_of_counts(counts, ["lane"])
    return store(med.select("lane", F.col("median").cast(NUM).alias("median_cpt"), F.col("n").alias("loads")))


def lane_median_approx(movements_df: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate lane median with exact counts; rank error at most n / accuracy."""
    med = approx_median(median_input(movements_df), ["lane"], "cost_per_tonne", accuracy)
    return med.select("lane", F.col("median").cast(NUM).alias("median_cpt"), F.col("n").alias("loads"))


def impact(cost: Column, deviation: Column) -> Column:
    """|cost| × (1 + |deviation|), NULLs as 0, rounded half away from zero to 2 places.

    Operands are narrowed to decimal(20, 9) so the product keeps fifteen
    decimals before the final rounding; larger ones are multiplied with six.
    """
    c = F.abs(F.coalesce(cost, F.lit(0)))
    d = F.lit(1) + F.abs(F.coalesce(deviation, F.lit(0)))
    narrow = c.try_cast(PRODUCT_OPERAND) * d.try_cast(PRODUCT_OPERAND)
    return F.round(F.coalesce(narrow, c * d), 2).try_cast("decimal(24,2)")


def _deviation(value: Column, base: Column) -> Column:
    return ratio(value - base, base)


def is_cost_spike(median: Column, factor: float = SPIKE_FACTOR) -> Column:
    """Whether a movement costs so much more per tonne than its lane's median that rule R1 holds."""
    return F.col("has_tonnes") & F.col("has_cost") & (median > 0) \
        & (F.col("cost_per_tonne") >= F.lit(factor).cast("decimal(4,2)") * median)


def rule_hits(movements_df: DataFrame, medians: DataFrame | None, spike_factor: float = SPIKE_FACTOR,
              under_pct: int = UNDER_UTILISED_PCT, over_pct: int = OVER_CAPACITY_PCT,
              rules: tuple[str, ...] | None = None) -> DataFrame:
    """One row per (rule, movement) hit, with baseline and deviation.

    ``rules`` limits the rules evaluated; without R1 no lane median is needed
    and the fact table is not joined at all.
    """
    wanted = set(rules or RULES)
    scoped = in_scope(movements_df)
    if "R1_COST_PER_TONNE_SPIKE" in wanted:
        m = scoped.join(medians.select("lane", "median_cpt"), "lane", "left")
    else:
        m = scoped.withColumn("median_cpt", F.lit(None).cast(NUM))
    med = F.col("median_cpt")
    util = F.col("utilisation_pct")
    null_num = F.lit(None).cast(NUM)
    under = F.lit(under_pct).cast(NUM)
    over = F.lit(over_pct).cast(NUM)
    spike = is_cost_spike(med, spike_factor)

    def hit(rule_id: str, cond: Column, baseline: Column, deviation: Column) -> Column:
        return F.when(F.coalesce(cond, F.lit(False)),
                      F.struct(F.lit(rule_id).alias("rule_id"), baseline.cast(NUM).alias("baseline"),
                               deviation.cast(NUM).alias("deviation")))

    candidates = [
        ("R1_COST_PER_TONNE_SPIKE", spike, med, _deviation(F.col("cost_per_tonne"), med)),
        ("R2_COST_NO_TONNAGE", F.col("has_cost") & ~F.col("has_tonnes"), null_num, null_num),
        ("R3_CREDIT_OR_CANCELLATION",
         (F.col("cost_gbp") < 0) | (F.col("cancellation_gbp").isNotNull() & (F.col("cancellation_gbp") < 0)),
         null_num, null_num),
        ("R4_UNDER_UTILISED", F.col("utilisation_in_range") & (util < under_pct) & F.col("has_cost"),
         under, _deviation(util, under)),
        ("R5_UTILISATION_OVER_100", util > over_pct, over, _deviation(util, over)),
    ]
    hits = F.array_compact(F.array(*[hit(*c) for c in candidates if c[0] in wanted]))
    return (m.withColumn("hit", F.explode(hits))
            .withColumns({"rule_id": F.col("hit.rule_id"), "baseline": F.col("hit.baseline"),
                          "deviation": F.col("hit.deviation")})
            .drop("hit", "median_cpt"))


def anomalies(movements_df: DataFrame, medians: DataFrame | None = None,
              computed_at: Column | None = None, rules: tuple[str, ...] | None = None) -> DataFrame:
    """Every rule hit on in-scope movements with its money impact score."""
    if medians is None and (rules is None or "R1_COST_PER_TONNE_SPIKE" in rules):
        medians = lane_median(movements_df)
    labels = F.create_map(*[x for kv in RULES.items() for x in (F.lit(kv[0]), F.lit(kv[1]))])
    hits = rule_hits(movements_df, medians, rules=rules)
    return hits.select(
        "rule_id", labels[F.col("rule_id")].alias("rule_label"),
        *ANOMALY_COLUMNS[2:-4],
        "baseline", "deviation",
        impact(F.col("cost_gbp"), F.col("deviation")).alias("impact_score"),
        (computed_at if computed_at is not None else F.current_timestamp()).alias("computed_at"),
    )


def rule_view(anomalies_df: DataFrame, rule_id: str, columns: list[str]) -> DataFrame:
    return anomalies_df.where(F.col("rule_id") == rule_id).select(*columns)
