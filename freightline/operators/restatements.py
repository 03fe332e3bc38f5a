"""What corrected files change: figures per load, lane medians and cost spikes.

A load is the rows of a file that arrived together, and replaces the file's load
before it. All loads that matter are normalised in one pass, each on its own, so
the cost doesn't grow with the number of corrections.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from freightline.functions.columns import NUM, SUM_NUM
from freightline.operators.anomalies import is_cost_spike, median_input
from freightline.operators.medians import count_values, median_of_counts

LOAD = ["source_file", "ingested_at"]


def load_order(raw: DataFrame) -> DataFrame:
    """Every load of every file, with the ``next_at`` of the load that replaces it and ``age``, 1 for the current one.

    One row a load: windows over them stay small whatever the files hold.
    """
    by_time = Window.partitionBy("source_file").orderBy("ingested_at")
    return raw.select("feed", *LOAD).distinct().select(
        "feed", *LOAD, F.lead("ingested_at").over(by_time).alias("next_at"),
        F.row_number().over(Window.partitionBy("source_file").orderBy(F.desc("ingested_at"))).alias("age"))


def restatement_ledger(movements: DataFrame, loads: DataFrame) -> DataFrame:
    """What each load did to each month's movements, cost and tonnes.

    ``movements`` holds the dated movements of every load, with its ``ingested_at``.
    A load's figures count for it, and against the load that replaces it. So per feed,
    all deltas add up to the current figures.
    """
    figures = movements.groupBy(*LOAD, "feed", "financial_period").agg(
        F.count(F.lit(1)).alias("n"), F.sum("cost_gbp").alias("cost"), F.sum("tonnes").alias("tonnes"))
    entries = figures.join(loads.select(*LOAD, "next_at"), LOAD).select(
        "source_file", "feed", "financial_period", "n", "cost", "tonnes",
        F.explode(F.array_compact(F.array(
            F.struct(F.col("ingested_at").alias("at"), F.lit(1).alias("sign")),
            F.when(F.col("next_at").isNotNull(), F.struct(F.col("next_at").alias("at"), F.lit(-1).alias("sign")))))).alias("entry"))

    def delta(column: str, kind) -> Column:
        return F.sum(F.coalesce(F.when(F.col("entry.sign") > 0, F.col(column)).otherwise(-F.col(column)), F.lit(0))).cast(kind)

    months = lambda date: F.year(date) * 12 + F.month(date)
    return entries.groupBy("source_file", F.col("entry.at").alias("ingested_at"), "financial_period", "feed").agg(
        delta("n", "bigint").alias("movements_delta"), delta("cost", SUM_NUM).alias("cost_delta_gbp"),
        delta("tonnes", SUM_NUM).alias("tonnes_delta")) \
        .withColumn("months_late", (months(F.col("ingested_at")) - months(F.to_date("financial_period", "yyyy-MM"))).cast("bigint"))


def load_states(loads: DataFrame, source_files: list[str] | None = None) -> DataFrame:
    """Loads that are current ``after`` the latest corrections or were ``before`` them.

    ``source_files`` names the corrected files, by default all with two loads or more.
    Other files are in the same state both times.
    """
    several = F.max("age").over(Window.partitionBy("source_file")) > 1
    corrected = several if source_files is None else F.col("source_file").isin(source_files)
    return loads.withColumn("corrected", corrected).select(
        *LOAD, (F.col("age") == 1).alias("after"), (F.col("age") == F.when(F.col("corrected"), 2).otherwise(1)).alias("before")) \
        .where("after or before")


def median_changes(movements: DataFrame, store) -> DataFrame:
    """Lane medians and cost spikes that differ between two states of the files.

    ``movements`` is the fact table of both states, with flags ``before`` and ``after``.
    Its values are counted once, for both states at a time, and ``store`` writes the
    counts: medians are then located among counts, never among movements.
    """
    counts = store(count_values(median_input(movements), ["lane"], "cost_per_tonne", {
        state: F.count(F.when(F.col(state), 1)) for state in ("before", "after")}))
    state = F.explode(F.array(*[F.struct(F.lit(s).alias("state"), F.col(s).alias("c")) for s in ("before", "after")]))
    per_state = counts.select("lane", "v", state.alias("s")).select("lane", "s.state", "v", "s.c").where("c > 0")
    found = median_of_counts(per_state, ["lane", "state"])
    value = lambda s: F.max(F.when(F.col("state") == s, F.col("median"))).cast(NUM).alias(f"median_{s}")
    medians = store(found.groupBy("lane").agg(value("before"), value("after")))

    own_columns = [F.lit(None).cast(kind).alias(name) for name, kind in (("feed", "string"), ("source_file", "string"), ("first_row_idx", "bigint"))]
    lanes = medians.where(~F.col("median_before").eqNullSafe(F.col("median_after"))) \
        .select(F.lit("MEDIAN").alias("change"), "lane", *own_columns, "median_before", "median_after")

    spike = lambda s: F.coalesce(F.col(s) & is_cost_spike(F.col(f"median_{s}")), F.lit(False))
    hits = median_input(movements).join(medians, "lane").select(
        "movement_id", F.struct("lane", "feed", "source_file", "first_row_idx", "median_before", "median_after").alias("hit"),
        spike("before").alias("was"), spike("after").alias("is")).where(F.col("was") | F.col("is"))
    # A movement in both states is one row or, reloaded, two. Only one of them is a hit where the states differ.
    changed = hits.groupBy("movement_id").agg(F.max("was").alias("was"), F.max("is").alias("is"), F.max("hit").alias("hit")) \
        .where(F.col("was") != F.col("is"))
    return lanes.unionByName(changed.select(F.when(F.col("is"), "HIT_GAINED").otherwise("HIT_LOST").alias("change"), "hit.*"))
