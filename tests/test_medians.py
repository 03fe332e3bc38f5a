"""The distributed lower median against a brute-force answer, including a hot group."""

import random
from decimal import Decimal

from freightline.operators.medians import approx_median, lower_median


def brute(values):
    s = sorted(values)
    return s[(len(s) + 1) // 2 - 1]


def test_lower_median_matches_brute_force(spark):
    # Random values made up for the test, with one hot group holding most rows.
    rng = random.Random(11)
    data = []
    for g in range(30):
        n = rng.choice([1, 2, 3, 4, 5, 10, 50])
        data += [(f"g{g}", Decimal(rng.randint(0, 20)) / 4) for _ in range(n)]
    # one hot group holding most rows, with many repeated values
    data += [("hot", Decimal(rng.choice([1, 2, 2, 3, 7])) + Decimal(rng.randint(0, 3)) / 10) for _ in range(6000)]
    df = spark.createDataFrame(data, "lane string, v decimal(24,9)")
    got = {r.lane: (r.median, r.n) for r in lower_median(df, ["lane"], "v").collect()}
    groups = {}
    for k, v in data:
        groups.setdefault(k, []).append(v)
    assert got == {k: (brute(vs), len(vs)) for k, vs in groups.items()}


def test_approx_median_rank_window(spark):
    rng = random.Random(5)
    values = [Decimal(rng.randint(0, 100000)) for _ in range(5000)]
    df = spark.createDataFrame([("x", v) for v in values], "lane string, v decimal(24,9)")
    r = approx_median(df, ["lane"], "v").first()
    s = sorted(values)
    rank = s.index(r.median) + 1
    assert r.n == 5000 and abs(rank - 2500) <= max(1, 0.01 * 5000) + s.count(r.median)


def test_lower_median_many_distinct_values(spark):
    # Random values made up for the test, negative and tied ones among them.
    rng = random.Random(23)
    data = [("hot", Decimal(rng.randint(0, 10**7)) / 1000) for _ in range(20000)]
    data += [("fine", Decimal(rng.randint(-10**6, 10**6)) / 10**9) for _ in range(3000)]
    data += [("tied", Decimal(5)) for _ in range(300)] + [("tied", Decimal(6)) for _ in range(301)]
    data += [(f"s{g}", Decimal(rng.randint(-50, 50))) for g in range(40) for _ in range(rng.randint(1, 7))]
    data += [("s0", None), ("none", None)]
    df = spark.createDataFrame(data, "lane string, v decimal(24,9)")
    groups = {}
    for k, v in data:
        if v is not None:
            groups.setdefault(k, []).append(v)
    want = {k: (brute(vs), len(vs)) for k, vs in groups.items()}
    for steps in ((1, 1000), (1,), ()):
        got = {r.lane: (r.median, r.n) for r in lower_median(df, ["lane"], "v", steps).collect()}
        assert got == want, steps


def test_hot_group_is_dealt_out_without_broadcasts(spark):
    """Counted values are joined by lane and step, never by the lane alone, and dealt out anew afterwards."""
    df = spark.range(1000).selectExpr("'hot' || id % 2 AS lane", "cast(id AS decimal(24,9)) AS v")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = lower_median(df, ["lane"], "v")._jdf.queryExecution().executedPlan().toString().splitlines()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    joins = [k for k, line in enumerate(plan) if "SortMergeJoin" in line]
    assert len(joins) == 2
    for k in joins:
        assert "step#" in plan[k]
        above = [line for line in plan[:k] if "Exchange" in line or "Window" in line]
        assert "Exchange" in above[-1]
