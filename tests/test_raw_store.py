"""Current raw rows and the per-file raw store: replacement, idempotency, order."""

import random
from datetime import datetime, timedelta

from freightline.sources.raw import RawStore, current_fields, current_raw, ingest_report
from freightline.sources.tables import RAW_SCHEMA

T0 = datetime(2025, 6, 1, 8, 0, 0)

# Batches below are made up for the test: invented paths and payloads.


def batch(spark, path, at, n, tag):
    feed = path.split("/")[1]
    return spark.createDataFrame(
        [(feed, path, at, i + 1, f'{{"v": "{tag}-{i + 1}"}}') for i in range(n)], RAW_SCHEMA)


def rows(df):
    return sorted((r.source_file, r.row_idx, r.ingested_at, r.payload_json) for r in df.collect())


def test_latest_batch_replaces_and_copies_count_once(spark):
    a1 = batch(spark, "landing/rail/a.xlsx", T0, 3, "a1")
    a2 = batch(spark, "landing/rail/a.xlsx", T0 + timedelta(days=1), 2, "a2")
    b1 = batch(spark, "landing/road_uk/b.xlsx", T0, 2, "b1")
    got = current_raw(a1.unionByName(a2).unionByName(a2).unionByName(b1))
    assert rows(got) == rows(a2.unionByName(b1))


def test_store_replace_is_order_free_and_idempotent(spark, scratch):
    batches = [batch(spark, "landing/rail/a.xlsx", T0, 3, "a1"),
               batch(spark, "landing/rail/a.xlsx", T0 + timedelta(days=1), 2, "a2"),
               batch(spark, "landing/road_eu/c.xlsx", T0, 4, "c1"),
               batch(spark, "landing/road_eu/c.xlsx", T0 + timedelta(hours=1), 1, "c2")]
    expected = rows(current_raw(batches[0].unionByName(batches[1]).unionByName(batches[2])
                                .unionByName(batches[3])))
    order = list(range(4)) + [1, 3]
    random.Random(7).shuffle(order)
    store = RawStore(spark, f"{scratch}/raw")
    for i in order:
        store.replace_files(batches[i])
    assert rows(store.read()) == expected


def test_empty_redrop_keeps_rows_and_other_files_untouched(spark, scratch):
    store = RawStore(spark, f"{scratch}/raw")
    store.replace_files(batch(spark, "landing/rail/a.xlsx", T0, 3, "a"))
    store.replace_files(batch(spark, "landing/rail/b.xlsx", T0, 2, "b"))
    store.replace_files(batch(spark, "landing/rail/a.xlsx", T0 + timedelta(days=1), 2, "a2"))
    store.replace_files(batch(spark, "landing/rail/a.xlsx", T0 + timedelta(days=2), 0, "empty"))
    got = rows(store.read())
    assert [r[:2] for r in got] == [("landing/rail/a.xlsx", 1), ("landing/rail/a.xlsx", 2),
                                    ("landing/rail/b.xlsx", 1), ("landing/rail/b.xlsx", 2)]
    store.drop_feed("rail")
    assert store.read().count() == 0


def test_ingest_report_marks_current_load(spark):
    a1 = batch(spark, "landing/rail/a.xlsx", T0, 3, "a1")
    a2 = batch(spark, "landing/rail/a.xlsx", T0 + timedelta(days=1), 2, "a2")
    rep = {(r.source_file, r.ingested_at): r for r in ingest_report(a1.unionByName(a2).unionByName(a1)).collect()}
    assert rep[("landing/rail/a.xlsx", T0)].rows_loaded == 3
    assert rep[("landing/rail/a.xlsx", T0)].is_current is False
    assert rep[("landing/rail/a.xlsx", T0 + timedelta(days=1))].is_current is True
    assert rep[("landing/rail/a.xlsx", T0)].raw_table == "raw_rail"


def test_fields_are_taken_out_before_rows_are_shuffled(spark, scratch):
    """Whatever the size of the log, one shuffle carries the fields; payloads are neither shuffled nor sorted."""
    batch(spark, "landing/rail/a.xlsx", T0, 3, "a").write.parquet(f"{scratch}/log")
    settings = {"spark.sql.adaptive.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    before = {name: spark.conf.get(name) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        found = current_fields(spark.read.schema(RAW_SCHEMA).parquet(f"{scratch}/log"), ["v"])
        steps = found._jdf.queryExecution().executedPlan().toString().splitlines()
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    extraction = next(i for i, step in enumerate(steps) if "json_tuple" in step)
    scan = next(i for i, step in enumerate(steps) if i > extraction and "FileScan" in step)
    assert sum("Exchange" in step for step in steps[:extraction]) == 1
    assert not any("Exchange" in step for step in steps[extraction:scan])
    assert not any("Sort" in step for step in steps)
