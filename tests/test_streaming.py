"""Streaming ingest and refresh equal the batch result, across a stop and restart."""

import os

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from freightline.plans import jobs
from freightline.streaming.ingest import log_sources
from freightline.plans.pipeline import Pipeline
from freightline.plans.refresh import full_refresh
from freightline.plans.warehouse import Warehouse
from freightline.sources.raw import current_raw
from freightline.sources.tables import read_capacity, read_feed_registry, read_raw_logs
from freightline.streaming.ingest import StreamingRefresh, raw_stream
from freightline.streaming.landing import LandingRouter, notification_stream
from freightline.sources.landing import landing_route
from freightline.sources.tables import read_landing

LOGS = ["rail_raw", "road_uk_raw", "road_eu_raw"]


def split_logs(folder, out, parts):
    """Write each log as ``parts`` files ordered by load time, later loads last."""
    for name in LOGS:
        table = pq.read_table(os.path.join(folder, f"{name}.parquet")).sort_by("ingested_at")
        step = -(-table.num_rows // parts)
        for i in range(parts):
            pq.write_table(table.slice(i * step, step), os.path.join(out, f"{name}-{i}.parquet"))


def rows(df):
    return sorted(tuple(r) for r in df.select("feed", "source_file", "ingested_at", "row_idx", "payload_json").collect())


def test_stream_ingest_and_refresh_equal_batch(spark, data_dir, scratch):
    folder = os.path.join(data_dir, "sf0.001")
    staged = os.path.join(scratch, "staged")
    incoming = os.path.join(scratch, "incoming")
    os.makedirs(staged)
    os.makedirs(incoming)
    split_logs(folder, staged, 2)
    registry, capacity = read_feed_registry(spark, folder), read_capacity(spark, folder)
    wh = Warehouse(spark, os.path.join(scratch, "wh"))
    sources = [(incoming, f"{name}-*.parquet") for name in LOGS]

    def deliver(part):
        for name in LOGS:
            os.link(os.path.join(staged, f"{name}-{part}.parquet"), os.path.join(incoming, f"{name}-{part}.parquet"))

    deliver(0)
    StreamingRefresh(spark, wh, registry, capacity).run(raw_stream(spark, sources))
    deliver(1)
    # a fresh runner on the same checkpoint resumes where the first one stopped
    runner = StreamingRefresh(spark, wh, registry, capacity)
    runner.run(raw_stream(spark, sources))

    expected = current_raw(read_raw_logs(spark, folder))
    assert rows(runner.store.read()) == rows(expected)

    batch_wh = Warehouse(spark, os.path.join(scratch, "batch"))
    batch_counts = full_refresh(Pipeline.from_folder(spark, folder), batch_wh)
    assert runner.last_counts == batch_counts
    streamed = wh.read("movements").drop("movement_id")
    batch = batch_wh.read("movements").drop("movement_id")
    assert streamed.exceptAll(batch).count() == 0 and batch.exceptAll(streamed).count() == 0


def test_stream_landing_route_once_per_path(spark, data_dir, scratch):
    folder = os.path.join(data_dir, "sf0.001")
    table = pq.read_table(os.path.join(folder, "landing_objects.parquet")).sort_by("uploaded_at")
    incoming = os.path.join(scratch, "notes")
    os.makedirs(incoming)
    half = table.num_rows // 2
    router = LandingRouter(spark, os.path.join(scratch, "router"))
    pq.write_table(table.slice(0, half), os.path.join(incoming, "n-0.parquet"))
    router.run(notification_stream(spark, incoming))
    pq.write_table(table.slice(half), os.path.join(incoming, "n-1.parquet"))
    pq.write_table(table, os.path.join(incoming, "n-2.parquet"))   # every notification repeated
    LandingRouter(spark, os.path.join(scratch, "router")).run(notification_stream(spark, incoming))
    got = sorted(tuple(r) for r in router.routes().collect())
    want = sorted(tuple(r) for r in landing_route(read_landing(spark, folder)).collect())
    assert got == want


def test_refresh_publishes_all_tables_as_views(spark, data_dir, scratch):
    folder = os.path.join(data_dir, "sf0.001")
    wh = Warehouse(spark, os.path.join(scratch, "wh"))
    counts = full_refresh(Pipeline.from_folder(spark, folder), wh)
    assert set(wh.register_views("t_")) == {f"t_{n}" for n in counts}
    assert spark.sql("SELECT count(*) AS n FROM t_movements").first().n == counts["movements"]
    again = full_refresh(Pipeline.from_folder(spark, folder), wh)
    assert again == counts


def test_tables_in_part_files_stream_like_single_files(spark, data_dir, scratch):
    source = f"{data_dir}/sf0.001"
    for table in ("rail_raw", "road_uk_raw", "road_eu_raw", "landing_objects", "feed_registry", "capacity_assumptions"):
        spark.read.parquet(f"{source}/{table}.parquet").repartition(2).write.parquet(f"{scratch}/{table}.parquet")
    runner = StreamingRefresh(spark, Warehouse(spark, f"{scratch}/out"), None, None, refresh=False)
    runner.run(raw_stream(spark, log_sources(spark, scratch)))
    assert runner.store.read().count() == jobs.raw_replace_file_job(spark, source).count() > 0
    assert sorted(jobs.stream_landing_route_job(spark, scratch).collect()) == sorted(jobs.stream_landing_route_job(spark, source).collect())


def test_jobs_publish_to_one_place_and_resume(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    jobs.kpi_monthly_job(spark, folder)
    place = Warehouse.for_job(spark, "kpi_monthly", folder)
    first = place.path("kpi_monthly")
    again = jobs.kpi_monthly_job(spark, folder)
    assert place.path("kpi_monthly") != first and place.read("kpi_monthly").count() == again.count()
    runs = [sorted(jobs.stream_refresh_job(spark, folder).collect()) for _ in range(2)]
    assert runs[0] == runs[1] and len(runs[0]) == 9
