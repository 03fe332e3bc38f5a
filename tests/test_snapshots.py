"""Every snapshot's totals equal those of the rows it holds, and compaction keeps the current ones."""

from pyspark.sql import functions as F

from freightline.operators.quality import control_totals
from freightline.plans.snapshots import SnapshotStore
from freightline.plans.warehouse import Warehouse
from freightline.sources.raw import current_raw
from freightline.sources.tables import read_raw_logs


def test_snapshots_and_compaction(spark, corrected_files, scratch):
    raw, wh = read_raw_logs(spark, corrected_files), Warehouse(spark, scratch)
    store = SnapshotStore(wh)
    store.load(raw)
    times = [r.at for r in raw.select(F.col("ingested_at").alias("at")).distinct().orderBy("at").collect()]
    expected = set()
    for at in (times[0], times[4], times[-1]):
        held = current_raw(raw.where(F.col("ingested_at") <= F.lit(at)))
        assert sorted(map(tuple, store.read(at).collect())) == sorted(map(tuple, held.collect()))
        files = {r.feed: r.n for r in held.groupBy("feed").agg(F.count_distinct("source_file").alias("n")).collect()}
        expected |= {(at, r.feed, files[r.feed], *r[1:]) for r in control_totals(held).collect() if r.raw_rows}
    found = {tuple(r) for r in wh.read("snapshots").collect()}
    assert expected <= found and {r[0] for r in found} == set(times)
    old = wh.path("raw")
    store.compact()
    assert not wh.fs.exists(old) and wh.read("raw").count() == current_raw(raw).count()
    assert sorted(map(tuple, store.read().collect())) == sorted(map(tuple, current_raw(raw).collect()))
