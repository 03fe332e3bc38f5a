"""Only batches of accepted uploads reach the raw store, whichever of batch and notice comes first."""

from datetime import datetime, timedelta

from freightline.plans.warehouse import Warehouse
from freightline.streaming.accepted import AcceptedIngest
from freightline.streaming.ingest import raw_stream
from freightline.streaming.landing import LANDING_SCHEMA, notification_stream
from raw_rows import dims, rail, raw_df

T0 = datetime(2025, 8, 1, 9)
A, B, BAD = "landing/rail/a.xlsx", "landing/rail/b.xlsx", "landing/rail/old/c.xlsx"


def minutes(count):
    return T0 + timedelta(minutes=count)


def test_batches_wait_for_their_notice(spark, scratch):
    # Made-up uploads and loads: file a comes three times, b was uploaded too long before, c lies in a sub-folder.
    def notices(*rows):
        data = [(path, k, 10, minutes(at), None, None) for k, (path, at) in enumerate(rows)]
        spark.createDataFrame(data, LANDING_SCHEMA).coalesce(1).write.mode("append").parquet(f"{scratch}/notices")

    def loads(*rows):
        for path, at, count in rows:
            raw_df(spark, "rail", [rail()] * count, path, minutes(at)).coalesce(1).write.mode("append").parquet(f"{scratch}/loads")

    def run():
        # A new object each time, as after a restart.
        ingest = AcceptedIngest(spark, Warehouse(spark, f"{scratch}/store"), *dims(spark), refresh=False)
        ingest.run(notification_stream(spark, f"{scratch}/notices"), raw_stream(spark, [(f"{scratch}/loads", "*.parquet")]))
        return ({(r.source_file, r.ingested_at): (r.rows_loaded, r.uploaded_at, r.status) for r in ingest.report().collect()},
                sorted((r.source_file, r.ingested_at, r.row_idx) for r in ingest.store.read().collect()))

    notices((B, 0), (BAD, 1), (A, 30), (A, 30))
    loads((A, 1, 3), (A, 31, 2), (B, 11, 1), (BAD, 2, 1))
    report, rows = run()
    assert report == {(A, minutes(1)): (3, None, "HELD"), (A, minutes(31)): (2, minutes(30), "CURRENT"),
                      (B, minutes(11)): (1, None, "HELD"), (BAD, minutes(2)): (1, None, "HELD")}
    assert rows == [(A, minutes(31), 1), (A, minutes(31), 2)]
    notices((A, 0), (A, 60), (B, 10))
    loads((A, 62, 1), (A, 31, 2))
    report, rows = run()
    assert report == {(A, minutes(1)): (3, minutes(0), "REPLACED"), (A, minutes(31)): (2, minutes(30), "REPLACED"), (A, minutes(62)): (1, minutes(60), "CURRENT"),
                      (B, minutes(11)): (1, minutes(10), "CURRENT"), (BAD, minutes(2)): (1, None, "HELD")}
    assert rows == [(A, minutes(62), 1), (B, minutes(11), 1)] and run() == (report, rows)
