"""Routing landed object paths, finding unloaded versions and duplicate content."""

from datetime import datetime, timedelta

from freightline.sources.landing import changed_files, duplicate_content_files, landing_route
from freightline.sources.tables import RAW_SCHEMA

# Listings below are made up for the test: invented object paths, versions and digests.
SCHEMA = ("object_name string, generation bigint, size_bytes bigint, uploaded_at timestamp, "
          "content_type string, md5_hex string")
T0 = datetime(2025, 6, 1, 8, 0, 0)


def listing(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def test_route_shapes_and_feeds(spark):
    paths = ["landing/rail/a.xlsx", "landing/rail/2025/a.xlsx", "landing/rail/a.XLSX", "landing/rail/a.csv",
             "landing/foo/a.xlsx", "landing//a.xlsx", "landing/road_uk/~$lock.xlsx", "other/rail/a.xlsx"]
    df = listing(spark, [(p, i, 1, T0, None, None) for i, p in enumerate(paths)] + [(paths[0], 99, 1, T0, None, None)])
    got = {r.object_name: r for r in landing_route(df).collect()}
    assert len(got) == len(paths)
    assert got["landing/rail/a.xlsx"].status == "ACCEPTED" and got["landing/rail/a.xlsx"].feed == "rail"
    for p in ("landing/rail/2025/a.xlsx", "landing/rail/a.XLSX", "landing/rail/a.csv", "other/rail/a.xlsx"):
        assert got[p].status == "SKIPPED" and got[p].feed is None
        assert got[p].reason == "Object path does not match landing feed file pattern: " + p
    assert got["landing/foo/a.xlsx"].reason == "Feed not in allowed list: foo"
    assert got["landing/foo/a.xlsx"].file_name == "a.xlsx"
    assert got["landing//a.xlsx"].reason == "Feed not in allowed list: "
    assert got["landing/road_uk/~$lock.xlsx"].status == "ACCEPTED"


def test_changed_files_window(spark):
    df = listing(spark, [
        ("landing/rail/a.xlsx", 1, 10, T0, None, "x"),
        ("landing/rail/a.xlsx", 1, 10, T0, None, "x"),                               # listed twice
        ("landing/rail/a.xlsx", 2, 10, T0 + timedelta(days=1), None, "y"),          # re-upload, never loaded
        ("landing/rail/b.xlsx", 3, 10, T0 + timedelta(seconds=30), None, "z"),      # loaded too late
        ("landing/rail/b.XLSX", 4, 10, T0, None, "z"),                              # not routed
    ])
    logs = spark.createDataFrame([
        ("rail", "landing/rail/a.xlsx", T0 + timedelta(minutes=2), 1, "{}"),
        ("rail", "landing/rail/b.xlsx", T0 + timedelta(seconds=30, minutes=10, microseconds=1), 1, "{}"),
    ], RAW_SCHEMA)
    got = sorted(r.generation for r in changed_files(df, logs).collect())
    assert got == [2, 3]


def test_duplicate_content(spark):
    df = listing(spark, [
        ("landing/road_uk/b.xlsx", 1, 10, T0 + timedelta(days=1), None, "same"),
        ("landing/road_uk/a_copy.xlsx", 2, 10, T0, None, "same"),
        ("landing/road_uk/a_copy.xlsx", 2, 10, T0, None, "same"),
        ("landing/road_uk/c.xlsx", 3, 10, T0, None, "other"),
        ("landing/road_uk/c.xlsx", 4, 10, T0, None, "other"),
        ("landing/road_uk/d.xlsx", 5, 10, T0, None, None),
    ])
    got = duplicate_content_files(df).collect()
    assert len(got) == 1
    assert (got[0].md5_hex, got[0].paths, got[0].first_path, got[0].first_uploaded_at) == \
        ("same", 2, "landing/road_uk/a_copy.xlsx", T0)
