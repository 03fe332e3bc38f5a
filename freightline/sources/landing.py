"""The landing area: routing object paths to feeds and finding what to load.

A feed workbook lands at exactly ``landing/<feed>/<name>.xlsx``. Anything
else is skipped with a reason, the shape being checked before the feed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from freightline.sources.feeds import ALLOWED_FEEDS

BAD_SHAPE = "Object path does not match landing feed file pattern: "
BAD_FEED = "Feed not in allowed list: "
# A load that starts this long after an upload still counts as loading it.
LOAD_WINDOW_SECONDS = 600


def route_columns(path: Column, allowed: tuple[str, ...] = ALLOWED_FEEDS) -> list[Column]:
    """``feed, file_name, status, reason`` of an object path."""
    parts = F.split(path, "/", -1)
    good_shape = ((F.size(parts) == 3) & (F.get(parts, 0) == "landing")
                  & F.get(parts, 2).endswith(".xlsx"))
    feed = F.get(parts, 1)
    allowed_feed = feed.isin(*allowed)
    status = F.when(good_shape & allowed_feed, "ACCEPTED").otherwise("SKIPPED")
    reason = (F.when(~good_shape, F.concat(F.lit(BAD_SHAPE), path))
              .when(~allowed_feed, F.concat(F.lit(BAD_FEED), feed)))
    return [F.when(good_shape, feed).alias("feed"), F.when(good_shape, F.get(parts, 2)).alias("file_name"),
            status.alias("status"), reason.alias("reason")]


def landing_route(listing: DataFrame, allowed: tuple[str, ...] = ALLOWED_FEEDS) -> DataFrame:
    """One routing decision per distinct object path."""
    paths = listing.select("object_name").distinct()
    return paths.select("object_name", *route_columns(F.col("object_name"), allowed))


def accepted_versions(listing: DataFrame) -> DataFrame:
    """Distinct object versions whose path routes to a feed."""
    versions = listing.dropDuplicates(["generation"])
    routed = versions.select("*", *route_columns(F.col("object_name")))
    return routed.where(F.col("status") == "ACCEPTED")


def changed_files(listing: DataFrame, raw_logs: DataFrame,
                  window_seconds: int = LOAD_WINDOW_SECONDS) -> DataFrame:
    """Accepted object versions with no load within the window after their upload.

    The match is a band join: each load is keyed by the time buckets it can
    satisfy, so the equi-join on (path, bucket) only pairs a load with the
    uploads of the same few minutes, never with every version of its path.
    """
    versions = accepted_versions(listing).withColumn(
        "bucket", F.floor(F.unix_seconds("uploaded_at") / window_seconds))
    loads = raw_logs.select(F.col("source_file").alias("object_name"), "ingested_at").distinct()
    t = F.floor(F.unix_seconds("ingested_at") / window_seconds)
    loads = loads.withColumn("bucket", F.explode(F.array(t, t - 1)))
    versions_aliased = versions.alias("v")
    matched = (F.col("v.object_name") == F.col("l.object_name")) & (F.col("v.bucket") == F.col("l.bucket")) \
        & (F.col("l.ingested_at") >= F.col("v.uploaded_at")) \
        & (F.col("l.ingested_at") <= F.col("v.uploaded_at") + F.make_interval(secs=F.lit(window_seconds)))
    return versions_aliased.join(loads.alias("l"), matched, "left_anti").select(
        "object_name", "feed", "generation", "uploaded_at", "size_bytes")


def duplicate_content_files(listing: DataFrame) -> DataFrame:
    """Content digests landed under two or more paths, which would count twice."""
    versions = listing.dropDuplicates(["generation"]).where(F.col("md5_hex").isNotNull())
    per_path = versions.groupBy("md5_hex", "object_name").agg(F.min("uploaded_at").alias("first_at"))
    return (per_path.groupBy("md5_hex").agg(
        F.count(F.lit(1)).alias("paths"), F.min("object_name").alias("first_path"),
        F.min("first_at").alias("first_uploaded_at"))
        .where(F.col("paths") >= 2))
