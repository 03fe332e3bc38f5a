"""Route landing notifications as they arrive, once per object path.

Notifications can repeat. The stream drops repeats of an object path with
keyed state (one entry per path ever seen), routes each new path, and writes
every micro-batch to its own folder keyed by batch id, overwriting it on a
replay, so output is exactly once across failures and restarts. Accepted
objects are also listed in a second table. ``freightline.streaming.accepted``
loads the rows of accepted uploads only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from freightline.sources.landing import route_columns

LANDING_SCHEMA = ("object_name string, generation bigint, size_bytes bigint, uploaded_at timestamp, "
                  "content_type string, md5_hex string")
ROUTE_COLUMNS = ["object_name", "feed", "file_name", "status", "reason"]


class LandingRouter:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    @property
    def routes_path(self) -> str:
        return f"{self.root}/routes"

    @property
    def accepted_path(self) -> str:
        return f"{self.root}/accepted"

    def _write(self, batch: DataFrame, batch_id: int) -> None:
        routed = batch.select(*ROUTE_COLUMNS, "generation", "uploaded_at").persist()
        routed.select(*ROUTE_COLUMNS).write.mode("overwrite").parquet(f"{self.routes_path}/batch_id={batch_id}")
        (routed.where(F.col("status") == "ACCEPTED").select("object_name", "feed", "generation", "uploaded_at")
         .write.mode("overwrite").parquet(f"{self.accepted_path}/batch_id={batch_id}"))
        routed.unpersist()

    def run(self, notifications: DataFrame) -> None:
        """Route everything available now, then stop; call again to resume."""
        routed = (notifications.dropDuplicates(["object_name"])
                  .select("*", *route_columns(F.col("object_name"))))
        query = (routed.writeStream.foreachBatch(self._write)
                 .option("checkpointLocation", f"{self.root}/_checkpoints/landing_route")
                 .trigger(availableNow=True).start())
        query.awaitTermination()

    def routes(self) -> DataFrame:
        schema = "object_name string, feed string, file_name string, status string, reason string, batch_id bigint"
        return self.spark.read.schema(schema).parquet(self.routes_path).select(*ROUTE_COLUMNS)


def notification_stream(spark: SparkSession, folder: str, pattern: str = "*.parquet",
                        files_per_trigger: int = 1000) -> DataFrame:
    """Landing notifications: the Parquet files in ``folder`` matching ``pattern``, as a stream."""
    return (spark.readStream.schema(LANDING_SCHEMA).option("maxFilesPerTrigger", files_per_trigger)
            .option("pathGlobFilter", pattern).parquet(folder))
