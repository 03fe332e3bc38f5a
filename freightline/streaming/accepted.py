"""Load raw batches only once the landing routing has accepted their upload.

Notices of uploads and raw batches arrive as two streams, in any order. Each is
written to a queue as it comes: a micro-batch has a folder of its own, which a
replay overwrites. Then every waiting batch whose upload is known and accepted
moves on to the raw store. What is admitted follows from the queues and the store
alone, so a stop at any point loses nothing and repeats nothing.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from freightline.plans.pipeline import Pipeline
from freightline.plans.refresh import full_refresh
from freightline.plans.warehouse import Warehouse
from freightline.sources.landing import LOAD_WINDOW_SECONDS, route_columns
from freightline.sources.raw import BATCH_KEYS, RawStore
from freightline.sources.tables import RAW_COLUMNS, RAW_SCHEMA

NOTICES = "object_name string, uploaded_at timestamp"


def uploads_of_loads(loads: DataFrame, notices: DataFrame, window_seconds: int = LOAD_WINDOW_SECONDS) -> DataFrame:
    """Add to each load ``uploaded_at``, the latest upload of its path at most ``window_seconds`` before it, or NULL.

    Uploads and loads meet by path and time slot, so a path that is uploaded again and
    again doesn't pair all its uploads with all its loads.
    """
    slot = lambda time: F.floor(F.unix_seconds(time) / window_seconds)
    asked = loads.select(*BATCH_KEYS, F.explode(F.array(slot("ingested_at"), slot("ingested_at") - 1)).alias("slot"))
    known = notices.select(F.col("object_name").alias("source_file"), "uploaded_at", slot("uploaded_at").alias("slot")).distinct()
    in_time = (F.col("uploaded_at") <= F.col("ingested_at")) & (F.col("ingested_at") <= F.col("uploaded_at") + F.make_interval(secs=F.lit(window_seconds)))
    found = asked.join(known, ["source_file", "slot"]).where(in_time).groupBy(*BATCH_KEYS).agg(F.max("uploaded_at").alias("uploaded_at"))
    return loads.join(found, BATCH_KEYS, "left")


@dataclass
class AcceptedIngest:
    """A raw store that takes in accepted uploads only, and the tables derived from it."""

    spark: SparkSession
    warehouse: Warehouse
    registry: DataFrame
    capacity: DataFrame
    refresh: bool = True

    @property
    def store(self) -> RawStore:
        return RawStore(self.spark, f"{self.warehouse.root}/raw")

    def _queue(self, name: str, schema: str, columns: list[str]) -> DataFrame:
        folder = f"{self.warehouse.root}/queues/{name}"
        if not self.warehouse.fs.exists(folder):
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(folder).select(*columns)

    def _enqueue(self, name: str, stream: DataFrame) -> None:
        folder = f"{self.warehouse.root}/queues/{name}"
        query = (stream.writeStream.foreachBatch(lambda rows, batch: rows.write.mode("overwrite").parquet(f"{folder}/batch_id={batch}"))
                 .option("checkpointLocation", f"{self.warehouse.root}/_checkpoints/{name}").trigger(availableNow=True).start())
        query.awaitTermination()

    def loads(self) -> DataFrame:
        """Every load that arrived, with its rows and the upload it belongs to, if that is accepted and known by now."""
        rows = self._queue("loads", RAW_SCHEMA, RAW_COLUMNS)
        loads = rows.select("feed", *BATCH_KEYS, "row_idx").distinct().groupBy("feed", *BATCH_KEYS).agg(F.count(F.lit(1)).alias("rows_loaded"))
        return uploads_of_loads(loads, self._queue("notices", NOTICES, ["object_name", "uploaded_at"]))

    def run(self, notifications: DataFrame | None = None, raw: DataFrame | None = None) -> None:
        """Take in everything available on either stream, then stop; call again to resume."""
        if notifications is not None:
            accepted = notifications.select("object_name", "uploaded_at", *route_columns(F.col("object_name"))).where("status = 'ACCEPTED'")
            self._enqueue("notices", accepted.select("object_name", "uploaded_at"))
        if raw is not None:
            self._enqueue("loads", raw)
        held = self.store.log().select(*BATCH_KEYS).distinct()
        admitted = self.warehouse.store(self.loads().where("uploaded_at is not null").join(held, BATCH_KEYS, "left_anti").select(*BATCH_KEYS))
        if admitted.isEmpty():
            return
        self.store.add_loads(self._queue("loads", RAW_SCHEMA, RAW_COLUMNS).join(admitted, BATCH_KEYS, "left_semi"))
        if self.refresh:
            full_refresh(Pipeline.from_log(self.store.log(), self.registry, self.capacity), self.warehouse)

    def report(self) -> DataFrame:
        """One row per load: its upload, and whether it is current, replaced by a later one, or held back."""
        admitted = F.col("uploaded_at").isNotNull()
        latest = F.max(F.when(admitted, F.col("ingested_at"))).over(Window.partitionBy("source_file"))
        status = F.when(~admitted, "HELD").when(F.col("ingested_at") == latest, "CURRENT").otherwise("REPLACED")
        return self.loads().select(*BATCH_KEYS, "feed", "rows_loaded", "uploaded_at", status.alias("status"))
