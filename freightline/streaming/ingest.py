"""Ingest raw batches as a stream and keep every derived table current.

The raw logs are read with Structured Streaming. Each micro-batch is merged
into the per-file raw store (a file's latest load replaces its earlier rows)
and, optionally, every mart is rebuilt from the store. A late or corrected
file can move lane medians and old months, so marts are recomputed rather
than updated, and the stream keeps no aggregation state of its own.

Progress lives in the checkpoint folder. A micro-batch that is replayed
after a failure leaves the current rows as they were, because reading the
store keeps the latest batch of each file and drops copies; a restart
therefore neither loses nor repeats rows.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from freightline.plans.pipeline import Pipeline
from freightline.plans.refresh import full_refresh, published_counts
from freightline.plans.warehouse import FileSystem, Warehouse
from freightline.sources.feeds import FEEDS
from freightline.sources.raw import RawStore
from freightline.sources.tables import RAW_SCHEMA, conform_raw


def raw_stream(spark: SparkSession, sources: list[tuple[str, str]], files_per_trigger: int = 1000) -> DataFrame:
    """Raw log files as one stream of appended envelope rows.

    ``sources`` holds ``(folder, file pattern)`` pairs; each new matching
    Parquet file becomes input of a later micro-batch.
    """
    streams = [conform_raw(spark.readStream.schema(RAW_SCHEMA).option("maxFilesPerTrigger", files_per_trigger)
                           .option("pathGlobFilter", pattern).parquet(folder)) for folder, pattern in sources]
    return reduce(DataFrame.unionByName, streams)


@dataclass
class StreamingRefresh:
    """A raw store and warehouse kept current by a stream of raw batches."""

    spark: SparkSession
    warehouse: Warehouse
    registry: DataFrame
    capacity: DataFrame
    refresh: bool = True
    last_counts: dict[str, int] = field(default_factory=dict)

    @property
    def store(self) -> RawStore:
        return RawStore(self.spark, f"{self.warehouse.root}/raw")

    @property
    def checkpoint(self) -> str:
        return f"{self.warehouse.root}/_checkpoints/raw_ingest"

    def on_batch(self, batch: DataFrame, batch_id: int) -> None:
        touched = self.store.replace_files(batch)
        if touched and self.refresh:
            pipeline = Pipeline.from_log(self.store.log(), self.registry, self.capacity)
            self.last_counts = full_refresh(pipeline, self.warehouse)

    def counts(self) -> dict[str, int]:
        """Rows per derived table after the last refresh, in this run or an earlier one."""
        return self.last_counts or published_counts(self.warehouse)

    def run(self, stream: DataFrame) -> None:
        """Process everything available now, then stop; call again to resume."""
        query = (stream.writeStream.foreachBatch(self.on_batch)
                 .option("checkpointLocation", self.checkpoint)
                 .trigger(availableNow=True).start())
        query.awaitTermination()


def table_source(spark: SparkSession, folder: str, table: str) -> tuple[str, str]:
    """Where to stream a table from: its own folder of part files, or its single file among others."""
    path = f"{folder}/{table}.parquet"
    return (path, "*.parquet") if FileSystem(spark).is_folder(path) else (folder, f"{table}.parquet")


def log_sources(spark: SparkSession, folder: str) -> list[tuple[str, str]]:
    """The raw log of every feed in ``folder``, as stream sources."""
    return [table_source(spark, folder, spec.log_table) for spec in FEEDS.values()]
