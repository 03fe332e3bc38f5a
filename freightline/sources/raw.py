"""Raw tables: current rows, load reports and the per-file raw store.

A raw log holds every load of every landed file. A load (a batch) is the rows
sharing ``(source_file, ingested_at)``; only the latest batch of a path is
current. A few rows are delivered twice, identical in every column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from freightline.functions.columns import with_payload
from freightline.sources.tables import RAW_COLUMNS, RAW_SCHEMA

BATCH_KEYS = ["source_file", "ingested_at"]


def latest_batches(raw: DataFrame) -> DataFrame:
    """``(source_file, ingested_at)`` of the latest batch of each file.

    One row per file, computed with a map-side partial aggregate, so the
    shuffle carries one row per file and task rather than every raw row.
    """
    return raw.groupBy("source_file").agg(F.max("ingested_at").alias("ingested_at"))


def of_latest_batch(rows: DataFrame, raw: DataFrame) -> DataFrame:
    """Those of the ``rows`` that belong to the latest batch of their file in ``raw``.

    Rows are shuffled once, by file, and whatever is grouped by file afterwards finds
    them in place. The batches, a row for each file, are looked up in a hash table,
    so the rows are not sorted. An inner join stays where it is written, whereas a
    semi join would move below the extraction of payload fields and shuffle whole payloads.
    """
    latest = latest_batches(raw).withColumnRenamed("ingested_at", "_latest").hint("shuffle_hash")
    return rows.join(latest, "source_file").where(F.col("ingested_at") >= F.col("_latest")).select(*rows.columns)


def current_raw(raw: DataFrame) -> DataFrame:
    """Current raw rows: each file's latest batch, identical rows once."""
    return of_latest_batch(raw.select(*RAW_COLUMNS), raw).distinct()


ENVELOPE_KEYS = ["feed", "source_file", "ingested_at", "row_idx"]


def load_fields(raw: DataFrame, keys: list[str], prefix: str = "p_", extra: tuple[str, ...] = ()) -> DataFrame:
    """All given raw rows, once each, reduced to their envelope keys, ``extra`` columns and the payload fields ``keys``.

    The fields are extracted before copies are removed, so the shuffle that
    removes them carries only the envelope and the fields a query reads,
    never the whole payload text. Copies are identical in every column, so
    removing them after the extraction gives the same rows.
    """
    return _fields(raw, keys, prefix, extra).distinct()


def _fields(raw: DataFrame, keys: list[str], prefix: str, extra: tuple[str, ...] = ()) -> DataFrame:
    fields = with_payload(raw, keys, prefix=prefix) if keys else raw
    return fields.select(*ENVELOPE_KEYS, *extra, *[prefix + k for k in keys])


def current_fields(raw: DataFrame, keys: list[str], prefix: str = "p_") -> DataFrame:
    """Current raw rows, reduced as by ``load_fields``."""
    return of_latest_batch(_fields(raw, keys, prefix), raw).distinct()


def ingest_report(raw: DataFrame) -> DataFrame:
    """One row per load of a file: rows loaded and whether it is current.

    Only the envelope keys are read, so the payload column is never scanned.
    """
    batches = (raw.select("feed", "source_file", "ingested_at", "row_idx").distinct()
               .groupBy("feed", "source_file", "ingested_at")
               .agg(F.count(F.lit(1)).alias("rows_loaded")))
    latest = F.max("ingested_at").over(Window.partitionBy("source_file"))
    return batches.select(
        "feed", "source_file", "ingested_at",
        F.concat(F.lit("raw_"), F.col("feed")).alias("raw_table"),
        "rows_loaded",
        (F.col("ingested_at") == latest).alias("is_current"),
    )


class RawStore:
    """One raw dataset for all feeds, partitioned by feed and source file.

    Loading adds files and never rewrites any. A file's latest load replaces its
    earlier rows for every reader, because reads resolve the latest load; loads
    that were delivered in parts or twice are put together there too. So a load
    that is repeated after a failure changes nothing.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        # Feeds whose partitions this object wrote into a store it created itself.
        self._created_here = not self.exists()
        self._written_feeds: set[str] = set()

    def exists(self) -> bool:
        jvm = self.spark.sparkContext._jvm
        path = jvm.org.apache.hadoop.fs.Path(self.root)
        fs = path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        return fs.exists(path)

    def log(self) -> DataFrame:
        """Every stored row, superseded loads included."""
        if not self.exists():
            return self.spark.createDataFrame([], RAW_SCHEMA)
        return self.spark.read.schema(RAW_SCHEMA).parquet(self.root).select(*RAW_COLUMNS)

    def read(self) -> DataFrame:
        """Current rows of the store, in envelope order."""
        return current_raw(self.log())

    def replace_files(self, incoming: DataFrame) -> int:
        """Load raw batches: each file's latest batch replaces its earlier rows.

        The result does not depend on the order batches arrive in, and loading
        a batch twice changes nothing. A file with no incoming rows is not
        touched, so an empty re-drop keeps the previous rows. Returns the number
        of files that arrived. Payloads are shuffled once: rows are dealt out by
        file, and copies removed and files written from there.
        """
        return self._append(of_latest_batch(incoming.select(*RAW_COLUMNS), incoming), incoming)

    def add_loads(self, incoming: DataFrame) -> int:
        """Add every load of ``incoming``, older ones of a file too. Returns the number of files that arrived."""
        return self._append(incoming.select(*RAW_COLUMNS).repartition("source_file"), incoming)

    def _append(self, rows: DataFrame, incoming: DataFrame) -> int:
        """Write ``rows``, which are dealt out by file; their files are those of ``incoming``.

        Removing copies sorts the rows by envelope, the order they are written in.
        Payloads repeat the same keys in every row, which Zstandard stores in far less space than Spark's default codec.
        """
        arrived = {r.feed: r.files for r in incoming.dropna(subset=BATCH_KEYS).groupBy("feed")
                   .agg(F.count_distinct("source_file").alias("files")).collect()}
        if arrived:
            self._written_feeds.update(arrived)
            (rows.dropDuplicates(ENVELOPE_KEYS).sortWithinPartitions(*ENVELOPE_KEYS)
             .write.mode("append").option("compression", "zstd").partitionBy("feed", "source_file").parquet(self.root))
        return sum(arrived.values())

    def drop_feed(self, feed: str) -> None:
        """Remove every raw row of one feed by dropping its partition.

        Only a partition this object wrote, in a store it created in this
        run, is removed; anything else is refused rather than deleted.
        """
        if not (self._created_here and feed in self._written_feeds):
            if feed not in {r.feed for r in self.read().select("feed").distinct().collect()}:
                return
            raise PermissionError(f"feed partition {feed} of {self.root} was not written by this run")
        jvm = self.spark.sparkContext._jvm
        path = jvm.org.apache.hadoop.fs.Path(f"{self.root}/feed={feed}")
        fs = path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        if fs.exists(path):
            fs.delete(path, True)


def feed_summary_of_raw(current: DataFrame) -> DataFrame:
    """Per feed: current raw rows and distinct files."""
    return current.groupBy("feed").agg(
        F.count(F.lit(1)).alias("raw_rows"),
        F.count_distinct("source_file").alias("files"))
