"""Publishing tables: Parquet under a warehouse root, switched as one version.

Parquet has no multi-table commit, so a refresh writes every table into a
fresh version folder and only then adds a small catalog file naming the new
folders. Readers resolve tables through the newest catalog file, so they see
either the old set or the new set, never a mix. Nothing is deleted: old
versions and catalog files stay until someone removes them.
"""

from __future__ import annotations

import hashlib
import json
import uuid
from datetime import datetime, timezone

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from freightline.session import checkpoint_root


class FileSystem:
    """The Hadoop file system behind a path, reached through the session."""

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self._jvm = spark.sparkContext._jvm
        self._conf = spark.sparkContext._jsc.hadoopConfiguration()

    def _fs(self, path: str):
        p = self._jvm.org.apache.hadoop.fs.Path(path)
        return p, p.getFileSystem(self._conf)

    def exists(self, path: str) -> bool:
        p, fs = self._fs(path)
        return fs.exists(p)

    def is_folder(self, path: str) -> bool:
        p, fs = self._fs(path)
        return fs.exists(p) and fs.getFileStatus(p).isDirectory()

    def delete(self, folder: str) -> None:
        """Delete a folder; callers pass only those they wrote themselves."""
        p, fs = self._fs(folder)
        fs.delete(p, True)

    def write_text(self, path: str, text: str) -> None:
        """Write a new small text file; it appears under its name only when complete."""
        tmp = f"{path}.{uuid.uuid4().hex}.tmp"
        p_tmp, fs = self._fs(tmp)
        out = fs.create(p_tmp, False)
        out.write(bytearray(text.encode("utf-8")))
        out.close()
        p, _ = self._fs(path)
        if not fs.rename(p_tmp, p):
            raise OSError(f"could not publish {path}")

    def list_names(self, folder: str) -> list[str]:
        p, fs = self._fs(folder)
        if not fs.exists(p):
            return []
        return [status.getPath().getName() for status in fs.listStatus(p)]

    def read_text(self, path: str) -> str:
        p, fs = self._fs(path)
        stream = fs.open(p)
        reader = self._jvm.java.io.BufferedReader(self._jvm.java.io.InputStreamReader(stream, "UTF-8"))
        lines = []
        line = reader.readLine()
        while line is not None:
            lines.append(line)
            line = reader.readLine()
        reader.close()
        return "\n".join(lines)


class Warehouse:
    """Versioned Parquet tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.fs = FileSystem(spark)

    @classmethod
    def in_checkpoint_folder(cls, spark: SparkSession, name: str | None = None) -> "Warehouse":
        """A warehouse in the shared folder the session names for checkpoints."""
        run = name or f"run-{datetime.now(timezone.utc):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
        return cls(spark, f"{checkpoint_root(spark)}/freightline/{run}")

    @classmethod
    def for_job(cls, spark: SparkSession, job: str, folder: str) -> "Warehouse":
        """The lasting place of what a job publishes from one input folder.

        Every run of the job over that folder publishes here, so readers find the
        latest version and streams resume. Jobs and data sets never mix.
        """
        source = hashlib.sha256(folder.rstrip("/").encode()).hexdigest()[:16]
        return cls(spark, f"{checkpoint_root(spark)}/freightline/{job}/{source}")

    @property
    def catalog_folder(self) -> str:
        return f"{self.root}/_catalog"

    def catalog(self) -> dict[str, str]:
        """Table name to the folder of its current version, from the newest catalog file."""
        names = sorted(n for n in self.fs.list_names(self.catalog_folder) if n.endswith(".json"))
        if not names:
            return {}
        return json.loads(self.fs.read_text(f"{self.catalog_folder}/{names[-1]}") or "{}")

    def new_version(self) -> str:
        return f"v-{datetime.now(timezone.utc):%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}"

    def path(self, table: str) -> str:
        found = self.catalog().get(table)
        if found is None:
            raise FileNotFoundError(f"table {table} is not published under {self.root}")
        return found

    def write(self, df: DataFrame, table: str, version: str, partition_by: list[str] | None = None,
              sort_by: list[str] | None = None, in_place: bool = False) -> tuple[str, int]:
        """Write one table into a version folder; returns its folder and the rows written.

        The row count is observed while writing, so the table is not scanned
        again. Rows are clustered by partition and sort keys so Parquet
        min/max statistics can skip row groups. ``in_place`` says that they come from
        a table with the same partitions, so they lie together already and are not shuffled.
        """
        folder = f"{self.root}/versions/{version}/{table}"
        out = df
        if partition_by and not in_place:
            # Rebalance by the partition columns: AQE splits a hot month over
            # several tasks and merges small ones, without a sampling pass.
            out = out.hint("rebalance", *partition_by)
        obs = Observation(f"rows_{table}_{uuid.uuid4().hex[:6]}")
        out = out.observe(obs, F.count(F.lit(1)).alias("rows"))
        if sort_by or partition_by:
            out = out.sortWithinPartitions(*((partition_by or []) + (sort_by or [])))
        writer = out.write.mode("overwrite").option("compression", "zstd")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(folder)
        return folder, int(obs.get["rows"])

    def switch(self, folders: dict[str, str]) -> None:
        """Point readers at new table folders in one step; the last step of a refresh."""
        catalog = self.catalog()
        catalog.update(folders)
        self.fs.write_text(f"{self.catalog_folder}/{self.new_version()}.json", json.dumps(catalog, sort_keys=True))

    def publish_all(self, tables: dict[str, tuple]) -> dict[str, int]:
        """Write several tables into one new version, then switch readers to all of them.

        ``tables`` maps a name to ``(df, partition_by, sort_by)``. Returns rows
        written per table.
        """
        version = self.new_version()
        folders, counts = {}, {}
        for name, (df, partition_by, sort_by) in tables.items():
            folders[name], counts[name] = self.write(df, name, version, partition_by, sort_by)
        self.switch(folders)
        return counts

    def publish(self, df: DataFrame, table: str, partition_by: list[str] | None = None,
                sort_by: list[str] | None = None) -> DataFrame:
        """Write one table as a new version, replacing the previous one, and read it back."""
        self.publish_all({table: (df, partition_by, sort_by)})
        return self.read(table, df.columns, df.schema)

    def store(self, df: DataFrame) -> DataFrame:
        """Write an intermediate table under a name of its own and read it back, so that it is computed once."""
        folder = f"{self.root}/stages/{uuid.uuid4().hex}"
        df.write.parquet(folder)
        return self.read_folder(folder, df.columns, df.schema)

    def register_views(self, prefix: str = "") -> list[str]:
        """Expose every current table as a temporary view, for ``spark.sql``."""
        names = []
        for table, folder in sorted(self.catalog().items()):
            self.spark.read.parquet(folder).createOrReplaceTempView(prefix + table)
            names.append(prefix + table)
        return names

    def read_folder(self, folder: str, columns: list[str], schema) -> DataFrame:
        return self.spark.read.schema(schema).parquet(folder).select(*columns)

    def read_together(self, *tables: str) -> list[DataFrame]:
        """Several tables as one refresh left them: all folders come from one catalog file."""
        catalog = self.catalog()
        return [self.spark.read.parquet(catalog[table]) for table in tables]

    def read(self, table: str, columns: list[str] | None = None, schema=None) -> DataFrame:
        reader = self.spark.read
        if schema is not None:
            reader = reader.schema(schema)
        df = reader.parquet(self.path(table))
        return df.select(*columns) if columns else df
