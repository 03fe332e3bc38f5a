"""Intermediate tables and binary files in the folder all executors share.

Intermediate results are written as Parquet tables under the session's
checkpoint folder and read back, which cuts their lineage: a lost executor
costs at most the tasks that were running on it. Tasks that write binary files
give every attempt a file name of its own and return that name as a row, so a
repeated task never overwrites a file somebody reads.
"""

from __future__ import annotations

import uuid

from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession

from freightline.session import checkpoint_root


def new_folder(spark: SparkSession, name: str) -> str:
    """Address of a new folder in the shared folder; nothing else writes there."""
    return f"{checkpoint_root(spark)}/corpus/{name}-{uuid.uuid4().hex}"


def materialise(df: DataFrame, name: str) -> DataFrame:
    """Compute ``df`` once, as a Parquet table in the shared folder, and read it back."""
    folder = new_folder(df.sparkSession, name)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def open_output(folder: str, suffix: str):
    """In a task: a new file of its own in ``folder``. Returns its address and the open stream."""
    address = f"{folder}/{uuid.uuid4().hex}{suffix}"
    store, path = fs.FileSystem.from_uri(address)
    store.create_dir(path.rpartition("/")[0], recursive=True)
    return address, store.open_output_stream(path, compression=None)


def open_input(address: str):
    """In a task: a seekable stream over a file."""
    store, path = fs.FileSystem.from_uri(address)
    return store.open_input_file(path)
