"""A raw store with a history: which load of each file every snapshot held, and its control totals.

A snapshot is the state after the loads of one moment: every file loaded so far,
at its latest load. A load is held from its own time until the next load of its
file, so one interval a load records all snapshots. Compaction writes the current
loads to a new version, switches readers to it, and only then deletes the old
one. If it stops midway, readers still find one whole version.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from freightline.functions.columns import SUM_NUM
from freightline.operators.quality import CONTROL_KEYS, control_values
from freightline.operators.restatements import load_order
from freightline.plans.warehouse import Warehouse
from freightline.sources.feeds import FEEDS
from freightline.sources.raw import BATCH_KEYS, ENVELOPE_KEYS, load_fields
from freightline.sources.tables import RAW_COLUMNS

FIGURES = ["files", "raw_rows", "cost", "costs", "tonnes", "weights"]


def snapshot_totals(raw: DataFrame) -> DataFrame:
    """Files, rows and control totals of each feed after every load time.

    Each load adds its figures and takes away those of the load it replaces, so
    payloads are read once however many snapshots there are.
    """
    cost, tonnes = control_values()
    figures = load_fields(raw, CONTROL_KEYS).groupBy("feed", *BATCH_KEYS).agg(
        F.lit(1).alias("files"), F.count(F.lit(1)).alias("raw_rows"), F.sum(cost).alias("cost"), F.count(cost).alias("costs"),
        F.sum(tonnes).alias("tonnes"), F.count(tonnes).alias("weights"))
    entries = figures.join(load_order(raw).select(*BATCH_KEYS, "next_at"), BATCH_KEYS).select(
        "feed", *FIGURES, F.explode(F.array(F.struct(F.col("ingested_at").alias("at"), F.lit(1).alias("sign")),
                                            F.struct(F.col("next_at").alias("at"), F.lit(-1).alias("sign")))).alias("entry"))
    signed = lambda c: F.sum(F.when(F.col("entry.sign") > 0, F.col(c)).otherwise(-F.col(c))).alias(c)
    changes = entries.where("entry.at is not null").groupBy("feed", F.col("entry.at").alias("snapshot_at")).agg(*map(signed, FIGURES))
    times = raw.select(F.col("ingested_at").alias("snapshot_at")).distinct()
    feeds = times.select("snapshot_at", F.explode(F.array(*map(F.lit, FEEDS))).alias("feed"))
    # One row a feed and load time, never a raw row.
    so_far = Window.partitionBy("feed").orderBy("snapshot_at").rowsBetween(Window.unboundedPreceding, 0)
    held = feeds.join(changes, ["feed", "snapshot_at"], "left").select("snapshot_at", "feed", *[F.sum(c).over(so_far).alias(c) for c in FIGURES])
    return held.where("raw_rows > 0").select(
        "snapshot_at", "feed", "files", "raw_rows", F.when(F.col("costs") > 0, F.col("cost")).cast(SUM_NUM).alias("source_cost_gbp"),
        F.when(F.col("weights") > 0, F.col("tonnes")).cast(SUM_NUM).alias("source_tonnes"))


class SnapshotStore:
    """Raw rows of all loads with the time each load was replaced, as a table of a warehouse."""

    def __init__(self, warehouse: Warehouse):
        self.warehouse = warehouse
        self._written: list[str] = []  # versions of the rows that this object wrote

    def _publish(self, rows: DataFrame, **more: DataFrame) -> None:
        version, folders = self.warehouse.new_version(), {}
        for name, table in {"raw": rows, **more}.items():
            folders[name], _ = self.warehouse.write(table, name, version)
        self.warehouse.switch(folders)
        self._written.append(folders["raw"])

    def load(self, raw: DataFrame) -> None:
        """Store every load, and the snapshots that they make."""
        replaced = load_order(raw).select(*BATCH_KEYS, F.col("next_at").alias("replaced_at"))
        rows = raw.select(*RAW_COLUMNS).dropDuplicates(ENVELOPE_KEYS).join(replaced, BATCH_KEYS)
        self._publish(rows, snapshots=snapshot_totals(raw), loads=replaced)

    def read(self, at=None) -> DataFrame:
        """Current rows, or those that the snapshot of a time held, as long as they are not compacted away."""
        rows = self.warehouse.read("raw")
        current = F.col("replaced_at").isNull() if at is None else \
            (F.col("ingested_at") <= F.lit(at)) & (F.col("replaced_at").isNull() | (F.col("replaced_at") > F.lit(at)))
        return rows.where(current).select(*RAW_COLUMNS)

    def compact(self) -> None:
        """Keep the current loads only. Versions that an earlier run wrote are left where they are."""
        old = list(self._written)
        self._publish(self.warehouse.read("raw").where("replaced_at is null"))
        for folder in old:
            self.warehouse.fs.delete(folder)
            self._written.remove(folder)
