"""The normalisation and mart pipeline as one lazily built plan.

A ``Pipeline`` holds the current raw rows of each feed and the two
dimensions; each property builds (once) the DataFrame of one stage. Nothing
runs until a result is written or collected, so Catalyst sees the whole plan
and prunes the payload keys and columns no stage reads.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import cached_property, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from freightline.operators import anomalies as A
from freightline.operators import marts, normalise, quality
from freightline.operators.dimensions import assumptions
from freightline.sources.feeds import FEEDS
from freightline.sources.raw import BATCH_KEYS, current_fields, current_raw, load_fields
from freightline.sources.tables import read_capacity, read_feed_registry, read_raw_log


@dataclass
class Pipeline:
    current_by_feed: dict[str, DataFrame]
    registry: DataFrame
    capacity: DataFrame
    run_time: Column = field(default_factory=F.current_timestamp)
    null_as_missing: bool = False
    # Raw logs (every load of every file) when the pipeline starts from them;
    # stages then take only the payload fields they read from each log.
    logs_by_feed: dict[str, DataFrame] | None = None

    @classmethod
    def from_folder(cls, spark: SparkSession, folder: str) -> "Pipeline":
        """Pipeline over the raw logs and dimensions stored in ``folder``."""
        logs = {f: read_raw_log(spark, folder, f) for f in FEEDS}
        return cls._from_logs(logs, read_feed_registry(spark, folder), read_capacity(spark, folder))

    @classmethod
    def from_log(cls, log: DataFrame, registry: DataFrame, capacity: DataFrame) -> "Pipeline":
        """Pipeline over one log of all feeds, such as that of a raw store."""
        return cls._from_logs({f: log.where(F.col("feed") == f) for f in FEEDS}, registry, capacity)

    @classmethod
    def _from_logs(cls, logs: dict[str, DataFrame], registry: DataFrame, capacity: DataFrame) -> "Pipeline":
        return cls({f: current_raw(log) for f, log in logs.items()}, registry, capacity, logs_by_feed=logs)

    def fields(self, feed: str, keys: list[str]) -> DataFrame:
        """Current rows of one feed with the payload fields ``keys`` as ``p_`` columns."""
        if self.logs_by_feed is not None:
            return current_fields(self.logs_by_feed[feed], keys)
        return self.current_by_feed[feed]

    @classmethod
    def from_current(cls, current: DataFrame, registry: DataFrame, capacity: DataFrame,
                     run_time: Column | None = None) -> "Pipeline":
        """Pipeline over already-current raw rows of all feeds."""
        by_feed = {f: current.where(F.col("feed") == f) for f in FEEDS}
        return cls(by_feed, registry, capacity, run_time if run_time is not None else F.current_timestamp())

    def movements_of_loads(self, loads: DataFrame | None = None, keep: tuple[str, ...] = ("ingested_at",)) -> DataFrame:
        """The movements that each load of a file makes on its own, with the columns ``keep`` of ``loads``.

        ``loads`` lists (source_file, ingested_at) to take; by default all of the raw logs.
        """
        def rows(feed: str, keys: list[str]) -> DataFrame:
            log, extra = self.logs_by_feed[feed], tuple(c for c in keep if c != "ingested_at")
            if loads is not None:
                log = log.join(loads.select(*BATCH_KEYS, *extra), BATCH_KEYS)
            return load_fields(log, keys, extra=extra)

        rail = normalise.normalise_rail(rows("rail", normalise.RAIL_KEYS), keep)
        uk = normalise.normalise_road_uk(rows("road_uk", normalise.UK_KEYS), keep)
        eu = normalise.normalise_road_eu(normalise.eu_charge_lines(rows("road_eu", normalise.EU_KEYS), keep), keep)
        return marts.movements(normalise.shipments(rail, uk, eu, self.capacity, self.registry, keep), self.null_as_missing)

    @cached_property
    def current(self) -> DataFrame:
        return reduce(DataFrame.unionByName, self.current_by_feed.values())

    @cached_property
    def raw_keys(self) -> DataFrame:
        """Envelope keys of every raw row of the logs, replaced loads included."""
        return reduce(DataFrame.unionByName, [log.select("feed", *BATCH_KEYS, "row_idx") for log in self.logs_by_feed.values()])

    @cached_property
    def row_keys(self) -> DataFrame:
        """Envelope keys of every current raw row, without the payload."""
        frames = [self.fields(f, []).select("feed", "source_file", "ingested_at", "row_idx") for f in FEEDS]
        return reduce(DataFrame.unionByName, frames)

    @cached_property
    def rail(self) -> DataFrame:
        return normalise.normalise_rail(self.fields("rail", normalise.RAIL_KEYS))

    @cached_property
    def road_uk(self) -> DataFrame:
        return normalise.normalise_road_uk(self.fields("road_uk", normalise.UK_KEYS))

    @cached_property
    def eu_lines(self) -> DataFrame:
        return normalise.eu_charge_lines(self.fields("road_eu", normalise.EU_KEYS))

    @cached_property
    def road_eu(self) -> DataFrame:
        return normalise.normalise_road_eu(self.eu_lines)

    @cached_property
    def shipments(self) -> DataFrame:
        return normalise.shipments(self.rail, self.road_uk, self.road_eu, self.capacity, self.registry)

    @cached_property
    def movements(self) -> DataFrame:
        return marts.movements(self.shipments, self.null_as_missing)

    @cached_property
    def lane_median(self) -> DataFrame:
        return A.lane_median(self.movements)

    @cached_property
    def anomalies(self) -> DataFrame:
        return A.anomalies(self.movements, self.lane_median, self.run_time)

    @cached_property
    def control_totals(self) -> DataFrame:
        frames = [self.fields(f, quality.CONTROL_KEYS) for f in FEEDS]
        return quality.control_totals(reduce(DataFrame.unionByName, frames))

    @cached_property
    def computed_totals(self) -> DataFrame:
        return quality.computed_totals(self.movements)

    @cached_property
    def reconciliation(self) -> DataFrame:
        return quality.reconciliation(self.control_totals, self.computed_totals, self.run_time)

    @cached_property
    def dq_flags(self) -> DataFrame:
        return quality.dq_flags(self.movements)

    @cached_property
    def assumptions(self) -> DataFrame:
        return assumptions(self.capacity, self.registry)

    def with_movements(self, movements_df: DataFrame) -> "Pipeline":
        """Same pipeline, with the fact table replaced (e.g. by its published copy)."""
        other = Pipeline(self.current_by_feed, self.registry, self.capacity, self.run_time, self.null_as_missing,
                         self.logs_by_feed)
        other.__dict__["movements"] = movements_df
        return other
