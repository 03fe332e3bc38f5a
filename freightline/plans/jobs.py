"""Runnable jobs: each takes a session and the folder holding the input tables.

The folder holds the raw logs (``rail_raw``, ``road_uk_raw``, ``road_eu_raw``),
the landing listing (``landing_objects``) and the dimensions
(``feed_registry``, ``capacity_assumptions``) as Parquet. Jobs that publish a
table write it under the session's shared checkpoint folder and return the
published copy.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from freightline.operators import anomalies as A
from freightline.operators import charges, marts, normalise, quality, reports, restatements, spend
from freightline.operators.dimensions import seed_dimensions as seed_dims
from freightline.plans.incremental import batches_until, refresh_changed
from freightline.plans.pipeline import Pipeline
from freightline.plans.refresh import LAYOUT, full_refresh, refresh_report
from freightline.plans.report_pack import write_reports
from freightline.plans.snapshots import SnapshotStore
from freightline.plans.warehouse import Warehouse
from freightline.session import prepare
from freightline.sources import landing
from freightline.streaming.accepted import AcceptedIngest
from freightline.streaming.ingest import StreamingRefresh, log_sources, table_source, raw_stream
from freightline.streaming.landing import LandingRouter, notification_stream
from freightline.sources.raw import RawStore, current_fields, feed_summary_of_raw, ingest_report
from freightline.sources.tables import (
    read_capacity, read_feed_registry, read_landing, read_raw_log, read_raw_logs)

RAIL_COLUMNS = ["source_file", "first_row_idx", "movement_date", "origin", "destination", "commodity",
                "tonnes", "cost_gbp", "freight_gbp", "fuel_gbp", "cancellation_gbp", "wagons"]
UK_COLUMNS = ["source_file", "first_row_idx", "movement_date", "origin", "destination", "equipment_type",
              "carrier", "customer", "region", "tonnes", "cost_gbp", "distance_miles", "include_flag"]
EU_COLUMNS = ["source_file", "first_row_idx", "lines", "movement_date", "origin", "destination",
              "origin_country", "dest_country", "equipment_type", "carrier", "customer", "tonnes",
              "cost_gbp", "freight_gbp", "fuel_gbp", "distance_miles"]


def _pipeline(spark: SparkSession, folder: str) -> Pipeline:
    prepare(spark)
    return Pipeline.from_folder(spark, folder)


def _staged(spark: SparkSession, folder: str) -> Pipeline:
    """The pipeline with its fact table written once; medians and rules read it several times."""
    p = _pipeline(spark, folder)
    return p.with_movements(Warehouse.in_checkpoint_folder(spark).store(p.movements))


def _current_feed(spark: SparkSession, folder: str, feed: str, keys: list[str]) -> DataFrame:
    """Current rows of one feed's log, reduced to the payload fields ``keys``."""
    prepare(spark)
    return current_fields(read_raw_log(spark, folder, feed), keys)


def _publish(spark: SparkSession, folder: str, name: str, df: DataFrame) -> DataFrame:
    """Replace the published version of a table for this input folder, and read it back."""
    partition_by, sort_by = LAYOUT.get(name, (None, None))
    return Warehouse.for_job(spark, name, folder).publish(df, name, partition_by, sort_by)


# ------------------------------------------------------------ normalisation

def normalise_rail_job(spark, folder):
    return _pipeline(spark, folder).rail.select(*RAIL_COLUMNS)


def normalise_road_uk_job(spark, folder):
    return _pipeline(spark, folder).road_uk.select(*UK_COLUMNS)


def eu_charge_lines_job(spark, folder):
    return _pipeline(spark, folder).eu_lines


def normalise_road_eu_job(spark, folder):
    return _pipeline(spark, folder).road_eu.select(*EU_COLUMNS)


def movement_ids_job(spark, folder):
    p = _pipeline(spark, folder)
    return normalise.movement_id_table(p.rail, p.road_uk, p.road_eu)


def capacity_lookup_job(spark, folder):
    p = _pipeline(spark, folder)
    return normalise.capacity_table(p.rail, p.road_uk, p.road_eu, p.capacity)


def shipments_job(spark, folder):
    return _publish(spark, folder, "shipments", _pipeline(spark, folder).shipments)


def movements_job(spark, folder):
    return _publish(spark, folder, "movements", _pipeline(spark, folder).movements)


def seed_dimensions_job(spark, folder):
    """Publish both dimensions (replacing earlier copies) and return capacity with feed fields."""
    prepare(spark)
    wh = Warehouse.for_job(spark, "seed_dimensions", folder)
    registry, capacity = read_feed_registry(spark, folder), read_capacity(spark, folder)
    wh.publish_all({"dim_feed": (registry, None, None), "dim_capacity": (capacity, None, None)})
    return seed_dims(wh.read("dim_feed"), wh.read("dim_capacity"))


# ------------------------------------------------------------ marts

def lane_monthly_job(spark, folder):
    return _publish(spark, folder, "lane_monthly", marts.lane_monthly(_pipeline(spark, folder).movements))


def carrier_monthly_job(spark, folder):
    return _publish(spark, folder, "carrier_monthly", marts.carrier_monthly(_pipeline(spark, folder).movements))


def kpi_monthly_job(spark, folder):
    return _publish(spark, folder, "kpi_monthly", marts.kpi_monthly(_pipeline(spark, folder).movements))


def lane_median_job(spark, folder):
    return _staged(spark, folder).lane_median


def lane_median_approx_job(spark, folder):
    return A.lane_median_approx(_pipeline(spark, folder).movements)


def anomalies_job(spark, folder):
    return _publish(spark, folder, "anomalies", _staged(spark, folder).anomalies)


def _rule(spark, folder, rule_id, columns):
    needs_medians = rule_id == "R1_COST_PER_TONNE_SPIKE"
    p = _staged(spark, folder) if needs_medians else _pipeline(spark, folder)
    medians = p.lane_median if needs_medians else None
    return A.rule_view(A.anomalies(p.movements, medians, rules=(rule_id,)), rule_id, columns)


_RULE_KEYS = ["rule_id", "feed", "source_file", "first_row_idx"]


def anomaly_cost_spike_job(spark, folder):
    return _rule(spark, folder, "R1_COST_PER_TONNE_SPIKE",
                 _RULE_KEYS + ["lane", "cost_per_tonne", "baseline", "deviation", "impact_score"])


def anomaly_no_tonnage_job(spark, folder):
    return _rule(spark, folder, "R2_COST_NO_TONNAGE", _RULE_KEYS + ["tonnes", "cost_gbp", "impact_score"])


def anomaly_credit_job(spark, folder):
    p = _pipeline(spark, folder)
    hits = A.rule_hits(p.movements, None, rules=("R3_CREDIT_OR_CANCELLATION",))
    return hits.select(*_RULE_KEYS, "cost_gbp", "cancellation_gbp",
                       A.impact(F.col("cost_gbp"), F.col("deviation")).alias("impact_score"))


def anomaly_under_utilised_job(spark, folder):
    return _rule(spark, folder, "R4_UNDER_UTILISED",
                 _RULE_KEYS + ["utilisation_pct", "baseline", "deviation", "impact_score"])


def anomaly_over_capacity_job(spark, folder):
    return _rule(spark, folder, "R5_UTILISATION_OVER_100",
                 _RULE_KEYS + ["utilisation_pct", "baseline", "deviation", "impact_score"])


# ------------------------------------------------------------ quality

def control_totals_job(spark, folder):
    return _pipeline(spark, folder).control_totals


def computed_totals_job(spark, folder):
    return _pipeline(spark, folder).computed_totals


def reconciliation_job(spark, folder):
    return _publish(spark, folder, "reconciliation", _pipeline(spark, folder).reconciliation)


def dq_flags_job(spark, folder):
    return _publish(spark, folder, "dq_flags", _pipeline(spark, folder).dq_flags)


def assumptions_job(spark, folder):
    return _publish(spark, folder, "assumptions", _pipeline(spark, folder).assumptions)


def rail_component_check_job(spark, folder):
    return quality.rail_component_check(_current_feed(spark, folder, "rail", quality.RAIL_CHARGE_KEYS))


def lineage_drillback_job(spark, folder):
    p = _pipeline(spark, folder)
    return quality.lineage_drillback(p.current_by_feed, p.road_eu)


def quarantine_report_job(spark, folder, threshold: float = 0.01):
    """Per-file loss report; the report and the units to review are published for review.

    Both tables come from one evaluation of the units, held in memory while
    the two writes run.
    """
    p = _pipeline(spark, folder)
    units = quality.source_units(p.rail, p.road_uk, p.road_eu, p.capacity).persist()
    report = quality.quarantine_report(p.row_keys, units, threshold)
    dropped = units.where(F.col("problem").isNotNull()).select("feed", "source_file", "first_row_idx", "problem")
    wh = Warehouse.for_job(spark, "quarantine_report", folder)
    try:
        wh.publish_all({"quarantine_report": (report, None, ["feed"]), "quarantined_units": (dropped, None, ["feed"])})
    finally:
        units.unpersist()
    return wh.read("quarantine_report", report.columns, report.schema)


def quarantined_units_job(spark, folder):
    """The source units (rail rows, UK legs, EU shipments) that need a look: undated ones, and those with too large amounts."""
    p = _pipeline(spark, folder)
    units = quality.source_units(p.rail, p.road_uk, p.road_eu, p.capacity)
    return units.where(F.col("problem").isNotNull()).select("feed", "source_file", "first_row_idx", "problem")


# ------------------------------------------------------------ corrections

def restatement_ledger_job(spark, folder):
    """What each load of a file did to every month's movements, cost and tonnes."""
    p = _pipeline(spark, folder)
    return restatements.restatement_ledger(p.movements_of_loads(), restatements.load_order(p.raw_keys))


def lane_median_refresh_diff_job(spark, folder, source_files: list[str] | None = None):
    """Lane medians and cost spikes that changed when corrected files replaced their loads."""
    p = _pipeline(spark, folder)
    store = Warehouse.in_checkpoint_folder(spark).store
    states = store(restatements.load_states(restatements.load_order(p.raw_keys), source_files))
    movements = store(p.movements_of_loads(states, ("before", "after")).select(
        "movement_id", "feed", "source_file", "first_row_idx", "lane", "cost_per_tonne", "has_tonnes", "has_cost", "include_flag",
        "before", "after"))
    return restatements.median_changes(movements, store)


# ------------------------------------------------------------ charges and columns

def column_drift_job(spark, folder):
    """Profile every column of every current file, and flag expected ones that are missing or empty."""
    expected = {"rail": normalise.RAIL_KEYS, "road_uk": normalise.UK_KEYS, "road_eu": normalise.EU_KEYS}
    return quality.column_drift(_pipeline(spark, folder).current, expected)


def repeated_charges_job(spark, folder):
    """Rows charged more than once, in copied workbooks or keyed twice."""
    return charges.repeated_charges(_pipeline(spark, folder).current)


def uk_orders_job(spark, folder):
    """UK road orders with their weight counted once."""
    legs = _current_feed(spark, folder, "road_uk", [*normalise.UK_KEYS, "order_number"])
    return charges.uk_orders(normalise.normalise_road_uk(legs, keep=("p_order_number",)))


def load_consolidation_job(spark, folder):
    """Loads and money that combining part-filled road loads of a day would save."""
    return charges.load_consolidation(_pipeline(spark, folder).movements)


def _published(spark, folder) -> Warehouse:
    """Where ``full_refresh`` publishes the tables of a folder; without any, one runs first."""
    wh = Warehouse.for_job(spark, "full_refresh", folder)
    if not wh.catalog():
        full_refresh(_pipeline(spark, folder), wh)
    return wh


def month_close_job(spark, folder):
    """Monthly close from the published tables."""
    return charges.month_close(*_published(spark, folder).read_together("kpi_monthly", "anomalies", "dq_flags"))


def report_pack_job(spark, folder):
    """Write all standard reports from the published tables, and list their row counts."""
    counts = write_reports(_pipeline(spark, folder), _published(spark, folder), Warehouse.for_job(spark, "report_pack", folder))
    return spark.createDataFrame(list(counts.items()), "report_name string, row_count bigint")


# ------------------------------------------------------------ spend

def cost_change_bridge_job(spark, folder):
    """Each month's change in spend, split into volume, rates, mix of lanes and cost without tonnage."""
    return spend.cost_change_bridge(_pipeline(spark, folder).movements)


def carrier_rate_gap_job(spark, folder):
    """Carriers' rates against the others on the same lane and equipment."""
    return spend.carrier_rate_gap(_pipeline(spark, folder).movements)


def name_variants_job(spark, folder):
    """Carriers, customers and towns written in several ways."""
    return spend.name_variants(_pipeline(spark, folder).movements)


# ------------------------------------------------------------ refresh

def full_refresh_job(spark, folder):
    p = _pipeline(spark, folder)
    counts = full_refresh(p, Warehouse.for_job(spark, "full_refresh", folder))
    return refresh_report(spark, counts)


def incremental_refresh_job(spark, folder, since=None):
    """Publish all tables as of ``since``, take in every later load, and list the months that changed.

    ``since`` is a UTC time, by default the start of the month of the latest load.
    Readers find the tables in the job's lasting place, by ``MonthlyTables``.
    """
    p = _pipeline(spark, folder)
    if since is None:
        since = p.raw_keys.agg(F.date_trunc("month", F.max("ingested_at")).alias("since")).first().since
    wh = Warehouse.for_job(spark, "incremental_refresh", folder)
    if since is not None:
        refresh_changed(wh, batches_until(p, since), p.raw_keys)
    later = p.raw_keys if since is None else p.raw_keys.where(F.col("ingested_at") >= F.lit(since))
    return refresh_changed(wh, p, later)


# ------------------------------------------------------------ raw and landing

def ingest_report_job(spark, folder):
    prepare(spark)
    return ingest_report(read_raw_logs(spark, folder))


def raw_replace_file_job(spark, folder):
    """Load every logged batch into an empty raw store and return its rows."""
    prepare(spark)
    store = RawStore(spark, f"{Warehouse.in_checkpoint_folder(spark).root}/raw")
    store.replace_files(read_raw_logs(spark, folder))
    return store.read()


def raw_snapshots_job(spark, folder):
    """Store all loads, list the snapshots they make with control totals, and clear replaced rows."""
    prepare(spark)
    wh = Warehouse.for_job(spark, "raw_snapshots", folder)
    store = SnapshotStore(wh)
    store.load(read_raw_logs(spark, folder))
    store.compact()
    return wh.read("snapshots")


def feed_reset_job(spark, folder, feed: str = "road_eu"):
    """Drop one feed's raw partition, rebuild the marts, and report what is left."""
    prepare(spark)
    wh = Warehouse.for_job(spark, "feed_reset", folder)
    store = RawStore(spark, f"{Warehouse.in_checkpoint_folder(spark).root}/raw")
    store.replace_files(read_raw_logs(spark, folder))
    store.drop_feed(feed)
    full_refresh(Pipeline.from_log(store.log(), read_feed_registry(spark, folder), read_capacity(spark, folder)), wh)
    return feed_summary_of_raw(current_fields(store.log(), []))


def landing_route_job(spark, folder):
    prepare(spark)
    return landing.landing_route(read_landing(spark, folder))


def changed_files_job(spark, folder):
    prepare(spark)
    return landing.changed_files(read_landing(spark, folder), read_raw_logs(spark, folder))


def duplicate_content_files_job(spark, folder):
    prepare(spark)
    return landing.duplicate_content_files(read_landing(spark, folder))


# ------------------------------------------------------------ reports over raw rows

def rail_commodity_split_job(spark, folder):
    return reports.rail_commodity_split(_current_feed(spark, folder, "rail", reports.RAIL_COMMODITY_KEYS))


def rail_cancellation_routes_job(spark, folder):
    return reports.rail_cancellation_routes(_current_feed(spark, folder, "rail", reports.RAIL_CANCELLATION_KEYS))


def uk_top_carriers_job(spark, folder):
    return reports.uk_top_carriers(_current_feed(spark, folder, "road_uk", reports.UK_CARRIER_KEYS))


def uk_scope_share_job(spark, folder):
    return reports.uk_scope_share(_current_feed(spark, folder, "road_uk", reports.UK_SCOPE_KEYS))


def eu_charge_breakdown_job(spark, folder):
    return reports.eu_charge_breakdown(_current_feed(spark, folder, "road_eu", reports.EU_CHARGE_KEYS))


def eu_country_lanes_job(spark, folder):
    return reports.eu_country_lanes(_current_feed(spark, folder, "road_eu", reports.EU_COUNTRY_KEYS))


# ------------------------------------------------------------ reports over dimensions

def feed_listing_job(spark, folder):
    prepare(spark)
    return reports.feed_listing(read_feed_registry(spark, folder))


def providers_per_mode_job(spark, folder):
    prepare(spark)
    return reports.providers_per_mode(read_feed_registry(spark, folder))


def capacity_listing_job(spark, folder):
    prepare(spark)
    return reports.capacity_listing(read_capacity(spark, folder))


def capacity_range_job(spark, folder):
    prepare(spark)
    return reports.capacity_range(read_capacity(spark, folder))


# ------------------------------------------------------------ reports over facts and marts

def feed_completeness_job(spark, folder):
    return reports.feed_completeness(_pipeline(spark, folder).shipments)


def cost_per_tonne_quantiles_job(spark, folder):
    return reports.cost_per_tonne_quantiles(_pipeline(spark, folder).shipments)


def finance_cost_per_load_job(spark, folder):
    return reports.finance_cost_per_load(_pipeline(spark, folder).movements)


def utilisation_bands_job(spark, folder):
    return reports.utilisation_bands(_pipeline(spark, folder).movements)


def costliest_lanes_job(spark, folder):
    return reports.costliest_lanes(marts.lane_monthly(_pipeline(spark, folder).movements))


def lane_spend_job(spark, folder):
    return reports.lane_spend(marts.lane_monthly(_pipeline(spark, folder).movements))


def carrier_spend_job(spark, folder):
    return reports.carrier_spend(marts.carrier_monthly(_pipeline(spark, folder).movements))


def emptiest_carriers_job(spark, folder):
    return reports.emptiest_carriers(marts.carrier_monthly(_pipeline(spark, folder).movements))


def monthly_cost_trend_job(spark, folder):
    return reports.monthly_cost_trend(marts.kpi_monthly(_pipeline(spark, folder).movements))


def monthly_under_utilised_job(spark, folder):
    return reports.monthly_under_utilised(marts.kpi_monthly(_pipeline(spark, folder).movements))


def top_anomalies_job(spark, folder):
    return reports.top_anomalies(_staged(spark, folder).anomalies)


def exposure_by_rule_job(spark, folder):
    return reports.exposure_by_rule(_staged(spark, folder).anomalies)


def reconciliation_audit_job(spark, folder):
    return reports.reconciliation_audit(_pipeline(spark, folder).reconciliation)


def reconciled_total_job(spark, folder):
    return reports.reconciled_total(_pipeline(spark, folder).reconciliation)


def dq_by_reason_job(spark, folder):
    return reports.dq_by_reason(_pipeline(spark, folder).dq_flags)


def dq_by_feed_reason_job(spark, folder):
    return reports.dq_by_feed_reason(_pipeline(spark, folder).dq_flags)


def assumption_listing_job(spark, folder):
    return reports.assumption_listing(_pipeline(spark, folder).assumptions)


def assumption_usage_job(spark, folder):
    p = _pipeline(spark, folder)
    return reports.assumption_usage(p.assumptions, p.movements)


def period_cost_by_feed_job(spark, folder, period: str | None = None):
    return reports.period_cost_by_feed(_pipeline(spark, folder).movements, period)


def utilisation_by_equipment_job(spark, folder, dimension="equipment_type"):
    return reports.utilisation_by_equipment(_pipeline(spark, folder).movements, dimension)


def under_utilised_spend_job(spark, folder):
    return reports.under_utilised_spend(_pipeline(spark, folder).movements)


def feed_cost_ratio_job(spark, folder, feed_a: str = "road_uk", feed_b: str = "rail",
                        commodity: str | None = None):
    return reports.feed_cost_ratio(_pipeline(spark, folder).movements, feed_a, feed_b, commodity)


def kpi_slice_job(spark, folder, dimensions: list[str] | None = None, measures: list[str] | None = None):
    return reports.kpi_slice(_pipeline(spark, folder).movements, dimensions, measures)


def feed_summary_job(spark, folder):
    return reports.feed_summary(_pipeline(spark, folder).movements)


def carrier_concentration_job(spark, folder):
    return reports.carrier_concentration(_pipeline(spark, folder).movements)


def dimension_cardinality_job(spark, folder):
    return reports.dimension_cardinality(_pipeline(spark, folder).movements)


def dimension_cardinality_approx_job(spark, folder):
    return reports.dimension_cardinality_approx(_pipeline(spark, folder).movements)


def utilisation_summary_job(spark, folder):
    return reports.utilisation_summary(_pipeline(spark, folder).movements)


# ------------------------------------------------------------ streaming

def _streaming_refresh(spark, folder, job: str) -> StreamingRefresh:
    prepare(spark)
    runner = StreamingRefresh(spark, Warehouse.for_job(spark, job, folder), read_feed_registry(spark, folder),
                              read_capacity(spark, folder))
    runner.run(raw_stream(spark, log_sources(spark, folder)))
    return runner


def stream_ingest_job(spark, folder):
    """Stream the raw logs into the raw store, refreshing marts per batch; return the store."""
    return _streaming_refresh(spark, folder, "stream_ingest").store.read()


def stream_refresh_job(spark, folder):
    """Stream the raw logs, rebuilding every mart after each batch; report the last rebuild."""
    return refresh_report(spark, _streaming_refresh(spark, folder, "stream_refresh").counts())


def stream_accepted_ingest_job(spark, folder):
    """Load raw batches as they arrive, but only those whose upload was accepted; report every batch."""
    prepare(spark)
    ingest = AcceptedIngest(spark, Warehouse.for_job(spark, "stream_accepted_ingest", folder), read_feed_registry(spark, folder),
                            read_capacity(spark, folder))
    ingest.run(notification_stream(spark, *table_source(spark, folder, "landing_objects")), raw_stream(spark, log_sources(spark, folder)))
    return ingest.report()


def stream_landing_route_job(spark, folder):
    prepare(spark)
    router = LandingRouter(spark, f"{Warehouse.for_job(spark, "stream_landing_route", folder).root}/landing")
    router.run(notification_stream(spark, *table_source(spark, folder, "landing_objects")))
    return router.routes()
