"""The standard reports as one set of tables, all showing the same refresh of the data."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame

from freightline.operators import reports
from freightline.plans.pipeline import Pipeline
from freightline.plans.warehouse import Warehouse

# Payload fields that the reports over raw rows read, per feed.
RAW_KEYS = {
    "rail": reports.RAIL_COMMODITY_KEYS + reports.RAIL_CANCELLATION_KEYS,
    "road_uk": reports.UK_CARRIER_KEYS + reports.UK_SCOPE_KEYS,
    "road_eu": list(dict.fromkeys(reports.EU_CHARGE_KEYS + reports.EU_COUNTRY_KEYS)),
}
PUBLISHED = ["shipments", "movements", "lane_monthly", "carrier_monthly", "kpi_monthly", "anomalies", "reconciliation", "dq_flags",
             "assumptions"]
WRITTEN_TOGETHER = 8


def standard_reports(raw: dict[str, DataFrame], registry: DataFrame, capacity: DataFrame, tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Every standard report by name, over current raw fields, the dimensions and the published ``tables``."""
    rail, uk, eu = raw["rail"], raw["road_uk"], raw["road_eu"]
    return {
        "rail_commodity_split": reports.rail_commodity_split(rail),
        "rail_cancellation_routes": reports.rail_cancellation_routes(rail),
        "uk_top_carriers": reports.uk_top_carriers(uk),
        "uk_scope_share": reports.uk_scope_share(uk),
        "eu_charge_breakdown": reports.eu_charge_breakdown(eu),
        "eu_country_lanes": reports.eu_country_lanes(eu),
        "feed_listing": reports.feed_listing(registry),
        "providers_per_mode": reports.providers_per_mode(registry),
        "capacity_listing": reports.capacity_listing(capacity),
        "capacity_range": reports.capacity_range(capacity),
        "feed_completeness": reports.feed_completeness(tables["shipments"]),
        "cost_per_tonne_quantiles": reports.cost_per_tonne_quantiles(tables["shipments"]),
        "finance_cost_per_load": reports.finance_cost_per_load(tables["movements"]),
        "utilisation_bands": reports.utilisation_bands(tables["movements"]),
        "costliest_lanes": reports.costliest_lanes(tables["lane_monthly"]),
        "lane_spend": reports.lane_spend(tables["lane_monthly"]),
        "carrier_spend": reports.carrier_spend(tables["carrier_monthly"]),
        "emptiest_carriers": reports.emptiest_carriers(tables["carrier_monthly"]),
        "monthly_cost_trend": reports.monthly_cost_trend(tables["kpi_monthly"]),
        "monthly_under_utilised": reports.monthly_under_utilised(tables["kpi_monthly"]),
        "top_anomalies": reports.top_anomalies(tables["anomalies"]),
        "exposure_by_rule": reports.exposure_by_rule(tables["anomalies"]),
        "reconciliation_audit": reports.reconciliation_audit(tables["reconciliation"]),
        "reconciled_total": reports.reconciled_total(tables["reconciliation"]),
        "dq_by_reason": reports.dq_by_reason(tables["dq_flags"]),
        "dq_by_feed_reason": reports.dq_by_feed_reason(tables["dq_flags"]),
        "assumption_listing": reports.assumption_listing(tables["assumptions"]),
        "assumption_usage": reports.assumption_usage(tables["assumptions"], tables["movements"]),
    }


def write_reports(pipeline: Pipeline, published: Warehouse, target: Warehouse) -> dict[str, int]:
    """Write all reports as one version of ``target``; returns rows written per report.

    The published tables are resolved once, through one catalog file, so a refresh
    that ends meanwhile changes no report. Each raw log is parsed once.
    """
    tables = dict(zip(PUBLISHED, published.read_together(*PUBLISHED)))
    raw = {feed: target.store(pipeline.fields(feed, keys)) for feed, keys in RAW_KEYS.items()}
    found = standard_reports(raw, pipeline.registry, pipeline.capacity, tables)
    version = target.new_version()
    with ThreadPoolExecutor(max_workers=WRITTEN_TOGETHER) as pool:
        written = dict(zip(found, pool.map(lambda name: target.write(found[name], name, version), found)))
    target.switch({name: folder for name, (folder, _) in written.items()})
    return {name: rows for name, (_, rows) in written.items()}
