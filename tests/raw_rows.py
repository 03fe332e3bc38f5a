"""Builders for small raw tables used by the tests.

All rows here are made up for the tests: invented towns, carriers and amounts
shaped like the real feeds, including dirty values.
"""

from __future__ import annotations

import json
from collections import defaultdict
from datetime import datetime, timedelta
from functools import reduce

from pyspark.sql import DataFrame

from freightline.sources.tables import RAW_SCHEMA

LOADED = datetime(2025, 8, 1, 9, 0, 0)


def raw_df(spark, feed, rows, source_file=None, ingested_at=LOADED):
    """Raw envelope rows: ``rows`` is a list of payload dicts, numbered from 1."""
    path = source_file or f"landing/{feed}/test.xlsx"
    data = [(feed, path, ingested_at, i + 1, json.dumps(p)) for i, p in enumerate(rows)]
    return spark.createDataFrame(data, RAW_SCHEMA)


def rail(date="2025-04-10 00:00:00", tonnes="1200", cost="7800", wagons="20", cancellation="0",
         origin="Alpha", destination=None, commodity="Coil", **extra):
    p = {"date_delivered": date, "origin": origin, "destination": destination or f"Dest {id(extra)}",
         "commodity_group": commodity, "tonnage_tops": tonnes, "total_excl_cancellation": cost,
         "haulage_revenue": cost, "fuel_surcharge": "0", "cancellation_revenue": cancellation,
         "wagons_received": wagons}
    p.update(extra)
    return p


def uk(date="2025-04-10 00:00:00", tonnes="20", cost="400", equipment="FLATBED", scope="Include",
       origin="Beta", destination="Gamma", carrier="Test Haulage", **extra):
    p = {"delivery_date_start": date, "loading_city": origin, "delivery_city": destination,
         "equipment_type": equipment, "carrier_name": carrier, "ordering_party": "Test Customer",
         "region": "North", "order_weight_t": tonnes, "purchase_cost": cost, "order_distance": "100",
         "small_coil_test": scope}
    p.update(extra)
    return p


def eu(code="1", charge="Freight", amount="1000", weight="24", delivery="2025-04-12 10:00:00",
       collection="2025-04-10 08:00:00", month="2025-04-01 00:00:00", town_from="Delta", town_to="Epsilon",
       country_from="DE", country_to="GB", equipment="EUROLINER", **extra):
    p = {"code": code, "charge_type": charge, "revenue_amount_gbp": amount, "gross_weight": weight,
         "actual_del_date_time": delivery, "actual_col_date_time": collection, "month": month,
         "collection_town": town_from, "delivery_town": town_to, "collection_country_code": country_from,
         "delivery_country_code": country_to, "equipment_type": equipment,
         "charter_haulier_name": "Test Spedition", "customer_name": "Test Customer", "miles": "500"}
    p.update(extra)
    return p


def dims(spark, capacity_rows=None):
    registry = spark.createDataFrame(
        [("rail", "Rail", "Test Rail Co", "single operator"), ("road_uk", "Road", "UK desk", "many hauliers"),
         ("road_eu", "Road", "EU desk", "forwarded")],
        "feed_id string, mode string, provider string, provider_note string")
    caps = capacity_rows or [
        ("rail", "WAGON", "75", "per wagon"), ("road_uk", "FLAT", "29", "flat"),
        ("road_uk", "__DEFAULT__", "29", "fallback"), ("road_eu", "EUROLINER", "24", "liner"),
        ("road_eu", "__DEFAULT__", "25", "fallback")]
    capacity = spark.createDataFrame(caps, "feed string, equipment_key string, capacity_tonnes string, basis string")
    capacity = capacity.selectExpr("feed", "equipment_key", "cast(capacity_tonnes as decimal(24,9)) capacity_tonnes",
                                   "basis")
    return registry, capacity


FIRST_LOAD = datetime(2025, 5, 3, 8)
# Made-up files, some corrected: feed, file, days after the first load, and rows.
LOADS = [
    ("rail", "a", 0, [rail(origin="A", destination="B", tonnes="100", cost="1000"), rail(origin="A", destination="B", tonnes="100", cost="1600"),
                      rail(date="TBC")]),
    ("rail", "a", 40, [rail(origin="A", destination="B", tonnes="100", cost="1000"), rail(date="2025-06-02", origin="A", destination="B", tonnes="100", cost=None)]),
    ("rail", "a", 80, [rail(origin="A", destination="B", tonnes="100", cost="500"), rail(origin="A", destination="B", tonnes="100", cost="600")]),
    ("rail", "b", 1, [rail(origin="A", destination="B", tonnes="100", cost="900"), rail(origin="A", destination="B", tonnes="100", cost="901")]),
    ("road_uk", "c", 2, [uk(tonnes="10", cost="100"), uk(tonnes="10", cost="170"), uk(tonnes="10", cost="100", scope="no")]),
    ("road_uk", "c", 3, [uk(tonnes="10", cost="100"), uk(tonnes="10", cost="100"), uk(tonnes="10", cost="150")]),
    ("road_eu", "d", 4, [eu(code="1"), eu(code="1", charge="Toll", amount="50"), eu(code="2", amount="9000")]),
    ("road_eu", "d", 5, [eu(code="2", amount="9000"), eu(code="1"), eu(code="1", charge="Toll", amount="70"), eu(code="3", amount="1100")]),
    ("road_eu", "e", 6, [eu(code="9", weight=None)]),
]


def write_tables(spark, root, loads):
    """Write loads and dimensions as a folder of input tables; the second rail load has a copy of a row."""
    frames = defaultdict(list)
    for feed, name, days, rows in loads:
        frames[feed].append(raw_df(spark, feed, rows, f"landing/{feed}/{name}.xlsx", FIRST_LOAD + timedelta(days=days)))
    frames["rail"].append(frames["rail"][1].limit(1))
    for feed, parts in frames.items():
        reduce(DataFrame.unionByName, parts).coalesce(1).write.parquet(f"{root}/{feed}_raw.parquet")
    registry, capacity = dims(spark)
    registry.write.parquet(f"{root}/feed_registry.parquet")
    capacity.write.parquet(f"{root}/capacity_assumptions.parquet")
    return root
