"""Builder for small fact tables. All rows are made up for the tests."""

from freightline.operators.marts import movements

COLUMNS = ("movement_id string, feed string, mode string, provider string, source_file string, first_row_idx bigint, "
           "financial_period string, trip_type string, lane string, origin string, destination string, is_international boolean, "
           "carrier string, customer string, equipment_type string, commodity string, region string, tonnes decimal(24,9), "
           "cost_gbp decimal(24,9), capacity_tonnes decimal(24,9), utilisation_pct decimal(24,9), cost_per_tonne decimal(24,9), include_flag boolean")
NUMBERS = ("tonnes", "cost_gbp", "capacity_tonnes", "utilisation_pct", "cost_per_tonne")


def fact(feed, period, lane, carrier, tonnes, cost, utilisation=50, scope=True, **others):
    origin, destination = lane.split("-")
    return {"feed": feed, "mode": "Rail" if feed == "rail" else "Road", "provider": "desk", "financial_period": period, "lane": lane,
            "origin": origin, "destination": destination, "trip_type": "Domestic", "is_international": False, "carrier": carrier,
            "equipment_type": "WAGON" if feed == "rail" else "FLAT", "tonnes": tonnes, "cost_gbp": cost, "capacity_tonnes": 20,
            "utilisation_pct": utilisation, "include_flag": scope} | others


def fact_table(spark, rows):
    names = [column.split()[0] for column in COLUMNS.split(", ")]
    text = COLUMNS.replace("decimal(24,9)", "string")
    values = [tuple(str(r[n]) if n in NUMBERS and r.get(n) is not None else r.get(n) for n in names) for r in rows]
    casts = [f"cast({column.split()[0]} as {column.split()[1]}) {column.split()[0]}" for column in COLUMNS.split(", ")]
    return movements(spark.createDataFrame(values, text).coalesce(1).selectExpr(*casts))
