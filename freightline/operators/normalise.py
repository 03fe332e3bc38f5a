"""Normalisation: current raw rows of each feed into one table of movements.

rail      one sheet row is one movement
road_uk   one sheet row is one leg, kept at leg grain
road_eu   several charge lines make one shipment, rolled up here

Every function takes and returns DataFrames; nothing is collected. ``keep`` names
envelope columns to carry along, such as the load a row came with; charge lines
of different loads then never share a shipment.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from freightline.functions.columns import (
    NUM, date_of, key_upper, num, product, ratio, title, trim_space, with_payload)
from freightline.operators.dimensions import small_table

RAIL_KEYS = ["date_delivered", "origin", "destination", "commodity_group", "tonnage_tops",
             "total_excl_cancellation", "haulage_revenue", "fuel_surcharge",
             "cancellation_revenue", "wagons_received"]
UK_KEYS = ["delivery_date_start", "loading_city", "delivery_city", "equipment_type", "carrier_name",
           "ordering_party", "region", "order_weight_t", "purchase_cost", "order_distance",
           "small_coil_test"]
EU_KEYS = ["code", "charge_type", "actual_col_date_time", "actual_del_date_time", "month",
           "collection_town", "delivery_town", "collection_country_code", "delivery_country_code",
           "equipment_type", "charter_haulier_name", "customer_name", "revenue_amount_gbp",
           "gross_weight", "miles"]

# Columns every feed contributes to the union, in order.
CANONICAL = [
    "feed", "movement_id", "source_file", "first_row_idx", "movement_date", "origin", "destination",
    "origin_country", "dest_country", "commodity", "equipment_type", "carrier", "customer", "region",
    "tonnes", "cost_gbp", "freight_gbp", "fuel_gbp", "cancellation_gbp", "distance_miles",
    "include_flag", "wagons",
]


def identity_id(*parts: Column) -> Column:
    """Stable movement id: md5 of the JSON array of the identity parts.

    JSON encoding keeps the parts apart (no two identities share a text), and
    md5 gives the same id on every run and in every data split.
    """
    return F.md5(F.to_json(F.array(*[p.cast("string") for p in parts])))


def _null(type_name: str) -> Column:
    return F.lit(None).cast(type_name)


def normalise_rail(current_rail: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Typed rail movements, one per current raw row; undated rows stay.

    Besides the published columns it carries ``feed`` and ``movement_id``.
    """
    p = with_payload(current_rail, RAIL_KEYS, prefix="p_")
    return p.select(
        F.lit("rail").alias("feed"),
        identity_id(F.lit("rail"), F.col("source_file"), F.col("row_idx")).alias("movement_id"),
        "source_file",
        F.col("row_idx").alias("first_row_idx"),
        date_of("p_date_delivered").alias("movement_date"),
        title("p_origin").alias("origin"),
        title("p_destination").alias("destination"),
        title("p_commodity_group").alias("commodity"),
        num("p_tonnage_tops").alias("tonnes"),
        num("p_total_excl_cancellation").alias("cost_gbp"),
        num("p_haulage_revenue").alias("freight_gbp"),
        num("p_fuel_surcharge").alias("fuel_gbp"),
        num("p_cancellation_revenue").alias("cancellation_gbp"),
        num("p_wagons_received").alias("wagons"),
        *keep,
    )


def normalise_road_uk(current_uk: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Typed UK road legs, one per current raw row; tonnage repeats per leg as given."""
    p = with_payload(current_uk, UK_KEYS, prefix="p_")
    return p.select(
        F.lit("road_uk").alias("feed"),
        identity_id(F.lit("road_uk"), F.col("source_file"), F.col("row_idx")).alias("movement_id"),
        "source_file",
        F.col("row_idx").alias("first_row_idx"),
        date_of("p_delivery_date_start").alias("movement_date"),
        title("p_loading_city").alias("origin"),
        title("p_delivery_city").alias("destination"),
        key_upper("p_equipment_type").alias("equipment_type"),
        title("p_carrier_name").alias("carrier"),
        title("p_ordering_party").alias("customer"),
        trim_space("p_region").alias("region"),
        num("p_order_weight_t").alias("tonnes"),
        num("p_purchase_cost").alias("cost_gbp"),
        num("p_order_distance").alias("distance_miles"),
        (key_upper("p_small_coil_test") == F.lit("INCLUDE")).alias("include_flag"),
        *keep,
    )


def eu_charge_lines(current_eu: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Typed EU charge lines, one per current raw row."""
    p = with_payload(current_eu, EU_KEYS, prefix="p_")
    return p.select(
        "source_file", "row_idx", *keep,
        F.col("p_code").alias("code"),
        F.col("p_charge_type").alias("charge_type"),
        F.col("p_actual_col_date_time").alias("col_dt"),
        F.col("p_actual_del_date_time").alias("del_dt"),
        F.col("p_month").alias("month_val"),
        title("p_collection_town").alias("collection_town"),
        title("p_delivery_town").alias("delivery_town"),
        F.col("p_collection_country_code").alias("origin_country"),
        F.col("p_delivery_country_code").alias("dest_country"),
        key_upper("p_equipment_type").alias("equipment_type"),
        F.col("p_charter_haulier_name").alias("carrier"),
        F.col("p_customer_name").alias("customer"),
        num("p_revenue_amount_gbp").alias("amount_gbp"),
        num("p_gross_weight").alias("gross_weight"),
        num("p_miles").alias("miles"),
    )


def shipment_identity(lines: DataFrame) -> DataFrame:
    """Add the shipment identity columns of each EU charge line.

    A shipment is the lines equal in file, code, both timestamps as text, the
    delivery town and the weight as a number; NULL text counts as '' and NULL
    weight as 0, so '24' and '24.0' on two lines match.
    """
    return lines.withColumns({
        "k_code": F.coalesce("code", F.lit("")),
        "k_col": F.coalesce("col_dt", F.lit("")),
        "k_del": F.coalesce("del_dt", F.lit("")),
        "k_town": F.coalesce("delivery_town", F.lit("")),
        "k_weight": F.coalesce("gross_weight", F.lit(0).cast(NUM)),
    })


EU_IDENTITY = ["source_file", "k_code", "k_col", "k_del", "k_town", "k_weight"]


def normalise_road_eu(lines: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Roll EU charge lines up to one movement per shipment.

    One aggregation keyed by the shipment identity. Sums and maxima combine
    map-side; the descriptive attributes come from the shipment's lowest
    ``row_idx`` line, a repeatable choice of "any one line". A sum too large for a
    money column is NULL, and ``too_large`` says so.
    """
    keyed = shipment_identity(lines)
    attrs = F.struct("collection_town", "delivery_town", "origin_country", "dest_country",
                     "equipment_type", "carrier", "customer")
    rolled = keyed.groupBy(*keep, *EU_IDENTITY).agg(
        F.min("row_idx").alias("first_row_idx"),
        F.count(F.lit(1)).alias("lines"),
        F.max("month_val").alias("max_month"),
        F.min_by(attrs, F.col("row_idx")).alias("a"),
        F.max("gross_weight").alias("tonnes"),
        F.sum("amount_gbp").alias("cost_gbp"),
        F.sum(F.when(F.col("charge_type") == "Freight", F.col("amount_gbp")).otherwise(F.lit(0))).alias("freight_gbp"),
        F.sum(F.when(F.col("charge_type").contains("Fuel Surcharge"), F.col("amount_gbp"))
              .otherwise(F.lit(0))).alias("fuel_gbp"),
        F.max("miles").alias("distance_miles"),
    )
    # Every line of a shipment shares its timestamp texts (NULL and '' aside,
    # which both fail to parse), so the greatest text is the key text itself.
    sums = ["cost_gbp", "freight_gbp", "fuel_gbp"]
    return rolled.select(
        F.lit("road_eu").alias("feed"),
        identity_id(F.lit("road_eu"), *[F.col(k) for k in EU_IDENTITY]).alias("movement_id"),
        "source_file", "first_row_idx", "lines",
        F.coalesce(date_of("k_del"), date_of("k_col"), date_of("max_month")).alias("movement_date"),
        F.col("a.collection_town").alias("origin"),
        F.col("a.delivery_town").alias("destination"),
        F.col("a.origin_country").alias("origin_country"),
        F.col("a.dest_country").alias("dest_country"),
        F.col("a.equipment_type").alias("equipment_type"),
        title(F.col("a.carrier"), trim=False).alias("carrier"),
        title(F.col("a.customer"), trim=False).alias("customer"),
        "tonnes", *[F.col(c).try_cast(NUM).alias(c) for c in sums], "distance_miles",
        reduce(Column.__or__, [F.col(c).isNotNull() & F.col(c).try_cast(NUM).isNull() for c in sums]).alias("too_large"),
        *keep,
    )


def _canonical(df: DataFrame, fixed: dict[str, Column], keep: tuple[str, ...]) -> DataFrame:
    """Project one feed onto the canonical columns, filling what it lacks."""
    types = {"movement_date": "date", "include_flag": "boolean", "first_row_idx": "bigint"}
    cols = []
    for name in CANONICAL:
        if name in fixed:
            cols.append(fixed[name].alias(name))
        elif name in df.columns:
            cols.append(F.col(name))
        else:
            kind = types.get(name, "decimal(24,9)" if name in (
                "tonnes", "cost_gbp", "freight_gbp", "fuel_gbp", "cancellation_gbp",
                "distance_miles", "wagons") else "string")
            cols.append(_null(kind).alias(name))
    return df.select(*cols, *keep)


def feeds_unioned(rail: DataFrame, uk: DataFrame, eu: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """The three normalised feeds as one DataFrame of canonical columns."""
    gb = F.lit("GB")
    parts = [
        _canonical(rail, {"origin_country": gb, "dest_country": gb,
                          "equipment_type": F.lit("WAGON"), "include_flag": F.lit(True)}, keep),
        _canonical(uk, {"origin_country": gb, "dest_country": gb, "freight_gbp": F.col("cost_gbp")}, keep),
        _canonical(eu, {"include_flag": F.lit(True)}, keep),
    ]
    return reduce(DataFrame.unionByName, parts)


def capacity_lookup(movements: DataFrame, capacity: DataFrame) -> DataFrame:
    """Attach the assumed capacity of each movement.

    Rail: wagons times the ('rail', 'WAGON') capacity, NULL when either is
    missing. Road: the capacity of the feed's row whose key equals the
    movement's equipment type, else the feed's '__DEFAULT__' row. Both lookups
    are joins against the dimension, broadcast after its size is checked.
    """
    exact = small_table(capacity.select(
        F.col("feed").alias("cap_feed"), F.col("equipment_key").alias("cap_key"),
        F.col("capacity_tonnes").alias("cap_exact")))
    default = small_table(capacity.where(F.col("equipment_key") == "__DEFAULT__").select(
        F.col("feed").alias("def_feed"), F.col("capacity_tonnes").alias("cap_default")))
    joined = (movements
              .join(exact, (F.col("feed") == F.col("cap_feed")) & (F.col("equipment_type") == F.col("cap_key")), "left")
              .join(default, F.col("feed") == F.col("def_feed"), "left"))
    capacity_col = (F.when(F.col("feed") == "rail", product(F.col("wagons"), F.col("cap_exact")))
                    .otherwise(F.coalesce("cap_exact", "cap_default")))
    return joined.withColumn("capacity_tonnes", capacity_col.try_cast(NUM)).drop(
        "cap_feed", "cap_key", "cap_exact", "def_feed", "cap_default")


def metrics() -> dict[str, Column]:
    """``cost_per_tonne`` and ``utilisation_pct`` of a movement; NULL where the quotient is too large for a column."""
    used = F.try_divide(F.col("tonnes"), F.nullif(F.col("capacity_tonnes"), F.lit(0)))
    return {"cost_per_tonne": ratio(F.col("cost_gbp"), F.col("tonnes")),
            "utilisation_pct": F.round(F.try_multiply(used, F.lit(100)), 1).try_cast(NUM)}


def shipments(rail: DataFrame, uk: DataFrame, eu: DataFrame, capacity: DataFrame, registry: DataFrame,
              keep: tuple[str, ...] = ()) -> DataFrame:
    """One dated row per movement with lane, trip type, capacity and metrics.

    Undated movements are dropped. Dimensions are attached with broadcast
    joins; the union adds no shuffle.
    """
    unioned = capacity_lookup(feeds_unioned(rail, uk, eu, keep), capacity)
    measured = metrics()
    feeds = small_table(registry.select(F.col("feed_id"), "mode", "provider"))
    enriched = unioned.join(feeds, F.col("feed") == F.col("feed_id"), "left").drop("feed_id")
    international = F.col("origin_country") != F.col("dest_country")
    out = enriched.where(F.col("movement_date").isNotNull()).select(
        "feed", "mode", "provider", "movement_id", "source_file", "first_row_idx", "movement_date",
        F.date_format("movement_date", "yyyy-MM").alias("financial_period"),
        "origin", "destination",
        F.concat(F.coalesce("origin", F.lit("?")), F.lit(" → "), F.coalesce("destination", F.lit("?"))).alias("lane"),
        "origin_country", "dest_country",
        international.alias("is_international"),
        F.when(international, F.lit("Cross-border")).otherwise(F.lit("Domestic")).alias("trip_type"),
        "commodity", "equipment_type",
        F.when(F.col("feed") == "rail", F.col("provider")).otherwise(F.col("carrier")).alias("carrier"),
        "customer", "region", "tonnes", "cost_gbp", "freight_gbp", "fuel_gbp", "cancellation_gbp",
        "distance_miles",
        measured["cost_per_tonne"].alias("cost_per_tonne"),
        "capacity_tonnes",
        measured["utilisation_pct"].alias("utilisation_pct"),
        "include_flag", *keep,
    )
    return out


def movement_id_table(rail: DataFrame, uk: DataFrame, eu: DataFrame) -> DataFrame:
    """``(feed, source_file, first_row_idx, movement_id)`` of every movement, dated or not."""
    cols = ["feed", "source_file", "first_row_idx", "movement_id"]
    return rail.select(*cols).unionByName(uk.select(*cols)).unionByName(eu.select(*cols))


def capacity_table(rail: DataFrame, uk: DataFrame, eu: DataFrame, capacity: DataFrame) -> DataFrame:
    """Capacity of every movement, dated or not."""
    return capacity_lookup(feeds_unioned(rail, uk, eu), capacity).select(
        "feed", "source_file", "first_row_idx", "equipment_type", "capacity_tonnes")
