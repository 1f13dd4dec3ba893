"""Fixed schemas of the sources and zone tables.  Sources are never read with inference."""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

LOAD_TIME = "_ingested_at"

# Income CSV, bound by position; the header line of each file is ignored.
INCOME_CSV = StructType(
    [
        StructField("Any", IntegerType()),
        StructField("Codi_Districte", LongType()),
        StructField("Nom_Districte", StringType()),
        StructField("Codi_Barri", LongType()),
        StructField("Nom_Barri", StringType()),
        StructField("poblacio", IntegerType()),
        StructField("rfd_raw", StringType()),
    ]
)

# Density JSON array, bound by exact key (accents included).
DENSITY_JSON = StructType(
    [
        StructField("Any", IntegerType()),
        StructField("Codi_Districte", LongType()),
        StructField("Nom_Districte", StringType()),
        StructField("Codi_Barri", LongType()),
        StructField("Nom_Barri", StringType()),
        StructField("Població", IntegerType()),
        StructField("Superfície (ha)", DoubleType()),
        StructField("Densitat (hab/ha)", DoubleType()),
        StructField("Densitat neta (hab/ha)", DoubleType()),
    ]
)

# Source keys of density and their safe landing names.
DENSITY_RENAMES = {
    "Població": "poblacio",
    "Superfície (ha)": "superficie",
    "Densitat (hab/ha)": "densitat_gross",
    "Densitat neta (hab/ha)": "densitat_net",
}

PRICE_INFO = ArrayType(
    StructType([StructField("year", IntegerType()), StructField("PerMeter", DoubleType())])
)

# Price JSON Lines, bound by exact key; the name key carries one trailing space.
PRICE_JSON = StructType(
    [
        StructField("_id", LongType()),
        StructField("neigh_name ", StringType()),
        StructField("district_id", LongType()),
        StructField("district_name", StringType()),
        StructField("info", PRICE_INFO),
    ]
)

# Source keys of price and their safe landing names.
PRICE_RENAMES = {"_id": "price_id", "neigh_name ": "neigh_name"}


def _with_load_time(schema: StructType, renames: dict[str, str] | None = None) -> StructType:
    renames = renames or {}
    fields = [StructField(renames.get(f.name, f.name), f.dataType) for f in schema.fields]
    return StructType(fields + [StructField(LOAD_TIME, TimestampType())])


INCOME_LANDING = _with_load_time(INCOME_CSV)
DENSITY_LANDING = _with_load_time(DENSITY_JSON, DENSITY_RENAMES)
PRICE_LANDING = _with_load_time(PRICE_JSON, PRICE_RENAMES)

INCOME_FORMATTED = StructType(
    [
        StructField("Codi_Barri", LongType()),
        StructField("Nom_Barri", StringType()),
        StructField("Codi_Districte", LongType()),
        StructField("year", IntegerType()),
        StructField("rfd_index", DoubleType()),
    ]
)

DENSITY_FORMATTED = StructType(
    [
        StructField("Codi_Barri", LongType()),
        StructField("year", IntegerType()),
        StructField("population", IntegerType()),
        StructField("density_gross", DoubleType()),
        StructField("density_net", DoubleType()),
        StructField("surface", DoubleType()),
    ]
)

PRICE_FORMATTED = StructType(
    [
        StructField("neigh_name", StringType()),
        StructField("year", IntegerType()),
        StructField("PerMeter", DoubleType()),
    ]
)

FEATURE_TABLE = StructType(
    [
        StructField("Codi_Barri", LongType()),
        StructField("Nom_Barri", StringType()),
        StructField("Codi_Districte", LongType()),
        StructField("year", IntegerType()),
        StructField("rfd_index", DoubleType()),
        StructField("population", IntegerType()),
        StructField("density_gross", DoubleType()),
        StructField("density_net", DoubleType()),
        StructField("surface", DoubleType()),
        StructField("income_rank", DoubleType()),
        StructField("price_tier", StringType()),
    ]
)

FEATURE_CONTRACT = FEATURE_TABLE.fieldNames()

# The panel columns before ranking and labelling: the contract without its derived columns.
PANEL_CONTRACT = FEATURE_CONTRACT[:9]
