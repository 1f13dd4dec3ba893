"""The feature table from real loads, where records repeat, are landed again, corrected or incomplete.

Per source, the latest load of a neighbourhood and year counts, and a key whose latest rows still
disagree is left out.  So each key has one row, and landing an exact copy of any row changes nothing.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierlake.operators import loads, quality, resolve, shape, spelling
from tierlake.plans import panel, tables, zones
from tierlake.sources import readers, schemas, sinks

KEY = [panel.CODE, panel.YEAR]
STAMP = schemas.LOAD_TIME
PRICE_LOADS = ("price_records", "price_reloads")


@dataclass
class Landing:
    """Landed rows of the three sources, all loads of a source together."""

    income: DataFrame
    density: DataFrame
    price: DataFrame


def read_landing(spark: SparkSession, zone: str, price_loads: Sequence[str] = PRICE_LOADS) -> Landing:
    price = loads.union_all([tables.read_table(spark, zone, name) for name in price_loads])
    return Landing(tables.read_table(spark, zone, "income_records"), tables.read_table(spark, zone, "density_records"), price)


def _settled(formatted: DataFrame, spec: panel.PanelSpec) -> DataFrame:
    whole = shape.drop_nulls(panel.in_years(formatted, spec), [c for c in formatted.columns if c != panel.NAME])
    return loads.latest_agreed(whole, KEY, STAMP)


def settled_income(landing: Landing, spec: panel.PanelSpec = panel.DEFAULT) -> DataFrame:
    return _settled(panel.format_income(landing.income, spec, keep=[STAMP]), spec)


def settled_density(landing: Landing, spec: panel.PanelSpec = panel.DEFAULT) -> DataFrame:
    return _settled(panel.format_density(landing.density, keep=[STAMP]), spec)


def priced_rows(landing: Landing, spec: panel.PanelSpec = panel.DEFAULT) -> DataFrame:
    """Every price of any load that a code is found for, with its load time."""
    price = panel.format_price(landing.price, keep=[STAMP])
    found = panel.resolved_price(price, panel.format_income(landing.income, spec), spec)
    return found.where(F.col(panel.CODE).isNotNull()).select(*KEY, "PerMeter", STAMP)


def settled_panel(landing: Landing, spec: panel.PanelSpec = panel.DEFAULT) -> DataFrame:
    """One row per key that all three sources settle, with the price its label comes from."""
    joined = settled_income(landing, spec).join(settled_density(landing, spec), KEY).join(_settled(priced_rows(landing, spec), spec), KEY)
    return joined.select(*schemas.PANEL_CONTRACT, "PerMeter")


def settled_features(landing: Landing, spec: panel.PanelSpec = panel.DEFAULT) -> DataFrame:
    """The labelled feature table over the settled panel."""
    return panel.label_panel(settled_panel(landing, spec), spec)


def unresolved_price_names(landing: Landing, spec: panel.PanelSpec = panel.DEFAULT) -> DataFrame:
    """Price names of the analysis years, of any load, that no code is found for."""
    dimension = panel.name_dimension(panel.format_income(landing.income, spec), spec)
    return resolve.unresolved_names(panel.in_years(panel.format_price(landing.price), spec), dimension, "neigh_name")


def publish_settled(
    spark: SparkSession, landing: Landing, path: str, spec: panel.PanelSpec = panel.DEFAULT, fmt: str = "parquet"
) -> DataFrame:
    """Build the feature table and write it to ``path`` by year, replacing it whole; the stored table.

    Nothing is written there if a check fails; the error names the check.  Price names without a code
    don't stop the build: they are listed in a table beside it, ``<path>_unresolved``.
    """
    features = tables.materialized(settled_features(landing, spec), "settled-features")
    sinks.overwrite_sink(unresolved_price_names(landing, spec), f"{path}_unresolved", fmt)
    checks = quality.gate_suite(features, list(spec.contract), KEY, "price_tier", len(spec.labels), [panel.NAME])
    quality.enforce(checks, "feature table")
    sinks.partitioned_sink(features, path, [panel.YEAR], fmt)
    return stored_features(spark, path, fmt)


def stored_features(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    return readers.table_scan(spark, path, schemas.FEATURE_TABLE, fmt)


REFRESHED = "year int, rows_before bigint, rows_after bigint, changed_rows bigint, rewritten boolean"


def refresh_features(
    spark: SparkSession, landing: Landing, path: str, spec: panel.PanelSpec = panel.DEFAULT, fmt: str = "parquet"
) -> DataFrame:
    """Bring the table at ``path`` to what ``landing`` gives now; one row per year with what changed.

    Only folders of years with a changed row are written, each one whole; the others stay untouched.
    """
    fresh = tables.materialized(settled_features(landing, spec), "settled-features")
    keys = loads.changed_keys(stored_features(spark, path, fmt), fresh, KEY)
    years = loads.year_counts(keys, panel.YEAR).orderBy(panel.YEAR).collect()  # one row per analysis year
    changed = [r for r in years if r["changed_rows"]]
    filled, emptied = [r["year"] for r in changed if r["rows_after"]], [r["year"] for r in changed if not r["rows_after"]]
    if filled:
        sinks.replace_partitions(fresh.where(F.col(panel.YEAR).isin(filled)), path, [panel.YEAR], fmt)
    for year in emptied:
        sinks.overwrite_sink(fresh.limit(0).drop(panel.YEAR), f"{path}/{panel.YEAR}={year}", fmt)
    return spark.createDataFrame([(*r, r["changed_rows"] > 0) for r in years], REFRESHED)


def store_zones(
    spark: SparkSession, landing: Landing, root: str, fmt: str = "parquet", spec: panel.PanelSpec = panel.DEFAULT
) -> DataFrame:
    """Store the landing, formatted and feature tables below ``root``, all in the storage format ``fmt``.

    Each zone is built from the stored tables of the one before it.  One row per table with its zone, the
    format its files have (several, joined by commas, would mean that files of another format lie there)
    and the rows read back.
    """
    stored, report = {}, []

    def read_back(zone: str, name: str, schema) -> DataFrame:
        path = f"{root}/{zone}/{name}"
        table = readers.table_scan(spark, path, schema, fmt)
        report.append((zone, name, ",".join(readers.stored_formats(spark, path)), table.count()))
        return table

    for name in zones.SOURCES:
        rows = getattr(landing, name)
        sinks.overwrite_sink(rows, f"{root}/landing/{name}", fmt)
        stored[name] = read_back("landing", name, rows.schema)
    zones.format_sources(spark, stored, f"{root}/formatted", force=True, fmt=fmt)
    for name in zones.SOURCES:
        read_back("formatted", name, zones.FORMATTED_SCHEMAS[name])
    publish_settled(spark, Landing(**stored), f"{root}/exploitation/features", spec, fmt)
    read_back("exploitation", "features", schemas.FEATURE_TABLE)
    return spark.createDataFrame(report, "zone string, table_name string, stored_format string, rows bigint")


# --- history ---------------------------------------------------------------------------------


def record_load(spark: SparkSession, prices: DataFrame, at: dt.datetime, path: str) -> None:
    """Take one whole snapshot of formatted prices, loaded ``at`` a time, into the history at ``path``.

    Versions that end with this load go to ``closed``, those that hold now to ``open``, both in a folder
    of this load.  Nothing older is rewritten, and a load that was recorded already, or stopped midway
    and is the latest, can be recorded again.
    """
    name = f"load={at:%Y%m%dT%H%M%S%f}"
    earlier = [folder for folder in _finished_loads(spark, path) if folder < name]
    current = spark.read.parquet(f"{path}/open/{earlier[-1]}") if earlier else prices.limit(0).withColumn("valid_from", F.lit(at))
    versions = tables.materialized(loads.extend_history(current, prices, F.lit(at)), "price-versions")
    sinks.overwrite_sink(versions.where("valid_to IS NOT NULL"), f"{path}/closed/{name}")
    sinks.overwrite_sink(versions.where("valid_to IS NULL"), f"{path}/open/{name}")


def _finished_loads(spark: SparkSession, path: str) -> list[str]:
    return [f for f in sinks.list_folders(spark, f"{path}/open") if sinks.has_finished_write(spark, f"{path}/open/{f}")]


def read_history(spark: SparkSession, path: str) -> DataFrame:
    """Every version with ``valid_from`` and ``valid_to`` (NULL while the latest load still holds it)."""
    recorded = _finished_loads(spark, path)
    return spark.read.parquet(*[f"{path}/closed/{name}" for name in recorded], f"{path}/open/{recorded[-1]}")


# --- named queries over a landing folder -----------------------------------------------------


def feature_table_dedup(spark: SparkSession, zone: str) -> DataFrame:
    """The feature table over all loads, one row per neighbourhood and year, checked and written."""
    return publish_settled(spark, read_landing(spark, zone), tables.work_dir(spark, "features"))


def refresh_feature_table(spark: SparkSession, zone: str) -> DataFrame:
    """The stored table of the first price load, brought up to date with the later ones: what changed."""
    path = tables.work_dir(spark, "features")
    publish_settled(spark, read_landing(spark, zone, PRICE_LOADS[:1]), path)
    return refresh_features(spark, read_landing(spark, zone), path)


def zones_in_one_format(spark: SparkSession, zone: str) -> DataFrame:
    """All tables of the three zones stored as ORC and read back: their format and rows."""
    return store_zones(spark, read_landing(spark, zone), tables.work_dir(spark, "zones"), "orc")


def suggest_area_codes(spark: SparkSession, zone: str) -> DataFrame:
    """Official codes with nearly the same name for each price name that matches none."""
    landing = read_landing(spark, zone)
    known = panel.in_years(panel.format_income(landing.income))
    return spelling.nearest_codes(unresolved_price_names(landing), known, "neigh_name", panel.CODE, panel.NAME)


def price_history(spark: SparkSession, zone: str) -> DataFrame:
    """Every price with the span of loads that held it, from a stored history that each load extends."""
    path = tables.work_dir(spark, "price-history")
    landed = read_landing(spark, zone).price
    prices = panel.format_price(landed, keep=[STAMP])
    for (at,) in landed.select(STAMP).distinct().orderBy(STAMP).collect():  # one row per load of the whole feed
        record_load(spark, prices.where(F.col(STAMP) == F.lit(at)).drop(STAMP), at, path)
    return read_history(spark, path)
