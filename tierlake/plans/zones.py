"""Zone jobs: land raw files, format landed tables, publish the feature table.

Each job is guarded by the write-once rule: a table whose location holds a finished write is
skipped unless forced, and a half-written one is rebuilt whole.  Row counts are measured while
writing, so no job reads its output a second time just to count it.  ``fmt`` is the storage format of
every table that a job writes or reads in its zone.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tierlake.operators import profile, quality, resolve, shape
from tierlake.plans import panel
from tierlake.sources import readers, schemas, sinks

SOURCES = ("income", "density", "price")


@dataclass(frozen=True)
class Source:
    """A raw source: format tag (csv, json_array or json_lines), files, schema and renames."""

    name: str
    fmt: str
    paths: tuple[str, ...]
    schema: StructType
    renames: Mapping[str, str] = field(default_factory=dict)


def income_source(paths: Sequence[str]) -> Source:
    return Source("income", "csv", tuple(paths), schemas.INCOME_CSV)


def density_source(paths: Sequence[str]) -> Source:
    return Source("density", "json_array", tuple(paths), schemas.DENSITY_JSON, schemas.DENSITY_RENAMES)


def price_source(paths: Sequence[str]) -> Source:
    return Source("price", "json_lines", tuple(paths), schemas.PRICE_JSON, schemas.PRICE_RENAMES)


def landed(spark: SparkSession, source: Source, load_time: dt.datetime | None = None) -> DataFrame:
    """The landing table of a source: safe names and the load time, values untouched."""
    raw = readers.scan_source(spark, source.fmt, list(source.paths), source.schema)
    return shape.stamp_load_time(shape.rename_columns(raw, source.renames), load_time)


def land_source(
    spark: SparkSession,
    source: Source,
    path: str,
    *,
    force: bool = False,
    load_time: dt.datetime | None = None,
    fmt: str = "parquet",
) -> sinks.WriteOutcome:
    """Land one source at ``path``, replacing the landing table whole."""
    return sinks.write_once(spark, lambda: landed(spark, source, load_time), path, force=force, fmt=fmt)


def outcome_table(spark: SparkSession, rows: Sequence[tuple], schema: str) -> DataFrame:
    """A job report (one row per table the job handled) as a DataFrame."""
    return spark.createDataFrame(list(rows), schema)


def land_sources(
    spark: SparkSession,
    sources: Sequence[Source],
    landing_root: str,
    *,
    force: bool = False,
    load_time: dt.datetime | None = None,
    fmt: str = "parquet",
) -> DataFrame:
    """Land every source under ``landing_root/<name>``; report (source, landed_rows)."""
    rows = []
    for s in sources:
        out = land_source(spark, s, f"{landing_root}/{s.name}", force=force, load_time=load_time, fmt=fmt)
        rows.append((s.name, out.rows))
    return outcome_table(spark, rows, "source string, landed_rows bigint")


FORMATTERS = {
    "income": lambda df: panel.format_income(df),
    "density": panel.format_density,
    "price": panel.format_price,
}

REJECTS = {"income": lambda df: panel.income_rejects(df), "price": panel.price_rejects}

FORMATTED_SCHEMAS = {
    "income": schemas.INCOME_FORMATTED,
    "density": schemas.DENSITY_FORMATTED,
    "price": schemas.PRICE_FORMATTED,
}


def format_source(
    spark: SparkSession, name: str, landing: DataFrame, formatted_root: str, *, force: bool = False, fmt: str = "parquet"
) -> sinks.WriteOutcome:
    """Format one landed table into ``formatted_root/<name>``, one folder per year.

    Income and price also write what they drop, with the reason, to
    ``formatted_root/<name>_rejects``, so kept and dropped rows account for every landed row.  They
    are written first, and again if they are missing, so that a stop in between loses nothing.
    """
    path, rejects = f"{formatted_root}/{name}", f"{formatted_root}/{name}_rejects"
    if name in REJECTS and (force or not all(sinks.has_finished_write(spark, p) for p in (path, rejects))):
        sinks.overwrite_sink(REJECTS[name](landing), rejects, fmt)
    return sinks.write_once(spark, lambda: FORMATTERS[name](landing), path, force=force, fmt=fmt, partition_by=["year"])


def format_sources(
    spark: SparkSession, landing: Mapping[str, DataFrame], formatted_root: str, *, force: bool = False, fmt: str = "parquet"
) -> DataFrame:
    """Format every landed table; report (source, formatted_rows), NULL rows when skipped."""
    rows = []
    for name in SOURCES:
        if name in landing:
            out = format_source(spark, name, landing[name], formatted_root, force=force, fmt=fmt)
            rows.append((name, out.rows))
    return outcome_table(spark, rows, "source string, formatted_rows bigint")


def read_formatted(spark: SparkSession, formatted_root: str, name: str, fmt: str = "parquet") -> DataFrame:
    return readers.table_scan(spark, f"{formatted_root}/{name}", FORMATTED_SCHEMAS[name], fmt)


# ---------------------------------------------------------------------------------------------
# Publishing


@dataclass
class PublishReport:
    """What publishing did: the six check rows, whether the table was written, row counts."""

    checks: DataFrame
    action: str
    passed: bool
    rows: int | None
    class_balance: dict


PUBLISH_CHECK_SCHEMA = "check string, observed bigint, passed boolean"


def publish_checks(
    income: DataFrame, price: DataFrame, features: DataFrame, spec: panel.PanelSpec = panel.DEFAULT
) -> DataFrame:
    """The six publishing checks, all measured: resolution first, then the table's contract."""
    dim = panel.name_dimension(income, spec)
    unresolved = resolve.unresolved_names(panel.in_years(price, spec), dim, "neigh_name").agg(
        F.lit("unresolved_names").alias("check"), F.count(F.lit(1)).alias("observed")
    )
    contract = list(spec.contract)
    layout_bad = sum(1 for r in quality.layout_rows(features.columns, contract) if r[3] != "ok")
    null_cols = [c for c in contract if c != panel.NAME and c in features.columns]
    nulls = sum((F.count_if(F.col(c).isNull()) for c in null_cols), F.lit(0))
    fused = features.agg(
        F.count(F.lit(1)).alias("n"),
        nulls.alias("nulls"),
        F.coalesce(quality.distinct_with_null("price_tier"), F.lit(0)).alias("classes"),
    )
    dup = quality.duplicate_keys(features, [panel.CODE, panel.YEAR]).agg(F.count(F.lit(1)).alias("dup"))
    minimum = len(spec.labels)
    fused_rows = fused.select(
        F.explode(
            F.array(
                F.struct(F.lit("not_empty").alias("check"), F.col("n").alias("observed")),
                F.struct(F.lit("columns").alias("check"), F.lit(layout_bad).cast("long").alias("observed")),
                F.struct(F.lit("no_nulls").alias("check"), F.col("nulls").cast("long").alias("observed")),
                F.struct(F.lit("min_classes").alias("check"), F.col("classes").cast("long").alias("observed")),
            )
        ).alias("m")
    ).select("m.*")
    unique = dup.select(F.lit("unique_key").alias("check"), F.col("dup").alias("observed"))
    allrows = unresolved.unionByName(fused_rows).unionByName(unique)
    order = F.array(*[F.lit(c) for c in ("unresolved_names", "not_empty", "columns", "no_nulls", "unique_key", "min_classes")])
    passed = (
        F.when(F.col("check") == "not_empty", F.col("observed") > 0)
        .when(F.col("check") == "min_classes", F.col("observed") >= minimum)
        .otherwise(F.col("observed") == 0)
    )
    return allrows.select("check", F.col("observed").cast("long"), passed.alias("passed")).orderBy(
        F.array_position(order, F.col("check"))
    )


def publish_feature_table(
    spark: SparkSession,
    income: DataFrame,
    density: DataFrame,
    price: DataFrame,
    path: str,
    *,
    spec: panel.PanelSpec = panel.DEFAULT,
    force: bool = False,
    fmt: str = "parquet",
) -> PublishReport:
    """Build the feature table, check it, and write it by year only if every check passes.

    The table is persisted for the checks and the write, and released afterwards.
    """
    if not force and sinks.has_finished_write(spark, path):
        empty = spark.createDataFrame([], PUBLISH_CHECK_SCHEMA)
        return PublishReport(empty, "skipped", True, None, {})
    features = panel.feature_table(income, density, price, spec).persist()
    try:
        rows = publish_checks(income, price, features, spec).collect()
        checks = spark.createDataFrame([tuple(r) for r in rows], PUBLISH_CHECK_SCHEMA)
        ok = all(r["passed"] for r in rows)
        if not ok:
            return PublishReport(checks, "failed", False, None, {})
        n = sinks.counted_write(features, path, fmt, ["year"])
        balance = {r[0]: r[1] for r in profile.class_counts(features, "price_tier").collect()}
        return PublishReport(checks, "written", True, n, balance)
    finally:
        features.unpersist()
