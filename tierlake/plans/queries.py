"""Named queries over a landing zone folder.

Each function takes a session and the folder holding the landing tables
(``income_records``, ``density_records``, ``price_records``, ``model_runs`` and
``scored_rows``, as Parquet) and returns a DataFrame.  Queries that write (formatted tables,
sinks, publishing) write below the session's checkpoint folder, in a fresh folder per run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierlake.functions import lenient_decimal, normalize_key as name_key
from tierlake.operators import profile, rank, resolve, runs, shape
from tierlake.plans import panel, tables, zones
from tierlake.sources import readers, schemas, sinks

TIERS = panel.DEFAULT.labels


def _landing(spark: SparkSession, zone: str, name: str) -> DataFrame:
    return tables.read_table(spark, zone, name)


def _formatted(spark: SparkSession, zone: str):
    inc = panel.format_income(_landing(spark, zone, "income_records"))
    den = panel.format_density(_landing(spark, zone, "density_records"))
    pri = panel.format_price(_landing(spark, zone, "price_records"))
    return inc, den, pri


def _features(spark: SparkSession, zone: str) -> DataFrame:
    return panel.feature_table(*_formatted(spark, zone))


def _panel(spark: SparkSession, zone: str) -> DataFrame:
    return panel.panel_join(*_formatted(spark, zone))


# --- formatting ------------------------------------------------------------------------------


def lenient_cast(spark: SparkSession, zone: str) -> DataFrame:
    """The raw income index text beside its lenient numeric reading."""
    inc = _landing(spark, zone, "income_records")
    return inc.select("rfd_raw", lenient_decimal("rfd_raw").alias("rfd_index"))


def drop_sentinel(spark: SparkSession, zone: str) -> DataFrame:
    """Landed income without the unknown-neighbourhood rows and rows without a code."""
    return shape.drop_sentinel(_landing(spark, zone, "income_records"), panel.CODE, panel.DEFAULT.sentinels)


def drop_nulls(spark: SparkSession, zone: str) -> DataFrame:
    """Landed density rows with code, year and gross density present (NaN kept)."""
    return shape.drop_nulls(_landing(spark, zone, "density_records"), ["Codi_Barri", "Any", "densitat_gross"])


def typed_projection(spark: SparkSession, zone: str) -> DataFrame:
    """Landed income in the formatted schema, no row dropped."""
    return panel.income_typed(_landing(spark, zone, "income_records"))


def flatten_records(spark: SparkSession, zone: str) -> DataFrame:
    """One row per yearly record of each price line, nothing filtered."""
    return shape.flatten_records(_landing(spark, zone, "price_records"), "info", ["price_id", "neigh_name"], ["year", "PerMeter"])


def _quarantine(spark: SparkSession, zone: str, name: str) -> DataFrame:
    """Format one source and read the table of dropped rows that lies beside the formatted one."""
    root = tables.work_dir(spark, "formatted")
    zones.format_source(spark, name, _landing(spark, zone, f"{name}_records"), root)
    return readers.table_scan(spark, f"{root}/{name}_rejects")


def income_rejects(spark: SparkSession, zone: str) -> DataFrame:
    """Income rows formatting drops, with the reason, from the quarantine table."""
    return _quarantine(spark, zone, "income")


def price_rejects(spark: SparkSession, zone: str) -> DataFrame:
    """Price lines and records formatting drops, with the reason, from the quarantine table."""
    return _quarantine(spark, zone, "price")


def _format_one(spark: SparkSession, zone: str, name: str) -> DataFrame:
    root = tables.work_dir(spark, "formatted")
    landing = _landing(spark, zone, f"{name}_records")
    zones.format_source(spark, name, landing, root, force=False)
    return zones.read_formatted(spark, root, name)


def format_income(spark: SparkSession, zone: str) -> DataFrame:
    """Formatted income, written by year and read back."""
    return _format_one(spark, zone, "income")


def format_density(spark: SparkSession, zone: str) -> DataFrame:
    """Formatted density, written by year and read back."""
    return _format_one(spark, zone, "density")


def format_price(spark: SparkSession, zone: str) -> DataFrame:
    """Formatted price, written by year and read back."""
    return _format_one(spark, zone, "price")


def format_sources(spark: SparkSession, zone: str) -> DataFrame:
    """Format all three landed sources (forced) and report their formatted row counts."""
    root = tables.work_dir(spark, "formatted")
    landing = {n: _landing(spark, zone, f"{n}_records") for n in zones.SOURCES}
    return zones.format_sources(spark, landing, root, force=True)


def malformed_records(spark: SparkSession, zone: str) -> DataFrame:
    """Rows carrying no source value at all, per landing table."""
    parts = [profile.malformed_rows(_landing(spark, zone, t), t) for t in tables.LANDING_TABLES]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def dedupe_landed_rows(spark: SparkSession, zone: str) -> DataFrame:
    """Repeated and re-landed income lines folded to one row with first and last load time."""
    return profile.fold_copies(_landing(spark, zone, "income_records"), schemas.LOAD_TIME)


def row_counts(spark: SparkSession, zone: str) -> DataFrame:
    """Rows produced by each stage, from landing to the feature table (one row per panel row)."""
    landing = {n: _landing(spark, zone, f"{n}_records") for n in zones.SOURCES}
    inc, den, pri = (zones.FORMATTERS[n](landing[n]) for n in zones.SOURCES)
    stages = [(f"landing_{n}", landing[n]) for n in zones.SOURCES]
    stages += [("formatted_income", inc), ("formatted_density", den), ("formatted_price", pri)]
    stages += [("feature_table", panel.panel_join(inc, den, pri))]
    parts = [profile.row_count(df, "stage", name) for name, df in stages]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def table_scan(spark: SparkSession, zone: str) -> DataFrame:
    """Formatted income stored by year, read back with year in its schema place."""
    return format_income(spark, zone)


def range_scan(spark: SparkSession, zone: str) -> DataFrame:
    """Chosen columns of stored formatted income for 2013 to 2017 (other folders unread)."""
    root = tables.work_dir(spark, "formatted")
    zones.format_source(spark, "income", _landing(spark, zone, "income_records"), root)
    lo, hi = panel.DEFAULT.years
    cols = ["Codi_Barri", "year", "Nom_Barri", "Codi_Districte", "rfd_index"]
    return readers.range_scan(spark, f"{root}/income", "year", lo, hi, cols, schemas.INCOME_FORMATTED)


def partitioned_sink(spark: SparkSession, zone: str) -> DataFrame:
    """Formatted income written one folder per year: rows stored per folder."""
    out = tables.work_dir(spark, "partitioned")
    sinks.partitioned_sink(panel.format_income(_landing(spark, zone, "income_records")), out, ["year"])
    if not sinks.has_finished_write(spark, out):
        raise RuntimeError(f"no commit marker at {out}")
    stored = readers.table_scan(spark, out, schemas.INCOME_FORMATTED)
    return stored.groupBy("year").agg(F.count(F.lit(1)).alias("rows"))


def content_fingerprint(spark: SparkSession, zone: str) -> DataFrame:
    """Row count and order-independent value digest of formatted income."""
    return profile.content_fingerprint(panel.format_income(_landing(spark, zone, "income_records")))


# --- resolution ------------------------------------------------------------------------------


def normalize_key(spark: SparkSession, zone: str) -> DataFrame:
    """Every price line's name beside its join key."""
    p = _landing(spark, zone, "price_records")
    return p.select("price_id", "neigh_name", name_key("neigh_name").alias("name_key"))


def distinct_dimension(spark: SparkSession, zone: str) -> DataFrame:
    """Distinct code-name pairs of formatted income in the analysis years, with name keys."""
    inc = panel.format_income(_landing(spark, zone, "income_records"))
    return panel.name_dimension(inc)


def resolve_by_name(spark: SparkSession, zone: str) -> DataFrame:
    """Formatted price rows (all years) with the code their name resolves to."""
    inc, _, pri = _formatted(spark, zone)
    return panel.resolved_price(pri, inc, spec=None).select("neigh_name", "year", "PerMeter", "Codi_Barri")


def unresolved_names(spark: SparkSession, zone: str) -> DataFrame:
    """Price names of the analysis years that resolve to no code, with their row counts."""
    inc, _, pri = _formatted(spark, zone)
    return resolve.unresolved_names(panel.in_years(pri), panel.name_dimension(inc), "neigh_name")


def ambiguous_names(spark: SparkSession, zone: str) -> DataFrame:
    """Name keys that map to several codes in the analysis years."""
    inc = panel.format_income(_landing(spark, zone, "income_records"))
    return resolve.ambiguous_names(panel.name_dimension(inc), panel.CODE)


def offender_sample(spark: SparkSession, zone: str) -> DataFrame:
    """The first five unresolved price names, in code-point order with NULL first."""
    return resolve.offender_sample(unresolved_names(spark, zone), "neigh_name", 5)


def price_id_code_agreement(spark: SparkSession, zone: str) -> DataFrame:
    """How often a price line's own id equals a code its name resolves to."""
    inc = panel.format_income(_landing(spark, zone, "income_records"))
    keyed = resolve.codes_by_key(panel.name_dimension(inc, spec=None), panel.CODE)
    lines = _landing(spark, zone, "price_records").withColumn("name_key", name_key("neigh_name"))
    matched = lines.join(keyed, "name_key", "left")
    return matched.agg(
        F.count(F.lit(1)).alias("price_lines"),
        F.count_if(F.col("codes").isNotNull()).alias("resolved_lines"),
        F.count_if(F.coalesce(F.array_contains("codes", F.col("price_id")), F.lit(False))).alias("aligned_lines"),
    )


# --- panel -----------------------------------------------------------------------------------


def panel_join(spark: SparkSession, zone: str) -> DataFrame:
    """Income, density and resolved price joined on code and year, analysis years only."""
    return _panel(spark, zone)


def contract_projection(spark: SparkSession, zone: str) -> DataFrame:
    """The panel cut to the contract's columns, which drops the raw price."""
    return shape.contract_projection(_panel(spark, zone), schemas.PANEL_CONTRACT)


def group_tiers(spark: SparkSession, zone: str) -> DataFrame:
    """Price terciles per year (bucket 1 to 3), code breaking price ties."""
    tiered = panel.with_tiers(_panel(spark, zone))
    return tiered.select("Codi_Barri", "year", "PerMeter", "bucket")


def group_percent_rank(spark: SparkSession, zone: str) -> DataFrame:
    """Income index percent rank within each year."""
    p = _panel(spark, zone)
    ranked = rank.group_percent_rank(p, "year", "rfd_index", "income_rank")
    return ranked.select("Codi_Barri", "year", "rfd_index", "income_rank")


def bucket_label(spark: SparkSession, zone: str) -> DataFrame:
    """Price buckets named low, mid and high."""
    from tierlake.functions import bucket_label as label

    tiered = panel.with_tiers(_panel(spark, zone))
    return tiered.select("Codi_Barri", "year", "bucket", label("bucket", TIERS).alias("price_tier"))


def feature_table(spark: SparkSession, zone: str) -> DataFrame:
    """The labelled neighbourhood-year panel."""
    return _features(spark, zone)


def class_balance(spark: SparkSession, zone: str) -> DataFrame:
    """Feature rows per price tier."""
    return profile.class_counts(_features(spark, zone), "price_tier")


def tier_value_agreement(spark: SparkSession, zone: str) -> DataFrame:
    """Per year, how many count-based tiers equal the tiers value cut points give."""
    tiered = panel.with_tiers(_panel(spark, zone))
    n = F.col("n")
    cuts = rank.order_statistics(tiered, "year", "PerMeter", {"c1": F.ceil(n / 3), "c2": F.ceil(2 * n / 3)})
    joined = tiered.join(F.broadcast(cuts), "year")  # one row per analysis year
    v = F.col("PerMeter")
    value_bucket = F.when(v <= F.col("c1"), 1).when(v <= F.col("c2"), 2).otherwise(3)
    return joined.groupBy("year").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(F.col("bucket") == value_bucket).alias("agreeing_rows")
    )


def panel_coverage(spark: SparkSession, zone: str) -> DataFrame:
    """Per analysis year: codes covered by each source and by the three-way join."""
    inc, den, pri = _formatted(spark, zone)
    lo, hi = panel.DEFAULT.years
    years = spark.range(lo, hi + 1).select(F.col("id").cast("int").alias("year"))

    def codes(df, name):
        return panel.in_years(df).where(F.col("Codi_Barri").isNotNull()).groupBy("year").agg(
            F.count_distinct("Codi_Barri").alias(name)
        )

    joined = panel.panel_join(inc, den, pri).groupBy("year").agg(
        F.count_distinct("Codi_Barri").alias("joined_codes"), F.count(F.lit(1)).alias("joined_rows")
    )
    out = years
    for part in (
        codes(inc, "income_codes"),
        codes(den, "density_codes"),
        codes(panel.resolved_price(pri, inc), "price_codes"),
        joined,
    ):
        out = out.join(part, "year", "left")
    cols = ["income_codes", "density_codes", "price_codes", "joined_codes", "joined_rows"]
    return out.select("year", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in cols])


def approx_tier_cutpoints(spark: SparkSession, zone: str) -> DataFrame:
    """Sketch-based tercile cut points of price per year."""
    return rank.approx_cutpoints(_panel(spark, zone), "year", "PerMeter", [1 / 3, 2 / 3], ["cut_low_mid", "cut_mid_high"])


def approx_income_rank(spark: SparkSession, zone: str) -> DataFrame:
    """Sketch-based income percent rank per year, within 0.01 of the exact rank."""
    ranked = rank.approx_percent_rank(_panel(spark, zone), "year", "rfd_index", "income_rank")
    return ranked.select("Codi_Barri", "year", "rfd_index", "income_rank")


def canonical_order(spark: SparkSession, zone: str) -> DataFrame:
    """The feature table sorted on every column, left to right, NULL first."""
    ft = _features(spark, zone)
    return ft.orderBy(*[F.col(c).asc_nulls_first() for c in ft.columns])


def data_fingerprint(spark: SparkSession, zone: str) -> DataFrame:
    """Version name of the feature table from its schema and its row count, which is the panel's."""
    return profile.schema_fingerprint(_panel(spark, zone), schemas.FEATURE_TABLE)


def publish_feature_table(spark: SparkSession, zone: str) -> DataFrame:
    """Build, check and (when every check passes) write the feature table; the check rows."""
    inc, den, pri = _formatted(spark, zone)
    report = zones.publish_feature_table(spark, inc, den, pri, tables.work_dir(spark, "features"), force=True)
    return report.checks


# --- gates -----------------------------------------------------------------------------------


# --- run history -----------------------------------------------------------------------------


def run_table(spark: SparkSession, zone: str) -> DataFrame:
    """Run-history rows with recomputed metrics, appended to a run table."""
    rows = runs.run_table(_landing(spark, zone, "scored_rows"), _landing(spark, zone, "model_runs"), TIERS)
    out = tables.shared_dir(spark, "run_history", zone)
    sinks.overwrite_sink(rows, out, mode="append")
    return rows


def model_leaderboard(spark: SparkSession, zone: str) -> DataFrame:
    """Finished runs ranked per training call by logged accuracy; rank 1 is best."""
    return runs.model_leaderboard(_landing(spark, zone, "model_runs"))


def metrics_long(spark: SparkSession, zone: str) -> DataFrame:
    """One row per run and logged metric."""
    return runs.metrics_long(_landing(spark, zone, "model_runs"))


def finished_run_lookup(spark: SparkSession, zone: str) -> DataFrame:
    """Per experiment and data fingerprint, the latest finished run to reuse, or none."""
    return runs.finished_run_lookup(_landing(spark, zone, "model_runs"))


def model_versions(spark: SparkSession, zone: str) -> DataFrame:
    """Registry versions per model name from the run history; the latest is Production."""
    return runs.model_versions(_landing(spark, zone, "model_runs"))


# --- panel reports ---------------------------------------------------------------------------


def tier_transitions(spark: SparkSession, zone: str) -> DataFrame:
    """How neighbourhoods move between price tiers from one panel year to their next one.

    Per code, each year is paired with the next year the code appears in; every distinct tier
    of the first year is paired with every distinct tier of the second (repeated keys can hold
    two tiers).  Counts distinct codes per (from_year, to_year, from_tier, to_tier).  The window
    is partitioned by code, so each task holds a handful of rows per neighbourhood.
    """
    from pyspark.sql import Window

    tiers = _features(spark, zone).select("Codi_Barri", "year", "price_tier").distinct()
    years = tiers.select("Codi_Barri", "year").distinct()
    nxt = years.withColumn("to_year", F.lead("year").over(Window.partitionBy("Codi_Barri").orderBy("year")))
    pairs = nxt.where(F.col("to_year").isNotNull())
    a = tiers.withColumnRenamed("price_tier", "from_tier")
    b = tiers.select("Codi_Barri", F.col("year").alias("to_year"), F.col("price_tier").alias("to_tier"))
    moves = pairs.join(a, ["Codi_Barri", "year"]).join(b, ["Codi_Barri", "to_year"])
    return moves.groupBy(F.col("year").alias("from_year"), "to_year", "from_tier", "to_tier").agg(
        F.count_distinct("Codi_Barri").alias("neighbourhoods")
    )


def quarantine_summary(spark: SparkSession, zone: str) -> DataFrame:
    """Rows that formatting drops, per source, reason and year."""
    inc = panel.income_rejects(_landing(spark, zone, "income_records")).select(
        F.lit("income").alias("source"), "reason", F.col("Any").alias("year")
    )
    pri = panel.price_rejects(_landing(spark, zone, "price_records")).select(
        F.lit("price").alias("source"), "reason", "year"
    )
    return inc.unionByName(pri).groupBy("source", "reason", "year").agg(F.count(F.lit(1)).alias("rows"))


def district_tier_mix(spark: SparkSession, zone: str) -> DataFrame:
    """Feature rows per district and year in each price tier (tiers as columns).

    The tier values are fixed, so the pivot needs no extra pass to find them, and the counts
    are combined map-side before the shuffle, which a large district would otherwise skew.
    """
    ft = _features(spark, zone)
    return ft.groupBy("Codi_Districte", "year").agg(
        *[F.count_if(F.col("price_tier") == t).alias(t) for t in TIERS], F.count(F.lit(1)).alias("rows")
    )


def price_feature_correlation(spark: SparkSession, zone: str) -> DataFrame:
    """Per analysis year, Pearson correlation of price per square metre with each feature.

    A first look at whether income and density carry the signal the tier models learn; one
    aggregate per year, combined map-side, over the joined panel.
    """
    features = ["rfd_index", "population", "density_gross", "density_net", "surface"]
    p = _panel(spark, zone)
    return p.groupBy("year").agg(
        F.count(F.lit(1)).alias("rows"),
        *[F.corr(F.col("PerMeter"), F.col(c).cast("double")).alias(f"corr_{c}") for c in features],
    )
