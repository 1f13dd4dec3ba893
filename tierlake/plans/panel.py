"""The neighbourhood panel: landing, formatting and the labelled feature table.

Three sources describe neighbourhoods by year: an income index (CSV files), density measures
(a JSON array) and a price-per-metre feed (JSON Lines, keyed by name rather than by code).
The jobs below turn the landing tables into formatted tables and the formatted tables into one
labelled row per neighbourhood and year: income and density features, the income index's
percent rank within the year, and the price tier (low, mid or high tercile of the year's price
per square metre) as the label.  The label's source column is projected away.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierlake.functions import bucket_label, lenient_decimal
from tierlake.operators import rank, resolve, shape
from tierlake.plans.tables import materialized
from tierlake.sources import schemas

CODE = "Codi_Barri"
NAME = "Nom_Barri"
YEAR = "year"


@dataclass(frozen=True)
class PanelSpec:
    """Settings of the panel build.

    ``years`` is the inclusive analysis range, ``sentinels`` the codes of the unknown
    neighbourhood, and ``labels`` the tier names from the cheapest to the dearest third.
    """

    years: tuple[int, int] = (2013, 2017)
    sentinels: tuple[int, ...] = (99,)
    labels: tuple[str, ...] = ("low", "mid", "high")
    contract: tuple[str, ...] = field(default_factory=lambda: tuple(schemas.FEATURE_CONTRACT))


DEFAULT = PanelSpec()

# ---------------------------------------------------------------------------------------------
# Formatting


def income_reason(spec: PanelSpec = DEFAULT):
    """Why an income landing row is dropped by formatting, NULL when it is kept."""
    code = F.col(CODE)
    return shape.first_reason(
        [
            ("null_code", code.isNull()),
            ("sentinel", code.isin(list(spec.sentinels))),
            ("bad_index", lenient_decimal("rfd_raw").isNull()),
        ]
    )


def income_typed(landing: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Landed income renamed and cast to the formatted schema; no row is dropped.

    ``keep`` names landing columns to carry along, such as the load time.
    """
    return shape.typed_projection(
        landing,
        [
            (CODE, F.col(CODE)),
            (NAME, F.col(NAME)),
            ("Codi_Districte", F.col("Codi_Districte")),
            (YEAR, F.col("Any")),
            ("rfd_index", lenient_decimal("rfd_raw")),
            *[(c, F.col(c)) for c in keep],
        ],
    )


def format_income(landing: DataFrame, spec: PanelSpec = DEFAULT, keep: Sequence[str] = ()) -> DataFrame:
    """Formatted income: lenient index, sentinel and code-less rows dropped, index required."""
    kept = shape.drop_sentinel(landing, CODE, spec.sentinels)
    return shape.drop_nulls(income_typed(kept, keep), ["rfd_index"])


def income_rejects(landing: DataFrame, spec: PanelSpec = DEFAULT) -> DataFrame:
    """The income landing rows that :func:`format_income` drops, with the first reason."""
    tagged = landing.withColumn("reason", income_reason(spec))
    return tagged.where(F.col("reason").isNotNull()).select(
        "Any", CODE, NAME, "rfd_raw", schemas.LOAD_TIME, "reason"
    )


def format_density(landing: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Formatted density: canonical names and types, no row filtered."""
    return shape.typed_projection(
        landing,
        [
            (CODE, F.col(CODE)),
            (YEAR, F.col("Any")),
            ("population", F.col("poblacio")),
            ("density_gross", F.col("densitat_gross")),
            ("density_net", F.col("densitat_net")),
            ("surface", F.col("superficie")),
            *[(c, F.col(c)) for c in keep],
        ],
    )


def _price_elements(landing: DataFrame) -> DataFrame:
    """Every price line with each of its records, and the reason a record would be dropped.

    ``posexplode_outer`` keeps lines with NULL or empty records (position NULL), so kept and
    rejected rows come from one pass over the lines.
    """
    exploded = landing.select(
        "price_id", "neigh_name", F.posexplode_outer("info").alias("pos", "rec")
    )
    reason = shape.first_reason(
        [
            ("no_entries", F.col("pos").isNull()),
            ("null_year", F.col("rec.year").isNull()),
            ("null_price", F.col("rec.PerMeter").isNull()),
        ]
    )
    return exploded.select(
        "price_id",
        "neigh_name",
        F.col("rec.year").alias(YEAR),
        F.col("rec.PerMeter").alias("PerMeter"),
        reason.alias("reason"),
    )


def format_price(landing: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Formatted price: one row per record with both a year and a price."""
    return shape.drop_nulls(
        shape.flatten_records(landing, "info", ["neigh_name", *keep], [YEAR, "PerMeter"]), [YEAR, "PerMeter"]
    )


def price_rejects(landing: DataFrame) -> DataFrame:
    """What :func:`format_price` drops: lines without records, records without year or price."""
    return _price_elements(landing).where(F.col("reason").isNotNull())


# ---------------------------------------------------------------------------------------------
# Feature table


def in_years(df: DataFrame, spec: PanelSpec = DEFAULT, column: str = YEAR) -> DataFrame:
    lo, hi = spec.years
    return df.where(F.col(column).between(lo, hi))


def name_dimension(income: DataFrame, spec: PanelSpec | None = DEFAULT) -> DataFrame:
    """Distinct code-name pairs of formatted income (of the analysis years, unless spec is None)."""
    src = income if spec is None else in_years(income, spec)
    return resolve.distinct_dimension(src, CODE, NAME)


def resolved_price(price: DataFrame, income: DataFrame, spec: PanelSpec | None = DEFAULT) -> DataFrame:
    """Formatted price rows with the official code found by name (NULL when none matches)."""
    facts = price if spec is None else in_years(price, spec)
    return resolve.resolve_by_name(facts, name_dimension(income, spec), "neigh_name", CODE)


def panel_join(income: DataFrame, density: DataFrame, price: DataFrame, spec: PanelSpec = DEFAULT) -> DataFrame:
    """Inner join of income, density and resolved price on (code, year) in the analysis years.

    Repeated rows multiply and nothing is imputed.  The three sides are joined on the same
    keys, so one hash partitioning on (code, year) serves both joins.
    """
    inc = in_years(income, spec).select(CODE, NAME, "Codi_Districte", YEAR, "rfd_index")
    den = in_years(density, spec).select(CODE, YEAR, "population", "density_gross", "density_net", "surface")
    pri = resolved_price(price, income, spec).where(F.col(CODE).isNotNull()).select(CODE, YEAR, "PerMeter")
    joined = inc.join(den, [CODE, YEAR]).join(pri, [CODE, YEAR])
    return joined.select(*schemas.PANEL_CONTRACT, "PerMeter")


def with_tiers(panel: DataFrame, spec: PanelSpec = DEFAULT, value: str = "PerMeter") -> DataFrame:
    """Add ``bucket`` (1..k) by price within the year, code breaking ties."""
    return rank.group_tiers(panel, YEAR, value, CODE, len(spec.labels), "bucket")


def label_panel(panel: DataFrame, spec: PanelSpec = DEFAULT) -> DataFrame:
    """Tiers, income rank and tier names for a panel, in contract order.

    The joined panel is written once, and both rankings start from it.
    """
    rows = materialized(panel, "panel")
    ranked = rank.group_percent_rank(with_tiers(rows, spec), YEAR, "rfd_index", "income_rank", counted=rows)
    labelled = ranked.withColumn("price_tier", bucket_label("bucket", spec.labels))
    return shape.contract_projection(labelled, list(spec.contract))


def feature_table(income: DataFrame, density: DataFrame, price: DataFrame, spec: PanelSpec = DEFAULT) -> DataFrame:
    """The labelled panel in contract order; the raw price the label came from is dropped."""
    return label_panel(panel_join(income, density, price, spec), spec)
