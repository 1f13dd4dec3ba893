"""Table profiles: counts, copies, fingerprints."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tierlake.operators.shape import all_null


def row_count(df: DataFrame, label_col: str, label: str) -> DataFrame:
    return df.agg(F.lit(label).alias(label_col), F.count(F.lit(1)).alias("rows"))


def malformed_rows(df: DataFrame, table: str, ignore: Sequence[str] = ("_ingested_at",)) -> DataFrame:
    """Rows in which every column but ``ignore`` is NULL, beside the table's row count."""
    cols = [c for c in df.columns if c not in ignore]
    return df.agg(
        F.lit(table).alias("table_name"),
        F.count_if(all_null(cols)).alias("malformed_rows"),
        F.count(F.lit(1)).alias("total_rows"),
    )


def fold_copies(df: DataFrame, stamp: str, first: str = "first_landed", last: str = "last_landed") -> DataFrame:
    """One row per group of rows equal in every column but ``stamp`` (NULL equals NULL).

    A group of copies is aggregated map-side before the shuffle, so even a group holding a
    large share of the table costs one partial row per task.
    """
    content = [c for c in df.columns if c != stamp]
    return df.groupBy(*content).agg(
        F.min(stamp).alias(first), F.max(stamp).alias(last), F.count(F.lit(1)).alias("copies")
    )


def class_counts(df: DataFrame, label: str) -> DataFrame:
    return df.groupBy(label).agg(F.count(F.lit(1)).alias("rows"))


def schema_fingerprint(df: DataFrame, schema: StructType | None = None) -> DataFrame:
    """First 16 hex digits of SHA-256 over ``<row count>|<schema.simpleString()>``.

    Values do not enter, so tables with equal count and schema share the fingerprint.  ``schema`` is
    that of a table with one row per row of ``df``, when ``df`` stands in for it.
    """
    schema_text = (schema or df.schema).simpleString()
    text = F.concat(F.count(F.lit(1)).cast("string"), F.lit("|" + schema_text))
    return df.agg(F.substring(F.sha2(text, 256), 1, 16).alias("fingerprint"))


def content_fingerprint(df: DataFrame) -> DataFrame:
    """Row count and a 16-hex-digit digest of the schema and every row's values.

    Each row is hashed twice (64-bit xxHash with two different prefixes; NULL flags are hashed
    too, so NULLs in different columns differ) and the hashes are summed as exact decimals.
    Sums do not depend on row order or partitioning, and every copy of a repeated row counts.
    """
    cols = [F.col(f"`{c}`") for c in df.columns]
    parts = []
    for c in cols:
        parts += [c, c.isNull()]
    h1 = F.xxhash64(F.lit("a"), *parts).cast("decimal(38,0)")
    h2 = F.xxhash64(F.lit("b"), *parts).cast("decimal(38,0)")
    agg = df.agg(
        F.count(F.lit(1)).alias("rows"),
        F.coalesce(F.sum(h1), F.lit(0)).alias("s1"),
        F.coalesce(F.sum(h2), F.lit(0)).alias("s2"),
    )
    text = F.concat_ws("|", F.col("rows").cast("string"), F.lit(df.schema.simpleString()),
                       F.col("s1").cast("string"), F.col("s2").cast("string"))
    return agg.select("rows", F.substring(F.sha2(text, 256), 1, 16).alias("fingerprint"))
