"""Row-preserving reshaping: renames, casts, stamps, filters and flattening."""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierlake.functions import to_col


def rename_columns(
    df: DataFrame, renames: Mapping[str, str], keep: Sequence[str] | None = None
) -> DataFrame:
    """Give awkward column names safe names; rows, values and types are untouched.

    ``keep`` lists the source columns to keep, in output order (all of them by default);
    columns absent from ``renames`` keep their names.
    """
    cols = list(keep) if keep is not None else df.columns
    missing = [c for c in cols if c not in df.columns]
    if missing:
        raise ValueError(f"columns not in the input: {missing}")
    return df.select(*[F.col(f"`{c}`").alias(renames.get(c, c)) for c in cols])


def stamp_load_time(df: DataFrame, at: dt.datetime | None = None, column: str = "_ingested_at") -> DataFrame:
    """Add the load time of this load: ``at`` when given, else the query's start time.

    ``current_timestamp`` is fixed once per query, so every row of one load carries the same
    value without any coordination between tasks.
    """
    value = F.lit(at).cast("timestamp") if at is not None else F.current_timestamp()
    return df.withColumn(column, value)


def typed_projection(df: DataFrame, spec: Sequence[tuple[str, Column | str]]) -> DataFrame:
    """Project to a canonical schema: ``spec`` lists (output name, expression) in order.

    Expressions are meant to be lenient casts, so no row is filtered and no cast can fail.
    """
    return df.select(*[to_col(expr).alias(name) for name, expr in spec])


def drop_sentinel(df: DataFrame, column: str, sentinels: Sequence) -> DataFrame:
    """Drop rows whose ``column`` is NULL or one of the sentinel codes."""
    c = F.col(column)
    return df.where(c.isNotNull() & ~c.isin(list(sentinels)))


def drop_nulls(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop rows where any required column is NULL.  NaN is a value and is kept.

    (``DataFrame.dropna`` would also drop NaN, which is why it is not used.)
    """
    cond = F.lit(True)
    for c in columns:
        cond = cond & F.col(c).isNotNull()
    return df.where(cond)


def flatten_records(
    df: DataFrame, array_col: str, keep: Sequence[str], fields: Sequence[str] | None = None
) -> DataFrame:
    """One row per element of an array of structs, the struct's fields as columns.

    NULL or empty arrays give no row; a NULL element gives a row of NULL fields.
    """
    element_type = df.schema[array_col].dataType.elementType
    names = list(fields) if fields is not None else element_type.fieldNames()
    exploded = df.select(*keep, F.explode(array_col).alias("_element"))
    return exploded.select(*keep, *[F.col("_element").getField(n).alias(n) for n in names])


def contract_projection(df: DataFrame, contract: Sequence[str]) -> DataFrame:
    """Keep exactly the contract columns, in contract order.  A missing column is an error."""
    missing = [c for c in contract if c not in df.columns]
    if missing:
        raise ValueError(f"contract columns missing from the table: {missing}")
    return df.select(*contract)


def first_reason(rules: Sequence[tuple[str, Column]]) -> Column:
    """The name of the first rule whose condition holds, NULL when none does."""
    expr = None
    for name, cond in rules:
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr


def all_null(columns: Sequence[str]) -> Column:
    """True when every listed column is NULL (an empty array counts as a value)."""
    cond = F.lit(True)
    for c in columns:
        cond = cond & F.col(f"`{c}`").isNull()
    return cond
