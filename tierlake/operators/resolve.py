"""Entity resolution by name: dimension, matching, and the checks around it.

The feed's own ids are not neighbourhood codes, so the price feed is attached to the official
codes by its names.  A name key is compared exactly after :func:`normalize_key`; there is no
accent folding and no fuzzy matching.

The dimension grows with the number of places, so no join here forces a broadcast: Spark
broadcasts it when its measured size is under the session's threshold and shuffles otherwise.
Rows with a NULL name can never match and are kept out of the join, so a flood of NULL names
does not pile up in the one shuffle partition that NULL keys hash to.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierlake.functions import normalize_key

KEY = "name_key"


def distinct_dimension(df: DataFrame, code: str, name: str, key: str = KEY) -> DataFrame:
    """Distinct (code, name) pairs, names compared exactly, with their normalised name key."""
    return df.select(code, name).distinct().withColumn(key, normalize_key(name))


def resolve_by_name(
    facts: DataFrame, dimension: DataFrame, fact_name: str, code: str, key: str = KEY
) -> DataFrame:
    """Attach ``code`` to every fact row by name key.

    One output row per dimension pair whose key equals the row's key; a row with no match or a
    NULL name gives one row with a NULL code.  The dimension is the output of
    :func:`distinct_dimension`.
    """
    keyed = facts.withColumn(key, normalize_key(fact_name))
    dim = dimension.where(F.col(key).isNotNull()).select(key, code)
    matched = keyed.where(F.col(key).isNotNull()).join(dim, key, "left")
    unmatched = keyed.where(F.col(key).isNull()).withColumn(code, F.lit(None).cast(dim.schema[code].dataType))
    return matched.unionByName(unmatched).drop(key)


def unmatched_rows(facts: DataFrame, dimension: DataFrame, fact_name: str, key: str = KEY) -> DataFrame:
    """Fact rows whose name matches no dimension key (NULL names included)."""
    keyed = facts.withColumn(key, normalize_key(fact_name))
    dim = dimension.where(F.col(key).isNotNull()).select(key).distinct()
    missing = keyed.where(F.col(key).isNotNull()).join(dim, key, "left_anti")
    return missing.unionByName(keyed.where(F.col(key).isNull())).drop(key)


def unresolved_names(facts: DataFrame, dimension: DataFrame, fact_name: str, key: str = KEY) -> DataFrame:
    """One row per distinct raw name that resolves to no code, with the count of its rows."""
    return (
        unmatched_rows(facts, dimension, fact_name, key)
        .groupBy(fact_name)
        .agg(F.count(F.lit(1)).alias("price_rows"))
    )


def ambiguous_names(dimension: DataFrame, code: str, key: str = KEY) -> DataFrame:
    """Name keys held by two or more distinct codes, with the sorted list of those codes."""
    pairs = dimension.where(F.col(key).isNotNull()).select(key, code).distinct()
    return (
        pairs.groupBy(key)
        .agg(F.count(F.lit(1)).alias("codes"), F.sort_array(F.collect_list(code)).alias("code_list"))
        .where(F.col("codes") >= 2)
    )


def codes_by_key(dimension: DataFrame, code: str, key: str = KEY) -> DataFrame:
    """One row per name key with the array of codes it resolves to."""
    return (
        dimension.where(F.col(key).isNotNull())
        .select(key, code)
        .distinct()
        .groupBy(key)
        .agg(F.collect_list(code).alias("codes"))
    )


def offender_sample(names: DataFrame, column: str, n: int = 5) -> DataFrame:
    """Up to ``n`` distinct values to quote in an error message, by code point, NULL first."""
    return names.select(column).distinct().orderBy(F.col(column).asc_nulls_first()).limit(n)
