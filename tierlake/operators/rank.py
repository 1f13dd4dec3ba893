"""Ranking within groups: equal-count buckets, percent ranks and order statistics.

A group can hold a fifth of a panel, so no task sorts one.  ``earlier_totals`` sorts all rows over
the cluster by group and order, counts each task's share of each group, and adds what earlier tasks
hold to each row's number within its task.  Exact ranks, buckets and order statistics follow by
arithmetic.  Ties are settled by the remaining columns, so the result doesn't depend on the order or
the partitioning of the input.

The approximate operators answer the same questions from per-group quantile sketches, within a
stated rank error, without sorting at all.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import MapType

from tierlake.plans.tables import materialized

_P = "__rk_"


def _names(cols: str | Sequence[str]) -> list[str]:
    return [cols] if isinstance(cols, str) else list(cols)


def _join_null_safe(left: DataFrame, right: DataFrame, on: Sequence[str], how: str = "inner") -> DataFrame:
    """Equi-join on ``on`` where NULL equals NULL; keeps the left copies of the key columns."""
    renamed = right.select(
        *[F.col(c).alias(_P + "r_" + c) if c in on else F.col(c) for c in right.columns]
    )
    cond = reduce(lambda a, b: a & b, [left[c].eqNullSafe(renamed[_P + "r_" + c]) for c in on])
    joined = left.join(renamed, cond, how)
    return joined.drop(*[_P + "r_" + c for c in on])


def earlier_totals(df: DataFrame, group: Sequence[str], order: Sequence[str], weight: str | None = None) -> DataFrame:
    """``df`` with ``__rk_before`` and ``__rk_total``: summed ``weight`` of earlier rows and of the group.

    Rows are ordered ascending, NULL first, by ``order`` and then by the remaining columns; without
    ``weight`` each row weighs 1.  The sorted rows are written once with the number of their range,
    so that counts and rows come from the same cut even if a task is repeated.
    """
    rest = [f.name for f in df.schema if f.name not in (*group, *order) and not isinstance(f.dataType, MapType)]
    sequence = [F.col(f"`{c}`").asc_nulls_first() for c in (*order, *rest)]
    # The row id lets copies of one row lie in several ranges.
    numbered = df.withColumn(_P + "row", F.monotonically_increasing_id())
    dealt = numbered.repartitionByRange(*[F.col(g).asc_nulls_first() for g in group], *sequence, _P + "row")
    rows = materialized(dealt.withColumn(_P + "range", F.spark_partition_id()), "ranked")
    one = F.lit(1).cast("long") if weight is None else F.col(weight)
    shares = rows.groupBy(*group, _P + "range").agg(F.sum(one).alias(_P + "share"))
    earlier = Window.unboundedPreceding, -1
    in_group = Window.partitionBy(*group)
    shares = shares.select(
        *group, _P + "range", F.sum(_P + "share").over(in_group).alias(_P + "total"),
        F.coalesce(F.sum(_P + "share").over(in_group.orderBy(_P + "range").rowsBetween(*earlier)), F.lit(0)).alias(_P + "offset"),
    )
    in_range = Window.partitionBy(*group, _P + "range").orderBy(*sequence, _P + "row").rowsBetween(*earlier)
    placed = _join_null_safe(rows.withColumn(_P + "within", F.coalesce(F.sum(one).over(in_range), F.lit(0))), shares, [*group, _P + "range"])
    return placed.select(*[F.col(f"`{c}`") for c in df.columns], (F.col(_P + "offset") + F.col(_P + "within")).alias(_P + "before"), _P + "total")


def _bucket_of(position: Column, n: Column, k: int) -> Column:
    """Bucket (1..k) of 1-based ``position`` among ``n`` rows cut into k near-equal runs.

    With q = n div k and r = n mod k, buckets 1..r hold q + 1 rows and the rest hold q.
    """
    q = F.floor(n / F.lit(k)).cast("long")
    r = n - q * k
    head = r * (q + 1)
    first = F.ceil(position / (q + 1))
    rest = r + F.ceil((position - head) / F.nullif(q, F.lit(0)))
    return F.when(position <= head, first).otherwise(rest).cast("int")


def group_tiers(df: DataFrame, group: str | Sequence[str], value: str, tiebreak: str, k: int, out: str = "bucket") -> DataFrame:
    """Cut each group, ordered by (value, tiebreak, other columns) ascending with NULL first, into k
    consecutive buckets numbered 1..k whose sizes differ by at most one, larger first.
    """
    placed = earlier_totals(df, _names(group), [value, tiebreak])
    return placed.select(*df.columns, _bucket_of(F.col(_P + "before") + 1, F.col(_P + "total"), k).alias(out))


def _value_totals(df: DataFrame, group: Sequence[str], value: str) -> DataFrame:
    """Distinct values of each group with their rows, the rows before them and the group's rows."""
    counts = df.groupBy(*group, value).agg(F.count(F.lit(1)).alias(_P + "rows"))
    return earlier_totals(counts, group, [value], _P + "rows")


def group_percent_rank(
    df: DataFrame, group: str | Sequence[str], value: str, out: str = "percent_rank", counted: DataFrame | None = None
) -> DataFrame:
    """(r - 1) / (n - 1) within each group, r being one plus the rows with a smaller value;
    0 for a one-row group.  Ties share a rank; there is no tie-breaker.

    Where ``df`` adds columns to a stored table, ``counted`` may name that table: values are then
    counted there, without computing ``df`` twice.
    """
    group = _names(group)
    rows = _join_null_safe(df, _value_totals(df if counted is None else counted, group, value), [*group, value])
    n, before = F.col(_P + "total"), F.col(_P + "before")
    return rows.select(*df.columns, F.when(n > 1, before / (n - 1)).otherwise(F.lit(0.0)).alias(out))


def order_statistics(df: DataFrame, group: str | Sequence[str], value: str, positions: dict[str, Column]) -> DataFrame:
    """Exact values at 1-based positions of each group's ascending order of ``value``.

    ``positions`` maps an output name to an expression of ``n`` (the group's row count, as
    ``F.col("n")``).  One row per group with ``n`` and one column per position.
    """
    group = _names(group)
    keys = _value_totals(df, group, value).withColumnRenamed(_P + "total", "n")
    before, last = F.col(_P + "before"), F.col(_P + "before") + F.col(_P + "rows")
    picks = [F.max(F.when((before < at) & (at <= last), F.col(value))).alias(name) for name, at in positions.items()]
    return keys.groupBy(*group).agg(F.first("n").alias("n"), *picks)


def approx_cutpoints(
    df: DataFrame,
    group: str | Sequence[str],
    value: str,
    fractions: Sequence[float],
    names: Sequence[str],
    accuracy: int = 10000,
) -> DataFrame:
    """Per group, values at the given quantiles from a sketch: rank error about 1/accuracy.

    The sketch is a partial aggregate, so a group never has to be sorted or held whole.
    """
    group = _names(group)
    q = df.groupBy(*group).agg(F.percentile_approx(value, list(fractions), accuracy).alias(_P + "q"))
    return q.select(*group, *[F.col(_P + "q")[i].alias(n) for i, n in enumerate(names)])


def approx_percent_rank(
    df: DataFrame,
    group: str | Sequence[str],
    value: str,
    out: str = "percent_rank",
    steps: int = 200,
    accuracy: int = 10000,
) -> DataFrame:
    """Percent rank within each group to within about 1/steps + 1/accuracy, from a sketch.

    Each group keeps ``steps + 1`` quantile values.  A row's count of smaller values lies
    between (J - 1) n / steps and J n / steps, J being the number of quantile values below the
    row's value; the midpoint is used.  Equal values get equal ranks and the rank never falls as
    the value rises.  One row per input row.
    """
    group = _names(group)
    fractions = [j / steps for j in range(steps + 1)]
    sketch = df.groupBy(*group).agg(
        F.percentile_approx(value, fractions, accuracy).alias(_P + "q"), F.count(F.lit(1)).alias(_P + "n")
    )
    rows = _join_null_safe(df, sketch, group)
    n = F.col(_P + "n")
    j = F.size(F.filter(F.col(_P + "q"), lambda c: c < F.col(value)))
    est = F.greatest(F.lit(0.0), (j - 0.5) / steps * n)
    rank = F.when(n > 1, F.least(F.lit(1.0), est / (n - 1))).otherwise(F.lit(0.0))
    return rows.select(*df.columns, rank.alias(out))
