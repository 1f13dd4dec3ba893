"""The distributed ranking gives the rows of Spark's window functions."""

import math
import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tierlake.operators import rank


def random_rows(seed, n=400):
    rnd = random.Random(seed)
    rows = []
    for _ in range(n):
        g = rnd.choice([1, 1, 1, 2, 3, None])
        v = rnd.choice([None, 1.0, 2.0, 2.0, 3.5]) if rnd.random() < 0.3 else float(rnd.randint(0, 40))
        rows.append((g, v, rnd.randint(0, 30), rnd.random()))
    rows += [(4, 7.0, 1, 0.5)] * 5 + [(5, 1.0, 1, 0.1)]
    return rows


def by_window(df):
    w = Window.partitionBy("g").orderBy(F.asc_nulls_first("v"), F.asc_nulls_first("t"))
    return df.withColumn("bucket", F.ntile(3).over(w))


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_tiers_and_percent_rank_match_windows(spark, seed):
    df = spark.createDataFrame(random_rows(seed), "g int, v double, t int, x double")
    a = by_window(df)
    b = rank.group_tiers(df, "g", "v", "t", 3)
    key = lambda r: (str(r.g), str(r.v), r.t, r.x)
    assert sorted(((r.g, r.v, r.t, r.bucket) for r in a.collect()), key=str) == sorted(
        ((r.g, r.v, r.t, r.bucket) for r in b.collect()), key=str
    )
    pa = df.withColumn("pr", F.percent_rank().over(Window.partitionBy("g").orderBy(F.asc_nulls_first("v"))))
    pb = rank.group_percent_rank(df, "g", "v", "pr")
    assert sorted(((r.g, r.v, r.t, r.x, round(r.pr, 12)) for r in pa.collect()), key=str) == sorted(
        ((r.g, r.v, r.t, r.x, round(r.pr, 12)) for r in pb.collect()), key=str
    )


def test_tied_rows_keep_their_tier_in_any_order(spark):
    """300 rows tied on value and tiebreak across both tier borders."""
    rows = [(1, 5.0, 7, i / 300) for i in range(300)]
    tiers = [
        {r.x: r.bucket for r in rank.group_tiers(spark.createDataFrame(given, "g int, v double, t int, x double").repartition(n), "g", "v", "t", 3).collect()}
        for given, n in ((rows, 1), (rows[::-1], 1), (rows[::-1], 7))
    ]
    assert tiers[0] == tiers[1] == tiers[2] and len(tiers[0]) == 300


def test_bucket_sizes_and_monotonic(spark):
    df = spark.createDataFrame([(1, float(i % 17), i) for i in range(100)], "g int, v double, t int")
    rows = rank.group_tiers(df, "g", "v", "t", 3).collect()
    sizes = [sum(1 for r in rows if r.bucket == b) for b in (1, 2, 3)]
    assert sizes == [34, 33, 33]
    ordered = sorted(rows, key=lambda r: (r.v, r.t))
    assert all(a.bucket <= b.bucket for a, b in zip(ordered, ordered[1:]))


def test_one_row_group(spark):
    df = spark.createDataFrame([(1, 5.0, 1)], "g int, v double, t int")
    assert rank.group_tiers(df, "g", "v", "t", 3).first().bucket == 1
    assert rank.group_percent_rank(df, "g", "v", "pr").first().pr == 0.0


def test_approx_rank_within_bound(spark):
    rnd = random.Random(7)
    rows = [(y, float(rnd.randint(0, 500))) for y in (1, 2) for _ in range(3000)]
    df = spark.createDataFrame(rows, "g int, v double")
    exact = rank.group_percent_rank(df, "g", "v", "e")
    both = rank.approx_percent_rank(exact, "g", "v", "a").collect()
    assert max(abs(r.a - r.e) for r in both) <= 0.01
    assert all(0.0 <= r.a <= 1.0 for r in both)


def test_approx_cutpoints_rank_error(spark):
    rows = [(1, float(i)) for i in range(3000)]
    df = spark.createDataFrame(rows, "g int, v double")
    c = rank.approx_cutpoints(df, "g", "v", [1 / 3, 2 / 3], ["a", "b"]).first()
    for cut, target in ((c.a, 1 / 3), (c.b, 2 / 3)):
        at_most = sum(1 for _, v in rows if v <= cut) / len(rows)
        below = sum(1 for _, v in rows if v < cut) / len(rows)
        assert below - 0.01 <= target <= at_most + 0.01


def test_order_statistics(spark):
    rnd = random.Random(11)
    rows = [(g, float(rnd.randint(0, 50))) for g in (1, 2) for _ in range(97)]
    df = spark.createDataFrame(rows, "g int, v double")
    n = F.col("n")
    got = {r.g: (r.n, r.a, r.b) for r in rank.order_statistics(df, "g", "v", {"a": F.ceil(n / 3), "b": F.ceil(2 * n / 3)}).collect()}
    for g in (1, 2):
        vals = sorted(v for gg, v in rows if gg == g)
        k = len(vals)
        assert got[g] == (k, vals[math.ceil(k / 3) - 1], vals[math.ceil(2 * k / 3) - 1])


def test_hot_key_spread_over_tasks_keeps_counts(spark):
    from collections import Counter

    rnd = random.Random(5)
    # A third of the rows share one (group, value, tiebreak): half exact copies, half not.
    rows = [(1, 5.0, 7, 0.0)] * 150 + [(1, 5.0, 7, rnd.random()) for _ in range(150)]
    rows += [(1, float(rnd.randint(0, 20)), rnd.randint(0, 9), rnd.random()) for _ in range(600)]
    rnd.shuffle(rows)
    df = spark.createDataFrame(rows, "g int, v double, t int, x double").repartition(6)
    w = by_window(df).collect()
    r = rank.group_tiers(df, "g", "v", "t", 3).collect()
    assert Counter((a.g, a.v, a.t, a.x) for a in r) == Counter((a.g, a.v, a.t, a.x) for a in w)
    assert Counter((a.v, a.t, a.bucket) for a in r) == Counter((a.v, a.t, a.bucket) for a in w)
