"""Bucket arithmetic of equal-count tiers against a plain Python cut, for many sizes."""

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tierlake.operators.rank import _bucket_of


def python_buckets(n: int, k: int) -> list[int]:
    q, r = divmod(n, k)
    out = []
    for b in range(1, k + 1):
        out += [b] * (q + 1 if b <= r else q)
    return out


@settings(max_examples=15, deadline=None)
@given(st.sets(st.integers(1, 60), min_size=1, max_size=8), st.integers(1, 5))
def test_bucket_of_matches_python(spark, sizes, k):
    sizes = sorted(sizes)
    rows = [(n, i) for n in sizes for i in range(1, n + 1)]
    df = spark.createDataFrame(rows, "n long, i long")
    got = df.select("n", "i", _bucket_of(F.col("i"), F.col("n"), k).alias("b")).collect()
    for n in set(sizes):
        mine = [r.b for r in sorted((r for r in got if r.n == n), key=lambda r: r.i)]
        assert mine == python_buckets(n, k)
