"""Hash-based split and folds on rows built by the test, odd rows included."""

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tierlake.learn import features as feat

VALUES = st.one_of(st.none(), st.sampled_from(["", "a", "A", " a", "Cèdre"]))


@settings(max_examples=10, deadline=None)
@given(st.lists(st.tuples(st.one_of(st.none(), st.integers(0, 5)), VALUES), min_size=1, max_size=40), st.integers(1, 5))
def test_split_and_folds_ignore_layout(spark, rows, parts):
    df = spark.createDataFrame(rows, "k int, s string")
    a = feat.assign_folds(feat.seeded_split(df, 42, 0.2), 3, 42)
    b = feat.assign_folds(feat.seeded_split(df.repartition(parts), 42, 0.2), 3, 42)
    assert sorted(map(tuple, a.collect()), key=str) == sorted(map(tuple, b.collect()), key=str)
    assert a.count() == len(rows) and {r.fold for r in a.collect()} <= {0, 1, 2}
    assert {r.split for r in a.collect()} <= {"train", "validation"}


def test_null_and_empty_text_draw_differently(spark):
    df = spark.createDataFrame([(None,), ("",)], "s string")
    u = [r.u for r in df.select(feat.uniform(42, "split", ["s"]).alias("u")).collect()]
    assert u[0] != u[1] and all(0 <= x < 1 for x in u)


def test_seed_changes_the_draw(spark):
    df = spark.range(200).select(F.col("id").cast("string").alias("s"))
    a = [r.split for r in feat.seeded_split(df, 42, 0.5).orderBy("s").collect()]
    b = [r.split for r in feat.seeded_split(df, 43, 0.5).orderBy("s").collect()]
    assert a != b
