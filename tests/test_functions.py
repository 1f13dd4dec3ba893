"""Scalar expressions: lenient numbers, name keys, labels."""

from pyspark.sql import functions as F

from tierlake.functions import bucket_label, lenient_decimal, normalize_key


def test_lenient_decimal(spark):
    rows = [("93.4",), (" 72.0 ",), ("-",), ("",), ("n.d.",), ("93,4",), (None,), ("1e5",), ("NaN",), ("1d",), (".5",), ("+3",), ("93.4\n",)]
    df = spark.createDataFrame(rows, "t string").select(lenient_decimal("t").alias("v"))
    assert [r.v for r in df.collect()] == [93.4, 72.0, None, None, None, None, None, None, None, None, 0.5, 3.0, None]


def test_normalize_key_trims_spaces_only_and_lowers(spark):
    rows = [(" ALDER ",), ("\tAlder",), ("Alder ",), ("CÈDRE",), ("Cèdre",), (None,)]
    keys = [r.k for r in spark.createDataFrame(rows, "n string").select(normalize_key("n").alias("k")).collect()]
    assert keys == ["alder", "\talder", "alder ", "cèdre", "cèdre", None]


def test_normalize_key_is_idempotent(spark):
    df = spark.createDataFrame([("  Mixed Case  ",), ("ÀÉÎ",)], "n string")
    once = df.select(normalize_key("n").alias("k"))
    twice = once.select(normalize_key("k").alias("k"))
    assert once.collect() == twice.collect()


def test_bucket_label(spark):
    df = spark.createDataFrame([(1,), (2,), (3,), (0,), (4,), (-1,), (None,)], "b int")
    out = [r.t for r in df.select(bucket_label(F.col("b"), ["low", "mid", "high"]).alias("t")).collect()]
    assert out == ["low", "mid", "high", None, None, None, None]
