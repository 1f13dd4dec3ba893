"""Words of a text as Spark expressions: runs of anything but ASCII white space."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SPACES = r"[\x20\x09-\x0D]+"
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def words(text: Column) -> Column:
    """Words in order; an empty array for null or blank text."""
    return F.filter(F.split(F.coalesce(text, F.lit("")), SPACES), lambda word: word != "")


def lower_ascii(text: Column) -> Column:
    """Lower-case A to Z only, so that the result is the same in every locale and library."""
    return F.translate(text, UPPER, UPPER.lower())


def window_hashes(tokens: Column, width: int) -> Column:
    """64-bit hash of every run of ``width`` words in order; a shorter text is one run."""
    starts = F.sequence(F.lit(0), F.greatest(F.size(tokens) - width, F.lit(0)))
    hashed = F.transform(starts, lambda i: F.xxhash64(*[F.get(tokens, i + k) for k in range(width)]))
    return F.when(F.size(tokens) > 0, hashed).otherwise(F.array().cast("array<bigint>"))
