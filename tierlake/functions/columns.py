"""Scalar column expressions.

All of them are built from Spark's own functions, so they stay inside whole-stage code
generation and never leave the JVM.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal number with a point as the separator: optional sign, digits, optional fraction.
DECIMAL_PATTERN = r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)\z"


def to_col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def normalize_key(name: Column | str) -> Column:
    """Join key of a name: lower-cased, leading and trailing U+0020 spaces removed.

    Tabs, non-breaking spaces, accents and Unicode composition are left untouched, so two
    spellings only meet when they differ by case or by plain space padding.  NULL stays NULL.
    """
    return F.lower(F.trim(to_col(name)))


def lenient_decimal(text: Column | str) -> Column:
    """Parse text as a double, giving NULL for anything that is not a plain decimal number.

    Leading and trailing spaces are allowed.  Placeholders such as ``-``, ``n.d.`` or the empty
    string, decimal commas (``93,4``), exponents and words such as ``NaN`` all give NULL, and
    the expression never raises, whatever the ANSI setting.
    """
    trimmed = F.trim(to_col(text))
    return F.when(trimmed.rlike(DECIMAL_PATTERN), trimmed.try_cast("double"))


def bucket_label(bucket: Column | str, labels: Sequence[str]) -> Column:
    """Label at 1-based position ``bucket`` of ``labels``; NULL for any other number or NULL."""
    return F.get(F.array(*[F.lit(x) for x in labels]), to_col(bucket) - 1)
