"""Fill-in-the-middle examples: a text cut in three, with the middle moved to the end.

Cuts fall between units, a word with the white space before it.  Units are found eight bytes at a
time: the UTF-8 text is read as 64-bit words, arithmetic marks the bytes that end a unit, and a
running sum of set bits leads to the word that holds any given cut.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
PLAIN, PREFIX_FIRST, SUFFIX_FIRST = "plain", "psm", "spm"
ADDED = [StructField("n", LongType()), StructField("form", StringType()), StructField("prefix_chars", LongType()), StructField("middle_chars", LongType()), StructField("output", StringType())]

_EACH = np.uint64(0x0101010101010101)
_HIGH = np.uint64(0x8080808080808080)
_LOW = np.uint64(0x7F7F7F7F7F7F7F7F)


def _spaces(words: np.ndarray) -> np.ndarray:
    """The high bit of every byte that is ASCII white space: 0x20, or 0x09 to 0x0D."""
    low = words & _LOW
    least = lambda byte: low + _EACH * np.uint64(0x80 - byte)  # high bit: the low seven bits are at least ``byte``
    return (least(0x09) & ~least(0x0E) | least(0x20) & ~least(0x21)) & ~words & _HIGH


def unit_ends(data: bytes) -> np.ndarray:
    """64-bit words over ``data`` with the high bit of every byte that ends a unit.

    A unit is white space and the word after it; white space at the end of the text is a unit too.
    """
    words = np.frombuffer(data.ljust(-(-len(data) // 8) * 8, b" "), "<u8")
    spaces = _spaces(words)
    following = spaces >> np.uint64(8) | np.append(spaces[1:], _HIGH)[: len(words)] << np.uint64(56)
    ends = following & ~spaces & _HIGH
    if data:
        last = len(data) - 1
        ends[last // 8] |= np.uint64(0x80 << last % 8 * 8)
    return ends


def after_units(ends: np.ndarray, counts: list[int]) -> list[int]:
    """For each of ``counts``, the number of bytes that so many first units take."""
    per_word = np.bitwise_count(ends)
    seen, cuts = np.cumsum(per_word, dtype=np.int64), []
    for count in counts:
        if not count:
            cuts.append(0)
            continue
        at = int(np.searchsorted(seen, count))
        bits = ends[at : at + 1].view(np.uint8) >> 7
        place = int(np.searchsorted(np.cumsum(bits), count - int(seen[at]) + int(per_word[at])))
        cuts.append(8 * at + place + 1)
    return cuts


def _example(data: bytes, key: str, cut_percent: int, suffix_percent: int) -> tuple:
    ends = unit_ends(data)
    n = int(np.bitwise_count(ends).sum())
    digest = hashlib.sha256(key.encode()).hexdigest()
    one, other, cut, order = (int(digest[i : i + 8], 16) for i in range(0, 32, 8))
    marks = [mark.encode() for mark in (PREFIX, SUFFIX, MIDDLE)]
    if not data or cut % 100 >= cut_percent or any(mark in data for mark in marks):
        return n, PLAIN, None, None, data
    a, b = after_units(ends, sorted((one % (n + 1), other % (n + 1))))
    prefix, middle, suffix = data[:a], data[a:b], data[b:]
    first = order % 100 < suffix_percent
    parts = (marks[1], suffix, marks[0], prefix) if first else (marks[0], prefix, marks[1], suffix)
    return n, SUFFIX_FIRST if first else PREFIX_FIRST, len(prefix.decode()), len(middle.decode()), b"".join((*parts, marks[2], middle))


def make_examples(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", seed: int = 42, cut_percent: int = 50, suffix_percent: int = 80) -> DataFrame:
    """Every row of ``docs`` without its text, with the text's units ``n``, ``form`` and ``output``.

    About ``cut_percent`` of the texts are cut at two places, and of these ``suffix_percent`` start
    with the suffix (``spm``), the others with the prefix (``psm``); ``prefix_chars`` and
    ``middle_chars`` are code points.  Other texts stay as they are (``plain``, no lengths), as do
    empty texts and those that hold a marker themselves.  A null text counts as empty.  Draws come
    from a hash of ``seed`` and id, so repeated rows get equal results, and rows without an id are
    drawn alike.  Columns named like an added one are replaced.
    """
    names = {f.name for f in ADDED} | {text_col}
    kept = [f for f in docs.schema if f.name not in names]
    source = docs.select(
        *[F.col(f"`{f.name}`") for f in kept],
        F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(id_col).cast("string"), F.lit(""))).alias("key"),
        F.coalesce(F.col(text_col), F.lit("")).cast("binary").alias("text"),
    )
    names = [f.name for f in (*kept, *ADDED)]
    types = [pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.binary()]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in (whole.slice(at, 500) for at in range(0, whole.num_rows, 500)):
                rows = [_example(text.as_py(), key.as_py(), cut_percent, suffix_percent) for key, text in zip(*batch.columns[-2:], strict=True)]
                added = [pa.array(column, kind) for column, kind in zip(zip(*rows, strict=True), types, strict=True)]
                yield pa.RecordBatch.from_arrays([*batch.columns[:-2], *added[:-1], added[-1].cast(pa.string())], names)

    return source.mapInArrow(cut, StructType([*kept, *ADDED]))


def restore_text(output: Column, form: Column) -> Column:
    """The text that an example was made from."""
    parts = F.split(output, f"{PREFIX}|{SUFFIX}|{MIDDLE}", -1)  # the marks are found nowhere else
    part = lambda i: F.get(parts, F.lit(i))
    return (
        F.when(form == PREFIX_FIRST, F.concat(part(1), part(3), part(2)))
        .when(form == SUFFIX_FIRST, F.concat(part(2), part(3), part(1)))
        .otherwise(output)
    )
