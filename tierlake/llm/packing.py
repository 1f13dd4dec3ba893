"""Pack tokenised documents into training sequences of a fixed length.

Only lengths matter for packing, and there are at most ``capacity`` of them.  So the plan is made
once for all documents, from the number of pieces of each length: which lengths share a sequence,
and how many sequences look like that.  The pieces then take their places in parallel, by their
number among the pieces of equal length.  The plan's size doesn't depend on the number of documents.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructField, StructType

from tierlake.llm.storage import materialise
from tierlake.llm.tokens import Encoder, read_ranks

CAPACITY = 2048
PLACE = ("sequence_id", "offset")


def plan_sequences(counts: np.ndarray) -> list[tuple[dict[int, int], int]]:
    """Kinds of sequences as (pieces of each length, number of such sequences).

    ``counts[n]`` is the number of pieces of length ``n``; the last index is the capacity.  Each
    kind is filled greedily from the longest piece that fits.  If room is left, its smallest
    piece gives way to the two unused pieces that fill the wider gap best.
    """
    capacity, left, kinds = len(counts) - 1, counts.astype(np.int64), []
    sizes = np.arange(capacity + 1)
    while left.any():
        free, gap, used = left.copy(), capacity, {}
        while gap and (fits := np.flatnonzero(free[1 : gap + 1])).size:
            size = int(fits[-1]) + 1
            n = min(int(free[size]), gap // size)
            used[size] = used.get(size, 0) + n
            free[size] -= n
            gap -= n * size
        small = min(used)
        if gap and sum(used.values()) > 1:
            wide = gap + small
            longest = np.maximum.accumulate(np.where(free > 0, sizes, 0))  # unused length of at most n
            one = np.flatnonzero(free[: wide + 1] > 0)
            two = longest[wide - one]
            twin = (two == one) & (free[one] < 2)
            two = np.where(twin, longest[np.maximum(one - 1, 0)], two)
            total = np.where(two > 0, one + two, 0)
            if total.size and total.max() > small:
                best = int(total.argmax())
                used[small] -= 1
                for size in (int(one[best]), int(two[best])):
                    used[size] = used.get(size, 0) + 1
                used = {size: n for size, n in used.items() if n}
        copies = min(int(left[size]) // n for size, n in used.items())
        for size, n in used.items():
            left[size] -= n * copies
        kinds.append((used, copies))
    return kinds


def _segments(kinds: list[tuple[dict[int, int], int]], capacity: int) -> dict[str, np.ndarray]:
    """For each length, in order of the pieces' numbers: where runs of them go."""
    rows, taken, first = [], np.zeros(capacity + 1, np.int64), 0
    for used, copies in kinds:
        at = 0
        for size, n in sorted(used.items(), reverse=True):
            rows.append((size, taken[size], first, n, at))
            taken[size] += n * copies
            at += n * size
        first += copies
    table = np.array(sorted(rows), np.int64).reshape(-1, 5)
    return dict(zip(("size", "number", "sequence", "per_sequence", "offset"), table.T, strict=True))


def cut_documents(docs: DataFrame, text_col: str = "text", capacity: int = CAPACITY, separator: int = 0, tokenizer_dir: str | None = None, with_ids: bool = False) -> DataFrame:
    """Tokenise whole texts and cut those longer than ``capacity``; one row per piece.

    All pieces but a document's first have ``capacity`` tokens; the first takes what is left over.
    Keeps the other columns and adds ``piece``, ``start``, ``length``, ``ids_crc32`` (replacing
    columns of these names), with ``with_ids`` also ``ids``.  ``separator`` ends every document,
    so that null and empty texts give one piece of length 1.  ``part`` and ``number`` count the
    pieces of each length within a task; write the result before using them.
    """
    ranks = docs.sparkSession.sparkContext.broadcast(read_ranks(tokenizer_dir))
    added = [StructField("piece", IntegerType()), *[StructField(c, LongType()) for c in ("start", "length", "ids_crc32", "part", "number")]]
    names = {f.name for f in added} | {"ids", text_col, *PLACE}
    kept = [f for f in docs.schema if f.name not in names]
    source = docs.select(*[F.col(f"`{f.name}`") for f in kept], F.col(text_col).alias("text"))
    schema = StructType([*kept, *added]).simpleString() if not with_ids else StructType([*kept, *added]).simpleString()[:-1] + ",ids:array<int>>"

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, seen = Encoder(ranks.value), TaskContext.get().partitionId(), np.zeros(capacity + 1, np.int64)
        end = separator.to_bytes(4, "little")
        for whole in batches:
            for batch in (whole.slice(at, 500) for at in range(0, whole.num_rows, 500)):
                rows, pieces, ids = [], [], []
                for i, text in enumerate(batch.column(batch.num_columns - 1)):
                    data = encoder.encode(text.as_py()).tobytes() + end
                    first = (len(data) // 4 - 1) % capacity + 1
                    for k, end_at in enumerate(range(4 * first, len(data) + 1, 4 * capacity)):
                        at = max(0, end_at - 4 * capacity)
                        cut_out = data[at:end_at]
                        n = len(cut_out) // 4
                        rows.append(i)
                        pieces.append((k, at // 4, n, zlib.crc32(cut_out), part, int(seen[n])))
                        seen[n] += 1
                        if with_ids:
                            ids.append(np.frombuffer(cut_out, np.int32))
                out = [c.take(pa.array(rows, pa.int32())) for c in batch.columns[:-1]]
                columns = np.array(pieces, np.int64).reshape(-1, 6).T
                out += [pa.array(c, pa.int64() if k else pa.int32()) for k, c in enumerate(columns)]
                if with_ids:
                    out.append(pa.ListArray.from_arrays(np.cumsum([0, *map(len, ids)]).astype(np.int32), np.concatenate(ids)))
                yield pa.RecordBatch.from_arrays(out, [f.name for f in kept] + [f.name for f in added] + ["ids"] * with_ids)

    return source.mapInArrow(cut, schema.removeprefix("struct<").removesuffix(">"))


def pack_documents(docs: DataFrame, text_col: str = "text", capacity: int = CAPACITY, separator: int = 0, tokenizer_dir: str | None = None, with_ids: bool = False) -> DataFrame:
    """``cut_documents`` with each piece's place: ``sequence_id`` (from 0) and ``offset`` in it.

    Sequences hold at most ``capacity`` tokens without gaps.  An empty table gives an empty one.
    """
    pieces = materialise(cut_documents(docs, text_col, capacity, separator, tokenizer_dir, with_ids), "token-pieces")
    runs = pieces.groupBy("part", "length").count()
    counts = np.zeros(capacity + 1, np.int64)
    for length, n in runs.groupBy("length").agg(F.sum("count")).collect():  # at most ``capacity`` rows
        counts[length] = n
    plan = docs.sparkSession.sparkContext.broadcast(_segments(plan_sequences(counts), capacity))
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    earlier = runs.select("part", "length", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("earlier"))
    earlier = materialise(earlier, "earlier-pieces")  # its size is then known, and a small table spares the ids a shuffle
    kept = [c for c in pieces.columns if c not in ("part", "number")]
    numbered = pieces.join(earlier, ["part", "length"]).select(*[F.col(f"`{c}`") for c in kept], (F.col("number") + F.col("earlier")).alias("number"))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        p = plan.value
        keys = p["size"] << 48 | p["number"]
        for batch in batches:
            size, number = (batch.column(kind).to_numpy() for kind in (size_at, batch.num_columns - 1))
            at = np.searchsorted(keys, size << 48 | number, side="right") - 1
            turn, per = number - p["number"][at], p["per_sequence"][at]
            places = [p["sequence"][at] + turn // per, p["offset"][at] + turn % per * size]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], *map(pa.array, places)], [*kept, *PLACE])

    size_at = kept.index("length")
    schema = StructType([*[pieces.schema[c] for c in kept], *[StructField(c, LongType()) for c in PLACE]])
    return numbered.mapInArrow(place, schema)
