"""Find vectors that point almost the same way, by short codes first and exactly after.

A random rotation spreads a vector's length evenly over its components, so that their signs say
much about it.  With one stored correction factor for each vector, signs give unbiased estimates of
inner products, and the factor also bounds the error.  Only vectors whose bound reaches the
threshold are compared in double precision.  Vectors meet in buckets of equal signs under further
rotations; bits and number of buckets follow from the number of vectors and the chance to miss.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierlake.llm.groups import cluster, connected, deal_blocks, in_groups
from tierlake.llm.storage import materialise

CHUNK = 1000
BUCKET_ROWS = 16


def rotation(size: int, seed: int) -> np.ndarray:
    """A random rotation (or reflection) of ``size`` dimensions."""
    q, r = np.linalg.qr(np.random.default_rng([seed, size]).standard_normal((size, size)))
    return q * np.sign(np.diag(r))


def code_vectors(unit: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rotated unit vectors in steps of 1/127 of the largest component, and correction factors.

    The signs of the steps are the code.  The factor is the inner product of the vector and its code.
    """
    turned = unit @ rotation(unit.shape[1], 0)
    factor = np.abs(turned).sum(1) / math.sqrt(unit.shape[1])
    return np.rint(turned / np.abs(turned).max(1, keepdims=True) * 127).astype(np.int8), factor


def may_reach(steps: np.ndarray, factor: np.ndarray, threshold: float, errors: float = 5.0) -> np.ndarray:
    """Pairs whose estimated inner product comes within ``errors`` standard errors of the threshold."""
    size = steps.shape[1]
    signs = np.where(steps >= 0, 1.0, -1.0) / math.sqrt(size)
    exact = steps / np.linalg.norm(steps.astype(float), axis=1, keepdims=True)
    estimate = signs @ exact.T / factor[:, None]
    bound = errors * np.sqrt(np.maximum(1 - factor**2, 0)) / factor / math.sqrt(max(size - 1, 1))
    reach = estimate + bound[:, None] >= threshold
    return reach | reach.T


def _band_plan(count: int, threshold: float, miss: float) -> tuple[int, int]:
    """Bits of a bucket and number of buckets for each vector."""
    bits = min(max(round(math.log2(max(count, 2) / BUCKET_ROWS)), 4), 62)
    same = (1 - math.acos(threshold) / math.pi) ** bits
    return bits, math.ceil(math.log(miss) / math.log1p(-same))


def _coder(bits: int, bands: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in (whole.slice(at, 2000) for at in range(0, whole.num_rows, 2000)):
                node, vectors = batch.column(0).to_numpy(), batch.column(1)
                sizes = vectors.value_lengths().to_numpy()
                for size in np.unique(sizes):
                    at = np.flatnonzero(sizes == size)
                    x = vectors.take(pa.array(at)).flatten().to_numpy().reshape(-1, size).astype(np.float64)
                    x = x / np.abs(x).max(1, keepdims=True)
                    x /= np.linalg.norm(x, axis=1, keepdims=True)
                    steps, factor = code_vectors(x)
                    turns = np.hstack([x @ rotation(size, 1 + k) for k in range(-(-bits * bands // size))])[:, : bits * bands]
                    weights = np.int64(1) << np.arange(bits, dtype=np.int64)
                    keys = (turns.reshape(len(x), bands, bits) >= 0) @ weights
                    yield pa.RecordBatch.from_arrays([
                        pa.array(node[at]), pa.array([s.tobytes() for s in steps], pa.binary()), pa.array(factor),
                        pa.array(list(keys), pa.list_(pa.int64())), pa.array([v.tobytes() for v in x], pa.binary()),
                    ], ["node", "steps", "factor", "bands", "unit"])

    return run


def _groups(table: pa.Table) -> Iterator[tuple[int, int]]:
    starts = np.flatnonzero(np.diff(table["block"].to_numpy(), prepend=np.iinfo(np.int64).min))
    return zip(starts, [*starts[1:], table.num_rows], strict=True)


def _across(side: np.ndarray) -> np.ndarray:
    """Pairs that count in a block: those across its two chunks, or all if it has one."""
    return side[:, None] != side if side.any() else ~np.eye(len(side), dtype=bool)


def _possible(threshold: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in in_groups(batches, "block"):
            steps, factor, side = table["steps"].to_pylist(), table["factor"].to_numpy(), table["side"].to_numpy()
            keep = np.zeros(table.num_rows, bool)
            for a, b in _groups(table):
                if b - a > 1:
                    reach = may_reach(np.frombuffer(b"".join(steps[a:b]), np.int8).reshape(b - a, -1), factor[a:b], threshold)
                    keep[a:b] = (reach & _across(side[a:b])).any(1)
            yield from table.select(["block", "side", "band", "node"]).filter(pa.array(keep)).combine_chunks().to_batches()

    return run


def _exact(threshold: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in in_groups(batches, "block"):
            node, side, copies, band = (table[c].to_numpy() for c in ("node", "side", "copies", "band"))
            units, bands = table["unit"].to_pylist(), table["bands"].to_pylist()
            first, links = node.copy(), np.zeros(len(node), np.int64)
            for a, b in _groups(table):
                if b - a < 2:
                    continue
                x, keys = np.frombuffer(b"".join(units[a:b])).reshape(b - a, -1), np.array(bands[a:b])
                met = (x @ x.T >= threshold) & _across(side[a:b])
                i, j = np.nonzero(met)
                for k in range(band[a]):  # a pair counts in the first bucket it shares
                    new = keys[i, k] != keys[j, k]
                    i, j = i[new], j[new]
                links[a:b] = np.bincount(i, copies[a:b][j], b - a)
                first[a:b] = node[a:b][cluster(b - a, lambda k, others, met=met: met[k, others])]
            yield pa.RecordBatch.from_arrays([pa.array(node), pa.array(first), pa.array(links)], ["a", "b", "links"])

    return run


def link_vectors(rows: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", threshold: float = 0.95, miss: float = 1e-3) -> DataFrame:
    """``id_col``, ``n_links``, ``component_id`` and ``kept`` for every row.

    Vectors are linked if their cosine is at least ``threshold``; a pair right at it is missed with
    a chance of ``miss``, closer ones less often.  Equal vectors are one node with a number of
    copies.  Null, empty and zero vectors and those with null, infinite or undefined components link
    with nothing, nor do vectors of different lengths.  ``component_id`` is the smallest id reachable.
    """
    v = F.col("vector")
    sound = (F.size(v) > 0) & ~F.exists(v, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))) & F.exists(v, lambda x: x != 0)
    marked = rows.select(F.col(id_col).alias("id"), F.col(vector_col).cast("array<double>").alias("vector"))
    marked = marked.withColumn("node", F.when(F.coalesce(sound, F.lit(False)), F.xxhash64("vector")))
    nodes = marked.where("node IS NOT NULL").groupBy("node").agg(F.count("*").alias("copies"), F.first("vector").alias("vector"))
    nodes = materialise(nodes, "distinct-vectors")
    bits, bands = _band_plan(nodes.count(), threshold, miss)
    coded = materialise(nodes.select("node", "vector").mapInArrow(
        _coder(bits, bands), "node bigint, steps binary, factor double, bands array<bigint>, unit binary",
    ), "vector-codes")
    banded = coded.select("node", "steps", "factor", F.posexplode("bands").alias("band", "key"), F.octet_length("steps").alias("size"))
    dealt = deal_blocks(banded, ["size", "band", "key"], F.xxhash64("node"), CHUNK)
    by_block = lambda df: df.repartition("block").sortWithinPartitions("block")
    possible = by_block(dealt.select("block", "side", "band", "node", "steps", "factor")).mapInArrow(
        _possible(threshold), "block bigint, side int, band int, node bigint",
    )
    full = possible.join(coded.select("node", "bands", "unit"), "node").join(nodes.select("node", "copies"), "node")
    found = materialise(by_block(full).mapInArrow(_exact(threshold), "a bigint, b bigint, links bigint"), "vector-links")
    parts = connected(found.select("a", "b"))
    counts = found.groupBy(F.col("a").alias("node")).agg(F.sum("links").alias("links"))
    about = nodes.select("node", "copies").join(counts, "node", "left").join(parts.withColumnRenamed("id", "node"), "node", "left")
    lone = F.xxhash64("id", "vector", F.lit("alone"))
    placed = marked.withColumn("node", F.coalesce("node", lone)).drop("vector").join(about, "node", "left")
    placed = placed.withColumn("component", F.coalesce("component", "node"))
    first = placed.groupBy("component").agg(F.min("id").alias("component_id"))
    return placed.join(first, "component").select(
        F.col("id").alias(id_col), (F.coalesce("links", F.lit(0)) + F.coalesce(F.col("copies") - 1, F.lit(0))).alias("n_links"),
        "component_id", F.col("id").eqNullSafe(F.col("component_id")).alias("kept"),
    )
