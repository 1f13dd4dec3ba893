"""Group documents whose word runs mostly agree, whatever the number of copies.

Each document's set of word runs is sketched into registers (exponentially spaced, truncated
minima).  Sketches merge by taking the larger register, and equal registers hint at common runs.
Documents that agree in a whole band of registers are compared by the likelihood of their joint
registers; what may be alike is then compared on full sets.  No list of all pairs is ever made.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierlake.llm.groups import cluster, connected, deal_blocks, in_groups, perhaps_among
from tierlake.llm.storage import materialise
from tierlake.llm.wording import lower_ascii, window_hashes, words

BANDS, ROWS = 26, 6
BASE, RATE, TOP = 1.02, 20.0, 65_534  # spacing of the registers, rate of the minima, largest register
CHUNK = 1000


def with_shingles(docs: DataFrame, width: int) -> DataFrame:
    """Replace ``text`` by ``shingles``: hashes of its distinct ``width``-word runs, A to Z lowered."""
    rest = [c for c in docs.columns if c != "text"]
    split = docs.select(*rest, words(lower_ascii(F.col("text"))).alias("words"))  # a column: split once, not per run
    return split.select(*rest, F.array_distinct(window_hashes(F.col("words"), width)).alias("shingles"))


def set_registers(values: np.ndarray, starts: np.ndarray, count: int = BANDS * ROWS) -> np.ndarray:
    """Registers of the sets that begin at ``starts`` in ``values``; none of them may be empty.

    Multiplying the hashes by odd numbers gives each register its own order.  The smallest of
    uniform numbers becomes the smallest of exponential ones, and its logarithm is cut to a step.
    """
    odd = np.random.default_rng(7).integers(0, 2**63, count, np.uint64) * np.uint64(2) + np.uint64(1)
    values = values.view(np.uint64)
    smallest = np.stack([np.minimum.reduceat(values * k, starts) for k in odd], axis=1)
    exponential = -np.log1p(-(smallest.astype(np.float64) + 1) / 2.0**64.000001) / RATE
    return np.clip(np.floor(1 - np.log(exponential) / np.log(BASE)), 0, TOP).astype(np.uint16)


def likely_similarity(one: np.ndarray, others: np.ndarray, size: int, sizes: np.ndarray) -> np.ndarray:
    """Most likely Jaccard similarity of a set to others, from their registers and sizes."""
    larger, smaller = (one > others).sum(1), (one < others).sum(1)
    equal = one.size - larger - smaller
    u = size / (size + sizes)
    v = 1 - u
    most = np.minimum(u / v, v / u)
    p = lambda x: np.clip(-np.log1p(-x * (BASE - 1) / BASE) / np.log(BASE), 1e-12, 1)
    tried = np.linspace(0, 1, 51)[:, None] * most
    up, down = p(u - v * tried), p(v - u * tried)
    fit = larger * np.log(up) + smaller * np.log(down) + equal * np.log(np.clip(1 - up - down, 1e-12, 1))
    return np.take_along_axis(tried, fit.argmax(0)[None], 0)[0]


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for whole in batches:
        for batch in (whole.slice(at, 1000) for at in range(0, whole.num_rows, 1000)):
            sets = batch.column(batch.num_columns - 1)
            sizes = sets.value_lengths().to_numpy(zero_copy_only=False)
            full = np.flatnonzero(sizes)
            values = sets.flatten().to_numpy()
            keys, registers = [None] * len(sizes), [None] * len(sizes)
            starts = np.cumsum([0, *sizes])[full]
            # Parts of bounded size; a long text can be a part of its own.
            cuts = [*np.flatnonzero(np.diff(starts // 300_000, prepend=-1)), len(full)]
            for a, b in zip(cuts, cuts[1:], strict=False):
                end = starts[b] if b < len(full) else len(values)
                found = set_registers(values[starts[a] : end], starts[a:b] - starts[a])
                bands = found.reshape(len(found), BANDS, ROWS).astype(np.uint64)
                mixed = np.arange(BANDS, dtype=np.uint64) + np.zeros((len(found), 1), np.uint64)
                for k in range(ROWS):
                    mixed = (mixed ^ bands[:, :, k]) * np.uint64(0x9E3779B97F4A7C15)
                    mixed ^= mixed >> np.uint64(29)
                for i, row in enumerate(full[a:b]):
                    keys[row], registers[row] = mixed[i].view(np.int64), found[i].tobytes()
            columns = [pa.array(keys, pa.list_(pa.int64())), pa.array(registers, pa.binary())]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], *columns], [*batch.schema.names[:-1], "bands", "registers"])


def _likely(threshold: float, count: int = BANDS * ROWS):
    """Link rows of a block if their registers leave room for the threshold (5 standard errors)."""
    least = threshold - 5 * (threshold * (1 - threshold) / count) ** 0.5

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in in_groups(batches, "block"):
            ids, sizes = table["node"].to_numpy(), table["size"].to_numpy()
            registers = np.frombuffer(b"".join(table["registers"].to_pylist()), np.uint16).reshape(len(ids), -1)
            starts = np.flatnonzero(np.diff(table["block"].to_numpy(), prepend=np.iinfo(np.int64).min))
            a, b = [], []
            for lo, hi in zip(starts, [*starts[1:], len(ids)], strict=True):
                r, n = registers[lo:hi], sizes[lo:hi]
                of = cluster(hi - lo, lambda i, others, r=r, n=n: likely_similarity(r[i], r[others], n[i], n[others]) >= least)
                a.append(ids[lo:hi]), b.append(ids[lo:hi][of])
            a, b = np.concatenate(a), np.concatenate(b)
            yield pa.RecordBatch.from_arrays([pa.array(a[a != b]), pa.array(b[a != b])], ["a", "b"])

    return run


def _certain(threshold: float):
    """Link rows of a block by the similarity of their full sets."""
    percent = round(100 * threshold)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in in_groups(batches, "block"):
            ids, blocks = table["node"].to_numpy(), table["block"].to_numpy()
            sets = table["shingles"].combine_chunks()
            sizes = sets.value_lengths().to_numpy(zero_copy_only=False)
            values, ends = sets.flatten().to_numpy(), np.cumsum(sizes)
            starts = np.flatnonzero(np.diff(blocks, prepend=np.iinfo(np.int64).min))
            a, b = [], []
            for lo, hi in zip(starts, [*starts[1:], len(ids)], strict=True):
                begin = ends[lo] - sizes[lo]
                known, terms = np.unique(values[begin : ends[hi - 1]], return_inverse=True)
                at, n = ends[lo:hi] - sizes[lo:hi] - begin, sizes[lo:hi].astype(np.int64)

                def alike(i: int, others: np.ndarray, terms=terms, at=at, n=n, known=known) -> np.ndarray:
                    mask = np.zeros(len(known), np.int64)
                    mask[terms[at[i] : at[i] + n[i]]] = 1
                    common = np.add.reduceat(mask[terms], at)[others]
                    return 100 * common >= percent * (n[i] + n[others] - common)

                of = cluster(hi - lo, alike)
                a.append(ids[lo:hi]), b.append(ids[lo:hi][of])
            a, b = np.concatenate(a), np.concatenate(b)
            yield pa.RecordBatch.from_arrays([pa.array(a[a != b]), pa.array(b[a != b])], ["a", "b"])

    return run


def row_key(id_col: str, text_col: str) -> Column:
    """One number for a document's id and text; equal only for repeated rows."""
    return F.xxhash64(F.col(id_col), F.col(text_col))


def group_near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = 5, threshold: float = 0.8) -> DataFrame:
    """``id_col``, ``row_key``, ``n_shingles``, ``component_id``, ``kept`` and ``first_key`` for every row.

    Documents are linked if their sets of ``width``-word runs have a Jaccard similarity of at least
    ``threshold`` (in whole percent); components follow links.  ``component_id`` is the smallest id
    of the component and ``kept`` marks it.  Null and blank texts have an empty set and are linked
    with nothing.  Rows with the same set are one node, so a million copies cost no more than
    one.  Rows without an id take part, and count as kept only if no row of their component has one.
    ``first_key`` is the ``row_key`` of a single row of the component, also where ids are missing or
    repeated: the one with the smallest id, and of these the one with the smallest key.
    """
    source = docs.select(F.col(id_col).alias("id"), row_key(id_col, text_col).alias("row_key"), F.col(text_col).alias("text"))
    runs = with_shingles(source, width).select(
        "id", "row_key", F.size("shingles").cast("bigint").alias("size"),
        F.when(F.size("shingles") > 0, F.xxhash64(F.sort_array("shingles"))).alias("node"), "shingles",
    )
    id_type = docs.schema[id_col].dataType.simpleString()
    rows = materialise(
        runs.mapInArrow(_sketch, f"id {id_type}, row_key bigint, size bigint, node bigint, bands array<bigint>, registers binary"),
        "set-sketches",
    )
    nodes = rows.where("size > 0").groupBy("node").agg(F.min("row_key").alias("row_key"))
    # A node's row is found by its own key again: only that row's sketch goes on.
    nodes = materialise(rows.join(nodes, ["node", "row_key"]).dropDuplicates(["node"]), "set-nodes")
    banded = nodes.select("node", F.explode("bands").alias("band"))
    blocks = deal_blocks(banded, ["band"], F.xxhash64("node"), CHUNK).select("node", "block")
    near = blocks.join(nodes.select("node", "size", "registers"), "node")
    maybe = connected(_by_block(near).mapInArrow(_likely(threshold), "a bigint, b bigint"))
    asked = maybe.withColumnRenamed("id", "node").join(nodes.select("node", "row_key"), "node")
    asked = materialise(asked, "candidates")
    # Most texts have no candidate: they are left out first, so that only the others are shuffled.
    full = perhaps_among(source, asked, "row_key").join(asked, "row_key").dropDuplicates(["row_key"]).select("node", "component", "text")
    full = materialise(with_shingles(full, width), "candidate-sets")
    dealt = deal_blocks(full.select("node", "component"), ["component"], F.xxhash64("node"), CHUNK).select("node", "block")
    links = _by_block(dealt.join(full.select("node", "shingles"), "node")).mapInArrow(_certain(threshold), "a bigint, b bigint")
    parts = connected(links)
    placed = rows.select("id", "row_key", "size", F.coalesce("node", F.xxhash64("row_key", F.lit("alone"))).alias("node"))
    placed = placed.join(parts.withColumnRenamed("id", "node"), "node", "left").withColumn("component", F.coalesce("component", "node"))
    order = F.struct(F.col("id").isNull(), "id", "row_key")
    first = placed.groupBy("component").agg(F.min("id").alias("component_id"), F.min(order)["row_key"].alias("first_key"))
    return placed.join(first, "component").select(
        F.col("id").alias(id_col), "row_key", F.col("size").alias("n_shingles"), "component_id",
        F.col("id").eqNullSafe(F.col("component_id")).alias("kept"), "first_key",
    )


def _by_block(rows: DataFrame) -> DataFrame:
    return rows.repartition("block").sortWithinPartitions("block")
