"""Compare rows within groups of any size, and join linked rows into components.

A group of rows that might be alike can hold a large part of a table.  ``deal_blocks`` cuts
groups into chunks and gives every pair of chunks a block of its own, so that a task never holds
more than two chunks.  ``connected`` turns links into components with joins and aggregates only.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierlake.llm.storage import materialise


def deal_blocks(rows: DataFrame, group: list[str], spread: Column, chunk: int) -> DataFrame:
    """Each row once for every block it takes part in, with ``block`` and ``side`` (0 or 1).

    Rows of groups with one row are left out.  Chunks hold about ``chunk`` rows, dealt by
    ``spread``, a hash of the row.  In a block of two chunks the sides tell them apart, and only
    pairs across count; a block of one chunk has side 0 alone, and all its pairs count.  So each
    pair of the group meets exactly once.
    """
    sizes = rows.groupBy(*group).agg(F.count("*").alias("_rows")).where("_rows > 1")
    chunks = F.ceil(F.col("_rows") / chunk).cast("bigint")
    own = rows.join(sizes, group).withColumns({"_chunks": chunks}).withColumn("_own", F.pmod(spread, "_chunks"))
    other = F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("_chunks") - 1))
    low, high = F.least("_own", "_other"), F.greatest("_own", "_other")
    return own.withColumn("_other", other).withColumns({
        "block": F.xxhash64(*group, low, high), "side": (F.col("_own") != low).cast("int"),
    }).drop("_rows", "_chunks", "_own", "_other")


def connected(links: DataFrame) -> DataFrame:
    """``id`` and ``component`` (smallest id reachable) for every id in ``links`` (``a``, ``b``).

    Alternates two steps until nothing changes: every id passes its smallest neighbour to its
    larger neighbours, then to its smaller ones.  Each step keeps what is connected connected and
    at least halves long chains.  The links are written to the shared folder before the first round,
    since each step reads them twice and ``cluster`` names a cluster by whichever row came first, and
    after each round.
    """
    ordered = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    stars = materialise(_small_star(materialise(ordered, "links")), "links")
    before = None
    while (now := _state(stars)) != before:
        before = now
        stars = materialise(_small_star(_large_star(stars)), "links")
    ends = stars.select(F.col("a").alias("id"), F.col("b").alias("component"))
    return ends.unionByName(ends.select(F.col("component").alias("id"), "component").distinct())


def _state(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())


def _large_star(links: DataFrame) -> DataFrame:
    """Larger neighbours of each id go to its smallest neighbour or itself."""
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
    return both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()


def _small_star(links: DataFrame) -> DataFrame:
    """Smaller neighbours of each id, and the id itself, go to the smallest of them."""
    least = links.groupBy("a").agg(F.min("b").alias("least"))
    passed = links.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return passed.unionByName(least.withColumnRenamed("least", "b")).where("a <> b").distinct()


def perhaps_among(rows: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """``rows`` without most of those whose ``key`` isn't in ``keys``; no row with such a key is lost.

    Both keys are hashes.  They are marked in a bitmap of 16 bits a key, which every task gets, so that a
    join that follows has to shuffle few of the other rows.  ``keys`` should be a stored table.
    """
    bits = min(16 * keys.count() + 1, 2**31)
    at = F.pmod(key, F.lit(bits)) + 1
    maps = keys.select(at.alias("_at")).groupBy(F.bitmap_bucket_number("_at").alias("_bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("_at")).alias("_map")
    )
    place = F.bitmap_bit_position(at)
    byte = F.conv(F.hex(F.substring("_map", (F.floor(place / 8) + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
    met = rows.join(F.broadcast(maps), F.bitmap_bucket_number(at) == F.col("_bucket"))
    return met.where(F.getbit(byte, (place % 8).cast("int")) == 1).drop("_bucket", "_map")


def in_groups(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Rows of a task sorted by ``key`` as tables that hold whole groups, several at a time."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        keys = batch.column(key).to_numpy()
        if not len(keys):
            continue
        if held and held[-1].column(key)[-1].as_py() != keys[0]:
            yield pa.Table.from_batches(held)
            held = []
        last = int(np.searchsorted(keys, keys[-1]))
        if last:
            yield pa.Table.from_batches([*held, batch.slice(0, last)])
            held = []
        held.append(batch.slice(last))
    if held:
        yield pa.Table.from_batches(held)


def cluster(size: int, alike: Callable[[int, np.ndarray], np.ndarray]) -> np.ndarray:
    """For each of ``size`` rows, the first row of its cluster, by single links.

    ``alike(i, others)`` tells which of the other rows are linked to row ``i``.  Rows that have
    found a cluster aren't asked for again, so a group of copies takes one step, not all pairs.
    """
    of, free = np.full(size, -1), np.arange(size)
    while free.size:
        first, free = int(free[0]), free[1:]
        of[first], waiting = first, [first]
        while waiting and free.size:
            linked = alike(waiting.pop(), free)
            found, free = free[linked], free[~linked]
            of[found] = first
            waiting.extend(found.tolist())
    return of
