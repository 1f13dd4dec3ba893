"""Spread rows over shards by a lookup table, so that few rows move when shards come or go.

Each shard has its own order of preference over the slots of a table of prime size, and the shards
take turns claiming their next free slot.  A row's hash picks a slot, the slot names the shard.  The
table's size is a parameter, not a matter of the data, so it is sent to every task.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SLOTS = 65_537


def fill_table(shards: list[str], slots: int = SLOTS) -> list[int]:
    """The number of the shard at each slot; ``slots`` must be a prime above the number of shards.

    A shard's preferences are an arithmetic progression through all slots, from its name alone.
    """
    if not shards or len(set(shards)) < len(shards) or len(shards) > slots:
        raise ValueError("shard names must be distinct, at least one and at most one per slot")
    if slots < 2 or any(slots % k == 0 for k in range(2, int(slots**0.5) + 1)):
        raise ValueError("the number of slots must be prime")
    digests = [hashlib.sha256(name.encode()).digest() for name in shards]
    at = [int.from_bytes(d[:8], "big") % slots for d in digests]
    step = [int.from_bytes(d[8:16], "big") % (slots - 1) + 1 for d in digests]
    table, free = [-1] * slots, slots
    while free:
        for shard in range(min(len(shards), free)):
            while table[at[shard]] >= 0:
                at[shard] = (at[shard] + step[shard]) % slots
            table[at[shard]] = shard
            free -= 1
    return table


def place_rows(rows: DataFrame, key: Column, shards: list[str], slots: int = SLOTS) -> DataFrame:
    """``rows`` with ``slot`` and ``shard`` (its name); columns of these names are replaced.

    Equal keys share a shard.  Null keys hash like any other value; give a key that differs
    between rows, such as id and text, if many ids are missing.
    """
    names = F.array(*[F.lit(name) for name in shards])
    table = rows.sparkSession.createDataFrame(list(enumerate(fill_table(shards, slots))), "slot int, _shard int")
    placed = rows.drop("slot", "shard").withColumn("slot", F.pmod(F.xxhash64(key), F.lit(slots)).cast("int"))
    return placed.join(F.broadcast(table), "slot").select(
        *[F.col(f"`{c}`") for c in placed.columns], F.get(names, F.col("_shard")).alias("shard"),
    )


def write_shards(placed: DataFrame, folder: str, max_rows: int = 100_000) -> None:
    """Write each shard to a folder of its own, by eight tasks, in files of at most ``max_rows`` rows."""
    spread = placed.repartition("shard", F.pmod(F.xxhash64(*placed.columns), F.lit(8)))
    spread.write.option("maxRecordsPerFile", max_rows).partitionBy("shard").parquet(folder)
