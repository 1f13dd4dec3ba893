"""The tree of beginnings that conversations share.

Each distinct sequence of first turns is a node; the conversations that start with it are its
members.  Conversations are sorted over the cluster, so that the members of a node lie side by side.
What two neighbours have in common then tells everything: a node reaches as far as the common
beginnings stay long enough, and a sparse table of range minima finds both ends by binary search, for
all nodes at once.  Sorted rows are worked on in blocks of bounded size.  Nodes that reach over the
border of a block come in parts, whose counts add up.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tierlake.llm.storage import materialise

BLOCK_BITS = 16  # a block holds 2 to this power conversations
ENDS = 500  # ids of a list of ends kept in one row
COUNTS = ("n_convs", "n_children", "n_leaves")
PARTS = (
    "block bigint, node binary, parent binary, depth bigint, conv_id bigint, parent_conv_id bigint, n_convs bigint, "
    "n_children bigint, n_leaves bigint, shared bigint, before bigint, ends_sha256 string, ends array<string>"
)
TYPES = {"bigint": pa.int64(), "binary": pa.binary(), "string": pa.string(), "array<string>": pa.list_(pa.string())}
PARTS_ARROW = pa.schema([(name, TYPES[kind]) for name, kind in (f.split() for f in PARTS.split(", "))])
NO_ENDS = hashlib.sha256(b"").hexdigest()
FIRST, LAST = -1, 2**63 - 1  # places of the neighbours before and after a block


def gather_turns(turns: DataFrame, id_col: str = "conv_id", order_col: str = "turn") -> DataFrame:
    """One row per conversation: ``conv_id`` and ``turns``, an array of role and text in order.

    A null order comes first, turns of equal order follow by role and text.  Null role and text are
    empty.  Rows without a conversation id belong to no conversation and are left out.
    """
    known = turns.where(F.col(id_col).isNotNull())
    text = lambda name: F.coalesce(F.col(name), F.lit("")).alias(name)
    each = known.groupBy(F.col(id_col).alias("conv_id")).agg(F.sort_array(F.collect_list(F.struct(F.col(order_col).alias("at"), text("role"), text("text")))).alias("turns"))
    return each.select("conv_id", F.transform("turns", lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text"))).alias("turns"))


def _levels(values: np.ndarray) -> np.ndarray:
    """Sparse table: row k has the minimum of the 2**k values from each place on."""
    levels = [values]
    while 2 ** len(levels) <= len(values):
        half, last = 2 ** (len(levels) - 1), levels[-1]
        levels.append(np.minimum(last, np.append(last[half:], last[:half])))  # places near the end are never asked for
    return np.stack(levels)


def _reach(levels: np.ndarray, at: np.ndarray, depth: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and last row that share their first ``depth`` turns with row ``at``, by two binary searches."""
    left, right, n = at.copy(), at.copy(), levels.shape[1]
    for k in reversed(range(len(levels))):
        step = 1 << k
        inside = right + step < n
        right += np.where(inside & (levels[k, np.where(inside, right + 1, 0)] >= depth), step, 0)
        inside = left - step >= 0
        left -= np.where(inside & (levels[k, np.where(inside, left - step + 1, 0)] >= depth), step, 0)
    return left, right


def _least(levels: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Smallest value from ``left`` to ``right``: two ranges of the table cover them."""
    k = np.log2(right - left + 1).astype(np.int64)
    return np.minimum(levels[k, left], levels[k, right - (1 << k) + 1])


def _common(values: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """For each row but the first, the number of first values equal to those of the row before."""
    short = np.minimum(sizes[1:], sizes[:-1])
    row = np.repeat(np.arange(len(short)), short)
    place = np.arange(len(row)) - np.repeat(np.cumsum(short) - short, short)
    differ = np.flatnonzero(values[starts[1:][row] + place] != values[starts[:-1][row] + place])
    rows, first = np.unique(row[differ], return_index=True)
    short[rows] = place[differ[first]]
    return short


def _digests(keys: np.ndarray) -> list[bytes]:
    """A name for each beginning of a conversation, also the empty one."""
    running = hashlib.blake2b(digest_size=16)
    names = [running.digest()]
    for key in keys:
        running.update(key.tobytes())
        names.append(running.copy().digest())
    return names


def _block_nodes(table: pa.Table) -> pa.Table:
    """All nodes of one block; ``node`` names those that reach over a border, ``parent`` such parents."""
    table = table.take(np.argsort(table["place"].to_numpy())).combine_chunks()
    place, keys = table["place"].to_numpy(), table["keys"].combine_chunks()
    starts, sizes = keys.offsets.to_numpy()[:-1].astype(np.int64), keys.value_lengths().to_numpy().astype(np.int64)
    values, weights = keys.values.to_numpy(), table["sizes"].combine_chunks().values.to_numpy()
    first, end = int(place[0] == FIRST), len(place) - int(place[-1] == LAST)
    # What each row shares with the row before it; -1 where there is none.  One more than rows.
    common = np.concatenate([[-1], _common(values, starts, sizes), [-1]])[first : end + 1]
    starts, sizes, ids = starts[first:end], sizes[first:end], table["id"].to_numpy(zero_copy_only=False)[first:end].astype(np.int64)
    n, before, after = end - first, common[0], common[-1]
    levels, least = _levels(np.concatenate([[-1], common[1:-1]])), _levels(ids)

    new = sizes - levels[0]  # beginnings that the row before, within the block, doesn't have
    at = np.repeat(np.arange(n), new)
    depth = levels[0][at] + 1 + np.arange(len(at)) - np.repeat(np.cumsum(new) - new, new)
    left, right = _reach(levels, at, depth)
    above = np.maximum(depth - 1, 0)
    parent_left, parent_right = _reach(levels, at, above)
    is_open = lambda left, right, depth: (left == 0) & (before >= depth) | (right == n - 1) & (after >= depth)

    fresh = common[left] < depth  # the node's first member is here, not in an earlier block
    total = np.append(0, np.cumsum(weights, dtype=np.int64))
    shared = np.append(0, np.cumsum(total[starts + np.maximum(common[:-1], 0)] - total[starts]))
    leaves = np.append(0, np.cumsum(common[1:] < sizes))
    longer = np.flatnonzero(sizes > common[:-1])
    branches = np.sort(common[longer] * n + longer)  # each row that leaves the row before it, by depth
    children = np.searchsorted(branches, depth * n + right, "right") - np.searchsorted(branches, depth * n + left)
    copies = np.append(False, (common[1:-1] == sizes[1:]) & (sizes[1:] == sizes[:-1]))
    run = np.cumsum(~copies) - 1
    until = np.append(np.flatnonzero(~copies)[1:], n)[run]  # end of the row's run of equal conversations

    node, parent, digests, pieces = [None] * len(at), [None] * len(at), [NO_ENDS] * len(at), [None] * len(at)
    names = {0: _digests(values[starts[0] : starts[0] + sizes[0]]), n - 1: _digests(values[starts[-1] : starts[-1] + sizes[-1]])}
    name = lambda left, depth: names[0 if left == 0 and before >= depth else n - 1][depth]
    for i in np.flatnonzero(is_open(left, right, depth)):
        node[i], digests[i], pieces[i] = name(left[i], depth[i]), None, []
    for i in np.flatnonzero(is_open(parent_left, parent_right, above) & (depth > 0)):
        parent[i] = name(parent_left[i], above[i])
    for i in np.flatnonzero(sizes[at] == depth):
        ended = ids[at[i] : until[at[i]]].tolist()
        if node[i] is None:
            digests[i] = hashlib.sha256(",".join(map(str, ended)).encode()).hexdigest()
        else:
            pieces[i] = [",".join(map(str, ended[k : k + ENDS])) for k in range(0, len(ended), ENDS)]
    nearest = pa.array(_least(least, parent_left, parent_right), mask=(depth == 0) | np.array([p is not None for p in parent], bool))
    columns = [
        np.full(len(at), table["block"][0].as_py()), node, parent, depth, _least(least, left, right), nearest, right - left + 1,
        children + (fresh & (sizes[left] > depth)), leaves[right + 1] - leaves[left], shared[right + 1] - shared[left + fresh],
        total[starts[at] + above] - total[starts[at]], digests, pieces,
    ]
    return pa.Table.from_arrays([c if isinstance(c, pa.Array) else pa.array(c, f.type) for c, f in zip(columns, PARTS_ARROW, strict=True)], schema=PARTS_ARROW)


def _join_ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Digest of each node's list of ends, whose pieces arrive in order; one piece is held at a time."""
    now, running = None, None
    row = lambda: pa.RecordBatch.from_arrays([pa.array([now], pa.binary()), pa.array([running.hexdigest()])], ["node", "ends_sha256"])
    for batch in batches:
        for node, piece in zip(batch.column("node"), batch.column("piece"), strict=True):
            if node.as_py() != now:
                if running:
                    yield row()
                now, running = node.as_py(), hashlib.sha256(piece.as_py().encode())
            else:
                running.update(b"," + piece.as_py().encode())
    if running:
        yield row()


def prefix_nodes(conversations: DataFrame, block_bits: int = BLOCK_BITS) -> DataFrame:
    """Every distinct beginning of ``conversations`` (``conv_id``, ``turns`` as from :func:`gather_turns`).

    One row per node: ``conv_id`` (the smallest member), ``depth`` (number of turns; 0 is the root, which
    every conversation belongs to), ``parent_conv_id`` (of the root: null), ``n_convs`` (members),
    ``n_children``, ``n_leaves`` (nodes without children at or below this one), ``saved_tokens`` (bytes
    of text that need not be read again at or below this node, if each node is read once) and
    ``ends_sha256`` (of the ids, ascending and joined by commas, of members that end here).  Null turns
    count as none, and so do null role and text as empty.  An empty table has no nodes, not even a root.
    """
    turns = F.coalesce("turns", F.array().cast(conversations.schema["turns"].dataType))
    text = lambda part: F.coalesce(part, F.lit(""))
    coded = conversations.where("conv_id IS NOT NULL").select(
        F.col("conv_id").cast("bigint").alias("id"),
        F.transform(turns, lambda t: F.xxhash64(text(t["role"]), text(t["text"]))).alias("keys"),
        F.transform(turns, lambda t: F.octet_length(text(t["text"])).cast("bigint")).alias("sizes"),
    )
    ordered = coded.repartitionByRange("keys", "id").sortWithinPartitions("keys", "id")
    rows = materialise(ordered.withColumn("place", F.monotonically_increasing_id()), "sorted-conversations")
    rows = rows.withColumn("block", F.shiftright("place", block_bits))
    own = F.struct("id", "keys", "sizes")
    edges = rows.groupBy("block").agg(F.min_by(own, "place").alias("first"), F.max_by(own, "place").alias("last"))
    along = Window.orderBy("block")  # one row per block
    beside = edges.select("block", F.lag("last").over(along).alias("previous"), F.lead("first").over(along).alias("next"))
    neighbours = [
        beside.where(F.col(side).isNotNull()).select(f"{side}.*", F.lit(place).cast("bigint").alias("place"), "block")
        for side, place in (("previous", FIRST), ("next", LAST))
    ]
    whole = rows.unionByName(neighbours[0]).unionByName(neighbours[1])
    parts = materialise(whole.groupBy("block").applyInArrow(_block_nodes, PARTS), "conversation-nodes")

    across = parts.where("node IS NOT NULL")
    joined = across.groupBy("node").agg(
        F.first("parent").alias("parent"), F.first("depth").alias("depth"), F.min("conv_id").alias("conv_id"),
        *[F.sum(c).alias(c) for c in (*COUNTS, "shared")], F.first("before").alias("before"),
    )
    joined = materialise(joined, "joined-nodes")
    pieces = across.select("node", "block", F.posexplode("ends").alias("i", "piece")).repartition("node").sortWithinPartitions("node", "block", "i")
    ends = pieces.select("node", "piece").mapInArrow(_join_ends, "node binary, ends_sha256 string")
    smallest = joined.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    wide = joined.join(ends, "node", "left").join(smallest, "parent", "left")
    # Each block asks for its own parents, so that the children of a common node don't meet in one task.
    asked = across.select("block", F.col("node").alias("parent")).distinct().join(smallest, "parent")
    inner = parts.where("node IS NULL AND parent IS NOT NULL").drop("parent_conv_id").join(asked, ["block", "parent"])
    saved = F.col("shared") - (F.col("n_convs") - 1) * F.col("before")
    columns = ["conv_id", "depth", "parent_conv_id", *COUNTS, saved.alias("saved_tokens"), F.coalesce("ends_sha256", F.lit(NO_ENDS)).alias("ends_sha256")]
    return parts.where("node IS NULL AND parent IS NULL").select(*columns).unionByName(inner.select(*columns)).unionByName(wide.select(*columns))
