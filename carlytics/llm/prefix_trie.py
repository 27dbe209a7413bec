"""Beginnings that conversations share, as a tree, and what sharing them would save.

A conversation is the path of its turns, 16 bytes of hash for each. Sorted by path,
conversations with a common beginning lie side by side, so a shard of the sorted table
is a stretch of the tree in depth-first order. A shard is written as balanced
parentheses, one pair for each node. The excess of open ones tells where a node's
subtree ends, found over blocks that hold their least excess. Leaves are pairs that
close at once and are counted by rank, and sums over a subtree are differences of
running totals.

Only nodes on the first and last path of a shard can go on in another one. Those spines,
with what the shard knows about each of their nodes, are merged by the same steps.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KEY = 16  # bytes of a path for each turn
SHARD_NODES = 200_000  # a shard ends with the first conversation that brings it to so many
BLOCK = 256  # parentheses with one least excess
IDS_TOGETHER = 10_000  # range of conversation ids whose text is held at once

NOBODY = np.iinfo(np.int64).max
NO_ENDS = hashlib.sha256().hexdigest()

# What is known about a node beyond its descendants in the tree at hand.
OWN = ("convs", "least", "children", "leaves", "saved")
SPINE = pa.schema(
    [("path", pa.binary()), ("sizes", pa.list_(pa.int64()))]
    + [(name, pa.list_(pa.int64())) for name in OWN]
    + [("ends", pa.list_(pa.string()))]
)
NODE = pa.schema(
    [(n, pa.int64()) for n in ("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens")]
    + [("ends_sha256", pa.string()), ("key", pa.binary()), ("parent_key", pa.binary())]
)
SPINE_SQL = "path binary, sizes array<bigint>, " + ", ".join(f"{n} array<bigint>" for n in OWN) + ", ends array<string>"
NODE_SQL = (
    "conv_id bigint, depth bigint, parent_conv_id bigint, n_convs bigint, n_children bigint, n_leaves bigint, "
    "saved_tokens bigint, ends_sha256 string, key binary, parent_key binary"
)


def subtree_ends(excess: np.ndarray, opens: np.ndarray) -> np.ndarray:
    """Position of the parenthesis that closes each open one.

    It is the first one behind it with a smaller excess, looked for in its own block, then
    among the least excesses of the following blocks, and then in the block found.
    """
    target = excess[opens] - 1
    padded = np.concatenate([excess, np.full(-len(excess) % BLOCK, excess[-1])])
    least = padded.reshape(-1, BLOCK).min(axis=1)
    ends = np.full(len(opens), -1)

    def scan(waiting: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Step to the end of the block; returns the nodes whose end lies beyond it."""
        beyond = []
        while len(waiting):
            outside = at % BLOCK == 0
            found = ~outside & (padded[np.minimum(at, len(padded) - 1)] <= target[waiting])
            ends[waiting[found]] = at[found]
            beyond.append(waiting[outside])
            left = ~outside & ~found
            waiting, at = waiting[left], at[left] + 1
        return np.concatenate([*beyond, np.empty(0, np.int64)]).astype(np.int64)

    waiting = scan(np.arange(len(opens)), opens + 1)
    block = opens[waiting] // BLOCK + 1
    reached = np.empty(len(opens), np.int64)
    searching = waiting
    while len(searching):
        found = least[block] <= target[searching]
        reached[searching[found]] = block[found]
        searching, block = searching[~found], block[~found] + 1
    first = reached[waiting] * BLOCK
    at_start = padded[first] <= target[waiting]
    ends[waiting[at_start]] = first[at_start]
    scan(waiting[~at_start], first[~at_start] + 1)
    return ends


def range_minimum(values: np.ndarray, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Least of `values[begin:end]` for each pair, from the minima of stretches of 1, 2, 4, ... values."""
    result = np.empty(len(begin), np.int64)
    doublings = np.frexp(end - begin)[1] - 1
    for k in range(doublings.max(initial=-1) + 1):
        here = doublings == k
        result[here] = np.minimum(values[begin[here]], values[end[here] - (1 << k)])
        values = np.minimum(values[: -(1 << k)], values[1 << k :])
    return result


class Shard:
    """The tree of consecutive paths, built in their order."""

    def __init__(self) -> None:
        self.parentheses = bytearray([1])
        self.sizes, self.depths, self.parents, self.turns = [0], [0], [-1], [b""]
        self.own = {name: {} for name in OWN}  # by node, where it isn't nothing
        self.ends: dict[int, str] = {}
        self.open = [0]  # nodes of the current path
        self.path = b""
        self.first: list[int] = []  # nodes of the first path
        self.first_path = b""

    def add(self, path: bytes, sizes: list[int], own: Iterable[tuple[int, dict, str | None]]) -> None:
        """Add a path that sorts behind the one before, with what is known about its nodes by depth."""
        shared, most = 0, min(len(path), len(self.path))
        while shared < most and path[shared : shared + KEY] == self.path[shared : shared + KEY]:
            shared += KEY
        self._close(len(self.open) - 1 - shared // KEY)
        for at, size in zip(range(shared, len(path), KEY), sizes[shared // KEY :]):
            self.turns.append(path[at : at + KEY])
            self.parents.append(self.open[-1])
            self.depths.append(len(self.open))
            self.open.append(len(self.sizes))
            self.sizes.append(size)
            self.parentheses.append(1)
        self.path = path
        if not self.first:
            self.first, self.first_path = list(self.open), path
        for depth, known, ends in own:
            node = self.open[depth]
            for name, value in known.items():
                before = self.own[name].get(node)
                merged = value if before is None else min(before, value) if name == "least" else before + value
                self.own[name][node] = merged
            if ends is not None:
                self.ends[node] = ends

    def _close(self, nodes: int) -> None:
        self.parentheses.extend(bytes(nodes))
        del self.open[len(self.open) - nodes :]

    def results(self, whole: bool) -> Iterator[pa.RecordBatch]:
        """Finished nodes, then the spines unless this shard is the `whole` tree."""
        last, last_path = list(self.open), self.path
        self._close(len(self.open))
        n = len(self.sizes)
        own = {name: np.full(n, NOBODY if name == "least" else 0) for name in OWN}
        for name, values in self.own.items():
            own[name][list(values)] = list(values.values())
        on_spine = np.zeros(n, bool)
        if not whole:
            on_spine[[*self.first, *last]] = True
        parents, sizes = np.array(self.parents), np.array(self.sizes)

        signs = np.frombuffer(bytes(self.parentheses), np.int8)
        opens = np.flatnonzero(signs)
        ends = subtree_ends(np.cumsum(signs * 2 - 1, dtype=np.int64), opens)
        begin, end = np.arange(n), np.arange(n) + (ends - opens + 1) // 2

        def total(values: np.ndarray) -> np.ndarray:
            running = np.concatenate([[0], np.cumsum(values)])
            return running[end] - running[begin]

        # Of a node on a spine, only the whole tree can tell whether it is a leaf and what it saves.
        leaf = np.zeros(len(signs), np.int64)
        leaf[opens] = (signs[opens + 1] == 0) & (own["children"] == 0) & ~on_spine
        rank = np.cumsum(leaf)
        convs = total(own["convs"])
        found = {
            "convs": convs,
            "least": range_minimum(own["least"], begin, end),
            "children": np.bincount(parents[1:], minlength=n) + own["children"],
            "leaves": rank[ends] - rank[opens] + leaf[opens] + total(own["leaves"]),
            "saved": total(np.where(on_spine, 0, (convs - 1) * sizes) + own["saved"]),
        }
        yield self._nodes(found, np.flatnonzero(~on_spine), parents, on_spine, self._keys(on_spine | whole))
        if not whole:
            yield self._spines(found, own, on_spine, parents, last, last_path)

    def _keys(self, named: np.ndarray) -> dict[int, bytes]:
        """Hashes of the turns down to each of these nodes, by which shards name them."""
        keys: dict[int, bytes] = {}
        for node in np.flatnonzero(named).tolist():
            above = keys.get(self.parents[node], b"")
            keys[node] = hashlib.blake2b(above + self.turns[node], digest_size=KEY).digest()
        return keys

    def _nodes(self, found, nodes, parents, on_spine, names) -> pa.RecordBatch:
        above = np.maximum(parents[nodes], 0)
        waiting = on_spine[above]  # the parent's smallest member isn't known yet
        known = pa.array(found["least"][above], mask=waiting | (nodes == 0))
        columns = [found["least"][nodes], np.array(self.depths)[nodes], known]
        columns += [found[name][nodes] for name in ("convs", "children", "leaves", "saved")]
        ends = [self.ends.get(i, NO_ENDS) for i in nodes.tolist()]
        keys = [names.get(i) for i in nodes.tolist()]
        parent_keys = [names[i] if w else None for i, w in zip(above.tolist(), waiting.tolist())]
        arrays = [pa.array(c, t) for c, t in zip([*columns, ends, keys, parent_keys], NODE.types)]
        return _with_missing(pa.RecordBatch.from_arrays(arrays, schema=NODE))

    def _spines(self, found, own, on_spine, parents, last, last_path) -> pa.RecordBatch:
        """For each node on a spine: its own part of every figure, without what its children on a spine bring."""
        inner = np.flatnonzero(~on_spine & on_spine[parents])
        below = np.flatnonzero(on_spine)[1:]
        part = {name: found[name].copy() for name in OWN}
        for name in ("convs", "leaves", "saved"):
            np.subtract.at(part[name], parents[below], found[name][below])
        np.subtract.at(part["children"], parents[below], 1)
        part["least"] = own["least"].copy()
        np.minimum.at(part["least"], parents[inner], found["least"][inner])
        rows, told = [], set()
        for nodes, path in ((self.first, self.first_path), (last, last_path)):
            if rows and path == self.first_path:
                continue
            nothing = {"least": NOBODY}
            row = {n: [nothing.get(n, 0) if i in told else int(part[n][i]) for i in nodes] for n in OWN}
            row["ends"] = [None if i in told else self.ends.get(i) for i in nodes]
            rows.append(row | {"path": path, "sizes": [self.sizes[i] for i in nodes[1:]]})
            told.update(nodes)
        return _with_missing(pa.RecordBatch.from_pylist(rows, schema=SPINE))


def _with_missing(batch: pa.RecordBatch) -> pa.RecordBatch:
    """The columns of nodes and of spines, those that `batch` lacks being null."""
    names = [*NODE, *SPINE]
    columns = [batch[f.name] if f.name in batch.schema.names else pa.nulls(len(batch), f.type) for f in names]
    return pa.RecordBatch.from_arrays(columns, [f.name for f in names])


def _shards(shard_nodes: int):
    """Function for `mapInArrow`: trees of sorted conversations; the ids of those with equal paths come in stretches."""

    def trees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard = Shard()
        rows = (row for batch in batches for row in batch.to_pylist())
        for path, stretches in groupby(rows, key=lambda row: row["path"]):
            ends, convs, least, sizes = hashlib.sha256(), 0, None, []
            for row in stretches:
                ends.update(("," if convs else "").encode() + row["ids"].encode())
                least = row["least"] if least is None else least
                convs, sizes = convs + row["convs"], row["sizes"]
            shard.add(path, sizes, [(len(sizes), {"convs": convs, "least": least}, ends.hexdigest())])
            if len(shard.sizes) >= shard_nodes:
                yield from shard.results(whole=False)
                shard = Shard()
        if shard.first:
            yield from shard.results(whole=False)

    return trees


def _merged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The tree of all spines."""
    shard = Shard()
    for batch in batches:
        for row in batch.to_pylist():
            own = [
                (depth, {name: row[name][depth] for name in OWN}, ends) for depth, ends in enumerate(row["ends"])
            ]
            shard.add(row["path"], row["sizes"], own)
    if shard.first:
        for batch in shard.results(whole=True):
            yield batch.select(NODE.names)


def conversation_paths(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """`path` and the byte `sizes` of the turns' texts for each `conv_id`, turns in order."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    turn = F.struct(
        "turn", F.md5(F.concat_ws(":", F.length(role), role, text)).alias("key"), F.octet_length(text).alias("size")
    )
    rows = turns.select("conv_id", turn.alias("turn"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select("conv_id", F.lit(None).cast(rows.schema["turn"].dataType).alias("turn")))
    ordered = F.sort_array(F.collect_list("turn"))
    paths = rows.where("conv_id is not null").groupBy("conv_id").agg(ordered.alias("turns"))
    return paths.select(
        "conv_id",
        F.unhex(F.array_join("turns.key", "")).alias("path"),
        F.transform("turns.size", lambda size: size.cast("bigint")).alias("sizes"),
    )


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, shard_nodes: int = SHARD_NODES) -> DataFrame:
    """One row for each distinct beginning of conversations, the empty one included.

    Reads `conv_id` (bigint), `turn`, `role` and `text` of `turns`. Turns are ordered by
    `turn`, null first, and equal ones by a hash of their content; a null role or text is
    empty. `conversations` names in `conv_id` those that may have no turn. Rows with a null
    `conv_id` belong to no conversation and are left out. Without conversations there are
    no rows.

    A node stands for the first `depth` turns. `conv_id` is the smallest conversation that
    begins with them and `parent_conv_id` that of the node above. `n_convs` counts the
    conversations, `n_children` the different next turns, `n_leaves` the nodes below it (or
    itself) that nothing follows. `saved_tokens` is what storing shared turns once would
    save from this node on, in bytes of text. `ends_sha256` hashes the comma-separated ids
    of the conversations that end here.

    A task holds the turns of one conversation, 24 bytes for each, and a shard of the tree.
    """
    ids = F.sort_array(F.collect_list("conv_id"))
    stretches = (
        conversation_paths(turns, conversations)
        .groupBy("path", F.expr(f"conv_id div {IDS_TOGETHER}").alias("stretch"))
        .agg(
            F.array_join(F.transform(ids, lambda i: i.cast("string")), ",").alias("ids"),
            F.count("*").alias("convs"),
            F.min("conv_id").alias("least"),
            F.first("sizes").alias("sizes"),
        )
    )
    in_order = stretches.repartitionByRange("path").sortWithinPartitions("path", "stretch")
    shards = in_order.mapInArrow(_shards(shard_nodes), f"{NODE_SQL}, {SPINE_SQL}").checkpoint()
    # Two paths for each shard are left.
    spines = shards.where("path is not null").select(SPINE.names)
    top = spines.coalesce(1).sortWithinPartitions("path").mapInArrow(_merged, NODE_SQL).checkpoint()
    nodes = shards.where("path is null").select(NODE.names)
    parents = top.select(F.col("key").alias("parent_key"), F.col("conv_id").alias("found"))
    below_spines = nodes.where("parent_key is not null").join(parents, "parent_key").withColumn("parent_conv_id", F.col("found"))
    columns = NODE.names[:8]
    return (
        nodes.where("parent_key is null").select(columns)
        .unionByName(below_spines.select(columns))
        .unionByName(top.select(columns))
    )
