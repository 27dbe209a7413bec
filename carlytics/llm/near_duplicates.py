"""Near-duplicate documents by a multi-index Hamming join of MinHash signatures.

A document is its set of distinct five-word shingles. Its signature holds
`CHUNKS * CHUNK` MinHash values of 16 bits. Two signatures that differ in at
most `2 * CHUNKS - 1` values agree, by the pigeonhole principle, in all but one
value of some chunk. So each chunk is indexed once per value left out, and two
documents meet under a common index key whenever they are that close. Pairs
further apart mostly meet too: two sets with similarity 0.75 miss each other
with a chance of about one in ten million. Meeting only proposes a pair; it
becomes a link after the full shingle sets are compared.

Texts with equal sets form one class and only classes are compared. A shingle
found in one class alone can be in no intersection, so a class with too many of
those has no link and drops out, and the class with the smallest share of them
is the pivot of its key: a text that others were copied from has next to none.
Members are first compared with the pivot only. What that links is one
component, and just the members outside it that could still have a partner are
compared with the rest. A parity bitmap, in which every shingle flips one bit,
rules out most of those pairs before they are formed: two bitmaps never differ
in more bits than their sets do in shingles.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carlytics.llm.components import connected_components
from carlytics.llm.words import spaced_words, utf8_texts

SHINGLE = 5
CHUNKS = 16
CHUNK = 5
BLOCK = 4096  # shingles hashed at once
PARITY_WORDS = 16  # 64-bit words of a class's parity bitmap

_random = np.random.default_rng(20240229)
_PLACES = _random.integers(1, 2**63, SHINGLE, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_FACTORS = _random.integers(1, 2**63, (CHUNKS * CHUNK, 1), dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_OFFSETS = _random.integers(1, 2**63, (CHUNKS * CHUNK, 1), dtype=np.uint64)
_MIX = np.uint64(0x9E3779B97F4A7C15)


def _mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(32))) * _MIX
    return (values ^ (values >> np.uint64(29))) * _MIX


def shingle_set(text: bytes) -> np.ndarray:
    """Sorted 64-bit hashes of the distinct shingles; fewer words than a shingle form one."""
    words = spaced_words(text)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    if len(words) < SHINGLE:
        if not words:
            return hashes
        whole = xxhash.xxh3_64_intdigest(b" ".join(words), seed=len(words))
        return np.array([whole], np.uint64)
    n = len(words) - SHINGLE + 1
    total = hashes[:n] * _PLACES[0]
    for i in range(1, SHINGLE):
        total += hashes[i : i + n] * _PLACES[i]
    return np.unique(_mixed(total))


def signature(shingles: np.ndarray) -> np.ndarray:
    """MinHash values of a non-empty shingle set, 16 bits each."""
    least = np.full(CHUNKS * CHUNK, np.iinfo(np.uint64).max, np.uint64)
    for start in range(0, len(shingles), BLOCK):
        hashed = shingles[start : start + BLOCK] * _FACTORS
        hashed += _OFFSETS
        np.minimum(least, hashed.min(axis=1), out=least)
    return (_mixed(least) >> np.uint64(48)).astype(np.uint16)


def parity_bitmap(shingles: np.ndarray) -> np.ndarray:
    """For every bit, whether an odd number of shingles falls on it."""
    counts = np.bincount((shingles % np.uint64(PARITY_WORDS * 64)).astype(np.int64), minlength=PARITY_WORDS * 64)
    return np.packbits((counts & 1).astype(np.uint8)).view(np.int64)


def _set_id(shingles: np.ndarray) -> int:
    return int.from_bytes(hashlib.blake2b(shingles.tobytes(), digest_size=8).digest(), "little", signed=True)


def _fingerprints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes, ids, signatures = [], [], []
        for text in utf8_texts(batch.column(1)):
            shingles = shingle_set(text)
            sizes.append(len(shingles))
            ids.append(_set_id(shingles) if len(shingles) else None)
            signatures.append(signature(shingles).tobytes() if len(shingles) else None)
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(sizes, pa.int64()), pa.array(ids, pa.int64()), pa.array(signatures, pa.binary())],
            ["doc_id", "n_shingles", "set_id", "signature"],
        )


def _shingle_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows in range(0, batch.num_rows, 256):
            sets = [shingle_set(text) for text in utf8_texts(batch.column(0).slice(rows, 256))]
            sets = [s for s in sets if len(s)]
            offsets = np.cumsum([0, *map(len, sets)], dtype=np.int32)
            values = np.concatenate([*sets, np.empty(0, np.uint64)]).view(np.int64)
            parities = np.concatenate([*map(parity_bitmap, sets), np.empty(0, np.int64)])
            parity_offsets = np.arange(len(sets) + 1, dtype=np.int32) * PARITY_WORDS
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array([_set_id(s) for s in sets], pa.int64()),
                    pa.ListArray.from_arrays(pa.array(offsets), pa.array(values)),
                    pa.ListArray.from_arrays(pa.array(parity_offsets), pa.array(parities)),
                ],
                ["set_id", "shingles", "parity"],
            )


def index_keys(signatures: np.ndarray) -> np.ndarray:
    """Index keys of each signature: per chunk, its values without one of them, packed."""
    chunks = signatures.reshape(-1, CHUNKS, CHUNK).astype(np.uint64)
    keys = np.empty((len(chunks), CHUNKS, CHUNK), np.uint64)
    for left_out in range(CHUNK):
        packed = np.zeros(chunks.shape[:2], np.uint64)
        for i in range(CHUNK):
            if i != left_out:
                packed = (packed << np.uint64(16)) | chunks[:, :, i]
        keys[:, :, left_out] = packed
    places = np.arange(1, CHUNKS * CHUNK + 1, dtype=np.uint64)
    return _mixed(keys.reshape(len(chunks), -1) + places * _MIX).view(np.int64)


def _index_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows in range(0, batch.num_rows, 1024):
            part = batch.slice(rows, 1024)
            signatures = np.frombuffer(b"".join(part.column(1).to_pylist()), np.uint16)
            keys = index_keys(signatures)
            nodes = np.repeat(part.column(0).to_numpy(zero_copy_only=False), keys.shape[1])
            yield pa.RecordBatch.from_arrays([pa.array(keys.ravel()), pa.array(nodes)], ["key", "node"])


def near_duplicates(docs: DataFrame, percent: int = 75) -> DataFrame:
    """Group documents whose shingle sets have a similarity of at least `percent` / 100.

    Reads `doc_id` (bigint) and `text` of `docs`; other columns are ignored.
    Returns one row per input row: `doc_id`, `n_shingles`, `component_id`, the
    smallest doc_id reachable over links, and `kept`, true for the document
    that its group keeps. A null text, or one without words, has no shingles
    and is linked with nothing. Rows that repeat a doc_id are judged by their
    own text. A null doc_id names a group only where no member has an id; then
    `component_id` is null and `kept` is true. An empty table gives no rows.
    """
    prints = (
        docs.select("doc_id", "text")
        .mapInArrow(_fingerprints, "doc_id bigint, n_shingles bigint, set_id bigint, signature binary")
        .checkpoint()
    )
    classes = (
        prints.where("set_id is not null")
        .groupBy("set_id")
        .agg(F.min("doc_id").alias("first_id"), F.min("signature").alias("signature"))
    )
    index = classes.select("set_id", "signature").mapInArrow(_index_rows, "key bigint, node bigint")
    shared = index.groupBy("key").count().where("count > 1")
    members = index.join(shared, "key", "left_semi").checkpoint()

    compared = members.select("node").distinct()
    first_ids = classes.join(compared, F.col("set_id") == F.col("node"), "left_semi").select("first_id").distinct()
    sets = (
        docs.join(first_ids, F.col("doc_id").eqNullSafe(F.col("first_id")), "left_semi")
        .select("text")
        .mapInArrow(_shingle_sets, "set_id bigint, shingles array<bigint>, parity array<bigint>")
        .checkpoint()
    )
    members = _with_pivots(members, _common_parts(sets), percent).checkpoint()
    to_pivot = members.where("node <> pivot").select(F.col("node").alias("a"), F.col("pivot").alias("b")).distinct()
    links = _confirmed(to_pivot, sets, percent).checkpoint()
    roots = connected_components(links)
    rest = _confirmed(_across_components(members, roots, sets, percent).join(to_pivot, ["a", "b"], "left_anti"), sets, percent)
    roots = _joined(roots, rest.checkpoint())

    named = classes.select("set_id", "first_id").join(roots, F.col("set_id") == F.col("node"))
    names = named.groupBy("root").agg(F.min("first_id").alias("linked_id"))
    linked = named.select("set_id", "root").join(names, "root").select("set_id", "linked_id")
    groups = classes.select("set_id", "first_id").join(linked, "set_id", "left")
    groups = groups.select("set_id", F.coalesce("linked_id", "first_id").alias("component_id"))
    component = F.when(F.col("set_id").isNull(), F.col("doc_id")).otherwise(F.col("component_id"))
    return (
        prints.select("doc_id", "n_shingles", "set_id")
        .join(groups, "set_id", "left")
        .select("doc_id", "n_shingles", component.alias("component_id"))
        .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
    )


def _joined(roots: DataFrame, links: DataFrame) -> DataFrame:
    """The components `roots`, joined where one of the later `links` leads from one to another."""
    if links.isEmpty():
        return roots
    for end in ("a", "b"):
        at_end = roots.select(F.col("node").alias(end), "root")
        links = links.join(at_end, end, "left").withColumn(end, F.coalesce("root", end)).drop("root")
    found = connected_components(links)
    further = found.select(F.col("node").alias("root"), F.col("root").alias("further"))
    joined = roots.join(further, "root", "left").select("node", F.coalesce("further", "root").alias("root"))
    # Nodes that had no link before are in no component yet.
    return joined.unionByName(found.join(roots.select("node"), "node", "left_anti"))


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs `a`, `b` whose full shingle sets are similar enough."""
    left = sets.select(F.col("set_id").alias("a"), F.col("shingles").alias("left"))
    right = sets.select(F.col("set_id").alias("b"), F.col("shingles").alias("right"))
    both = F.size(F.array_intersect("left", "right")).cast("bigint")
    return (
        pairs.join(left, "a")
        .join(right, "b")
        .select("a", "b", both.alias("both"), (F.size("left") + F.size("right")).alias("sizes"))
        .where(F.col("both") * 100 >= (F.col("sizes") - F.col("both")) * percent)
        .select("a", "b")
        .distinct()
    )


def _common_parts(sets: DataFrame) -> DataFrame:
    """Per class: its shingles (`size`) and those that another class holds too (`common`)."""
    alone = (
        sets.select("set_id", F.explode("shingles").alias("shingle"))
        .groupBy("shingle")
        .agg(F.min("set_id").alias("node"), F.max("set_id").alias("last"))
        .where("node = last")
        .groupBy("node")
        .agg(F.count("*").alias("alone"))
    )
    sizes = sets.select(F.col("set_id").alias("node"), F.size("shingles").cast("bigint").alias("size")).distinct()
    return sizes.join(alone, "node", "left").select(
        "node", "size", (F.col("size") - F.coalesce("alone", F.lit(0))).alias("common")
    )


def _with_pivots(members: DataFrame, parts: DataFrame, percent: int) -> DataFrame:
    """Members that some partner under their key could be similar to, with the pivot of the key."""
    able = members.join(parts, "node").where(F.col("common") * 100 >= F.col("size") * percent)
    keys = able.groupBy("key").agg(
        F.min(F.struct(1 - F.col("common") / F.col("size"), "node")).alias("pivot"), F.min("size").alias("least")
    )
    # The best partner holds all that is common and, as far as sizes under the key allow, nothing else.
    partner = F.greatest("common", "least")
    return (
        able.join(keys, "key")
        .where(F.col("common") * 100 >= (F.col("size") + partner - F.col("common")) * percent)
        .select("key", "node", F.col("pivot.node").alias("pivot"), "size", "common")
    )


def _across_components(members: DataFrame, roots: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Pairs that could be similar and share a key, but not a component, as far as the pivots have linked them."""
    pivots = roots.select(F.col("node").alias("pivot"), F.col("root").alias("pivot_root"))
    placed = (
        members.join(roots, "node", "left")
        .join(pivots, "pivot", "left")
        .withColumn("root", F.coalesce("root", "node"))
        .withColumn("with_pivot", F.col("root") == F.coalesce("pivot_root", "pivot"))
    )
    open_keys = placed.where("not with_pivot").select("key").distinct()
    placed = (
        placed.join(open_keys, "key", "left_semi")
        .join(sets.select(F.col("set_id").alias("node"), "parity"), "node")
        .select("key", F.struct("node", "root", "with_pivot", "size", "common", "parity").alias("b"))
    )
    outside = placed.where("not b.with_pivot").select("key", F.col("b").alias("a"))
    sizes, both = F.col("a.size") + F.col("b.size"), F.least("a.common", "b.common")
    apart = sum(F.bit_count(F.col("a.parity")[i].bitwiseXOR(F.col("b.parity")[i])) for i in range(PARITY_WORDS))
    return (
        outside.join(placed, "key")
        .where("a.root <> b.root and (b.with_pivot or a.node > b.node)")
        .where(both * 100 >= (sizes - both) * percent)
        .where(apart * (100 + percent) <= sizes * (100 - percent))
        .select(F.col("a.node").alias("a"), F.col("b.node").alias("b"))
        .distinct()
    )
