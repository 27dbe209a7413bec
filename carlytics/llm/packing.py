"""Packing of tokenized documents into training sequences of one length.

Only the histogram of lengths decides what a sequence holds: lengths are placed
longest first, each into the shortest pack with room for it. Packs of equal content
are one pattern with a count, so the work depends on the number of lengths and not
on the number of documents. Documents then find their place by their rank among
those of equal length. A document longer than a sequence is cut into full ones and a
rest. What is in patterns that stay too empty is laid end to end instead and cut
wherever a sequence is full.
"""

from __future__ import annotations

import heapq
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carlytics.llm.word_tokens import TextTokens

CAPACITY = 4096
END = 2  # id that ends every document
MIN_FILL = 0.99  # patterns less full than this are dissolved
RANKED_TOGETHER = 1_000_000  # pieces of one length that a task numbers, about
FEW_TEXTS = 100_000  # keys of texts that are copied to every task at most

PIECES = "x bigint, y bigint, doc_id bigint, start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint"
PLACED = "sequence_id bigint, offset bigint, head bigint"


@dataclass
class Pattern:
    """`count` packs that each hold `copies` pieces of `length` and what `rest` holds."""

    total: int
    count: int
    length: int = 0
    copies: int = 0
    rest: Pattern | None = None

    def __lt__(self, other: Pattern) -> bool:
        return self.total < other.total

    def content(self) -> Iterator[tuple[int, int]]:
        """Lengths and their copies in one pack."""
        part: Pattern | None = self
        while part is not None and part.copies:
            yield part.length, part.copies
            part = part.rest

    def with_more(self, length: int, copies: int, count: int) -> Pattern:
        """`count` of these packs, with `copies` pieces of `length` more in each."""
        if not copies:
            return Pattern(self.total, count, self.length, self.copies, self.rest)
        return Pattern(self.total + length * copies, count, length, copies, self)


def shortest_pack_first(histogram: dict[int, int], capacity: int) -> list[Pattern]:
    """Patterns that together hold `histogram[length]` pieces of each length."""
    packs: list[Pattern] = []
    for length in sorted(histogram, reverse=True):
        left = histogram[length]
        while left:
            if packs and packs[0].total + length <= capacity:
                pack = heapq.heappop(packs)
                longer_by = (packs[0].total if packs else capacity) - pack.total
                copies = min((capacity - pack.total) // length, max(1, longer_by // length))
            else:
                copies = capacity // length
                pack = Pattern(0, max(1, left // copies))
            if left < copies * pack.count:  # the last pieces of a length are dealt out evenly
                copies, with_one_more = divmod(left, pack.count)
                if with_one_more:
                    heapq.heappush(packs, pack.with_more(length, copies + 1, with_one_more))
                heapq.heappush(packs, pack.with_more(length, copies, pack.count - with_one_more))
                break
            heapq.heappush(packs, pack.with_more(length, copies, pack.count))
            left -= copies * pack.count
    return packs


class Places:
    """Where the pieces of each length go, by their rank among those of equal length.

    All pieces are numbered by length, then rank. Runs of numbers share a rule: piece n
    of a run lies in sequence `sequence + n // copies`, behind n % copies others of its
    length; where `copies` is 0, pieces lie end to end from token `offset` of the
    sequences that are filled without regard to patterns.
    """

    def __init__(self, histogram: dict[int, int], capacity: int, min_fill: float):
        patterns = shortest_pack_first(histogram, capacity)
        kept = [p for p in patterns if p.total >= min_fill * capacity]
        loose: dict[int, int] = {}
        for pattern in patterns:
            if pattern.total < min_fill * capacity:
                for length, copies in pattern.content():
                    loose[length] = loose.get(length, 0) + copies * pattern.count
        runs: dict[int, list[tuple[int, int, int, int]]] = {length: [] for length in histogram}
        sequence = 0
        for pattern in kept:
            offset = 0
            for length, copies in pattern.content():
                runs[length].append((copies * pattern.count, copies, sequence, offset))
                offset += length * copies
            sequence += pattern.count
        poured = 0
        for length, count in loose.items():
            runs[length].append((count, 0, sequence, poured))
            poured += count * length
        self.capacity = capacity
        self.most_cuts = poured // capacity
        lengths = sorted(histogram)
        table = np.array([run for length in lengths for run in runs[length]], np.int64).reshape(-1, 4)
        self.copies, self.sequence, self.offset = table[:, 1:].T
        self.begin = np.cumsum(table[:, 0]) - table[:, 0]
        self.first = np.zeros(capacity + 1, np.int64)
        self.first[lengths] = np.cumsum([0, *(histogram[length] for length in lengths)])[:-1]

    def find(self, length: np.ndarray, rank: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Sequence and offset of pieces, and how many of their tokens that sequence still takes."""
        number = self.first[length] + rank
        run = np.searchsorted(self.begin, number, side="right") - 1
        nth, copies = number - self.begin[run], self.copies[run]
        in_pack = np.maximum(copies, 1)
        along = self.offset[run] + nth * length
        sequence = self.sequence[run] + np.where(copies > 0, nth // in_pack, along // self.capacity)
        offset = np.where(copies > 0, self.offset[run] + nth % in_pack * length, along % self.capacity)
        return sequence, offset, np.minimum(length, self.capacity - offset)


def _crc(ids: np.ndarray) -> int:
    return zlib.crc32(np.ascontiguousarray(ids))


def _text_keys() -> list:
    """Two 64-bit hashes that stand for a text; null counts as empty."""
    text = F.coalesce("text", F.lit(""))
    return [F.xxhash64(text).alias("x"), F.xxhash64(F.lit(1), text).alias("y"), text.alias("text")]


def _piece_rows(tokens, capacity: int, end: int):
    """Function for `mapInArrow`: cuts each tokenized document into full sequences and a rest."""

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            x, y, doc_ids = (batch.column(i).to_pylist() for i in range(3))
            for key_x, key_y, doc_id, text in zip(x, y, doc_ids, batch.column(3)):
                ids = tokens.value.ids(text.as_py(), end)
                for start in range(0, len(ids), capacity):
                    piece = ids[start : start + capacity]
                    rows.append((key_x, key_y, doc_id, start, len(piece), _crc(piece), len(ids)))
            columns = zip(*rows) if rows else [[]] * 7
            names = [field.split()[0] for field in PIECES.split(", ")]
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names)

    return pieces


def _ranked(pieces: DataFrame, most: int) -> DataFrame:
    """Number the pieces of each length from 0, a frequent length in several tasks."""
    buckets = 1 + most // RANKED_TOGETHER
    dealt = pieces.withColumn("bucket", F.pmod(F.xxhash64("doc_id", "x", "start"), F.lit(buckets)))
    before = "sum(n) over (partition by length order by bucket rows between unbounded preceding and 1 preceding)"
    counts = dealt.groupBy("length", "bucket").agg(F.count("*").alias("n"))
    begins = counts.select("length", "bucket", F.coalesce(F.expr(before), F.lit(0)).alias("begin"))
    within = "row_number() over (partition by length, bucket order by doc_id, x, start) - 1"
    numbered = dealt.withColumn("within", F.expr(within)).join(begins, ["length", "bucket"])
    return numbered.withColumn("rank", F.col("begin") + F.col("within")).drop("bucket", "begin", "within")


def pack_documents(
    docs: DataFrame, tokenizer_path: str, capacity: int = CAPACITY, end: int = END, min_fill: float = MIN_FILL
) -> DataFrame:
    """Place every token of all documents in sequences of `capacity` tokens.

    Reads `doc_id` (bigint) and `text` of `docs`; other columns are ignored. A document's
    tokens are those of its text and the id `end`, so a null or empty text has one.

    Returns one row for each piece of a document: `doc_id`, `start` (its tokens before the
    piece), `length`, `ids_crc32` (of the piece's ids as little-endian 32-bit numbers, to
    check a loader by), `doc_tokens`, `sequence_id` and `offset`. Pieces fill a sequence
    from 0 without gaps. All sequences but one are full to `min_fill` at least. Equal rows
    are placed one by one; a null `doc_id` is kept. An empty table gives no rows.
    """
    spark = docs.sparkSession
    tokens = spark.sparkContext.broadcast(TextTokens(tokenizer_path))
    x, y, text = _text_keys()
    pieces = docs.select(x, y, "doc_id", text).mapInArrow(_piece_rows(tokens, capacity, end), PIECES).checkpoint()
    # One row for each length, so at most `capacity` of them.
    histogram = {row.length: row["count"] for row in pieces.groupBy("length").count().collect()}
    plan = Places(histogram, capacity, min_fill)
    places = spark.sparkContext.broadcast(plan)

    def placed(length: pa.Array, rank: pa.Array) -> pa.Array:
        found = places.value.find(length.to_numpy(), rank.to_numpy())
        return pa.StructArray.from_arrays([pa.array(f) for f in found], ["sequence_id", "offset", "head"])

    ranked = _ranked(pieces, max(histogram.values(), default=0))
    at = F.arrow_udf(placed, PLACED)(F.col("length"), F.col("rank"))
    whole = ranked.withColumn("at", at).select(*pieces.columns, "at.*")
    if not plan.most_cuts:
        return whole.select(*_result_columns())
    whole = whole.checkpoint()
    halves = _cut_pieces(docs, whole.where("head < length"), tokens, end, plan.most_cuts)
    return whole.where("head = length").select(*_result_columns()).unionByName(halves)


def _result_columns() -> list[str]:
    return ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"]


def _cut_pieces(docs: DataFrame, cut: DataFrame, tokens, end: int, most: int) -> DataFrame:
    """Both parts of the pieces that go over the end of a sequence, tokenized again for their checksums."""

    def checksums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids = tokens.value.ids(row["text"], end)
                at = [(c["start"], c["start"] + c["head"], c["start"] + c["length"]) for c in row["cuts"]]
                sums = [(row["x"], row["y"], a, b - a, _crc(ids[a:b]), _crc(ids[b:c])) for a, b, c in at]
                names = ["x", "y", "start", "head", "head_crc32", "tail_crc32"]
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*sums)], names)

    cuts = cut.groupBy("x", "y").agg(F.collect_set(F.struct("start", "head", "length")).alias("cuts"))
    wanted = F.broadcast(cuts) if most <= FEW_TEXTS else cuts
    x, y, text = _text_keys()
    texts = docs.select(x, y, text).join(wanted, ["x", "y"]).dropDuplicates(["x", "y"])
    sums = texts.mapInArrow(
        checksums, "x bigint, y bigint, start bigint, head bigint, head_crc32 bigint, tail_crc32 bigint"
    )
    first = F.struct("start", F.col("head").alias("length"), F.col("head_crc32").alias("ids_crc32"), "sequence_id", "offset")
    second = F.struct(
        (F.col("start") + F.col("head")).alias("start"),
        (F.col("length") - F.col("head")).alias("length"),
        F.col("tail_crc32").alias("ids_crc32"),
        (F.col("sequence_id") + 1).alias("sequence_id"),
        F.lit(0).cast("bigint").alias("offset"),
    )
    both = cut.drop("ids_crc32").join(sums, ["x", "y", "start", "head"])
    return both.select("doc_id", "doc_tokens", F.explode(F.array(first, second)).alias("part")).select(
        "doc_id", "part.start", "part.length", "part.ids_crc32", "doc_tokens", "part.sequence_id", "part.offset"
    )
