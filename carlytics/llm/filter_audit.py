"""How text filters interact: what each removes in every order they could run in.

A document fails any of five filters, which makes a mask of five bits. Documents
are counted by mask and part of the corpus, so a part has 32 counts at most. They
form a decision diagram with one level for each filter: the low edge of a node
leads to the documents that pass, the high edge to those that fail, and equal
subdiagrams are held once. Swapping two adjacent levels gives the diagram of
another order, and a chain of such swaps visits all of them. On each, the path of
low edges from the top shows step by step what stays and what is removed.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import chain

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carlytics.llm.words import UPPER, utf8_texts

FILTERS = "ABCDE"  # the bits of a mask, from the lowest
MIN_WORDS = 50
MIN_DISTINCT_PERCENT = 65
MAX_UPPER_PERCENT = 5
SYMBOLS = re.compile(rb"[#$%&*|]")
CONTINUATION = bytes(range(0x80, 0xC0))  # bytes of a UTF-8 character after its first
REPEATED = 1 << FILTERS.index("E")

Counts = tuple[int, int, int]  # documents, good ones, toxic ones

AUDIT = (
    "part string, filter_order string, step int, kept bigint, removed bigint, redundant bigint, "
    "unique_fails bigint, good_lost bigint, toxic_lost bigint, shapley bigint"
)


def text_failures(text: bytes) -> int:
    """Mask of the filters A to D that a UTF-8 text fails."""
    words = text.split()
    characters = len(text.translate(None, CONTINUATION))
    upper = len(text) - len(text.translate(None, UPPER.encode()))
    failures = (
        len(words) < MIN_WORDS,
        100 * len(set(words)) < MIN_DISTINCT_PERCENT * len(words),
        100 * upper > MAX_UPPER_PERCENT * characters,
        SYMBOLS.search(text) is not None,
    )
    return sum(failed << bit for bit, failed in enumerate(failures))


def _failures(texts: pa.Array) -> pa.Array:
    return pa.array([text_failures(text) for text in utf8_texts(texts)], pa.int32())


def _add(a: Counts, b: Counts) -> Counts:
    return a[0] + b[0], a[1] + b[1], a[2] + b[2]


class Diagram:
    """Counts by mask as a decision diagram whose levels can change places.

    `levels[i]` holds the nodes that test filter `order[i]`, each as its low and high
    child on the next level; below the last one are the distinct counts. `totals[i]`
    holds the counts under each node of level i.
    """

    def __init__(self, counts: dict[int, Counts], filters: str = FILTERS):
        self.order = list(filters)
        places = [counts.get(_reversed_bits(mask, len(filters)), (0, 0, 0)) for mask in range(1 << len(filters))]
        leaves = list(dict.fromkeys(places))
        self.totals = [leaves]
        self.levels: list[list[tuple[int, int]]] = []
        below = [leaves.index(c) for c in places]
        for _ in filters:
            pairs = list(zip(below[::2], below[1::2]))
            nodes = list(dict.fromkeys(pairs))
            numbers = {node: i for i, node in enumerate(nodes)}
            below = [numbers[pair] for pair in pairs]
            self.levels.insert(0, nodes)
            self.totals.insert(0, self._sums(nodes, self.totals[0]))

    @staticmethod
    def _sums(nodes: list[tuple[int, int]], below: list[Counts]) -> list[Counts]:
        return [_add(below[low], below[high]) for low, high in nodes]

    def swap(self, level: int) -> None:
        """Let the filters of `level` and the next one change places.

        The nodes of `level` keep their numbers and what they count, so nothing above changes.
        """
        lower = self.levels[level + 1]
        numbers: dict[tuple[int, int], int] = {}

        def number(low: int, high: int) -> int:
            return numbers.setdefault((low, high), len(numbers))

        self.levels[level] = [
            (number(lower[low][0], lower[high][0]), number(lower[low][1], lower[high][1]))
            for low, high in self.levels[level]
        ]
        self.levels[level + 1] = list(numbers)
        self.totals[level + 1] = self._sums(self.levels[level + 1], self.totals[level + 2])
        self.order[level], self.order[level + 1] = self.order[level + 1], self.order[level]

    def steps(self) -> Iterator[tuple[str, Counts, Counts]]:
        """Each filter in order, with what it leaves and what it removes."""
        node = 0
        for name, nodes, below in zip(self.order, self.levels, self.totals[1:]):
            node, removed = nodes[node]
            yield name, below[node], below[removed]


def _reversed_bits(mask: int, n: int) -> int:
    return int(f"{mask:0{n}b}"[::-1], 2)


def order_swaps(n: int) -> Iterator[int]:
    """Levels to swap with the next one, one after another, to visit all orders of `n` filters once.

    The last filter wanders through each order of the others, to the top and back in turns.
    """
    if n < 2:
        return
    up = True
    for other in chain(order_swaps(n - 1), [None]):
        yield from range(n - 2, -1, -1) if up else range(n - 1)
        if other is not None:
            yield other + up
        up = not up


def audit_part(part: str, counts: dict[int, Counts]) -> list[tuple]:
    """One row for each order of the filters and step in it."""
    failing = {f: sum(c[0] for mask, c in counts.items() if mask >> i & 1) for i, f in enumerate(FILTERS)}
    alone = {f: counts.get(1 << i, (0, 0, 0))[0] for i, f in enumerate(FILTERS)}
    diagram = Diagram(counts)
    orders = {}
    for level in chain([None], order_swaps(len(FILTERS))):
        if level is not None:
            diagram.swap(level)
        orders["".join(diagram.order)] = list(diagram.steps())
    shapley = dict.fromkeys(FILTERS, 0)
    for name, _, removed in chain.from_iterable(orders.values()):
        shapley[name] += removed[0]
    return [
        (part, order, step, kept[0], removed[0], failing[f] - removed[0], alone[f], removed[1], removed[2], shapley[f])
        for order, steps in sorted(orders.items())
        for step, (f, kept, removed) in enumerate(steps, 1)
    ]


def _audits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = [field.split()[0] for field in AUDIT.split(", ")]
    for batch in batches:
        for row in batch.to_pylist():
            counts = {c["mask"]: (c["documents"], c["good"], c["toxic"]) for c in row["counts"]}
            columns = zip(*audit_part(row["part"], counts))
            types = [pa.string(), pa.string(), pa.int32(), *[pa.int64()] * 7]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)


def _is_one(label: str) -> Column:
    return F.max(F.coalesce(F.col(label) == 1, F.lit(False)).cast("int")).alias(label)


def failure_counts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Documents by `part` and `mask`, with how many of them are labelled good and toxic."""
    text = F.coalesce("text", F.lit(""))
    # Two 64-bit hashes stand for a text, so texts themselves are never shuffled.
    facts = docs.select(
        "doc_id",
        F.coalesce("source", F.lit("")).alias("part"),
        F.xxhash64(text).alias("x"),
        F.xxhash64(F.lit(1), text).alias("y"),
        F.arrow_udf(_failures, "int")(text).alias("failed"),
    )
    # With the id in the join key, the copies of a frequent text spread over all tasks.
    first = facts.groupBy("x", "y").agg(F.min("doc_id").alias("doc_id")).withColumn("first", F.lit(True))
    known = labels.groupBy("doc_id").agg(_is_one("quality").alias("good"), _is_one("toxic"))
    repeats = F.when(F.col("first").isNull() & F.col("doc_id").isNotNull(), REPEATED).otherwise(0)
    return (
        facts.join(first, ["x", "y", "doc_id"], "left")
        .join(known, "doc_id", "left")
        .groupBy("part", F.col("failed").bitwiseOR(repeats).alias("mask"))
        .agg(
            F.count("*").alias("documents"),
            F.coalesce(F.sum("good"), F.lit(0)).alias("good"),
            F.coalesce(F.sum("toxic"), F.lit(0)).alias("toxic"),
        )
    )


def audit_filters(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """What five filters remove from each part of a corpus, in all 120 orders.

    A document fails A with fewer than 50 words, B if less than 65% of its words are
    distinct, C if more than 5% of its characters are capitals A-Z, D if it holds one of
    `#$%&*|`, and E if a document with a smaller `doc_id` has the same text. Reads
    `doc_id`, `text` and `source` of `docs`, and `doc_id`, `quality` and `toxic` of `labels`.

    Returns one row for each part (`source`), `filter_order` and `step`: documents `kept`
    after it, `removed` by it, `redundant` (they fail it too, but were removed earlier),
    `unique_fails` (they fail it alone), `good_lost` and `toxic_lost` among the removed,
    and `shapley`: what its filter removes, summed over all orders.

    A null text counts as empty and a null source as the part "". Rows with a null
    `doc_id` never fail E, and of rows that repeat an id with the same text none fails it
    because of the other. Of several labels of a document any 1 counts. An empty table
    gives no rows.
    """
    counts = F.collect_list(F.struct("mask", "documents", "good", "toxic"))
    return failure_counts(docs, labels).groupBy("part").agg(counts.alias("counts")).mapInArrow(_audits, AUDIT)
