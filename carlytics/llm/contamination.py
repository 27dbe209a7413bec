"""Passages of evaluation sets inside training documents, by suffix arrays.

The training texts in a task form shards. A shard gets a suffix array over its
words, and every window of the evaluation items, which is the head of one of
their suffixes, is found in it by binary search: the matches lie side by side.
Words that no item holds end a match, so suffixes that reach one before the
shortest window are left out of the array.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carlytics.llm.words import plain_words, utf8_texts

WINDOW = 13
SHARD_WORDS = 1_000_000
PART_BYTES = 8 * 1024 * 1024  # text of the items that a task holds at once; their index takes far more

RESULT = (
    "struct<n_words: bigint, n_hit: bigint, spans: array<struct<start: int, end: int>>, item_ids: array<string>, "
    "matches: array<struct<item_id: string, item_start: int, start: int, length: int>>>"
)


class SharedRuns:
    """Suffix automaton over the windows of one item, in their order.

    It finds the longest run of windows that a text shares with the item in one pass
    over the text, also where both repeat the same few words.
    """

    def __init__(self, windows: Iterable[int]):
        self.following: list[dict[int, int]] = [{}]
        self.shorter, self.longest, self.first_end = [-1], [0], [-1]
        last = 0
        for at, window in enumerate(windows):
            new = self._state({}, 0, self.longest[last] + 1, at)
            last, state = new, last
            while state >= 0 and window not in self.following[state]:
                self.following[state][window] = new
                state = self.shorter[state]
            if state < 0:
                continue
            old = self.following[state][window]
            if self.longest[old] > self.longest[state] + 1:
                whole = old
                old = self._state(dict(self.following[whole]), self.shorter[whole], self.longest[state] + 1, self.first_end[whole])
                self.shorter[whole] = old
                while state >= 0 and self.following[state].get(window) == whole:
                    self.following[state][window] = old
                    state = self.shorter[state]
            self.shorter[new] = old

    def _state(self, following: dict[int, int], shorter: int, longest: int, first_end: int) -> int:
        self.following.append(following)
        self.shorter.append(shorter)
        self.longest.append(longest)
        self.first_end.append(first_end)
        return len(self.following) - 1

    def longest_in(self, starts: list[int], windows: list[int]) -> tuple[int, int, int]:
        """Start in the item, start in the text and windows of the longest shared run, the first of equals."""
        best, state, length, before = (0, 0, 0), 0, 0, -2
        for start, window in zip(starts, windows, strict=True):
            if start != before + 1:
                state = length = 0
            while state and window not in self.following[state]:
                state = self.shorter[state]
                length = self.longest[state]
            state = self.following[state][window]
            length += 1
            before = start
            if length > best[2]:
                best = (self.first_end[state] - length + 1, start - length + 1, length)
        return best


class Windows:
    """The distinct windows of evaluation items, and the items that hold each.

    An item of fewer words than `size`, but not none, is one window.
    """

    def __init__(self, items: Iterable[tuple[str, str]], size: int = WINDOW):
        self.size = size
        self.ids: dict[bytes, int] = {}
        numbered: dict[bytes, int] = {}
        self.items, of_items = [], []
        for item, text in sorted(set(items)):
            words = plain_words(text.encode())
            numbers = np.array([self.ids.setdefault(w, len(self.ids) + 1) for w in words], ">u4")
            starts = range(max(len(words) - size, 0) + 1 if words else 0)
            own = [numbered.setdefault(numbers[start : start + size].tobytes(), len(numbered)) for start in starts]
            self.items.append(item)
            of_items.append(np.array(own, np.int64))
        windows = sorted(numbered)
        rank = np.empty(len(windows), np.int64)
        rank[[numbered[w] for w in windows]] = np.arange(len(windows))
        self.of_items = [rank[own] for own in of_items]
        self.lengths = np.array([len(w) // 4 for w in windows], np.int64)
        self.first = np.array(windows, f"S{4 * size}")
        self.last = np.array([w.ljust(4 * size, b"\xff") for w in windows], f"S{4 * size}")
        self.shortest = int(self.lengths.min(initial=size))
        # Items that hold each window, those of one window side by side.
        distinct = [np.unique(own) for own in self.of_items]
        held = np.concatenate([np.empty(0, np.int64), *distinct])
        self.holders = np.repeat(np.arange(len(distinct)), [len(d) for d in distinct])[np.argsort(held, kind="stable")]
        self.n_holders = np.bincount(held, minlength=len(windows))
        self.first_holder = np.cumsum(self.n_holders) - self.n_holders

    def occurrences(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Start and window of every occurrence in a shard; 0 stands for any other word."""
        stops = np.flatnonzero(words == 0)
        ends = np.append(stops, len(words))[np.searchsorted(stops, np.arange(len(words)))]
        starts = np.flatnonzero(ends - np.arange(len(words)) >= self.shortest)
        padded = np.concatenate([words, np.zeros(self.size, words.dtype)]).astype(">u4")
        heads = np.lib.stride_tricks.sliding_window_view(padded, self.size)[starts]
        heads = np.ascontiguousarray(heads).view(f"S{4 * self.size}").ravel()
        order = np.argsort(heads, kind="stable")
        suffixes, heads = starts[order], heads[order]
        low = np.searchsorted(heads, self.first, "left")
        high = np.searchsorted(heads, self.last, "right")
        counts = high - low
        window = np.repeat(np.arange(len(counts)), counts)
        within = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
        return suffixes[np.repeat(low, counts) + within], window

    def judged(self, start: np.ndarray, window: np.ndarray, runs: dict[int, SharedRuns]) -> dict:
        """Hit words, items and longest matches of one document from its occurrences, sorted by `start`.

        `runs` keeps what was built for an item for the next documents.
        """
        reach = np.maximum.accumulate(start + self.lengths[window])
        opens = np.flatnonzero(np.append(True, start[1:] > reach[:-1]))
        begins, ends = start[opens], reach[np.append(opens[1:], len(start)) - 1]
        counts = self.n_holders[window]
        at = np.repeat(np.arange(len(start)), counts)
        holder = self.holders[np.repeat(self.first_holder[window] - np.cumsum(counts) + counts, counts) + np.arange(len(at))]
        order = np.argsort(holder, kind="stable")
        at, (found, cuts) = at[order], np.unique(holder[order], return_index=True)
        matches = []
        for item, own in zip(found.tolist(), np.split(at, cuts[1:]), strict=True):
            if item not in runs:
                runs[item] = SharedRuns(self.of_items[item].tolist())
            place, begin, length = runs[item].longest_in(start[own].tolist(), window[own].tolist())
            matches.append((self.items[item], place, begin, int(self.lengths[window[own[0]]]) + length - 1))
        keys = ("item_id", "item_start", "start", "length")
        return {
            "n_hit": int((ends - begins).sum()),
            "spans": [{"start": a, "end": b} for a, b in zip(begins.tolist(), ends.tolist(), strict=True)],
            "item_ids": sorted({m[0] for m in matches}),
            "matches": [dict(zip(keys, m, strict=True)) for m in sorted(matches)],
        }


def _shards(column: pa.Array, ids: dict[bytes, int], size: int) -> Iterator[tuple[np.ndarray, list[int]]]:
    """Numbered words of whole texts, a 0 after each, and the words of each text."""
    parts, counts, total = [], [], 0
    for text in utf8_texts(column):
        words = plain_words(text)
        parts.append(np.fromiter((ids.get(w, 0) for w in words), np.uint32, len(words)))
        parts.append(np.zeros(1, np.uint32))
        counts.append(len(words))
        total += len(words) + 1
        if total >= size:
            yield np.concatenate(parts), counts
            parts, counts, total = [], [], 0
    if counts:
        yield np.concatenate(parts), counts


def search(column: pa.Array, windows: Windows, shard_words: int = SHARD_WORDS) -> list[dict]:
    """Result of every text of `column`, in order."""
    results, runs = [], {}
    for words, counts in _shards(column, windows.ids, shard_words):
        base = np.cumsum([0, *(n + 1 for n in counts)])
        start, window = windows.occurrences(words)
        order = np.argsort(start, kind="stable")
        start, window = start[order], window[order]
        bounds = np.searchsorted(start, base)
        for i, n in enumerate(counts):
            own = slice(bounds[i], bounds[i + 1])
            found = {"n_hit": 0, "spans": [], "item_ids": [], "matches": []}
            if own.start < own.stop:
                found = windows.judged(start[own] - base[i], window[own], runs)
            results.append({"n_words": n, **found})
    return results


_KIND = pa.struct(
    [
        ("n_words", pa.int64()),
        ("n_hit", pa.int64()),
        ("spans", pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))),
        ("item_ids", pa.list_(pa.string())),
        ("matches", pa.list_(pa.struct([("item_id", pa.string()), ("item_start", pa.int32()), ("start", pa.int32()), ("length", pa.int32())]))),
    ]
)


def _searched(text: Column, items: DataFrame) -> Column:
    """Result of searching `text` for items that fit in one task."""
    windows = items.sparkSession.sparkContext.broadcast(Windows([tuple(r) for r in items.collect()]))

    @F.arrow_udf(RESULT)
    def found(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array(search(batch, windows.value), _KIND)

    return found(text)


def _united(name: str) -> Column:
    """One result out of those that parts of the benchmark gave for the same text."""

    def all_of(field: str) -> Column:
        return F.array_sort(F.array_distinct(F.flatten(F.collect_set(F.col(name)[field]))))

    def add(state: Column, span: Column) -> Column:
        new = F.greatest(span["end"] - F.greatest(span["start"], state["reach"]), F.lit(0))
        return F.struct(F.greatest(state["reach"], span["end"]).alias("reach"), (state["hit"] + new).alias("hit"))

    none = F.struct(F.lit(0).alias("reach"), F.lit(0).cast("bigint").alias("hit"))
    return F.struct(
        F.max(F.col(name)["n_words"]).alias("n_words"),
        F.aggregate(all_of("spans"), none, add, lambda state: state["hit"]).alias("n_hit"),
        all_of("item_ids").alias("item_ids"),
        all_of("matches").alias("matches"),
    )


def find_passages(docs: DataFrame, benchmark: DataFrame, part_bytes: int = PART_BYTES) -> DataFrame:
    """What the texts of `docs` hold of the texts of `benchmark` (`item_id`, `text`).

    Returns one row per row of `docs`, which needs a column `text`: `document`, a struct
    of its columns, and `found`. That has `n_words` (words of letters and digits), `n_hit`
    (those inside a window of 13 words that an item has too), `item_ids` of the items found,
    sorted as strings, and for each its longest verbatim match with its place in the item
    and in the document, counted in words. A null or empty text has no words and no hits. Items without words, and an empty
    benchmark, hit nothing; repeated items count once; a null `item_id` is read as an
    empty string.

    A task holds about `part_bytes` of benchmark text at once, or one item if that is
    longer. A larger benchmark is searched in parts, each of which reads the documents
    again, and the results for a text are united.
    """
    items = benchmark.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item_id"), F.coalesce("text", F.lit("")).alias("text"))
    size = items.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    parts = max(-(-size // part_bytes), 1)
    rows = docs.select(F.struct("*").alias("document"))
    if parts == 1:
        found = rows.withColumn("found", _searched(F.col("document.text"), items))
        return found.withColumn("found", F.col("found").dropFields("spans"))
    key = F.sha2(F.coalesce("document.text", F.lit("")), 256)
    own = [items.where(F.pmod(F.xxhash64("item_id"), F.lit(parts)) == part) for part in range(parts)]
    results = [rows.select(key.alias("key"), _searched(F.col("document.text"), part).alias("one")) for part in own]
    united = reduce(DataFrame.union, results).groupBy("key").agg(_united("one").alias("found"))
    return rows.withColumn("key", key).join(united, "key").select("document", "found")


def is_contaminated(result: Column) -> Column:
    """At least one word in twenty lies inside a passage of the benchmark."""
    return (result["n_hit"] > 0) & (result["n_hit"] * 20 >= result["n_words"])
