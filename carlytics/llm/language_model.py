"""Log-probability of documents under word counts and a recurrent model of the corpus.

Every training text is counted. The most frequent words are the tokens of a
recurrent model; all others share one token, under which a word is as probable as
its count among them says, so that every text has a probability. The tasks train
copies of the model side by side on their own documents, and the copies are
averaged after each round. Each document takes part in one of the rounds.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carlytics.llm.recurrent_model import END, RecurrentModel
from carlytics.llm.words import spaced_words, utf8_texts

MODEL_WORDS = 1022  # with the end and the shared token, 32 classes of 32
FREQUENT_WORDS = 100_000  # words whose counts every task holds, at most
SHARED = 1  # token of all words that the recurrent model does not tell apart
ROUNDS = 3
COUNTED = 300_000  # distinct words a task holds while it counts
GROUP_TOKENS = 1_500_000

END_WORD = ""  # counts the ends of documents; no word is empty


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def part() -> pa.RecordBatch:
        words = pa.array(list(counts), pa.binary()).cast(pa.string())
        return pa.RecordBatch.from_arrays([words, pa.array(list(counts.values()), pa.int64())], ["word", "n"])

    counts: Counter[bytes] = Counter()
    for batch in batches:
        for text in utf8_texts(batch.column(0)):
            counts.update(spaced_words(text))
            counts[END_WORD.encode()] += 1
            if len(counts) >= COUNTED:
                yield part()
                counts.clear()
    if counts:
        yield part()


def count_words(docs: DataFrame) -> DataFrame:
    """How often each word occurs in the texts of `docs`; the empty word counts their ends."""
    parts = docs.select("text").mapInArrow(_counted, "word string, n bigint")
    return parts.groupBy("word").agg(F.sum("n").alias("n"))


def frequent_words(counts: DataFrame, most: int = FREQUENT_WORDS) -> list[tuple[str, int]]:
    """The most frequent words with their counts, falling; all words of about the same count or none.

    How many words there are of each magnitude, in steps of 2%, tells from which count on
    they are few enough. So only these words reach the driver.
    """
    magnitude = F.floor(F.log("n") * 50)
    sizes = {r.m: r.words for r in counts.groupBy(magnitude.alias("m")).agg(F.count("*").alias("words")).collect()}
    least, found = None, 0
    for m in sorted(sizes, reverse=True):
        found += sizes[m]
        if found > most:
            break
        least = m
    chosen = counts.where(magnitude >= least).collect() if least is not None else []
    return sorted(((r.word, r.n) for r in chosen), key=lambda w: (-w[1], w[0]))


class _Tokens:
    """Tokens and known counts of the frequent words."""

    def __init__(self, frequent: list[tuple[str, int]], model_words: int):
        words = [(w.encode(), n) for w, n in frequent if w != END_WORD]
        self.ids = {w: i + 2 for i, (w, _) in enumerate(words[:model_words])}
        # log10(count + 1) by position; the frequent words past the model's follow its tokens.
        self.places = {w: i + 2 for i, (w, _) in enumerate(words)}
        self.logs = np.log10(np.array([1, 1, *(n + 1 for _, n in words)], float))
        self.n_tokens = len(self.ids) + 2

    def places_of(self, words: list[bytes]) -> np.ndarray:
        """Place of each word among the frequent ones; SHARED for any other."""
        return np.fromiter(map(self.places.get, words, repeat(SHARED)), np.int32, len(words))

    def tokens(self, places: np.ndarray) -> np.ndarray:
        return np.append(np.where(places < self.n_tokens, places, SHARED), END)


def _train(docs: DataFrame, model: RecurrentModel, tokens, rounds: int) -> None:
    """Train `model` in place on all of `docs`, dealt out over the rounds."""
    context = docs.sparkSession.sparkContext
    for number in range(rounds):
        start = context.broadcast(model.packed())

        def trained(batches: Iterator[pa.RecordBatch], start=start) -> Iterator[pa.RecordBatch]:
            own, seen = RecurrentModel(np.ones(tokens.value.n_tokens)), 0
            own.unpack(start.value)
            for batch in batches:
                texts = [tokens.value.tokens(tokens.value.places_of(spaced_words(t))) for t in utf8_texts(batch.column(0))]
                row = np.concatenate([[END], *texts])
                own.train(row)
                seen += len(row)
            if seen:
                packed = (own.packed() * np.float32(seen)).tobytes()
                yield pa.RecordBatch.from_arrays([pa.array([packed], pa.binary()), pa.array([seen], pa.int64())], ["w", "n"])

        own_round = docs.where(F.pmod(F.xxhash64("doc_id", "text"), F.lit(rounds)) == number)
        copies = own_round.select("text").mapInArrow(trained, "w binary, n bigint").rdd
        # Copies are added up in steps on the executors; the driver gets the last few sums.
        sums = copies.map(lambda r: (np.frombuffer(r.w, np.float32), r.n))
        total = sums.treeReduce(_added) if not own_round.isEmpty() else None
        if total:
            model.unpack(total[0] / total[1])
        start.unpersist()


def _added(a: tuple[np.ndarray, int], b: tuple[np.ndarray, int]) -> tuple[np.ndarray, int]:
    return a[0] + b[0], a[1] + b[1]


def score_documents(
    docs: DataFrame, training: DataFrame, rounds: int = ROUNDS, model_words: int = MODEL_WORDS
) -> DataFrame:
    """Score the whole texts of `docs` by what the texts of `training` teach.

    Both have `doc_id` and `text`. Words are runs without white space in lower
    case, and each text ends with an end token. Returns one row per row of
    `docs`: `doc_id`, `n_tokens`, `n_known` (tokens seen in training),
    `train_tokens`, `base_score`, the log10 probability by smoothed counts, and
    `score`, the log10 probability by the recurrent model. A null text is empty
    and has its end only. Without training texts every word is unseen.
    """
    counts = count_words(training).checkpoint()
    total, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    ends = counts.where(F.col("word") == END_WORD).agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    frequent = frequent_words(counts)
    table = _Tokens(frequent, model_words)
    of_model = [n for word, n in frequent if word != END_WORD][:model_words]
    rest = total - ends - sum(of_model)
    spread = math.log10(rest + (distinct - len(of_model)) + 1)  # smoothed size of the shared token

    context = docs.sparkSession.sparkContext
    tokens = context.broadcast(table)
    model = RecurrentModel(np.array([ends, rest, *of_model], float))
    _train(training, model, tokens, rounds)
    trained = context.broadcast(model.packed())

    @F.arrow_udf("struct<n_tokens: bigint, n_frequent: bigint, logs: double, shared_logs: double, modelled: double, others: string>")
    def scored(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        table, own = tokens.value, RecurrentModel(np.ones(tokens.value.n_tokens))
        own.unpack(trained.value)
        for batch in batches:
            rows, group, held = [], [], 0
            for text in utf8_texts(batch):
                words = spaced_words(text)
                places = table.places_of(words)
                logs = table.logs[places]
                shared = places >= table.n_tokens
                others = b" ".join([words[i] for i in np.flatnonzero(places == SHARED)])
                n_shared = int(shared.sum() + (places == SHARED).sum())
                rows.append(
                    {
                        "n_tokens": len(words) + 1,
                        "n_frequent": int((places != SHARED).sum()),
                        "logs": float(logs.sum()),
                        "shared_logs": float(logs[shared].sum()) - n_shared * spread,
                        "others": others.decode(),
                    }
                )
                group.append(table.tokens(places))
                held += len(places)
                if held >= GROUP_TOKENS:
                    _add_scores(own, rows, group)
                    group, held = [], 0
            _add_scores(own, rows, group)
            yield pa.array(rows, _PARTS)

    # Numbered once they are written, rows keep their number if a task is run again.
    parts = docs.select("doc_id", scored(F.col("text")).alias("part")).checkpoint()
    parts = parts.withColumn("row", F.monotonically_increasing_id())
    others = (
        parts.where("part.others <> ''")
        .select("row", F.explode(F.split("part.others", " ")).alias("word"))
        .join(counts, "word")
        .groupBy("row")
        .agg(F.count("*").alias("n_other"), F.sum(F.log10(F.col("n") + 1)).alias("other_logs"))
    )
    other_logs = F.coalesce("other_logs", F.lit(0.0))
    n_tokens = F.col("part.n_tokens")
    size = math.log10(total + distinct + 1)
    return parts.join(others, "row", "left").select(
        "doc_id",
        n_tokens.alias("n_tokens"),
        (F.col("part.n_frequent") + F.coalesce("n_other", F.lit(0)) + F.lit(int(ends > 0))).alias("n_known"),
        F.lit(total).cast("bigint").alias("train_tokens"),
        (F.col("part.logs") + other_logs + math.log10(ends + 1) - n_tokens * size).alias("base_score"),
        (F.col("part.modelled") + F.col("part.shared_logs") + other_logs).alias("score"),
    )


_PARTS = pa.struct(
    [
        ("n_tokens", pa.int64()),
        ("n_frequent", pa.int64()),
        ("logs", pa.float64()),
        ("shared_logs", pa.float64()),
        ("modelled", pa.float64()),
        ("others", pa.string()),
    ]
)


def _add_scores(model: RecurrentModel, rows: list[dict], group: list[np.ndarray]) -> None:
    """Score the last `len(group)` rows; their log10 probability by the model alone."""
    if group:
        for row, score in zip(rows[-len(group) :], model.score(group), strict=True):
            row["modelled"] = float(score) / math.log(10)
