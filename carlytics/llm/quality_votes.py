"""Quality filter that weighs rules by how reliable they prove to be.

Each rule looks at one property of a text and votes good or bad, or abstains.
Bad texts of different kinds share few votes, so there is one kind for each rule
beside the good texts. Expectation-maximisation over the votes of all documents
estimates how often each vote is cast for good texts and for each kind, and so how
probable it is that a text with given votes is good. A vote for bad counts little
where the other votes do not fit the kind that it points to. Only counts of vote
combinations enter it, at most 3^rules of them whatever the number of documents.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carlytics.llm.line_dedup import split_lines
from carlytics.llm.words import SPACES, UPPER

WINDOW = 5
SYMBOLS = "#*$%&|<>"
ROUNDS = 60
MISTAKEN = 0.1  # share of the votes for bad that are taken as mistakes at first

GOOD, ABSTAIN, BAD = 0, 1, 2


def _let(value: Column, body) -> Column:
    """`body(value)` with `value` computed once, though `body` names it in loops."""
    return F.transform(F.array(value), body)[0]


def _removed(text: Column, characters: str) -> Column:
    """How many of these characters `text` has."""
    return F.char_length(text) - F.char_length(F.translate(text, characters, ""))


def _repeated_words(words: Column) -> Column:
    """Words inside windows of five words that occur more than once."""

    def windows(hashes: Column) -> Column:
        last = F.size(hashes) - WINDOW
        starts = F.when(last >= 0, F.sequence(F.lit(0), last)).otherwise(F.array().cast("array<int>"))
        return F.transform(starts, lambda i: F.xxhash64(*[F.get(hashes, i + k) for k in range(WINDOW)]))

    def covered(found: Column) -> Column:
        ordered = F.array_sort(F.transform(found, lambda value, at: F.struct(value.alias("value"), at.alias("at"))))
        return _let(ordered, lambda pairs: _let(F.array_sort(_places(pairs)), _union_of_windows))

    def _places(pairs: Column) -> Column:
        def twice(pair: Column, i: Column) -> Column:
            before, after = F.get(pairs, i - 1)["value"], F.get(pairs, i + 1)["value"]
            return F.coalesce(before == pair["value"], F.lit(False)) | F.coalesce(after == pair["value"], F.lit(False))

        return F.transform(F.filter(pairs, twice), lambda pair: pair["at"])

    def _union_of_windows(places: Column) -> Column:
        # A window counts up to the start of the next one; `least` skips the null after the last.
        own = F.transform(places, lambda at, i: F.least(F.lit(WINDOW), F.get(places, i + 1) - at))
        return F.aggregate(own, F.lit(0), lambda total, n: total + n)

    def count(found: Column) -> Column:
        return F.when(F.size(F.array_distinct(found)) == F.size(found), F.lit(0)).otherwise(covered(found))

    return _let(F.transform(words, lambda word: F.xxhash64(word)), lambda hashes: _let(windows(hashes), count))


def text_measures(text: Column) -> Column:
    """Struct of what the rules look at; a null text has no words."""
    text = F.coalesce(text, F.lit(""))
    words = F.filter(F.split(text, r"[\x20\x09-\x0D]+"), lambda word: word != "")
    lines = F.filter(split_lines(text), lambda line: F.btrim(line, F.lit(SPACES)) != "")
    counts = _let(words, lambda w: F.struct(F.size(w).alias("n_words"), _repeated_words(w).alias("n_repeat_words")))
    line_counts = _let(lines, lambda x: F.struct(F.size(x).alias("n"), F.size(F.array_distinct(x)).alias("distinct")))
    return F.struct(
        counts.alias("words"),
        line_counts.alias("lines"),
        (F.char_length(text) - _removed(text, SPACES)).alias("word_chars"),
        _removed(text, SYMBOLS).alias("n_symbols"),
        _removed(text, UPPER).alias("n_capitals"),
    )


def rule_votes() -> list[Column]:
    """One vote per rule over the columns of `measured`.

    What only some bad texts show is a reason to vote bad, while its absence is
    none to vote good; those rules otherwise abstain.
    """
    n, chars, lines = F.col("n_words"), F.col("word_chars"), F.col("n_lines")

    def vote(bad: Column, good: Column | None = None) -> Column:
        votes = F.when(bad, BAD)
        return (votes if good is None else votes.when(good, GOOD)).otherwise(ABSTAIN)

    return [
        vote(n < 10, n >= 50),
        vote((n > 0) & ((chars < 3 * n) | (chars > 10 * n))),
        vote(F.col("n_symbols") * 10 > n),
        vote(F.col("n_capitals") * 10 > 3 * chars),
        vote(F.col("n_repeat_words") * 5 > n),
        vote((lines >= 3) & (F.col("n_dup_lines") * 10 > 3 * lines)),
    ]


def measured(docs: DataFrame) -> DataFrame:
    """`doc_id` and the measures of each text as columns."""
    found = docs.select("doc_id", text_measures(F.col("text")).alias("m"))
    return found.select(
        "doc_id",
        F.col("m.words.n_words").cast("bigint").alias("n_words"),
        F.col("m.word_chars").cast("bigint").alias("word_chars"),
        F.col("m.n_symbols").cast("bigint").alias("n_symbols"),
        (F.col("m.lines.n") - F.col("m.lines.distinct")).cast("bigint").alias("n_dup_lines"),
        F.col("m.words.n_repeat_words").cast("bigint").alias("n_repeat_words"),
        F.col("m.lines.n").cast("bigint").alias("n_lines"),
        F.col("m.n_capitals").cast("bigint").alias("n_capitals"),
    )


def quality_probability(rows: DataFrame, votes: list[Column]) -> DataFrame:
    """`rows` with `quality`, the probability that a row with these votes is good.

    `votes` holds a column of GOOD, ABSTAIN or BAD for each rule. An empty table
    gives no rows. `rows` must not have a column `quality` of its own.
    """
    names = [f"v{rule}" for rule in range(len(votes))]
    cast = rows.select(*[vote.alias(name) for name, vote in zip(names, votes, strict=True)])
    counts = [tuple(c) for c in cast.groupBy(*names).count().collect()]
    if not counts:
        return rows.withColumn("quality", F.lit(None).cast("double"))
    logs, shares = vote_weights(np.array(counts))

    def weight(kind: int) -> Column:
        total = F.lit(float(shares[kind]))
        for rule, vote in enumerate(votes):
            total += F.get(F.array(*[F.lit(float(x)) for x in logs[kind, rule]]), vote)
        return total

    good, *bad = [weight(kind) for kind in range(len(votes) + 1)]
    odds = _let(good, lambda own: sum((F.exp(other - own) for other in bad), F.lit(0.0)))
    return rows.withColumn("quality", 1 / (1 + odds))


def vote_weights(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Logarithms of how often each vote is cast, by kind of text and rule, and of the shares of the kinds.

    Good texts are the first kind, and each rule has a kind of bad ones. A row of
    `counts` is a combination of votes and the number of texts that have it.
    """
    votes, n = counts[:, :-1], counts[:, -1:]
    cast, bad = np.eye(3)[votes], votes == BAD
    any_bad = bad.any(axis=1, keepdims=True)
    # At first a text is of the kind of every rule that votes against it.
    each = n * np.hstack([np.where(any_bad, MISTAKEN, 1.0), (1 - MISTAKEN) * bad])
    start = np.einsum("ck,crv->krv", each, cast) + 0.01
    start /= start.sum(axis=2, keepdims=True)
    for _ in range(ROUNDS):
        # The start counts as one more text of each kind, so that no vote becomes impossible.
        totals = each.sum(axis=0) + 1
        logs = np.log((np.einsum("ck,crv->krv", each, cast) + start) / totals[:, None, None])
        shares = np.log(totals / totals.sum())
        each = np.einsum("crv,krv->ck", cast, logs) + shares
        each = np.exp(each - each.max(axis=1, keepdims=True))
        each *= n / each.sum(axis=1, keepdims=True)
    return logs, shares


def filter_quality(docs: DataFrame) -> DataFrame:
    """Judge the texts of `docs` by plain minimum rules and by the weighed votes.

    Reads `doc_id` and `text` and returns one row per input row: the measures,
    `base_failed` (under ten words, or over a fifth of them in repeated
    passages), `quality` and `kept`. A null text has no words and fails. Rows
    that repeat an id are judged one by one.
    """
    n = F.col("n_words")
    # The measures are small but dear, and are needed for the counts and again for the verdicts.
    measures = measured(docs).checkpoint()
    judged = quality_probability(measures, rule_votes())
    failed = (n < 10) | (F.col("n_repeat_words") * 100 > n * 20)
    return judged.withColumn("base_failed", failed).withColumn("kept", ~failed & (F.col("quality") >= 0.5))
