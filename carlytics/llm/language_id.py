"""Language of documents by a linear-chain conditional random field over words.

Every word gets a score for each language from its affixes, its character
n-grams and its place in the lexicon of the training texts. Learned transitions
say how often the language changes from one word to the next. The
forward-backward algorithm turns both into the probability of each language at
each word, so a text that switches between languages is labelled word by word;
the language of a document is the one that most of its words are expected in.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carlytics.llm.words import plain_words, utf8_texts

UNDETERMINED = "und"
PER_LANGUAGE = 200  # labelled documents the model is fitted on
GROUP_WORDS = 1_000_000  # words whose probabilities are held at once
REMEMBERED = 200_000  # words whose scores a task keeps from one slice to the next
SLICE = 2_500  # texts labelled at once


def features(word: bytes) -> list[bytes]:
    """Affixes, character trigrams and the word itself, each with its kind."""
    marked = b"<" + word + b">"
    found = [b"=" + word, b"^" + word[:2], b"$" + word[-2:], b"$3" + word[-3:]]
    found.extend(marked[i : i + 3] for i in range(len(marked) - 2))
    return found


def marginals(scores: np.ndarray, lengths: np.ndarray, transitions: np.ndarray) -> np.ndarray:
    """Probability of each label at each word, by forward-backward.

    `scores` (exponentials) holds the words of all sequences one after another,
    the longest sequence first. A step handles the same place in all of them.
    """
    base = np.cumsum(lengths) - lengths
    active = np.searchsorted(-lengths, -np.arange(lengths[0]), "left")  # sequences longer than each place
    forward = np.empty_like(scores)
    for place, n in enumerate(active):
        at = base[:n] + place
        now = scores[at] if place == 0 else scores[at] * (now[:n] @ transitions)
        now /= now.sum(axis=1, keepdims=True)
        forward[at] = now
    later = np.ones((len(lengths), scores.shape[1]), scores.dtype)
    for place in range(len(active) - 1, -1, -1):
        n = active[place]
        at = base[:n] + place
        forward[at] *= later[:n]
        back = (scores[at] * later[:n]) @ transitions.T
        later[:n] = back / back.sum(axis=1, keepdims=True)
    return forward / forward.sum(axis=1, keepdims=True)


class LanguageModel:
    """Weights of the field; `fit` learns them from labelled texts."""

    def __init__(self, languages: list[str]):
        self.languages = languages
        self.ids: dict[bytes, int] = {}
        self.weights = np.zeros((1, len(languages)), np.float32)
        self.transitions = np.ones((len(languages), len(languages)), np.float32)

    def word_scores(self, words: list[bytes]) -> np.ndarray:
        """Score of every word for every language."""
        numbers, sizes = self._numbered(words)
        return np.add.reduceat(self.weights[numbers], np.cumsum(sizes) - sizes)

    def _numbered(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        found = [[self.ids.get(f, 0) for f in features(w)] for w in words]
        sizes = np.fromiter(map(len, found), np.int64, len(found))
        return np.fromiter((n for f in found for n in f), np.int64, int(sizes.sum())), sizes

    @classmethod
    def fit(cls, texts: list[tuple[str, str]], steps: int = 80, length: int = 48, seed: int = 7) -> LanguageModel:
        """Learn from (text, language) pairs.

        Runs of words from texts of different languages are joined to sequences,
        which shows the model how a change of language looks.
        """
        model = cls(sorted({language for _, language in texts}))
        rng = np.random.default_rng(seed)
        groups: list[list[list[bytes]]] = [[] for _ in model.languages]
        for text, language in texts:
            if words := plain_words(text.encode()):
                groups[model.languages.index(language)].append(words)
        groups_with_words = [i for i, g in enumerate(groups) if g]
        if not groups_with_words:
            return model
        for group in groups:
            for words in group:
                for word in dict.fromkeys(words):
                    for feature in features(word):
                        model.ids.setdefault(feature, len(model.ids) + 1)
        n_labels = len(model.languages)
        weights = np.zeros((len(model.ids) + 1, n_labels))
        moves = np.zeros((n_labels, n_labels))
        squares, move_squares = np.full_like(weights, 1e-3), np.full_like(moves, 1e-3)
        for _ in range(steps):
            words, labels = [], []
            for _ in range(128):
                row: list[int] = []
                while len(row) < length:
                    label = int(rng.choice(groups_with_words))
                    source = groups[label][rng.integers(len(groups[label]))]
                    start = int(rng.integers(max(len(source) - 4, 1)))
                    run = source[start : start + int(rng.integers(4, 40))][: length - len(row)]
                    words.extend(run)
                    row.extend([label] * len(run))
                labels.append(row)
            target = np.array(labels)
            numbers, sizes = model._numbered(words)
            model.weights = weights
            scores = np.add.reduceat(weights[numbers], np.cumsum(sizes) - sizes)
            scores = np.exp(scores - scores.max(axis=1, keepdims=True)) + 1e-12
            change, move_change = _gradients(scores, target, np.exp(moves))
            spread = np.repeat(change, sizes, axis=0)
            step = np.stack([np.bincount(numbers, spread[:, k], len(weights)) for k in range(n_labels)], axis=1)
            step = step / len(labels) - 1e-4 * weights
            move_change = move_change / len(labels) - 1e-3 * moves
            squares += step**2
            move_squares += move_change**2
            weights += 0.3 * step / np.sqrt(squares)
            moves += 0.1 * move_change / np.sqrt(move_squares)
        weights[0] = 0
        model.weights = weights.astype(np.float32)
        model.transitions = np.exp(moves).astype(np.float32)
        return model


def _gradients(scores: np.ndarray, target: np.ndarray, transitions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Of the log-likelihood: by word score and by transition score."""
    rows, length = target.shape
    n = scores.shape[1]
    by_place = scores.reshape(rows, length, n)
    single = np.eye(n)[target]
    change = single - marginals(scores, np.full(rows, length), transitions).reshape(rows, length, n)
    forward = np.empty_like(by_place)
    forward[:, 0] = by_place[:, 0] / by_place[:, 0].sum(axis=1, keepdims=True)
    for t in range(1, length):
        now = by_place[:, t] * (forward[:, t - 1] @ transitions)
        forward[:, t] = now / now.sum(axis=1, keepdims=True)
    later = np.ones((rows, n))
    moves = np.zeros((n, n))
    for t in range(length - 1, 0, -1):
        right = by_place[:, t] * later
        pair = forward[:, t - 1, :, None] * transitions * right[:, None, :]
        moves -= (pair / pair.sum(axis=(1, 2), keepdims=True)).sum(axis=0)
        later = right @ transitions.T
        later /= later.sum(axis=1, keepdims=True)
    moves += np.einsum("rti,rtj->ij", single[:, :-1], single[:, 1:])
    return change.reshape(-1, n), moves


class _Labeller:
    """Applies a model to batches of texts and remembers the scores of words."""

    def __init__(self, model: LanguageModel):
        self.model = model
        self.known: dict[bytes, int] = {}
        self.scores = np.empty((0, len(model.languages)), np.float32)

    def _numbers(self, words: list[bytes]) -> np.ndarray:
        known = self.known
        return np.fromiter((known.setdefault(w, len(known)) for w in words), np.int32, len(words))

    def label(self, column: pa.Array) -> list[tuple[str, float]]:
        if len(self.known) > REMEMBERED:
            self.known, self.scores = {}, self.scores[:0]
        before, numbers = len(self.known), []
        for text in utf8_texts(column):
            lettered = any(map(str.isalpha, text.decode(errors="replace")))
            numbers.append(self._numbers(plain_words(text)) if lettered else np.empty(0, np.int32))
        new = list(self.known)[before:]
        fresh = [self.model.word_scores(new[i : i + 50_000]) for i in range(0, len(new), 50_000)]
        fresh = [np.exp(s - s.max(axis=1, keepdims=True)) + np.float32(1e-6) for s in fresh]
        self.scores = np.concatenate([self.scores, *fresh])
        results = [(UNDETERMINED, 0.0)] * len(numbers)
        order = sorted((i for i in range(len(numbers)) if len(numbers[i])), key=lambda i: -len(numbers[i]))
        while order:
            ends = np.cumsum([len(numbers[i]) for i in order])
            n = max(1, int(np.searchsorted(ends, GROUP_WORDS, "right")))
            group, order = order[:n], order[n:]
            lengths = np.array([len(numbers[i]) for i in group])
            found = marginals(self.scores[np.concatenate([numbers[i] for i in group])], lengths, self.model.transitions)
            shares = np.add.reduceat(found, np.cumsum(lengths) - lengths) / lengths[:, None]
            for i, share in zip(group, shares, strict=True):
                best = int(share.argmax())
                results[i] = (self.model.languages[best], min(1.0, float(share[best])))
        return results


def fit_languages(labelled: DataFrame, per_language: int = PER_LANGUAGE) -> LanguageModel:
    """Fit a model on at most `per_language` documents of each language.

    Reads `doc_id`, `text` and `lang`; rows without a text or language teach
    nothing. The sample is drawn by a hash of the id, so it is the same each time.
    """
    usable = labelled.where("text is not null and lang is not null")
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id"))
    chosen = usable.select("doc_id", "lang").withColumn("place", place).where(F.col("place") <= per_language)
    ids = [r.doc_id for r in chosen.select("doc_id").distinct().collect()]
    rows = usable.where(F.col("doc_id").isin(ids)).select("text", "lang").collect() if ids else []
    return LanguageModel.fit(sorted((r.text, r.lang) for r in rows))


def language(spark: SparkSession, model: LanguageModel, text: Column) -> Column:
    """Column with the language of `text` and the expected share of its words in it.

    A struct of `lang` and `score`. A null text, or one without any letter, gives
    'und' and 0, as does every text when the model has learned no language.
    """
    shared = spark.sparkContext.broadcast(model)
    kind = pa.struct([("lang", pa.string()), ("score", pa.float64())])

    @F.arrow_udf("struct<lang: string, score: double>")
    def labelled(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        labeller = _Labeller(shared.value)
        for batch in batches:
            found = [(UNDETERMINED, 0.0)] * len(batch)
            if shared.value.languages:
                found = [f for start in range(0, len(batch), SLICE) for f in labeller.label(batch.slice(start, SLICE))]
            yield pa.StructArray.from_arrays(
                [pa.array([f[0] for f in found], pa.string()), pa.array([f[1] for f in found], pa.float64())], fields=list(kind)
            )

    # Otherwise a filter on the result would have Spark label every text twice.
    return labelled.asNondeterministic()(text)
