"""Encoding texts to the pieces of a SentencePiece vocabulary, and back.

A segmentation is the best path over all pieces that match. An Aho-Corasick
automaton reports, for each position and along its output links, every piece
ending there, and each of them tries to improve the best score at its end. One
pass over the text does the whole search. Characters without a piece become
their UTF-8 bytes, so decoding gives back every text exactly.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator
from functools import cached_property
from itertools import chain
from math import log

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

SPACE = "▁"  # stands for a space inside pieces
UNKNOWN_PENALTY = 10.0
REMEMBERED = 200_000  # chunks whose segmentation a worker keeps
LONGEST = 32  # characters of a chunk that it keeps, so that text without spaces cannot fill its memory
SLICE = 256  # texts whose result is held at once


class _State(dict):
    """State of the automaton: the next state by character, and the pieces that end here.

    `ending` holds the pieces along the output links, longest first. A character
    that no longer piece continues is looked up in the state of the longest
    shorter suffix, once; the answer is then kept.
    """

    __slots__ = ("ending", "shorter")

    def __init__(self) -> None:
        self.ending: list[tuple[int, float, int]] = []
        self.shorter: _State | None = None

    def __missing__(self, character: str) -> _State:
        found = self if self.shorter is None else self.shorter[character]
        self[character] = found
        return found


def build_automaton(pieces: dict[str, tuple[int, float]]) -> _State:
    """Aho-Corasick automaton that finds every piece at every place."""
    root = _State()
    for piece, (number, score) in pieces.items():
        state = root
        for character in piece:
            if character not in state:
                state[character] = _State()
            state = state[character]
        state.ending.append((len(piece), score, number))
    level = [(state, root) for state in root.values()]
    while level:
        for state, suffix in level:
            state.shorter = suffix
            state.ending.extend(suffix.ending)
        below = [(after, state.shorter, c) for state, _ in level for c, after in state.items()]
        level = [(after, suffix[c]) for after, suffix, c in below]
    return root


class _Segmentations(dict):
    """Piece ids by chunk, computed when first asked for; the first ones, so mostly frequent words, are kept."""

    def __init__(self, best_path: Callable[[str], tuple[int, ...]]):
        self.best_path = best_path

    def __missing__(self, chunk: str) -> tuple[int, ...]:
        ids = self.best_path(chunk)
        if len(self) < REMEMBERED and len(chunk) <= LONGEST:
            self[chunk] = ids
        return ids


class Vocabulary:
    """Pieces of a model file with byte fallback, and their scores.

    A BPE file gives the rank of each merge in place of a log-probability. Word
    frequencies fall about as their rank, so the score is then -log(1 + rank).
    """

    def __init__(self, path: str):
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        size = model.get_piece_size()
        byte_ids = [i for i in range(size) if model.is_byte(i)]
        if len(byte_ids) != 256:
            raise ValueError(f"{path} has no piece for each byte")
        special = {i for i in range(size) if model.is_control(i) or model.is_unknown(i) or model.is_unused(i)}
        normal = [i for i in range(size) if i not in special and not model.is_byte(i)]
        scores = {i: model.get_score(i) for i in normal}
        if all(score <= 0 and score.is_integer() for score in scores.values()):
            scores = {i: -log(1 - score) for i, score in scores.items()}
        self.bytes = sorted(byte_ids, key=lambda i: int(model.id_to_piece(i)[3:-1], 16))
        self.pieces = {model.id_to_piece(i): (i, scores[i]) for i in normal}
        self.size = size

    @cached_property
    def segmenter(self) -> Segmenter:
        """Built where it is used, and kept by a worker from task to task."""
        return Segmenter(self)

    @cached_property
    def joined(self) -> list[bytes]:
        """What each id stands for; all that decoding needs."""
        joined = [b""] * self.size
        for value, number in enumerate(self.bytes):
            joined[number] = bytes([value])
        for piece, (number, _) in self.pieces.items():
            joined[number] = piece.replace(SPACE, " ").encode()
        return joined

    def decode(self, ids: Iterable[int]) -> str:
        return b"".join(map(self.joined.__getitem__, ids))[1:].decode(errors="replace")


class Segmenter:
    """Segments texts with one vocabulary."""

    def __init__(self, vocabulary: Vocabulary):
        self.bytes = vocabulary.bytes
        pieces = vocabulary.pieces
        self.automaton = build_automaton(pieces)
        self.single = {piece for piece in pieces if len(piece) == 1}
        self.unknown = min((score for _, score in pieces.values()), default=0.0) - UNKNOWN_PENALTY
        # No piece reaches over the start of a word, so words are segmented apart and remembered.
        apart = not any(SPACE in piece.lstrip(SPACE) for piece in pieces)
        newline = not any("\n" in piece for piece in pieces)
        pattern = f"{SPACE}*[^{SPACE}\n]+|\n|{SPACE}+" if newline else f"{SPACE}*[^{SPACE}]+|{SPACE}+"
        self.chunks = re.compile(pattern if apart else r"(?s).+").findall
        self.known = _Segmentations(self.best_path)

    def best_path(self, chunk: str) -> tuple[int, ...]:
        """Piece ids of the segmentation of `chunk` with the highest total score."""
        state, best, back = self.automaton, [0.0], [(0, -1)]
        for end, character in enumerate(chunk, 1):
            state = state[character]
            top, last = float("-inf"), (1, -1)
            if character not in self.single:  # it can also be stepped over, as bytes
                top = best[-1] + self.unknown
            for length, score, number in state.ending:
                score += best[end - length]
                if score > top:
                    top, last = score, (length, number)
            best.append(top)
            back.append(last)
        path, at = [], len(chunk)
        while at:
            length, number = back[at]
            if number >= 0:
                path.append(number)
            else:
                path.extend(self.bytes[b] for b in reversed(chunk[at - 1].encode()))
            at -= length
        path.reverse()
        return tuple(path)

    def encode(self, text: str) -> list[int]:
        if not text:
            return []
        ids: list[int] = []
        # The sign for spaces is an ordinary character where the text itself has it.
        for i, part in enumerate((" " + text).split(SPACE)):
            if i:
                ids.extend(self.bytes[b] for b in SPACE.encode())
            ids.extend(chain.from_iterable(map(self.known.__getitem__, self.chunks(part.replace(" ", SPACE)))))
        return ids


def _slices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    for batch in batches:
        for start in range(0, len(batch), SLICE):
            yield batch.slice(start, SLICE)


class PieceCodec:
    """Columns that encode and decode texts; the driver alone reads the model file.

    The file's size bounds what tasks receive. Null stays null, and an empty
    text has no pieces.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.vocabulary = spark.sparkContext.broadcast(Vocabulary(path))

    def encode(self, text: Column) -> Column:
        """Piece ids of each text as array<int>."""
        return self.encode_and_decode(text)["piece_ids"]

    def encode_and_decode(self, text: Column) -> Column:
        """Piece ids of each text, and the text that they decode to, as `piece_ids` and `decoded`."""
        vocabulary = self.vocabulary

        @F.arrow_udf("struct<piece_ids: array<int>, decoded: string>")
        def coded(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            encode, decode = vocabulary.value.segmenter.encode, vocabulary.value.decode
            for part in _slices(batches):
                ids, texts = [], []
                for value in part:
                    found = encode(value.as_py()) if value.is_valid else None
                    ids.append(None if found is None else np.array(found, np.int32))
                    texts.append(None if found is None else decode(found))
                yield pa.StructArray.from_arrays([pa.array(ids, pa.list_(pa.int32())), pa.array(texts, pa.string())], ["piece_ids", "decoded"])

        return coded(text)

    def decode(self, ids: Column) -> Column:
        """The text of each array of piece ids."""
        vocabulary = self.vocabulary

        @F.arrow_udf("string")
        def decoded(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            decode = vocabulary.value.decode
            for part in _slices(batches):
                lists = (v.values.to_numpy().tolist() if v.is_valid else None for v in part)
                yield pa.array([None if v is None else decode(v) for v in lists], pa.string())

        return decoded(ids)
