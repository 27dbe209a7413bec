"""Packed sequences hold every token of every document once, without gaps and with little padding."""

import os
import random
import zlib
from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

from carlytics.llm.packing import Places, pack_documents, shortest_pack_first
from carlytics.llm.word_tokens import TextTokens
from tests.llm.helpers import DOCS, odd_texts, sentence, table

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def _check(rows, docs, capacity):
    """Rows hold each document whole; returns what each sequence holds."""
    tokenizer = Tokenizer.from_file(TOKENIZER)
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        pieces[r.doc_id].append(r)
        sequences[r.sequence_id].append((r.offset, r.length))
    expected = {i: np.array([*tokenizer.encode(t or "", add_special_tokens=False).ids, 2], "<u4") for i, t, *_ in docs}
    assert pieces.keys() == expected.keys()
    for doc_id, ids in expected.items():
        at = 0
        for r in sorted(pieces[doc_id], key=lambda r: r.start):
            assert (r.start, r.doc_tokens) == (at, len(ids)) and r.length > 0
            at += r.length
            assert r.ids_crc32 == zlib.crc32(ids[r.start : at].tobytes())
        assert at == len(ids)
    for held in sequences.values():
        at = 0
        for offset, length in sorted(held):
            assert offset == at
            at += length
        assert at <= capacity
    return {s: sum(n for _, n in held) for s, held in sequences.items()}


def test_documents_fill_sequences(spark):
    rng = random.Random(8)
    texts = [" ".join(sentence(rng, int(rng.paretovariate(1) * 9))) for _ in range(300)] + odd_texts()
    docs = table(spark, texts)
    filled = _check(pack_documents(docs, TOKENIZER, capacity=256).collect(), docs.collect(), 256)
    assert sum(n < 0.99 * 256 for n in filled.values()) <= 1


def test_copies_of_an_awkward_length_are_cut(spark):
    """Two of these documents leave over a third of a sequence empty, and there is nothing else to fill it."""
    rows = [(i, "one two three " * 30 + "x" * (i % 2), "en", "s", 0, "x", "y") for i in range(101)]
    rows += [(None, "short", "en", "s", 0, "x", "y")]
    docs = spark.createDataFrame(rows, DOCS)
    filled = _check(pack_documents(docs, TOKENIZER, capacity=256).collect(), rows, 256)
    assert sum(n < 0.99 * 256 for n in filled.values()) <= 1


def test_no_documents_give_no_rows(spark):
    assert pack_documents(table(spark, []), TOKENIZER).collect() == []


def test_patterns_hold_the_whole_histogram():
    rng = random.Random(2)
    for _ in range(300):
        capacity = rng.randrange(1, 60)
        histogram = {n: rng.choice([1, 2, 7, 10**12]) for n in rng.sample(range(1, capacity + 1), rng.randrange(capacity) + 1)}
        found = defaultdict(int)
        for pattern in shortest_pack_first(histogram, capacity):
            assert pattern.count > 0 and sum(n * copies for n, copies in pattern.content()) == pattern.total <= capacity
            for n, copies in pattern.content():
                found[n] += copies * pattern.count
        assert found == histogram


def test_no_two_pieces_share_a_place():
    histogram = {1: 5, 3: 40, 7: 11, 20: 9, 33: 14, 64: 2}
    for min_fill in (0.0, 0.9, 1.1):
        places = Places(histogram, 64, min_fill)
        taken = set()
        for length, count in histogram.items():
            sequence, offset, head = places.find(np.full(count, length), np.arange(count))
            for s, o, h in zip(sequence, offset, head):
                taken |= {(s * 64 + o + i) for i in range(length)} if h < length else {(s * 64 + o + i) for i in range(h)}
        assert len(taken) == sum(n * c for n, c in histogram.items())


def test_remembered_words_equal_the_tokenizer():
    rng = random.Random(5)
    tokens, tokenizer = TextTokens(TOKENIZER), Tokenizer.from_file(TOKENIZER)
    assert tokens.by_word
    texts = ["".join(rng.choice([chr(rng.randrange(1, 0x250)), chr(rng.randrange(32, 127)), " ", "'"]) for _ in range(50)) for _ in range(2000)]
    texts += ["it's 'tis I'LL a_b 12³ İI", "ΟΔΟΣ ος", "漢字 テスト 123", "a\x1cb", "x <|endoftext|> y", "é é"]
    for text in texts:
        assert tokens.ids(text, 2).tolist() == [*tokenizer.encode(text, add_special_tokens=False).ids, 2]
