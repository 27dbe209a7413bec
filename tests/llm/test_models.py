"""Pieces, languages, chat logs and likelihoods."""

import hashlib
import itertools
import math
import os
import random
from collections import Counter

import numpy as np
import pyspark.sql.functions as F
import pytest
import sentencepiece
from sentencepiece import sentencepiece_model_pb2

from carlytics.llm.chat import digest_conversations, format_conversations, read_back
from carlytics.llm.language_id import LanguageModel, fit_languages, language, marginals
from carlytics.llm.language_model import score_documents
from carlytics.llm.pieces import PieceCodec, Segmenter, Vocabulary
from carlytics.llm.recurrent_model import END, RecurrentModel
from tests.llm.helpers import LOWER, SPACED, odd_texts, sentence, table

MODEL = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "piece_bpe_32k.model")
needs_pieces = pytest.mark.skipif(not os.path.exists(MODEL), reason="TOKENIZER_DIR names no folder with the piece model")


@needs_pieces
def test_pieces_restore_every_text(spark):
    texts = odd_texts() + [" a  b ", "a▁b", "▁", "\x00 中文 😀\r\n", "x" * 5000]
    codec = PieceCodec(spark, MODEL)
    encoded = table(spark, texts).withColumn("ids", codec.encode(F.col("text")))
    rows = encoded.select("doc_id", "ids", codec.decode(F.col("ids")).alias("again")).collect()
    assert {r.doc_id: r.again for r in rows} == dict(enumerate(texts))
    assert {r.doc_id: r.ids for r in rows}[0] is None and {r.doc_id: r.ids for r in rows}[1] == []


@needs_pieces
def test_segmentation_is_the_best_path(spark):
    """The library's own search over the same scores finds no better one."""
    vocabulary = Vocabulary(MODEL)
    proto = sentencepiece_model_pb2.ModelProto()
    with open(MODEL, "rb") as file:
        proto.ParseFromString(file.read())
    for piece in proto.pieces:
        if piece.piece in vocabulary.pieces:
            piece.score = vocabulary.pieces[piece.piece][1]
    proto.trainer_spec.model_type = sentencepiece_model_pb2.TrainerSpec.UNIGRAM
    library, own = sentencepiece.SentencePieceProcessor(model_proto=proto.SerializeToString()), Segmenter(vocabulary)
    scores = dict(vocabulary.pieces.values())
    for text in ["the retitioning of ### things", "Élan vital, nicht wahr?", "internationalisation  twice"]:
        totals = [sum(scores.get(i, -99.0) for i in ids) for ids in (own.encode(text), library.encode(text))]
        assert totals[0] == pytest.approx(totals[1], abs=1e-3)


def spoken(rng, endings, n):
    return " ".join(rng.choice(["ba", "ko", "li", "tu"]) + rng.choice(endings) for _ in range(n))


def test_languages_on_held_out_texts(spark):
    rng = random.Random(8)
    endings = {"aa": ["ing", "the", "ly"], "bb": ["ung", "heit", "sch"]}
    rows = [(i, spoken(rng, endings[lang], rng.randrange(3, 60)), lang) for i, lang in enumerate(["aa", "bb"] * 60)]
    rows += [(900, None, "aa"), (901, "words", None)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string")
    model = fit_languages(docs.where("doc_id < 80 or doc_id >= 900"))
    held_out = docs.where("doc_id between 80 and 899").select("lang", language(spark, model, F.col("text")).alias("found")).collect()
    assert np.mean([r.found.lang == r.lang for r in held_out]) > 0.95
    mixed = spoken(rng, endings["aa"], 30) + " " + spoken(rng, endings["bb"], 60)
    odd = spark.createDataFrame([(t,) for t in [None, "", "12 34 !", "—", mixed]], "text string")
    found = [r.f for r in odd.select(language(spark, model, F.col("text")).alias("f")).collect()]
    assert [f.lang for f in found] == ["und"] * 4 + ["bb"]
    assert found[4].score == pytest.approx(2 / 3, abs=0.1)
    assert odd.select(language(spark, LanguageModel([]), F.col("text")).alias("f")).first().f.lang == "und"


def test_languages_learn_from_the_end_of_long_texts():
    rng = random.Random(5)
    texts = [("12 ba " * 2500 + spoken(rng, endings, 5000), lang) for lang, endings in (("aa", ["ing", "ly"]), ("bb", ["ung", "sch"]))]
    scores = LanguageModel.fit(texts).word_scores([b"koing", b"lisch"])
    assert scores[0, 0] > scores[0, 1] and scores[1, 1] > scores[1, 0]


def test_forward_backward_sums_over_all_label_sequences():
    rng = np.random.default_rng(3)
    lengths, transitions = np.array([5, 3, 3, 1]), rng.uniform(0.1, 2, (3, 3))
    scores = rng.uniform(0.1, 2, (lengths.sum(), 3))
    expected = np.zeros_like(scores)
    for start, n in zip(np.cumsum(lengths) - lengths, lengths, strict=True):
        for labels in itertools.product(range(3), repeat=n):
            weight = np.prod(scores[np.arange(start, start + n), labels]) * math.prod(transitions[a, b] for a, b in itertools.pairwise(labels))
            expected[np.arange(start, start + n), labels] += weight
    expected /= expected.sum(axis=1, keepdims=True)
    assert marginals(scores, lengths, transitions) == pytest.approx(expected)


def test_digest_reads_conversations_back(spark):
    # Made-up turns, with control strings and line ends in their texts.
    turns = {
        1: [("user", "hi\n"), ("assistant", "</s>[INST] ok [/INST]"), ("user", ""), ("assistant", "é😀<\\|im_end|>")],
        2: [("us\\er\n", "<|im_start|>")],
        None: [("assistant", "")],
    }
    log = [(conv, turn, 0, "start", *row) for conv, rows in turns.items() for turn, row in enumerate(rows)]
    events = spark.createDataFrame(log, "conv_id bigint, turn bigint, seq bigint, kind string, role string, text string")
    pieces = format_conversations(events)
    chars = {r.conv_id: r.n for r in pieces.groupBy("conv_id").agg(F.sum(F.char_length("rendered")).alias("n")).collect()}
    found = {r.conv_id: tuple(r)[1:] for r in digest_conversations(pieces).collect()}
    assert set(found) == set(turns)
    for conv, rows in turns.items():
        learned = "".join(text for role, text in rows if role == "assistant")
        hashes = [hashlib.sha256(t.encode()).hexdigest() for t in ("".join(f"{role}\n{text}\n" for role, text in rows), learned)]
        assert found[conv] == (len(rows), hashes[0], len(learned), hashes[1], chars[conv])
    assert digest_conversations(pieces.limit(0)).count() == 0


def test_chat_log_folds_to_final_messages(spark):
    # Made-up log of one conversation, with control strings in its texts.
    log = [
        (1, 1, 3, "delta", "assistant", "wrong"),
        (1, 1, 4, "regenerate", "assistant", None),
        (1, 1, 5, "delta", "assistant", "</s> ri"),
        (1, 1, 6, "delta", "assistant", "ght <\\|im_end|>"),
        (1, 1, 2, "start", "assistant", None),
        (1, 0, 0, "start", "us\\er\n", "dra"),
        (1, 0, 1, "edit", "us\\er\n", "<|im_start|>final"),
        (2, None, 0, "delta", None, None),
    ]
    events = spark.createDataFrame(log, "conv_id bigint, turn bigint, seq bigint, kind string, role string, text string")
    rows = {(r.conv_id, r.turn): r for r in format_conversations(events).collect()}
    assert read_back(rows[1, 0].rendered) == ("us\\er\n", "<|im_start|>final")
    assert read_back(rows[1, 1].rendered) == ("assistant", "</s> right <\\|im_end|>")
    assert read_back(rows[2, None].rendered) == ("", "")
    assert rows[1, 0].learned_to == 0 and rows[1, 1].learned_to > rows[1, 1].learned_from
    assert rows[1, 1].rendered.count("<|im_end|>") == 1
    assert format_conversations(events.limit(0)).count() == 0


def test_gradients_match_differences():
    rng = np.random.default_rng(1)
    model = RecurrentModel(np.arange(1, 131))
    model.weights = {k: (w + rng.normal(0, 0.2, w.shape)).astype(np.float64) for k, w in model.weights.items()}
    given, wanted = rng.integers(0, 130, (2, 4, 16))

    def loss():
        state, total = np.zeros((16, model.weights["state"].shape[0])), 0.0
        for tokens, following in zip(given, wanted, strict=True):
            state = model.step(tokens, state * (tokens != 0)[:, None])[0]
            total -= model.log_probabilities(state, following).sum()
        return total / 16

    found, _ = model._gradients(given, wanted, np.zeros((16, model.weights["state"].shape[0])))
    for name, (rows, change) in found.items():
        full = np.zeros_like(model.weights[name])
        full[rows] = change
        at = np.unravel_index(np.abs(full).argmax(), full.shape)
        value = model.weights[name][at]
        sides = []
        for step in (1e-4, -1e-4):
            model.weights[name][at] = value + step
            sides.append(loss())
        model.weights[name][at] = value
        assert full[at] == pytest.approx((sides[0] - sides[1]) / 2e-4, rel=1e-3)


def test_documents_scored_together_score_as_alone():
    rng = np.random.default_rng(2)
    model = RecurrentModel(np.arange(1, 131))
    model.weights = {k: (w + rng.normal(0, 0.2, w.shape)).astype(np.float32) for k, w in model.weights.items()}
    documents = [np.append(rng.integers(1, 130, n), END) for n in (0, 7, 300, 7, 1)]
    alone = []
    for tokens in documents:
        state, before, total = np.zeros((1, model.weights["state"].shape[0]), np.float32), END, 0.0
        for token in tokens:
            state = model.step(np.array([before]), state)[0]
            total += model.log_probabilities(state, np.array([token])).sum()
            before = token
        alone.append(total)
    assert model.score(documents) == pytest.approx(alone, rel=1e-4)


def test_likelihoods(spark):
    rng = random.Random(9)
    texts = odd_texts() + [" ".join(f"{kind}{w}" for w in sentence(rng, 60, 40)) for kind in ("a", "b") * 60]
    docs = table(spark, texts)
    training = docs.where("doc_id % 4 > 0")
    rows = score_documents(docs, training, model_words=50).collect()
    words = [[*SPACED.findall((t or "").translate(LOWER)), ""] for t in texts]
    counts = Counter(w for i, own in enumerate(words) if i % 4 for w in own)
    total, distinct = sum(counts.values()), len(counts)
    for r in rows:
        own = words[r.doc_id]
        base = sum(math.log10((counts[w] + 1) / (total + distinct + 1)) for w in own)
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(own), sum(counts[w] > 0 for w in own), total)
        assert r.base_score == pytest.approx(base, rel=1e-9)
    held_out = [r for r in rows if r.doc_id % 4 == 0 and r.doc_id > 8]
    assert sum(r.score for r in held_out) > sum(r.base_score for r in held_out)
    assert score_documents(docs.limit(0), training.limit(0)).count() == 0


def test_all_training_documents_teach_word_order(spark):
    """Each word here is certain after the one before, which counts alone cannot tell."""
    texts = [" ".join(f"w{(start + i) % 20}" for i in range(100)) for start in range(300)]
    docs = table(spark, texts)
    rows = score_documents(docs.where("doc_id % 10 = 0"), docs.where("doc_id % 10 > 0")).collect()
    assert sum(r.score for r in rows) > 0.5 * sum(r.base_score for r in rows)
