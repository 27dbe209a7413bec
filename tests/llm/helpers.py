"""Small document tables and plain restatements of how texts become words."""

import random
import re

DOCS = "doc_id bigint, text string, lang string, source string, n_chars bigint, pivot string, row string"

SPACED = re.compile(r"[^\x20\x09-\x0D]+")
PLAIN = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def table(spark, texts, lang="en"):
    """Documents numbered from 0, with columns named like the operators' own."""
    rows = [(i, t, lang, f"s{i % 3}" if i % 5 else None, len(t or ""), "x", "y") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCS)


def sentence(rng: random.Random, n: int, vocabulary: int = 400) -> list[str]:
    return [f"w{rng.randrange(vocabulary)}" for _ in range(n)]


def odd_texts() -> list:
    return [None, "", " \n\t", "word", "É é ÉÉ", "0 1 2", "long " * 30_000, "same text here", "same text here"]
