"""Shared lines, benchmark passages and quality votes against plain restatements."""

import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pyspark.sql.functions as F

from carlytics.llm.contamination import Windows, find_passages, is_contaminated, search
from carlytics.llm.line_dedup import drop_shared_lines
from carlytics.llm.quality_votes import filter_quality, quality_probability, vote_weights
from tests.llm.helpers import LOWER, PLAIN, SPACED, odd_texts, sentence, table

SPACES = " \t\n\x0b\x0c\r"


def test_shared_lines(spark):
    rng = random.Random(5)
    notice = "All of this text may be used by anyone who reads it"
    texts = odd_texts() + [
        "\n".join(rng.choice([notice, f" {notice.upper()}\r", "short", "", " ".join(sentence(rng, 12, 3))]) for _ in range(rng.randrange(1, 9)))
        for _ in range(60)
    ]
    holders = defaultdict(set)
    for i, text in enumerate(texts):
        for line in (text or "").split("\n"):
            key = line.strip(SPACES).translate(LOWER)
            if len(key) >= 40:
                holders[key].add(i)

    def stays(i, line):
        own = holders.get(line.strip(SPACES).translate(LOWER), ())
        return len(own) < 5 or max(own) == i

    for row in drop_shared_lines(table(spark, texts)).collect():
        lines = (texts[row.document.doc_id] or "").split("\n")
        kept = [line for line in lines if stays(row.document.doc_id, line)]
        assert (row.n_lines, row.n_dropped, row.kept_text) == (len(lines), len(lines) - len(kept), "\n".join(kept))


def test_benchmark_passages(spark):
    rng = random.Random(6)
    items = [(i, " ".join(sentence(rng, n))) for i, n in enumerate([30, 13, 14, 3, 50])] + [(5, ""), (6, None), (None, "w1 w1 w1 w1")]
    items.append(items[0])
    texts = odd_texts()
    for _ in range(80):
        words = sentence(rng, rng.randrange(60))
        passage = rng.choice(items[:5])[1].split()
        start = rng.randrange(len(passage))
        words[rng.randrange(len(words) + 1) : 0] = passage[start : start + rng.randrange(40)]
        texts.append(", ".join(words).upper())
    bench = spark.createDataFrame(items, "item_id bigint, text string")
    found = find_passages(table(spark, texts), bench).select("document.doc_id", F.col("found").alias("c"))
    for row in found.select("doc_id", "c", is_contaminated(F.col("c")).alias("bad")).collect():
        words = PLAIN.findall((texts[row.doc_id] or "").translate(LOWER))
        hit, named = set(), set()
        for item, text in items:
            own = PLAIN.findall((text or "").translate(LOWER))
            for start in range(max(len(own) - 13, 0) + 1 if own else 0):
                window = own[start : start + 13]
                for at in range(len(words) - len(window) + 1 if len(words) < 1000 else 0):
                    if words[at : at + len(window)] == window:
                        hit.update(range(at, at + len(window)))
                        named.add("" if item is None else str(item))
        assert (row.c.n_words, row.c.n_hit, row.c.item_ids) == (len(words), len(hit), sorted(named))
        assert row.bad == (len(hit) > 0 and 20 * len(hit) >= len(words))
        for match in row.c.matches:
            own = PLAIN.findall(next(t for i, t in items if ("" if i is None else str(i)) == match.item_id).translate(LOWER))
            part = words[match.start : match.start + match.length]
            assert part == own[match.item_start : match.item_start + match.length]


def test_a_benchmark_searched_in_parts_gives_the_same(spark):
    rng = random.Random(4)
    items = [(i % 20, " ".join(sentence(rng, rng.choice([3, 14, 40]), 3))) for i in range(25)] + [(None, "same text here")]
    bench = spark.createDataFrame(items, "item_id bigint, text string")
    docs = table(spark, odd_texts() + [" ".join(sentence(rng, 60, 3)) for _ in range(20)])
    whole, parts = (
        sorted(find_passages(docs, bench, size).select("document.doc_id", "found").collect(), key=lambda r: r.doc_id)
        for size in (10_000, 300)
    )
    assert whole == parts and any(len(r.found.item_ids) > 3 for r in whole)
    assert {r.found.n_hit for r in find_passages(docs, bench.limit(0)).collect()} == {0}


def test_longest_matches_of_repeated_words():
    rng = random.Random(11)
    for _ in range(200):
        item, text = (rng.choices("ab", [5, 1], k=rng.randrange(3, 30)) for _ in range(2))
        found = search(pa.array([" ".join(text)]), Windows([("x", " ".join(item))], size=3))[0]
        longest = max(
            ((n, -at, -place) for n in range(3, 30) for at in range(len(text) - n + 1) for place in range(len(item) - n + 1) if text[at : at + n] == item[place : place + n]),
            default=None,
        )
        own = [(m["length"], -m["start"], -m["item_start"]) for m in found["matches"]]
        assert own == ([longest] if longest else [])
    often = search(pa.array(["la " * 200_000]), Windows([("song", "la " * 5_000)]))[0]
    assert (often["n_hit"], often["matches"][0]["length"]) == (200_000, 5_000)


def test_quality(spark):
    rng = random.Random(7)
    good = [" ".join(w.replace("w", "word") for w in sentence(rng, 120, 90_000)) for _ in range(80)]
    symbols = [" ".join(w + "$$$" for w in sentence(rng, 80, 90_000)) for _ in range(5)]
    texts = odd_texts() + ["a b c d e\na b c d e\na b c d e x"] + good + symbols
    rows = {r.doc_id: r for r in filter_quality(table(spark, texts)).collect()}
    assert len(rows) == len(texts)
    for i, text in enumerate(texts):
        words = SPACED.findall(text or "")
        windows = [tuple(words[k : k + 5]) for k in range(len(words) - 4)]
        often, repeated = Counter(windows), set()
        for k, window in enumerate(windows):
            if often[window] > 1:
                repeated.update(range(k, k + 5))
        lines = [x for x in (text or "").split("\n") if SPACED.search(x)]
        expected = (len(words), sum(map(len, words)), sum((text or "").count(c) for c in "#*$%&|<>"), len(lines) - len(set(lines)), len(repeated))
        r = rows[i]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == expected
        assert r.base_failed == (len(words) < 10 or 100 * len(repeated) > 20 * len(words))
    first = len(texts) - 85
    assert [rows[i].kept for i in range(first, len(texts))] == [True] * 80 + [False] * 5


def test_a_vote_of_an_unreliable_rule_does_not_reject_a_text(spark):
    """Repeated lines are a sign of bad texts only together with repeated passages."""
    rng = random.Random(12)
    lines = [[" ".join(w.replace("w", "word") for w in sentence(rng, 30, 90_000)) for _ in range(3)] for _ in range(300)]
    good = ["\n".join(own) for own in lines]
    repeated = ["\n".join([own[0]] * 4) for own in lines[:60]]
    repeated += [text.upper() for text in repeated]
    refrains = ["\n".join(["so it goes", own[0], "so it goes", own[1], "so it goes"]) for own in lines[:3]]
    rows = {r.doc_id: r for r in filter_quality(table(spark, refrains + good + repeated)).collect()}
    assert all(rows[i].n_dup_lines * 10 > 3 * rows[i].n_lines for i in range(3))
    assert [rows[i].kept for i in range(len(rows))] == [True] * 303 + [False] * 120


def test_quality_is_the_posterior_of_the_votes(spark):
    rng = random.Random(6)
    votes = [tuple(rng.choices([0, 1, 2], [3, 5, 1], k=3)) for _ in range(200)]
    rows = spark.createDataFrame(votes, "a int, b int, c int")
    counts = Counter(votes)
    logs, shares = vote_weights(np.array([(*v, n) for v, n in sorted(counts.items())]))
    for row in quality_probability(rows, [F.col("a"), F.col("b"), F.col("c")]).collect():
        joint = [np.exp(shares[k] + sum(logs[k, rule, row[rule]] for rule in range(3))) for k in range(4)]
        assert abs(row.quality - joint[0] / sum(joint)) < 1e-6


def test_empty_tables(spark):
    assert drop_shared_lines(table(spark, [])).count() == 0
    assert filter_quality(table(spark, [])).count() == 0
