import random
from itertools import combinations

import pytest

from carlytics.llm.components import connected_components
from carlytics.llm.near_duplicates import _joined, near_duplicates
from tests.llm.helpers import LOWER, SPACED, odd_texts, sentence, table


def shingles(text):
    words = SPACED.findall((text or "").translate(LOWER))
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, min(len(words), 1)))}


def groups(texts):
    """Smallest index reachable over links, by comparing all pairs."""
    sets, parent = [shingles(t) for t in texts], list(range(len(texts)))

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for i, j in combinations(range(len(texts)), 2):
        both = len(sets[i] & sets[j])
        if both and 100 * both >= 75 * len(sets[i] | sets[j]):
            a, b = sorted((root(i), root(j)))
            parent[b] = a
    return [root(i) for i in range(len(texts))]


def edited(rng, words, edits):
    words = list(words)
    for _ in range(edits):
        words[rng.randrange(len(words))] = f"e{rng.randrange(10**6)}"
    return " ".join(words)


def test_groups_match_comparison_of_all_pairs(spark):
    rng = random.Random(3)
    texts = odd_texts()
    for _ in range(12):
        base = sentence(rng, rng.randrange(20, 160))
        texts += [edited(rng, base, rng.randrange(0, 1 + len(base) // 16)).upper() for _ in range(14)]
    rows = near_duplicates(table(spark, texts)).collect()
    assert {r.doc_id: r.component_id for r in rows} == dict(enumerate(groups(texts)))
    assert all(r.kept == (r.doc_id == r.component_id) and r.n_shingles == len(shingles(texts[r.doc_id])) for r in rows)


def test_null_and_repeated_ids(spark):
    text = "one two three four five six seven"
    rows = [(None, text), (4, text), (4, text), (4, "something else that is not like it"), (None, "a b c d e f")]
    found = near_duplicates(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert sorted((r.doc_id or -1, r.component_id or -1, r.kept) for r in found) == [
        (-1, -1, True),
        (-1, 4, False),
        (4, 4, True),
        (4, 4, True),
        (4, 4, True),
    ]


def test_empty_table(spark):
    assert near_duplicates(table(spark, [])).count() == 0


@pytest.mark.parametrize("links", [[], [(1, 1), (2, None)], [(i, i + 1) for i in range(40)] + [(90, 80), (80, 90), (70, 90)]])
def test_connected_components(spark, links):
    found = {r.node: r.root for r in connected_components(spark.createDataFrame(links, "a bigint, b bigint")).collect()}
    chain = dict.fromkeys(range(41), 0) | dict.fromkeys((70, 80, 90), 70)
    assert found == (chain if len(links) > 2 else {})


def test_later_links_join_components(spark):
    roots = spark.createDataFrame([(1, 1), (2, 1), (5, 5), (6, 5), (7, 7), (8, 7)], "node bigint, root bigint")
    links = spark.createDataFrame([(6, 2), (9, 10), (11, 8)], "a bigint, b bigint")
    assert dict(_joined(roots, links.limit(0)).collect()) == dict(roots.collect())
    joined = [tuple(r) for r in _joined(roots, links).collect()]
    assert sorted(joined) == [(1, 1), (2, 1), (5, 1), (6, 1), (7, 7), (8, 7), (9, 9), (10, 9), (11, 7)]
