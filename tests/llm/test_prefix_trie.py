"""The tree of conversation beginnings against one built from nested tuples. All turns are made up for the test."""

import hashlib
import random

import numpy as np
import pytest

from carlytics.llm import prefix_trie as trie

TURNS = "conv_id bigint, turn bigint, role string, text string, path string, sizes string"


def _brute_force(rows, silent=()):
    conversations = {c: [] for c in silent}
    for conv_id, turn, role, text, *_ in rows:
        if conv_id is not None:
            conversations.setdefault(conv_id, []).append((-1 if turn is None else turn, role or "", text or ""))
    conversations = {c: tuple((r, t) for _, r, t in sorted(turns)) for c, turns in conversations.items()}
    nodes = {}
    for c, path in conversations.items():
        for depth in range(len(path) + 1):
            nodes.setdefault(path[:depth], []).append(c)
    children = {node: [n for n in nodes if len(n) == len(node) + 1 and n[:-1] == node] for node in nodes}

    def below(node):
        return [node] + [n for child in children[node] for n in below(child)]

    found = set()
    for node, members in nodes.items():
        subtree = below(node)
        ends = ",".join(map(str, sorted(c for c in members if conversations[c] == node)))
        saved = sum((len(nodes[n]) - 1) * len(n[-1][1].encode()) for n in subtree if n)
        found.add((
            min(members), len(node), min(nodes[node[:-1]]) if node else None, len(members), len(children[node]),
            sum(not children[n] for n in subtree), saved, hashlib.sha256(ends.encode()).hexdigest(),
        ))
    return found


def _conversations(rng, n):
    rows = []
    for conv_id in rng.sample(range(40_000), n):
        said = [rng.choice(["é", "hi", "", "no no"]) for _ in range(rng.randrange(1, 7))]
        rows += [(conv_id, place, rng.choice(["user", "user", "bot"]), text, "x", "y") for place, text in enumerate(said)]
    return rows


@pytest.mark.parametrize("shard_nodes", [1, 7, 200_000])
def test_nodes_match_nested_tuples(spark, shard_nodes):
    rows = _conversations(random.Random(shard_nodes), 150)
    rows += [(c, t, "user", "same words", "x", "y") for c in range(90_000, 90_050) for t in range(3)]
    rows += [(70_001, None, None, "first", "x", "y"), (70_001, 3, "bot", None, "x", "y"), (None, 1, "user", "lost", "x", "y")]
    rows += [(70_002, place, "user", "long " * place, "x", "y") for place in range(300)]
    silent = [70_003, 70_004]
    turns = spark.createDataFrame(rows, TURNS)
    everyone = spark.createDataFrame([(c,) for c in [*silent, 70_001]], "conv_id bigint")
    got = trie.prefix_trie(turns, everyone, shard_nodes).collect()
    assert len(got) == len(set(got))
    assert set(map(tuple, got)) == _brute_force(rows, silent)


def test_no_conversations_give_no_rows(spark):
    assert trie.prefix_trie(spark.createDataFrame([], TURNS)).collect() == []


def test_subtree_ends_match_a_stack():
    rng = random.Random(3)
    for n in [1, 2, 127, 128, 129, 3000]:
        signs, depth, left = [1], 1, n - 1
        while depth:
            up = left and (depth == 1 or rng.random() < rng.choice([0.2, 0.5, 0.9]))
            signs.append(1 if up else -1)
            depth, left = depth + signs[-1], left - bool(up)
        stack, expected = [], {}
        for at, sign in enumerate(signs):
            if sign > 0:
                stack.append(at)
            else:
                expected[stack.pop()] = at
        opens = np.flatnonzero(np.array(signs) > 0)
        assert trie.subtree_ends(np.cumsum(signs), opens).tolist() == [expected[o] for o in opens]
