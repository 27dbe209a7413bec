"""The audit of filters against filtering the documents in every order, one by one."""

import random
import re
from itertools import permutations

from carlytics.llm import filter_audit
from tests.llm.helpers import DOCS, odd_texts

LABELS = "doc_id bigint, quality int, toxic int, part string"


def _failed(text, earlier_texts):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    return {
        "A": len(words) < 50,
        "B": 100 * len(set(words)) < 65 * len(words),
        "C": 100 * len(re.findall("[A-Z]", text)) > 5 * len(text),
        "D": re.search(r"[#$%&*|]", text) is not None,
        "E": text in earlier_texts,
    }


def _brute_force(docs, labels):
    facts = []
    for doc_id, text, _, source, *_ in docs:
        earlier = {t or "" for i, t, *_ in docs if doc_id is not None and i is not None and i < doc_id}
        own = [lab for lab in labels if doc_id is not None and lab[0] == doc_id]
        facts.append((source or "", _failed(text or "", earlier), any(x[1] == 1 for x in own), any(x[2] == 1 for x in own)))
    rows, total = {}, {}
    for part in {f[0] for f in facts}:
        for order in permutations("ABCDE"):
            left = [f for f in facts if f[0] == part]
            everyone = left
            for step, name in enumerate(order, 1):
                gone = [f for f in left if f[1][name]]
                left = [f for f in left if not f[1][name]]
                failing = [f for f in everyone if f[1][name]]
                total[part, name] = total.get((part, name), 0) + len(gone)
                rows[part, "".join(order), step] = (
                    len(left), len(gone), len(failing) - len(gone), sum(sum(f[1].values()) == 1 for f in failing),
                    sum(f[2] for f in gone), sum(f[3] for f in gone),
                )
    return {(p, o, s, *r, total[p, o[s - 1]]) for (p, o, s), r in rows.items()}


def _texts(rng):
    for _ in range(120):
        words = [rng.choice(["ab", "Éa", "cd ef", "XY", "w%d" % rng.randrange(200)]) for _ in range(rng.randrange(30, 90))]
        yield " ".join(words) + rng.choice(["", "", " #", "|"])
    yield from odd_texts()


def test_every_order_matches_filtering_one_by_one(spark):
    rng = random.Random(4)
    texts = list(_texts(rng))
    texts += rng.sample(texts, 40)
    docs = [(i, t, "en", rng.choice(["a", "b", "", None]), 0, "x", "y") for i, t in enumerate(texts)]
    docs += [(None, texts[3], "en", "a", 0, "x", "y"), docs[5], (5, "other text", "en", "b", 0, "x", "y")]
    rng.shuffle(docs)
    labels = [(i, rng.choice([0, 1, None]), rng.choice([0, 1, None]), "z") for i in range(0, 150, 2)] + [(None, 1, 1, "z"), (4, 1, 0, "z")]
    got = filter_audit.audit_filters(spark.createDataFrame(docs, DOCS), spark.createDataFrame(labels, LABELS))
    rows = [tuple(r) for r in got.collect()]
    assert len(rows) == len(set(rows)) == 3 * 120 * 5
    assert set(rows) == _brute_force(docs, labels)


def test_swaps_visit_every_order_once():
    diagram = filter_audit.Diagram({0: (1, 0, 0), 9: (2, 1, 0)})
    seen = {"".join(diagram.order)}
    for level in filter_audit.order_swaps(5):
        diagram.swap(level)
        seen.add("".join(diagram.order))
    assert len(seen) == 120 == 1 + len(list(filter_audit.order_swaps(5)))
    assert sum(len(level) for level in diagram.levels) < 31  # equal parts are held once


def test_no_documents_give_no_rows(spark):
    got = filter_audit.audit_filters(spark.createDataFrame([], DOCS), spark.createDataFrame([], LABELS))
    assert got.collect() == []
