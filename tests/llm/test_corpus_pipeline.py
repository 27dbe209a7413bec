"""Stages of the corpus pipeline on small texts made up for the test, with clashing column names and odd ids."""

import random

import corpus_pipeline

DOCS = "doc_id bigint, text string, lang string, source string, _found string, key string, document string"


def _words(rng, n):
    return " ".join(f"word{rng.randrange(5000)}" for _ in range(n))


def _table(session, rows):
    return session.createDataFrame([(i, text, lang, "web", "a", "b", "c") for i, text, lang in rows], DOCS)


def test_each_stage_decides_and_keeps_columns(spark, tmp_path):
    rng = random.Random(6)
    clean = [(i, _words(rng, 60), "en" if i % 2 else None) for i in range(20)]
    copied = _words(rng, 60)
    near = [(100, copied, "en"), (None, copied + " more", "en"), (None, copied + " and", "en"), (100, "other " + copied, "en")]
    item = _words(rng, 30)
    leaked = [(200, f"{_words(rng, 20)} {item}", "en")]
    shared = "the very same line stands in a good many documents"
    lined = [(300 + i, f"{_words(rng, 40)}\n{shared}", "en") for i in range(6)]
    empty = [(400, None, "en"), (401, " \n", "en"), (402, "12 34", "en")]
    spark.createDataFrame([("b1", item)], "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs = _table(spark, clean + near + leaked + lined + empty)
    columns = docs.columns
    sizes = []
    for number, (_, stage) in enumerate(corpus_pipeline.STAGES):
        stage(spark, docs, str(tmp_path)).write.parquet(f"{tmp_path}/{number}")
        docs = spark.read.parquet(f"{tmp_path}/{number}")
        assert docs.columns == columns + ["piece_ids"] * (number == 4)
        sizes.append(docs.count())
    # Texts without letters go first, then nothing, three near copies, and the leaked passage.
    assert sizes == [31, 31, 28, 27, 27]
    kept = {r.doc_id: r for r in docs.where("doc_id is not null").collect()}
    assert all(kept[i].text == text and kept[i].lang == "en" for i, text, _ in clean)
    assert sum(shared in (r.text or "") for r in kept.values()) == 1 and shared in kept[305].text
    assert all(r.piece_ids and r._found == "a" and r.key == "b" and r.document == "c" for r in kept.values())


def test_empty_table_passes_all_stages(spark, tmp_path):
    spark.createDataFrame([], "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs = _table(spark, [])
    for _, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, str(tmp_path))
    assert docs.count() == 0
