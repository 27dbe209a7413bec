"""Raw documents to training tokens, in five stages.

Each stage gets the documents that the one before kept, with their columns, and
its result is written and read again before the next. Stages hold a document as one
struct while they work, so it may have columns of any name.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carlytics.llm.contamination import find_passages, is_contaminated
from carlytics.llm.jobs import piece_model_path
from carlytics.llm.language_id import UNDETERMINED, fit_languages, language
from carlytics.llm.line_dedup import drop_shared_lines
from carlytics.llm.near_duplicates import near_duplicates
from carlytics.llm.pieces import PieceCodec
from carlytics.sources.tables import read_table


def _documents(rows: DataFrame, columns: list[str], changed: dict[str, Column] | None = None) -> DataFrame:
    """The columns of the struct `document`, some of them replaced."""
    changed = changed or {}
    return rows.select(*[changed.get(c, F.col("document")[c]).alias(c) for c in columns])


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in no language at all; a missing `lang` is filled in."""
    found = docs.select(F.struct("*").alias("document"), language(spark, fit_languages(docs), F.col("text")).alias("found"))
    lang = F.coalesce("document.lang", "found.lang")
    return _documents(found.where(F.col("found.lang") != UNDETERMINED), docs.columns, {"lang": lang})


def remove_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop lines that many documents share, and documents of which no word is left."""
    left = drop_shared_lines(docs).where(F.col("kept_text").rlike(r"[^\x20\x09-\x0D]"))
    length = F.char_length("kept_text").cast("bigint")
    return _documents(left, docs.columns, {"text": F.col("kept_text"), "n_chars": length})


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group, and one of rows that repeat both id and text.

    Rows are told apart by a hash of id and text, as an id may be missing or stand for
    several texts.
    """
    keyed = docs.select(F.struct("*").alias("document"), F.xxhash64("doc_id", "text").alias("key"))
    verdicts = near_duplicates(keyed.select(F.col("key").alias("doc_id"), "document.text"))
    dropped = verdicts.where("not kept").select(F.col("doc_id").alias("key"))
    return _documents(keyed.join(dropped, "key", "left_anti").dropDuplicates(["key"]), docs.columns)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that repeat passages of the benchmark."""
    judged = find_passages(docs, read_table(spark, sf_dir, "benchmark"))
    return _documents(judged.where(~is_contaminated(F.col("found"))), docs.columns)


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Piece ids of each text, with the text as decoded from them."""
    codec = PieceCodec(spark, piece_model_path())
    coded = docs.select(F.struct("*").alias("document"), codec.encode_and_decode(F.col("text")).alias("coded"))
    decoded = {"text": F.col("coded.decoded"), "piece_ids": F.col("coded.piece_ids")}
    return _documents(coded, [c for c in docs.columns if c != "piece_ids"] + ["piece_ids"], decoded)


STAGES = [
    ("language identification", identify_languages),
    ("shared line removal", remove_shared_lines),
    ("near-duplicate removal", remove_near_duplicates),
    ("benchmark decontamination", remove_contaminated),
    ("piece encoding", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of `sf_dir`.

    What a stage keeps is written to the folder in `spark.checkpoint.dir`, which
    all executors share, under a name of this run.
    """
    folder = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not folder:
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    docs = read_table(spark, sf_dir, "documents")
    run_id = uuid.uuid4().hex
    for number, (_, stage) in enumerate(STAGES, 1):
        path = f"{folder.rstrip('/')}/corpus-{run_id}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
