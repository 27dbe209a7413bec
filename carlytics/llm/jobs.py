"""Jobs over stored tables: each reads `<data_dir>/<table>.parquet` whole."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carlytics.llm.contamination import find_passages, is_contaminated
from carlytics.llm.filter_audit import audit_filters
from carlytics.llm.language_id import fit_languages, language
from carlytics.llm.language_model import score_documents
from carlytics.llm.line_dedup import drop_shared_lines
from carlytics.llm.near_duplicates import near_duplicates
from carlytics.llm.packing import pack_documents
from carlytics.llm.pieces import PieceCodec
from carlytics.llm.quality_votes import filter_quality
from carlytics.llm.sharding import shard_documents
from carlytics.llm.url_rules import judge_urls
from carlytics.sources.tables import read_table

PIECE_MODEL = "piece_bpe_32k.model"
WORD_TOKENIZER = "word_bpe_49k.json"

# Host, path and verdict of the URL rules.
URL_RULES = (
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
)


def piece_model_path() -> str:
    """The piece model in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], PIECE_MODEL)


def id_remainder(doc_id: Column, parts: int) -> Column:
    """Part of a document in a fixed split of the table by a checksum of its id."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit(""))) % parts


def piece_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Piece ids of every document, and whether decoding them gives back its text."""
    docs = read_table(spark, data_dir, "documents")
    codec = PieceCodec(spark, piece_model_path())
    coded = docs.select("doc_id", "text", codec.encode_and_decode(F.col("text")).alias("coded"))
    return coded.select(
        "doc_id",
        F.coalesce(F.size("coded.piece_ids"), F.lit(0)).cast("bigint").alias("n_pieces"),
        "coded.piece_ids",
        F.col("coded.decoded").eqNullSafe(F.col("text")).alias("restored"),
    )


def shared_line_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines dropped from each document because many others hold them, and what is left."""
    kept = drop_shared_lines(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    return kept.select("document.doc_id", "n_lines", "n_dropped", F.sha2("kept_text", 256).alias("kept_sha256"))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shard and slot of every document, in shards of equal row counts and mixture."""
    sharded = shard_documents(read_table(spark, data_dir, "documents"), shards=40)
    none = F.lit(None).cast("int")
    return sharded.select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", none.alias("grown_shard"), "source"
    )


def page_url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether the URL rules allow or block each page."""
    return judge_urls(read_table(spark, data_dir, "pages"), URL_RULES)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality measures of every document and whether it is kept."""
    return filter_quality(read_table(spark, data_dir, "documents"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document; a fifth of the documents is held out from learning."""
    docs = read_table(spark, data_dir, "documents").withColumn("held_out", id_remainder(F.col("doc_id"), 5) == 0)
    model = fit_languages(docs.where("not held_out"))
    found = docs.select("doc_id", "held_out", language(spark, model, F.col("text")).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document repeats passages of the benchmark, and of which items."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return find_passages(docs, read_table(spark, data_dir, "benchmark")).select(
        "document.doc_id",
        "found.n_words",
        "found.n_hit",
        F.size("found.item_ids").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("found.item_ids", ","), 256).alias("items_sha256"),
        is_contaminated(F.col("found")).alias("contaminated"),
        "found.matches",
    )


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group of near-duplicates of every document, and which one of each group is kept."""
    return near_duplicates(read_table(spark, data_dir, "documents"))


def document_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log-probability of every document; a seventh of them is held out from learning."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    held_out = id_remainder(F.col("doc_id"), 7) == 2
    scored = score_documents(docs, docs.where(~held_out))
    return scored.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """What five text filters remove from each source, in every order they could run in."""
    return audit_filters(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))


def document_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place of every token of all documents in training sequences of 4,096 tokens."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], WORD_TOKENIZER)
    return pack_documents(read_table(spark, data_dir, "documents"), tokenizer)
