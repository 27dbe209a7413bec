"""Removal of lines that many documents share, such as licence or menu lines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carlytics.llm.words import SPACES, UPPER

MIN_LENGTH = 40
MIN_DOCUMENTS = 5


def split_lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n")


def drop_shared_lines(docs: DataFrame, min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """Drop lines of at least 40 characters found in `min_documents` documents or more.

    Lines are compared without outer white space and ASCII case, by 128 bits of
    hash. The document with the largest `doc_id` holding a line keeps all of
    its copies; every other document loses them. The remaining lines stay as
    they are, joined in their order.

    Returns each row of `docs` as the struct `document`, whatever its columns
    are called, with `n_lines` before dropping, `n_dropped` and `kept_text`. A
    null or empty text is one empty line. Rows that repeat a `doc_id` count as
    one document; a null `doc_id` counts as none and keeps no shared line.
    """
    text_id = F.xxhash64("text")  # tells apart rows that repeat a doc_id
    bare = F.btrim("line", F.lit(SPACES))
    lines = (
        docs.select("doc_id", text_id.alias("text_id"), F.posexplode(split_lines(F.col("text"))).alias("place", "line"))
        .where(F.char_length(bare) >= MIN_LENGTH)
        .withColumn("folded", F.translate(bare, UPPER, UPPER.lower()))
        .select("doc_id", "text_id", "place", F.xxhash64("folded").alias("x"), F.xxhash64(F.lit(1), "folded").alias("y"))
    )
    # Distinct documents are counted in two steps that both combine before they
    # shuffle, so a line found everywhere is no burden on one task.
    shared = (
        lines.groupBy("x", "y")
        .agg(F.count_distinct("doc_id").alias("documents"), F.max("doc_id").alias("keeper"))
        .where(F.col("documents") >= min_documents)
    )
    dropped = (
        lines.join(shared, ["x", "y"])
        .where(~F.col("doc_id").eqNullSafe(F.col("keeper")))
        .groupBy("doc_id", "text_id")
        .agg(F.collect_set("place").alias("places"))
        .select(F.struct("doc_id", "text_id").alias("at"), "places")
    )
    rows = docs.select(F.struct("*").alias("document"))
    at = F.struct("document.doc_id", F.xxhash64("document.text").alias("text_id"))
    joined = rows.join(dropped, at.eqNullSafe(F.col("at")), "left")
    return joined.select(
        "document",
        F.size(split_lines(F.col("document.text"))).cast("bigint").alias("n_lines"),
        F.coalesce(F.size("places"), F.lit(0)).cast("bigint").alias("n_dropped"),
        F.when(F.col("places").isNull(), F.coalesce("document.text", F.lit("")))
        .otherwise(_reassembled(F.col("document.text"), F.col("places")))
        .alias("kept_text"),
    )


def _reassembled(text: Column, dropped: Column) -> Column:
    """The lines of `text` at other places than the `dropped` ones, joined in order."""

    def kept(lines: Column) -> Column:
        places = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), dropped)
        return F.array_join(F.transform(places, lambda place: F.get(lines, place)), "\n")

    # Wrapped in an array of one, the text is split once and not once per line.
    return F.transform(F.array(split_lines(text)), kept)[0]
