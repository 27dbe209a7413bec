"""Even shards that all have the mixture of sources of the whole table."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SLICES = 4096  # parts in which rows are ranked; each fits a task at any table size
SEED = 20240229


def _ranked(rows: DataFrame, group: list[str], slice_of: str, order: list[str], rank: str) -> DataFrame:
    """`rows` with their 1-based `rank` by (slice, order) within `group`.

    No task sees a whole group: rows are ranked within their slice, and the
    slices before it are added as counts, of which there are at most SLICES a group.
    """
    keys = [*group, slice_of]
    counts = rows.groupBy(*keys).agg(F.count("*").alias("_n"))
    before = Window.partitionBy(*group).orderBy(slice_of).rowsBetween(Window.unboundedPreceding, -1)
    earlier = counts.select(*keys, F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_earlier"))
    within = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return rows.join(earlier, keys).withColumn(rank, F.col("_earlier") + within).drop("_earlier")


def shard_documents(docs: DataFrame, shards: int = 40, seed: int = SEED) -> DataFrame:
    """Deal the rows of `docs` to `shards` shards that differ by at most one row.

    Reads `doc_id`, `source` and `text`. Rows are shuffled by a seeded hash
    within their source, and the row at rank r of n gets the place (r - 1/2) / n.
    Sorting all rows by place interleaves the sources in proportion, and cutting
    that order into equal runs gives every shard the mixture of the whole.

    Returns one row per input row: `doc_id`, `source`, `size` (UTF-8 bytes of the
    text and 16 for its record), `text_crc32`, `shard` and `slot`, the gapless
    place in its shard from 0. A null text counts as empty and rows without a
    source form a source of their own. Rows equal in all of these are alike.
    """
    text = F.coalesce("text", F.lit(""))
    shuffled = F.xxhash64(F.lit(seed), "doc_id", "text_crc32")
    rows = (
        docs.select("doc_id", "source", (F.octet_length(text) + 16).cast("bigint").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"))
        .withColumn("_shuffled", shuffled)
        .withColumn("_stratum", F.coalesce(F.concat(F.lit("="), "source"), F.lit("")))
        .withColumn("_slice", F.pmod("_shuffled", F.lit(SLICES)))
    )
    order = ["_shuffled", "doc_id", "text_crc32", "size"]
    ranked = _ranked(rows, ["_stratum"], "_slice", order, "_rank")
    sizes = rows.groupBy("_stratum").agg(F.count("*").alias("_rows"))
    placed = (
        ranked.join(sizes, "_stratum")
        .withColumn("_place", (F.col("_rank") - 0.5) / F.col("_rows"))
        .withColumn("_slice", F.floor(F.col("_place") * SLICES))
        .drop("_rank", "_rows")
        .checkpoint()
    )
    order = ["_place", "_stratum", *order]
    ordered = _ranked(placed.withColumn("_all", F.lit(0)), ["_all"], "_slice", order, "_rank")
    cut = {"at": F.col("_rank") - 1, "shards": F.lit(shards), "rows": F.lit(placed.count())}
    return (
        ordered.withColumns(cut)
        .withColumn("shard", F.expr("at * shards div rows"))
        .withColumn("slot", F.expr("at - (shard * rows + shards - 1) div shards"))
        .select("doc_id", "source", "size", "text_crc32", F.col("shard").cast("int"), "slot")
    )
