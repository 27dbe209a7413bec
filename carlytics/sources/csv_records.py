"""Records of large CSV files, found by many tasks at once.

Spark reads a CSV file whose fields span lines in one task. Its text reader cuts a
file into blocks of lines instead. Whether a block starts inside a quoted field
depends on the blocks before it, so a first pass notes how each block ends in
either case, and a second one joins lines into records, which Spark's CSV parser reads.
"""

from __future__ import annotations

import re
from collections import Counter

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

# A quoted field up to its closing quote, and a line that ends within such a field.
_QUOTED = r'"[^"]*+(?:""[^"]*+)*+'
_OPEN_LINE = re.compile(rf'(?:(?:{_QUOTED}"|(?!"))[^,]*+,)*+{_QUOTED}')


def _ends_quoted(line: str, quoted: bool) -> bool:
    """Whether `line` ends inside a quoted field; `quoted` says whether it starts inside one."""
    if '"' not in line:
        return quoted
    return _OPEN_LINE.fullmatch('"' + line if quoted else line) is not None


def largest_file(spark: SparkSession, path: str) -> int:
    """Bytes of the largest file under `path`."""
    return spark.read.format("binaryFile").load(path).agg(F.max("length")).first()[0] or 0


def _block_starts(lines: DataFrame) -> tuple[dict, set, set]:
    """Whether each block starts inside a quoted field, and the files whose lines end in `\\r\\n`.

    Last come the final blocks that end in a line break inside a field never closed.
    """

    def block_ends(batches):
        blocks = {}
        for batch in batches:
            for file, block, value, returns, size, file_size in batch.itertuples(index=False, name=None):
                outside, inside, first, before, _ = blocks.get((file, block), (False, True, returns, 0, 0))
                outside, inside = _ends_quoted(value, outside), _ends_quoted(value, inside)
                blocks[file, block] = outside, inside, first, before + size, file_size
        yield pd.DataFrame(
            [(*block, *ends) for block, ends in blocks.items()],
            columns=["file", "block", "outside", "inside", "returns", "size", "file_size"],
        )

    # A line without quotes changes nothing, so its text stays behind.
    quotes = F.when(F.contains("value", F.lit('"')), F.col("value")).otherwise("")
    returns = F.endswith("value", F.lit("\r")).alias("returns")
    size = (F.octet_length("value") + 1).alias("size")
    found = lines.select("file", "block", quotes.alias("value"), returns, size, "file_size").mapInPandas(
        block_ends,
        "file string, block long, outside boolean, inside boolean, returns boolean, size long, file_size long",
    )
    starts, quoted, returns, sizes, last = {}, {}, set(), Counter(), {}
    for row in sorted(found.collect()):
        starts[row.file, row.block] = before = quoted.get(row.file, False)
        quoted[row.file] = row.inside if before else row.outside
        if row.block == 0 and row.returns:
            returns.add(row.file)
        sizes[row.file] += row.size
        last[row.file] = row
    unclosed = {(f, row.block) for f, row in last.items() if quoted[f] and sizes[f] <= row.file_size}
    return starts, returns, unclosed


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """One `record` row per CSV record of the files under `path`, without headers and empty lines."""
    lines = (
        spark.read.option("lineSep", "\n")
        .text(path)
        .select(
            F.col("_metadata.file_path").alias("file"),
            F.col("_metadata.file_block_start").alias("block"),
            F.col("_metadata.file_size").alias("file_size"),
            "value",
        )
    )
    starts, returns, unclosed = _block_starts(lines)
    columns = ["file", "block", "begins", "ends", "header", "record"]

    def join_lines(batches):
        key, held, begins, quoted, header = None, [], True, False, False

        def rest():
            return *key, begins, False, header, "\n".join(held) + "\n" * (key in unclosed)

        for batch in batches:
            pieces = []
            for file, block, value in batch.itertuples(index=False, name=None):
                if (file, block) != key:
                    if held:
                        pieces.append(rest())
                    key, held, quoted, header = (file, block), [], starts[file, block], block == 0
                    begins = not quoted
                # Spark's CSV reader also turns the `\r\n` inside fields of such a file into `\n`.
                held.append(value.removesuffix("\r") if file in returns else value)
                quoted = _ends_quoted(value, quoted)
                if not quoted:
                    record = "\n".join(held)
                    if record or not begins:
                        pieces.append((*key, begins, True, header, record))
                        header = False
                    held, begins = [], True
            yield pd.DataFrame(pieces, columns=columns)
        if held:
            yield pd.DataFrame([rest()], columns=columns)

    pieces = lines.select("file", "block", "value").mapInPandas(
        join_lines, "file string, block long, begins boolean, ends boolean, header boolean, record string"
    )
    whole = F.col("begins") & F.col("ends")
    # At most two pieces of a block belong to records that cross its bounds.
    in_order = Window.partitionBy("file").orderBy("block", "begins")
    crossing = (
        pieces.where(~whole)
        .withColumn("number", F.count_if("begins").over(in_order))
        .groupBy("file", "number")
        .agg(
            F.bool_or("header").alias("header"),
            F.array_sort(F.collect_list(F.struct("block", "record"))).alias("parts"),
        )
        .select("header", F.array_join("parts.record", "\n").alias("record"))
    )
    return pieces.where(whole).select("header", "record").union(crossing).where(~F.col("header")).select("record")
