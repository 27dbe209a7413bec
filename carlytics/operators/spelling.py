"""Catalog makes that a mistyped make probably means."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carlytics.functions.columns import null_if_sentinel
from carlytics.functions.unicode import fold_case
from carlytics.operators.dimensions import match_key

MAX_EDITS = 2


def with_letters_left_out(text: Column, most: int = MAX_EDITS) -> Column:
    """`text` itself and all that remains of it when up to `most` characters are left out."""

    def one_less(left: Column) -> Column:
        places = F.when(left != "", F.sequence(F.lit(1), F.char_length(left))).otherwise(F.array().cast("array<int>"))
        return F.transform(places, lambda i: F.concat(left.substr(F.lit(1), i - 1), left.substr(i + 1, F.char_length(left))))

    shorter = every = F.array(text)
    for _ in range(most):
        shorter = F.array_distinct(F.flatten(F.transform(shorter, one_less)))
        every = F.concat(every, shorter)
    return F.array_distinct(every)


def make_spelling_suggestions(raw: DataFrame, catalog: DataFrame) -> DataFrame:
    """For each raw make that matches no catalog make, the closest one within two edits.

    An edit inserts, deletes or replaces one character; case and outer white space don't
    count. Ties go to the smallest make_id, and the suggestion is NULL if no make is close.

    Two texts within two edits are equal once up to two characters are left out of each. So
    they meet in a join on what remains, and only those that do are compared. Spellings too
    long to be close to any make stay out of it.
    """
    names = catalog.select(
        "make_id",
        F.col("make_name").alias("catalog_make"),
        F.explode(F.concat(F.array("make_name"), F.coalesce("aliases", F.array().cast("array<string>")))).alias("name"),
    )
    names = names.withColumn("name", fold_case(F.col("name"))).where("name is not null")
    spellings = raw.groupBy(F.col("make_name").alias("raw_make")).agg(F.count("*").alias("rows"))
    spellings = spellings.where(null_if_sentinel("raw_make").isNotNull()).withColumn("typed", match_key("raw_make"))
    unknown = spellings.join(names, F.col("typed") == F.col("name"), "left_anti")

    longest = names.agg(F.max(F.char_length("name"))).scalar()
    typed = unknown.select("typed").distinct().where(F.char_length("typed") <= longest + MAX_EDITS)
    index = names.withColumn("left", F.explode(with_letters_left_out(F.col("name"))))
    edits = F.levenshtein("typed", "name", MAX_EDITS)  # -1 if there are more
    closest = (
        typed.withColumn("left", F.explode(with_letters_left_out(F.col("typed"))))
        .join(index, "left")
        .withColumn("edits", edits)
        .where("edits >= 0")
        .groupBy("typed")
        .agg(F.min(F.struct("edits", "make_id", "catalog_make")).alias("best"))
    )
    return unknown.join(closest, "typed", "left").select("raw_make", "rows", "best.make_id", "best.catalog_make", "best.edits")
