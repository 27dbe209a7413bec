"""City spellings that name the same place.

Sellers type cities in different case, with outer spaces, and with accents
either composed (NFC) or decomposed (NFD). Before anyone normalizes city
names, this finds the spellings that would merge. Raw values are first
reduced by Spark to distinct spellings with row counts, so the only Python
step (Unicode normalization, which Spark SQL lacks) runs on that small set
in Arrow batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carlytics.functions.columns import strip_space
from carlytics.functions.unicode import fold_case, nfc


def city_spelling_variants(raw: DataFrame) -> DataFrame:
    """Per city key (NFC, folded case, outer space removed) with two or more spellings.

    Returns the key, the distinct raw spellings in code-point order, their
    number and the rows they cover. NULL cities are not a spelling.
    """
    spellings = (
        raw.where(F.col("city").isNotNull())
        .groupBy("city")
        .agg(F.count(F.lit(1)).alias("rows"))
        .withColumn("city_key", fold_case(strip_space(nfc(F.col("city")))))
    )
    per_key = spellings.groupBy("city_key").agg(
        F.sort_array(F.collect_list("city")).alias("variants"),
        F.count(F.lit(1)).alias("variant_count"),
        F.sum("rows").alias("rows"),
    )
    return per_key.where(F.col("variant_count") >= 2)
