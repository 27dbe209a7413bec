"""Samples of the clean listings and summaries repeated over them.

Two ways to draw: Spark's Bernoulli `sample` (which rows are kept depends on
the partitioning, as in any Spark job), and a keyed draw that keeps a row when
the first 32 bits of MD5('<seed>:<listing_id>') fall below `fraction * 2^32`,
which any engine reproduces and which keeps every copy of a listing together.
With one seed, samples of growing fractions nest in both modes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carlytics.functions.columns import in_keyed_sample, keyed_sample_hash
from carlytics.operators.summary import make_model_summary

FRACTIONS = (0.1, 0.3, 0.5)


def sample_rows(clean: DataFrame, fraction: float = 0.1, seed: int = 42) -> DataFrame:
    """Bernoulli sample without replacement; the size is approximate."""
    return clean.sample(withReplacement=False, fraction=fraction, seed=seed)


def keyed_sample_rows(clean: DataFrame, fraction: float = 0.1, seed: int = 42, key: str = "listing_id") -> DataFrame:
    """Rows whose key hashes below the fraction; reproducible across engines."""
    return clean.where(in_keyed_sample(key, fraction, seed))


def sampled_summaries(clean: DataFrame, fractions=FRACTIONS, seed: int = 42, keyed: bool = False) -> DataFrame:
    """The make/model summary on a sample per fraction, tagged by `fraction`.

    Each row draws one uniform number (or its key hash) and joins every
    fraction above it, so all samples come from a single scan and a single
    aggregation keyed by (fraction, make, model), and they nest.
    """
    if keyed:
        draw = keyed_sample_hash("listing_id", seed) / F.lit(float(2**32))
    else:
        draw = F.rand(seed)
    fracs = F.array(*[F.lit(float(f)) for f in fractions])
    tagged = clean.withColumn("_u", draw).withColumn(
        "fraction", F.explode(F.filter(fracs, lambda f: F.col("_u") < f))
    )
    return make_model_summary(tagged, keys=("fraction", "make_name", "model_name"))
