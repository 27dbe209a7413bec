"""Column -> Column helpers used by every listing job.

All of them are built from Spark's own SQL expressions so they stay inside
whole-stage code generation; none needs a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Plain unsigned decimal: digits, optionally a dot and more digits. `\z` is the
# true end of input (Java's `$` would also accept a trailing newline).
PRICE_PATTERN = r"^[0-9]+(\.[0-9]+)?\z"
# Exactly four ASCII digits, no range check.
YEAR_PATTERN = r"^[0-9]{4}\z"
# A finite decimal number with optional sign, fraction and exponent, allowing
# outer white space (Unicode white space, as text trimming normally means).
NUMBER_PATTERN = r"(?U)^\s*[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?\s*\z"
# Model names made only of digits, dots and hyphens (`1500`, `9-3`, `3.5`).
NUMERIC_LABEL_PATTERN = r"^[0-9.\-]+\z"

# Placeholder texts that stand for a missing value in raw exports.
SENTINELS = ("None", "NULL", "")

# Equipment or feature words that show a model column holds option text from a
# broken export; matched as substrings ignoring ASCII case.
NOISE_TERMS = (
    "am/fm",
    "sirius",
    "volume control",
    "equipment",
    "console",
    "rear window",
    "wiper",
    "preferred group",
    "--",
    "in",
)

# Price band limits: high above 50,000; medium from 20,000 to 50,000 inclusive.
BAND_LOW = 20000
BAND_HIGH = 50000

# Words counted in descriptions: maximal runs of letters, digits and
# underscores that are made of three or more ASCII letters.
WORD_PATTERN = r"(?<![\p{L}\p{N}_])[a-z]{3,}+(?![\p{L}\p{N}_])"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def valid_decimal(c: Column | str) -> Column:
    """The text as a double when it is a plain unsigned decimal, else NULL."""
    c = _col(c)
    return F.when(c.rlike(PRICE_PATTERN), c.try_cast("double"))


def valid_year(c: Column | str) -> Column:
    """The text as an int when it is exactly four ASCII digits, else NULL."""
    c = _col(c)
    return F.when(c.rlike(YEAR_PATTERN), c.try_cast("int"))


def finite_number(c: Column | str) -> Column:
    """The text as a finite double when it is a decimal number, else NULL.

    Outer white space is ignored; `NaN`, `Infinity`, separators, letters and
    values that overflow a double give NULL.
    """
    c = _col(c)
    trimmed = F.regexp_replace(c, r"(?U)^\s+|\s+\z", "")
    value = trimmed.try_cast("double")
    return F.when(
        c.rlike(NUMBER_PATTERN) & ~F.isnan(value) & (F.abs(value) != F.lit(float("inf"))),
        value,
    )


def null_if_sentinel(c: Column | str, tokens=SENTINELS) -> Column:
    """NULL when the whole value equals one of the placeholder texts."""
    c = _col(c)
    return F.when(~c.isin(*tokens), c)


def is_numeric_label(c: Column | str) -> Column:
    return _col(c).rlike(NUMERIC_LABEL_PATTERN)


def noise_pattern(terms=NOISE_TERMS) -> str:
    """One case-insensitive alternation over the literal terms."""
    import re

    return "(?i)(" + "|".join(re.escape(t) for t in terms) + ")"


def is_noise_label(c: Column | str, terms=NOISE_TERMS) -> Column:
    return _col(c).rlike(noise_pattern(terms))


def price_band(c: Column | str, low=BAND_LOW, high=BAND_HIGH) -> Column:
    """`high` above `high`, `medium` from `low` to `high` inclusive, else `low`."""
    c = _col(c)
    return (
        F.when(c > high, "high")
        .when(c >= low, "medium")
        .when(c.isNotNull(), "low")
    )


def words(c: Column | str) -> Column:
    """ASCII words of three or more letters of the lower-cased text, in order."""
    found = F.regexp_extract_all(F.lower(_col(c)), F.lit(WORD_PATTERN), 0)
    return F.coalesce(found, F.array().cast("array<string>"))


def round_tenths_half_even(x: Column | str) -> Column:
    """Round a double to one decimal, half-to-even on its exact binary value.

    `10 * x` is split into a rounded part `t = 8x + 2x` and its exact error
    `e` (both products by powers of two are exact). Only when `t` lands on a
    half does the sign of `e` decide; a true tie goes to the even neighbour.
    """
    x = _col(x)
    t = x * 8.0 + x * 2.0
    e = x * 2.0 - (t - x * 8.0)
    half = (t - F.floor(t)) == 0.5
    scaled = (
        F.when(half & (e > 0), F.ceil(t).cast("double"))
        .when(half & (e < 0), F.floor(t).cast("double"))
        .otherwise(F.rint(t))
    )
    return scaled / 10.0


# Sums that give the exact mean of prices, as SQL over a double column {0}. Whole
# and fractional parts are added apart, so neither loses digits.
PRICE_SUMS = {
    "_price_whole": "sum(cast(floor({0}) as decimal(20,0)))",
    "_price_part": "sum(coalesce(try_cast({0} as decimal(38,18)) % 1, 0))",
    "_price_n": "count({0})",
    "_price_double": "sum({0})",
}

PRICE_MEAN_PARTS = tuple(PRICE_SUMS)

# The mean in cents is an integer division, rounded half-up; what a fraction of a
# cent adds to the dividend cannot change it. Means from 1e16 on, where doubles
# have no cents, are taken from the double sum.
PRICE_MEAN = """
case when _price_n > 0 and _price_double / _price_n < 1e16 then
  cast((_price_whole * 200 + floor(cast(_price_part as decimal(32,18)) * 200) + _price_n) div (_price_n * 2) as double) / 100D
when _price_n > 0 then _price_double / _price_n end
"""


def price_mean_parts(price: str = "price") -> list[Column]:
    """Aggregates whose results combine into the mean price (see `price_mean`).

    They merge across partial results by summing, so they also serve as
    streaming state.
    """
    return [F.expr(total.format(f"`{price}`")).alias(name) for name, total in PRICE_SUMS.items()]


def merge_price_mean_parts() -> list[Column]:
    """Combine rows of `price_mean_parts` into one."""
    return [F.sum(name).alias(name) for name in PRICE_MEAN_PARTS]


def price_mean() -> Column:
    """Exact mean price, rounded half-up to cents, from the `price_mean_parts` columns; NULL without a price."""
    return F.expr(PRICE_MEAN)


def keyed_sample_hash(key: Column | str, seed: int = 42) -> Column:
    """First 32 bits of MD5('<seed>:<key>') as an unsigned number."""
    digest = F.md5(F.concat(F.lit(f"{seed}:"), _col(key).cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint")


def in_keyed_sample(key: Column | str, fraction: float, seed: int = 42) -> Column:
    return keyed_sample_hash(key, seed) < F.lit(fraction * 2**32)


def strip_space(c: Column | str) -> Column:
    """Remove outer Unicode white space."""
    return F.regexp_replace(_col(c), r"(?U)^\s+|\s+\z", "")


def after_epoch(micros: Column | str) -> Column:
    """The zone-less timestamp so many microseconds after 1970 began."""
    return F.expr("timestamp_ntz'1970-01-01 00:00:00'") + F.expr("interval '0.000001' second") * _col(micros)


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Microseconds from one zone-less timestamp to another, whatever the session's time zone."""
    seconds = (_col(end) - _col(start)).cast("interval second").cast("decimal(20,6)")
    return (seconds * 1_000_000).cast("bigint")
