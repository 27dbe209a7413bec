"""Physical lines of exported clean-listing CSV files, parsed one line at a time.

Older jobs read the clean export as plain text and split each physical line on
its own. A description holding a line break is therefore cut into fragments;
these functions keep that reading, reject what does not parse, and say why.

Field rules for one line: split at commas outside quotes; a field that starts
with a double quote runs to the next quote that is not doubled (`""` is one
quote), text after the closing quote joins the field, and an unclosed quote
runs to the line end; quotes inside unquoted fields and backslashes are
ordinary characters.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carlytics.functions.columns import finite_number
from carlytics.sources.tables import REPORT_COLUMNS

HEADER_LINE = ",".join(REPORT_COLUMNS)

# One field, starting at the line start or right after a comma and ending at
# the next separating comma or the line end.
_FIELD = r'(?s)(?:^|(?<=,))(?:"(?:[^"]|"")*+(?:"[^,]*)?|[^,"][^,]*|)(?=,|\z)'
# Inside a quoted field: the quoted part, then any text after the closing quote.
_QUOTED_PART = r'(?s)^"((?:[^"]|"")*+)'
_AFTER_QUOTE = r'(?s)^"(?:[^"]|"")*+"?(.*)\z'

# Reasons a line is rejected, in the order they are tested.
SHORT = "short"
BAD_NUMBER = "bad_number"


def drop_header_lines(lines: DataFrame, header: str = HEADER_LINE, column: str = "value") -> DataFrame:
    """Remove every line equal to the header, wherever in a file it stands."""
    return lines.where(~F.col(column).eqNullSafe(F.lit(header)))


def _unquote(field: Column) -> Column:
    inner = F.replace(F.regexp_extract(field, _QUOTED_PART, 1), F.lit('""'), F.lit('"'))
    rest = F.regexp_extract(field, _AFTER_QUOTE, 1)
    return F.when(field.startswith('"'), F.concat(inner, rest)).otherwise(field)


def split_fields(value: Column) -> Column:
    """The fields of one CSV line as an array of text; an empty line has none, a line of white space one."""
    raw = F.regexp_extract_all(value, F.lit(_FIELD), 0)
    raw = F.when(value == "", F.array().cast("array<string>")).otherwise(raw)
    return F.transform(raw, _unquote)


def parse_csv_lines(lines: DataFrame, columns=REPORT_COLUMNS, keep=("line_id",)) -> DataFrame:
    """Bind the first fields of each line to `columns` by position.

    Adds `n_fields`; missing and empty fields are NULL, extra fields are
    ignored and text is not trimmed.
    """
    fields = lines.select(*keep, split_fields(F.col("value")).alias("_fields"))
    return fields.select(
        *keep,
        F.size("_fields").alias("n_fields"),
        *[
            F.nullif(F.get(F.col("_fields"), i), F.lit("")).alias(name)
            for i, name in enumerate(columns)
        ],
    )


def _typed(parsed: DataFrame) -> DataFrame:
    return parsed.withColumns(
        {
            "_price": finite_number("price"),
            "_days": finite_number("daysonmarket"),
            "_year": F.when(F.col("year").rlike(r"^[0-9]+\z"), F.col("year").try_cast("int")),
        }
    )


def reject_reason(n_fields: Column, price: Column, days: Column, width: int = 7) -> Column:
    """`short`, `bad_number` or NULL for a line that is kept."""
    return F.when(n_fields < width, SHORT).when(price.isNull() | days.isNull(), BAD_NUMBER)


def keep_measurable(parsed: DataFrame, keep=("line_id",)) -> DataFrame:
    """Keep full-width records whose price and days are finite numbers, typed.

    price and daysonmarket become doubles (negative values stay), year the
    integer of an all-digit field, else NULL.
    """
    typed = _typed(parsed)
    return typed.where(reject_reason(F.col("n_fields"), F.col("_price"), F.col("_days")).isNull()).select(
        *keep,
        "make_name",
        "model_name",
        F.col("_price").alias("price"),
        F.col("_year").alias("year"),
        "city",
        F.col("_days").alias("daysonmarket"),
        "description",
    )


def rejected_lines(parsed: DataFrame, keep=("line_id", "file_name", "line_no")) -> DataFrame:
    """Every parsed line `keep_measurable` drops, with the first failed rule."""
    typed = _typed(parsed).withColumn(
        "reason", reject_reason(F.col("n_fields"), F.col("_price"), F.col("_days"))
    )
    return typed.where(F.col("reason").isNotNull()).select(*keep, "reason")
