"""Unicode text forms that Spark SQL lacks, computed in Arrow batches.

Callers reduce their rows to distinct texts first.
"""

from __future__ import annotations

import sys
import unicodedata

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql.functions import pandas_udf

# Ship the functions to Python workers by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _composed(texts: pd.Series) -> pd.Series:
    return texts.map(lambda t: None if t is None else unicodedata.normalize("NFC", t))


def _folded(texts: pd.Series) -> pd.Series:
    return texts.map(lambda t: None if t is None else t.casefold())


def nfc(c: Column) -> Column:
    """Text with accents composed; NULL stays NULL."""
    return pandas_udf(_composed, "string")(c)


def fold_case(c: Column) -> Column:
    """Key for comparison without case, by full Unicode case folding; NULL stays NULL."""
    return pandas_udf(_folded, "string")(c)
