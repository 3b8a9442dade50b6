"""Unicode name comparison.

Spark has no built-in Unicode normalisation, so this one step runs as an
Arrow-batched pandas UDF: a vectorised call per batch, never per row.

The module is shipped to executors by value with the task that uses it.
"""

from __future__ import annotations

import sys
import unicodedata

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

cloudpickle.register_pickle_by_value(sys.modules[__name__])


@F.pandas_udf(T.StringType())
def nfc_upper(names: pd.Series) -> pd.Series:
    """NFC-normalised, upper-cased text; NULL stays NULL."""
    return names.map(lambda s: None if s is None else unicodedata.normalize("NFC", s).upper(),
                     na_action="ignore")


def first_word(c: Column) -> Column:
    """Text before the first blank after trimming."""
    return F.substring_index(F.trim(c), " ", 1)
