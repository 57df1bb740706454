"""Unicode normalisation, which Spark SQL has no built-in function for.

It is an Arrow-batched pandas UDF; callers apply it to distinct values only
(after an aggregate), never to every row of a large table.
"""

from __future__ import annotations

import sys
import unicodedata

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType

# The UDF travels to the Python workers by value, so executors need no copy
# of this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


@pandas_udf(StringType())
def nfc(texts: pd.Series) -> pd.Series:
    """NFC form of each text; NULL stays NULL."""
    return texts.map(lambda s: None if s is None else unicodedata.normalize("NFC", s))
