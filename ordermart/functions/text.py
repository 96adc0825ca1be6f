"""Text normalisation used to spot names that denote the same customer, and digests of rows."""

import unicodedata
from collections.abc import Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def normal_text(name: str) -> str:
    """What :func:`normal_name` makes of one name."""
    return unicodedata.normalize("NFC", name).strip().lower()


@F.pandas_udf(T.StringType())
def _normal_name(names: pd.Series) -> pd.Series:
    return names.map(lambda s: None if s is None else normal_text(s))


def normal_name(name: Column) -> Column:
    """NFC-composed, surrounding white space removed, lower-cased.

    Spark has no built-in Unicode composition, so this is an Arrow-batched pandas
    UDF.  Callers apply it to distinct names only, never to every order row.
    """
    return _normal_name(name)


def row_digest(df: DataFrame, columns: Sequence[str]) -> Column:
    """Sixteen bytes that are equal for rows of ``df`` equal in ``columns`` (numbers and text; NULL equals
    NULL) and differ for others: the first half of a SHA-256 of all values with their lengths."""

    def spelled(name: str) -> Column:
        # The two zeros of a double are equal, and adding one gives the same for both.
        text = (F.col(name) + F.lit(0.0) if df.schema[name].dataType == T.DoubleType() else F.col(name)).cast("string")
        return F.coalesce(F.concat(F.length(text).cast("string"), F.lit(":"), text), F.lit("-"))

    return F.unhex(F.substring(F.sha2(F.concat(*map(spelled, columns)), 256), 1, 32))
