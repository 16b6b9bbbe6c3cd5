"""Text scoring: the share of letters and plain spaces among a text's characters."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Characters that count: any Unicode letter (general category L*) and U+0020.
NOT_COUNTED = r"[^\p{L} ]"


def quality_score(text: Column) -> Column:
    """Letters plus spaces over all characters (code points); 0 for '', NULL for NULL.

    Built from ``regexp_replace`` and ``length``, so it runs JVM-side.
    """
    kept = F.length(F.regexp_replace(text, NOT_COUNTED, ""))
    total = F.length(text)
    return F.when(text.isNull(), F.lit(None).cast("double")).when(total == 0, F.lit(0.0)).otherwise(
        kept.cast("double") / total.cast("double"))


def _score(value: str | None) -> float | None:
    if value is None:
        return None
    if not value:
        return 0.0
    good = sum(1 for ch in value if ch == " " or unicodedata.category(ch).startswith("L"))
    return good / len(value)


@F.pandas_udf(T.DoubleType())
def quality_score_vectorized(text: pd.Series) -> pd.Series:
    """The same score computed per Arrow batch in Python (a cross-check of the native form)."""
    return pd.Series([_score(v) for v in text], dtype="float64")
