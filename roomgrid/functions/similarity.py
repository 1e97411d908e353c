"""Ratcliff-Obershelp similarity of two short strings, as the standard library computes it.

It is evaluated only on candidate pairs produced by a Spark equi-join, in an
Arrow-batched pandas UDF.
"""

from __future__ import annotations

from difflib import SequenceMatcher

import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql import types as T


def ratio(a: str, b: str) -> float:
    """Similarity in [0, 1]; 1.0 for two empty strings."""
    return SequenceMatcher(None, a, b, autojunk=False).ratio()


@F.pandas_udf(T.DoubleType())
def ratio_udf(a: pd.Series, b: pd.Series) -> pd.Series:
    """Vectorised entry point: one Arrow batch of candidate pairs at a time."""
    return pd.Series([None if x is None or y is None else ratio(x, y) for x, y in zip(a, b)],
                     dtype="float64")
