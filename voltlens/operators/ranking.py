"""Top-k selection with deterministic ties.

``orderBy(...).limit(k)`` plans as ``TakeOrderedAndProject``: each task keeps its own k
best rows and only those are merged, so no global sort of the input happens.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def top_k(df: DataFrame, measure: str, tie_breakers: Sequence[str], k: int = 10) -> DataFrame:
    """The ``k`` rows with the largest ``measure`` (NULLs last), ties by ``tie_breakers``."""
    return df.orderBy(F.desc_nulls_last(measure), *[F.asc(c) for c in tie_breakers]).limit(k)
