"""Period-over-period growth.

Applied to already aggregated (key, period) tables, whose size is bounded by the number
of keys times periods, so the window's partitioning by key is cheap.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from voltlens.functions.stats import growth_pct


def add_growth(
    df: DataFrame, measures: Mapping[str, str], keys: Sequence[str], order: str
) -> DataFrame:
    """Add growth columns ``{out: measure}``: percent change from the previous row.

    The previous row is the nearest earlier period present for the same key. Growth is
    0 for a key's first period and wherever the previous value is 0 or NULL or the
    current value is NULL; no other column is filled.
    """
    w = Window.partitionBy(*keys).orderBy(order)
    return df.withColumns(
        {out: growth_pct(F.col(m), F.lag(m, 1).over(w)) for out, m in measures.items()}
    )
