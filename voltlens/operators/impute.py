"""Mean imputation.

The means are one global aggregate evaluated as a scalar subquery: Spark runs the
aggregate once (partial sums per task, one tiny merge) and substitutes the result into
the row-wise projection, so the detail table is never joined or shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from voltlens.functions.parsing import nan_to_null


def impute_mean(df: DataFrame, cols: Sequence[str], suffix: str = "_imputed") -> DataFrame:
    """Add ``<col><suffix>`` for each column: the value, or the column's global mean
    where the value is NULL or NaN.

    The mean is taken over all non-NULL, non-NaN values of the whole table, repeated rows
    counted each time, and computed in double. A column with no known value keeps its
    imputed column NULL. Row count and the known values' mean are preserved.
    """
    means = df.agg(*[F.avg(nan_to_null(F.col(c).cast("double"))).alias(c) for c in cols])
    merged = means.select(F.struct(*cols).alias("m")).scalar()
    return df.withColumns(
        {
            f"{c}{suffix}": F.coalesce(
                nan_to_null(F.col(c).cast("double")), merged.getField(c)
            )
            for c in cols
        }
    )


def grouped_imputed_means(
    df: DataFrame, keys: Sequence[str], cols: dict[str, str]
) -> DataFrame:
    """Per group, the mean each column would have after :func:`impute_mean`, in one scan.

    ``cols`` maps a source column to its output name. Filling every missing value with
    the global mean ``g`` makes a group's imputed mean ``(S + (n - k) * g) / n``, where
    ``S`` and ``k`` are the sum and count of the group's known values and ``n`` its row
    count; ``g`` itself is ``sum(S) / sum(k)`` over all groups. So the detail table is
    scanned and shuffled once, as partial sums per group (combined map-side, so a hot
    group costs one record per task), and ``g`` comes from the grouped rows.

    The grouped table has one row per distinct key -- bounded by the key domain (regions
    times periods), not by data volume -- so the un-partitioned window that sums it
    handles a few thousand rows at most.
    """
    return filled_means(partial_sums(df, keys, list(cols)), keys, cols)


def partial_sums(df: DataFrame, keys: Sequence[str], cols: Sequence[str]) -> DataFrame:
    """Per group its rows (``_n``) and each column's known sum and count (``_s0``, ``_k0``, ...).

    Partial sums of several parts of a table add up to those of the whole.
    """
    return df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("_n"),
        *[
            agg
            for i, c in enumerate(cols)
            for agg in (
                F.sum(nan_to_null(F.col(c).cast("double"))).alias(f"_s{i}"),
                F.count(nan_to_null(F.col(c).cast("double"))).alias(f"_k{i}"),
            )
        ],
    )


def filled_means(
    parts: DataFrame, keys: Sequence[str], cols: dict[str, str], within: Sequence[str] = ()
) -> DataFrame:
    """The means of :func:`grouped_imputed_means` from :func:`partial_sums`.

    Missing values take the mean over all groups, or over those that agree in ``within``.
    """
    everything = Window.partitionBy(*within)
    outputs = []
    for i, name in enumerate(cols.values()):
        s, k, n = F.col(f"_s{i}"), F.col(f"_k{i}"), F.col("_n")
        g = F.try_divide(F.sum(s).over(everything), F.sum(k).over(everything))
        filled = F.coalesce(s, F.lit(0.0)) + (n - k) * g
        outputs.append(
            F.when(k == n, F.try_divide(s, k)).otherwise(F.try_divide(filled, n)).alias(name)
        )
    return parts.select(*keys, *outputs)
