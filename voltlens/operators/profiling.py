"""Data-quality profiles and column statistics.

Each profile is one aggregation pass over the table (all columns' counters in a single
``agg``), then a tiny unpivot of that one result row. Statistics that need the value
distribution (median, mode) come from one grouped count of distinct values, never from an
exact percentile or ``mode`` aggregate that would hold every distinct value in one buffer.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from voltlens.functions.parsing import is_missing, nan_to_null

_FLOATING = (T.DoubleType, T.FloatType)

# Value ranges per factor e when a median is located: neighbouring ranges differ by 0.4%.
RANGES_PER_E = 256


def literal_table(spark: SparkSession, rows: Sequence[tuple], names: Sequence[str]) -> DataFrame:
    """A small table of literal rows, planned as JVM literals rather than a Python data source."""
    structs = [
        F.struct(*[F.lit(v).alias(n) for v, n in zip(row, names)]) for row in rows
    ]
    return spark.range(1).select(F.inline(F.array(*structs)))


def _unpivot_one_row(agg_row: DataFrame, names: Sequence[str], value_name: str) -> DataFrame:
    """Turn a one-row aggregate with one column per name into (column, value) rows."""
    return agg_row.unpivot([], list(names), "column", value_name)


def missing_counts(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Per column: rows that are NULL, or NaN for floating-point columns."""
    cols = list(cols or df.columns)
    types = {f.name: f.dataType for f in df.schema.fields}
    counters = [
        F.count_if(is_missing(c, isinstance(types[c], _FLOATING))).alias(c) for c in cols
    ]
    return _unpivot_one_row(df.agg(*counters), cols, "missing")


def null_counts(df: DataFrame) -> DataFrame:
    """Per column: NULL values only (NaN, empty text and zero are values), plus row count."""
    cols = df.columns
    counters = [F.count_if(F.col(c).isNull()).alias(c) for c in cols]
    one_row = df.agg(F.count(F.lit(1)).alias("_rows"), *counters)
    return one_row.unpivot(["_rows"], cols, "column", "null_count").select(
        "column", "null_count", F.col("_rows").alias("rows")
    )


def zero_share(df: DataFrame, col: str) -> DataFrame:
    """Zero count, non-NULL count, and zeros as a percentage of non-NULL values."""
    one_row = df.agg(
        F.count_if(F.col(col) == 0).alias("zero_count"),
        F.count(col).alias("non_null_count"),
    )
    return one_row.withColumn(
        "zero_pct",
        F.try_divide(F.col("zero_count") * F.lit(100.0), F.col("non_null_count")),
    )


def table_shape(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Row and column counts of each named table."""
    parts = [
        df.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"),
            "row_count",
            F.lit(len(df.columns)).cast("int").alias("column_count"),
        )
        for name, df in tables.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def schema_profile(spark: SparkSession, tables: Mapping[str, DataFrame]) -> DataFrame:
    """Per table and column: position (from 1), Spark type name and populated count."""
    parts = []
    for name, df in tables.items():
        fields = df.schema.fields
        meta = literal_table(
            spark,
            [(name, f.name, i + 1, f.dataType.simpleString()) for i, f in enumerate(fields)],
            ["table_name", "column_name", "position", "data_type"],
        )
        counts = df.agg(*[F.count(F.col(f.name)).alias(f.name) for f in fields]).unpivot(
            [], [f.name for f in fields], "column_name", "populated"
        )
        parts.append(
            meta.join(counts, "column_name").select(
                "table_name", "column_name", "position", "data_type", "populated"
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def describe_columns(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Count, mean, sample standard deviation, numeric min and max per column."""
    stacked = df.select(
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(c).alias("column"), F.col(c).cast("double").alias("value"))
                    for c in cols
                ]
            )
        ).alias("s")
    ).select("s.column", "s.value")
    return stacked.groupBy("column").agg(
        F.count("value").alias("count"),
        F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("stddev"),
        F.min("value").alias("min"),
        F.max("value").alias("max"),
    )


def _value_counts(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Rows ``c`` per (column, value), NaN counted as NULL."""
    pairs = [
        F.struct(F.lit(c).alias("column"), nan_to_null(F.col(c).cast("double")).alias("value"))
        for c in cols
    ]
    stacked = df.select(F.explode(F.array(*pairs)).alias("s")).select("s.column", "s.value")
    return stacked.groupBy("column", "value").agg(F.count(F.lit(1)).alias("c"))


def _value_range(value: Column) -> Column:
    """Number of the range a value lies in; grows with the value.

    It is never NULL: a join on it then adds no NULL filter below the grouped counts, which
    would keep Spark from reusing them.
    """
    return F.coalesce(F.floor(F.signum(value) * F.log1p(F.abs(value)) * RANGES_PER_E), F.lit(0))


def _medians(counts: DataFrame) -> DataFrame:
    """Per column, the value of rank ``ceil(n / 2)``.

    Counts are totalled per value range first. Running totals over the ranges (a few
    thousand a column, whatever the row count) name the one range that holds the rank, and
    only the distinct values of that range are put in order.
    """
    column = Window.partitionBy("column")
    ranges = (
        counts.groupBy("column", _value_range(F.col("value")).alias("_range"))
        .agg(F.sum("c").alias("_rows"))
        .withColumn("_rank", F.ceil(F.sum("_rows").over(column) / 2))
        .withColumn("_upto", F.sum("_rows").over(column.orderBy("_range")))
        .filter(F.col("_rank").between(F.col("_upto") - F.col("_rows") + 1, F.col("_upto")))
        .select("column", "_range", (F.col("_rank") - F.col("_upto") + F.col("_rows")).alias("_rank"))
    )
    inside = counts.withColumn("_range", _value_range(F.col("value"))).join(ranges, ["column", "_range"])
    return (
        inside.withColumn("_upto", F.sum("c").over(column.orderBy("value")))
        .filter(F.col("_upto") >= F.col("_rank"))
        .groupBy("column")
        .agg(F.min("value").alias("median"))
    )


def _stats(counts: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Statistics of each column from the counts of its known values."""
    totals = counts.groupBy("column").agg(
        F.sum("c").alias("n"),
        (F.sum(F.col("value") * F.col("c")) / F.sum("c")).alias("mean"),
        F.max_by("value", F.struct(F.col("c"), -F.col("value"))).alias("mode"),
    )
    distance = F.col("value") - F.col("mean")
    spread = (
        counts.join(totals, "column").groupBy("column").agg(F.sum(F.col("c") * distance * distance).alias("_squares"))
    )
    names = literal_table(counts.sparkSession, [(c,) for c in cols], ["column"])
    return (
        names.join(totals, "column", "left")
        .join(spread, "column", "left")
        .join(_medians(counts), "column", "left")
        .select(
            "column",
            F.coalesce("n", F.lit(0)).cast("bigint").alias("n"),
            "mean",
            "median",
            "mode",
            F.when(F.col("n") > 1, F.sqrt(F.col("_squares") / (F.col("n") - 1))).alias("stddev"),
        )
    )


def column_stats(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Value count ``n``, mean, median, mode and sample deviation per column.

    Values are the column's non-NULL, non-NaN entries, repeated rows counted each time.
    The median is the value of rank ``ceil(n / 2)``; the mode is the most frequent value,
    the smallest on ties. One scan counts the distinct values (combined map-side), and all
    statistics come from those counts. Without values, ``n`` is 0 and the rest NULL.
    """
    return _stats(_value_counts(df, cols).filter(F.col("value").isNotNull()), cols)


def imputed_column_stats(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """:func:`column_stats` of the columns as :func:`voltlens.operators.impute.impute_mean`
    would fill them, without reading the table a second time.

    In the counts of distinct values, the known mean takes the place of the missing value.
    """
    counts = _value_counts(df, cols)
    known_rows = F.sum(F.when(F.col("value").isNotNull(), F.col("c")))
    means = counts.groupBy("column").agg(
        F.try_divide(F.sum(F.col("value") * F.col("c")), known_rows).alias("_mean")
    )
    filled = (
        counts.join(means, "column")
        .groupBy("column", F.coalesce("value", "_mean").alias("value"))
        .agg(F.sum("c").alias("c"))
    )
    return _stats(filled.filter(F.col("value").isNotNull()), cols)
