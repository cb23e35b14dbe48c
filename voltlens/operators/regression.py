"""Simple linear regression of one measure on another.

The fit is a single global aggregate of Spark's co-moment functions (``regr_sxx``,
``regr_sxy``, ...), which merge partial results across tasks and are numerically
stable; it equals unregularised least squares with an intercept. Scoring substitutes the
one-row fit as a scalar subquery, so detail rows never shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voltlens.functions.parsing import is_missing, nan_to_null


def training_rows(df: DataFrame, label: str, feature: str) -> DataFrame:
    """Rows where label and feature are both known (neither NULL nor NaN)."""
    return df.filter(~is_missing(label, True) & ~is_missing(feature, True))


def fit_linear(df: DataFrame, label: str, feature: str) -> DataFrame:
    """One row: slope, intercept, in-sample r2 and the training row count.

    Training rows are those with both columns known. slope, intercept and r2 are NULL
    with fewer than two rows or a constant feature.
    """
    y = nan_to_null(F.col(label))
    x = nan_to_null(F.col(feature))
    stats = df.agg(
        F.regr_count(y, x).alias("n_rows"),
        F.regr_sxx(y, x).alias("sxx"),
        F.regr_syy(y, x).alias("syy"),
        F.regr_sxy(y, x).alias("sxy"),
        F.regr_avgx(y, x).alias("avgx"),
        F.regr_avgy(y, x).alias("avgy"),
    )
    defined = (F.col("n_rows") >= 2) & (F.col("sxx") > 0)
    slope = F.when(defined, F.try_divide(F.col("sxy"), F.col("sxx")))
    return stats.select(
        slope.alias("slope"),
        F.when(defined, F.col("avgy") - slope * F.col("avgx")).alias("intercept"),
        # In-sample R^2 of least squares with intercept: 1 - SSE/SST = sxy^2 / (sxx * syy).
        F.when(defined, F.try_divide(F.col("sxy") * F.col("sxy"), F.col("sxx") * F.col("syy")))
        .alias("r2"),
        F.col("n_rows").cast("bigint").alias("n_rows"),
    )


def _line(fit: DataFrame, feature: str) -> Column:
    model = fit.select(F.struct("slope", "intercept").alias("m")).scalar()
    return model.getField("intercept") + model.getField("slope") * nan_to_null(F.col(feature))


def predict_linear(df: DataFrame, fit: DataFrame, feature: str, out: str = "prediction") -> DataFrame:
    """Add ``out`` = intercept + slope * feature; NULL when the fit is undefined."""
    return df.withColumn(out, _line(fit, feature))


def impute_regression(
    df: DataFrame,
    fit: DataFrame,
    label: str,
    feature: str,
    filled: str,
    predicted_flag: str,
) -> DataFrame:
    """Fill a missing label from the fitted line; flag which rows were predicted.

    ``filled`` is the label where known, else the line's value at the feature (NULL when
    the feature is missing or the fit undefined); ``predicted_flag`` is true exactly
    where the label was NULL or NaN.
    """
    missing = is_missing(label, True)
    return df.withColumns(
        {
            filled: F.when(missing, _line(fit, feature)).otherwise(F.col(label)),
            predicted_flag: missing,
        }
    )


def fit_linear_mllib(df: DataFrame, label: str, features: list[str]) -> DataFrame:
    """Least squares of ``label`` on several features with Spark MLlib, as a one-row table.

    Uses ``VectorAssembler`` and ``LinearRegression`` (normal-equation solver, no
    regularisation), which fits in one distributed aggregation pass; rows with any
    missing value (NULL or NaN) are left out. Returns intercept, one coefficient per
    feature (``coef_<feature>``), in-sample r2 and the training row count. Fitting runs
    eagerly, as MLlib estimators do.
    """
    from pyspark.ml.feature import VectorAssembler
    from pyspark.ml.regression import LinearRegression

    cond = ~is_missing(label, True)
    for f in features:
        cond = cond & ~is_missing(f, True)
    train = df.filter(cond).select(F.col(label).cast("double").alias("_label"), *features)
    assembled = VectorAssembler(inputCols=list(features), outputCol="_features").transform(train)
    model = LinearRegression(
        featuresCol="_features", labelCol="_label", regParam=0.0, solver="normal"
    ).fit(assembled)
    summary = model.summary
    from voltlens.operators.profiling import literal_table

    row = (float(model.intercept), *[float(c) for c in model.coefficients], float(summary.r2))
    names = ["intercept", *[f"coef_{f}" for f in features], "r2"]
    fitted = literal_table(df.sparkSession, [row], names)
    return fitted.withColumn("n_rows", F.lit(int(summary.numInstances)).cast("bigint"))
