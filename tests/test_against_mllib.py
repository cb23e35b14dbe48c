"""Differential checks of imputation and the regression fit against Spark MLlib."""

import math
import random

from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.ml.feature import Imputer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import functions as F

from voltlens.operators import impute, regression


def _sample(spark, n=500, seed=11):
    rng = random.Random(seed)
    rows = []
    for _ in range(n):
        x = rng.uniform(0, 100)
        y = 3.0 + 1.7 * x + rng.gauss(0, 10)
        rows.append((rng.choice([x, x, x, None, float("nan")]), rng.choice([y, y, None])))
    return spark.createDataFrame(rows, "x double, y double")


def test_mean_imputation_matches_imputer(spark):
    df = _sample(spark)
    ours = impute.impute_mean(df, ["x", "y"]).select("x_imputed", "y_imputed")
    model = Imputer(strategy="mean", inputCols=["x", "y"], outputCols=["x_i", "y_i"]).fit(df)
    theirs = model.transform(df).select("x_i", "y_i")
    for (a, b), (c, d) in zip(ours.collect(), theirs.collect()):
        assert math.isclose(a, c, rel_tol=1e-12) and math.isclose(b, d, rel_tol=1e-12)


def test_linear_fit_matches_mllib(spark):
    df = _sample(spark)
    fit = regression.fit_linear(df, "y", "x").collect()[0]
    train = regression.training_rows(df, "y", "x")
    features = VectorAssembler(inputCols=["x"], outputCol="features").transform(train)
    model = LinearRegression(featuresCol="features", labelCol="y", regParam=0.0, solver="normal").fit(features)
    assert math.isclose(fit.slope, model.coefficients[0], rel_tol=1e-9)
    assert math.isclose(fit.intercept, model.intercept, rel_tol=1e-9)
    assert fit.n_rows == train.count()
    scored = model.transform(features)
    r2 = RegressionEvaluator(labelCol="y", predictionCol="prediction", metricName="r2").evaluate(scored)
    assert math.isclose(fit.r2, r2, rel_tol=1e-9)
    ours = regression.predict_linear(train, regression.fit_linear(df, "y", "x"), "x")
    diff = ours.join(scored.select("x", "y", F.col("prediction").alias("p")), ["x", "y"]).select(
        F.max(F.abs(F.col("prediction") - F.col("p"))).alias("d")
    ).collect()[0].d
    assert diff < 1e-9


def test_mllib_path_agrees_with_closed_form_for_one_feature(spark):
    df = _sample(spark)
    closed = regression.fit_linear(df, "y", "x").collect()[0]
    ml = regression.fit_linear_mllib(df, "y", ["x"]).collect()[0]
    assert math.isclose(ml.coef_x, closed.slope, rel_tol=1e-9)
    assert math.isclose(ml.intercept, closed.intercept, rel_tol=1e-9)
    assert math.isclose(ml.r2, closed.r2, rel_tol=1e-9) and ml.n_rows == closed.n_rows


def test_mllib_path_fits_several_features(spark):
    rng = random.Random(2)
    rows = [(a, b, 1.0 + 2.0 * a - 3.0 * b) for a, b in ((rng.uniform(0, 9), rng.uniform(0, 9)) for _ in range(200))]
    df = spark.createDataFrame(rows + [(None, 1.0, 2.0)], "a double, b double, y double")
    fit = regression.fit_linear_mllib(df, "y", ["a", "b"]).collect()[0]
    assert math.isclose(fit.coef_a, 2.0, rel_tol=1e-9) and math.isclose(fit.coef_b, -3.0, rel_tol=1e-9)
    assert math.isclose(fit.intercept, 1.0, rel_tol=1e-9) and fit.n_rows == 200
