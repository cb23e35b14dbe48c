import math
import random

import pandas as pd
import pytest
from pyspark.sql import functions as F

from voltlens.functions.stats import pearson
from voltlens.operators import impute, profiling, ranking, regression, trends
from voltlens.plans import ev, rates

from .builders import ev_row, rate_row, write_tables


def test_missing_null_counts_and_mean_imputation(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (None,), (float("nan"),)], "v double")
    assert profiling.missing_counts(df).collect()[0].missing == 2
    assert profiling.null_counts(df).collect()[0].null_count == 1
    filled = [r.v_imputed for r in impute.impute_mean(df, ["v"]).collect()]
    assert filled == [1.0, 2.0, 1.5, 1.5]


def test_all_null_column_stays_null(spark):
    df = spark.createDataFrame([(None,), (None,)], "v double")
    assert [r.v_imputed for r in impute.impute_mean(df, ["v"]).collect()] == [None, None]


def test_grouped_imputed_means_equal_means_of_imputed_rows(spark):
    rng = random.Random(7)
    rows = []
    for _ in range(400):
        v = rng.choice([None, float("nan"), rng.uniform(-50, 500)])
        rows.append((rng.choice(["a", "b", "c", None]), rng.choice([2019, 2020, None]), v))
    df = spark.createDataFrame(rows, "k string, y int, v double")
    fast = impute.grouped_imputed_means(df, ["k", "y"], {"v": "avg_v"}).toPandas()
    slow = (
        impute.impute_mean(df, ["v"]).groupBy("k", "y").agg(F.avg("v_imputed").alias("avg_v")).toPandas()
    )
    merged = fast.merge(slow, on=["k", "y"], how="outer", suffixes=("_f", "_s"))
    assert len(merged) == len(fast) == len(slow)
    for a, b in zip(merged.avg_v_f, merged.avg_v_s):
        assert (pd.isna(a) and pd.isna(b)) or math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)


def test_column_stats_small_example(spark):
    df = spark.createDataFrame([(4.0,), (1.0,), (3.0,), (2.0,)], "v double")
    r = profiling.column_stats(df, ["v"]).collect()[0]
    assert (r.n, r.mean, r.median, r.mode) == (4, 2.5, 2.0, 1.0)
    assert math.isclose(r.stddev, 1.290994, rel_tol=1e-6)


def test_column_stats_against_brute_force(spark):
    rng = random.Random(3)
    values = [float(rng.randint(0, 60)) for _ in range(5000)] + [None, float("nan")]
    df = spark.createDataFrame([(v,) for v in values], "v double")
    r = profiling.column_stats(df, ["v"]).collect()[0]
    known = sorted(v for v in values if v is not None and not math.isnan(v))
    n = len(known)
    assert r.n == n
    assert math.isclose(r.mean, sum(known) / n)
    counts = pd.Series(known).value_counts()
    top = counts.max()
    assert r.mode == min(v for v, c in counts.items() if c == top)
    ranks = [i + 1 for i, v in enumerate(known) if v == r.median]
    assert any(abs(k - n / 2) <= 0.01 * n for k in ranks)
    assert math.isclose(r.stddev, pd.Series(known).std(), rel_tol=1e-9)


def test_describe_uses_numeric_min_and_max(spark):
    df = spark.createDataFrame([("9.0",), ("10.0",)], "v string")
    r = profiling.describe_columns(df, ["v"]).collect()[0]
    assert (r.min, r.max, r["count"]) == (9.0, 10.0, 2)


def test_growth_uses_previous_available_year(spark):
    df = spark.createDataFrame([("A", 2016, 100.0), ("A", 2017, 150.0), ("A", 2019, 0.0), ("A", 2020, 50.0)], "region string, year int, v double")
    out = trends.add_growth(df, {"g": "v"}, ["region"], "year").orderBy("year").collect()
    assert [r.g for r in out] == [0.0, 50.0, -100.0, 0.0]


def test_yearly_rate_means_are_unweighted_over_regions(spark, scratch_dir):
    rows = [rate_row(state="WA", comm="0.1", ind="0.1", res="0.1")] * 3 + [
        rate_row(state="CA", comm="0.3", ind="0.3", res="0.3")
    ]
    folder = write_tables(spark, scratch_dir, rates=rows)
    r = rates.rates_by_year(spark, folder).collect()[0]
    assert math.isclose(r.avg_comm_rate, 0.2)


def test_odometer_study_populations(spark, scratch_dir):
    rows = [ev_row(new_or_used="Used", odo=x) for x in (0.0, 100.0, 200.0, 300.0)]
    rows.append(ev_row(new_or_used="New", odo=500.0))
    folder = write_tables(spark, scratch_dir, ev=rows)
    assert ev.used_odometer_mean(spark, folder).collect()[0].mean_odometer == 200.0
    flagged = {r.odometer_reading for r in ev.ev_odometer_study(spark, folder).collect() if r.high_odometer == 1}
    assert flagged == {300.0, 500.0}
    shares = {r.high_odometer: r.percentage for r in ev.odometer_band_share(spark, folder).collect()}
    assert shares == {0: 75.0, 1: 25.0}


def test_top_k_breaks_ties_by_keys(spark):
    rows = [(f"R{i % 3}", 2010 + i, 1.0) for i in range(11)]
    df = spark.createDataFrame(rows, "region string, year int, m double")
    out = [(r.region, r.year) for r in ranking.top_k(df, "m", ["region", "year"], 10).collect()]
    assert out == sorted((r, y) for r, y, _ in rows)[:10]


def test_regression_fit_prediction_and_fill(spark):
    df = spark.createDataFrame([(1.0, 2.0), (2.0, 3.0), (3.0, 7.0), (4.0, 8.0), (5.0, None)], "x double, y double")
    fit = regression.fit_linear(df, "y", "x").collect()[0]
    assert math.isclose(fit.slope, 2.2) and math.isclose(fit.intercept, -0.5, abs_tol=1e-12)
    assert math.isclose(fit.r2, 0.930769, rel_tol=1e-6) and fit.n_rows == 4
    fitted = regression.fit_linear(df, "y", "x")
    filled = regression.impute_regression(df, fitted, "y", "x", "y_filled", "y_pred").orderBy("x").collect()
    assert math.isclose(filled[-1].y_filled, 10.5) and filled[-1].y_pred is True
    assert [r.y_pred for r in filled[:4]] == [False] * 4


def test_regression_undefined_for_constant_feature(spark):
    df = spark.createDataFrame([(1.0, 2.0), (1.0, 3.0)], "x double, y double")
    fit = regression.fit_linear(df, "y", "x").collect()[0]
    assert (fit.slope, fit.intercept, fit.r2, fit.n_rows) == (None, None, None, 2)


def test_pearson_values_and_guards(spark):
    df = spark.createDataFrame(
        [(1.0, 2.0, 8.0, 5.0), (2.0, 3.0, 6.0, 5.0), (3.0, 7.0, 4.0, 5.0), (4.0, 8.0, 2.0, 5.0)],
        "d double, p double, e double, c double",
    )
    r = df.agg(pearson("d", "p").alias("a"), pearson("d", "e").alias("b"), pearson("p", "e").alias("c2"), pearson("d", "c").alias("k")).collect()[0]
    assert math.isclose(r.a, 0.964764, rel_tol=1e-5)
    assert math.isclose(r.b, -1.0)
    assert math.isclose(r.c2, -0.964764, rel_tol=1e-5)
    assert r.k is None
    one = df.limit(1).agg(pearson("d", "p").alias("a")).collect()[0]
    assert one.a is None


def test_imputed_column_stats_equal_stats_of_the_filled_table(spark):
    rng = random.Random(5)
    rows = [
        (rng.choice([None, float("nan"), float(rng.randint(0, 40))]), rng.choice([None, 2.5]), None)
        for _ in range(3000)
    ]
    df = spark.createDataFrame(rows, "a double, b double, c double")
    direct = {r.column: r for r in profiling.imputed_column_stats(df, ["a", "b", "c"]).collect()}
    filled = impute.impute_mean(df, ["a", "b", "c"])
    slow = {
        r.column[: -len("_imputed")]: r
        for r in profiling.column_stats(filled, ["a_imputed", "b_imputed", "c_imputed"]).collect()
    }
    for name in ("a", "b"):
        d, s = direct[name], slow[name]
        assert d.n == s.n == 3000
        assert math.isclose(d.mean, s.mean, rel_tol=1e-9)
        assert math.isclose(d.stddev, s.stddev, rel_tol=1e-9, abs_tol=1e-12)
        assert math.isclose(d.mode, s.mode, rel_tol=1e-9)
        known = sorted(filled.select(f"{name}_imputed").toPandas().iloc[:, 0])
        ranks = [i + 1 for i, v in enumerate(known) if math.isclose(v, d.median, rel_tol=1e-9)]
        assert any(abs(k - 1500) <= 0.001 * 3000 for k in ranks)
    assert (direct["c"].n, direct["c"].mean, direct["c"].median, direct["c"].mode, direct["c"].stddev) == (0, None, None, None, None)


def _brute_force_stats(values, relative_error):
    known = sorted(v for v in values if v is not None and not math.isnan(v))
    n = len(known)
    counts = pd.Series(known).value_counts()
    top = counts.max()
    return {
        "n": n,
        "mean": sum(known) / n,
        "std": pd.Series(known).std(),
        "mode": min(v for v, c in counts.items() if c == top),
        "sorted": known,
        "tol": relative_error * n,
    }


def _median_ok(value, expected):
    ranks = [i + 1 for i, v in enumerate(expected["sorted"]) if math.isclose(v, value, rel_tol=1e-12)]
    return any(abs(k - expected["n"] / 2) <= max(expected["tol"], 1) for k in ranks)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_consumption_column_stats_against_brute_force(spark, data_root, folder):
    from voltlens.plans import consumption

    data_dir = f"{data_root}/{folder}"
    filled = consumption.impute_consumption(spark, data_dir).toPandas()
    got = {r.column: r for r in consumption.consumption_column_stats(spark, data_dir).collect()}
    assert set(got) == {"demand_forecast_mw_imputed", "demand_mw_imputed", "net_generation_mw_imputed"}
    for column, r in got.items():
        expected = _brute_force_stats(list(filled[column]), 0.0001)
        assert math.isclose(r.mean, expected["mean"], rel_tol=1e-9)
        assert math.isclose(r.stddev, expected["std"], rel_tol=1e-9)
        assert math.isclose(r.mode, expected["mode"], rel_tol=1e-9)
        assert _median_ok(r.median, expected)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_odometer_stats_against_brute_force(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    readings = list(ev.clean_ev(spark, data_dir).toPandas()["odometer_reading"])
    r = ev.odometer_stats(spark, data_dir).collect()[0]
    expected = _brute_force_stats(readings, 0.01)
    assert r.rows == expected["n"] == len(readings)
    assert math.isclose(r.mean, expected["mean"], rel_tol=1e-9)
    assert math.isclose(r.stddev, expected["std"], rel_tol=1e-9)
    assert r.mode == expected["mode"]
    assert _median_ok(r.median, expected)
