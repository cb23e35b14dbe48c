"""Hourly demand forecasts from each balancing authority's daily, weekly and yearly cycles.

One curve per authority is learnt from its readings before the forecast year: waves over the
hours of a day and the days of a year, their interplay (summer afternoons), and a weekend
level. Readings shrink to one mean per place in these cycles before the fit, so an authority
brings at most 366 x 24 x 2 rows to its task however long its history is.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from voltlens.functions.parsing import nan_to_null
from voltlens.plans import revisions

FORECAST_YEAR = 2021
DAILY_WAVES = 3
YEARLY_WAVES = 2
# Weight, in readings, of the belief that demand does not vary; it steadies short histories.
SHRINKAGE = 1.0


def _waves(turn: Column, count: int) -> list[Column]:
    angles = [turn * (2 * math.pi * k) for k in range(1, count + 1)]
    return [wave(angle) for angle in angles for wave in (F.sin, F.cos)]


def _cycle_terms() -> Column:
    """The terms of an authority's curve, from ``_day``, ``_hour`` and ``_weekend``."""
    daily = _waves(F.col("_hour") / 24, DAILY_WAVES)
    yearly = _waves(F.col("_day") / 365.25, YEARLY_WAVES)
    interplay = [d * y for d in daily[:2] for y in yearly[:2]]
    weekend = F.col("_weekend").cast("double")
    return F.array(F.lit(1.0), *daily, *yearly, *interplay, weekend)


def _with_cycle_place(readings: DataFrame) -> DataFrame:
    return readings.withColumns(
        {
            "_day": F.dayofyear("data_date"),
            "_hour": F.pmod("hour_number", F.lit(24)),
            "_weekend": F.weekday("data_date") >= 5,
        }
    )


def _learn_curves(means: DataFrame) -> DataFrame:
    """One row per authority: the weights of its terms, by least squares over its means."""

    # Defined here so that it travels to executors that lack this package.
    def fit(rows: pd.DataFrame) -> pd.DataFrame:
        terms = np.stack(rows["terms"].to_numpy())
        readings = rows["readings"].to_numpy(dtype=float)
        level = np.average(rows["demand"], weights=readings)
        penalty = np.full(terms.shape[1], SHRINKAGE)
        penalty[0] = 1e-9  # the level itself is free
        weighted = terms.T * readings
        curve = np.linalg.solve(weighted @ terms + np.diag(penalty), weighted @ (rows["demand"] - level))
        curve[0] += level
        return pd.DataFrame({"balancing_authority": rows["balancing_authority"].iloc[:1], "curve": [curve]})

    return means.groupBy("balancing_authority").applyInPandas(fit, "balancing_authority string, curve array<double>")


def known_history(readings: DataFrame, year: int) -> DataFrame:
    """Readings with known demand of the years before ``year``."""
    return readings.withColumn("demand_mw", nan_to_null(F.col("demand_mw"))).filter(
        (F.year("data_date") < year) & F.col("demand_mw").isNotNull()
    )


def forecast_year(readings: DataFrame, year: int = FORECAST_YEAR) -> DataFrame:
    """Every reading of ``year`` with the demand forecast for its authority, date and hour.

    ``readings`` holds one row per authority, date and hour. Nothing measured in ``year``
    enters a forecast. Authorities without known demand in earlier years have no rows.
    """
    means = (
        _with_cycle_place(known_history(readings, year))
        .groupBy("balancing_authority", "_day", "_hour", "_weekend")
        .agg(F.count(F.lit(1)).alias("readings"), F.avg("demand_mw").alias("demand"))
        .select("balancing_authority", "readings", "demand", _cycle_terms().alias("terms"))
    )
    products = F.zip_with("curve", _cycle_terms(), lambda weight, term: weight * term)
    return (
        _with_cycle_place(readings.filter(F.year("data_date") == year))
        .join(_learn_curves(means), "balancing_authority")
        .select(
            "balancing_authority",
            "data_date",
            "hour_number",
            "demand_mw",
            F.aggregate(products, F.lit(0.0), lambda total, part: total + part).alias("predicted_mw"),
        )
    )


def forecast_errors(forecast: DataFrame, history: DataFrame) -> DataFrame:
    """Mean absolute error per authority, beside that of a plain baseline.

    The baseline is the authority's mean demand in ``history`` at the same hour number, or at
    all hours where that one has none. Forecast rows without known demand do not count.
    """
    hours = history.groupBy("balancing_authority", "hour_number").agg(
        F.sum("demand_mw").alias("_sum"), F.count("demand_mw").alias("_readings")
    )
    overall = hours.groupBy("balancing_authority").agg((F.sum("_sum") / F.sum("_readings")).alias("_all_hours"))
    hourly = hours.select("balancing_authority", "hour_number", (F.col("_sum") / F.col("_readings")).alias("_same_hour"))
    known = forecast.withColumn("demand_mw", nan_to_null(F.col("demand_mw"))).filter("demand_mw IS NOT NULL")
    baseline = F.coalesce("_same_hour", "_all_hours")
    return (
        known.join(hourly, ["balancing_authority", "hour_number"], "left")
        .join(overall, "balancing_authority")
        .groupBy("balancing_authority")
        .agg(
            F.count(F.lit(1)).alias("readings"),
            F.avg(F.abs(F.col("demand_mw") - F.col("predicted_mw"))).alias("forecast_error_mw"),
            F.avg(F.abs(F.col("demand_mw") - baseline)).alias("baseline_error_mw"),
        )
    )


def forecast_hourly_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Demand forecast of every hour reported in 2021, learnt from the years before."""
    return forecast_year(revisions.upsert_grid_readings(spark, data_dir))


def demand_forecast_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the forecasts of 2021 were off per authority, and how far a plain mean was."""
    readings = revisions.upsert_grid_readings(spark, data_dir)
    return forecast_errors(forecast_year(readings), known_history(readings, FORECAST_YEAR))
