import datetime as dt
import math

import numpy as np
import pandas as pd
import pytest

from voltlens.plans import forecast

READINGS = "balancing_authority string, data_date date, hour_number int, demand_mw double"


def _readings(years, authority="AAAA", level=1000.0):
    """Made-up demand with a daily and a yearly cycle, every eighth day."""
    rows = []
    for year in years:
        for day in range(0, 365, 8):
            date = dt.date(year, 1, 1) + dt.timedelta(days=day)
            season = 200 * math.sin(2 * math.pi * day / 365.25)
            rows += [
                (authority, date, hour, level + season + 150 * math.cos(2 * math.pi * hour / 24))
                for hour in range(1, 25, 3)
            ]
    return rows


def _forecast(spark, rows):
    out = forecast.forecast_year(spark.createDataFrame(rows, READINGS)).collect()
    return {(r.balancing_authority, r.data_date, r.hour_number): r for r in out}


def test_forecast_follows_cycles_and_ignores_the_forecast_year(spark):
    history = _readings([2019, 2020]) + [("AAAA", dt.date(2020, 5, 5), 2, math.nan)]
    new_year = dt.date(2021, 1, 1)
    short = [("BBBB", dt.date(2018, 7, 1), 25, 50.0), ("BBBB", new_year, 3, None)]
    unknown = [("CCCC", dt.date(2020, 7, 1), 1, None), ("CCCC", new_year, 1, 7.0)]
    future = _readings([2021])
    got = _forecast(spark, history + future + short + unknown)
    assert len(got) == len(future) + 1
    assert got["BBBB", new_year, 3].predicted_mw == pytest.approx(50.0)
    assert got["BBBB", new_year, 3].demand_mw is None
    assert all(abs(got[row[:3]].predicted_mw - row[3]) < 20 for row in future)
    changed = _forecast(spark, history + [(*row[:3], row[3] * 9) for row in future] + short)
    assert all(changed[key].predicted_mw == pytest.approx(got[key].predicted_mw) for key in changed)


def test_forecast_errors_stand_beside_a_plain_mean(spark):
    history = spark.createDataFrame(
        [("A", dt.date(2020, 1, 1), 1, 10.0), ("A", dt.date(2020, 1, 2), 1, 20.0), ("A", dt.date(2020, 1, 1), 2, 60.0)],
        READINGS,
    )
    new_year = dt.date(2021, 1, 1)
    made = spark.createDataFrame(
        [("A", new_year, 1, 16.0, 15.0), ("A", new_year, 3, 33.0, 30.0), ("A", new_year, 2, None, 1.0)],
        READINGS + ", predicted_mw double",
    )
    (row,) = forecast.forecast_errors(made, history).collect()
    # Baseline: 15 at hour 1; hour 3 has no history, so the mean of all hours, 30.
    assert tuple(row) == ("A", 2, 2.0, 2.0)


PANEL = "region string, year int, avg_demand double, avg_rate double, ev_adoption_count long"


def _brute_force(panel):
    levels = [pd.get_dummies(panel[c]).to_numpy(float) for c in ("region", "year")]
    terms = np.column_stack([panel[["avg_rate", "ev_adoption_count"]].to_numpy(float), *levels])
    demand = panel["avg_demand"].to_numpy(float)

    def error(columns):
        weights = np.linalg.lstsq(columns, demand, rcond=None)[0]
        return weights, ((demand - columns @ weights) ** 2).sum()

    weights, left = error(terms)
    return weights[0], weights[1], 1 - left / error(terms[:, 2:])[1]
