import datetime as dt
import math

import numpy as np
import pytest

from voltlens import schemas
from voltlens.plans import charging, fleet

from .builders import ev_row


def _transactions(spark, rows):
    return spark.createDataFrame(rows, schemas.EV_REGISTRATIONS)


def _day(number):
    return dt.date(2019, 1, 1) + dt.timedelta(days=number)


def test_open_ownerships_count_among_those_at_risk(spark):
    rows = [
        ev_row(vehicle=1, tdate=_day(0)),
        ev_row(vehicle=1, tdate=_day(10), ttype="Transfer Title"),  # kept 10 days, then open for 20
        ev_row(vehicle=2, tdate=_day(0), ttype="Transfer Title"),  # the first one begins an ownership
        ev_row(vehicle=2, tdate=_day(20), ttype="Transfer Title"),
        ev_row(vehicle=2, tdate=_day(20), ttype="Transfer Title"),
        ev_row(vehicle=3, tdate=_day(0)),
        ev_row(vehicle=3, tdate=_day(30), ttype="Registration Renewal"),  # same owner; latest day
    ]
    found = {r.days: tuple(r)[2:] for r in fleet.holding_times(_transactions(spark, rows)).collect()}
    # Ownerships last 10, 20 (open), 20, 10 (open) and 30 (open) days.
    assert found == {10: (5, 1, pytest.approx(0.8)), 20: (3, 1, pytest.approx(0.8 * 2 / 3))}


def test_share_kept_is_zero_once_everyone_has_parted(spark):
    rows = [ev_row(tdate=_day(0)), ev_row(tdate=_day(5), ttype="Transfer Title"), ev_row(vehicle=2, make="B", tdate=_day(5))]
    assert [tuple(r) for r in fleet.holding_times(_transactions(spark, rows)).collect()] == [("MAKE", 5, 1, 1, 0.0)]


def test_miles_per_day_and_charging_energy(spark):
    rows = [
        ev_row(vehicle=1, tdate=_day(0), odo=100.0),
        ev_row(vehicle=1, tdate=_day(10), odo=300.0),
        ev_row(vehicle=1, tdate=_day(10), odo=400.0),  # the highest of a day counts
        ev_row(vehicle=1, tdate=_day(20), odo=50.0),  # lower than before: left out
        ev_row(vehicle=1, tdate=_day(30), odo=150.0),
        ev_row(vehicle=2, tdate=_day(0), odo=math.nan),
        ev_row(vehicle=2, tdate=_day(9), odo=0.0),
        ev_row(vehicle=2, tdate=_day(12), odo=7.0, code="Exempt From Reporting"),
    ]
    driving = charging.miles_per_day(_transactions(spark, rows))
    assert driving.first()[0] == pytest.approx((300 + 100) / 20)
    vehicles = spark.createDataFrame([("NW", 2020, 50), ("SE", 2020, 1)], "region string, year int, vehicles bigint")
    peaks = spark.createDataFrame([("NW", 2020, 2.0), ("SE", 2020, 0.0)], "region string, year int, mean_mw double")
    found = {r.region: tuple(r)[2:] for r in charging.charging_demand(vehicles, peaks, driving).collect()}
    assert found["NW"] == pytest.approx((50, 50 * 20 * 366 * 0.3 / 1000, 2 * 24 * 366, 50 * 20 * 0.3 / 1000 / 48 * 100))
    assert found["SE"][2:] == (0.0, None)
    nothing = charging.charging_demand(vehicles, peaks, charging.miles_per_day(_transactions(spark, rows[:1])))
    assert {r.charging_mwh for r in nothing.collect()} == {None}


def _sales_row(eiaid, year, res, comm="10", ind=".", state="WA"):
    return (eiaid, state, year, res, comm, ind, f"utility_sales_{year}.csv")
