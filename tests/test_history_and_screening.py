import datetime as dt
import random
import statistics

import pytest

from voltlens import schemas
from voltlens.operators import upsert
from voltlens.plans import history, screening

from .builders import grid_row
from .oracle import canonical_rows

T0 = dt.datetime(2019, 1, 2, 2, 0)
DAY = dt.timedelta(days=1)


def test_any_past_state_can_be_read_from_the_history(spark, scratch_dir):
    rows = [
        grid_row(hour=1, demand="900", published=T0),
        grid_row(hour=1, demand="900", published=T0),  # exact repeat
        grid_row(hour=1, demand="950", published=T0 + 30 * DAY),
        grid_row(hour=1, demand="950", published=T0 + 40 * DAY),  # nothing changed, still a version
        grid_row(hour=2, demand="10", published=T0 + 2 * DAY),
        grid_row(hour=2, demand="20", published=T0 + 2 * DAY),  # same time, greater text wins
        grid_row(hour=None, published=T0),
    ]
    raw = spark.createDataFrame(rows, schemas.GRID_HOURLY)
    versions = history.store_history(raw, f"{scratch_dir}/history")
    spans = {(r.hour_number, r.demand_mw, r.published_at): r.superseded_at for r in versions.collect()}
    assert spans == {
        (1, 900.0, T0): T0 + 30 * DAY,
        (1, 950.0, T0 + 30 * DAY): T0 + 40 * DAY,
        (1, 950.0, T0 + 40 * DAY): None,
        (2, 20.0, T0 + 2 * DAY): None,
    }
    for time in (T0 - DAY, T0, T0 + 2 * DAY, T0 + 30 * DAY, T0 + 90 * DAY):
        published = spark.createDataFrame([r for r in rows if r[-1] <= time], schemas.GRID_HOURLY)
        known = history.readings_as_of(versions, time)
        assert canonical_rows(known.toPandas()) == canonical_rows(upsert.current_readings(published).toPandas())


def test_versions_travel_once_and_as_delivered(spark):
    """One shuffle serves choice and order; neither parsed keys nor rows without one are moved."""
    raw = spark.createDataFrame([grid_row()], schemas.GRID_HOURLY)
    plan = history.version_history(raw)._jdf.queryExecution().executedPlan().toString()
    _, *below = plan.split("Exchange ")
    assert len(below) == 1
    assert "_key_" not in below[0]
    assert "isnotnull" in below[0]


def test_growth_compares_only_hours_reported_in_both_years(spark):
    readings = [
        ("OLD", dt.date(2018, 3, 1), 1, 2018, 100.0),
        ("OLD", dt.date(2019, 3, 1), 1, 2019, 110.0),
        ("OLD", dt.date(2019, 3, 1), 2, 2019, 900.0),  # not known the year before
        ("OLD", dt.date(2020, 2, 29), 1, 2020, 900.0),
        ("OLD", dt.date(2021, 3, 1), 1, 2021, 900.0),  # two years later
        ("NEW", dt.date(2019, 3, 1), 1, 2019, 500.0),
        ("NEW", dt.date(2020, 3, 1), 1, 2020, float("nan")),
        ("NONE", dt.date(2018, 3, 1), 1, 2018, 1.0),
        ("NONE", dt.date(2019, 3, 1), 1, 2019, 2.0),
    ]
    schema = "balancing_authority string, data_date date, hour_number int, year int, demand_mw double"
    regions = spark.createDataFrame([("OLD", "NW"), ("NEW", "NW")], "balancing_authority string, region string")
    (row,) = history.like_for_like_growth(spark.createDataFrame(readings, schema), regions).collect()
    assert tuple(row) == ("NW", 2019, 1, 110.0, 100.0, pytest.approx(10.0))


def _usual(readings, authority, hour):
    """Brute force over every other reading of the authority."""
    near = []
    for (other, at), value in readings.items():
        apart = abs(at - hour)
        if other == authority and at != hour and any(abs(apart - 24 * day) <= 2 for day in range(15)):
            near.append(value)
    if len(near) < 8:
        return len(near), None, None
    middle = statistics.median(near)
    return len(near), middle, statistics.median(abs(value - middle) for value in near)


def test_screening_equals_brute_force(spark):
    draw = random.Random(3)
    readings = {("A", hour): 100 + 10 * (hour % 24) + draw.random() for hour in range(0, 900) if draw.random() < 0.6}
    readings |= {("B", hour): 5.0 for hour in range(-30, 0, 4)}  # before 1970, and few neighbours
    faulty = sorted(readings)[100]
    readings[faulty] = 9000.0
    hours = spark.createDataFrame([(*k, v) for k, v in readings.items()], "balancing_authority string, _hour int, demand_mw double")
    found = screening.screen_readings(hours).collect()
    assert len(found) == len(readings)
    for row in found:
        key = (row.balancing_authority, round((row.hour_end - dt.datetime(1970, 1, 1)).total_seconds() / 3600))
        assert row.demand_mw == readings[key]
        count, usual, spread = _usual(readings, *key)
        assert (row.neighbours, row.usual_mw, row.spread_mw) == (count, usual, pytest.approx(spread))
        assert row.outlier == (usual is not None and abs(row.demand_mw - usual) > 6 * spread)
        assert row.screened_mw == (usual if row.outlier else row.demand_mw)
    assert [r.demand_mw for r in found if r.outlier].count(9000.0) == 1


def test_screening_sees_neighbours_across_block_borders_without_copying_all(spark):
    border = screening.BLOCK
    readings = {("A", hour): float(100 + hour % 24 + hour % 7) for hour in range(border - 400, border + 400)}
    hours = spark.createDataFrame([(*k, v) for k, v in readings.items()], "balancing_authority string, _hour int, demand_mw double")
    screened = screening.screen_readings(hours)
    found = {round((r.hour_end - dt.datetime(1970, 1, 1)).total_seconds() / 3600): r for r in screened.collect()}
    assert len(found) == len(readings)
    for hour in (border - 400, border - 339, border - 1, border, border + 338, border + 399):
        assert (found[hour].neighbours, found[hour].usual_mw, found[hour].spread_mw) == _usual(readings, "A", hour)
    # Neighbours are looked up in place: no reading is stored with lists of them.
    assert "collect_list" not in screened._jdf.queryExecution().toString()
