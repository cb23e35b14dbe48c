"""Demand level shifts against planted ones; all demand is made up for the tests."""

import datetime as dt
import itertools
import math
import random

import pytest
from pyspark.sql import functions as F

from voltlens.plans import level_shifts
from voltlens.plans.load import known_hours
from voltlens.sources.tables import read_table

WEEKS = "balancing_authority string, week date, demand_mw double"
MONDAY = dt.date(2016, 1, 4)


def _weeks(authority, levels, season=0.0, noise=0.0):
    """One row per week: ``levels`` with a yearly cycle and noise around them."""
    rng = random.Random(authority)
    rows = []
    for i, level in enumerate(levels):
        week = MONDAY + dt.timedelta(weeks=i)
        cycle = season * math.sin(2 * math.pi * week.timetuple().tm_yday / 365.25)
        rows.append((authority, week, level + cycle + rng.gauss(0, noise)))
    return rows


def _found(spark, rows, **options):
    found = level_shifts.find_levels(spark.createDataFrame(rows, WEEKS), **options).collect()
    return {(r.balancing_authority, (r.first_week - MONDAY).days // 7): r for r in found}


def test_planted_shifts_are_found_behind_the_yearly_cycle(spark):
    rows = (
        _weeks("SHIFT", [1000.0] * 90 + [1400.0] * 100 + [700.0] * 80, season=300, noise=20)
        + _weeks("STEADY", [1000.0] * 270, season=300, noise=20)
        + _weeks("GROWS", [1000.0 + i / 10 for i in range(270)], noise=5)
        + _weeks("EVENT", [1000.0] * 100 + [1500.0] * 3 + [1000.0] * 100, noise=5)
        + _weeks("SHORT", [500.0] * 3)
        + _weeks("ONE", [500.0])
        + _weeks("ZERO", [0.0] * 20 + [100.0] * 30)
    )
    random.Random(1).shuffle(rows)
    found = _found(spark, rows)
    steady = {(name, 0) for name in ("SHIFT", "STEADY", "GROWS", "EVENT", "SHORT", "ONE", "ZERO")}
    assert {key for key in found if key not in steady} == {("SHIFT", 90), ("SHIFT", 190), ("ZERO", 20)}
    assert steady <= set(found) and all(found[key].change is None for key in steady)
    levels = [found["SHIFT", week] for week in (0, 90, 190)]
    assert [r.weeks for r in levels] == [90, 100, 80]
    assert [r.level_mw for r in levels] == pytest.approx([1000, 1400, 700], rel=0.03)
    assert [r.change for r in levels[1:]] == pytest.approx([0.4, -0.5], abs=0.03)
    assert found["ZERO", 20].change is None
    assert _found(spark, rows[:0]) == {}


def test_cuts_are_the_best_of_all(spark):
    """Short made-up series, where every way to cut them can be tried."""
    rng = random.Random(3)
    for case in range(4):
        levels = [rng.choice([10.0, 14.0, 20.0]) for _ in range(4)]
        demand = [level + rng.gauss(0, 0.2) for level in levels for _ in range(4)]
        n, middle = len(demand), sorted(demand)
        median = (middle[n // 2 - 1] + middle[n // 2]) / 2
        steps = sorted(abs(a - b) for a, b in itertools.pairwise(demand))
        penalty = max((0.1 * median) ** 2 * 3 / 2, 4 * steps[len(steps) // 2] ** 2 * math.log(n))

        def cost(cuts):
            parts = [demand[a:b] for a, b in itertools.pairwise([0, *cuts, n])]
            if min(map(len, parts)) < 3:
                return math.inf
            return sum(penalty + sum((x - sum(p) / len(p)) ** 2 for x in p) for p in parts)

        ways = (c for k in range(5) for c in itertools.combinations(range(1, n), k))
        found = _found(spark, _weeks("A", demand), min_weeks=3)
        assert {week for _, week in found} == {0, *min(ways, key=cost)}, case


def test_weeks_with_few_readings_keep_their_level(spark):
    monday = (MONDAY - dt.date(1970, 1, 1)).days * 24

    def reading(hour, extra=0.0):
        return "A", monday + hour + 1, 100.0 + hour % 24 + extra

    nights = [reading(168 + 24 * day + hour) for day in range(7) for hour in range(3)]
    rows = [reading(hour) for hour in range(168)] + nights + [reading(336 + hour) for hour in range(4)]
    hours = spark.createDataFrame(rows, "balancing_authority string, _hour bigint, demand_mw double")
    weeks = {r.week: r.demand_mw for r in level_shifts.weekly_demand(hours).collect()}
    assert weeks == {MONDAY: pytest.approx(111.5), MONDAY + dt.timedelta(weeks=1): pytest.approx(111.5)}


def test_a_step_added_to_stored_readings_is_found(spark, data_root):
    """The last two years of one authority are raised by 40% for the test."""
    hours = known_hours(read_table(spark, f"{data_root}/sf0.01", "grid_hourly"))
    name = hours.agg(F.min("balancing_authority")).first()[0]
    start = dt.date(2019, 7, 1)
    raised = (F.col("balancing_authority") == name) & (F.col("_hour") > (start - dt.date(1970, 1, 1)).days * 24)
    demand = F.when(raised, 1.4 * F.col("demand_mw")).otherwise(F.col("demand_mw"))
    levels = level_shifts.find_levels(level_shifts.weekly_demand(hours.withColumn("demand_mw", demand))).collect()
    assert len({r.balancing_authority for r in levels}) == hours.select("balancing_authority").distinct().count()
    (step,) = [r for r in levels if r.change is not None]
    assert step.balancing_authority == name and abs((step.first_week - start).days) <= 28
    assert step.change == pytest.approx(0.4, abs=0.1)
