"""Lasting changes in how much a balancing authority draws.

An authority that takes over a neighbour, loses a large customer or starts to report in
another unit has another demand level from then on. Growth rates and forecasts that span
such a change mix two different things, so its date and size must be known first.

Readings shrink to weekly means in Spark. Each authority's weeks, 52 a year however many
readings there are, are then cut into stretches of constant level, after its yearly cycle
is taken out. The cuts are the best of all possible ones, not found one after another.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from voltlens.plans.load import known_hours
from voltlens.sources.tables import read_table

#: A level must last this many weeks; a shorter one is an event, not a new level.
MIN_WEEKS = 8
#: Neighbouring levels differ by at least this share of the authority's median demand.
MIN_CHANGE = 0.1
#: A week counts if this many of its 168 hours have a known demand.
MIN_HOURS = 5

LEVEL_SCHEMA = "balancing_authority string, first_week date, weeks int, level_mw double, change double"


def weekly_demand(hours: DataFrame, min_hours: int = MIN_HOURS) -> DataFrame:
    """Mean demand per authority and week from Monday, for weeks with enough known hours.

    ``hours`` is the result of :func:`voltlens.plans.load.known_hours`; an hour belongs to the
    day on which it began. Readings count by their distance from what the authority usually
    draws at that time of day, so a week known mostly at night isn't taken for a low one.
    """
    began = F.col("_hour") - 1
    day = F.date_from_unix_date(F.floor(began / 24).cast("int"))
    cells = hours.groupBy(
        "balancing_authority", F.date_trunc("week", day).cast("date").alias("week"), F.pmod(began, F.lit(24)).alias("_time")
    ).agg(F.sum("demand_mw").alias("_sum"), F.count("*").alias("_hours"))
    usual = cells.groupBy("balancing_authority", "_time").agg((F.sum("_sum") / F.sum("_hours")).alias("_usual"))
    usual = usual.withColumn("_level", F.avg("_usual").over(Window.partitionBy("balancing_authority")))
    above = F.sum(F.col("_sum") - F.col("_hours") * F.col("_usual")) / F.sum("_hours")
    return (
        cells.join(usual, ["balancing_authority", "_time"])
        .groupBy("balancing_authority", "week")
        .agg((F.first("_level") + above).alias("demand_mw"), F.sum("_hours").alias("_hours"))
        .filter(F.col("_hours") >= min_hours)
        .drop("_hours")
    )


def find_levels(
    weeks: DataFrame, min_weeks: int = MIN_WEEKS, min_change: float = MIN_CHANGE
) -> DataFrame:
    """One row per authority and lasting level of ``weeks(balancing_authority, week, demand_mw)``.

    ``first_week`` is the first one at the level, ``weeks`` the number of reported weeks it
    lasted, and ``level_mw`` the demand without the yearly cycle. ``change`` is the step from
    the level before as a share of it: NULL for an authority's first level, which is the only
    one of a steady authority, and after a level of zero. The yearly cycle is taken out where
    there are two years of weeks or more; with fewer it can't be told from a change.
    """

    # Defined here so that it travels to executors that lack this package.
    def best_cuts(demand: np.ndarray, penalty: float) -> list[int]:
        """Starts of the stretches whose squared errors plus a penalty for each are smallest."""
        n = len(demand)
        sums, squares = (np.concatenate([[0.0], np.cumsum(v)]) for v in (demand, demand**2))
        cost, start = np.full(n + 1, np.inf), np.zeros(n + 1, int)
        cost[0] = 0.0
        for end in range(min_weeks, n + 1):
            first = np.arange(end - min_weeks + 1)
            error = squares[end] - squares[first] - (sums[end] - sums[first]) ** 2 / (end - first)
            total = cost[first] + error + penalty
            start[end] = np.argmin(total)
            cost[end] = total[start[end]]
        cuts, end = [], n
        while end:
            end = start[end]
            cuts.append(int(end))
        return cuts[::-1]

    def fit(demand: np.ndarray, waves: np.ndarray, cuts: list[int]) -> tuple[np.ndarray, np.ndarray]:
        """Level of each stretch, and the yearly cycle, by joint least squares."""
        stretch = np.searchsorted(cuts, np.arange(len(demand)), "right") - 1
        terms = np.hstack([np.eye(len(cuts))[stretch], waves])
        weights = np.linalg.lstsq(terms, demand, rcond=None)[0]
        return weights[: len(cuts)], waves @ weights[len(cuts) :]

    def stretches(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("week")
        demand = rows["demand_mw"].to_numpy(dtype=float)
        week = pd.to_datetime(rows["week"])
        turn = 2 * np.pi * week.dt.dayofyear.to_numpy() / 365.25
        cycle = [wave(k * turn) for k in (1, 2) for wave in (np.sin, np.cos)] if len(demand) >= 104 else []
        waves = np.column_stack(cycle) if cycle else np.empty((len(demand), 0))
        smallest = min_change * abs(np.median(demand))
        noise = np.median(np.abs(np.diff(demand))) if len(demand) > 1 else 0.0
        # Running medians are blind to events of a few weeks and keep lasting steps in place.
        side = max(min_weeks // 2 - 1, 0)
        windows = np.lib.stride_tricks.sliding_window_view(np.pad(demand, side, "edge"), 2 * side + 1)
        steady = np.median(windows, axis=1)
        # A change must explain more than the smallest one of interest, and more than chance.
        penalty = max(smallest**2 * min_weeks / 2, 4 * noise**2 * np.log(len(demand)), 1e-9)
        cuts: list[int] = [0]
        for _ in range(10):
            _, season = fit(steady, waves, cuts)
            found = best_cuts(steady - season, penalty) if len(demand) >= min_weeks else [0]
            if found == cuts:
                break
            cuts = found
        levels, _ = fit(steady, waves, cuts)
        while len(cuts) > 1 and np.abs(np.diff(levels)).min() < smallest:
            del cuts[int(np.abs(np.diff(levels)).argmin()) + 1]
            levels, _ = fit(steady, waves, cuts)
        before = np.append(np.nan, levels[:-1])
        before[before == 0] = np.nan
        change = (levels - before) / np.abs(before)
        return pd.DataFrame(
            {
                "balancing_authority": rows["balancing_authority"].iloc[0],
                "first_week": rows["week"].to_numpy()[cuts],
                "weeks": np.diff([*cuts, len(demand)]),
                "level_mw": levels,
                "change": [None if np.isnan(c) else c for c in change],
            }
        )

    return weeks.groupBy("balancing_authority").applyInPandas(stretches, LEVEL_SCHEMA)


def demand_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lasting demand levels of every authority, with the date and size of each change."""
    return find_levels(weekly_demand(known_hours(read_table(spark, data_dir, "grid_hourly"))))
