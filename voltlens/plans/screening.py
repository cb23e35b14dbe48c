"""Demand readings far from what an authority usually draws at that time of day.

Each reading is compared with the readings around it: up to two weeks before and after, within
two hours of the same time of day. Medians are used throughout, so that a faulty reading doesn't
change what passes for usual.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltlens.plans.load import HOURLY_DEMAND_SERIES_SQL, hour_end, known_hours
from voltlens.sources.sinks import new_folder, write_and_reread
from voltlens.sources.tables import read_table

DAYS = 14
HOURS = 2
MIN_NEIGHBOURS = 8
# A reading is an outlier beyond this many times the usual distance from the median.
SPREADS = 6


# Hours from a reading to its neighbours, and to the farthest of them.
_NEIGHBOURS = np.array([24 * d + h for d in range(-DAYS, DAYS + 1) for h in range(-HOURS, HOURS + 1) if d or h])
_REACH = 24 * DAYS + HOURS
# Hours screened together; readings near a border are also sent to the next block.
BLOCK = 24 * 365
_ROWS = 2048


def _median(ordered: np.ndarray, size: np.ndarray) -> np.ndarray:
    """Median of the first ``size`` values of each ascending row."""
    rows = np.arange(len(size))
    return (ordered[rows, np.maximum(size - 1, 0) // 2] + ordered[rows, size // 2]) / 2


def _compare(key: tuple[pa.Scalar, pa.Scalar], readings: pa.Table) -> pa.Table:
    """Number, median and spread of the neighbours of each reading in one block of an authority."""
    begin = key[1].as_py() * BLOCK
    hour = readings["_hour"].to_numpy().astype(np.int64) - begin
    series = np.full(BLOCK + 2 * _REACH, np.nan)  # NaN: no reading; it sorts behind all others
    series[hour + _REACH] = readings["demand_mw"].to_numpy()
    own = np.flatnonzero((hour >= 0) & (hour < BLOCK))
    found = [(np.zeros(0, np.int64), np.zeros(0), np.zeros(0))]
    for i in range(0, len(own), _ROWS):
        near = series[hour[own[i : i + _ROWS], None] + _REACH + _NEIGHBOURS]
        size = np.count_nonzero(~np.isnan(near), axis=1)
        near.sort(axis=1)
        usual = _median(near, size)
        near = np.abs(near - usual[:, None])
        near.sort(axis=1)
        found.append((size, usual, _median(near, size)))
    size, usual, spread = (np.concatenate(part) for part in zip(*found))
    few = size < MIN_NEIGHBOURS
    compared = readings.select(["balancing_authority", "_hour", "demand_mw"]).take(pa.array(own))
    compared = compared.append_column("neighbours", pa.array(size, pa.int32()))
    compared = compared.append_column("usual_mw", pa.array(usual, pa.float64(), mask=few))
    return compared.append_column("spread_mw", pa.array(spread, pa.float64(), mask=few))


def screen_readings(hours: DataFrame) -> DataFrame:
    """Mark outliers among hourly readings and give the value to use instead.

    ``hours`` holds one known ``demand_mw`` per ``balancing_authority`` and ``_hour`` (hours
    since 1970). Readings with fewer than ``MIN_NEIGHBOURS`` others around them are never
    outliers. An authority's readings are compared in blocks of a year.
    """
    block = [F.floor((F.col("_hour") + reach) / BLOCK) for reach in (-_REACH, 0, _REACH)]
    usual, spread, demand = F.col("usual_mw"), F.col("spread_mw"), F.col("demand_mw")
    return (
        hours.select("balancing_authority", "_hour", "demand_mw", F.explode(F.array_distinct(F.array(*block))).alias("_block"))
        .groupBy("balancing_authority", "_block")
        .applyInArrow(
            _compare,
            "balancing_authority string, _hour int, demand_mw double, neighbours int, usual_mw double, spread_mw double",
        )
        .withColumn("outlier", F.coalesce(F.abs(demand - usual) > SPREADS * spread, F.lit(False)))
        .select(
            "balancing_authority",
            hour_end(F.col("_hour")).alias("hour_end"),
            "demand_mw",
            "neighbours",
            "usual_mw",
            "spread_mw",
            "outlier",
            F.when(F.col("outlier"), usual).otherwise(demand).alias("screened_mw"),
        )
    )


def screen_demand_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every hourly demand reading with its outlier mark, written to the checkpoint folder."""
    screened = screen_readings(known_hours(read_table(spark, data_dir, "grid_hourly")))
    return write_and_reread(screened, new_folder(spark, "screen_demand_readings"))


# ------------------------------------------------------------------ reference SQL

SCREEN_DEMAND_READINGS_SQL = f"""
WITH s AS (
  SELECT balancing_authority, hour_end, demand_mw, CAST(epoch(hour_end) // 3600 AS BIGINT) AS h
  FROM ({HOURLY_DEMAND_SERIES_SQL}) WHERE NOT filled
),
p AS (
  SELECT a.balancing_authority, a.hour_end, b.demand_mw AS near
  FROM s a JOIN s b ON a.balancing_authority = b.balancing_authority AND a.h <> b.h
   AND abs(a.h - b.h) <= 338 AND (abs(a.h - b.h) % 24 <= 2 OR abs(a.h - b.h) % 24 >= 22)
),
m AS (SELECT balancing_authority, hour_end, count(*) AS n, median(near) AS usual FROM p GROUP BY ALL),
d AS (
  SELECT balancing_authority, hour_end, any_value(n) AS n, any_value(usual) AS usual,
         median(abs(near - usual)) AS spread
  FROM p JOIN m USING (balancing_authority, hour_end) GROUP BY ALL
),
r AS (
  SELECT s.balancing_authority, s.hour_end, demand_mw, CAST(coalesce(n, 0) AS INTEGER) AS neighbours,
         CASE WHEN n >= 8 THEN usual END AS usual_mw, CASE WHEN n >= 8 THEN spread END AS spread_mw
  FROM s LEFT JOIN d USING (balancing_authority, hour_end)
)
SELECT *, coalesce(abs(demand_mw - usual_mw) > 6 * spread_mw, false) AS outlier,
       CASE WHEN abs(demand_mw - usual_mw) > 6 * spread_mw THEN usual_mw ELSE demand_mw END AS screened_mw
FROM r
"""
