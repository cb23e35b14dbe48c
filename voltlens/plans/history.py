"""Every published version of the grid readings, and demand growth between like hours.

A report made last spring saw other readings than one made today. The history keeps each
version of an authority-hour with the time in which it was current, so both can be repeated.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from voltlens.functions.parsing import nan_to_null
from voltlens.functions.stats import percent
from voltlens.operators import upsert
from voltlens.plans.consumption import clean_consumption_sql, date_sql
from voltlens.plans.load import AUTHORITY_REGIONS_SQL, authority_regions
from voltlens.plans.revisions import PREFERENCE_ORDER_SQL, UPSERT_GRID_READINGS_SQL
from voltlens.sources.sinks import new_folder, write_and_reread
from voltlens.sources.tables import read_table


def version_history(raw: DataFrame) -> DataFrame:
    """One row per authority-hour and publication time, with the time it was superseded.

    Of several rows published at the same time, the one counts that a merge would keep; rows
    without a usable key are left out. ``superseded_at`` is NULL for current versions. Rows are
    dealt out by key once, which serves both the choice and the order of versions. They travel as
    delivered, and the key is added on arrival.
    """
    dealt = raw.repartition(*upsert.revision_key().values(), "hour_number")
    versions = upsert.latest_revisions(upsert.with_revision_key(dealt), per=("published_at",))
    later = Window.partitionBy(*upsert.KEY).orderBy("published_at")
    dated = versions.withColumn("superseded_at", F.lead("published_at").over(later))
    return upsert.cleaned_view(dated, keep=("superseded_at",))


def readings_as_of(history: DataFrame, time: dt.datetime) -> DataFrame:
    """The readings known at ``time``: what a merge of everything published by then holds."""
    moment = F.lit(time.isoformat(sep=" ")).cast("timestamp_ntz")
    current = F.col("superseded_at").isNull() | (F.col("superseded_at") > moment)
    return history.filter((F.col("published_at") <= moment) & current).drop("superseded_at")


def store_history(raw: DataFrame, path: str) -> DataFrame:
    """Write the history of versions, partitioned by the readings' year, and return it."""
    return write_and_reread(version_history(raw), path, partition_by=["year"])


def like_for_like_growth(readings: DataFrame, regions: DataFrame) -> DataFrame:
    """Demand growth per region and year over hours that an authority reported in both years.

    ``readings`` holds one row per authority, date and hour. An hour counts when demand is
    known for it and for the same month, day and hour of the year before, so authorities that
    start to report, or pause, don't pass for growth. Readings of one day of the year meet in
    a window of a few years instead of a join of the table with itself.
    """
    same_hour = Window.partitionBy(
        "balancing_authority", F.month("data_date"), F.dayofmonth("data_date"), "hour_number"
    ).orderBy("year")
    before = F.lag(F.struct("year", "demand_mw")).over(same_hour)
    yearly = (
        readings.select(
            "balancing_authority", "data_date", "hour_number", "year", nan_to_null("demand_mw").alias("demand_mw")
        )
        .filter(F.col("demand_mw").isNotNull())
        .withColumn("_before", before)
        .filter(F.col("_before.year") == F.col("year") - 1)
        .groupBy("balancing_authority", "year")
        .agg(
            F.count(F.lit(1)).alias("hours"),
            F.sum("demand_mw").alias("demand_mwh"),
            F.sum("_before.demand_mw").alias("previous_mwh"),
        )
    )
    totals = [F.sum(c).alias(c) for c in ("hours", "demand_mwh", "previous_mwh")]
    growth = percent(F.col("demand_mwh") - F.col("previous_mwh"), "previous_mwh")
    return (
        yearly.join(regions, "balancing_authority")
        .groupBy("region", "year")
        .agg(*totals)
        .withColumn("growth_pct", growth)
    )


def grid_readings_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """The history of all published versions, written to the checkpoint folder."""
    return store_history(read_table(spark, data_dir, "grid_hourly"), new_folder(spark, "grid_readings_as_of"))


def like_for_like_demand_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much each region's demand grew, without authorities joining or pausing."""
    raw = read_table(spark, data_dir, "grid_hourly")
    return like_for_like_growth(upsert.current_readings(raw), authority_regions(raw))


# ------------------------------------------------------------------ reference SQL

GRID_READINGS_AS_OF_SQL = f"""
WITH k AS (
  SELECT *, replace(balancing_authority, ',', '') AS ka, {date_sql('data_date')} AS kd FROM grid_hourly
),
v AS (
  SELECT * FROM k WHERE ka IS NOT NULL AND kd IS NOT NULL AND hour_number IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY ka, kd, hour_number, published_at ORDER BY {PREFERENCE_ORDER_SQL}) = 1
),
h AS (
  SELECT * EXCLUDE (ka, kd),
         lead(published_at) OVER (PARTITION BY ka, kd, hour_number ORDER BY published_at) AS superseded_at
  FROM v
)
SELECT balancing_authority, data_date, hour_number, year, month_year, local_date, local_time,
       demand_forecast_mw, demand_mw, net_generation_mw, region, forecast_higher,
       published_at, source_file, superseded_at
FROM ({clean_consumption_sql('h', ('published_at', 'source_file', 'superseded_at'))})
"""

LIKE_FOR_LIKE_DEMAND_GROWTH_SQL = f"""
WITH r AS (SELECT * FROM ({UPSERT_GRID_READINGS_SQL}) WHERE demand_mw IS NOT NULL AND NOT isnan(demand_mw)),
s AS (
  SELECT a.region, t.year, count(*) AS hours, sum(t.demand_mw) AS demand_mwh, sum(b.demand_mw) AS previous_mwh
  FROM r t
  JOIN r b ON b.balancing_authority = t.balancing_authority AND b.hour_number = t.hour_number
          AND b.year = t.year - 1 AND strftime(b.data_date, '%m%d') = strftime(t.data_date, '%m%d')
  JOIN ({AUTHORITY_REGIONS_SQL}) a ON a.balancing_authority = t.balancing_authority
  GROUP BY a.region, t.year
)
SELECT *, 100 * (demand_mwh - previous_mwh) / nullif(previous_mwh, 0) AS growth_pct FROM s
"""
