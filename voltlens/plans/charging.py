"""Electricity that goes into charging electric vehicles, beside each region's load."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from voltlens.functions.parsing import nan_to_null
from voltlens.functions.stats import percent
from voltlens.plans import fleet, load
from voltlens.sources.sinks import new_folder, write_report
from voltlens.sources.tables import read_table

KWH_PER_MILE = 0.3


def miles_per_day(raw: DataFrame) -> DataFrame:
    """One row, ``miles_per_day``: how far vehicles are driven between odometer readings.

    Only readings above 0 reported as actual mileage count, the highest of a vehicle's day. A
    reading lower than the one before says nothing. NULL when no vehicle has two readings.
    """
    odometer = nan_to_null("odometer_reading")
    readings = (
        raw.filter((F.col("odometer_code") == "Actual Mileage") & (odometer > 0))
        .select("vehicle_id", "transaction_date", "odometer_reading")
        .repartition("vehicle_id")
        .groupBy("vehicle_id", "transaction_date")
        .agg(F.max("odometer_reading").alias("miles"))
    )
    before = F.lag(F.struct("transaction_date", "miles")).over(
        Window.partitionBy("vehicle_id").orderBy("transaction_date")
    )
    driven = F.col("miles") - F.col("_before.miles")
    days = F.datediff("transaction_date", "_before.transaction_date")
    return (
        readings.withColumn("_before", before)
        .filter(driven >= 0)
        .agg(F.try_divide(F.sum(driven), F.sum(days)).alias("miles_per_day"))
    )


def charging_demand(vehicles: DataFrame, peaks: DataFrame, driving: DataFrame) -> DataFrame:
    """Energy for charging per region and year, and its share of the region's load.

    ``vehicles`` is the fleet per region and year, ``peaks`` the load report with the mean load,
    ``driving`` one row of :func:`miles_per_day`. Plug-in hybrids count as driven on electricity.
    """
    days = F.dayofyear(F.make_date("year", F.lit(12), F.lit(31)))
    miles = F.col("vehicles") * driving.scalar() * days
    return (
        vehicles.join(peaks, ["region", "year"])
        .select(
            "region",
            "year",
            "vehicles",
            (miles * KWH_PER_MILE / 1000).alias("charging_mwh"),
            (F.col("mean_mw") * 24 * days).alias("load_mwh"),
        )
        .withColumn("share_pct", percent("charging_mwh", "load_mwh"))
    )


def ev_charging_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Charging energy and its share of load per region and year, written as a report."""
    registrations = read_table(spark, data_dir, "ev_registrations")
    vehicles = fleet.fleet_by_region(registrations, read_table(spark, data_dir, "state_regions"))
    report = charging_demand(vehicles, load.region_peak_demand(spark, data_dir), miles_per_day(registrations))
    path = new_folder(spark, "ev_charging_demand")
    write_report(report, path, fmt="parquet")
    return spark.read.schema(report.schema).parquet(path)


# ------------------------------------------------------------------ reference SQL

EV_CHARGING_DEMAND_SQL = f"""
WITH o AS (
  SELECT vehicle_id, transaction_date AS day, max(odometer_reading) AS miles FROM ev_registrations
  WHERE odometer_code = 'Actual Mileage' AND odometer_reading > 0 AND NOT isnan(odometer_reading)
  GROUP BY vehicle_id, transaction_date
),
p AS (
  SELECT miles - lag(miles) OVER w AS driven, day - lag(day) OVER w AS days
  FROM o WINDOW w AS (PARTITION BY vehicle_id ORDER BY day)
),
m AS (SELECT sum(driven) / sum(days) AS per_day FROM p WHERE driven >= 0),
c AS (
  SELECT region, year, vehicles, make_date(year + 1, 1, 1) - make_date(year, 1, 1) AS days, per_day, mean_mw
  FROM ({fleet.EV_FLEET_BY_REGION_SQL}) f JOIN ({load.REGION_PEAK_DEMAND_SQL}) l USING (region, year) CROSS JOIN m
)
SELECT region, year, vehicles, vehicles * per_day * days * 0.3 / 1000 AS charging_mwh,
       mean_mw * 24 * days AS load_mwh,
       100 * (vehicles * per_day * days * 0.3 / 1000) / nullif(mean_mw * 24 * days, 0) AS share_pct
FROM c
"""
