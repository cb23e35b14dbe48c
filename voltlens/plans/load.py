"""Hourly demand as a time series, and the load of each grid region.

Readings become one gap-free series per balancing authority on real local timestamps;
regional load is the sum over a region's authorities, hour by hour. Hours are whole numbers
(hours since 1970) until the end, which makes gaps and straight lines plain arithmetic.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from voltlens.functions import parsing as P
from voltlens.sources.tables import read_table

# Month/day/year and a full hour on a 12-hour clock, in upper case.
_FULL_HOUR = r"^\d{1,2}/\d{1,2}/\d{4} +(0?[1-9]|1[0-2]):00:00 +[AP]M$"


def _hour_index(local_time: Column) -> Column:
    """Hours from 1970 to a local time text; NULL when it is no time on a full hour."""
    text = F.upper(F.trim(local_time))
    day = F.unix_date(F.try_to_date(F.split_part(text, F.lit(" "), F.lit(1)), "M/d/yyyy"))
    clock = F.regexp_extract(text, _FULL_HOUR, 1).try_cast("int") % 12
    return F.when(text.rlike(_FULL_HOUR), day * 24 + clock + F.when(text.endswith("PM"), 12).otherwise(0))


def hour_end(index: Column) -> Column:
    """The local timestamp of an hour since 1970."""
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz") + F.make_dt_interval(hours=index)


def known_hours(raw: DataFrame) -> DataFrame:
    """Known demand per balancing authority and full hour, as hours since 1970 (``_hour``).

    Readings without known demand or without a local time on a full hour are left out. Of
    several readings of one hour the latest published counts, on ties the greatest demand.
    """
    latest = F.max(F.struct("published_at", "demand_mw"))
    return (
        raw.select(
            P.strip_commas("balancing_authority").alias("balancing_authority"),
            _hour_index(F.col("local_time_end")).alias("_hour"),
            P.nan_to_null(P.parse_number("demand_mw")).alias("demand_mw"),
            "published_at",
        )
        .filter(F.col("_hour").isNotNull() & F.col("demand_mw").isNotNull())
        .groupBy("balancing_authority", "_hour")
        .agg(latest["demand_mw"].alias("demand_mw"))
    )


def fill_hours(raw: DataFrame) -> DataFrame:
    """One row per balancing authority and full hour from its first to its last reading.

    Readings are those of :func:`known_hours`. Hours without a reading lie on the straight line between their neighbours and are marked
    ``filled``. The hour that clocks repeat in autumn is one hour.
    """
    readings = known_hours(raw)
    following = Window.partitionBy("balancing_authority").orderBy("_hour")
    gap = F.coalesce(F.lead("_hour").over(following) - F.col("_hour"), F.lit(1))
    step, demand = F.col("_step"), F.col("demand_mw")
    return (
        readings.withColumns({"_gap": gap, "_next": F.lead("demand_mw").over(following)})
        .withColumn("_step", F.explode(F.sequence(F.lit(0), F.col("_gap") - 1)))
        .select(
            "balancing_authority",
            hour_end(F.col("_hour") + step).alias("hour_end"),
            F.when(step == 0, demand)
            .otherwise(demand + (F.col("_next") - demand) * step / F.col("_gap"))
            .alias("demand_mw"),
            (step > 0).alias("filled"),
        )
    )


def authority_regions(raw: DataFrame) -> DataFrame:
    """The region most of an authority's rows name, ignoring case and outer spaces.

    On ties the smallest text; authorities that never name a region have no row.
    """
    return (
        raw.select(
            P.strip_commas("balancing_authority").alias("balancing_authority"),
            F.upper(F.trim("region")).alias("region"),
        )
        .filter(F.col("region") != "")
        .groupBy("balancing_authority", "region")
        .agg(F.count(F.lit(1)).alias("_rows"))
        .groupBy("balancing_authority")
        .agg(F.min_by("region", F.struct(-F.col("_rows"), "region")).alias("region"))
    )


def peak_demand(series: DataFrame, regions: DataFrame) -> DataFrame:
    """Peak, mean and load factor of each region's total load per year.

    An hour belongs to the year in which it begins. The earliest of equal peaks is reported.
    """
    load = (
        series.join(regions, "balancing_authority")
        .groupBy("region", "hour_end")
        .agg(F.sum("demand_mw").alias("load"))
    )
    begin = F.col("hour_end") - F.make_dt_interval(hours=F.lit(1))
    highest = F.struct(F.col("load"), -F.unix_date(F.to_date("hour_end")), -F.hour("hour_end"))
    return (
        load.groupBy("region", F.year(begin).alias("year"))
        .agg(
            F.max("load").alias("peak_mw"),
            F.max_by("hour_end", highest).alias("peak_hour_end"),
            F.avg("load").alias("mean_mw"),
        )
        .withColumn("load_factor", F.try_divide("mean_mw", "peak_mw"))
    )


def hourly_demand_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gap-free hourly demand of every balancing authority."""
    return fill_hours(read_table(spark, data_dir, "grid_hourly"))


def region_peak_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """When each region's load peaked in each year, and how even the load was."""
    raw = read_table(spark, data_dir, "grid_hourly")
    return peak_demand(fill_hours(raw), authority_regions(raw))


# ------------------------------------------------------------------ reference SQL

HOURLY_DEMAND_SERIES_SQL = r"""
WITH t AS (
  SELECT replace(balancing_authority, ',', '') AS balancing_authority, published_at,
         try_strptime(upper(trim(local_time_end)), '%m/%d/%Y %I:%M:%S %p') AS hour_end,
         TRY_CAST(trim(replace(demand_mw, ',', '')) AS DOUBLE) AS demand_mw
  FROM grid_hourly
),
r AS (
  SELECT balancing_authority, hour_end, demand_mw FROM t
  WHERE hour_end = date_trunc('hour', hour_end) AND demand_mw IS NOT NULL AND NOT isnan(demand_mw)
  QUALIFY row_number() OVER (PARTITION BY balancing_authority, hour_end
                             ORDER BY published_at DESC, demand_mw DESC) = 1
),
hours AS (
  SELECT balancing_authority,
         unnest(generate_series(min(hour_end), max(hour_end), INTERVAL 1 HOUR)) AS hour_end
  FROM r GROUP BY balancing_authority
),
b AS (
  SELECT h.balancing_authority, h.hour_end, p.demand_mw AS d0, p.hour_end AS t0
  FROM hours h ASOF JOIN r p ON h.balancing_authority = p.balancing_authority AND h.hour_end >= p.hour_end
)
SELECT b.balancing_authority, b.hour_end,
       CASE WHEN t0 = b.hour_end THEN d0
            ELSE d0 + (n.demand_mw - d0) * date_diff('hour', t0, b.hour_end) / date_diff('hour', t0, n.hour_end)
       END AS demand_mw,
       t0 < b.hour_end AS filled
FROM b ASOF JOIN r n ON b.balancing_authority = n.balancing_authority AND b.hour_end <= n.hour_end
"""

AUTHORITY_REGIONS_SQL = """
SELECT replace(balancing_authority, ',', '') AS balancing_authority, upper(trim(region)) AS region
FROM grid_hourly WHERE trim(region) <> ''
GROUP BY replace(balancing_authority, ',', ''), upper(trim(region))
QUALIFY row_number() OVER (PARTITION BY replace(balancing_authority, ',', '')
                           ORDER BY count(*) DESC, upper(trim(region))) = 1
"""

REGION_PEAK_DEMAND_SQL = f"""
WITH a AS ({AUTHORITY_REGIONS_SQL}),
l AS (
  SELECT region, hour_end, sum(demand_mw) AS load
  FROM ({HOURLY_DEMAND_SERIES_SQL}) s JOIN a USING (balancing_authority) GROUP BY region, hour_end
)
SELECT region, CAST(year(hour_end - INTERVAL 1 HOUR) AS INTEGER) AS year, max(load) AS peak_mw,
       arg_max(hour_end, (load, -epoch(hour_end))) AS peak_hour_end, avg(load) AS mean_mw,
       avg(load) / nullif(max(load), 0) AS load_factor
FROM l GROUP BY ALL
"""
