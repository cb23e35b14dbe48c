"""EV adoption jobs: cleaning, de-duplication, the regional adoption report, the
odometer study and profiles of the raw feed.

Data flow::

    ev_registrations -> clean (complete rows, exact region or 'Unknown')
                     -> count by region and year (2016-2021, known regions)
                     -> odometer mean of used, non-zero readings -> flag -> bands

One make or state can hold a large share of rows; every grouping here aggregates
map-side before its shuffle, and the used-vehicle mean is a scalar subquery, so no hot
key ever lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltlens import schemas
from voltlens.functions.parsing import flag
from voltlens.functions.regions import with_region
from voltlens.functions.stats import percent
from voltlens.operators import cleaning, profiling
from voltlens.sources.tables import read_table

ADOPTION_YEARS = (2016, 2021)


def clean_ev(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complete, region-mapped EV transactions."""
    return cleaning.clean_ev(
        read_table(spark, data_dir, "ev_registrations"),
        read_table(spark, data_dir, "state_regions"),
    )


def adoption_counts(ev: DataFrame, years: tuple[int, int] = ADOPTION_YEARS) -> DataFrame:
    """Transactions per known region and year, with exact 'New' / 'Used' counts and shares."""
    lo, hi = years
    counts = (
        ev.filter(F.col("transaction_year").between(lo, hi) & (F.col("region") != F.lit("Unknown")))
        .groupBy("region", F.col("transaction_year").alias("year"))
        .agg(
            F.count(F.lit(1)).alias("ev_adoption_count"),
            F.count_if(F.col("new_or_used") == F.lit("New")).alias("new_count"),
            F.count_if(F.col("new_or_used") == F.lit("Used")).alias("used_count"),
        )
    )
    return counts.withColumns(
        {
            "new_percentage": percent("new_count", "ev_adoption_count"),
            "used_percentage": percent("used_count", "ev_adoption_count"),
        }
    )


def ev_adoption_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """EV transactions per region and year for 2016-2021 with new and used shares."""
    return adoption_counts(clean_ev(spark, data_dir)).orderBy("region", "year")


def _is_used() -> F.Column:
    return F.col("new_or_used") == F.lit("Used")


def used_odometer_summary(ev: DataFrame) -> DataFrame:
    """One row: used vehicles with a non-zero reading, and their mean reading."""
    cohort = _is_used() & (F.col("odometer_reading") != 0)
    return ev.agg(
        F.count_if(cohort).alias("used_rows"),
        F.avg(F.when(cohort, F.col("odometer_reading"))).alias("mean_odometer"),
    )


def flag_high_odometer(ev: DataFrame) -> DataFrame:
    """Add ``high_odometer``: 1 when the reading exceeds the used, non-zero mean, else 0."""
    mean = used_odometer_summary(ev).select("mean_odometer").scalar()
    return ev.withColumn("high_odometer", flag(F.col("odometer_reading") > mean))


def used_odometer_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and mean odometer of used EVs with a non-zero reading."""
    return used_odometer_summary(clean_ev(spark, data_dir))


def ev_odometer_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every cleaned transaction flagged by whether its odometer exceeds the used mean."""
    return flag_high_odometer(clean_ev(spark, data_dir))


def odometer_bands(flagged: DataFrame) -> DataFrame:
    """Used vehicles on each side of the odometer flag, as counts and shares of all used.

    One aggregation pass yields both counts and the total; a band with no vehicle is
    left out, so the output has one row per flag value present.
    """
    used = flagged.filter(_is_used())
    one_row = used.agg(
        F.count_if(F.col("high_odometer") == 0).alias("n0"),
        F.count_if(F.col("high_odometer") == 1).alias("n1"),
        F.count(F.lit(1)).alias("total"),
    )
    bands = one_row.select(
        F.explode(
            F.array(
                F.struct(F.lit(0).alias("high_odometer"), F.col("n0").alias("count")),
                F.struct(F.lit(1).alias("high_odometer"), F.col("n1").alias("count")),
            )
        ).alias("b"),
        "total",
    )
    return bands.select(
        F.col("b.high_odometer").alias("high_odometer"),
        F.col("b.count").cast("bigint").alias("count"),
        percent(F.col("b.count"), F.col("total")).alias("percentage"),
    ).filter(F.col("count") > 0)


def odometer_band_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Used EVs above and not above the used-vehicle mean odometer."""
    return odometer_bands(ev_odometer_study(spark, data_dir)).select("high_odometer", "count")


def odometer_band_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """The two odometer bands as percentages of all used EVs (zeros included)."""
    return odometer_bands(ev_odometer_study(spark, data_dir))


def odometer_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count, mean, approximate median (rank error 0.01), mode and deviation of odometers."""
    stats = profiling.column_stats(clean_ev(spark, data_dir), ["odometer_reading"])
    return stats.select(
        F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("rows"),
        "mean",
        "median",
        "mode",
        "stddev",
    )


def odometer_zero_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zero readings as a share of raw transactions that have a reading."""
    return profiling.zero_share(read_table(spark, data_dir, "ev_registrations"), "odometer_reading")


def ev_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count and NULL count per column of the raw EV transactions."""
    return profiling.null_counts(read_table(spark, data_dir, "ev_registrations"))


def vehicle_adoption(raw: DataFrame, state_regions: DataFrame, years: tuple[int, int] = ADOPTION_YEARS) -> DataFrame:
    """Transactions and distinct vehicles per known region and year.

    Rows qualify as in the adoption report (complete analysis columns, year in range,
    region known); a vehicle counts once per region and year however many transactions
    it has there, and in each region it was registered in during the year. Spark removes
    repeated (region, year, vehicle) triples map-side before counting, so the exact
    distinct count never gathers one region's vehicles in a single task.
    """
    kept = raw.select("vehicle_id", *schemas.EV_COLUMNS)
    complete = kept.na.drop(how="any", subset=schemas.EV_COLUMNS)
    lo, hi = years
    mapped = with_region(complete, state_regions, "state", "region", drop_unmapped=True)
    return (
        mapped.filter(F.col("transaction_year").between(lo, hi))
        .groupBy("region", F.col("transaction_year").alias("year"))
        .agg(
            F.count(F.lit(1)).alias("transactions"),
            F.count_distinct("vehicle_id").alias("vehicles"),
        )
    )


def ev_adoption_by_vehicle(spark: SparkSession, data_dir: str) -> DataFrame:
    """EV adoption per region and year for 2016-2021 counted in distinct vehicles."""
    return vehicle_adoption(
        read_table(spark, data_dir, "ev_registrations"), read_table(spark, data_dir, "state_regions")
    ).orderBy("region", "year")


def dedupe_ev_registrations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The EV feed with exact repeated rows removed."""
    return cleaning.dedupe_rows(read_table(spark, data_dir, "ev_registrations"))


# ------------------------------------------------------------------ reference SQL

CLEAN_EV_SQL = """
SELECT e.model_year, e.make, e.model, e.electric_range, e.odometer_reading, e.odometer_code,
       e.new_or_used, e.transaction_year, e.state, coalesce(s.region, 'Unknown') AS region
FROM ev_registrations e LEFT JOIN state_regions s ON e.state = s.state_code
WHERE e.model_year IS NOT NULL AND e.make IS NOT NULL AND e.model IS NOT NULL
  AND e.electric_range IS NOT NULL AND e.odometer_reading IS NOT NULL AND NOT isnan(e.odometer_reading)
  AND e.odometer_code IS NOT NULL AND e.new_or_used IS NOT NULL AND e.transaction_year IS NOT NULL
  AND e.state IS NOT NULL
"""

EV_ADOPTION_REPORT_SQL = f"""
SELECT region, transaction_year AS year, CAST(count(*) AS BIGINT) AS ev_adoption_count,
       CAST(count_if(new_or_used = 'New') AS BIGINT) AS new_count,
       CAST(count_if(new_or_used = 'Used') AS BIGINT) AS used_count,
       100.0 * count_if(new_or_used = 'New') / count(*) AS new_percentage,
       100.0 * count_if(new_or_used = 'Used') / count(*) AS used_percentage
FROM ({CLEAN_EV_SQL})
WHERE transaction_year BETWEEN 2016 AND 2021 AND region <> 'Unknown'
GROUP BY region, transaction_year
"""

USED_ODOMETER_MEAN_SQL = f"""
SELECT CAST(count(*) AS BIGINT) AS used_rows, avg(odometer_reading) AS mean_odometer
FROM ({CLEAN_EV_SQL})
WHERE new_or_used = 'Used' AND odometer_reading <> 0
"""

EV_ODOMETER_STUDY_SQL = f"""
SELECT c.*, CASE WHEN c.odometer_reading > m.mean_odometer THEN 1 ELSE 0 END AS high_odometer
FROM ({CLEAN_EV_SQL}) c CROSS JOIN ({USED_ODOMETER_MEAN_SQL}) m
"""

ODOMETER_BAND_COUNTS_SQL = f"""
SELECT high_odometer, CAST(count(*) AS BIGINT) AS count
FROM ({EV_ODOMETER_STUDY_SQL}) WHERE new_or_used = 'Used'
GROUP BY high_odometer
"""

ODOMETER_BAND_SHARE_SQL = f"""
SELECT high_odometer, count, 100.0 * count / sum(count) OVER () AS percentage
FROM ({ODOMETER_BAND_COUNTS_SQL})
"""

ODOMETER_ZERO_SHARE_SQL = """
SELECT CAST(count_if(odometer_reading = 0) AS BIGINT) AS zero_count,
       CAST(count(odometer_reading) AS BIGINT) AS non_null_count,
       100.0 * count_if(odometer_reading = 0) / NULLIF(count(odometer_reading), 0) AS zero_pct
FROM ev_registrations
"""

_EV_RAW_COLUMNS = [
    "vehicle_id", "vin_prefix", "ev_type", "model_year", "make", "model", "electric_range",
    "odometer_reading", "odometer_code", "new_or_used", "transaction_type", "transaction_date",
    "transaction_year", "state", "county", "city", "postal_code", "sale_price", "recorded_at",
]

EV_PROFILE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS \"column\", CAST(count_if({c} IS NULL) AS BIGINT) AS null_count, "
    f"CAST(count(*) AS BIGINT) AS rows FROM ev_registrations"
    for c in _EV_RAW_COLUMNS
)

DEDUPE_EV_REGISTRATIONS_SQL = "SELECT DISTINCT * FROM ev_registrations"

EV_ADOPTION_BY_VEHICLE_SQL = """
SELECT s.region, e.transaction_year AS year, CAST(count(*) AS BIGINT) AS transactions,
       CAST(count(DISTINCT e.vehicle_id) AS BIGINT) AS vehicles
FROM ev_registrations e JOIN state_regions s ON e.state = s.state_code
WHERE e.model_year IS NOT NULL AND e.make IS NOT NULL AND e.model IS NOT NULL
  AND e.electric_range IS NOT NULL AND e.odometer_reading IS NOT NULL AND NOT isnan(e.odometer_reading)
  AND e.odometer_code IS NOT NULL AND e.new_or_used IS NOT NULL AND e.transaction_year IS NOT NULL
  AND e.state IS NOT NULL AND e.transaction_year BETWEEN 2016 AND 2021
GROUP BY s.region, e.transaction_year
"""
