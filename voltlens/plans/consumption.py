"""Grid consumption jobs: cleaning, imputation, regional roll-ups, growth, profiles and
the demand-on-generation regression.

Data flow (all lazy, one plan per report)::

    grid_hourly -> clean -> mean-impute -> mean by region and year / month / hour
                                        -> year-over-year growth

Aggregations group by (region, period): Spark combines rows map-side before the
shuffle, so even a region holding a large share of all readings sends one partial row
per task and key. Global means and the regression fit are scalar subqueries over the
same scan, never joins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltlens import schemas
from voltlens.functions.parsing import nan_to_null
from voltlens.functions.stats import pearson, percent
from voltlens.operators import cleaning, impute, profiling, regression, trends
from voltlens.sources.tables import read_table

IMPUTED_MEASURES = [f"{m}_imputed" for m in schemas.GRID_MEASURES]
_AVG_NAMES = {
    "demand_forecast_mw_imputed": "avg_demand_forecast",
    "demand_mw_imputed": "avg_demand",
    "net_generation_mw_imputed": "avg_net_generation",
}


# --------------------------------------------------------------------------- jobs


def clean_consumption(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed consumption table, one row per raw grid reading."""
    return cleaning.clean_consumption(read_table(spark, data_dir, "grid_hourly"))


def impute_consumption(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consumption table plus each measure filled with its global mean (``*_imputed``)."""
    return impute.impute_mean(clean_consumption(spark, data_dir), schemas.GRID_MEASURES)


def regional_imputed_means(clean: DataFrame, period: str) -> DataFrame:
    """Means of the imputed measures per (region, period), from one grouped scan."""
    measures = {m: _AVG_NAMES[f"{m}_imputed"] for m in schemas.GRID_MEASURES}
    return impute.grouped_imputed_means(clean, ["region", period], measures)


def consumption_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean imputed forecast, demand and generation per region and year.

    Ordered by region, then year descending.
    """
    out = regional_imputed_means(clean_consumption(spark, data_dir), "year")
    return out.orderBy(F.asc("region"), F.desc("year"))


def monthly_means(clean: DataFrame) -> DataFrame:
    """Means of the imputed measures per region and month, latest calendar month first."""
    month = F.try_to_date(F.col("month_year"), "MM/yyyy")
    return regional_imputed_means(clean, "month_year").orderBy(F.asc("region"), F.desc_nulls_last(month))


def hourly_means(clean: DataFrame) -> DataFrame:
    """Means of the imputed measures per region and hour number, last hour first."""
    return regional_imputed_means(clean, "hour_number").orderBy(F.asc("region"), F.desc("hour_number"))


def consumption_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same means per region and 'MM/yyyy' month, latest calendar month first."""
    return monthly_means(clean_consumption(spark, data_dir))


def consumption_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same means per region and hour number, pooled over all dates."""
    return hourly_means(clean_consumption(spark, data_dir))


def yearly_growth(clean: DataFrame) -> DataFrame:
    """Yearly regional means with their growth, by region, latest year first."""
    yearly = regional_imputed_means(clean, "year").filter(
        F.col("region").isNotNull() & F.col("year").isNotNull()
    )
    grown = trends.add_growth(
        yearly,
        {"demand_growth": "avg_demand", "net_growth": "avg_net_generation"},
        keys=["region"],
        order="year",
    )
    return grown.orderBy(F.asc("region"), F.desc("year"))


def consumption_yearly_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly means with year-over-year growth of demand and net generation."""
    return yearly_growth(clean_consumption(spark, data_dir))


def forecast_overshoot_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of hourly readings whose forecast exceeded demand, per region and year."""
    clean = clean_consumption(spark, data_dir)
    counts = clean.groupBy("region", "year").agg(
        F.count(F.lit(1)).alias("hours"),
        F.sum("forecast_higher").cast("bigint").alias("forecast_higher_hours"),
    )
    return counts.withColumn("overshoot_pct", percent("forecast_higher_hours", "hours"))


def consumption_column_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean, median, mode and deviation of each imputed measure."""
    stats = profiling.imputed_column_stats(clean_consumption(spark, data_dir), schemas.GRID_MEASURES)
    return stats.select(
        F.concat(F.col("column"), F.lit("_imputed")).alias("column"),
        "mean",
        "median",
        "mode",
        "stddev",
    )


def generation_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlation of net generation with forecast and with demand, before imputation."""
    clean = clean_consumption(spark, data_dir)
    gen = nan_to_null(F.col("net_generation_mw"))
    return clean.agg(
        pearson(gen, nan_to_null(F.col("demand_forecast_mw"))).alias("corr_generation_forecast"),
        pearson(gen, nan_to_null(F.col("demand_mw"))).alias("corr_generation_demand"),
    )


def consumption_missing_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing values (NULL, or NaN for the measures) per column of the cleaned table."""
    return profiling.missing_counts(clean_consumption(spark, data_dir))


def fit_demand_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least-squares line of demand on net generation: slope, intercept, r2, n_rows."""
    return regression.fit_linear(clean_consumption(spark, data_dir), "demand_mw", "net_generation_mw")


def predict_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training rows of the demand regression, each scored with the fitted line."""
    clean = clean_consumption(spark, data_dir)
    fit = regression.fit_linear(clean, "demand_mw", "net_generation_mw")
    train = regression.training_rows(clean, "demand_mw", "net_generation_mw")
    return regression.predict_linear(train, fit, "net_generation_mw")


def impute_demand_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """All consumption rows with missing demand filled from the fitted line."""
    clean = clean_consumption(spark, data_dir)
    fit = regression.fit_linear(clean, "demand_mw", "net_generation_mw")
    return regression.impute_regression(
        clean, fit, "demand_mw", "net_generation_mw", "demand_mw_filled", "demand_mw_predicted"
    )


def consumption_by_authority_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings and mean known demand and generation per balancing authority and year.

    Authorities start reporting partway through the span and new ones keep joining, so
    regional growth mixes real growth with coverage changes; this report separates them.
    Means skip NULL and NaN (no imputation); ``first_date`` and ``last_date`` bound the
    authority's parsed reading dates within the year.
    """
    clean = clean_consumption(spark, data_dir)
    return clean.groupBy("balancing_authority", "year").agg(
        F.count(F.lit(1)).alias("readings"),
        F.count(nan_to_null(F.col("demand_mw"))).alias("demand_readings"),
        F.avg(nan_to_null(F.col("demand_mw"))).alias("avg_demand"),
        F.avg(nan_to_null(F.col("net_generation_mw"))).alias("avg_net_generation"),
        F.min("data_date").alias("first_date"),
        F.max("data_date").alias("last_date"),
    )


def hour_coverage(clean: DataFrame) -> DataFrame:
    """Per balancing authority and day from its first to its last reading: rows, distinct
    hours 1-24 reported, how many of these are missing, and whether hour 25 was reported.

    The feed numbers the hours of every day from 1 to 24, days of clock changes included,
    and adds an hour 25 now and then, so that one never stands in for a missing hour. Days
    without any reading have 24 missing hours. Rows without a date or hour do not count.
    Reported hours are gathered as the bits of one number, so each task sends one row a day.
    """
    bit = F.call_function("shiftleft", F.lit(1), F.col("hour_number"))
    days = (
        clean.filter(F.col("data_date").isNotNull() & F.col("hour_number").isNotNull())
        .groupBy("balancing_authority", "data_date")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.bit_or(F.when(F.col("hour_number").between(1, 24), bit).otherwise(0)).alias("_hours"),
            F.bool_or(F.col("hour_number") == 25).alias("hour_25"),
        )
    )
    calendar = days.groupBy("balancing_authority").agg(
        F.explode(F.sequence(F.min("data_date"), F.max("data_date"))).alias("data_date")
    )
    reported = F.coalesce(F.bit_count("_hours"), F.lit(0))
    return calendar.join(days, ["balancing_authority", "data_date"], "left").select(
        "balancing_authority",
        "data_date",
        F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"),
        reported.alias("hours_reported"),
        (24 - reported).alias("missing_hours"),
        F.coalesce("hour_25", F.lit(False)).alias("hour_25"),
    )


def grid_hour_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reported and missing hours of each balancing authority's days, to find partial days."""
    return hour_coverage(clean_consumption(spark, data_dir))


def grid_reject_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw grid readings quarantined because a key or value does not parse, with the reason."""
    return cleaning.grid_reject_report(read_table(spark, data_dir, "grid_hourly"))


# ------------------------------------------------------------------ reference SQL

def date_sql(col: str) -> str:
    """Reference SQL of the month/day/year date parse (commas removed first)."""
    text = f"replace({col}, ',', '')"
    return (
        f"CASE WHEN regexp_full_match({text}, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}') "
        f"THEN CAST(try_strptime({text}, '%m/%d/%Y') AS DATE) END"
    )


def clean_consumption_sql(source: str = "grid_hourly", keep: tuple[str, ...] = ()) -> str:
    """Reference SQL of the consumption cleaning over the raw rows of ``source``."""
    extra = "".join(f", {c}" for c in keep)
    return r"""
SELECT balancing_authority, data_date,
       CAST(year(data_date) AS INTEGER) AS year,
       strftime(data_date, '%m/%Y') AS month_year,
       hour_number, local_date, local_time,
       demand_forecast_mw, demand_mw, net_generation_mw, region,
       CASE WHEN demand_forecast_mw > demand_mw THEN 1 ELSE 0 END AS forecast_higher""" + extra + r"""
FROM (
  SELECT replace(balancing_authority, ',', '') AS balancing_authority,
         CASE WHEN regexp_full_match(replace(data_date, ',', ''), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
              THEN CAST(try_strptime(replace(data_date, ',', ''), '%m/%d/%Y') AS DATE) END AS data_date,
         hour_number,
         string_split(replace(local_time_end, ',', ''), ' ')[1] AS local_date,
         string_split(replace(local_time_end, ',', ''), ' ')[2] AS local_time,
         TRY_CAST(trim(replace(demand_forecast_mw, ',', '')) AS DOUBLE) AS demand_forecast_mw,
         TRY_CAST(trim(replace(demand_mw, ',', '')) AS DOUBLE) AS demand_mw,
         TRY_CAST(trim(replace(net_generation_mw, ',', '')) AS DOUBLE) AS net_generation_mw,
         replace(region, ',', '') AS region""" + extra + f"""
  FROM {source}
)
"""


CLEAN_CONSUMPTION_SQL = clean_consumption_sql()

IMPUTE_CONSUMPTION_SQL = f"""
WITH c AS ({CLEAN_CONSUMPTION_SQL}),
m AS (
  SELECT avg(CASE WHEN NOT isnan(demand_forecast_mw) THEN demand_forecast_mw END) AS f,
         avg(CASE WHEN NOT isnan(demand_mw) THEN demand_mw END) AS d,
         avg(CASE WHEN NOT isnan(net_generation_mw) THEN net_generation_mw END) AS g
  FROM c
)
SELECT c.*,
       coalesce(CASE WHEN NOT isnan(demand_forecast_mw) THEN demand_forecast_mw END, m.f) AS demand_forecast_mw_imputed,
       coalesce(CASE WHEN NOT isnan(demand_mw) THEN demand_mw END, m.d) AS demand_mw_imputed,
       coalesce(CASE WHEN NOT isnan(net_generation_mw) THEN net_generation_mw END, m.g) AS net_generation_mw_imputed
FROM c CROSS JOIN m
"""


def _regional_means_sql(period: str) -> str:
    return f"""
SELECT region, {period},
       avg(demand_forecast_mw_imputed) AS avg_demand_forecast,
       avg(demand_mw_imputed) AS avg_demand,
       avg(net_generation_mw_imputed) AS avg_net_generation
FROM ({IMPUTE_CONSUMPTION_SQL})
GROUP BY region, {period}
"""


CONSUMPTION_BY_YEAR_SQL = _regional_means_sql("year")
CONSUMPTION_BY_MONTH_SQL = _regional_means_sql("month_year")
CONSUMPTION_BY_HOUR_SQL = _regional_means_sql("hour_number")

CONSUMPTION_YEARLY_GROWTH_SQL = f"""
WITH y AS (SELECT * FROM ({CONSUMPTION_BY_YEAR_SQL}) WHERE region IS NOT NULL AND year IS NOT NULL),
l AS (
  SELECT *, lag(avg_demand) OVER (PARTITION BY region ORDER BY year) AS p_d,
            lag(avg_net_generation) OVER (PARTITION BY region ORDER BY year) AS p_g
  FROM y
)
SELECT region, year, avg_demand_forecast, avg_demand, avg_net_generation,
       coalesce((avg_demand - p_d) / NULLIF(p_d, 0) * 100, 0) AS demand_growth,
       coalesce((avg_net_generation - p_g) / NULLIF(p_g, 0) * 100, 0) AS net_growth
FROM l
"""

FORECAST_OVERSHOOT_SHARE_SQL = f"""
SELECT region, year, CAST(count(*) AS BIGINT) AS hours,
       CAST(sum(forecast_higher) AS BIGINT) AS forecast_higher_hours,
       100.0 * sum(forecast_higher) / count(*) AS overshoot_pct
FROM ({CLEAN_CONSUMPTION_SQL})
GROUP BY region, year
"""

GENERATION_CORRELATIONS_SQL = f"""
WITH c AS (
  SELECT CASE WHEN NOT isnan(demand_forecast_mw) THEN demand_forecast_mw END AS f,
         CASE WHEN NOT isnan(demand_mw) THEN demand_mw END AS d,
         CASE WHEN NOT isnan(net_generation_mw) THEN net_generation_mw END AS g
  FROM ({CLEAN_CONSUMPTION_SQL})
),
r AS (SELECT corr(g, f) AS a, corr(g, d) AS b FROM c)
SELECT CASE WHEN isnan(a) THEN NULL ELSE a END AS corr_generation_forecast,
       CASE WHEN isnan(b) THEN NULL ELSE b END AS corr_generation_demand
FROM r
"""

_DOUBLE_COLUMNS = set(schemas.GRID_MEASURES)
CONSUMPTION_MISSING_COUNTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS \"column\", CAST(count_if({c} IS NULL"
    + (f" OR isnan({c})" if c in _DOUBLE_COLUMNS else "")
    + f") AS BIGINT) AS missing FROM ({CLEAN_CONSUMPTION_SQL})"
    for c in schemas.CONSUMPTION_COLUMNS
)

REGION_YEAR_DEMAND_SQL = f"""
SELECT region, year, CAST(count(*) AS BIGINT) AS readings,
       avg(CASE WHEN NOT isnan(demand_mw) THEN demand_mw END) AS avg_demand
FROM ({CLEAN_CONSUMPTION_SQL})
GROUP BY region, year
"""

CONSUMPTION_BY_AUTHORITY_YEAR_SQL = f"""
SELECT balancing_authority, year, CAST(count(*) AS BIGINT) AS readings,
       CAST(count(CASE WHEN NOT isnan(demand_mw) THEN demand_mw END) AS BIGINT) AS demand_readings,
       avg(CASE WHEN NOT isnan(demand_mw) THEN demand_mw END) AS avg_demand,
       avg(CASE WHEN NOT isnan(net_generation_mw) THEN net_generation_mw END) AS avg_net_generation,
       min(data_date) AS first_date, max(data_date) AS last_date
FROM ({CLEAN_CONSUMPTION_SQL})
GROUP BY balancing_authority, year
"""

GRID_HOUR_COVERAGE_SQL = f"""
WITH c AS (SELECT * FROM ({CLEAN_CONSUMPTION_SQL}) WHERE data_date IS NOT NULL AND hour_number IS NOT NULL),
days AS (
  SELECT balancing_authority,
         CAST(unnest(generate_series(min(data_date), max(data_date), INTERVAL 1 DAY)) AS DATE) AS data_date
  FROM c GROUP BY balancing_authority
)
SELECT d.balancing_authority, d.data_date, CAST(count(c.hour_number) AS BIGINT) AS rows,
       CAST(count(DISTINCT CASE WHEN hour_number BETWEEN 1 AND 24 THEN hour_number END) AS INTEGER) AS hours_reported,
       CAST(24 - count(DISTINCT CASE WHEN hour_number BETWEEN 1 AND 24 THEN hour_number END) AS INTEGER) AS missing_hours,
       coalesce(bool_or(c.hour_number = 25), false) AS hour_25
FROM days d LEFT JOIN c ON c.balancing_authority = d.balancing_authority AND c.data_date = d.data_date
GROUP BY d.balancing_authority, d.data_date
"""

_TRAINING_ROWS_SQL = f"""
SELECT * FROM ({CLEAN_CONSUMPTION_SQL})
WHERE demand_mw IS NOT NULL AND NOT isnan(demand_mw)
  AND net_generation_mw IS NOT NULL AND NOT isnan(net_generation_mw)
"""

FIT_DEMAND_REGRESSION_SQL = f"""
WITH f AS (
  SELECT regr_slope(demand_mw, net_generation_mw) AS slope,
         regr_intercept(demand_mw, net_generation_mw) AS intercept,
         regr_r2(demand_mw, net_generation_mw) AS r2,
         CAST(count(*) AS BIGINT) AS n_rows,
         var_pop(net_generation_mw) AS vx
  FROM ({_TRAINING_ROWS_SQL})
)
SELECT CASE WHEN n_rows >= 2 AND vx > 0 THEN slope END AS slope,
       CASE WHEN n_rows >= 2 AND vx > 0 THEN intercept END AS intercept,
       CASE WHEN n_rows >= 2 AND vx > 0 THEN r2 END AS r2,
       n_rows
FROM f
"""

PREDICT_DEMAND_SQL = f"""
SELECT t.*, fit.intercept + fit.slope * t.net_generation_mw AS prediction
FROM ({_TRAINING_ROWS_SQL}) t CROSS JOIN ({FIT_DEMAND_REGRESSION_SQL}) fit
"""

IMPUTE_DEMAND_REGRESSION_SQL = f"""
SELECT c.*,
       CASE WHEN c.demand_mw IS NULL OR isnan(c.demand_mw)
            THEN fit.intercept + fit.slope * (CASE WHEN NOT isnan(c.net_generation_mw) THEN c.net_generation_mw END)
            ELSE c.demand_mw END AS demand_mw_filled,
       (c.demand_mw IS NULL OR isnan(c.demand_mw)) AS demand_mw_predicted
FROM ({CLEAN_CONSUMPTION_SQL}) c CROSS JOIN ({FIT_DEMAND_REGRESSION_SQL}) fit
"""


def _bad_measure_sql(c: str) -> str:
    cleaned = f"trim(replace({c}, ',', ''))"
    return f"(length({cleaned}) > 0 AND TRY_CAST({cleaned} AS DOUBLE) IS NULL)"


GRID_REJECT_REPORT_SQL = f"""
SELECT *, 'missing_key' AS reason FROM grid_hourly
WHERE balancing_authority IS NULL OR data_date IS NULL OR hour_number IS NULL
UNION ALL
SELECT *, 'bad_date' AS reason FROM grid_hourly
WHERE data_date IS NOT NULL
  AND NOT coalesce(regexp_full_match(replace(data_date, ',', ''), '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}')
                   AND try_strptime(replace(data_date, ',', ''), '%m/%d/%Y') IS NOT NULL, false)
UNION ALL
SELECT *, 'bad_measure' AS reason FROM grid_hourly
WHERE {_bad_measure_sql('demand_forecast_mw')} OR {_bad_measure_sql('demand_mw')}
   OR {_bad_measure_sql('net_generation_mw')}
"""
