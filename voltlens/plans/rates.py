"""Utility rate jobs: ingestion, cleaning, rejects, regional averages, growth and
profiles.

Data flow::

    utility_rates -> ingest (typed, headers out) -> mean-impute / missing counts
    utility_rates -> clean (complete rows, exact region) -> mean by region and year
                  -> national and regional means of means, growth, describe, ranking

Rows are reduced to (region, year) before anything else touches them, so every later
step works on at most regions x years rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from voltlens import schemas
from voltlens.operators import cleaning, impute, profiling, trends
from voltlens.sources.tables import read_table

RATE_AVERAGES = ["avg_comm_rate", "avg_ind_rate", "avg_res_rate", "avg_rate"]


def ingest_rate_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed rate table: yearly files in one table, header lines read as data removed."""
    return cleaning.ingest_rate_files(read_table(spark, data_dir, "utility_rates"))


def clean_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complete, region-mapped rate rows with blended rate and high-rate flag."""
    return cleaning.clean_rates(
        read_table(spark, data_dir, "utility_rates"), read_table(spark, data_dir, "state_regions")
    )


def rates_reject_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rate rows that cleaning drops, with the first reason that applies."""
    return cleaning.rates_reject_report(
        read_table(spark, data_dir, "utility_rates"), read_table(spark, data_dir, "state_regions")
    )


def rate_means_by_region_year(clean: DataFrame) -> DataFrame:
    """Mean rates and the high-residential-rate count per (region, year) of cleaned rows."""
    return clean.groupBy("region", "year").agg(
        F.avg("comm_rate").alias("avg_comm_rate"),
        F.avg("ind_rate").alias("avg_ind_rate"),
        F.avg("res_rate").alias("avg_res_rate"),
        F.avg("avg_rate").alias("avg_rate"),
        F.sum("above_avg_res_rate").cast("bigint").alias("above_avg_res_count"),
    )


def rates_by_region_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean rates and count of high residential rates per region and year."""
    return rate_means_by_region_year(clean_rates(spark, data_dir))


def mean_of_means(yearly: DataFrame, key: str) -> DataFrame:
    """Unweighted means of the region-year averages per ``key`` ('year' or 'region')."""
    return yearly.groupBy(key).agg(*[F.avg(c).alias(c) for c in RATE_AVERAGES]).orderBy(key)


def rank_high_rates(yearly: DataFrame) -> DataFrame:
    """Regions by their number of high residential rates, most first."""
    totals = yearly.groupBy("region").agg(
        F.sum("above_avg_res_count").cast("bigint").alias("high_rate_rows")
    )
    return totals.orderBy(F.desc_nulls_last("high_rate_rows"), F.asc("region"))


def rates_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """National yearly averages: unweighted means of the regional averages."""
    return mean_of_means(rates_by_region_year(spark, data_dir), "year")


def rates_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regional averages across years: unweighted means of the yearly averages."""
    return mean_of_means(rates_by_region_year(spark, data_dir), "region")


def high_rate_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regions ranked by rate rows with a residential rate above 0.12."""
    return rank_high_rates(rates_by_region_year(spark, data_dir))


def yearly_growth(yearly: DataFrame) -> DataFrame:
    """Region-year averages with the growth of each, by region and year."""
    return trends.add_growth(
        yearly,
        {
            "comm_growth": "avg_comm_rate",
            "ind_growth": "avg_ind_rate",
            "res_growth": "avg_res_rate",
            "avg_rate_growth": "avg_rate",
        },
        keys=["region"],
        order="year",
    ).orderBy("region", "year")


def rate_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regional rate averages with year-over-year growth of each."""
    return yearly_growth(rates_by_region_year(spark, data_dir))


def rate_average_describe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, deviation, min and max of the four region-year rate averages."""
    return profiling.describe_columns(rates_by_region_year(spark, data_dir), RATE_AVERAGES)


def impute_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed rate rows with each rate filled by its global mean (``*_imputed``)."""
    return impute.impute_mean(ingest_rate_files(spark, data_dir), schemas.RATE_COLUMNS)


def rates_missing_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing values (NULL, or NaN for rates) per column of the typed rate table."""
    return profiling.missing_counts(ingest_rate_files(spark, data_dir))


def name_variants(raw: DataFrame) -> DataFrame:
    """Utilities spelled more than one way in a year: one row per spelling, its rows, and one
    clean name per utility.

    The clean name is the utility's most frequent name over all years once spaces, tabs and
    line breaks around it are gone, the smallest on ties. Rows shrink to distinct spellings
    before anything is compared.
    """
    spellings = (
        raw.filter(F.col("eiaid").isNotNull() & F.col("utility_name").isNotNull())
        .groupBy("eiaid", F.col("rate_year").alias("year"), "utility_name")
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    clean = (
        spellings.groupBy("eiaid", F.btrim("utility_name", F.lit(" \t\r\n")).alias("clean_name"))
        .agg(F.sum("rows").alias("_rows"))
        .groupBy("eiaid")
        .agg(F.min_by("clean_name", F.struct(-F.col("_rows"), "clean_name")).alias("clean_name"))
    )
    in_year = F.count(F.lit(1)).over(Window.partitionBy("eiaid", "year"))
    several = spellings.withColumn("_spellings", in_year).filter(F.col("_spellings") > 1).drop("_spellings")
    return several.join(clean, "eiaid")


def utility_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Utility names to clean before grouping rates by utility."""
    return name_variants(read_table(spark, data_dir, "utility_rates"))


# ------------------------------------------------------------------ reference SQL

UTILITY_NAME_VARIANTS_SQL = """
WITH r AS (SELECT * FROM utility_rates WHERE eiaid IS NOT NULL AND utility_name IS NOT NULL),
n AS (SELECT eiaid, trim(utility_name, concat(' ', chr(9), chr(10), chr(13))) AS clean_name FROM r),
c AS (
  SELECT eiaid, clean_name FROM n GROUP BY eiaid, clean_name
  QUALIFY row_number() OVER (PARTITION BY eiaid ORDER BY count(*) DESC, clean_name) = 1
),
s AS (
  SELECT eiaid, rate_year AS year, utility_name, CAST(count(*) AS BIGINT) AS rows
  FROM r GROUP BY eiaid, rate_year, utility_name
  QUALIFY count(*) OVER (PARTITION BY eiaid, rate_year) > 1
)
SELECT s.eiaid, year, utility_name, rows, clean_name FROM s JOIN c ON c.eiaid = s.eiaid
"""

INGEST_RATE_FILES_SQL = """
SELECT zip, eiaid, utility_name, state, service_type, ownership,
       TRY_CAST(trim(comm_rate) AS DOUBLE) AS comm_rate,
       TRY_CAST(trim(ind_rate) AS DOUBLE) AS ind_rate,
       TRY_CAST(trim(res_rate) AS DOUBLE) AS res_rate,
       rate_year AS year, source_file
FROM utility_rates
WHERE zip <> 'zip'
"""

_TYPED_RATES_SQL = """
SELECT r.*, TRY_CAST(trim(comm_rate) AS DOUBLE) AS c,
       TRY_CAST(trim(ind_rate) AS DOUBLE) AS i,
       TRY_CAST(trim(res_rate) AS DOUBLE) AS rr
FROM utility_rates r
"""

_COMPLETE_SQL = """
(zip IS NOT NULL AND eiaid IS NOT NULL AND utility_name IS NOT NULL AND state IS NOT NULL
 AND rate_year IS NOT NULL AND c IS NOT NULL AND NOT isnan(c) AND i IS NOT NULL AND NOT isnan(i)
 AND rr IS NOT NULL AND NOT isnan(rr))
"""

CLEAN_RATES_SQL = f"""
SELECT t.zip, t.eiaid, t.utility_name, t.state, t.c AS comm_rate, t.i AS ind_rate, t.rr AS res_rate,
       t.rate_year AS year, (t.c + t.i + t.rr) / 3 AS avg_rate,
       CASE WHEN t.rr > 0.12 THEN 1 ELSE 0 END AS above_avg_res_rate, s.region
FROM ({_TYPED_RATES_SQL}) t JOIN state_regions s ON t.state = s.state_code
WHERE {_COMPLETE_SQL}
"""

RATES_REJECT_REPORT_SQL = f"""
SELECT zip, eiaid, utility_name, state, service_type, ownership, comm_rate, ind_rate, res_rate,
       rate_year, source_file, reason
FROM (
  SELECT t.*, CASE WHEN t.zip = 'zip' THEN 'header'
                   WHEN NOT coalesce({_COMPLETE_SQL}, false) THEN 'missing_field'
                   WHEN s.region IS NULL THEN 'unmapped_state' END AS reason
  FROM ({_TYPED_RATES_SQL}) t LEFT JOIN state_regions s ON t.state = s.state_code
)
WHERE reason IS NOT NULL
"""

RATES_BY_REGION_YEAR_SQL = f"""
SELECT region, year, avg(comm_rate) AS avg_comm_rate, avg(ind_rate) AS avg_ind_rate,
       avg(res_rate) AS avg_res_rate, avg(avg_rate) AS avg_rate,
       CAST(sum(above_avg_res_rate) AS BIGINT) AS above_avg_res_count
FROM ({CLEAN_RATES_SQL})
GROUP BY region, year
"""

RATES_BY_YEAR_SQL = f"""
SELECT year, avg(avg_comm_rate) AS avg_comm_rate, avg(avg_ind_rate) AS avg_ind_rate,
       avg(avg_res_rate) AS avg_res_rate, avg(avg_rate) AS avg_rate
FROM ({RATES_BY_REGION_YEAR_SQL}) GROUP BY year
"""

RATES_BY_REGION_SQL = f"""
SELECT region, avg(avg_comm_rate) AS avg_comm_rate, avg(avg_ind_rate) AS avg_ind_rate,
       avg(avg_res_rate) AS avg_res_rate, avg(avg_rate) AS avg_rate
FROM ({RATES_BY_REGION_YEAR_SQL}) GROUP BY region
"""

HIGH_RATE_REGIONS_SQL = f"""
SELECT region, CAST(sum(above_avg_res_count) AS BIGINT) AS high_rate_rows
FROM ({RATES_BY_REGION_YEAR_SQL}) GROUP BY region
"""


def _growth_sql(col: str, out: str) -> str:
    prev = f"lag({col}) OVER (PARTITION BY region ORDER BY year)"
    return f"coalesce(({col} - {prev}) / NULLIF({prev}, 0) * 100, 0) AS {out}"


RATE_GROWTH_SQL = f"""
SELECT *, {_growth_sql('avg_comm_rate', 'comm_growth')}, {_growth_sql('avg_ind_rate', 'ind_growth')},
       {_growth_sql('avg_res_rate', 'res_growth')}, {_growth_sql('avg_rate', 'avg_rate_growth')}
FROM ({RATES_BY_REGION_YEAR_SQL})
"""

RATE_AVERAGE_DESCRIBE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS \"column\", CAST(count({c}) AS BIGINT) AS count, avg({c}) AS mean, "
    f"stddev_samp({c}) AS stddev, min({c}) AS min, max({c}) AS max FROM ({RATES_BY_REGION_YEAR_SQL})"
    for c in RATE_AVERAGES
)

IMPUTE_RATES_SQL = f"""
WITH t AS ({INGEST_RATE_FILES_SQL}),
m AS (
  SELECT avg(CASE WHEN NOT isnan(comm_rate) THEN comm_rate END) AS c,
         avg(CASE WHEN NOT isnan(ind_rate) THEN ind_rate END) AS i,
         avg(CASE WHEN NOT isnan(res_rate) THEN res_rate END) AS r
  FROM t
)
SELECT t.*,
       coalesce(CASE WHEN NOT isnan(comm_rate) THEN comm_rate END, m.c) AS comm_rate_imputed,
       coalesce(CASE WHEN NOT isnan(ind_rate) THEN ind_rate END, m.i) AS ind_rate_imputed,
       coalesce(CASE WHEN NOT isnan(res_rate) THEN res_rate END, m.r) AS res_rate_imputed
FROM t CROSS JOIN m
"""

RATES_MISSING_COUNTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS \"column\", CAST(count_if({c} IS NULL"
    + (f" OR isnan({c})" if c in schemas.RATE_COLUMNS else "")
    + f") AS BIGINT) AS missing FROM ({INGEST_RATE_FILES_SQL})"
    for c in schemas.RATE_FILE_COLUMNS
)
