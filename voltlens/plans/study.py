"""The combined study: a region-by-year panel of grid demand, electricity price and EV
adoption, its rankings, the regional summary and the three headline correlations; plus
cross-table inventories (shapes, schemas, unmapped states).

Data flow::

    consumption_by_year --+
    rates_by_region_year -+-> inner join on (region, year) -> panel -> top-10 lists
    ev_adoption_report ---+                                   |
                                         mean per region <----+-> three correlations

Each input is reduced to (region, year) before the joins, so the joins see a few hundred
rows whatever the raw volume; adaptive execution broadcasts them from their measured
sizes instead of shuffling.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltlens import schemas
from voltlens.functions.regions import region_lookup
from voltlens.functions.stats import pearson
from voltlens.operators import profiling, ranking
from voltlens.plans import consumption, ev, rates
from voltlens.plans.consumption import CONSUMPTION_BY_YEAR_SQL
from voltlens.plans.ev import EV_ADOPTION_REPORT_SQL
from voltlens.plans.rates import RATES_BY_REGION_YEAR_SQL
from voltlens.sources.tables import read_stored_table, read_table

INPUT_TABLES = ["grid_hourly", "utility_rates", "ev_registrations", "state_regions"]
PANEL_COLUMNS = ["region", "year", "avg_demand", "avg_net_generation", "avg_rate", "ev_adoption_count"]


def _yearly_inputs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    demand = consumption.regional_imputed_means(consumption.clean_consumption(spark, data_dir), "year")
    price = rates.rate_means_by_region_year(rates.clean_rates(spark, data_dir))
    adoption = ev.adoption_counts(ev.clean_ev(spark, data_dir))
    return demand, price, adoption


def join_panel(demand: DataFrame, price: DataFrame, adoption: DataFrame) -> DataFrame:
    """Inner join of the three yearly tables on exact (region, year).

    A key that is NULL, or absent from any input, does not reach the panel.
    """
    keys = ["region", "year"]
    d = demand.select(*keys, "avg_demand", "avg_net_generation").filter(
        F.col("region").isNotNull() & F.col("year").isNotNull()
    )
    p = price.select(*keys, "avg_rate")
    a = adoption.select(*keys, "ev_adoption_count")
    return d.join(p, keys, "inner").join(a, keys, "inner").select(*PANEL_COLUMNS)


def build_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Region-year panel of mean demand and generation, blended rate and EV transactions."""
    return join_panel(*_yearly_inputs(spark, data_dir))


def summarise_regions(panel: DataFrame) -> DataFrame:
    """Unweighted means over each region's panel years, dearest region first."""
    return (
        panel.groupBy("region")
        .agg(
            F.avg("avg_demand").alias("avg_demand"),
            F.avg("avg_rate").alias("avg_price"),
            F.avg("ev_adoption_count").alias("avg_ev_adoption"),
        )
        .orderBy(F.desc_nulls_last("avg_price"), F.asc("region"))
    )


def region_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average demand, price and EV adoption per region across panel years."""
    return summarise_regions(build_panel(spark, data_dir))


def correlate_regions(summary: DataFrame) -> DataFrame:
    """Correlations of demand, price and EV adoption across the regions of a summary."""
    return summary.agg(
        pearson("avg_demand", "avg_price").alias("corr_demand_price"),
        pearson("avg_demand", "avg_ev_adoption").alias("corr_demand_ev"),
        pearson("avg_price", "avg_ev_adoption").alias("corr_price_ev"),
    )


def energy_ev_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """From the raw inputs, the regional correlations of demand, price and EV adoption."""
    return correlate_regions(region_summary(spark, data_dir))


def top_demand_region_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten panel region-years with the highest mean demand."""
    return ranking.top_k(build_panel(spark, data_dir), "avg_demand", ["region", "year"], 10)


def top_price_region_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten panel region-years with the highest blended rate."""
    return ranking.top_k(build_panel(spark, data_dir), "avg_rate", ["region", "year"], 10)


def top_ev_region_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten panel region-years with the most EV transactions."""
    return ranking.top_k(build_panel(spark, data_dir), "ev_adoption_count", ["region", "year"], 10)


def key_coverage(demand: DataFrame, price: DataFrame, adoption: DataFrame) -> DataFrame:
    """Per non-NULL (region, year) in any input: which inputs hold it, and whether all do.

    Built as a union of key sets and one grouping, which avoids chained outer joins.
    """

    def tagged(df: DataFrame, c: bool, r: bool, e: bool) -> DataFrame:
        return df.select(
            "region",
            "year",
            F.lit(c).alias("c"),
            F.lit(r).alias("r"),
            F.lit(e).alias("e"),
        ).filter(F.col("region").isNotNull() & F.col("year").isNotNull())

    keys = (
        tagged(demand, True, False, False)
        .unionByName(tagged(price, False, True, False))
        .unionByName(tagged(adoption, False, False, True))
    )
    return (
        keys.groupBy("region", "year")
        .agg(
            F.bool_or("c").alias("in_consumption"),
            F.bool_or("r").alias("in_rates"),
            F.bool_or("e").alias("in_ev"),
        )
        .withColumn("in_panel", F.col("in_consumption") & F.col("in_rates") & F.col("in_ev"))
    )


def panel_key_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every region-year, which yearly inputs have it and whether it reaches the panel."""
    return key_coverage(*_yearly_inputs(spark, data_dir))


def unmapped_states(df: DataFrame, state_regions: DataFrame, table_name: str) -> DataFrame:
    """Rows per state value that matches no state code exactly (NULL included).

    States are counted first, so only one row per distinct state meets the dimension.
    """
    counts = df.groupBy("state").agg(F.count(F.lit(1)).alias("rows"))
    lookup = region_lookup(state_regions)
    unmatched = counts.join(lookup, F.col("state") == F.col("_lookup_state"), "left_anti")
    return unmatched.select(F.lit(table_name).alias("table_name"), "state", "rows")


def unmapped_state_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rate and EV rows whose state has no region, per table and state text."""
    dim = read_table(spark, data_dir, "state_regions")
    return unmapped_states(read_table(spark, data_dir, "utility_rates"), dim, "utility_rates").unionByName(
        unmapped_states(read_table(spark, data_dir, "ev_registrations"), dim, "ev_registrations")
    )


def table_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row and column counts of each raw input table."""
    return profiling.table_shape({t: read_stored_table(spark, data_dir, t) for t in INPUT_TABLES})


def schema_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Column names, positions, types and populated counts of each raw input table."""
    return profiling.schema_profile(spark, {t: read_stored_table(spark, data_dir, t) for t in INPUT_TABLES})


# ------------------------------------------------------------------ reference SQL

BUILD_PANEL_SQL = f"""
SELECT d.region, d.year, d.avg_demand, d.avg_net_generation, p.avg_rate, a.ev_adoption_count
FROM ({CONSUMPTION_BY_YEAR_SQL}) d
JOIN ({RATES_BY_REGION_YEAR_SQL}) p ON d.region = p.region AND d.year = p.year
JOIN ({EV_ADOPTION_REPORT_SQL}) a ON d.region = a.region AND d.year = a.year
"""

REGION_SUMMARY_SQL = f"""
SELECT region, avg(avg_demand) AS avg_demand, avg(avg_rate) AS avg_price,
       avg(ev_adoption_count) AS avg_ev_adoption
FROM ({BUILD_PANEL_SQL}) GROUP BY region
"""


def _nan_null(expr: str) -> str:
    return f"CASE WHEN isnan({expr}) THEN NULL ELSE {expr} END"


ENERGY_EV_STUDY_SQL = f"""
SELECT {_nan_null('corr(avg_demand, avg_price)')} AS corr_demand_price,
       {_nan_null('corr(avg_demand, avg_ev_adoption)')} AS corr_demand_ev,
       {_nan_null('corr(avg_price, avg_ev_adoption)')} AS corr_price_ev
FROM ({REGION_SUMMARY_SQL})
"""


def _top_sql(measure: str) -> str:
    return f"""
SELECT * FROM ({BUILD_PANEL_SQL})
ORDER BY {measure} DESC NULLS LAST, region ASC, year ASC
LIMIT 10
"""


TOP_DEMAND_REGION_YEARS_SQL = _top_sql("avg_demand")
TOP_PRICE_REGION_YEARS_SQL = _top_sql("avg_rate")
TOP_EV_REGION_YEARS_SQL = _top_sql("ev_adoption_count")

PANEL_KEY_COVERAGE_SQL = f"""
WITH d AS (SELECT region, year FROM ({CONSUMPTION_BY_YEAR_SQL}) WHERE region IS NOT NULL AND year IS NOT NULL),
p AS (SELECT region, year FROM ({RATES_BY_REGION_YEAR_SQL}) WHERE region IS NOT NULL AND year IS NOT NULL),
a AS (SELECT region, year FROM ({EV_ADOPTION_REPORT_SQL}) WHERE region IS NOT NULL AND year IS NOT NULL),
k AS (SELECT * FROM d UNION SELECT * FROM p UNION SELECT * FROM a)
SELECT k.region, k.year,
       EXISTS (SELECT 1 FROM d WHERE d.region = k.region AND d.year = k.year) AS in_consumption,
       EXISTS (SELECT 1 FROM p WHERE p.region = k.region AND p.year = k.year) AS in_rates,
       EXISTS (SELECT 1 FROM a WHERE a.region = k.region AND a.year = k.year) AS in_ev,
       (EXISTS (SELECT 1 FROM d WHERE d.region = k.region AND d.year = k.year)
        AND EXISTS (SELECT 1 FROM p WHERE p.region = k.region AND p.year = k.year)
        AND EXISTS (SELECT 1 FROM a WHERE a.region = k.region AND a.year = k.year)) AS in_panel
FROM k
"""

UNMAPPED_STATE_REPORT_SQL = """
SELECT 'utility_rates' AS table_name, state, CAST(count(*) AS BIGINT) AS rows
FROM utility_rates WHERE state IS NULL OR state NOT IN (SELECT state_code FROM state_regions)
GROUP BY state
UNION ALL
SELECT 'ev_registrations' AS table_name, state, CAST(count(*) AS BIGINT) AS rows
FROM ev_registrations WHERE state IS NULL OR state NOT IN (SELECT state_code FROM state_regions)
GROUP BY state
"""

TABLE_SHAPE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, CAST(count(*) AS BIGINT) AS row_count, "
    f"CAST((SELECT count(*) FROM (DESCRIBE {t})) AS INTEGER) AS column_count FROM {t}"
    for t in INPUT_TABLES
)


# DuckDB's type names and the Spark simple type names they correspond to.
_SPARK_TYPE_OF_DUCKDB = {
    "VARCHAR": "string",
    "INTEGER": "int",
    "BIGINT": "bigint",
    "DOUBLE": "double",
    "DATE": "date",
    "TIMESTAMP": "timestamp_ntz",
}
_TYPE_CASE = "CASE column_type " + " ".join(
    f"WHEN '{d}' THEN '{s}'" for d, s in _SPARK_TYPE_OF_DUCKDB.items()
) + " ELSE lower(column_type) END"

SCHEMA_PROFILE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{f.name}' AS column_name, "
    f"(SELECT CAST(p AS INTEGER) FROM (SELECT column_name AS c, row_number() OVER () AS p "
    f"FROM (DESCRIBE {t})) WHERE c = '{f.name}') AS position, "
    f"(SELECT {_TYPE_CASE} FROM (DESCRIBE {t}) WHERE column_name = '{f.name}') AS data_type, "
    f"CAST(count({f.name}) AS BIGINT) AS populated FROM {t}"
    for t in INPUT_TABLES
    for f in schemas.RAW_TABLES[t].fields
)
