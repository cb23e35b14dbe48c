"""The whole study in one batch: every table and report, each under its own name.

A feed is cleaned once; reports start from the stored clean table, and whatever builds on a
report from that report.
"""

from __future__ import annotations

from functools import reduce
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltlens import schemas
from voltlens.operators import cleaning, impute, ranking
from voltlens.plans import consumption, ev, rates, study
from voltlens.sources.sinks import checkpoint_root, write_report, write_table
from voltlens.sources.tables import read_table


def publish(spark: SparkSession, inputs: dict[str, DataFrame], out: str) -> DataFrame:
    """Write all outputs as Parquet under ``out``; returns each output's name and row count.

    ``inputs`` holds the four raw tables by name. A later run replaces the outputs.
    """
    stored: dict[str, DataFrame] = {}

    def table(name: str, rows: DataFrame) -> DataFrame:
        write_table(rows, f"{out}/{name}")
        stored[name] = spark.read.schema(rows.schema).parquet(f"{out}/{name}")
        return stored[name]

    def report(name: str, rows: DataFrame) -> DataFrame:
        write_report(rows, f"{out}/{name}", fmt="parquet")
        stored[name] = spark.read.schema(rows.schema).parquet(f"{out}/{name}")
        return stored[name]

    raw_grid, raw_rates, dim = inputs["grid_hourly"], inputs["utility_rates"], inputs["state_regions"]

    grid = table("clean_consumption", cleaning.clean_consumption(raw_grid))
    table("grid_reject_report", cleaning.grid_reject_report(raw_grid))
    table("impute_consumption", impute.impute_mean(grid, schemas.GRID_MEASURES))
    report("consumption_by_month", consumption.monthly_means(grid))
    report("consumption_by_hour", consumption.hourly_means(grid))
    report("consumption_yearly_growth", consumption.yearly_growth(grid))

    rate_rows = table("clean_rates", cleaning.clean_rates(raw_rates, dim))
    table("rates_reject_report", cleaning.rates_reject_report(raw_rates, dim))
    table("impute_rates", impute.impute_mean(cleaning.ingest_rate_files(raw_rates), schemas.RATE_COLUMNS))
    price = report("rates_by_region_year", rates.rate_means_by_region_year(rate_rows))
    report("rates_by_year", rates.mean_of_means(price, "year"))
    report("rates_by_region", rates.mean_of_means(price, "region"))
    report("high_rate_regions", rates.rank_high_rates(price))
    report("rate_growth", rates.yearly_growth(price))

    transactions = table("clean_ev", cleaning.clean_ev(inputs["ev_registrations"], dim))
    adoption = report("ev_adoption_report", ev.adoption_counts(transactions).orderBy("region", "year"))
    table("ev_odometer_study", ev.flag_high_odometer(transactions))

    demand = consumption.regional_imputed_means(grid, "year")
    panel = report("build_panel", study.join_panel(demand, price, adoption))
    summary = report("region_summary", study.summarise_regions(panel))
    for name, measure in {
        "top_demand_region_years": "avg_demand",
        "top_price_region_years": "avg_rate",
        "top_ev_region_years": "ev_adoption_count",
    }.items():
        report(name, ranking.top_k(panel, measure, ["region", "year"], 10))
    report("energy_ev_study", study.correlate_regions(summary))

    counts = [rows.agg(F.lit(name).alias("output"), F.count(F.lit(1)).alias("rows")) for name, rows in stored.items()]
    return reduce(DataFrame.unionByName, counts)


def publish_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the study of the tables under ``data_dir``, and list what was written.

    Outputs go to the cluster's checkpoint folder, one place for each ``data_dir``.
    """
    inputs = {name: read_table(spark, data_dir, name) for name in study.INPUT_TABLES}
    return publish(spark, inputs, f"{checkpoint_root(spark)}/voltlens/publish_study/{quote(data_dir, safe='')}")
