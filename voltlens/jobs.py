"""Batch jobs that write their tables and reports.

Each job cleans its raw feed once, writes the cleaned table, and reads that table back
for every report, so the cleaning is never recomputed and later stages start from
Parquet rather than from a long lineage. Detail tables are written in parallel
(partitioned by year where it helps pruning); only key-bounded reports are written as a
single CSV file.

Run from the command line::

    python -m voltlens.jobs consumption --data /path/to/raw --out /path/to/output
    python -m voltlens.jobs study --data /path/to/raw --out /path/to/output --panel-copy /other/place
    python -m voltlens.jobs all --grid-csv h1.csv --grid-csv h2.csv --rates-csv rates_2019.csv \
        --ev-csv ev.csv --state-regions state_regions.csv --out /path/to/output
    python -m voltlens.jobs publish --data /path/to/raw --out /path/to/output
    python -m voltlens.jobs forecast --data /path/to/raw --out /path/to/output
    python -m voltlens.jobs merge-grid --grid-csv h1.csv --delivery 2019_h1 --out /path/to/lasting/table
    python -m voltlens.jobs refresh-panel --data /path/to/delivery --out /path/to/lasting/panel
    python -m voltlens.jobs history --data /path/to/raw --out /path/to/output
    python -m voltlens.jobs import-csv --csv any.csv --csv more.csv --out /path/to/table
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltlens import schemas
from voltlens.functions.parsing import nan_to_null
from voltlens.functions.stats import pearson
from voltlens.operators import cleaning, impute, profiling, ranking, regression, upsert
from voltlens.plans import (
    consumption,
    deliveries,
    ev,
    filling,
    forecast,
    history,
    level_shifts,
    load,
    publishing,
    rates,
    refresh,
    screening,
    study,
)
from voltlens.sources import delivered, untyped
from voltlens.sources.sinks import write_many, write_report, write_table
from voltlens.sources.tables import read_table


def _reread(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


def run_consumption(spark: SparkSession, raw: DataFrame, out: str) -> DataFrame:
    """Clean, profile, impute and roll up raw grid readings; fit demand on generation.

    Returns the stored clean table, as the other feeds' jobs do.
    """
    write_table(cleaning.grid_reject_report(raw), f"{out}/grid_quarantine")
    write_table(cleaning.clean_consumption(raw), f"{out}/consumption", partition_by=["year"])
    clean = _reread(spark, f"{out}/consumption").select(*schemas.CONSUMPTION_COLUMNS)

    write_report(profiling.missing_counts(clean), f"{out}/reports/consumption_missing_counts")
    gen = nan_to_null(F.col("net_generation_mw"))
    write_report(
        clean.agg(
            pearson(gen, nan_to_null(F.col("demand_forecast_mw"))).alias("corr_generation_forecast"),
            pearson(gen, nan_to_null(F.col("demand_mw"))).alias("corr_generation_demand"),
        ),
        f"{out}/reports/generation_correlations",
    )
    fit = regression.fit_linear(clean, "demand_mw", "net_generation_mw")
    write_report(fit, f"{out}/reports/demand_regression")
    write_table(
        regression.impute_regression(
            clean, fit, "demand_mw", "net_generation_mw", "demand_mw_filled", "demand_mw_predicted"
        ),
        f"{out}/consumption_demand_filled",
        partition_by=["year"],
    )

    write_table(
        impute.impute_mean(clean, schemas.GRID_MEASURES), f"{out}/consumption_imputed", partition_by=["year"]
    )
    imputed = _reread(spark, f"{out}/consumption_imputed")
    write_report(
        profiling.column_stats(imputed, consumption.IMPUTED_MEASURES),
        f"{out}/reports/consumption_column_stats",
    )
    write_report(consumption.monthly_means(clean), f"{out}/reports/consumption_by_month")
    write_report(consumption.hourly_means(clean), f"{out}/reports/consumption_by_hour")
    write_report(consumption.yearly_growth(clean), f"{out}/reports/consumption_yearly_growth")
    return clean


def run_rates(spark: SparkSession, raw: DataFrame, dim: DataFrame, out: str) -> DataFrame:
    """Ingest, profile, impute and clean raw rate rows; regional averages and growth."""
    write_table(cleaning.ingest_rate_files(raw), f"{out}/rates_typed", partition_by=["year"])
    typed = _reread(spark, f"{out}/rates_typed").select(*schemas.RATE_FILE_COLUMNS)
    write_report(
        profiling.table_shape({"rates_typed": typed}), f"{out}/reports/rates_shape"
    )
    write_report(profiling.missing_counts(typed), f"{out}/reports/rates_missing_counts")
    write_table(impute.impute_mean(typed, schemas.RATE_COLUMNS), f"{out}/rates_imputed", partition_by=["year"])

    write_table(cleaning.rates_reject_report(raw, dim), f"{out}/rates_quarantine")
    write_table(cleaning.clean_rates(raw, dim), f"{out}/rates_clean", partition_by=["year"])
    clean = _reread(spark, f"{out}/rates_clean")
    write_report(rates.rate_means_by_region_year(clean), f"{out}/reports/rates_by_region_year")
    yearly = spark.read.option("header", True).schema(
        "region string, year int, avg_comm_rate double, avg_ind_rate double, "
        "avg_res_rate double, avg_rate double, above_avg_res_count bigint"
    ).csv(f"{out}/reports/rates_by_region_year")
    write_report(rates.yearly_growth(yearly), f"{out}/reports/rate_growth")
    write_report(profiling.describe_columns(yearly, rates.RATE_AVERAGES), f"{out}/reports/rate_average_describe")
    write_report(rates.mean_of_means(yearly, "year"), f"{out}/reports/rates_by_year")
    write_report(rates.mean_of_means(yearly, "region"), f"{out}/reports/rates_by_region")
    write_report(rates.rank_high_rates(yearly), f"{out}/reports/high_rate_regions")
    return clean


def run_ev(spark: SparkSession, raw: DataFrame, dim: DataFrame, out: str) -> DataFrame:
    """Profile, de-duplicate and clean raw EV transactions; adoption and odometer reports."""
    write_report(profiling.null_counts(raw), f"{out}/reports/ev_profile")
    write_report(profiling.zero_share(raw, "odometer_reading"), f"{out}/reports/odometer_zero_share")
    write_table(cleaning.dedupe_rows(raw), f"{out}/ev_registrations_distinct")
    write_table(cleaning.clean_ev(raw, dim), f"{out}/ev_clean", partition_by=["transaction_year"])
    clean = _reread(spark, f"{out}/ev_clean").select(*schemas.EV_COLUMNS, "region")
    write_report(ev.adoption_counts(clean).orderBy("region", "year"), f"{out}/reports/ev_adoption")
    write_report(
        profiling.column_stats(clean, ["odometer_reading"]), f"{out}/reports/odometer_stats"
    )
    write_table(ev.flag_high_odometer(clean), f"{out}/ev_odometer_flagged", partition_by=["transaction_year"])
    flagged = _reread(spark, f"{out}/ev_odometer_flagged")
    write_report(ev.odometer_bands(flagged), f"{out}/reports/odometer_band_share")
    return clean


def run_study(
    spark: SparkSession, grid: DataFrame, rate_rows: DataFrame, ev_rows: DataFrame, out: str, panel_copies: list[str]
) -> None:
    """From the three clean tables: the region-year panel (written to every destination),
    rankings and correlations."""
    panel = study.join_panel(
        consumption.regional_imputed_means(grid, "year"),
        rates.rate_means_by_region_year(rate_rows),
        ev.adoption_counts(ev_rows),
    )
    write_many(panel, [f"{out}/panel", *panel_copies], fmt="parquet")
    stored = _reread(spark, f"{out}/panel")
    for measure, name in (("avg_demand", "demand"), ("avg_rate", "price"), ("ev_adoption_count", "ev")):
        write_report(ranking.top_k(stored, measure, ["region", "year"]), f"{out}/reports/top_{name}")
    summary = study.summarise_regions(stored)
    write_report(summary, f"{out}/reports/region_summary")
    write_report(study.correlate_regions(summary), f"{out}/reports/energy_ev_study")


def run_forecast(spark: SparkSession, raw: DataFrame, out: str) -> None:
    """Forecast the hours of the forecast year from earlier ones; report the error per authority."""
    write_table(upsert.cleaned_view(upsert.latest_revisions(upsert.with_revision_key(raw))), f"{out}/latest_readings")
    readings = _reread(spark, f"{out}/latest_readings")
    write_table(forecast.forecast_year(readings), f"{out}/demand_forecast")
    errors = forecast.forecast_errors(
        _reread(spark, f"{out}/demand_forecast"), forecast.known_history(readings, forecast.FORECAST_YEAR)
    )
    write_report(errors, f"{out}/reports/demand_forecast_errors")


def run_refresh(spark: SparkSession, inputs: dict[str, DataFrame], out: str) -> None:
    """Take grid deliveries into the lasting panel under ``out``."""
    dim = inputs["state_regions"]
    price = rates.rate_means_by_region_year(cleaning.clean_rates(inputs["utility_rates"], dim))
    adoption = ev.adoption_counts(cleaning.clean_ev(inputs["ev_registrations"], dim))
    refresh.refresh_panel(spark, inputs["grid_hourly"], price, adoption, out)


# Jobs that turn the raw grid readings into tables of their own under the output folder.
GRID_JOBS = {
    "history": lambda raw, out: history.store_history(raw, f"{out}/reading_versions"),
    "screen": lambda raw, out: write_table(
        screening.screen_readings(load.known_hours(raw)), f"{out}/screened_demand"
    ),
    "levels": lambda raw, out: write_table(
        level_shifts.find_levels(level_shifts.weekly_demand(load.known_hours(raw))), f"{out}/demand_levels"
    ),
    "fill": lambda raw, out: filling.store_filled(cleaning.clean_consumption(raw), f"{out}/filled_demand"),
}


def load_inputs(
    spark: SparkSession,
    data_dir: str | None = None,
    grid_csv: list[str] | None = None,
    rates_csv: list[str] | None = None,
    ev_csv: list[str] | None = None,
    state_regions: str | None = None,
) -> dict[str, DataFrame]:
    """The four raw inputs, from a folder of ``<table>.parquet`` tables or from delivered
    CSV files (any mix; CSV files take precedence for their table)."""
    inputs: dict[str, DataFrame] = {}
    if data_dir:
        inputs = {t: read_table(spark, data_dir, t) for t in study.INPUT_TABLES}
    if grid_csv:
        inputs["grid_hourly"] = delivered.grid_from_csv(spark, grid_csv)
    if rates_csv:
        inputs["utility_rates"] = delivered.rates_from_csv(spark, rates_csv)
    if ev_csv:
        inputs["ev_registrations"] = delivered.ev_from_csv(spark, ev_csv)
    if state_regions:
        reader = spark.read.schema(schemas.STATE_REGIONS)
        inputs["state_regions"] = (
            reader.option("header", True).csv(state_regions)
            if state_regions.endswith(".csv")
            else reader.parquet(state_regions)
        )
    return inputs


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    whole = ["consumption", "rates", "ev", "study", "all", "publish", "forecast"]
    parser.add_argument("job", choices=[*whole, "merge-grid", "refresh-panel", "import-csv", *GRID_JOBS])
    parser.add_argument("--data", help="folder holding the raw <table>.parquet inputs")
    parser.add_argument("--grid-csv", action="append", help="delivered grid CSV file (repeatable)")
    parser.add_argument("--rates-csv", action="append", help="delivered yearly rate CSV file (repeatable)")
    parser.add_argument("--ev-csv", action="append", help="delivered EV CSV file (repeatable)")
    parser.add_argument("--csv", action="append", help="import-csv: headered file of any layout (repeatable)")
    parser.add_argument("--state-regions", help="state_code,region table (Parquet, or CSV with header)")
    parser.add_argument("--out", required=True, help="output folder")
    parser.add_argument("--panel-copy", action="append", default=[], help="extra panel destination")
    parser.add_argument("--delivery", help="merge-grid: name of the delivery, the same when it is repeated")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"voltlens-{args.job}").getOrCreate()
    if args.job == "import-csv":
        untyped.load_typed(spark, args.csv, args.out).show(1000, truncate=False)
        return
    inputs = load_inputs(
        spark, args.data, args.grid_csv, args.rates_csv, args.ev_csv, args.state_regions
    )
    if args.job == "merge-grid":
        if not args.delivery:
            parser.error("merge-grid needs --delivery")
        deliveries.load_delivery(spark, inputs["grid_hourly"], args.out, args.delivery)
        return
    if args.job == "refresh-panel":
        run_refresh(spark, inputs, args.out)
        return
    if args.job in GRID_JOBS:
        GRID_JOBS[args.job](inputs["grid_hourly"], args.out)
        return
    if args.job == "publish":
        publishing.publish(spark, inputs, args.out).show(100, truncate=False)
        return
    if args.job == "forecast":
        run_forecast(spark, inputs["grid_hourly"], args.out)
        return
    dim = inputs.get("state_regions")
    if args.job == "consumption":
        run_consumption(spark, inputs["grid_hourly"], args.out)
    elif args.job == "rates":
        run_rates(spark, inputs["utility_rates"], dim, args.out)
    elif args.job == "ev":
        run_ev(spark, inputs["ev_registrations"], dim, args.out)
    elif args.job == "study":
        run_study(
            spark,
            cleaning.clean_consumption(inputs["grid_hourly"]),
            cleaning.clean_rates(inputs["utility_rates"], dim),
            cleaning.clean_ev(inputs["ev_registrations"], dim),
            args.out,
            args.panel_copy,
        )
    else:
        run_study(
            spark,
            run_consumption(spark, inputs["grid_hourly"], args.out),
            run_rates(spark, inputs["utility_rates"], dim, args.out),
            run_ev(spark, inputs["ev_registrations"], dim, args.out),
            args.out,
            args.panel_copy,
        )


if __name__ == "__main__":
    main()
