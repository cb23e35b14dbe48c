"""Plan properties of every batch job: JVM-side expressions only, no pairwise joins."""

import contextlib
import io

import pytest

from voltlens.plans import consumption, ev, fleet, load, prices, rates, revisions, study

JOBS = [
    consumption.clean_consumption, consumption.impute_consumption, consumption.consumption_by_year,
    consumption.consumption_by_month, consumption.consumption_by_hour, consumption.consumption_yearly_growth,
    consumption.forecast_overshoot_share, consumption.consumption_column_stats,
    consumption.generation_correlations, consumption.consumption_missing_counts,
    consumption.fit_demand_regression, consumption.predict_demand, consumption.impute_demand_regression,
    consumption.grid_reject_report, consumption.consumption_by_authority_year, consumption.grid_hour_coverage,
    rates.ingest_rate_files, rates.clean_rates, rates.rates_reject_report, rates.rates_by_region_year,
    rates.rates_by_year, rates.rates_by_region, rates.high_rate_regions, rates.rate_growth,
    rates.rate_average_describe, rates.impute_rates, rates.rates_missing_counts,
    ev.clean_ev, ev.ev_adoption_report, ev.ev_odometer_study, ev.used_odometer_mean,
    ev.odometer_band_counts, ev.odometer_band_share, ev.odometer_stats, ev.odometer_zero_share,
    ev.ev_profile, ev.dedupe_ev_registrations, ev.ev_adoption_by_vehicle,
    study.build_panel, study.region_summary, study.energy_ev_study, study.top_demand_region_years,
    study.top_price_region_years, study.top_ev_region_years, study.panel_key_coverage,
    study.unmapped_state_report, study.table_shape, study.schema_profile,
    revisions.grid_revision_summary, fleet.ev_state_moves, fleet.ev_fleet_by_region,
    load.hourly_demand_series, load.region_peak_demand, prices.demand_weighted_region_price,
    prices.ev_home_charging_price, rates.utility_name_variants,
]

FORBIDDEN = [
    "BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas",
    "Scan ExistingRDD", "CartesianProduct", "BroadcastNestedLoopJoin",
]


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_plan_stays_in_the_jvm_without_pairwise_joins(spark, data_root, job):
    buffer = io.StringIO()
    with contextlib.redirect_stdout(buffer):
        job(spark, f"{data_root}/sf0.001").explain()
    plan = buffer.getvalue()
    found = [op for op in FORBIDDEN if op in plan]
    assert not found, found


@pytest.mark.parametrize(
    "job", [consumption.consumption_by_year, consumption.consumption_yearly_growth, study.build_panel],
    ids=lambda j: j.__name__,
)
def test_grid_is_scanned_once_for_imputed_regional_means(spark, data_root, job):
    buffer = io.StringIO()
    with contextlib.redirect_stdout(buffer):
        job(spark, f"{data_root}/sf0.001").explain()
    plan = buffer.getvalue()
    grid_scans = [line for line in plan.splitlines() if "FileScan parquet" in line and "grid_hourly" in line]
    assert len(grid_scans) == 1, grid_scans
