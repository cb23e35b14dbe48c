"""Laws each job promises, checked on the sample tables and on the folder of odd rows."""

import math

import pytest
from pyspark.sql import functions as F

from voltlens.plans import consumption, ev, rates, revisions, study
from voltlens.sources.tables import read_table

FOLDERS = ["sf0.001", "odd"]


@pytest.fixture(params=FOLDERS)
def data_dir(request, data_root):
    return f"{data_root}/{request.param}"


def test_cleaning_keeps_or_accounts_for_every_row(spark, data_dir):
    grid = read_table(spark, data_dir, "grid_hourly").count()
    assert consumption.clean_consumption(spark, data_dir).count() == grid
    assert consumption.impute_consumption(spark, data_dir).count() == grid
    raw_rates = read_table(spark, data_dir, "utility_rates")
    headers = raw_rates.filter(F.col("zip") == "zip").count()
    assert rates.ingest_rate_files(spark, data_dir).count() + headers == raw_rates.count()
    assert (
        rates.clean_rates(spark, data_dir).count() + rates.rates_reject_report(spark, data_dir).count()
        == raw_rates.count()
    )


def test_imputation_preserves_known_means(spark, data_dir):
    for df, cols in (
        (consumption.impute_consumption(spark, data_dir), ["demand_forecast_mw", "demand_mw", "net_generation_mw"]),
        (rates.impute_rates(spark, data_dir), ["comm_rate", "ind_rate", "res_rate"]),
    ):
        row = df.agg(
            *[F.avg(F.nanvl(F.col(c), F.lit(None).cast("double"))).alias(c) for c in cols],
            *[F.avg(f"{c}_imputed").alias(f"{c}_i") for c in cols],
            *[F.count_if(F.col(f"{c}_imputed").isNull()).alias(f"{c}_n") for c in cols],
        ).collect()[0]
        for c in cols:
            assert math.isclose(row[c], row[f"{c}_i"], rel_tol=1e-9)
            assert row[f"{c}_n"] == 0


def test_dedupe_is_complete_and_duplicate_free(spark, data_dir):
    raw = read_table(spark, data_dir, "ev_registrations")
    out = ev.dedupe_ev_registrations(spark, data_dir)
    assert out.count() == out.distinct().count() == raw.distinct().count()
    # exceptAll compares NULL to NULL as equal, like the de-duplication itself.
    assert raw.distinct().exceptAll(out).count() == 0
    assert out.exceptAll(raw.distinct()).count() == 0


def test_panel_keys_and_coverage_agree(spark, data_dir):
    panel = {(r.region, r.year) for r in study.build_panel(spark, data_dir).collect()}
    coverage = study.panel_key_coverage(spark, data_dir).collect()
    assert {(r.region, r.year) for r in coverage if r.in_panel} == panel
    demand = {(r.region, r.year) for r in consumption.consumption_by_year(spark, data_dir).collect()}
    price = {(r.region, r.year) for r in rates.rates_by_region_year(spark, data_dir).collect()}
    adoption = {(r.region, r.year) for r in ev.ev_adoption_report(spark, data_dir).collect()}
    assert panel == demand & price & adoption
    assert len(panel) == study.build_panel(spark, data_dir).count()


def test_shares_and_correlations_are_in_range(spark, data_dir):
    shares = ev.odometer_band_share(spark, data_dir).collect()
    assert math.isclose(sum(r.percentage for r in shares), 100.0)
    for r in consumption.forecast_overshoot_share(spark, data_dir).collect():
        assert 0.0 <= r.overshoot_pct <= 100.0
    row = study.energy_ev_study(spark, data_dir).collect()[0]
    for v in row:
        assert v is None or -1.0 <= v <= 1.0


def test_revision_summary_accounts_for_every_row(spark, data_dir):
    summary = revisions.grid_revision_summary(spark, data_dir).agg(
        F.sum("rows").alias("rows"), F.sum("latest_rows").alias("latest"), F.min("superseded_rows").alias("low")
    ).collect()[0]
    assert summary.rows == read_table(spark, data_dir, "grid_hourly").count()
    assert summary.low >= 0
    assert summary.latest == revisions.upsert_grid_readings(spark, data_dir).count()


def test_vehicle_adoption_agrees_with_transaction_report(spark, data_dir):
    report = {(r.region, r.year): r.ev_adoption_count for r in ev.ev_adoption_report(spark, data_dir).collect()}
    by_vehicle = ev.ev_adoption_by_vehicle(spark, data_dir).collect()
    assert {(r.region, r.year): r.transactions for r in by_vehicle} == report
    assert all(0 < r.vehicles <= r.transactions for r in by_vehicle)
