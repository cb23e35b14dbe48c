import datetime as dt
import os

from voltlens import jobs, schemas
from voltlens.operators import upsert
from voltlens.plans import consumption, deliveries, ev, rates, study

from .builders import grid_row
from .oracle import canonical_rows, coarse_rows


def test_batch_jobs_write_tables_and_reports(spark, data_root, scratch_dir):
    data_dir = f"{data_root}/sf0.001"
    out = f"{scratch_dir}/out"
    inputs = jobs.load_inputs(spark, data_dir)
    grid = jobs.run_consumption(spark, inputs["grid_hourly"], out)
    rate_rows = jobs.run_rates(spark, inputs["utility_rates"], inputs["state_regions"], out)
    ev_rows = jobs.run_ev(spark, inputs["ev_registrations"], inputs["state_regions"], out)
    jobs.run_study(spark, grid, rate_rows, ev_rows, out, [f"{scratch_dir}/panel_copy"])
    raw_rows = spark.read.parquet(f"{data_dir}/grid_hourly.parquet").count()
    assert spark.read.parquet(f"{out}/consumption").count() == raw_rows
    assert spark.read.parquet(f"{out}/consumption_imputed").count() == raw_rows
    for report, job in {
        "consumption_by_month": consumption.consumption_by_month,
        "consumption_by_hour": consumption.consumption_by_hour,
        "consumption_yearly_growth": consumption.consumption_yearly_growth,
        "rates_by_year": rates.rates_by_year,
        "rates_by_region": rates.rates_by_region,
        "high_rate_regions": rates.high_rate_regions,
        "rate_growth": rates.rate_growth,
        "ev_adoption": ev.ev_adoption_report,
        "top_demand": study.top_demand_region_years,
        "energy_ev_study": study.energy_ev_study,
    }.items():
        wanted = job(spark, data_dir)
        written = spark.read.schema(wanted.schema).option("header", True).csv(f"{out}/reports/{report}")
        assert coarse_rows(written.toPandas()) == coarse_rows(wanted.toPandas()), report
    expected = canonical_rows(study.build_panel(spark, data_dir).toPandas())
    for path in (f"{out}/panel", f"{scratch_dir}/panel_copy"):
        assert canonical_rows(spark.read.parquet(path).toPandas()) == expected


def _write_text(path, text):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w") as f:
        f.write(text)


def test_command_line_runs_from_delivered_csv_files(spark, scratch_dir):
    # Made-up delivery files for the test.
    _write_text(
        f"{scratch_dir}/in/grid_2019_h1.csv",
        "Balancing Authority,Data Date,Hour Number,Local Time at End of Hour,Demand Forecast (MW),"
        "Demand (MW),Net Generation (MW),Region\n"
        'AAAA,01/02/2019,1,01/02/2019 1:00:00 AM,"1,200",950,900,NW\n'
        "BBBB,01/02/2019,2,01/02/2019 2:00:00 AM,900,,800,CAL\n",
    )
    _write_text(
        f"{scratch_dir}/in/electricity_rates_2019.csv",
        "zip,eiaid,utility_name,state,service_type,ownership,comm_rate,ind_rate,res_rate\n"
        "98001,8,North Power,WA,Delivery,Cooperative,0.09,0.04,0.13\n"
        '90001,9,"South, Power",CA,Bundled,Municipal,0.12,0.08,0.20\n',
    )
    _write_text(
        f"{scratch_dir}/in/ev.csv",
        "Model Year,Make,Model,Electric Range,Odometer Reading,Odometer Code,New or Used Vehicle,"
        "Transaction Year,State of Residence\n"
        "2019,MAKE,M1,200,100,Actual Mileage,New,2019,WA\n"
        "2018,MAKE,M2,0,900,Actual Mileage,Used,2019,CA\n",
    )
    _write_text(f"{scratch_dir}/in/state_regions.csv", "state_code,region\nWA,NW\nCA,CAL\n")
    out = f"{scratch_dir}/out"
    jobs.main(
        [
            "all",
            "--grid-csv", f"{scratch_dir}/in/grid_2019_h1.csv",
            "--rates-csv", f"{scratch_dir}/in/electricity_rates_2019.csv",
            "--ev-csv", f"{scratch_dir}/in/ev.csv",
            "--state-regions", f"{scratch_dir}/in/state_regions.csv",
            "--out", out,
        ]
    )
    panel = {(r.region, r.year, r.ev_adoption_count) for r in spark.read.parquet(f"{out}/panel").collect()}
    assert panel == {("NW", 2019, 1), ("CAL", 2019, 1)}
    assert spark.read.parquet(f"{out}/consumption").count() == 2


def test_grid_deliveries_merge_into_a_lasting_table(spark, scratch_dir):
    def delivery(name, *rows):
        deliveries.load_delivery(spark, spark.createDataFrame(list(rows), schemas.GRID_HOURLY), f"{scratch_dir}/grid", name)

    first = [grid_row(hour=1, demand="10"), grid_row(hour=2, demand="20"), grid_row(date="n/a")]
    later = dt.datetime(2019, 3, 1)
    delivery("h1", *first)
    delivery("revision", grid_row(hour=2, demand="25", published=later), grid_row(hour=3, demand="30", published=later))
    delivery("h1", *first)
    stored = upsert.read_keyed_table(spark, f"{scratch_dir}/grid/readings").collect()
    assert {(r.hour_number, r.demand_mw) for r in stored} == {(1, 10.0), (2, 25.0), (3, 30.0)}
    assert spark.read.parquet(f"{scratch_dir}/grid/quarantine").count() == 1
