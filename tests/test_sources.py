import os

from pyspark.sql import functions as F

from voltlens import schemas
from voltlens.operators import cleaning
from voltlens.plans import rates
from voltlens.sources import read_csv_strings, read_csv_typed, read_yearly_files, write_many, write_report

from .builders import rate_row, write_tables
from .oracle import canonical_rows


def test_yearly_csv_files_round_trip(spark, scratch_dir):
    rows = [
        rate_row(zip_="00501", name='Acme, Inc', state="NY", year=2016),
        rate_row(name='Big "Quoted" Utility', year=2017),
        rate_row(comm="", year=2017),
        rate_row(year=2018, service=None),
    ]
    df = spark.createDataFrame(rows, schemas.UTILITY_RATES).drop("rate_year")
    paths = []
    for year in (2016, 2017, 2018):
        path = f"{scratch_dir}/csv/utility_rates_{year}.csv"
        (
            df.filter(F.col("source_file") == f"utility_rates_{year}.csv")
            .coalesce(1)
            .write.option("header", True)
            .option("escape", '"')
            .csv(path)
        )
        paths.append(path)
    back = read_yearly_files(spark, paths, schemas.UTILITY_RATES, year_pattern=r"utility_rates_(\d{4})")
    typed = cleaning.ingest_rate_files(back)
    folder = write_tables(spark, f"{scratch_dir}/parquet", rates=rows)
    assert canonical_rows(typed.toPandas()) == canonical_rows(rates.ingest_rate_files(spark, folder).toPandas())
    names = {r.utility_name for r in typed.collect()}
    assert "Acme, Inc" in names and 'Big "Quoted" Utility' in names
    assert {r.zip for r in typed.collect()} >= {"00501"}


def test_typed_and_text_csv_reads_and_sinks(spark, scratch_dir):
    df = spark.createDataFrame([("A", 1, 1.5), ("B", 2, None)], "k string, n int, v double")
    write_many(df, [f"{scratch_dir}/one", f"{scratch_dir}/two"], fmt="csv")
    write_report(df, f"{scratch_dir}/report")
    parts = [f for f in os.listdir(f"{scratch_dir}/report") if f.endswith(".csv")]
    assert len(parts) == 1
    typed = read_csv_typed(spark, f"{scratch_dir}/one", "k string, n int, v double")
    assert canonical_rows(typed.toPandas()) == canonical_rows(df.toPandas())
    text = read_csv_strings(spark, f"{scratch_dir}/two")
    assert dict(text.dtypes) == {"k": "string", "n": "string", "v": "string"}
    assert read_csv_typed(spark, f"{scratch_dir}/report").count() == 2


def _write_text(path, text):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w") as f:
        f.write(text)


def test_delivered_csv_files_feed_the_jobs(spark, scratch_dir):
    from voltlens.operators.cleaning import clean_consumption, clean_ev, clean_rates
    from voltlens.sources import ev_from_csv, grid_from_csv, rates_from_csv

    # Made-up delivery files in the feeds' layouts; the second grid file orders columns differently.
    _write_text(
        f"{scratch_dir}/grid/a.csv",
        "Balancing Authority,Data Date,Hour Number,Local Time at End of Hour,Demand Forecast (MW),"
        "Demand (MW),Net Generation (MW),Region\n"
        'AAAA,01/02/2019,1,01/02/2019 1:00:00 AM,"1,200",950,900,NW\n'
        "AAAA,01/02/2019,1,01/02/2019 1:00:00 AM,900,950,,NW\n",
    )
    _write_text(
        f"{scratch_dir}/grid/b.csv",
        "Region,Balancing Authority,Data Date,Hour Number,Local Time at End of Hour,"
        "Demand Forecast (MW),Demand (MW),Net Generation (MW)\n"
        "CAL,BBBB,7/4/2020,25,07/05/2020 1:00:00 AM,10,n/a,5\n",
    )
    grid = grid_from_csv(spark, [f"{scratch_dir}/grid/a.csv", f"{scratch_dir}/grid/b.csv"])
    rows = {(r.balancing_authority, r.forecast_higher, r.hour_number, r.region, r.demand_mw) for r in clean_consumption(grid).collect()}
    assert rows == {("AAAA", 1, 1, "NW", 950.0), ("AAAA", 0, 1, "NW", 950.0), ("BBBB", 0, 25, "CAL", None)}

    dim = spark.createDataFrame([("NY", "NY"), ("WA", "NW")], "state_code string, region string")
    _write_text(
        f"{scratch_dir}/rates/electricity_rates_2016.csv",
        "zip,eiaid,utility_name,state,service_type,ownership,comm_rate,ind_rate,res_rate\n"
        '00501,7,"Acme, Inc",NY,Bundled,Investor Owned,0.10,0.05,0.15\n',
    )
    _write_text(
        f"{scratch_dir}/rates/electricity_rates_2017.csv",
        "zip,eiaid,utility_name,state,service_type,ownership,comm_rate,ind_rate,res_rate\n"
        "98001,8,North Power,WA,Delivery,,0.09,0.04,0.11\n",
    )
    raw_rates = rates_from_csv(spark, [f"{scratch_dir}/rates/electricity_rates_2016.csv", f"{scratch_dir}/rates/electricity_rates_2017.csv"])
    got = {(r.zip, r.state, r.year, round(r.avg_rate, 6)) for r in clean_rates(raw_rates, dim).collect()}
    assert got == {("00501", "NY", 2016, 0.1), ("98001", "WA", 2017, 0.08)}

    _write_text(
        f"{scratch_dir}/ev/ev.csv",
        "VIN (1-10),Model Year,Make,Model,Electric Range,Odometer Reading,Odometer Code,"
        "New or Used Vehicle,Transaction Year,State of Residence\n"
        "ABC,2019,MAKE,M1,200,100,Actual Mileage,New,2019,WA\n"
        "ABD,2018,MAKE,M2,0,,Actual Mileage,Used,2019,WA\n",
    )
    ev = clean_ev(ev_from_csv(spark, [f"{scratch_dir}/ev/ev.csv"]), dim).collect()
    assert [(r.model_year, r.odometer_reading, r.region) for r in ev] == [(2019, 100.0, "NW")]


def test_delivered_files_lose_nothing_silently(spark, scratch_dir):
    import pathlib

    import pytest

    from voltlens.operators import cleaning
    from voltlens.sources import delivered
    from voltlens import schemas

    from .builders import rate_row

    rates = spark.createDataFrame([rate_row(zip_=None), rate_row(zip_="zip")], schemas.UTILITY_RATES)
    assert [r.zip for r in cleaning.ingest_rate_files(rates).collect()] == [None]

    nameless = pathlib.Path(scratch_dir, "rates.csv")
    nameless.write_text("zip,eiaid,utility_name,state,service_type,ownership,comm_rate,ind_rate,res_rate\n1,2,a,WA,b,c,1,1,1\n")
    with pytest.raises(Exception, match="no year in the name"):
        delivered.rates_from_csv(spark, [str(nameless)]).collect()

    misspelt = pathlib.Path(scratch_dir, "grid.csv")
    misspelt.write_text("Balancing Autority,Data Date\nAAAA,01/02/2019\n")
    with pytest.raises(ValueError, match="columns missing"):
        delivered.grid_from_csv(spark, [str(misspelt)])
