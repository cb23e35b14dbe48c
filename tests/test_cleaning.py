import contextlib
import datetime as dt
import io
import math

from pyspark.sql import functions as F

from voltlens.functions import parsing as P
from voltlens.plans import consumption, ev, rates

from .builders import ev_row, grid_row, rate_row, write_tables


def test_forecast_flag_compares_numbers_not_text(spark, scratch_dir):
    grid = [
        grid_row(forecast="900", demand="1,000"),
        grid_row(forecast="1,200", demand="950"),
        grid_row(forecast="5", demand="5"),
        grid_row(forecast=None, demand="5"),
    ]
    folder = write_tables(spark, scratch_dir, grid=grid)
    flags = [r.forecast_higher for r in consumption.clean_consumption(spark, folder).collect()]
    assert sorted(flags) == [0, 0, 0, 1]


def test_measure_text_parsing(spark):
    df = spark.createDataFrame([("x",), ("",), (" 12 ",), ("-1,234",), ("N/A",), (None,)], "t string")
    got = [r.v for r in df.select(P.parse_number("t").alias("v")).collect()]
    assert got == [None, None, 12.0, -1234.0, None, None]


def test_dates_and_local_time(spark, scratch_dir):
    grid = [
        grid_row(date="01/02/2019", local="01/02/2019 1:00:00 PM"),
        grid_row(date="1/2/2019", local="01/02/2019"),
        grid_row(date="02/30/2019", local=None),
        grid_row(date="2019-02-30"),
        grid_row(date="13/45/2019"),
        grid_row(date="n/a"),
        grid_row(date=None),
    ]
    folder = write_tables(spark, scratch_dir, grid=grid)
    rows = consumption.clean_consumption(spark, folder).collect()
    assert len(rows) == len(grid)
    good = [r for r in rows if r.data_date is not None]
    assert len(good) == 2
    assert {(r.year, r.month_year) for r in good} == {(2019, "01/2019")}
    times = {r.local_time for r in rows}
    assert "1:00:00" in times and None in times


def test_clean_consumption_keeps_every_row_and_text(spark, scratch_dir):
    grid = [grid_row(region="midw"), grid_row(region="MIDW "), grid_row(region=None), grid_row(hour=25)]
    grid += [grid_row()] * 3  # exact repeats stay
    folder = write_tables(spark, scratch_dir, grid=grid)
    rows = consumption.clean_consumption(spark, folder).collect()
    assert len(rows) == 7
    assert {r.region for r in rows} == {"midw", "MIDW ", None, "NW"}
    assert 25 in {r.hour_number for r in rows}


def test_rate_cleaning_drops_incomplete_headers_and_unmapped(spark, scratch_dir):
    rows = [
        rate_row(),
        rate_row(zip_="zip", eiaid=None, name="utility_name", state="state", comm="comm_rate",
                 ind="ind_rate", res="res_rate"),
        rate_row(comm=""),
        rate_row(ind="n/a"),
        rate_row(state="VT"),
        rate_row(state="wa"),
        rate_row(service=None, ownership=None),
        rate_row(zip_="501", comm="0", res="0.12"),
        rate_row(name='Acme, "North" Inc', res="0.1201"),
    ]
    folder = write_tables(spark, scratch_dir, rates=rows)
    clean = rates.clean_rates(spark, folder).collect()
    assert len(clean) == 4
    assert {r.zip for r in clean} == {"98001", "501"}
    flags = {(r.res_rate, r.above_avg_res_rate) for r in clean}
    assert (0.12, 0) in flags and (0.1201, 1) in flags
    assert all(r.region == "NW" for r in clean)
    blended = [r.avg_rate for r in clean if r.res_rate == 0.15]
    assert math.isclose(blended[0], 0.1)
    rejects = rates.rates_reject_report(spark, folder).collect()
    assert sorted(r.reason for r in rejects) == sorted(
        ["header", "missing_field", "missing_field", "unmapped_state", "unmapped_state"]
    )
    assert len(clean) + len(rejects) == len(rows)


def test_ingest_keeps_everything_but_headers(spark, scratch_dir):
    rows = [rate_row(), rate_row(zip_="zip", eiaid=None, comm="comm_rate"), rate_row(zip_="501", comm=" 0.1")]
    folder = write_tables(spark, scratch_dir, rates=rows)
    out = rates.ingest_rate_files(spark, folder).collect()
    assert len(out) == 2
    assert {r.zip for r in out} == {"98001", "501"}
    assert {r.comm_rate for r in out} == {0.10, 0.1}


def test_ev_cleaning_and_region_fallback(spark, scratch_dir):
    rows = [
        ev_row(state="WA"),
        ev_row(state="NE"),
        ev_row(state="VT"),
        ev_row(state="wa"),
        ev_row(state=" CA"),
        ev_row(state=None),
        ev_row(odo=None),
        ev_row(odo=float("nan")),
        ev_row(model_year=None),
    ]
    folder = write_tables(spark, scratch_dir, ev=rows)
    out = ev.clean_ev(spark, folder).collect()
    assert sorted(r.region for r in out) == sorted(["NW", "MIDW", "Unknown", "Unknown", "Unknown"])


def test_adoption_report_years_labels_and_shares(spark, scratch_dir):
    rows = [
        ev_row(new_or_used="New", tyear=2019),
        ev_row(new_or_used="New", tyear=2019),
        ev_row(new_or_used="Used", tyear=2019),
        ev_row(new_or_used="Other", tyear=2019),
        ev_row(tyear=2015),
        ev_row(tyear=2016),
        ev_row(tyear=2021),
        ev_row(tyear=2022),
        ev_row(state="VT", tyear=2019),
    ]
    folder = write_tables(spark, scratch_dir, ev=rows)
    out = {r.year: r for r in ev.ev_adoption_report(spark, folder).collect()}
    assert sorted(out) == [2016, 2019, 2021]
    r = out[2019]
    assert (r.ev_adoption_count, r.new_count, r.used_count) == (4, 2, 1)
    assert math.isclose(r.new_percentage, 50.0) and math.isclose(r.used_percentage, 25.0)


def test_grid_reject_reasons(spark, scratch_dir):
    grid = [
        grid_row(),
        grid_row(ba=None),
        grid_row(date="02/30/2019"),
        grid_row(date=None, demand="--"),
        grid_row(demand=""),
        grid_row(demand=None),
        grid_row(gen="N/A", forecast="n/a"),
    ]
    folder = write_tables(spark, scratch_dir, grid=grid)
    reasons = sorted(r.reason for r in consumption.grid_reject_report(spark, folder).collect())
    assert reasons == sorted(["missing_key", "bad_date", "missing_key", "bad_measure", "bad_measure"])


def test_dedupe_keeps_rows_that_differ_in_any_column(spark, scratch_dir):
    base = ev_row()
    rows = [base, base, ev_row(make="make"), ev_row(recorded=dt.datetime(2020, 1, 1)), ev_row(odo=None), ev_row(odo=None)]
    folder = write_tables(spark, scratch_dir, ev=rows)
    out = ev.dedupe_ev_registrations(spark, folder)
    assert out.count() == 4
    assert out.count() == out.distinct().count()


def test_no_python_evaluation_in_cleaning_plans(spark, data_root):
    data_dir = f"{data_root}/sf0.001"
    for df in (
        consumption.clean_consumption(spark, data_dir),
        rates.clean_rates(spark, data_dir),
        ev.clean_ev(spark, data_dir),
    ):
        buffer = io.StringIO()
        with contextlib.redirect_stdout(buffer):
            df.explain()
        plan = buffer.getvalue()
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
        assert "Exchange" not in plan.replace("BroadcastExchange", "")


def test_hour_coverage_of_partial_missing_and_clock_change_days(spark, scratch_dir):
    def day(date, hours):
        return [grid_row(date=date, hour=h) for h in hours]

    grid = (
        day("11/03/2019", range(1, 25))  # clocks go back; the feed still numbers 24 hours
        + day("11/05/2019", [*range(1, 24), 25])  # hour 25 does not stand in for hour 24
    )
    folder = write_tables(spark, scratch_dir, grid=grid)
    rows = consumption.grid_hour_coverage(spark, folder).orderBy("data_date").collect()
    assert [(r.data_date.day, r.rows, r.hours_reported, r.missing_hours, r.hour_25) for r in rows] == [
        (3, 24, 24, 0, False), (4, 0, 0, 24, False), (5, 24, 23, 1, True),
    ]


def test_numbers_are_decimal_text_within_any_white_space(spark):
    texts = ["1,200", " 7.5\t", "1e3", "12d", "0x1p3", "Infinity", "\t", "", None, "NaN"]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    rows = df.select("i", P.parse_number("t").alias("n"), P.is_unparseable_number("t").alias("bad")).orderBy("i").collect()
    assert [r.n for r in rows[:9]] == [1200.0, 7.5, 1000.0, None, None, None, None, None, None]
    assert math.isnan(rows[9].n)
    assert [bool(r.bad) for r in rows] == [False] * 3 + [True] * 3 + [False] * 4


def test_reports_come_in_their_stated_order(spark, data_root):
    folder = f"{data_root}/odd"

    def keys(job, *columns):
        return [tuple(r[c] for c in columns) for r in job(spark, folder).collect()]

    def text(value):
        return (value is not None, value or "")

    def number(value):
        return -value if value is not None else math.inf

    def month(label):
        return number(int(label[3:]) * 12 + int(label[:2]) if label else None)

    for job, period, order in [
        (consumption.consumption_by_year, "year", number),
        (consumption.consumption_by_month, "month_year", month),
        (consumption.consumption_by_hour, "hour_number", number),
        (consumption.consumption_yearly_growth, "year", number),
    ]:
        got = keys(job, "region", period)
        assert got == sorted(got, key=lambda k: (text(k[0]), order(k[1]))), job.__name__
    for job in (rates.rate_growth, ev.ev_adoption_report):
        got = keys(job, "region", "year")
        assert got == sorted(got), job.__name__
    got = keys(rates.high_rate_regions, "high_rate_rows", "region")
    assert got == sorted(got, key=lambda k: (-k[0], k[1]))
