import datetime as dt

import pytest
from pyspark.sql import functions as F

from voltlens import schemas
from voltlens.operators import upsert
from voltlens.plans import consumption, deliveries, publishing, rates, revisions

from .builders import grid_row, write_tables
from .oracle import assert_same, canonical_rows

T0 = dt.datetime(2019, 1, 2)


def _delivered():
    later = T0 + dt.timedelta(days=40)
    return [
        grid_row(hour=1, source="a 1.csv", published=T0),
        grid_row(hour=2, source="a 1.csv", published=later),
        grid_row(hour=2, source="a 1.csv", published=later),  # exact repeat
        grid_row(hour=None, source="a 1.csv"),
        grid_row(hour=1, source="b=2.csv", published=later),  # replaces
        grid_row(hour=2, source="b=2.csv", published=T0),  # older than what is stored
        grid_row(hour=3, source="b=2.csv", date="02/01/2019"),
        grid_row(ba=None, source="c.csv"),
    ]


def test_delivery_log_and_table(spark, scratch_dir):
    raw = spark.createDataFrame(_delivered(), schemas.GRID_HOURLY)
    log = deliveries.load_deliveries(spark, raw, f"{scratch_dir}/grid")
    first = {tuple(r) for r in log.collect()}
    assert first == {("a 1.csv", 4, 1, 2, 0, 0), ("b=2.csv", 3, 0, 1, 1, 1), ("c.csv", 1, 1, 0, 0, 0)}
    table = canonical_rows(upsert.read_keyed_table(spark, f"{scratch_dir}/grid/readings").toPandas())
    data = f"{scratch_dir}/data"
    write_tables(spark, data, grid=_delivered())
    con = _views(data)
    assert_same(log, deliveries.LOAD_GRID_DELIVERIES_SQL, con)
    assert table == canonical_rows(con.execute(revisions.UPSERT_GRID_READINGS_SQL).df())
    again = deliveries.load_deliveries(spark, raw, f"{scratch_dir}/grid")
    assert {tuple(r) for r in again.collect()} == first
    assert canonical_rows(upsert.read_keyed_table(spark, f"{scratch_dir}/grid/readings").toPandas()) == table


def _views(data):
    import duckdb

    con = duckdb.connect()
    con.execute(f"CREATE VIEW grid_hourly AS SELECT * FROM read_parquet('{data}/grid_hourly.parquet/*.parquet')")
    return con


def test_log_of_an_interrupted_load_is_that_of_a_whole_one(spark, scratch_dir, monkeypatch):
    raw = spark.createDataFrame(_delivered(), schemas.GRID_HOURLY)
    whole = {tuple(r) for r in deliveries.load_deliveries(spark, raw, f"{scratch_dir}/whole").collect()}
    merge = upsert.merge_batch

    def stop_at_second(spark, batch, table, staging, quarantine, name):
        if name.startswith("b"):
            raise RuntimeError("stopped")
        merge(spark, batch, table, staging, quarantine, name)

    monkeypatch.setattr(upsert, "merge_batch", stop_at_second)
    with pytest.raises(RuntimeError, match="stopped"):
        deliveries.load_deliveries(spark, raw, f"{scratch_dir}/broken")
    monkeypatch.setattr(upsert, "merge_batch", merge)
    assert {tuple(r) for r in deliveries.load_deliveries(spark, raw, f"{scratch_dir}/broken").collect()} == whole


def test_only_contested_months_are_staged(spark, scratch_dir, monkeypatch):
    """Readings of new months have nothing to compete with and are written once."""
    staged = []
    mark = upsert._mark_applied
    monkeypatch.setattr(upsert, "_mark_applied", lambda spark, stage: staged.append(spark.read.parquet(stage).count()) or mark(spark, stage))

    def load(name, rows):
        raw = spark.createDataFrame(rows, schemas.GRID_HOURLY)
        deliveries.load_delivery(spark, raw, f"{scratch_dir}/grid", name)

    load("a", [grid_row(hour=h, source="a") for h in (1, 2, 3)])
    load("b", [grid_row(hour=h, date="02/01/2019", source="b") for h in (1, 2)])
    assert staged == []
    load("c", [grid_row(hour=1, source="c", published=T0 + dt.timedelta(days=1)), grid_row(date="03/01/2019", source="c")])
    assert staged == [3]
    log = {tuple(r) for r in deliveries.read_delivery_log(spark, f"{scratch_dir}/grid").collect()}
    assert log == {("a", 3, 0, 3, 0, 0), ("b", 2, 0, 2, 0, 0), ("c", 2, 0, 1, 1, 0)}
    stored = upsert.read_keyed_table(spark, f"{scratch_dir}/grid/readings").collect()
    assert sorted((r.data_date.month, r.hour_number, r.source_file) for r in stored) == [
        (1, 1, "c"), (1, 2, "a"), (1, 3, "a"), (2, 1, "b"), (2, 2, "b"), (3, 1, "c"),
    ]


def test_each_delivery_is_read_from_its_own_files(spark, scratch_dir, monkeypatch):
    """A delivery's files are its own, and a filter on one of its months opens only those of the month."""
    names = ["2019", "a%20[1] {é}.csv", "b=2/c.csv"]
    rows = [grid_row(hour=h, date=f"0{m}/01/2019", source=n) for n in names for m in (1, 2) for h in (1, 2)]
    rows.append(grid_row(ba=None, date=None, source="2019"))
    read = {}

    def load(spark, raw, table, name):
        keyed = upsert.with_revision_key(raw)
        january = keyed.filter(keyed["_key_month"] == 1)
        scanned = january.select(F.input_file_name()).distinct().count()
        read[name] = (raw.count(), {r.source_file for r in raw.collect()}, january.count(), scanned)
        assert "PartitionFilters: [isnotnull(_key_month" in january._jdf.queryExecution().toString()

    monkeypatch.setattr(deliveries, "load_delivery", load)
    deliveries.load_deliveries(spark, spark.createDataFrame(rows, schemas.GRID_HOURLY), f"{scratch_dir}/grid")
    assert read == {n: (5 if n == "2019" else 4, {n}, 2, 1) for n in names}


def test_a_load_without_rows_logs_nothing(spark, scratch_dir):
    log = deliveries.load_deliveries(spark, spark.createDataFrame([], schemas.GRID_HOURLY), f"{scratch_dir}/grid")
    assert log.collect() == []


def test_published_study_lists_its_outputs_and_replaces_them(spark, data_root):
    data_dir = f"{data_root}/sf0.001"
    rows = {r.output: r.rows for r in publishing.publish_study(spark, data_dir).collect()}
    raw = {t: spark.read.parquet(f"{data_dir}/{t}.parquet").count() for t in ("grid_hourly", "utility_rates")}
    assert len(rows) == 23
    assert rows["clean_consumption"] == rows["impute_consumption"] == raw["grid_hourly"]
    assert rows["clean_rates"] + rows["rates_reject_report"] == raw["utility_rates"]
    assert rows["ev_odometer_study"] == rows["clean_ev"]
    assert rows["consumption_yearly_growth"] == consumption.consumption_yearly_growth(spark, data_dir).count()
    assert rows["rate_growth"] == rates.rate_growth(spark, data_dir).count()
    assert {r.output: r.rows for r in publishing.publish_study(spark, data_dir).collect()} == rows
