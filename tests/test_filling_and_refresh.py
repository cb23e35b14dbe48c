import datetime as dt

import pytest

from voltlens import schemas
from voltlens.operators import cleaning
from voltlens.plans import filling, refresh
from voltlens.sources import sinks

from .builders import grid_row
from .oracle import canonical_rows


def _clean(spark, rows):
    return cleaning.clean_consumption(spark.createDataFrame(rows, schemas.GRID_HOURLY))


def test_estimates_use_what_is_known_of_the_hour(spark):
    # Made-up authorities: demand is 2 x forecast - generation + 5 in one, 3 x forecast in the other.
    rows = []
    for i in range(60):
        forecast, generation = 100 + i, 40 + i * 7 % 11
        rows.append(grid_row(ba="A", hour=i % 24 + 1, forecast=str(forecast), gen=str(generation), demand=str(2 * forecast - generation + 5)))
        rows.append(grid_row(ba="B", hour=i % 24 + 1, forecast=str(forecast), gen=None, demand=str(3 * forecast)))
    missing = {
        "both": grid_row(ba="A", forecast="500", gen="30", demand=None),
        "forecast": grid_row(ba="B", forecast="500", gen="30", demand="NaN"),
        "nothing": grid_row(ba="B", hour=24, forecast=None, gen=None, demand="--"),
        "nobody": grid_row(ba=None, date=None, hour=None, forecast=None, gen=None, demand=None),
    }
    filled = filling.fill_demand(_clean(spark, [*rows, *missing.values(), missing["both"]]))
    assert filled.count() == len(rows) + 5
    estimates = {r.demand_mw_filled for r in filled.filter("demand_mw_estimated").collect()}
    everything = [float(r[5]) for r in rows]
    wanted = [2 * 500 - 30 + 5, 1500, (3 * 123 + 3 * 147) / 2, sum(everything) / len(everything)]
    assert sorted(estimates) == pytest.approx(sorted(wanted))
    assert filled.filter("NOT demand_mw_estimated AND demand_mw_filled = demand_mw").count() == len(rows)


def test_estimates_are_far_closer_than_a_single_line(spark, data_root):
    for folder in ("sf0.001", "sf0.01"):
        (row,) = filling.demand_estimate_errors(spark, f"{data_root}/{folder}").collect()
        assert row.readings > 100
        assert row.estimate_error_mw <= row.line_error_mw / 3


PRICE = "region string, year int, avg_rate double"
ADOPTION = "region string, year int, ev_adoption_count bigint"


def _deliveries():
    return {
        "a.csv": [grid_row(demand="100", gen="1", source="a.csv"), grid_row(demand=None, gen="1", source="a.csv")],
        "b.csv": [grid_row(demand="400", gen="1", region="SE", source="b.csv")],
        "c.csv": [grid_row(demand="100", gen="4", source="c.csv"), grid_row(region="CAL", source="c.csv")],
    }


def _refresh(spark, rows, table):
    price = spark.createDataFrame([("NW", 2019, 0.1), ("SE", 2019, 0.2)], PRICE)
    adoption = spark.createDataFrame([("NW", 2019, 5), ("SE", 2019, 6), ("CAL", 2019, 7)], ADOPTION)
    return refresh.refresh_panel(spark, spark.createDataFrame(rows, schemas.GRID_HOURLY), price, adoption, table)


def test_panel_follows_its_deliveries(spark, scratch_dir, monkeypatch):
    parts, table = _deliveries(), f"{scratch_dir}/panel"
    _refresh(spark, parts["a.csv"], table)
    write = sinks.write_report

    def stop_before_log(df, path, fmt="csv"):
        if path.endswith("/log"):
            raise RuntimeError("stopped")
        write(df, path, fmt)

    monkeypatch.setattr(refresh, "write_report", stop_before_log)
    with pytest.raises(RuntimeError, match="stopped"):
        _refresh(spark, parts["b.csv"], table)
    monkeypatch.setattr(refresh, "write_report", write)
    _refresh(spark, parts["b.csv"], table)
    log = _refresh(spark, parts["c.csv"], table)
    demand = {(r.source_file, r.region): (r.avg_demand, r.previous_demand) for r in log.collect()}
    # The reading without demand takes the mean of all readings so far: 100, 250, then 375.
    assert demand == {
        ("a.csv", "NW"): (100.0, None),
        ("b.csv", "NW"): (175.0, 100.0),
        ("b.csv", "SE"): (400.0, None),
        ("c.csv", "NW"): (pytest.approx((200 + 375) / 3), 175.0),
        ("c.csv", "SE"): (400.0, 400.0),
    }
    before = canonical_rows(log.toPandas())
    assert canonical_rows(_refresh(spark, parts["b.csv"], table).toPandas()) == before
    together = _refresh(spark, [row for rows in parts.values() for row in rows], f"{scratch_dir}/at_once")
    assert canonical_rows(together.toPandas()) == before
    panel = {r.region: tuple(r)[2:] for r in spark.read.parquet(f"{table}/panel").collect()}
    assert panel["SE"] == (400.0, 1.0, 0.2, 6) and len(panel) == 2
