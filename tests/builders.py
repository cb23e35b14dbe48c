"""Small raw tables built row by row for tests; all values are made up for the tests."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import SparkSession

from voltlens import schemas

STATE_REGION_ROWS = [
    # Two-letter state code and the grid region it belongs to (a subset for tests).
    ("WA", "NW"), ("OR", "NW"), ("NE", "MIDW"), ("IA", "MIDW"), ("CA", "CAL"), ("TX", "TEX"),
]


def grid_row(ba="AAAA", date="01/02/2019", hour=1, local="01/02/2019 1:00:00 AM",
             forecast="1,000", demand="900", gen="950", region="NW",
             source="grid_balance_2019_h1.csv", published=dt.datetime(2019, 1, 2, 1, 30)):
    return (ba, date, hour, local, forecast, demand, gen, region, source, published)


def rate_row(zip_="98001", eiaid=7, name="Acme Power", state="WA", service="Bundled",
             ownership="Cooperative", comm="0.10", ind="0.05", res="0.15", year=2019,
             source=None):
    return (zip_, eiaid, name, state, service, ownership, comm, ind, res, year,
            source or f"utility_rates_{year}.csv")


def ev_row(vehicle=1, model_year=2019, make="MAKE", model="M1", rng=200, odo=100.0,
           code="Actual Mileage", new_or_used="New", ttype="Original Title",
           tdate=dt.date(2019, 5, 1), tyear=2019, state="WA", price=30000.0,
           recorded=dt.datetime(2019, 5, 3, 10, 0)):
    return (vehicle, "VINPREFIX1", "Battery Electric Vehicle (BEV)", model_year, make, model,
            rng, odo, code, new_or_used, ttype, tdate, tyear, state, "King", "Seattle",
            "98001", price, recorded)


def write_tables(spark: SparkSession, folder: str, grid=None, rates=None, ev=None,
                 state_regions=None) -> str:
    """Write the given rows as the four raw tables under ``folder``; returns ``folder``."""
    rows = {
        "grid_hourly": grid or [],
        "utility_rates": rates or [],
        "ev_registrations": ev or [],
        "state_regions": state_regions if state_regions is not None else STATE_REGION_ROWS,
    }
    for name, data in rows.items():
        df = spark.createDataFrame(data, schemas.RAW_TABLES[name])
        df.coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, f"{name}.parquet"))
    return folder
