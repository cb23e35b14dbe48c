"""Adapters from the feeds' delivered CSV files to the raw table layout.

Grid readings come as half-year CSV files and EV transactions as one CSV file, both with
descriptive headers; utility rates come as one nine-field CSV file per year whose year
is only in the file name. These functions read such files with Spark's quote-aware CSV
reader and return DataFrames shaped like the raw tables in ``voltlens.schemas``, so every
job runs on them unchanged. Columns a delivery does not carry are NULL.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from voltlens import schemas
from voltlens.sources.tables import read_yearly_files

# Header of each delivered grid CSV column and the raw column it fills.
GRID_CSV_HEADERS = {
    "Balancing Authority": "balancing_authority",
    "Data Date": "data_date",
    "Hour Number": "hour_number",
    "Local Time at End of Hour": "local_time_end",
    "Demand Forecast (MW)": "demand_forecast_mw",
    "Demand (MW)": "demand_mw",
    "Net Generation (MW)": "net_generation_mw",
    "Region": "region",
}

# Header of each delivered EV CSV column used here and the raw column it fills.
EV_CSV_HEADERS = {
    "Model Year": "model_year",
    "Make": "make",
    "Model": "model",
    "Electric Range": "electric_range",
    "Odometer Reading": "odometer_reading",
    "Odometer Code": "odometer_code",
    "New or Used Vehicle": "new_or_used",
    "Transaction Year": "transaction_year",
    "State of Residence": "state",
}

# Field order of the delivered yearly rate files (no year inside the file).
RATE_CSV_FIELDS = T.StructType(
    [
        T.StructField("zip", T.StringType()),
        T.StructField("eiaid", T.LongType()),
        T.StructField("utility_name", T.StringType()),
        T.StructField("state", T.StringType()),
        T.StructField("service_type", T.StringType()),
        T.StructField("ownership", T.StringType()),
        T.StructField("comm_rate", T.StringType()),
        T.StructField("ind_rate", T.StringType()),
        T.StructField("res_rate", T.StringType()),
        T.StructField("rate_year", T.IntegerType()),
    ]
)


def _as_raw(df: DataFrame, headers: Mapping[str, str], target: T.StructType) -> DataFrame:
    """Project a headered, all-text CSV onto a raw schema by header name, casting leniently.

    Every header in ``headers`` must be there: a misspelt one would empty its column.
    """
    absent = sorted(set(headers) - set(df.columns))
    if absent:
        raise ValueError(f"columns missing from the delivered file: {', '.join(absent)}")
    by_target = {v: k for k, v in headers.items()}
    columns = []
    for field in target.fields:
        header = by_target.get(field.name)
        if header is not None:
            value = F.col(f"`{header}`")
            if not isinstance(field.dataType, T.StringType):
                value = value.try_cast(field.dataType)
        elif field.name == "source_file":
            value = F.col("_metadata.file_name")
        else:
            value = F.lit(None).cast(field.dataType)
        columns.append(value.alias(field.name))
    return df.select(*columns)


def _read_each(spark: SparkSession, paths: Iterable[str], headers: Mapping[str, str], target: T.StructType) -> DataFrame:
    # Each file is projected by its own header before the union, so files whose columns
    # come in different orders still line up; the loop runs over file paths, not rows.
    parts = [
        _as_raw(spark.read.option("header", True).option("escape", '"').csv(p), headers, target)
        for p in paths
    ]
    return reduce(DataFrame.unionByName, parts)


def grid_from_csv(spark: SparkSession, paths: Iterable[str]) -> DataFrame:
    """Delivered half-year grid CSV files as a ``grid_hourly`` table (repeats kept)."""
    return _read_each(spark, paths, GRID_CSV_HEADERS, schemas.GRID_HOURLY)


def ev_from_csv(spark: SparkSession, paths: Iterable[str]) -> DataFrame:
    """Delivered EV transaction CSV files as an ``ev_registrations`` table."""
    return _read_each(spark, paths, EV_CSV_HEADERS, schemas.EV_REGISTRATIONS)


def rates_from_csv(spark: SparkSession, paths: Iterable[str], year_pattern: str = r"_(\d{4})\.csv") -> DataFrame:
    """Delivered yearly rate files as a ``utility_rates`` table.

    Fields are taken by position, each file's header line is skipped, the year comes from
    the file name, and a comma inside a quoted utility name stays in its field.
    """
    df = read_yearly_files(spark, paths, RATE_CSV_FIELDS, "rate_year", year_pattern)
    return df.select(
        *[c for c in RATE_CSV_FIELDS.fieldNames()], F.col("_metadata.file_name").alias("source_file")
    ).select(*schemas.UTILITY_RATES.fieldNames())
