"""Declared schemas of the raw input tables and of the cleaned tables.

Raw tables are read with these schemas rather than inferred ones, so that a scan never
samples the data and every job sees the same types.
"""

from pyspark.sql import types as T

GRID_HOURLY = T.StructType(
    [
        T.StructField("balancing_authority", T.StringType()),
        T.StructField("data_date", T.StringType()),
        T.StructField("hour_number", T.IntegerType()),
        T.StructField("local_time_end", T.StringType()),
        T.StructField("demand_forecast_mw", T.StringType()),
        T.StructField("demand_mw", T.StringType()),
        T.StructField("net_generation_mw", T.StringType()),
        T.StructField("region", T.StringType()),
        T.StructField("source_file", T.StringType()),
        T.StructField("published_at", T.TimestampNTZType()),
    ]
)

UTILITY_RATES = T.StructType(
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
        T.StructField("source_file", T.StringType()),
    ]
)

UTILITY_SALES = T.StructType(
    [
        T.StructField("eiaid", T.LongType()),
        T.StructField("state", T.StringType()),
        T.StructField("sales_year", T.IntegerType()),
        T.StructField("res_mwh", T.StringType()),
        T.StructField("comm_mwh", T.StringType()),
        T.StructField("ind_mwh", T.StringType()),
        T.StructField("source_file", T.StringType()),
    ]
)

EV_REGISTRATIONS = T.StructType(
    [
        T.StructField("vehicle_id", T.LongType()),
        T.StructField("vin_prefix", T.StringType()),
        T.StructField("ev_type", T.StringType()),
        T.StructField("model_year", T.IntegerType()),
        T.StructField("make", T.StringType()),
        T.StructField("model", T.StringType()),
        T.StructField("electric_range", T.IntegerType()),
        T.StructField("odometer_reading", T.DoubleType()),
        T.StructField("odometer_code", T.StringType()),
        T.StructField("new_or_used", T.StringType()),
        T.StructField("transaction_type", T.StringType()),
        T.StructField("transaction_date", T.DateType()),
        T.StructField("transaction_year", T.IntegerType()),
        T.StructField("state", T.StringType()),
        T.StructField("county", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("postal_code", T.StringType()),
        T.StructField("sale_price", T.DoubleType()),
        T.StructField("recorded_at", T.TimestampNTZType()),
    ]
)

STATE_REGIONS = T.StructType(
    [
        T.StructField("state_code", T.StringType()),
        T.StructField("region", T.StringType()),
    ]
)

RAW_TABLES = {
    "grid_hourly": GRID_HOURLY,
    "utility_rates": UTILITY_RATES,
    "utility_sales": UTILITY_SALES,
    "ev_registrations": EV_REGISTRATIONS,
    "state_regions": STATE_REGIONS,
}

# Column order of the cleaned consumption table.
CONSUMPTION_COLUMNS = [
    "balancing_authority",
    "data_date",
    "year",
    "month_year",
    "hour_number",
    "local_date",
    "local_time",
    "demand_forecast_mw",
    "demand_mw",
    "net_generation_mw",
    "region",
    "forecast_higher",
]

# The three grid measures, as text in the raw feed and as doubles after cleaning.
GRID_MEASURES = ["demand_forecast_mw", "demand_mw", "net_generation_mw"]

# The three utility rates, as text in the raw feed and as doubles after cleaning.
RATE_COLUMNS = ["comm_rate", "ind_rate", "res_rate"]

# Columns of the typed rate table produced by ingestion.
RATE_FILE_COLUMNS = [
    "zip",
    "eiaid",
    "utility_name",
    "state",
    "service_type",
    "ownership",
    "comm_rate",
    "ind_rate",
    "res_rate",
    "year",
    "source_file",
]

# Columns kept from an EV transaction for adoption analysis.
EV_COLUMNS = [
    "model_year",
    "make",
    "model",
    "electric_range",
    "odometer_reading",
    "odometer_code",
    "new_or_used",
    "transaction_year",
    "state",
]
