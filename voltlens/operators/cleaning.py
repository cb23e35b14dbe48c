"""Cleaning raw feeds into typed tables, and reporting what cleaning rejects.

All transforms are row-wise projections and filters (plus a broadcast dimension join for
regions), so they pipeline inside one whole-stage-codegen stage per scan and never
shuffle the detail rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voltlens import schemas
from voltlens.functions import parsing as P
from voltlens.functions.regions import region_lookup, with_region


def clean_consumption(raw: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Raw hourly grid readings to the typed consumption table, one row per input row.

    Text loses its commas; the data date is read as month/day/year (NULL when it is not
    a real date); the end-of-hour text splits into its date and time tokens; measures
    become doubles (NULL when empty or unparseable); ``forecast_higher`` compares the
    parsed numbers, never the text. Nothing is dropped and repeated rows stay. Raw
    columns named in ``keep`` are carried through unchanged after the cleaned ones.
    """
    data_date = P.parse_mdy_date(P.strip_commas("data_date"))
    local = P.strip_commas("local_time_end")
    forecast = P.parse_number("demand_forecast_mw")
    demand = P.parse_number("demand_mw")
    return (
        raw.select(
            P.strip_commas("balancing_authority").alias("balancing_authority"),
            data_date.alias("data_date"),
            F.col("hour_number").cast("int").alias("hour_number"),
            P.token(local, 0).alias("local_date"),
            P.token(local, 1).alias("local_time"),
            forecast.alias("demand_forecast_mw"),
            demand.alias("demand_mw"),
            P.parse_number("net_generation_mw").alias("net_generation_mw"),
            P.strip_commas("region").alias("region"),
            *keep,
        )
        .withColumns(
            {
                "year": F.year("data_date"),
                "month_year": P.month_label("data_date"),
                "forecast_higher": P.flag(F.col("demand_forecast_mw") > F.col("demand_mw")),
            }
        )
        .select(*schemas.CONSUMPTION_COLUMNS, *keep)
    )


def ingest_rate_files(raw: DataFrame) -> DataFrame:
    """Raw yearly rate rows to one typed table, dropping only header lines read as data.

    A header line is a row whose zip is exactly 'zip'. Rates become doubles (NULL when
    empty or unparseable); every other value -- NULLs, leading zeros, quoted names --
    is kept as delivered, and ``year`` is the year of the row's file.
    """
    return raw.filter(~F.col("zip").eqNullSafe("zip")).select(
        "zip",
        "eiaid",
        "utility_name",
        "state",
        "service_type",
        "ownership",
        *[P.parse_rate(c).alias(c) for c in schemas.RATE_COLUMNS],
        F.col("rate_year").alias("year"),
        "source_file",
    )


def _rate_row_complete() -> F.Column:
    required = [F.col(c).isNotNull() for c in ("zip", "eiaid", "utility_name", "state", "rate_year")]
    rates = [~P.is_missing(P.parse_rate(c), floating=True) for c in schemas.RATE_COLUMNS]
    cond = required[0]
    for c in required[1:] + rates:
        cond = cond & c
    return cond


def clean_rates(raw: DataFrame, state_regions: DataFrame) -> DataFrame:
    """Raw rate rows to typed, region-mapped rows with a blended rate and a high-rate flag.

    Rows missing any identifying field or any rate (NULL, unparseable or NaN) are dropped
    -- header lines read as data fall out this way -- as are rows whose state matches no
    state code exactly. Zero rates stay. The blended rate is the unweighted mean of the
    three rates; the flag marks residential rates strictly above 0.12.
    """
    typed = raw.filter(_rate_row_complete()).select(
        "zip",
        "eiaid",
        "utility_name",
        "state",
        *[P.parse_rate(c).alias(c) for c in schemas.RATE_COLUMNS],
        F.col("rate_year").alias("year"),
    )
    mapped = with_region(typed, state_regions, "state", "region", drop_unmapped=True)
    return mapped.select(
        "zip",
        "eiaid",
        "utility_name",
        "state",
        *schemas.RATE_COLUMNS,
        "year",
        ((F.col("comm_rate") + F.col("ind_rate") + F.col("res_rate")) / F.lit(3.0)).alias(
            "avg_rate"
        ),
        P.flag(F.col("res_rate") > F.lit(0.12)).alias("above_avg_res_rate"),
        "region",
    )


def rates_reject_report(raw: DataFrame, state_regions: DataFrame) -> DataFrame:
    """Raw rate rows that :func:`clean_rates` drops, with the first reason that applies.

    Reasons, in order: 'header', 'missing_field', 'unmapped_state'. Together with the
    cleaned rows this accounts for every input row exactly once.
    """
    lookup = region_lookup(state_regions)
    joined = raw.join(lookup, F.col("state") == F.col("_lookup_state"), "left")
    reason = (
        F.when(F.col("zip") == F.lit("zip"), F.lit("header"))
        .when(~_rate_row_complete(), F.lit("missing_field"))
        .when(F.col("_lookup_region").isNull(), F.lit("unmapped_state"))
    )
    return (
        joined.withColumn("reason", reason)
        .filter(F.col("reason").isNotNull())
        .select(*[f.name for f in schemas.UTILITY_RATES.fields], "reason")
    )


def clean_ev(raw: DataFrame, state_regions: DataFrame) -> DataFrame:
    """Raw EV transactions to complete, region-mapped rows for adoption analysis.

    Keeps the nine analysis columns, drops rows with a NULL in any of them or a NaN
    odometer, and maps the state exactly to a region, 'Unknown' when none matches. Text
    is kept as given; repeated rows stay.
    """
    kept = raw.select(*schemas.EV_COLUMNS)
    complete = kept.na.drop(how="any").filter(~F.isnan("odometer_reading"))
    return with_region(complete, state_regions, "state", "region", default="Unknown").select(
        *schemas.EV_COLUMNS, "region"
    )


def grid_reject_report(raw: DataFrame) -> DataFrame:
    """Raw grid readings whose key or values cannot be parsed, one row per reason.

    'missing_key': authority, data date or hour number is NULL. 'bad_date': the data date
    is present but is not a real month/day/year date. 'bad_measure': some measure is
    non-empty after comma and space cleanup yet is not a number. NULL or empty measures
    are not rejects. Input columns are kept unchanged.
    """
    missing_key = (
        F.col("balancing_authority").isNull()
        | F.col("data_date").isNull()
        | F.col("hour_number").isNull()
    )
    bad_date = F.col("data_date").isNotNull() & P.parse_mdy_date(
        P.strip_commas("data_date")
    ).isNull()
    bad_measure = (
        P.is_unparseable_number("demand_forecast_mw")
        | P.is_unparseable_number("demand_mw")
        | P.is_unparseable_number("net_generation_mw")
    )
    reasons = F.array_compact(
        F.array(
            F.when(missing_key, F.lit("missing_key")),
            F.when(bad_date, F.lit("bad_date")),
            F.when(bad_measure, F.lit("bad_measure")),
        )
    )
    columns = [f.name for f in schemas.GRID_HOURLY.fields]
    return (
        raw.filter(missing_key | bad_date | bad_measure)
        .select(*columns, F.explode(reasons).alias("reason"))
    )


def dedupe_rows(df: DataFrame) -> DataFrame:
    """One row per distinct row over all columns, NULL equal to NULL.

    Spark aggregates map-side before the shuffle, so a row repeated many times costs one
    shuffled record per partition, not one per copy.
    """
    return df.dropDuplicates()
