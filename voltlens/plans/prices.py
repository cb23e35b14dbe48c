"""Electricity prices where they matter: weighted by energy sold, and at an EV's home.

Rates and sales shrink to one row per utility, ZIP code or state and year before any join,
so detail rows only ever meet small, unique keys.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from voltlens.functions import parsing as P
from voltlens.operators import cleaning
from voltlens.plans import rates
from voltlens.sources.tables import read_table

# Customer classes: the prefix of their columns in the rate and sales tables.
CLASSES = ["comm", "ind", "res"]


def _state_key(state: str) -> Column:
    """State in upper case without outer spaces, NULL when blank."""
    text = F.upper(F.trim(state))
    return F.when(text != "", text)


def _zip_key(code: str) -> Column:
    """ZIP code of five digits, with the leading zeros that number columns lose."""
    text = F.trim(code)
    return F.when(text.rlike(r"^[0-9]{1,5}\z"), F.lpad(text, 5, "0"))


def sales_weighted_prices(clean_rates: DataFrame, sales: DataFrame) -> DataFrame:
    """Price per region and year, each utility weighted by the energy it sold.

    A utility (one id in one state and year) has the plain mean of its rates in each customer
    class. Exactly repeated sales rows count once, further rows of a utility add up, and
    missing or negative sales count as 0. ``price`` is the mean over all classes together. A
    price without any sales behind it is NULL.
    """
    utility = ["eiaid", "_state", "year"]
    prices = (
        clean_rates.withColumn("_state", _state_key("state"))
        .groupBy("region", *utility)
        .agg(*[F.avg(f"{c}_rate").alias(f"{c}_rate") for c in CLASSES])
    )
    sold = (
        cleaning.dedupe_rows(sales)
        .withColumns({"_state": _state_key("state"), "year": F.col("sales_year")})
        .groupBy(*utility)
        .agg(
            *[
                F.sum(F.greatest(P.nan_to_null(P.parse_number(f"{c}_mwh")), F.lit(0.0))).alias(f"{c}_mwh")
                for c in CLASSES
            ]
        )
    )
    spent = {c: F.sum(F.col(f"{c}_rate") * F.col(f"{c}_mwh")) for c in CLASSES}
    energy = {c: F.sum(f"{c}_mwh") for c in CLASSES}
    return (
        prices.join(sold, utility, "left")
        .na.fill(0.0, [f"{c}_mwh" for c in CLASSES])
        .groupBy("region", "year")
        .agg(
            *[F.try_divide(spent[c], energy[c]).alias(f"{c}_price") for c in CLASSES],
            F.try_divide(sum(spent.values()), sum(energy.values())).alias("price"),
            sum(energy.values()).alias("sales_mwh"),
        )
    )


def home_prices(ev: DataFrame, rate_rows: DataFrame) -> DataFrame:
    """Every EV transaction with the residential price of its ZIP code and year.

    Without a price there, the mean over the state in that year stands in; ``price_level``
    tells which one it is ('zip', 'state' or 'none'). Rates of 0 mean not reported and are
    left out. Transactions keep their columns unchanged.
    """
    reported = rate_rows.filter((F.col("res_rate") > 0) & ~F.isnan("res_rate"))
    by_zip = reported.groupBy(_zip_key("zip").alias("_zip"), F.col("year").alias("_year")).agg(
        F.avg("res_rate").alias("_zip_price")
    )
    by_state = reported.groupBy(_state_key("state").alias("_state"), F.col("year").alias("_year")).agg(
        F.avg("res_rate").alias("_state_price")
    )
    columns = ["vehicle_id", "transaction_date", "postal_code", "state"]
    level = F.when(F.col("_zip_price").isNotNull(), "zip").when(F.col("_state_price").isNotNull(), "state")
    return (
        ev.select(
            *columns,
            _zip_key("postal_code").alias("_zip"),
            _state_key("state").alias("_state"),
            F.year("transaction_date").alias("_year"),
        )
        .join(by_zip, ["_zip", "_year"], "left")
        .join(by_state, ["_state", "_year"], "left")
        .select(
            *columns,
            F.coalesce("_zip_price", "_state_price").alias("home_price"),
            level.otherwise("none").alias("price_level"),
        )
    )


def demand_weighted_region_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regional price per year in which large utilities weigh more than small ones."""
    return sales_weighted_prices(
        rates.clean_rates(spark, data_dir), read_table(spark, data_dir, "utility_sales")
    )


def ev_home_charging_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """What charging at home costs the owner in each EV transaction."""
    return home_prices(
        read_table(spark, data_dir, "ev_registrations"), rates.ingest_rate_files(spark, data_dir)
    )


# ------------------------------------------------------------------ reference SQL

_SOLD = ", ".join(
    f"sum(CASE WHEN isnan({mwh}) OR {mwh} < 0 THEN 0 ELSE coalesce({mwh}, 0) END) AS {c}_mwh"
    for c in CLASSES
    for mwh in [f"TRY_CAST(trim(replace({c}_mwh, ',', '')) AS DOUBLE)"]
)
_CLASS_PRICES = ", ".join(
    f"sum({c}_rate * {c}_mwh) / nullif(sum({c}_mwh), 0) AS {c}_price" for c in CLASSES
)

DEMAND_WEIGHTED_REGION_PRICE_SQL = f"""
WITH p AS (
  SELECT region, eiaid, state, year, avg(comm_rate) AS comm_rate, avg(ind_rate) AS ind_rate, avg(res_rate) AS res_rate
  FROM ({rates.CLEAN_RATES_SQL}) GROUP BY ALL
),
s AS (
  SELECT eiaid, upper(trim(state)) AS state, sales_year AS year, {_SOLD}
  FROM (SELECT DISTINCT * FROM utility_sales) GROUP BY ALL
),
u AS (
  SELECT region, p.year, comm_rate, ind_rate, res_rate, coalesce(comm_mwh, 0) AS comm_mwh,
         coalesce(ind_mwh, 0) AS ind_mwh, coalesce(res_mwh, 0) AS res_mwh
  FROM p LEFT JOIN s ON s.eiaid = p.eiaid AND s.state = p.state AND s.year = p.year
)
SELECT region, year, {_CLASS_PRICES},
       sum(comm_rate * comm_mwh + ind_rate * ind_mwh + res_rate * res_mwh)
         / nullif(sum(comm_mwh + ind_mwh + res_mwh), 0) AS price,
       sum(comm_mwh + ind_mwh + res_mwh) AS sales_mwh
FROM u GROUP BY region, year
"""

EV_HOME_CHARGING_PRICE_SQL = f"""
WITH r AS (
  SELECT CASE WHEN regexp_full_match(trim(zip), '[0-9]{{1,5}}') THEN lpad(trim(zip), 5, '0') END AS z,
         nullif(upper(trim(state)), '') AS s, year AS y, res_rate
  FROM ({rates.INGEST_RATE_FILES_SQL}) WHERE res_rate > 0 AND NOT isnan(res_rate)
),
bz AS (SELECT z, y, avg(res_rate) AS price FROM r GROUP BY z, y),
bs AS (SELECT s, y, avg(res_rate) AS price FROM r GROUP BY s, y)
SELECT vehicle_id, transaction_date, postal_code, state, coalesce(bz.price, bs.price) AS home_price,
       CASE WHEN bz.price IS NOT NULL THEN 'zip' WHEN bs.price IS NOT NULL THEN 'state' ELSE 'none' END AS price_level
FROM ev_registrations e
LEFT JOIN bz ON bz.y = year(transaction_date) AND regexp_full_match(trim(postal_code), '[0-9]{{1,5}}')
            AND bz.z = lpad(trim(postal_code), 5, '0')
LEFT JOIN bs ON bs.y = year(transaction_date) AND bs.s = upper(trim(state))
"""
