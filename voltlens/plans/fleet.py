"""Where electric vehicles live, and how long their owners keep them.

A vehicle's transactions are ordered by transaction date, then the time they were recorded,
then state. States are compared in upper case without outer spaces; transactions without a
state say nothing about where a vehicle lives.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from voltlens.functions.regions import with_region
from voltlens.plans.ev import ADOPTION_YEARS
from voltlens.sources.tables import read_table

_ORDER = ["transaction_date", "recorded_at", "state"]


def _residences(raw: DataFrame) -> DataFrame:
    state = F.upper(F.trim("state"))
    return raw.select(
        "vehicle_id", "transaction_date", "recorded_at", F.when(state != "", state).alias("state")
    )


def state_moves(raw: DataFrame, state_regions: DataFrame) -> DataFrame:
    """One row per two successive transactions of a vehicle in different states.

    Moves are numbered per vehicle from 1. Regions are 'Unknown' for states without one, and
    moves within a region stay in.
    """
    history = Window.partitionBy("vehicle_id").orderBy(*_ORDER)
    moves = (
        _residences(raw)
        .filter(F.col("state").isNotNull())
        .withColumn("from_state", F.lag("state").over(history))
        .filter(F.col("from_state") != F.col("state"))
        .select(
            "vehicle_id",
            F.row_number().over(history).alias("move_number"),
            F.col("transaction_date").alias("moved_on"),
            "from_state",
            F.col("state").alias("to_state"),
        )
    )
    moves = with_region(moves, state_regions, "from_state", "from_region", default="Unknown")
    return with_region(moves, state_regions, "to_state", "to_region", default="Unknown")


def fleet_by_region(
    raw: DataFrame, state_regions: DataFrame, years: tuple[int, int] = ADOPTION_YEARS
) -> DataFrame:
    """Vehicles living in each region at the end of each year.

    A vehicle counts from its first transaction on, in the region of its last known state up
    to that day; 'Unknown' when no state is known or the state has no region. Vehicles never
    leave the count. Each vehicle becomes one row with its state at the end of every year, and
    vehicles are counted per state before regions are attached.
    """
    seen = F.year("transaction_date")
    known = F.col("state").isNotNull()
    span = range(years[0], years[1] + 1)
    vehicles = (
        _residences(raw)
        .groupBy("vehicle_id")
        .agg(
            F.min(seen).alias("first_year"),
            *[F.max(F.when(known & (seen <= year), F.struct(*_ORDER))).alias(f"last_{year}") for year in span],
        )
    )
    homes = [F.struct(F.lit(year).alias("year"), F.col(f"last_{year}.state").alias("state")) for year in span]
    by_state = (
        vehicles.select("first_year", F.inline(F.array(*homes)))
        .filter(F.col("first_year") <= F.col("year"))
        .groupBy("year", "state")
        .agg(F.count(F.lit(1)).alias("vehicles"))
    )
    return (
        with_region(by_state, state_regions, default="Unknown")
        .groupBy("region", "year")
        .agg(F.sum("vehicles").alias("vehicles"))
    )


def holding_times(raw: DataFrame) -> DataFrame:
    """Per make and number of days, how many owners parted with a vehicle after that time.

    A vehicle's first transaction begins an ownership; each later day with a title transfer ends
    it and begins the next. Last ownerships are still open on the latest day of the table: they
    count among those at risk of ending up to then. ``kept_share`` estimates the share of
    owners who keep a vehicle longer (Kaplan and Meier's estimator). A make brings one row per
    number of days to its window, however many vehicles it has.
    """
    day = F.col("transaction_date")
    sold = F.collect_set(F.when(F.col("transaction_type") == "Transfer Title", day))
    owners = raw.groupBy("vehicle_id", "make").agg(F.array_sort(F.array_union(F.array(F.min(day)), sold)).alias("begun"))
    ended_on = F.get("begun", F.col("pos") + 1)
    last_day = raw.agg(F.max(day)).scalar()
    lasted = (
        owners.select("make", "begun", F.posexplode("begun"))
        .select("make", F.datediff(F.coalesce(ended_on, last_day), "col").alias("days"), ended_on.alias("ended_on"))
        .groupBy("make", "days")
        .agg(F.count(F.lit(1)).alias("_owners"), F.count("ended_on").alias("ended"))
    )
    longest_first = Window.partitionBy("make").orderBy(F.desc("days"))
    shortest_first = Window.partitionBy("make").orderBy("days")
    return (
        lasted.withColumn("at_risk", F.sum("_owners").over(longest_first))
        .withColumn("kept_share", F.product(1 - F.col("ended") / F.col("at_risk")).over(shortest_first))
        .filter(F.col("ended") > 0)
        .select("make", "days", "at_risk", "ended", "kept_share")
    )


def ev_state_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vehicles that changed their state of residence, and the regions they left and joined."""
    return state_moves(
        read_table(spark, data_dir, "ev_registrations"), read_table(spark, data_dir, "state_regions")
    )


def ev_fleet_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stock of electric vehicles per region at the end of each year, 2016-2021."""
    return fleet_by_region(
        read_table(spark, data_dir, "ev_registrations"), read_table(spark, data_dir, "state_regions")
    )


def ev_holding_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """How long owners keep an electric vehicle, by make."""
    return holding_times(read_table(spark, data_dir, "ev_registrations"))


# ------------------------------------------------------------------ reference SQL

EV_HOLDING_TIME_SQL = """
WITH f AS (SELECT vehicle_id, make, min(transaction_date) AS day FROM ev_registrations GROUP BY ALL),
b AS (
  SELECT * FROM f UNION
  SELECT vehicle_id, make, transaction_date FROM ev_registrations WHERE transaction_type = 'Transfer Title'
),
o AS (SELECT make, day, lead(day) OVER (PARTITION BY vehicle_id, make ORDER BY day) AS ended_on FROM b),
t AS (
  SELECT make, coalesce(ended_on, (SELECT max(transaction_date) FROM ev_registrations)) - day AS days,
         count(*) AS owners, count(ended_on) AS ended
  FROM o GROUP BY ALL
),
r AS (
  SELECT make, days, ended, sum(owners) OVER (PARTITION BY make ORDER BY days DESC) AS at_risk FROM t
),
k AS (SELECT *, product(1 - ended / at_risk) OVER (PARTITION BY make ORDER BY days) AS kept_share FROM r)
SELECT make, CAST(days AS INTEGER) AS days, CAST(at_risk AS BIGINT) AS at_risk, ended, kept_share
FROM k WHERE ended > 0
"""

EV_STATE_MOVES_SQL = """
WITH t AS (
  SELECT vehicle_id, transaction_date, recorded_at, upper(trim(state)) AS state
  FROM ev_registrations WHERE trim(state) <> ''
),
m AS (
  SELECT *, lag(state) OVER (PARTITION BY vehicle_id ORDER BY transaction_date, recorded_at, state) AS from_state
  FROM t
)
SELECT vehicle_id,
       CAST(row_number() OVER (PARTITION BY vehicle_id ORDER BY transaction_date, recorded_at, state) AS INTEGER) AS move_number,
       transaction_date AS moved_on, from_state, state AS to_state,
       coalesce(f.region, 'Unknown') AS from_region, coalesce(g.region, 'Unknown') AS to_region
FROM (SELECT * FROM m WHERE from_state <> state) k
LEFT JOIN state_regions f ON f.state_code = from_state
LEFT JOIN state_regions g ON g.state_code = state
"""

EV_FLEET_BY_REGION_SQL = """
WITH y AS (SELECT CAST(unnest(range(2016, 2022)) AS INTEGER) AS year),
v AS (
  SELECT vehicle_id, year,
         arg_max(upper(trim(state)), (transaction_date, recorded_at, upper(trim(state))))
           FILTER (WHERE trim(state) <> '') AS state
  FROM y JOIN ev_registrations ON year(transaction_date) <= year
  GROUP BY vehicle_id, year
)
SELECT coalesce(region, 'Unknown') AS region, year, CAST(count(*) AS BIGINT) AS vehicles
FROM v LEFT JOIN state_regions ON state_code = state GROUP BY ALL
"""
