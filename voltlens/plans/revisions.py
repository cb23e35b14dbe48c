"""Grid revisions: merging readings into a table of the latest revision per
authority-hour.

The registered job merges the whole grid feed as one batch into a fresh keyed table in
the cluster's checkpoint folder and returns that table's typed rows; ``merge_batch``
serves any batching (daily deliveries, revision files, stream micro-batches), and the
result does not depend on how rows are split into batches or in which order they come.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltlens.operators import upsert
from voltlens.plans.consumption import clean_consumption_sql, date_sql
from voltlens.sources.sinks import checkpoint_root
from voltlens.sources.tables import read_table


def upsert_grid_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest published revision of each authority-hour, after merging all grid readings."""
    root = f"{checkpoint_root(spark)}/voltlens/upsert_grid_readings/{uuid.uuid4().hex}"
    upsert.merge_batch(
        spark,
        read_table(spark, data_dir, "grid_hourly"),
        table_path=f"{root}/table",
        staging_root=f"{root}/staging",
        quarantine_path=f"{root}/quarantine",
        batch_id=0,
    )
    return upsert.read_keyed_table(spark, f"{root}/table")


def revision_summary(raw: DataFrame) -> DataFrame:
    """Per delivery file: rows, rows without a usable key, rows that are their key's
    latest revision, and rows superseded (by a later revision or as a repeat).

    Two aggregations of the feed -- rows per file, and latest-revision winners per file --
    each reduced to one row per file before they meet, so the join is tiny.
    """
    keyed = upsert.with_revision_key(raw)
    complete = (
        F.col("_key_authority").isNotNull()
        & F.col("_key_date").isNotNull()
        & F.col("hour_number").isNotNull()
    )
    totals = keyed.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(~complete).alias("unkeyed_rows"),
    )
    winners = (
        upsert.latest_revisions(keyed).groupBy("source_file").agg(F.count(F.lit(1)).alias("latest_rows"))
    )
    return (
        totals.join(winners, "source_file", "left")
        .withColumn("latest_rows", F.coalesce(F.col("latest_rows"), F.lit(0)).cast("bigint"))
        .withColumn(
            "superseded_rows", F.col("rows") - F.col("unkeyed_rows") - F.col("latest_rows")
        )
        .select("source_file", "rows", "unkeyed_rows", "latest_rows", "superseded_rows")
    )


def grid_revision_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each grid delivery file is still current after later revisions."""
    return revision_summary(read_table(spark, data_dir, "grid_hourly"))


# ------------------------------------------------------------------ reference SQL

PREFERENCE_ORDER_SQL = ", ".join(f"{c} DESC NULLS LAST" for c in upsert.PREFERENCE)

UPSERT_GRID_READINGS_SQL = f"""
WITH k AS (
  SELECT *, replace(balancing_authority, ',', '') AS ka, {date_sql('data_date')} AS kd
  FROM grid_hourly
),
latest AS (
  SELECT * EXCLUDE (ka, kd) FROM k
  WHERE ka IS NOT NULL AND kd IS NOT NULL AND hour_number IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY ka, kd, hour_number ORDER BY {PREFERENCE_ORDER_SQL}) = 1
)
SELECT balancing_authority, data_date, hour_number, year, month_year, local_date, local_time,
       demand_forecast_mw, demand_mw, net_generation_mw, region, forecast_higher,
       published_at, source_file
FROM ({clean_consumption_sql('latest', ('published_at', 'source_file'))})
"""

GRID_REVISION_SUMMARY_SQL = f"""
WITH k AS (
  SELECT *, replace(balancing_authority, ',', '') AS ka, {date_sql('data_date')} AS kd
  FROM grid_hourly
),
latest AS (
  SELECT source_file FROM k
  WHERE ka IS NOT NULL AND kd IS NOT NULL AND hour_number IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY ka, kd, hour_number ORDER BY {PREFERENCE_ORDER_SQL}) = 1
),
w AS (SELECT source_file, count(*) AS latest_rows FROM latest GROUP BY source_file),
t AS (
  SELECT source_file, count(*) AS rows,
         count_if(ka IS NULL OR kd IS NULL OR hour_number IS NULL) AS unkeyed_rows
  FROM k GROUP BY source_file
)
SELECT t.source_file, CAST(t.rows AS BIGINT) AS rows, CAST(t.unkeyed_rows AS BIGINT) AS unkeyed_rows,
       CAST(coalesce(w.latest_rows, 0) AS BIGINT) AS latest_rows,
       CAST(t.rows - t.unkeyed_rows - coalesce(w.latest_rows, 0) AS BIGINT) AS superseded_rows
FROM t LEFT JOIN w ON t.source_file = w.source_file
"""
