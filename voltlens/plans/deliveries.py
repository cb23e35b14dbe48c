"""Loading grid delivery files one after another into a lasting table of latest revisions.

A delivery is logged before it is merged, while the table still shows what earlier ones
stored. A load that stops halfway is therefore repeated without harm: a delivery that has its
log entry keeps it, and merging it again leaves the table as it is.
"""

from __future__ import annotations

import uuid
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltlens.operators import upsert
from voltlens.plans.consumption import date_sql
from voltlens.plans.revisions import PREFERENCE_ORDER_SQL
from voltlens.sources.sinks import checkpoint_root, write_report
from voltlens.sources.tables import partition_folders, path_exists, read_table

LOG_SCHEMA = f"source_file string, {upsert.CHANGES_SCHEMA}"
# Files of this many rows let all cores read one delivery together.
FILE_ROWS = 100_000


def load_delivery(spark: SparkSession, raw: DataFrame, table: str, delivery: str) -> None:
    """Log one delivery and merge it into the lasting table under ``table``.

    Rows without a usable key are kept under ``quarantine``, by delivery. Loading a delivery
    again changes neither the table nor its log entry.
    """
    name = quote(delivery, safe="")
    readings, staging = f"{table}/readings", f"{table}/staging"
    entry = f"{table}/log/delivery-{name}"
    if not path_exists(spark, f"{entry}/_SUCCESS"):
        changes = upsert.count_changes(spark, raw, readings, staging)
        write_report(changes.select(F.lit(delivery).alias("source_file"), "*"), entry, fmt="parquet")
    upsert.merge_batch(spark, raw, readings, staging, f"{table}/quarantine", name)


def load_deliveries(spark: SparkSession, raw: DataFrame, table: str) -> DataFrame:
    """Load every ``source_file`` of ``raw`` in ascending order; returns the delivery log.

    The rows are first written once, divided by delivery and month of reading. Each delivery is
    then read from its own folder: loading one reads no other, its months are pruned like those
    of the table, and Spark knows how small a revision is, so that it joins one without moving
    the stored months.
    """
    incoming = f"{table}/incoming/{uuid.uuid4().hex}"
    dated = upsert.with_revision_key(raw).select(*raw.columns, *upsert.PARTITIONS)
    parts = ["delivery", *upsert.PARTITIONS]
    divided = dated.withColumn("delivery", F.col("source_file")).hint("rebalance", *parts)
    divided.write.option("maxRecordsPerFile", FILE_ROWS).partitionBy(*parts).parquet(incoming)
    for name, folder in sorted(partition_folders(spark, incoming).items()):
        load_delivery(spark, spark.read.schema(dated.schema).parquet(folder), table, name)
    return read_delivery_log(spark, table)


def read_delivery_log(spark: SparkSession, table: str) -> DataFrame:
    """What each delivery changed: its rows, rejected rows, and new, replaced and kept keys."""
    if not path_exists(spark, f"{table}/log"):
        return spark.createDataFrame([], LOG_SCHEMA)
    return spark.read.schema(LOG_SCHEMA).option("recursiveFileLookup", True).parquet(f"{table}/log")


def load_grid_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """The log of loading all grid deliveries into a new table in the checkpoint folder."""
    table = f"{checkpoint_root(spark)}/voltlens/load_grid_deliveries/{uuid.uuid4().hex}"
    return load_deliveries(spark, read_table(spark, data_dir, "grid_hourly"), table)


# ------------------------------------------------------------------ reference SQL

# Replays the deliveries: each key's best row per file, compared with the best of earlier files.
LOAD_GRID_DELIVERIES_SQL = f"""
WITH k AS (
  SELECT *, replace(balancing_authority, ',', '') AS ka, {date_sql('data_date')} AS kd FROM grid_hourly
),
ranked AS (
  SELECT ka, kd, hour_number, source_file,
         row_number() OVER (PARTITION BY ka, kd, hour_number ORDER BY {PREFERENCE_ORDER_SQL}) AS place
  FROM k WHERE ka IS NOT NULL AND kd IS NOT NULL AND hour_number IS NOT NULL
),
best AS (
  SELECT ka, kd, hour_number, source_file, min(place) AS place FROM ranked GROUP BY ALL
),
compared AS (
  SELECT source_file, place, min(place) OVER (
           PARTITION BY ka, kd, hour_number ORDER BY source_file
           ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS stored
  FROM best
),
changes AS (
  SELECT source_file, count_if(stored IS NULL) AS new_keys, count_if(place < stored) AS replaced_keys,
         count_if(place > stored) AS kept_keys
  FROM compared GROUP BY source_file
)
SELECT k.source_file, count(*) AS rows,
       CAST(count_if(ka IS NULL OR kd IS NULL OR hour_number IS NULL) AS BIGINT) AS rejected_rows,
       CAST(coalesce(any_value(new_keys), 0) AS BIGINT) AS new_keys,
       CAST(coalesce(any_value(replaced_keys), 0) AS BIGINT) AS replaced_keys,
       CAST(coalesce(any_value(kept_keys), 0) AS BIGINT) AS kept_keys
FROM k LEFT JOIN changes USING (source_file) GROUP BY k.source_file
"""
