"""Keeping the latest published revision of each authority-hour.

Grid readings are re-published: a revision repeats an authority, date and hour with a
later ``published_at`` and changed values. The keyed table holds, per key, the raw row
that wins under a total order, so merging is associative, commutative and idempotent:
merging batches in any order, or re-running one, gives the same table.

Order of preference for one key: latest ``published_at``; then the greatest
``demand_mw``, ``demand_forecast_mw``, ``net_generation_mw`` and ``source_file`` texts;
remaining raw columns only break exact ties deterministically. NULL sorts lowest.

The reduction is a single ``max(struct)`` aggregate per key, which Spark combines
map-side, so repeats and revisions of one key shuffle as one record per task.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltlens import schemas
from voltlens.functions import parsing as P
from voltlens.operators.cleaning import clean_consumption

KEY = ["_key_authority", "_key_date", "hour_number"]
# The keyed table is partitioned by the reading's year and month, so a late revision
# rewrites one month of readings, not a year.
PARTITIONS = ["_key_year", "_key_month"]
# Tie-break order: what decides a winner first comes first in the struct.
PREFERENCE = [
    "published_at",
    "demand_mw",
    "demand_forecast_mw",
    "net_generation_mw",
    "source_file",
    "local_time_end",
    "region",
    "data_date",
    "balancing_authority",
]
RAW_COLUMNS = [f.name for f in schemas.GRID_HOURLY.fields]
CHANGES_SCHEMA = "rows bigint, rejected_rows bigint, new_keys bigint, replaced_keys bigint, kept_keys bigint"
UPSERT_COLUMNS = [
    "balancing_authority",
    "data_date",
    "hour_number",
    "year",
    "month_year",
    "local_date",
    "local_time",
    "demand_forecast_mw",
    "demand_mw",
    "net_generation_mw",
    "region",
    "forecast_higher",
    "published_at",
    "source_file",
]


def revision_key() -> dict[str, F.Column]:
    """The parts of the key that are parsed from raw text, by column name."""
    return {
        "_key_authority": P.strip_commas("balancing_authority"),
        "_key_date": P.parse_mdy_date(P.strip_commas("data_date")),
    }


def with_revision_key(raw: DataFrame) -> DataFrame:
    """Raw rows plus their parsed key (authority without commas, parsed date, hour).

    Rows stored by month have their partition columns already. These are kept, so that a filter
    on months opens no file of another.
    """
    keyed = raw.withColumns(revision_key())
    return keyed if set(PARTITIONS) <= set(raw.columns) else _with_partitions(keyed)


def _with_partitions(keyed: DataFrame) -> DataFrame:
    return keyed.withColumns({"_key_year": F.year("_key_date"), "_key_month": F.month("_key_date")})


def _key_complete() -> F.Column:
    return (
        F.col("_key_authority").isNotNull()
        & F.col("_key_date").isNotNull()
        & F.col("hour_number").isNotNull()
    )


def unkeyed_rows(raw: DataFrame) -> DataFrame:
    """Raw rows whose key cannot be formed (a key part is NULL or the date does not parse)."""
    return with_revision_key(raw).filter(~_key_complete()).select(*RAW_COLUMNS)


def latest_revisions(keyed_raw: DataFrame, per: tuple[str, ...] = ()) -> DataFrame:
    """One raw row per key: the winning revision, with its key and partition columns.

    With columns in ``per``, one row per key and distinct values of these. Input must carry the key columns of :func:`with_revision_key`; rows with an
    incomplete key are left out.
    """
    winner = F.max(F.struct(*[F.col(c) for c in PREFERENCE + ["hour_number"]])).alias("w")
    latest = (
        keyed_raw.filter(_key_complete())
        .groupBy(*KEY, *per)
        .agg(winner)
        .select(*KEY, *[F.col(f"w.{c}").alias(c) for c in RAW_COLUMNS if c != "hour_number"])
    )
    return _with_partitions(latest).select(*RAW_COLUMNS, *KEY[:2], *PARTITIONS)


def cleaned_view(latest: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """The keyed table as typed rows: the winning raw rows cleaned like the consumption table.

    Columns named in ``keep`` follow unchanged.
    """
    return clean_consumption(latest, keep=("published_at", "source_file", *keep)).select(*UPSERT_COLUMNS, *keep)


def current_readings(raw: DataFrame) -> DataFrame:
    """The typed readings that a keyed table would hold after merging ``raw``, without storing it."""
    return cleaned_view(latest_revisions(with_revision_key(raw)))


def _remove_own_dir(spark: SparkSession, path: str) -> None:
    """Delete a staging folder this module created (through Hadoop's file system API)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(hpath, True)


def _stored_months(spark: SparkSession, table_path: str, months: list) -> list:
    """Those of the (year, month) pairs that the table has a partition for."""
    jvm = spark.sparkContext._jvm
    fs = jvm.org.apache.hadoop.fs.Path(table_path).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    folder = "{}/{}={}/{}={}"
    return [
        (year, month)
        for year, month in months
        if fs.exists(jvm.org.apache.hadoop.fs.Path(folder.format(table_path, PARTITIONS[0], year, PARTITIONS[1], month)))
    ]


def _mark_applied(spark: SparkSession, stage: str) -> None:
    """Note that the table holds everything in ``stage``, which is then never applied again.

    A stage is marked before it is deleted: if deleting stops halfway, what is left of it must
    not replace whole partitions.
    """
    marker = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(stage, "_applied")
    marker.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).create(marker).close()


def _finish_interrupted(spark: SparkSession, staging_root: str, table_path: str) -> None:
    """Apply merges that were staged completely but maybe not written to the table.

    Such a stage holds all rows of its partitions, so applying it again does no harm. It is
    then marked, and stays where it is.
    """
    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(staging_root)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    for stage in fs.listStatus(root) if fs.exists(root) else []:
        done = jvm.org.apache.hadoop.fs.Path(stage.getPath(), "_SUCCESS")
        applied = jvm.org.apache.hadoop.fs.Path(stage.getPath(), "_applied")
        if fs.exists(done) and not fs.exists(applied):
            _overwrite_partitions(spark.read.parquet(stage.getPath().toString()), table_path)
            _mark_applied(spark, stage.getPath().toString())


def _in_partitions(months: list) -> F.Column:
    """Filter on literal partition values, so that a scan opens no other partition."""
    found = F.lit(False)
    for year, month in months:
        found = found | ((F.col(PARTITIONS[0]) == year) & (F.col(PARTITIONS[1]) == month))
    return found


def _contest(spark: SparkSession, keyed: DataFrame, table_path: str, months: list) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The batch's rows in ``months``, the stored rows that share a key with them, and all others stored there."""
    rows = keyed.filter(_key_complete() & _in_partitions(months)).select(*RAW_COLUMNS, *KEY[:2], *PARTITIONS)
    current = spark.read.schema(rows.schema).parquet(table_path).filter(_in_partitions(months))
    keys = rows.select(*KEY)
    return rows, current.join(keys, KEY, "left_semi"), current.join(keys, KEY, "left_anti")


def merge_batch(
    spark: SparkSession,
    batch_raw: DataFrame,
    table_path: str,
    staging_root: str,
    quarantine_path: str | None = None,
    batch_id: str | int | None = None,
) -> None:
    """Merge a batch of raw grid readings into the keyed table at ``table_path``.

    Only the (year, month) partitions the batch touches are read and rewritten (dynamic
    partition overwrite). Months that the table doesn't have yet are written directly. The
    others are staged under ``staging_root`` first and stay there until the table holds them:
    if a merge is interrupted while it replaces partitions, the next one starts by finishing
    it. Use one ``staging_root`` per table. Stored rows whose key isn't in the batch are copied
    without being compared, so a few revisions of a large month cost little more than its copy.

    Rows with an unparseable key go to ``quarantine_path``, one sub-folder per
    ``batch_id``, which is needed then and is overwritten on a re-run.
    """
    if quarantine_path is not None and batch_id is None:
        raise ValueError("quarantined rows need a batch_id, or a repeated batch would add them again")
    _finish_interrupted(spark, staging_root, table_path)
    keyed = with_revision_key(batch_raw)
    if quarantine_path is not None:
        bad = keyed.filter(~_key_complete()).select(*RAW_COLUMNS)
        bad.write.mode("overwrite").parquet(f"{quarantine_path.rstrip('/')}/batch={batch_id}")
    months = [tuple(r) for r in keyed.filter(_key_complete()).select(*PARTITIONS).distinct().collect()]
    stored = _stored_months(spark, table_path, months)
    if stored:
        rows, rivals, others = _contest(spark, keyed, table_path, stored)
        merged = others.select(*rows.columns).unionByName(latest_revisions(rows.unionByName(rivals)))
        stage = f"{staging_root.rstrip('/')}/merge-{uuid.uuid4().hex}"
        merged.write.parquet(stage)
        _overwrite_partitions(spark.read.schema(merged.schema).parquet(stage), table_path)
        _mark_applied(spark, stage)
        _remove_own_dir(spark, stage)
    if len(stored) < len(months):
        # Nothing to merge with and nothing being read: write the partitions directly.
        _overwrite_partitions(latest_revisions(keyed.filter(~_in_partitions(stored))), table_path)


def count_changes(spark: SparkSession, batch_raw: DataFrame, table_path: str, staging_root: str) -> DataFrame:
    """What merging a batch would change, as one row: its ``rows``, ``rejected_rows`` without a
    usable key, and its distinct keys that are new, that replace a stored row, and whose stored
    row is kept."""
    _finish_interrupted(spark, staging_root, table_path)
    keyed = with_revision_key(batch_raw)
    # A key lies in one month, so the keys of the months add up.
    by_month = keyed.groupBy(*PARTITIONS).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(~_key_complete()).alias("rejected"),
        F.count_distinct(*KEY).alias("keys"),
    ).collect()
    stored = _stored_months(spark, table_path, [(r[0], r[1]) for r in by_month if r["keys"]])
    replaced = kept = 0
    if stored:
        rows, rivals, _ = _contest(spark, keyed, table_path, stored)
        rivals = rivals.withColumn("_stored", F.lit(True))
        winner = F.max(F.struct(*PREFERENCE, "_stored"))["_stored"]
        known = (
            rows.withColumn("_stored", F.lit(False))
            .unionByName(rivals)
            .groupBy(*KEY)
            .agg(F.bool_or("_stored").alias("known"), winner.alias("kept"))
            .filter("known")
        )
        replaced, kept = known.agg(F.count_if(~F.col("kept")), F.count_if("kept")).first()
    total, rejected, keys = (sum(r[c] for r in by_month) for c in ("rows", "rejected", "keys"))
    return spark.createDataFrame([(total, rejected, keys - replaced - kept, replaced, kept)], CHANGES_SCHEMA)


def _overwrite_partitions(df: DataFrame, table_path: str) -> None:
    """Replace exactly the (year, month) partitions present in ``df``; others stay untouched.

    The rebalance hint lets adaptive execution size the write tasks per partition value:
    a hot month is split across several tasks and small months share one, so each month
    gets a few well-sized files instead of one file per upstream task.
    """
    (
        df.hint("rebalance", *PARTITIONS)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*PARTITIONS)
        .parquet(table_path)
    )


def read_keyed_table(spark: SparkSession, table_path: str) -> DataFrame:
    """The keyed table's current contents as typed rows."""
    return cleaned_view(spark.read.parquet(table_path))
