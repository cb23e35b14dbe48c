"""Streaming query builders."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from voltlens.functions.parsing import nan_to_null, strip_commas
from voltlens.operators import cleaning, upsert
from voltlens.plans.ev import adoption_counts
from voltlens.plans.rates import rate_means_by_region_year

Trigger = Mapping[str, object]


def _triggered(writer: DataStreamWriter, trigger: Trigger | None) -> DataStreamWriter:
    return writer.trigger(**dict(trigger)) if trigger else writer


def _overwrite_each_batch(path: str) -> Callable[[DataFrame, int], None]:
    """foreachBatch sink that replaces a small, key-bounded result table."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(path)

    return write


def start_append(
    cleaned: DataFrame, table_path: str, checkpoint_path: str, trigger: Trigger | None = None
) -> StreamingQuery:
    """Append a row-wise cleaned stream to a Parquet table, exactly once."""
    writer = (
        cleaned.writeStream.format("parquet")
        .outputMode("append")
        .option("checkpointLocation", checkpoint_path)
    )
    return _triggered(writer, trigger).start(table_path)


def start_report(
    report: DataFrame, table_path: str, checkpoint_path: str, trigger: Trigger | None = None
) -> StreamingQuery:
    """Keep a streaming aggregate's full, key-bounded result current in a Parquet table."""
    writer = (
        report.writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint_path)
        .foreachBatch(_overwrite_each_batch(table_path))
    )
    return _triggered(writer, trigger).start()


# ------------------------------------------------------------------ grid readings


def start_clean_consumption(
    source: DataFrame, table_path: str, checkpoint_path: str, trigger: Trigger | None = None
) -> StreamingQuery:
    """Clean grid readings as they arrive and append them to the consumption table."""
    return start_append(cleaning.clean_consumption(source), table_path, checkpoint_path, trigger)


def region_year_demand(source: DataFrame) -> DataFrame:
    """Streaming aggregate: readings and mean known demand per (region, year)."""
    clean = cleaning.clean_consumption(source)
    return clean.groupBy("region", "year").agg(
        F.count(F.lit(1)).alias("readings"),
        F.avg(nan_to_null(F.col("demand_mw"))).alias("avg_demand"),
    )


def start_region_year_demand(
    source: DataFrame, table_path: str, checkpoint_path: str, trigger: Trigger | None = None
) -> StreamingQuery:
    """Keep running mean demand per region and year, late readings included."""
    return start_report(region_year_demand(source), table_path, checkpoint_path, trigger)


# A session stays open until just after this long without a reading.
_SESSION = "24 hours 1 microsecond"


def active_times(source: DataFrame) -> DataFrame:
    """Streaming aggregate: the spans in which an authority never paused for over a day.

    Spark keeps one state row per span and merges two when a late reading closes the gap.
    """
    return (
        source.select(strip_commas("balancing_authority").alias("balancing_authority"), "published_at")
        .groupBy("balancing_authority", F.session_window("published_at", _SESSION).alias("_active"))
        .agg(F.max("published_at").alias("last_seen"))
        .select("balancing_authority", F.col("_active.start").alias("first_seen"), "last_seen")
    )


def silences(active: DataFrame) -> DataFrame:
    """The gaps between an authority's active spans, and the one that lasts up to now.

    "Now" is the latest time any authority published at.
    """
    resumed = F.lead("first_seen").over(Window.partitionBy("balancing_authority").orderBy("first_seen"))
    now = active.agg(F.max("last_seen")).scalar()
    return (
        active.withColumn("resumed_at", resumed)
        .filter(F.col("resumed_at").isNotNull() | (F.col("last_seen") + F.expr("INTERVAL '24' HOUR") < now))
        .select("balancing_authority", F.col("last_seen").alias("silent_since"), "resumed_at")
    )


def start_silent_authorities(
    source: DataFrame, table_path: str, checkpoint_path: str, trigger: Trigger | None = None
) -> StreamingQuery:
    """Keep a report of silent authorities; late readings shorten, split or remove a silence."""

    def report(batch: DataFrame, batch_id: int) -> None:
        # One row per active span. Stored first, as the report reads it twice.
        batch.write.mode("overwrite").parquet(f"{table_path}-active")
        active = batch.sparkSession.read.schema(batch.schema).parquet(f"{table_path}-active")
        silences(active).write.mode("overwrite").parquet(table_path)

    writer = (
        active_times(source)
        .writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint_path)
        .foreachBatch(report)
    )
    return _triggered(writer, trigger).start()


def start_upsert_grid_readings(
    source: DataFrame,
    table_path: str,
    checkpoint_path: str,
    staging_root: str,
    quarantine_path: str,
    trigger: Trigger | None = None,
) -> StreamingQuery:
    """Merge each micro-batch of readings into the latest-revision keyed table."""

    def merge(batch: DataFrame, batch_id: int) -> None:
        upsert.merge_batch(
            batch.sparkSession, batch, table_path, staging_root, quarantine_path, batch_id
        )

    writer = source.writeStream.option("checkpointLocation", checkpoint_path).foreachBatch(merge)
    return _triggered(writer, trigger).start()


# ------------------------------------------------------------------ EV and rates


def start_clean_ev(
    source: DataFrame,
    state_regions: DataFrame,
    table_path: str,
    checkpoint_path: str,
    trigger: Trigger | None = None,
) -> StreamingQuery:
    """Clean EV transactions as they are recorded and append complete, mapped rows."""
    return start_append(
        cleaning.clean_ev(source, state_regions), table_path, checkpoint_path, trigger
    )


def start_ev_adoption_report(
    source: DataFrame,
    state_regions: DataFrame,
    table_path: str,
    checkpoint_path: str,
    trigger: Trigger | None = None,
) -> StreamingQuery:
    """Maintain the regional EV adoption report as transactions arrive."""
    report = adoption_counts(cleaning.clean_ev(source, state_regions))
    return start_report(report, table_path, checkpoint_path, trigger)


def start_rates_by_region_year(
    source: DataFrame,
    state_regions: DataFrame,
    table_path: str,
    checkpoint_path: str,
    trigger: Trigger | None = None,
) -> StreamingQuery:
    """Update regional rate averages as yearly rate files land."""
    report = rate_means_by_region_year(cleaning.clean_rates(source, state_regions))
    return start_report(report, table_path, checkpoint_path, trigger)
