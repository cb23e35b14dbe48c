"""Writing results.

Detail tables are written in parallel, one file per task and optionally partitioned, so
no stage funnels into a single task. Only reports whose size is bounded by their grouping
keys (regions, years, months, hours) are written as a single CSV file.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints and intermediate tables.

    Read from the session (``spark.checkpoint.dir``); jobs never invent a local folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by the cluster"
        )
    return root.rstrip("/")


def new_folder(spark: SparkSession, name: str) -> str:
    """A fresh place for the tables of one run of job ``name``, in the shared folder."""
    return f"{checkpoint_root(spark)}/voltlens/{name}/{uuid.uuid4().hex}"


# Text keeps its outer spaces in CSV files, or 'NW' and 'NW ' would become one region.
_CSV_OPTIONS = {"header": True, "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}


def write_table(
    df: DataFrame,
    path: str,
    partition_by: Sequence[str] | None = None,
    mode: str = "overwrite",
    fmt: str = "parquet",
) -> None:
    """Write a detail table in parallel, replacing earlier output by default.

    With partition columns, rows are gathered by them first, so that a partition gets a few
    files of a good size instead of one from every task; large partitions are split.
    """
    if partition_by:
        df = df.hint("rebalance", *partition_by)
    writer = df.write.mode(mode).format(fmt)
    if fmt == "csv":
        writer = writer.options(**_CSV_OPTIONS)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)


def write_and_reread(df: DataFrame, path: str, partition_by: Sequence[str] | None = None) -> DataFrame:
    """Write a detail table as Parquet and return it as stored, so that it is computed once."""
    write_table(df, path, partition_by)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


def write_report(df: DataFrame, path: str, fmt: str = "csv") -> None:
    """Write a small, key-bounded report as one headered file, replacing earlier output.

    Use only for outputs whose row count is bounded by low-cardinality keys; detail
    tables go through :func:`write_table`.
    """
    writer = df.coalesce(1).write.mode("overwrite").format(fmt)
    if fmt == "csv":
        writer = writer.options(**_CSV_OPTIONS)
    writer.save(path)


def write_many(df: DataFrame, paths: Iterable[str], fmt: str = "csv") -> None:
    """Write the same table to several destinations, computing it only once."""
    paths = list(paths)
    if not paths:
        return
    cached = df.persist()
    try:
        for path in paths:
            write_table(cached, path, fmt=fmt)
    finally:
        cached.unpersist()
