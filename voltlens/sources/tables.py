"""Scans of the raw tables.

Tables live as ``<data_dir>/<name>.parquet`` (a file or a directory of part files). Every
scan declares its schema, so Spark never samples the data to infer types, and Catalyst can
prune columns and push filters into the Parquet reader.
"""

from __future__ import annotations

import os
from collections.abc import Iterable
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from voltlens import schemas

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` under ``data_dir``."""
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Batch scan of a raw table with its declared schema."""
    return spark.read.schema(schemas.RAW_TABLES[name]).parquet(table_path(data_dir, name))


def read_stored_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Batch scan with the columns and types the files hold, for profiles of what arrived."""
    return spark.read.parquet(table_path(data_dir, name))


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, in any store that Spark can read."""
    location = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return location.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(location)


def finished_folders(spark: SparkSession, path: str) -> list[str]:
    """Folders under ``path`` whose write was completed, in order of their names."""
    root = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    store = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    found = [str(f.getPath()) for f in store.listStatus(root)] if store.exists(root) else []
    return sorted(f for f in found if path_exists(spark, f"{f}/_SUCCESS"))


def partition_folders(spark: SparkSession, path: str) -> dict[str | None, str]:
    """The folders of a table's first partition column, by its value as text."""
    root = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    store = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    folders = [f.getPath() for f in store.listStatus(root) if f.isDirectory() and "=" in f.getPath().getName()]
    values = {f.getName().partition("=")[2]: str(f) for f in folders}
    return {None if v == _NULL_PARTITION else unquote(v): folder for v, folder in values.items()}


def stream_table(
    spark: SparkSession, data_dir: str, name: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Streaming scan of a raw table: every Parquet file that lands in it is new input.

    The path is given as a glob so that a table stored as one file and a table stored as
    a growing directory of part files are both valid stream sources.
    """
    path = table_path(data_dir, name)
    source = path if os.path.isdir(path) else path[:-1] + "[" + path[-1] + "]"
    reader = spark.readStream.schema(schemas.RAW_TABLES[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


def read_csv_typed(
    spark: SparkSession, paths: str | list[str], schema: T.StructType | str | None = None
) -> DataFrame:
    """Headered CSV with a declared schema; types are inferred only when none is given."""
    reader = spark.read.option("header", True).option("mode", "PERMISSIVE")
    if schema is not None:
        reader = reader.schema(schema)
    else:
        reader = reader.option("inferSchema", True)
    return reader.csv(paths)


def read_csv_strings(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Headered CSV with every column read as text, just as it stands in the files.

    Quoted fields may hold commas, doubled quotes and line breaks.
    """
    return spark.read.option("header", True).option("escape", '"').option("multiLine", True).csv(paths)


def read_yearly_files(
    spark: SparkSession,
    paths: Iterable[str],
    schema: T.StructType,
    year_column: str = "rate_year",
    year_pattern: str = r"_(\d{4})\.csv",
) -> DataFrame:
    """One scan over several yearly CSV files, tagging each row with the year of its file.

    The year is the first group of ``year_pattern`` in the file's path (a file named
    ``..._2019.csv``, or a folder of that name holding part files), read through the
    hidden ``_metadata`` column, so a
    single distributed scan replaces one read per file; the files' own header lines are
    skipped by the reader (quote-aware, so a comma inside a quoted utility name stays in
    its field). A file without a year in its path is an error, as its rows would be lost.
    """
    data_fields = [f for f in schema.fields if f.name != year_column]
    reader = spark.read.option("header", True).option("escape", "\"").schema(T.StructType(data_fields))
    df = reader.csv(list(paths))
    path = F.col("_metadata.file_path")
    year = F.regexp_extract(path, year_pattern, 1).try_cast("int")
    missing = F.raise_error(F.concat(F.lit("no year in the name of "), path)).cast("int")
    return df.withColumn(year_column, F.coalesce(year, missing))
