"""Tables in and out: the corpus tables, and intermediate tables in the shared folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from voltlens.sources.sinks import checkpoint_root
from voltlens.sources.tables import table_path


BATCH_ROWS = 1000


def with_small_batches(docs: DataFrame) -> DataFrame:
    """``docs``, after telling the session to hand texts to Python in small batches.

    Documents are long: at Spark's default of 10,000 rows, the copies of a batch in the JVM
    and in Python take hundreds of megabytes per task.
    """
    docs.sparkSession.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", BATCH_ROWS)
    return docs


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Table ``name`` under ``data_dir`` with the columns its files have."""
    return with_small_batches(spark.read.parquet(table_path(data_dir, name)))


def new_folder(spark: SparkSession, name: str) -> str:
    """Path of a folder of this run's own under the cluster's shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/voltlens/{name}/{uuid.uuid4().hex}"


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once as Parquet in the shared folder and read back.

    Later steps then read a finished table: nothing upstream runs twice, and a lost
    executor costs only the tasks it was running.
    """
    path = new_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
