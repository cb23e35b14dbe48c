"""CSV files of unknown layout as typed tables.

Only the header line is known beforehand. Every field is read as text, one aggregate over the
whole file finds the narrowest type that all fields of a column fit, and the table is then stored
with these types. Nothing is guessed from a sample, so no field is lost to a wrong type.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from voltlens.sources.sinks import write_and_reread
from voltlens.sources.tables import read_csv_strings

_WHOLE = r"^-?(0|[1-9][0-9]*)\z"
_DECIMAL = r"^(-?((0|[1-9][0-9]*)(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?|NaN|-?Infinity)\z"
_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
_TIMESTAMP = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?\z"

# One bit for each kind of field; a column's kinds together decide its type.
_WHOLE_BIT, _DECIMAL_BIT, _DATE_BIT, _TIMESTAMP_BIT, _TEXT_BIT = 1, 2, 4, 8, 16
_TYPES = {
    _WHOLE_BIT: "bigint",
    _DECIMAL_BIT: "double",
    _WHOLE_BIT | _DECIMAL_BIT: "double",
    _DATE_BIT: "date",
    _TIMESTAMP_BIT: "timestamp",
}


def _kind(text: Column) -> Column:
    """The bit of the narrowest type a field fits; NULL for an empty one."""
    return (
        F.when(text.isNull() | (text == ""), None)
        .when(text.rlike(_WHOLE) & text.try_cast("bigint").isNotNull(), _WHOLE_BIT)
        .when(text.rlike(_DECIMAL), _DECIMAL_BIT)
        .when(text.rlike(_DATE) & text.try_cast("date").isNotNull(), _DATE_BIT)
        .when(text.rlike(_TIMESTAMP) & text.try_cast("timestamp_ntz").isNotNull(), _TIMESTAMP_BIT)
        .otherwise(_TEXT_BIT)
    )


def describe_fields(texts: DataFrame) -> DataFrame:
    """One row per column of text: its name, position, the type all fields fit, and empty fields.

    Numbers with needless leading zeros, thousands commas or outer spaces are text, since another
    type would change them. A column of empty fields only is text too. Each field is matched once:
    its kind also tells whether it is empty.
    """
    kinds = texts.select(*[_kind(F.col(f"`{name}`")).alias(f"_{i}") for i, name in enumerate(texts.columns)])
    found = kinds.agg(
        *[
            F.struct(
                F.lit(name).alias("column_name"),
                F.lit(i + 1).alias("position"),
                F.bit_or(f"_{i}").alias("_kinds"),
                F.count_if(F.col(f"_{i}").isNull()).alias("missing"),
            ).alias(f"_{i}")
            for i, name in enumerate(texts.columns)
        ]
    )
    named = F.create_map(*[F.lit(v) for pair in _TYPES.items() for v in pair])
    return found.select(F.inline(F.array(*found.columns))).select(
        "column_name",
        "position",
        F.coalesce(F.try_element_at(named, "_kinds"), F.lit("string")).alias("data_type"),
        "missing",
    )


def load_typed(spark: SparkSession, files: str | list[str], path: str) -> DataFrame:
    """Store headered CSV files as one typed Parquet table at ``path``; returns its columns' report.

    Fields may hold commas, doubled quotes and line breaks. A file is read by one task, as a line
    break may belong to a field; deliver large tables as many files.
    """
    texts = read_csv_strings(spark, files)
    report = describe_fields(texts).collect()  # one row per column
    typed = []
    for name, _, data_type, _ in report:
        text = F.col(f"`{name}`")
        stored = "timestamp_ntz" if data_type == "timestamp" else data_type
        typed.append(F.when(text != "", text).cast(stored).alias(name))
    write_and_reread(texts.select(*typed), path)
    return spark.createDataFrame(report, "column_name string, position int, data_type string, missing bigint")


def load_files(spark: SparkSession, tables: dict[str, str | list[str]], out: str) -> DataFrame:
    """Load several tables, given as CSV files by name; returns one report of all columns."""
    reports = [
        load_typed(spark, files, f"{out}/{name}").select(F.lit(name).alias("table_name"), "*")
        for name, files in tables.items()
    ]
    return reduce(DataFrame.unionByName, reports)
