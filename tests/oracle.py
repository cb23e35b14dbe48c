"""Comparing a Spark result with reference SQL run by DuckDB over the same tables."""

from __future__ import annotations

import datetime
import decimal
import math

import duckdb
import numpy as np
import pandas as pd

TABLES = ["grid_hourly", "utility_rates", "utility_sales", "ev_registrations", "state_regions"]


def duckdb_connection(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def _cell(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return (0, "")
    if isinstance(v, (float, np.floating)):
        if math.isnan(v):
            return (0, "")
        v = float(v)
        if v.is_integer() and abs(v) < 1e15:
            return (1, str(int(v)))
        return (1, f"{v:.9g}")
    if isinstance(v, (bool, np.bool_)):
        return (1, str(bool(v)))
    if isinstance(v, (int, np.integer)):
        return (1, str(int(v)))
    if isinstance(v, (pd.Timestamp, datetime.datetime)):
        if (v.hour, v.minute, v.second, v.microsecond) == (0, 0, 0, 0):
            return (1, str(v.date()))
        return (1, v.strftime("%Y-%m-%d %H:%M:%S"))
    return (1, str(v))


def canonical_rows(pdf: pd.DataFrame) -> list[tuple]:
    """Order-insensitive form of a result: rows of normalised cells, sorted."""
    pdf = pdf.astype(object)
    return sorted(tuple(_cell(v) for v in row) for row in pdf.itertuples(index=False))


def _coarse(cell):
    kind, text = cell
    try:
        return (kind, f"{float(text):.5g}")
    except ValueError:
        return cell


def coarse_rows(pdf: pd.DataFrame) -> list[tuple]:
    """Rows in their given order, floats rounded to five digits."""
    return [tuple(_coarse(_cell(v)) for v in row) for row in pdf.astype(object).itertuples(index=False)]


def _exact_cell(v):
    """Like ``_cell``, but with all digits, and NaN is a value of its own and not a NULL."""
    v = float(v) if isinstance(v, decimal.Decimal) else v
    return (1, repr(v)) if isinstance(v, float) and not v.is_integer() else _cell(v)


def _close(x, y) -> bool:
    if x == y:
        return True
    try:
        return math.isclose(float(x[1]), float(y[1]), rel_tol=1e-9, abs_tol=1e-12)
    except ValueError:
        return False


def assert_same(spark_df, sql: str, con: duckdb.DuckDBPyConnection) -> None:
    """Same columns, same row count, and row by row the same values, floats to 1e-9."""
    want = con.execute(sql)
    names = [column[0] for column in want.description]
    assert spark_df.columns == names, (spark_df.columns, names)
    # Sort on coarsened floats so that summation-order noise cannot reorder rows.
    a, b = (
        sorted((tuple(map(_exact_cell, row)) for row in rows), key=lambda r: (tuple(map(_coarse, r)), r))
        for rows in (spark_df.collect(), want.fetchall())
    )
    assert len(a) == len(b), (len(a), len(b))
    bad = [(x, y) for x, y in zip(a, b) if not all(_close(p, q) for p, q in zip(x, y))]
    assert not bad, f"{len(bad)} rows differ, first: {bad[:2]}"
