"""Attaching a grid region to a state code.

The state-to-region dimension is a small table joined by exact, case-sensitive equality.
No broadcast hint is given: Spark broadcasts the dimension only when its size check
passes -- the planner compares the table's file-size estimate with
``spark.sql.autoBroadcastJoinThreshold``, and adaptive execution re-checks measured
sizes at run time -- and otherwise plans a shuffle join, where adaptive skew handling
splits hot states (one state can hold a large share of EV rows). The check costs no
extra Spark job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def region_lookup(state_regions: DataFrame) -> DataFrame:
    """The dimension as (``_lookup_state``, ``_lookup_region``), ready for a join."""
    return state_regions.select(
        F.col("state_code").alias("_lookup_state"), F.col("region").alias("_lookup_region")
    )


def with_region(
    df: DataFrame,
    state_regions: DataFrame,
    state_col: str = "state",
    out_col: str = "region",
    default: str | None = None,
    drop_unmapped: bool = False,
) -> DataFrame:
    """Add ``out_col``: the region whose state code equals ``state_col`` exactly.

    Unmatched rows (unknown code, other case, stray spaces, NULL) get ``default``, or are
    dropped when ``drop_unmapped``. State codes are unique in the dimension, so the join
    never multiplies rows.
    """
    lookup = region_lookup(state_regions)
    how = "inner" if drop_unmapped else "left"
    joined = df.join(lookup, F.col(state_col) == F.col("_lookup_state"), how)
    region = F.col("_lookup_region")
    if default is not None:
        region = F.coalesce(region, F.lit(default))
    return joined.withColumn(out_col, region).drop("_lookup_state", "_lookup_region")
