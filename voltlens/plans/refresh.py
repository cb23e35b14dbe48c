"""A lasting region-year panel that grows with each grid delivery.

A delivery is reduced once to partial sums per region and year. Panels of any later time come from
these sums alone, so an old delivery is never read again. Sums are kept by delivery: one that
arrives twice is recognised, and a refresh that stops halfway leaves either all of its sums or
none that count.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from voltlens.operators import cleaning, impute
from voltlens.plans import ev, rates, study
from voltlens.plans.consumption import clean_consumption_sql
from voltlens.sources.sinks import new_folder, write_report
from voltlens.sources.tables import finished_folders, read_table

KEYS = ["region", "year"]
MEASURES = {"demand_mw": "avg_demand", "net_generation_mw": "avg_net_generation"}


def _running_sums(sums: DataFrame) -> DataFrame:
    """Sums of everything delivered so far, per delivery, region and year.

    Regions and years a delivery doesn't touch are carried on; a row exists from the first
    delivery that has the region and year.
    """
    parts = [c for c in sums.columns if c not in ("source_file", *KEYS)]
    untouched = sums.select(*KEYS).distinct().crossJoin(sums.select("source_file").distinct())
    so_far = Window.partitionBy(*KEYS).orderBy("source_file")
    return (
        sums.unionByName(untouched, allowMissingColumns=True)
        .groupBy("source_file", *KEYS)
        .agg(*[F.sum(c).alias(c) for c in parts])
        .select("source_file", *KEYS, *[F.sum(c).over(so_far).alias(c) for c in parts])
        .filter(F.col("_n") > 0)
    )


def panel_changes(sums: DataFrame, price: DataFrame, adoption: DataFrame) -> DataFrame:
    """Every panel row after each delivery, beside its values before that delivery.

    Deliveries count in ascending order of ``source_file``. Missing measures take the mean of
    all readings delivered so far, as in the panel built at once.
    """
    means = impute.filled_means(_running_sums(sums), ["source_file", *KEYS], MEASURES, within=["source_file"])
    before = Window.partitionBy(*KEYS).orderBy("source_file")
    previous = {f"previous_{name.removeprefix('avg_')}": F.lag(name).over(before) for name in MEASURES.values()}
    return (
        means.withColumns(previous)
        .join(price.select(*KEYS), KEYS, "left_semi")
        .join(adoption.select(*KEYS), KEYS, "left_semi")
        .select("source_file", *KEYS, *MEASURES.values(), *previous)
    )


def refresh_panel(
    spark: SparkSession, raw: DataFrame, price: DataFrame, adoption: DataFrame, table: str
) -> DataFrame:
    """Take the deliveries in ``raw`` into the panel under ``table``; returns the log of changes.

    ``raw`` holds one delivery or several, told apart by ``source_file``; those already taken in
    change nothing. ``price`` and ``adoption`` are the yearly reports per region. A refresh that
    was interrupted is repeated as a whole: ``panel`` and ``log`` are rebuilt from the stored
    sums each time.
    """
    arrived = impute.partial_sums(
        cleaning.clean_consumption(raw, keep=("source_file",)), ["source_file", *KEYS], list(MEASURES)
    )
    known = finished_folders(spark, f"{table}/sums")
    if known:
        stored = spark.read.schema(arrived.schema).parquet(*known)
        arrived = arrived.join(stored.select("source_file").distinct(), "source_file", "left_anti")
    write_report(arrived, f"{table}/sums/{uuid.uuid4().hex}", fmt="parquet")
    sums = spark.read.schema(arrived.schema).parquet(*finished_folders(spark, f"{table}/sums"))
    changes = panel_changes(sums, price, adoption)
    write_report(changes, f"{table}/log", fmt="parquet")
    log = spark.read.schema(changes.schema).parquet(f"{table}/log")
    latest = log.filter(F.col("source_file") == log.agg(F.max("source_file")).scalar())
    write_report(study.join_panel(latest, price, adoption), f"{table}/panel", fmt="parquet")
    return log


def panel_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each grid delivery changed in the region-year panel, in a new lasting panel."""
    dim = read_table(spark, data_dir, "state_regions")
    yearly = {
        "rates": rates.rate_means_by_region_year(rates.clean_rates(spark, data_dir)),
        "ev": ev.adoption_counts(cleaning.clean_ev(read_table(spark, data_dir, "ev_registrations"), dim)),
    }
    table = new_folder(spark, "panel_refresh")
    for name, report in yearly.items():
        write_report(report, f"{table}/{name}", fmt="parquet")
    price, adoption = [spark.read.schema(r.schema).parquet(f"{table}/{name}") for name, r in yearly.items()]
    return refresh_panel(spark, read_table(spark, data_dir, "grid_hourly"), price, adoption, table)


# ------------------------------------------------------------------ reference SQL

# Builds every panel anew from all rows delivered up to then.
PANEL_REFRESH_SQL = f"""
WITH c AS (
  SELECT source_file, region, year, CASE WHEN NOT isnan(demand_mw) THEN demand_mw END AS d,
         CASE WHEN NOT isnan(net_generation_mw) THEN net_generation_mw END AS g
  FROM ({clean_consumption_sql(keep=('source_file',))})
),
a AS (
  SELECT f.source_file, region, year, d, g
  FROM (SELECT DISTINCT source_file FROM c) f JOIN c ON c.source_file <= f.source_file
),
m AS (SELECT source_file, avg(d) AS md, avg(g) AS mg FROM a GROUP BY source_file),
p AS (
  SELECT source_file, region, year, avg(coalesce(d, md)) AS avg_demand, avg(coalesce(g, mg)) AS avg_net_generation
  FROM a JOIN m USING (source_file) GROUP BY ALL
)
SELECT source_file, region, year, avg_demand, avg_net_generation,
       lag(avg_demand) OVER w AS previous_demand, lag(avg_net_generation) OVER w AS previous_net_generation
FROM p SEMI JOIN ({rates.RATES_BY_REGION_YEAR_SQL}) USING (region, year)
       SEMI JOIN ({ev.EV_ADOPTION_REPORT_SQL}) USING (region, year)
WINDOW w AS (PARTITION BY region, year ORDER BY source_file)
"""
