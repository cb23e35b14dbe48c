"""Missing hourly demand, estimated from everything else known about the hour.

An authority's demand follows its own forecast closely and its generation loosely. Planes and
lines are fitted per authority, and over all authorities for those with a short history; each
missing value takes the best estimate its known columns allow. Fits are built-in aggregates of
one row per authority, so readings are scanned but never shuffled whole.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from voltlens.functions.parsing import is_missing, nan_to_null
from voltlens.operators import regression
from voltlens.plans import consumption
from voltlens.sources.sinks import new_folder, write_and_reread, write_report

# Rows a fit needs before it is trusted.
MIN_ROWS = 20
# Two features count as one when this share of their variation, or less, is their own.
ROUNDING = 1e-9


def _demand() -> Column:
    return nan_to_null("demand_mw")


def _forecast() -> Column:
    return nan_to_null("demand_forecast_mw")


def _generation() -> Column:
    return nan_to_null("net_generation_mw")


def _line(feature: Column) -> Column:
    """Slope and intercept of demand on one feature; NULL without enough varying rows."""
    slope = F.regr_slope(_demand(), feature)
    usable = (F.regr_count(_demand(), feature) >= MIN_ROWS) & (F.regr_sxx(_demand(), feature) > 0)
    return F.when(usable, F.struct(slope.alias("slope"), F.regr_intercept(_demand(), feature).alias("level")))


def _plane() -> Column:
    """Weights of forecast and generation, and the level, by least squares on both."""
    complete = _demand().isNotNull() & _forecast().isNotNull() & _generation().isNotNull()
    y, f, g = [F.when(complete, c) for c in (_demand(), _forecast(), _generation())]
    ff, gg, fg = F.var_pop(f), F.var_pop(g), F.covar_pop(f, g)
    fy, gy = F.covar_pop(f, y), F.covar_pop(g, y)
    own = ff * gg - fg * fg
    by_forecast, by_generation = (fy * gg - gy * fg) / own, (gy * ff - fy * fg) / own
    level = F.avg(y) - by_forecast * F.avg(f) - by_generation * F.avg(g)
    weights = F.struct(by_forecast.alias("forecast"), by_generation.alias("generation"), level.alias("level"))
    return F.when((F.count(y) >= MIN_ROWS) & (own > ROUNDING * ff * gg), weights)


def _fits() -> Column:
    return F.struct(
        _plane().alias("plane"),
        _line(_forecast()).alias("by_forecast"),
        _line(_generation()).alias("by_generation"),
        F.avg(_demand()).alias("mean"),
    )


def _estimates(fits: Column) -> dict[str, Column]:
    plane, lines = fits["plane"], {"by_forecast": _forecast(), "by_generation": _generation()}
    both = plane["forecast"] * _forecast() + plane["generation"] * _generation() + plane["level"]
    return {"both": both} | {name: fits[name]["slope"] * c + fits[name]["level"] for name, c in lines.items()}


def fill_demand(clean: DataFrame) -> DataFrame:
    """Cleaned readings plus ``demand_mw_filled`` and whether that is an estimate.

    In order of preference an estimate comes from the authority's forecast and generation
    together, either alone, the forecast as all authorities relate to it, the authority's mean at
    the same month and hour, its mean, and the mean of all. Nothing is NULL as long as any
    demand is known.
    """
    authority = F.col("balancing_authority")
    own = clean.groupBy(authority.alias("_authority")).agg(_fits().alias("_own"))
    season = clean.groupBy(
        authority.alias("_season_authority"), F.month("data_date").alias("_month"), F.col("hour_number").alias("_hour")
    ).agg(F.avg(_demand()).alias("_season"))
    common = clean.agg(_fits().alias("common")).scalar()
    alone, shared = _estimates(F.col("_own")), _estimates(common)
    estimate = F.coalesce(
        *alone.values(),
        shared["both"],
        shared["by_forecast"],
        F.col("_season"),
        F.col("_own.mean"),
        shared["by_generation"],
        common["mean"],
    )
    in_season = (
        authority.eqNullSafe(F.col("_season_authority"))
        & F.month("data_date").eqNullSafe(F.col("_month"))
        & F.col("hour_number").eqNullSafe(F.col("_hour"))
    )
    return (
        clean.join(own, authority.eqNullSafe(F.col("_authority")), "left")
        .join(season, in_season, "left")
        .select(
            *clean.columns,
            F.coalesce(_demand(), estimate).alias("demand_mw_filled"),
            is_missing("demand_mw", True).alias("demand_mw_estimated"),
        )
    )


def held_out_errors(clean: DataFrame) -> DataFrame:
    """One row: how far estimates are off where demand is known, beside a single line's.

    A tenth of the rows, chosen by a hash of their values, lose their demand before anything is
    fitted. Errors are means over those with known generation, since the line needs it.
    """
    hidden = (F.pmod(F.xxhash64(*clean.columns), F.lit(10)) == 0) & _demand().isNotNull()
    tested = clean.withColumns({"_actual": F.when(hidden, _demand()), "demand_mw": F.when(~hidden, F.col("demand_mw"))})
    fit = regression.fit_linear(tested, "demand_mw", "net_generation_mw")
    scored = regression.predict_linear(fill_demand(tested), fit, "net_generation_mw", "_line")
    return scored.filter(F.col("_actual").isNotNull() & _generation().isNotNull()).agg(
        F.count(F.lit(1)).alias("readings"),
        F.avg(F.abs(F.col("demand_mw_filled") - F.col("_actual"))).alias("estimate_error_mw"),
        F.avg(F.abs(F.col("_line") - F.col("_actual"))).alias("line_error_mw"),
    )


def store_filled(clean: DataFrame, out: str) -> DataFrame:
    """Write the filled readings and the report of held-out errors under ``out``."""
    write_report(held_out_errors(clean), f"{out}/errors", fmt="parquet")
    return write_and_reread(fill_demand(clean), f"{out}/readings")


def fill_missing_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """All grid readings with missing demand estimated, written to the checkpoint folder."""
    return store_filled(consumption.clean_consumption(spark, data_dir), new_folder(spark, "fill_missing_demand"))


def demand_estimate_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Error of the estimates on held-out demand, beside that of one line through generation."""
    return held_out_errors(consumption.clean_consumption(spark, data_dir))
