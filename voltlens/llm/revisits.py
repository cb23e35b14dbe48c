"""Web captures answered "not modified", filled from the response they refer to.

A crawler that asks with a validator may get status 304 and no body. Such a revisit stands
for the latest earlier full response of the same canonical URL. If both name an entity tag,
or else a modification date, the two must agree; then the revisit takes that response's
body and headers, with the headers that a 304 may update taken from the revisit.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Headers of the stored response that a 304 response replaces.
UPDATED_HEADERS = ["cache-control", "content-location", "date", "etag", "expires", "vary"]
NOT_MODIFIED = 304


def canonical_url(url: Column) -> Column:
    """Host in lower case, then path and query; without scheme, default port and fragment."""
    rest = F.regexp_replace(url, r"(?i)^https?://|#.*$", "")
    host = F.regexp_replace(F.lower(F.regexp_extract(rest, r"^([^/?]*)", 1)), r":(80|443)$", "")
    path = F.regexp_extract(rest, r"^[^/?]*(.*)$", 1)
    return F.concat(host, F.when(path.startswith("/"), path).otherwise(F.concat(F.lit("/"), path)))


def _lower_names(headers: Column) -> Column:
    """Headers as a map with names in lower case; of equal names the last one counts."""
    entries = F.map_entries(headers)
    names = F.transform(entries, lambda e: F.lower(e["key"]))
    last = F.filter(
        F.transform(entries, lambda e, i: F.struct(F.lower(e["key"]).alias("key"), e["value"].alias("value"), i.alias("i"))),
        lambda e: ~F.array_contains(F.slice(names, e["i"] + 2, F.size(names)), e["key"]),
    )
    return F.map_from_entries(F.transform(last, lambda e: F.struct(e["key"], e["value"])))


def _tag(headers: Column) -> Column:
    """The entity tag without its mark for weak tags."""
    return F.regexp_replace(headers["etag"], "^W/", "")


def latest_responses(captures: DataFrame) -> DataFrame:
    """``(record_id, response_id)`` of every revisit, the latter NULL if there is none earlier.

    ``captures(record_id, url, fetched_at, full)`` is narrow. The captures of one URL are
    ordered hour by hour, each hour on its own, and the last response of each hour is then
    carried on to later hours, so a URL fetched very often isn't the work of one task.
    """
    at = F.struct("fetched_at", "record_id")
    hour = captures.withColumn("hour", F.date_trunc("hour", "fetched_at"))
    response = F.when(F.col("full"), F.col("record_id"))
    so_far = Window.partitionBy("url", "hour").orderBy(at).rowsBetween(Window.unboundedPreceding, -1)
    within = hour.withColumn("in_hour", F.last(response, True).over(so_far)).filter("NOT full")
    per_hour = hour.groupBy("url", "hour").agg(F.max(F.when(F.col("full"), at)).alias("last"))
    before = Window.partitionBy("url").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    carried = per_hour.select("url", "hour", F.last("last.record_id", True).over(before).alias("earlier"))
    return within.join(carried, ["url", "hour"]).select(
        "record_id", F.coalesce("in_hour", "earlier").alias("response_id")
    )


def resolve_revisits(captures: DataFrame) -> DataFrame:
    """One row per revisit: ``record_id, url, fetched_at, response_id, outcome, headers, body``.

    ``captures`` has ``record_id`` (unique), ``url``, ``fetched_at``, ``status``,
    ``headers`` (a map) and ``body``; other columns are ignored. A full response has status
    200 and a body. ``outcome`` is ``resolved``; ``changed`` if the validators disagree;
    ``missing`` if there is no earlier response. Only resolved revisits get a body and
    merged headers. A revisit without URL or time is missing its response.
    """
    rows = captures.select(
        "record_id",
        "url",
        canonical_url(F.col("url")).alias("canonical"),
        "fetched_at",
        "status",
        _lower_names(F.coalesce("headers", F.create_map().cast("map<string,string>"))).alias("headers"),
        "body",
    )
    is_full = (F.col("status") == 200) & F.col("body").isNotNull()
    revisits = rows.filter(F.col("status") == NOT_MODIFIED).drop("body", "status")
    narrow = rows.filter(is_full | (F.col("status") == NOT_MODIFIED)).select(
        "record_id", F.col("canonical").alias("url"), "fetched_at", is_full.alias("full")
    )
    found = latest_responses(narrow.dropna(subset=["url", "fetched_at"]))
    responses = rows.filter(is_full).select(
        F.col("record_id").alias("response_id"), F.col("headers").alias("stored"), "body"
    )
    joined = revisits.join(found, "record_id", "left").join(responses, "response_id", "left")

    tags_differ = _tag(F.col("headers")) != _tag(F.col("stored"))
    dates_differ = F.col("headers")["last-modified"] != F.col("stored")["last-modified"]
    outcome = (
        F.when(F.col("response_id").isNull(), "missing")
        .when(F.coalesce(tags_differ, dates_differ, F.lit(False)), "changed")
        .otherwise("resolved")
    )
    updates = F.map_filter("headers", lambda name, _: name.isin(UPDATED_HEADERS))
    kept = F.map_filter("stored", lambda name, _: ~F.map_contains_key(updates, name))
    resolved = F.col("outcome") == "resolved"
    return joined.withColumn("outcome", outcome).select(
        "record_id",
        "url",
        "fetched_at",
        "response_id",
        "outcome",
        F.when(resolved, F.map_concat(kept, updates)).alias("headers"),
        F.when(resolved, F.col("body")).alias("body"),
    )
