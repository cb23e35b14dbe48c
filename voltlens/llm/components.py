"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voltlens.llm.storage import written


def connected_components(links: DataFrame) -> DataFrame:
    """``(id, component)`` for every id in ``links(a, b)``: the smallest id reachable.

    Every id takes the smallest label among its neighbours, then the label of that label,
    so long chains shorten quickly; it ends when no label changes. All steps are joins and
    grouped minimums over the links, and each one is written to the shared folder, which
    keeps plans short and survives lost executors. Links with a NULL end are left out.
    """
    both = written(
        links.select("a", "b").union(links.select("b", "a")).dropna().distinct(), "links"
    )
    nearest = both.groupBy("a").agg(F.min("b").alias("b"))
    labels = written(nearest.select(F.col("a").alias("id"), F.least("a", "b").alias("component")), "labels")
    total = _total(labels)
    while True:
        heard = (
            both.join(labels, both["b"] == labels["id"])
            .groupBy("a")
            .agg(F.min("component").alias("heard"))
        )
        nearer = written(
            labels.join(heard, labels["id"] == heard["a"]).select(
                "id", F.least("component", "heard").alias("component")
            ),
            "labels",
        )
        parents = nearer.select(F.col("id").alias("parent"), F.col("component").alias("above"))
        labels = written(
            nearer.join(parents, nearer["component"] == parents["parent"]).select(
                "id", F.least("component", "above").alias("component")
            ),
            "labels",
        )
        before, total = total, _total(labels)
        if total == before:
            return labels


def _total(labels: DataFrame):
    """Sum of all labels, which falls whenever one of them changes."""
    return labels.agg(F.sum(F.col("component").cast("decimal(38,0)"))).first()[0]
