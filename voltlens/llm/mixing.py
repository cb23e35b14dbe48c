"""Training order of documents from sources whose weights change during training.

Each source has a schedule: its weight at points of time from 0 to 1, with straight lines
between them. The area under the schedule is the source's weight over the whole training and
decides how many words it gives (its target). No source gives more than ``MAX_PASSES`` times
what it has; the others share what it leaves, by weight.

The documents of a source stand in a fixed random order, and follow one another until the
target is reached, from the start again if need be. How many words a source should have given
by a point of time is its target times the share of the area up to there. Read the other way
round, this gives each document the time at which its turn comes, and sorting by time mixes
the sources as scheduled at every moment.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from voltlens.llm.storage import read_corpus_table, written

MAX_PASSES = 3
#: Weights by time: the first source starts strong, the third comes in late. Their means are 5, 2 and 1.
SCHEDULES = [[(0.0, 6.0), (1.0, 4.0)], [(0.0, 2.0), (1.0, 2.0)], [(0.0, 0.0), (1.0, 2.0)]]

_KEY = ["_source", "_no_source"]


def word_count(text: Column) -> Column:
    """Number of words between white space; NULL has none."""
    marked = F.regexp_replace(F.coalesce(text, F.lit("")), r"[^\x20\x09-\x0D]+", "w")
    return F.length(F.translate(marked, " \t\n\x0b\x0c\r", "")).cast("long")


def with_rank(rows: DataFrame, name: str, *order: str) -> DataFrame:
    """``rows`` with their position in ``order``, from 0.

    Rows are divided by ranges of ``order``, and ranked in each range after counting those
    before it, so no task sees all of them.
    """
    divided = rows.repartitionByRange(*order).withColumn("_range", F.spark_partition_id())
    divided = written(divided, "ranges")
    sizes = divided.groupBy("_range").agg(F.count(F.lit(1)).alias("_n"))
    before = F.coalesce(F.sum("_n").over(Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    inside = F.row_number().over(Window.partitionBy("_range").orderBy(*order)) - 1
    joined = divided.join(sizes.select("_range", before.alias("_before")), "_range")
    return joined.withColumn(name, F.col("_before") + inside).drop("_range", "_before")


def _schedule(knots: Sequence[tuple[float, float]]) -> Column:
    """The stretches of a schedule, each with its start, weight and slope there, and the area before and after."""
    times = [t for t, _ in knots]
    if times[0] != 0 or times[-1] != 1 or times != sorted(set(times)) or min(w for _, w in knots) < 0:
        raise ValueError(f"a schedule needs ascending times from 0 to 1 and weights of 0 or more: {knots}")
    stretches, area = [], 0.0
    for (t, w), (end, v) in zip(knots, knots[1:]):
        before, area = area, area + (end - t) * (w + v) / 2
        values = {"start": t, "weight": w, "slope": (v - w) / (end - t), "before": before, "after": area}
        stretches.append(F.struct(*[F.lit(float(x)).alias(k) for k, x in values.items()]))
    return F.array(*stretches)


def _time_of(share: Column, schedule: Column) -> Column:
    """Time by which ``share`` of the area under ``schedule`` is reached."""
    area = share * F.element_at(schedule, -1)["after"]
    stretch = F.get(F.filter(schedule, lambda s: (s["after"] >= area) & (s["after"] > s["before"])), F.lit(0))

    def inside(found: Column) -> Column:
        more = area - found["before"]
        root = F.sqrt(F.greatest(found["weight"] ** 2 + 2 * found["slope"] * more, F.lit(0.0)))
        return found["start"] + F.when(more > 0, 2 * more / (found["weight"] + root)).otherwise(0.0)

    return F.get(F.transform(F.array(stretch), inside), F.lit(0))


def with_targets(sources: DataFrame, max_passes: int) -> DataFrame:
    """``sources(source_size, weight)`` with ``target``: all words shared by weight, within the limits.

    A level rises until the sources give all words together, each its weight times the level
    or, at most, its limit. Every step settles the sources that reach their limit.
    """
    limit = F.col("source_size") * max_passes
    total = sources.agg(F.sum("source_size")).first()[0] or 0
    level, settled = 0.0, -1
    while True:
        full = limit <= F.col("weight") * level
        row = sources.agg(
            F.count_if(full).alias("n"), F.sum(F.when(full, limit)).alias("given"), F.sum(F.when(~full, F.col("weight"))).alias("weight")
        ).first()
        if row.n == settled or not row.weight:
            return sources.withColumn("target", F.least(limit.cast("double"), F.col("weight") * level))
        level, settled = (total - (row.given or 0)) / row.weight, row.n


def mix_sources(
    docs: DataFrame,
    schedules: Sequence[Sequence[tuple[float, float]]],
    source: str = "source",
    size: str = "size",
    choice: Column | None = None,
    max_passes: int = MAX_PASSES,
) -> DataFrame:
    """``(doc, source_size, target, taken, passes)``, one row for each row of ``docs``.

    ``doc`` has all columns of the row. ``passes`` has the ``time`` and the ``words`` of every
    turn of the document, ``taken`` their sum. The last document of a source is cut where the
    target is reached. Documents without words never have a turn.

    ``choice`` picks the schedule of a source, by its position in ``schedules``, from the
    columns ``source`` and ``rank`` (its place among all sources by code point, NULL last). By
    default the schedules take turns. Rows are ordered by a hash of all their columns, so
    reruns agree. An empty table gives an empty result.
    """
    rows = written(
        docs.select(
            F.struct("*").alias("doc"),
            F.coalesce(F.col(size), F.lit(0)).cast("long").alias("_size"),
            F.coalesce(F.col(source).cast("string"), F.lit("")).alias("_source"),
            F.col(source).isNull().alias("_no_source"),
            F.xxhash64(*docs.columns).alias("_order"),
        ),
        "mixed_rows",
    )
    sums = rows.groupBy(*_KEY).agg(F.sum("_size").alias("source_size"), F.count(F.lit(1)).alias("_rows"))
    sources = with_rank(sums, "rank", "_no_source", "_source")
    # Buckets as many as a bucket has rows: neither a source's buckets nor a bucket's rows are many.
    buckets = int((sources.agg(F.sum("_rows")).first()[0] or 0) ** 0.5) + 1
    named = sources.withColumn("source", F.when(~F.col("_no_source"), F.col("_source")))
    chosen = choice if choice is not None else F.col("rank") % len(schedules)
    named = named.withColumn("schedule", F.get(F.array(*map(_schedule, schedules)), chosen.cast("int")))
    weighted = written(named.withColumn("weight", F.element_at("schedule", -1)["after"]), "sources")
    targets = with_targets(weighted, max_passes).select(*_KEY, "source_size", "target", "schedule")

    rows = rows.withColumn("_bucket", F.pmod("_order", F.lit(buckets)))
    before = Window.partitionBy(*_KEY).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        rows.groupBy(*_KEY, "_bucket").agg(F.sum("_size").alias("_n"))
        .withColumn("_start", F.coalesce(F.sum("_n").over(before), F.lit(0)))
        .join(targets, _KEY)
        .drop("_n")
    )
    inside = Window.partitionBy(*_KEY, "_bucket").orderBy("_order", "_size").rowsBetween(Window.unboundedPreceding, -1)
    placed = rows.withColumn("_inside", F.coalesce(F.sum("_size").over(inside), F.lit(0))).join(starts, [*_KEY, "_bucket"])

    def start(k: Column) -> Column:
        return F.col("_start") + F.col("_inside") + k * F.col("source_size")

    def words(k: Column) -> Column:
        return F.least(F.col("_size"), F.round("target").cast("long") - start(k))

    def turn(k: Column) -> Column:
        return F.struct(_time_of(start(k) / F.col("target"), F.col("schedule")).alias("time"), words(k).alias("words"))

    turns = F.filter(F.sequence(F.lit(0), F.lit(max_passes - 1)), lambda k: words(k) > 0)
    taken = F.aggregate("passes", F.lit(0).cast("long"), lambda total, p: total + p["words"])
    return placed.select("doc", "source_size", "target", F.transform(turns, turn).alias("passes")).select(
        "doc", "source_size", "target", taken.alias("taken"), "passes"
    )


def training_order(mixed: DataFrame) -> DataFrame:
    """The documents of :func:`mix_sources` in the order of training, one row for each turn."""
    turns = mixed.select("doc", F.explode("passes").alias("turn"))
    return turns.select("doc", "turn.time", "turn.words").orderBy("time", F.xxhash64("doc"))


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the mix takes of every document, in the order of first turns; unused documents are last."""
    docs = read_corpus_table(spark, data_dir, "documents")
    sized = docs.select("doc_id", "source", word_count(F.col("text")).alias("size"))
    mixed = mix_sources(sized, SCHEDULES)
    return mixed.select(
        "doc.doc_id", "doc.size", "source_size", "target", "taken", F.col("passes.time").alias("times")
    ).orderBy(F.get("times", F.lit(0)).asc_nulls_last(), "doc_id")
