import collections

import pytest
from pyspark.sql import functions as F

from voltlens.llm import mixing

SCHEMA = "doc_id bigint, source string, size bigint, target string, passes int"


def mixed(spark, sizes, schedules, **options):
    """``sizes`` maps a source to the sizes of its documents."""
    named = [(source, n) for source, found in sizes.items() for n in found]
    rows = [(i, source, n, "t", 1) for i, (source, n) in enumerate(named)]
    docs = spark.createDataFrame(rows, SCHEMA).repartition(3)
    return mixing.mix_sources(docs, schedules, **options)


def test_words_are_counted_between_white_space(spark):
    texts = [("a  b\tc\n", 3), (None, 0), ("", 0), (" \r ", 0), ("é x y", 2), ("w " * 40_000, 40_000)]
    docs = spark.createDataFrame(texts, "text string, n int")
    assert docs.filter(mixing.word_count(F.col("text")) != F.col("n")).count() == 0


def test_targets_follow_weights_within_the_limit(spark):
    flat = [[(0.0, w), (1.0, w)] for w in (5.0, 2.0, 1.0)]
    sizes = {"a": [10] * 10, "b": [7] * 100, "c": [1] * 200, None: [50, 0, 0]}
    found = collections.defaultdict(int)
    for row in mixed(spark, sizes, flat).collect():
        assert row.taken <= 3 * row.doc.size and row.taken == sum(p.words for p in row.passes)
        assert row.doc.target == "t" and row.source_size == sum(sizes[row.doc.source])
        found[row.doc.source] += row.taken
        assert found[row.doc.source] <= round(row.target)
    # 1050 words: a and the unnamed source stop at three times their size, b and c share 600 by 2 to 1.
    assert found == {"a": 300, None: 150, "b": 400, "c": 200}


def test_turns_follow_the_schedules(spark):
    """At every moment the sources have given the share that lies under their schedules."""
    rising, falling = [(0.0, 0.0), (1.0, 2.0)], [(0.0, 1.0), (0.5, 2.0), (1.0, 0.0)]
    rows = mixed(spark, {"down": [3] * 900, "up": [3] * 900}, [falling, rising]).collect()
    turns = [(p.time, r.doc.source, p.words, r.target) for r in rows for p in r.passes]
    areas = {"up": lambda t: t * t, "down": lambda t: (t + t * t if t <= 0.5 else 0.75 + 2 * (t - 0.5) - 2 * (t - 0.5) ** 2) / 1.25}
    for source, area in areas.items():
        for until in (0.1, 0.4, 0.6, 0.9, 1.0):
            given = sum(n for t, s, n, _ in turns if s == source and t < until)
            target = next(target for _, s, _, target in turns if s == source)
            assert abs(given - target * area(until)) <= 3


def test_order_and_reruns(spark):
    sizes = {"a": [5, 5, 5, 400], "b": list(range(40))}
    first, second = (mixed(spark, sizes, mixing.SCHEDULES) for _ in range(2))
    order = [(r.time, r.doc, r.words) for r in mixing.training_order(first).collect()]
    assert order == [(r.time, r.doc, r.words) for r in mixing.training_order(second).collect()]
    assert [t for t, _, _ in order] == sorted(t for t, _, _ in order)


def test_odd_tables(spark):
    assert mixed(spark, {}, mixing.SCHEDULES).collect() == []
    (row,) = mixed(spark, {"a": [0]}, mixing.SCHEDULES).collect()
    assert (row.taken, row.passes) == (0, [])
    with pytest.raises(ValueError):
        mixed(spark, {"a": [1]}, [[(0.0, 1.0), (0.5, 1.0)]])


def test_ranks_follow_the_order(spark):
    rows = spark.range(1000).selectExpr("id * 7919 % 1000 AS x")
    assert mixing.with_rank(rows, "rank", "x").filter("rank != x").count() == 0
