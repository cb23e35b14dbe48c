"""Shards under a byte limit, by extendible hashing.

A shard is a prefix of the bits of a row's hash. The directory starts with one shard for
everything; a shard over the limit is split on its next bit, and only such shards are, so
every shard ends as large as the limit allows. A row alone over the limit is a shard of
its own.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from voltlens.llm.storage import read_corpus_table, written

SHARD_BYTES = 64 << 20
#: The directory is built this many bits at a time: at most a million cells each.
PAGE_BITS = 20
HASH_BITS = 64


def _hash_bits(key: Column) -> Column:
    """64 characters 0 and 1: 40 bits from the key, then 24 from the row's position.

    Rows that share a key stay together until 40 bits don't separate them from a shard that
    is too large; the position then splits them as well.
    """
    of_key = F.lpad(F.bin(F.shiftrightunsigned(F.xxhash64(key), 24)), 40, "0")
    of_row = F.lpad(F.bin(F.shiftrightunsigned(F.xxhash64(F.monotonically_increasing_id()), 40)), 24, "0")
    return F.concat(of_key, of_row)


def _split(cells: DataFrame, depths: range, max_bytes: int) -> tuple[DataFrame, bool]:
    """``(cell, shard, shard_bytes)`` for the cells whose shard fits, and whether others are left.

    All cells begin in shards of the first depth. Shards that are too large split on another
    bit, and only their cells go on to the next depth.
    """
    placed, left = [], cells
    for depth in depths:
        fits = (F.sum("n_bytes") <= max_bytes) | (F.sum("n") == 1) | F.lit(depth == HASH_BITS)
        shards = left.groupBy(F.substring("cell", 1, depth).alias("shard")).agg(F.sum("n_bytes").alias("shard_bytes"), fits.alias("fits"))
        judged = left.withColumn("shard", F.substring("cell", 1, depth)).join(shards, "shard")
        judged = written(judged.select("cell", "n_bytes", "n", "shard", "shard_bytes", "fits"), "judged_cells")
        placed.append(judged.filter("fits").select("cell", "shard", "shard_bytes"))
        left = judged.filter("NOT fits").select("cell", "n_bytes", "n")
        if left.isEmpty():
            return reduce(DataFrame.union, placed), False
    return reduce(DataFrame.union, placed), True


def directory(sizes: DataFrame, max_bytes: int) -> list[tuple[int, DataFrame]]:
    """``(bits, cells)`` pages; ``cells(cell, shard, shard_bytes)`` maps prefixes of ``bits`` bits.

    ``sizes(bits, n_bytes)`` has one row per row to place. Bytes are summed by the next
    ``PAGE_BITS`` bits, and shards are split on these sums. Rows of shards that are still too
    large after the last of these bits are divided by the next page.
    """
    pages, rest, start = [], sizes, 0
    while True:
        end = min(start + PAGE_BITS, HASH_BITS)
        cells = rest.groupBy(F.substring("bits", 1, end).alias("cell")).agg(
            F.sum("n_bytes").alias("n_bytes"), F.count(F.lit(1)).alias("n")
        )
        placed, more = _split(written(cells, "shard_cells"), range(start + bool(start), end + 1), max_bytes)
        placed = written(placed, "shard_directory")
        pages.append((end, placed))
        if not more:
            return pages
        rest = rest.withColumn("cell", F.substring("bits", 1, end)).join(placed, "cell", "left_anti").drop("cell")
        start = end


def _with_shards(rows: DataFrame, max_bytes: int) -> DataFrame:
    """``rows(bits, n_bytes, ...)`` with ``shard`` and ``shard_bytes`` in place of ``bits``."""
    found = []
    for i, (end, cells) in enumerate(directory(rows.select("bits", "n_bytes"), max_bytes)):
        names = [f"cell{i}", f"shard{i}", f"bytes{i}"]
        rows = rows.withColumn(names[0], F.substring("bits", 1, end)).join(cells.toDF(*names), names[0], "left")
        found.append(names)
    shard = F.concat(F.lit("s"), F.coalesce(*[names[1] for names in found]))
    size = F.coalesce(*[names[2] for names in found])
    added = [name for names in found for name in names]
    return rows.withColumns({"shard": shard, "shard_bytes": size}).drop("bits", *added)


def _bytes_of(text: str) -> Column:
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long").alias("n_bytes")


def assign_shards(
    docs: DataFrame, text: str = "text", doc_id: str = "doc_id", max_bytes: int = SHARD_BYTES
) -> DataFrame:
    """``(doc_id, n_bytes, shard, shard_bytes)``, one row per row of ``docs``.

    ``shard`` is ``s`` and the shard's bits. Bytes are those of the text in UTF-8; NULL has
    none. Rows with equal or NULL ids are placed like any others. An empty table gives an
    empty result.
    """
    rows = docs.select(F.col(doc_id).alias("doc_id"), _bytes_of(text), _hash_bits(F.col(doc_id)).alias("bits"))
    return _with_shards(written(rows, "shard_rows"), max_bytes)


def write_shards(
    docs: DataFrame, path: str, text: str = "text", doc_id: str = "doc_id", max_bytes: int = SHARD_BYTES
) -> None:
    """Write ``docs`` as one folder ``shard=...`` per shard, every row exactly once.

    Rows carry their shard from the step that places them, so repeated and NULL ids do no
    harm. ``docs`` is written once before that, since placing needs a fixed order of rows. A
    column of ``docs`` named ``shard`` is not written.
    """
    rows = docs.select(F.struct("*").alias("doc"), _bytes_of(text), _hash_bits(F.col(doc_id)).alias("bits"))
    placed = _with_shards(written(rows, "shard_rows"), max_bytes)
    columns = [F.col("doc")[c].alias(c) for c in docs.columns if c != "shard"]
    placed.select(*columns, "shard").repartition("shard").write.partitionBy("shard").parquet(path)


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shard of every document."""
    return assign_shards(read_corpus_table(spark, data_dir, "documents"))
