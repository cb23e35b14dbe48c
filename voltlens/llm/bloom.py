"""A Bloom filter as a DataFrame: one row per 64-bit word of a blocked filter.

A key sets ``BITS_PER_KEY`` bits inside a single word, so building the filter is a
``bit_or`` per word and testing a key is one join with a table of at most ``words`` rows.
That bound makes the filter safe to broadcast whatever the size of the data. A filter
that is too full only lets more keys through; it never misses one.

Filters grow with the number of keys up to ``MOST_WORDS``.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Eight million words are 64 MB of bits, and some 200 MB as a table on every executor.
MOST_WORDS = 1 << 23
LEAST_WORDS = 1 << 10
BITS_PER_KEY = 4
#: With so many keys in a word, about one in 500 others passes.
KEYS_PER_WORD = 4


def words_for(keys: int) -> int:
    """Size of a filter for so many keys: a power of two within the limits."""
    wanted = 1 << max(keys // KEYS_PER_WORD, 1).bit_length()
    return min(max(wanted, LEAST_WORDS), MOST_WORDS)


def _word(key: Column, words: int) -> Column:
    return F.pmod(F.xxhash64(key, F.lit(1)), F.lit(words)).cast("long")


def _bits(key: Column) -> Column:
    """The key's bits in its word, each chosen by six bits of a hash."""
    h = F.xxhash64(key, F.lit(2))
    one = F.lit(1).cast("long")
    chosen = [
        F.call_function("shiftleft", one, F.shiftright(h, 6 * i).bitwiseAND(F.lit(63)).cast("int"))
        for i in range(BITS_PER_KEY)
    ]
    return reduce(Column.bitwiseOR, chosen)


def of_keys(df: DataFrame, key: Column, words: int) -> DataFrame:
    """Filter holding every non-NULL ``key`` of ``df``."""
    hashed = df.filter(key.isNotNull()).select(
        _word(key, words).alias("word"), _bits(key).alias("bits")
    )
    return hashed.groupBy("word").agg(F.bit_or("bits").alias("bits"))


def of_repeated_keys(df: DataFrame, key: Column, words: int) -> DataFrame:
    """Filter holding every ``key`` that more than one row of ``df`` has.

    Rows are counted per bit pattern, so what is shuffled is two numbers per pattern and
    task, never the rows; only patterns met twice enter the filter.
    """
    hashed = df.filter(key.isNotNull()).select(
        _word(key, words).alias("word"), _bits(key).alias("bits")
    )
    repeated = hashed.groupBy("word", "bits").count().filter("count > 1")
    return repeated.groupBy("word").agg(F.bit_or("bits").alias("bits"))


def with_test(
    df: DataFrame, key: Column, bloom: DataFrame, name: str, words: int
) -> DataFrame:
    """``df`` with a boolean column ``name``: false only if ``key`` is surely not in ``bloom``.

    ``words`` must be the number the filter was built with. ``df`` must not have columns
    ``_word`` and ``_in_word``.
    """
    table = F.broadcast(bloom.select(F.col("word").alias("_word"), F.col("bits").alias("_in_word")))
    needed = _bits(key)
    hit = F.coalesce(F.col("_in_word").bitwiseAND(needed) == needed, F.lit(False))
    return (
        df.withColumn("_word", _word(key, words))
        .join(table, "_word", "left")
        .withColumn(name, hit)
        .drop("_word", "_in_word")
    )
