"""Token counts behind a cache of content digests.

A count depends only on the text and the tokenizer, so it is stored under a digest of each.
Documents are joined to the stored counts; of those without one, every distinct text is
encoded once and its count is appended to the cache.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltlens.llm import bloom, words
from voltlens.llm.encoder import EncoderSpec, encoder, tokenizer_file
from voltlens.llm.exact_dedup import normalised
from voltlens.llm.storage import new_folder, read_corpus_table, written

LIMIT = 2048
CACHE_SCHEMA = "digest binary, version string, n_tokens bigint"


def _counter(spec: EncoderSpec):
    """Column function: text to its number of tokens."""

    @F.arrow_udf("bigint")
    def count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tokens = encoder(spec)
        for texts in batches:
            counts = [tokens.count(group) for group in words.groups(texts)]
            yield pa.array(np.concatenate(counts) if counts else [], pa.int64())

    return count


def stored_counts(spark: SparkSession, cache_path: str, version: str) -> DataFrame:
    """``(digest, n_tokens)`` stored for one tokenizer version; none if the cache is new."""
    try:
        cache = spark.read.schema(CACHE_SCHEMA).parquet(cache_path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        cache = spark.createDataFrame([], CACHE_SCHEMA)
    # Two runs may have added the same text at the same time.
    return cache.filter(F.col("version") == version).groupBy("digest").agg(F.max("n_tokens").alias("n_tokens"))


def count_tokens(
    docs: DataFrame, spec: EncoderSpec, cache_path: str, text: str = "text", doc_id: str = "doc_id"
) -> DataFrame:
    """``(doc_id, n_bytes, n_tokens)``, one row per row of ``docs``; the cache is extended.

    NULL counts as the empty text, which has no tokens. White space is normalised before
    digesting only for tokenizers that drop it. Digests are looked up first, without their
    texts. Texts that a Bloom filter of the missing digests stops stay unread. Of the others,
    those that are certainly new and unique are encoded where they are; only the rest is
    shuffled.
    """
    spark = docs.sparkSession
    content = F.coalesce(F.col(text), F.lit(""))
    digested = normalised(content) if spec.by_piece else content
    rows = docs.select(
        F.col(doc_id).alias("doc_id"),
        content.alias("text"),
        F.unhex(F.sha2(digested.cast("binary"), 256)).alias("digest"),
    )
    digests = written(
        rows.select("doc_id", F.octet_length("text").cast("long").alias("n_bytes"), "digest"), "text_digests"
    )
    stored = stored_counts(spark, cache_path, spec.version)

    digest, size = F.col("digest"), bloom.words_for(digests.count() + stored.count())
    missing = bloom.of_keys(digests.join(stored, "digest", "left_anti"), digest, size)
    known = bloom.of_keys(stored, digest, size).unionByName(bloom.of_repeated_keys(digests, digest, size))
    known = known.groupBy("word").agg(F.bit_or("bits").alias("bits"))
    asked = bloom.with_test(rows, digest, missing, "maybe_missing", size).filter("maybe_missing")
    tested = bloom.with_test(asked, digest, known, "maybe_known", size)
    alone = tested.filter(~F.col("maybe_known")).select("digest", "text")
    others = tested.filter("maybe_known").select("digest", "text").dropDuplicates(["digest"])
    misses = alone.unionByName(others.join(stored, "digest", "left_anti"))
    misses.select(
        "digest", F.lit(spec.version).alias("version"), _counter(spec)("text").alias("n_tokens")
    ).write.mode("append").parquet(cache_path)

    counts = stored_counts(spark, cache_path, spec.version)
    # The second key makes both sides be exchanged for the join, so that adaptive execution
    # can split the rows of a text with very many copies.
    check = F.xxhash64("digest")
    return (
        digests.withColumn("check", check)
        .join(counts.withColumn("check", check), ["digest", "check"])
        .select("doc_id", "n_bytes", "n_tokens")
    )


def document_token_counts(spark: SparkSession, data_dir: str, cache_path: str | None = None) -> DataFrame:
    """Bytes and tokens of every document, and whether it is over ``LIMIT`` tokens.

    Without a ``cache_path`` the counts are cached for this run only.
    """
    docs = read_corpus_table(spark, data_dir, "documents")
    spec = EncoderSpec(tokenizer_file("word_bpe_49k.json"))
    counts = count_tokens(docs, spec, cache_path or new_folder(spark, "token_counts"))
    return counts.withColumn("over_limit", F.col("n_tokens") > LIMIT)
