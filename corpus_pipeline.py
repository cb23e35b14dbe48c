"""Documents to training sequences, in five stages.

Documents whose language is rejected go; of equal texts, and of nearly equal ones, one
document stays; documents holding benchmark passages go; what is left is packed into token
sequences. Each stage takes ``(spark, docs, data_dir)`` and its result is written before
the next one reads it, so a failed run can resume after its last finished stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from voltlens.llm import decontaminate, exact_dedup, language_id, near_dedup, packing
from voltlens.llm.encoder import EncoderSpec, tokenizer_file
from voltlens.llm.storage import read_corpus_table, with_small_batches, written

NEAR_PERCENT = 80


def identify_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents whose language could be told, by dictionaries of the labelled ones."""
    dictionaries = language_id.learn_dictionaries(language_id.training_rows(docs))
    return language_id.keep_identified(with_small_batches(docs), dictionaries)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document for each distinct text."""
    return exact_dedup.drop_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document for each group of texts that share at least ``NEAR_PERCENT`` of their shingles."""
    return near_dedup.drop_near_copies(with_small_batches(docs), percent=NEAR_PERCENT)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without passages of the benchmark under ``data_dir``."""
    return decontaminate.drop_contaminated(docs, read_corpus_table(spark, data_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token sequences of neighbouring documents, one row per piece."""
    return packing.pack_documents(with_small_batches(docs), EncoderSpec(tokenizer_file("word_bpe_49k.json")))


STAGES = [
    ("language", identify_language),
    ("exact_copies", drop_exact_copies),
    ("near_copies", drop_near_copies),
    ("benchmark_leaks", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages applied to the documents under ``data_dir``."""
    docs = read_corpus_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, data_dir), f"corpus_{name}")
    return docs
