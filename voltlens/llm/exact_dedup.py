"""Exact duplicates, found with two passes over a Bloom filter.

The first pass builds a small filter of the text digests that seem to occur more than
once. The second pass tests every row against it: rows that miss are certainly unique and
go straight to the output; only the rest are shuffled and compared by SHA-256.

Texts are equal when they are identical after every run of white space
(``[\\x20\\x09-\\x0D]+``) is replaced by one space. NULL counts as the empty text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from voltlens.llm import bloom
from voltlens.llm.storage import read_corpus_table, written

RESULT_COLUMNS = ["keep_id", "group_size", "kept"]


def normalised(text: Column) -> Column:
    """The text with white space collapsed; NULL gives the empty text."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " ")


def text_digest(text: Column) -> Column:
    """SHA-256 of the normalised text, as lowercase hex."""
    return F.sha2(normalised(text).cast("binary"), 256)


def mark_copies(
    rows: DataFrame, digest: Column, doc_id: Column, filter_words: int | None = None
) -> DataFrame:
    """Every row of ``rows`` with ``keep_id``, ``group_size`` and ``kept``.

    Rows with the same ``digest`` form a group; the one with the smallest ``doc_id``
    (``keep_id``) is kept, NULL ids last. If the smallest id occurs several times in a
    group, exactly one of those rows is kept. Input columns named like a result column are
    replaced. An empty table gives an empty result. ``filter_words`` is the size of the filter,
    by default that for the number of ``rows``, which are counted.

    A group of any size is reduced map-side to one record per task; the join that brings
    the result back to the rows of large groups is one that adaptive execution can split.
    """
    filter_words = filter_words or bloom.words_for(rows.count())
    keyed = rows.select(
        F.struct("*").alias("row"),
        digest.alias("digest"),
        doc_id.alias("id"),
        F.monotonically_increasing_id().alias("at"),
    )
    repeated = bloom.of_repeated_keys(keyed, F.col("digest"), filter_words)
    tested = bloom.with_test(keyed, F.col("digest"), repeated, "maybe_repeated", filter_words)

    unique = tested.filter(~F.col("maybe_repeated")).select(
        "row",
        F.col("id").alias("keep_id"),
        F.lit(1).cast("long").alias("group_size"),
        F.lit(True).alias("kept"),
    )

    # The second join key repeats the first: grouped rows are then exchanged once more for
    # the join, which lets adaptive execution split the rows of a very large group.
    check = F.xxhash64("digest")
    suspects = tested.filter("maybe_repeated").withColumn("check", check)
    by_id = suspects.groupBy("digest", "id").agg(
        F.count(F.lit(1)).alias("n"), F.min("at").alias("at")
    )
    first = F.min(F.struct(F.col("id").isNull().alias("no_id"), "id", "at", "n"))
    groups = (
        by_id.groupBy("digest")
        .agg(first.alias("first"), F.sum("n").alias("group_size"))
        .withColumn("check", check)
    )
    is_first = F.col("id").eqNullSafe(F.col("first.id")) & (
        (F.col("first.n") == 1) | (F.col("at") == F.col("first.at"))
    )
    compared = suspects.join(groups, ["digest", "check"]).select(
        "row", F.col("first.id").alias("keep_id"), "group_size", is_first.alias("kept")
    )
    kept_columns = [F.col("row")[c].alias(c) for c in rows.columns if c not in RESULT_COLUMNS]
    return unique.unionByName(compared).select(*kept_columns, *RESULT_COLUMNS)


def drop_copies(docs: DataFrame, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """``docs`` without repeated texts: of equal texts the row with the smallest id stays.

    Columns are unchanged, whatever their names.
    """
    whole = docs.select(F.struct("*").alias("doc"))
    marked = mark_copies(whole, text_digest(F.col("doc")[text]), F.col("doc")[doc_id])
    return marked.filter("kept").select(*[F.col("doc")[c].alias(c) for c in docs.columns])


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document: which document stays for its text, and how many share it.

    Digests are computed in one pass over the texts and written; everything after works on
    that narrow table.
    """
    docs = read_corpus_table(spark, data_dir, "documents")
    digests = written(
        docs.select("doc_id", text_digest(F.col("text")).alias("text_sha256")), "text_digests"
    )
    marked = mark_copies(digests, F.col("text_sha256"), F.col("doc_id"))
    return marked.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


EXACT_COPIES_SQL = r"""
WITH d AS (
  SELECT doc_id, sha256(regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g')) AS text_sha256
  FROM documents
)
SELECT doc_id, min(doc_id) OVER g AS keep_id, count(*) OVER g AS group_size,
       doc_id = min(doc_id) OVER g AS kept, text_sha256
FROM d WINDOW g AS (PARTITION BY text_sha256)
"""
