"""Near duplicates by one-permutation MinHash.

A document is the set of its distinct five-word sequences (shingles). Two documents are
linked when their sets overlap by at least ``percent`` percent of their union, and groups
are the connected components of these links.

1. One hash per shingle fills all bins of a document's signature at once; empty bins copy
   a full bin chosen by a fixed sequence of hashes (optimal densification), so that short
   documents compare fairly. Bins are grouped into bands, and equal bands put documents
   into the same bucket. A lower threshold takes fewer bins per band, so that two documents
   at the threshold share no bucket with a probability of at most ``MISSED``.
2. Documents with equal sets are one node from here on.
3. In every bucket one centre is compared with the other members, on their full sets: a
   star instead of all pairs. That joins most groups.
4. A bucket that still holds several groups may hide a link between two members that are
   both unlike the centre. Its members outside the largest group are compared with all
   others, in blocks of bounded size inside the tasks; only links leave them, never pairs.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltlens.llm import bloom, words
from voltlens.llm.components import connected_components
from voltlens.llm.exact_dedup import mark_copies
from voltlens.llm.storage import read_corpus_table, written

SHINGLE_WORDS = 5
PERCENT = 85
BANDS = 40
#: Bins of a band at most.
BINS_PER_BAND = 8
MISSED = 1e-5
#: Shingles on either side of a block of comparisons: some 8 MB of hashes.
BLOCK_SHINGLES = 1_000_000

_SKETCH_ARROW = pa.struct(
    [("n_shingles", pa.int64()), ("set_key", pa.binary()), ("bands", pa.list_(pa.int64()))]
)


def shingle_sets(texts: pa.Array):
    """For each text of a batch, the sorted distinct hashes of its shingles."""
    for group in words.groups(texts):
        found = words.hash_words(group, words.SPACED)
        sequences = words.sequence_hashes(found.hashes, SHINGLE_WORDS)
        for a, b in zip(found.first[:-1].tolist(), found.first[1:].tolist()):
            if b - a >= SHINGLE_WORDS:
                yield np.unique(sequences[a : b - SHINGLE_WORDS + 1])
            else:
                yield words.sequence_hashes(found.hashes[a:b], b - a) if b > a else sequences[:0]


def bins_per_band(percent: int) -> int:
    """The most bins with which a pair at the threshold is missed as rarely as ``MISSED``."""
    fits = (b for b in range(BINS_PER_BAND, 1, -1) if (1 - (percent / 100) ** b) ** BANDS <= MISSED)
    return next(fits, 1)


def signatures(sets: list[np.ndarray], n_bins: int) -> np.ndarray:
    """One-permutation signatures: the smallest hash in each bin, empty bins densified."""
    signature = np.zeros((len(sets), n_bins), np.uint64)
    filled = np.zeros((len(sets), n_bins), bool)
    for i, hashes in enumerate(sets):
        bins = ((hashes >> np.uint64(32)) * np.uint64(n_bins)) >> np.uint64(32)
        smallest = np.flatnonzero(np.diff(bins, prepend=np.uint64(n_bins)))  # hashes are sorted
        signature[i, bins[smallest]] = hashes[smallest]
        filled[i, bins[smallest]] = True
    rows, bins = np.nonzero(~filled & filled.any(axis=1)[:, None])
    attempt = 0
    while len(rows):
        attempt += 1
        salted = bins.astype(np.uint64) + np.uint64(attempt * n_bins)
        donor = words.mix(salted) % np.uint64(n_bins)
        found = filled[rows, donor]
        signature[rows[found], bins[found]] = signature[rows[found], donor[found]]
        rows, bins = rows[~found], bins[~found]
    return signature


def band_keys(signature: np.ndarray) -> np.ndarray:
    """One 64-bit bucket key per band."""
    bands = signature.reshape(len(signature), BANDS, signature.shape[1] // BANDS)
    sums = (bands * words.constants(bands.shape[2], 3)).sum(axis=2, dtype=np.uint64)
    return words.mix(sums + words.constants(BANDS, 4)).view(np.int64)


def _sketch(percent: int):
    """Column function: text to the size, digest and bucket keys of its shingle set."""
    n_bins = BANDS * bins_per_band(percent)

    @F.arrow_udf("struct<n_shingles: bigint, set_key: binary, bands: array<bigint>>")
    def sketch(texts: pa.Array) -> pa.Array:
        rows, waiting = [], []

        def flush():
            for (row, _), keys in zip(waiting, band_keys(signatures([s for _, s in waiting], n_bins))):
                row["bands"] = keys
            waiting.clear()

        for hashes in shingle_sets(texts):
            n = len(hashes)
            digest = hashlib.blake2b(hashes.tobytes(), digest_size=16).digest() if n else None
            rows.append({"n_shingles": n, "set_key": digest, "bands": []})
            # A set too small to differ in one shingle and still be linked needs no bucket.
            if 100 * n >= percent * (n + 1):
                waiting.append((rows[-1], hashes))
                if len(waiting) == 1000:
                    flush()
        if waiting:
            flush()
        return pa.array(rows, _SKETCH_ARROW)

    return sketch


def _full_set():
    """Column function: text to its whole shingle set, as sorted 64-bit numbers."""

    @F.arrow_udf("binary")
    def shingle_hashes(texts: pa.Array) -> pa.Array:
        return pa.array([s.tobytes() for s in shingle_sets(texts)], pa.binary())

    return shingle_hashes


def _linked(percent: int):
    @F.arrow_udf("boolean")
    def linked(left: pa.Array, right: pa.Array) -> pa.Array:
        result = []
        for a, b in zip(left, right):
            x = np.frombuffer(a.as_buffer(), np.uint64)
            y = np.frombuffer(b.as_buffer(), np.uint64)
            both = len(np.intersect1d(x, y, assume_unique=True))
            result.append(100 * both >= percent * (len(x) + len(y) - both))
        return pa.array(result, pa.bool_())

    return linked.asNondeterministic()  # so that a filter on the result doesn't run it twice


def _star_links(members: DataFrame, full_sets: DataFrame, percent: int) -> DataFrame:
    """Links between the centre of each bucket and its other members."""
    near_size = (100 * F.col("n") >= percent * F.col("centre_n")) & (
        100 * F.col("centre_n") >= percent * F.col("n")
    )
    pairs = (
        members.filter((F.col("id") != F.col("centre")) & near_size)
        .select(F.col("centre").alias("a"), F.col("id").alias("b"))
        .distinct()
    )
    left = full_sets.select(F.col("id").alias("a"), F.col("hashes").alias("hashes_a"))
    right = full_sets.select(F.col("id").alias("b"), F.col("hashes").alias("hashes_b"))
    compared = pairs.join(right, "b").join(left, "a")
    return compared.filter(_linked(percent)("hashes_a", "hashes_b")).select("a", "b")


def _blocks(members: DataFrame, labels: DataFrame) -> DataFrame:
    """``(key, f, g, asks, label, id)``: the comparisons left in buckets of several groups.

    Members outside the bucket's largest group ask; all members answer. Both sides are cut
    into blocks of about ``BLOCK_SHINGLES``, and block ``f`` of those who ask meets block
    ``g`` of those who answer.
    """
    known = labels.withColumnRenamed("component", "label")
    labelled = members.join(known, "id", "left").withColumn("label", F.coalesce("label", "id"))
    groups = labelled.groupBy("key", "label").agg(F.count(F.lit(1)).alias("size"), F.sum("n").alias("n"))
    open_buckets = (
        groups.groupBy("key")
        .agg(
            F.count(F.lit(1)).alias("groups"),
            F.sum("n").alias("all_n"),
            F.max(F.struct("size", "label", "n")).alias("largest"),
        )
        .filter("groups > 1")
        .select(
            "key",
            F.col("largest.label").alias("largest"),
            F.ceil((F.col("all_n") - F.col("largest.n")) / BLOCK_SHINGLES).cast("int").alias("fs"),
            F.ceil(F.col("all_n") / BLOCK_SHINGLES).cast("int").alias("gs"),
        )
    )
    rows = labelled.join(open_buckets, "key")
    f = F.pmod(F.xxhash64("id"), "fs").cast("int")
    g = F.pmod(F.xxhash64("id", F.lit(1)), "gs").cast("int")
    asking = rows.filter("label != largest").select(
        "key", f.alias("f"), F.explode(F.sequence(F.lit(0), F.col("gs") - 1)).alias("g"),
        F.lit(True).alias("asks"), "label", "id",
    )
    answering = rows.select(
        "key", F.explode(F.sequence(F.lit(0), F.col("fs") - 1)).alias("f"), g.alias("g"),
        F.lit(False).alias("asks"), "label", "id",
    )
    return asking.unionByName(answering)


def _block_links(members: DataFrame, labels: DataFrame, full_sets: DataFrame, percent: int) -> DataFrame:
    """Links between members of different groups in the same bucket.

    Of the links between two groups only the first one found in a block is returned.
    """

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, current, links = [], None, []
        for batch in batches:
            columns = [batch.column(c).to_pylist() for c in ("key", "f", "g", "asks", "label", "id")]
            for *place, asks, label, doc_id, hashes in zip(*columns, batch.column("hashes")):
                if place != current:
                    links += _links_in_block(block, percent)
                    block, current = [], place
                block.append((asks, label, doc_id, np.frombuffer(hashes.as_buffer(), np.uint64)))
            yield _link_batch(links)
            links = []
        yield _link_batch(_links_in_block(block, percent))

    rows = _blocks(members, labels).join(full_sets, "id")
    place = ["key", "f", "g"]
    return rows.repartition(*place).sortWithinPartitions(*place).mapInArrow(compare, "a bigint, b bigint")


def _link_batch(links: list[tuple[int, int]]) -> pa.RecordBatch:
    a, b = zip(*links) if links else ((), ())
    return pa.RecordBatch.from_pydict({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})


def _links_in_block(block: list[tuple], percent: int) -> list[tuple[int, int]]:
    """Links from the rows that ask to the rows that answer, across labels."""
    answers = [row[1:] for row in block if not row[0]]
    if not answers:
        return []
    labels = np.array([label for label, _, _ in answers])
    sizes = np.array([len(hashes) for _, _, hashes in answers])
    every = np.concatenate([hashes for _, _, hashes in answers])
    owner = np.repeat(np.arange(len(answers)), sizes)
    links = []
    for asks, label, doc_id, hashes in block:
        if not asks or (labels == label).all():
            continue
        found = hashes[np.minimum(np.searchsorted(hashes, every), len(hashes) - 1)] == every
        both = np.bincount(owner[found], minlength=len(answers))
        linked = 100 * both >= percent * (sizes + len(hashes) - both)
        own = labels[[i for i, answer in enumerate(answers) if answer[1] == doc_id][:1]]
        own = own[0] if len(own) else label
        for i in np.flatnonzero(linked & (labels != own)):
            if labels[i] != own:
                links.append((doc_id, answers[i][1]))
                labels[labels == labels[i]] = own  # one group from here on
    return links


def group_near_copies(
    docs: DataFrame, text: str = "text", doc_id: str = "doc_id", percent: int = PERCENT
) -> DataFrame:
    """``(id, n_shingles, component)``, one row per row of ``docs``.

    ``component`` is the smallest id of the row's group, its own if it has no near copy. A
    text of fewer than five words is a single shingle; a text without words, or NULL, has
    none and is linked with nothing. Rows that share an id count as one document. A row
    with a NULL id is in no group: its component is NULL. Ids must be integers.
    """
    rows = docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text"))
    sketches = written(
        rows.withColumn("s", _sketch(percent)("text")).select("id", "s.*"), "sketches"
    )
    # Equal sets are one node, under their smallest id; only that row keeps its buckets.
    sets = mark_copies(
        sketches.filter("set_key IS NOT NULL AND id IS NOT NULL"), F.col("set_key"), F.col("id")
    )
    sets = written(
        sets.select(
            "id", F.col("keep_id").alias("node"), F.col("n_shingles").alias("n"), F.expr("IF(kept, bands, NULL)").alias("bands")
        ),
        "shingle_set_nodes",
    )
    buckets = sets.select("id", "n", F.explode("bands").alias("key"))
    size = bloom.words_for(BANDS * sets.filter("bands IS NOT NULL").count())
    shared = bloom.of_repeated_keys(buckets, F.col("key"), size)
    # The second join key makes both sides be exchanged for the join, so that adaptive
    # execution can split the members of a very large bucket.
    maybe = written(
        bloom.with_test(buckets, F.col("key"), shared, "shared", size)
        .filter("shared").select("id", "n", "key", F.xxhash64("key").alias("check")),
        "bucket_candidates",
    )
    # All buckets choose by the same order, so a large group has few centres and few pairs.
    smallest = F.min(F.struct(F.xxhash64("id"), "id", "n"))
    centres = (
        maybe.groupBy("key").agg(smallest.alias("c"), F.count(F.lit(1)).alias("size"))
        .filter("size > 1")
        .select("key", F.xxhash64("key").alias("check"), F.col("c.id").alias("centre"), F.col("c.n").alias("centre_n"), "size")
    )
    members = written(maybe.join(centres, ["key", "check"]).drop("check"), "bucket_members")
    # Full sets are built for members of buckets that others share, not for all that the filter let through.
    chosen = written(members.select("id").distinct(), "compared_documents")
    chosen_size = bloom.words_for(chosen.count())
    full_sets = written(
        bloom.with_test(rows, F.col("id"), bloom.of_keys(chosen, F.col("id"), chosen_size), "candidate", chosen_size)
        .filter("candidate")
        .select("id", _full_set()("text").alias("hashes")),
        "shingle_sets",
    )
    stars = written(_star_links(members, full_sets, percent), "links")
    others = members.filter("size > 2 AND id != centre")
    blocks = _block_links(others.select("key", "id", "n"), connected_components(stars), full_sets, percent)
    labels = connected_components(stars.union(blocks))

    grouped = (
        sets.join(labels.withColumnRenamed("id", "node"), "node", "left")
        .groupBy("id")
        .agg(F.min(F.coalesce("component", "node")).alias("component"))
    )
    return sketches.join(grouped, "id", "left").select(
        "id", "n_shingles", F.coalesce("component", "id").alias("component")
    )


def drop_near_copies(
    docs: DataFrame, text: str = "text", doc_id: str = "doc_id", percent: int = PERCENT
) -> DataFrame:
    """``docs`` with one document of each group: the one with the smallest id.

    Columns are unchanged. Only the ids of dropped documents are shuffled against the
    rows that a Bloom filter of those ids lets through; all others pass straight on.
    """
    groups = group_near_copies(docs, text, doc_id, percent)
    dropped = written(groups.filter("id != component").select("id").distinct(), "near_copies")
    rows = docs.select(F.struct("*").alias("doc"), F.col(doc_id).alias("id"))
    size = bloom.words_for(dropped.count())
    tested = bloom.with_test(rows, F.col("id"), bloom.of_keys(dropped, F.col("id"), size), "maybe", size)
    clear = tested.filter(~F.col("maybe"))
    checked = tested.filter("maybe").join(dropped, "id", "left_anti").select(*clear.columns)
    return clear.union(checked).select(*[F.col("doc")[c].alias(c) for c in docs.columns])


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document: its number of shingles, its group and whether it stays."""
    groups = group_near_copies(read_corpus_table(spark, data_dir, "documents"))
    return groups.select(
        F.col("id").alias("doc_id"),
        "n_shingles",
        F.col("component").alias("component_id"),
        F.col("id").eqNullSafe(F.col("component")).alias("kept"),
    )
