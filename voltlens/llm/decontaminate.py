"""Benchmark passages inside training documents.

Every benchmark item becomes a set of windows of ``WINDOW`` consecutive words (an item of
fewer words is one window). The windows are sent to the executors as a sorted table of
hashes; each document is scanned once with all its word windows, every hash that matches
is verified against the window's own words, and the words it covers are marked.

Words are compared in lower case (A-Z) and consist of letters, digits and non-ASCII
characters; everything else separates them.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltlens.llm import words
from voltlens.llm.storage import read_corpus_table, written

WINDOW = 10
#: Windows sent to the executors at once, some 50 MB. Larger benchmarks take several scans.
MAX_WINDOWS = 500_000
#: Windows that a task hands on at once.
_CUT_TOGETHER = 10_000

SCAN_TYPE = "struct<n_words: bigint, n_hit: bigint, hit: binary, items: array<string>, cleaned: string>"


class WindowTable:
    """Benchmark windows by length and hash, with their words and the items they are from."""

    def __init__(self, windows: dict[bytes, set[str]]):
        texts = sorted(windows)
        found = words.hash_words(texts, words.ALPHANUMERIC)
        self.texts, self.items = texts, [sorted(windows[t]) for t in texts]
        self.by_length: dict[int, tuple[np.ndarray, np.ndarray, np.ndarray]] = {}
        lengths = np.diff(found.first)
        for length in np.unique(lengths):
            which = np.flatnonzero(lengths == length)
            hashes = words.sequence_hashes(found.hashes, int(length))[found.first[which]]
            order = np.argsort(hashes)
            present = np.zeros(1 << 20, bool)
            present[hashes >> np.uint64(44)] = True
            self.by_length[int(length)] = (hashes[order], which[order], present)

    def matches(self, found: words.Words) -> Iterator[tuple[int, int, int]]:
        """``(first word, length, window)`` of every verified occurrence."""
        for length, (hashes, which, present) in self.by_length.items():
            seen = words.sequence_hashes(found.hashes, length)
            at = np.flatnonzero(present[seen >> np.uint64(44)])
            low = np.searchsorted(hashes, seen[at])
            same = hashes[np.minimum(low, len(hashes) - 1)] == seen[at]
            at, low = at[same], low[same]
            # A window may not run on from one text into the next.
            within = np.searchsorted(found.first, at, "right") == np.searchsorted(
                found.first, at + length - 1, "right"
            )
            for a, k in zip(at[within].tolist(), low[within].tolist()):
                text = found.between(a, a + length)
                while k < len(hashes) and hashes[k] == seen[a]:
                    if self.texts[which[k]] == text:
                        yield a, length, int(which[k])
                        break
                    k += 1


def item_windows(text: str | None, length: int = WINDOW) -> Iterator[bytes]:
    """The windows of one benchmark text."""
    found = words.hash_words([(text or "").encode("utf-8", "replace")], words.ALPHANUMERIC)
    n = len(found.starts)
    for a in range(max(n - length + 1, min(n, 1))):
        yield found.between(a, min(a + length, n))


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For mapInArrow: benchmark items to their windows."""
    for batch in batches:
        for item, text in zip(*(batch.column(c).to_pylist() for c in (0, 1))):
            windows = item_windows(text)
            while some := list(islice(windows, _CUT_TOGETHER)):
                columns = {"window": pa.array(some, pa.binary()), "item": pa.array([item] * len(some), pa.string())}
                yield pa.RecordBatch.from_pydict(columns)


def window_tables(
    benchmark: DataFrame, text: str, item_id: str, max_windows: int = MAX_WINDOWS
) -> Iterator[WindowTable]:
    """Tables of about ``max_windows`` windows at most that together hold the benchmark.

    Windows are cut and collected by Spark; one table at a time comes to its driver.
    """
    items = benchmark.select(F.col(item_id).cast("string"), F.col(text))
    windows = items.mapInArrow(_cut, "window binary, item string")
    windows = written(windows.groupBy("window").agg(F.collect_set("item").alias("items")), "benchmark_windows")
    tables = -(-windows.count() // max_windows)
    for table in range(tables):
        rows = windows.filter(F.pmod(F.xxhash64("window"), F.lit(tables)) == table).collect()
        if rows:
            yield WindowTable({bytes(row["window"]): set(row["items"]) for row in rows})


def _scanner(table: Broadcast | None):
    """Column function of a text and the result of an earlier scan of it (or NULL)."""

    @F.arrow_udf(SCAN_TYPE)
    def scan(texts: pa.Array, earlier: pa.Array) -> pa.Array:
        rows, n = [], 0
        for group in words.groups(texts):
            found = words.hash_words(group, words.ALPHANUMERIC)
            hit = np.zeros(len(found.starts), bool)
            items: list[set[str]] = [set() for _ in group]
            for i in range(len(group)):
                before = earlier[n + i].as_py()
                if before and before["n_words"]:
                    a, b = found.first[i], found.first[i + 1]
                    hit[a:b] = np.unpackbits(np.frombuffer(before["hit"], np.uint8), count=b - a)
                    items[i].update(before["items"])
            if table is not None:
                for a, length, window in table.value.matches(found):
                    hit[a : a + length] = True
                    owner = int(np.searchsorted(found.first, a, "right")) - 1
                    items[owner].update(table.value.items[window])
            for i, text in enumerate(group):
                marks = hit[found.first[i] : found.first[i + 1]]
                rows.append(
                    {
                        "n_words": len(marks),
                        "n_hit": int(marks.sum()),
                        "hit": np.packbits(marks).tobytes(),
                        "items": sorted(items[i]),
                        "cleaned": _without_hits(text, found, i, marks) if marks.any() else None,
                    }
                )
            n += len(group)
        return pa.array(rows, _ARROW_TYPE)

    return scan.asNondeterministic()  # so that a filter on the result doesn't run it twice


_ARROW_TYPE = pa.struct(
    [
        ("n_words", pa.int64()),
        ("n_hit", pa.int64()),
        ("hit", pa.binary()),
        ("items", pa.list_(pa.string())),
        ("cleaned", pa.string()),
    ]
)


def _without_hits(text: bytes, found: words.Words, i: int, marks: np.ndarray) -> str:
    """The text without its marked words and what stands between them."""
    edges = np.flatnonzero(np.diff(np.concatenate([[0], marks.astype(np.int8), [0]])))
    base, first, kept, at = found.text_starts[i], found.first[i], [], 0
    for a, b in zip(edges[::2], edges[1::2]):
        kept.append(text[at : found.starts[first + a] - base])
        at = found.ends[first + b - 1] - base
    return b"".join([*kept, text[at:]]).decode("utf-8", "replace")


def scan_documents(
    docs: DataFrame,
    benchmark: DataFrame,
    text: str = "text",
    benchmark_text: str = "text",
    item_id: str = "item_id",
    max_windows: int = MAX_WINDOWS,
) -> DataFrame:
    """``(doc, scan)``: each row of ``docs`` as a struct, and what the benchmark hits in it.

    ``scan`` has ``n_words``, ``n_hit`` (words inside an occurring window), ``items`` (ids
    of items with such a window, sorted as text) and ``cleaned``, the text without the
    marked words (NULL when nothing is hit). A NULL text has no words. Items without words
    match nothing; items without an id mark words but are not listed. An empty benchmark
    hits nothing.
    """
    spark = docs.sparkSession
    rows = docs.select(F.struct("*").alias("doc"), F.lit(None).cast(SCAN_TYPE).alias("scan"))
    scans = 0
    for table in window_tables(benchmark, benchmark_text, item_id, max_windows):
        if scans:
            rows = written(rows, "benchmark_scan")  # one table of windows in memory at a time
        scan = _scanner(spark.sparkContext.broadcast(table))
        rows = rows.select("doc", scan(F.col("doc")[text], F.col("scan")).alias("scan"))
        scans += 1
    if not scans:
        rows = rows.select("doc", _scanner(None)(F.col("doc")[text], F.col("scan")).alias("scan"))
    return rows


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without the documents that hold a benchmark window; columns are unchanged."""
    clean = scan_documents(docs, benchmark).filter("scan.n_hit = 0")
    return clean.select(*[F.col("doc")[c].alias(c) for c in docs.columns])


def remove_passages(docs: DataFrame, benchmark: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with the benchmark's passages cut out of the texts; no document is dropped."""
    rows = scan_documents(docs, benchmark, text)
    kept = F.coalesce(F.col("scan.cleaned"), F.col("doc")[text])
    return rows.select(*[(kept if c == text else F.col("doc")[c]).alias(c) for c in docs.columns])


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document: its words, those inside benchmark windows, and the items found."""
    docs = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    found = scan_documents(docs, read_corpus_table(spark, data_dir, "benchmark"))
    return found.select(
        "doc.doc_id",
        "scan.n_words",
        "scan.n_hit",
        F.size("scan.items").cast("long").alias("n_items"),
        F.sha2(F.array_join("scan.items", ",").cast("binary"), 256).alias("items_sha256"),
        (F.col("scan.n_hit") > 0).alias("contaminated"),
    )
