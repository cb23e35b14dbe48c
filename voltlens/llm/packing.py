"""Token sequences of a fixed length, packed from neighbouring documents.

Each document gets a vector: its words are hashed to rows of a random matrix and the rows
are averaged, which projects the hashed word counts to a few dimensions. The cell of that
vector has a place on a Hilbert curve, so documents close on the curve are close in
content. Documents are range-partitioned and sorted along the curve, encoded once, and
laid end to end into sequences of ``SEQUENCE`` tokens.

Only the last sequence of a partition can be short. It is cut into sequences whose lengths
are powers of two, which need no padding, so nothing is padded at all.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltlens.llm import words
from voltlens.llm.encoder import EncoderSpec, encoder, tokenizer_file
from voltlens.llm.storage import read_corpus_table

SEQUENCE = 4096
END_ID = 2
DIMENSIONS = 4
BITS = 10
_BUCKETS = 4096


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Place on the Hilbert curve of each row of ``cells``, coordinates of ``bits`` bits each."""
    x = cells.astype(np.int64)
    n_dims = x.shape[1]
    # From the largest sub-cube to the smallest, undo how each one is mirrored and turned.
    for level in range(bits - 1, 0, -1):
        high, low = 1 << level, (1 << level) - 1
        for i in range(n_dims):
            mirrored = (x[:, i] & high) != 0
            swap = np.where(mirrored, 0, (x[:, 0] ^ x[:, i]) & low)
            x[:, 0] ^= np.where(mirrored, low, swap)
            if i:
                x[:, i] ^= swap
    # What is left is a Gray code spread over the coordinates.
    x = np.bitwise_xor.accumulate(x, axis=1)
    carry = np.zeros(len(x), np.int64)
    for level in range(bits - 1, 0, -1):
        carry ^= np.where(x[:, -1] & (1 << level), (1 << level) - 1, 0)
    x ^= carry[:, None]
    key = np.zeros(len(x), np.int64)
    for level in range(bits - 1, -1, -1):
        for i in range(n_dims):
            key = (key << 1) | ((x[:, i] >> level) & 1)
    return key


def document_cells(group: list[bytes]) -> np.ndarray:
    """Grid cell of each text's projected word vector; texts without words share one cell."""
    matrix = words.constants(_BUCKETS * DIMENSIONS, 5).astype(np.float64).reshape(_BUCKETS, -1)
    matrix = matrix / 2.0**63 - 1.0
    found = words.hash_words(group, words.ALPHANUMERIC)
    sums = np.zeros((len(found.hashes) + 1, DIMENSIONS))
    np.cumsum(matrix[found.hashes % np.uint64(_BUCKETS)], axis=0, out=sums[1:])
    vectors = sums[found.first[1:]] - sums[found.first[:-1]]
    length = np.linalg.norm(vectors, axis=1, keepdims=True)
    unit = np.divide(vectors, length, out=np.zeros_like(vectors), where=length > 0)
    return np.minimum(((unit + 1) / 2 * (1 << BITS)).astype(np.int64), (1 << BITS) - 1)


def _curve_key():
    """Column function: text to its place on the curve."""

    @F.arrow_udf("bigint")
    def curve_key(texts: pa.Array) -> pa.Array:
        cells = [document_cells(group) for group in words.groups(texts)]
        return pa.array(hilbert_keys(np.concatenate(cells), BITS) if cells else [], pa.int64())

    return curve_key.asNondeterministic()  # computed once, then sorted by


class _Packer:
    """Lays token ids end to end and cuts them into pieces at the ends of sequences."""

    def __init__(self, first_sequence: int):
        self.sequence, self.used = first_sequence, 0
        self.open: list[tuple] = []  # pieces of the sequence that is not full yet
        self.done: list[tuple] = []

    def add(self, doc_id, ids: np.ndarray) -> None:
        start = 0
        while start < len(ids):
            piece = ids[start : start + SEQUENCE - self.used]
            self.open.append((doc_id, start, piece, len(ids), self.sequence, self.used))
            start += len(piece)
            self.used += len(piece)
            if self.used == SEQUENCE:
                self._close()

    def _close(self) -> None:
        self.done += self.open
        self.open, self.used, self.sequence = [], 0, self.sequence + 1

    def finish(self) -> None:
        """Cut the last, short sequence into sequences of 2048, 1024, ... tokens as needed."""
        rest, left, room = self.open, self.used, 0
        self.open, self.used = [], 0
        for doc_id, start, ids, total, _, _ in rest:
            while len(ids):
                if not room:
                    room = 1 << (left.bit_length() - 1)
                    left -= room
                piece, ids = ids[:room], ids[room:]
                self.open.append((doc_id, start, piece, total, self.sequence, self.used))
                start += len(piece)
                self.used += len(piece)
                room -= len(piece)
                if not room:
                    self._close()


def pack_documents(
    docs: DataFrame, spec: EncoderSpec, text: str = "text", doc_id: str = "doc_id"
) -> DataFrame:
    """One row per piece of a document, in sequences of at most ``SEQUENCE`` tokens.

    A document is its token ids followed by ``END_ID``; a NULL or empty text is that id
    alone. ``start`` is the number of the document's ids before the piece, ``ids`` are the
    piece's ids (little-endian, 32 bits each), ``doc_tokens`` counts the whole document,
    and ``sequence_id`` and ``offset`` say where the piece lies. Repeated rows are packed
    as often as they occur. Other columns are left out.
    """
    id_type = dict(docs.dtypes)[doc_id]
    keyed = docs.select(
        F.col(doc_id).alias("doc_id"), F.col(text).alias("text"), _curve_key()(text).alias("key")
    )
    # The id as second key lets a crowd of equal documents spread over several partitions.
    along_curve = keyed.repartitionByRange("key", "doc_id").sortWithinPartitions("key", "doc_id")

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = encoder(spec)
        packer = _Packer(TaskContext.get().partitionId() << 33)
        kind = None
        for batch in batches:
            ids_of_docs, n = batch.column("doc_id"), 0
            kind = ids_of_docs.type
            for group in words.groups(batch.column("text")):
                ids, first = tokens.encode(group)
                for i in range(len(group)):
                    whole = np.append(ids[first[i] : first[i + 1]], np.uint32(END_ID))
                    packer.add(ids_of_docs[n + i].as_py(), whole)
                n += len(group)
                yield _rows(packer, kind)
        packer.finish()
        if packer.done:
            yield _rows(packer, kind)

    return along_curve.select("doc_id", "text").mapInArrow(
        pack,
        f"doc_id {id_type}, start bigint, length bigint, ids binary, doc_tokens bigint, "
        "sequence_id bigint, offset bigint",
    )


def _rows(packer: _Packer, id_type: pa.DataType) -> pa.RecordBatch:
    """The finished pieces as a batch; the packer forgets them."""
    done, packer.done = packer.done, []
    doc_ids, starts, ids, totals, sequences, offsets = zip(*done) if done else [()] * 6
    columns = {
        "doc_id": pa.array(doc_ids, id_type),
        "start": pa.array(starts, pa.int64()),
        "length": pa.array(map(len, ids), pa.int64()),
        "ids": pa.array([i.astype("<u4").tobytes() for i in ids], pa.binary()),
        "doc_tokens": pa.array(totals, pa.int64()),
        "sequence_id": pa.array(sequences, pa.int64()),
        "offset": pa.array(offsets, pa.int64()),
    }
    return pa.RecordBatch.from_pydict(columns)


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every piece of every document lies in the packed sequences."""
    docs = read_corpus_table(spark, data_dir, "documents")
    pieces = pack_documents(docs, EncoderSpec(tokenizer_file("word_bpe_49k.json")))
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )
