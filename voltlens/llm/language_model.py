"""A trigram language model in compact tries, and the score of every document under it.

Words are separated by white space, in lower case (A-Z), and every text ends with an end
token, which also stands before its first word. The model is a trie of three levels: words,
the words that follow them, and the words that follow such a pair. It is cut by hash into
parts that are built independently and written to the shared folder.

Each level is one ascending Elias-Fano sequence. A node's key is its parent's position
followed by 32 bits of its word's hash, so the high parts of the keys are ascending pointers
from parents to children, and a search stays among the children of one parent. Beside the
keys, a node has two numbers on a logarithmic scale of ``STEPS`` to the octave:

* its probability, which is its discounted share of its parent's count;
* the weight that the discount left to the next shorter context of its children.

A probability after two words is the share after these plus that weight times the probability
after one word, and so on down to the word's share of all tokens. Counts of single words are
kept exactly. No count is dropped.

The followers of a frequent word or pair would fill a part alone, so they are spread over all
parts by their own hash. Their shares are then those of a part; the sums of these few contexts
over all parts are in the model's description.

Executors map the files into memory side by side, as if they were one, so that a search over
all parts takes as many steps as over one. Where the shared folder is mounted, all workers of
a machine share these pages; from any other store, each worker first copies the files to its
machine's disk, which they have to fit.
"""

from __future__ import annotations

import ctypes
import json
import mmap
import os
import tempfile
import uuid
from collections.abc import Iterator
from typing import BinaryIO

import numpy as np
import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltlens.llm import words
from voltlens.llm.elias_fano import EliasFano, Rows, build
from voltlens.llm.storage import new_folder, read_corpus_table, written

DISCOUNT = 0.75
#: Text behind one part of the model, which bounds the memory that building it takes.
PART_BYTES = 16 << 20
#: Tokens counted together before their counts are handed on.
COUNTED_TOGETHER = 2_000_000
#: A context is spread over all parts from this fraction of a part's tokens on: one in so many.
SPREAD_FROM = 8
#: Text in which frequent contexts are looked for, at least.
SAMPLE_BYTES = 16 << 20
END = np.uint64(0x5851F42D4C957F2D)
_LOW = np.uint64(0xFFFFFFFF)
_PLACES = words.constants(2, 5)

#: Steps to the octave of stored probabilities: each is right to 0.04%.
STEPS = 1024
_NEVER = 65535
_MAP_FIXED = 0x10

COUNTS = "part int, words binary, pairs_of binary, seconds binary, pairs binary, triples_of binary, thirds binary, triples binary"
SCORES = "struct<n_tokens: bigint, n_known: bigint, base_score: double, score: double>"


def tokens_of(group: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Token hashes of all texts in a row, and ``first``: text ``i`` has ``first[i]:first[i + 1]``."""
    found = words.hash_words(group, words.SPACED)
    tokens = np.insert(found.hashes, found.first[1:], END)
    return tokens, found.first + np.arange(len(found.first))


def _one_word(words_: np.ndarray) -> np.ndarray:
    """Contexts of one word: even numbers."""
    return words_ & ~np.uint64(1)


def _two_words(before: np.ndarray, last: np.ndarray) -> np.ndarray:
    """Contexts of two words: odd numbers. Of the last word, 32 bits count."""
    return words.mix(before * _PLACES[0] + (last.astype(np.uint64) & _LOW) * _PLACES[1]) | np.uint64(1)


def _position(ascending: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Position of each value in ``ascending``, or -1."""
    if not len(ascending):
        return np.full(len(values), -1)
    at = np.minimum(np.searchsorted(ascending, values), len(ascending) - 1)
    return np.where(ascending[at] == values, at, -1)


def _part_of(place: np.ndarray, parts: int) -> np.ndarray:
    return (((place >> np.uint64(32)) * np.uint64(parts)) >> np.uint64(32)).astype(np.int64)


def _parts_of_pairs(first: np.ndarray, second: np.ndarray, parts: int, spread: np.ndarray) -> np.ndarray:
    """Part that holds each second word below a first one."""
    apart = _position(spread, _one_word(first)) >= 0
    return _part_of(np.where(apart, words.mix(first ^ (second & _LOW)), _one_word(first)), parts)


def _parts_of_triples(part: np.ndarray, pairs: np.ndarray, third: np.ndarray, parts: int, spread: np.ndarray) -> np.ndarray:
    """Part that holds each third word: that of the pair before it, ``part``, unless the pair is spread."""
    apart = _position(spread, pairs) >= 0
    return np.where(apart, _part_of(words.mix(pairs ^ (third & _LOW)), parts), part)


def _count_contexts(parts: int):
    """For mapInArrow: batches of texts to counts of frequent contexts, and of all tokens under NULL."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for group in words.groups(batch.column(0)):
                tokens = np.concatenate([[END], tokens_of(group)[0]])
                pairs = _two_words(tokens[:-1], tokens[1:])[tokens[1:] != END]
                contexts, counts = np.unique(np.concatenate([_one_word(tokens), pairs]), return_counts=True)
                often = counts * parts * SPREAD_FROM >= len(tokens)
                names = [None, *contexts[often].view(np.int64).tolist()]
                yield pa.RecordBatch.from_pydict(
                    {"context": pa.array(names, pa.int64()), "n": pa.array([len(tokens), *counts[often].tolist()], pa.int64())}
                )

    return count


def frequent_contexts(texts: DataFrame, size: int, parts: int) -> np.ndarray:
    """Contexts with a large share of a part, ascending, as a sample of the texts shows them.

    The sample only decides where followers are kept; their counts don't depend on it.
    """
    if parts == 1:
        return np.zeros(0, np.uint64)
    sample = texts.sample(min(1.0, max(1 / 16, SAMPLE_BYTES / size)), seed=1)
    counts = sample.mapInArrow(_count_contexts(parts), "context bigint, n bigint")
    sums = written(counts.groupBy("context").agg(F.sum("n").alias("n")), "frequent_contexts")
    total = sums.filter("context IS NULL").first()
    if total is None:
        return np.zeros(0, np.uint64)
    found = sums.filter(F.col("context").isNotNull() & (F.col("n") * parts * SPREAD_FROM >= total.n)).collect()
    return np.sort(np.array([r.context for r in found], np.int64).view(np.uint64))


def _pack(numbers: np.ndarray) -> bytes:
    """Numbers of at least 0 in a byte each; those of 255 or more follow at the end."""
    return np.minimum(numbers, 255).astype(np.uint8).tobytes() + numbers[numbers >= 255].astype(np.int64).tobytes()


def _unpack(data: bytes, n: int) -> np.ndarray:
    """The ``n`` numbers of :func:`_pack`."""
    numbers = np.frombuffer(data, np.uint8, n).astype(np.int64)
    numbers[numbers == 255] = np.frombuffer(data[n:], np.int64)
    return numbers


def _count_followers(parts: int, spread: np.ndarray):
    """For mapInArrow: batches of texts to counted words, pairs and triples, one row per part of the model."""

    def counted(runs: list[np.ndarray]) -> pa.RecordBatch:
        tokens = np.concatenate(runs)  # every run begins with the end token
        distinct, number = np.unique(tokens, return_inverse=True)
        n = len(distinct)
        pairs, pair = np.unique(number[:-1] * n + number[1:], return_inverse=True)
        first, second = np.divmod(pairs, n)
        inside = np.flatnonzero(tokens[1:-1] != END)  # no context reaches into the text before
        triples, triple_counts = np.unique(pair[inside] * n + number[inside + 2], return_counts=True)
        context, third = np.divmod(triples, n)

        part = _parts_of_pairs(distinct[first], distinct[second], parts, spread)
        names = _two_words(distinct[first], distinct[second])[context]
        below = _parts_of_triples(part[context], names, distinct[third], parts, spread)
        # A pair stands in its own part, and without a count in every other part that has words after it.
        own, there = part * len(pairs) + np.arange(len(pairs)), below * len(pairs) + context
        nodes, at = np.unique(np.concatenate([own, there]), return_inverse=True)
        counts = np.bincount(at[: len(own)], np.bincount(pair), len(nodes)).astype(np.int64)
        triples_of = np.bincount(at[len(own) :], minlength=len(nodes))
        order = np.argsort(there, kind="stable")
        thirds, triple_counts = distinct[third[order]].astype(np.uint32), triple_counts[order]
        part, node = np.divmod(nodes, len(pairs))
        first, seconds = first[node], distinct[second[node]].astype(np.uint32)
        starts = np.flatnonzero((np.diff(first, prepend=-1) != 0) | (np.diff(part, prepend=-1) != 0))
        pairs_of = np.diff(starts, append=len(nodes))

        rows = {name: [] for name in ("part", "words", "pairs_of", "seconds", "pairs", "triples_of", "thirds", "triples")}
        found = np.unique(part)
        ends = np.append(np.searchsorted(part, found), len(part))
        triple_ends = np.concatenate([[0], np.cumsum(triples_of)])[ends]
        word_ends = np.searchsorted(starts, ends)
        for i, k in enumerate(found):
            one, two, three = (slice(e[i], e[i + 1]) for e in (word_ends, ends, triple_ends))
            values = (
                k, distinct[first[starts[one]]].tobytes(), _pack(pairs_of[one]), seconds[two].tobytes(), _pack(counts[two]),
                _pack(triples_of[two]), thirds[three].tobytes(), _pack(triple_counts[three]),
            )
            for name, value in zip(rows, values):
                rows[name].append(value)
        kinds = [pa.int32(), *[pa.binary()] * 7]
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(rows.values(), kinds)], list(rows))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        runs, size = [np.array([END])], 1
        for batch in batches:
            for group in words.groups(batch.column(0)):
                runs.append(tokens_of(group)[0])
                size += len(runs[-1])
                if size > COUNTED_TOGETHER:
                    yield counted(runs)
                    runs, size = [np.array([END])], 1
        if size > 1:
            yield counted(runs)

    return count


def _on_scale(probability: np.ndarray) -> np.ndarray:
    """Probabilities as numbers of 16 bits; one of 0 is ``_NEVER``."""
    with np.errstate(divide="ignore"):
        return np.minimum(np.rint(-np.log2(probability) * STEPS), _NEVER).astype(np.uint16)


def _from_scale(steps: np.ndarray) -> np.ndarray:
    return np.where(steps == _NEVER, 0.0, np.exp2(steps / -STEPS))


def _summed(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct ascending keys, where each key went, and the sums of their counts."""
    known, place = np.unique(keys, return_inverse=True)
    return known, place, np.bincount(place, counts, len(known)).astype(np.int64)


def _below(parents: np.ndarray, counts: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Of ``n`` parents: counts and number of their children, and each child's discounted share."""
    totals = np.bincount(parents, counts, n).astype(np.int64)
    distinct = np.bincount(parents[counts > 0], minlength=n)
    return totals, distinct, np.maximum(counts - DISCOUNT, 0) / np.maximum(totals[parents], 1)


def build_part(rows: list[dict], spread: np.ndarray) -> tuple[dict[str, np.ndarray], list[tuple[int, int, int]]]:
    """Arrays of one part of the trie from rows of ``COUNTS``, and the sums of its spread contexts."""
    found = {name: [] for name in ("first", "second", "pair", "of", "third", "triple")}
    nodes = 0
    for row in rows:
        first, second, third = (np.frombuffer(row[c], k) for c, k in (("words", np.uint64), ("seconds", np.uint32), ("thirds", np.uint32)))
        found["first"].append(np.repeat(first, _unpack(row["pairs_of"], len(first))))
        found["second"].append(second)
        found["pair"].append(_unpack(row["pairs"], len(second)))
        found["of"].append(np.repeat(np.arange(nodes, nodes + len(second)), _unpack(row["triples_of"], len(second))))
        found["third"].append(third)
        found["triple"].append(_unpack(row["triples"], len(third)))
        nodes += len(second)
    flat = {name: np.concatenate(parts) for name, parts in found.items()}

    known, parent = np.unique(flat["first"], return_inverse=True)
    pairs, place, pair_counts = _summed((parent.astype(np.uint64) << np.uint64(32)) | flat["second"], flat["pair"])
    parents = (pairs >> np.uint64(32)).astype(np.int64)
    triples, _, triple_counts = _summed((place[flat["of"]].astype(np.uint64) << np.uint64(32)) | flat["third"], flat["triple"])

    totals, distinct, share = _below(parents, pair_counts, len(known))
    after, distinct_after, triple_share = _below((triples >> np.uint64(32)).astype(np.int64), triple_counts, len(pairs))
    names = np.zeros(len(pairs), np.uint64)
    names[place] = _two_words(flat["first"], flat["second"])
    apart = _position(spread, names) >= 0
    arrays = {f"{level}_{k}": v for level, keys in (("word", known), ("pair", pairs), ("triple", triples)) for k, v in build(keys).items()}
    arrays |= {
        "counts": totals,
        "word_left": _on_scale(DISCOUNT * distinct / np.maximum(totals, 1)),
        "pair_share": _on_scale(share),
        # For a spread pair, the part's own count is needed instead: it is kept as one of so many.
        "pair_left": _on_scale(np.where(apart, 1 / np.maximum(after, 1), DISCOUNT * distinct_after / np.maximum(after, 1))),
        "triple_share": _on_scale(triple_share),
    }
    common = np.flatnonzero(_position(spread, _one_word(known)) >= 0)
    sums = [*zip(_one_word(known[common]), totals[common], distinct[common])]
    sums += [*zip(names[apart], after[apart], distinct_after[apart])]
    return arrays, [(int(np.int64(c.view(np.int64))), int(t), int(d)) for c, t, d in sums]


def _file_system(path: str) -> tuple[pa.fs.FileSystem, str]:
    """File system of a path in the shared folder, and the path inside it."""
    if path.startswith("file:"):
        return pa.fs.LocalFileSystem(), "/" + path.removeprefix("file:").lstrip("/")
    return pa.fs.FileSystem.from_uri(path)


def _save(arrays: dict[str, np.ndarray], path: str) -> None:
    """All arrays in one file: a line that describes them, then their bytes, aligned."""
    places, at = {}, 0
    for name, array in arrays.items():
        places[name] = (array.dtype.str, len(array), at)
        at += -(-array.nbytes // 64) * 64
    system, inner = _file_system(path)
    system.create_dir(os.path.dirname(inner), recursive=True)
    with system.open_output_stream(inner) as file:
        head = json.dumps(places).encode() + b"\n"
        file.write(b" " * (-len(head) % 64) + head)
        for array in arrays.values():
            file.write(array.tobytes() + bytes(-array.nbytes % 64))


def _open(path: str) -> BinaryIO:
    """A file of the model; one that isn't on a mounted file system is first copied to a local
    file, which vanishes with its last use."""
    system, inner = _file_system(path)
    if isinstance(system, pa.fs.LocalFileSystem):
        return open(inner, "rb")
    file = tempfile.TemporaryFile()
    with system.open_input_stream(inner) as source:
        while chunk := source.read(1 << 24):
            file.write(chunk)
    file.flush()
    return file


def _map(paths: list[str]) -> dict[str, Rows]:
    """The arrays of all files, by name, with a row for each file.

    The files are mapped one after another into one reserved stretch of addresses.
    """
    files = [_open(path) for path in paths]
    sizes = [os.fstat(file.fileno()).st_size for file in files]
    starts = np.cumsum([0, *[-(-size // mmap.ALLOCATIONGRANULARITY) * mmap.ALLOCATIONGRANULARITY for size in sizes]])
    space = mmap.mmap(-1, int(starts[-1]), flags=mmap.MAP_PRIVATE | mmap.MAP_ANONYMOUS | mmap.MAP_NORESERVE)
    address = ctypes.addressof(ctypes.c_char.from_buffer(space))
    place = ctypes.CDLL(None, use_errno=True).mmap
    place.restype, place.argtypes = ctypes.c_void_p, [ctypes.c_void_p, ctypes.c_size_t, *[ctypes.c_int] * 3, ctypes.c_long]
    heads = []
    for file, size, start in zip(files, sizes, starts.tolist()):
        with file:
            if place(address + start, size, mmap.PROT_READ, mmap.MAP_SHARED | _MAP_FIXED, file.fileno(), 0) != address + start:
                raise OSError(ctypes.get_errno(), "the model's files could not be mapped")
        end = space.find(b"\n", start) + 1
        heads.append((end, json.loads(space[start:end])))
    found = {}
    for name, (kind, _, _) in heads[0][1].items():
        flat = np.frombuffer(space, kind)
        found[name] = Rows(flat, np.array([(end + places[name][2]) // flat.itemsize for end, places in heads]))
    return found


def train(texts: DataFrame, text: str = "text", part_bytes: int = PART_BYTES) -> dict:
    """Count all followers in ``texts`` and write the model; returns its description.

    The description has the ``files`` of all parts, the sums of ``spread`` contexts, and ``n_tokens`` and ``n_words``, the
    tokens and distinct tokens of the training texts.
    """
    spark = texts.sparkSession
    texts = texts.select(F.coalesce(F.col(text), F.lit("")).alias("text"))
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = size // part_bytes + 1
    spread = frequent_contexts(texts, size, parts)
    folder = new_folder(spark, "language_model")

    def write_part(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = [row for batch in batches for row in batch.to_pylist()]
        arrays, sums = build_part(rows, spread)
        path = f"{folder}/{rows[0]['part']}-{uuid.uuid4().hex}"  # another attempt writes another file
        _save(arrays, path)
        counted = np.count_nonzero(arrays["counts"]) - sum(c % 2 == 0 for c, _, _ in sums)
        summary = {"part": rows[0]["part"], "path": path, "n_tokens": int(arrays["counts"].sum()), "n_words": int(counted)}
        sums = [dict(zip(("context", "total", "distinct"), row)) for row in sums]
        kind = pa.list_(pa.struct([(k, pa.int64()) for k in ("context", "total", "distinct")]))
        columns = {k: pa.array([v], pa.string() if k == "path" else pa.int64()) for k, v in summary.items()}
        yield pa.RecordBatch.from_pydict(columns | {"spread": pa.array([sums], kind)})

    counted = texts.mapInArrow(_count_followers(parts, spread), COUNTS)
    summary = written(counted.groupBy("part").applyInArrow(
        write_part,
        "part bigint, path string, n_tokens bigint, n_words bigint, "
        "spread array<struct<context: bigint, total: bigint, distinct: bigint>>",
    ), "language_model_parts")
    found = summary.drop("spread").collect()  # one row per part
    sums = summary.select(F.inline("spread")).groupBy("context").agg(F.sum("total"), F.sum("distinct")).collect()
    return {
        "parts": parts,
        "files": {r["part"]: r["path"] for r in found},
        "n_tokens": sum(r["n_tokens"] for r in found),
        "n_words": sum(r["n_words"] for r in found) + sum(r.context % 2 == 0 for r in sums),
        "spread": [tuple(r) for r in sums],
    }


class Model:
    """The mapped parts of a model."""

    def __init__(self, description: dict):
        self.parts, self.n, self.v = (description[k] for k in ("parts", "n_tokens", "n_words"))
        spread = np.array(description["spread"], np.int64).reshape(-1, 3)
        spread = spread[np.argsort(spread[:, 0].view(np.uint64))]
        self.spread, self.totals, self.distinct = spread[:, 0].copy().view(np.uint64), spread[:, 1], spread[:, 2]
        # A part without any text behind it has no file.
        self.row = np.full(self.parts, -1)
        self.row[list(description["files"])] = np.arange(len(description["files"]))
        if description["files"]:
            self.arrays = _map(list(description["files"].values()))
            self.level = {
                level: EliasFano({k.removeprefix(f"{level}_"): a for k, a in self.arrays.items() if k.startswith(f"{level}_")})
                for level in ("word", "pair", "triple")
            }

    def _find(self, level: str, row: np.ndarray, parent: np.ndarray | None, word: np.ndarray) -> np.ndarray:
        """Positions of words in a level, below a parent's position (if there is one), or -1."""
        found = np.full(len(word), -1)
        inside = np.flatnonzero((row >= 0) & (True if parent is None else parent >= 0))
        if len(inside):
            key = word[inside]
            if parent is not None:
                key = (parent[inside].astype(np.uint64) << np.uint64(32)) | (key & _LOW)
            found[inside] = self.level[level].find(row[inside], key)
        return found

    def _value(self, name: str, row: np.ndarray, at: np.ndarray, missing: float) -> np.ndarray:
        """A number of each node, ``missing`` where there is no node."""
        values, known = np.full(len(at), missing), np.flatnonzero(at >= 0)
        if len(known):
            stored = self.arrays[name].at(row[known], at[known])
            values[known] = stored if name == "counts" else _from_scale(stored)
        return values

    def _mixed(self, contexts: np.ndarray, share: np.ndarray, in_part: np.ndarray, left: np.ndarray, shorter: np.ndarray) -> np.ndarray:
        """Probability from the share after a context and the probability after a shorter one.

        The share after a spread context is that among the ``in_part`` followers of one part.
        """
        at = _position(self.spread, contexts)
        apart = np.flatnonzero(at >= 0)
        total = self.totals[at[apart]]
        share[apart] *= in_part[apart] / total
        left[apart] = DISCOUNT * self.distinct[at[apart]] / total
        return share + left * shorter

    def look_up(self, distinct: np.ndarray, first: np.ndarray, second: np.ndarray):
        """Counts of the ``distinct`` words; the probability, part and position of each pair.

        ``first`` and ``second`` are positions in ``distinct``.
        """
        home = self.row[_part_of(_one_word(distinct), self.parts)]
        word = self._find("word", home, None, distinct)
        counts = self._value("counts", home, word, 0.0)
        at = _position(self.spread, _one_word(distinct))
        counts[at >= 0] = self.totals[at[at >= 0]]
        # Below the pairs, a word has its discounted share of all tokens; what the discount
        # frees is the probability of any unknown word.
        alone = np.where(counts > 0, counts - DISCOUNT, DISCOUNT * self.v) / self.n if self.n else np.ones(len(counts))

        part = _parts_of_pairs(distinct[first], distinct[second], self.parts, self.spread)
        row, parent = self.row[part], word[first]
        apart = np.flatnonzero(at[first] >= 0)
        parent[apart] = self._find("word", row[apart], None, distinct[first[apart]])
        pair = self._find("pair", row, parent, distinct[second])
        probability = self._mixed(
            _one_word(distinct[first]), self._value("pair_share", row, pair, 0.0),
            self._value("counts", row, parent, 0.0), self._value("word_left", row, parent, 1.0), alone[second],
        )
        return counts, probability, part, pair

    def after_pairs(
        self, first: np.ndarray, second: np.ndarray, third: np.ndarray, part: np.ndarray, pair: np.ndarray, shorter: np.ndarray
    ) -> np.ndarray:
        """Probability of each third word after the pair before it, whose part and position are known."""
        names = _two_words(first, second)
        apart = np.flatnonzero(_position(self.spread, names) >= 0)
        part, pair = _parts_of_triples(part, names, third, self.parts, self.spread), pair.copy()
        row = self.row[part]
        parent = self._find("word", row[apart], None, first[apart])
        pair[apart] = self._find("pair", row[apart], parent, second[apart])
        triple = self._find("triple", row, pair, third)
        left = self._value("pair_left", row, pair, 1.0)
        return self._mixed(names, self._value("triple_share", row, triple, 0.0), 1 / left, left.copy(), shorter)

    def score(self, group: list[bytes]) -> list[dict]:
        """``SCORES`` of each text."""
        tokens, first = tokens_of(group)
        tokens = np.concatenate([[END], tokens])
        distinct, number = np.unique(tokens, return_inverse=True)
        pairs, pair = np.unique(number[:-1] * len(distinct) + number[1:], return_inverse=True)
        counts, after_one, part, place = self.look_up(distinct, *np.divmod(pairs, len(distinct)))
        probability = after_one[pair]
        inside = np.flatnonzero(tokens[1:-1] != END)
        triples, at, triple = np.unique(
            pair[inside] * len(distinct) + number[inside + 2], return_index=True, return_inverse=True
        )
        at = inside[at]
        after_two = self.after_pairs(tokens[at], tokens[at + 1], tokens[at + 2], part[pair[at]], place[pair[at]], probability[at + 1])
        probability[inside + 1] = after_two[triple]
        base = np.log10((counts + 0.1) / (self.n + 0.1 * (self.v + 1)))
        known, tail = (counts > 0)[number[1:]], first[:-1]
        sums = [np.add.reduceat(x, tail) for x in (known.astype(np.int64), base[number[1:]], np.log10(probability))]
        lengths = np.diff(first)
        return [dict(zip(("n_tokens", "n_known", "base_score", "score"), row)) for row in zip(lengths, *sums)]


_models: dict[str, Model] = {}


def scores_under(description: dict):
    """Column function: text to ``SCORES`` under the model that ``train`` described."""

    @F.arrow_udf(SCORES)
    def score(texts: pa.Array) -> pa.Array:
        name = repr(sorted(description["files"].items()))
        if name not in _models:
            _models.clear()
            _models[name] = Model(description)
        rows = [row for group in words.groups(texts) for row in _models[name].score(group)]
        kinds = {"n_tokens": pa.int64(), "n_known": pa.int64(), "base_score": pa.float64(), "score": pa.float64()}
        return pa.array(rows, pa.struct(list(kinds.items())))

    return score


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log10 probability of every document, under a model of nine tenths of them.

    ``base_score`` is that of single words with a tenth added to each count, for comparison.
    """
    docs = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 10 == 0, F.lit(False))
    model = train(docs.filter(~held_out))
    scored = docs.select("doc_id", held_out.alias("held_out"), scores_under(model)("text").alias("s"))
    return scored.select(
        "doc_id", "held_out", "s.n_tokens", "s.n_known",
        F.lit(model["n_tokens"]).cast("long").alias("train_tokens"), "s.base_score", "s.score",
    )
