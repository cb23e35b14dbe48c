"""Fast token ids of whole texts with a public tokenizer.

Tokenizers that drop white space and never merge across certain character borders give
the same ids for a text as for its pieces in turn. For those, a batch is cut into pieces,
each distinct piece is encoded once by the library and remembered, and the ids of a text
are put together from its pieces. All others encode whole texts.
"""

from __future__ import annotations

import hashlib
import json
import os

import numpy as np
import pyarrow as pa

#: Pieces remembered by one Python worker, some 80 MB; the memory then starts afresh.
MAX_PIECES = 400_000

# Classes of bytes: white space, ASCII letter, digit, apostrophe, other ASCII, non-ASCII.
_SPACE, _LETTER, _DIGIT, _APOSTROPHE, _OTHER, _WIDE = range(6)


def _byte_class(c: int) -> int:
    if c == 32 or 9 <= c <= 13:
        return _SPACE
    if c >= 128:
        return _WIDE
    if chr(c).isalpha():
        return _LETTER
    return _DIGIT if chr(c).isdigit() else _APOSTROPHE if c == 39 else _OTHER


_CLASS = np.array([_byte_class(c) for c in range(256)], np.uint8)
# Borders inside a run of non-space bytes at which the split pattern always ends a match.
_CUT = np.zeros((6, 6), bool)
_CUT[_LETTER, [_DIGIT, _APOSTROPHE, _OTHER]] = True
_CUT[_DIGIT, [_LETTER, _DIGIT, _APOSTROPHE, _OTHER]] = True
_CUT[_OTHER, [_LETTER, _DIGIT]] = True
_CUT[_APOSTROPHE, _DIGIT] = True
_CUT[_SPACE, :] = True


# Stands between pieces that are encoded together: a control character, which is a token of its own.
_MARK = b" \x01 "


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file in ``folder``, by default the one ``TOKENIZER_DIR`` names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class EncoderSpec:
    """A vocabulary file's content, small enough to be sent to the executors as it is."""

    def __init__(self, path: str):
        with open(path, "rb") as file:
            self.content = file.read()
        self.is_json = path.endswith(".json")
        config = json.loads(self.content) if self.is_json else {}
        self.added = [t["content"].encode() for t in config.get("added_tokens", [])]
        self.by_piece = _cuts_at_borders(config)

    @property
    def version(self) -> str:
        """Digest of everything that a token count depends on besides the text."""
        if self.is_json:
            import tokenizers as library
        else:
            import sentencepiece as library
        return hashlib.sha256(self.content + library.__version__.encode()).hexdigest()


def _cuts_at_borders(config: dict) -> bool:
    """Whether the tokenizer lowers case, drops white space and splits words from the rest."""
    steps = (config.get("normalizer") or {}).get("normalizers", [])
    splits = (config.get("pre_tokenizer") or {}).get("pretokenizers", [])
    pattern = splits[0].get("pattern", {}).get("Regex", "") if splits else ""
    return (
        [s["type"] for s in steps] == ["NFC", "Replace", "Lowercase"]
        and splits[0].get("invert", False)
        and splits[0].get("behavior") == "Removed"
        and pattern.endswith(r"[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+")
        and not config.get("post_processor")
    )


def encoder(spec: EncoderSpec) -> Encoder:
    """This Python worker's encoder for ``spec``: what it remembers outlives a task."""
    if spec.version not in _encoders:
        _encoders.clear()
        _encoders[spec.version] = Encoder(spec)
    return _encoders[spec.version]


class Encoder:
    """Encodes groups of texts."""

    def __init__(self, spec: EncoderSpec):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs a task per core
        self.spec = spec
        if spec.is_json:
            from tokenizers import Tokenizer

            tokenizer = Tokenizer.from_str(spec.content.decode())
            tokenizer.no_truncation()
            tokenizer.no_padding()
            self._library = lambda texts: [
                e.ids for e in tokenizer.encode_batch_fast(texts, add_special_tokens=False)
            ]
        else:
            from sentencepiece import SentencePieceProcessor

            processor = SentencePieceProcessor(model_proto=spec.content)
            self._library = lambda texts: processor.encode(texts, num_threads=1)
        self._forget()

    def _forget(self) -> None:
        self._known: dict[bytes, int] = {}
        self._ids = np.zeros(1 << 16, np.uint32)
        self._ends = np.zeros(1 << 16, np.int64)  # piece k has the ids _ends[k] to _ends[k + 1]

    def encode(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in a row, and ``first``: text ``i`` has ``first[i]:first[i + 1]``."""
        if not self.spec.by_piece or any(t in text for text in texts for t in self.spec.added):
            return self._whole(texts)
        pieces, first_piece = self._pieces(texts)
        starts, lengths = self._ends[pieces], self._ends[pieces + 1] - self._ends[pieces]
        before = np.concatenate([[0], np.cumsum(lengths)])
        at = np.repeat(starts - before[:-1], lengths) + np.arange(before[-1])
        return self._ids[at], before[first_piece]

    def count(self, texts: list[bytes]) -> np.ndarray:
        """Number of ids of each text."""
        return np.diff(self.encode(texts)[1])

    def _whole(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        # The library's results are far larger than the ids, so it gets a few texts at a time.
        encoded = []
        for i in range(0, len(texts), 500):
            part = self._library([t.decode("utf-8", "replace") for t in texts[i : i + 500]])
            encoded += [np.array(ids, np.uint32) for ids in part]
        first = np.cumsum([0] + [len(ids) for ids in encoded])
        return np.concatenate([np.zeros(0, np.uint32), *encoded]), first

    def _each(self, pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Like :meth:`_whole` for many short pieces, which the library gets as few long texts."""
        ids = self._whole([_MARK.join([b"", *pieces[i : i + 500], b""]) for i in range(0, len(pieces), 500)])[0]
        (mark, *more), texts = self._whole([_MARK])[0].tolist() or [None], -(-len(pieces) // 500)
        marks = np.flatnonzero(ids == mark)
        if more or len(marks) != len(pieces) + texts:  # a piece has the mark itself
            return self._whole(pieces)
        # Every text begins with a mark, and every piece ends with one.
        ends = np.delete(marks - np.arange(len(marks)), np.arange(1, texts) * 501)
        return ids[ids != mark], ends

    def _pieces(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Number of every piece in a row, and the first piece of each text."""
        data = np.frombuffer(b"\n".join(texts).lower() + b"\n", np.uint8)
        kind = _CLASS[data]
        solid = kind != _SPACE
        # Of two bytes of one class, only digits are ever cut apart.
        borders = np.flatnonzero((kind[1:] != kind[:-1]) | (kind[1:] == _DIGIT)) + 1
        borders = borders[solid[borders] & _CUT[kind[borders - 1], kind[borders]]]
        starts = np.concatenate([[0], borders]) if solid[0] else borders
        text_starts = np.cumsum([0] + [len(t) + 1 for t in texts])
        # Without the spaces, the pieces lie end to end, as Arrow stores binary values.
        offsets = np.append(np.cumsum(solid)[starts] - 1, np.count_nonzero(solid))
        values = pa.Array.from_buffers(
            pa.large_binary(),
            len(starts),
            [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data[solid])],
        )
        distinct = values.dictionary_encode()
        numbers = self._numbers(distinct.dictionary.to_pylist())
        return numbers[distinct.indices.to_numpy()], np.searchsorted(starts, text_starts)

    def _numbers(self, pieces: list[bytes]) -> np.ndarray:
        if len(self._known) + len(pieces) > MAX_PIECES:
            self._forget()
        new = [p for p in pieces if p not in self._known]
        if new:
            ids, first = self._each(new)
            n, used = len(self._known), self._ends[len(self._known)]
            self._ids = _with_room(self._ids, used + len(ids))
            self._ends = _with_room(self._ends, n + len(new) + 1)
            self._ids[used : used + len(ids)] = ids
            self._ends[n : n + len(new) + 1] = used + first
            self._known.update(zip(new, range(n, n + len(new))))
        return np.fromiter(map(self._known.__getitem__, pieces), np.int64, len(pieces))


def _with_room(array: np.ndarray, size: int) -> np.ndarray:
    """The array, grown to at least double its size if it is shorter than ``size``."""
    if size <= len(array):
        return array
    return np.concatenate([array, np.zeros(max(len(array), size - len(array)), array.dtype)])


_encoders: dict[str, Encoder] = {}
