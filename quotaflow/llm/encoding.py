"""Token ids of whole texts from a ``tokenizers`` model, one Arrow batch at a time.

Texts are cut where no token can reach across, and each distinct piece is
encoded once per worker. Natural text repeats its words, so this saves most of
the encoder's work while memory stays bounded, however long a text is.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Bytes of text handled at once, unless one document alone is longer.
BLOCK_BYTES = 4 << 20
#: Pieces handled at once, also within one very long document.
BLOCK_PIECES = 1 << 20
#: Distinct pieces remembered by a worker before it starts afresh.
KNOWN_PIECES = 600_000
#: Characters of all remembered pieces, which are long in texts without spaces.
KNOWN_CHARACTERS = 16 << 20
#: Pieces joined for one call of the encoder.
JOINED = 256


def _bytes_in(*groups: object) -> np.ndarray:
    table = np.zeros(256, bool)
    for group in groups:
        table[list(group)] = True
    return table


_LETTER = _bytes_in(range(65, 91), range(97, 123))
_CLOSING = _bytes_in(b",.;:!?")
#: First bytes of characters that may be white space.
_MAYBE_SPACE = _bytes_in(range(9, 14), range(28, 33), [0x85, 0xC2, 0xE1, 0xE2, 0xE3])


def text_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes and row offsets of a string array; null is empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]] if len(texts) else data[:0], offsets - (offsets[0] if len(offsets) else 0)


def balanced_slices(batch: pa.RecordBatch, column: str = "text") -> Iterator[pa.RecordBatch]:
    """Consecutive rows of a batch holding about BLOCK_BYTES of text each."""
    if not batch.num_rows:
        return
    offsets = text_buffers(batch.column(column))[1]
    start = 0
    while start < batch.num_rows:
        end = max(start + 1, int(np.searchsorted(offsets, offsets[start] + BLOCK_BYTES, "right")) - 1)
        yield batch.slice(start, end - start)
        start = end


def piece_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Positions at which texts may be cut without changing their tokens.

    These are text starts, spaces with a visible character after them, and
    closing punctuation right after a letter. It holds for models that split
    words before merging and never join a space to the word before it.
    """
    if not len(data):
        return np.zeros(0, np.int64)
    after = np.empty_like(data)
    after[:-1] = data[1:]
    ends = offsets[1:][np.diff(offsets) > 0]
    after[ends - 1] = 32
    cut = (data == 32) & ~_MAYBE_SPACE[after]
    cut[1:] |= _CLOSING[data[1:]] & _LETTER[data[:-1]]
    cut[offsets[:-1][np.diff(offsets) > 0]] = True
    return np.flatnonzero(cut)


class TextEncoder:
    """Encodes texts without added special tokens; special strings inside a
    text are treated as the model does by default."""

    def __init__(self, model: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(model)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.widths = None
        if self.tokenizer.normalizer is None:  # byte-level: a token stands for as many bytes as it has characters
            self.widths = np.zeros(self.tokenizer.get_vocab_size() + 1, np.int64)
            for token, i in self.tokenizer.get_vocab().items():
                self.widths[i] = len(token)
        self._forget()

    def _forget(self) -> None:
        self.known: dict[str, int] = {}
        self.characters = 0
        self.ids, self.starts, self.lengths = np.zeros(0, np.uint32), np.zeros(0, np.int64), np.zeros(0, np.int64)

    def _joined(self, pieces: list[str]) -> tuple[list[np.ndarray], np.ndarray] | None:
        """Ids and token counts of pieces that each start with a space,
        from a few long calls; None if the tokens don't end with the pieces."""
        groups = [pieces[i : i + JOINED] for i in range(0, len(pieces), JOINED)]
        found, counts = [], []
        for group, encoded in zip(groups, self.tokenizer.encode_batch_fast(["".join(g) for g in groups], add_special_tokens=False)):
            ids = np.array(encoded.ids, np.uint32)
            ends = np.cumsum(self.widths[ids])
            wanted = np.cumsum([len(p.encode()) for p in group])
            last = np.searchsorted(ends, wanted)
            if last[-1] >= len(ends) or (ends[last] != wanted).any():
                return None
            found.append(ids)
            counts.append(np.diff(last, prepend=-1))
        return found, np.concatenate(counts)

    def _learn(self, pieces: list[str]) -> None:
        plain = [p for p in pieces if p[0] == " " and p[1:2].isalnum()] if self.widths is not None else []
        joined = self._joined(plain) if plain else None
        if joined is None:
            plain, joined = [], ([], np.zeros(0, np.int64))
        done = set(plain)
        rest = [p for p in pieces if p not in done]
        single = [np.array(e.ids, np.uint32) for e in self.tokenizer.encode_batch_fast(rest, add_special_tokens=False)]
        lengths = np.concatenate([joined[1], np.array([len(x) for x in single], np.int64)])
        self.characters += sum(map(len, pieces))
        self.known.update(zip(plain + rest, range(len(self.known), len(self.known) + len(pieces))))
        self.starts = np.concatenate([self.starts, len(self.ids) + np.cumsum(lengths) - lengths])
        self.lengths = np.concatenate([self.lengths, lengths])
        self.ids = np.concatenate([self.ids, *joined[0], *single])

    def _lookup(self, data: np.ndarray, starts: np.ndarray, end: int) -> np.ndarray:
        """Number of each piece among the known ones."""
        bounds = np.append(starts, end) - starts[0]
        texts = pa.Array.from_buffers(pa.large_string(), len(starts), [None, pa.py_buffer(bounds), pa.py_buffer(data[starts[0] : end])])
        coded = texts.dictionary_encode()
        distinct = coded.dictionary.to_pylist()
        if len(self.known) + len(distinct) > KNOWN_PIECES or self.characters + int(end - starts[0]) > KNOWN_CHARACTERS:
            self._forget()
        if new := [p for p in distinct if p not in self.known]:
            self._learn(new)
        return np.array([self.known[p] for p in distinct], np.int64)[coded.indices.to_numpy()]

    def _blocks(self, data: np.ndarray, starts: np.ndarray) -> Iterator[np.ndarray]:
        for i in range(0, len(starts), BLOCK_PIECES):
            part = starts[i : i + BLOCK_PIECES]
            yield self._lookup(data, part, starts[i + BLOCK_PIECES] if i + BLOCK_PIECES < len(starts) else len(data))

    def counts(self, texts: pa.Array) -> np.ndarray:
        """Number of tokens of each text."""
        data, offsets = text_buffers(texts)
        starts = piece_starts(data, offsets)
        lengths = [self.lengths[x] for x in self._blocks(data, starts)]
        return _sums(np.concatenate(lengths or [np.zeros(0, np.int64)]), starts, offsets)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in a row, and the number of each text's tokens."""
        data, offsets = text_buffers(texts)
        starts = piece_starts(data, offsets)
        ids, lengths = [np.zeros(0, np.uint32)], [np.zeros(0, np.int64)]
        for known in self._blocks(data, starts):
            n = self.lengths[known]
            shift = self.starts[known] - (np.cumsum(n) - n)
            ids.append(self.ids[np.repeat(shift, n) + np.arange(n.sum())])
            lengths.append(n)
        return np.concatenate(ids), _sums(np.concatenate(lengths), starts, offsets)


def _sums(values: np.ndarray, starts: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    total = np.concatenate([[0], np.cumsum(values)])
    return np.diff(total[np.searchsorted(starts, offsets)])


def with_end(ids: np.ndarray, counts: np.ndarray, end_id: int) -> tuple[np.ndarray, np.ndarray]:
    """The same texts with ``end_id`` after each."""
    return np.insert(ids, np.cumsum(counts), end_id), counts + 1


_ENCODERS: dict[int, TextEncoder] = {}


def encoder(model: str) -> TextEncoder:
    """This worker's encoder of a model, kept between tasks."""
    if hash(model) not in _ENCODERS:
        _ENCODERS.clear()
        _ENCODERS[hash(model)] = TextEncoder(model)
    return _ENCODERS[hash(model)]
