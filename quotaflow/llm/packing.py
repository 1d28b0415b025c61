"""Packing documents into training sequences of equal length with little padding."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from quotaflow.llm.encoding import balanced_slices, encoder, with_end

PIECES = "start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"


class OpenWindows:
    """Sequences with room left, found by the room they have; ``room`` is that
    of all together.

    The leaves of the segment tree count the open windows of each remaining
    capacity; the tightest window for a piece is the first leaf with one at or
    after the piece's length.
    """

    def __init__(self, capacity: int) -> None:
        self.capacity, self.leaves, self.room = capacity, 1 << capacity.bit_length(), 0
        self.tree = [0] * (2 * self.leaves)
        self.windows: list[list[int]] = [[] for _ in range(capacity + 1)]

    def _count(self, room: int, change: int) -> None:
        self.room += room * change
        node = room + self.leaves
        while node:
            self.tree[node] += change
            node //= 2

    def put(self, window: int, room: int) -> None:
        if room:
            self.windows[room].append(window)
            self._count(room, 1)

    def take(self, length: int) -> tuple[int, int] | None:
        """The open window with the least room that holds ``length``."""
        node = length + self.leaves
        while not self.tree[node]:  # up to the first subtree on the right with a window
            while node & 1:
                node //= 2
            if not node:
                return None
            node += 1
        while node < self.leaves:
            node = 2 * node if self.tree[2 * node] else 2 * node + 1
        room = node - self.leaves
        self._count(room, -1)
        return self.windows[room].pop(), room

    def largest(self) -> tuple[int, int] | None:
        """The open window with the most room."""
        if not self.tree[1]:
            return None
        node = 1
        while node < self.leaves:
            node = 2 * node + 1 if self.tree[2 * node + 1] else 2 * node
        room = node - self.leaves
        self._count(room, -1)
        return self.windows[room].pop(), room


Piece = tuple[int, int, int, int, int]


class Packer:
    """Places pieces of documents, keeping windows open from batch to batch."""

    def __init__(self, capacity: int, first: int) -> None:
        self.capacity, self.next, self.open = capacity, first, OpenWindows(capacity)

    def _new(self) -> int:
        self.next += 1
        return self.next - 1

    def place(self, counts: np.ndarray) -> list[Piece]:
        """(document, start, length, sequence, offset) of each piece of
        documents with these token counts.

        Overlong documents are first cut into full windows. Then the rest goes
        by decreasing length, each piece to the tightest window that holds it,
        or else to a new one. While the open windows have room for the contents
        of a whole one, the emptiest new window is given up and its pieces are
        cut over the others. So all calls together leave less than one window
        of padding.
        """
        size, placed = self.capacity, []
        for doc in np.flatnonzero(counts >= size).tolist():
            placed += [(doc, start, size, self._new(), 0) for start in range(0, int(counts[doc]) // size * size, size)]
        rest, new = counts % size, {}
        for doc in np.argsort(-rest, kind="stable").tolist():
            length = int(rest[doc])
            if length:
                window, room = self.open.take(length) or (self._new(), size)
                if room == size:
                    new[window] = []
                new.get(window, placed).append((doc, int(counts[doc]) - length, length, window, size - room))
                self.open.put(window, room - length)
        while self.open.room >= size:
            self._spread(new.pop(self._emptiest(new)), new, placed)
        return placed + [piece for pieces in new.values() for piece in pieces]

    def _emptiest(self, new: dict[int, list[Piece]]) -> int:
        """Takes the window with the most room among those in ``new``."""
        older = []
        window, room = self.open.largest()
        while window not in new:
            older.append((window, room))
            window, room = self.open.largest()
        for found in older:
            self.open.put(*found)
        return window

    def _spread(self, pieces: list[Piece], new: dict[int, list[Piece]], placed: list[Piece]) -> None:
        """Places pieces in open windows, cut where none holds them whole."""
        for doc, start, length, _, _ in pieces:
            while length:
                window, room = self.open.take(length) or self.open.largest()
                part = min(length, room)
                new.get(window, placed).append((doc, start, part, window, self.capacity - room))
                self.open.put(window, room - part)
                start, length = start + part, length - part


def pack(docs: DataFrame, model: str, end_id: int, length: int = 2048) -> DataFrame:
    """One row per piece of a document: where it lies in its document and in
    its sequence, and its ids as little-endian unsigned 32-bit integers.

    A document's tokens are those of its whole text and ``end_id``; a null
    text is empty. Repeated rows are packed each. Other columns are ignored.
    Each task packs the rows it reads, so nothing is shuffled and sequence
    numbers need no agreement between tasks: a task has a range of its own.
    """
    model = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens, packer = encoder(model.value), Packer(length, TaskContext.get().partitionId() << 36)
        for batch in batches:
            for rows in balanced_slices(batch):
                ids, counts = with_end(*tokens.encode(rows.column("text")), end_id)
                begin = np.cumsum(counts) - counts
                doc, start, size, sequence, offset = np.array(packer.place(counts), np.int64).T
                at = (begin[doc] + start).tolist()
                raw = ids.astype("<u4").tobytes()
                pieces = [raw[4 * a : 4 * (a + n)] for a, n in zip(at, size.tolist())]
                columns = [rows.column("doc_id").take(pa.array(doc)), start, size, counts[doc], sequence, offset, pieces]
                yield pa.record_batch([pa.array(c) if not isinstance(c, list) else pa.array(c, pa.binary()) for c in columns], ["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {id_type}, {PIECES}")
