"""Bounded-space online bin packing of documents into training sequences."""

from bisect import bisect_left, insort
from collections import deque
from collections.abc import Iterable, Iterator
from itertools import count, islice
from operator import attrgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bit_count, col, expr, lit, rpad, when
from pyspark.sql.pandas.types import from_arrow_schema

from tillscope.llm.tokenizing import ID_TYPE, DocumentTokenizer
from tillscope.support.workspace import materialize

_PIECE_FIELDS = "doc_id", "start", "length", "doc_tokens", "offset"
_SEQUENCE_SCHEMA = pa.schema(
    {
        "sequence_id": pa.int64(),
        "length": pa.int64(),
        "ids": pa.binary(),
        "pieces": pa.list_(pa.struct({name: pa.int64() for name in _PIECE_FIELDS})),
        "leftover": pa.bool_(),
    }
)
# A sequence id holds the partition id in its high bits and a counter in this many low bits.
_SERIAL_BITS = 33
_MERGE_FAN_IN = 4
_SEQUENCES_PER_BATCH = 1024


class Piece(NamedTuple):
    """A contiguous span of one document's token ids, beginning at token offset `start`."""

    doc_id: int | None
    start: int
    doc_tokens: int
    ids: np.ndarray

    def cut(self, length: int) -> tuple["Piece", "Piece"]:
        tail = self._replace(start=self.start + length, ids=self.ids[length:])
        return self._replace(ids=self.ids[:length]), tail


class OpenWindow:
    """A training sequence that is still being filled."""

    def __init__(self, sequence_id: int, capacity: int):
        self.sequence_id = sequence_id
        self.room = capacity
        self.pieces: list[Piece] = []

    def add(self, piece: Piece) -> None:
        # Copy the token ids, since a view would keep the whole batch in memory.
        self.pieces.append(piece._replace(ids=piece.ids.copy()))
        self.room -= len(piece.ids)

    def pop(self) -> Piece:
        self.room += len(self.pieces[-1].ids)
        return self.pieces.pop()


class BestFitPacker:
    """Online best-fit packer that keeps at most `open_windows` windows open."""

    def __init__(
        self, capacity: int, open_windows: int, max_padding: int, first_id: int = 0
    ):
        self._capacity = capacity
        self._open_windows = open_windows
        self._max_padding = max_padding
        self._sequence_ids = count(first_id)
        self.windows: list[OpenWindow] = []  # Sorted by remaining capacity, ascending.

    def place(self, piece: Piece) -> Iterator[OpenWindow]:
        """Add a document to the fullest window that fits it, and yield any completed windows."""
        while len(piece.ids):
            best_fit_index = bisect_left(
                self.windows, len(piece.ids), key=attrgetter("room")
            )
            if best_fit_index < len(self.windows):
                window = self.windows.pop(best_fit_index)
            elif (
                len(piece.ids) >= self._capacity
                or len(self.windows) < self._open_windows
            ):
                window = OpenWindow(next(self._sequence_ids), self._capacity)
            else:
                window = self.windows.pop(0)
                if window.room <= self._max_padding:
                    yield window
                    continue
            head, piece = piece.cut(window.room)
            window.add(head)
            if window.room:
                insort(self.windows, window, key=attrgetter("room"))
            else:
                yield window


def merge_leftovers(
    windows: Iterable[OpenWindow], max_padding: int
) -> Iterator[OpenWindow]:
    """Merge partial windows by moving tokens from the emptiest to the fullest.

    Every yielded window except the last needs at most `max_padding` padding tokens.
    """
    pending = deque(sorted(windows, key=attrgetter("room", "sequence_id")))
    while pending:
        window = pending.popleft()
        while pending and window.room > max_padding:
            head, tail = pending[-1].pop().cut(window.room)
            window.add(head)
            if len(tail.ids):
                pending[-1].add(tail)
            elif not pending[-1].pieces:
                pending.pop()
        yield window


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    end_id: int,
    capacity: int = 2048,
    open_windows: int = 64,
    max_padding: int = 16,
) -> DataFrame:
    """Tokenize `text`, append `end_id` to each document and pack the token ids into sequences.

    Each partition runs best-fit packing with up to `open_windows` open sequences, emitting the
    fullest when a document fits in none. Only the windows still open at the end are shuffled and
    merged in fixed-size groups. A document is split if it exceeds `capacity`, or to fill a window
    that would otherwise be emitted with more than `max_padding` unused tokens.

    Returns `sequence_id`, `length`, `ids` (little-endian unsigned 32-bit integers) and `pieces`,
    a list of structs with `doc_id`, `start` in the document, `length`, `doc_tokens` and `offset`
    in the sequence. Null or empty texts are encoded as `end_id` alone. All rows are packed,
    including duplicates and rows with a null `doc_id`. Other columns are ignored, and empty input
    yields no sequences.
    """
    if min(capacity, open_windows) < 1 or max_padding < 0:
        raise ValueError(
            "capacity and open_windows must be positive, and max_padding not negative"
        )
    tokenizer = DocumentTokenizer(docs.sparkSession, tokenizer_file, end_id)

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first_id = TaskContext.get().partitionId() << _SERIAL_BITS
        packer = BestFitPacker(capacity, open_windows, max_padding, first_id)
        completed_windows = (
            window
            for doc_ids, lengths, batch_token_ids in tokenizer.encode(batches)
            for doc_id, token_ids in zip(
                doc_ids.to_pylist(), np.split(batch_token_ids, np.cumsum(lengths))
            )
            for window in packer.place(Piece(doc_id, 0, len(token_ids), token_ids))
        )
        yield from _windows_to_batches(completed_windows, leftover=False)
        yield from _windows_to_batches(iter(packer.windows), leftover=True)
        # Arrow would otherwise retain the tokenizer's working memory while the worker is idle.
        pa.default_memory_pool().release_unused()

    def merge_group(leftovers: pa.Table) -> pa.Table:
        windows = (_row_to_window(row, capacity) for row in leftovers.to_pylist())
        merged = _windows_to_batches(
            merge_leftovers(windows, max_padding), leftover=False
        )
        return pa.Table.from_batches(merged, _SEQUENCE_SCHEMA)

    # Materialize so that completed and leftover windows come from the same task attempt.
    schema = from_arrow_schema(_SEQUENCE_SCHEMA)
    packed = materialize(tokenizer.input(docs).mapInArrow(pack_partition, schema))
    group_key = expr(f"sequence_id DIV {_MERGE_FAN_IN << _SERIAL_BITS}")
    leftovers = packed.where("leftover").withColumn("merge_group", group_key)
    merged = leftovers.groupBy("merge_group").applyInArrow(merge_group, schema)
    return packed.where("NOT leftover").unionByName(merged).drop("leftover")


def padded_ids(pad_id: int, capacity: int = 2048) -> Column:
    """Right-pad a packed sequence's token ids to `capacity` unless its length is a power of two."""
    padded_length = when(bit_count("length") == 1, col("length")).otherwise(capacity)
    padding = lit(np.array(pad_id, ID_TYPE).tobytes())
    return rpad("ids", (padded_length * ID_TYPE.itemsize).cast("int"), padding)


def _windows_to_batches(
    windows: Iterator[OpenWindow], leftover: bool
) -> Iterator[pa.RecordBatch]:
    while rows := [
        _window_to_row(window, leftover)
        for window in islice(windows, _SEQUENCES_PER_BATCH)
    ]:
        yield pa.RecordBatch.from_pylist(rows, _SEQUENCE_SCHEMA)


def _window_to_row(window: OpenWindow, leftover: bool) -> dict:
    pieces, length = [], 0
    for piece in window.pieces:
        pieces.append(
            (piece.doc_id, piece.start, len(piece.ids), piece.doc_tokens, length)
        )
        length += len(piece.ids)
    token_ids = b"".join(piece.ids for piece in window.pieces)
    return dict(
        zip(
            _SEQUENCE_SCHEMA.names,
            (window.sequence_id, length, token_ids, pieces, leftover),
        )
    )


def _row_to_window(row: dict, capacity: int) -> OpenWindow:
    window = OpenWindow(row["sequence_id"], capacity)
    token_ids = np.frombuffer(row["ids"], ID_TYPE)
    for piece in row["pieces"]:
        piece_token_ids = token_ids[piece["offset"] : piece["offset"] + piece["length"]]
        window.add(
            Piece(piece["doc_id"], piece["start"], piece["doc_tokens"], piece_token_ids)
        )
    return window
