"""Handing whole texts to tasks, and working through them there in bounded portions."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, lit, make_valid_utf8

# 2**64 divided by the golden ratio. It is odd, so multiplying by it loses nothing.
HASH_MULTIPLIER = 0x9E3779B97F4A7C15


def sanitize_text(text: Column | str) -> Column:
    """The text as valid UTF-8; null counts as empty."""
    return make_valid_utf8(coalesce(text, lit("")))


def unique_column_name(rows: DataFrame, name: str) -> str:
    """A name for a working column that none of the caller's columns has."""
    taken = {column.lower() for column in rows.columns}
    while name in taken:
        name += "_"
    return name


def to_offsets_and_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Where each string or binary value starts, with the end of the last, and all their bytes."""
    if len(values) == 0:
        return np.zeros(1, np.int64), np.zeros(0, np.uint8)
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return offsets - offsets[0], np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]]


def to_binary_array(offsets: np.ndarray, data: np.ndarray) -> pa.Array:
    """The reverse of `offsets_and_bytes`. It does not copy the data."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def hash_words(data: np.ndarray, in_word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The start and a polynomial hash of every word, from running sums over all bytes.

    `in_word` tells for each byte value whether it belongs to words. The last byte must not.
    """
    starts, ends = (
        np.flatnonzero(np.diff(in_word.take(data), prepend=False)).reshape(-1, 2).T
    )
    powers = np.cumprod(np.full(len(data), HASH_MULTIPLIER, np.uint64))
    sums = np.cumulative_sum(powers * data, include_initial=True)
    # Raises every word to the power of the end of the data, and divides that power out.
    undo = np.uint64(pow(HASH_MULTIPLIER, -len(data), 1 << 64))
    hashes = (sums[ends] - sums[starts]) * powers[::-1][starts] * undo
    return starts, hashes ^ hashes >> 29


def iter_chunk_slices(texts: pa.Array, size: int) -> Iterator[slice]:
    """Even runs of whole texts, each with at most `size` bytes plus one text."""
    starts, data = to_offsets_and_bytes(texts)
    count = max(1, -(-len(data) // size))
    cuts = np.searchsorted(starts[:-1], np.arange(count) * len(data) // count)
    return (slice(*run) for run in pairwise(np.unique([*cuts, len(texts)]).tolist()))
