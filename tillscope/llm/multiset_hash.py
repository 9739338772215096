"""Document fingerprints based on a homomorphic multiset hash of paragraphs.

Each paragraph (a non-empty line) is hashed to a wide vector, and the vectors are summed modulo
powers of two. Fingerprints are therefore independent of paragraph order and can be updated
incrementally by adding and subtracting the changed paragraphs, without reading the full text.

The vector has two parts. An identity hash of 16 64-bit lanes makes collisions practically
impossible, barring adversarial input. In a sign sketch of 256 lanes, modulo 2**16, each word
shingle adds +1 or -1 to a few lanes. The sketch approximately preserves inner products, so it
estimates text overlap between two documents even when their only paragraph has been edited.
"""

from hashlib import shake_128

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, coalesce

from tillscope.llm.texts import (
    HASH_MULTIPLIER,
    to_offsets_and_bytes,
    iter_chunk_slices,
    hash_words,
)

_IDENTITY_LANES = 16
_SIGN_LANES = 256
_FINGERPRINT_DTYPE = np.dtype(
    [("identity", "<u8", _IDENTITY_LANES), ("signs", "<i2", _SIGN_LANES)]
)
_SHINGLE_WORDS = 3
# Each shingle maps to one lane per band, which limits the impact of a collision in any one lane.
_BANDS = 4
_IS_WORD_BYTE = np.array([not bytes([byte]).isspace() for byte in range(256)])
_PARAGRAPH_BATCH_SIZE = 1 << 14
_CHUNK_BYTES = 1 << 18


def fingerprint(text: Column | str) -> Column:
    """Compute the 640-byte fingerprint of a text of any length, counting duplicate paragraphs.

    Null or empty texts, and texts with only empty lines, have an all-zero fingerprint. Like the
    other column expressions in this module, it does not affect rows or other columns.
    """

    @arrow_udf("binary")
    def compute_multiset_hash(texts: pa.Array) -> pa.Array:
        texts = texts.cast(pa.binary()).fill_null(b"")
        fingerprints = np.zeros(len(texts), _FINGERPRINT_DTYPE)
        for chunk in iter_chunk_slices(texts, _CHUNK_BYTES):
            fingerprints["identity"][chunk] = [
                _compute_identity_hash(text.as_py()) for text in texts[chunk]
            ]
            fingerprints["signs"][chunk] = _compute_sign_sketch(texts[chunk])
        return _serialize_fingerprints(fingerprints)

    return compute_multiset_hash(coalesce(text).cast("binary"))


def update_fingerprint(
    previous: Column | str, inserted: Column | str, deleted: Column | str
) -> Column:
    """Update the `previous` fingerprint by adding `inserted` and subtracting `deleted` paragraphs.

    A null in any argument is treated as having no paragraphs.
    """

    @arrow_udf("binary")
    def apply_delta(base: pa.Array, added: pa.Array, removed: pa.Array) -> pa.Array:
        updated = _deserialize_fingerprints(base).copy()
        added = _deserialize_fingerprints(added)
        removed = _deserialize_fingerprints(removed)
        for field in _FINGERPRINT_DTYPE.names:
            updated[field] += added[field] - removed[field]
        return _serialize_fingerprints(updated)

    return apply_delta(previous, fingerprint(inserted), fingerprint(deleted))


def estimate_similarity(left: Column | str, right: Column | str) -> Column:
    """Estimate the similarity of two texts, from 0 to 1, using their fingerprints.

    The result estimates the Dice coefficient of their shingle counts, with a standard error of at
    most about 0.06. Identical fingerprints score exactly 1, including those of two empty texts. A
    text with no words scores 0 against any other text. Null is treated as empty.
    """

    @arrow_udf("double")
    def estimate_dice(left_batch: pa.Array, right_batch: pa.Array) -> pa.Array:
        left_batch = _deserialize_fingerprints(left_batch)
        right_batch = _deserialize_fingerprints(right_batch)
        a, b = left_batch["signs"], right_batch["signs"]
        ab, aa, bb = (
            np.einsum("ij,ij->i", *pair, dtype=int) for pair in ((a, b), (a, a), (b, b))
        )
        estimate = np.maximum(2 * ab, 0) / np.maximum(aa + bb, 1)
        return pa.array(np.where(left_batch == right_batch, 1.0, estimate))

    return estimate_dice(left, right)


def _compute_identity_hash(text: bytes) -> np.ndarray:
    paragraphs = list(filter(None, text.splitlines()))
    total = np.zeros(_IDENTITY_LANES, "<u8")
    for start in range(0, len(paragraphs), _PARAGRAPH_BATCH_SIZE):
        batch = paragraphs[start : start + _PARAGRAPH_BATCH_SIZE]
        digests = b"".join(
            shake_128(paragraph).digest(total.nbytes) for paragraph in batch
        )
        total += np.frombuffer(digests, total.dtype).reshape(len(batch), -1).sum(axis=0)
    return total


def _compute_sign_sketch(texts: pa.Array) -> np.ndarray:
    row_indices, shingle_hashes = _hash_shingles(texts)
    # Each lane has a positive and a negative counter; 16 hash bits select the counter in each band.
    num_counters = 2 * _SIGN_LANES // _BANDS
    bands = []
    for bits in shingle_hashes.astype("<u8").view("<u2").reshape(-1, _BANDS).T:
        counts = np.bincount(
            row_indices * num_counters + bits % num_counters,
            minlength=len(texts) * num_counters,
        )
        bands.append(
            (counts[::2] - counts[1::2]).astype(np.int16).reshape(len(texts), -1)
        )
    return np.hstack(bands)


def _hash_shingles(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and hash of the shingle starting at each word.

    Shingles never cross paragraph boundaries.
    """
    offsets, data = to_offsets_and_bytes(pc.binary_join_element_wise(texts, b"", b"\n"))
    word_starts, word_hashes = hash_words(data, _IS_WORD_BYTE)
    line_ends = np.flatnonzero((data == ord("\n")) | (data == ord("\r")))
    row_indices, line_indices = (
        np.searchsorted(ends, word_starts, "right") for ends in (offsets[1:], line_ends)
    )
    shingle_hashes = word_hashes * np.uint64(HASH_MULTIPLIER)
    for shift in range(1, _SHINGLE_WORDS):
        shingle_hashes[:-shift] += word_hashes[shift:] * (
            line_indices[shift:] == line_indices[:-shift]
        )
        shingle_hashes = (shingle_hashes ^ shingle_hashes >> 32) * np.uint64(
            HASH_MULTIPLIER
        )
    return row_indices, shingle_hashes ^ shingle_hashes >> 32


def _serialize_fingerprints(fingerprints: np.ndarray) -> pa.Array:
    return pa.array([row.tobytes() for row in fingerprints], pa.binary())


def _deserialize_fingerprints(fingerprints: pa.Array) -> np.ndarray:
    filled = fingerprints.cast(pa.binary()).fill_null(
        bytes(_FINGERPRINT_DTYPE.itemsize)
    )
    offsets, data = to_offsets_and_bytes(filled)
    if (np.diff(offsets) != _FINGERPRINT_DTYPE.itemsize).any():
        raise ValueError(f"a fingerprint has {_FINGERPRINT_DTYPE.itemsize} bytes")
    return data.view(_FINGERPRINT_DTYPE)
