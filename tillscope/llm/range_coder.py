"""An adaptive context-mixing range coder for one block of token ids.

The probability of the next id is a weighted sum of three predictions: id frequencies (order 0),
the id predicted from the previous id (order 1), and the id predicted from the previous two
(order 2). Predictions and weights adapt during coding and are reset for every block, so a block
stores no model and can be decoded independently.

A block is split into lanes of consecutive ids. Each lane has its own arithmetic coder. All lanes
share the model and advance in lockstep, which lets numpy code thousands of ids per call.

Block layout (little-endian):

    magic "CMR2" | crc32 of the remaining bytes | number of ids | id limit | crc32 of the ids
    | number of code words in each lane (16 bits each) | the code words (32 bits each)
"""

import struct
import zlib

import numpy as np

from tillscope.llm.tokenizing import ID_TYPE

MAX_ID_LIMIT = 1 << 19

_MAGIC = b"CMR2"
_FRAME_FORMAT = "<4sI"
_HEADER_FORMAT = "<III"
_LANE_LENGTH = 512

# Order 0 allocates 2**20 slots across the ids, and the three mixing weights sum to 2**8.
_SLOT_BITS = 20
_WEIGHT_BITS = 8
_PROBABILITY_BITS = _SLOT_BITS + _WEIGHT_BITS
_WORD_BITS = 32
_WORD_MASK = (1 << _WORD_BITS) - 1

# Context cell layout, from high to low bits: write sequence number, confidence, predicted id.
_PREDICTION_BITS = 19
_CONFIDENCE_BITS = 4
_MAX_CONFIDENCE = (1 << _CONFIDENCE_BITS) - 1
_CONFIDENCE_PER_HIT = 4
_ORDER_2_CELLS = 1 << 18
_NUM_MIXING_CONTEXTS = 2 << (2 * _CONFIDENCE_BITS)
_SLOT_REALLOCATION_STEPS = frozenset((1, 4, 16, 48, 128, 288))

# Legacy format, supported for reading only. Its model's update stride starts at one and grows by
# one every `_STEPS_AT_FULL_RATE` steps.
_STRIDED_MAGIC = b"CMR1"
_STEPS_AT_FULL_RATE = 64


class CorruptBlockError(ValueError):
    """Raised when the bytes are not a valid block or fail an integrity check."""


class _ContextMixingModel:
    """Adaptive probability model that the encoder and the decoder update identically.

    The cumulative distribution is ordered by ascending id. Each id has its order-0 probability,
    and the ids predicted by orders 1 and 2 also receive the full weight of those orders.
    """

    def __init__(self, num_lanes: int, id_limit: int, strided: bool = False):
        self._id_limit = id_limit
        self._strided = strided
        self._cells = np.zeros(id_limit + _ORDER_2_CELLS, np.int64)
        self._contexts = np.repeat([[0], [id_limit]], num_lanes, axis=1)
        self._stamps = np.arange(num_lanes, dtype=np.int64) << (
            _CONFIDENCE_BITS + _PREDICTION_BITS
        )
        self._id_counts = np.zeros(id_limit, np.int64)
        # Outcome counts per mixing context: no hit, order-1 hit only, order-2 hit only, both hit.
        self._outcomes = np.tile([4, 0, 0, 0], _NUM_MIXING_CONTEXTS)
        self._steps = 0
        self._share_slots()
        self._weigh_guesses()
        self._predict()

    def _share_slots(self) -> None:
        """Allocate order-0 slots in proportion to the observed counts, at least one per id."""
        counts = self._id_counts * 32 + 1
        slot_counts = 1 + counts * ((1 << _SLOT_BITS) - self._id_limit) // counts.sum()
        slot_counts[counts.argmax()] += (1 << _SLOT_BITS) - slot_counts.sum()
        self._below = np.append(0, np.cumsum(slot_counts)).astype(np.int32)
        self._slot_owners = None

    def _weigh_guesses(self) -> None:
        """Compute both prediction weights from hit rates, packed in one int per mixing context."""
        misses, order1_hits, order2_hits, both_hits = self._outcomes.reshape(-1, 4).T
        hits = np.array([order1_hits, order2_hits + both_hits])
        weights = (
            hits
            * ((1 << _WEIGHT_BITS) - 1)
            // (misses + order1_hits + order2_hits + both_hits)
        )
        self._weights = (weights[0] << _SLOT_BITS | weights[1]).astype(np.int32)

    def _predict(self) -> None:
        """Look up each lane's predictions and select weights by their confidence and agreement."""
        cells = _gather(self._cells, self._contexts).astype(np.int32)
        self._guesses = cells & ((1 << _PREDICTION_BITS) - 1)
        self._trust = cells >> _PREDICTION_BITS & _MAX_CONFIDENCE
        agree = self._guesses[0] == self._guesses[1]
        self._situation = (
            self._trust[0] << _CONFIDENCE_BITS | self._trust[1]
        ) * 2 + agree
        weights = _gather(self._weights, self._situation)
        order1_weight = weights >> _SLOT_BITS
        order2_weight = weights & ((1 << _WEIGHT_BITS) - 1)
        self._extra = np.array([order1_weight, order2_weight]) << _SLOT_BITS
        self._base = (1 << _WEIGHT_BITS) - order1_weight - order2_weight

    def interval(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and width of the cumulative probability interval for each lane's id."""
        cum_slots = _gather(self._below, ids)
        extra_start = self._extra * (self._guesses < ids)
        extra_width = self._extra * (self._guesses == ids)
        start = self._base * cum_slots + extra_start[0] + extra_start[1]
        width = (
            self._base * (_gather(self._below[1:], ids) - cum_slots)
            + extra_width[0]
            + extra_width[1]
        )
        return start.astype(np.uint64), width.astype(np.uint64)

    def ids_at(self, points: np.ndarray) -> np.ndarray:
        """Return the id whose interval contains each lane's point (inverse CDF lookup)."""
        if self._slot_owners is None:
            ids = np.arange(self._id_limit, dtype=np.min_scalar_type(self._id_limit))
            self._slot_owners = np.repeat(ids, np.diff(self._below))
        extra_offsets = points - self._base * _gather(self._below, self._guesses)
        order2_is_lower = self._guesses[1] < self._guesses[0]
        extra_offsets[0] -= self._extra[1] * order2_is_lower
        extra_offsets[1] -= self._extra[0] * ~order2_is_lower
        extra_below = np.minimum(extra_offsets * (extra_offsets > 0), self._extra)
        slots = ((points - extra_below[0] - extra_below[1]) / self._base).astype(int)
        return _gather(self._slot_owners, slots).astype(np.int32)

    def advance(self, ids: np.ndarray) -> None:
        """Update the model with each lane's actual id and predict the next one."""
        if (
            not self._strided
            or self._steps % (1 + self._steps // _STEPS_AT_FULL_RATE) == 0
        ):
            self._learn(ids)
        bigram_hash = (self._contexts[0] * 0x9E3779B1 >> 11) + ids
        self._contexts[1] = self._id_limit + (bigram_hash & (_ORDER_2_CELLS - 1))
        self._contexts[0] = ids
        self._steps += 1
        if self._steps in _SLOT_REALLOCATION_STEPS:
            self._share_slots()
        self._predict()

    def _learn(self, ids: np.ndarray) -> None:
        """Raise confidence on a hit and lower it on a miss; below zero, predict the actual id."""
        is_hit = self._guesses == ids
        np.add.at(self._id_counts, ids, 1)
        outcomes = (self._situation * 2 + is_hit[1]) * 2 + is_hit[0]
        self._outcomes += np.bincount(outcomes, minlength=len(self._outcomes))
        self._weigh_guesses()
        confidence = self._trust + is_hit * np.int32(_CONFIDENCE_PER_HIT + 1) - 1
        retained_cells = (
            np.minimum(confidence, _MAX_CONFIDENCE) << _PREDICTION_BITS | self._guesses
        )
        cells = retained_cells + (confidence < 0) * (ids - retained_cells)
        # Sequence numbers resolve write conflicts between lanes regardless of numpy's write order.
        self._stamps += len(ids) << (_CONFIDENCE_BITS + _PREDICTION_BITS)
        np.maximum.at(
            self._cells, self._contexts.ravel(), (cells | self._stamps).ravel()
        )


def _gather(table: np.ndarray, places: np.ndarray) -> np.ndarray:
    """Return `table[..., places]` using clip mode, which is fastest for in-bounds indices."""
    return table.take(places, axis=-1, mode="clip")


def encode_block(ids: np.ndarray, id_limit: int) -> bytes:
    """Compress ids from 0 to `id_limit - 1` into a block."""
    ids = np.ascontiguousarray(ids, ID_TYPE)
    if not ids.max(initial=0) < id_limit <= MAX_ID_LIMIT:
        raise ValueError(f"ids must lie below a limit of at most {MAX_ID_LIMIT}")
    num_lanes, num_steps = _shape(len(ids))
    ids_by_step = (
        np.pad(ids, (0, num_lanes * num_steps - len(ids)))
        .reshape(num_lanes, num_steps)
        .T
    )
    word_counts, words = _encode_lanes(
        ids_by_step.astype(np.int32, order="C"), id_limit
    )
    header = struct.pack(_HEADER_FORMAT, len(ids), id_limit, zlib.crc32(ids))
    body = header + word_counts.astype("<u2").tobytes() + words.astype("<u4").tobytes()
    return struct.pack(_FRAME_FORMAT, _MAGIC, zlib.crc32(body)) + body


def decode_block(block: bytes) -> np.ndarray:
    """Decode a block into ids, verifying the checksums of both its bytes and the decoded ids."""
    frame_size = struct.calcsize(_FRAME_FORMAT)
    header_size = struct.calcsize(_HEADER_FORMAT)
    body = block[frame_size:]
    strided = block[: len(_MAGIC)] == _STRIDED_MAGIC
    expected_frame = struct.pack(
        _FRAME_FORMAT, _STRIDED_MAGIC if strided else _MAGIC, zlib.crc32(body)
    )
    if len(body) < header_size or block[:frame_size] != expected_frame:
        raise CorruptBlockError("the block's bytes do not match their checksum")
    count, id_limit, checksum = struct.unpack_from(_HEADER_FORMAT, body)
    num_lanes, num_steps = _shape(count)
    word_counts = np.frombuffer(body, "<u2", num_lanes, header_size).astype(int)
    words = np.frombuffer(body, "<u4", word_counts.sum(), header_size + 2 * num_lanes)
    ids = _decode_lanes(word_counts, words, num_steps, id_limit, strided).T.ravel()[
        :count
    ]
    if zlib.crc32(ids) != checksum:
        raise CorruptBlockError("the decoded ids do not match their checksum")
    return ids


def _shape(count: int) -> tuple[int, int]:
    """Return the number of lanes and the lane length for `count` ids."""
    num_lanes = max(1, -(-count // _LANE_LENGTH))
    return num_lanes, -(-count // num_lanes)


def _encode_lanes(
    ids_by_step: np.ndarray, id_limit: int
) -> tuple[np.ndarray, np.ndarray]:
    num_steps, num_lanes = ids_by_step.shape
    model = _ContextMixingModel(num_lanes, id_limit)
    low = np.zeros(num_lanes, np.uint64)
    span = ~low
    carry = np.zeros(num_lanes, bool)
    # Bit 32 of a word is a carry into the previous word. All carries are propagated at the end.
    words = np.zeros((num_steps + 2, num_lanes), np.uint64)
    next_word = np.arange(num_lanes)

    def renormalize(needs_renorm: np.ndarray) -> None:
        nonlocal low, span, carry, next_word
        high_words = carry.astype(np.uint64) << _WORD_BITS | low >> _WORD_BITS
        renorm_lanes = np.flatnonzero(needs_renorm)
        words.ravel()[next_word.take(renorm_lanes)] = high_words.take(renorm_lanes)
        next_word += needs_renorm * num_lanes
        shift = needs_renorm * np.uint64(_WORD_BITS)
        low, span, carry = low << shift, span << shift, carry & ~needs_renorm

    for ids in ids_by_step:
        start, width = model.interval(ids)
        model.advance(ids)
        scale = span >> _PROBABILITY_BITS
        increment = scale * start
        low, span = low + increment, scale * width
        carry |= low < increment
        renormalize(span <= _WORD_MASK)
    for _ in range(2):
        renormalize(np.ones(num_lanes, bool))

    word_counts = next_word // num_lanes
    words_by_lane = words[: word_counts.max()].T
    stream = words_by_lane[np.arange(words_by_lane.shape[1]) < word_counts[:, None]]
    while (carries := stream >> _WORD_BITS).any():
        stream &= _WORD_MASK
        stream[:-1] += carries[1:]
    return word_counts, stream


def _decode_lanes(
    word_counts: np.ndarray,
    words: np.ndarray,
    num_steps: int,
    id_limit: int,
    strided: bool,
) -> np.ndarray:
    num_lanes = len(word_counts)
    model = _ContextMixingModel(num_lanes, id_limit, strided)
    first_word = np.cumsum(word_counts) - word_counts
    code_offset = (
        words[first_word].astype(np.uint64) << _WORD_BITS | words[first_word + 1]
    )
    next_word = first_word + 2
    span = ~np.zeros(num_lanes, np.uint64)
    ids_by_step = np.empty((num_steps, num_lanes), ID_TYPE)
    for step in range(num_steps):
        scale = span >> _PROBABILITY_BITS
        ids_by_step[step] = ids = model.ids_at((code_offset // scale).astype(np.int32))
        start, width = model.interval(ids)
        model.advance(ids)
        code_offset = code_offset - scale * start
        span = scale * width
        needs_renorm = span <= _WORD_MASK
        shift = needs_renorm * np.uint64(_WORD_BITS)
        code_offset = code_offset << shift | _gather(words, next_word) * needs_renorm
        span <<= shift
        next_word += needs_renorm
    return ids_by_step
