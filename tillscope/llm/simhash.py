"""Near-duplicate detection by SimHash, with an exact pigeonhole join of the fingerprints."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    bit_count,
    broadcast,
    coalesce,
    col,
    concat_ws,
    isnull,
    least,
    lit,
    struct,
    xxhash64,
)
from xxhash import xxh64_intdigest

from tillscope.llm.components import UnionFind, with_component_ids
from tillscope.llm.texts import unique_column_name
from tillscope.operators.joins import lookup_join
from tillscope.support.frames import (
    collect_distinct_values,
    create_small_dataframe,
    union_by_name,
)
from tillscope.support.workspace import Scratch, materialize

_HASH_SEED = 42
_SHINGLE_BATCH_SIZE = 1 << 15
_SAMPLES_PER_FULL_BUCKET = 32
# A bucket holds the fingerprints where `fingerprint & mask == key`. Bit 63 is the sign bit.
_BUCKET_KEYS = ["mask", "key"]
_BIT_MASKS = [*(1 << bit for bit in range(63)), -(1 << 63)]


def simhash(text: Column | str, shingle_words: int = 3) -> Column:
    """Compute the 64-bit SimHash fingerprint of the full text as a signed long.

    The text is ASCII-lowercased and split on ASCII whitespace. A bit is set if it is set in the
    XXH64 hash of more than half the shingles, counting duplicates. A text with fewer than
    `shingle_words` words forms a single shingle; null text or text with no words hashes to zero.
    """

    @arrow_udf("long")
    def simhash_udf(texts: pa.Array) -> pa.Array:
        fingerprints = [
            _compute_fingerprint(text.as_py() or b"", shingle_words) for text in texts
        ]
        return pa.array(fingerprints, pa.int64())

    return simhash_udf(coalesce(text).cast("binary"))


def _compute_fingerprint(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shingle_size = min(shingle_words, len(words))
    shingles = map(b" ".join, zip(*(words[offset:] for offset in range(shingle_size))))
    hashes = np.array(
        [xxh64_intdigest(shingle, _HASH_SEED) for shingle in shingles], ">u8"
    )
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _SHINGLE_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hashes)).tobytes(), signed=True
    )


def find_near_duplicate_edges(
    fingerprints: DataFrame, max_distance: int, bucket_size: int, scratch: Scratch
) -> DataFrame:
    """Return edges (`node`, `root`) that span exactly the near-duplicate connected components.

    `fingerprints` must have distinct values in `node`. Their bits are split into
    `max_distance + 1` blocks. Any pair within Hamming distance `max_distance` matches on at least
    one block, so fingerprints are bucketed by block value. The same applies to a bucket's unmasked
    bits, so buckets larger than roughly `bucket_size` are split recursively. This bounds the work
    per fingerprint, even for a very large corpus or near-duplicate group, without missing a pair.
    """
    num_blocks = max_distance + 1
    sample_interval = max(1, bucket_size // _SAMPLES_PER_FULL_BUCKET)
    df = fingerprints.select("node", lit(0).cast("long").alias("mask"))
    masks, final_dfs = [0], []
    while masks:
        df = _split_buckets(df, masks, num_blocks)
        unmasked_bits = 64 - bit_count("mask")
        # Sampling only determines which buckets are split, so it never affects the result.
        oversized_df = scratch.keep(
            df.filter(
                (xxhash64("node") % sample_interval == 0)
                & (unmasked_bits >= num_blocks)
            )
            .groupBy(_BUCKET_KEYS)
            .count()
            .filter(
                least(col("count") * sample_interval, F.pow(2, unmasked_bits))
                > bucket_size
            )
        )
        masks = collect_distinct_values(oversized_df, "mask", "combinations of blocks")
        final_dfs.append(
            df.join(oversized_df, _BUCKET_KEYS, "left_anti") if masks else df
        )
        if masks:
            df = scratch.keep(
                df.join(oversized_df, _BUCKET_KEYS, "left_semi").distinct()
            )

    def verify_candidates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for bucket_ids, nodes in _iter_complete_buckets(batches):
            yield _find_spanning_edges(bucket_ids, nodes, max_distance)

    bucketed_df = (
        union_by_name(*final_dfs)
        .repartition(*_BUCKET_KEYS)
        .sortWithinPartitions(_BUCKET_KEYS)
    )
    return bucketed_df.select(*_BUCKET_KEYS, "node").mapInArrow(
        verify_candidates, "node long, root long"
    )


def _split_buckets(df: DataFrame, masks: list[int], num_blocks: int) -> DataFrame:
    """Replicate each row once per block, adding that block's bits to its `mask` and `key`."""

    def extend_mask(mask: int) -> list[int]:
        unmasked_bits = [bit for bit in _BIT_MASKS if not mask & bit]
        return [
            mask + sum(unmasked_bits[block::num_blocks]) for block in range(num_blocks)
        ]

    pairs = [
        (mask, extended_mask) for mask in masks for extended_mask in extend_mask(mask)
    ]
    masks_df = broadcast(
        create_small_dataframe(df.sparkSession, pairs, "mask long, longer long")
    )
    return df.join(masks_df, "mask").selectExpr(
        "node", "longer mask", "node & longer key"
    )


def _iter_complete_buckets(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield bucket ids and fingerprints in chunks that never split a bucket."""
    pending_rows = np.empty((3, 0), np.int64)
    for batch in batches:
        rows = np.hstack(
            [pending_rows, np.array([column.to_numpy() for column in batch.columns])]
        )
        bucket_ids = np.append(
            0, np.cumsum((rows[:2, 1:] != rows[:2, :-1]).any(axis=0))
        )
        last_bucket_start = np.searchsorted(bucket_ids, bucket_ids[-1])
        yield bucket_ids[:last_bucket_start], rows[2, :last_bucket_start]
        pending_rows = rows[:, last_bucket_start:]
    yield np.zeros(pending_rows.shape[1], int), pending_rows[2]


def _find_spanning_edges(
    bucket_ids: np.ndarray, nodes: np.ndarray, max_distance: int
) -> pa.RecordBatch:
    """Compare all pairs within each bucket and reduce the matches to at most one edge per node."""
    unique_nodes, node_indices = np.unique(nodes, return_inverse=True)
    forest = UnionFind(len(unique_nodes))
    bits = nodes.view(np.uint64)
    remaining_in_bucket = (
        np.searchsorted(bucket_ids, bucket_ids, "right") - np.arange(len(nodes)) - 1
    )
    rows = np.arange(len(nodes))
    for offset in range(1, remaining_in_bucket.max(initial=0) + 1):
        rows = rows[remaining_in_bucket[rows] >= offset]
        matches = rows[
            np.bitwise_count(bits[rows] ^ bits[rows + offset]) <= max_distance
        ]
        forest.link(node_indices[matches], node_indices[matches + offset])
    non_root = forest.roots != np.arange(len(unique_nodes))
    return pa.record_batch(
        {"node": unique_nodes[non_root], "root": unique_nodes[forest.roots[non_root]]}
    )


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    bucket_size: int = 1024,
) -> DataFrame:
    """Return each row's `doc_id`, `fingerprint` and `component_id` (its group's smallest id).

    Groups are the connected components of fingerprints within Hamming distance `max_distance`.
    Null and empty texts have fingerprint zero, which is matched like any other. Duplicate rows are
    preserved. A null `doc_id` is a group's smallest only if the group has no other id. Other
    columns are ignored, and empty input returns no rows.
    """
    fingerprints = materialize(
        docs.select("doc_id", simhash("text", shingle_words).alias("node"))
    )
    groups = _groups(fingerprints, col("doc_id"), max_distance, bucket_size)
    joined_df = lookup_join(fingerprints, groups.drop("first_id"), "node", "inner")
    return joined_df.select("doc_id", col("node").alias("fingerprint"), "component_id")


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    bucket_size: int = 1024,
) -> DataFrame:
    """Keep one row with the smallest `doc_id` from each of the `near_duplicate_groups`.

    All columns are preserved. A row with a null id is kept only if its group has no non-null id.
    """
    key_col = unique_column_name(docs, "row_key")
    row_key = concat_ws(" ", "doc_id", xxhash64("text"))
    rank = struct(isnull("doc_id").alias("last"), "doc_id", row_key.alias("key")).alias(
        "rank"
    )
    fingerprints = docs.select(rank, simhash("text", shingle_words).alias("node"))
    groups = _groups(fingerprints, col("rank"), max_distance, bucket_size)
    canonical_keys = groups.filter("first_id = component_id").select(
        col("first_id.key").alias(key_col)
    )
    deduplicated_df = docs.withColumn(key_col, row_key).dropDuplicates([key_col])
    return deduplicated_df.join(canonical_keys, key_col, "left_semi").drop(key_col)


def _groups(
    fingerprints: DataFrame, row_id: Column, max_distance: int, bucket_size: int
) -> DataFrame:
    """Return each distinct fingerprint as `node`, with its `first_id` and `component_id`."""
    with Scratch() as scratch:
        nodes = scratch.keep(
            fingerprints.groupBy("node").agg(F.min(row_id).alias("first_id"))
        )
        edges = find_near_duplicate_edges(nodes, max_distance, bucket_size, scratch)
        return with_component_ids(nodes, edges)
