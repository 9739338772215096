"""Exact k-nearest-neighbour search as a partitioned spatial join.

1. Partition the feature space into tiles with similar row counts, using a bounded candidate sample.
2. Shuffle each candidate to the tile that contains it (`residents`).
3. Give each query point a search radius that contains enough candidates from the sample alone, and
   replicate it to the few tiles within that radius (`visitors`).
4. Find each query's nearest candidates per tile, then rank them across tiles with a window.

The sample affects how the work is partitioned, but not the result.
"""

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    explode,
    lit,
    pmod,
    row_number,
    sequence,
    xxhash64,
)

from tillscope.functions.labels import VIP
from tillscope.ml.split_tree import SplitTree
from tillscope.ml.tasks import as_matrix, with_computed_columns
from tillscope.operators.scaling import LOG_FEATURES, with_log_features
from tillscope.operators.tagging import tag_customers
from tillscope.support.workspace import materialize

_MAX_TILES = 2**15
_SAMPLES_PER_TILE = 32
_LEAF_SIZE = 8
_MAX_DISTANCES_PER_CHUNK = 4_000_000
# Recency and frequency have low cardinality. Candidates are jittered by up to this amount for tile
# assignment, so that a split on a repeated value still divides them evenly.
_JITTER = 1e-9


def vip_lookalikes(
    customer_values: DataFrame, segments: DataFrame, count: int = 5
) -> DataFrame:
    """Return the `count` nearest non-VIP customers for each VIP, using log-transformed features."""
    customers = materialize(
        with_log_features(tag_customers(customer_values, segments)).select(
            "customer_id", (col("segment_id") == VIP).alias("is_vip"), *LOG_FEATURES
        )
    )
    vips = customers.filter("is_vip")
    non_vips = customers.filter("NOT is_vip")
    neighbours = nearest_neighbours(vips, non_vips, LOG_FEATURES, count)
    return neighbours.withColumnRenamed("seeker_id", "vip_id")


def nearest_neighbours(
    queries: DataFrame,
    candidates: DataFrame,
    columns: Sequence[str],
    count: int,
    tile_size: int = 4_000,
) -> DataFrame:
    """Return each query's `count` nearest candidates by Euclidean distance.

    Ties are broken by lowest id. Both inputs must contain `customer_id` and `columns`. The result
    has `seeker_id` (the query's id), `neighbour_rank`, `customer_id` and `distance`.
    """
    candidates = materialize(_prune_duplicate_points(candidates, columns, count))
    tile_size = max(tile_size, candidates.count() // _MAX_TILES)
    tile_tree = _build_tile_tree(
        candidates, columns, tile_size, max(_SAMPLES_PER_TILE, count)
    )

    tiled_candidates = with_computed_columns(
        candidates,
        [*columns, "jitter"],
        lambda batch: [tile_tree.leaf_of(_apply_jitter(batch))],
        "tile long",
    )
    tiled_queries = materialize(
        _assign_queries_to_tiles(queries, tile_tree, columns, count)
    )
    tiled_queries, tiled_candidates = _shard_hot_tiles(
        tiled_queries, tiled_candidates, tile_size
    )

    neighbours = (
        tiled_queries.groupBy("tile", "shard")
        .cogroup(tiled_candidates.groupBy("tile", "shard"))
        .applyInArrow(
            partial(_search_tile, columns=columns, count=count),
            "seeker_id long, customer_id long, distance double",
        )
    )
    rank = row_number().over(
        Window.partitionBy("seeker_id").orderBy("distance", "customer_id")
    )
    ranked = neighbours.select(
        "seeker_id", rank.alias("neighbour_rank"), "customer_id", "distance"
    )
    return ranked.filter(col("neighbour_rank") <= count)


def _prune_duplicate_points(
    candidates: DataFrame, columns: Sequence[str], count: int
) -> DataFrame:
    """Keep the `count` lowest ids per distinct point, as no others can qualify, and add `jitter`."""
    point_window = Window.partitionBy(*columns).orderBy("customer_id")
    jitter = F.hash("customer_id") / 2**31 * _JITTER
    return (
        candidates.select(
            "customer_id", *columns, row_number().over(point_window).alias("nth")
        )
        .filter(col("nth") <= count)
        .select("customer_id", *columns, jitter.alias("jitter"))
    )


def _build_tile_tree(
    candidates: DataFrame, columns: Sequence[str], tile_size: int, samples_per_tile: int
) -> SplitTree:
    """Build a tree from a sample, with each leaf covering about `tile_size` candidates."""
    sample = candidates.sample(min(samples_per_tile / tile_size, 1.0), seed=0)
    sample_table = sample.limit(2 * samples_per_tile * _MAX_TILES).toArrow()
    return SplitTree(
        _apply_jitter(as_matrix(sample_table, [*columns, "jitter"])), samples_per_tile
    )


def _assign_queries_to_tiles(
    queries: DataFrame, tile_tree: SplitTree, columns: Sequence[str], count: int
) -> DataFrame:
    """Return one row for each query and each `tile` within its search `radius`."""

    def assign_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in _chunk_slices(batch, tile_tree.leaf_count):
                points = as_matrix(chunk, columns).T
                radii = tile_tree.reach(points, count) + 2 * _JITTER * len(columns)
                query_indices, tile_ids = tile_tree.leaves_within(points, radii)
                assignments = chunk.take(query_indices).append_column(
                    "radius", pa.array(radii[query_indices])
                )
                yield assignments.append_column("tile", pa.array(tile_ids))

    queries = queries.select(col("customer_id").alias("seeker_id"), *columns)
    return queries.mapInArrow(
        assign_tiles, f"{queries.schema.toDDL()}, radius double, tile long"
    )


def _shard_hot_tiles(
    visitors: DataFrame, residents: DataFrame, shard_size: int
) -> tuple[DataFrame, DataFrame]:
    """Salt skewed tiles into shards of about `shard_size` queries, replicating candidates to each."""
    # Safe to broadcast: one row per tile, and the sample limit caps tiles at twice `_MAX_TILES`.
    shard_counts = broadcast(
        visitors.groupBy("tile").agg(ceil(F.count("*") / shard_size).alias("shards"))
    )
    query_shard = pmod(xxhash64("seeker_id"), "shards")
    all_shards = explode(sequence(lit(0), col("shards") - 1))
    return (
        visitors.join(shard_counts, "tile")
        .withColumn("shard", query_shard)
        .drop("shards"),
        residents.join(shard_counts, "tile")
        .withColumn("shard", all_shards)
        .drop("shards"),
    )


def _search_tile(
    visitors: pa.Table, residents: pa.Table, *, columns: Sequence[str], count: int
) -> pa.Table:
    """Return the tile's `count` nearest candidates within each query's search radius."""
    residents = residents.sort_by("customer_id")
    tree = SplitTree(as_matrix(residents, columns).T, max(_LEAF_SIZE, count))
    results = []
    for chunk in _chunk_slices(visitors, len(residents)):
        points = as_matrix(chunk, columns).T
        radii = chunk["radius"].to_numpy()
        query_indices, candidate_indices, distances = tree.nearest(points, radii, count)
        ids = chunk["seeker_id"].take(query_indices), residents["customer_id"].take(
            candidate_indices
        )
        results.append(
            pa.table([*ids, distances], ["seeker_id", "customer_id", "distance"])
        )
    return pa.concat_tables(results)


def _apply_jitter(matrix: np.ndarray) -> np.ndarray:
    """Add the jitter in the last row to each feature row, and return one row per point."""
    return (matrix[:-1] + matrix[-1]).T


def _chunk_slices(rows: pa.RecordBatch | pa.Table, distances_per_row: int) -> list:
    """Split `rows` into chunks whose distance matrices fit in memory. Always returns at least one."""
    chunk_size = max(_MAX_DISTANCES_PER_CHUNK // max(distances_per_row, 1), 1)
    return [
        rows.slice(start, chunk_size)
        for start in range(0, max(len(rows), 1), chunk_size)
    ]
