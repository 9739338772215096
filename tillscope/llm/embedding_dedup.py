"""Near-duplicate detection for embeddings using an exact subspace pigeonhole join.

Unit vectors with cosine similarity of at least t lie within a squared distance of 2 - 2t. Once
rotated and split into low-dimensional blocks, such a pair cannot exceed its proportional share of
that distance budget in every block. Range-joining each block on its share therefore yields a
candidate set that contains every match. Each candidate is assigned to the first block that finds
it and verified there in double precision. Tasks emit match counts and a spanning forest, never the
pairs themselves.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    expr,
    first,
    lit,
    monotonically_increasing_id,
    when,
    xxhash64,
)

from tillscope.llm.cell_tree import CellTree
from tillscope.llm.components import UnionFind, with_component_ids
from tillscope.llm.texts import to_binary_array, to_offsets_and_bytes
from tillscope.operators.joins import lookup_join
from tillscope.support.workspace import Scratch, materialize

# Rotated coordinates are quantized to this many steps per unit. Squared block distances are then
# integers that float32 represents exactly, so all tasks agree on which block owns a pair.
_QUANTIZATION_STEPS = 1024
_PROBE_CELLS_PER_TILE = 8
_BUILD_BATCH_SIZE = 256
_PROBE_BATCH_SIZE = 1024
_ROUTING_BATCH_SIZE = 1024

_TILE_KEYS = "dimensions", "block", "cell", "guests"
# Vectors are shuffled as binary, which Spark copies in bulk instead of element by element.
_ROUTED_SCHEMA = """node long, copies long, vector binary, points binary,
    dimensions int, block int, cell long, guests long, home long"""


class _Subspaces:
    """The rotation, block layout and distance budget for vectors of a given dimensionality."""

    def __init__(self, dimensions: int, block_dimensions: int, threshold: float):
        self.blocks = -(-dimensions // block_dimensions)
        self._shape = self.blocks * block_dimensions, dimensions
        # Quantization error is at most half a step per coordinate of each vector.
        self.slack = math.sqrt(block_dimensions) + 0.01
        self.radius = (
            _QUANTIZATION_STEPS * math.sqrt((2 - 2 * threshold) / self.blocks)
            + self.slack
        )
        self.budget = math.floor(self.radius**2)

    def rotation(self) -> np.ndarray:
        """Return a seeded orthonormal matrix that spreads variance evenly across the blocks."""
        return np.linalg.qr(np.random.RandomState(0).standard_normal(self._shape))[0].T

    def points(self, vectors: np.ndarray, rotation: np.ndarray) -> np.ndarray:
        """Return rotated, quantized coordinates indexed by vector, block and axis."""
        rotated = np.rint(_unit(vectors) @ rotation * _QUANTIZATION_STEPS).astype(
            np.int16
        )
        return rotated.reshape(len(vectors), self.blocks, -1)


def embedding_groups(
    embeddings: DataFrame,
    threshold: float = 0.9,
    block_dimensions: int = 8,
    cell_size: int = 8192,
    sample_size: int = 20_000,
) -> DataFrame:
    """Group rows (`vec_id`, `embedding`) by cosine similarity >= `threshold`, with full recall.

    Returns each row's `vec_id`, `n_links`, `component_id` (the minimum ID in its connected
    component) and `kept` (whether the two IDs are equal). Each block is partitioned into cells of
    about `cell_size` vectors, using a sample of at most `sample_size`; both affect performance
    only. Identical vectors are deduplicated before the join, and a dense cluster of near-duplicates
    is split across as many cells as needed.

    Vectors that are null, empty or zero, or have a null or non-finite element, never match, and
    neither do vectors of different dimensionality. Duplicate rows are retained and match each
    other. A null `vec_id` is the component ID only if the component has no other ID. Other columns
    are ignored, and empty input returns no rows.
    """
    if not -1 <= threshold <= 1:
        raise ValueError("a cosine threshold lies between -1 and 1")
    if dict(embeddings.dtypes)["embedding"] != "array<float>":
        embeddings = embeddings.withColumn(
            "embedding", col("embedding").cast("array<double>")
        )
    is_finite = "forall(embedding, x -> coalesce(abs(x) < double('inf'), false))"
    is_valid = expr(f"{is_finite} AND exists(embedding, x -> x != 0)")
    digest = concat_ws(
        "-", *(F.hex(xxhash64(lit(salt), "embedding")) for salt in (0, 1))
    )
    rows = materialize(
        embeddings.select(
            "vec_id",
            "embedding",
            when(is_valid, digest).alias("digest"),
            monotonically_increasing_id().alias("row"),
        )
    )
    with Scratch() as scratch:
        deduplicated = scratch.keep(
            rows.filter("digest IS NOT NULL")
            .groupBy("digest")
            .agg(
                F.min("row").alias("node"),
                F.min("vec_id").alias("first_id"),
                F.count("*").alias("copies"),
                first("embedding").alias("embedding"),
            )
        )
        vectors = deduplicated.select("node", "copies", "embedding")
        subspace_join = _SubspaceJoin(threshold, block_dimensions)
        links = scratch.keep(subspace_join.links(vectors, cell_size, sample_size))
        match_counts = links.groupBy("node").agg(F.sum("partners").alias("others"))
        nodes = deduplicated.join(match_counts, "node", "left").selectExpr(
            "node", "first_id", "digest", "copies - 1 + coalesce(others, 0) AS n_links"
        )
        groups = with_component_ids(nodes, links).select(
            "digest", "n_links", "component_id"
        )
    return lookup_join(
        rows.select("vec_id", "digest"), groups, "digest", "left"
    ).selectExpr(
        "vec_id",
        "coalesce(n_links, 0) AS n_links",
        "coalesce(component_id, vec_id) AS component_id",
        "vec_id <=> coalesce(component_id, vec_id) AS kept",
    )


class _SubspaceJoin:
    """A similarity self-join over subspace blocks, partitioned into tiles.

    In each block, a vector is on the build side of its own cell and on the probe side of
    higher-numbered cells within range. A tile holds one cell's build rows and the probe rows from
    a few cells, so its size is bounded.
    """

    def __init__(self, threshold: float, block_dimensions: int):
        self._threshold = threshold
        self._block_dimensions = block_dimensions

    def links(self, vectors: DataFrame, cell_size: int, sample_size: int) -> DataFrame:
        """Return `partners` (match count, with duplicates) and `root` per tile and matched node."""
        trees = self._fit_trees(vectors, cell_size, sample_size)
        broadcast_trees = vectors.sparkSession.sparkContext.broadcast(trees)

        def route_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for dimensions, rows in _group_by_dimensions(batch):
                    yield from self._route(
                        rows, dimensions, broadcast_trees.value.get(dimensions)
                    )

        def join_tile(tile: pa.Table) -> pa.Table:
            return self._join_tile(tile)

        return (
            vectors.mapInArrow(route_batches, _ROUTED_SCHEMA)
            .groupBy(*_TILE_KEYS)
            .applyInArrow(join_tile, "node long, partners long, root long")
        )

    def _subspaces(self, dimensions: int) -> _Subspaces:
        return _Subspaces(dimensions, self._block_dimensions, self._threshold)

    def _fit_trees(
        self, vectors: DataFrame, cell_size: int, sample_size: int
    ) -> dict[int, list]:
        """Fit a k-d tree per block on a sample and return the splits, keyed by dimensionality."""
        count = vectors.count()
        sample = vectors.sample(min(1.0, sample_size / max(count, 1)), seed=0).limit(
            sample_size
        )
        sample, trees = sample.toArrow(), {}
        for dimensions, rows in _group_by_dimensions(sample):
            subspaces = self._subspaces(dimensions)
            points = _add_jitter(
                subspaces.points(_to_embedding_matrix(rows), subspaces.rotation()), rows
            )
            num_cells = count * len(rows) / len(sample) / cell_size
            trees[dimensions] = [
                CellTree.fit(block, num_cells).splits for block in points.swapaxes(0, 1)
            ]
        return trees

    def _route(
        self, batch: pa.RecordBatch, dimensions: int, splits: list | None
    ) -> Iterator[pa.RecordBatch]:
        subspaces = self._subspaces(dimensions)
        rotation = subspaces.rotation()
        for offset in range(0, len(batch), _ROUTING_BATCH_SIZE):
            rows = batch.slice(offset, _ROUTING_BATCH_SIZE)
            points = subspaces.points(_to_embedding_matrix(rows), rotation)
            jittered = _add_jitter(points, rows)
            rows = rows.append_column(
                "vector", _pack_rows(_to_embedding_matrix(rows))
            ).drop_columns("embedding")
            rows = rows.append_column("points", _pack_rows(points))
            for block in range(subspaces.blocks):
                tree = CellTree(splits[block] if splits else np.zeros(1))
                row_cells = tree.home(jittered[:, block])
                probe_rows, target_cells = tree.in_reach(
                    jittered[:, block], subspaces.radius + subspaces.slack
                )
                is_higher_cell = target_cells > row_cells[probe_rows]
                probe_rows = probe_rows[is_higher_cell]
                target_cells = target_cells[is_higher_cell]
                last_tiles = row_cells // _PROBE_CELLS_PER_TILE
                build_rows, tiles = np.nonzero(
                    np.arange(last_tiles.max() + 1) <= last_tiles[:, None]
                )
                routed_rows = np.append(build_rows, probe_rows)
                routing_columns = {
                    "dimensions": np.full(len(routed_rows), dimensions, np.int32),
                    "block": np.full(len(routed_rows), block, np.int32),
                    "cell": np.append(row_cells[build_rows], target_cells),
                    "guests": np.append(tiles, last_tiles[probe_rows]),
                    "home": row_cells[routed_rows],
                }
                columns = dict(zip(rows.column_names, rows.take(routed_rows).columns))
                yield pa.record_batch(columns | routing_columns)

    def _join_tile(self, tile: pa.Table) -> pa.Table:
        tile = tile.sort_by("node").combine_chunks()
        dimensions, block, cell, probe_group = (
            tile[name][0].as_py() for name in _TILE_KEYS
        )
        subspaces = self._subspaces(dimensions)
        vectors, points = (
            to_offsets_and_bytes(tile[n].chunk(0))[1] for n in ("vector", "points")
        )
        dtype = f"f{len(vectors) // len(tile) // dimensions}"
        unit_vectors = _unit(vectors.view(dtype).reshape(len(tile), -1))
        points = (
            points.view(np.int16)
            .reshape(len(tile), subspaces.blocks, -1)
            .swapaxes(0, 1)
        )
        blocks = [
            _DistanceFactors(block_points) for block_points in points[: block + 1]
        ]
        # For most false positives, two other blocks combined already exceed the total budget.
        other_blocks = _DistanceFactors(
            np.hstack(np.roll(points, -block - 1, axis=0)[:2])
        )
        nodes, copies, row_cells = (
            tile[name].to_numpy() for name in ("node", "copies", "home")
        )
        is_build = row_cells == cell
        is_probe = row_cells // _PROBE_CELLS_PER_TILE == probe_group

        budget = subspaces.budget
        match_counts = np.zeros_like(copies)
        forest = UnionFind(len(tile))
        for pairs in _range_join(blocks[-1], is_build, is_probe, budget):
            pairs.keep(
                pairs.products(other_blocks.left, other_blocks.right)
                <= (budget + 1) * subspaces.blocks
            )
            for earlier_block in blocks[:-1]:
                pairs.keep(
                    pairs.products(earlier_block.left, earlier_block.right) > budget
                )
            pairs.keep(pairs.products(unit_vectors, unit_vectors) >= self._threshold)
            np.add.at(match_counts, pairs.left, copies[pairs.right])
            np.add.at(match_counts, pairs.right, copies[pairs.left])
            forest.link(pairs.left, pairs.right)
        links = pa.table(
            {"node": nodes, "partners": match_counts, "root": nodes[forest.roots]}
        )
        return links.filter(match_counts > 0)


class _DistanceFactors:
    """Augmented points such that `left[i] @ right[j]` is the squared distance between i and j."""

    def __init__(self, points: np.ndarray):
        self.points = points.astype(np.float32)
        squared_norms = np.square(self.points).sum(axis=1, keepdims=True)
        self.left = np.hstack(
            [-2 * self.points, squared_norms, np.ones_like(squared_norms)]
        )
        self.right = np.hstack(
            [self.points, np.ones_like(squared_norms), squared_norms]
        )


class _PairIndices:
    """Candidate pairs from two lists of rows, stored as flat indices into their cross join."""

    def __init__(
        self, left_rows: np.ndarray, right_rows: np.ndarray, places: np.ndarray
    ):
        self._lefts = left_rows
        self._rights = right_rows
        self._places = places
        left_idx = places // len(right_rows)
        self.left = left_rows[left_idx]
        self.right = right_rows[places - left_idx * len(right_rows)]

    def keep(self, mask: np.ndarray) -> None:
        self._places = self._places[mask]
        self.left, self.right = self.left[mask], self.right[mask]

    def products(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Compute each pair's dot product. For dense pairs, one matrix multiplication is faster."""
        if 16 * len(self._places) > len(self._lefts) * len(self._rights):
            return (left[self._lefts] @ right[self._rights].T).take(self._places)
        return np.einsum(
            "ij,ij->i", left.take(self.left, axis=0), right.take(self.right, axis=0)
        )


def _range_join(
    block: _DistanceFactors, is_build: np.ndarray, is_probe: np.ndarray, budget: int
) -> Iterator[_PairIndices]:
    """Yield each probe-build pair within the budget once, pruning with a finer k-d tree."""
    build_rows = np.flatnonzero(is_build)
    probe_rows = np.flatnonzero(is_probe)
    tree = CellTree.fit(block.points[build_rows], len(build_rows) / _BUILD_BATCH_SIZE)
    row_cells = np.where(is_build, tree.home(block.points), -1)
    probe_idx, target_cells = tree.in_reach(
        block.points[probe_rows], math.sqrt(budget + 1)
    )
    probes_by_cell = np.sort(
        target_cells * len(row_cells) + probe_rows[probe_idx]
    ) % len(row_cells)
    for cell, candidates in enumerate(
        np.split(probes_by_cell, np.cumsum(np.bincount(target_cells)))
    ):
        # Pair two build rows only once: in the higher-numbered cell, or by row order within a cell.
        right_rows = np.flatnonzero(row_cells == cell)
        candidates = candidates[row_cells[candidates] <= cell]
        build_factors = block.right[right_rows].T.copy()
        for offset in range(
            0, len(candidates) if len(right_rows) else 0, _PROBE_BATCH_SIZE
        ):
            left_rows = candidates[offset : offset + _PROBE_BATCH_SIZE]
            in_range = block.left.take(left_rows, axis=0) @ build_factors <= budget
            same_cell = row_cells[left_rows] == cell
            in_range[same_cell] &= left_rows[same_cell, None] < right_rows
            yield _PairIndices(left_rows, right_rows, np.flatnonzero(in_range))


def _group_by_dimensions(
    rows: pa.RecordBatch | pa.Table,
) -> Iterator[tuple[int, pa.RecordBatch | pa.Table]]:
    lengths = pc.list_value_length(rows["embedding"])
    for length in lengths.unique():
        yield length.as_py(), rows.filter(pc.equal(lengths, length))


def _to_embedding_matrix(rows: pa.RecordBatch | pa.Table) -> np.ndarray:
    return pc.list_flatten(rows["embedding"]).to_numpy().reshape(len(rows), -1)


def _pack_rows(rows: np.ndarray) -> pa.Array:
    return to_binary_array(np.arange(len(rows) + 1) * rows[0].nbytes, rows)


def _unit(vectors: np.ndarray) -> np.ndarray:
    """Normalize to unit length, scaling by the maximum absolute value first to avoid overflow."""
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True).astype(float)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _add_jitter(points: np.ndarray, rows: pa.RecordBatch | pa.Table) -> np.ndarray:
    """Add up to half a step of jitter, hashed from the node ID, so trees can split equal points."""
    hashes = rows["node"].to_numpy().view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    return (points + ((hashes >> 44) / 2**20 - 0.5)[:, None, None]).astype(np.float32)
