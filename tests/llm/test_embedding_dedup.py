"""Tests that the subspace join finds exactly the same edges as an all-pairs comparison."""

import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.comparing import assert_same_rows, run_sql
from tests.llm import corpora
from tillscope.llm import queries, queries_sql
from tillscope.llm.cell_tree import CellTree
from tillscope.llm.embedding_dedup import embedding_groups


def make_clustered_vectors(dimensions):
    """Generate clusters with cosine similarity around 0.9, one dense cluster and exact duplicates.

    The dense cluster holds a third of the vectors.
    """
    rng = np.random.default_rng(dimensions)
    centres = rng.normal(size=(40, dimensions))
    loose = centres[rng.integers(0, 40, 500)] + rng.normal(0, 0.33, (500, dimensions))
    dense = centres[0] + rng.normal(0, 1e-5, (300, dimensions))
    vectors = np.vstack([loose, dense, loose[:50], loose[:50] * 2]).astype(np.float32)
    return rng.permutation(vectors)


def make_embedding_table(vectors):
    return pa.table({"vec_id": np.arange(len(vectors)), "embedding": list(vectors)})


@pytest.mark.parametrize(
    "dimensions, threshold, cell_size",
    [(64, 0.9, 8192), (64, 0.9, 40), (13, 0.97, 10), (2, 0.5, 99)],
)
def test_edges_and_components_match_brute_force(
    spark, dimensions, threshold, cell_size
):
    vectors = make_clustered_vectors(dimensions)
    unit_vectors = vectors.astype(float) / np.linalg.norm(
        vectors.astype(float), axis=1, keepdims=True
    )
    adjacency = unit_vectors @ unit_vectors.T >= threshold
    component_ids = corpora.compute_component_ids(
        len(vectors), np.argwhere(adjacency).tolist()
    )
    expected = [
        (n, adjacency[n].sum() - 1, component_id, n == component_id)
        for n, component_id in enumerate(component_ids)
    ]
    df = spark.createDataFrame(make_embedding_table(vectors)).repartition(3)
    assert (
        sorted(embedding_groups(df, threshold, cell_size=cell_size).collect())
        == expected
    )


def test_handles_edge_case_vectors(spark, as_if_large):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ] * 2
    rows = [
        *enumerate(invalid_vectors, 100),
        (1, [1.0, 0.0]),
        (1, [1.0, 0.0]),
        (2, [1e300, 1e299]),
        (None, [1e-300, -0.0]),
        (3, [1.0, 0.0, 0.0]),
        (4, [-1.0, 0.0]),
        (None, [0.0, 1.0]),
    ]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    actual = embedding_groups(corpora.with_conflicting_columns(df)).collect()
    assert Counter(map(tuple, actual)) == {
        **{(n, 0, n, True): 1 for n in [3, 4, None, *range(100, 112)]},
        (1, 3, 1, True): 2,
        (2, 3, 1, False): 1,
        (None, 3, 1, False): 1,
    }


def test_empty_input_returns_no_groups(spark):
    empty_df = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert embedding_groups(empty_df).isEmpty()


def test_cells_are_balanced_and_radius_search_covers_all_neighbours():
    points = np.random.default_rng(0).normal(size=(1024, 3)).astype(np.float32)
    tree = CellTree.fit(points, cells=128)
    cell_ids = tree.home(points)
    assert set(np.bincount(cell_ids)) == {8}
    point_ids, neighbour_ids = np.nonzero(
        np.linalg.norm(points[:, None] - points, axis=2) <= 0.3
    )
    candidates = set(zip(*tree.in_reach(points, 0.3)))
    assert (
        set(zip(point_ids, cell_ids[neighbour_ids])) <= candidates
        and len(candidates) < 1024 * 128 / 10
    )


def test_embedding_duplicates_query_matches_reference_sql(spark, small_shop, tmp_path):
    pq.write_table(
        make_embedding_table(make_clustered_vectors(64)[:300]),
        tmp_path / "embeddings.parquet",
    )
    for data_dir in (small_shop, str(tmp_path)):
        expected = run_sql(queries_sql.EMBEDDING_DUPLICATES, data_dir)
        assert_same_rows(queries.embedding_duplicates(spark, data_dir), expected)
