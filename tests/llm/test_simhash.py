"""Test SimHash fingerprints, the near-duplicate join and connected components against brute force."""

import random
import re
from collections import Counter
from itertools import combinations

import pytest
from xxhash import xxh64_intdigest

from tests.llm import corpora
from tillscope.llm import queries
from tillscope.llm.components import connected_components
from tillscope.llm.simhash import (
    find_near_duplicate_edges,
    drop_near_duplicates,
    near_duplicate_groups,
)
from tillscope.sources.dataset import read_table
from tillscope.support.frames import create_small_dataframe
from tillscope.support.workspace import Scratch


def fingerprint(text):
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    shingles = [
        words[n : n + 3] for n in range(max(len(words) - 2, min(len(words), 1)))
    ]
    hashes = [xxh64_intdigest(" ".join(shingle), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def group_fingerprints(fingerprints, max_distance=3):
    """Group fingerprints by Hamming distance and return the lowest index in each one's group."""
    pairs = combinations(range(len(fingerprints)), 2)
    unsigned = [value % 2**64 for value in fingerprints]
    edges = [
        (a, b)
        for a, b in pairs
        if (unsigned[a] ^ unsigned[b]).bit_count() <= max_distance
    ]
    return corpora.compute_component_ids(len(fingerprints), edges)


def make_near_duplicates():
    original = corpora.prose(100, 700)
    return [
        (100 + n, f"{original} {corpora.prose(n, 2 * n)}", "copies") for n in range(40)
    ]


def expected_groups(rows):
    rows = sorted(rows, key=lambda row: (row[0] is None, row[0]))
    fingerprints = [fingerprint(text) for _, text, *_ in rows]
    return [
        (row[0], fp, rows[n][0])
        for row, fp, n in zip(rows, fingerprints, group_fingerprints(fingerprints))
    ]


def test_groups_edge_case_rows_and_near_duplicates(spark, as_if_large):
    rows = corpora.make_edge_case_rows() + make_near_duplicates()
    actual = near_duplicate_groups(corpora.documents(spark, rows)).collect()
    unsigned = Counter(
        (doc_id, fp % 2**64, component_id) for doc_id, fp, component_id in actual
    )
    assert unsigned == Counter(expected_groups(rows))
    assert len({row.fingerprint for row in actual if row.component_id == 100}) > 3


def test_deduplication_keeps_one_row_per_group_with_all_columns(spark):
    rows = corpora.make_edge_case_rows() + make_near_duplicates()
    docs = corpora.documents(spark, rows)
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    expected = {
        (doc_id, fp)
        for doc_id, fp, component_id in expected_groups(rows)
        if doc_id == component_id
    }
    actual = [(row.doc_id, fingerprint(row.text)) for row in deduplicated.collect()]
    assert Counter(actual) == Counter(expected)


def test_empty_table_has_no_groups(no_docs):
    assert (
        near_duplicate_groups(no_docs).collect()
        == drop_near_duplicates(no_docs).collect()
        == []
    )


@pytest.mark.parametrize(
    "max_distance, bucket_size", [(3, 1024), (3, 48), (1, 8), (0, 8), (6, 200)]
)
def test_splitting_oversized_buckets_preserves_components(
    spark, configure, max_distance, bucket_size
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "97"})
    rng = random.Random(max_distance)
    centres = [rng.getrandbits(64) - 2**63 for _ in range(20)] + [-1] * 20
    masks = (
        sum(1 << bit for bit in rng.sample(range(63), rng.randrange(7)))
        for _ in range(600)
    )
    fingerprints = sorted({rng.choice(centres) ^ mask for mask in masks})
    nodes = create_small_dataframe(spark, [(fp,) for fp in fingerprints], "node long")
    edges = find_near_duplicate_edges(
        nodes, max_distance, bucket_size, Scratch()
    ).collect()
    actual = corpora.compute_component_ids(
        len(fingerprints), [tuple(map(fingerprints.index, edge)) for edge in edges]
    )
    assert actual == group_fingerprints(fingerprints, max_distance)


@pytest.mark.parametrize("shuffled", [False, True])
def test_connected_components_of_path_star_and_random_graphs(spark, shuffled):
    rng, node_ids = random.Random(5), list(range(400))
    if shuffled:
        rng.shuffle(node_ids)
    edges = [(n, n + 1) for n in range(60)] + [(199, n) for n in range(100, 199)]
    edges += [(rng.randrange(200, 400), rng.randrange(200, 400)) for _ in range(150)]
    edges = [sorted((node_ids[a], node_ids[b]), reverse=True) for a, b in edges]
    actual = connected_components(
        create_small_dataframe(spark, edges, "node long, root long"), Scratch()
    )
    expected = enumerate(corpora.compute_component_ids(400, edges))
    assert sorted(actual.collect()) == [
        (node, root) for node, root in expected if node != root
    ]


def test_simhash_query_groups_every_document(spark, small_shop):
    expected = expected_groups(read_table(spark, small_shop, "documents").collect())
    actual = sorted(queries.simhash_groups(spark, small_shop).collect())
    assert actual == [
        (doc_id, f"{fp:016x}", component_id) for doc_id, fp, component_id in expected
    ]
