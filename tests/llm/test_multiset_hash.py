"""Tests for multiset fingerprints: order invariance, incremental updates and similarity."""

from collections import Counter

import pytest
from pyspark.sql.functions import isnotnull, when

from tests.llm import corpora
from tillscope.llm.multiset_hash import (
    fingerprint,
    estimate_similarity,
    update_fingerprint,
)
from tillscope.support.frames import create_small_dataframe


def make_paragraphs(numbers):
    return "\n".join(f"paragraph {number}" for number in numbers)


def test_fingerprints_match_iff_paragraph_multisets_match(spark):
    texts = [
        "a\nb",
        "b\r\n\r\na\n",
        "a\nb\nb",
        "a b",
        "a\nB",
        "x\n" * 2**16,
        "y\n" * 2**16,
        "\n",
    ]
    docs = corpora.documents(
        spark, corpora.make_edge_case_rows() + [(0, text, None) for text in texts]
    )
    rows = docs.withColumn("fingerprint", fingerprint("text")).collect()
    multisets = [
        Counter(filter(None, (row.text or "").encode().splitlines())) for row in rows
    ]
    for row, multiset in zip(rows, multisets):
        matches = [row.fingerprint == other.fingerprint for other in rows]
        assert matches == [multiset == other_multiset for other_multiset in multisets]
        assert len(row.fingerprint) == 640 and any(row.fingerprint) == bool(multiset)


def test_incremental_update_matches_recomputed_fingerprint(spark):
    edits = [
        (
            make_paragraphs(range(50_000)),
            make_paragraphs([-1, 7]),
            make_paragraphs(range(9, 50_000)),
            make_paragraphs([-1, 7, *range(9)]),
        ),
        ("a\na", None, "a", "a"),
        ("a", "", "a", None),
        (None, "a", None, "a"),
    ]
    df = create_small_dataframe(
        spark, edits, "before string, inserted string, deleted string, after string"
    )
    stored_fingerprint = when(isnotnull("before"), fingerprint("before"))
    is_match = update_fingerprint(
        stored_fingerprint, "inserted", "deleted"
    ) == fingerprint("after")
    assert df.select(is_match).collect() == [(True,)] * len(edits)


def test_similarity_estimates_paragraph_overlap(spark):
    shifted_pairs = [
        (make_paragraphs(range(100)), make_paragraphs(range(n, 100 + n)))
        for n in (5, 30, 70, 100)
    ]
    exact_score_pairs = [("a\nb", "b\na"), ("", None), ("a", "")]
    df = create_small_dataframe(
        spark, shifted_pairs + exact_score_pairs, "one string, other string"
    )
    similarity = estimate_similarity(fingerprint("one"), fingerprint("other"))
    scores = [value for (value,) in df.select(similarity).collect()]
    assert (
        scores[:4] == pytest.approx([0.95, 0.7, 0.3, 0], abs=0.12) and min(scores) >= 0
    )
    assert scores[4:] == [1, 1, 0]


def test_similarity_estimates_overlap_within_edited_paragraph(spark):
    original, replacement = (corpora.prose(seed, 600).split() for seed in (1, 2))
    edits = [
        (" ".join(original), " ".join(original[:prefix_len] + replacement[prefix_len:]))
        for prefix_len in (570, 400, 200, 0)
    ]
    df = create_small_dataframe(
        spark, [*edits, (" ", "\t"), (" ", " ")], "one string, other string"
    )
    similarity = estimate_similarity(fingerprint("one"), fingerprint("other"))
    scores = [value for (value,) in df.select(similarity).collect()]
    assert scores[:4] == pytest.approx([0.95, 2 / 3, 1 / 3, 0], abs=0.12)
    assert scores[4:] == [0, 1]


def test_fingerprint_is_independent_of_partitioning(spark):
    df = create_small_dataframe(
        spark, [(text,) for _, text, _ in corpora.make_edge_case_rows()], "text string"
    )
    single_partition, multi_partition = (
        sorted(partitioned_df.select(fingerprint("text")).collect())
        for partitioned_df in (df.coalesce(1), df.repartition(16))
    )
    assert single_partition == multi_partition


def test_empty_input_returns_no_fingerprints(no_docs):
    assert (
        no_docs.select(
            estimate_similarity(fingerprint("text"), fingerprint("source"))
        ).collect()
        == []
    )
