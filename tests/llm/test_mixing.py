"""Tests that apportionment matches the highest-quotient rule and source mix totals reconcile."""

from collections import Counter
from fractions import Fraction

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.comparing import assert_same_rows
from tests.llm import corpora
from tillscope.llm import queries
from tillscope.llm.mixing import (
    SourceMix,
    allocate_capped_budget,
    apportion_sainte_lague,
)


def words(text):
    return len((text or "").encode().split())


def sum_by_key(pairs):
    sums = Counter()
    for key, amount in pairs:
        sums[key] += amount
    return sums


@given(
    st.lists(st.tuples(st.integers(0, 12), st.integers(0, 30)), max_size=6),
    st.integers(0, 80),
)
def test_sainte_lague_assigns_seats_to_highest_quotients(parties, total_seats):
    quotients = [
        (-Fraction(votes, 2 * seat + 1), party)
        for party, (votes, limit) in enumerate(parties)
        for seat in range(limit if votes else 0)
    ]
    expected_seats = Counter(party for _, party in sorted(quotients)[:total_seats])
    seats = apportion_sainte_lague(
        [votes for votes, _ in parties], total_seats, [limit for _, limit in parties]
    )
    assert seats == [expected_seats[party] for party in range(len(parties))]


def test_redistributes_excess_budget_until_no_target_exceeds_its_cap():
    assert allocate_capped_budget([1, 2, 3], [100, 100, 100], 60) == [10, 20, 30]
    assert allocate_capped_budget([1, 2, 3], [100, 30, 6], 60) == [24, 30, 6]
    assert allocate_capped_budget([1, 0, 3], [5, 100, 0], 60) == [5, 0, 0]


@pytest.fixture(scope="module")
def odd_mix(spark):
    docs = corpora.documents(spark, corpora.make_edge_case_rows())
    return docs, SourceMix(docs, queries.weights_in_turn, share=0.15, shards=5)


def test_sampling_accounts_for_every_edge_case_row(odd_mix):
    _, mix = odd_mix
    rows = mix.taken().collect()
    expected = Counter(
        (doc_id, source, words(text))
        for doc_id, text, source in corpora.make_edge_case_rows()
    )
    assert Counter((row.doc_id, row.source, row.size) for row in rows) == expected
    assert mix.sources == ["", "only words", "s0", "s1", "s2", "É", None]
    source_sizes, sampled_words = (
        sum_by_key((row.source, row[column]) for row in rows)
        for column in ("size", "taken")
    )
    for row in rows:
        assert (
            row.source_size == source_sizes[row.source]
            and 0 <= row.taken <= 3 * row.size
        )
        assert abs(sampled_words[row.source] - row.target) <= mix.block_words
    truncated_sources = [
        row.source for row in rows if row.size and row.taken % row.size
    ]
    assert len(truncated_sources) == len(set(truncated_sources)) > 0


def test_shards_meet_quotas_and_contain_all_sampled_words(odd_mix):
    _, mix = odd_mix
    pieces = mix.shard_pieces().collect()
    shard_words = sum_by_key(
        ((piece.shard, piece.source), piece.words) for piece in pieces
    )
    for shard, quotas in enumerate(mix.quotas):
        assert [shard_words[shard, source] for source in mix.sources] == list(
            quotas * mix.block_words
        )
    assert mix.quotas.sum(axis=1).max() - mix.quotas.sum(axis=1).min() <= 1
    sampled_words = sum_by_key((row.doc_id, row.taken) for row in mix.taken().collect())
    assert sum_by_key((piece.doc_id, piece.words) for piece in pieces) == sampled_words


def test_mixed_documents_match_sampled_word_counts(odd_mix):
    docs, mix = odd_mix
    mixed_docs = mix.documents()
    assert mixed_docs.columns == docs.columns
    mixed_docs = mixed_docs.collect()
    sampled_words = sum_by_key((row.doc_id, row.taken) for row in mix.taken().collect())
    assert (
        sum_by_key((row.doc_id, words(row.text)) for row in mixed_docs) == sampled_words
    )
    original_texts = [text for _, text, _ in corpora.make_edge_case_rows() if text]
    assert all(
        any(text.startswith(row.text) for text in original_texts) for row in mixed_docs
    )


def test_mix_depends_on_seed_but_not_partitioning(spark, as_if_large):
    def sample_mix(partitions, seed):
        docs = corpora.documents(spark, corpora.make_edge_case_rows()[:40], partitions)
        return (
            SourceMix(docs, {"s0": 1, "s1": 4}, seed=seed)
            .taken()
            .orderBy("doc_id")
            .toArrow()
        )

    baseline = sample_mix(1, seed=0)
    assert_same_rows(sample_mix(5, seed=0), baseline)
    assert sample_mix(1, seed=1) != baseline
    assert {row["taken"] for row in baseline.to_pylist() if row["source"] == "s2"} == {
        0
    }


@pytest.mark.parametrize("rows", [[], [(1, None, "a"), (2, " ", None)]])
def test_corpus_without_words_returns_empty_mix(spark, rows):
    mix = SourceMix(corpora.documents(spark, rows), queries.weights_in_turn)
    assert [row.taken for row in mix.taken().collect()] == [0] * len(rows)
    assert mix.documents().collect() == mix.shard_pieces().collect() == []


def test_source_mix_query_meets_every_target(spark, small_shop):
    by_source = queries.source_mix(spark, small_shop).toPandas().groupby("source")
    targets = by_source.target.max().to_numpy()
    assert targets.sum() == pytest.approx(by_source["size"].sum().sum())
    assert by_source.taken.sum().to_numpy() == pytest.approx(targets, rel=0.005)
    is_uncapped = targets < 3 * by_source.source_size.max().to_numpy()
    target_per_weight = (targets / [1 + i % 3 for i in range(len(targets))])[
        is_uncapped
    ]
    assert target_per_weight == pytest.approx(target_per_weight[0])
