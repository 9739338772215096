"""Tests for aligning segment table releases and maintaining segment history."""

import itertools
from collections import Counter
from datetime import datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests import shops
from tillscope.jobs.segment_history import SegmentHistory
from tillscope.ml.alignment import find_max_weight_matching
from tillscope.plans import inputs, releases
from tillscope.support.frames import create_small_dataframe

MONDAY, TUESDAY, WEDNESDAY = (datetime(2011, 12, day) for day in (12, 13, 14))


def brute_force_matching(clusters, labels, overlaps):
    candidates = [*labels, *[None] * (len(clusters) - len(labels))]

    def sort_key(assignment):
        total_overlap = sum(overlaps.get(pair, 0) for pair in zip(clusters, assignment))
        return -total_overlap, [(label is None, label or 0) for label in assignment]

    return list(min(itertools.permutations(candidates, len(clusters)), key=sort_key))


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(
    st.integers(1, 6),
    st.integers(0, 6),
    st.lists(st.integers(0, 3), min_size=36, max_size=36),
)
def test_max_weight_matching_agrees_with_brute_force(
    cluster_count, label_count, counts
):
    clusters = range(cluster_count)
    labels = range(-1, label_count - 1)
    overlaps = dict(zip(itertools.product(clusters, labels), counts))
    assert find_max_weight_matching(clusters, labels, overlaps) == brute_force_matching(
        clusters, labels, overlaps
    )


@pytest.mark.parametrize(
    "shop", ["small_shop", "odd_shop", "empty_shop"], indirect=True
)
def test_every_release_is_aligned_with_current_segments(spark, shop):
    current_segments = dict(inputs.read_segments(spark, shop).collect())
    expected = []
    rows = inputs.releases(spark, shop).orderBy("released_at").collect()
    for released_at, group in itertools.groupby(rows, lambda row: row.released_at):
        assignments = {row.customer_id: row.segment_id for row in group}
        sizes = Counter(assignments.values())
        overlaps = Counter(
            (assignments[c], current_segments[c])
            for c in assignments.keys() & current_segments.keys()
        )
        aligned = brute_force_matching(
            sorted(sizes), sorted(set(current_segments.values())), overlaps
        )
        expected += [
            (released_at, c, label, sizes[c], overlaps[c, label])
            for c, label in zip(sorted(sizes), aligned)
        ]
    assert sorted(releases.align_segment_numbers(spark, shop).collect()) == expected


def test_stability_is_invariant_to_cluster_relabelling(spark, tmp_path):
    rows = [(c, MONDAY, c % 3) for c in range(9)] + [
        (c, TUESDAY, 7 - c % 3) for c in range(9)
    ]
    result = releases.segment_stability(
        spark, shops.write_shop(tmp_path, segment_releases=rows)
    )
    assert result.collect() == [(TUESDAY, MONDAY, 9, 1.0, 1.0)]


def test_history_merge_is_idempotent_and_rejects_out_of_order_releases(spark, tmp_path):
    def merge(released_at, *rows):
        segments = create_small_dataframe(
            spark, rows, "customer_id bigint, segment_id bigint"
        )
        SegmentHistory(spark, str(tmp_path)).merge(segments, released_at)

    merge(MONDAY, (1, 0), (2, 0))
    merge(WEDNESDAY, (1, 0), (2, 1))
    merge(MONDAY, (1, 0), (2, 0))
    merge(WEDNESDAY, (1, 0), (2, 1))
    with pytest.raises(ValueError, match="older"):
        merge(TUESDAY, (1, 3))
    assert sorted(SegmentHistory(spark, str(tmp_path)).read().collect()) == [
        (1, MONDAY, None, 0, True),
        (2, MONDAY, WEDNESDAY, 0, False),
        (2, WEDNESDAY, None, 1, True),
    ]
