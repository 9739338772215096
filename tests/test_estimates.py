"""Test approximate aggregations against exact results, and holdout sampling for reproducibility."""

import math

import pytest

from tests import brute_force as brute
from tests.comparing import run_sql
from tillscope.operators.campaigns import holdout_sample
from tillscope.plans import inputs, live_figures
from tillscope.plans.inputs_sql import ORDERS

parametrize_shops = pytest.mark.parametrize(
    "shop", ["medium_shop", "odd_shop", "empty_shop"], indirect=True
)


def assert_estimates_close(actual_df, expected, num_approx_cols: int) -> None:
    """Assert that rows match, allowing the last `num_approx_cols` columns to differ by 5% or 3."""
    row_pairs = zip(
        sorted(actual_df.collect()),
        sorted(zip(*expected.to_pydict().values())),
        strict=True,
    )
    for row, expected_row in row_pairs:
        assert row[:-num_approx_cols] == expected_row[:-num_approx_cols]
        assert row[-num_approx_cols:] == pytest.approx(
            expected_row[-num_approx_cols:], rel=0.05, abs=3
        )


@parametrize_shops
def test_approx_daily_buyers_per_segment_are_within_tolerance(spark, shop):
    exact_sql = f"""
        WITH {ORDERS}
        SELECT arrived_at::DATE, coalesce(segment_id, -1), count(*), count(DISTINCT customer_id)
        FROM live LEFT JOIN customer_segments USING (customer_id) GROUP BY ALL"""
    actual_df = live_figures.stream_approx_segment_buyers(spark, shop)
    assert_estimates_close(actual_df, run_sql(exact_sql, shop), 1)


@parametrize_shops
def test_ingest_delay_percentiles_are_within_rank_tolerance(spark, shop):
    exact_sql = f"""
        WITH {ORDERS}
        SELECT date_trunc('hour', arrived_at),
               list(floor((epoch_us(arrived_at) - epoch_us(ordered_at)) / 1000))
        FROM live WHERE ordered_at IS NOT NULL GROUP BY ALL"""
    delays_by_hour = dict(zip(*run_sql(exact_sql, shop).to_pydict().values()))
    actual = live_figures.stream_ingest_delay(spark, shop).collect()
    assert sorted(row.hour_start for row in actual) == sorted(delays_by_hour)
    for hour, count, *percentiles, max_delay in actual:
        assert (count, max_delay) == (
            len(delays_by_hour[hour]),
            max(delays_by_hour[hour]),
        )
        for percent, value in zip((50, 95, 99), percentiles, strict=True):
            assert brute.is_within_rank_tolerance(
                delays_by_hour[hour], value, percent, 0.005
            )


def test_holdout_depends_on_seed_not_id_order_or_partitioning(spark, as_if_large):
    segments_df = spark.range(5_000).selectExpr("id AS customer_id", "0L AS segment_id")

    def get_holdout_ids(df, seed):
        rows = holdout_sample(df, seed=seed).collect()
        return {row.customer_id for row in rows if row.in_holdout}

    baseline_ids = get_holdout_ids(segments_df, 1)
    assert get_holdout_ids(segments_df.repartition(3), 1) == baseline_ids
    assert len(get_holdout_ids(segments_df, 2) & baseline_ids) < 100
    assert 200 < sum(customer_id < 2_500 for customer_id in baseline_ids) < 300
