"""Tests for product recommendations: backtesting, the closed-form solution and ranking rules."""

import numpy as np
from numpy.testing import assert_allclose
from pyspark.sql.functions import array_join, collect_list, sort_array, struct

from tests.comparing import run_sql
from tillscope.ml.recommendations import recommend_products
from tillscope.plans import predictions
from tillscope.plans.inputs_sql import CLEAN_LINES
from tillscope.support.frames import create_small_dataframe

BESTSELLERS_BOUGHT_SQL = f"""
WITH {CLEAN_LINES},
owned AS (
    SELECT DISTINCT customer_id, stock_code FROM clean
    WHERE invoiced_at < '2011-09-11' AND stock_code IS NOT NULL
),
ranks AS (
    SELECT stock_code, row_number() OVER (ORDER BY count(*) DESC, stock_code) AS rank
    FROM owned GROUP BY stock_code
),
later AS (
    SELECT DISTINCT customer_id, rank
    FROM clean JOIN ranks USING (stock_code) ANTI JOIN owned USING (customer_id, stock_code)
    WHERE invoiced_at >= '2011-09-11' AND invoiced_at < '2011-12-10'
)
SELECT customer_id
FROM later JOIN (FROM owned JOIN ranks USING (stock_code)) own USING (customer_id)
GROUP BY customer_id, later.rank HAVING later.rank - count_if(own.rank < later.rank) <= 10
"""


def test_recommendations_outperform_bestseller_baseline(spark, sample_shops):
    shop = str(sample_shops / "sf0.1")
    hit_count = (
        predictions.product_recommendations(spark, shop).filter("bought_later").count()
    )
    assert hit_count > 1.2 * len(run_sql(BESTSELLERS_BOUGHT_SQL, shop))


def test_recommends_all_unpurchased_products_when_few_remain(spark):
    histories = ["abcde", "abcd", "abc", "ab", "a", "ac"]
    rows = [
        (customer_id, code)
        for customer_id, codes in enumerate(histories)
        for code in codes
    ]
    purchases = create_small_dataframe(
        spark, [*rows, *rows, (9, None)], "customer_id long, stock_code string"
    )
    recommendations = recommend_products(purchases, count=3)
    ranked_codes = sort_array(collect_list(struct("product_rank", "stock_code")))[
        "stock_code"
    ]
    result = recommendations.groupBy("customer_id").agg(array_join(ranked_codes, ""))
    assert dict(result.collect()) == {1: "e", 2: "de", 3: "cde", 4: "bcd", 5: "bde"}


def get_recommendations(spark, histories, **options):
    rows = [
        (customer_id, code)
        for customer_id, codes in enumerate(histories)
        for code in codes
    ]
    purchases = create_small_dataframe(
        spark, rows, "customer_id long, stock_code string"
    )
    recommendations = [[] for _ in histories]
    for customer_id, _, code in sorted(
        recommend_products(purchases, **options).collect()
    ):
        recommendations[customer_id].append(code)
    return recommendations


def test_scores_long_tail_products_and_breaks_ties_by_buyer_count(spark):
    popular = [f"c{i:04}" for i in range(2100)]
    histories = [popular] * 4 + [
        popular[-1:],
        ["cup", "saucer"],
        ["cup", "saucer"],
        ["cup"],
        ["vase"],
    ]
    *_, cup_buyer_recs, vase_buyer_recs = get_recommendations(spark, histories, count=3)
    assert cup_buyer_recs == ["saucer", "c2099", "c0000"]
    assert vase_buyer_recs == ["c2099", "c0000", "c0001"]


def test_blockwise_sharded_recommendations_match_full_matrix_solution(spark):
    interactions = np.random.default_rng(0).random((80, 30)) < np.linspace(0.1, 0.6, 30)
    weighted = interactions.T * np.minimum(1, 10 / interactions.sum(axis=1)) ** 0.5
    inverse_gram = np.linalg.inv(weighted @ interactions + 5 * np.eye(30))
    score_matrix = interactions @ (np.eye(30) - inverse_gram / inverse_gram.diagonal())
    histories = [
        list(map(str, np.flatnonzero(purchased))) for purchased in interactions
    ]
    recommendations = get_recommendations(
        spark, histories, penalty=5, band_cells=8 * 30, shard_purchases=300
    )
    for purchased, scores, codes in zip(interactions, score_matrix, recommendations):
        assert_allclose(
            scores[list(map(int, codes))],
            np.sort(scores[~purchased])[::-1][:10],
            atol=1e-5,
        )


def test_customers_are_not_reshuffled_per_matrix_block(spark, shuffled_by):
    interactions = np.random.default_rng(1).random((3000, 36)) < np.linspace(
        0.1, 0.3, 36
    )
    histories = [
        list(map(str, np.flatnonzero(purchased))) for purchased in interactions
    ]
    recommendations, shuffle_size = shuffled_by(
        lambda: get_recommendations(spark, histories, band_cells=4 * 36)
    )
    assert all(
        len(set(codes) - set(history)) == 10
        for history, codes in zip(histories, recommendations)
        if history
    )
    assert shuffle_size < 40 * interactions.sum()


def test_handles_empty_shards(spark):
    assert get_recommendations(spark, ["abc", "a"], shard_purchases=1) == [
        [],
        ["b", "c"],
    ]


def test_empty_input_returns_no_recommendations(spark, empty_shop):
    assert predictions.product_recommendations(spark, empty_shop).isEmpty()
