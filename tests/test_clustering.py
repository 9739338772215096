"""Test clustering against reference implementations, or invariants where results are not unique."""

import logging

import numpy as np
import pytest
from numpy.testing import assert_allclose, assert_array_equal

from tests import brute_force as brute, shops
from tests.comparing import assert_same_rows, run_sql
from tillscope.ml import clusterings, segmenter
from tillscope.operators.centres import Centres, with_segment
from tillscope.plans import inputs, segmentation
from tillscope.plans.inputs_sql import CLEAN_LINES
from tillscope.support.workspace import materialize

PER_CUSTOMER_QUERIES = [
    segmentation.kmeans_best_of_seeds,
    segmentation.kmeans_log_features,
    segmentation.kmeans_per_country,
    segmentation.hierarchical_segments,
    segmentation.soft_segments,
    segmentation.batch_and_stream_job,
]


def collect_sorted_by_customer(df):
    return df.orderBy("customer_id").toPandas()


def fitted_segments(values):
    return with_segment(values, segmenter.fit_centres(values))


def test_centroid_assignments_match_pipeline_predictions(spark, odd_shop):
    rfm_df = inputs.materialise_values(spark, odd_shop)
    single_partition_df = materialize(
        rfm_df.repartition(1).sortWithinPartitions("customer_id")
    )
    predictions_df = (
        segmenter.segmentation_pipeline().fit(single_partition_df).transform(rfm_df)
    )
    actual = collect_sorted_by_customer(fitted_segments(rfm_df))
    assert_array_equal(
        actual.segment_id, collect_sorted_by_customer(predictions_df).prediction
    )


def test_stored_centroids_match_cluster_means_and_segment_labels(spark, shop):
    features = brute.to_feature_matrix(brute.customer_values(shop))
    model = Centres.from_table(segmentation.fitted_segment_centres(spark, shop))
    assert model.ids == (0, 1, 2, 3)
    assert_allclose(model.units, [features.std(axis=0, ddof=1)] * 4)
    means = brute.update_centroids(features, model.places, model.units)
    assert_allclose(means / model.units, model.places / model.units, atol=0.05)
    assert (
        means[:, 2].argmax() == 3
        and means[:3, 0].argmax() == 0
        and means[1, 1] >= means[2, 1]
    )


def test_refit_from_stored_centroids_matches_reference(spark, shop):
    features = brute.to_feature_matrix(brute.customer_values(shop))
    ids, centroids, _ = brute.load_centroids(shop)
    stddevs = features.std(axis=0, ddof=1)
    iterations, max_shift = 0, np.inf
    while iterations < 20 and max_shift > 1e-4:
        previous = centroids
        centroids = brute.update_centroids(features, centroids, stddevs)
        max_shift = np.linalg.norm((centroids - previous) / stddevs, axis=1).max()
        iterations += 1
    assignments = brute.nearest(features, centroids, stddevs)

    fitted, segments_df = clusterings.refit_from_centres(
        inputs.materialise_values(spark, shop), inputs.centres(spark, shop)
    )
    fitted = fitted.orderBy("segment_id").toPandas()
    assert_allclose(brute.to_feature_matrix(fitted), centroids, rtol=1e-9)
    assert_array_equal(fitted.customers, np.bincount(assignments, minlength=len(ids)))
    assert set(fitted["rounds"]) == {iterations}
    assert_array_equal(
        collect_sorted_by_customer(segments_df).segment_id, ids[assignments]
    )


def test_fits_separate_model_per_market(spark, shop):
    markets_sql = f"""
        WITH {CLEAN_LINES}
        SELECT customer_id, coalesce(nullif(upper(trim(country)), ''), 'UNKNOWN') AS market
        FROM clean GROUP BY 1, 2
        QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY count(*) DESC, market) = 1
        ORDER BY customer_id"""
    actual = collect_sorted_by_customer(segmentation.kmeans_per_country(spark, shop))
    assert actual.market.tolist() == run_sql(markets_sql, shop)["market"].to_pylist()
    rfm, (ids, initial_centroids, scales) = brute.customer_values(
        shop
    ), brute.load_centroids(shop)
    for _, market in actual.groupby("market"):
        features = brute.to_feature_matrix(rfm.loc[market.index])
        centroids = initial_centroids
        for _ in range(10):
            centroids = brute.update_centroids(features, centroids, scales)
        assignments = brute.nearest(features, centroids, scales)
        assert_array_equal(market.segment_id, ids[assignments])
        assert_allclose(
            market.filter(like="centre_"), centroids[assignments], rtol=1e-9, atol=1e-9
        )


def test_refit_overwrites_segments_table(spark, odd_shop, workspace):
    table = inputs.register_segments_table(spark, odd_shop, workspace)
    centroids = (
        segmentation.kmeans_from_centres(spark, odd_shop, table)
        .sort("segment_id")
        .toPandas()
    )
    rfm = brute.customer_values(odd_shop)
    stored = collect_sorted_by_customer(spark.table(table))
    features = brute.to_feature_matrix(rfm)
    assignments = brute.nearest(
        features, brute.to_feature_matrix(centroids), features.std(axis=0, ddof=1)
    )
    assert list(stored.columns) == ["customer_id", "segment_id"]
    assert_array_equal(
        stored, np.column_stack([rfm.customer_id, centroids.segment_id[assignments]])
    )


def test_soft_segments_match_expectation_maximisation(spark, shop):
    features = brute.log_transform(brute.to_feature_matrix(brute.customer_values(shop)))
    ids, centroids, _ = brute.load_centroids(shop)
    weights = np.full(4, 0.25)
    means = brute.log_transform(centroids)
    variances = np.ones((4, 3))

    def compute_posteriors():
        densities = np.exp(
            -((features[:, None] - means) ** 2) / (2 * variances)
        ) / np.sqrt(variances)
        joint = weights * densities.prod(axis=2)
        return joint / joint.sum(axis=1, keepdims=True)

    for _ in range(10):
        for k, posterior in enumerate(compute_posteriors().T):
            weights[k], means[k] = posterior.mean(), np.average(
                features, axis=0, weights=posterior
            )
            variances[k] = (
                np.average((features - means[k]) ** 2, axis=0, weights=posterior) + 0.01
            )

    actual = collect_sorted_by_customer(segmentation.soft_segments(spark, shop))
    assert_array_equal(actual.segment_id, ids[compute_posteriors().argmax(axis=1)])
    assert_allclose(actual.probability, compute_posteriors().max(axis=1), rtol=1e-8)


def test_best_seed_reported_cost_matches_recomputed_cost(spark, shop, caplog):
    with caplog.at_level(logging.INFO, "tillscope"):
        actual = collect_sorted_by_customer(
            segmentation.kmeans_best_of_seeds(spark, shop)
        )
    costs = dict(
        record.args for record in caplog.records if record.name.startswith("tillscope")
    )
    features = brute.scale_features(
        brute.to_feature_matrix(brute.customer_values(shop))
    )
    nearest_centroid_rate, cost = brute.evaluate_clustering(features, actual.segment_id)
    assert list(costs) == list(range(1, 9))
    reported = [actual.best_cost[0], costs[actual.best_seed[0]], min(costs.values())]
    assert reported == pytest.approx([cost] * 3)
    assert actual.worst_cost[0] == max(costs.values())
    assert set(actual.segment_id) == {0, 1, 2, 3}
    assert (
        nearest_centroid_rate >= 0.8
        and cost <= brute.total_sum_of_squares(features) / 2
    )


@pytest.mark.parametrize("fit", [clusterings.best_of_seeds, fitted_segments])
def test_seeded_fit_is_independent_of_partitioning_and_row_order(
    spark, medium_shop, fit
):
    rfm_df = inputs.materialise_values(spark, medium_shop)
    shuffled_df = materialize(rfm_df.repartition(5).sortWithinPartitions("monetary"))
    assert_same_rows(fit(rfm_df), fit(shuffled_df))


def test_selects_k_by_variance_ratio(spark, shop):
    features = brute.scale_features(
        brute.to_feature_matrix(brute.customer_values(shop))
    )
    actual = segmentation.kmeans_choose_k(spark, shop).toPandas()
    n = len(features)
    for k, clusters in actual.groupby("k"):
        offsets = clusters.filter(like="mean_scaled").to_numpy() - features.mean(axis=0)
        within_ss = clusters.within_cost.sum()
        between_ss = clusters.customers @ (offsets**2).sum(axis=1)
        assert sorted(clusters.segment_id) == list(range(k))
        assert clusters.customers.min() >= 1 and clusters.customers.sum() == n
        assert within_ss + between_ss == pytest.approx(3 * (n - 1))
        assert k < 4 or within_ss < 2 * between_ss
        assert_allclose(
            clusters.variance_ratio, (between_ss / (k - 1)) / (within_ss / (n - k))
        )
    costs = actual.groupby("k").within_cost.sum()
    assert list(costs.index) == list(range(2, 9)) and costs[8] < costs[2]
    assert set(actual.k[actual.chosen]) == {actual.k[actual.variance_ratio.idxmax()]}


def test_kmeans_on_log_transformed_features(spark, shop):
    features = brute.scale_features(
        brute.log_transform(brute.to_feature_matrix(brute.customer_values(shop)))
    )
    actual = collect_sorted_by_customer(segmentation.kmeans_log_features(spark, shop))
    nearest_centroid_rate, cost = brute.evaluate_clustering(features, actual.segment_id)
    assert_allclose(actual.filter(like="log_"), features)
    assert set(actual.segment_id) == {0, 1, 2, 3}
    assert nearest_centroid_rate >= 0.8 and cost <= 0.55 * brute.total_sum_of_squares(
        features
    )


def test_hierarchical_splits_are_binary_with_higher_spend_in_branch_one(spark, shop):
    actual = collect_sorted_by_customer(segmentation.hierarchical_segments(spark, shop))
    features = brute.scale_features(
        brute.to_feature_matrix(brute.customer_values(shop))
    )
    assert actual.segment_path.str.fullmatch("[01]{3}").all()
    for level in range(3):
        for _, group in actual.groupby(actual.segment_path.str[:level]):
            branch = group.segment_path.str[level]
            group_features = features[group.index]
            if (group_features == group_features[0]).all():
                assert set(branch) == {"0"}
            else:
                mean_spend = group.monetary.groupby(branch).mean()
                assert mean_spend["1"] >= mean_spend["0"]
                assert brute.evaluate_clustering(group_features, branch)[0] >= 0.8


def test_four_distinct_points_give_four_segments(spark, tmp_path):
    prices = [1.0] * 40 + [1.01, 50.0, 1e6]
    lines = [
        shops.make_invoice_line(customer_id, price=price)
        for customer_id, price in enumerate(prices)
    ]
    rfm_df = inputs.materialise_values(
        spark, shops.write_shop(tmp_path, retail_lines=lines)
    )
    for fit in (fitted_segments, clusterings.best_of_seeds):
        assert {row.segment_id for row in fit(rfm_df).collect()} == {0, 1, 2, 3}
    assert {row.k for row in clusterings.compare_cluster_counts(rfm_df).collect()} == {
        2,
        3,
    }


@pytest.mark.parametrize("customers", [0, 1, 3])
def test_handles_empty_input_and_identical_customers(spark, tmp_path, customers):
    lines = [
        shops.make_invoice_line(customer_id, price=0.1)
        for customer_id in range(customers)
    ]
    shop = shops.write_shop(tmp_path, retail_lines=lines)
    for query in PER_CUSTOMER_QUERIES:
        rows = query(spark, shop).drop("customer_id").collect()
        assert len(rows) == customers and len(set(rows)) <= 1
        assert all(
            value is not None and value == value for row in rows for value in row
        )
    assert segmentation.kmeans_choose_k(spark, shop).count() == 0
    refit = (
        segmentation.kmeans_from_centres(spark, shop).orderBy("segment_id").collect()
    )
    assert refit == [(n, 0, 0, 0, customers if n == 0 else 0, 1) for n in range(4)]
