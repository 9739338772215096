"""Alternative customer clustering methods. All expect customer values stored as a table."""

import logging
from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, lpad, when

from tillscope.defaults import FEATURES, SEED, SEGMENT_COUNT
from tillscope.ml.lloyd import LloydKMeans
from tillscope.operators.centres import Centres
from tillscope.operators.scaling import SCALED_FEATURES, Scaler, with_scaled_features
from tillscope.support.frames import create_small_dataframe
from tillscope.support.workspace import cached

log = logging.getLogger(__name__)

_COST_TOLERANCE = 1e-9


def _nearest_centre_id(places: np.ndarray, ids: Sequence[int] | None = None) -> Column:
    """Return the ID (by default the index) of the centre nearest to a row's scaled features."""
    places = places[np.isfinite(places).all(axis=1)]
    if len(places) == 0:
        return lit(0).cast("bigint")
    ids = ids[: len(places)] if ids else range(len(places))
    centres = Centres(tuple(ids), places, np.ones_like(places))
    return centres.nearest(*SCALED_FEATURES)["segment_id"]


def refit_from_centres(
    values: DataFrame, initial_centres: Centres
) -> tuple[DataFrame, DataFrame]:
    """Warm-start k-means from the production centres, so segment IDs stay stable.

    Returns the final centres in original units (days, invoices and money), and the values with
    `segment_id` added.
    """
    scaler = Scaler.fit(values)
    scaled = scaler.transform(values)
    with cached(scaled.select("customer_id", *SCALED_FEATURES)) as points:
        fit = LloydKMeans(points, SCALED_FEATURES).fit(
            np.array([list(map(scaler.scale, initial_centres.places))])
        )
    centres = create_small_dataframe(
        values.sparkSession,
        [
            (segment_id, *scaler.unscale(centre), size, fit.iterations[0])
            for segment_id, centre, size in zip(
                initial_centres.ids, fit.centres[0], fit.sizes[0]
            )
        ],
        "segment_id bigint, recency double, frequency double, monetary double, "
        "customers bigint, rounds int",
    )
    segment_id = _nearest_centre_id(fit.centres[0], initial_centres.ids).alias(
        "segment_id"
    )
    return centres, scaled.select(*values.columns, segment_id)


def best_of_seeds(
    values: DataFrame, seeds: Sequence[int] = range(1, 9), k: int = SEGMENT_COUNT
) -> DataFrame:
    """Return the segments of the lowest-cost fit, with its seed and the best and worst costs.

    Each seed's cost is logged. If costs differ only by rounding error, the first seed is chosen.
    """
    scaled = with_scaled_features(values)
    with cached(scaled.select("customer_id", *SCALED_FEATURES)) as points:
        kmeans = LloydKMeans(points, SCALED_FEATURES)
        fits = kmeans.fit(kmeans.draw_centres(seeds, k), keep_occupied=True)
    costs = fits.costs.sum(axis=1).tolist()
    for seed, cost in zip(seeds, costs):
        log.info("k-means from seed %d costs %.6f", seed, cost)
    best = next(
        i for i, cost in enumerate(costs) if cost <= min(costs) * (1 + _COST_TOLERANCE)
    )
    return scaled.select(
        "customer_id",
        *FEATURES,
        _nearest_centre_id(fits.centres[best]).alias("segment_id"),
        lit(seeds[best]).alias("best_seed"),
        lit(costs[best]).alias("best_cost"),
        lit(max(costs)).alias("worst_cost"),
    )


def compare_cluster_counts(
    values: DataFrame, k_values: Sequence[int] = range(2, 9), seed: int = SEED
) -> DataFrame:
    """Return each k's clusters and Calinski-Harabasz `variance_ratio`, marking the best `chosen`.

    A k is skipped unless the data has more than k distinct points.
    """
    with cached(
        with_scaled_features(values).select("customer_id", *SCALED_FEATURES)
    ) as points:
        kmeans = LloydKMeans(points, SCALED_FEATURES)
        # The first k draws initialize k-means++ for any k; one more checks for k+1 distinct points.
        draws = kmeans.draw_centres([seed], max(k_values) + 1)[0]
        k_values = sorted(k for k in k_values if np.isfinite(draws[k]).all())
        is_used = np.arange(len(draws) - 1) < np.array(k_values, dtype=int)[:, None]
        fits = kmeans.fit(
            np.where(is_used[..., None], draws[:-1], np.inf), keep_occupied=True
        )

    ratios = [
        _variance_ratio(fits.sizes[i, :k], fits.means[i, :k], fits.costs[i, :k])
        for i, k in enumerate(k_values)
    ]
    rows = [
        (k, cluster, size, *mean, cost, ratios[i], i == np.argmax(ratios))
        for i, k in enumerate(k_values)
        for cluster, size, mean, cost in zip(
            range(k), fits.sizes[i], fits.means[i], fits.costs[i]
        )
    ]
    mean_fields = ", ".join(f"mean_{feature} double" for feature in SCALED_FEATURES)
    return create_small_dataframe(
        values.sparkSession,
        rows,
        f"k int, segment_id bigint, customers bigint, {mean_fields}, "
        "within_cost double, variance_ratio double, chosen boolean",
    )


def _variance_ratio(sizes: np.ndarray, means: np.ndarray, costs: np.ndarray) -> float:
    k = len(sizes)
    between_ss = sizes @ ((means - np.average(means, axis=0, weights=sizes)) ** 2).sum(
        axis=1
    )
    return (between_ss / (k - 1)) / (costs.sum() / (sizes.sum() - k))


def nested_segments(values: DataFrame, levels: int = 3, seed: int = SEED) -> DataFrame:
    """Build hierarchical segments with bisecting k-means.

    `segment_path` has one binary digit per level, where 1 marks the higher-spending cluster. All
    groups at a level are split in the same passes. A group of identical points is not split.
    """
    scaled = with_scaled_features(values)
    with cached(scaled):
        grouped = scaled.withColumn("group", lit(0))
        for level in range(levels):
            kmeans = LloydKMeans(grouped, SCALED_FEATURES, group="group")
            fits = kmeans.fit(
                kmeans.draw_centres([seed] * 2**level, 2), keep_occupied=True
            )
            digits = [
                _nearest_centre_id(
                    centres, (1, 0) if means[0, -1] > means[1, -1] else (0, 1)
                )
                for centres, means in zip(fits.centres, fits.means)
            ]
            digit = coalesce(
                *(when(col("group") == n, d) for n, d in enumerate(digits))
            )
            grouped = grouped.withColumn("group", col("group") * 2 + digit)
    path = lpad(F.bin("group"), levels, "0").alias("segment_path")
    return grouped.select("customer_id", *FEATURES, path)
