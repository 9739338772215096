"""Production segmentation: assemble, scale and cluster customer features with Spark ML.

Fitted models are returned as `Centres`, the format used to persist models and to score customers
in the batch job, the streaming jobs and the lookups.
"""

import math
from collections.abc import Sequence

import numpy as np
from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame

from tillscope.defaults import FEATURES, MAX_ITERATIONS, SEED, SEGMENT_COUNT, TOLERANCE
from tillscope.operators.centres import Centres, with_segment
from tillscope.operators.naming import name_clusters
from tillscope.operators.scaling import LOG_FEATURES, Scaler, with_log_features
from tillscope.support.frames import collect_bounded
from tillscope.support.workspace import cached


def segmentation_pipeline(
    features: Sequence[str] = FEATURES, k: int = SEGMENT_COUNT, seed: int = SEED
) -> Pipeline:
    """Build a pipeline of feature assembly, unit-variance scaling without centring, and k-means."""
    return Pipeline(
        stages=[
            VectorAssembler(inputCols=list(features), outputCol="features"),
            StandardScaler(inputCol="features", outputCol="scaled", withMean=False),
            # A single outlier can consume an entire initialisation step, so use one step per
            # cluster to still find k distinct centres. The block solver fails when there are
            # fewer than k distinct points, and has no benefit with three features.
            KMeans(
                featuresCol="scaled",
                k=k,
                seed=seed,
                initSteps=k,
                maxIter=MAX_ITERATIONS,
                tol=TOLERANCE,
                solver="row",
            ),
        ]
    )


def fit_centres(
    customer_values: DataFrame,
    k: int = SEGMENT_COUNT,
    seed: int = SEED,
    features: Sequence[str] = FEATURES,
) -> Centres:
    """Fit the pipeline to materialized customer values, using standard deviations as model units.

    Spark ML generates random numbers per partition. The training data's partitioning and sort order
    therefore depend only on customer id and row count, making results reproducible on any cluster.
    """
    customer_count = customer_values.count()
    if customer_count == 0:
        origin = np.zeros((1, len(features)))
        return Centres((0,), origin, origin)
    partitioned = customer_values.repartition(
        _training_partitions(customer_count), "customer_id"
    )
    with cached(
        partitioned.sortWithinPartitions("customer_id").select(*features)
    ) as training:
        _, scaler, kmeans = (
            segmentation_pipeline(features, k, seed).fit(training).stages
        )
    scaled_centres = np.array(kmeans.clusterCenters())
    units = np.tile(scaler.std.toArray(), (len(scaled_centres), 1))
    return Centres(tuple(range(len(scaled_centres))), scaled_centres * units, units)


def _training_partitions(customer_count: int) -> int:
    """Scale partitions with the square root of the row count: 17 for a million, 528 for a billion."""
    return math.ceil(math.sqrt(customer_count) / 60)


def relabel_centres(centres: Centres, customer_values: DataFrame) -> Centres:
    """Relabel up to four centres with their canonical business segment ids."""
    id_mapping = collect_bounded(
        name_clusters(with_segment(customer_values, centres)), SEGMENT_COUNT, "clusters"
    )
    if not id_mapping:
        return centres
    return centres.renumbered({row.segment_id: row.canonical_id for row in id_mapping})


def fit_log_scaled_segments(
    customer_values: DataFrame, k: int = SEGMENT_COUNT, seed: int = SEED
) -> DataFrame:
    """Segment customers on scaled log features, so that wholesalers are not extreme outliers."""
    log_features = with_log_features(customer_values).select(
        "customer_id", *LOG_FEATURES
    )
    centres = fit_centres(log_features, k, seed, LOG_FEATURES)
    scaler = Scaler(LOG_FEATURES, deviations=centres.units[0].tolist())
    return scaler.transform(
        with_segment(log_features, centres, LOG_FEATURES), LOG_FEATURES
    )
