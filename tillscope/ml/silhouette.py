"""Per-customer silhouette scores for evaluating segment assignments."""

import json

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    avg,
    col,
    count,
    from_json,
    get,
    greatest,
    lit,
    struct,
    transform,
    try_divide,
    var_pop,
    when,
    zeroifnull,
)

from tillscope.operators.scaling import SCALED_FEATURES, with_scaled_features
from tillscope.support.frames import collect_bounded

_MAX_SEGMENTS = 100_000
_PROFILES_SCHEMA = (
    "array<struct<segment_id bigint, size bigint, mean array<double>, variance double>>"
)


def silhouettes(values: DataFrame, segments: DataFrame) -> DataFrame:
    """Return each customer's silhouette score (squared Euclidean) and `neighbour_segment`.

    The mean squared distance to a segment's members equals the squared distance to their mean plus
    their variance, so one profile per segment avoids computing pairwise distances.
    """
    members = with_scaled_features(values).join(segments, "customer_id")

    def distance_to_segment(profile: Column) -> Column:
        deltas = (
            col(name) - profile["mean"][i] for i, name in enumerate(SCALED_FEATURES)
        )
        distance = sum((delta * delta for delta in deltas), profile["variance"])
        profile_fields = (profile[name].alias(name) for name in ("segment_id", "size"))
        return struct(distance.alias("distance"), *profile_fields)

    segment_id = col("segment_id")
    assigned = get(
        F.filter("all", lambda segment: segment["segment_id"] == segment_id), 0
    )
    neighbour = array_min(
        F.filter("all", lambda segment: segment["segment_id"] != segment_id)
    )
    # Exclude the customer's zero self-distance from the mean intra-cluster distance.
    intra_dist = try_divide(col("own.distance") * col("own.size"), col("own.size") - 1)
    inter_dist = col("other.distance")
    silhouette = zeroifnull(
        try_divide(inter_dist - intra_dist, greatest(intra_dist, inter_dist))
    )
    return (
        members.withColumn(
            "all", transform(_segment_profiles(members), distance_to_segment)
        )
        .withColumns({"own": assigned, "other": neighbour})
        .select(
            "customer_id",
            "segment_id",
            col("other.segment_id").alias("neighbour_segment"),
            silhouette.alias("silhouette"),
        )
    )


def _segment_profiles(members: DataFrame) -> Column:
    """Return each segment's size, mean and total variance as a constant array column."""
    means, variances = [], []
    for name in SCALED_FEATURES:
        # Prevent floating-point error from giving identical members a non-zero distance.
        is_constant = F.min(name) == F.max(name)
        means.append(when(is_constant, F.min(name)).otherwise(avg(name)))
        variances.append(when(is_constant, 0.0).otherwise(var_pop(name)))
    profiles = members.groupBy("segment_id").agg(
        count("*").alias("size"),
        array(*means).alias("mean"),
        sum(variances).alias("variance"),
    )
    rows = collect_bounded(profiles, _MAX_SEGMENTS, "segments")
    return from_json(lit(json.dumps([row.asDict() for row in rows])), _PROFILES_SCHEMA)
