"""Compare releases of the segment table. A release is all rows with the same `released_at`."""

from collections.abc import Iterator
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    coalesce,
    col,
    count,
    explode,
    get,
    isnull,
    lit,
    try_divide,
    when,
)

from tillscope.functions.dates import epoch_micros, local_time
from tillscope.functions.labels import coalesce_unclassified
from tillscope.support.frames import collect_distinct_values
from tillscope.support.workspace import materialize


def get_latest_release(releases_df: DataFrame) -> DataFrame:
    """Return the customer segment assignments from the latest release."""
    latest_released_at = releases_df.agg(F.max("released_at")).scalar()
    return releases_df.filter(col("released_at") == latest_released_at).select(
        "customer_id", "segment_id"
    )


def iter_releases(releases_df: DataFrame) -> Iterator[tuple[DataFrame, datetime]]:
    """Yield each release and its timestamp, oldest first.

    The table is partitioned by release once to avoid a full scan per release.
    """
    partition_key = epoch_micros(col("released_at"))
    partitioned_df = materialize(
        releases_df.withColumn("release", partition_key), divide_by="release"
    )
    for released_at in collect_distinct_values(releases_df, "released_at", "releases"):
        release_df = partitioned_df.filter(
            col("release") == epoch_micros(local_time(released_at))
        )
        yield release_df.select("customer_id", "segment_id"), released_at


def _transitions(releases_df: DataFrame) -> DataFrame:
    """Count customers by release, previous segment and new segment.

    A segment is null if the customer is absent from that release. Each row is exploded into its own
    release and the next, so a single shuffle pairs all consecutive releases.
    """
    release_times = collect_distinct_values(releases_df, "released_at", "releases")
    release_times_array = array(*map(local_time, release_times)).cast(
        "array<timestamp_ntz>"
    )
    release_index = (
        array_position(release_times_array, col("released_at")).cast("int") - 1
    )
    is_current = col("offset") == 0
    return (
        releases_df.withColumn("offset", explode(lit([0, 1])))
        .withColumn("release", release_index + col("offset"))
        .filter(col("release").between(1, len(release_times) - 1))
        .groupBy("release", "customer_id")
        .agg(
            F.max(when(~is_current, col("segment_id"))).alias("from_segment"),
            F.max(when(is_current, col("segment_id"))).alias("to_segment"),
        )
        .groupBy("release", "from_segment", "to_segment")
        .agg(count("*").alias("customers"))
        .withColumn("released_at", get(release_times_array, "release"))
        .withColumn(
            "previous_released_at", get(release_times_array, col("release") - 1)
        )
    )


def segment_migration(releases_df: DataFrame) -> DataFrame:
    """Compute the segment transition matrix for each release; -1 marks an absent customer."""
    from_segment_window = Window.partitionBy("released_at", "from_segment")
    return (
        _transitions(releases_df)
        .groupBy(
            "released_at",
            coalesce_unclassified(col("from_segment")).alias("from_segment"),
            coalesce_unclassified(col("to_segment")).alias("to_segment"),
        )
        .agg(F.sum("customers").alias("customers"))
        .withColumn(
            "share", col("customers") / F.sum("customers").over(from_segment_window)
        )
    )


def segment_stability(releases_df: DataFrame) -> DataFrame:
    """Compute the Rand index and adjusted Rand index between consecutive releases.

    Pair counts are derived from the contingency table without enumerating customer pairs.
    """
    in_both_releases = col("from_segment").isNotNull() & col("to_segment").isNotNull()
    cell_count = when(in_both_releases, col("customers")).otherwise(0)

    def sum_cells(*group_cols: str) -> Column:
        return F.sum(cell_count).over(Window.partitionBy("released_at", *group_cols))

    from_total = sum_cells("from_segment")
    to_total = sum_cells("to_segment")
    pairs_per_customer = {
        "together": cell_count - 1,
        "split": from_total - cell_count,
        "joined": to_total - cell_count,
        "apart": sum_cells() - from_total - to_total + cell_count,
    }
    pair_counts_df = (
        _transitions(releases_df)
        .withColumns(pairs_per_customer)
        .groupBy("released_at", "previous_released_at")
        .agg(
            F.sum(cell_count).alias("common_customers"),
            *(
                F.sum(cell_count.cast("double") * col(pair_type)).alias(pair_type)
                for pair_type in pairs_per_customer
            ),
        )
    )
    tp, fn, fp, tn = map(col, pairs_per_customer)
    rand_index = (tp + tn) / (tp + fn + fp + tn)
    adjusted_rand_index = try_divide(
        2 * (tp * tn - fn * fp),
        (tp + fn) * (fn + tn) + (tp + fp) * (fp + tn),
    )
    has_pairs = col("common_customers") >= 2
    return pair_counts_df.select(
        "released_at",
        "previous_released_at",
        "common_customers",
        when(has_pairs, rand_index).alias("rand_index"),
        when(has_pairs, coalesce(adjusted_rand_index, lit(1.0))).alias(
            "adjusted_rand_index"
        ),
    )


def replacement_outcomes(before_df: DataFrame, after_df: DataFrame) -> DataFrame:
    """Compare customers before and after the RFM and segment tables are replaced.

    The `outcome` column labels each customer as added, removed or replaced.
    """
    old_df = before_df.selectExpr(
        "customer_id",
        "monetary AS old_monetary",
        "segment_id AS old_segment_id",
        "true AS was_in",
    )
    outcome = when(isnull("is_in"), "removed").when(isnull("was_in"), "added")
    return old_df.join(
        after_df.withColumn("is_in", lit(True)), "customer_id", "full"
    ).select(
        "customer_id",
        outcome.otherwise("replaced").alias("outcome"),
        "old_monetary",
        "old_segment_id",
        *after_df.drop("customer_id").columns,
    )
