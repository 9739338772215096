"""Queries that label, compare and track successive releases of the segment table."""

from pyspark.sql import DataFrame, SparkSession

from tillscope.jobs.segment_history import SegmentHistory
from tillscope.ml import alignment
from tillscope.operators import releases
from tillscope.operators.naming import name_clusters
from tillscope.plans import inputs
from tillscope.support.workspace import Workspace


def name_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a business name to each cluster in each release, based on its members' RFM values.

    Cluster IDs change with each fit, so names cannot be tied to them. The highest-spending cluster
    is labelled VIP. Of the rest, the longest inactive is labelled churn risk, then the most
    frequent loyal, then the most recent new.
    """
    members = inputs.releases(spark, data_dir).join(
        inputs.values(spark, data_dir), "customer_id"
    )
    return name_clusters(members, within=["released_at"])


def segment_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count segment transitions between consecutive releases, including entries and exits.

    Returns one row per release, source segment and target segment, with -1 for customers missing
    from a release. `share` is the fraction of the source segment that made the transition. Segment
    IDs are compared as stored.
    """
    return releases.segment_migration(inputs.releases(spark, data_dir))


def segment_stability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Rand index and adjusted Rand index between consecutive releases.

    Both measure whether pairs of customers stay together or apart, regardless of cluster IDs. An
    adjusted index of 1 means identical clusterings; a value near 0 means chance-level agreement.
    """
    return releases.segment_stability(inputs.releases(spark, data_dir))


def align_segment_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ID mapping for each release that preserves the most current segment assignments.

    Applying it before publishing a release keeps segment IDs stable for campaigns. Returns one row
    per release and cluster; `aligned_id` is null only if there are more clusters than IDs.
    """
    current_segments = inputs.read_segments(spark, data_dir)
    return alignment.align_segment_numbers(
        inputs.releases(spark, data_dir), current_segments
    )


def segment_history_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge each release into an SCD Type 2 history of customer segments.

    This preserves the history that is lost when the segment table is replaced. A validity period
    ends at the first release that reassigns or omits the customer.
    """
    history = SegmentHistory(spark, Workspace(spark, "segment_history").folder)
    for segments, released_at in releases.iter_releases(
        inputs.releases(spark, data_dir)
    ):
        history.merge(segments, released_at)
    return history.read()
