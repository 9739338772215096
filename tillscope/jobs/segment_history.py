"""Customer segment history, stored as a type 2 slowly changing dimension (SCD2)."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, inline, lit, struct, when

from tillscope.functions.dates import local_time
from tillscope.sinks.commits import CommitFolder
from tillscope.sinks.releases import release_name, release_times

_SCHEMA = (
    "customer_id bigint, valid_from timestamp_ntz, valid_to timestamp_ntz, segment_id bigint, "
    "is_current boolean"
)


class SegmentHistory:
    """SCD2 table in `folder`, with one row per customer and continuous period in a segment.

    Each merge commits the periods it closes along with all open periods. Later merges never read
    or rewrite closed periods, so merge cost does not grow with the history.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._commits = CommitFolder(spark, folder, _SCHEMA)

    def merge(self, segments: DataFrame, released_at: datetime) -> None:
        """Merge the next release into the history, skipping it if it was already merged."""
        merged_times = release_times(self._commits)
        if released_at in merged_times:
            return
        if merged_times and released_at < merged_times[-1]:
            raise ValueError(
                f"the release of {released_at} is older than that of {merged_times[-1]}"
            )
        release_time = local_time(released_at)
        valid_from = col("valid_from")
        old = col("old_segment")
        new = col("segment_id")
        unchanged = old.eqNullSafe(new)
        closed = when(
            old.isNotNull() & ~unchanged,
            _build_period_struct(valid_from, release_time, old),
        )
        current = _build_period_struct(
            when(unchanged, valid_from).otherwise(release_time), lit(None), new
        )
        periods = (
            self._open_periods()
            .select("customer_id", "valid_from", col("segment_id").alias("old_segment"))
            .join(segments.select("customer_id", "segment_id"), "customer_id", "full")
            .select("customer_id", inline(array(closed, current)))
            .filter(col("segment_id").isNotNull())
        )
        self._commits.write(release_name(released_at), periods)

    def read(self) -> DataFrame:
        closed = self._commits.read(self._commits.names()).filter(~col("is_current"))
        return closed.unionByName(self._open_periods())

    def _open_periods(self) -> DataFrame:
        latest_release = map(release_name, release_times(self._commits)[-1:])
        return self._commits.read(latest_release).filter("is_current")


def _build_period_struct(
    valid_from: Column, valid_to: Column, segment_id: Column
) -> Column:
    return struct(
        valid_from.alias("valid_from"),
        valid_to.cast("timestamp_ntz").alias("valid_to"),
        segment_id.alias("segment_id"),
        valid_to.isNull().alias("is_current"),
    )
