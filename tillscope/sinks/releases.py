"""Stores each release of the segment table as a full snapshot and serves the latest one."""

from collections.abc import Iterable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tillscope.functions.dates import local_time
from tillscope.sinks.catalog import publish_table
from tillscope.sinks.commits import CommitFolder


def release_name(released_at: datetime) -> str:
    """Return the timestamp in ISO 8601 basic format, which is a valid name on any file system."""
    return (
        released_at.isoformat(timespec="microseconds").replace("-", "").replace(":", "")
    )


def release_times(commits: CommitFolder) -> list[datetime]:
    """Return the timestamps of commits named by `release_name`, in ascending order."""
    return sorted(map(datetime.fromisoformat, commits.names()))


class ReleaseStore:
    """Stores releases in `folder`. The optional catalog table `served_as` points to the latest."""

    def __init__(self, spark: SparkSession, folder: str, served_as: str | None = None):
        self._spark = spark
        self._served_as = served_as
        schema = "customer_id bigint, segment_id bigint, released_at timestamp_ntz"
        self._commits = CommitFolder(spark, folder, schema)

    def publish(self, segments: DataFrame, released_at: datetime) -> None:
        """Publish a release atomically. Call this at or before the time it takes effect."""
        release_df = segments.select(
            "customer_id", "segment_id", local_time(released_at).alias("released_at")
        )
        self._commits.write(release_name(released_at), release_df)
        if self._served_as:
            latest_path = self._commits.location(release_name(self.times()[-1]))
            publish_table(self._spark, self._served_as, latest_path, release_df.schema)

    def times(self) -> list[datetime]:
        return release_times(self._commits)

    def read(self, timestamps: Iterable[datetime]) -> DataFrame:
        return self._commits.read(map(release_name, timestamps))
