"""Point-in-time snapshots of customer RFM values, partitioned by `snapshot_date`."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame

from tillscope.operators.rfm import value_snapshots
from tillscope.sinks.exports import replace_partitions


def backfill_snapshots(
    cleaned_lines: DataFrame, dates: Sequence[date], output_dir: str
) -> DataFrame:
    """Overwrite only the snapshot partitions for `dates` and return the full table."""
    return replace_partitions(
        value_snapshots(cleaned_lines, dates), output_dir, "snapshot_date", dates
    )
