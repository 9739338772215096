"""Replays archived logs as streams, to backfill a streaming job or test it on historical data."""

import math
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, percentile_approx

from tillscope.functions.dates import bucket_index, local_time
from tillscope.schemas import TABLE_SCHEMAS
from tillscope.sources.dataset import read_table, table_path
from tillscope.support import folders

_BYTES_PER_SHUFFLE_PARTITION = 64 * 1024 * 1024


def micro_batch_bytes(spark: SparkSession) -> int:
    """Return the target on-disk input size per micro-batch, scaled by shuffle partition count."""
    return _BYTES_PER_SHUFFLE_PARTITION * int(
        spark.conf.get("spark.sql.shuffle.partitions")
    )


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Stream a table in place, in size-limited micro-batches with no ordering guarantee."""
    reader = spark.readStream.schema(TABLE_SCHEMAS[name])
    reader = reader.option("maxBytesPerTrigger", micro_batch_bytes(spark))
    # The file source requires a folder or a glob; the braces make single-file tables work too.
    return reader.parquet(table_path(data_dir, "{" + name + "}"))


def compute_slice_boundaries(
    spark: SparkSession, data_dir: str, name: str, time_col: str, min_slices: int
) -> list[datetime]:
    """Return timestamps that split a table into roughly equal slices of up to one micro-batch."""
    size_bytes = folders.get_size_in_bytes(spark, table_path(data_dir, name))
    num_slices = max(min_slices, math.ceil(size_bytes / micro_batch_bytes(spark)))
    if num_slices == 1:
        return []
    probabilities = [index / num_slices for index in range(1, num_slices)]
    quantiles = percentile_approx(time_col, probabilities, accuracy=20 * num_slices)
    return sorted(
        set(read_table(spark, data_dir, name).agg(quantiles).first()[0] or [])
    )


class OrderedReplay:
    """Replays a log as a stream, one slice at a time in chronological order.

    Slice 0 holds the rows before the first boundary, and each boundary starts a new slice. Rows
    with equal timestamps share a slice. A slice has many files, so it is read in parallel.
    """

    def __init__(
        self, log: DataFrame, time_col: str, boundaries: Sequence[datetime], folder: str
    ):
        self._spark = log.sparkSession
        self._schema = log.schema
        self._waiting = f"{folder}/waiting"
        self._arrived = f"{folder}/arrived"
        self.slices = range(len(boundaries) + 1)
        slice_index = bucket_index(
            col(time_col), [local_time(boundary) for boundary in boundaries]
        )
        log.withColumn("slice", slice_index).write.partitionBy("slice").parquet(
            self._waiting
        )
        folders.create_folder(self._spark, self._arrived)

    def stream(self) -> DataFrame:
        reader = self._spark.readStream.schema(self._schema)
        return reader.option("recursiveFileLookup", "true").parquet(self._arrived)

    def deliver(self, slice_index: int) -> None:
        """Move a slice into the stream's input folder."""
        partition = f"slice={slice_index}"
        if folders.exists(self._spark, f"{self._waiting}/{partition}"):
            folders.move(
                self._spark,
                f"{self._waiting}/{partition}",
                f"{self._arrived}/{partition}",
            )
