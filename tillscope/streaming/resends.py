"""Deduplication of order messages that the producer sends more than once."""

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, sha2, unhex

from tillscope.functions.dates import ntz_to_instant
from tillscope.operators.orders import decode_orders
from tillscope.schemas import ORDER_COLUMNS, ORDER_SCHEMA
from tillscope.streaming.job import AppendJob, large_state_settings


class MessageDeduplicationJob(AppendJob):
    """Appends one order per distinct message value.

    The state holds a SHA-256 digest of each value, in RocksDB unless the session configures another
    provider. By default state never expires, so duplicates are dropped however late they arrive. If
    the producer stops retrying after a known time, such as "3 days", pass it as `remember_for` to
    bound the state with a watermark.
    """

    schema = f"{ORDER_SCHEMA}, total_price double"

    def __init__(
        self, spark: SparkSession, folder: str, remember_for: str | None = None
    ):
        super().__init__(spark, folder)
        self._remember_for = remember_for

    def transform(self, stream_df: DataFrame) -> DataFrame:
        digest = unhex(sha2("message_value", 256))
        orders = decode_orders(
            _deduplicate_within_arrow_batches(stream_df).withColumn("digest", digest)
        )
        if self._remember_for:
            watermarked_df = orders.withColumn(
                "arrival", ntz_to_instant(col("arrived_at"))
            )
            watermarked_df = watermarked_df.withWatermark("arrival", self._remember_for)
            deduplicated_df = watermarked_df.dropDuplicatesWithinWatermark(["digest"])
        else:
            deduplicated_df = orders.dropDuplicates(["digest"])
        return deduplicated_df.select(*ORDER_COLUMNS, "total_price")

    def _settings(self) -> dict[str, str]:
        return large_state_settings(self.spark)


def _deduplicate_within_arrow_batches(messages: DataFrame) -> DataFrame:
    """Deduplicate messages by value within each Arrow batch, before the shuffle.

    A producer stuck in a loop can flood the log with one value. Streaming deduplication has no
    map-side step of its own, and would shuffle all those duplicates to a single task.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch["message_value"]
            yield batch.take(pc.index_in(values.unique(), value_set=values))

    values_df = messages.select("arrived_at", "message_value")
    return values_df.mapInArrow(deduplicate_batches, values_df.schema)
