"""Streaming jobs that tag orders and lookups with segments and dead-letter untagged messages."""

from abc import abstractmethod
from collections.abc import Iterator
from contextlib import contextmanager, nullcontext

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, octet_length, when, zeroifnull
from pyspark.sql.streaming import StreamingQuery

from tillscope.defaults import TRIGGER_INTERVAL
from tillscope.functions.labels import coalesce_unclassified, segment_name
from tillscope.operators.joins import fits_broadcast, lookup_join
from tillscope.operators.lookups import to_lookup_responses, parse_requests
from tillscope.operators.orders import (
    decode_messages,
    decode_orders,
    has_valid_date,
    is_purchase,
)
from tillscope.schemas import ORDER_COLUMNS, ORDER_SCHEMA
from tillscope.sinks.catalog import read_current_table
from tillscope.streaming.job import OutputJob
from tillscope.support import folders
from tillscope.support.workspace import Workspace, cached


@contextmanager
def with_present_segments(
    batch: DataFrame, segments_table: str, how: str
) -> Iterator[DataFrame]:
    """Yield the micro-batch joined to the current version of the segment table.

    If the table is too large to broadcast, the batch is cached until the context exits, because
    the join then also scans it to detect skewed customer keys.
    """
    segments = read_current_table(batch.sparkSession, segments_table)[
        ["customer_id", "segment_id"]
    ]
    with nullcontext() if fits_broadcast(segments) else cached(batch):
        yield lookup_join(batch, segments, "customer_id", how)


class _SegmentTableJob(OutputJob):
    """Joins each micro-batch to the catalog table `segments`, so a model refit needs no restart."""

    _how = "left"

    def __init__(self, spark: SparkSession, folder: str, segments: str):
        super().__init__(spark, folder)
        self._segments_table = segments

    @abstractmethod
    def _finish(self, tagged_df: DataFrame) -> DataFrame:
        """Build the output from the prepared rows tagged with `segment_id`."""

    def merge(self, batch: DataFrame, batch_id: int) -> None:
        with with_present_segments(batch, self._segments_table, self._how) as tagged_df:
            self._rows.append(self._finish(tagged_df), batch_id)

    def watch(
        self, stream: DataFrame, interval: str = TRIGGER_INTERVAL
    ) -> StreamingQuery:
        """Print untruncated rows per micro-batch without affecting the output or its checkpoint."""

        def show_batch(batch: DataFrame, _: int) -> None:
            with with_present_segments(
                batch, self._segments_table, self._how
            ) as tagged_df:
                self._finish(tagged_df).show(truncate=False)

        writer = self._prepare(stream).writeStream.foreachBatch(show_batch)
        writer = writer.option(
            "checkpointLocation", Workspace(self.spark, "watch").folder
        )
        return writer.trigger(processingTime=interval).start()

    def skip_backlog(self, stream: DataFrame) -> None:
        """On the first start, checkpoint the log's latest offset as the starting position.

        Later calls are no-ops, so messages that arrive while the job is stopped are not lost.
        """
        started_marker = f"{self.folder}/_skipping_backlog"
        done_marker = f"{self.folder}/_skipped_backlog"
        if not folders.exists(self.spark, started_marker):
            if folders.exists(self.spark, f"{self.folder}/checkpoint"):
                return
            folders.create_marker(self.spark, started_marker)
        if not folders.exists(self.spark, done_marker):
            self.catch_up(stream.filter(lit(False)))
            folders.create_marker(self.spark, done_marker)


class OrderTaggingJob(_SegmentTableJob):
    """Appends every order from a segmented customer, uncleaned, with its `segment_id`."""

    schema = (
        f"message_id bigint, arrived_at timestamp_ntz, {ORDER_SCHEMA}, "
        "total_price double, segment_id bigint"
    )
    _how = "inner"
    _kept = "message_id", "arrived_at", *ORDER_COLUMNS, "total_price"

    def _prepare(self, stream: DataFrame) -> DataFrame:
        return decode_orders(stream).select(*self._kept)

    def _finish(self, tagged_df: DataFrame) -> DataFrame:
        return tagged_df.select(*self._kept, "segment_id")


class PurchaseTaggingJob(_SegmentTableJob):
    """Appends orders that pass the batch cleaning rules, including those from unknown customers."""

    schema = (
        "message_id bigint, customer_id bigint, invoice_no string, ordered_at timestamp_ntz, "
        "total_price double, segment_id bigint, description string"
    )
    _kept = "message_id", "customer_id", "invoice_no", "ordered_at", "total_price"

    def _prepare(self, stream: DataFrame) -> DataFrame:
        return (
            decode_orders(stream)
            .filter(is_purchase() & has_valid_date())
            .select(*self._kept)
        )

    def _finish(self, tagged_df: DataFrame) -> DataFrame:
        segment_id = coalesce_unclassified(col("segment_id"))
        description = segment_name(segment_id).alias("description")
        return tagged_df.select(
            *self._kept, segment_id.alias("segment_id"), description
        )


class DeadLetterJob(_SegmentTableJob):
    """Appends each message that `OrderTaggingJob` drops, with its raw payload and a `reason`.

    The output retains the message columns, so it can be replayed once the cause is fixed.
    """

    schema = (
        "message_id bigint, arrived_at timestamp_ntz, reason string, customer_id bigint, "
        "value_bytes bigint, message_key binary, message_value binary"
    )

    def _prepare(self, stream: DataFrame) -> DataFrame:
        return decode_messages(stream).select(
            *stream.columns, "is_object", "customer_id"
        )

    def _finish(self, tagged_df: DataFrame) -> DataFrame:
        value_bytes = zeroifnull(octet_length("message_value")).cast("bigint")
        reason = (
            when(value_bytes == 0, "empty")
            .when(~col("is_object"), "malformed")
            .when(col("customer_id").isNull(), "no_customer")
            .otherwise("unsegmented")
        )
        return tagged_df.filter(col("segment_id").isNull()).select(
            "message_id",
            "arrived_at",
            reason.alias("reason"),
            "customer_id",
            value_bytes.alias("value_bytes"),
            "message_key",
            "message_value",
        )


class SegmentLookupJob(_SegmentTableJob):
    """Consumes a stream of lookup requests and appends a response for each."""

    schema = (
        "request_id bigint, customer_id bigint, new_order_value double, segment_id bigint, "
        "segment_description string"
    )

    def _prepare(self, stream: DataFrame) -> DataFrame:
        return parse_requests(stream)

    def _finish(self, tagged_df: DataFrame) -> DataFrame:
        return to_lookup_responses(tagged_df)
