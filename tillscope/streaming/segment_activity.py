"""Streaming segment metrics: latest orders, revenue and distinct buyers."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    make_dt_interval,
    when,
    window,
)

from tillscope.functions.money import line_ticks, ticks_to_revenue
from tillscope.operators.ordered import top_n_with_rank
from tillscope.operators.orders import decode_orders, has_valid_date
from tillscope.operators.reports import SKETCH_BITS
from tillscope.operators.tagging import tag_customers, tag_events
from tillscope.sinks.catalog import read_current_table
from tillscope.sinks.tables import SnapshotTable
from tillscope.streaming.job import MergeJob
from tillscope.streaming.tagging import with_present_segments
from tillscope.support.workspace import cached


def _upsert_totals(
    table: SnapshotTable,
    batch_totals_df: DataFrame,
    batch_id: int,
    keys: Sequence[str],
    *agg_exprs: Column
) -> None:
    """Merge a micro-batch's totals into the stored totals."""
    combined_df = table.read(before=batch_id).unionByName(batch_totals_df)
    table.replace(combined_df.groupBy(*keys).agg(*agg_exprs), batch_id)


class LatestOrdersJob(MergeJob):
    """Maintains the dashboard feed of the latest orders from segmented customers, newest first."""

    def __init__(
        self, spark: SparkSession, folder: str, segments: str, length: int = 5
    ):
        super().__init__(spark, folder)
        self._segments_table = segments
        self._length = length
        self._feed = self._snapshot(
            "feed",
            "feed_position int, message_id bigint, arrived_at timestamp_ntz, customer_id bigint, "
            "total_price double, segment_id bigint",
        )

    def _prepare(self, stream: DataFrame) -> DataFrame:
        return decode_orders(stream)[
            ["message_id", "arrived_at", "customer_id", "total_price"]
        ]

    def merge(self, batch: DataFrame, batch_id: int) -> None:
        newest_first = [desc("arrived_at"), desc("message_id")]
        with with_present_segments(batch, self._segments_table, "inner") as tagged_df:
            candidates_df = (
                self._feed.read(before=batch_id)
                .drop("feed_position")
                .unionByName(tagged_df)
            )
            feed_df = top_n_with_rank(
                candidates_df, newest_first, self._length, "feed_position"
            )
            self._feed.replace(feed_df, batch_id)

    def result(self) -> DataFrame:
        return self._feed.read()


class SegmentRevenueJob(MergeJob):
    """Aggregates order count and revenue per segment and order hour.

    Late orders are counted and stored separately. Lateness is the difference between `arrived_at`
    and `ordered_at` and does not depend on a watermark, so a replay produces the same totals.
    """

    def __init__(
        self, spark: SparkSession, folder: str, segments: str, grace_minutes: int = 60
    ):
        super().__init__(spark, folder)
        self._segments_table = segments
        self._grace_minutes = grace_minutes
        self._late = self._output(
            "late_orders",
            "message_id bigint, arrived_at timestamp_ntz, ordered_at timestamp_ntz, "
            "customer_id bigint, total_price double, segment_id bigint",
        )
        self._totals = self._snapshot(
            "totals",
            "hour_start timestamp_ntz, segment_id bigint, order_count bigint, ticks double, "
            "late_orders bigint",
        )

    def _prepare(self, stream: DataFrame) -> DataFrame:
        columns = [
            "message_id",
            "arrived_at",
            "ordered_at",
            "customer_id",
            "total_price",
        ]
        return (
            decode_orders(stream)
            .filter(has_valid_date())
            .select(*columns, line_ticks().alias("ticks"))
        )

    def merge(self, batch: DataFrame, batch_id: int) -> None:
        grace_period = make_dt_interval(mins=lit(self._grace_minutes))
        is_late = col("arrived_at") - col("ordered_at") > grace_period
        with cached(batch):
            tagged_df = tag_events(
                batch, read_current_table(batch.sparkSession, self._segments_table)
            )
            self._late.append(tagged_df.filter(is_late).drop("ticks"), batch_id)
            hour_start = window("ordered_at", "1 hour")["start"].alias("hour_start")
            batch_totals_df = tagged_df.groupBy(hour_start, "segment_id").agg(
                count_if(~is_late).alias("order_count"),
                F.sum(when(~is_late, col("ticks"))).alias("ticks"),
                count_if(is_late).alias("late_orders"),
            )
            sum_exprs = (
                F.sum(name).alias(name)
                for name in ("order_count", "ticks", "late_orders")
            )
            _upsert_totals(
                self._totals,
                batch_totals_df,
                batch_id,
                ["hour_start", "segment_id"],
                *sum_exprs
            )

    def late_orders(self) -> DataFrame:
        return self._late.read()

    def result(self) -> DataFrame:
        revenue = ticks_to_revenue(col("ticks")).alias("revenue")
        return self._totals.read().select(
            "hour_start", "segment_id", "order_count", revenue, "late_orders"
        )


class SegmentBuyersJob(MergeJob):
    """Counts orders and estimates distinct buyers (HyperLogLog) per arrival date and segment."""

    def __init__(self, spark: SparkSession, folder: str, segments: str):
        super().__init__(spark, folder)
        self._segments_table = segments
        self._totals = self._snapshot(
            "totals",
            "arrival_date date, segment_id bigint, order_count bigint, buyers binary",
        )

    def _prepare(self, stream: DataFrame) -> DataFrame:
        arrival_date = col("arrived_at").cast("date").alias("arrival_date")
        return decode_orders(stream).select(arrival_date, "customer_id")

    def merge(self, batch: DataFrame, batch_id: int) -> None:
        keys = ["arrival_date", "segment_id"]
        order_count = F.sum("order_count").alias("order_count")
        buyers_df = batch.groupBy("arrival_date", "customer_id").agg(
            count("*").alias("order_count")
        )
        batch_totals_df = (
            tag_customers(
                buyers_df, read_current_table(batch.sparkSession, self._segments_table)
            )
            .groupBy(*keys)
            .agg(
                order_count, hll_sketch_agg("customer_id", SKETCH_BITS).alias("buyers")
            )
        )
        merged_sketch = hll_union_agg("buyers").alias("buyers")
        _upsert_totals(
            self._totals, batch_totals_df, batch_id, keys, order_count, merged_sketch
        )

    def result(self) -> DataFrame:
        estimate = hll_sketch_estimate("buyers")
        return self._totals.read().withColumn("approx_buyers", estimate).drop("buyers")
