"""Streaming metrics for order volume and ingestion delay."""

from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, percentile_approx, window

from tillscope.functions.dates import ntz_to_instant, instant_to_ntz, millis_between
from tillscope.operators.orders import decode_orders, has_valid_date
from tillscope.streaming.job import AggregateJob

_DELAY_PERCENTILES = (50, 95, 99)


class HourlyOrdersJob(AggregateJob):
    """Counts orders per hour of event time. Late orders update the hour they were placed in.

    There is no watermark: arbitrarily late orders must be counted, and a future-dated order must
    not close earlier windows. The state holds one count per hour.
    """

    key = "hour_start"
    schema = "hour_start timestamp_ntz, order_count bigint"

    def aggregate(self, messages_df: DataFrame) -> DataFrame:
        hourly_counts_df = (
            decode_orders(messages_df).groupBy(window("ordered_at", "1 hour")).count()
        )
        return hourly_counts_df.selectExpr(
            "window.start AS hour_start", "count AS order_count"
        )


class _ArrivalWindowJob(AggregateJob):
    """Base class for aggregations over arrival-time windows.

    By default the log can be read in any order, and the state keeps one row per window. If the log
    is out of order by at most a known `lateness`, such as "1 hour", a watermark evicts the state of
    older windows; their stored totals are retained.
    """

    def __init__(self, spark: SparkSession, folder: str, lateness: str | None = None):
        super().__init__(spark, folder)
        self._lateness = lateness

    def _windows(self, orders_df: DataFrame, window_duration: str) -> GroupedData:
        arrivals_df = orders_df.withColumn("arrival", ntz_to_instant(col("arrived_at")))
        if self._lateness:
            arrivals_df = arrivals_df.withWatermark("arrival", self._lateness)
        return arrivals_df.groupBy(window("arrival", window_duration))


class LastHourEventsJob(_ArrivalWindowJob):
    """Counts order arrivals in a one-hour window that slides every five minutes.

    The stream counts each order once, in a five-minute tumbling window. The sliding windows are
    summed from those counts, which avoids copying every order into twelve overlapping windows.
    """

    key = "slot_start"
    schema = "slot_start timestamp_ntz, order_count bigint"

    def aggregate(self, messages_df: DataFrame) -> DataFrame:
        tumbling_windows = self._windows(decode_orders(messages_df), "5 minutes")
        counts_df = tumbling_windows.agg(count("*").alias("order_count"))
        return counts_df.select(
            instant_to_ntz(col("window.start")).alias("slot_start"), "order_count"
        )

    def result(self) -> DataFrame:
        sliding_windows = (
            super().result().groupBy(window("slot_start", "1 hour", "5 minutes"))
        )
        counts_df = sliding_windows.agg(F.sum("order_count").alias("event_count"))
        return counts_df.selectExpr("window.end AS window_end", "event_count")


class IngestDelayJob(_ArrivalWindowJob):
    """Computes order-to-arrival delay percentiles per arrival hour, within 0.05% rank error."""

    key = "hour_start"
    schema = ", ".join(
        [
            "hour_start timestamp_ntz, order_count bigint",
            *(f"p{percent}_delay_ms bigint" for percent in _DELAY_PERCENTILES),
            "max_delay_ms bigint",
        ]
    )

    def aggregate(self, messages_df: DataFrame) -> DataFrame:
        delay_ms = millis_between(col("ordered_at"), col("arrived_at"))
        orders_df = (
            decode_orders(messages_df)
            .filter(has_valid_date())
            .withColumn("delay", delay_ms)
        )
        probabilities = [percent / 100 for percent in _DELAY_PERCENTILES]
        hourly_stats_df = self._windows(orders_df, "1 hour").agg(
            count("*").alias("order_count"),
            percentile_approx("delay", probabilities, accuracy=2_000).alias(
                "percentiles"
            ),
            F.max("delay").alias("max_delay_ms"),
        )
        percentile_cols = (
            col("percentiles")[index].alias(f"p{percent}_delay_ms")
            for index, percent in enumerate(_DELAY_PERCENTILES)
        )
        hour_start = instant_to_ntz(col("window.start")).alias("hour_start")
        return hourly_stats_df.select(
            hour_start, "order_count", *percentile_cols, "max_delay_ms"
        )
