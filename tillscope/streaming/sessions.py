"""Sessionization of each customer's orders by inactivity gap."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, window

from tillscope.functions.money import TICKS_PER_UNIT, line_ticks
from tillscope.operators.orders import decode_orders, has_valid_date
from tillscope.operators.tagging import tag_customers
from tillscope.sinks.catalog import read_current_table
from tillscope.streaming.job import OutputJob

_SESSION_MERGE_AGGREGATES_SQL = """min(session_start) AS session_start, max(session_end) AS session_end,
    sum(order_count) AS order_count, sum(ticks) AS ticks,
    max_by(segment_id, session_end) AS segment_id"""


class OrderSessionizationJob(OutputJob):
    """Keeps all sessions up to date. An arbitrarily late order can extend or merge sessions.

    Spark's `session_window` would have to drop late orders or emit all sessions on every trigger.
    Instead, each micro-batch pre-aggregates its orders into slots and appends them without reading
    earlier output. A slot is a tumbling window as long as the inactivity gap, so it never spans two
    sessions. The result query merges adjacent slots into sessions. With the default gap, even a
    high-volume reseller has at most two slots per hour. A session takes its last order's segment.
    """

    schema = (
        "customer_id bigint, slot timestamp_ntz, session_start timestamp_ntz, "
        "session_end timestamp_ntz, order_count bigint, ticks double, segment_id bigint"
    )

    def __init__(
        self, spark: SparkSession, folder: str, segments: str, gap_minutes: int = 30
    ):
        super().__init__(spark, folder)
        self._segments_table = segments
        self._pause = f"{gap_minutes:d} minutes"
        self._result_sql = f"""
            WITH slots AS (SELECT customer_id, {_SESSION_MERGE_AGGREGATES_SQL} FROM {{rows}} GROUP BY customer_id, slot),
            pauses AS (
                SELECT *, session_start - lag(session_end) OVER (
                    PARTITION BY customer_id ORDER BY session_start) AS pause
                FROM slots
            ),
            numbered AS (
                SELECT *, count_if(pause > INTERVAL {self._pause}) OVER (
                    PARTITION BY customer_id ORDER BY session_start) AS number
                FROM pauses
            ),
            sessions AS (SELECT customer_id, {_SESSION_MERGE_AGGREGATES_SQL} FROM numbered GROUP BY customer_id, number)
            SELECT customer_id, session_start, session_end, order_count,
                   round(coalesce(ticks, 0) / {TICKS_PER_UNIT}, 4) AS revenue, segment_id
            FROM sessions"""

    def _prepare(self, stream: DataFrame) -> DataFrame:
        orders_df = decode_orders(stream).filter(has_valid_date())
        return orders_df.select(
            "customer_id", "ordered_at", line_ticks().alias("ticks")
        )

    def merge(self, batch: DataFrame, batch_id: int) -> None:
        slot_start = window("ordered_at", self._pause)["start"].alias("slot")
        slot_totals_df = batch.groupBy("customer_id", slot_start).agg(
            F.min("ordered_at").alias("session_start"),
            F.max("ordered_at").alias("session_end"),
            count("*").alias("order_count"),
            F.sum("ticks").alias("ticks"),
        )
        segments_df = read_current_table(batch.sparkSession, self._segments_table)
        self._rows.append(tag_customers(slot_totals_df, segments_df), batch_id)
