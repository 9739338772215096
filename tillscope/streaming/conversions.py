"""Tracks conversions: dashboard lookups followed by a purchase from the looked-up customer."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, isnotnull, lit, struct, when

from tillscope.functions.dates import local_time
from tillscope.operators.lookups import parse_requests
from tillscope.operators.ordered import SortedBlocks, running_min
from tillscope.operators.orders import decode_orders, is_purchase
from tillscope.streaming.job import OutputJob
from tillscope.support.frames import collect_distinct_values
from tillscope.support.workspace import Scratch


def lookups_and_purchases(requests: DataFrame, messages: DataFrame) -> DataFrame:
    """Union lookups and purchases into one stream with `customer_id` and the event time `at`."""
    lookups = parse_requests(requests).filter(col("customer_id").isNotNull())
    purchases = decode_orders(messages).filter(is_purchase())
    return lookups.selectExpr(
        "customer_id", "requested_at AS at", "request_id"
    ).unionByName(
        purchases.selectExpr(
            "customer_id", "arrived_at AS at", "message_id", "total_price"
        ),
        allowMissingColumns=True,
    )


class LookupConversions(OutputJob):
    """Matches each lookup in `lookups_and_purchases` to the first purchase within `max_delay`.

    Each stream must be in event-time order, but either may run ahead or stall. A lookup's result is
    emitted immediately, and again if a later micro-batch contains a match. Events are stored once,
    and each micro-batch reads only the time range of the other stream that its events can match.

    A stream-stream join would produce every lookup-order pair in a busy window; scanning each
    customer's events in reverse time order finds just the first matching order.
    """

    schema = (
        "request_id bigint, customer_id bigint, "
        "found struct<arrived_at timestamp_ntz, message_id bigint, total_price double>"
    )
    _result_sql = """
        SELECT request_id, customer_id, found IS NOT NULL AS converted,
               found.message_id, found.arrived_at, found.total_price
        FROM (SELECT request_id, customer_id, min(found) AS found FROM {rows} GROUP BY ALL)"""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        max_delay: timedelta = timedelta(minutes=30),
    ):
        super().__init__(spark, folder)
        self._wait = max_delay
        self._events = self._output(
            "events",
            "customer_id bigint, at timestamp_ntz, request_id bigint, message_id bigint, "
            "total_price double, is_lookup boolean",
        )
        # The event-time range, per stream, of each micro-batch that can still be matched.
        self._spans = self._snapshot(
            "spans",
            "is_lookup boolean, first timestamp_ntz, last timestamp_ntz, stored_in bigint",
        )

    def merge(self, batch: DataFrame, step: int) -> None:
        self._events.append(
            batch.withColumn("is_lookup", isnotnull("request_id")), step
        )
        new_events = self._events.added_in(step)
        new_spans = new_events.groupBy("is_lookup").agg(
            F.min("at"), F.max("at"), lit(step)
        )
        events = new_events.withColumn("is_new", lit(True))
        for is_lookup, start, end, _ in new_spans.collect():
            match_range = (
                (start, end + self._wait) if is_lookup else (start - self._wait, end)
            )
            candidates = self.stored_events(not is_lookup, *match_range, before=step)
            events = events.union(candidates.withColumn("is_new", lit(False)))
        with Scratch() as scratch:
            self._rows.append(self._answered(events, scratch), step)
        self._spans.replace(
            self._still_open(self._spans.read(before=step).union(new_spans)), step
        )

    def stored_events(
        self, is_lookup: bool, start: datetime, end: datetime, before: int | None = None
    ) -> DataFrame:
        """Read unexpired lookups or purchases in a time range, skipping files outside it."""
        start = local_time(start)
        end = local_time(end)
        matches_type = col("is_lookup") == is_lookup
        overlaps = matches_type & (col("first") <= end) & (col("last") >= start)
        spans = self._spans.read(before).filter(overlaps)
        steps = collect_distinct_values(
            spans, "stored_in", "micro-batches to match at once"
        )
        return self._events.added_in(*steps).filter(
            matches_type & col("at").between(start, end)
        )

    def _answered(self, events: DataFrame, scratch: Scratch) -> DataFrame:
        # Nulls sort first, so a lookup also matches purchases with the same timestamp.
        sort_order = [desc("at"), "request_id", "message_id"]
        purchase = struct(
            col("at").alias("arrived_at"), "message_id", "total_price", "is_new"
        )
        is_within_window = col("next.arrived_at") - col("at") <= lit(self._wait)
        return (
            SortedBlocks(events, ["customer_id"], sort_order, scratch)
            .scan(next=running_min(when(~col("is_lookup"), purchase)))
            .withColumn("found", when(is_within_window, col("next")))
            .filter("is_lookup AND (is_new OR found.is_new)")
            .select(
                "request_id",
                "customer_id",
                col("found").dropFields("is_new").alias("found"),
            )
        )

    def _still_open(self, spans: DataFrame) -> DataFrame:
        """Drop spans behind the watermark, which can no longer match a new lookup or purchase."""
        max_event_times = dict(spans.groupBy("is_lookup").agg(F.max("last")).collect())
        if len(max_event_times) < 2:
            return spans
        watermark = min(max_event_times[True], max_event_times[False] - self._wait)
        return spans.filter(col("last") >= local_time(watermark))
