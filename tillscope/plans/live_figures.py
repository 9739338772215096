"""Streaming metrics, alerts and models, updated incrementally from the order log."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillscope.plans import inputs
from tillscope.sources.replay import OrderedReplay, compute_slice_boundaries
from tillscope.streaming.alerts import ChurnReturnAlerts, SegmentMoves
from tillscope.streaming.conversions import LookupConversions, lookups_and_purchases
from tillscope.streaming.learning import DailyKMeansJob, OnlineKMeansJob
from tillscope.streaming.ledger import LiveCustomerValuesJob
from tillscope.streaming.segment_activity import (
    LatestOrdersJob,
    SegmentBuyersJob,
    SegmentRevenueJob,
)
from tillscope.streaming.sessions import OrderSessionizationJob
from tillscope.streaming.traffic import (
    HourlyOrdersJob,
    IngestDelayJob,
    LastHourEventsJob,
)
from tillscope.support.workspace import Workspace


def latest_orders_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the dashboard's live feed of the five latest orders from segmented customers.

    `feed_position` 1 is the most recent arrival. Every micro-batch overwrites the stored feed.
    """
    workspace = Workspace(spark, "feed")
    segments_table = inputs.register_segments_table(spark, data_dir, workspace)
    job = LatestOrdersJob(spark, workspace.folder, segments_table)
    job.serve_as(workspace.table("feed"))
    return job.catch_up(inputs.read_message_stream(spark, data_dir)).result()


def stream_hourly_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a table of live order counts per event-time hour.

    A late-arriving order updates the hour in which it was placed, with no limit on lateness.
    """
    workspace = Workspace(spark, "hourly_orders")
    job = HourlyOrdersJob(spark, workspace.folder)
    job.serve_as(workspace.table("hourly_orders"))
    return job.catch_up(inputs.read_message_stream(spark, data_dir)).result()


def stream_last_hour_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orders for the dashboard over a one-hour window that slides every five minutes.

    Windows are based on arrival time. Returns one row per `window_end`, omitting empty windows.
    """
    job = LastHourEventsJob(spark, Workspace(spark, "last_hour").folder)
    return job.catch_up(inputs.read_message_stream(spark, data_dir)).result()


def stream_ingest_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute order ingestion latency in milliseconds per arrival hour.

    Rising tail latency is the first sign of ingestion problems. The median and the 95th and 99th
    percentiles are approximate; count and maximum are exact.
    """
    job = IngestDelayJob(spark, Workspace(spark, "ingest_delay").folder)
    return job.catch_up(inputs.read_message_stream(spark, data_dir)).result()


def stream_segment_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a table of live order counts and revenue per segment and event-time hour.

    Orders that arrive over an hour after they were placed are excluded from revenue. They are
    counted in `late_orders` and appended to a side table.
    """
    workspace = Workspace(spark, "segment_revenue")
    segments_table = inputs.register_segments_table(spark, data_dir, workspace)
    job = SegmentRevenueJob(spark, workspace.folder, segments_table)
    job.serve_as(workspace.table("hourly_revenue"))
    return job.catch_up(inputs.read_message_stream(spark, data_dir)).result()


def stream_approx_segment_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute order counts and approximate distinct buyer counts per arrival date and segment.

    Buyers are tracked in one compact sketch per day and segment, with a standard error below 1%.
    """
    workspace = Workspace(spark, "segment_buyers")
    segments_table = inputs.register_segments_table(spark, data_dir, workspace)
    job = SegmentBuyersJob(spark, workspace.folder, segments_table)
    return job.catch_up(inputs.read_message_stream(spark, data_dir)).result()


def stream_order_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each customer's live orders and attach the customer's segment.

    An inactivity gap of over 30 minutes ends a session. A late-arriving order is assigned by event
    time and may merge two sessions.
    """
    workspace = Workspace(spark, "sessions")
    segments_table = inputs.register_segments_table(spark, data_dir, workspace)
    job = OrderSessionizationJob(spark, workspace.folder, segments_table)
    return job.catch_up(inputs.read_message_stream(spark, data_dir)).result()


def stream_live_rfm(
    spark: SparkSession, data_dir: str, as_of: date = date(2011, 12, 17)
) -> DataFrame:
    """Compute each customer's RFM values from historical and live purchases combined.

    This merges the batch and speed layers: the table is seeded from the cleaned invoice lines, and
    each live purchase counts as one additional line. `live_orders` counts those purchases.
    """
    history = inputs.history(spark, data_dir)
    job = LiveCustomerValuesJob(
        spark, Workspace(spark, "live_values").folder, history, as_of
    )
    return job.catch_up(inputs.read_message_stream(spark, data_dir)).result()


def stream_segment_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit a row for each live purchase that changes its customer's segment.

    Customers are rescored against the stored centroids after every purchase, in arrival order. Each
    row has both segments and the updated RFM values; `from_segment` is -1 for a new customer.
    """
    history = inputs.history(spark, data_dir)
    centroids = inputs.centres(spark, data_dir)
    job = SegmentMoves(
        spark, Workspace(spark, "segment_moves").folder, history, centroids
    )
    return inputs.replay_in_order(job, data_dir)


def stream_churn_return_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit one alert per Churn Risk customer who buys again, so that marketing can follow up.

    The alert includes the first purchase to arrive and the `days_away` since the last invoice.
    Subsequent purchases and restarts do not produce duplicate alerts.
    """
    workspace = Workspace(spark, "churn_returns")
    segments_table = inputs.register_segments_table(spark, data_dir, workspace)
    job = ChurnReturnAlerts(
        spark, workspace.folder, segments_table, inputs.history(spark, data_dir)
    )
    return inputs.replay_in_order(job, data_dir)


def stream_lookup_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each lookup to the customer's first purchase in the following 30 minutes, if any.

    This correlates two streams to measure lookup-to-sale conversion. One purchase may match
    several lookups.
    """
    workspace = Workspace(spark, "conversions")
    boundaries = compute_slice_boundaries(
        spark, data_dir, "order_messages", "arrived_at", min_slices=2
    )
    request_replay = OrderedReplay(
        inputs.requests(spark, data_dir),
        "requested_at",
        boundaries,
        workspace.path("requests"),
    )
    message_replay = OrderedReplay(
        inputs.read_messages(spark, data_dir),
        "arrived_at",
        boundaries,
        workspace.path("messages"),
    )
    job = LookupConversions(spark, workspace.folder)
    events = lookups_and_purchases(request_replay.stream(), message_replay.stream())
    for slice_index in message_replay.slices:
        request_replay.deliver(slice_index)
        message_replay.deliver(slice_index)
        job.catch_up(events)
    return job.result()


def stream_centre_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the segment centroids daily from the order stream between full refits.

    For each day with messages, all customers are assigned by their end-of-day RFM values, and each
    centroid is recomputed as the mean of its cluster. Returns one row per day and segment.
    """
    history = inputs.history(spark, data_dir)
    centroids = inputs.centres(spark, data_dir)
    job = DailyKMeansJob(
        spark, Workspace(spark, "daily_centres").folder, history, centroids
    )
    return inputs.replay_in_order(job, data_dir)


def stream_online_kmeans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tag each live order using online k-means with decay, updating centroids every five seconds.

    Each row has the customer's running totals as of that order and, in `learned_until`, the training
    cutoff of the model that tagged it. Later arrivals never change an emitted row.
    """
    history = inputs.history(spark, data_dir)
    centroids = inputs.centres(spark, data_dir)
    job = OnlineKMeansJob(
        spark, Workspace(spark, "online_centres").folder, history, centroids
    )
    return inputs.replay_in_order(job, data_dir)
