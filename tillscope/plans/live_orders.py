"""Order log queries: publish, decode and enrich orders with customer segments."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillscope.operators.orders import decode_trusted_messages, encode_orders
from tillscope.operators.releases import iter_releases, get_latest_release
from tillscope.plans import inputs
from tillscope.schemas import ORDER_COLUMNS
from tillscope.sinks.catalog import replace_table
from tillscope.sinks.releases import ReleaseStore
from tillscope.sources.messages import FolderLog
from tillscope.sources.replay import OrderedReplay
from tillscope.streaming.release_tagging import ReleaseTaggingJob
from tillscope.streaming.resends import MessageDeduplicationJob
from tillscope.streaming.tagging import (
    DeadLetterJob,
    OrderTaggingJob,
    PurchaseTaggingJob,
)
from tillscope.support.workspace import Workspace


def publish_order_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each cleaned invoice line as a keyed JSON message and read the messages back.

    This generates input for the streaming jobs. Messages are keyed by customer, with prices rounded
    to cents and dates in ISO format. The order columns are parsed back from the JSON payload.
    """
    order_log = FolderLog(Workspace(spark, "publish").path("log"))
    order_log.publish(encode_orders(inputs.history(spark, data_dir)))
    string_cols = (
        col(name).cast("string") for name in ("message_key", "message_value")
    )
    return decode_trusted_messages(order_log.read(spark)).select(
        *string_cols, *ORDER_COLUMNS
    )


def decode_order_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the order log into typed orders using the decoder shared by all streaming jobs.

    A valid order is a well-formed JSON object with an integer `CustomerID`; other messages are
    silently dropped. Fields of the wrong type become null. Unusual amounts, late arrivals and
    duplicate messages are all retained.
    """
    return inputs.orders(spark, data_dir)


def stream_enrichment_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the end-to-end streaming job that enriches each order with its customer's segment.

    Orders are appended as received, without the batch cleaning rules. Orders from unsegmented
    customers are dropped; `stream_dead_letters` captures them and
    `stream_enrich_keep_unclassified` tags them.
    """
    workspace = Workspace(spark, "tagging")
    segments_table = inputs.register_segments_table(spark, data_dir, workspace)
    job = OrderTaggingJob(spark, workspace.folder, segments_table)
    return (
        job.catch_up(inputs.read_message_stream(spark, data_dir))
        .result()
        .drop("arrived_at")
    )


def stream_enrich_keep_unclassified(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich live orders using the same rules as the batch and serving layers.

    As in the batch job, only orders with a date and a positive quantity and price are kept. As in a
    lookup, customers without a segment are labelled Unclassified instead of being dropped.
    """
    workspace = Workspace(spark, "purchase_tagging")
    segments_table = inputs.register_segments_table(spark, data_dir, workspace)
    job = PurchaseTaggingJob(spark, workspace.folder, segments_table)
    job.serve_as(workspace.table("tagged_orders"))
    return job.catch_up(inputs.read_message_stream(spark, data_dir)).result()


def _dead_letters(spark: SparkSession, data_dir: str) -> DeadLetterJob:
    workspace = Workspace(spark, "dead_letters")
    segments_table = inputs.register_segments_table(spark, data_dir, workspace)
    job = DeadLetterJob(spark, workspace.folder, segments_table)
    return job.catch_up(inputs.read_message_stream(spark, data_dir))


def stream_dead_letters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Capture every message the tagging job drops, to prevent silent data loss.

    The `reason` is `empty`, `malformed`, `no_customer` or `unsegmented`. The dead-letter queue also
    stores each message's original bytes for `dead_letter_replay`.
    """
    return _dead_letters(spark, data_dir).result().drop("message_key", "message_value")


def dead_letter_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay dead letters against the latest release and return the recovered orders.

    The standard tagging job reads the dead-letter queue as an order log, which recovers orders from
    customers who have since been assigned a segment.
    """
    dead_letter_log = FolderLog(_dead_letters(spark, data_dir).output)
    workspace = Workspace(spark, "replay")
    segments_table = workspace.table("segments")
    replace_table(get_latest_release(inputs.releases(spark, data_dir)), segments_table)
    job = OrderTaggingJob(spark, workspace.folder, segments_table)
    return job.catch_up(dead_letter_log.stream(spark)).result()


def stream_drop_resent_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate resent messages so that each live order appears once.

    Only byte-identical messages are duplicates, so distinct lines of an invoice are all retained.
    Duplicates are detected however late they arrive, including after a restart.
    """
    job = MessageDeduplicationJob(spark, Workspace(spark, "resends").folder)
    return job.catch_up(inputs.read_message_stream(spark, data_dir)).result()


def stream_start_at_latest(
    spark: SparkSession,
    data_dir: str,
    first_start: datetime = datetime(2011, 12, 12),
    stop: datetime = datetime(2011, 12, 14),
) -> DataFrame:
    """Run a tagging job that starts at the latest offset and is restarted once.

    Messages that arrived before `first_start` are skipped. Those that arrive after `stop` are
    processed on restart, when the job resumes from its saved offset rather than the latest one.
    """
    workspace = Workspace(spark, "late_start")
    messages = inputs.read_messages(spark, data_dir)
    replay = OrderedReplay(
        messages, "arrived_at", [first_start, stop], workspace.path("log")
    )
    segments_table = inputs.register_segments_table(spark, data_dir, workspace)
    job = OrderTaggingJob(spark, workspace.folder, segments_table)
    backlog, before_stop, after_stop = replay.slices
    replay.deliver(backlog)
    job.skip_backlog(replay.stream())
    for slice_index in (before_stop, after_stop):
        replay.deliver(slice_index)
        job.catch_up(replay.stream())
    return job.result().select(
        "message_id", "arrived_at", "customer_id", "total_price", "segment_id"
    )


def stream_segment_table_swap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tag orders in one running stream while each release replaces the served segment table.

    Each order is joined to the release in effect at its arrival time, and is dropped if its
    customer is missing from that release. Later releases never change earlier rows.
    """
    workspace = Workspace(spark, "release_tagging")
    releases = list(iter_releases(inputs.releases(spark, data_dir)))
    release_times = [released_at for _, released_at in releases]
    messages = inputs.read_messages(spark, data_dir)
    replay = OrderedReplay(messages, "arrived_at", release_times, workspace.path("log"))
    store = ReleaseStore(spark, workspace.path("releases"), workspace.table("segments"))
    job = ReleaseTaggingJob(spark, workspace.folder, store)
    replay.deliver(0)
    query = job.start(replay.stream(), interval="0 seconds")
    try:
        for slice_index, (segments, released_at) in enumerate(releases, start=1):
            store.publish(segments, released_at)
            replay.deliver(slice_index)
        query.processAllAvailable()
    finally:
        query.stop()
    return job.result()
