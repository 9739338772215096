"""Shared inputs for the named queries."""

from pyspark.sql import DataFrame, SparkSession

from tillscope.operators.centres import Centres
from tillscope.operators.cleaning import clean_lines
from tillscope.operators.lookups import parse_requests
from tillscope.operators.orders import decode_orders
from tillscope.operators.rfm import customer_values
from tillscope.sinks.catalog import publish_table
from tillscope.sources.dataset import read_table, table_path
from tillscope.sources.invoice_archive import archived_lines
from tillscope.sources.replay import (
    OrderedReplay,
    compute_slice_boundaries,
    stream_table,
)
from tillscope.streaming.job import StreamJob
from tillscope.support.workspace import Workspace, materialize


def read_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "retail_lines")


def history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned invoice lines."""
    return clean_lines(read_lines(spark, data_dir))


def values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute recency, frequency and monetary value (RFM) per customer."""
    return customer_values(history(spark, data_dir))


def materialise_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialise the RFM values to avoid recomputing them in queries that reuse them."""
    return materialize(values(spark, data_dir))


def read_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "retail_csv_lines")


def read_file_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the source CSV files as typed invoice lines, directly from the archive."""
    return archived_lines(read_archive(spark, data_dir))


def read_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "customer_segments")


def register_segments_table(
    spark: SparkSession, data_dir: str, workspace: Workspace
) -> str:
    """Register the current segments as an external catalog table and return its name."""
    table_name = workspace.table("segments")
    location = table_path(data_dir, "customer_segments")
    publish_table(spark, table_name, location, read_segments(spark, data_dir).schema)
    return table_name


def releases(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "segment_releases")


def centres(spark: SparkSession, data_dir: str) -> Centres:
    return Centres.from_table(read_table(spark, data_dir, "segment_centres"))


def read_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "campaign_contacts")


def requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "lookup_requests")


def read_lookups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the lookup requests and parse their parameters."""
    return parse_requests(requests(spark, data_dir))


def read_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "order_messages")


def orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the decoded live orders."""
    return decode_orders(read_messages(spark, data_dir))


def read_message_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_table(spark, data_dir, "order_messages")


def replay_in_order(job: StreamJob, data_dir: str, min_slices: int = 2) -> DataFrame:
    """Replay the order log by arrival time, resuming the streaming job for each slice."""
    boundaries = compute_slice_boundaries(
        job.spark, data_dir, "order_messages", "arrived_at", min_slices
    )
    replay = OrderedReplay(
        read_messages(job.spark, data_dir),
        "arrived_at",
        boundaries,
        f"{job.folder}/log",
    )
    for slice_index in replay.slices:
        replay.deliver(slice_index)
        job.catch_up(replay.stream())
    return job.result()
