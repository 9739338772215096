"""CLI command handlers. Each handler's name and docstring become the command name and help text."""

from argparse import Namespace

from pyspark.sql import DataFrame, SparkSession

from tillscope.cli.live_jobs import STREAMING_JOBS
from tillscope.jobs.all_layers import run_all_layers
from tillscope.jobs.segment_history import SegmentHistory
from tillscope.jobs.segmentation import SegmentationSettings, segment_customers
from tillscope.jobs.serving import (
    export_audiences,
    export_dashboard,
    export_lookups,
    export_summary,
)
from tillscope.jobs.snapshots import backfill_snapshots
from tillscope.operators.centres import Centres
from tillscope.operators.cleaning import clean_lines
from tillscope.operators.lookups import look_up_customer
from tillscope.operators.orders import encode_orders
from tillscope.plans.registry import named_queries
from tillscope.schemas import INVOICE_COLUMNS, REQUEST_SCHEMA
from tillscope.sinks.releases import ReleaseStore
from tillscope.sources.invoice_files import (
    read_invoice_files,
    stream_invoice_files,
    stream_raw_lines,
)
from tillscope.sources.messages import FolderLog, KafkaLog, MessageLog
from tillscope.streaming.conversions import LookupConversions, lookups_and_purchases
from tillscope.streaming.job import StreamJob
from tillscope.streaming.ledger import InvoiceFileMergeJob
from tillscope.streaming.quarantine import InvoiceIngestionJob
from tillscope.streaming.tagging import SegmentLookupJob, OrderTaggingJob


def segment(spark: SparkSession, args: Namespace) -> None:
    """Cluster customers based on their invoice lines and replace the serving tables."""
    segment_customers(_read_invoice_lines(spark, args), _settings(args))


def tag(spark: SparkSession, args: Namespace) -> None:
    """Tag live orders with their customer's segment."""
    messages = _create_message_log(args).stream(spark)
    job = OrderTaggingJob(spark, args.output, args.segments_table)
    if args.console:
        job.watch(messages, args.interval).awaitTermination()
        return
    if args.start == "latest":
        job.skip_backlog(messages)
    _run_streaming_job(job, messages, args)


def all_layers(spark: SparkSession, args: Namespace) -> None:
    """Fit and name the segments, tag the orders currently in the log, and write the summary."""
    lines = _read_invoice_lines(spark, args)
    messages = _create_message_log(args).stream(spark)
    run_all_layers(
        lines, messages, _settings(args), args.orders_table, args.output
    ).show()


def summary(spark: SparkSession, args: Namespace) -> None:
    """Write the segment summary as JSON."""
    export_summary(spark, args.values_table, args.segments_table, args.output).show(
        truncate=False
    )


def dashboard(spark: SparkSession, args: Namespace) -> None:
    """Write the dashboard's summary, chart series and headline metrics as JSON."""
    messages = _create_message_log(args).read(spark)
    exports = export_dashboard(
        args.values_table, args.segments_table, messages, args.output
    )
    exports["headline"].show(truncate=False)


def audiences(spark: SparkSession, args: Namespace) -> None:
    """Export all customers as JSON, partitioned by segment."""
    export_audiences(
        spark.table(args.values_table), spark.table(args.segments_table), args.output
    )


def lookup(spark: SparkSession, args: Namespace) -> None:
    """Print one customer's segment as JSON."""
    response_df = look_up_customer(
        spark.table(args.segments_table), args.customer_id, args.order_value
    )
    print(response_df.toJSON().first())


def lookups(spark: SparkSession, args: Namespace) -> None:
    """Process a Parquet table of lookup requests and write the responses as JSON."""
    requests = spark.read.schema(REQUEST_SCHEMA).parquet(args.requests)
    export_lookups(requests, args.segments_table, args.output)


def publish(spark: SparkSession, args: Namespace) -> None:
    """Publish the cleaned invoice lines as order messages."""
    _create_message_log(args).publish(encode_orders(_history(spark, args)))


def load(spark: SparkSession, args: Namespace) -> None:
    """Ingest new invoice files: valid lines to OUTPUT/accepted, invalid to OUTPUT/quarantine."""
    job = InvoiceIngestionJob(spark, args.output, args.date_pattern)
    _run_streaming_job(job, stream_raw_lines(spark, args.inbox), args)


def merge(spark: SparkSession, args: Namespace) -> None:
    """Incrementally merge new invoice files into the historical customer RFM values."""
    history = _history(spark, args)
    job = InvoiceFileMergeJob(
        spark, args.output, history, args.reference_date, args.date_pattern
    )
    _run_streaming_job(job, stream_invoice_files(spark, args.inbox), args)


def backfill(spark: SparkSession, args: Namespace) -> None:
    """Backfill customer RFM snapshots as of the given dates, overwriting only those dates."""
    backfill_snapshots(_history(spark, args), args.days, args.output)


def release(spark: SparkSession, args: Namespace) -> None:
    """Publish the segment table to running streams and merge it into the segment history."""
    store = ReleaseStore(spark, args.releases, args.table)
    store.publish(spark.table(args.segments_table), args.at)
    SegmentHistory(spark, args.history).merge(store.read([args.at]), args.at)


def stream(spark: SparkSession, args: Namespace) -> None:
    """Run the selected streaming job on the order log."""
    job_spec = STREAMING_JOBS[args.job]
    input_factories = {
        "segments": lambda: args.segments_table,
        "values": lambda: args.values_table,
        "history": lambda: _history(spark, args),
        "as_of": lambda: args.reference_date,
        "centres": lambda: Centres.from_table(spark.table(args.centres_table)),
        "releases": lambda: ReleaseStore(spark, args.releases),
        "watermark": lambda: args.watermark,
    }
    inputs = [input_factories[name]() for name in job_spec.inputs]
    _run_streaming_job(
        job_spec.kind(spark, args.output, *inputs),
        _create_message_log(args).stream(spark),
        args,
    )


def answer(spark: SparkSession, args: Namespace) -> None:
    """Process lookup requests as their Parquet files arrive in a folder."""
    job = SegmentLookupJob(spark, args.output, args.segments_table)
    _run_streaming_job(job, _read_request_stream(spark, args), args)


def conversions(spark: SparkSession, args: Namespace) -> None:
    """Join lookup requests to purchases made within the next 30 minutes."""
    events = lookups_and_purchases(
        _read_request_stream(spark, args), _create_message_log(args).stream(spark)
    )
    _run_streaming_job(LookupConversions(spark, args.output), events, args)


def query(spark: SparkSession, args: Namespace) -> None:
    """Run a named query over a folder of tables and preview the result or write it as Parquet."""
    result_df = named_queries()[args.name](spark, args.data_dir)
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show(truncate=False)


def _run_streaming_job(job: StreamJob, source: DataFrame, args: Namespace) -> None:
    job.serve_as(args.table)
    if args.once:
        job.catch_up(source)
    else:
        job.start(source, args.interval).awaitTermination()


def _read_invoice_lines(spark: SparkSession, args: Namespace) -> DataFrame:
    if args.input_format == "parquet":
        return spark.read.parquet(args.input).select(*INVOICE_COLUMNS)
    return read_invoice_files(spark, args.input)


def _history(spark: SparkSession, args: Namespace) -> DataFrame:
    return clean_lines(_read_invoice_lines(spark, args), args.date_pattern)


def _read_request_stream(spark: SparkSession, args: Namespace) -> DataFrame:
    return spark.readStream.schema(REQUEST_SCHEMA).parquet(args.requests)


def _settings(args: Namespace) -> SegmentationSettings:
    return SegmentationSettings(
        values_table=args.values_table,
        segments_table=args.segments_table,
        centres_table=args.centres_table,
        date_pattern=args.date_pattern,
        as_of=args.reference_date,
        k=args.k,
        seed=args.seed,
        named=args.named,
        buckets=args.buckets,
        take_over=args.take_over,
    )


def _create_message_log(args: Namespace) -> MessageLog:
    lines = args.log_options.read_text().splitlines() if args.log_options else []
    settings = (
        line.partition("=") for line in lines if line.strip() and line[0] != "#"
    )
    options = {key.strip(): value.strip() for key, _, value in settings}
    if args.log_folder:
        return FolderLog(args.log_folder, options)
    servers, topic = args.kafka
    return KafkaLog(servers, topic, args.start, options)
