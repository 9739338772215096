"""Dashboard queries: the segment summary, KPIs and customer lookups."""

from pyspark.sql import DataFrame, SparkSession

from tillscope.defaults import LOOKUP_CUSTOMER_ID, LOOKUP_ORDER_VALUE
from tillscope.jobs import serving
from tillscope.operators import dashboard, lookups
from tillscope.operators.tagging import tag_events
from tillscope.plans import inputs
from tillscope.sinks.catalog import replace_table
from tillscope.sources.replay import stream_table
from tillscope.streaming.tagging import SegmentLookupJob
from tillscope.support.workspace import Workspace


def _summary(spark: SparkSession, data_dir: str) -> DataFrame:
    segments = inputs.read_segments(spark, data_dir)
    return dashboard.segment_summary(inputs.values(spark, data_dir), segments)


def segment_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export each segment's size, mean RFM values and name from the catalog tables to JSON.

    The result backs the dashboard's summary table and is ordered by segment. It includes only
    customers present in both serving tables, and means are exact to two decimal places.
    """
    workspace = Workspace(spark, "summary")
    rfm_table = workspace.table("customer_values")
    replace_table(inputs.values(spark, data_dir), rfm_table)
    segments_table = inputs.register_segments_table(spark, data_dir, workspace)
    return serving.export_summary(
        spark, rfm_table, segments_table, workspace.path("summary")
    )


def dashboard_kpis_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the KPIs: customer count, average customer value and orders in the last hour.

    Returns one row, which also has display strings for the first two. The average is a weighted
    mean of the summary's rounded means, so it is always consistent with the summary. The one-hour
    window ends at the latest message in the order log.
    """
    recent_order_count = dashboard.recent_order_count(
        inputs.read_messages(spark, data_dir)
    )
    return dashboard.headline_metrics(_summary(spark, data_dir), recent_order_count)


def segment_chart_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute both dashboard chart series: customer share and average value by segment.

    Both are derived from the segment summary to keep the charts consistent with the table.
    """
    return dashboard.chart_series(_summary(spark, data_dir))


def dashboard_serving_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the dashboard's three JSON documents and read them back as one row per segment.

    The RFM table is written first. The serving step then reads only the two catalog tables and the
    order log, as it would on every dashboard load.
    """
    workspace = Workspace(spark, "dashboard")
    rfm_table = workspace.table("customer_values")
    replace_table(inputs.values(spark, data_dir), rfm_table)
    segments_table = inputs.register_segments_table(spark, data_dir, workspace)
    messages = inputs.read_messages(spark, data_dir)
    exports = serving.export_dashboard(
        rfm_table, segments_table, messages, workspace.path("dashboard")
    )
    avg_columns = "avg_recency", "avg_frequency", "avg_monetary"
    return (
        exports["summary"]
        .select("segment_id", "description", *avg_columns)
        .join(exports["charts"].drop("avg_monetary"), "segment_id")
        .withColumn("headline", exports["headline"].selectExpr("struct(*)").scalar())
        .select("*", "headline.*")
        .drop("headline")
    )


def serving_table_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the RFM values with the segment table and return the mismatched customers.

    The summary's inner join hides mismatches. Here each one is labelled with a `problem`:
    `no_segment`, `no_purchases` or `unnamed_segment`. An empty result means the tables agree.
    """
    return dashboard.reconcile(
        inputs.values(spark, data_dir), inputs.read_segments(spark, data_dir)
    )


def customer_lookup_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve every lookup request against the catalog table and export the results to JSON.

    Missing parameters default to customer 12345 and an order value of 150. Unknown and unparseable
    customer IDs are Unclassified. The order value is only passed through; `lookup_with_rescore`
    uses it for scoring.
    """
    workspace = Workspace(spark, "lookups")
    segments_table = inputs.register_segments_table(spark, data_dir, workspace)
    requests = inputs.requests(spark, data_dir)
    return serving.export_lookups(requests, segments_table, workspace.path("answers"))


def stream_lookup_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the streaming equivalent of `customer_lookup_job`, resolving requests as they arrive.

    Each request is answered exactly once, even across restarts.
    """
    workspace = Workspace(spark, "live_lookups")
    segments_table = inputs.register_segments_table(spark, data_dir, workspace)
    job = SegmentLookupJob(spark, workspace.folder, segments_table)
    return job.catch_up(stream_table(spark, data_dir, "lookup_requests")).result()


def single_customer_lookup(
    spark: SparkSession,
    data_dir: str,
    customer_id: int = LOOKUP_CUSTOMER_ID,
    order_value: float = LOOKUP_ORDER_VALUE,
) -> DataFrame:
    """Look up one customer's segment in the catalog table, as the dashboard's search box does.

    Always returns exactly one row; a customer without a segment is Unclassified.
    """
    segments_table = inputs.register_segments_table(
        spark, data_dir, Workspace(spark, "lookup")
    )
    return lookups.look_up_customer(
        spark.table(segments_table), customer_id, order_value
    )


def lookup_with_rescore(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each lookup, return the customer's nearest segment before and after the entered order.

    The order is simulated as one additional invoice dated today. Requests are scored independently,
    and those without a parseable customer ID or a positive amount are dropped.
    """
    return lookups.rescore_lookups(
        inputs.read_lookups(spark, data_dir),
        inputs.materialise_values(spark, data_dir),
        inputs.centres(spark, data_dir),
    )


def lookup_with_live_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each lookup with the customer's batch segment and live spend as of the request time.

    This is a point-in-time join: only orders that had arrived by the request time are included, so
    later arrivals never change the result.
    """
    requests = inputs.read_lookups(spark, data_dir).drop("new_order_value")
    segments = inputs.read_segments(spark, data_dir)
    tagged_requests = tag_events(requests, segments, keep_unclassified=True)
    return lookups.with_live_spend(tagged_requests, inputs.orders(spark, data_dir))
