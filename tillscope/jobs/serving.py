"""Serving jobs that read catalog tables and export the results as JSON."""

from pyspark.sql import DataFrame, SparkSession

from tillscope.operators.campaigns import audiences
from tillscope.operators.dashboard import (
    chart_series,
    headline_metrics,
    recent_order_count,
    segment_summary,
)
from tillscope.operators.lookups import resolve_lookups, parse_requests
from tillscope.sinks.catalog import read_current_table
from tillscope.sinks.exports import export_documents, export_json
from tillscope.support.workspace import Scratch


def export_summary(
    spark: SparkSession, values_table: str, segments_table: str, output_dir: str
) -> DataFrame:
    """Overwrite the JSON segment summary, sorted by segment ID, and return the written rows."""
    summary = segment_summary(spark.table(values_table), spark.table(segments_table))
    return export_json(summary.orderBy("segment_id"), output_dir).orderBy("segment_id")


def export_dashboard(
    values_table: str, segments_table: str, messages: DataFrame, output_dir: str
) -> dict[str, DataFrame]:
    """Overwrite the dashboard's JSON documents together and return the written data.

    The `summary`, `charts` and `headline` documents come from a single scan of the two tables, so
    they are mutually consistent. Only the last hour of the order log is decoded.
    """
    spark = messages.sparkSession
    rfm, segments = (
        read_current_table(spark, name) for name in (values_table, segments_table)
    )
    with Scratch() as scratch:
        summary = scratch.keep(segment_summary(rfm, segments))
        documents = {
            "summary": summary.orderBy("segment_id"),
            "charts": chart_series(summary).orderBy("segment_id"),
            "headline": headline_metrics(summary, recent_order_count(messages)),
        }
        return export_documents(spark, documents, output_dir)


def export_lookups(
    requests: DataFrame, segments_table: str, output_dir: str
) -> DataFrame:
    """Resolve all lookup requests, export the results as JSON and return the written rows."""
    segments = requests.sparkSession.table(segments_table)
    return export_json(resolve_lookups(parse_requests(requests), segments), output_dir)


def export_audiences(rfm: DataFrame, segments: DataFrame, output_dir: str) -> DataFrame:
    """Overwrite the export of all buyers, partitioned by segment, and return the written rows.

    Rows are not shuffled by segment first: each task writes its own files in each partition.
    """
    return export_json(audiences(rfm, segments), output_dir, divide_by="segment_id")
