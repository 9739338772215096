"""End-to-end job that runs the batch, streaming and serving layers."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from tillscope.functions.money import line_ticks, ticks_to_revenue
from tillscope.jobs.segmentation import SegmentationSettings, segment_customers
from tillscope.jobs.serving import export_summary
from tillscope.operators.campaigns import audiences
from tillscope.streaming.tagging import OrderTaggingJob


def run_all_layers(
    lines: DataFrame,
    messages: DataFrame,
    settings: SegmentationSettings,
    orders_table: str,
    output_dir: str,
) -> DataFrame:
    """Fit and label the segments, tag the `messages` stream with them and export the summary.

    Returns each customer's RFM values, segment and live totals. Rerunning with the same
    `output_dir` and lines produces the same segments and tags only unprocessed messages.
    """
    spark = lines.sparkSession
    segment_customers(lines, replace(settings, named=True))
    tagging_job = OrderTaggingJob(
        spark, f"{output_dir}/tagging", settings.segments_table
    )
    tagging_job.serve_as(orders_table).catch_up(messages)
    export_summary(
        spark, settings.values_table, settings.segments_table, f"{output_dir}/summary"
    )

    totals = tagging_job.result().groupBy("customer_id")
    totals = totals.agg(
        count("*").alias("live_orders"), F.sum(line_ticks()).alias("live_ticks")
    )
    return (
        audiences(
            spark.table(settings.values_table), spark.table(settings.segments_table)
        )
        .join(totals, "customer_id", "left")
        .fillna({"live_orders": 0})
        .withColumn("live_revenue", ticks_to_revenue(col("live_ticks")))
        .drop("live_ticks")
    )
