"""Dashboard metrics computed from customer RFM values, segments and the order log."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    format_number,
    lit,
    when,
    zeroifnull,
)

from tillscope.functions.dates import local_time
from tillscope.functions.labels import SEGMENT_NAMES, UNCLASSIFIED, segment_name
from tillscope.functions.money import format_dollars, mean_in_cents
from tillscope.operators.orders import decode_orders
from tillscope.support.workspace import materialize


def segment_summary(values: DataFrame, segments: DataFrame) -> DataFrame:
    """Return each segment's size, mean RFM values and name, for customers present in both tables."""
    return (
        values.join(segments, "customer_id")
        .groupBy("segment_id")
        .agg(
            count("*").alias("total_customers"),
            mean_in_cents(col("recency")).alias("avg_recency"),
            mean_in_cents(col("frequency")).alias("avg_frequency"),
            mean_in_cents(col("monetary")).alias("avg_monetary"),
        )
        .withColumn("description", segment_name(col("segment_id")))
    )


def chart_series(summary: DataFrame) -> DataFrame:
    """Build the data points for the distribution and value charts from a segment summary."""
    summary = materialize(
        summary.select("segment_id", "total_customers", "avg_monetary")
    )
    grand_total = summary.agg(F.sum("total_customers")).scalar()
    return summary.select(
        "segment_id",
        concat(lit("Cluster "), "segment_id").alias("chart_label"),
        col("total_customers").alias("customers"),
        (col("total_customers") / grand_total).alias("customer_share"),
        "avg_monetary",
    )


def recent_order_count(
    messages: DataFrame, lookback: timedelta = timedelta(hours=1)
) -> int:
    """Count the orders that arrived less than `lookback` before the log's latest message.

    The cut-off is computed first, so only the messages after it are decoded.
    """
    latest = messages.agg(F.max("arrived_at")).first()[0]
    if latest is None:
        return 0
    return decode_orders(
        messages.filter(col("arrived_at") > local_time(latest - lookback))
    ).count()


def headline_metrics(summary: DataFrame, events_last_hour: int) -> DataFrame:
    """Return one row with customer count and average value (raw and formatted) and recent orders."""
    customers = col("total_customers")
    return summary.agg(
        zeroifnull(F.sum(customers)).alias("total_customers"),
        mean_in_cents(col("avg_monetary"), weight=customers).alias(
            "avg_customer_value"
        ),
    ).withColumns(
        {
            "total_customers_text": format_number(customers, 0),
            "avg_customer_value_text": format_dollars(col("avg_customer_value")),
            "events_last_hour": lit(events_last_hour).cast("bigint"),
        }
    )


def reconcile(values: DataFrame, segments: DataFrame) -> DataFrame:
    """Return customers with mismatches between the two serving tables, labelled by `problem`."""
    segment_id = col("segment_id")
    named_ids = [named_id for named_id in SEGMENT_NAMES if named_id != UNCLASSIFIED]
    problem = (
        when(segment_id.isNull(), "no_segment")
        .when(col("monetary").isNull(), "no_purchases")
        .when(~segment_id.isin(named_ids), "unnamed_segment")
    )
    return (
        values.join(segments, "customer_id", "full")
        .select("customer_id", problem.alias("problem"), "segment_id", "monetary")
        .filter(col("problem").isNotNull())
    )
