"""Enrich rows with their customer's segment."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tillscope.functions.labels import coalesce_unclassified
from tillscope.operators.joins import lookup_join


def tag_events(
    events_df: DataFrame, segments_df: DataFrame, keep_unclassified: bool = False
) -> DataFrame:
    """Add `segment_id` to orders or requests, which may be heavily skewed by customer.

    Events with no matching segment are dropped, or labelled Unclassified if `keep_unclassified`
    is set.
    """
    join_type = "left" if keep_unclassified else "inner"
    tagged_df = lookup_join(
        events_df,
        segments_df.select("customer_id", "segment_id"),
        "customer_id",
        join_type,
    )
    return tagged_df.withColumn("segment_id", coalesce_unclassified(col("segment_id")))


def tag_customers(customers_df: DataFrame, segments_df: DataFrame) -> DataFrame:
    """Add `segment_id`, defaulting to Unclassified. Intended for inputs with few rows per customer."""
    tagged_df = customers_df.join(
        segments_df.select("customer_id", "segment_id"), "customer_id", "left"
    )
    return tagged_df.withColumn("segment_id", coalesce_unclassified(col("segment_id")))
