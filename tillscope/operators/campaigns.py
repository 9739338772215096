"""Customer lists for marketing campaigns."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, xxhash64

from tillscope.defaults import SEED
from tillscope.functions.labels import LOYAL, VIP, segment_name
from tillscope.functions.money import line_ticks, ticks_to_revenue
from tillscope.operators.ordered import SortedBlocks, running_count
from tillscope.operators.orders import is_purchase
from tillscope.operators.ranking import highest_spend_first, with_rounded_monetary
from tillscope.operators.tagging import tag_customers


def audiences(values: DataFrame, segments: DataFrame) -> DataFrame:
    """Return every buyer with their RFM values, segment and segment name."""
    tagged = tag_customers(values, segments)
    return tagged.withColumn("description", segment_name(col("segment_id")))


def unsegmented_customers(
    orders: DataFrame, segments: DataFrame, cleaned_lines: DataFrame
) -> DataFrame:
    """Find customers with live orders but no segment, and flag those a batch rerun would segment."""
    unsegmented = (
        orders.groupBy("customer_id")
        .agg(
            count("*").alias("live_orders"),
            ticks_to_revenue(F.sum(line_ticks())).alias("live_revenue"),
            F.min("arrived_at").alias("first_arrived_at"),
        )
        .join(segments, "customer_id", "left_anti")
    )
    buyers = cleaned_lines.groupBy("customer_id").agg(lit(True).alias("has_history"))
    return unsegmented.join(buyers, "customer_id", "left").fillna(
        {"has_history": False}
    )


def win_back_list(
    values: DataFrame,
    segments: DataFrame,
    orders: DataFrame,
    segment_ids: Sequence[int] = (LOYAL, VIP),
    inactive_days: int = 90,
) -> DataFrame:
    """Return inactive customers in the given segments, with a per-segment `priority` by spend."""
    inactive = (
        with_rounded_monetary(values.filter(col("recency") > inactive_days))
        .join(segments.filter(col("segment_id").isin(*segment_ids)), "customer_id")
        .join(
            orders.filter(is_purchase()).select("customer_id").distinct(),
            "customer_id",
            "anti",
        )
    )
    return SortedBlocks(inactive, ["segment_id"], highest_spend_first()).scan(
        priority=running_count()
    )


def holdout_sample(
    segments: DataFrame, interval: int = 10, seed: int = SEED
) -> DataFrame:
    """Flag one in every `interval` customers per segment, rounded up, as `in_holdout`.

    Each segment is ordered by a seeded hash and sampled systematically from its first row. The
    result depends only on the ids and the seed, and has the exact size without a separate count.
    """
    hashed = segments.withColumn("draw", xxhash64(lit(seed), "customer_id"))
    sorted_by_hash = SortedBlocks(hashed, ["segment_id"], ["draw", "customer_id"])
    return sorted_by_hash.scan(place=running_count()).select(
        "customer_id",
        "segment_id",
        ((col("place") - 1) % interval == 0).alias("in_holdout"),
    )
