"""Business labels for clusters, whose raw ids are arbitrary and change with every fit."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    asc,
    avg,
    coalesce,
    col,
    count,
    desc,
    lit,
    row_number,
    when,
)

from tillscope.functions.labels import CHURN_RISK, LOYAL, PROMISING, VIP, segment_name
from tillscope.functions.money import from_ticks, to_ticks


def name_clusters(members: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Profile each cluster and assign a `canonical_id` and `description` from its RFM averages.

    `members` holds customer RFM values and a `segment_id`; the `within` columns identify separate
    clusterings. Labels are assigned in priority order, each to the top-ranked unlabelled cluster.
    """
    label_rules = (
        (VIP, desc("avg_monetary")),
        (CHURN_RISK, desc("avg_recency")),
        (LOYAL, desc("avg_frequency")),
        (PROMISING, asc("avg_recency")),
    )
    clusters = members.groupBy(*within, "segment_id").agg(
        count("*").alias("customers"),
        avg("recency").alias("avg_recency"),
        avg("frequency").alias("avg_frequency"),
        from_ticks(avg(to_ticks(col("monetary")))).alias("avg_monetary"),
        lit(None).cast("bigint").alias("canonical_id"),
    )
    assigned_id = col("canonical_id")
    for canonical_id, sort_order in label_rules:
        window = Window.partitionBy(*within).orderBy(
            assigned_id.isNotNull(), sort_order, "segment_id"
        )
        candidate_id = when(row_number().over(window) == 1, canonical_id)
        clusters = clusters.withColumn(
            "canonical_id", coalesce(assigned_id, candidate_id)
        )
    return clusters.withColumn("description", segment_name(assigned_id))
