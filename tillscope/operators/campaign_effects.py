"""Campaign lift measured against a holdout control group."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count_if,
    expr,
    inline,
    isnotnull,
    lit,
    struct,
    try_divide,
    var_samp,
    when,
)

from tillscope.functions.money import from_ticks, line_ticks
from tillscope.operators.joins import lookup_join
from tillscope.operators.orders import is_purchase
from tillscope.operators.tagging import tag_customers
from tillscope.support.workspace import materialize

_MEMBER_KEY = ["campaign_id", "customer_id"]


def holdout_effects(
    contacts: DataFrame,
    orders: DataFrame,
    segments: DataFrame,
    window: timedelta = timedelta(days=3),
) -> DataFrame:
    """Compute treated and control customers, buyers, revenue and lift per campaign and segment.

    A customer's first contact determines their group and starts the attribution `window`. Contacts
    are deduplicated before the join, so each order matches at most one row per campaign.
    """
    first_contact = F.min(struct("sent_at", "contact_id", "in_holdout")).alias("first")
    members = materialize(
        contacts.dropna()
        .groupBy(_MEMBER_KEY)
        .agg(first_contact)
        .select(*_MEMBER_KEY, "first.*")
    )
    member_spend = members.join(
        _member_spend_ticks(members, orders, window), _MEMBER_KEY, "left"
    )
    metrics = ("customers", "buyers", "revenue")
    return (
        tag_customers(member_spend, segments)
        .groupBy("campaign_id", "segment_id")
        .agg(
            _group_metrics(~col("in_holdout")).alias("treated"),
            _group_metrics(col("in_holdout")).alias("control"),
        )
        .selectExpr(
            "campaign_id",
            "segment_id",
            *(
                f"{group}.{metric} AS {group}_{metric}"
                for group in ("treated", "control")
                for metric in metrics
            ),
            "treated.conversion - control.conversion AS conversion_lift",
            "treated.mean - control.mean AS spend_lift",
            "sqrt(treated.mean_variance + control.mean_variance) AS spend_lift_error",
        )
    )


def _member_spend_ticks(
    members: DataFrame, orders: DataFrame, window: timedelta
) -> DataFrame:
    campaign_starts = collect_list(struct("campaign_id", "sent_at")).alias("campaigns")
    campaigns = materialize(members.groupBy("customer_id").agg(campaign_starts))
    purchases = orders.filter(is_purchase()).withColumn("ticks", line_ticks())
    purchases = materialize(purchases.select("customer_id", "arrived_at", "ticks"))
    return (
        lookup_join(purchases, campaigns, "customer_id", "inner")
        .select(*purchases.columns, inline("campaigns"))
        .filter(
            (col("arrived_at") >= col("sent_at"))
            & (expr("arrived_at - sent_at") < window)
        )
        .groupBy(_MEMBER_KEY)
        .agg(F.sum("ticks").alias("ticks"))
    )


def _group_metrics(in_group: Column) -> Column:
    """Aggregate one group's metrics into a struct. Rates and means are null for an empty group."""
    ticks = when(in_group, coalesce("ticks", lit(0.0)))
    customers = count_if(in_group)
    buyers = count_if(in_group & isnotnull("ticks"))
    revenue = from_ticks(coalesce(F.sum(ticks), lit(0.0)))
    return struct(
        customers.alias("customers"),
        buyers.alias("buyers"),
        revenue.alias("revenue"),
        try_divide(buyers, customers).alias("conversion"),
        try_divide(revenue, customers).alias("mean"),
        try_divide(var_samp(from_ticks(ticks)), customers).alias("mean_variance"),
    )
