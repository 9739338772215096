"""Customer segment lookups for the dashboard's search box."""

import operator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, trim, when, zeroifnull

from tillscope.defaults import LOOKUP_CUSTOMER_ID, LOOKUP_ORDER_VALUE
from tillscope.functions.labels import coalesce_unclassified, segment_name
from tillscope.functions.money import is_positive_amount, line_ticks, ticks_to_revenue
from tillscope.functions.text import extract_leading_decimal, parse_integer
from tillscope.operators.centres import Centres
from tillscope.operators.joins import lookup_join
from tillscope.operators.ordered import SortedBlocks, running_max, running_sum
from tillscope.operators.tagging import tag_events
from tillscope.support.frames import with_column_evaluated_once


def parse_requests(requests: DataFrame) -> DataFrame:
    """Parse user input into `customer_id` and `new_order_value`.

    A missing customer id gets the default, and an unparseable one becomes null. The order value is
    the leading number in its text, rounded to cents, or the default if that is missing or zero.
    Input is only matched against patterns and is never interpolated into a query.
    """
    customer_text = col("customer_text")
    number = col("number")
    customer_id = when(
        customer_text != "", parse_integer(trim(customer_text), "bigint")
    ).otherwise(LOOKUP_CUSTOMER_ID)
    amount = number.try_cast("double")
    rounded = coalesce(
        number.try_cast("decimal(38,2)").cast("double"), F.round(amount, 2)
    )
    order_value = when(is_positive_amount(F.abs(amount)), rounded).otherwise(
        LOOKUP_ORDER_VALUE
    )
    return (
        with_column_evaluated_once(requests, "customer_id", customer_id)
        .withColumn("number", extract_leading_decimal(col("order_value_text")))
        .select(
            "request_id",
            "requested_at",
            "customer_id",
            order_value.alias("new_order_value"),
        )
    )


def resolve_lookups(lookups: DataFrame, segments: DataFrame) -> DataFrame:
    """Enrich each parsed request with its customer's segment id and name."""
    return to_lookup_responses(tag_events(lookups, segments, keep_unclassified=True))


def to_lookup_responses(tagged: DataFrame) -> DataFrame:
    """Build responses from parsed requests tagged with a `segment_id` (null if unmatched)."""
    segment_id = coalesce_unclassified(col("segment_id"))
    return tagged.select(
        "request_id",
        "customer_id",
        "new_order_value",
        segment_id.alias("segment_id"),
        segment_name(segment_id).alias("segment_description"),
    )


def look_up_customer(
    segments: DataFrame,
    customer_id: int = LOOKUP_CUSTOMER_ID,
    order_value: float = LOOKUP_ORDER_VALUE,
) -> DataFrame:
    """Return exactly one row with a customer's segment. The id filter is pushed down to the scan."""
    customer_id_lit = lit(operator.index(customer_id)).cast("bigint")
    return (
        segments.filter(col("customer_id") == customer_id_lit)
        .agg(coalesce_unclassified(F.max("segment_id")).alias("segment_id"))
        .select(
            customer_id_lit.alias("customer_id"),
            lit(float(order_value)).alias("new_order_value"),
            "segment_id",
            segment_name(col("segment_id")).alias("segment_description"),
        )
    )


def rescore_lookups(
    lookups: DataFrame, values: DataFrame, centres: Centres
) -> DataFrame:
    """Return the nearest segment before and after the order, for each request with a valid order."""
    orders = lookups.filter(
        col("customer_id").isNotNull() & (col("new_order_value") > 0)
    )
    before = when(col("monetary").isNotNull(), centres.nearest()["segment_id"])
    after = centres.nearest(
        "0", "zeroifnull(frequency) + 1", "zeroifnull(monetary) + new_order_value"
    )
    return lookup_join(orders, values, "customer_id", "left").select(
        "request_id",
        "customer_id",
        "new_order_value",
        coalesce_unclassified(before).alias("segment_before"),
        after["segment_id"].alias("segment_after"),
    )


def with_live_spend(lookups: DataFrame, orders: DataFrame) -> DataFrame:
    """Add the customer's order count, revenue and latest arrival time as of each request.

    Requests and orders are unioned into one timeline per customer to compute running totals. A join
    would produce every request-order pair per customer, which explodes for hot keys.
    """
    passthrough_cols = lookups.drop("request_id", "customer_id", "requested_at").columns
    lookups = lookups.withColumnRenamed("requested_at", "at")
    order_totals = orders.groupBy("customer_id", col("arrived_at").alias("at")).agg(
        count("*").alias("orders"), F.sum(line_ticks()).alias("ticks")
    )
    has_customer_id = col("customer_id").isNotNull()
    timeline = order_totals.unionByName(
        lookups.filter(has_customer_id), allowMissingColumns=True
    )
    # Orders have a null request id and sort first, so totals include orders at the same timestamp.
    running_totals = SortedBlocks(timeline, ["customer_id"], ["at", "request_id"]).scan(
        live_orders=running_sum("orders"),
        live_ticks=running_sum("ticks"),
        last_arrived_at=running_max(when(col("request_id").isNull(), col("at"))),
    )
    return (
        running_totals.filter(col("request_id").isNotNull())
        .unionByName(lookups.filter(~has_customer_id), allowMissingColumns=True)
        .select(
            "request_id",
            "customer_id",
            *passthrough_cols,
            zeroifnull("live_orders").alias("live_orders"),
            ticks_to_revenue(col("live_ticks")).alias("live_revenue"),
            "last_arrived_at",
        )
    )
