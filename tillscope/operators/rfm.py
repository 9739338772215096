"""Recency, frequency and monetary value (RFM) per customer.

Customer *totals* (`last_purchase`, `frequency`, `ticks`, `line_count`) are aggregated from invoice
lines; RFM *values* are derived from those totals as of a given date. Every aggregation here first
shuffles by customer and invoice, so high-volume resellers do not cause data skew.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    explode,
    lead,
    lit,
    min_by,
    struct,
)

from tillscope.defaults import AS_OF
from tillscope.functions.dates import bucket_index, days_until
from tillscope.functions.money import from_ticks, is_positive_amount, line_ticks
from tillscope.functions.text import normalize_country

# Aggregate function used to merge each total across disjoint sets of lines.
_TOTAL_AGGREGATORS = {
    "last_purchase": F.max,
    "frequency": F.sum,
    "ticks": F.sum,
    "line_count": F.sum,
}


def line_totals() -> list[Column]:
    """Return aggregate expressions over clean lines for every total except `frequency`."""
    return [
        F.max("invoiced_at").cast("date").alias("last_purchase"),
        F.sum(line_ticks()).alias("ticks"),
        count("*").alias("line_count"),
    ]


def combined_totals() -> list[Column]:
    """Return aggregate expressions that merge partial totals. No invoice may be counted twice."""
    return [agg_func(name).alias(name) for name, agg_func in _TOTAL_AGGREGATORS.items()]


def rfm_columns(as_of: date | Column) -> list[Column]:
    """Derive the RFM columns from customer totals, with recency relative to `as_of`."""
    return [
        days_until(as_of, col("last_purchase")).alias("recency"),
        col("frequency"),
        from_ticks(col("ticks")).alias("monetary"),
    ]


def customer_totals(clean_df: DataFrame) -> DataFrame:
    """Aggregate totals per customer. Frequency ignores lines without an invoice number."""
    frequency = count_distinct("invoice_no").alias("frequency")
    return clean_df.groupBy("customer_id").agg(frequency, *line_totals())


def customer_values(clean_df: DataFrame, as_of: date = AS_OF) -> DataFrame:
    """Compute RFM per customer: days from last purchase to `as_of`, distinct invoices, total spend.

    Purchases after `as_of` are included and make recency negative.
    """
    return customer_totals(clean_df).select("customer_id", *rfm_columns(as_of))


def lines_from_orders(
    orders_df: DataFrame,
    customer_col: str,
    order_col: str,
    timestamp_col: str,
    total_col: str,
) -> DataFrame:
    """Map a source with one row per order to clean invoice lines, using the given column names."""
    return orders_df.select(
        col(customer_col).cast("bigint").alias("customer_id"),
        col(order_col).alias("invoice_no"),
        col(timestamp_col).alias("invoiced_at"),
        lit(1).alias("quantity"),
        col(total_col).cast("double").alias("unit_price"),
    ).filter(
        col("customer_id").isNotNull()
        & col("invoiced_at").isNotNull()
        & is_positive_amount(col("unit_price"))
    )


def invoice_totals(clean_df: DataFrame) -> DataFrame:
    """Aggregate to one row per customer and invoice number, the grain that frequency counts."""
    return (
        clean_df.filter(col("invoice_no").isNotNull())
        .groupBy("customer_id", "invoice_no")
        .agg(
            F.min("invoiced_at").alias("invoiced_at"),
            count("*").alias("line_count"),
            count_distinct("stock_code").alias("products"),
            F.sum("quantity").alias("units"),
            from_ticks(F.sum(line_ticks())).alias("invoice_total"),
        )
    )


def invoice_totals_by_part(clean_df: DataFrame, group_key: Column) -> DataFrame:
    """Aggregate lines by customer, invoice and `group_key` (e.g. period or market), aliased `part`."""
    return clean_df.groupBy("customer_id", "invoice_no", group_key.alias("part")).agg(
        *line_totals()
    )


def customer_totals_by_part(
    invoices_df: DataFrame, is_new: Column | bool = True
) -> DataFrame:
    """Compute additive totals per customer and `part`.

    To avoid double counting, a new invoice adds to frequency only in its lowest `part`.
    """
    min_part = F.min("part").over(Window.partitionBy("customer_id", "invoice_no"))
    is_first_occurrence = (
        col("invoice_no").isNotNull() & (col("part") == min_part) & is_new
    )
    return (
        invoices_df.withColumn("frequency", is_first_occurrence.cast("bigint"))
        .groupBy("customer_id", "part")
        .agg(*combined_totals())
    )


def cumulative_totals(partial_totals_df: DataFrame) -> DataFrame:
    """Compute each customer's running totals through each `part`, valid until `next_part`."""
    customer_window = Window.partitionBy("customer_id").orderBy("part")
    return partial_totals_df.select(
        "customer_id",
        "part",
        lead("part").over(customer_window).alias("next_part"),
        *(
            agg_func(name).over(customer_window).alias(name)
            for name, agg_func in _TOTAL_AGGREGATORS.items()
        ),
    )


def value_snapshots(clean_df: DataFrame, snapshot_dates: Sequence[date]) -> DataFrame:
    """Compute point-in-time RFM values as of the start of each date in `snapshot_dates`.

    Lines are read and shuffled once regardless of the number of dates; only the aggregated
    customer rows are exploded.
    """
    date_literals = [lit(day) for day in sorted(set(snapshot_dates))]
    line_date = col("invoiced_at").cast("date")
    first_snapshot_index = bucket_index(line_date, date_literals)
    partial_totals_df = customer_totals_by_part(
        invoice_totals_by_part(
            clean_df.filter(line_date < date_literals[-1]), first_snapshot_index
        )
    )
    num_valid_dates = coalesce("next_part", lit(len(date_literals))) - col("part")
    valid_dates = F.slice(array(*date_literals), col("part") + 1, num_valid_dates)
    return (
        cumulative_totals(partial_totals_df)
        .withColumn("snapshot_date", explode(valid_dates))
        .select("snapshot_date", "customer_id", *rfm_columns(col("snapshot_date")))
    )


def values_with_market(clean_df: DataFrame, as_of: date = AS_OF) -> DataFrame:
    """Compute each customer's RFM values and top `market` by line count, breaking ties by name."""
    market_totals_df = customer_totals_by_part(
        invoice_totals_by_part(clean_df, normalize_country(col("country")))
    )
    primary_market = min_by("part", struct(-col("line_count"), "part")).alias("market")
    totals_df = market_totals_df.groupBy("customer_id").agg(
        primary_market, *combined_totals()
    )
    return totals_df.select("customer_id", "market", *rfm_columns(as_of))
