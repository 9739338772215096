"""Cleaning rules for invoice lines, and audits of dropped and duplicate lines."""

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    inline,
    lit,
    struct,
    when,
    zeroifnull,
)

from tillscope.defaults import INVOICE_DATE_PATTERN
from tillscope.functions.dates import parse_local_time
from tillscope.functions.money import (
    from_ticks,
    is_positive_amount,
    line_ticks,
    line_total,
)
from tillscope.support.frames import with_column_evaluated_once


def _cleaning_rules(invoiced_at: Column) -> dict[str, Column]:
    """Return the predicates for a valid purchase, keyed by column. Null counts as a failure."""
    return {
        "quantity": col("quantity") > 0,
        "unit_price": is_positive_amount(col("unit_price")),
        "customer_id": col("customer_id").isNotNull(),
        "invoice_date": invoiced_at.isNotNull(),
    }


def is_clean(date_pattern: str = INVOICE_DATE_PATTERN) -> Column:
    """Return a predicate matching the lines that `clean_lines` keeps."""
    return reduce(
        and_,
        _cleaning_rules(parse_local_time(col("invoice_date"), date_pattern)).values(),
    )


def clean_lines(
    lines: DataFrame,
    date_pattern: str = INVOICE_DATE_PATTERN,
    keep_cancellations: bool = False,
) -> DataFrame:
    """Filter to lines with a positive quantity and price, a customer id and a parseable date.

    Adds `total_price` and `invoiced_at`. `keep_cancellations` also keeps negative quantities.
    """
    rules = _cleaning_rules(col("invoiced_at"))
    if keep_cancellations:
        rules["quantity"] = col("quantity") != 0
    invoiced_at = parse_local_time(col("invoice_date"), date_pattern)
    with_totals = lines.withColumn("total_price", line_total())
    return with_column_evaluated_once(with_totals, "invoiced_at", invoiced_at).filter(
        reduce(and_, rules.values())
    )


def cleaning_funnel(
    lines: DataFrame, date_pattern: str = INVOICE_DATE_PATTERN
) -> DataFrame:
    """Count the lines and customers remaining after each cleaning rule, in a single pass."""
    rules = {
        "all": lit(True),
        **_cleaning_rules(parse_local_time(col("invoice_date"), date_pattern)),
    }
    last_step = lit(len(rules) - 1)
    for step, rule in reversed(list(enumerate(rules.values()))):
        last_step = when(rule, last_step).otherwise(step - 1)

    steps = range(len(rules))
    per_customer = (
        lines.select("customer_id", last_step.alias("last_step"))
        .groupBy("customer_id")
        .agg(
            *(
                count_if(col("last_step") >= step).alias(f"lines_{step}")
                for step in steps
            )
        )
    )

    def build_funnel_row(step: int, name: str) -> Column:
        remaining = col(f"lines_{step}")
        previous = col(f"lines_{max(step - 1, 0)}")
        return struct(
            lit(step).alias("step_no"),
            lit(name).alias("step_name"),
            zeroifnull(F.sum(remaining)).alias("lines_left"),
            zeroifnull(F.sum(previous - remaining)).alias("lines_dropped"),
            count(when(remaining > 0, col("customer_id"))).alias("customers_left"),
        )

    funnel = array(*(build_funnel_row(step, name) for step, name in enumerate(rules)))
    return per_customer.agg(funnel.alias("funnel")).select(inline("funnel"))


def duplicate_line_impact(
    lines: DataFrame, date_pattern: str = INVOICE_DATE_PATTERN
) -> DataFrame:
    """Compare spend before and after deduplication for customers with identical clean lines."""
    deduplicated = (
        clean_lines(lines, date_pattern)
        .groupBy(*lines.columns)
        .agg(count("*").alias("copies"))
    )
    return (
        deduplicated.groupBy("customer_id")
        .agg(
            F.sum("copies").alias("clean_lines"),
            F.sum(col("copies") - 1).alias("surplus_lines"),
            from_ticks(F.sum(line_ticks() * col("copies"))).alias("monetary"),
            from_ticks(F.sum(line_ticks())).alias("monetary_once"),
        )
        .filter(col("surplus_lines") > 0)
    )
