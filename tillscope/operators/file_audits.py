"""File-level data quality checks for invoices: month-first dates and duplicate files.

All functions take typed invoice lines with a `file_name` column.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    count_if,
    lit,
    regexp_replace,
    struct,
    to_json,
    when,
    xxhash64,
)

from tillscope.defaults import INVOICE_DATE_PATTERN
from tillscope.functions.dates import parse_local_time
from tillscope.functions.money import line_ticks, ticks_to_revenue
from tillscope.operators.cleaning import is_clean
from tillscope.operators.joins import lookup_join
from tillscope.schemas import INVOICE_COLUMNS
from tillscope.support.workspace import materialize

MONTH_FIRST_PATTERN = "M/d/yyyy H:mm"


def date_order_audit(lines: DataFrame) -> DataFrame:
    """Count each file's dates that parse as day-first or month-first, and infer the likely format."""
    date_text = col("invoice_date")
    day_first = col("day_first")
    month_first = col("month_first")
    parsed_dates = lines.select(
        "file_name",
        parse_local_time(date_text, INVOICE_DATE_PATTERN).alias("day_first"),
        parse_local_time(date_text, MONTH_FIRST_PATTERN).alias("month_first"),
    )
    counts = parsed_dates.groupBy("file_name").agg(
        count_if(day_first.isNotNull() & month_first.isNull()).alias("day_first_only"),
        count_if(day_first.isNull() & month_first.isNotNull()).alias(
            "month_first_only"
        ),
        count_if(day_first != month_first).alias("ambiguous"),
        count_if(day_first == month_first).alias("same_either_way"),
        count_if(day_first.isNull() & month_first.isNull()).alias("unreadable"),
    )
    margin = col("month_first_only") - col("day_first_only")
    date_order = (
        when(margin > 0, "month_first")
        .when(margin < 0, "day_first")
        .otherwise("undecided")
    )
    return counts.withColumn("verdict", date_order)


def with_repaired_dates(lines: DataFrame) -> DataFrame:
    """Rewrite all dates as day-first in files that `date_order_audit` classifies as month-first.

    Otherwise, cleaning would drop their lines dated after the 12th of a month and misdate the rest.
    """
    file_formats = materialize(date_order_audit(lines).select("file_name", "verdict"))
    date_text = col("invoice_date")
    swapped = regexp_replace(date_text, r"^(\d\d?)/(\d\d?)/", "$2/$1/")
    repaired = when(col("verdict") == "month_first", swapped).otherwise(date_text)
    lines_with_format = lookup_join(lines, file_formats, "file_name", "left")
    return lines_with_format.withColumn("invoice_date", repaired).select(*lines.columns)


def find_duplicate_files(lines: DataFrame) -> DataFrame:
    """Return duplicate files, ignoring line order, with the revenue they double-count.

    Among identical files, the first by name is the original and the others are a `copy_of` it. Each
    file is fingerprinted by its line count and two sums of 64-bit line hashes. These aggregate
    across tasks, so files are never collected or compared pairwise.
    """
    row_json = to_json(struct(*INVOICE_COLUMNS))
    hash_sums = (
        F.sum(xxhash64(lit(seed), row_json).cast("decimal(28,0)")) for seed in (1, 2)
    )
    files = materialize(
        lines.groupBy("file_name").agg(
            concat_ws(" ", count("*"), *hash_sums).alias("content"),
            count("*").alias("data_lines"),
            ticks_to_revenue(F.sum(when(is_clean(), line_ticks()))).alias(
                "surplus_revenue"
            ),
        )
    )
    originals = files.groupBy("content").agg(F.min("file_name").alias("copy_of"))
    return (
        lookup_join(files, originals, "content", "inner")
        .filter(col("file_name") != col("copy_of"))
        .select("file_name", "copy_of", "data_lines", "surplus_revenue")
    )
