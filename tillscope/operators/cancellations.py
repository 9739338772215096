"""Net monetary value after matching cancellations to earlier purchases."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    greatest,
    isnotnull,
    lead,
    lit,
    when,
    xxhash64,
)

from tillscope.defaults import INVOICE_DATE_PATTERN
from tillscope.functions.money import from_ticks, to_ticks
from tillscope.operators.cleaning import clean_lines

_ARTICLE_KEY = ["customer_id", "stock_code", "unit_price"]
_SAMPLED_SHARE = 0.01
_MIN_HOT_KEY_SAMPLES = 10
# A customer or article is a hot key once it reaches this fraction of an average shuffle partition.
_HOT_KEY_SHARE = 0.25


def net_of_cancellations(
    lines: DataFrame, date_pattern: str = INVOICE_DATE_PATTERN
) -> DataFrame:
    """Compute gross and net spend, and matched and unmatched cancelled units, per buyer.

    A cancellation offsets units of the same product and price that the customer holds at that
    time. Unmatched units equal the largest deficit in the running balance of purchased minus
    cancelled units, so lines never need to be matched pairwise.

    Lines are shuffled once, by customer. To handle skew, hot customers are salted by article, and
    hot articles are pre-aggregated by invoice time to at most two rows per minute. Detecting hot
    keys takes an extra scan of three columns, so `lines` should be cheap to re-read.
    """
    movements = clean_lines(lines, date_pattern, keep_cancellations=True).select(
        *_ARTICLE_KEY, "invoiced_at", col("quantity").cast("bigint")
    )
    hot_customers, hot_articles = _find_hot_keys(lines)
    if hot_articles:
        is_hot = _article_hash().isin(hot_articles)
        movements = movements.filter(~is_hot).unionByName(
            _aggregate_by_invoice_time(movements.filter(is_hot))
        )
    spread_by = ["customer_id"]
    if hot_customers:
        salt = when(col("customer_id").isin(hot_customers), _article_hash())
        movements = movements.withColumn("salt", salt)
        spread_by.append("salt")
    articles = _article_totals(movements, spread_by)
    price = to_ticks(col("unit_price"))
    bought = col("bought")
    return (
        articles.groupBy("customer_id")
        .agg(
            from_ticks(F.sum(bought * price)).alias("monetary"),
            F.sum("returned").alias("returned_units"),
            F.sum("unmatched").alias("unmatched_units"),
            from_ticks(F.sum((bought - col("returned")) * price)).alias("net_monetary"),
        )
        .filter(col("monetary") > 0)
    )


def _article_totals(movements: DataFrame, spread_by: list[str]) -> DataFrame:
    """Compute `bought`, `returned` and `unmatched` units per article with a single shuffle.

    Totals come from the last row of each article's window. A `groupBy` would hold all of a task's
    articles in memory in addition to its sorted rows.
    """
    article_window = Window.partitionBy(*spread_by, "stock_code", "unit_price")
    ordered_window = article_window.orderBy("invoiced_at", desc("quantity"))
    running_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    quantity = col("quantity")
    balance = col("balance")
    window_cols = {
        "bought": F.sum(greatest(quantity, lit(0))).over(running_window),
        "balance": F.sum(quantity).over(running_window),
        "is_last": lead(quantity).over(ordered_window).isNull(),
    }
    has_deficit = (quantity < 0) & (balance < 0)
    cancelled = col("bought") - balance
    unmatched = when(col("stock_code").isNull(), cancelled).otherwise(
        greatest(-F.min(balance).over(article_window), lit(0))
    )
    return (
        movements.repartition(*spread_by)
        .withColumns(window_cols)
        .filter(col("is_last") | has_deficit)
        .withColumn("unmatched", unmatched)
        .filter("is_last")
        .withColumn("returned", cancelled - col("unmatched"))
        .select(*_ARTICLE_KEY, "bought", "returned", "unmatched")
    )


def _aggregate_by_invoice_time(movements: DataFrame) -> DataFrame:
    """Aggregate to at most one purchase and one cancellation per article and invoice time."""
    return (
        movements.groupBy(*_ARTICLE_KEY, "invoiced_at", col("quantity") > 0)
        .agg(F.sum("quantity").alias("quantity"))
        .select(movements.columns)
    )


def _find_hot_keys(lines: DataFrame) -> tuple[list[int], list[int]]:
    """Return the ids of hot customers and the hashes of hot articles.

    Hot keys are estimated from a sample, which affects the query plan but never the result.
    """
    num_partitions = int(lines.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    max_hot_keys = int(num_partitions / _HOT_KEY_SHARE)
    # Fetch the rollup's grand total plus the maximum possible number of hot customers and articles.
    top_counts = (
        lines.select(*_ARTICLE_KEY)
        .filter(isnotnull("customer_id"))
        .sample(_SAMPLED_SHARE, seed=0)
        .rollup("customer_id", _article_hash().alias("article"))
        .agg(count("*").alias("samples"))
        .filter(col("samples") >= _MIN_HOT_KEY_SAMPLES)
        .orderBy(desc("samples"))
        .take(1 + 2 * max_hot_keys)
    )
    hot_keys = [
        row for row in top_counts if row.samples * max_hot_keys >= top_counts[0].samples
    ]
    customer_ids = {row.customer_id for row in hot_keys if row.customer_id is not None}
    return sorted(customer_ids), [
        row.article for row in hot_keys if row.article is not None
    ]


def _article_hash() -> Column:
    return xxhash64(*_ARTICLE_KEY)
