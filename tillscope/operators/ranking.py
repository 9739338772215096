"""Customer rankings, quintile scores, outlier detection and feature drift."""

from collections.abc import Sequence
from datetime import date
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    col,
    concat_ws,
    count_if,
    desc,
    greatest,
    inline,
    lit,
    log,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from tillscope.defaults import FEATURES
from tillscope.functions.money import round_money, to_ticks
from tillscope.operators.ordered import (
    SortedBlocks,
    exact_quantiles,
    top_n_with_rank,
    running_count,
    running_sum,
)
from tillscope.operators.rfm import value_snapshots
from tillscope.support.workspace import materialize

_MIN_BIN_SHARE = 0.0001


def with_rounded_monetary(rfm_df: DataFrame) -> DataFrame:
    return rfm_df.withColumn("monetary", round_money(col("monetary")))


def highest_spend_first() -> list[Column]:
    return [desc("monetary"), asc("customer_id")]


def top_spenders(rfm_df: DataFrame, count: int = 5) -> DataFrame:
    """Return the top `count` customers by monetary value, with their `spend_rank`."""
    return top_n_with_rank(
        with_rounded_monetary(rfm_df), highest_spend_first(), count, "spend_rank"
    )


def revenue_concentration(rfm_df: DataFrame) -> DataFrame:
    """Rank customers by spend and compute the cumulative customer and revenue share at each rank."""
    spend_df = with_rounded_monetary(rfm_df.select("customer_id", "monetary"))
    blocks = SortedBlocks(spend_df, [], highest_spend_first())
    ticks = to_ticks(col("monetary"))
    customer_count, total_ticks = blocks.rows.agg(
        F.count("*"), zeroifnull(F.sum(ticks))
    ).first()
    return blocks.scan(
        spend_rank=running_count(), ticks_so_far=running_sum(ticks)
    ).select(
        "customer_id",
        "monetary",
        "spend_rank",
        (col("spend_rank") / customer_count).alias("customer_share"),
        try_divide("ticks_so_far", lit(total_ticks)).alias("revenue_share"),
    )


def _bin_index(value: Column, edges: Sequence[float]) -> Column:
    return sum(((value > edge).cast("int") for edge in edges), lit(0))


def quintile_scores(rfm_df: DataFrame) -> DataFrame:
    """Compute RFM quintile scores from 1 to 5 and concatenate them into `rfm_code`.

    A score increases by one for every full 20% of customers with a strictly worse value. At least
    j/5 of customers are worse exactly when the value exceeds the j/5 quantile, so four exact
    quantiles per feature are enough and no global ranking is needed.
    """
    features_df = materialize(
        rfm_df.select(
            "customer_id",
            (-col("recency")).alias("r_score"),
            col("frequency").alias("f_score"),
            round_money(col("monetary")).alias("m_score"),
        )
    )
    score_cols = features_df.columns[1:]
    edges = exact_quantiles(
        features_df, score_cols, [Fraction(quintile, 5) for quintile in range(1, 5)]
    )
    return features_df.withColumns(
        {name: 1 + _bin_index(col(name), edges[name]) for name in score_cols}
    ).withColumn("rfm_code", concat_ws("", *score_cols))


def upper_outliers(
    rfm_df: DataFrame,
    features: Sequence[str] = ("frequency", "monetary"),
    iqr_multiplier: float = 3.0,
) -> DataFrame:
    """Return one row per customer and feature whose value exceeds `Q3 + iqr_multiplier * IQR`."""
    rfm_df = materialize(with_rounded_monetary(rfm_df).select("customer_id", *features))
    quartiles = exact_quantiles(rfm_df, features, [Fraction(1, 4), Fraction(3, 4)])

    def build_fence_struct(feature: str) -> Column:
        q1, q3 = quartiles[feature] or (0.0, 0.0)
        return struct(
            lit(feature).alias("feature"),
            col(feature).cast("double").alias("feature_value"),
            round_money(lit(q3 + iqr_multiplier * (q3 - q1))).alias("upper_fence"),
        )

    unpivoted_df = rfm_df.select(
        "customer_id", inline(array(*map(build_fence_struct, features)))
    )
    return unpivoted_df.filter(col("feature_value") > col("upper_fence"))


def feature_drift(
    clean_df: DataFrame, baseline_date: date, current_date: date
) -> DataFrame:
    """Compute each feature's population stability index (PSI) between two dates.

    Values are binned by the baseline's deciles.
    """
    snapshots_df = materialize(
        with_rounded_monetary(value_snapshots(clean_df, [baseline_date, current_date]))
    )
    is_baseline, is_current = (
        col("snapshot_date") == day for day in (baseline_date, current_date)
    )
    probabilities = [Fraction(decile, 10) for decile in range(1, 10)]
    edges = exact_quantiles(snapshots_df.filter(is_baseline), FEATURES, probabilities)

    bin_counts_df = (
        snapshots_df.withColumns(
            {name: _bin_index(col(name), edges[name]) for name in FEATURES}
        )
        .unpivot("snapshot_date", list(FEATURES), "feature", "bin")
        .groupBy("feature", "bin")
        .agg(count_if(is_baseline).alias("then"), count_if(is_current).alias("now"))
    )

    def compute_bin_share(count: str) -> Column:
        total = F.sum(count).over(Window.partitionBy("feature"))
        return when(total > 0, greatest(col(count) / total, lit(_MIN_BIN_SHARE)))

    baseline_share = compute_bin_share("then")
    current_share = compute_bin_share("now")
    psi_terms_df = bin_counts_df.withColumn(
        "term", (current_share - baseline_share) * log(current_share / baseline_share)
    )

    def summarise_drift(feature: str) -> Column:
        def sum_over_bins(column: str) -> Column:
            return F.sum(when(col("feature") == feature, col(column)))

        return struct(
            lit(feature).alias("feature"),
            zeroifnull(sum_over_bins("then")).alias("baseline_customers"),
            zeroifnull(sum_over_bins("now")).alias("current_customers"),
            sum_over_bins("term").alias("stability_index"),
        )

    return psi_terms_df.agg(
        array(*map(summarise_drift, FEATURES)).alias("drift")
    ).select(inline("drift"))
