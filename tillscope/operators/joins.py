"""Many-to-one lookup joins for skewed data, where one key may account for a third of the rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, desc

_SAMPLED_SHARE = 0.02
_MAX_HOT_KEYS = 100
_MIN_HOT_KEY_SAMPLES = 10


def fits_broadcast(df: DataFrame) -> bool:
    """Whether Spark's estimate of the table is within `spark.sql.autoBroadcastJoinThreshold`."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return (
        int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()) <= threshold
    )


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    key: str,
    how: str,
    extra_keys: Sequence[str] = (),
) -> DataFrame:
    """Join each row of `df` to its single match in `lookup_df`; `how` is `inner` or `left`.

    The lookup table is broadcast if it fits the threshold. Otherwise, only its rows for the top 100
    hot keys are broadcast, so those keys, including a hot null key, are never shuffled. Other rows
    are joined without salting, which avoids shuffling a table bucketed by the join key. Hot keys
    are estimated from a sample, which affects the query plan but never the result; `df` should be
    cheap to re-read.

    `extra_keys` lists additional join columns, for a lookup table with a few versions per key.
    """
    join_keys = [key, *extra_keys]
    if fits_broadcast(lookup_df):
        return df.join(broadcast(lookup_df), join_keys, how)
    hot_keys = [] if df.isStreaming else _find_hot_keys(df, key)
    if not hot_keys:
        return df.join(lookup_df, join_keys, how)
    in_hot_keys = col(key).isin([value for value in hot_keys if value is not None])
    is_hot = col(key).isNull() | in_hot_keys
    hot_joined = df.filter(is_hot).join(
        broadcast(lookup_df.filter(in_hot_keys)), join_keys, how
    )
    return df.filter(~is_hot).join(lookup_df, join_keys, how).unionByName(hot_joined)


def _find_hot_keys(df: DataFrame, key: str) -> list:
    counts = df.select(key).sample(_SAMPLED_SHARE, seed=0).groupBy(key).count()
    hot_key_counts = counts.filter(col("count") >= _MIN_HOT_KEY_SAMPLES)
    return [
        row[key] for row in hot_key_counts.orderBy(desc("count")).take(_MAX_HOT_KEYS)
    ]
