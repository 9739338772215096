"""Scale the RFM features so that monetary value does not dominate distance calculations."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    greatest,
    inline,
    lit,
    log1p,
    stddev_samp,
    struct,
    when,
)

from tillscope.defaults import FEATURES

SCALED_FEATURES = tuple(f"scaled_{feature}" for feature in FEATURES)
LOG_FEATURES = tuple(f"log_{feature}" for feature in FEATURES)


def _stable_stddev(value: Column) -> Column:
    """Return the sample standard deviation, avoiding floating-point error for constant columns."""
    is_constant = (count(value) > 1) & (F.min(value) == F.max(value))
    return when(is_constant, 0.0).otherwise(stddev_samp(value))


def feature_statistics(rfm_df: DataFrame) -> DataFrame:
    """Return one row per feature with its count, mean, sample standard deviation, min and max."""

    def describe(feature: str) -> Column:
        value = col(feature).cast("double")
        return struct(
            lit(feature).alias("feature"),
            count("*").alias("customers"),
            avg(value).alias("mean_value"),
            _stable_stddev(value).alias("std_dev"),
            F.min(value).alias("min_value"),
            F.max(value).alias("max_value"),
        )

    feature_stats = array(*map(describe, FEATURES)).alias("described")
    return rfm_df.agg(feature_stats).select(inline("described"))


@dataclass(frozen=True)
class Scaler:
    """Divides columns by their sample standard deviations, without centring them.

    A column whose standard deviation is zero or undefined is scaled to 0.
    """

    columns: Sequence[str]
    deviations: Sequence[float]

    @classmethod
    def fit(cls, df: DataFrame, columns: Sequence[str] = FEATURES) -> "Scaler":
        stddevs = df.agg(
            *(_stable_stddev(col(column).cast("double")) for column in columns)
        ).first()
        return cls(columns, [stddev or 0.0 for stddev in stddevs])

    def transform(
        self, df: DataFrame, output_cols: Sequence[str] = SCALED_FEATURES
    ) -> DataFrame:
        """Add the scaled columns as `output_cols`."""
        scaled_cols = [
            col(column) / stddev if stddev else lit(0.0)
            for column, stddev in zip(self.columns, self.deviations)
        ]
        return df.withColumns(dict(zip(output_cols, scaled_cols)))

    def scale(self, point: Sequence[float]) -> list[float]:
        return [
            x / stddev if stddev else 0.0 for x, stddev in zip(point, self.deviations)
        ]

    def unscale(self, point: Sequence[float]) -> list[float]:
        return [float(x * stddev) for x, stddev in zip(point, self.deviations)]


def with_scaled_features(rfm_df: DataFrame) -> DataFrame:
    """Add `SCALED_FEATURES`. The input is read twice, so it should be materialized."""
    return Scaler.fit(rfm_df).transform(rfm_df)


def with_log_features(rfm_df: DataFrame) -> DataFrame:
    """Add `LOG_FEATURES`: the log1p of each feature, with negative inputs clipped to 0."""
    log_cols = (log1p(greatest(col(feature), lit(0))) for feature in FEATURES)
    return rfm_df.withColumns(dict(zip(LOG_FEATURES, log_cols)))
