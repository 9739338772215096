"""Helpers for building and collecting DataFrames and controlling their query plans."""

from collections.abc import Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql.functions import array, explode, lit, struct
from pyspark.sql.types import StructType


def with_column_evaluated_once(
    df: DataFrame, name: str, expression: Column
) -> DataFrame:
    """Add an expensive column so that it is evaluated only once per row.

    After a plain `withColumn`, the optimiser inlines the expression into every filter on the column.
    Wrapping it in a single-value generator blocks that predicate pushdown.
    """
    return df.withColumn(name, explode(array(expression)))


def repartition_for_exchange_reuse(
    df: DataFrame, *partition_cols: Column | str
) -> DataFrame:
    """Repartition an expensive DataFrame so that branches of one plan reuse the same exchange.

    This also works for streams, which cannot be cached. Spark runs identical shuffles only once.
    The generator keeps them identical by blocking predicate pushdown and column pruning for
    branches that read multiple columns.
    """
    return with_column_evaluated_once(
        df.repartition(*partition_cols), "whole", struct("*")
    ).select("whole.*")


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def collect_bounded(df: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect a small result, such as model parameters, and raise if it exceeds `limit` rows."""
    rows = df.limit(limit + 1).collect()
    if len(rows) > limit:
        raise ValueError(f"expected at most {limit} {description}")
    return rows


def collect_distinct_values(
    df: DataFrame, column: Column | str, description: str, limit: int = 100_000
) -> list:
    """Return the sorted distinct values of a low-cardinality column, such as release times."""
    return sorted(
        row[0]
        for row in collect_bounded(df.select(column).distinct(), limit, description)
    )


def create_small_dataframe(
    spark: SparkSession, rows: Sequence[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame, e.g. of model parameters, that is read without Python workers."""
    struct_type = StructType.fromDDL(schema)
    columns = [
        pa.array([row[index] for row in rows]) for index in range(len(struct_type))
    ]
    return spark.createDataFrame(
        pa.table(columns, names=struct_type.names), struct_type
    )


def create_empty_dataframe(spark: SparkSession, schema: str) -> DataFrame:
    """Create an empty DataFrame that lets the optimiser eliminate joins and unions with it."""
    null_struct = lit(None).cast(f"struct<{schema}>").alias("columns")
    return spark.range(0).select(null_struct).select("columns.*").limit(0)
