"""Ranks, running totals and exact quantiles over groups that are too large for one task."""

import math
from collections.abc import Callable, Sequence
from fractions import Fraction
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    row_number,
    spark_partition_id,
    struct,
)

from tillscope.support.workspace import Scratch

_BLOCK_COLUMN = "sorted_block"


class RunningAggregate(NamedTuple):
    """An input column, its aggregate function, and a function to merge two partial aggregates."""

    value: Column | str
    aggregate: Callable[[Column | str], Column]
    combine: Callable[[Column, Column], Column]


def running_sum(value: Column | str) -> RunningAggregate:
    return RunningAggregate(
        value, F.sum, lambda left, right: coalesce(left + right, left, right)
    )


def running_count() -> RunningAggregate:
    """Return a running aggregate for the 1-based row number within each group."""
    return running_sum(lit(1))


def running_min(value: Column | str) -> RunningAggregate:
    return RunningAggregate(value, F.min, least)


def running_max(value: Column | str) -> RunningAggregate:
    return RunningAggregate(value, F.max, greatest)


class SortedBlocks:
    """Rows range-partitioned into similarly sized blocks by group and sort order.

    A window function processes a whole group in one task. Here a large group spans many blocks,
    each scanned independently, and only per-block aggregates are carried forward. The blocks are
    materialized so that downstream stages and retries see the same partition boundaries.
    Group columns must not be null.
    """

    def __init__(
        self,
        rows: DataFrame,
        group_cols: Sequence[str],
        order: Sequence[Column | str],
        scratch: Scratch | None = None,
    ):
        self._groups = list(group_cols)
        self._order = list(order)
        blocks_df = rows.repartitionByRange(*group_cols, *order).withColumn(
            _BLOCK_COLUMN, spark_partition_id()
        )
        self._blocks = (scratch or Scratch()).keep(blocks_df)

    @property
    def rows(self) -> DataFrame:
        """The materialized rows, for aggregating without recomputing the input."""
        return self._blocks.drop(_BLOCK_COLUMN)

    def scan(self, **columns: RunningAggregate) -> DataFrame:
        """Add running aggregates from the start of each group through the current row."""
        block_keys = [*self._groups, _BLOCK_COLUMN]
        block_window = Window.partitionBy(*block_keys).orderBy(*self._order)
        running_window = block_window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        partial_df = self._blocks.withColumns(
            {
                name: agg.aggregate(agg.value).over(running_window)
                for name, agg in columns.items()
            }
        )
        # Safe to broadcast: only a block's first group can start in an earlier block, so there is
        # at most one carry-over row per block.
        carryover_df = broadcast(self._carried(columns))
        combined_cols = (
            agg.combine(col("carried")[name], col(name)).alias(name)
            for name, agg in columns.items()
        )
        return partial_df.join(carryover_df, block_keys, "left").select(
            *self.rows.columns, *combined_cols
        )

    def _carried(self, columns: dict[str, RunningAggregate]) -> DataFrame:
        """For each block that continues a group, aggregate that group's preceding blocks."""
        block_totals_df = self._blocks.groupBy(*self._groups, _BLOCK_COLUMN).agg(
            *(agg.aggregate(agg.value).alias(name) for name, agg in columns.items())
        )
        group_window = Window.partitionBy(*self._groups).orderBy(_BLOCK_COLUMN)
        preceding_window = group_window.rowsBetween(Window.unboundedPreceding, -1)
        carryover = struct(
            *(
                agg.aggregate(name).over(preceding_window).alias(name)
                for name, agg in columns.items()
            )
        )
        return (
            block_totals_df.withColumns(
                {"carried": carryover, "nth_block": row_number().over(group_window)}
            )
            .filter("nth_block > 1")
            .select(*self._groups, _BLOCK_COLUMN, "carried")
        )


def exact_quantiles(
    rows: DataFrame, columns: Sequence[str], probabilities: Sequence[Fraction]
) -> dict[str, list[float]]:
    """Return nearest-rank quantiles per column: the values at 1-based ascending rank `ceil(p * n)`.

    The columns must not contain nulls. Empty input yields an empty list for every column.
    """
    count = rows.count()
    if count == 0:
        return {column: [] for column in columns}
    positions = [math.ceil(p * count) for p in probabilities]
    histogram_df = (
        rows.select(*(col(column).cast("double") for column in columns))
        .unpivot([], list(columns), "name", "value")
        .groupBy("name", "value")
        .count()
    )
    quantiles_df = (
        SortedBlocks(histogram_df, ["name"], ["value"])
        .scan(reached=running_sum("count"))
        .withColumn("position", explode(lit(positions)))
        .filter("reached - count < position AND position <= reached")
    )
    quantiles = {(row.name, row.position): row.value for row in quantiles_df.collect()}
    return {
        column: [quantiles[column, position] for position in positions]
        for column in columns
    }


def top_n_with_rank(
    rows: DataFrame, order: Sequence[Column], count: int, rank_col: str
) -> DataFrame:
    """Return the top `count` rows with a 1-based rank as the first column.

    The limit is applied first, so the unpartitioned window only processes those rows.
    """
    top_df = rows.orderBy(*order).limit(count)
    return top_df.select(
        row_number().over(Window.orderBy(*order)).alias(rank_col), *rows.columns
    )
