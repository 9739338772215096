"""Helpers for running NumPy functions on Arrow batches inside Spark tasks."""

import math
from collections.abc import Callable, Iterator, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

_MAX_PARTIALS_PER_FETCH = 64


def as_matrix(batch: pa.RecordBatch | pa.Table, columns: Sequence[str]) -> np.ndarray:
    """Convert non-null numeric columns to a float64 matrix with one row per column."""
    return np.array([batch[column].to_numpy() for column in columns], dtype=float)


class Passes:
    """Runs repeated aggregations over numeric rows, each producing one small array.

    Model parameters change on every pass. Embedding them in column expressions would make Spark
    analyse and optimise a large plan each time; passing them to NumPy keeps the plan to one scan.
    """

    def __init__(self, rows: DataFrame):
        self._rows = rows
        self._partitions = rows.rdd.getNumPartitions()

    def fold(
        self,
        summarise: Callable[[np.ndarray], np.ndarray],
        combine: Callable[[np.ndarray, np.ndarray], np.ndarray] = np.add,
    ) -> np.ndarray:
        """Apply `summarise` to each batch, in `as_matrix` layout, and tree-reduce the results."""
        columns = self._rows.columns
        zero_value = summarise(np.empty((len(columns), 0))).astype(float)

        def reduce_to_batch(
            summaries: Iterator[np.ndarray],
        ) -> Iterator[pa.RecordBatch]:
            yield pa.record_batch(
                {"summary": [reduce(combine, summaries, zero_value).tobytes()]}
            )

        def deserialize(summary: bytes) -> np.ndarray:
            return np.frombuffer(summary).reshape(zero_value.shape)

        def aggregate_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            return reduce_to_batch(
                summarise(as_matrix(batch, columns)) for batch in batches
            )

        def merge_partials(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            return reduce_to_batch(
                deserialize(value.as_py())
                for batch in batches
                for value in batch["summary"]
            )

        partials = self._rows.mapInArrow(aggregate_partition, "summary binary")
        if self._partitions > _MAX_PARTIALS_PER_FETCH:
            num_reducers = min(math.isqrt(self._partitions), _MAX_PARTIALS_PER_FETCH)
            partials = partials.repartition(num_reducers).mapInArrow(
                merge_partials, "summary binary"
            )
        return reduce(
            combine,
            (deserialize(row.summary) for row in partials.collect()),
            zero_value,
        )


def with_computed_columns(
    rows: DataFrame,
    input_cols: Sequence[str],
    compute: Callable[[np.ndarray], Sequence[np.ndarray]],
    output_ddl: str,
) -> DataFrame:
    """Append the columns declared in `output_ddl` by applying `compute` to an `input_cols` matrix."""
    schema = StructType([*rows.schema, *StructType.fromDDL(output_ddl)])
    names = schema.names

    def append_columns(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            new_columns = map(pa.array, compute(as_matrix(batch, input_cols)))
            yield pa.record_batch([*batch.columns, *new_columns], names=names)

    return rows.mapInArrow(append_columns, schema)
