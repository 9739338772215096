"""Personalised product recommendations from a linear item-item model.

Implements EASE from Steck, "Embarrassingly Shallow Autoencoders for Sparse Data" (2019). Training
needs only the product co-occurrence (Gram) matrix, which counts the buyers of each product pair.
The matrix stays distributed: it is built, inverted and applied in blocks of rows called bands.
Customer baskets are materialized once, in shards. Each task holds either a band or its shards in
memory and streams the other side from storage, so neither is replicated through a shuffle.
"""

from collections.abc import Iterator
from contextlib import ExitStack
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, lit, pmod, xxhash64

from tillscope.support.frames import collect_bounded, create_small_dataframe
from tillscope.support.workspace import Scratch, materialize

_MAX_PRODUCTS = 1_000_000
# Customers with more products than this are down-weighted so that wholesalers do not dominate.
_TYPICAL_PRODUCTS = 10
_BASKETS_PER_STEP = 512
_PIVOTS_PER_PASS = 3
_COUNTING_TASKS_PER_CORE = 4
_BAND_SCHEMA = "band long, cells binary"


def recommend_products(
    purchases: DataFrame,
    count: int = 10,
    *,
    penalty: float = 400.0,
    band_cells: int = 1 << 21,
    shard_purchases: int = 2_000_000,
) -> DataFrame:
    """Recommend the top `count` unpurchased products for each customer in `purchases`.

    Returns `customer_id`, a 1-based `product_rank` and `stock_code`. The model has one weight per
    product pair. Ties are broken by buyer count, then by stock code. Each task processes a band of
    about `band_cells` weights and a customer shard with about `shard_purchases` purchases.
    """
    spark = purchases.sparkSession
    with Scratch() as scratch:
        interactions = scratch.keep(
            purchases.select("customer_id", "stock_code").dropna().distinct()
        )
        buyer_counts = collect_bounded(
            interactions.groupBy("stock_code").count(), _MAX_PRODUCTS, "products"
        )
        codes = [
            code for code, _ in sorted(buyer_counts, key=lambda row: (-row[1], row[0]))
        ]
        catalogue = create_small_dataframe(
            spark, list(enumerate(codes)), "product int, stock_code string"
        )
        if not codes:
            rank = lit(1).alias("product_rank")
            return materialize(interactions.select("customer_id", rank, "stock_code"))
        band_height = max(1, band_cells // len(codes))
        bands = [
            slice(start, min(start + band_height, len(codes)))
            for start in range(0, len(codes), band_height)
        ]
        cores = spark.sparkContext.defaultParallelism
        min_shards = -(-sum(row[1] for row in buyer_counts) // shard_purchases)
        parallelism = min(cores, max(min_shards, len(bands)))
        indexed = interactions.join(broadcast(catalogue), "stock_code").drop(
            "stock_code"
        )
        shards = materialize(
            _build_basket_shards(indexed, -(-min_shards // parallelism) * parallelism),
            "shard",
        )
    partition_count = min(
        min_shards, -(-_COUNTING_TASKS_PER_CORE * cores // len(bands))
    )
    inverse = _invert_matrix(
        _build_gram_matrix(shards.coalesce(partition_count), bands, penalty), bands
    )
    return (
        _top_unpurchased_products(shards, inverse, bands, count)
        .join(broadcast(catalogue), "product")
        .select("customer_id", "product_rank", "stock_code")
    )


def with_later_purchases(
    recommendations: DataFrame, later_purchases: DataFrame
) -> DataFrame:
    """Add `bought_later`, which flags recommendations the customer bought in `later_purchases`."""
    join_keys = ["customer_id", "stock_code"]
    purchased = (
        later_purchases.select(join_keys)
        .distinct()
        .withColumn("bought_later", lit(True))
    )
    joined = recommendations.join(purchased, join_keys, "left").fillna(
        {"bought_later": False}
    )
    return joined.select(*recommendations.columns, "bought_later")


def _build_basket_shards(interactions: DataFrame, shard_count: int) -> DataFrame:
    """Return one row per shard with its `customers`, basket `sizes` and concatenated `products`.

    Baskets are sorted by descending size, and the products in each basket by ascending index.
    """

    def pack_shard(key: tuple, rows: pa.Table) -> pa.Table:
        encoded_ids = pc.dictionary_encode(rows["customer_id"].combine_chunks())
        customer_indices = encoded_ids.indices.to_numpy()
        products = rows["product"].to_numpy()
        sizes = np.bincount(customer_indices).astype(np.int32)
        order = np.argsort(-sizes, kind="stable")
        customers = encoded_ids.dictionary.take(order)
        return pa.table(
            {
                "shard": [key[0]],
                "customers": pa.ListArray.from_arrays([0, len(customers)], customers),
                "sizes": [sizes[order].tobytes()],
                "products": [
                    products[
                        np.lexsort((products, order.argsort()[customer_indices]))
                    ].tobytes()
                ],
            }
        )

    id_type = interactions.schema["customer_id"].dataType.simpleString()
    schema = f"shard long, customers array<{id_type}>, sizes binary, products binary"
    sharded = interactions.withColumn(
        "shard", pmod(xxhash64("customer_id"), lit(shard_count))
    )
    return (
        sharded.repartition(shard_count, "shard")
        .groupBy("shard")
        .applyInArrow(pack_shard, schema)
    )


def _streamed_cross_join(streamed: DataFrame, buffered: DataFrame) -> DataFrame:
    """Cross join, with each task holding a `buffered` partition while scanning a `streamed` one."""
    return streamed.crossJoin(buffered.hint("shuffle_replicate_nl"))


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Scalar, ...]]:
    return (row for batch in batches for row in zip(*batch.columns))


def _unpack_integers(packed: pa.BinaryScalar) -> np.ndarray:
    return np.frombuffer(packed.as_buffer(), np.int32)


def _unpack_matrix(cells: pa.BinaryScalar, rows: slice) -> np.ndarray:
    return np.frombuffer(cells.as_buffer(), np.float32).reshape(
        rows.stop - rows.start, -1
    )


def _pack_band(band: pa.Scalar, matrix: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch(
        {"band": [band], "cells": [np.asarray(matrix, np.float32).tobytes()]}
    )


def _build_gram_matrix(
    shards: DataFrame, bands: list[slice], penalty: float
) -> DataFrame:
    """Build the weighted product co-occurrence matrix and add the L2 `penalty` to its diagonal."""

    def count_cooccurrences(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for band, shard_rows in groupby(_rows(batches), key=lambda row: row[-1]):
            rows = bands[band.as_py()]
            cooccurrences = np.zeros((rows.stop - rows.start, bands[-1].stop))
            for sizes, products, _ in shard_rows:
                _accumulate_cooccurrences(
                    cooccurrences,
                    rows,
                    _unpack_integers(sizes),
                    _unpack_integers(products),
                )
            yield _pack_band(band, cooccurrences)

    def merge_partial_counts(
        key: tuple, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        rows = bands[key[0].as_py()]
        total = penalty * np.eye(rows.stop - rows.start, bands[-1].stop, rows.start)
        for cells in (cells for batch in batches for cells in batch["cells"]):
            total += _unpack_matrix(cells, rows)
        yield _pack_band(key[0], total)

    band_ids = shards.sparkSession.range(len(bands), numPartitions=len(bands))
    pairs = _streamed_cross_join(shards.select("sizes", "products"), band_ids)
    partial_counts = pairs.mapInArrow(count_cooccurrences, _BAND_SCHEMA).repartition(
        len(bands), "band"
    )
    return partial_counts.groupBy("band").applyInArrow(
        merge_partial_counts, _BAND_SCHEMA
    )


def _accumulate_cooccurrences(
    cooccurrences: np.ndarray, rows: slice, sizes: np.ndarray, products: np.ndarray
) -> None:
    """Add the baskets' weighted counts for the products in `rows` to `cooccurrences`, in place."""
    ends = sizes.cumsum()
    weights = np.minimum(1, _TYPICAL_PRODUCTS / sizes) ** 0.5
    positions = np.flatnonzero((products >= rows.start) & (products < rows.stop))
    positions = positions[products[positions].argsort(kind="stable")]
    band_products, group_starts = np.unique(products[positions], return_index=True)
    for product, buyers in zip(
        band_products, np.split(ends.searchsorted(positions, "right"), group_starts[1:])
    ):
        lengths = sizes[buyers]
        item_positions = np.repeat(
            ends[buyers] - lengths.cumsum(), lengths
        ) + np.arange(lengths.sum())
        cooccurrences[product - rows.start] += np.bincount(
            products[item_positions],
            np.repeat(weights[buyers], lengths),
            cooccurrences.shape[1],
        )


def _invert_matrix(matrix: DataFrame, bands: list[slice]) -> DataFrame:
    """Invert the matrix by block Gauss-Jordan elimination, a few bands per pass.

    The matrix is positive definite, so no row swaps are needed.
    """
    with ExitStack() as previous_pass:
        for first_band in range(0, len(bands), _PIVOTS_PER_PASS):
            scratch = Scratch()
            matrix = scratch.keep(matrix, "band")
            previous_pass.close()
            previous_pass.enter_context(scratch)
            matrix = _eliminate_bands(matrix, bands, first_band)
        return materialize(matrix, "band")


def _eliminate_bands(
    matrix: DataFrame, bands: list[slice], first_band: int
) -> DataFrame:
    """Run one elimination pass, pivoting on up to `_PIVOTS_PER_PASS` bands starting at `first_band`."""

    def eliminate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for band, pairs in groupby(_rows(batches), key=lambda row: row[0]):
            rows, pivots = bands[band.as_py()], {}
            for _, cells, pivot_id, pivot in pairs:
                band_rows = _unpack_matrix(cells, rows)
                pivots[pivot_id.as_py()] = _unpack_matrix(
                    pivot, bands[pivot_id.as_py()]
                )
            for pivot_id in sorted(pivots):
                pivot_slice, pivot_rows = bands[pivot_id], pivots.pop(pivot_id)
                pivot_inv = np.linalg.inv(pivot_rows[:, pivot_slice])
                band_rows = _apply_pivot(
                    None if rows == pivot_slice else band_rows,
                    pivot_rows,
                    pivot_inv,
                    pivot_slice,
                )
                pivots = {
                    i: _apply_pivot(pending, pivot_rows, pivot_inv, pivot_slice)
                    for i, pending in pivots.items()
                }
            yield _pack_band(band, band_rows)

    # Each task reads the pivot bands directly from storage to avoid accumulating broadcasts.
    matrix = matrix.select("band", "cells")
    pivots = matrix.filter(
        col("band").between(first_band, first_band + _PIVOTS_PER_PASS - 1)
    )
    pairs = _streamed_cross_join(matrix, pivots.toDF("number", "pivot").coalesce(1))
    return pairs.mapInArrow(eliminate, _BAND_SCHEMA)


def _apply_pivot(
    other_rows: np.ndarray | None,
    pivot_rows: np.ndarray,
    pivot_inv: np.ndarray,
    pivot_slice: slice,
) -> np.ndarray:
    """Apply one elimination step to `other_rows`, or to `pivot_rows` if `other_rows` is None.

    The `pivot_slice` columns of the result hold the corresponding columns of the partial inverse.
    """
    factors = (
        pivot_inv if other_rows is None else -other_rows[:, pivot_slice] @ pivot_inv
    )
    result = factors @ pivot_rows
    if other_rows is not None:
        result += other_rows
    result[:, pivot_slice] = factors
    return result


def _top_unpurchased_products(
    shards: DataFrame, inverse: DataFrame, bands: list[slice], count: int
) -> DataFrame:
    """Return each customer's top `count` unpurchased products, updated incrementally per band."""

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        top_k_by_shard: dict[int, _TopKProducts] = {}
        for band, cells, shard, customers, sizes, products in _rows(batches):
            if shard.as_py() not in top_k_by_shard:
                top_k_by_shard[shard.as_py()] = _TopKProducts(customers.values, count)
            rows = bands[band.as_py()]
            cost_chunks = _costs(
                _unpack_matrix(cells, rows),
                rows,
                _unpack_integers(sizes),
                _unpack_integers(products),
            )
            for chunk, costs in cost_chunks:
                top_k_by_shard[shard.as_py()].consider(chunk, costs, rows.start)
        return (top_k.offers() for top_k in top_k_by_shard.values())

    id_type = shards.schema["customers"].dataType.elementType.simpleString()
    return _streamed_cross_join(
        inverse.select("band", "cells").coalesce(1),
        shards.select("shard", "customers", "sizes", "products"),
    ).mapInArrow(
        score_partition, f"customer_id {id_type}, product_rank int, product int"
    )


def _costs(
    inverse: np.ndarray, rows: slice, sizes: np.ndarray, products: np.ndarray
) -> Iterator[tuple[slice, np.ndarray]]:
    """Yield each chunk of customers with the costs (negated scores) of the products in `rows`.

    Dividing a row of the inverse by its diagonal entry gives the negated coefficients of that
    product's ridge regression on all other products.
    """
    weights = (inverse.T / inverse[:, rows].diagonal()).astype(np.float32, order="C")
    # An infinite cost excludes products that the customer has already bought.
    np.fill_diagonal(weights[rows], np.inf)
    starts = sizes.cumsum() - sizes
    for chunk_start in range(0, len(sizes), _BASKETS_PER_STEP):
        chunk = slice(chunk_start, chunk_start + _BASKETS_PER_STEP)
        costs = weights[products[starts[chunk]]]
        # Baskets are sorted by descending size, so those with an item at a given offset form a prefix.
        basket_counts = np.searchsorted(
            -sizes[chunk], -np.arange(1, sizes[chunk_start])
        )
        for offset, basket_count in enumerate(basket_counts, 1):
            costs[:basket_count] += weights[
                products[starts[chunk_start : chunk_start + basket_count] + offset]
            ]
        yield chunk, costs


class _TopKProducts:
    """Tracks the lowest-cost products seen so far for each customer in a shard.

    Products are indexed by descending buyer count, so ties are broken by lowest index.
    """

    def __init__(self, customers: pa.Array, count: int):
        # Copy the array, since a view would keep the entire source batch in memory.
        self._customers = pa.concat_arrays([customers])
        self._costs = np.full((len(customers), count), np.inf, np.float32)
        self._products = np.zeros(self._costs.shape, np.int32)

    def consider(self, chunk: slice, costs: np.ndarray, first_product: int) -> None:
        """Consume the costs of consecutive products and update the top k for customers in `chunk`."""
        count = self._costs.shape[1]
        to_update = np.flatnonzero(
            (costs.min(axis=1)[:, None] <= self._costs[chunk, -1:]).any(axis=1)
        )
        costs = costs[to_update]
        row_indices = np.arange(len(to_update))
        customer_indices = chunk.start + to_update
        merged_costs = np.tile(self._costs[customer_indices], 2)
        products = np.tile(self._products[customer_indices], 2)
        for rank in range(count):
            best = costs.argmin(axis=1)
            merged_costs[:, rank], products[:, rank] = (
                costs[row_indices, best],
                first_product + best,
            )
            costs[row_indices, best] = np.inf
        top_k = row_indices[:, None], np.lexsort((products, merged_costs))[:, :count]
        self._costs[customer_indices], self._products[customer_indices] = (
            merged_costs[top_k],
            products[top_k],
        )

    def offers(self) -> pa.RecordBatch:
        customer_indices, ranks = np.nonzero(self._costs < np.inf)
        return pa.record_batch(
            {
                "customer_id": self._customers.take(customer_indices),
                "product_rank": (ranks + 1).astype(np.int32),
                "product": self._products[customer_indices, ranks],
            }
        )
