"""K-means with features that Spark ML lacks: custom initial centres and multi-model training.

Multiple models, such as eight seeds or seven values of k, share each pass over the customers. Each
task computes partial sums per cluster, and only those sums are collected to update the centres.

Centres are arrays indexed by model, cluster and feature. A model with fewer clusters than the
others is padded with centres at infinity, so no points are assigned to them.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, shiftrightunsigned, xxhash64

from tillscope.defaults import MAX_ITERATIONS, TOLERANCE
from tillscope.ml.tasks import Passes

_ALL_MODELS = -1


@dataclass(frozen=True)
class KMeansResults:
    """Fit results for all models.

    Attributes:
        centres: The final centres.
        sizes: Number of customers assigned to each final centre, by model and cluster.
        means: Mean of the points in each cluster.
        costs: Within-cluster sum of squared distances to that mean.
        iterations: Number of centre updates per model.
    """

    centres: np.ndarray
    sizes: np.ndarray
    means: np.ndarray
    costs: np.ndarray
    iterations: np.ndarray


class LloydKMeans:
    """Fits k-means models to the `columns` of customer rows, which should be cached or materialized.

    If given, the `group` column holds each customer's model index. Otherwise all models use all rows.
    """

    def __init__(
        self, rows: DataFrame, columns: Sequence[str], group: str | None = None
    ):
        self._width = len(columns)
        model = col(group) if group else lit(_ALL_MODELS)
        # Keep 53 bits of the hash, the most that a double represents exactly.
        customer_hash = shiftrightunsigned(xxhash64("customer_id"), 11)
        self._passes = Passes(
            rows.select(model.alias("model"), customer_hash.alias("lot"), *columns)
        )

    def draw_centres(self, seeds: Sequence[int], k: int) -> np.ndarray:
        """Initialise one model per seed with k-means++, using `k` distinct customers if available.

        Sampling uses a hash of customer and seed, so it is independent of row order and partitioning.
        """
        centres = np.full((len(seeds), k, self._width), np.inf)
        for cluster in range(k):
            salts = [
                np.random.SeedSequence([seed, cluster]).generate_state(1)
                for seed in seeds
            ]
            sample_batch = partial(
                _sample_next_centres,
                centres=centres[:, :cluster],
                salts=np.concatenate(salts),
            )
            samples = self._passes.fold(sample_batch, _merge_samples)
            centres[:, cluster] = samples[:, 1:]
        return centres

    def fit(
        self,
        centres: np.ndarray,
        max_iterations: int = MAX_ITERATIONS,
        tolerance: float = TOLERANCE,
        keep_occupied: bool = False,
    ) -> KMeansResults:
        """Run Lloyd's algorithm on each model until no centre moves more than `tolerance`.

        An empty cluster keeps its centre. With `keep_occupied`, a model stops before any update
        that would empty one of its clusters.
        """
        sums = self._sums(centres)
        iterations = np.zeros(len(centres), dtype=int)
        active = np.ones(len(centres), dtype=bool)
        for _ in range(max_iterations):
            shift = _mean_offsets(sums) * active[:, None, None]
            updated_sums = self._sums(centres + shift) if shift.any() else sums
            if keep_occupied:
                becomes_empty = (_sizes(sums) > 0) & (_sizes(updated_sums) == 0)
                active &= ~becomes_empty.any(axis=1)
            centres = np.where(active[:, None, None], centres + shift, centres)
            sums = np.where(active[:, None, None], updated_sums, sums)
            iterations += active
            active &= np.linalg.norm(shift, axis=2).max(axis=1) > tolerance
            if not active.any():
                break
        means = centres + _mean_offsets(sums)
        return KMeansResults(
            centres, _sizes(sums).astype(np.int64), means, _costs(sums), iterations
        )

    def _sums(self, centres: np.ndarray) -> np.ndarray:
        return self._passes.fold(partial(_cluster_sums, centres=centres))


class _Customers(NamedTuple):
    """A batch of customers: model indices, hashes (`lots`) and feature vectors (columns of `points`)."""

    models: np.ndarray
    lots: np.ndarray
    points: np.ndarray

    @classmethod
    def of(cls, batch: np.ndarray) -> "_Customers":
        return cls(batch[0].astype(int), batch[1].astype(np.uint64), batch[2:])

    def entries(self, model_count: int) -> Iterator[int | np.ndarray]:
        """Yield each model index if ungrouped, otherwise one array of per-customer model indices."""
        if len(self.models):
            yield from (
                range(model_count) if self.models[0] == _ALL_MODELS else [self.models]
            )


def squared_distances(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Return squared Euclidean distances, indexed by cluster and point.

    `centres` either belongs to a single model or has a leading axis indexed by point.
    """
    distances = np.zeros((centres.shape[-2], points.shape[1]))
    for cluster, feature in np.ndindex(centres.shape[-2:]):
        distances[cluster] += (points[feature] - centres[..., cluster, feature]) ** 2
    return distances


def _cluster_sums(batch: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Sum the point counts, squared offsets and offsets from the centre, by model and cluster."""
    model_count, k, feature_count = centres.shape
    customers = _Customers.of(batch)
    sums = np.zeros((2 + feature_count, model_count * k))
    for model in customers.entries(model_count):
        flat_index = model * k + squared_distances(
            customers.points, centres[model]
        ).argmin(axis=0)
        offsets = customers.points - centres.reshape(-1, feature_count)[flat_index].T
        for total, weights in zip(sums, (None, (offsets**2).sum(axis=0), *offsets)):
            total += np.bincount(flat_index, weights, model_count * k)
    return sums.T.reshape(model_count, k, 2 + feature_count)


def _sizes(sums: np.ndarray) -> np.ndarray:
    return sums[..., 0]


def _mean_offsets(sums: np.ndarray) -> np.ndarray:
    return sums[..., 2:] / np.maximum(_sizes(sums), 1)[..., None]


def _costs(sums: np.ndarray) -> np.ndarray:
    """Convert sums of squares about each centre to sums of squares about the cluster mean."""
    return np.maximum(
        sums[..., 1] - _sizes(sums) * (_mean_offsets(sums) ** 2).sum(axis=2), 0
    )


def _sample_next_centres(
    batch: np.ndarray, centres: np.ndarray, salts: np.ndarray
) -> np.ndarray:
    """Return each model's smallest random sampling key, followed by the corresponding point.

    Keys are exponential with a rate equal to the squared distance to the nearest existing centre.
    Taking the minimum gives the k-means++ weighting without first computing the total weight.
    """
    customers = _Customers.of(batch)
    points = customers.points
    samples = np.full((len(centres), 1 + len(points)), np.inf)
    for model in customers.entries(len(centres)):
        rate = (
            squared_distances(points, centres[model]).min(axis=0)
            if centres.size
            else 1.0
        )
        with np.errstate(divide="ignore"):
            sampling_keys = (
                -np.log(_hash_to_uniform(customers.lots, salts[model])) / rate
            )
        model_indices = np.broadcast_to(model, sampling_keys.shape)
        np.minimum.at(samples[:, 0], model_indices, sampling_keys)
        is_selected = np.isfinite(sampling_keys) & (
            sampling_keys == samples[model_indices, 0]
        )
        samples[model_indices[is_selected], 1:] = points[:, is_selected].T
    return samples


def _merge_samples(one: np.ndarray, other: np.ndarray) -> np.ndarray:
    """Keep the sample with the smaller sampling key for each model."""
    return np.where(other[:, :1] < one[:, :1], other, one)


def _hash_to_uniform(hashes: np.ndarray, salt: np.ndarray) -> np.ndarray:
    """Map each hash to a uniform value in the open interval (0, 1) with the SplitMix64 finaliser."""
    bits = hashes ^ salt.astype(np.uint64)
    bits = (bits ^ (bits >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    bits = (bits ^ (bits >> 27)) * np.uint64(0x94D049BB133111EB)
    return (((bits ^ (bits >> 31)) >> 12) + 0.5) / 2**52
