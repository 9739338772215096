"""Classify text quality by comparing compressed sizes under two zstandard dictionaries."""

import math
from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, explode, lit, pmod, xxhash64

from tillscope.llm.labelled import sample_labelled_documents, sigmoid
from tillscope.llm.texts import sanitize_text
from tillscope.support.workspace import Scratch

# Compress in chunks; otherwise a long text would mostly match against itself, not the dictionary.
_CHUNK_BYTES = 256
_COMPRESSION_LEVEL = 3
_TRAINING_BYTES_PER_DICTIONARY_BYTE = 20
_CALIBRATION_STEPS = 2000
_FOLDS = 4
_COMPRESSION_METRICS = "difference", "size", "shortfall"


class CompressionClassifier(NamedTuple):
    """Compression dictionaries for bad and good text, with calibration coefficients.

    Highly repetitive text compresses to almost nothing under both dictionaries, and in
    mixed-quality text the good chunks offset the bad. Both have a size difference near zero, like
    borderline text. Calibration therefore also uses the compressed size and the bad chunks'
    contribution to the difference as features.
    """

    bad_dictionary: bytes
    good_dictionary: bytes
    difference_weight: float = 1.0
    size_weight: float = 0.0
    shortfall_weight: float = 0.0
    intercept: float = 0.0

    def sizes(self, text: Column | str) -> Column:
        """Return a struct of compression metrics, normalized by the text's length in bytes.

        `difference` is the bytes saved by the good dictionary over the bad one, `size` is its
        compressed size, and `shortfall` is its excess on chunks that the bad one compresses better.
        """
        fields = ", ".join(f"{name}: double" for name in _COMPRESSION_METRICS)
        return self._per_text(text, f"struct<{fields}>", _metrics_to_struct)

    def score(self, text: Column | str) -> Column:
        """Return the probability that the full text is good. Null or empty texts score 0."""
        *weights, intercept = self[2:]

        def predict_proba(metrics: np.ndarray) -> pa.Array:
            return pa.array(
                sigmoid(metrics @ weights + intercept) * (metrics[:, 1] > 0)
            )

        return self._per_text(text, "double", predict_proba)

    def _per_text(
        self,
        text: Column | str,
        return_type: str,
        postprocess: Callable[[np.ndarray], pa.Array],
    ) -> Column:
        dictionaries = self.bad_dictionary, self.good_dictionary

        @arrow_udf(return_type)
        def evaluate_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            bad_compressor, good_compressor = map(_create_compressor, dictionaries)
            for texts in batches:
                metrics = [
                    _compute_compression_metrics(
                        text.as_py(), bad_compressor, good_compressor
                    )
                    for text in texts
                ]
                yield postprocess(np.reshape(metrics, (-1, len(_COMPRESSION_METRICS))))

        return evaluate_batches(sanitize_text(text).cast("binary"))


def fit_quality_classifier(
    docs: DataFrame,
    labels: DataFrame,
    per_class: int = 3000,
    dictionary_bytes: int = 1 << 18,
) -> CompressionClassifier:
    """Fit a classifier on `docs` (`doc_id`, `text`) and `labels` (`doc_id`, `label`: 1 good, 0 bad).

    Samples at most `per_class` documents per label; see `sample_labelled_documents` for how null,
    duplicate and conflicting rows are handled. The final dictionaries are trained on all folds,
    and the score is calibrated on out-of-fold metrics. If either class has no examples, every
    non-empty text scores the smoothed fraction of good examples, which is 0.5 for empty input.
    Other columns are ignored.
    """
    calibration_rows = []
    with Scratch() as scratch:
        sample = sample_labelled_documents(docs, labels, per_class, scratch)
        sample = sample.withColumn("fold", pmod("draw", lit(_FOLDS)))
        chunk_tables = [
            _sample_training_chunks(sample, label, dictionary_bytes) for label in (0, 1)
        ]
        for fold in range(_FOLDS):
            training_tables = [
                table.filter(pc.field("fold") != fold) for table in chunk_tables
            ]
            metrics = CompressionClassifier(
                *_train_dictionaries(training_tables, dictionary_bytes)
            ).sizes("text")
            validation_docs = sample.filter(col("fold") == fold).withColumn(
                "sizes", metrics
            )
            calibration_rows += validation_docs.select(
                "sizes.*", "label", "weight"
            ).collect()
    *metrics, labels, weights = (
        np.array(sorted(calibration_rows), float)
        .reshape(-1, len(_COMPRESSION_METRICS) + 2)
        .T
    )
    coefficients = fit_platt_scaling(np.array(metrics), labels, weights)
    return CompressionClassifier(
        *_train_dictionaries(chunk_tables, dictionary_bytes), *coefficients
    )


def fit_platt_scaling(
    features: np.ndarray, labels: np.ndarray, weights: np.ndarray
) -> list[float]:
    """Fit Platt scaling and return one coefficient per row of `features`, then the intercept."""
    positive_weight = weights @ labels
    negative_weight = weights @ (1 - labels)
    coefficients = np.append(
        np.zeros(len(features)), math.log((positive_weight + 1) / (negative_weight + 1))
    )
    if not positive_weight or not negative_weight:
        return coefficients.tolist()
    # Label smoothing keeps the coefficients finite when the classes are perfectly separable.
    targets = np.where(
        labels == 1,
        (positive_weight + 1) / (positive_weight + 2),
        1 / (negative_weight + 2),
    )
    features = np.vstack([features, np.ones(len(labels))])
    # Use an upper bound on the Hessian so that, unlike Newton steps, updates cannot overshoot.
    inverse_hessian_bound = np.linalg.pinv(
        0.25 * (features * weights) @ features.T, rtol=1e-10
    )
    for _ in range(_CALIBRATION_STEPS):
        coefficients -= inverse_hessian_bound @ (
            features @ (weights * (sigmoid(coefficients @ features) - targets))
        )
    return coefficients.tolist()


def _sample_training_chunks(
    sample: DataFrame, label: int, dictionary_bytes: int
) -> pa.Table:
    """Deterministically sample enough chunks (`piece`, `fold`) to train one label's dictionary."""

    @arrow_udf("array<binary>")
    def split_texts(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_split_into_chunks(text.as_py()) for text in texts], pa.list_(pa.binary())
        )

    return (
        sample.filter(col("label") == label)
        .select(explode(split_texts(col("text").cast("binary"))).alias("piece"), "fold")
        .orderBy(xxhash64("piece"), "fold")
        .limit(
            1 + _TRAINING_BYTES_PER_DICTIONARY_BYTE * dictionary_bytes // _CHUNK_BYTES
        )
        .toArrow()
    )


def _train_dictionaries(
    tables: Sequence[pa.Table], dictionary_bytes: int
) -> list[bytes]:
    """Train one dictionary on each table's distinct chunks, all with the same target size."""
    chunks_by_label = [table["piece"].unique().to_pylist() for table in tables]
    size = min(dictionary_bytes, *(sum(map(len, chunks)) for chunks in chunks_by_label))
    return [_train_dictionary(chunks, size) for chunks in chunks_by_label]


def _train_dictionary(chunks: Sequence[bytes], size: int) -> bytes:
    try:
        return zstandard.train_dictionary(
            size, chunks, k=200, d=8, level=_COMPRESSION_LEVEL
        ).as_bytes()
    except zstandard.ZstdError:
        # Training fails with too few chunks, so fall back to a raw-content dictionary.
        return b"".join(chunks)[:size]


def _create_compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    return zstandard.ZstdCompressor(
        _COMPRESSION_LEVEL,
        zstandard.ZstdCompressionDict(dictionary),
        write_dict_id=False,
    )


def _split_into_chunks(text: bytes) -> list[bytes]:
    num_chunks = -(-len(text) // _CHUNK_BYTES)
    offsets = [len(text) * index // num_chunks for index in range(num_chunks)]
    return [text[start:end] for start, end in pairwise([*offsets, len(text)])]


def _compute_compression_metrics(
    text: bytes, *compressors: zstandard.ZstdCompressor
) -> list[float]:
    chunks = _split_into_chunks(text)
    bad_sizes, good_sizes = (
        list(map(len, map(compressor.compress, chunks))) for compressor in compressors
    )
    size = sum(good_sizes)
    metrics = sum(bad_sizes) - size, size, size - sum(map(min, bad_sizes, good_sizes))
    return [metric / max(1, len(text)) for metric in metrics]


def _metrics_to_struct(sizes: np.ndarray) -> pa.Array:
    return pa.StructArray.from_arrays(list(sizes.T), _COMPRESSION_METRICS)
