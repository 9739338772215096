"""A toxicity classifier: FTRL-proximal logistic regression on hashed n-grams and skip-grams.

The algorithm follows McMahan et al., "Ad Click Prediction: a View from the Trenches" (2013).
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    count_if,
    desc,
    explode,
    greatest,
    lit,
    log,
    sequence,
    shiftright,
    xxhash64,
)

from tillscope.llm.labelled import sample_labelled_documents, sigmoid
from tillscope.llm.texts import (
    HASH_MULTIPLIER,
    to_offsets_and_bytes,
    iter_chunk_slices,
    sanitize_text,
    hash_words,
)
from tillscope.support.workspace import Scratch

# Word offsets of each feature type: 1- to 3-grams, and bigrams that skip one or two words.
_NGRAM_PATTERNS = (0,), (0, 1), (0, 1, 2), (0, 2), (0, 3)
_HASH_BITS = 44
_FILTER_BITS = 22
_CHUNK_BYTES = 1 << 18
_MINI_BATCH_SIZE = 32
_MIN_TOXIC_EXAMPLES = 3

# Non-ASCII punctuation and whitespace from the Latin-1, General Punctuation and CJK blocks.
_UNICODE_SEPARATORS = r"[\x{80}-\x{bf}\x{2000}-\x{206f}\x{3000}-\x{303f}]"
_IS_WORD_BYTE = np.array([byte > 0x7F or chr(byte).isalnum() for byte in range(256)])


class FtrlSettings(NamedTuple):
    """FTRL hyperparameters.

    The per-coordinate learning rate is `alpha / (beta + sqrt(sum of squared gradients))`.
    """

    alpha: float = 3.0
    beta: float = 1.0
    l1: float = 1.0
    l2: float = 0.01
    epochs: int = 12


class ToxicityClassifier(NamedTuple):
    """A sparse linear model: sorted feature hashes, their non-zero weights and the bias."""

    features: np.ndarray
    weights: np.ndarray
    bias: float

    def score(self, text: Column | str) -> Column:
        """Return the probability that the text is toxic. Null or empty text uses only the bias.

        Features are binary and not length-normalized, so long texts do not dilute toxic content.
        """
        broadcast_model = SparkSession.active().sparkContext.broadcast(tuple(self))

        @arrow_udf("double")
        def toxicity(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            features, weights, bias = broadcast_model.value
            index = _FeatureIndex(features)
            for texts in batches:
                logits = np.full(len(texts), bias)
                for chunk in iter_chunk_slices(texts, _CHUNK_BYTES):
                    rows, columns = index.find(texts[chunk])
                    np.add.at(logits[chunk], rows, weights[columns])
                yield pa.array(sigmoid(logits))

        return toxicity(sanitize_text(text))


class FtrlLearner:
    """Logistic regression on binary features. The last coordinate is the unregularized bias."""

    def __init__(self, num_features: int, settings: FtrlSettings):
        self._settings = settings
        self._z = np.zeros(num_features + 1)
        self._squared_gradients = np.zeros(num_features + 1)
        self._penalised = np.arange(num_features + 1) < num_features

    def weights(self, coordinates: np.ndarray | slice = slice(None)) -> np.ndarray:
        """Compute the weights with the proximal step. They are exactly zero where `|z| <= l1`."""
        alpha, beta, l1, l2, _ = self._settings
        z = self._z[coordinates]
        penalised = self._penalised[coordinates]
        inverse_rate = (beta + np.sqrt(self._squared_gradients[coordinates])) / alpha
        thresholded = np.sign(z) * np.maximum(np.abs(z) - l1 * penalised, 0)
        return -thresholded / (inverse_rate + l2 * penalised)

    def step(
        self,
        rows: np.ndarray,
        columns: np.ndarray,
        labels: np.ndarray,
        sample_weights: np.ndarray,
    ) -> None:
        """Update the model on one mini-batch, where example `rows[i]` has feature `columns[i]`."""
        rows = np.append(rows, np.arange(len(labels)))
        columns = np.append(columns, np.full(len(labels), len(self._z) - 1))
        active, columns = np.unique(columns, return_inverse=True)
        weights = self.weights(active)
        errors = sample_weights * (
            sigmoid(np.bincount(rows, weights[columns])) - labels
        )
        gradients = np.bincount(columns, errors[rows])
        old_sum_sq = self._squared_gradients[active]
        self._squared_gradients[active] = new_sum_sq = old_sum_sq + gradients**2
        sigma = (np.sqrt(new_sum_sq) - np.sqrt(old_sum_sq)) / self._settings.alpha
        self._z[active] += gradients - sigma * weights


def fit_toxicity_classifier(
    docs: DataFrame,
    labels: DataFrame,
    per_class: int = 20_000,
    max_features: int = 1 << 19,
    min_evidence: float = 15.0,
    settings: FtrlSettings = FtrlSettings(),
) -> ToxicityClassifier:
    """Train on `docs` (`doc_id`, `text`) and `labels` (`doc_id`, `label`: 1 toxic, 0 clean).

    Training uses a sample of at most `per_class` documents per label; see
    `sample_labelled_documents` for the handling of null, duplicate and conflicting rows. Other
    columns are ignored.

    A feature is selected if it is more frequent in toxic than in clean texts, with a
    likelihood-ratio statistic of at least `min_evidence`. Otherwise, thousands of noise features
    would add up in a long clean text. Only the top `max_features` by this statistic are kept,
    which bounds the model size. With no training examples, every text scores 0.5 or just below,
    so none is rejected.
    """
    with Scratch() as scratch:
        sample = sample_labelled_documents(docs, labels, per_class, scratch)
        features = _select_features(sample, max_features, min_evidence, scratch)
        weights = _learn(sample, features, settings)
    nonzero = np.flatnonzero(weights[:-1])
    return ToxicityClassifier(
        features[nonzero], weights[nonzero], float(weights[-1]) or -1e-9
    )


def extract_hashed_features(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the row indices and hashes of all occurrences of each n-gram pattern.

    Words are lowercased runs of letters and digits.
    """
    rows, words = _tokenize_and_hash(texts)
    for salt, pattern in enumerate(_NGRAM_PATTERNS, 1):
        count = max(0, len(words) - pattern[-1])
        hashes = np.uint64(salt)
        for offset in pattern:
            hashes = (hashes ^ words[offset : offset + count]) * np.uint64(
                HASH_MULTIPLIER
            )
        within_text = rows[:count] == rows[pattern[-1] :]
        yield rows[:count][within_text], (
            hashes[within_text] >> (64 - _HASH_BITS)
        ).view(np.int64)


def _tokenize_and_hash(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and hash of every word."""
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(texts), _UNICODE_SEPARATORS, " "
    )
    offsets, data = to_offsets_and_bytes(
        pc.binary_join_element_wise(normalized.cast(pa.string()), "", " ")
    )
    starts, hashes = hash_words(data, _IS_WORD_BYTE)
    return (
        np.repeat(np.arange(len(texts)), np.diff(np.searchsorted(starts, offsets))),
        hashes,
    )


class _FeatureIndex:
    """Looks up known features in texts. A hash-prefix filter discards most non-matches early."""

    def __init__(self, features: np.ndarray):
        self._features = features
        self._possible = np.zeros(1 << _FILTER_BITS, bool)
        self._possible[features >> (_HASH_BITS - _FILTER_BITS)] = True

    def find(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the row and feature indices of all distinct matches, in ascending order."""
        rows, hashes = _extract_distinct_features(texts, self._possible)
        columns = np.searchsorted(self._features, hashes)
        found = self._features.take(columns, mode="clip") == hashes
        return rows[found], columns[found]


def _extract_distinct_features(
    texts: pa.Array, prefix_filter: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray]:
    keys = []
    for rows, hashes in extract_hashed_features(texts):
        if prefix_filter is not None:
            matches = np.flatnonzero(
                prefix_filter.take(hashes >> (_HASH_BITS - _FILTER_BITS))
            )
            rows, hashes = rows[matches], hashes[matches]
        keys.append(rows << _HASH_BITS | hashes)
    keys = np.sort(np.concatenate(keys))
    keys = keys[np.diff(keys, prepend=-1) != 0]
    return keys >> _HASH_BITS, keys & ((1 << _HASH_BITS) - 1)


def _select_features(
    sample: DataFrame, max_features: int, min_evidence: float, scratch: Scratch
) -> np.ndarray:
    n_clean, n_toxic = sample.agg(
        *(count_if(col("label") == label) for label in (0, 1))
    ).first()
    in_toxic = col("in_toxic")
    in_clean = coalesce("in_clean", lit(0))

    def g_statistic(in_clean: Column) -> Column:
        return 2 * (
            _log_likelihood(in_toxic, n_toxic)
            + _log_likelihood(in_clean, n_clean)
            - _log_likelihood(in_toxic + in_clean, n_toxic + n_clean)
        )

    # Occurrences in clean texts only weaken a toxic feature, so prune those that fail with none.
    candidates = scratch.keep(
        _compute_document_frequencies(sample.filter("label = 1"), "in_toxic").filter(
            (in_toxic >= _MIN_TOXIC_EXAMPLES) & (g_statistic(lit(0)) >= min_evidence)
        )
    )
    prefixes = candidates.select(
        shiftright("feature", _HASH_BITS - _FILTER_BITS)
    ).distinct()
    prefix_filter = np.zeros(1 << _FILTER_BITS, bool)
    prefix_filter[prefixes.toArrow()[0].to_numpy()] = True
    selected = (
        candidates.join(
            _compute_document_frequencies(
                sample.filter("label = 0"), "in_clean", prefix_filter
            ),
            "feature",
            "left",
        )
        .withColumn("evidence", g_statistic(in_clean))
        .filter(
            (col("evidence") >= min_evidence)
            & (in_toxic * n_clean > in_clean * n_toxic)
        )
        .orderBy(desc("evidence"), "feature")
        .limit(max_features)
    )
    return np.sort(selected.select("feature").toArrow()["feature"].to_numpy())


def _compute_document_frequencies(
    sample: DataFrame, output_col: str, prefix_filter: np.ndarray | None = None
) -> DataFrame:
    """Count the texts that contain each `feature`, optionally filtering by hash prefix."""

    def count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in iter_chunk_slices(batch["text"], 8 * _CHUNK_BYTES):
                _, hashes = _extract_distinct_features(
                    batch["text"][chunk], prefix_filter
                )
                yield pa.record_batch(
                    list(np.unique_counts(hashes)), names=["feature", "texts"]
                )

    counts = sample.mapInArrow(count_features, "feature long, texts long")
    return counts.groupBy("feature").agg(F.sum("texts").alias(output_col))


def _log_likelihood(successes: Column, trials: int) -> Column:
    return sum(
        n * log(greatest(n, lit(1)) / max(trials, 1))
        for n in (successes, trials - successes)
    )


def _feature_indices(sample: DataFrame, features: np.ndarray) -> Column:
    """Return the indices into `features` of the features found in each row's `text`."""
    broadcast_features = sample.sparkSession.sparkContext.broadcast(features)

    @arrow_udf("array<int>")
    def lookup_indices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        index = _FeatureIndex(broadcast_features.value)
        for texts in batches:
            for chunk in iter_chunk_slices(texts, _CHUNK_BYTES):
                rows, columns = index.find(texts[chunk])
                offsets = np.searchsorted(rows, np.arange(chunk.stop - chunk.start + 1))
                yield pa.ListArray.from_arrays(offsets, columns.astype(np.int32))

    return lookup_indices("text")


def _learn(
    sample: DataFrame, features: np.ndarray, settings: FtrlSettings
) -> np.ndarray:
    """Train the model and return all weights, with the bias last.

    Texts are hashed in parallel; a single task then streams the feature indices in seeded order.
    """
    num_features = len(features)

    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        learner = FtrlLearner(num_features, settings)
        for batch in batches:
            for start in range(0, len(batch), _MINI_BATCH_SIZE):
                indices, labels, sample_weights = batch.slice(
                    start, _MINI_BATCH_SIZE
                ).columns
                arrays = (
                    pc.list_parent_indices(indices),
                    indices.flatten(),
                    labels,
                    sample_weights,
                )
                learner.step(*(array.to_numpy() for array in arrays))
        yield pa.record_batch({"weight": learner.weights()})

    weights = (
        sample.withColumn("numbers", _feature_indices(sample, features))
        .drop("text")
        .repartition(1)
        .withColumn("epoch", explode(sequence(lit(1), lit(settings.epochs))))
        .sortWithinPartitions("epoch", xxhash64("epoch", "draw", "label"))
        .select("numbers", "label", "weight")
        .mapInArrow(train_partition, "weight double")
        .toArrow()["weight"]
        .to_numpy()
    )
    return weights if len(weights) else np.zeros(num_features + 1)
