"""Holdout split (20%) and bounded training samples of labelled documents for the classifiers."""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count_if, crc32, lit, xxhash64

from tillscope.llm.texts import sanitize_text
from tillscope.support.workspace import Scratch


def is_held_out(id_col: str = "doc_id") -> Column:
    """Return whether each id is in the 20% evaluation holdout. Null ids yield false."""
    return (crc32(col(id_col).cast("string")) % 5).eqNullSafe(0)


def training_labels(labels: DataFrame, label_col: str) -> DataFrame:
    """Return `doc_id` and `label` for documents outside the holdout set."""
    return labels.filter(~is_held_out()).select("doc_id", col(label_col).alias("label"))


def sample_labelled_documents(
    docs: DataFrame, labels: DataFrame, per_class: int, scratch: Scratch
) -> DataFrame:
    """Sample up to `per_class` full documents for each of the labels 0 and 1.

    Returns `text`, `label`, `weight` (at most 1; restores the original class proportions) and
    `draw` (a hash of the text). Texts are deduplicated within each class. Labels other than 0 and
    1 are ignored, and a document with both labels is assigned 1.
    """
    valid_labels = scratch.keep(
        labels.select("doc_id", col("label").cast("int"))
        .filter("label IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.max("label").alias("label"))
        .join(docs.select("doc_id"), "doc_id", "left_semi")
    )
    class_counts = valid_labels.agg(
        *(count_if(col("label") == label) for label in (0, 1))
    ).first()
    downsample_factors = [max(1.0, count / per_class) for count in class_counts]

    def sample_class(label: int) -> DataFrame:
        # Prefilter to about twice the sample size so that no task holds much more than that.
        is_eligible = (
            xxhash64("doc_id", "label") % max(1, int(downsample_factors[label] / 2))
            == 0
        )
        eligible = valid_labels.filter((col("label") == label) & is_eligible)
        sampled = eligible.orderBy(xxhash64("doc_id"), "doc_id").limit(per_class)
        return sampled.withColumn(
            "weight", lit(downsample_factors[label] / max(downsample_factors))
        )

    return scratch.keep(
        docs.select("doc_id", "text")
        .join(broadcast(sample_class(0).union(sample_class(1))), "doc_id")
        .select(sanitize_text("text").alias("text"), "label", "weight")
        .withColumn("draw", xxhash64("text"))
        .dropDuplicates(["draw", "label"])
    )


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * logits)
