"""Prediction of production segments from customer values, for customers without a segment."""

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark import inheritable_thread_target
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_position, col, get, lit, pmod, struct, xxhash64

from tillscope.defaults import FEATURES, SEED
from tillscope.functions.labels import UNCLASSIFIED
from tillscope.support.frames import collect_distinct_values
from tillscope.support.workspace import materialize


def predict_segments(
    values: DataFrame, segments: DataFrame, num_folds: int = 3, seed: int = SEED
) -> DataFrame:
    """Return each customer's `stored_segment`, if any, and a decision tree's `predicted_segment`.

    Customers are hashed into folds, and each fold is predicted by a tree trained on the others.
    Agreement between the two columns therefore measures cross-validated accuracy. If no customer
    is labelled, all are predicted as Unclassified.
    """
    stored = segments.select("customer_id", col("segment_id").alias("stored_segment"))
    fold_id = pmod(xxhash64(lit(seed), "customer_id"), lit(num_folds))
    customers = materialize(values.join(stored, "customer_id", "left")).withColumn(
        "fold", fold_id
    )
    customers = VectorAssembler(
        inputCols=list(FEATURES), outputCol="features"
    ).transform(customers)
    labelled = customers.filter(col("stored_segment").isNotNull())
    label_folds = collect_distinct_values(
        labelled, struct("stored_segment", "fold"), "labels"
    )
    fallback = label_folds[0].stored_segment if label_folds else UNCLASSIFIED

    @inheritable_thread_target(values.sparkSession)
    def predict_fold(fold: int) -> DataFrame:
        labels = sorted(
            {row.stored_segment for row in label_folds if row.fold != fold}
        ) or [fallback]
        in_fold = col("fold") == fold
        return _predict(
            labelled.filter(~in_fold), customers.filter(in_fold), labels, seed
        )

    with ThreadPoolExecutor(num_folds) as pool:
        return reduce(DataFrame.unionByName, pool.map(predict_fold, range(num_folds)))


def _predict(
    training: DataFrame, holdout: DataFrame, labels: list[int], seed: int
) -> DataFrame:
    label_array = lit(labels).cast("array<bigint>")
    if len(labels) == 1:
        predictions = holdout.withColumn("prediction", lit(0))
    else:
        label_metadata = {"ml_attr": {"type": "nominal", "num_vals": len(labels)}}
        label_index = (array_position(label_array, col("stored_segment")) - 1).cast(
            "double"
        )
        examples = training.select(
            "features", label_index.alias("label", metadata=label_metadata)
        )
        tree = DecisionTreeClassifier(maxDepth=5, maxBins=128, seed=seed)
        predictions = tree.fit(examples).transform(holdout)
    segment = get(label_array, col("prediction").cast("int")).alias("predicted_segment")
    return predictions.select("customer_id", "stored_segment", segment)
