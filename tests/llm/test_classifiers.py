"""Held-out accuracy tests for the quality and toxicity classifiers. Junk and insults are synthetic."""

import zlib
from functools import partial

import numpy as np
import pyarrow as pa
import pytest
from numpy.testing import assert_allclose
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count

from tests.llm import corpora
from tillscope.llm import queries
from tillscope.llm.labelled import sample_labelled_documents, sigmoid, training_labels
from tillscope.llm.quality import fit_platt_scaling, fit_quality_classifier
from tillscope.llm.toxicity import (
    FtrlLearner,
    FtrlSettings,
    fit_toxicity_classifier,
    extract_hashed_features,
)
from tillscope.sources.dataset import read_table
from tillscope.support.frames import create_small_dataframe
from tillscope.support.workspace import Scratch

LABEL_SCHEMA = "doc_id long, label int"


def score_texts(spark, model, texts):
    df = create_small_dataframe(spark, [(text,) for text in texts], "text string")
    return [score for (score,) in df.select(model.score("text")).collect()]


def fit_model(spark, fit, examples):
    docs = corpora.documents(
        spark, [(n, text, None) for n, (text, _) in enumerate(examples)]
    )
    labels = list(enumerate(label for _, label in examples))
    return fit(docs, create_small_dataframe(spark, labels, LABEL_SCHEMA))


@pytest.mark.parametrize(
    "query, column, threshold",
    [(queries.quality_scores, "quality", 0.3), (queries.toxicity_scores, "toxic", 0.5)],
)
def test_classifies_held_out_documents_accurately(
    spark, medium_shop, query, column, threshold
):
    scores_pdf = query(spark, medium_shop).toPandas()
    assert (
        sorted(scores_pdf.doc_id) == list(range(1000))
        and scores_pdf.score.between(0, 1).all()
    )
    assert list(scores_pdf.held_out) == [
        zlib.crc32(str(n).encode()) % 5 == 0 for n in scores_pdf.doc_id
    ]
    assert (scores_pdf.predicted == (scores_pdf.score >= threshold)).all()
    held_out_pdf = scores_pdf[scores_pdf.held_out].merge(
        read_table(spark, medium_shop, "labels").toPandas()
    )
    minority_class_count = min(held_out_pdf[column].value_counts())
    assert (
        held_out_pdf.predicted != held_out_pdf[column]
    ).sum() <= minority_class_count / 3


def test_training_labels_exclude_held_out_documents(spark):
    labels_df = spark.range(100).selectExpr("id AS doc_id", "1 AS toxic")
    training_ids = sorted(
        row.doc_id for row in training_labels(labels_df, "toxic").collect()
    )
    assert training_ids == [n for n in range(100) if zlib.crc32(str(n).encode()) % 5]


def test_sample_is_capped_per_class_and_reweighted(spark):
    docs = spark.range(100).selectExpr("id AS doc_id", "string(id) AS text")
    labels_df = spark.range(200).selectExpr("id AS doc_id", "int(id < 20) AS label")
    sample_df = sample_labelled_documents(
        docs, labels_df, per_class=10, scratch=Scratch()
    )
    class_totals_df = (
        sample_df.groupBy("label").agg(count("*"), F.sum("weight")).orderBy("label")
    )
    assert class_totals_df.collect() == [(0, 10, 10.0), (1, 10, 2.5)]


@pytest.mark.parametrize("fit", [fit_quality_classifier, fit_toxicity_classifier])
def test_fits_and_scores_edge_case_rows(spark, odd_docs, fit):
    labels = [
        *((n, n % 2) for n in range(50)),
        (1, 0),
        (2, 0),
        (3, None),
        (4, 7),
        (None, 1),
    ]
    model = fit(odd_docs, create_small_dataframe(spark, labels, LABEL_SCHEMA))
    rows = odd_docs.withColumn("score", model.score("text")).collect()
    assert len(rows) == len(corpora.make_edge_case_rows()) and all(
        0 <= row.score <= 1 for row in rows
    )
    assert len({(row.text or "", row.score) for row in rows}) == len(
        {r.text or "" for r in rows}
    )


def test_untrained_classifiers_reject_only_null_or_empty_text(spark, no_docs):
    empty_labels_df = create_small_dataframe(spark, [], LABEL_SCHEMA)
    texts = ["word", "", None]
    assert score_texts(
        spark, fit_quality_classifier(no_docs, empty_labels_df), texts
    ) == [0.5, 0, 0]
    toxicity_model = fit_toxicity_classifier(no_docs, empty_labels_df)
    assert all(
        0.49 < score < 0.5 for score in score_texts(spark, toxicity_model, texts)
    )
    assert score_texts(spark, toxicity_model, []) == []


def test_model_trained_on_single_class_predicts_that_class(spark):
    texts = list(map(corpora.prose, range(20)))
    quality_model = fit_model(
        spark, fit_quality_classifier, [(text, 1) for text in texts]
    )
    toxicity_model = fit_model(
        spark, fit_toxicity_classifier, [(text, 0) for text in texts]
    )
    assert score_texts(spark, quality_model, ["word"]) > [0.8] and score_texts(
        spark, toxicity_model, ["word"]
    ) < [0.2]


def test_quality_score_uses_full_text(spark):
    def make_junk(seed, num_words=60):
        return corpora.prose(seed, num_words).upper().replace(" ", " >>> ")

    examples = [
        (corpora.prose(n), 1) if n % 3 else (make_junk(n), 0) for n in range(200)
    ]
    model = fit_model(spark, fit_quality_classifier, examples)
    texts = [
        corpora.prose(900, 30_000),
        corpora.prose(901, 1000) + make_junk(902, 30_000),
        make_junk(903),
    ]
    clean_score, mostly_junk_score, junk_score = score_texts(spark, model, texts)
    assert clean_score > 0.9 and mostly_junk_score < 0.1 and junk_score < 0.1


def test_quality_classifier_generalizes_from_small_training_set(
    spark, medium_shop, sample_shops
):
    large_sf_dir = str(sample_shops / "sf0.1")
    seen_df = read_table(spark, medium_shop, "documents").select("text")
    unseen_df = read_table(spark, large_sf_dir, "documents").join(
        seen_df, "text", "left_anti"
    )
    passes_filter = (
        queries.quality_classifier(spark, medium_shop).score("text")
        >= queries.QUALITY_THRESHOLD
    )
    predictions_df = unseen_df.join(
        read_table(spark, large_sf_dir, "labels"), "doc_id"
    ).withColumn("kept", passes_filter)
    pass_rates = dict(
        predictions_df.groupBy("quality").agg(avg(col("kept").cast("int"))).collect()
    )
    assert pass_rates[0] < 0.1 and pass_rates[1] > 0.99


def test_platt_scaling_recovers_true_coefficients():
    rng = np.random.default_rng(0)
    inputs = rng.normal(0, 0.05, (2, 20_000))
    labels = rng.random(20_000) < sigmoid(40 * inputs[0] + 1)
    assert_allclose(
        fit_platt_scaling(inputs, labels * 1.0, np.ones(20_000)), [40, 0, 1], 0.05, 0.7
    )


def test_detects_toxic_words_and_skip_grams_at_end_of_long_text(spark):
    def make_example(n):
        gap_word = corpora.WORDS[n]
        phrases = [
            f"go {gap_word} away",
            "snarfwit",
            f"away {gap_word} go",
            "go",
            "away",
            "",
        ]
        return f"{corpora.prose(n, 30)} {phrases[n % 6]} {corpora.prose(-n, 9)}", int(
            n % 6 < 2
        )

    model = fit_model(
        spark, fit_toxicity_classifier, list(map(make_example, range(300)))
    )
    assert len(model.features) <= 10
    long_text = corpora.prose(900, 60_000)
    suffixes = [" «SNARFWIT»!", " go far away", " away we go", ""]
    scores = score_texts(spark, model, [long_text + suffix for suffix in suffixes])
    assert [score >= 0.5 for score in scores] == [True, True, False, False]


def test_feature_selection_prefers_predictive_over_frequent_features(spark):
    toxic = ["hello"] * 60 + ["grumble"] * 40 + ["snarfwit"] * 30
    clean = ["hello"] * 120 + ["grumble"] * 10
    examples = [
        (f"{word} w{n}", int(n < len(toxic))) for n, word in enumerate(toxic + clean)
    ]
    for max_features, expected_words in [
        (1, ["snarfwit"]),
        (3, ["snarfwit", "grumble"]),
    ]:
        model = fit_model(
            spark, partial(fit_toxicity_classifier, max_features=max_features), examples
        )
        _, expected_hashes = next(extract_hashed_features(pa.array(expected_words)))
        assert list(model.features) == sorted(expected_hashes)


def test_feature_hashes_ignore_case_punctuation_and_other_rows():
    def get_last_row_features(*texts):
        feature_groups = extract_hashed_features(pa.array(texts))
        return [
            hashes[row_indices == len(texts) - 1].tolist()
            for row_indices, hashes in feature_groups
        ]

    baseline = get_last_row_features("één two 3 four")
    assert list(map(len, baseline)) == [4, 3, 2, 2, 1]
    assert len({feature for group in baseline for feature in group}) == 12
    assert get_last_row_features("other words", "", "...ÉÉN—two,\n3 'four'") == baseline


def test_ftrl_learner_matches_published_update_rule():
    settings = FtrlSettings(alpha=0.5, l1=0.8, l2=0.1)
    rng = np.random.default_rng(0)
    learner = FtrlLearner(5, settings)
    z = np.zeros(6)
    n = np.zeros(6)

    def compute_weight(i):
        l1, l2 = (settings.l1, settings.l2) if i < 5 else (0, 0)
        if abs(z[i]) <= l1:
            return 0
        return -(z[i] - np.sign(z[i]) * l1) / (
            (settings.beta + n[i] ** 0.5) / settings.alpha + l2
        )

    for _ in range(200):
        active_features = np.flatnonzero(rng.random(5) < [0.5, 0.5, 0.5, 0.5, 0.005])
        label = int(0 in active_features)
        weights = {i: compute_weight(i) for i in [*active_features, 5]}
        gradient = sigmoid(sum(weights.values())) - label
        for i, w in weights.items():
            z[i] += (
                gradient
                - ((n[i] + gradient**2) ** 0.5 - n[i] ** 0.5) / settings.alpha * w
            )
            n[i] += gradient**2
        learner.step(
            np.zeros_like(active_features),
            active_features,
            np.array([label]),
            np.ones(1),
        )
    assert_allclose(learner.weights(), list(map(compute_weight, range(6))))
    assert learner.weights()[0] > 2 and learner.weights()[4] == 0
