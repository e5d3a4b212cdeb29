"""Test language identification and quality scoring on held-out data and edge-case rows."""

from collections import Counter
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, when

from tests.llm.support import (
    EDGE_CASE_ROWS,
    make_corpus_with_conflicting_columns,
    make_corpus,
    fold,
    split_on_whitespace,
)
from tests.support import assert_same_rows, make_df, read_records, rows
from turfworks.llm.language import (
    LanguageModel,
    LanguageSettings,
    find_rejection_threshold,
)
from turfworks.llm.learning import bounded_sample, fit_temperature, softmax
from turfworks.llm.quality import QualityModel
from turfworks.llm.queries import language_predictions, quality_scores
from turfworks.llm.random_indexing import IndexVectors, WordSpace
from turfworks.llm.tables import read_documents

LABELS_SCHEMA = "doc_id BIGINT, quality INT"


def test_language_model_is_accurate_on_held_out_data(spark, medium_folder):
    lang_by_id = {
        doc["doc_id"]: doc["lang"] for doc in read_records(medium_folder, "documents")
    }
    predictions = language_predictions(spark, medium_folder).collect()
    assert sorted((row.doc_id, row.held_out) for row in predictions) == sorted(
        (doc_id, fold(doc_id, 4) == 2) for doc_id in lang_by_id
    )
    assert (
        np.mean(
            [
                row.lang_pred == lang_by_id[row.doc_id]
                for row in predictions
                if row.held_out
            ]
        )
        > 0.97
    )
    assert np.mean([row.rejected for row in predictions]) < 0.05


def test_language_model_rejects_unknown_script_and_is_independent_of_partitioning(
    spark, small_folder
):
    docs = read_documents(spark, small_folder)
    model = LanguageModel.train(docs)
    assert rows(
        model.predict(make_corpus(spark, ["Это текст на другом языке"])), "rejected"
    ) == [(True,)]
    assert np.array_equal(
        LanguageModel.train(docs.repartition(3)).embeddings, model.embeddings
    )


def test_language_is_undetermined_for_texts_without_letters(spark):
    docs = make_corpus_with_conflicting_columns(spark, EDGE_CASE_ROWS).withColumn(
        "lang", when(col("doc_id") < 5, "xx")
    )
    model = LanguageModel.train(docs, LanguageSettings(fewest_steps=10))
    letter_flags = (
        (doc_id, any(map(str.isalpha, text or ""))) for doc_id, text in EDGE_CASE_ROWS
    )
    expected_rows = [
        (doc_id, "xx" if has_letter else "und", float(has_letter))
        for doc_id, has_letter in letter_flags
    ]
    assert_same_rows(model.predict(docs).drop("rejected").collect(), expected_rows)
    assert model.predict(docs.limit(0)).collect() == []
    assert set(
        rows(LanguageModel.train(docs.limit(0)).predict(docs), "lang_pred", "score")
    ) == {("und", 0.0)}


def test_rejection_threshold_meets_target_precision():
    confidences = np.array([0.5, 0.9, 0.6, 0.8, 0.7])
    is_correct = np.array([False, True, True, True, False])
    assert find_rejection_threshold(confidences, is_correct, 0.99) == 0.8
    assert find_rejection_threshold(confidences, is_correct, 0.75) == 0.6


def test_quality_model_is_accurate_and_calibrated_on_held_out_data(
    spark, medium_folder
):
    label_by_id = {
        label["doc_id"]: label["quality"]
        for label in read_records(medium_folder, "labels")
    }
    predictions = quality_scores(spark, medium_folder).collect()
    assert all(
        row.held_out == (fold(row.doc_id, 5) == 0)
        and row.predicted == (row.score >= 0.3)
        for row in predictions
    )
    test_set = [
        (label_by_id[row.doc_id], row)
        for row in predictions
        if row.held_out and row.doc_id in label_by_id
    ]
    assert np.mean([row.predicted == label for label, row in test_set]) > 0.93
    assert np.mean([(row.score - label) ** 2 for label, row in test_set]) < 0.06


def test_context_vectors_sum_neighbour_index_vectors(spark):
    texts = ["a B! a c", "c", "(a) d", None] * 2
    expected_sums = np.zeros((16, 8))
    for pair in (pair for text in texts for pair in pairwise((text or "").split())):
        index_vectors = IndexVectors.of(pa.array(pair), 16, 8)
        np.add.at(expected_sums, index_vectors.buckets, index_vectors.dense(8)[::-1])
    contexts = WordSpace.learn(make_corpus(spark, texts).coalesce(2), 16, 8).contexts
    assert contexts * np.linalg.norm(
        expected_sums, axis=1, keepdims=True
    ) == pytest.approx(expected_sums)


def test_quality_model_handles_edge_case_rows_and_labels(spark):
    docs = make_corpus_with_conflicting_columns(spark, EDGE_CASE_ROWS)
    labels = make_df(
        spark,
        LABELS_SCHEMA,
        [(4, 1), (4, 1), (5, 0), (6, 0), (6, 1), (1, 1), (2, None), (None, 0), (99, 0)],
    )
    model = QualityModel.train(docs, labels)
    scores = dict(rows(model.score(docs), "doc_id", "score"))
    assert (
        scores[1] == scores[2] == scores[3] == 0
        and scores[5] < scores[6] < scores[4] <= 1
    )
    filtered_df = model.drop_poor(docs, 0.3)
    assert filtered_df.columns == docs.columns
    assert rows(filtered_df.filter("doc_id BETWEEN 1 AND 5"), "doc_id") == [(4,)] * 3
    assert model.score(docs.limit(0)).collect() == []

    default_scores_df = QualityModel.train(docs.limit(0), labels.limit(0)).score(docs)
    assert_same_rows(
        rows(default_scores_df, "doc_id", "score"),
        [
            (doc_id, 0.5 * bool(split_on_whitespace(text)))
            for doc_id, text in EDGE_CASE_ROWS
        ],
    )


def test_bounded_sample_respects_limit_and_preserves_small_strata(spark):
    labelled_df = spark.range(20_000).select(
        col("id").alias("doc_id"), (col("id") < 30).alias("rare")
    )
    stratum_sizes = Counter(rows(bounded_sample(labelled_df, 500, col("rare")), "rare"))
    assert stratum_sizes[(True,)] == 30 and 400 < stratum_sizes.total() <= 500
    assert bounded_sample(labelled_df, 20_000).count() == 20_000


def test_temperature_scaling_calibrates_overconfident_logits():
    logits = np.random.default_rng(0).normal(size=(2_000, 3))
    assert fit_temperature(4 * logits, softmax(logits)) == pytest.approx(4, rel=0.05)
