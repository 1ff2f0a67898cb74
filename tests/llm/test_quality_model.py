"""Tests for the ordinal quality model's gradients and accuracy on held-out documents."""

import random

import numpy as np
import pytest

from stakelens.llm import queries
from stakelens.llm.quality.ordinal import (
    OrdinalModel,
    extract_features,
    fit_quality_model,
    grade_documents,
    likelihood_gradients,
    compute_thresholds,
)
from tests.compare import assert_rows_equal
from tests.llm.corpora import generate_prose, read_rows, read_texts, write_corpus


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    point = rng.normal(size=23)
    levels = np.arange(20) % 4

    def loss(params):
        bounds = np.array([-np.inf, *compute_thresholds(params[20:]), np.inf])
        tail_probs = [
            1 / (1 + np.exp(bounds[levels + offset] - params[:20])) for offset in (0, 1)
        ]
        return -np.log(tail_probs[0] - tail_probs[1]).mean()

    numerical_grads = [
        (loss(point + step) - loss(point - step)) / 2e-6 for step in np.eye(23) * 1e-6
    ]
    analytic_grads = np.concatenate(
        likelihood_gradients(point[:20], point[20:], levels)
    )
    assert analytic_grads == pytest.approx(numerical_grads, abs=1e-7)


def test_held_out_grades_match_labels(spark, data_root, tmp_path):
    sample_dir = str(data_root / "sf0.1")
    labels = read_rows(sample_dir, "labels")
    corpus_dir = write_corpus(
        tmp_path, documents=read_rows(sample_dir), labels=labels[1000:]
    )
    predictions = {
        row.doc_id: row for row in queries.quality_grades(spark, corpus_dir).collect()
    }
    toxic, low_quality, clean = (
        [
            predictions[doc_id]
            for doc_id, quality, is_toxic in labels[:1000]
            if (1 - is_toxic) * (1 + quality) == grade
        ]
        for grade in range(3)
    )
    mean_grades = [
        np.mean([row.expected_grade for row in rows])
        for rows in (toxic, low_quality, clean)
    ]
    assert mean_grades == pytest.approx([0, 1, 2], abs=0.4)
    keep_rates = [
        np.mean([row.kept for row in rows]) for rows in (low_quality, toxic, clean)
    ]
    assert keep_rates[0] < 0.02 and keep_rates[1] < 0.1 and keep_rates[2] > 0.98


def test_supports_non_consecutive_grades(documents, despite_clashes):
    rng = random.Random(1)
    keywords_by_grade = {-1: "awful dull", 2: "dull", 3: "", 10: "superb"}
    grades = list(keywords_by_grade) * 110
    texts = [
        f"{generate_prose(rng, 30)} {keywords_by_grade[grade]}" for grade in grades
    ]
    train_features = [extract_features(text.encode()) for text in texts[40:]]
    model = OrdinalModel.fit(train_features, grades[40:], sparsity=0.1)
    held_out_df = documents(texts[:40])
    assert (np.diff(model.thresholds) > 0).all()
    actual = despite_clashes(
        lambda df: grade_documents(df, model, 3), held_out_df, ["kept"]
    )
    for row in actual:
        assert row.expected_grade == pytest.approx(grades[row.doc_id], abs=1)
        assert row.kept == (grades[row.doc_id] >= 3)


def test_grades_every_edge_case_row(spark, odd_corpus):
    actual = queries.quality_grades(spark, odd_corpus).collect()
    assert_rows_equal(
        [row[:1] for row in actual], [row[:1] for row in read_texts(odd_corpus)]
    )
    assert all(
        0 <= row.expected_grade <= 2 and 0 <= row.tail_probability <= 1
        for row in actual
    )


@pytest.mark.parametrize(
    ("ratings", "verdict"),
    [
        ([], (None, None, True)),
        ([(0, 1), (0, 4), (None, 2), (1, None)], (1.0, 0.0, False)),
    ],
)
def test_model_handles_empty_or_single_class_labels(documents, frame, ratings, verdict):
    docs_df = documents(["some text", None])
    model = fit_quality_model(docs_df, frame(ratings, "doc_id long, grade int"))
    assert [
        row[2:] for row in grade_documents(docs_df, model, min_grade=2).collect()
    ] == [verdict] * 2
