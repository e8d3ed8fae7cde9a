"""Tests for severity prediction on held-out rows. The insults are synthetic test data."""

import random

import numpy as np
import pytest

from tests.llm.support import (
    create_documents_df,
    generate_prose,
    with_conflicting_columns,
)
from wavetally.llm import jobs
from wavetally.llm.ordinal_regression import SparseFeatureMatrix, fit_cumulative_link
from wavetally.llm.toxicity import SeverityModel, fit_severity_model

INSULTS = {"grumbler": 1, "dawdler": 1, "windbag": 1, "scoundrel": 2, "rötter": 2}


def create_labels_df(spark, rows):
    return spark.createDataFrame(rows, "doc_id bigint, grade int")


def test_solver_recovers_shared_weights_and_thresholds():
    rng = np.random.default_rng(6)
    features = rng.random((20_000, 4)) < 0.3
    weights = [2.0, -1.0, 0.5, 0.0]
    thresholds = [-0.5, 1.0, 2.5]
    grades = np.searchsorted(
        thresholds, features @ weights + rng.logistic(size=len(features))
    )
    fitted = fit_cumulative_link(
        SparseFeatureMatrix(*features.nonzero(), features.shape), grades, ridge=0.1
    )
    assert np.concatenate(fitted) == pytest.approx(weights + thresholds, abs=0.1)


def test_predicts_four_grades_on_held_out_rows(spark):
    rng, texts, grades = random.Random(7), [], []
    for seed in range(900):
        insults = rng.sample(sorted(INSULTS), rng.choice([0, 0, 1, 1, 2, 3]))
        texts.append(
            f"{generate_prose(seed, rng.randrange(10, 200))} {', '.join(insults).upper()}!"
        )
        grades.append(min(3, sum(map(INSULTS.get, insults))))
    docs_df = create_documents_df(spark, texts)
    model = fit_severity_model(
        docs_df,
        create_labels_df(spark, list(enumerate(grades[:700]))),
        max_examples=600,
    )
    assert model.grades == (0, 1, 2, 3) and list(model.thresholds) == sorted(
        model.thresholds
    )
    rows = model.score(docs_df.filter("doc_id >= 700")).collect()
    assert np.mean([row.severity == grades[row.doc_id] for row in rows]) > 0.95
    assert (
        np.mean([abs(row.expected_severity - grades[row.doc_id]) for row in rows])
        < 0.15
    )


def test_predicts_toxic_flag_on_held_out_sample_documents(spark, data_root):
    folder = f"{data_root}/sf0.1"
    docs_df, labels_df = (
        jobs.read_text_table(spark, folder, name) for name in ("documents", "labels")
    )
    labels_df = labels_df.selectExpr("doc_id", "toxic as grade")
    model = fit_severity_model(
        docs_df, labels_df.filter("doc_id % 4 > 0"), flag_levels=3
    )
    assert model.grades == (0, 1, 2, 3)
    rows = model.score(
        docs_df.join(labels_df.filter("doc_id % 4 = 0"), "doc_id")
    ).collect()
    assert np.mean([row.toxic for row in rows if row.grade]) > 0.9
    assert np.mean([row.toxic for row in rows if not row.grade]) < 0.01


def test_job_scores_every_document(spark, data_dir, sample_texts):
    rows = jobs.toxicity_severity(spark, data_dir).collect()
    assert sorted(row.doc_id for row in rows) == sorted(sample_texts)
    assert all(
        row.toxic_probability <= row.expected_severity + 1e-9 <= 3.001 for row in rows
    )
    assert {row.severity for row in rows if row.toxic} >= {1, 2, 3}
    assert {row.severity for row in rows if not row.toxic} == {0}


def test_edge_case_rows(spark):
    texts = [(i, generate_prose(i, 20) + " windbag" * (i % 2)) for i in range(60)]
    edge_cases = [
        (60, None),
        (61, ""),
        (None, "windbag"),
        texts[1],
        (62, "calm " * 200_000 + "Windbag"),
    ]
    labels = [(i, i % 2) for i in range(61)] + [(1, 0), (2, None), (None, 1), (99, 1)]
    docs_df = with_conflicting_columns(create_documents_df(spark, texts + edge_cases))
    rows = (
        fit_severity_model(docs_df, create_labels_df(spark, labels))
        .score(docs_df)
        .collect()
    )
    assert len(rows) == 65
    for row in rows:
        assert (row.toxic, row.grade) == (
            "windbag" in (row.text or "").lower(),
            "extra",
        )
        assert sum(row.grade_probabilities) == pytest.approx(1)


def test_weakest_of_thousands_of_predictive_words_affects_score(spark):
    toxic_text = " ".join(f"jibe{i}" for i in range(3_000))
    insults = 20 * [toxic_text] + 4 * ["𝔴indbag"] + 200 * [""]
    docs_df = create_documents_df(
        spark, [f"note{doc_id} {insult}" for doc_id, insult in enumerate(insults)]
    )
    labels = [(doc_id, int(bool(insult))) for doc_id, insult in enumerate(insults)]
    model = fit_severity_model(docs_df, create_labels_df(spark, labels))
    assert len(model.weights) == 3_001
    scored_df = model.score(create_documents_df(spark, ["you 𝔴indbag", "you there"]))
    assert {row.doc_id: row.toxic for row in scored_df.collect()} == {0: True, 1: False}
    assert "from_json" not in scored_df._jdf.queryExecution().optimizedPlan().toString()


def test_tie_resolves_to_lower_grade(spark):
    row = (
        SeverityModel((0, 2), (1.0,), {"x": 1.0})
        .score(create_documents_df(spark, ["x x"]))
        .first()
    )
    assert (row.severity, row.toxic, row.expected_severity) == (0, False, 1.0)


def test_empty_tables(spark):
    model = fit_severity_model(
        create_documents_df(spark, []), create_labels_df(spark, [])
    )
    assert model.score(create_documents_df(spark, [])).collect() == []
    row = model.score(create_documents_df(spark, ["anything"])).first()
    assert (row.severity, row.toxic, row.expected_severity) == (0, False, 0.0)


def test_predicts_base_rate_without_predictive_words(spark):
    docs_df = create_documents_df(spark, ["a", "b", "c", "d"])
    model = fit_severity_model(
        docs_df,
        create_labels_df(spark, [(0, 0), (1, 0), (2, 0), (3, 1)]),
        flag_levels=3,
    )
    assert model.score(docs_df).first().toxic_probability == pytest.approx(
        0.25, abs=0.01
    )
