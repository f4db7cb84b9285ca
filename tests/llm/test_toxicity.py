"""Test the toxicity classifier on held-out rows. The insults are made up for the tests."""

import random

import numpy as np
import pytest

from dyadlake.llm import queries, toxicity
from dyadlake.llm.toxicity import drop_toxic, score_toxicity, train_toxicity_model
from tests.llm.corpus import (
    assert_input_preserved,
    make_documents_df,
    make_edge_case_df,
    random_text,
    read_sample_rows,
)
from tests.support import column, records

INSULTS = ["zork", "snurflewump", "plonky"]
LABELS_SCHEMA = "doc_id long, toxic int"


@pytest.fixture(scope="module")
def model(spark):
    """Train a model with noisy, null and conflicting labels, plus mislabelled duplicates."""
    rng = random.Random(0)
    insults = [INSULTS[n % 3] if n % 5 == 0 else "" for n in range(600)]
    rows = [
        (n, f"{random_text(30, n)} {insult} {random_text(5, -n)}")
        for n, insult in enumerate(insults)
    ]
    labels = [(n, int(n % 5 == 0 or rng.random() < 0.04)) for n in range(600)]
    rows += [(n, random_text(30, "copied")) for n in range(600, 900)] + [
        (None, None),
        (900, None),
    ]
    labels += [(n, 1) for n in range(600, 901)] + [(0, 0), (1, None), (None, 1)]
    return train_toxicity_model(
        make_documents_df(spark, rows), spark.createDataFrame(labels, LABELS_SCHEMA)
    )


def test_held_out_accuracy_precision_and_recall(spark, medium_dir):
    labels = {
        row["doc_id"]: row["toxic"] for row in read_sample_rows(medium_dir, "labels")
    }
    rows = records(queries.toxicity_scores(spark, medium_dir))
    held_out = [row for row in rows if row["held_out"] and row["doc_id"] in labels]
    is_correct = [row["predicted"] == labels[row["doc_id"]] for row in held_out]
    assert np.mean(is_correct) > max(
        0.95, 1 - np.mean([labels[row["doc_id"]] for row in held_out])
    )
    assert all(row["predicted"] == (row["score"] >= 0.5) for row in rows)
    flagged_labels = [labels[row["doc_id"]] for row in held_out if row["predicted"]]
    assert all(flagged_labels)
    assert len(flagged_labels) >= 0.6 * sum(labels[row["doc_id"]] for row in held_out)


def test_separates_classes_with_small_training_set(spark, small_dir):
    labels = {
        row["doc_id"]: row["toxic"] for row in read_sample_rows(small_dir, "labels")
    }
    scores = {0: [], 1: []}
    for row in records(queries.toxicity_scores(spark, small_dir).where("held_out")):
        scores.get(labels.get(row["doc_id"]), []).append(row["score"])
    assert min(scores[1]) >= 0.5 > max(scores[0])


def test_scores_match_dense_reference_over_all_ngrams(spark, monkeypatch):
    monkeypatch.setattr(toxicity, "TOLERANCE", 1e-7)
    monkeypatch.setattr(toxicity, "MAX_EPOCHS", 1000)
    texts = [f"{random_text(2, n)} {INSULTS[n % 3] * (n % 4 == 0)}" for n in range(90)]
    y = np.array([n % 4 == 0 or n == 7 for n in range(60)])
    spans = [slice(start, start + size) for size in range(3, 9) for start in range(12)]
    padded = [[f" {word} " for word in text.split()] for text in texts]
    ngrams = [
        {w[span] for w in words for span in spans if span.stop <= len(w)}
        for words in padded
    ]
    vocabulary = sorted(set().union(*ngrams[:60]))
    present = np.array(
        [[ngram in doc_ngrams for ngram in vocabulary] for doc_ngrams in ngrams]
    )

    def loglik(rows):
        probs = np.clip([rows.mean(axis=0), 1 - rows.mean(axis=0)], 1e-300, 1)
        return len(rows) * (probs * np.log(probs)).sum(axis=0)

    toxic, clean = present[:60][y], present[:60][~y]
    ratios = np.log(
        (toxic.sum(0) + 1) / (len(toxic) + 2) * (len(clean) + 2) / (clean.sum(0) + 1)
    )
    x = (
        present
        * ratios
        / (
            1
            + np.exp(
                toxicity.SHRINKAGE_PRIOR
                - loglik(toxic)
                - loglik(clean)
                + loglik(present[:60])
            )
        )
    )
    sq_norms = (x**2).sum(axis=1, keepdims=True)
    x = np.c_[
        x / np.sqrt(sq_norms + toxicity.MIN_LOG_COUNT_RATIO * sq_norms[:60][y].mean()),
        [0.1] * 90,
    ]
    weights = np.zeros(x.shape[1])
    l2_penalty = toxicity.L2_PENALTY
    for _ in range(8000):
        errors = 1 / (1 + np.exp(-x[:60] @ weights)) - y
        weights -= 0.3 * (errors @ x[:60] + l2_penalty * weights)

    labels_df = spark.createDataFrame(list(enumerate(map(int, y))), LABELS_SCHEMA)
    trained_model = train_toxicity_model(
        make_documents_df(spark, list(enumerate(texts))), labels_df
    )
    scores = [trained_model.score(text.encode()) for text in texts]
    assert scores == pytest.approx(1 / (1 + np.exp(-x @ weights)), abs=1e-3)


@pytest.mark.parametrize("length", [0, 20, 30_000])
def test_detects_single_insult_regardless_of_text_length(model, length):
    text = random_text(length, "unseen")
    assert model.score(text.encode()) < 0.2
    assert all(
        model.score(f"{text} {insult.upper()}".encode()) > 0.8 for insult in INSULTS
    )


def test_features_are_scaled_by_their_log_count_ratios(model):
    assert (model.ratios[model.features(b"snurflewump")] > 3).all()


def test_mislabelled_duplicates_do_not_bias_model(model):
    assert model.score(random_text(30, "copied").encode()) < 0.2


def test_edge_case_rows_are_scored_and_preserved(spark, model):
    rows = records(score_toxicity(make_edge_case_df(spark), model))
    assert_input_preserved(rows, ["score", "predicted"])
    assert all(0 < row["score"] < 0.5 and row["predicted"] == 0 for row in rows)
    mixed_df = make_documents_df(spark, [(1, "you zork"), (1, "you"), (2, None)])
    assert column(drop_toxic(mixed_df, model), "text", "doc_id") == ["you", None]


def test_training_sample_respects_max_rows(spark):
    docs_df = make_documents_df(spark, [(n, str(n)) for n in range(500)])
    labels_df = spark.createDataFrame([(n, 0) for n in range(5000)], LABELS_SCHEMA)
    assert toxicity._labelled_sample(docs_df, labels_df, max_rows=40).count() == 40


@pytest.mark.parametrize("labels", [[], [(1, 0)]], ids=["no_labels", "only_clean"])
def test_predicts_non_toxic_without_positive_labels(spark, labels):
    docs_df = make_documents_df(spark, [(1, "zork")])
    trained_model = train_toxicity_model(
        docs_df, spark.createDataFrame(labels, LABELS_SCHEMA)
    )
    assert column(score_toxicity(docs_df, trained_model), "predicted") == [0]
    assert records(score_toxicity(make_documents_df(spark, []), trained_model)) == []
