"""Test language identification: held-out accuracy, calibration and edge cases."""

from dataclasses import replace

import numpy as np
import pytest

from dyadlake.llm import hashing, language, queries
from dyadlake.llm.language import (
    identify_language,
    subword_buckets,
    train_language_model,
)
from tests.llm.corpus import (
    assert_input_preserved,
    make_documents_df,
    make_edge_case_df,
    random_text,
    read_sample_rows,
)
from tests.support import column, records

# Two synthetic languages that share half of their letters.
ALPHABETS = {"aa": "abcdefgh", "éé": "efghijké"}
LABELLED_SCHEMA = "text string, lang string"


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (random_text(80, n, alphabet), lang)
        for lang, alphabet in ALPHABETS.items()
        for n in range(60)
    ]
    invalid_rows = [(None, "zz"), ("123 456", "zz"), ("zzz zzz", None)]
    return train_language_model(
        spark.createDataFrame(rows + invalid_rows, LABELLED_SCHEMA), steps=3000
    )


def test_held_out_accuracy(spark, medium_dir):
    labels = {row["doc_id"]: row["lang"] for row in read_sample_rows(medium_dir)}
    rows = records(queries.document_languages(spark, medium_dir))
    correct = [
        row["lang_pred"] == labels[row["doc_id"]] for row in rows if row["held_out"]
    ]
    assert len(rows) == len(labels) > 3 * len(correct) > 0
    assert np.mean(correct) >= 0.98


def test_learns_languages_from_heavily_duplicated_or_long_texts(spark):
    duplicate_rows = [(random_text(20, n % 3, "abcd"), "ab") for n in range(30_000)]
    long_rows = [(random_text(3000, n, "wxyz"), "yz") for n in range(3)]
    docs_df = spark.createDataFrame(duplicate_rows + long_rows, LABELLED_SCHEMA)
    model = train_language_model(docs_df, max_sample_bytes=4000, steps=500)
    assert [model.predict(text)[0] for text in (b"abba dcba", b"xyzzy wyx")] == [
        "ab",
        "yz",
    ]


def test_prediction_is_softmax_of_mean_subword_embedding(model):
    def hash_to_bucket(subword):
        state = 0
        for char in subword:
            state = (state + ord(char)) * int(hashing.GOLDEN_RATIO_64) % 2**64
        return state >> (64 - language.BUCKET_BITS)

    padded = [" ab ", " éjk ", " h "]
    buckets = [
        hash_to_bucket(w[i : i + n])
        for w in padded
        for n in (2, 3, 4)
        for i in range(len(w) - n + 1)
    ]
    logit_scale = model.sharpness * len(buckets) / (len(buckets) + model.half_trust)
    exp_logits = np.exp(
        logit_scale * model.embeddings[buckets].mean(axis=0) @ model.weights
    )
    expected = model.languages[exp_logits.argmax()], pytest.approx(
        exp_logits.max() / exp_logits.sum(), rel=1e-5
    )
    assert model.predict("AB, éjk 42 h".encode()) == expected


def test_ties_are_broken_by_language_sort_order(model):
    zero_weight_model = replace(model, weights=np.zeros_like(model.weights))
    assert zero_weight_model.predict("éjk".encode()) == ("aa", 0.5)


def test_scores_are_calibrated_and_rejection_improves_precision(model):
    predictions = [
        (*model.predict(random_text(1, -n, alphabet)[:3].encode()), lang)
        for lang, alphabet in ALPHABETS.items()
        for n in range(100, 600)
    ]
    correct = np.array([predicted == lang for predicted, _, lang in predictions])
    scores = np.array([score for _, score, _ in predictions])
    assert model.languages == list(ALPHABETS)
    assert scores.mean() == pytest.approx(correct.mean(), abs=0.1)
    assert correct[scores >= 0.9].mean() > correct.mean()


def test_threshold_increases_with_target_precision(spark):
    rows = [
        (random_text(9, n, "abcd" + frequent_char), lang)
        for lang, frequent_char in ("aa", "bb")
        for n in range(300)
    ]
    docs_df = spark.createDataFrame(rows, LABELLED_SCHEMA)
    lenient_model, strict_model = (
        train_language_model(docs_df, steps=1000, precision=p) for p in (0.5, 0.99)
    )
    assert lenient_model.threshold < strict_model.threshold
    assert True in column(identify_language(docs_df, strict_model), "rejected")


def test_prediction_uses_full_text(model):
    text = (
        random_text(12_000, 1, ALPHABETS["aa"])
        + " "
        + random_text(40_000, 2, ALPHABETS["éé"])
    )
    assert model.predict(text.encode())[0] == "éé"


def test_subword_buckets_are_independent_of_slice_size(monkeypatch):
    data = "Un, deux: trois é quatre-vingts 7 x".encode()
    expected = sorted(np.concatenate(list(subword_buckets(data))))
    for size in (1, 2, 5):
        monkeypatch.setattr(hashing, "SLICE_CHARS", size)
        assert sorted(np.concatenate(list(subword_buckets(data)))) == expected


def test_texts_without_letters_are_undetermined(spark, model):
    rows = records(identify_language(make_edge_case_df(spark), model))
    assert_input_preserved(rows, ["lang_pred", "score", "rejected"])
    for row in rows:
        has_letter = any(char.isalpha() for char in row["text"] or "")
        assert (
            (row["lang_pred"] in ALPHABETS) == has_letter == (0.5 <= row["score"] <= 1)
        )
        assert has_letter or (row["lang_pred"], row["score"], row["rejected"]) == (
            "und",
            0,
            True,
        )


def test_model_trained_on_empty_input_predicts_undetermined(spark):
    empty_model = train_language_model(spark.createDataFrame([], LABELLED_SCHEMA))
    assert column(
        identify_language(make_documents_df(spark, [(1, "abc")]), empty_model),
        "lang_pred",
    ) == ["und"]
    assert identify_language(make_documents_df(spark, []), empty_model).isEmpty()
