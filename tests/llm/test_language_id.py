"""Test n-gram counts against a naive implementation, and model accuracy on held-out texts."""

import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from scorebox.llm import char_ngrams, queries
from scorebox.llm.ftrl import fit_temperature, softmax
from scorebox.llm.language_id import (
    UNDETERMINED,
    identify_languages,
    train_language_model,
)
from tests.llm.corpora import documents, make_edge_case_rows, generate_text
from tests.support.tables import rows_of, read_table_rows

# Consonant sets for three synthetic languages.
LETTERS = {"aa": "bcdfghlmn", "bb": "ghlmnprst", "cc": "bcdmnžčšñ"}


def generate_labeled_texts(seed: int, count: int, words: int) -> list[tuple]:
    rng = random.Random(seed)
    languages = rng.choices(list(LETTERS), [8, 3, 1], k=count)
    return [
        (n, generate_text(rng, words, LETTERS[lang]), lang)
        for n, lang in enumerate(languages)
    ]


@pytest.fixture(scope="module")
def model(spark):
    duplicates = [(None, "baba nono", "aa")] * 500
    rows = [
        *generate_labeled_texts(1, 900, words=12),
        *duplicates,
        *make_edge_case_rows(),
        (1, None, "xx"),
        (2, "123", "yy"),
    ]
    return train_language_model(documents(spark, rows), sample_rows=400)


@pytest.mark.parametrize("window", [7, char_ngrams.WINDOW])
def test_ngrams_cover_full_text_without_crossing_documents(monkeypatch, window):
    monkeypatch.setattr(char_ngrams, "WINDOW", window)
    texts = ["Abab 𝔘É abab", "", "a" * 40, "b"]

    counts = char_ngrams.count_ngrams(pa.array(texts))

    for text, actual in zip(
        texts, np.split(counts.count, counts.bounds[1:-1]), strict=True
    ):
        padded = f" {text.lower()} "
        ngrams = (
            padded[pos : pos + n]
            for n in (1, 2, 3)
            for pos in range(len(padded) - n + 1)
        )
        assert sorted(actual) == sorted(Counter(ngrams).values())


def test_model_is_sparse_accurate_and_calibrated_on_held_out_texts(spark, model):
    predictions = identify_languages(
        documents(spark, generate_labeled_texts(2, 600, words=12)), model, keep=["lang"]
    )

    correct, scores = np.array(
        [(lang == predicted, score) for lang, predicted, score in rows_of(predictions)]
    ).T
    assert model.languages == tuple(LETTERS)
    assert correct.mean() > 0.97 and abs(correct.mean() - scores.mean()) < 0.06
    assert len(model.weights) < (model.idf < model.idf.max()).sum()


def test_long_text_is_classified_without_truncation(spark, model):
    rng = random.Random(3)
    text = f"{generate_text(rng, 50_000, LETTERS['aa'])} {generate_text(rng, 5, LETTERS['cc'])}"
    rows = [(1, text), (2, f"{text} {generate_text(rng, 150_000, LETTERS['bb'])}")]

    (_, *short_result), (_, *long_result) = sorted(
        rows_of(identify_languages(documents(spark, rows), model))
    )

    assert short_result[0] == "aa" and long_result != short_result


def test_texts_without_letters_are_undetermined(spark, model):
    rows = [*make_edge_case_rows(), (1, "12 + 3 = ½"), (2, "日本語")]

    predictions = rows_of(
        identify_languages(documents(spark, rows), model, keep=["doc_id", "text"])
    )

    assert Counter(row[:2] for row in predictions) == Counter(rows)
    for _, text, language, score in predictions:
        if any(map(str.isalpha, text or "")):
            assert language in LETTERS and 1 / 3 <= score <= 1
        else:
            assert (language, score) == (UNDETERMINED, 0)


def test_model_without_training_data_predicts_undetermined(spark):
    empty_model = train_language_model(documents(spark, []))

    assert rows_of(identify_languages(documents(spark, [(1, "a")]), empty_model)) == [
        (1, "und", 0)
    ]
    assert identify_languages(documents(spark, []), empty_model).isEmpty()


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(1)
    logits = rng.normal(0, 2, (5000, 3))
    labels = np.array(
        [rng.choice(3, p=probabilities) for probabilities in softmax(logits)]
    )

    assert fit_temperature(4 * logits, labels) == pytest.approx(4, rel=0.1)


def test_classifies_held_out_sample_documents_accurately(spark, sample):
    labels = {
        row["doc_id"]: row["lang"] for row in read_table_rows(sample, "documents")
    }

    predictions = rows_of(queries.document_languages(spark, sample))

    assert {doc_id: is_held_out for doc_id, is_held_out, *_ in predictions} == {
        doc_id: zlib.crc32(str(doc_id).encode()) % 4 == 2 for doc_id in labels
    }
    assert (
        np.mean(
            [
                labels[doc_id] == predicted
                for doc_id, is_held_out, predicted, _ in predictions
                if is_held_out
            ]
        )
        > 0.97
    )
