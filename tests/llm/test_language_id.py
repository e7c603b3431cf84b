"""Test language identification on held-out texts and edge cases."""

import random

import numpy as np
import pyarrow as pa
import pytest

from shelfcast.llm import language_id
from tests.llm.corpora import (
    SYLLABLES,
    documents,
    generate_edge_case_rows,
    generate_text,
)
from tests.support import assert_same_rows


def generate_labelled_docs(rng, docs_per_language, num_words):
    return [
        (doc_id, generate_text(rng, num_words, language), language)
        for doc_id, language in enumerate([*SYLLABLES] * docs_per_language)
    ]


@pytest.fixture(scope="module")
def filters(spark):
    rng = random.Random(9)
    noisy_rows = [
        (None, None, "aa"),
        (1, "", "ee"),
        (2, "no label", None),
        (3, generate_text(rng, 30, "bb"), "aa"),
    ]
    return language_id.train_filters(
        documents(spark, [*generate_labelled_docs(rng, 20, 100), *noisy_rows], "lang")
    )


def test_identifies_short_held_out_texts(spark, filters):
    rows = generate_labelled_docs(random.Random(10), 50, 6)
    predictions_df = language_id.identify_languages(
        documents(spark, [(doc_id, text.title()) for doc_id, text, _ in rows]), filters
    )
    assert_same_rows(
        predictions_df.select("doc_id", "lang_pred"),
        [(doc_id, language) for doc_id, _, language in rows],
    )


def test_only_texts_without_letters_are_undetermined(spark, filters):
    rows = generate_edge_case_rows(random.Random(11))
    predictions = language_id.identify_languages(
        documents(spark, rows), filters
    ).collect()
    expected = [
        (doc_id, not any(map(str.isalpha, text or ""))) for doc_id, text in rows
    ]
    assert_same_rows(
        [(row.doc_id, row.lang_pred == "und") for row in predictions], expected
    )
    assert all(0 <= row.score <= (row.lang_pred in SYLLABLES) for row in predictions)


def test_corrects_false_positives_in_saturated_filters_with_many_languages(spark):
    rng = random.Random(12)
    sample_sizes = {f"l{number}": 3000 if number == 0 else 150 for number in range(20)}
    samples = {
        language: "".join(rng.choices("abcdefghijklm", k=size))
        for language, size in sample_sizes.items()
    }
    rows = [(0, text, language) for language, text in samples.items()]
    filters = language_id.train_filters(documents(spark, rows, "lang"), slots=4096)
    assert filters.languages[0] == "l0" and filters.chance[0] > 0.5

    unknown_language_text = "".join(rng.choices("nopqrstuvwxyz", k=20_000))
    hit_rates = filters.shares(
        pa.array(
            [
                unknown_language_text,
                *(samples[language] for language in filters.languages),
            ]
        )
    )
    assert hit_rates[0].max() < 0.05
    assert np.array_equal(hit_rates[1:].argmax(axis=1), np.arange(20))


def test_filtering_keeps_identified_documents_and_preserves_schema(spark, filters):
    text = generate_text(random.Random(13), 30, "cc")
    docs_df = documents(
        spark,
        [
            (1, text, None),
            (2, "qqqq xzxzx jjvvw", "aa"),
            (3, None, "aa"),
            (4, "42", "aa"),
        ],
        "lang",
    )
    filtered_df = language_id.filter_identified_languages(docs_df, filters)
    assert filtered_df.dtypes == docs_df.dtypes
    assert_same_rows(
        filtered_df.select("doc_id", "text", "lang", "score"),
        [(1, text, "cc", "extra")],
    )


def test_handles_empty_training_data_or_documents(spark, filters):
    empty_df = documents(spark, [], "lang")
    predictions_df = language_id.identify_languages(
        documents(spark, [(1, "words")]), language_id.train_filters(empty_df)
    )
    assert_same_rows(predictions_df, [(1, "und", 0.0)])
    assert language_id.identify_languages(empty_df, filters).isEmpty()


def test_filtering_unlabelled_corpus_drops_only_texts_without_letters(spark):
    docs_df = documents(
        spark,
        [(1, "words", None), (2, "42", None), (3, None, None), (4, "слово", None)],
        "lang",
    )
    filtered_df = language_id.filter_identified_languages(
        docs_df, language_id.train_filters(docs_df)
    )
    assert filtered_df.dtypes == docs_df.dtypes
    assert_same_rows(filtered_df.select("doc_id", "lang"), [(1, None), (4, None)])
