"""Test toxicity scoring, including accuracy on held-out data. The toxic texts are synthetic."""

import random

import numpy as np
import pytest

from shelfcast.llm import toxicity
from tests.llm.corpora import (
    documents,
    generate_edge_case_rows,
    generate_text,
    add_conflicting_columns,
)
from tests.support import assert_same_rows

# Insults in plain English, obfuscated English, and an invented language that can only be learned from the labels.
TOXIC_PHRASES = [
    ["you idiot", "moron"],
    ["y0u st*pid 1d10t", "stuuupid l0ser"],
    ["grolfex", "snarvik", "blugmor"],
]


def labels(spark, rows):
    labels_df = add_conflicting_columns(
        spark.createDataFrame(rows, "doc_id long, mark int")
    )
    return labels_df.withColumn("toxic", labels_df["mark"])


def test_held_out_scores_are_accurate_and_calibrated(spark):
    rng = random.Random(20)
    rows, label_by_id = [], {}
    for n in range(1500):
        words = generate_text(rng, rng.randint(10, 120)).split(" ")
        if n % 4 == 0:
            for insult in rng.choices(TOXIC_PHRASES[n % 3], k=2):
                words.insert(rng.randrange(len(words)), insult)
        rows.append((n, " ".join(words)))
        label_by_id[n] = int(n % 4 == 0 and rng.random() < 0.85)
    edge_cases = generate_edge_case_rows(rng)
    train_labels = [
        *((n, label_by_id[n]) for n in range(1200)),
        (0, label_by_id[0]),
        (None, 1),
        (1, None),
        (2, 7),
        (77777, 1),
        (9001, 0),
    ]

    docs_df = documents(spark, [*rows, *edge_cases])
    model = toxicity.train_toxicity(
        docs_df, labels(spark, train_labels), max_examples=1000
    )
    scores = toxicity.score_toxicity(docs_df, model).collect()
    assert len(scores) == len(rows) + len(edge_cases) and all(
        0 <= score <= 1 for _, score in scores
    )
    held_out = [(n % 4 == 0, score) for n, score in scores if n in range(1200, 1500)]
    assert np.mean([is_toxic == (score >= 0.5) for is_toxic, score in held_out]) > 0.95
    assert np.mean(
        [score for is_toxic, score in held_out if is_toxic]
    ) == pytest.approx(0.85, abs=0.1)
    assert all(score < 0.5 for n, score in scores if n not in label_by_id)


def test_pronoun_proximity_does_not_cross_document_boundaries():
    row_indices = np.array([0, 0, 0, 0, 1, 1, 1])
    assert toxicity._inverse_nearest_distance(
        np.array([0, 3, 4]), np.array([2]), row_indices
    ).tolist() == [0.5, 1.0, 0.0]


@pytest.mark.parametrize(
    ("known", "score"), [([], 0.0), ([(1, 0)], 0.0), ([(1, 1), (1, 0)], 1.0)]
)
def test_single_class_labels_produce_constant_score(spark, known, score):
    docs_df = documents(spark, [(1, "some words"), (2, None)])
    model = toxicity.train_toxicity(docs_df, labels(spark, known))
    assert_same_rows(toxicity.score_toxicity(docs_df, model), [(1, score), (2, score)])


def test_trains_on_two_examples(spark):
    docs_df = documents(spark, [(1, "kind words"), (2, "YOU IDIOT!")])
    model = toxicity.train_toxicity(docs_df, labels(spark, [(1, 0), (2, 1)]), trees=2)
    assert_same_rows(toxicity.score_toxicity(docs_df, model), [(1, 0.0), (2, 1.0)])
    assert toxicity.score_toxicity(documents(spark, []), model).isEmpty()
