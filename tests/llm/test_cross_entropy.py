"""Test cross-entropy difference scores against brute-force leave-one-out n-gram models."""

import math
import random
import re
from collections import Counter

import pytest

from shelfcast.llm import cross_entropy
from tests.llm.corpora import documents, generate_edge_case_rows, generate_text
from tests.support import assert_same_rows


def brute_force_cross_entropy(rows, target_ids, order, smoothing):
    lowercase_texts = (
        "".join(character.lower()[0] for character in text or "") for _, text in rows
    )
    raw_tokens = [
        re.findall(rb"[0-9a-z\x80-\xff]+|[!-/:-@\[-`{-~]+", text.encode())
        for text in lowercase_texts
    ]
    target_mask = [doc_id is not None and doc_id in target_ids for doc_id, _ in rows]
    token_counts = Counter(token for tokens in raw_tokens for token in tokens)
    target_size = sum(
        len(tokens) for tokens, is_target in zip(raw_tokens, target_mask) if is_target
    )
    vocabulary = {token for token, count in token_counts.items() if count >= 2}
    doc_tokens = [
        tuple(token if token in vocabulary else None for token in tokens)
        for tokens in raw_tokens
    ]
    ngram_sizes = range(order + 1)
    doc_counts = [
        Counter(
            tokens[end - n : end]
            for n in ngram_sizes
            for end in range(n or 1, len(tokens) + 1)
        )
        for tokens in doc_tokens
    ]

    def compute_entropies(training_mask):
        model = sum(
            (
                counts
                for counts, in_training in zip(doc_counts, training_mask)
                if in_training
            ),
            Counter(),
        )
        scale = target_size / model[()]
        for tokens, counts, in_training in zip(doc_tokens, doc_counts, training_mask):
            scaled_counts = {
                ngram: (model[ngram] - in_training * count) * scale
                for ngram, count in counts.items()
            }
            bits = 0.0
            for end in range(1, len(tokens) + 1):
                probability = (scaled_counts[tokens[end - 1 : end]] + 1) / (
                    scaled_counts[()] + len(vocabulary) + 1
                )
                for ngram in (
                    tokens[end - n : end] for n in range(2, min(order, end) + 1)
                ):
                    probability = (scaled_counts[ngram] + smoothing * probability) / (
                        scaled_counts[ngram[:-1]] + smoothing
                    )
                bits -= math.log2(probability)
            yield bits / len(tokens) if tokens else None

    scored = zip(
        rows,
        doc_tokens,
        compute_entropies(target_mask),
        compute_entropies([True] * len(rows)),
    )
    return [
        (row[0], len(tokens), target, general, target - general if tokens else None)
        for row, tokens, target, general in scored
    ]


@pytest.fixture(scope="module")
def corpus():
    rng = random.Random(8)
    texts = [
        generate_text(rng, rng.randint(40, 200), language)
        for language in ["aa", "bb"] * 30
    ]
    return [*enumerate(texts), *generate_edge_case_rows(rng)]


@pytest.mark.parametrize("order", [1, 2, 3])
def test_scores_match_brute_force(spark, monkeypatch, corpus, order):
    monkeypatch.setattr(cross_entropy, "BLOCK_BYTES", 10_000)
    target_ids = [*range(0, 40, 2), 0, None, 9001, 9008, *range(500, 520)]
    targets_df = documents(spark, [(doc_id, "") for doc_id in target_ids])
    scores_df = cross_entropy.score_documents(
        documents(spark, corpus), targets_df, order, smoothing=5.0
    )
    assert_same_rows(
        scores_df, brute_force_cross_entropy(corpus, target_ids, order, 5.0)
    )

    held_out_scores = {
        row.doc_id: row.score
        for row in scores_df.filter("doc_id BETWEEN 40 AND 59").collect()
    }
    assert (
        sum(held_out_scores[n] for n in range(40, 60, 2))
        < 0
        < sum(held_out_scores[n] for n in range(41, 60, 2))
    )


def test_handles_empty_targets_or_documents(spark):
    empty_df = documents(spark, [])
    docs_df = documents(spark, [(1, "some words"), (2, "other words"), (3, None)])
    scores_df = cross_entropy.score_documents(docs_df, empty_df).select(
        "doc_id", "score"
    )
    assert_same_rows(scores_df, [(1, 0.0), (2, 0.0), (3, None)])
    assert cross_entropy.score_documents(empty_df, docs_df).isEmpty()
