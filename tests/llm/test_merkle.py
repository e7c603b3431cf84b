"""Test Merkle fingerprint equality, and compare fingerprint diffs with a naive sentence-level diff."""

import random

from pyspark.sql.functions import col

from shelfcast.llm import merkle
from tests.llm.corpora import (
    documents,
    perturb_text,
    generate_edge_case_rows,
    generate_text,
)


def compare_pairs(spark, pairs):
    pairs_df = documents(spark, [(n, *pair) for n, pair in enumerate(pairs)], "other")
    comparison = merkle.compare_fingerprints(
        merkle.fingerprint(col("text")), merkle.fingerprint(col("other"))
    )
    return [
        result for _, result in sorted(pairs_df.select("doc_id", comparison).collect())
    ]


def split_sentences(text):
    return [
        part
        for paragraph in merkle.PARAGRAPH_PATTERN.findall(text)
        for part in merkle.SENTENCE_PATTERN.findall(paragraph)
    ]


def test_root_hashes_match_only_for_identical_texts(spark):
    rng = random.Random(17)
    texts = ["".join(rng.choices("a. \n#", k=rng.randint(0, 6))) for _ in range(2000)]
    texts += [text for _, text in generate_edge_case_rows(rng)]
    roots_df = merkle.fingerprint_documents(documents(spark, enumerate(texts))).select(
        "doc_id", "fingerprint.root"
    )
    pairs = {(texts[doc_id] or "", root) for doc_id, root in roots_df.collect()}
    assert (
        len(pairs)
        == len({text or "" for text in texts})
        == len({root for _, root in pairs})
    )


def test_every_row_gets_a_fingerprint(spark):
    rows = generate_edge_case_rows(random.Random(18))
    assert merkle.fingerprint_documents(documents(spark, rows)).dropna(
        subset="fingerprint"
    ).count() == len(rows)
    assert merkle.fingerprint_documents(documents(spark, [])).isEmpty()


def test_diff_reports_added_and_removed_sentences(spark):
    rng = random.Random(19)
    texts = [generate_text(rng, n_words) for n_words in range(1, 2000, 50)]
    pairs = [
        (text, "# New\n\n" + perturb_text(rng, text, n % 5))
        for n, text in enumerate(texts)
    ]
    for (old, new), result in zip(pairs, compare_pairs(spark, pairs)):
        changed_chars = 0
        for text, other, spans in (
            (old, new, result.removed),
            (new, old, result.added),
        ):
            other_sentences = set(split_sentences(other))
            expected = "".join(
                sentence
                for sentence in split_sentences(text)
                if sentence not in other_sentences
            )
            assert "".join(text[start:end] for start, end in spans) == expected
            changed_chars += len(expected)
        assert result.likeness == 1 - changed_chars / (len(old) + len(new))


def test_comparison_matches_hand_computed_results(spark):
    pairs = [
        ("One. Two.\nTrès.", "One. Deux.\nTrès."),
        (None, ""),
        ("abc", None),
        ("a\nb\n", "b\na\n"),
    ]
    assert compare_pairs(spark, pairs) == [
        (1 - 11 / 31, [(5, 10)], [(5, 11)]),
        (1, [], []),
        (0, [(0, 3)], []),
        (1, [], []),
    ]
