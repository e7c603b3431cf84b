"""Test the containment search against a brute-force comparison of all benchmark items and documents."""

import random

import pytest
import regex

from shelfcast.llm import decontamination
from shelfcast.session import checkpoint
from tests.llm.corpora import documents, generate_text
from tests.support import assert_same_rows, measured


def shingles(text, widths=(5,)):
    words = regex.findall(r"\p{Han}|[\p{L}\p{M}\p{N}]+", (text or "").lower())
    return {
        tuple(words[start : start + width])
        for width in widths
        for start in range(max(len(words) - width + 1, bool(words)))
    }


def brute_force_contamination(rows, items):
    shingled_items = [(item_id, shingles(text)) for item_id, text in set(items)]
    for doc_id, doc_shingles in (
        (doc_id, shingles(text, range(1, 6))) for doc_id, text in set(rows)
    ):
        for item_id, item_shingles in shingled_items:
            if item_shingles and (
                overlap := len(item_shingles & doc_shingles)
            ) >= 0.75 * len(item_shingles):
                yield doc_id, item_id, len(item_shingles), overlap, overlap / len(
                    item_shingles
                )


def benchmark(spark, items):
    return documents(spark, items).withColumnRenamed("doc_id", "item_id")


def test_finds_short_items_inside_longer_documents(spark):
    rng = random.Random(27)
    items_df = benchmark(
        spark,
        enumerate(
            ["mugs", "blue mugs", "six blue mugs", "six blue mugs left", "mugs blue"]
        ),
    )
    long_text = (
        f"{generate_text(rng, 3000)} Six BLUE\nmugs, left! {generate_text(rng, 3000)}"
    )
    docs_df = documents(
        spark,
        [(1, long_text), (2, "no blue mugs"), (3, "six blue jugs left on the shelf")],
    )
    expected_pairs = [(1, 0), (1, 1), (1, 2), (1, 3), (2, 0), (2, 1)]
    assert_same_rows(
        decontamination.find_contamination(docs_df, items_df),
        [(*pair, 1, 1, 1.0) for pair in expected_pairs],
    )
    assert_same_rows(
        decontamination.drop_contaminated(docs_df, items_df).select("doc_id"), [(3,)]
    )


def test_clean_documents_are_not_shuffled(spark):
    rng = random.Random(25)
    rows = [(doc_id, generate_text(rng, 30)) for doc_id in range(2000)]
    docs_df = checkpoint(documents(spark, rows))
    items_df = benchmark(spark, rows[:2])
    with measured(spark) as metrics:
        assert (
            decontamination.drop_contaminated(docs_df, items_df).count()
            == len(rows) - 2
        )
    assert metrics["shuffled"] < 100


def test_contaminated_documents_are_dropped(spark):
    item_text = generate_text(random.Random(15), 20)
    docs_df = documents(
        spark,
        [
            (1, f"before {item_text} after"),
            (1, "the same id, but clean"),
            (None, item_text),
            (3, None),
        ],
    )
    clean_df = decontamination.drop_contaminated(
        docs_df, benchmark(spark, [(1, item_text)])
    )
    assert clean_df.dtypes == docs_df.dtypes
    assert_same_rows(
        clean_df.select("doc_id", "text"), [(1, "the same id, but clean"), (3, None)]
    )


def test_empty_tables_have_no_matches(spark):
    rows = [(1, "one two three four five six")]
    assert decontamination.find_contamination(
        documents(spark, rows), benchmark(spark, [])
    ).isEmpty()
    assert decontamination.find_contamination(
        documents(spark, []), benchmark(spark, rows)
    ).isEmpty()
