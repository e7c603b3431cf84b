"""Test the Jaccard similarity join and connected components against brute-force implementations."""

import itertools
import random
from collections import Counter

import pytest

from shelfcast.llm import components, jaccard
from shelfcast.session import scratch_tables
from tests.llm.corpora import (
    documents,
    perturb_text,
    generate_edge_case_rows,
    generate_text,
)
from tests.support import assert_same_rows


def shingles(text):
    words = (text or "").encode().lower().split()
    return {
        tuple(words[start : start + 5])
        for start in range(max(len(words) - 4, bool(words)))
    }


def connected_components(num_nodes, edges):
    labels = list(range(num_nodes))
    for left, right in edges:
        min_label, max_label = sorted([labels[left], labels[right]])
        labels = [min_label if label == max_label else label for label in labels]
    return labels


def sort_by_id(rows):
    return sorted(rows, key=lambda row: (row[0] is None, row[0] or 0))


def brute_force_clusters(rows, threshold_percent):
    rows = sort_by_id(rows)
    shingle_sets = [shingles(text) for _, text in rows]
    pairs = (
        (a, b, len(shingle_sets[a] & shingle_sets[b]))
        for a, b in itertools.combinations(range(len(rows)), 2)
    )
    edges = [
        (a, b)
        for a, b, overlap in pairs
        if overlap
        and 100 * overlap
        >= threshold_percent * (len(shingle_sets[a]) + len(shingle_sets[b]) - overlap)
    ]
    labels = connected_components(len(rows), edges)
    component_sizes = Counter(labels)
    return [
        (row[0], len(doc_shingles), rows[label][0], component_sizes[label])
        for row, doc_shingles, label in zip(rows, shingle_sets, labels)
    ]


@pytest.fixture(scope="module")
def corpus():
    rng = random.Random(3)
    texts = [generate_text(rng, rng.randint(1, 120)) for _ in range(40)]
    for _ in range(200):
        texts.append(perturb_text(rng, rng.choice(texts), rng.randint(0, 3)))
    boilerplate = generate_text(rng, 80)
    long_text_words = generate_text(rng, 300).split()
    texts += [
        f"{generate_text(rng, rng.randint(5, 25))} {boilerplate}" for _ in range(40)
    ]
    texts += [
        " ".join(long_text_words[start : start + 100]) for start in range(0, 200, 13)
    ]
    texts += [
        "One  two",
        "one\x0btwo\r",
        "É b",
        "é b",
        "a b c d e f g",
        "a b c d e f g h",
        "a b c d e f",
    ]
    rng.shuffle(texts)
    return [*enumerate(texts), *generate_edge_case_rows(rng)]


def test_large_near_duplicate_cluster_has_few_edges_per_member(spark):
    rng = random.Random(4)
    original = generate_text(rng, 200)
    clusters = jaccard.jaccard_groups(
        documents(
            spark, [(doc_id, perturb_text(rng, original, 2)) for doc_id in range(1500)]
        )
    )
    assert_same_rows(
        clusters.members.select("component_id", "component_size").distinct(),
        [(0, 1500)],
    )
    assert clusters.links.count() < 5 * 1500


def test_deduplication_keeps_one_row_per_cluster(spark):
    text = generate_text(random.Random(5), 100)
    docs_df = documents(
        spark,
        [
            (7, text),
            (3, text + " more"),
            (3, text + " more"),
            (None, text),
            (8, None),
            (9, ""),
        ],
    )
    deduplicated_df = jaccard.drop_near_duplicates(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    assert_same_rows(
        deduplicated_df.select("doc_id", "text"),
        [(3, text + " more"), (8, None), (9, "")],
    )


@pytest.mark.parametrize("join", [jaccard.jaccard_groups, jaccard.jaccard_join])
def test_empty_input_returns_no_members_or_edges(spark, join):
    assert all(result_df.isEmpty() for result_df in join(documents(spark, [])))


def test_finds_connected_components_in_shuffled_chain_and_random_edges(spark):
    rng = random.Random(6)
    edges = [
        *itertools.pairwise(rng.sample(range(60), 60)),
        *(rng.sample(range(60, 160), 2) for _ in range(50)),
    ]
    with scratch_tables(spark) as materialize:
        roots_df = components.find_connected_components(
            materialize(spark.createDataFrame(edges, "left long, right long")),
            materialize,
        )
        assert_same_rows(
            roots_df,
            [
                pair
                for pair in enumerate(connected_components(160, edges))
                if pair[0] != pair[1]
            ],
        )
