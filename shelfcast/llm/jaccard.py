"""Exact Jaccard self-join on word shingles, with prefix filtering under multiple global token orderings.

Under any global token ordering, the prefixes of two similar sets share a token. Candidates are
generated from the prefixes under the rarest-first ordering, must also overlap in the prefixes of the
other orderings, and only then are verified on their full sets (Rong et al., 2013).

Identical sets are joined once, as one equivalence class. `jaccard_join` returns every link between
classes. `jaccard_groups` needs only the connected components, so it avoids enumerating all pairs of a
large group: the sets containing a token are first linked to the most central one, and then only sets
that are still in different components are paired. No link that could change a component is skipped.
"""

import operator
from fractions import Fraction
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    arrays_overlap,
    call_function,
    ceil,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    explode,
    greatest,
    least,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sequence,
    sort_array,
    stack,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from shelfcast.llm import arrays
from shelfcast.llm.components import (
    find_connected_components,
    replace_with_roots,
    filter_unconnected_pairs,
)
from shelfcast.llm.corpus import (
    KEY_COLUMNS,
    KEY_SCHEMA,
    with_document_keys,
    map_text_batches,
)
from shelfcast.session import MaterializeFn, checkpoint, scratch_tables

WORD_BYTE_CLASSES = arrays.build_byte_class_table(rb"[^\x20\x09-\x0D]")
# Fraction of the token hash space counted by the prefilter, as a multiple of the relative prefix length.
PREFILTER_FACTOR = 1.6
POSTINGS_PER_TILE = 256


class JaccardGroups(NamedTuple):
    """The connected components of the similarity join."""

    members: DataFrame  # Per input row: doc_id, n_shingles, component_id, component_size, is_first and KEY_COLUMNS.
    links: DataFrame  # left_id, right_id, jaccard: verified pairs of distinct sets that span every component.


class JaccardJoin(NamedTuple):
    """All links of the similarity join, with identical sets grouped into equivalence classes."""

    members: DataFrame  # Per input row: doc_id, n_shingles, class_id and n_links.
    links: DataFrame  # left_id, right_id, jaccard: one row per similar pair of classes, smaller id on the left.


def jaccard_join(
    docs: DataFrame, threshold: float = 0.75, width: int = 5, orders: int = 3
) -> JaccardJoin:
    """Find all pairs of documents whose shingle sets have a Jaccard similarity of `threshold` or more.

    Shingle sets are built as in `jaccard_groups`. Documents with identical sets form a class, whose
    `class_id` is their smallest id, or null if they have none. `n_links` counts the other rows that a
    row is similar to, including exact duplicates and repeated rows. A null text or a text without words
    is its own class and has no links.
    The output can hold a link for every near-duplicate pair; to deduplicate, use `jaccard_groups`.
    """
    ratio = _validate_and_get_ratio(threshold, width, orders)
    with scratch_tables(docs.sparkSession) as materialize:
        profiles, classes, sets = _prepare_join_inputs(
            docs, ratio, width, orders, materialize
        )
        empty_roots = sets.select("node", col("node").alias("root")).limit(0)
        links = materialize(
            _verify_pairs(
                _pair_across_components(
                    _build_postings(sets), empty_roots, ratio, materialize
                ),
                sets,
                ratio,
                orders,
            )
        )
        return JaccardJoin(
            checkpoint(_count_links(profiles, classes, links, materialize)),
            checkpoint(_map_links_to_doc_ids(links, classes)),
        )


def jaccard_groups(
    docs: DataFrame, threshold: float = 0.75, width: int = 5, orders: int = 3
) -> JaccardGroups:
    """Group documents that are connected by shingle sets with a Jaccard similarity of `threshold` or more.

    Words are split on ASCII whitespace, with A-Z lowercased. A text with fewer than `width` words is a
    single shingle. A null text or a text without words has no shingles and forms its own component.
    Shingles are compared by 64-bit hash. `component_id` is the smallest id in the component, or null if
    all its ids are null. `is_first` marks that document and any repeats of its row. `orders` is the
    number of token orderings.
    """
    ratio = _validate_and_get_ratio(threshold, width, orders)
    with scratch_tables(docs.sparkSession) as materialize:
        profiles, classes, sets = _prepare_join_inputs(
            docs, ratio, width, orders, materialize
        )
        links, roots = _find_links(sets, ratio, orders, materialize)
        return JaccardGroups(
            checkpoint(_assign_components(profiles, classes, roots, materialize)),
            checkpoint(_map_links_to_doc_ids(links, classes)),
        )


def drop_near_duplicates(
    docs: DataFrame, threshold: float = 0.75, width: int = 5
) -> DataFrame:
    """Deduplicate `docs`, keeping the row with the smallest id in each `jaccard_groups` component."""
    members = jaccard_groups(docs, threshold, width).members
    representatives = with_document_keys(docs).join(
        members.filter(~col("is_first")).select(*KEY_COLUMNS), KEY_COLUMNS, "left_anti"
    )
    return representatives.dropDuplicates(KEY_COLUMNS).select("document.*")


def _validate_and_get_ratio(threshold: float, width: int, orders: int) -> Fraction:
    """Validate the arguments and return the threshold as a fraction, so boundary cases use integer arithmetic."""
    if not (0 < threshold <= 1 and width >= 1 and orders >= 1):
        raise ValueError(
            "threshold must be above 0 and at most 1, and width and orders at least 1"
        )
    return Fraction(threshold).limit_denominator(10**6)


def _prepare_join_inputs(
    docs: DataFrame,
    ratio: Fraction,
    width: int,
    orders: int,
    materialize: MaterializeFn,
) -> tuple[DataFrame, ...]:
    """Return the row profiles, the classes of identical sets, and the ordered sets of classes that may have a match."""
    corpus = with_document_keys(docs).drop("document")
    profiles = materialize(
        _build_profiles(corpus, width, PREFILTER_FACTOR * (1 - ratio))
    )
    representative = F.min(struct(*KEY_COLUMNS, "doc_id", "node", "size")).alias(
        "first"
    )
    classes = profiles.groupBy("digest").agg(representative, count("*").alias("copies"))
    classes = materialize(classes.select("digest", "first.*", "copies"))

    # These keys grow with the corpus, so they are never broadcast. A shuffle hash join avoids sorting the texts.
    candidate_keys = materialize(_prefilter_sets(profiles, classes, ratio)).hint(
        "shuffle_hash"
    )
    candidate_docs = corpus.join(candidate_keys, KEY_COLUMNS).dropDuplicates(
        KEY_COLUMNS
    )
    return (
        profiles,
        classes,
        materialize(
            _build_ordered_sets(
                materialize(_shingle_documents(candidate_docs, width)),
                ratio,
                orders,
                materialize,
            )
        ),
    )


def _compute_shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return the sorted, distinct shingle hashes of each text."""
    tokens, offsets = arrays.split_tokens(pc.ascii_lower(texts), WORD_BYTE_CLASSES)
    word_hashes = arrays.hash_tokens(tokens)
    shingle_hashes = arrays.hash_ngrams(word_hashes, width)

    def build_shingle_set(start: int, end: int) -> np.ndarray:
        if end - start < width:
            return arrays.hash_ngrams(word_hashes[start:end], max(end - start, 1))
        sorted_hashes = np.sort(shingle_hashes[start : end - width + 1])
        return sorted_hashes[arrays.run_start_mask(sorted_hashes)]

    return list(map(build_shingle_set, offsets[:-1].tolist(), offsets[1:].tolist()))


def _to_token_lists(sets: list[np.ndarray]) -> pa.Array:
    return arrays.to_list_array(
        np.concatenate(sets).view(np.int64),
        arrays.lengths_to_offsets(list(map(len, sets))),
    )


def _build_profiles(corpus: DataFrame, width: int, sample_fraction: float) -> DataFrame:
    """Return each row's `node` id, set `size`, `digest`, and `tokens` in the lowest `sample_fraction` of the hash space."""
    hash_cutoff = np.uint64(min(int(sample_fraction * 2**64), 2**64 - 1))

    def profile_batch(batch: pa.RecordBatch) -> dict:
        sets = _compute_shingle_sets(batch["text"], width)
        return {
            **{name: batch[name] for name in (*KEY_COLUMNS, "doc_id")},
            "size": list(map(len, sets)),
            "digest": [xxhash.xxh3_128_digest(tokens.tobytes()) for tokens in sets],
            "tokens": _to_token_lists(
                [tokens[: tokens.searchsorted(hash_cutoff)] for tokens in sets]
            ),
        }

    profiles = map_text_batches(
        corpus,
        profile_batch,
        f"{KEY_SCHEMA}, doc_id long, size long, digest binary, tokens array<long>",
    )
    # Empty sets are not duplicates of each other, so use the document key as their digest.
    digest = when(col("size") > 0, col("digest")).otherwise(
        concat_ws(" ", *KEY_COLUMNS).cast("binary")
    )
    return profiles.withColumns(
        {"digest": digest, "node": monotonically_increasing_id()}
    )


def _max_missing_tokens(size: Column, ratio: Fraction) -> Column:
    """Return how many of a set's tokens a similar set may lack. The prefix length is this value plus one."""
    return call_function(
        "div", size * (ratio.denominator - ratio.numerator), lit(ratio.denominator)
    )


def _meets_threshold(
    overlap: Column, size: Column, other_size: Column, ratio: Fraction
) -> Column:
    """Check whether sets of these sizes that share `overlap` tokens meet the Jaccard threshold."""
    return (
        overlap.cast("long") * ratio.denominator
        >= (size + other_size - overlap) * ratio.numerator
    )


def _prefilter_sets(
    profiles: DataFrame, classes: DataFrame, ratio: Fraction
) -> DataFrame:
    """Return the keys of the distinct sets that may have a match.

    Most sets have enough tokens unique to them to fill a prefix, so they cannot match. Counting a
    sample of the token space over all documents proves this without counting their remaining tokens.
    """
    tokens = profiles.select("node", explode("tokens").alias("token"))
    doc_frequencies = tokens.groupBy("token").agg(
        count("*").alias("holders"), F.min("node").alias("node")
    )
    unique_counts = doc_frequencies.filter(col("holders") == 1).groupBy("node").count()
    may_match = (col("size") > 0) & (
        coalesce("count", lit(0)) <= _max_missing_tokens(col("size"), ratio)
    )
    return (
        classes.join(unique_counts, "node", "left")
        .filter(may_match)
        .select(*KEY_COLUMNS, "node")
    )


def _shingle_documents(corpus: DataFrame, width: int) -> DataFrame:
    def shingle_batch(batch: pa.RecordBatch) -> dict:
        return {
            "node": batch["node"],
            "tokens": _to_token_lists(_compute_shingle_sets(batch["text"], width)),
        }

    return map_text_batches(
        corpus.select("node", "text"), shingle_batch, "node long, tokens array<long>"
    )


def _build_ordered_sets(
    sets: DataFrame, ratio: Fraction, orders: int, materialize: MaterializeFn
) -> DataFrame:
    """Return each set's `size`, its shared `tokens` sorted rarest first, and its `prefixes` under each ordering.

    Every ordering starts with the tokens that occur in only one set. They count towards the prefix length
    but cannot match, so they are omitted. The other orderings sort the shared tokens by independent hashes.
    """
    set_tokens = sets.select(
        "node",
        F.size("tokens").cast("long").alias("size"),
        explode("tokens").alias("token"),
    )
    shared_tokens = materialize(
        set_tokens.groupBy("token").count().filter(col("count") > 1)
    )
    by_rarity = sort_array(collect_list(struct("count", "token")))["token"]
    ordered_sets = (
        set_tokens.join(shared_tokens.hint("shuffle_hash"), "token")
        .groupBy("node", "size")
        .agg(by_rarity.alias("tokens"))
    )
    prefix_length = (
        _max_missing_tokens(col("size"), ratio) + 1 - (col("size") - F.size("tokens"))
    ).cast("int")

    def rehash_and_sort(seed: int) -> Column:
        return sort_array(transform("tokens", lambda token: xxhash64(lit(seed), token)))

    prefixes = [
        F.slice(tokens, 1, prefix_length)
        for tokens in (col("tokens"), *map(rehash_and_sort, range(1, orders)))
    ]
    return ordered_sets.filter(prefix_length > 0).withColumn(
        "prefixes", array(*prefixes)
    )


def _find_links(
    sets: DataFrame, ratio: Fraction, orders: int, materialize: MaterializeFn
) -> tuple[DataFrame, DataFrame]:
    """Return the links and their component roots. Each round skips pairs that earlier rounds already connected."""
    postings = _build_postings(sets)
    centre_pairs = materialize(_pair_with_centres(postings, ratio, materialize))
    rounds = (
        lambda roots: centre_pairs.groupBy("left").agg(
            min_by("right", struct("remoteness", "right")).alias("right")
        ),
        lambda roots: filter_unconnected_pairs(centre_pairs, roots),
        lambda roots: _pair_across_components(postings, roots, ratio, materialize),
    )
    links, roots = [], None
    for generate_candidates in rounds:
        links.append(
            materialize(_verify_pairs(generate_candidates(roots), sets, ratio, orders))
        )
        roots = find_connected_components(links[-1], materialize, roots)
    return reduce(DataFrame.union, links), roots


def _build_postings(sets: DataFrame) -> DataFrame:
    """Return one posting per rarest-first prefix token. `rest` bounds the overlap of pairs that first match there."""
    entries = sets.select(
        "node", "size", F.size("tokens").alias("shared"), posexplode(col("prefixes")[0])
    )
    return entries.select(
        col("col").alias("token"),
        "node",
        "size",
        (col("shared") - col("pos")).alias("rest"),
    )


def _in_indexing_prefix(ratio: Fraction) -> Column:
    """Check whether a posting is in the indexing prefix, which suffices for the smaller set of a similar pair."""
    return _meets_threshold(col("rest"), col("size"), col("size"), ratio)


def _apply_positional_filter(posting_pairs: DataFrame, ratio: Fraction) -> DataFrame:
    """Keep pairs with enough remaining tokens to meet the threshold, replacing `left` and `right` with node ids."""
    may_match = _meets_threshold(
        least("left.rest", "right.rest"), col("left.size"), col("right.size"), ratio
    )
    return posting_pairs.filter(may_match).withColumns(
        {"left": col("left.node"), "right": col("right.node")}
    )


def _pair_with_centres(
    postings: DataFrame, ratio: Fraction, materialize: MaterializeFn
) -> DataFrame:
    """Pair each token's postings with its centre: the set with the smallest fraction of its tokens before that one."""
    posting = struct("node", "size", "rest")
    remoteness = col("size") / col("rest")
    centre_aggs = min_by(posting, struct(remoteness, "node")).alias("right"), F.min(
        remoteness
    ).alias("remoteness")
    centres = materialize(
        postings.filter(_in_indexing_prefix(ratio)).groupBy("token").agg(*centre_aggs)
    )
    posting_pairs = postings.select("token", posting.alias("left")).join(
        centres, "token"
    )
    pairs = _apply_positional_filter(
        posting_pairs.filter(col("left.node") != col("right.node")), ratio
    )
    return pairs.groupBy("left", "right").agg(F.min("remoteness").alias("remoteness"))


def _pair_across_components(
    postings: DataFrame, roots: DataFrame, ratio: Fraction, materialize: MaterializeFn
) -> DataFrame:
    """Pair each token's postings that are in different components, splitting the join into tiles of bounded size.

    One side of each tile excludes the token's largest component, so its members are never joined to each other.
    """
    labelled = replace_with_roots(
        postings.withColumn("component", col("node")), "component", roots
    )
    component_stats = labelled.groupBy("token", "component").agg(
        count("*").alias("holders"),
        F.min(when(_in_indexing_prefix(ratio), col("size"))).alias("smallest"),
    )
    token_stats = component_stats.groupBy("token").agg(
        ceil(F.sum("holders") / POSTINGS_PER_TILE).alias("columns"),
        ceil((F.sum("holders") - F.max("holders")) / POSTINGS_PER_TILE).alias("rows"),
        max_by("component", "holders").alias("largest"),
        F.min("smallest").alias("smallest"),
    )
    cross_component_tokens = materialize(
        token_stats.filter((col("rows") > 0) & col("smallest").isNotNull())
    )
    may_match = _meets_threshold(col("rest"), col("size"), col("smallest"), ratio)
    candidates = materialize(
        labelled.join(cross_component_tokens, "token").filter(may_match)
    )

    def assign_tiles(
        df: DataFrame, side: str, hash_axis: str, replicate_axis: str
    ) -> DataFrame:
        return df.select(
            "token",
            pmod(xxhash64("node"), col(hash_axis)).alias(hash_axis),
            explode(sequence(lit(0), col(replicate_axis) - 1)).alias(replicate_axis),
            struct("node", "size", "rest", "component").alias(side),
        )

    left_tiles = assign_tiles(
        candidates.filter(col("component") != col("largest")), "left", "rows", "columns"
    )
    posting_pairs = left_tiles.join(
        assign_tiles(candidates, "right", "columns", "rows"),
        ["token", "rows", "columns"],
    )
    pairs = _apply_positional_filter(
        posting_pairs.filter(col("left.component") != col("right.component")), ratio
    )
    return pairs.select(
        greatest("left", "right").alias("left"), least("left", "right").alias("right")
    )


def _join_node_columns(pairs: DataFrame, nodes: DataFrame, *columns: str) -> DataFrame:
    """Add the `columns` of both nodes of each pair, as `left_<column>` and `right_<column>`."""
    for side in ("left", "right"):
        pairs = pairs.join(
            nodes.select("node", *columns).toDF(
                side, *(f"{side}_{name}" for name in columns)
            ),
            side,
        )
    return pairs


def _verify_pairs(
    pairs: DataFrame, sets: DataFrame, ratio: Fraction, orders: int
) -> DataFrame:
    """Return the pairs that meet the threshold. Full sets are joined only if prefixes overlap under every ordering."""
    prefix_checks = (
        arrays_overlap(col("left_prefixes")[n], col("right_prefixes")[n])
        for n in range(1, orders)
    )
    with_prefixes = _join_node_columns(
        pairs.select("left", "right").distinct(), sets, "prefixes"
    )
    candidates = with_prefixes.filter(reduce(operator.and_, prefix_checks, lit(True)))
    overlap = F.size(array_intersect("left_tokens", "right_tokens"))
    sizes = col("left_size"), col("right_size")
    return (
        _join_node_columns(candidates.select("left", "right"), sets, "size", "tokens")
        .filter(_meets_threshold(overlap, *sizes, ratio))
        .select(
            "left",
            "right",
            (overlap / (sizes[0] + sizes[1] - overlap)).alias("jaccard"),
        )
    )


def _assign_components(
    profiles: DataFrame,
    classes: DataFrame,
    roots: DataFrame,
    materialize: MaterializeFn,
) -> DataFrame:
    labelled = replace_with_roots(classes, "node", roots)
    component_aggs = F.min(struct(*KEY_COLUMNS, "doc_id")).alias("first"), F.sum(
        "copies"
    ).alias("component_size")
    components = labelled.select("digest", "node").join(
        materialize(labelled.groupBy("node").agg(*component_aggs)), "node"
    )
    is_first = (col("doc_key") == col("first.doc_key")) & (
        col("text_key") == col("first.text_key")
    )
    return profiles.join(components, "digest").select(
        "doc_id",
        col("size").alias("n_shingles"),
        col("first.doc_id").alias("component_id"),
        "component_size",
        is_first.alias("is_first"),
        *KEY_COLUMNS,
    )


def _count_links(
    profiles: DataFrame,
    classes: DataFrame,
    links: DataFrame,
    materialize: MaterializeFn,
) -> DataFrame:
    """Return each row's class and link count, derived from the sizes of the linked classes."""
    links_with_sizes = _join_node_columns(links, classes, "copies")
    endpoints = stack(lit(2), "left", "right_copies", "right", "left_copies").alias(
        "node", "partners"
    )
    neighbour_counts = (
        links_with_sizes.select(endpoints)
        .groupBy("node")
        .agg(F.sum("partners").alias("partners"))
    )
    n_links = when(
        col("size") > 0, col("copies") - 1 + zeroifnull("partners")
    ).otherwise(0)
    link_counts = classes.join(neighbour_counts, "node", "left").select(
        "digest", "size", "doc_id", n_links
    )
    class_stats = materialize(
        link_counts.toDF("digest", "n_shingles", "class_id", "n_links")
    )
    return (
        profiles.select("digest", "doc_id").join(class_stats, "digest").drop("digest")
    )


def _map_links_to_doc_ids(links: DataFrame, classes: DataFrame) -> DataFrame:
    links_with_ids = _join_node_columns(
        links, classes.withColumn("first", struct("doc_key", "doc_id")), "first"
    )
    endpoint_ids = (
        select_fn("left_first", "right_first")["doc_id"]
        for select_fn in (least, greatest)
    )
    return links_with_ids.select(*endpoint_ids, "jaccard").toDF(
        "left_id", "right_id", "jaccard"
    )
