"""Detection of benchmark items inside much longer documents, using only built-in Spark functions.

The containment of an item is the fraction of its word shingles that appear in a document. Both sides
are reduced to bottom-k MinHash sketches. As in LSH Ensemble (Zhu et al., 2016), the items are
partitioned by size, and each partition converts the containment threshold into a lower bound on the
Jaccard similarity of a match. That bound sets the document sketch size for the partition: large for
small items, very small for large ones. Pairs whose sketches overlap are verified on their full sets.

Only texts with a candidate match are shuffled, provided their keys are few enough to broadcast.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    broadcast,
    ceil,
    col,
    collect_set,
    concat,
    count,
    explode,
    get,
    greatest,
    least,
    length,
    lit,
    lower,
    monotonically_increasing_id,
    posexplode,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    transform,
    when,
    xxhash64,
)

from shelfcast.llm.corpus import (
    KEY_COLUMNS,
    with_document_keys,
    bind_once,
    text_or_empty,
    without,
)
from shelfcast.operators.joins import build_key_filter, lookup_join
from shelfcast.session import checkpoint

# Kana and Han characters are written without spaces, so each counts as a word.
UNSPACED_SCRIPT_RANGES = r"\u3040-\u30ff\u3400-\u9fff"
WORD_PATTERN = (
    rf"[\p{{L}}\p{{M}}\p{{N}}&&[^{UNSPACED_SCRIPT_RANGES}]]+|[{UNSPACED_SCRIPT_RANGES}]"
)
MAX_BROADCAST_ENTRIES = 2_000_000


def find_contamination(
    docs: DataFrame,
    items: DataFrame,
    threshold: float = 0.75,
    width: int = 5,
    miss_rate: float = 1e-6,
) -> DataFrame:
    """Return one row per document and item (`item_id`, `text`) whose `containment` is at least `threshold`.

    Also returns the item's `n_shingles` and the number found in the document, `n_shared`. Words are
    lowercased runs of letters and digits, so formatting and punctuation are ignored. An item with fewer
    than `width` words is a single shingle, which matches wherever its words appear consecutively in a
    document. Null texts and texts without words match nothing, and duplicate rows are reported once.
    A pair exactly at the threshold is missed with probability below `miss_rate`. There are no false positives.
    """
    return _find_matches(docs, items, threshold, width, miss_rate).drop(*KEY_COLUMNS)


def drop_contaminated(
    docs: DataFrame,
    items: DataFrame,
    threshold: float = 0.75,
    width: int = 5,
    miss_rate: float = 1e-6,
) -> DataFrame:
    """Return the rows of `docs` in which `find_contamination` finds no item."""
    return without(docs, _find_matches(docs, items, threshold, width, miss_rate))


def shingle_set(text: Column, *widths: int) -> Column:
    """Return the distinct word shingle hashes for all `widths`, sorted so that any prefix is a bottom-k sketch."""

    def hash_shingles(words: Column, width: int) -> Column:
        num_words = size(words)
        starts = sequence(lit(0), greatest(num_words - width, lit(0)))
        hashes = transform(
            starts,
            lambda start: xxhash64(
                *(get(words, start + offset) for offset in range(width))
            ),
        )
        return when(num_words > 0, hashes).otherwise(array())

    hashes = bind_once(
        _hash_words(text),
        lambda words: concat(*(hash_shingles(words, width) for width in widths)),
    )
    return sort_array(array_distinct(hashes))


def _hash_words(text: Column) -> Column:
    return transform(
        regexp_extract_all(lower(text), lit(WORD_PATTERN), 0),
        lambda word: xxhash64(word),
    )


def _find_matches(
    docs: DataFrame, items: DataFrame, threshold: float, width: int, miss_rate: float
) -> DataFrame:
    if not (0 < threshold <= 1 and 0 < miss_rate < 1 and width >= 1):
        raise ValueError(
            "threshold and miss_rate must lie between 0 and 1, and width be at least 1"
        )
    corpus = with_document_keys(docs).drop("document")
    item_width = least(size(_hash_words(text_or_empty())), lit(width)).alias("width")
    item_sets = items.select(
        "item_id", item_width, shingle_set(text_or_empty(), width).alias("wanted")
    ).distinct()
    item_sets = checkpoint(
        item_sets.withColumn("item", monotonically_increasing_id())
    ).filter(size("wanted") > 0)
    # Documents are shingled at every width used by an item, which is at most `width` distinct widths.
    widths = sorted(item_sets.agg(collect_set("width")).first()[0]) or [width]

    candidates = checkpoint(
        _find_candidate_pairs(
            corpus, item_sets, threshold, widths, miss_rate
        ).distinct()
    )
    candidate_docs = corpus.join(
        build_key_filter(candidates.select(*KEY_COLUMNS)), KEY_COLUMNS, "left_semi"
    ).dropDuplicates(KEY_COLUMNS)
    doc_sets = candidate_docs.select(
        *KEY_COLUMNS, "doc_id", shingle_set(col("text"), *widths).alias("present")
    )
    # Join the short items to the candidates first, so a long document is not shuffled once per candidate.
    pairs = doc_sets.join(
        lookup_join(candidates, item_sets, "item", "inner").hint("merge"), KEY_COLUMNS
    )
    n_shingles = size("wanted")
    n_shared = size(array_intersect("present", "wanted"))
    return pairs.filter(n_shared / n_shingles >= threshold).select(
        *KEY_COLUMNS,
        "doc_id",
        "item_id",
        n_shingles.cast("long").alias("n_shingles"),
        n_shared.cast("long").alias("n_shared"),
        (n_shared / n_shingles).alias("containment"),
    )


def _find_candidate_pairs(
    corpus: DataFrame,
    item_sets: DataFrame,
    threshold: float,
    widths: Sequence[int],
    miss_rate: float,
) -> DataFrame:
    """Return the document-item pairs whose sketches share a hash.

    A true match is missed only if its smallest shared hash falls outside the item's sketch or the
    document's sketch. Each case is allotted half of `miss_rate`.
    """
    log_miss_rate = math.log(miss_rate / 2)
    item_sketch_size = (
        math.ceil(log_miss_rate / math.log(1 - threshold)) if threshold < 1 else 1
    )

    def get_doc_sketch_size(doc_size: Column, min_item_size: Column) -> Column:
        min_overlap = min_item_size * threshold
        min_jaccard = min_overlap / (
            greatest(doc_size, min_overlap) + min_item_size - min_overlap
        )
        return least(doc_size, ceil(-log_miss_rate / min_jaccard)).cast("int")

    # Partition items by size into power-of-two ranges, each identified by its lower bound.
    partition = F.pow(lit(2), length(F.bin(size("wanted"))) - 1).alias("partition")
    index = item_sets.select(
        "item",
        partition,
        explode(F.slice("wanted", 1, item_sketch_size)).alias("value"),
    )
    num_entries, min_partition = index.agg(count("*"), F.min("partition")).first()
    if num_entries <= MAX_BROADCAST_ENTRIES:
        index = broadcast(index)

    doc_shingles = shingle_set(col("text"), *widths).alias("present")
    doc_sets = corpus.select(*KEY_COLUMNS, doc_shingles).withColumn(
        "size", size("present")
    )
    sketch = F.slice(
        "present", 1, get_doc_sketch_size(col("size"), lit(min_partition or 1.0))
    )
    matches = doc_sets.select(
        *KEY_COLUMNS, "size", posexplode(sketch).alias("rank", "value")
    ).join(index, "value")
    return matches.filter(
        col("rank") < get_doc_sketch_size(col("size"), col("partition"))
    ).select(*KEY_COLUMNS, "item")
