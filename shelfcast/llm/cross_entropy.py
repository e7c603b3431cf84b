"""Document scoring by cross-entropy difference (Moore and Lewis, 2010).

Two n-gram models are trained, one on the target documents and one on the whole corpus. They share the
same vocabulary, order and smoothing, and the corpus counts are scaled to the size of the target. The
vocabulary comes from the corpus, because one built from the target would underestimate the rate of
unknown words in the target. A document scores low if the target model predicts it better.

The models are as large as the corpus, so they are neither collected nor broadcast. Documents are
partitioned into blocks. Each block sends its distinct n-grams and their counts to hash buckets, which
aggregate them and return the totals. An n-gram is shuffled once per block, regardless of its frequency.
"""

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    coalesce,
    col,
    count_if,
    inline,
    lit,
    make_valid_utf8,
    monotonically_increasing_id,
    octet_length,
    pmod,
    when,
    xxhash64,
)

from shelfcast.llm import arrays
from shelfcast.llm.corpus import select_texts
from shelfcast.session import (
    MaterializeFn,
    checkpoint,
    scratch_tables,
    get_shuffle_partitions,
)

BLOCK_BYTES = 4 << 20
# A block larger than this multiple of BLOCK_BYTES is skewed, and its rows are redistributed.
BLOCK_SKEW_FACTOR = 4
# Tokens are words and runs of ASCII punctuation.
TOKEN_BYTE_CLASSES = arrays.build_byte_class_table(
    rb"[0-9A-Za-z\x80-\xFF]", rb"[\x21-\x7E]"
)
UNKNOWN_TOKEN_HASH = np.uint64(0)
MODEL_NAMES = ["target", "background"]
SCORE_SCHEMA = "doc_id long, n_tokens long, target_entropy double, background_entropy double, score double"


class _Ngrams(NamedTuple):
    """The n-grams of one length in a block."""

    keys: np.ndarray  # Distinct n-gram hashes in ascending order.
    ends: np.ndarray  # Index of the last token of each occurrence.
    which: np.ndarray  # Index into `keys` of each occurrence.


class _DocumentBlock:
    """The tokenized documents of one block, with the block's target ids and corpus totals."""

    def __init__(
        self, documents: pa.Table, side_inputs: pa.Table, min_count: int
    ) -> None:
        self._inbox = side_inputs
        self._min_count = min_count
        tokens, self.offsets = arrays.split_tokens(
            pc.utf8_lower(documents["text"].combine_chunks()), TOKEN_BYTE_CLASSES
        )
        self._hashes = arrays.hash_tokens(tokens)
        self.row = arrays.offsets_to_segment_ids(self.offsets)
        is_target = pc.is_in(
            documents["doc_id"],
            side_inputs["target_id"].combine_chunks(),
            skip_nulls=True,
        ).to_numpy()
        self.counts_for = np.stack([is_target, np.ones_like(is_target)])

    def grams(self, order: int) -> Iterator[_Ngrams]:
        """Yield the n-grams of each length up to `order`. From length 2, out-of-vocabulary words map to one token."""
        keys, key_indices = np.unique(self._hashes, return_inverse=True)
        yield _Ngrams(keys, np.arange(len(key_indices)), key_indices)
        for length in range(2, order + 1):
            token_hashes = np.where(
                self.totals(1)[-1] >= self._min_count, keys, UNKNOWN_TOKEN_HASH
            )[key_indices]
            ends = np.flatnonzero(
                np.arange(len(token_hashes)) - self.offsets[self.row] >= length - 1
            )
            unique_ngrams = np.unique(
                arrays.hash_ngrams(token_hashes, length)[ends - length + 1],
                return_inverse=True,
            )
            yield _Ngrams(unique_ngrams[0], ends, unique_ngrams[1])

    def totals(self, length: int) -> np.ndarray:
        """Return each model's corpus counts for the block's n-grams of `length`, in key order."""
        bucket_totals = self._inbox.filter(pc.field("length") == length).sort_by(
            "bucket"
        )
        return np.stack(
            [pc.list_flatten(bucket_totals[model]).to_numpy() for model in MODEL_NAMES]
        )

    def others(self, totals: np.ndarray, ngrams: _Ngrams) -> np.ndarray:
        """Return leave-one-out n-gram counts per model and occurrence, excluding the occurrence's own document."""
        rows = self.row[ngrams.ends]
        _, pair_indices, doc_counts = np.unique(
            rows << 32 | ngrams.which, return_inverse=True, return_counts=True
        )
        return (
            totals[:, ngrams.which]
            - doc_counts[pair_indices] * self.counts_for[:, rows]
        )


def score_documents(
    docs: DataFrame,
    targets: DataFrame,
    order: int = 2,
    min_count: int = 2,
    smoothing: float = 250.0,
) -> DataFrame:
    """Return each row's `doc_id`, `n_tokens`, both models' loss in bits per token, and their difference as `score`.

    `targets` holds the `doc_id` of the in-domain documents; null, duplicate and unknown ids have no
    effect. The vocabulary is every lowercased token that occurs at least `min_count` times. Each order
    is interpolated with the next lower one using the weight `smoothing`, and unigrams use add-one
    smoothing. Scoring is leave-one-out: a row's own counts are excluded so that neither model memorizes
    it. Its duplicates still count, so deduplicate first for best results. A null or empty text has null
    losses and score. If there is no target text, all scores are 0.
    """
    if order < 1 or min_count < 1 or smoothing <= 0:
        raise ValueError(
            "order and min_count must be at least 1, and smoothing above 0"
        )
    with scratch_tables(docs.sparkSession) as materialize:
        documents, side_inputs, num_blocks = assign_blocks(docs, targets, materialize)
        grouped_docs = documents.groupBy("block")
        for length in range(1, order + 1):
            block_counts = _count_block_ngrams(
                grouped_docs.cogroup(side_inputs.groupBy("block")),
                length,
                min_count,
                num_blocks,
            )
            totals = _aggregate_corpus_counts(block_counts).withColumn(
                "length", lit(length)
            )
            totals = materialize(
                totals if length == 1 else totals.dropna(subset="block")
            )
            if length == 1:
                vocabulary = _compute_vocabulary_stats(
                    totals.filter(col("block").isNull()), min_count
                )
            side_inputs = side_inputs.unionByName(
                totals.dropna(subset="block"), allowMissingColumns=True
            )
        return checkpoint(
            _score_blocks(
                grouped_docs.cogroup(side_inputs.groupBy("block")),
                order,
                min_count,
                smoothing,
                vocabulary,
            )
        )


def assign_blocks(
    docs: DataFrame, targets: DataFrame, materialize: MaterializeFn
) -> tuple[DataFrame, DataFrame, int]:
    """Return the documents with their `block`, each `target_id` with the blocks that need it, and the block count.

    Blocks are hash-partitioned by id, which co-locates targets with their documents without a join.
    If a block is skewed because many rows share an id, or many duplicates have none, its rows are
    redistributed across all blocks. That assignment is materialized, since every pass must see the
    same rows in a block.
    """
    corpus = select_texts(docs).withColumn("text", make_valid_utf8("text"))
    partition_key = coalesce("doc_id", xxhash64("text"))
    sizes = materialize(
        corpus.select(
            partition_key.alias("identity"), (octet_length("text") + 64).alias("size")
        )
    )
    total_bytes = sizes.agg(F.sum("size")).first()[0] or 0
    num_blocks = max(
        math.ceil(total_bytes / BLOCK_BYTES),
        min(get_shuffle_partitions(docs.sparkSession), total_bytes >> 16),
        1,
    )

    def with_block(df: DataFrame, key: Column) -> DataFrame:
        return df.withColumn("block", pmod(xxhash64(key), lit(num_blocks)))

    target_ids = (
        targets.select(col("doc_id").cast("long").alias("target_id"))
        .dropna()
        .distinct()
    )
    documents = with_block(corpus, partition_key)
    target_blocks = with_block(target_ids, col("target_id"))
    # A single long text cannot be split, so exclude each block's largest text when measuring skew.
    loads = (
        with_block(sizes, col("identity"))
        .groupBy("block")
        .agg((F.sum("size") - F.max("size")).alias("load"))
    )
    skewed_blocks = materialize(
        loads.filter(col("load") > BLOCK_SKEW_FACTOR * BLOCK_BYTES)
    )
    if skewed_blocks.isEmpty():
        return documents, target_blocks, num_blocks
    rebalanced_docs = materialize(
        with_block(
            documents.join(skewed_blocks, "block", "left_semi"),
            monotonically_increasing_id(),
        )
    )
    new_assignments = rebalanced_docs.select(
        col("doc_id").alias("target_id"), "block"
    ).distinct()
    rebalanced_targets = materialize(
        new_assignments.join(target_ids, "target_id", "left_semi")
    )
    return (
        documents.join(skewed_blocks, "block", "left_anti").unionByName(
            rebalanced_docs
        ),
        target_blocks.unionByName(rebalanced_targets),
        num_blocks,
    )


def _count_block_ngrams(
    cogrouped_blocks, length: int, min_count: int, num_buckets: int
) -> DataFrame:
    """Return the distinct n-grams of `length` and their counts for each model, per block and bucket."""

    def count_ngrams(
        key: tuple, documents: pa.Table, side_inputs: pa.Table
    ) -> pa.Table:
        block = _DocumentBlock(documents, side_inputs, min_count)
        *_, ngrams = block.grams(length)
        # Buckets are hash ranges, so totals sorted by bucket line up with the sorted keys.
        bucket_ids = (
            (ngrams.keys >> np.uint64(32)) * np.uint64(num_buckets) >> np.uint64(32)
        ).view(np.int64)
        bucket_starts = np.flatnonzero(arrays.run_start_mask(bucket_ids))
        offsets = np.append(bucket_starts, len(bucket_ids))
        columns = {
            "block": np.full(len(bucket_starts), key[0].as_py()),
            "bucket": bucket_ids[bucket_starts],
        }
        columns["keys"] = arrays.to_list_array(ngrams.keys.view(np.int64), offsets)
        for model, model_mask in zip(
            MODEL_NAMES, block.counts_for[:, block.row[ngrams.ends]]
        ):
            counts = np.bincount(ngrams.which[model_mask], minlength=len(bucket_ids))
            columns[model] = arrays.to_list_array(counts.astype(np.int32), offsets)
        return pa.table(columns)

    schema = "block long, bucket long, keys array<long>, target array<int>, background array<int>"
    return cogrouped_blocks.applyInArrow(count_ngrams, schema)


def _aggregate_corpus_counts(block_counts: DataFrame) -> DataFrame:
    """Return corpus totals for each input row, plus a null-block row per bucket with one total per distinct n-gram."""

    def sum_counts(bucket_rows: pa.Table) -> pa.Table:
        keys, key_indices = np.unique(
            pc.list_flatten(bucket_rows["keys"]).to_numpy(), return_inverse=True
        )
        offsets = arrays.lengths_to_offsets(
            np.append(pc.list_value_length(bucket_rows["keys"]).to_numpy(), len(keys))
        )
        columns = {
            "block": pa.concat_arrays(
                [*bucket_rows["block"].chunks, pa.nulls(1, pa.int64())]
            ),
            "bucket": pa.repeat(bucket_rows["bucket"][0], len(bucket_rows) + 1),
        }
        for model in MODEL_NAMES:
            totals = np.bincount(
                key_indices, pc.list_flatten(bucket_rows[model]).to_numpy()
            ).astype(np.int64)
            columns[model] = arrays.to_list_array(
                np.append(totals[key_indices], totals), offsets
            )
        return pa.table(columns)

    schema = "block long, bucket long, target array<long>, background array<long>"
    return block_counts.groupBy("bucket").applyInArrow(sum_counts, schema)


class _VocabularyStats(NamedTuple):
    size: int  # Vocabulary size, including the unknown token.
    tokens: np.ndarray  # Total token count per model.
    unknown: np.ndarray  # Out-of-vocabulary token count per model.


def _compute_vocabulary_stats(
    unigram_totals: DataFrame, min_count: int
) -> _VocabularyStats:
    unigrams = unigram_totals.select(inline(arrays_zip(*MODEL_NAMES)))
    in_vocabulary = col("background") >= min_count
    unknown_counts = (F.sum(when(~in_vocabulary, col(model))) for model in MODEL_NAMES)
    size, *counts = (
        unigrams.agg(count_if(in_vocabulary), *map(F.sum, MODEL_NAMES), *unknown_counts)
        .fillna(0)
        .first()
    )
    return _VocabularyStats(size + 1, *np.reshape(counts, (2, len(MODEL_NAMES), 1)))


def _score_blocks(
    cogrouped_blocks,
    order: int,
    min_count: int,
    smoothing: float,
    vocabulary: _VocabularyStats,
) -> DataFrame:
    scale = vocabulary.tokens[0] / np.maximum(vocabulary.tokens, 1)

    def compute_token_losses(block: _DocumentBlock) -> np.ndarray:
        ngram_iter = block.grams(order)
        unigrams = next(ngram_iter)
        totals = block.totals(1)
        token_ids = np.where(
            totals[-1] >= min_count, np.arange(len(unigrams.keys)), len(unigrams.keys)
        )[unigrams.which]
        counts = scale * block.others(
            np.hstack([totals, vocabulary.unknown]), unigrams._replace(which=token_ids)
        )
        total_tokens = scale * (
            vocabulary.tokens - np.diff(block.offsets) * block.counts_for
        )
        probs = (counts + 1) / (total_tokens + vocabulary.size)[:, block.row]
        for length, ngrams in enumerate(ngram_iter, 2):
            context_counts = counts[:, ngrams.ends - 1]
            counts[:, ngrams.ends] = scale * block.others(block.totals(length), ngrams)
            probs[:, ngrams.ends] = (
                counts[:, ngrams.ends] + smoothing * probs[:, ngrams.ends]
            ) / (context_counts + smoothing)
        return -np.log2(probs)

    def score_block(documents: pa.Table, side_inputs: pa.Table) -> pa.Table:
        block = _DocumentBlock(documents, side_inputs, min_count)
        n_tokens = np.diff(block.offsets)
        target, background = (
            arrays.segment_sums(loss, block.offsets) / np.maximum(n_tokens, 1)
            for loss in compute_token_losses(block)
        )
        metrics = {
            "target_entropy": target,
            "background_entropy": background,
            "score": target - background,
        }
        masked_metrics = {
            name: pa.array(values, mask=n_tokens == 0)
            for name, values in metrics.items()
        }
        return pa.table(
            {"doc_id": documents["doc_id"], "n_tokens": n_tokens, **masked_metrics}
        )

    return cogrouped_blocks.applyInArrow(score_block, SCORE_SCHEMA)
