"""Jobs that run the corpus operators on a directory of Parquet tables: `documents`, `labels` and `benchmark`."""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_join,
    array_max,
    array_min,
    array_sort,
    coalesce,
    col,
    crc32,
    lit,
    sha2,
    size,
)

from shelfcast.llm import (
    bpe,
    cross_entropy,
    decontamination,
    jaccard,
    language_id,
    licenses,
    repeats,
    toxicity,
)
from shelfcast.sources.warehouse import Warehouse

RANK_FILE = "byte_bpe_multi_50k.tiktoken"


def load_vocabulary(rank_file: str | None = None) -> bpe.Vocabulary:
    """Load the vocabulary from `rank_file`, defaulting to the multilingual vocabulary in $TOKENIZER_DIR."""
    return bpe.Vocabulary.from_file(
        rank_file or Path(os.environ["TOKENIZER_DIR"], RANK_FILE)
    )


def in_fold(fold: int, num_folds: int) -> Column:
    """Return whether a row's `doc_id` hashes to the given fold. Rows with a null id belong to no fold."""
    return coalesce(crc32(col("doc_id").cast("string")) % num_folds == fold, lit(False))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte and span counts for repeats of at least 100 bytes, and the hash of the remaining text."""
    removed_bytes = aggregate(
        "spans",
        lit(0).cast("long"),
        lambda acc, span: acc + span["end"] - span["start"],
    )
    return repeats.find_repeats(Warehouse(spark, data_dir).read("documents")).select(
        "doc_id",
        "n_bytes",
        removed_bytes.alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def license_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's licence family mentions, all detected licences, and the fraction of words they cover."""

    def format_labels(matches: Column) -> Column:
        return array_join(array_sort(array_distinct(matches["label"])), ",")

    name_matches = F.filter("matches", lambda match: match["is_name"])
    return licenses.scan_licenses(Warehouse(spark, data_dir).read("documents")).select(
        "doc_id",
        "n_words",
        size(name_matches).cast("long").alias("n_base"),
        array_min(name_matches["start"]).alias("first_word"),
        array_max(name_matches["start"]).alias("last_word"),
        format_labels(name_matches).alias("base_labels"),
        format_labels(col("matches")).alias("labels"),
        col("coverage").alias("score"),
    )


def quality_likeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's cross-entropy difference. Lower means more similar to documents labelled high quality."""
    warehouse = Warehouse(spark, data_dir)
    return cross_entropy.score_documents(
        warehouse.read("documents"),
        warehouse.read("labels").filter(col("quality") == 1),
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's predicted language and score. A quarter are `held_out` from training to measure accuracy."""
    docs = Warehouse(spark, data_dir).read("documents")
    held_out = in_fold(2, 4)
    predictions = language_id.identify_languages(
        docs, language_id.train_filters(docs.filter(~held_out))
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the (document, benchmark item) pairs where the document contains at least 75% of the item's shingles."""
    warehouse = Warehouse(spark, data_dir)
    return decontamination.find_contamination(
        warehouse.read("documents"), warehouse.read("benchmark")
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shingle count, and the minimum id and size of its near-duplicate group."""
    members = jaccard.jaccard_groups(
        Warehouse(spark, data_dir).read("documents")
    ).members
    return members.select("doc_id", "n_shingles", "component_id", "component_size")


def token_round_trip(
    spark: SparkSession, data_dir: str, rank_file: str | None = None
) -> DataFrame:
    """Return each document's token count, and the hashes of its token ids and of the decoded text."""
    vocabulary = load_vocabulary(rank_file)
    token_ids = col("token_ids")
    return bpe.encode_documents(
        Warehouse(spark, data_dir).read("documents"), vocabulary
    ).select(
        "doc_id",
        size(token_ids).cast("long").alias("n_tokens"),
        sha2(bpe.pack_token_ids(token_ids), 256).alias("ids_sha256"),
        sha2(bpe.decode(token_ids, vocabulary), 256).alias("decoded_sha256"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability. A fifth of the labels are `held_out` to measure accuracy."""
    warehouse = Warehouse(spark, data_dir)
    held_out = in_fold(0, 5)
    docs = warehouse.read("documents")
    scored = toxicity.score_toxicity(
        docs, toxicity.train_toxicity(docs, warehouse.read("labels").filter(~held_out))
    )
    predicted = (col("score") >= 0.5).cast("int")
    return scored.select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )
