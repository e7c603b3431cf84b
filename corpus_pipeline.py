"""Corpus preprocessing pipeline: language identification, deduplication, decontamination and tokenisation.

Each stage takes the Spark session, the output of the previous stage and the input table directory.
All stages except the last preserve their input columns, including any extra ones. Every stage accepts
an empty table. For the handling of null and duplicate ids, see `shelfcast.llm`.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length, size

from shelfcast.llm import bpe, decontamination, jaccard, language_id, repeats
from shelfcast.llm.corpus import text_or_empty
from shelfcast.llm.queries import load_vocabulary
from shelfcast.session import new_scratch_path, scratch_tables
from shelfcast.sources.warehouse import Warehouse


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train language filters on the labelled documents, keep documents in a known language and set their `lang`.

    Texts that are null, empty or contain no letters have no language and are dropped. If no document is
    labelled, only those texts are dropped.
    """
    return language_id.filter_identified_languages(
        docs, language_id.train_filters(docs)
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each cluster of exact and near duplicates.

    Duplicate rows are kept once. Null texts and texts without words never match and are retained.
    """
    return jaccard.drop_near_duplicates(docs)


def remove_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove all but the first occurrence of each passage of 100 bytes or more, and recompute `n_chars`.

    Documents that become empty are dropped. Null and empty input texts are retained with `n_chars` set to 0.
    """
    return repeats.remove_repeats(docs).withColumn(
        "n_chars", length(text_or_empty()).cast("long")
    )


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the `benchmark` table. Null and empty texts are retained."""
    return decontamination.drop_contaminated(
        docs, Warehouse(spark, sf_dir).read("benchmark")
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return `doc_id`, `token_ids` and `n_tokens` for each row. Null and empty texts produce no tokens."""
    return bpe.encode_documents(docs, load_vocabulary()).withColumn(
        "n_tokens", size("token_ids").cast("long")
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", remove_repeated_passages),
    ("decontamination", drop_benchmark_leaks),
    ("tokenization", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table, materialising each result in the shared scratch directory."""
    docs = Warehouse(spark, sf_dir).read("documents")
    *filter_stages, (final_stage_name, final_stage) = STAGES
    with scratch_tables(spark) as materialize:
        for _, stage in filter_stages:
            docs = materialize(stage(spark, docs, sf_dir))
        return Warehouse(spark, new_scratch_path(spark)).replace(
            final_stage_name, final_stage(spark, docs, sf_dir)
        )
