"""Test the pipeline on a synthetic corpus with an injected test case for each stage."""

import random

from pyspark.sql.functions import length

import corpus_pipeline
from shelfcast import Warehouse
from tests.llm.corpora import (
    documents,
    perturb_text,
    generate_edge_case_rows,
    generate_text,
)
from tests.llm.test_bpe import encode
from tests.support import assert_same_rows


def write_tables(spark, data_dir, rows, benchmark_items):
    warehouse = Warehouse(spark, data_dir)
    warehouse.replace(
        "benchmark",
        documents(spark, enumerate(benchmark_items)).withColumnRenamed(
            "doc_id", "item_id"
        ),
    )
    docs_df = documents(spark, [(*row, "aa", None) for row in rows], "lang", "source")
    return warehouse.replace(
        "documents", docs_df.withColumn("n_chars", length("text").cast("long"))
    )


def test_each_stage_handles_injected_case_and_preserves_clean_documents(
    spark, tmp_path, vocabulary
):
    rng = random.Random(22)
    clean = {n: generate_text(rng, 200) for n in range(20)}
    passage, item, unique_text = (
        clean[1][:400],
        generate_text(rng, 30),
        generate_text(rng, 200) + "#",
    )
    injected = {
        20: "12 34 ...",
        21: clean[0],
        22: perturb_text(rng, clean[0], 2),
        23: unique_text + passage,
    }
    injected[24] = f"{generate_text(rng, 100)} {item}"
    docs_df = write_tables(
        spark,
        tmp_path,
        [*clean.items(), *injected.items(), *generate_edge_case_rows(rng)],
        [item, None],
    )

    input_dtypes, remaining_ids = docs_df.dtypes, {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = Warehouse(spark, tmp_path / "stages").replace(
            name, stage(spark, docs_df, str(tmp_path))
        )
        assert (
            docs_df.dtypes == input_dtypes
            and docs_df.filter("n_chars != length(text)").isEmpty()
        )
        texts = dict(docs_df.select("doc_id", "text").collect())
        assert clean.items() <= texts.items()
        remaining_ids[name] = sorted(injected.keys() & texts.keys())
    assert list(remaining_ids.values()) == [[21, 22, 23, 24], [23, 24], [23, 24], [23]]
    assert texts[23] == unique_text

    expected = [(row.doc_id, encode(vocabulary, row.text)) for row in docs_df.collect()]
    assert_same_rows(
        corpus_pipeline.tokenize(spark, docs_df, str(tmp_path)).drop("n_tokens"),
        expected,
    )


def test_pipeline_handles_empty_input(spark, tmp_path, vocabulary):
    write_tables(spark, tmp_path, [], [])
    result_df = corpus_pipeline.run(spark, str(tmp_path))
    assert (
        result_df.columns == ["doc_id", "token_ids", "n_tokens"] and result_df.isEmpty()
    )
