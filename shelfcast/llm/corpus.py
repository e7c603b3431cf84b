"""Document key columns and helpers for processing documents in size-bounded batches."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, col, lit, struct, transform, xxhash64

from shelfcast.operators.joins import build_key_filter

# Composite key that identifies and orders documents even when ids are duplicated or null.
KEY_COLUMNS = ["doc_key", "text_key"]
KEY_SCHEMA = "doc_key long, text_key long"
MAX_DOC_ID = 2**63 - 1

MAX_BATCH_BYTES = 2 << 20


def text_or_empty() -> Column:
    """Return the `text` column with nulls replaced by empty strings."""
    return coalesce(col("text").cast("string"), lit(""))


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` only once even if `func` references it for every array element."""
    return transform(array(value), lambda bound: func(bound))[0]


def select_texts(docs: DataFrame) -> DataFrame:
    """Select `doc_id` and `text`, replacing null text with an empty string."""
    return docs.select(col("doc_id").cast("long"), text_or_empty().alias("text"))


def with_document_keys(docs: DataFrame) -> DataFrame:
    """Return `KEY_COLUMNS`, `doc_id`, `text` and the original row as a `document` struct."""
    doc_id = col("doc_id").cast("long")
    return docs.select(
        coalesce(doc_id, lit(MAX_DOC_ID)).alias("doc_key"),
        xxhash64(text_or_empty()).alias("text_key"),
        doc_id,
        text_or_empty().alias("text"),
        struct("*").alias("document"),
    )


def without(docs: DataFrame, excluded_keys: DataFrame) -> DataFrame:
    """Anti-join `docs` with `excluded_keys` on `KEY_COLUMNS`. Documents are shuffled only if the key set is large."""
    return (
        with_document_keys(docs)
        .join(
            build_key_filter(excluded_keys.select(*KEY_COLUMNS)),
            KEY_COLUMNS,
            "left_anti",
        )
        .select("document.*")
    )


def slice_by_bytes(
    texts: pa.Array, max_bytes: int = MAX_BATCH_BYTES
) -> Iterator[slice]:
    """Split `texts` into contiguous slices of at most `max_bytes` bytes, not counting the last text in each slice."""
    lengths = pc.binary_length(texts).to_numpy().astype(np.int64)
    starts = np.flatnonzero(
        np.diff((np.cumsum(lengths) - lengths) // max_bytes, prepend=-1)
    ).tolist()
    return map(slice, starts, [*starts[1:], len(texts)])


def map_text_batches(
    df: DataFrame, func: Callable[[pa.RecordBatch], dict], schema: str
) -> DataFrame:
    """Apply `func` to batches bounded by `text` size. `func` must return a dict of the columns in `schema`."""

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in slice_by_bytes(batch["text"]):
                yield pa.RecordBatch.from_pydict(func(batch[row_slice]))

    return df.mapInArrow(process_batches, schema)
