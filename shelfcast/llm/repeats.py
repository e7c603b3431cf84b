"""Exact substring deduplication by merging per-shard Burrows-Wheeler transforms (BWTs).

A window is a substring of `length` bytes within one document. Every byte of a window that also occurs
earlier in the corpus is removed. A global suffix sort would need one shuffle per merge pass, so the
windows are first partitioned into buckets that can be merged independently:

1. A window's anchor (minimizer) is its substring with the smallest hash, so equal windows have equal
   anchors. Consecutive windows with the same anchor form a piece.
2. A piece with a unique anchor contains no repeat and is never extracted. Identical pieces are
   deduplicated to their earliest copy before the shuffle. Skewed anchors that still have too many pieces
   for one bucket, as in boilerplate, have their pieces split again using longer anchors.
3. The pieces of a bucket are distributed across shards. Each shard is suffix-sorted independently and
   emits only its BWT.
4. The BWTs of a bucket are merged. Runs of suffixes with a common prefix of `length` bytes are the
   repeated intervals, and only the earliest window in each is a first occurrence.

Hashes are used only for partitioning. Window equality is always determined by comparing bytes.
"""

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    collect_set,
    lit,
    octet_length,
    pmod,
    struct,
    when,
    xxhash64,
)

from shelfcast.llm import bwt
from shelfcast.llm.arrays import (
    GOLDEN_RATIO_64,
    flatten_bytes,
    to_list_array,
    mix64,
    lengths_to_offsets,
    offsets_to_segment_ids,
    run_start_mask,
)
from shelfcast.llm.corpus import (
    KEY_COLUMNS,
    KEY_SCHEMA,
    with_document_keys,
    map_text_batches,
)
from shelfcast.session import MaterializeFn, checkpoint, scratch_tables, settings

PIECES_PER_BUCKET = 1024
SHARDS_PER_BUCKET = 4
# Anchor lengths as fractions of the window length. The last is the full window, which no two distinct pieces share.
ANCHOR_SHARES = (1 / 3, 4 / 5, 1)
WINDOWS_PER_STEP = 1 << 15
# Arrow batches are held off-heap, with one copy in the executor and another in its Python worker.
SMALL_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": "8m"}

POSITION_COLUMNS = [*KEY_COLUMNS, "start"]
RUN_SCHEMA = f"{KEY_SCHEMA}, start long, windows long"
SPANS_TYPE = "array<struct<start: long, end: long>>"


def find_repeats(docs: DataFrame, length: int = 100) -> DataFrame:
    """Return each row's `doc_id`, `n_bytes`, removed byte ranges (`spans`) and remaining bytes (`kept`).

    A byte is removed if it is in a `length`-byte window that also occurs in a document with a smaller id,
    or earlier in the same document. Overlapping occurrences count, and all are evaluated against the
    original input. Spans are maximal and `end` is exclusive. Nothing is removed from null, empty or short
    texts. Duplicate rows do not count as repeats of each other, different texts with the same id are
    ordered by hash, and null ids sort last.
    """
    text = coalesce("document.text", lit(""))
    return _with_repeat_spans(docs, length).select(
        "doc_id",
        octet_length(text).cast("long").alias("n_bytes"),
        "spans",
        _remove_spans(text, col("spans"), whole_characters=False).alias("kept"),
    )


def remove_repeats(docs: DataFrame, length: int = 100) -> DataFrame:
    """Return `docs` with the spans found by `find_repeats` removed from each text.

    A character that partially overlaps a span is removed entirely. Documents whose entire text is removed
    are dropped. Documents without repeats are unchanged, including those with null or empty text.
    """
    text = col("document.text")
    has_repeats = F.size("spans") > 0
    remaining_text = _remove_spans(
        when(has_repeats, text).otherwise(""), col("spans"), whole_characters=True
    ).cast("string")
    deduplicated = (
        _with_repeat_spans(docs, length)
        .withColumn("rest", remaining_text)
        .filter(~has_repeats | (col("rest") != ""))
    )
    document = col("document").withField(
        "text", when(has_repeats, col("rest")).otherwise(text)
    )
    return deduplicated.select(document.alias("document")).select("document.*")


def _with_repeat_spans(docs: DataFrame, length: int) -> DataFrame:
    if length < 1:
        raise ValueError("length must be at least 1")
    keyed_docs = with_document_keys(docs)
    corpus = keyed_docs.select(*KEY_COLUMNS, col("text").cast("binary"))
    anchor_length, *longer_anchor_lengths = (
        math.ceil(fraction * length) for fraction in ANCHOR_SHARES
    )
    with scratch_tables(docs.sparkSession) as materialize, settings(
        docs.sparkSession, SMALL_BATCH_CONF
    ):
        candidates = _find_candidate_runs(corpus, length, anchor_length, materialize)
        pieces = _split_into_pieces(corpus.join(candidates, KEY_COLUMNS), length)
        first_occurrences = reduce(
            DataFrame.union,
            _find_first_occurrence_runs(
                pieces, length, longer_anchor_lengths, materialize
            ),
        )
        spans = checkpoint(
            _compute_removed_spans(candidates, first_occurrences, length)
        )
    return keyed_docs.join(spans, KEY_COLUMNS, "left").withColumn(
        "spans", coalesce("spans", array().cast(SPANS_TYPE))
    )


def _find_candidate_runs(
    corpus: DataFrame, length: int, anchor_length: int, materialize: MaterializeFn
) -> DataFrame:
    """Return each document's `runs` of windows whose anchor occurs more than once in the corpus."""

    def compute_anchors(batch: pa.RecordBatch) -> dict:
        row, start, n_windows, anchors = _find_anchor_runs(
            batch["text"], length, anchor_length
        )
        return {
            **{name: batch[name].take(row) for name in KEY_COLUMNS},
            "start": start,
            "windows": n_windows,
            "anchor": anchors,
        }

    # The corpus-wide anchor table is the largest intermediate, so drop it before the texts are shuffled.
    with scratch_tables(corpus.sparkSession) as materialize_temp:
        runs = materialize_temp(
            map_text_batches(corpus, compute_anchors, f"{RUN_SCHEMA}, anchor long")
        )
        repeated_anchors = materialize_temp(
            runs.groupBy("anchor").count().filter(col("count") > 1).select("anchor")
        )
        candidates = runs.join(
            repeated_anchors.hint("shuffle_hash"), "anchor", "left_semi"
        )
        return materialize(
            candidates.groupBy(*KEY_COLUMNS).agg(
                collect_set(struct("start", "windows", "anchor")).alias("runs")
            )
        )


def _split_into_pieces(
    documents: DataFrame, length: int, anchor_length: int | None = None
) -> DataFrame:
    """Split each `text` into pieces using its `runs`, or using new anchors if `anchor_length` is given."""

    def split_batch(batch: pa.RecordBatch) -> dict:
        if anchor_length:
            row, start, n_windows, anchors = _find_anchor_runs(
                batch["text"], length, anchor_length
            )
            base_offset = batch["start"].to_numpy()[row]
        else:
            (row, start, n_windows, anchors), base_offset = (
                _flatten_struct_lists(batch["runs"]),
                0,
            )
        data, offsets = flatten_bytes(batch["text"])
        data, piece_starts = data.tobytes(), offsets[row] + start
        pieces = [
            data[lo:hi]
            for lo, hi in zip(
                piece_starts.tolist(), (piece_starts + n_windows + length - 1).tolist()
            )
        ]
        keys = {name: batch[name].take(row) for name in KEY_COLUMNS}
        return {
            **keys,
            "start": base_offset + start,
            "anchor": anchors,
            "text": pa.array(pieces, pa.binary()),
        }

    return map_text_batches(
        documents, split_batch, f"{KEY_SCHEMA}, start long, anchor long, text binary"
    )


def _find_first_occurrence_runs(
    pieces: DataFrame,
    length: int,
    longer_anchor_lengths: list[int],
    materialize: MaterializeFn,
) -> Iterator[DataFrame]:
    """Yield DataFrames with the runs of windows in `pieces` that have no earlier occurrence."""
    earliest = pieces.groupBy("anchor", "text").agg(
        F.min(struct(*POSITION_COLUMNS)).alias("place")
    )
    distinct_pieces = materialize(earliest.select("anchor", "text", "place.*"))
    anchor_counts = materialize(
        distinct_pieces.groupBy("anchor").count().filter(col("count") > 1)
    )
    fits_bucket = (
        col("count") <= PIECES_PER_BUCKET if longer_anchor_lengths else lit(True)
    )
    n_to_merge, n_to_split = anchor_counts.agg(
        *(
            F.sum(when(condition, col("count")))
            for condition in (fits_bucket, ~fits_bucket)
        )
    ).first()

    # Each window in a piece contains the anchor at a different offset, so the windows are all distinct.
    runs = distinct_pieces.select(
        "anchor",
        *POSITION_COLUMNS,
        (octet_length("text") - length + 1).cast("long").alias("windows"),
    )
    yield runs.join(anchor_counts, "anchor", "left_anti").drop("anchor")
    if n_to_merge:
        mergeable_pieces = distinct_pieces.join(
            anchor_counts.filter(fits_bucket), "anchor", "left_semi"
        )
        yield materialize(
            _merge_shards(
                _build_bwt_shards(
                    mergeable_pieces, math.ceil(n_to_merge / PIECES_PER_BUCKET)
                ),
                length,
            )
        )
    if n_to_split:
        skewed_pieces = distinct_pieces.join(
            anchor_counts.filter(~fits_bucket), "anchor", "left_semi"
        )
        yield from _find_first_occurrence_runs(
            _split_into_pieces(skewed_pieces, length, longer_anchor_lengths[0]),
            length,
            longer_anchor_lengths[1:],
            materialize,
        )


def _build_bwt_shards(pieces: DataFrame, num_buckets: int) -> DataFrame:
    """Return one row per shard with its `bucket`, its BWT (`transform`), and the position and size of its `pieces`."""

    def build_shard(shard: pa.Table) -> pa.Table:
        data, offsets = flatten_bytes(shard["text"].combine_chunks())
        piece_metadata = (
            shard.select(POSITION_COLUMNS)
            .append_column("size", [np.diff(offsets)])
            .to_struct_array()
            .combine_chunks()
        )
        return pa.table(
            {
                "bucket": shard["bucket"][:1],
                "transform": [bwt.transform(data, offsets).tobytes()],
                "pieces": to_list_array(
                    piece_metadata, lengths_to_offsets([len(shard)])
                ),
            }
        )

    sharded_pieces = pieces.select(
        pmod(xxhash64("anchor"), lit(num_buckets)).alias("bucket"),
        pmod("text_key", lit(SHARDS_PER_BUCKET)).alias("shard"),
        *POSITION_COLUMNS,
        "text",
    )
    schema = f"bucket long, transform binary, pieces array<struct<{KEY_SCHEMA}, start long, size long>>"
    return sharded_pieces.groupBy("bucket", "shard").applyInArrow(build_shard, schema)


def _merge_shards(shards: DataFrame, length: int) -> DataFrame:
    """Merge each bucket's BWTs and return its runs of windows, keeping only the earliest window of each repeated interval."""

    def find_first_occurrences(bucket: pa.Table) -> pa.Table:
        _, doc_key, text_key, start, size = _flatten_struct_lists(
            bucket["pieces"].combine_chunks()
        )
        offsets = lengths_to_offsets(size)
        piece_ids = offsets_to_segment_ids(offsets)
        transforms = [
            np.frombuffer(shard, np.uint16) for shard in bucket["transform"].to_pylist()
        ]
        merged = bwt.merge(transforms, offsets, length)

        matches_previous = merged.common == length
        in_interval = matches_previous | np.append(matches_previous[1:], False)
        interval_ids = np.cumsum(~matches_previous[in_interval])
        window_starts = merged.starts[in_interval]
        source_piece = piece_ids[window_starts]
        shift = start - offsets[:-1]
        sort_order = np.lexsort(
            (
                window_starts + shift[source_piece],
                text_key[source_piece],
                doc_key[source_piece],
                interval_ids,
            )
        )

        is_first_occurrence = np.arange(offsets[-1]) + length <= offsets[1:][piece_ids]
        is_first_occurrence[
            window_starts[sort_order][~run_start_mask(interval_ids)]
        ] = False
        positions = np.flatnonzero(is_first_occurrence)
        run_starts = np.flatnonzero(
            run_start_mask(positions - np.arange(len(positions)))
            | run_start_mask(piece_ids[positions])
        )
        source_piece = piece_ids[positions[run_starts]]
        runs = [
            doc_key[source_piece],
            text_key[source_piece],
            positions[run_starts] + shift[source_piece],
            np.diff(run_starts, append=len(positions)),
        ]
        return pa.table(runs, [*POSITION_COLUMNS, "windows"])

    return shards.groupBy("bucket").applyInArrow(find_first_occurrences, RUN_SCHEMA)


def _compute_removed_spans(
    candidates: DataFrame, first_occurrences: DataFrame, length: int
) -> DataFrame:
    """Return, for each candidate document, the `spans` covered by candidate windows that are not first occurrences."""

    @arrow_udf(SPANS_TYPE)
    def compute_spans(
        candidate_runs: pa.Array, first_occurrence_runs: pa.Array
    ) -> pa.Array:
        # Encode window positions as row << 32 | start so that a single sweep handles the runs of all rows.
        runs = [
            ((row << 32) + start, n_windows)
            for row, start, n_windows, *_ in map(
                _flatten_struct_lists, (candidate_runs, first_occurrence_runs)
            )
        ]
        run_bounds = [
            (np.sort(starts), np.sort(starts + n_windows)) for starts, n_windows in runs
        ]
        endpoints = np.sort(np.concatenate([*run_bounds[0], *run_bounds[1]]))
        in_candidate, in_first_occurrence = (
            lo.searchsorted(endpoints, "right") > hi.searchsorted(endpoints, "right")
            for lo, hi in run_bounds
        )
        repeat_indices = np.flatnonzero(in_candidate & ~in_first_occurrence)
        starts, ends = (
            endpoints[repeat_indices],
            np.maximum(endpoints[repeat_indices + 1] - 1, endpoints[repeat_indices])
            + length,
        )
        is_span_start = starts > np.append(-1, ends)[:-1]
        starts, ends = starts[is_span_start], ends[np.append(is_span_start, True)[1:]]
        spans = pa.StructArray.from_arrays(
            [starts & 0xFFFFFFFF, ends & 0xFFFFFFFF], ["start", "end"]
        )
        return to_list_array(
            spans, np.searchsorted(starts >> 32, np.arange(len(candidate_runs) + 1))
        )

    retained_runs = first_occurrences.groupBy(*KEY_COLUMNS).agg(
        collect_list(struct("start", "windows")).alias("kept")
    )
    return candidates.join(retained_runs, KEY_COLUMNS, "left").select(
        *KEY_COLUMNS, compute_spans("runs", "kept").alias("spans")
    )


def _remove_spans(text: Column, spans: Column, whole_characters: bool) -> Column:
    @arrow_udf("binary")
    def remove_from_batch(texts: pa.Array, span_lists: pa.Array) -> pa.Array:
        def remove_from_text(value: bytes, row_spans: list[dict]) -> bytes:
            bounds = [
                0,
                *(span[field] for span in row_spans for field in ("start", "end")),
                len(value),
            ]
            parts = (value[lo:hi] for lo, hi in zip(bounds[::2], bounds[1::2]))
            return b"".join(
                part.decode(errors="ignore").encode() if whole_characters else part
                for part in parts
            )

        return pa.array(
            map(
                remove_from_text,
                (value.as_py() for value in texts),
                span_lists.to_pylist(),
            ),
            pa.binary(),
        )

    # Mark the UDF non-deterministic so Spark does not re-evaluate it for a filter on its result.
    return remove_from_batch.asNondeterministic()(text.cast("binary"), spans)


def _flatten_struct_lists(lists: pa.Array) -> list[np.ndarray]:
    """Flatten a list-of-structs column into an array of row indices, followed by one array per struct field."""
    row_indices = offsets_to_segment_ids(
        lengths_to_offsets(lists.value_lengths().fill_null(0).to_numpy())
    )
    return [row_indices, *(field.to_numpy() for field in lists.flatten().flatten())]


def _find_anchor_runs(
    texts: pa.Array, length: int, anchor_length: int
) -> tuple[np.ndarray, ...]:
    """Return the row index, start offset, window count and anchor hash of each run of windows that share an anchor."""
    data, offsets = flatten_bytes(texts)
    boundaries = np.sort(np.concatenate([offsets, offsets[1:] - length + 1]))
    position_mask = np.uint64((1 << (WINDOWS_PER_STEP + length).bit_length()) - 1)
    total_windows = max(len(data) - length + 1, 0)
    starts = [np.empty(0, np.int64)]
    anchors = [np.empty(0, np.uint64)]
    for chunk_start in range(0, total_windows, WINDOWS_PER_STEP):
        hashes = _hash_substrings(
            data[chunk_start : chunk_start + WINDOWS_PER_STEP + length - 1],
            anchor_length,
        )
        sort_keys = (hashes & ~position_mask) | np.arange(len(hashes), dtype=np.uint64)
        minimizers = _reduce_sliding_windows(
            sort_keys, 1, length - anchor_length + 1, np.minimum
        )
        is_run_start = run_start_mask(minimizers)
        is_run_start[
            boundaries[
                slice(
                    *np.searchsorted(
                        boundaries, [chunk_start, chunk_start + len(is_run_start)]
                    )
                )
            ]
            - chunk_start
        ] = True
        run_starts = np.flatnonzero(is_run_start)
        starts.append(run_starts + chunk_start)
        anchors.append(hashes[minimizers[run_starts] & position_mask])
    start = np.concatenate(starts)
    anchor = np.concatenate(anchors).view(np.int64)
    row = np.searchsorted(offsets, start, "right") - 1
    in_bounds = start + length <= offsets[row + 1]
    return tuple(
        column[in_bounds]
        for column in (
            row,
            start - offsets[row],
            np.diff(start, append=total_windows),
            anchor,
        )
    )


def _hash_substrings(data: np.ndarray, width: int) -> np.ndarray:
    """Return a 64-bit hash of every substring of `width` bytes."""
    word_size = 8 if width >= 8 else 1
    words = np.ndarray(
        len(data) - word_size + 1, f"<u{word_size}", data, strides=(1,)
    ).astype(np.uint64)
    return mix64(
        _reduce_sliding_windows(
            words,
            word_size,
            width,
            lambda left, right: mix64(left + GOLDEN_RATIO_64) + right,
        )
    )


def _reduce_sliding_windows(
    values: np.ndarray, current_width: int, target_width: int, combine
) -> np.ndarray:
    """Combine aggregates over sliding windows of `current_width` into aggregates over `target_width` by repeated doubling."""
    while current_width < target_width:
        step = min(current_width, target_width - current_width)
        values = combine(values[:-step], values[step:])
        current_width = current_width + step
    return values
