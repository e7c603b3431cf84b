"""Vectorised NumPy and Arrow helpers for text batches: byte buffers, tokens, n-gram hashes and runs."""

import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of `values` and their offsets. The input must not contain nulls."""
    values = values.cast(pa.large_binary())
    if not len(values):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from bytes and offsets. This is the inverse of `flatten_bytes`."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int32)),
        pa.py_buffer(np.ascontiguousarray(data)),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow list array with one list per pair of consecutive offsets."""
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def lengths_to_offsets(lengths: np.ndarray | list[int]) -> np.ndarray:
    """Convert segment lengths to cumulative offsets starting at 0."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the segment that contains each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum `values` within each segment defined by `offsets`."""
    totals = np.zeros(len(offsets) - 1)
    non_empty = np.diff(offsets) > 0
    totals[non_empty] = np.add.reduceat(
        values, offsets[:-1][non_empty], dtype=np.float64
    )
    return totals


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first element of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_run_start[1:])
    return is_run_start


def build_byte_class_table(*patterns: bytes) -> np.ndarray:
    """Build a lookup table from each byte to the 1-based index of its first matching pattern, or 0 if none match."""
    matches = (
        (i for i, pattern in enumerate(patterns, 1) if re.match(pattern, bytes([byte])))
        for byte in range(256)
    )
    return np.array([next(class_ids, 0) for class_ids in matches], np.uint8)


def split_tokens(
    texts: pa.Array, class_table: np.ndarray
) -> tuple[pa.Array, np.ndarray]:
    """Split texts into maximal runs of bytes of the same non-zero class. Return the tokens and per-text offsets."""
    data, offsets = flatten_bytes(texts)
    byte_classes = np.frombuffer(
        data.tobytes().translate(class_table.tobytes()), np.uint8
    )
    is_boundary = np.append(run_start_mask(byte_classes), True)
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    is_token = byte_classes[boundaries[:-1]] > 0
    return to_binary_array(data, boundaries).filter(
        pa.array(is_token)
    ), np.searchsorted(boundaries[:-1][is_token], offsets)


def hash_tokens(tokens: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each token."""
    encoded = pc.dictionary_encode(tokens)
    distinct = encoded.dictionary.to_numpy(zero_copy_only=False)
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, distinct), np.uint64, len(distinct)
    )[encoded.indices.to_numpy()]


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective bit-mixing function to 64-bit values."""
    mixed = values * MIX_MULTIPLIERS[0]
    mixed ^= mixed >> np.uint64(32)
    mixed *= MIX_MULTIPLIERS[1]
    return mixed


def hash_ngrams(token_hashes: np.ndarray, ngram_size: int) -> np.ndarray:
    """Return a 64-bit hash of each sliding window of `ngram_size` token hashes."""
    num_ngrams = max(len(token_hashes) - ngram_size + 1, 0)
    ngram_hashes = token_hashes[:num_ngrams]
    for offset in range(1, ngram_size):
        ngram_hashes = (
            mix64(ngram_hashes + GOLDEN_RATIO_64)
            + token_hashes[offset : offset + num_ngrams]
        )
    return ngram_hashes
