"""Byte-level BPE encoding and decoding with a two-tier lookup.

Pre-tokens that exactly match a vocabulary entry are resolved with a minimal perfect hash. The rest are
encoded by merging their bytes in rank order, using a heap over a linked list. This takes O(n log n) time
even for a very long run of letters.
"""

import base64
import heapq
import itertools
from array import array
from collections.abc import Iterator, Mapping, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, make_valid_utf8

from shelfcast.llm import arrays
from shelfcast.llm.corpus import slice_by_bytes, select_texts

# Pre-tokenisation pattern for GPT-2 style rank files.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Letters and digits assigned after Unicode 16.0, which tiktoken treats as symbols when splitting.
NEWER_UNICODE_PATTERN = (
    "[\u0558\u058b\u058c\u088f\u0c5c\u0cdc\u208f\u209d-\u209f\ua7ce\ua7cf\ua7d2\ua7d4\ua7dd\ua7e2\ua7f1\uab6c\uab6d"
    "\U000107bb-\U000107bf\U00010940-\U00010959\U00010ec5-\U00010ec7\U00010ed9-\U00010eee\U00011b0a"
    "\U00011db0-\U00011df1\U0001246f\U00012475-\U0001247f\U00012550-\U00012686\U00016ea0-\U00016ed3"
    "\U00016ff2-\U00016ff6\U000187f8-\U000187ff\U00018cd6-\U00018cda\U00018d09-\U000191d2\U0001b123-\U0001b128"
    "\U0001b168\U0001d6a6\U0001df1f-\U0001df24\U0001df2b-\U0001dfff\U0001e6c0-\U0001e6ff\U0002b73a-\U0002b73f"
    "\U0002b81e\U0002cea2-\U0002cead\U000323b0-\U0003fc3f]"
)
REMEMBERED_CHARACTERS = 6 << 20


class PerfectHash:
    """Minimal perfect hash from `n` distinct byte strings to slots 0 to `n - 1`, using hash-and-displace.

    Keys are hashed into buckets, which are processed largest first. Each bucket is assigned the first seed
    that maps its keys to free slots; a single-key bucket stores its slot directly. Unknown keys map to an
    arbitrary slot.
    """

    def __init__(self, keys: Sequence[bytes]) -> None:
        self._size = np.uint64(len(keys))
        self._salt = next(
            salt
            for salt in itertools.count()
            if len(set(_hashes(keys, salt).tolist())) == len(keys)
        )
        self._seeds = np.zeros(len(keys), np.int32)
        hashes = _hashes(keys, self._salt)
        hashes = hashes[np.argsort(hashes % self._size)]
        buckets = np.split(
            hashes, np.flatnonzero(arrays.run_start_mask(hashes % self._size))[1:]
        )
        free = set(range(len(keys)))
        for bucket in sorted(buckets, key=len, reverse=True):
            self._seeds[bucket[0] % self._size] = (
                self._place(bucket, free) if len(bucket) > 1 else ~free.pop()
            )

    def slots(self, keys: Sequence[bytes]) -> np.ndarray:
        """Return the slot index of each key."""
        hashes = _hashes(keys, self._salt)
        seeds = self._seeds[hashes % self._size]
        return np.where(
            seeds < 0, ~seeds, self._displace(hashes, seeds.astype(np.uint64))
        )

    def _place(self, bucket: np.ndarray, free: set[int]) -> int:
        for seed in itertools.count():
            slots = set(self._displace(bucket, np.uint64(seed)).tolist())
            if len(slots) == len(bucket) and slots <= free:
                free -= slots
                return seed

    def _displace(self, hashes: np.ndarray, seeds: np.ndarray) -> np.ndarray:
        return ((arrays.mix64(hashes + seeds) >> np.uint64(32)) % self._size).astype(
            np.int64
        )


def _hashes(keys: Sequence[bytes], salt: int) -> np.ndarray:
    return np.array([xxhash.xxh3_64_intdigest(key, salt) for key in keys], np.uint64)


class Vocabulary:
    """BPE vocabulary in which a token's merge rank is also its id. It must include all 256 single-byte tokens."""

    def __init__(
        self, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN
    ) -> None:
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "A byte-level vocabulary needs a token for every single byte"
            )
        self._pattern = regex.compile(pattern)
        id_to_token = {rank: token for token, rank in ranks.items()}
        self.tokens = pa.array(
            map(id_to_token.get, range(max(id_to_token) + 1)), pa.binary()
        )
        self._hash = PerfectHash(list(ranks))
        self._slot_ids = np.array(list(ranks.values()))[
            np.argsort(self._hash.slots(list(ranks)))
        ]
        self._byte_ids = [ranks[bytes([byte])] for byte in range(256)]
        self._merges: list[dict[int, int]] = [{} for _ in self.tokens]
        for token, rank in ranks.items():
            for split_pos in range(1, len(token)):
                if token[:split_pos] in ranks and token[split_pos:] in ranks:
                    self._merges[ranks[token[:split_pos]]][
                        ranks[token[split_pos:]]
                    ] = rank

    @classmethod
    def from_file(cls, path: str | Path, pattern: str = SPLIT_PATTERN) -> "Vocabulary":
        """Load a rank file with one Base64-encoded token and its rank per line."""
        entries = (
            line.split() for line in Path(path).read_bytes().splitlines() if line
        )
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in entries}, pattern
        )

    def split(self, texts: pa.Array) -> Iterator[list[str]]:
        """Yield the pre-tokens of each text."""
        for text, has_newer_unicode in zip(
            texts.to_pylist(),
            pc.match_substring_regex(texts, NEWER_UNICODE_PATTERN).to_pylist(),
        ):
            if has_newer_unicode or self._pattern.groups:
                matches = self._pattern.finditer(
                    regex.sub(NEWER_UNICODE_PATTERN, "\N{REPLACEMENT CHARACTER}", text)
                )
                yield [text[match.start() : match.end()] for match in matches]
            else:
                yield self._pattern.findall(text)

    def encode_pieces(self, pieces: list[bytes]) -> Iterator[list[int]]:
        """Yield the token ids of each pre-token."""
        candidate_ids = self._slot_ids[self._hash.slots(pieces)]
        is_token = pc.equal(
            self.tokens.take(candidate_ids), pa.array(pieces, pa.binary())
        ).to_numpy(zero_copy_only=False)
        for piece, in_vocabulary, token_id in zip(
            pieces, is_token.tolist(), candidate_ids.tolist()
        ):
            yield [token_id] if in_vocabulary else self._merge(piece)

    def _merge(self, piece: bytes) -> list[int]:
        """Merge adjacent tokens, lowest rank first and leftmost on ties. Tokens are indexed by their start offset."""
        merges, size = self._merges, len(piece)
        ids = [*map(self._byte_ids.__getitem__, piece), None]
        next_pos = list(range(1, size + 2))
        prev_pos = list(range(-1, size))
        heap = [
            (rank, pos)
            for pos in range(size - 1)
            if (rank := merges[ids[pos]].get(ids[pos + 1])) is not None
        ]
        heapq.heapify(heap)
        while heap:
            rank, pos = heapq.heappop(heap)
            second_pos = next_pos[pos]
            if ids[pos] is None or merges[ids[pos]].get(ids[second_pos]) != rank:
                continue
            ids[pos], ids[second_pos] = rank, None
            left, right = prev_pos[pos], next_pos[second_pos]
            next_pos[pos], prev_pos[right] = right, pos
            if (pair_rank := merges[rank].get(ids[right])) is not None:
                heapq.heappush(heap, (pair_rank, pos))
            if left >= 0 and (pair_rank := merges[ids[left]].get(rank)) is not None:
                heapq.heappush(heap, (pair_rank, left))
        return [token_id for token_id in ids if token_id is not None]


def encode_documents(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return `doc_id` and `token_ids` for each row, without special tokens.

    Null and empty texts produce an empty array. Invalid UTF-8 bytes are replaced with U+FFFD before encoding.
    """

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cache: dict[str, bytes] = {}
        cached_chars = 0
        for batch in batches:
            for row_slice in slice_by_bytes(batch["text"], 1 << 18):
                if cached_chars > REMEMBERED_CHARACTERS:
                    cache, cached_chars = {}, 0
                pieces_per_doc = list(vocabulary.split(batch["text"][row_slice]))
                cache_misses = list(set().union(*pieces_per_doc).difference(cache))
                encoded = vocabulary.encode_pieces(
                    [piece.encode() for piece in cache_misses]
                )
                cache.update(
                    zip(
                        cache_misses,
                        (array("i", piece_ids).tobytes() for piece_ids in encoded),
                    )
                )
                cached_chars += sum(map(len, cache_misses))

                ids_per_doc = [
                    np.frombuffer(b"".join(map(cache.__getitem__, pieces)), np.int32)
                    for pieces in pieces_per_doc
                ]
                id_lists = arrays.to_list_array(
                    np.concatenate(ids_per_doc),
                    arrays.lengths_to_offsets(list(map(len, ids_per_doc))),
                )
                yield pa.record_batch(
                    [batch["doc_id"][row_slice], id_lists], ["doc_id", "token_ids"]
                )

    valid_utf8_df = select_texts(docs).withColumn("text", make_valid_utf8("text"))
    return valid_utf8_df.mapInArrow(encode_batches, "doc_id long, token_ids array<int>")


def decode(token_ids: Column, vocabulary: Vocabulary) -> Column:
    """Decode `token_ids` to bytes. A null array decodes to empty bytes, and an unknown id raises an error."""
    tokens = vocabulary.tokens

    @arrow_udf("binary")
    def join_tokens(id_lists: pa.Array) -> pa.Array:
        def decode_ids(ids: pa.Array | None) -> bytes:
            decoded_tokens = tokens[:0] if ids is None else tokens.take(ids)
            if decoded_tokens.null_count:
                raise ValueError("A token id is null or not in the vocabulary")
            return arrays.flatten_bytes(decoded_tokens)[0].tobytes()

        return pa.array((decode_ids(ids.values) for ids in id_lists), pa.binary())

    return join_tokens(token_ids)


def pack_token_ids(token_ids: Column) -> Column:
    """Pack `token_ids` as little-endian unsigned 32-bit integers, the format that training jobs memory-map."""

    @arrow_udf("binary")
    def pack(id_lists: pa.Array) -> pa.Array:
        offsets = arrays.lengths_to_offsets(
            id_lists.value_lengths().fill_null(0).to_numpy()
        )
        return arrays.to_binary_array(
            id_lists.flatten().to_numpy().astype("<i4", copy=False).view(np.uint8),
            4 * offsets,
        )

    return pack(token_ids)
