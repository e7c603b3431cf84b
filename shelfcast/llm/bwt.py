"""Build Burrows-Wheeler transforms (BWTs) of string collections and merge them by interleave refinement.

The merge follows Holt and McMillan (2014). As in Egidi and Manzini (2017), it also computes longest
common prefix (LCP) lengths and skips rows whose position is final. Each symbol is a byte value plus one,
with 0 reserved as the end marker. End markers never match each other and sort by string index.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from shelfcast.llm.arrays import lengths_to_offsets, run_start_mask

END_SYMBOL = 0
SYMBOL_BITS = 9
# Number of symbols processed per merge pass. They are packed into one sort key with the row's position.
SYMBOLS_PER_STEP = 4
POSITION_BITS = 63 - SYMBOLS_PER_STEP * SYMBOL_BITS


class MergedSuffixes(NamedTuple):
    """The BWT, suffix array and LCP array of the merged shards."""

    transform: np.ndarray  # The symbol preceding each suffix.
    starts: (
        np.ndarray
    )  # Start offset of each suffix in the concatenated strings; -1 for empty suffixes.
    common: (
        np.ndarray
    )  # LCP length with the previous suffix, capped at the merge depth.


def transform(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Compute the BWT of one shard of strings, sorting its suffixes by prefix doubling."""
    symbols = np.insert(data.astype(np.uint16) + 1, offsets[1:], END_SYMBOL)
    num_strings = len(offsets) - 1
    ranks = symbols.astype(np.int64) + num_strings
    ranks[symbols == END_SYMBOL] = np.arange(num_strings)
    prefix_len = 1
    while True:
        sort_keys = ranks << 32
        sort_keys[:-prefix_len] |= ranks[prefix_len:]
        order = np.argsort(sort_keys)
        is_new_rank = run_start_mask(sort_keys[order])
        if is_new_rank.all():
            return symbols[order - 1]
        ranks[order] = np.cumsum(is_new_rank)
        prefix_len *= 2


def merge(
    shards: Sequence[np.ndarray], offsets: np.ndarray, depth: int
) -> MergedSuffixes:
    """Interleave the rows of `shards` so that their suffixes are sorted by the first `depth` symbols.

    Requires only the per-shard BWTs and the string `offsets` across all shards, in shard order.
    """
    interleave = _Interleave(shards, depth)
    interleave.refine(1, until=min(depth, SYMBOLS_PER_STEP + depth % SYMBOLS_PER_STEP))
    interleave.refine(SYMBOLS_PER_STEP, until=depth)
    return interleave.finish(offsets)


class _Interleave:
    """An ordering of the rows of several BWTs, sorted by the first `known` symbols of their suffixes."""

    def __init__(self, shards: Sequence[np.ndarray], depth: int) -> None:
        self.symbols = np.concatenate(shards)
        self.depth = depth
        self.known = 1
        shard_offsets = lengths_to_offsets([len(shard) for shard in shards])
        inverse_lf = np.concatenate(
            [
                np.argsort(shard, kind="stable") + offset
                for shard, offset in zip(shards, shard_offsets)
            ]
        )
        # LF mapping: for each row, the row in the same shard whose suffix is one symbol longer.
        self.longer = np.empty_like(inverse_lf)
        self.longer[inverse_lf] = np.arange(len(inverse_lf))
        self.rows = np.argsort(self.symbols[inverse_lf], kind="stable")
        first_symbols = self.symbols[inverse_lf[self.rows]]
        self.common = np.where(
            run_start_mask(first_symbols) | (first_symbols == END_SYMBOL), 0, depth
        ).astype(np.min_scalar_type(depth))

    def refine(self, stride: int, until: int) -> None:
        """Extend the sorted prefix length to `until`, by `stride` symbols per pass, without comparing suffixes.

        Each pass stably sorts the rows by their preceding symbols, which gives the order of the extended
        suffixes. Adjacent rows that come from different blocks of equal prefixes differ by this pass, which
        bounds their LCP. A row in a singleton block is in its final position and is skipped in later passes.
        """
        if self.known == until:
            return
        lf_mapping = np.arange(len(self.rows))
        sort_keys = np.zeros(len(self.rows), np.int64)
        can_extend = np.ones(len(lf_mapping), bool)
        is_extension = np.zeros(len(lf_mapping), bool)
        for step in range(stride):
            symbols = self.symbols[lf_mapping].astype(np.int64)
            sort_keys |= symbols << (POSITION_BITS + step * SYMBOL_BITS)
            can_extend &= symbols != END_SYMBOL
            lf_mapping = self.longer[lf_mapping]
        sort_keys[~can_extend], is_extension[lf_mapping[can_extend]] = 0, True

        # Rows too close to the start of their string to be extended sort first and have no target (-1).
        indices = active_positions = np.arange(len(lf_mapping))
        targets = np.append(
            np.full(np.count_nonzero(~can_extend), -1),
            np.flatnonzero(is_extension[self.rows]),
        )
        for prefix_len in range(self.known, until, stride):
            rows = self.rows.take(active_positions)
            is_block_start = self.common.take(active_positions) < prefix_len
            order = np.sort(sort_keys.take(rows) | indices[: len(rows)]) & (
                (1 << POSITION_BITS) - 1
            )
            valid_slice = slice(np.searchsorted(targets, 0), None)
            self.rows[targets[valid_slice]] = lf_mapping.take(
                rows.take(order[valid_slice])
            )

            block_ids = (
                is_block_start.astype(np.int32)
                .cumsum(dtype=np.int32)
                .take(order[valid_slice])
            )
            boundaries = targets[valid_slice].compress(run_start_mask(block_ids))
            self.common[boundaries] = np.minimum(
                self.common.take(boundaries), prefix_len
            )

            is_unresolved = ~(is_block_start & np.append(is_block_start, True)[1:])
            active_positions = active_positions.compress(is_unresolved)
            targets = targets.compress(is_unresolved.take(order))
        self.known = until

    def finish(self, offsets: np.ndarray) -> MergedSuffixes:
        """Recover suffix offsets by traversing each string backwards, then refine the LCP bounds to exact values."""
        string_ids = np.arange(len(offsets) - 1)
        starts, text_positions = np.full(len(self.rows), -1), np.empty_like(self.rows)
        text = np.full_like(self.symbols, END_SYMBOL)
        rows = self.rows[: len(string_ids)]
        cursors = offsets[1:]
        while len(rows):
            text_positions[rows] = cursors + string_ids
            is_active = cursors > offsets[string_ids]
            rows = rows[is_active]
            cursors = cursors[is_active] - 1
            string_ids = string_ids[is_active]
            text[cursors + string_ids] = self.symbols[rows]
            rows = self.longer[rows]
            starts[rows] = cursors

        text_positions, candidates = (
            text_positions[self.rows],
            np.flatnonzero(self.common < self.depth)[1:],
        )
        for _ in range(SYMBOLS_PER_STEP - 1):
            current, previous = (
                text.take(
                    text_positions.take(candidates - lag) + self.common.take(candidates)
                )
                for lag in (0, 1)
            )
            candidates = candidates.compress(
                (current == previous) & (current != END_SYMBOL)
            )
            self.common[candidates] += 1
        return MergedSuffixes(self.symbols[self.rows], starts[self.rows], self.common)
