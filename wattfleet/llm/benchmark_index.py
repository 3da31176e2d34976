"""A SimHash index over a block of benchmark items, used to search a task's texts for leaks."""

import math
from collections import Counter, defaultdict, deque
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from wattfleet.llm.batches import concat_ranges
from wattfleet.llm.shingles import (
    SLOT_BITS,
    WindowPrefilter,
    Shingles,
    ShingleWeights,
    Windows,
)

_BLOCKS, _BLOCK_BITS = 4, 16

# Caps both the table entries in an index (beyond one per block and item) and the number of probes in one batch.
_MAX_ENTRIES = 1 << 21


@dataclass(frozen=True)
class LeakRule:
    """Match thresholds: a window leaks an item if it is within Hamming ``radius`` and reaches ``min_similarity``.

    Changing, adding or removing one word affects two 2-word shingles. After such an edit a 13-word item still meets
    the similarity threshold, and the fingerprint changes by about 9 bits for a 20-word item and 7 bits at 40 words.
    """

    shingle_words: int = 2
    radius: int = 15
    min_similarity: float = 0.7

    def __post_init__(self):
        if (
            self.shingle_words < 1
            or not 0 <= self.radius <= 64
            or not 0 < self.min_similarity <= 1
        ):
            raise ValueError(f"Out of range: {self}")

    def needed_overlap(self, item_weight: int) -> int:
        """Return a lower bound on a match's overlap, as the union of window and item weighs at least ``item_weight``."""
        return math.floor(self.min_similarity * item_weight) or 1


class MultiIndexHashTable:
    """Multi-index hashing (Norouzi et al., 2012), with one table per group and 16-bit block of the fingerprint.

    Fingerprints within ``radius`` bits differ by at most ``radius // 4`` bits in at least one block, so probing each
    table to that distance finds every match; at 15 bits this scans about 4% of a group. As far as the entry limit
    allows, flips of a block's low bits are precomputed and stored, so a query only has to flip the remaining bits.
    """

    def __init__(self, codes: np.ndarray, groups: np.ndarray, radius: int):
        self._codes, self._radius = codes, radius
        flip_masks = np.flatnonzero(
            np.bitwise_count(np.arange(1 << _BLOCK_BITS)) <= radius // _BLOCKS
        )
        entry_counts = (
            np.searchsorted(flip_masks, 2 << np.arange(_BLOCK_BITS))
            * _BLOCKS
            * len(codes)
        )
        low_limit = 1 << np.count_nonzero(entry_counts <= _MAX_ENTRIES)
        stored_masks = flip_masks[flip_masks < low_limit]
        self._flips = flip_masks[flip_masks % low_limit == 0]

        # Entries with the same block value are sorted by the number of flipped bits.
        keys = (
            _compute_block_keys(codes, groups, stored_masks)
            + np.bitwise_count(stored_masks)
        ).ravel()
        order = np.argsort(keys)
        self._keys = keys[order]
        self._entries = (order // (_BLOCKS * len(stored_masks))).astype(np.int32)

    def touched(
        self, queries: np.ndarray, groups: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the query index and code index of every table entry that the probes hit."""
        probes = _compute_block_keys(queries, groups, self._flips)
        remaining_radius = self._radius // _BLOCKS - np.bitwise_count(self._flips)
        starts = np.searchsorted(self._keys, probes).ravel()
        counts = (
            np.searchsorted(self._keys, probes + remaining_radius, "right").ravel()
            - starts
        )
        query_idx = np.repeat(
            np.arange(len(starts)) // (_BLOCKS * len(self._flips)), counts
        )
        return query_idx, self._entries[concat_ranges(starts, counts)]

    def near(
        self, queries: np.ndarray, groups: np.ndarray
    ) -> Iterator[tuple[int, int, int]]:
        """Yield ``(query index, code index, Hamming distance)`` for each same-group pair within the radius."""
        batch_size = max(
            _MAX_ENTRIES // (_BLOCKS * len(self._flips) + len(self._codes)), 1
        )
        for start in range(0, len(queries), batch_size):
            query_idx, code_idx = self.touched(
                queries[start : start + batch_size], groups[start : start + batch_size]
            )
            distances = np.bitwise_count(
                queries[start + query_idx] ^ self._codes[code_idx]
            )
            matches = (
                column[distances <= self._radius].tolist()
                for column in (start + query_idx, code_idx, distances)
            )
            yield from set(zip(*matches, strict=True))


class BenchmarkIndex:
    """A SimHash index of benchmark items, grouped by shingle count. ``weights`` must cover the items' shingles."""

    def __init__(
        self,
        item_ids: list[int | None],
        texts: pa.Array,
        weights: ShingleWeights,
        rule: LeakRule,
    ):
        self._item_ids = item_ids
        self._weights = weights
        self._rule = rule
        self._items = items = Shingles(texts, rule.shingle_words, pad=True)
        self._members = np.flatnonzero(items.counts)
        self._item_weights = weights.of(items.hashes)

        vote_totals = np.zeros((len(self._members), 64), np.int64)
        min_overlaps = {}
        for member_idx, item_idx in enumerate(self._members):
            span = slice(*items.bounds[item_idx : item_idx + 2])
            shape = (items.widths[item_idx], items.counts[item_idx])
            vote_totals[member_idx] = _compute_bit_votes(
                items.hashes[span], weights
            ).sum(axis=0)
            overlap = rule.needed_overlap(self._item_weights[span].sum())
            min_overlaps[shape] = min(min_overlaps.get(shape, overlap), overlap)
        self._blocks = MultiIndexHashTable(
            _pack_sign_bits(vote_totals), items.counts[self._members], rule.radius
        )
        self._screen = WindowPrefilter(
            items.hashes >> (64 - SLOT_BITS), self._item_weights, min_overlaps
        )

    def leaks(
        self, texts: pa.Array, weights: ShingleWeights | None = None
    ) -> list[list[dict]]:
        """Return the items leaked by each text, each with its most similar window.

        If the index covers only part of the benchmark, pass the ``weights`` of the texts' candidate shingles.
        """
        weights = weights or self._weights
        candidates = defaultdict(list)
        for windows in self._screen.windows(texts):
            text_indices = windows.shingles.text_of(windows.starts)
            for window_idx, member_idx, distance in self._blocks.near(
                _compute_window_fingerprints(windows, weights), windows.sizes
            ):
                span = (
                    int(windows.starts[window_idx]),
                    int(windows.ends[window_idx]),
                    distance,
                )
                candidates[
                    windows.shingles,
                    text_indices[window_idx],
                    self._members[member_idx],
                ].append(span)

        scored = []
        for (shingles, text_idx, item_idx), spans in candidates.items():
            neg_similarity, distance, start = min(
                self._verified(shingles, weights, item_idx, sorted(spans))
            )
            scored.append(
                (
                    neg_similarity,
                    distance,
                    start - int(shingles.bounds[text_idx]),
                    text_idx,
                    item_idx,
                )
            )
        best_matches = [{} for _ in range(len(texts))]
        for neg_similarity, distance, first_word, text_idx, item_idx in sorted(scored):
            if -neg_similarity >= self._rule.min_similarity:
                leak = {
                    "first_word": first_word,
                    "distance": distance,
                    "similarity": -neg_similarity,
                }
                best_matches[text_idx].setdefault(self._item_ids[item_idx], leak)
        return [
            [{"item_id": item_id, **leak} for item_id, leak in matches.items()]
            for matches in best_matches
        ]

    def _verified(
        self,
        shingles: Shingles,
        weights: ShingleWeights,
        item_idx: int,
        spans: list[tuple],
    ) -> Iterator[tuple]:
        """Yield each window's negated weighted Jaccard similarity to the item, its Hamming distance and its start.

        Shingles are compared by their words, not their hashes. A sliding window keeps the cost linear in the text covered.
        """
        item_start, item_stop = self._items.bounds[item_idx : item_idx + 2]
        unmatched = Counter(self._items.spelled(item_start, item_stop))
        window = deque()
        overlap = 0
        total = int(self._item_weights[item_start:item_stop].sum())
        prev_end = 0
        for start, end, distance in spans:
            while len(window) > max(prev_end - start, 0):
                shingle, weight = window.popleft()
                unmatched[shingle] += 1
                overlap = overlap - weight * (unmatched[shingle] > 0)
                total = total - weight
            add_from, prev_end = max(start, prev_end), end
            for shingle, weight in zip(
                shingles.spelled(add_from, end),
                weights.of(shingles.hashes[add_from:end]).tolist(),
            ):
                overlap = overlap + weight * (unmatched[shingle] > 0)
                total = total + weight
                unmatched[shingle] -= 1
                window.append((shingle, weight))
            yield -overlap / (total - overlap), distance, start


def _compute_block_keys(
    codes: np.ndarray, groups: np.ndarray, flip_masks: np.ndarray
) -> np.ndarray:
    table_ids = _BLOCKS * groups[:, None] + np.arange(_BLOCKS)
    base_keys = table_ids << _BLOCK_BITS | codes.view(np.uint16).reshape(-1, _BLOCKS)
    return (base_keys[:, :, None] ^ flip_masks) * (_BLOCK_BITS + 1)


def _compute_window_fingerprints(
    windows: Windows, weights: ShingleWeights
) -> np.ndarray:
    positions = windows.covered()
    votes = _compute_bit_votes(windows.shingles.hashes[positions], weights)
    prefix_sums = np.cumulative_sum(votes, axis=0, dtype=np.int32, include_initial=True)
    offsets = np.searchsorted(positions, windows.starts)
    return _pack_sign_bits(
        prefix_sums[offsets + windows.ends - windows.starts] - prefix_sums[offsets]
    )


def _compute_bit_votes(hashes: np.ndarray, weights: ShingleWeights) -> np.ndarray:
    """Return each shingle's 64 SimHash votes: plus its weight where the hash bit is set, otherwise minus."""
    bits = (
        np.unpackbits(hashes.view(np.uint8), bitorder="little")
        .view(np.int8)
        .reshape(-1, 64)
    )
    return (2 * bits - 1) * weights.of(hashes)[:, None]


def _pack_sign_bits(vote_totals: np.ndarray) -> np.ndarray:
    return np.packbits(vote_totals > 0, axis=1, bitorder="little").view("<u8").ravel()
