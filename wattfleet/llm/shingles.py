"""Weighted word shingles, and a prefilter that finds text windows with enough shingle overlap with a benchmark."""

import itertools
import math
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from wattfleet.llm.batches import (
    WordBuffer,
    is_letter,
    concat_ranges,
    rolling_hashes,
    to_utf8_buffers,
)

# Number of high-order bits of a shingle's hash used as its slot in the prefilter table.
SLOT_BITS = 24

_NON_ASCII_PUNCTUATION_PATTERN = r"[^\x00-\x7f\p{L}\p{N}\p{M}]"

# Scripts written without spaces between words. Each of their characters takes at least three bytes in UTF-8.
_UNSPACED_SCRIPT_PATTERN = (
    r"[\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}\p{Tibetan}]"
)

# Items are grouped into size classes spanning this ratio, and each class shares the first filtering pass.
_SIZE_CLASS_RATIO = 1.3


class Shingles:
    """Shingles of ``width`` words for a batch of texts.

    A text shorter than ``width`` has no shingles, or forms a single shingle if ``pad`` is set. Words are lowercased
    runs of letters and digits, or single characters in scripts written without spaces.
    """

    def __init__(self, texts: pa.Array, width: int, pad: bool = False):
        texts = pc.utf8_lower(
            pc.replace_substring_regex(texts, _NON_ASCII_PUNCTUATION_PATTERN, " ")
        )
        if (to_utf8_buffers(texts)[0] >= 0xE0).any():
            texts = pc.replace_substring_regex(texts, _UNSPACED_SCRIPT_PATTERN, r" \0 ")
        data, offsets = to_utf8_buffers(texts)
        self._words = WordBuffer(
            data,
            offsets,
            is_letter(data) | (data >= 0x80) | ((data >= 0x30) & (data <= 0x39)),
        )

        word_counts = np.diff(self._words.firsts)
        self.widths = np.clip(word_counts, 1 if pad else width, width)
        self.counts = np.maximum(word_counts - self.widths + 1, 0)
        self.bounds = np.cumulative_sum(self.counts, include_initial=True)
        self._first_words = concat_ranges(self._words.firsts[:-1], self.counts)
        shingle_widths = np.repeat(self.widths, self.counts) if pad else width
        self.hashes = rolling_hashes(
            self._words.hashes(), self._first_words, shingle_widths
        )

    def text_of(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.bounds, positions, "right") - 1

    def spelled(self, start: int, end: int) -> Iterator[tuple[bytes, ...]]:
        """Yield the words of each shingle in ``[start, end)``. The range must lie within one text."""
        first_word = self._first_words[start]
        width = self.widths[self.text_of(start)]
        words = self._words.between(first_word, first_word + end - start + width - 1)
        return zip(*(words[offset:] for offset in range(width)), strict=False)


class ShingleWeights:
    """Look up shingle weights by hash.

    ``shared_shingles`` contains the ``hash`` and item count (``holders``) of each shingle found in multiple items.
    """

    def __init__(self, shared_shingles: pa.Table):
        self._hashes, first_indices = np.unique(
            shared_shingles["hash"].to_numpy().view(np.uint64), return_index=True
        )
        self._weights = shingle_weight(
            shared_shingles["holders"].to_numpy()[first_indices]
        )

    def of(self, hashes: np.ndarray) -> np.ndarray:
        if len(self._hashes) == 0:
            return np.full(len(hashes), shingle_weight(1))
        indices = np.searchsorted(self._hashes, hashes) % len(self._hashes)
        return np.where(
            self._hashes[indices] == hashes, self._weights[indices], shingle_weight(1)
        )


class Windows(NamedTuple):
    """Candidate windows over ``shingles``, sorted by ``starts``. ``sizes`` is the item size to compare each against."""

    shingles: Shingles
    starts: np.ndarray
    ends: np.ndarray
    sizes: np.ndarray

    def covered(self) -> np.ndarray:
        """Return the shingle positions covered by at least one window."""
        running_max_ends = np.maximum.accumulate(self.ends)
        range_starts = np.maximum(self.starts, np.append(0, running_max_ends[:-1]))
        return concat_ranges(range_starts, running_max_ends - range_starts)


class WindowPrefilter:
    """Filter windows with a fixed-size table, never dropping one that could reach the similarity threshold.

    A window's overlap with an item is bounded by the total weight of its shingles that occur in any item.
    ``min_overlaps`` maps each (shingle width, shingle count) pair to the minimum overlap needed to match such items.
    """

    def __init__(
        self,
        slots: np.ndarray,
        weights: np.ndarray,
        min_overlaps: Mapping[tuple[int, int], int],
    ):
        self._most_weight = np.zeros(1 << SLOT_BITS, np.int8)
        np.maximum.at(self._most_weight, slots, weights.astype(np.int8))
        self._classes: dict[int, list[np.ndarray]] = {}
        shapes_by_class = itertools.groupby(
            sorted(min_overlaps),
            lambda shape: (shape[0], int(math.log(shape[1], _SIZE_CLASS_RATIO))),
        )
        for (width, _), shapes in shapes_by_class:
            self._classes.setdefault(width, []).append(
                np.array([(shape[1], min_overlaps[shape]) for shape in shapes]).T
            )

    def windows(self, texts: pa.Array) -> Iterator[Windows]:
        """Yield candidate windows in bounded batches. A text shorter than an item is treated as a single window."""
        for width, size_classes in self._classes.items():
            shingles = Shingles(texts, width)
            max_weights = self._most_weight[shingles.hashes >> (64 - SLOT_BITS)]
            prefix_sums = np.cumulative_sum(
                max_weights, dtype=np.int64, include_initial=True
            )
            for sizes, min_overlaps in size_classes:
                yield from _iter_candidate_windows(
                    shingles, prefix_sums, sizes, min_overlaps
                )

    def suspect_shingles(self, texts: pa.Array) -> list[set[int]]:
        """Return, for each text, the hashes of the shingles in its candidate windows."""
        hashes_by_text = [set() for _ in range(len(texts))]
        for windows in self.windows(texts):
            positions = windows.covered()
            hashes = windows.shingles.hashes[positions].view(np.int64)
            for text_index, shingle_hash in zip(
                windows.shingles.text_of(positions).tolist(),
                hashes.tolist(),
                strict=True,
            ):
                hashes_by_text[text_index].add(shingle_hash)
        return hashes_by_text


def shingle_weight(item_counts: np.ndarray | int) -> np.ndarray:
    """Return an IDF-style integer weight that decreases with the log of the number of items containing a shingle."""
    return np.ceil(64 / (1 + np.log2(item_counts))).astype(np.int16)


def _iter_candidate_windows(
    shingles: Shingles,
    prefix_sums: np.ndarray,
    sizes: np.ndarray,
    min_overlaps: np.ndarray,
) -> Iterator[Windows]:
    max_size = min(sizes[-1], len(shingles.hashes))
    end_prefix_sums = np.concatenate(
        [prefix_sums[max_size:-1], np.full(max_size, prefix_sums[-1])]
    )
    candidate_starts = np.flatnonzero(
        end_prefix_sums - prefix_sums[:-1] >= min_overlaps.min()
    )

    batch_size = min(max((1 << 16) // len(sizes), 1), 4096)
    for starts in (
        candidate_starts[offset : offset + batch_size, None]
        for offset in range(0, len(candidate_starts), batch_size)
    ):
        text_indices = shingles.text_of(starts)
        remaining = shingles.bounds[text_indices + 1] - starts
        is_text_start = shingles.bounds[text_indices] == starts
        ends = starts + np.minimum(remaining, sizes)
        is_candidate = ((remaining >= sizes) | is_text_start) & (
            prefix_sums[ends] - prefix_sums[starts] >= min_overlaps
        )
        if is_candidate.any():
            rows, columns = np.nonzero(is_candidate)
            yield Windows(
                shingles, starts[rows, 0], ends[rows, columns], sizes[columns]
            )
