"""Executor-side operations on word windows: split texts into super-k-mers and find duplicates within a bucket.

A window's *minimiser* is the smallest hash among its word n-grams, so equal windows have the same minimiser. Adjacent
windows usually share a minimiser; the text covered by such a run of windows is a *super-k-mer*.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from wattfleet.llm.batches import (
    WordBuffer,
    is_space,
    concat_ranges,
    rolling_hashes,
    to_utf8_buffers,
)

# Only periodic text produces long runs with one minimiser. Split runs at this many windows to keep batches small.
_MAX_WINDOWS_PER_RUN = 64


class WindowRuns(NamedTuple):
    """Runs of consecutive windows with the same ``value``: text ``row``, ``first`` word offset and window ``count``."""

    row: np.ndarray
    first: np.ndarray
    count: np.ndarray
    value: np.ndarray


class Windows:
    """All sliding windows of ``width`` words in a batch of texts. Words are split on ASCII whitespace."""

    def __init__(self, texts: pa.Array, width: int):
        data, offsets = to_utf8_buffers(texts)
        self._words = WordBuffer(data, offsets, ~is_space(data))
        self._width = width
        window_counts = np.maximum(np.diff(self._words.firsts) - width + 1, 0)
        self._rows, self._starts = np.repeat(
            np.arange(len(texts)), window_counts
        ), concat_ranges(self._words.firsts[:-1], window_counts)

    def super_kmers(self, minimiser_words: int) -> WindowRuns:
        """Return the runs of windows that share a minimiser of ``minimiser_words`` words."""
        word_hashes = self._words.hashes()
        ngram_hashes = rolling_hashes(
            word_hashes,
            np.arange(len(word_hashes) - minimiser_words + 1),
            minimiser_words,
        ).view(np.int64)
        runs = self._runs(
            _sliding_minima(ngram_hashes, self._width - minimiser_words + 1)[
                self._starts
            ]
        )
        chunk_counts = -(-runs.count // _MAX_WINDOWS_PER_RUN)
        row, first, count, value = (np.repeat(column, chunk_counts) for column in runs)
        chunk_offsets = _MAX_WINDOWS_PER_RUN * concat_ranges(0, chunk_counts)
        return WindowRuns(
            row,
            first + chunk_offsets,
            np.minimum(count - chunk_offsets, _MAX_WINDOWS_PER_RUN),
            value,
        )

    def repeats(self, doc_ids: np.ndarray) -> WindowRuns:
        """Return runs of windows, with ``value`` true where they also occur in a text with a smaller id.

        Words are dictionary-encoded and windows are sorted by their word ids, so hash collisions cannot cause a match.
        """
        word_ids = self._words.each().dictionary_encode().indices.to_numpy()
        window_keys = sliding_window_view(word_ids, self._width)[self._starts].view(
            f"V{self._width * word_ids.itemsize}"
        )
        sort_order = np.argsort(window_keys.ravel(), kind="stable")
        sorted_keys = window_keys.ravel()[sort_order]
        group_starts = np.flatnonzero(
            np.append(True, sorted_keys[1:] != sorted_keys[:-1])
        )
        group_sizes = np.diff(group_starts, append=len(sort_order))

        window_doc_ids = doc_ids[self._rows[sort_order]]
        is_duplicate = np.empty(len(sort_order), bool)
        is_duplicate[sort_order] = window_doc_ids > np.repeat(
            np.minimum.reduceat(window_doc_ids, group_starts), group_sizes
        )
        return self._runs(is_duplicate)

    def text(self, row: int, first_word: int, num_windows: int) -> bytes:
        """Return the text covered by a run of windows."""
        start = self._words.firsts[row] + first_word
        return self._words.joined(start, start + num_windows + self._width - 1)

    def _runs(self, values: np.ndarray) -> WindowRuns:
        is_run_start = np.ones(len(values), bool)
        is_run_start[1:] = (values[1:] != values[:-1]) | (
            self._rows[1:] != self._rows[:-1]
        )
        run_starts = np.flatnonzero(is_run_start)
        rows = self._rows[run_starts]
        run_lengths = np.diff(run_starts, append=len(values))
        return WindowRuns(
            rows,
            self._starts[run_starts] - self._words.firsts[rows],
            run_lengths,
            values[run_starts],
        )


def _sliding_minima(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width = current_width + step
    return values
