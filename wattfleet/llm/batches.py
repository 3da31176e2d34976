"""Views of Arrow text batches for the operators that work on bytes inside their tasks."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Working arrays are many times larger than the text, so a task handles its batches in slices of about this size.
SLICE_BYTES = 1 << 20

_ODD_MULTIPLIER = 0x9E3779B97F4A7C15


def split_batch(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[slice]:
    """Cut a batch between texts into even slices of about ``limit`` bytes. A longer text is never cut."""
    if len(texts) == 0:
        return
    ends = np.cumsum(pc.binary_length(texts).to_numpy() + 1, dtype=np.int64)
    marks = np.linspace(0, ends[-1], -(-ends[-1] // limit) + 1)
    cuts = np.unique(np.searchsorted(ends, marks, side="right")).tolist()
    yield from map(slice, cuts, cuts[1:])


def to_utf8_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of texts without nulls, end to end, and the offsets at which each one starts and the last ends."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """The inverse of ``utf8_bytes``: the bytes between consecutive offsets, without a copy."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def is_space(data: np.ndarray) -> np.ndarray:
    """Which bytes are ASCII white space."""
    return (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))


def is_letter(data: np.ndarray) -> np.ndarray:
    """Which bytes are ASCII letters."""
    lower = data | 0x20
    return (lower >= ord("a")) & (lower <= ord("z"))


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """``counts[i]`` consecutive numbers from each ``starts[i]``, end to end."""
    return np.repeat(starts - (np.cumsum(counts) - counts), counts) + np.arange(
        counts.sum()
    )


def splitmix64(values: np.ndarray) -> np.ndarray:
    """A bijection of unsigned 64-bit numbers whose bits look independent: the SplitMix64 finalizer."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)


class WordBuffer:
    """The words of several texts as one run of bytes, in which each word is followed by a single space."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray, in_word: np.ndarray):
        in_word = np.insert(in_word, offsets[1:], False)
        after_word = np.zeros_like(in_word)
        after_word[1:] = in_word[:-1] & ~in_word[1:]
        kept = in_word | after_word
        spaces = np.flatnonzero(after_word[kept])

        self.data = np.insert(data, offsets[1:], 0)[kept]
        self.data[spaces] = 0x20
        # Where each word starts in ``data``, and the number of each text's first word; both close with the total.
        self.starts = np.concatenate([[0], spaces + 1])
        self.firsts = np.searchsorted(
            np.flatnonzero(after_word), offsets + np.arange(len(offsets))
        )

    def between(self, first: int, stop: int) -> list[bytes]:
        return self.joined(first, stop).split()

    def joined(self, first: int, stop: int) -> bytes:
        return self.data[self.starts[first] : self.starts[stop]].tobytes()

    def each(self) -> pa.Array:
        """Every word with the space after it, without a copy."""
        return to_binary_array(self.data, self.starts)

    def hashes(self) -> np.ndarray:
        """A hash of each word: its bytes, each times a random number for its place in the word, summed."""
        lengths = np.diff(self.starts)
        factors = splitmix64(np.arange(1, lengths.max(initial=0) + 1, dtype=np.uint64))
        return splitmix64(
            np.add.reduceat(
                factors[concat_ranges(0, lengths)] * self.data, self.starts[:-1]
            )
        )


def rolling_hashes(
    hashes: np.ndarray, firsts: np.ndarray, width: np.ndarray | int
) -> np.ndarray:
    """A hash of the ``width`` consecutive ``hashes`` from each of ``firsts``, at a cost that no width changes."""
    powers, inverse_powers = (
        np.cumprod(np.full(len(hashes), pow(_ODD_MULTIPLIER, sign, 1 << 64), np.uint64))
        for sign in (1, -1)
    )
    sums = np.cumulative_sum(hashes * powers, include_initial=True)
    return splitmix64((sums[firsts + width] - sums[firsts]) * inverse_powers[firsts])
