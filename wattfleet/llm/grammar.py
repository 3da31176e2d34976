"""Re-Pair grammar compression for one shard of token ids (Larsson and Moffat, 2000).

Re-Pair repeatedly replaces the most frequent pair of adjacent symbols with a new symbol. This implementation replaces
all frequent pairs in each pass. When two overlap, the more frequent takes priority, as in the sequential algorithm.
"""

from __future__ import annotations

import struct
from dataclasses import dataclass

import numpy as np

from wattfleet.llm.batches import splitmix64

# Magic number, terminal count, rule count, sequence length.
_HEADER_FORMAT = "<4sIII"
_MAGIC = b"RPG1"


@dataclass(frozen=True)
class Grammar:
    """A Re-Pair grammar. Symbol ``s`` maps to token id ``terminals[s]``; higher symbols index the rules in order."""

    terminals: np.ndarray
    left: np.ndarray
    right: np.ndarray
    lengths: np.ndarray
    sequence: np.ndarray

    @classmethod
    def compress(cls, token_ids: np.ndarray, min_count: int = 4) -> Grammar:
        """Replace pairs until none occurs ``min_count`` times. Below four uses, a rule costs more than it saves."""
        is_present = np.bincount(token_ids) > 0
        terminals = np.flatnonzero(is_present)
        sequence = (np.cumsum(is_present) - 1).astype(np.int32).take(token_ids)
        lengths = np.ones(len(terminals), np.int64)
        rules = np.empty((2, 0), np.int64)

        # Merging symbols never makes an infrequent pair frequent, so each pass keeps only symbols in frequent pairs.
        # ``positions`` holds their indices in the sequence, and ``can_pair`` marks those that may merge with the next.
        symbols = sequence.copy()
        positions = np.arange(len(token_ids))
        can_pair = positions < len(token_ids) - 1
        while can_pair.any():
            ranks, pairs = _rank_pairs(symbols, can_pair, len(lengths), min_count)
            selected = _select_non_overlapping(ranks)
            is_repeated = (
                np.bincount(ranks[selected] - 1, minlength=pairs.shape[1]) >= 2
            )
            if not is_repeated.any():
                break
            selected = selected[is_repeated[ranks[selected] - 1]]
            new_symbols = (len(lengths) - 1 + np.cumsum(is_repeated))[
                ranks[selected] - 1
            ]
            rules = np.hstack([rules, pairs[:, is_repeated]])
            lengths = np.concatenate(
                [lengths, lengths[pairs[:, is_repeated]].sum(axis=0)]
            )

            symbols[selected] = sequence[positions[selected]] = new_symbols
            sequence[positions[selected + 1]] = -1
            can_pair = ranks > 0
            ends_pair = np.roll(can_pair, 1)
            can_pair[selected] = can_pair[selected + 1]
            active = can_pair | ends_pair
            active[selected + 1] = False
            active = np.flatnonzero(active)
            symbols = symbols[active]
            positions = positions[active]
            can_pair = can_pair[active]
        return cls(
            terminals,
            *rules,
            lengths[len(terminals) :],
            sequence[np.flatnonzero(sequence >= 0)],
        )

    def expand(self, start: int, stop: int) -> np.ndarray:
        """Decode the token ids in ``[start, stop)``, using the stored lengths to skip symbols outside that range."""
        first_rule = len(self.terminals)
        lengths = np.concatenate([np.ones(first_rule, np.int64), self.lengths])
        offsets = np.concatenate([[0], np.cumsum(lengths.take(self.sequence))])
        if not 0 <= start <= stop <= offsets[-1]:
            raise IndexError(
                f"Positions {start} to {stop} are not among the {offsets[-1]} ids of this shard"
            )
        low = np.searchsorted(offsets, start, "right") - 1
        high = np.searchsorted(offsets, stop)

        # Each symbol is written at the position of its first token, then overwritten by its left child.
        decoded = np.empty(offsets[high] - offsets[low], self.sequence.dtype)
        symbols = self.sequence[low:high]
        positions = offsets[low:high] - offsets[low]
        while len(symbols):
            decoded[positions] = symbols
            nonterminals = np.flatnonzero(symbols >= first_rule)
            rules = symbols[nonterminals].astype(np.int64) - first_rule
            positions = positions[nonterminals]
            left = self.left[rules]
            symbols = np.concatenate([left, self.right[rules]])
            positions = np.concatenate([positions, positions + lengths.take(left)])
        return self.terminals.astype("<u4").take(
            decoded[start - offsets[low] : stop - offsets[low]]
        )

    def to_bytes(self) -> bytes:
        """Serialize the header and five arrays as little-endian unsigned integers. Symbols use 16 bits if they fit."""
        counts = len(self.terminals), len(self.lengths), len(self.sequence)
        arrays = self.terminals, self.left, self.right, self.lengths, self.sequence
        body = (
            array.astype(dtype).tobytes()
            for array, (dtype, _) in zip(arrays, _get_binary_layout(*counts))
        )
        return b"".join([struct.pack(_HEADER_FORMAT, _MAGIC, *counts), *body])

    @classmethod
    def from_bytes(cls, data: bytes) -> Grammar:
        magic, *counts = struct.unpack_from(_HEADER_FORMAT, data)
        if magic != _MAGIC:
            raise ValueError("Not a Re-Pair grammar")
        arrays = []
        offset = struct.calcsize(_HEADER_FORMAT)
        for dtype, count in _get_binary_layout(*counts):
            arrays.append(np.frombuffer(data, dtype, count, offset))
            offset += arrays[-1].nbytes
        return cls(*arrays)


def _get_binary_layout(
    n_terminals: int, n_rules: int, n_symbols: int
) -> list[tuple[str, int]]:
    symbol_dtype = "<u2" if n_terminals + n_rules <= 1 << 16 else "<u4"
    return [
        ("<u4", n_terminals),
        (symbol_dtype, n_rules),
        (symbol_dtype, n_rules),
        ("<u4", n_rules),
        (symbol_dtype, n_symbols),
    ]


def _rank_pairs(
    symbols: np.ndarray, can_pair: np.ndarray, alphabet_size: int, min_count: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the 1-based pair rank at each position (0 if infrequent) and the frequent pairs by ascending count."""
    symbol_bits = alphabet_size.bit_length()
    position_bits = len(symbols).bit_length()
    positions = np.flatnonzero(can_pair)
    keys = (symbols[:-1].astype(np.int64) << symbol_bits | symbols[1:])[positions]
    if 2 * symbol_bits + position_bits < 64:
        # Sorting packed integers is several times faster than argsort.
        keys <<= position_bits
        keys |= positions
        keys.sort()
        positions = keys & ((1 << position_bits) - 1)
        keys >>= position_bits
    else:
        order = np.argsort(keys)
        keys, positions = keys[order], positions[order]

    group_starts = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
    counts = np.diff(group_starts, append=len(keys))
    frequent = np.flatnonzero(counts >= min_count)
    # Break ties by hash. In key order, a repeated run of ascending ids would resolve only one pair per iteration.
    tie_breakers = (
        splitmix64(keys[group_starts[frequent]].view(np.uint64)) >> 32
    ).view(np.int64)
    frequent = frequent[np.argsort(counts[frequent] << 32 | tie_breakers)]

    rank_by_key = np.zeros(len(group_starts), np.int32)
    rank_by_key[frequent] = np.arange(1, len(frequent) + 1)
    ranks = np.zeros(len(symbols), np.int32)
    ranks[positions] = np.repeat(rank_by_key, counts)
    return ranks, np.stack(np.divmod(keys[group_starts[frequent]], 1 << symbol_bits))


def _select_non_overlapping(ranks: np.ndarray) -> np.ndarray:
    """Return the positions of the pairs to replace: highest rank first, and left to right in runs of one symbol."""
    padded = np.pad(ranks, 1)
    pending = padded[1:-1]
    repeats = np.flatnonzero((pending == padded[:-2]) & (pending > 0))
    run_starts = np.maximum.accumulate(
        np.where(np.diff(repeats, prepend=-1) > 1, repeats, 0)
    )
    pending[repeats[(repeats - run_starts) % 2 == 0]] = 0

    selected = np.zeros(len(padded), bool)
    while (local_maxima := (pending > padded[:-2]) & (pending > padded[2:])).any():
        selected[1:-1] |= local_maxima
        pending *= ~(selected[:-2] | selected[1:-1] | selected[2:])
    return np.flatnonzero(selected[1:-1])
