"""Encode full texts as token ids using a tokenizer file from the ``tokenizers`` library."""

import json
import os
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from wattfleet.llm.batches import (
    to_binary_array,
    is_letter,
    is_space,
    split_batch,
    to_utf8_buffers,
)

# UTF-8 lead bytes of the non-ASCII whitespace characters.
_UNICODE_SPACE_LEAD_BYTES = (0xC2, 0xE1, 0xE2, 0xE3)

_SENTENCE_PUNCTUATION = b".,!?;:"

_PIECES_PER_CHAIN = 512


class TextEncoder:
    """Produce the same ids as ``Tokenizer.encode(text, add_special_tokens=False)``, caching the result for each word.

    Byte-level BPE never merges across the start of a word or between a letter and punctuation. Texts are split at
    those boundaries, and the ids of the pieces are cached, up to ``memo_bytes``. Other tokenizers receive whole texts.
    """

    def __init__(self, tokenizer_json: str, memo_bytes: int = 32 << 20):
        self._definition = tokenizer_json
        self._memo_bytes = memo_bytes
        self._pieces = pa.array([], pa.binary())
        self._ids = pa.array([], pa.list_(pa.uint32()))

        config = json.loads(tokenizer_json)
        self._cuttable = _has_byte_bpe_pre_tokenizer(config)
        self._added_leads = {
            token["content"].encode()[0] for token in config["added_tokens"]
        }

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts, and each text's start offset plus the final end offset."""
        if not self._cuttable:
            token_ids = self._ask_tokenizer(texts)
            return token_ids.values.to_numpy(), token_ids.offsets.to_numpy()
        data, offsets = to_utf8_buffers(texts)
        piece_offsets = self._cuts(data, offsets)
        token_ids = self._recall(to_binary_array(data, piece_offsets))
        return (
            token_ids.values.to_numpy(),
            token_ids.offsets.to_numpy()[np.searchsorted(piece_offsets, offsets)],
        )

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _token_bytes(self) -> np.ndarray:
        """Byte length of each token, indexed by id. A byte-level vocabulary represents each byte as one character."""
        byte_lengths = {
            token_id: len(token)
            for token, token_id in self._tokenizer.get_vocab().items()
        }
        added_tokens = self._tokenizer.get_added_tokens_decoder()
        byte_lengths |= {
            token_id: len(token.content.encode())
            for token_id, token in added_tokens.items()
        }
        return np.array(
            [byte_lengths.get(token_id, 0) for token_id in range(max(byte_lengths) + 1)]
        )

    def _cuts(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        is_boundary = self._word_starts(data, offsets)
        is_boundary[1:-1] |= is_letter(data[:-1]) & _is_in(
            data[1:], _SENTENCE_PUNCTUATION
        )
        is_boundary[offsets] = True
        return np.flatnonzero(is_boundary)

    def _word_starts(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return a mask of the whitespace bytes that directly precede a word, with an extra entry for the end offset."""
        can_start_word = (data > 0x20) & ~_is_in(
            data, (*_UNICODE_SPACE_LEAD_BYTES, *self._added_leads)
        )
        is_word_start = np.zeros(len(data) + 1, bool)
        is_word_start[:-2] = is_space(data[:-1]) & can_start_word[1:]
        # Trailing whitespace in one text must not start a word in the next.
        is_word_start[offsets - 1] = False
        return is_word_start

    def _recall(self, pieces: pa.Array) -> pa.ListArray:
        # Pieces seen first tend to be the most frequent, so evict the newer half when the cache is full.
        while self._pieces.nbytes + self._ids.nbytes > self._memo_bytes and len(
            self._pieces
        ):
            half = len(self._pieces) // 2
            self._pieces, self._ids = self._pieces[:half], self._ids[:half]

        # Build the hash table on the batch and probe it with the cached pieces: it is smaller and fits in CPU cache.
        dict_encoded = pc.dictionary_encode(pieces)
        dict_indices = pc.index_in(self._pieces, value_set=dict_encoded.dictionary)
        cache_indices = np.full(len(dict_encoded.dictionary), -1)
        cache_indices[dict_indices.drop_null().to_numpy()] = pc.indices_nonzero(
            dict_indices.is_valid()
        ).to_numpy()
        cache_misses = np.flatnonzero(cache_indices < 0)
        cache_indices[cache_misses] = len(self._pieces) + np.arange(len(cache_misses))

        if len(cache_misses):
            new_pieces = dict_encoded.dictionary.take(cache_misses)
            self._pieces = pa.concat_arrays([self._pieces, new_pieces])
            self._ids = pa.concat_arrays([self._ids, self._ask_in_chains(new_pieces)])
        return self._ids.take(cache_indices).take(dict_encoded.indices)

    def _ask_in_chains(self, pieces: pa.Array) -> pa.ListArray:
        """Return the token ids of each piece, concatenating pieces because the library is slow on many short texts.

        A piece that starts a word has the same ids regardless of what precedes it. Piece boundaries are then recovered
        from the tokens' byte lengths.
        """
        data, offsets = to_utf8_buffers(pieces)
        can_concat = self._word_starts(data, offsets)[offsets]
        can_concat[::_PIECES_PER_CHAIN] = False
        token_ids = self._ask_tokenizer(
            to_binary_array(data, offsets[~can_concat]).cast(pa.string())
        ).values
        token_starts = np.cumulative_sum(
            self._token_bytes[token_ids.to_numpy()], include_initial=True
        )
        return pa.ListArray.from_arrays(
            np.searchsorted(token_starts, offsets).astype(np.int32), token_ids
        )

    def _ask_tokenizer(self, texts: pa.Array) -> pa.ListArray:
        id_chunks = [self._ids[:0]]
        for row_slice in split_batch(texts, 1 << 15):
            encodings = self._tokenizer.encode_batch_fast(
                texts[row_slice].to_pylist(), add_special_tokens=False
            )
            id_chunks.append(
                pa.array([encoding.ids for encoding in encodings], self._ids.type)
            )
        return pa.concat_arrays(id_chunks)


def _has_byte_bpe_pre_tokenizer(config: dict) -> bool:
    pre_tokenizer = config["pre_tokenizer"] or {}
    model = config["model"]
    added_tokens_are_compatible = not any(
        token["lstrip"]
        or token["rstrip"]
        or set(token["content"].encode()) & set(b" \t\n\v\f\r" + _SENTENCE_PUNCTUATION)
        for token in config["added_tokens"]
    )
    is_byte_level_bpe = (
        model.get("type") == "BPE"
        and not (
            model.get("continuing_subword_prefix") or model.get("end_of_word_suffix")
        )
        and all(character in model["vocab"] for character in ByteLevel.alphabet())
    )
    return (
        config["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and added_tokens_are_compatible
        and is_byte_level_bpe
    )


def _is_in(data: np.ndarray, values: tuple[int, ...] | bytes) -> np.ndarray:
    mask = np.zeros(len(data), bool)
    for value in values:
        mask |= data == value
    return mask
