"""Block-based inverted index. Each task builds packed posting lists for its own partition, without a shuffle."""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat, lit, regexp_extract_all
from pyspark.sql.pandas.types import from_arrow_schema

from wattfleet.llm.batches import (
    WordBuffer,
    to_binary_array,
    is_letter,
    split_batch,
    to_utf8_buffers,
)
from wattfleet.llm.columns import lower_ascii, sanitize_text
from wattfleet.scaling.skew import can_broadcast
from wattfleet.workspace import materialize

TERM_PATTERN = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"

# Packed dtypes for a document's position within its block and for term counts.
PLACE, COUNT = np.dtype("<u2"), np.dtype("<u4")

# A block of long documents is flushed early once it exceeds this many term occurrences.
_MAX_OCCURRENCES_PER_BLOCK = 2 << 20

_INDEX_SCHEMA = pa.schema(
    {
        "block": pa.int64(),
        "term": pa.string(),
        "places": pa.binary(),
        "counts": pa.binary(),
        "doc_ids": pa.list_(pa.int64()),
        "lengths": pa.list_(pa.int64()),
    }
)


class BlockIndex(NamedTuple):
    """An inverted index split into blocks of documents.

    ``blocks`` has one row per ``block``, with its ``doc_ids`` (ascending, nulls first) and their ``lengths`` in terms.
    ``postings`` has one row per ``block`` and ``term``, with the packed positions of the matching documents within the
    block (``places``) and their term frequencies (``counts``).
    """

    blocks: DataFrame
    postings: DataFrame


class _TermOccurrences(NamedTuple):
    """A batch of documents and their indexed ``terms``, flattened. ``indexed`` is the number of those per document."""

    doc_ids: pa.Array
    lengths: np.ndarray
    indexed: np.ndarray
    terms: pa.Array


def extract_terms(text: Column | str) -> Column:
    """Tokenize text into runs of ASCII letters, digits and non-ASCII characters, lowercasing only A-Z."""
    return regexp_extract_all(lower_ascii(sanitize_text(text)), lit(TERM_PATTERN), 0)


def build_index(
    docs: DataFrame, vocabulary: DataFrame, max_block_docs: int
) -> BlockIndex:
    """Build an index from ``doc_id`` and ``text`` in one pass, covering at least every ``term`` in ``vocabulary``.

    If the vocabulary is small enough to broadcast, only its terms are indexed. Otherwise all terms are indexed.
    """
    if not 1 <= max_block_docs <= np.iinfo(PLACE).max:
        raise ValueError(
            f"A block holds 1 to {np.iinfo(PLACE).max} documents, not {max_block_docs}"
        )
    padded_terms_df = vocabulary.select(concat("term", lit(" ")).cast("binary"))
    term_filter = (
        padded_terms_df.toArrow()[0].combine_chunks()
        if can_broadcast(vocabulary)
        else None
    )
    term_filter_bc = docs.sparkSession.sparkContext.broadcast(term_filter)

    def index_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (
            _extract_occurrences(
                batch[start : min(start + max_block_docs, row_range.stop)],
                term_filter_bc.value,
            )
            for batch in batches
            for row_range in split_batch(batch["text"])
            for start in range(row_range.start, row_range.stop, max_block_docs)
        )
        for block_number, block in enumerate(_blocks(chunks, max_block_docs)):
            yield from _inverted(
                TaskContext.get().partitionId() << 32 | block_number, block
            )

    texts_df = docs.select(
        col("doc_id").cast("long"), sanitize_text("text").alias("text")
    )
    index_df = materialize(
        texts_df.mapInArrow(index_partition, from_arrow_schema(_INDEX_SCHEMA))
    )
    # Alias the block column so the two DataFrames have distinct attributes, which cogrouping them requires.
    return BlockIndex(
        index_df.where("term IS NULL").selectExpr(
            "block AS block", "doc_ids", "lengths"
        ),
        index_df.where("term IS NOT NULL").select("block", "term", "places", "counts"),
    )


def _extract_occurrences(
    docs: pa.RecordBatch, term_filter: pa.Array | None
) -> _TermOccurrences:
    data, offsets = to_utf8_buffers(pc.ascii_lower(docs["text"]))
    words = WordBuffer(
        data,
        offsets,
        is_letter(data) | (data >= 0x80) | ((data >= ord("0")) & (data <= ord("9"))),
    )
    terms = words.each()
    lengths = np.diff(words.firsts)
    if term_filter is None:
        return _TermOccurrences(docs["doc_id"], lengths, lengths, terms)
    indices = (
        pc.indices_nonzero(pc.is_in(terms, term_filter)).to_numpy().astype(np.int64)
    )
    return _TermOccurrences(
        docs["doc_id"],
        lengths,
        np.diff(np.searchsorted(indices, words.firsts)),
        terms.take(indices),
    )


def _blocks(
    chunks: Iterable[_TermOccurrences], max_block_docs: int
) -> Iterator[list[_TermOccurrences]]:
    block, n_docs, n_terms = [], 0, 0
    for chunk in chunks:
        if (
            n_docs + len(chunk.doc_ids) > max_block_docs
            or n_terms > _MAX_OCCURRENCES_PER_BLOCK
        ):
            yield block
            block, n_docs, n_terms = [], 0, 0
        block.append(chunk)
        n_docs = n_docs + len(chunk.doc_ids)
        n_terms = n_terms + len(chunk.terms)
    if block:
        yield block


def _inverted(block_id: int, block: list[_TermOccurrences]) -> Iterator[pa.RecordBatch]:
    """Yield a block's header row, then a batch with one posting list per term."""
    doc_ids, lengths, indexed_counts, terms = zip(*block, strict=True)
    doc_ids = pa.concat_arrays(doc_ids)
    terms = pa.concat_arrays(terms).dictionary_encode()
    order = pc.array_sort_indices(doc_ids, null_placement="at_start").to_numpy()
    header = {
        "block": block_id,
        "doc_ids": doc_ids.take(order),
        "lengths": np.concatenate(lengths)[order],
    }
    yield pa.RecordBatch.from_pylist([header], _INDEX_SCHEMA)

    doc_positions = np.repeat(np.argsort(order), np.concatenate(indexed_counts))
    term_doc_keys, counts = np.unique(
        terms.indices.to_numpy().astype(np.int64) * len(order) + doc_positions,
        return_counts=True,
    )
    n_terms = len(terms.dictionary)
    offsets = np.searchsorted(term_doc_keys, np.arange(n_terms + 1) * len(order))
    columns = [
        pa.repeat(block_id, n_terms),
        pc.binary_slice(terms.dictionary, 0, -1).cast(pa.string()),
        to_binary_array(
            (term_doc_keys % len(order)).astype(PLACE), offsets * PLACE.itemsize
        ),
        to_binary_array(counts.astype(COUNT), offsets * COUNT.itemsize),
        *[pa.nulls(n_terms, pa.list_(pa.int64()))] * 2,
    ]
    yield pa.record_batch(columns, _INDEX_SCHEMA)
