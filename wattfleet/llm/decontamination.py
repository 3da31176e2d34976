"""Detect and remove documents that contain a benchmark item.

Every document window with the same length as some item is a candidate. Its SimHash is looked up in a multi-index hash
table, which returns all items of that size within a Hamming radius, and each match is verified by its exact weighted
similarity. Shingles that occur in more items get lower weights, so a prompt shared by many items contributes little.
A document shorter than an item is compared with it in full, as a single window.

The benchmark is broadcast to the executors. If it needs several blocks, one pass with a fixed-size prefilter selects
the texts that may contain any item, and only those texts are searched against each block.
"""

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    count_distinct,
    explode,
    lit,
    min_by,
    octet_length,
    pmod,
    sha2,
    shiftrightunsigned,
    sort_array,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_type

from wattfleet.llm.batches import split_batch
from wattfleet.llm.benchmark_index import BenchmarkIndex, LeakRule
from wattfleet.llm.columns import pack_row, unpack_row, sanitize_text
from wattfleet.llm.models import broadcast_model
from wattfleet.llm.shingles import (
    SLOT_BITS,
    WindowPrefilter,
    Shingles,
    ShingleWeights,
    shingle_weight,
)
from wattfleet.scaling.skew import attach
from wattfleet.workspace import materialize

_LEAKS_TYPE = pa.list_(
    pa.struct(
        {
            "item_id": pa.int64(),
            "first_word": pa.int64(),
            "distance": pa.int32(),
            "similarity": pa.float64(),
        }
    )
)

BLOCK_BYTES = 8 << 20


def find_leaks(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    rule: LeakRule = LeakRule(),
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Add ``leaks``: the items of ``benchmark_df`` (``item_id``, ``text``) found in each ``text``, sorted by id.

    Each leak has the zero-based ``first_word``, Hamming ``distance`` and ``similarity`` of its best window. Matching
    ignores case, whitespace and punctuation. A benchmark larger than ``block_bytes`` is broadcast in blocks of about
    that size, with the same result; the documents are then scanned twice, regardless of the number of blocks.

    Null, empty and uncontaminated texts get an empty list, as do all texts if the benchmark is empty. Texts are
    searched in full regardless of length, duplicate rows are preserved, and empty input returns no rows. An item
    shorter than a shingle is treated as one shingle, and an item without words matches nothing. Duplicate items count
    once.
    """
    return unpack_row(_with_leaks(docs_df, benchmark_df, rule, block_bytes), "leaks")


def decontaminate(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    rule: LeakRule = LeakRule(),
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return the rows of ``docs_df`` in which ``find_leaks`` detects no benchmark items."""
    return unpack_row(
        _with_leaks(docs_df, benchmark_df, rule, block_bytes).where(
            F.size("leaks") == 0
        )
    )


def _with_leaks(
    docs_df: DataFrame, benchmark_df: DataFrame, rule: LeakRule, block_bytes: int
) -> DataFrame:
    items_df = benchmark_df.select(
        col("item_id").cast("long"), sanitize_text("text").alias("text")
    ).distinct()
    total_bytes = items_df.agg(F.sum(octet_length("text"))).first()[0] or 1
    shingles_df = _extract_item_shingles(items_df, rule)
    doc_freq_df = (
        shingles_df.groupBy("hash")
        .agg(count_distinct("item").alias("holders"))
        .where("holders > 1")
    )
    if total_bytes <= block_bytes:
        return pack_row(
            docs_df, leaks=_leaks_column(_broadcast_index(items_df, doc_freq_df, rule))
        )

    doc_freq_df = materialize(doc_freq_df)
    candidates_df = materialize(
        _find_candidates(docs_df, _screen(shingles_df, doc_freq_df, rule), doc_freq_df)
    )
    block_dfs = _find_leaks_by_block(
        candidates_df,
        materialize(items_df),
        doc_freq_df,
        rule,
        blocks=-(-total_bytes // block_bytes),
    )

    # Items with the same id may fall in different blocks, so keep the best match per text and item id.
    sort_key = struct(-col("leak.similarity"), "leak.distance", "leak.first_word")
    by_item = functools.reduce(DataFrame.union, block_dfs).groupBy(
        "digest", "leak.item_id"
    )
    best_matches_df = by_item.agg(min_by("leak", sort_key).alias("leak"))
    leaks_df = best_matches_df.groupBy("digest").agg(
        collect_list("leak").alias("leaks")
    )
    joined_df = attach(
        pack_row(docs_df, digest=_text_digest()), leaks_df, ["digest"], "left"
    )
    return joined_df.withColumn("leaks", coalesce(sort_array("leaks"), array()))


def _text_digest() -> Column:
    return sha2(sanitize_text("text"), 256)


def _extract_item_shingles(items_df: DataFrame, rule: LeakRule) -> DataFrame:
    """Return one row per shingle of each ``item``, with its ``hash``, ``width`` and the item's shingle count, ``size``."""

    def shingle_slice(texts: pa.Array) -> pa.Array:
        shingles = Shingles(texts, rule.shingle_words, pad=True)
        hashes = pa.ListArray.from_arrays(
            shingles.bounds.astype(np.int32), shingles.hashes.view(np.int64)
        )
        return pa.StructArray.from_arrays(
            [shingles.widths, hashes], ["width", "hashes"]
        )

    @arrow_udf("width BIGINT, hashes ARRAY<BIGINT>")
    def shingle_batch(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [shingle_slice(texts[row_slice]) for row_slice in split_batch(texts)]
        )

    shingled_df = items_df.select(
        xxhash64("item_id", "text").alias("item"), shingle_batch("text").alias("found")
    )
    return shingled_df.selectExpr(
        "item",
        "found.width",
        "size(found.hashes) AS size",
        "explode(found.hashes) AS hash",
    )


def _broadcast_index(
    items_df: DataFrame, doc_freq_df: DataFrame, rule: LeakRule
) -> Broadcast[BenchmarkIndex]:
    """Build and broadcast the index of ``items_df``.

    ``doc_freq_df`` contains only shingles of these items, so the block size bounds the data collected to the driver.
    """
    item_ids, texts = items_df.orderBy("item_id", "text").toArrow().columns
    index = BenchmarkIndex(
        item_ids.to_pylist(),
        texts.combine_chunks(),
        ShingleWeights(doc_freq_df.toArrow()),
        rule,
    )
    return broadcast_model(items_df.sparkSession, index)


def _leaks_column(index: Broadcast[BenchmarkIndex]) -> Column:
    @arrow_udf(from_arrow_type(_LEAKS_TYPE))
    def detect_leaks(texts: pa.Array) -> pa.Array:
        return pa.array(
            [
                leaks
                for row_slice in split_batch(texts)
                for leaks in index.value.leaks(texts[row_slice])
            ],
            _LEAKS_TYPE,
        )

    return sort_array(detect_leaks(sanitize_text("text")))


def _screen(
    shingles_df: DataFrame, doc_freq_df: DataFrame, rule: LeakRule
) -> Broadcast[WindowPrefilter]:
    """Broadcast a prefilter for the whole benchmark, collecting at most one row per slot and one per item size."""

    @arrow_udf("short")
    def compute_weights(doc_freqs: pa.Array) -> pa.Array:
        return pa.array(shingle_weight(doc_freqs.fill_null(1).to_numpy()))

    weighted_df = materialize(
        attach(shingles_df, doc_freq_df, ["hash"], "left").withColumn(
            "weight", compute_weights("holders")
        )
    )
    slot_weights = (
        weighted_df.groupBy(shiftrightunsigned("hash", 64 - SLOT_BITS).cast("int"))
        .max("weight")
        .toArrow()
    )
    item_weights_df = weighted_df.groupBy("item", "width", "size").agg(
        F.sum("weight").alias("weight")
    )
    min_weights = item_weights_df.groupBy("width", "size").min("weight").collect()
    min_overlaps = {
        (width, size): rule.needed_overlap(weight)
        for width, size, weight in min_weights
    }
    return broadcast_model(
        shingles_df.sparkSession,
        WindowPrefilter(
            slot_weights[0].to_numpy(), slot_weights[1].to_numpy(), min_overlaps
        ),
    )


def _find_candidates(
    docs_df: DataFrame, prefilter: Broadcast[WindowPrefilter], doc_freq_df: DataFrame
) -> DataFrame:
    """Return each distinct ``text`` that passes the prefilter, with its ``digest`` and shared-shingle ``counts``.

    A window may contain shingles shared only by items in other blocks. These counts make its fingerprint and
    similarity match those computed against the whole benchmark.
    """

    @arrow_udf("array<bigint>")
    def find_candidate_shingles(texts: pa.Array) -> pa.Array:
        hashes_per_text = (
            hashes
            for row_slice in split_batch(texts)
            for hashes in prefilter.value.suspect_shingles(texts[row_slice])
        )
        return pa.array(map(sorted, hashes_per_text), pa.list_(pa.int64()))

    hashed_df = docs_df.select(sanitize_text("text").alias("text")).withColumn(
        "hashes", find_candidate_shingles("text")
    )
    candidates_df = hashed_df.where(F.size("hashes") > 0).withColumn(
        "digest", _text_digest()
    )
    candidates_df = materialize(candidates_df.dropDuplicates(["digest"]))
    shared_shingles_df = attach(
        candidates_df.select("digest", explode("hashes").alias("hash")),
        doc_freq_df,
        ["hash"],
    )
    counts_df = shared_shingles_df.groupBy("digest").agg(
        collect_list(struct("hash", "holders")).alias("counts")
    )
    return attach(candidates_df.drop("hashes"), counts_df, ["digest"], "left")


def _find_leaks_by_block(
    candidates_df: DataFrame,
    items_df: DataFrame,
    doc_freq_df: DataFrame,
    rule: LeakRule,
    blocks: int,
) -> Iterator[DataFrame]:
    """Yield a DataFrame of text ``digest`` and ``leak`` per block. Only one block's index is in memory at a time."""
    for block in range(blocks):
        block_items_df = items_df.where(pmod(xxhash64("text"), lit(blocks)) == block)
        index = _broadcast_index(
            block_items_df,
            doc_freq_df.join(
                _extract_item_shingles(block_items_df, rule), "hash", "left_semi"
            ),
            rule,
        )
        yield materialize(
            candidates_df.select(
                "digest", explode(_weighted_leaks_column(index)).alias("leak")
            )
        )
        index.destroy()


def _weighted_leaks_column(index: Broadcast[BenchmarkIndex]) -> Column:
    @arrow_udf(from_arrow_type(_LEAKS_TYPE))
    def detect_leaks(texts: pa.Array, counts: pa.Array) -> pa.Array:
        leaks = []
        for row_slice in split_batch(texts):
            leaks += index.value.leaks(
                texts[row_slice],
                ShingleWeights(pa.Table.from_struct_array(counts[row_slice].flatten())),
            )
        return pa.array(leaks, _LEAKS_TYPE)

    return detect_leaks("text", "counts")
