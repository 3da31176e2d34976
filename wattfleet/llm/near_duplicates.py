"""Near-duplicate document detection using SimHash fingerprints and Gray-order hierarchical indexes.

Fingerprints are deduplicated before the search, so exact copies add no search cost. Distinct fingerprints are
partitioned into *cells* such that any two within the Hamming radius share a cell, and each cell is indexed and
searched in one task. A cell emits at most one edge per fingerprint instead of all matching pairs, and the duplicate
groups are the connected components of those edges. No match is missed.
"""

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    count,
    explode,
    lit,
    pmod,
    struct,
    xxhash64,
)

from wattfleet.llm.batches import (
    WordBuffer,
    is_space,
    concat_ranges,
    split_batch,
    to_utf8_buffers,
)
from wattfleet.llm.columns import pack_row, unpack_row, sanitize_text
from wattfleet.llm.components import connected_components, with_component
from wattfleet.llm.gray_index import GrayIndex
from wattfleet.llm.joins import find_skewed_keys, salted_left_join
from wattfleet.scaling.skew import attach, find_skewed_groups
from wattfleet.workspace import materialize

SHINGLE_SEED = 42

# Target average cell size, once the corpus is large enough to give every task a few cells.
_FINGERPRINTS_PER_CELL = 20_000
_CELLS_PER_TASK = 4


def simhash(text: Column | str, shingle_words: int = 3) -> Column:
    """Compute the 64-bit SimHash fingerprint of the full text as a signed integer.

    Text is split on ASCII whitespace and A-Z is lowercased. A bit is set if it is set in the XXH64 of over half the
    shingles, counting duplicates. A text shorter than a shingle is one shingle; a null or wordless text returns 0.
    """
    if shingle_words < 1:
        raise ValueError("A shingle needs at least one word")

    @arrow_udf("long")
    def simhash_udf(texts: pa.Array) -> pa.Array:
        fingerprints = np.zeros(len(texts), np.int64)
        for chunk in split_batch(texts):
            fingerprints[chunk] = _compute_simhashes(texts[chunk], shingle_words)
        return pa.array(fingerprints)

    return simhash_udf(sanitize_text(text))


def find_near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, radius: int = 2
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for each row of ``docs``. Other columns are ignored.

    Fingerprints match if they differ in at most ``radius`` bits; ``component_id`` is the smallest id in the connected
    component. Null and empty texts have fingerprint 0 and are matched normally. Duplicate rows are preserved. Rows
    with a null id are still grouped, and ``component_id`` is null only if every id in the group is null.
    """
    fingerprints = materialize(
        docs.select("doc_id", simhash("text", shingle_words).alias("fingerprint"))
    )
    members = materialize(_with_duplicate_group(fingerprints, radius))
    min_doc_id = F.min("doc_id").alias("component_id")
    group_size = count("*").alias("count")
    groups = materialize(members.groupBy("component").agg(min_doc_id, group_size))
    labeled_df = salted_left_join(
        members,
        groups.drop("count"),
        "component",
        find_skewed_keys(groups, "component"),
    )
    return labeled_df.select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, radius: int = 2
) -> DataFrame:
    """Keep exactly one row per group from ``find_near_duplicate_groups``: the one with the smallest id, nulls last.

    Ties on id are broken by a hash of the text, then of the other columns. The keys of the rows to drop are broadcast,
    so texts are shuffled only for rows with the same id and text, or when there are too many keys to broadcast.
    """
    row_key = {"doc_id": coalesce("doc_id", lit(2**63 - 1)), "digest": xxhash64("text")}
    packed_df = pack_row(docs, **row_key)
    fingerprints = materialize(
        packed_df.select(
            *row_key, simhash("row.text", shingle_words).alias("fingerprint")
        )
    )
    canonical_keys = (
        _with_duplicate_group(fingerprints, radius)
        .groupBy("component")
        .agg(F.min(struct(*row_key)).alias("first"))
    )
    key_counts = fingerprints.groupBy(*row_key).count()
    flagged_keys = key_counts.join(
        canonical_keys.select("first.*", lit(True).alias("stays")),
        list(row_key),
        "left",
    )
    flagged_df = attach(
        packed_df,
        flagged_keys.filter("stays IS NULL OR count > 1"),
        list(row_key),
        "left",
    )

    metadata_hash = xxhash64(col("row").dropFields("text").cast("string"))
    row_number = F.row_number().over(Window.partitionBy(*row_key).orderBy("rest"))
    deduplicated_df = (
        flagged_df.filter("stays")
        .withColumn("rest", metadata_hash)
        .withColumn("copy", row_number)
        .filter("copy = 1")
    )
    return unpack_row(
        flagged_df.filter("count IS NULL")
        .select("row")
        .union(deduplicated_df.select("row"))
    )


def find_fingerprint_components(fingerprints: DataFrame, radius: int) -> DataFrame:
    """Return ``node`` and ``component`` for each ``fingerprint`` within ``radius`` bits of a different one."""
    if not 0 <= radius < 64:
        raise ValueError(f"The radius must be from 0 to 63 bits, not {radius}")

    def find_spanning_edges(cell: pa.Table) -> pa.Table:
        index = GrayIndex(cell["fingerprint"].to_numpy().view(np.uint64))
        roots = index.leaders(radius)
        is_non_root = roots != index.codes
        return pa.table(
            {
                "a": index.codes[is_non_root].view(np.int64),
                "b": roots[is_non_root].view(np.int64),
            }
        )

    distinct_df = materialize(fingerprints.select("fingerprint").distinct())
    shuffle_partitions = int(
        fingerprints.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    n_cells = max(
        _CELLS_PER_TASK * shuffle_partitions,
        (radius + 1) * distinct_df.count() // _FINGERPRINTS_PER_CELL,
    )
    cell_assignments = functools.reduce(
        DataFrame.unionByName, _generate_candidate_buckets(distinct_df, radius)
    ).select(
        pmod(xxhash64("mask", "pattern"), lit(n_cells)).alias("cell"), "fingerprint"
    )
    return connected_components(
        cell_assignments.groupBy("cell").applyInArrow(
            find_spanning_edges, "a BIGINT, b BIGINT"
        )
    )


def _with_duplicate_group(fingerprints: DataFrame, radius: int) -> DataFrame:
    return with_component(
        fingerprints, "fingerprint", find_fingerprint_components(fingerprints, radius)
    )


def _generate_candidate_buckets(
    distinct_df: DataFrame, radius: int
) -> Iterator[DataFrame]:
    """Replicate fingerprints into buckets so that any two within the radius share a ``mask`` and ``pattern``.

    When the bits are split into ``radius + 1`` blocks, two such fingerprints agree on at least one block. A bucket
    too large for one task is split the same way on its remaining bits, until it fits or too few bits remain.
    """
    bucket_key = ["mask", "pattern"]
    output_cols = ["fingerprint", "mask", "pattern"]
    n_blocks = radius + 1
    block_masks = _initial_block_masks(radius + 1)
    bucketed_df = distinct_df.select(
        "fingerprint", explode(lit(block_masks).cast("array<bigint>")).alias("mask")
    )
    while True:
        bucketed_df = bucketed_df.selectExpr(
            "fingerprint", "mask", "fingerprint & mask AS pattern"
        )
        skewed_buckets = find_skewed_groups(
            bucketed_df.filter(f"bit_count(~mask) >= {n_blocks}"), bucket_key
        )
        if skewed_buckets is None:
            yield bucketed_df
            return
        flagged_df = materialize(
            attach(bucketed_df, skewed_buckets, bucket_key, "left")
        )
        yield flagged_df.filter("count IS NULL").select(*output_cols)
        unmasked_bits = "filter(sequence(0, 63), bit -> bit_get(mask, bit) = 0)"
        block_bits = f"filter({unmasked_bits}, (bit, turn) -> turn % {n_blocks} = part)"
        bucketed_df = (
            flagged_df.filter("count IS NOT NULL")
            .selectExpr(
                "fingerprint", "mask", f"explode(sequence(0, {radius})) AS part"
            )
            .selectExpr(
                "fingerprint",
                f"aggregate({block_bits}, mask, (held, bit) -> held | 1L << bit) AS mask",
            )
        )


def _initial_block_masks(n_blocks: int) -> list[int]:
    bits = np.int64(1) << np.arange(64)
    return [
        int(np.bitwise_or.reduce(block)) for block in np.array_split(bits, n_blocks)
    ]


def _compute_simhashes(texts: pa.Array, shingle_words: int) -> np.ndarray:
    data, offsets = to_utf8_buffers(pc.ascii_lower(texts))
    words = WordBuffer(data, offsets, ~is_space(data))
    word_counts = np.diff(words.firsts)
    shingle_widths = np.minimum(word_counts, shingle_words)
    shingle_counts = np.where(word_counts > 0, word_counts - shingle_widths + 1, 0)
    first_words = concat_ranges(words.firsts[:-1], shingle_counts)
    byte_ranges = zip(
        words.starts[first_words].tolist(),
        (
            words.starts[first_words + np.repeat(shingle_widths, shingle_counts)] - 1
        ).tolist(),
    )
    word_bytes = words.data.tobytes()
    hash_fn = xxhash.xxh64_intdigest
    hashes = np.array(
        [hash_fn(word_bytes[start:stop], SHINGLE_SEED) for start, stop in byte_ranges],
        "<u8",
    )

    # Count set bits four at a time: multiply each text's nibble histogram by the bits of each nibble value.
    nibble_bits = np.arange(16)[:, None] >> np.arange(4) & 1
    bin_offsets = np.repeat(16 * np.arange(len(texts)), shingle_counts)
    bit_counts = [
        np.bincount(
            bin_offsets + (hashes.view(np.int64) >> shift & 15),
            minlength=16 * len(texts),
        ).reshape(-1, 16)
        @ nibble_bits
        for shift in range(0, 64, 4)
    ]
    return (
        np.packbits(
            2 * np.hstack(bit_counts) > shingle_counts[:, None],
            axis=1,
            bitorder="little",
        )
        .view("<i8")
        .ravel()
    )
