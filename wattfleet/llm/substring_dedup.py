"""Remove passages that also occur in an earlier document, using super-k-mer partitioning (Li et al., 2013).

Consecutive windows that share a minimiser are shuffled as one string to that minimiser's bucket, where sorting finds
exact duplicates. Minimisers are counted first, so that only strings whose minimiser occurs in multiple documents are
shuffled.

A skewed minimiser with too many windows for one task, such as one from a licence text, is salted into several
sub-buckets (``heats``). Duplicates found within a sub-bucket are final. The remaining windows go through another round
with longer minimisers, which separate windows that shared only a phrase.
"""

import functools
import itertools
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrow_udf,
    coalesce,
    col,
    collect_set,
    expr,
    inline,
    lit,
    pmod,
    sort_array,
    struct,
    transform,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_type

from wattfleet.llm.batches import split_batch
from wattfleet.llm.columns import (
    bind_once,
    pack_row,
    unpack_row,
    sanitize_text,
    split_words,
)
from wattfleet.llm.super_kmers import Windows
from wattfleet.scaling.limits import MAX_GROUP_ROWS
from wattfleet.scaling.skew import attach
from wattfleet.workspace import materialize

# A passage is keyed by its document id, a hash that distinguishes texts with the same id, and its starting word offset.
_PASSAGE_KEY_COLUMNS = ("doc_id", "digest", "start")
_PASSAGE_KEY_DDL = ", ".join(f"{name} BIGINT" for name in _PASSAGE_KEY_COLUMNS)

# Approximate ratio of words to windows in a super-k-mer.
_WORDS_PER_WINDOW = 4

_SPANS_TYPE = pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))
_DEDUP_RESULT_TYPE = pa.struct(
    {
        "n_words": pa.int64(),
        "n_removed": pa.int64(),
        "removed": _SPANS_TYPE,
        "kept_text": pa.string(),
    }
)
_WORD_WITH_SPACE_PATTERN = re.compile(rb"\S+\s*")


def remove_repeated_passages(
    docs_df: DataFrame, window_words: int = 50, minimiser_words: int = 12
) -> DataFrame:
    """Remove from each ``text`` every window of words that also occurs in a document with a smaller ``doc_id``.

    Words are split on ASCII whitespace and compared without normalisation. All windows are compared against the
    original input. Adds ``n_words``, ``n_removed``, ``removed`` (spans of zero-based word offsets, end exclusive) and
    ``kept_text``, which preserves each word's trailing whitespace. ``minimiser_words`` affects only performance.

    Null texts stay null, and texts shorter than a window are unchanged. Long texts are never truncated. Rows with the
    same id are not deduplicated against each other, so duplicate rows are all returned with the same result. Rows with
    a null id are unchanged and do not affect other rows. Empty input returns no rows.
    """
    if window_words < 1 or minimiser_words < 1:
        raise ValueError("Windows and minimisers need at least one word")
    keyed_df = pack_row(
        docs_df,
        key=_build_passage_key("doc_id", "xxhash64(text)", "0"),
        text=col("text"),
    )

    spans_df = functools.reduce(
        DataFrame.union,
        _iter_duplicate_spans(
            keyed_df.select("key", "text"), window_words, minimiser_words
        ),
    )
    doc_spans_df = spans_df.groupBy(_build_passage_key("doc_id", "digest", "0")).agg(
        collect_set(struct("start", "end")).alias("spans")
    )
    result_df = keyed_df.join(
        doc_spans_df.hint("shuffle_hash"), "key", "left"
    ).withColumn("outcome", _build_dedup_result("text", "spans"))

    # Rebuild doc_id and text from the join columns, so both text joins reuse one shuffle if no other columns are needed.
    doc_id = col("key.doc_id").cast(docs_df.select("doc_id").schema[0].dataType)
    row = col("row").withField("doc_id", doc_id).withField("text", col("text"))
    result_cols = {
        field.name: col("outcome")[field.name] for field in _DEDUP_RESULT_TYPE
    }
    result_cols["kept_text"] = coalesce(result_cols["kept_text"], "text")
    return unpack_row(result_df.withColumns(result_cols | {"row": row}), *result_cols)


def _build_passage_key(doc_id_expr: str, digest_expr: str, start_expr: str) -> Column:
    return expr(
        f"CAST(struct({doc_id_expr}, {digest_expr}, {start_expr}) AS STRUCT<{_PASSAGE_KEY_DDL}>) AS key"
    )


def _iter_duplicate_spans(
    passages_df: DataFrame, width: int, minimiser_words: int
) -> Iterator[DataFrame]:
    """Yield the spans of duplicate windows found in each round. One round is enough if no minimiser is skewed."""
    # A salted sub-bucket must fit several strings, or it could never find a duplicate.
    max_bucket_words = max(
        _WORDS_PER_WINDOW * MAX_GROUP_ROWS.of(passages_df.sparkSession), 8 * width
    )
    for round_index in itertools.count():
        super_kmers_df = materialize(
            _cuts(passages_df, width, min(minimiser_words << round_index, width))
        )
        minimiser_stats_df = super_kmers_df.groupBy("minimiser").agg(
            F.sum("length").alias("words"),
            (F.min("doc_id") < F.max("doc_id")).alias("is_shared"),
        )
        shared_df = materialize(minimiser_stats_df.where("is_shared"))
        skewed_df = shared_df.where(f"words > {max_bucket_words}").selectExpr(
            "minimiser", f"ceil(words / {max_bucket_words}) AS heats"
        )
        if skewed_df.count() == 0:
            yield _find_shared_minimiser_duplicates(
                passages_df, super_kmers_df, shared_df, width
            )
            return

        super_kmers_df = attach(super_kmers_df, skewed_df, ["minimiser"], "left")
        yield _find_shared_minimiser_duplicates(
            passages_df, super_kmers_df.where("heats IS NULL"), shared_df, width
        )

        salt = pmod(xxhash64(lit(round_index), *_PASSAGE_KEY_COLUMNS, "first"), "heats")
        salted_df = _group_cuts_by_passage(
            super_kmers_df.where("heats IS NOT NULL"), xxhash64("minimiser", salt)
        )
        spans_df = materialize(
            _find_duplicates_by_bucket(
                attach(passages_df, salted_df, ["key"]), width, is_heat=True
            )
        )
        yield spans_df.where("text IS NULL")
        passages_df = (
            spans_df.where("text IS NOT NULL")
            .select(_build_passage_key(*_PASSAGE_KEY_COLUMNS), "text")
            .distinct()
        )


def _cuts(passages_df: DataFrame, width: int, minimiser_words: int) -> DataFrame:
    """Return the ``minimiser``, ``first`` word offset and ``length`` in words of each passage's super-k-mers."""

    def find_super_kmers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in (
            batch[row_slice]
            for batch in batches
            for row_slice in split_batch(batch["text"])
        ):
            runs = Windows(chunk["text"], width).super_kmers(minimiser_words)
            key_cols = {
                name: chunk[name].take(runs.row) for name in _PASSAGE_KEY_COLUMNS
            }
            super_kmer_cols = {
                "minimiser": runs.value,
                "first": runs.first,
                "length": runs.count + width - 1,
            }
            yield pa.record_batch(key_cols | super_kmer_cols)

    texts_df = passages_df.select("key.*", sanitize_text("text").alias("text")).where(
        "doc_id IS NOT NULL"
    )
    return texts_df.mapInArrow(
        find_super_kmers,
        f"{_PASSAGE_KEY_DDL}, minimiser BIGINT, first BIGINT, length BIGINT",
    )


def _find_shared_minimiser_duplicates(
    passages_df: DataFrame, super_kmers_df: DataFrame, shared_df: DataFrame, width: int
) -> DataFrame:
    """Return duplicate spans among super-k-mers whose minimiser is in ``shared_df``, using one bucket per minimiser."""
    grouped_df = _group_cuts_by_passage(
        super_kmers_df.join(shared_df, "minimiser", "semi"), col("minimiser")
    )
    return _find_duplicates_by_bucket(
        passages_df.join(grouped_df.hint("shuffle_hash"), "key"), width, is_heat=False
    )


def _group_cuts_by_passage(super_kmers_df: DataFrame, bucket: Column) -> DataFrame:
    super_kmer = struct(bucket.alias("bucket"), "first", "length")
    return super_kmers_df.groupBy(_build_passage_key(*_PASSAGE_KEY_COLUMNS)).agg(
        collect_set(super_kmer).alias("cuts")
    )


def _find_duplicates_by_bucket(
    passages_df: DataFrame, width: int, is_heat: bool
) -> DataFrame:
    """Extract each passage's super-k-mers (``cuts``), repartition by bucket and sort the windows to find duplicates."""

    def with_text(tokens: Column, super_kmer: Column) -> Column:
        words = F.slice(
            tokens,
            super_kmer["first"].cast("int") + 1,
            super_kmer["length"].cast("int"),
        )
        return super_kmer.withField("text", array_join(words, " "))

    super_kmers = bind_once(
        split_words(sanitize_text("text")),
        lambda tokens: transform(
            "cuts", lambda super_kmer: with_text(tokens, super_kmer)
        ),
    )
    return (
        passages_df.select("key", inline(super_kmers))
        .selectExpr(
            "bucket", "key.doc_id", "key.digest", "key.start + first AS start", "text"
        )
        .repartition("bucket")
        .sortWithinPartitions("bucket")
        .mapInArrow(
            functools.partial(_find_duplicates_in_batches, width, is_heat),
            f"{_PASSAGE_KEY_DDL}, end BIGINT, text STRING",
        )
    )


def _find_duplicates_in_batches(
    width: int, is_heat: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the spans of duplicate windows, with a null ``text``.

    For salted buckets (``is_heat``), also yield the remaining spans with their ``text`` for the next round.
    """
    for batch in _align_batches_to_buckets(batches):
        windows = Windows(batch["text"], width)
        runs = windows.repeats(batch["doc_id"].to_numpy())
        row_indices, word_offsets, counts, duplicate_mask = (
            column[runs.value | is_heat] for column in runs
        )
        starts = batch["start"].to_numpy()[row_indices] + word_offsets
        texts = [
            None if is_duplicate else windows.text(*run)
            for is_duplicate, *run in zip(
                duplicate_mask, row_indices, word_offsets, counts
            )
        ]
        span_cols = {
            "start": starts,
            "end": starts + counts + width - 1,
            "text": pa.array(texts, pa.string()),
        }
        yield pa.record_batch(
            {name: batch[name].take(row_indices) for name in ("doc_id", "digest")}
            | span_cols
        )


def _align_batches_to_buckets(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Rebatch input sorted by ``bucket`` so that no bucket is split across batches."""
    pending = []
    for batch in batches:
        combined = pa.concat_batches([*pending, batch])
        buckets = combined["bucket"].to_numpy()
        last_bucket_start = np.searchsorted(buckets, buckets[-1])
        if last_bucket_start:
            yield combined[:last_bucket_start]
        pending = [combined[last_bucket_start:]]
    yield from pending


def _build_dedup_result(text_col: str, spans_col: str) -> Column:
    @arrow_udf(from_arrow_type(_DEDUP_RESULT_TYPE))
    def remove_spans_udf(texts: pa.Array, span_lists: pa.Array) -> pa.Array:
        rows = zip(texts.cast(pa.binary()), span_lists, strict=True)
        return pa.array(
            (_remove_spans(text.as_py(), spans.as_py() or []) for text, spans in rows),
            _DEDUP_RESULT_TYPE,
        )

    return remove_spans_udf(sanitize_text(text_col), sort_array(spans_col))


def _remove_spans(
    text: bytes, spans: list[dict]
) -> tuple[int, int, list[dict], bytes | None]:
    if not spans:
        return len(text.split()), 0, [], None
    merged_spans = spans[:1]
    for span in spans[1:]:
        if span["start"] <= merged_spans[-1]["end"]:
            merged_spans[-1]["end"] = max(merged_spans[-1]["end"], span["end"])
        else:
            merged_spans.append(span)

    words = _WORD_WITH_SPACE_PATTERN.findall(text)
    bounds = [
        0,
        *(bound for span in merged_spans for bound in span.values()),
        len(words),
    ]
    retained_words = [
        word for start, end in itertools.batched(bounds, 2) for word in words[start:end]
    ]
    return (
        len(words),
        len(words) - len(retained_words),
        merged_spans,
        b"".join([text[: len(text) - len(text.lstrip())], *retained_words]),
    )
