"""Ranked search by pipelined term partitioning (Moffat, Webber, Zobel and Baeza-Yates, 2007), with integer BM25.

Each term is assigned to one of a few *stages*. Query items pass through the stages in batches called *bundles*, which
hold a score accumulator for every item-document pair matched so far. Each stage cogroups the bundles with the posting
lists of its terms and adds their scores; the last stage selects the top results. Rare terms are processed first, so
accumulators are sparse when shuffled and become dense only in the last stage. None is pruned, so the ranking is exact.

Each bundle is replicated once per document block, which bounds group size however frequent a term or text is.
"""

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    desc,
    explode,
    lit,
    octet_length,
    row_number,
    struct,
)

from wattfleet.llm.postings import COUNT, PLACE, build_index, extract_terms
from wattfleet.llm.prefix_sums import with_prefix_sums
from wattfleet.scaling.skew import attach
from wattfleet.workspace import materialize

NUM_STAGES = 4

# The last stage handles terms found in over 1/_RARITY_STEP of the documents. Each earlier stage handles terms that
# are rarer by the same factor.
_RARITY_STEP = 8

_GROUP_KEY = ("block", "bundle")
_GROUPS_PER_TASK = 16

# An accumulator is stored as a cell (its flat item-document index within the group) and a score.
_CELL, _SCORE = np.dtype("<u4"), np.dtype("<i8")


@dataclass(frozen=True)
class Bm25:
    """BM25 parameters, with k1 in tenths and b in percent. Integer scores make ranks independent of summation order.

    For N documents with L terms in total, a term with document frequency df has weight
    ``floor(1000 ln((2N + 2) / (2df + 1)))``. A document of n terms has length norm ``m = 100 - b + b n N div L``. Each
    occurrence of a query term with frequency tf in the document adds ``weight * (10^9 tf div (1000 tf + k1 m))``.
    """

    k1: int = 12
    b: int = 25

    def __post_init__(self):
        if self.k1 < 0 or not 0 <= self.b <= 100:
            raise ValueError(f"Out of range: {self}")


def search(
    docs: DataFrame,
    items: DataFrame,
    top: int = 20,
    scoring: Bm25 = Bm25(),
    block_docs: int = 4096,
    bundle_items: int = 256,
) -> DataFrame:
    """Find the ``top`` documents (``doc_id``, ``text``) for each query in ``items`` (``item_id``, ``text``).

    Returns ``item_id``, ``rank`` (1-based), ``doc_id`` and ``score`` for positive scores. Ties are ordered by
    ascending id, nulls first. Block and bundle sizes do not affect the result.

    Null, empty or termless texts match nothing, and such documents are excluded from N. Texts are never truncated.
    Every row of ``docs`` counts as a document, including duplicates. Items are deduplicated, and different texts with
    the same ``item_id`` (including null) form one query. Empty input returns no rows, and other columns are ignored.
    """
    if top < 1 or not 1 <= bundle_items <= np.iinfo(PLACE).max:
        raise ValueError(
            f"Ask for at least one document, in bundles of 1 to {np.iinfo(PLACE).max} items"
        )
    queries = items.select(struct("item_id").alias("item"), "text").distinct()
    item_ids = materialize(queries.select("item").distinct())
    n_items = item_ids.count()
    item_numbers = materialize(
        with_prefix_sums(item_ids, n_items, ["item"], number=lit(1))
    )
    item_terms = queries.join(item_numbers, "item").select(
        "number", explode(extract_terms("text")).alias("term")
    )
    item_terms = materialize(
        item_terms.groupBy("number", "term").agg(count("*").alias("repeats"))
    )

    blocks, postings = build_index(
        docs, item_terms.select("term").distinct(), block_docs
    )
    n_blocks, n_docs, n_terms = blocks.selectExpr(
        "count(*)",
        "coalesce(sum(size(filter(lengths, length -> length > 0))), 0)",
        "greatest(sum(aggregate(lengths, 0L, (total, length) -> total + length)), 1)",
    ).first()
    query_postings = attach(
        postings,
        _build_query_terms(item_terms, postings, n_docs, bundle_items),
        ["term"],
    ).drop("term")

    n_bundles = max(math.ceil(n_items / bundle_items), 1)
    relative_length = (
        f"{scoring.b} * CAST(length AS DECIMAL(15)) * {n_docs}L DIV {n_terms}L"
    )
    bundles = blocks.selectExpr(
        "block",
        f"explode(sequence(0L, {n_bundles - 1})) AS bundle",
        "doc_ids",
        f"transform(lengths, length -> {scoring.k1} * (100 - {scoring.b} + {relative_length})) AS norms",
        "X'' AS cells",
        "X'' AS scores",
    )
    candidates = _run_scoring_stages(
        bundles, query_postings, n_blocks * n_bundles, bundle_items, top
    )

    # Spark applies the rank limit within each task before the shuffle.
    rank = row_number().over(
        Window.partitionBy("number").orderBy(desc("score"), "doc_id")
    )
    top_matches = candidates.withColumn("rank", rank).filter(col("rank") <= top)
    return top_matches.join(item_numbers, "number").select(
        "item.item_id", "rank", "doc_id", "score"
    )


def _build_query_terms(
    item_terms: DataFrame, postings: DataFrame, n_docs: int, bundle_items: int
) -> DataFrame:
    """Return the ``stage`` and the items' ``slots`` and ``weights`` for each ``term`` and ``bundle`` that uses it."""
    doc_freqs = postings.groupBy("term").agg(
        (F.sum(octet_length("places")) / PLACE.itemsize).alias("holders")
    )
    weighted_terms = attach(
        item_terms,
        doc_freqs.join(item_terms.select("term").distinct(), "term"),
        ["term"],
    ).selectExpr(
        "term",
        f"number DIV {bundle_items} AS bundle",
        f"greatest({NUM_STAGES - 1} - floor(log({_RARITY_STEP}, {n_docs} / holders)), 0) AS stage",
        f"number % {bundle_items} AS slot",
        f"repeats * floor(1000 * ln({2 * n_docs + 2}D / (2 * holders + 1))) AS weight",
    )
    slot_weights = collect_list(struct("slot", "weight")).alias("asking")
    bundle_terms = (
        weighted_terms.filter("weight > 0")
        .groupBy("term", "bundle", "stage")
        .agg(slot_weights)
    )
    return bundle_terms.selectExpr(
        "term", "bundle", "stage", "asking.slot AS slots", "asking.weight AS weights"
    )


def _run_scoring_stages(
    bundles: DataFrame,
    query_postings: DataFrame,
    n_groups: int,
    bundle_items: int,
    top: int,
) -> DataFrame:
    """Return each block's top ``doc_id`` and ``score`` rows for each item ``number``."""
    shuffle_partitions = int(
        bundles.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    n_partitions = max(
        min(shuffle_partitions, n_groups), math.ceil(n_groups / _GROUPS_PER_TASK), 1
    )

    def cogroup_stage(stage: int, input_bundles: DataFrame):
        stage_postings = query_postings.filter(col("stage") == stage)
        left, right = (
            df.repartition(n_partitions, *_GROUP_KEY).groupBy(*_GROUP_KEY)
            for df in (input_bundles, stage_postings)
        )
        return left.cogroup(right)

    for stage in range(NUM_STAGES - 1):
        bundles = cogroup_stage(stage, bundles).applyInArrow(
            partial(_update_partial_scores, bundle_items), bundles.schema.toNullable()
        )
    select_top_k = partial(_select_top_k, bundle_items, top)
    return cogroup_stage(NUM_STAGES - 1, bundles).applyInArrow(
        select_top_k, "number BIGINT, doc_id BIGINT, score BIGINT"
    )


def _update_partial_scores(
    bundle_items: int, bundle: pa.Table, lists: pa.Table
) -> pa.Table:
    scores = _accumulate_scores(bundle_items, bundle, lists).ravel()
    cells = np.flatnonzero(scores)
    return (
        bundle.drop_columns(["cells", "scores"])
        .append_column("cells", [[cells.astype(_CELL).tobytes()]])
        .append_column("scores", [[scores[cells].tobytes()]])
    )


def _select_top_k(
    bundle_items: int, top: int, bundle: pa.Table, lists: pa.Table
) -> pa.Table:
    scores = _accumulate_scores(bundle_items, bundle, lists)
    # Documents within a block are sorted by id, so a stable sort breaks ties by id.
    top_indices = np.argsort(-scores, axis=1, kind="stable")[:, :top]
    slots, ranks = np.nonzero(np.take_along_axis(scores, top_indices, axis=1))
    doc_indices = top_indices[slots, ranks]
    return pa.table(
        {
            "number": bundle["bundle"][0].as_py() * bundle_items + slots,
            "doc_id": bundle["doc_ids"][0].values.take(doc_indices),
            "score": scores[slots, doc_indices],
        }
    )


def _accumulate_scores(
    bundle_items: int, bundle: pa.Table, lists: pa.Table
) -> np.ndarray:
    """Return a bundle's item-by-document score matrix after adding one stage's posting ``lists`` for its block."""
    norms = bundle["norms"][0].values.to_numpy()
    scores = np.zeros(bundle_items * len(norms), _SCORE)
    scores[_decode_int_array(bundle["cells"][0], _CELL)] = _decode_int_array(
        bundle["scores"][0], _SCORE
    )
    for doc_indices, term_freqs, slots, weights in zip(
        *lists.select(["places", "counts", "slots", "weights"]), strict=True
    ):
        doc_indices = _decode_int_array(doc_indices, PLACE)
        term_freqs = _decode_int_array(term_freqs, COUNT)
        impacts = 1_000_000_000 * term_freqs // (1000 * term_freqs + norms[doc_indices])
        scores[slots.values.to_numpy()[:, None] * len(norms) + doc_indices] += np.outer(
            weights.values, impacts
        )
    return scores.reshape(bundle_items, -1)


def _decode_int_array(packed: pa.BinaryScalar, dtype: np.dtype) -> np.ndarray:
    return np.frombuffer(packed.as_buffer(), dtype).astype(np.int64)
