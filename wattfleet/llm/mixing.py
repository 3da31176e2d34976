"""Mix sources to target weights with exact token budgets, using only DataFrame operations.

Each source's documents are ordered by a hashed sampling key and read for a number of full epochs, followed by a
partial epoch that stops when the source's token budget is reached. Only keys and sizes are sorted. Documents are
selected by comparing their key with their source's cutoff key, which avoids shuffling the texts.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    least,
    lit,
    monotonically_increasing_id,
    regexp_extract_all,
    shiftright,
    sqrt,
    struct,
    try_divide,
    when,
    xxhash64,
)

from wattfleet.llm.columns import WORD_PATTERN, pack_row, unpack_row, word_count
from wattfleet.llm.prefix_sums import exclusive_prefix_sum, with_prefix_sums
from wattfleet.scaling.skew import attach
from wattfleet.workspace import materialize

Weights = Mapping[str | None, float] | Sequence[float]


def plan_mix(
    df: DataFrame,
    weights: Weights,
    share: float = 1.0,
    max_epochs: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Compute how many tokens to sample from each row, given its ``doc_id``, ``source`` and token count ``size``.

    ``weights`` maps sources to weights, defaulting to 0. A sequence is assigned round-robin to the sources in code
    point order, nulls last. The total budget, ``share`` times the total token count, is split by weight. No source is
    read more than ``max_epochs`` times; any shortfall is redistributed by weight among sources with spare capacity.

    Adds ``source_size``, ``target`` (the source's allocation), ``budget`` (the target rounded to whole tokens) and
    ``taken`` (including repeats). A source's ``taken`` sums exactly to its budget, with at most one row truncated.

    A null source is treated as a separate source. A null size counts as 0, so nothing is taken from that row.
    Duplicate rows each count. The result depends on ``seed`` but not on partitioning. Empty input returns no rows.
    """
    keyed_df = _with_sampling_key(df, coalesce(col("size").cast("long"), lit(0)), seed)
    plan_df = _with_tokens_taken(keyed_df, _cuts(keyed_df, weights, share, max_epochs))
    return unpack_row(plan_df, "source_size", "target", "budget", "taken")


def mix_documents(
    docs: DataFrame,
    weights: Weights,
    share: float = 1.0,
    max_epochs: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Apply ``plan_mix`` with words as tokens, returning one row per document for each epoch that samples it.

    The copy that exhausts a budget has its ``text`` truncated after the last sampled word. Documents with no words,
    including null texts, add nothing to a budget and are dropped. Word counts cover the full text, however long.
    """
    keyed_df = _with_sampling_key(docs, word_count("text"), seed)
    cutoffs = _cuts(keyed_df, weights, share, max_epochs)
    epochs = explode(
        expr("IF(taken > 0, sequence(0, int((taken - 1) DIV size)), array())")
    )
    copies = _with_tokens_taken(keyed_df, cutoffs).select(
        "row", "size", "taken", epochs.alias("epoch")
    )

    remaining = col("taken") - col("epoch") * col("size")
    words_with_whitespace = regexp_extract_all(
        "row.text", lit(rf"\G[\x20\x09-\x0D]*+{WORD_PATTERN}"), 0
    )
    truncated_text = array_join(
        F.slice(words_with_whitespace, 1, remaining.cast("int")), ""
    )
    text = when(remaining < col("size"), truncated_text).otherwise(col("row.text"))
    return unpack_row(copies.withColumn("row", col("row").withField("text", text)))


def _with_sampling_key(df: DataFrame, size: Column, seed: int) -> DataFrame:
    # Wrap the source in an array to make it a null-safe join key.
    packed_df = pack_row(df, source=array("source"), size=size, doc_id=col("doc_id"))
    key = struct(xxhash64(lit(seed), "doc_id", "size").alias("draw"), "doc_id", "size")
    return packed_df.withColumn("key", key).drop("doc_id")


def _cuts(
    keyed_df: DataFrame, weights: Weights, share: float, max_epochs: int
) -> DataFrame:
    """Return each source's ``_compute_budgets`` row and the cutoff (``cut``) of its partial epoch, if any.

    A cutoff holds the last sampled ``key``, the tokens ``left`` for that key, and the number of ``rows`` sharing it.
    """
    weight_values = list(weights.values() if isinstance(weights, Mapping) else weights)
    if not weight_values or min(weight_values) < 0 or share < 0 or max_epochs < 1:
        raise ValueError(
            "Give weights and a share that are not negative, and at least one epoch"
        )

    # Pre-aggregate rows with equal keys so that duplicates cannot skew a range.
    key_totals = keyed_df.groupBy("source", "key").agg(
        F.sum("size").alias("size"), count("*").alias("rows")
    )
    ranged_keys = _with_key_ranges(materialize(key_totals))

    # Two-level prefix sum: over each source's range totals, then over the keys within each range.
    range_totals = materialize(
        ranged_keys.groupBy("source", "key_range").agg(F.sum("size").alias("size"))
    )
    budgets = _compute_budgets(
        range_totals.groupBy("source").agg(F.sum("size").alias("source_size")),
        weights,
        share,
        max_epochs,
    )
    range_offsets = range_totals.select(
        "source",
        "key_range",
        exclusive_prefix_sum("size", ["source"], ["key_range"]).alias("range_start"),
    )
    joined_df = attach(
        ranged_keys, range_offsets.join(budgets, "source"), ["source", "key_range"]
    )
    remaining = (
        col("remainder")
        - col("range_start")
        - exclusive_prefix_sum("size", ["source", "key_range"], ["key"])
    )
    cutoff = F.max(when(col("left") > 0, struct("key", "left", "rows")))
    return materialize(
        joined_df.withColumn("left", remaining)
        .groupBy(*budgets.columns)
        .agg(cutoff.alias("cut"))
    )


def _with_key_ranges(keyed_df: DataFrame) -> DataFrame:
    """Split each source's n keys into sqrt(n) ranges, limiting both prefix sum levels to about sqrt(n) rows.

    Range ids increase with the key. Keys are uniformly distributed, so equal-width ranges work without sampling.
    """
    range_counts = keyed_df.groupBy("source").agg(
        ceil(sqrt(count("*"))).alias("ranges")
    )
    key_range = shiftright((shiftright("key.draw", 32) + 2**31) * col("ranges"), 32)
    return attach(keyed_df, range_counts, ["source"]).withColumn(
        "key_range", coalesce(key_range, lit(0))
    )


def _compute_budgets(
    sources: DataFrame, weights: Weights, share: float, max_epochs: int
) -> DataFrame:
    """Compute each source's ``target`` and ``budget``, splitting the budget into full ``epochs`` and a ``remainder``.

    Uses water-filling: sources are allocated a common level of tokens per unit weight and saturate in order of
    capacity per unit weight. Assuming that all sources before a given one are saturated yields a lower bound on the
    level. The bound is exact for one source, so the level is the maximum of these bounds.
    """
    n_sources, total_tokens = sources.agg(
        count("*"), coalesce(F.sum("source_size"), lit(0))
    ).first()
    capacities = _with_weight(sources, n_sources, weights).withColumn(
        "room", max_epochs * col("source_size")
    )
    total_weight = capacities.agg(F.sum("weight")).first()[0] or 0.0

    saturation_order = [try_divide("room", "weight").asc_nulls_last(), "source"]
    cumulative_df = with_prefix_sums(
        capacities,
        n_sources,
        saturation_order,
        full_room=col("room"),
        full_weight=col("weight"),
    )
    candidate_level = try_divide(
        share * total_tokens - col("full_room"), total_weight - col("full_weight")
    )
    level = (
        cumulative_df.agg(F.max(when(col("weight") > 0, candidate_level))).first()[0]
        or 0.0
    )
    return (
        capacities.withColumn(
            "target", least(col("room").cast("double"), level * col("weight"))
        )
        .select(
            "source",
            "source_size",
            "target",
            F.round("target").cast("long").alias("budget"),
        )
        .withColumn("epochs", expr("budget DIV greatest(source_size, 1)"))
        .withColumn("remainder", expr("budget - epochs * source_size"))
    )


def _with_weight(sources: DataFrame, n_sources: int, weights: Weights) -> DataFrame:
    source_name = col("source")[0]
    if isinstance(weights, Mapping):
        weight_cases = (
            when(source_name.eqNullSafe(source), float(weight))
            for source, weight in weights.items()
        )
        return sources.withColumn("weight", coalesce(*weight_cases, lit(0.0)))
    indexed_sources = with_prefix_sums(
        sources, n_sources, [source_name.asc_nulls_last()], turn=lit(1)
    )
    weight_index = (col("turn") % len(weights)).cast("int")
    return indexed_sources.withColumn(
        "weight", lit([float(weight) for weight in weights])[weight_index]
    )


def _with_tokens_taken(keyed_df: DataFrame, cutoffs: DataFrame) -> DataFrame:
    """Join ``cutoffs`` by source and add the tokens ``taken``. Rows tied at a cutoff share the remaining tokens."""
    joined_df = attach(keyed_df, cutoffs, ["source"])
    is_tied_at_cutoff = expr("(cut.rows > 1 AND key = cut.key) IS TRUE")
    usage_df = joined_df.withColumn("used", lit(0))
    if n_tied := cutoffs.filter("cut.rows > 1").agg(F.sum("cut.rows")).first()[0]:
        usage_df = usage_df.filter(~is_tied_at_cutoff).unionByName(
            _with_tokens_used(joined_df.filter(is_tied_at_cutoff), n_tied)
        )
    taken_expr = """size * epochs + CASE
        WHEN key < cut.key THEN size WHEN key = cut.key THEN least(size, greatest(cut.left - used, 0)) ELSE 0 END"""
    return usage_df.withColumn("taken", expr(taken_expr))


def _with_tokens_used(tied_df: DataFrame, n_tied: int) -> DataFrame:
    """Add the tokens ``used`` by preceding tied rows of the same source. Scales to any number of tied rows.

    Rows are ordered by a content hash. Identical rows may come in any order, as long as that order stays fixed.
    """
    sort_keys = {
        "content": xxhash64(col("row").cast("string")),
        "copy": monotonically_increasing_id(),
    }
    cumulative_df = with_prefix_sums(
        materialize(tied_df.withColumns(sort_keys)),
        n_tied,
        ["source", *sort_keys],
        before=col("size"),
    )
    source_offsets = cumulative_df.groupBy("source").agg(F.min("before").alias("start"))
    return attach(cumulative_df, source_offsets, ["source"]).select(
        *tied_df.columns, expr("before - start AS used")
    )
