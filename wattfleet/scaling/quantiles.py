"""Exact quantiles for groups of any size.

A quantile needs the value at a given rank, but one task cannot sort a very large group, so the values are counted in
histogram bins (the ``cell`` column) instead. The cumulative count identifies the bin that contains the rank, and only
that bin is subdivided, until the rank falls on a bin's minimum or maximum. Every pass is an ordinary aggregation.

Fixed-width bins need two passes over the rows. Given lower and upper bounds for each quantile from a sketch (Floyd
and Rivest, 1975), one pass is enough: it retains the few values within the bounds and only counts the rest.
"""

import math
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from itertools import batched

from pyspark.sql import Column, DataFrame

from wattfleet.functions.sql import exprs, comma_join, literal
from wattfleet.scaling.limits import MAX_GROUP_ROWS
from wattfleet.scaling.skew import (
    has_skewed_groups,
    attach,
    apply_by_group_size,
    find_skewed_groups,
)
from wattfleet.workspace import materialize

# Log-scale bins, each 0.1% wide. The offset keeps bin IDs monotonically increasing over the full range of doubles.
_CELL = "coalesce(CAST(signum(value) * (1000000 + floor(1024 * ln(abs(value)))) AS INT), 0) AS cell"
_EXTENT = ("min(value) AS low", "max(value) AS high")
_PARTS_OF_A_LARGE_CELL = 4096

# A KLL sketch of this size has a standard error of 0.13% in rank. The margin is over five standard errors per side.
_SKETCH_SIZE = 800
BRACKET_MARGIN = 0.0075

# Sentinel for values outside the bounds. Spark's fastest aggregation path does not support null keys.
_OUTSIDE = "double('inf')"


def sorted_quantile_expr(sorted_array: str, fraction: float) -> str:
    """Build SQL for a linearly interpolated quantile of a sorted array. The result is null for an empty array."""
    return _interpolation_expr(
        f"get({sorted_array}, CAST({{rank}} AS INT))", f"size({sorted_array})", fraction
    )


def build_histogram(
    values_df: DataFrame, keys: Sequence[str], *aggregates: str, times: str = "1"
) -> DataFrame:
    """Bin each group's finite ``value`` column, returning ``low``, ``high``, ``n`` and ``aggregates`` per bin.

    ``times`` is SQL for the frequency of each row's value.
    """
    return values_df.groupBy(*exprs(*keys, _CELL)).agg(
        *exprs(*_EXTENT, f"sum({times}) AS n", *aggregates)
    )


def compute_exact_quantiles(
    values_df: DataFrame,
    histogram_df: DataFrame,
    keys: Sequence[str],
    fractions: Mapping[str, float],
    times: str = "1",
) -> DataFrame:
    """Return one row per group with the named quantiles of ``values_df``, given its ``build_histogram`` result."""
    selector = _QuantileSelector(histogram_df, keys, fractions)
    return selector.finish(
        selector.hidden(
            values_df.selectExpr(*keys, "value", _CELL, f"{times} AS _times")
        )
    )


def approx_quantile_bounds_expr(value: str, fractions: Iterable[float]) -> str:
    """Build a SQL aggregate for approximate lower and upper bounds on each quantile of a finite ``value``.

    The result is null if the group has no values.
    """
    sketch_expr = f"kll_sketch_agg_double({value}, {_SKETCH_SIZE})"
    ranks = (
        min(max(fraction + sign * BRACKET_MARGIN, 0.0), 1.0)
        for fraction in fractions
        for sign in (-1, 1)
    )
    bounds_expr = f"kll_sketch_get_quantile_double({sketch_expr}, {literal(ranks)})"
    return f"IF(kll_sketch_get_n_double({sketch_expr}) > 0, {bounds_expr}, NULL)"


def compute_quantiles_from_bounds(
    dfs: Sequence[DataFrame],
    keys: Sequence[str],
    fractions: Mapping[str, float],
    bounds: Sequence[str],
    **sums: str,
) -> DataFrame:
    """Compute exact quantiles over ``dfs``, whose rows have their group's ``approx_quantile_bounds_expr`` in ``bounds``.

    The same pass yields each group's count ``n``, its ``low`` and ``high``, and the named ``sums``. The bounds affect
    only performance: if a quantile falls outside them, the values are scanned a second time.
    """
    intervals = list(batched(bounds, 2))
    bin_expr = (
        " + ".join(
            f"int(value >= {low}) + int(value > {high})" for low, high in intervals
        )
        + " AS cell"
    )
    in_bounds = " OR ".join(
        f"value >= {low} AND value <= {high}" for low, high in intervals
    )
    group_columns = exprs(
        *keys, bin_expr, f"IF({in_bounds}, value, {_OUTSIDE}) AS _kept"
    )
    partial_aggs = exprs(
        *_EXTENT,
        "count(*) AS n",
        *(f"sum({term}) AS {name}" for name, term in sums.items()),
    )
    counts_df = reduce(
        DataFrame.union, (df.groupBy(*group_columns).agg(*partial_aggs) for df in dfs)
    )
    counts_df = materialize(counts_df.withColumnRenamed("_kept", "value"))
    merge_aggs = exprs(
        "min(low) AS low",
        "max(high) AS high",
        *(f"sum({name}) AS {name}" for name in ("n", *sums)),
    )

    # Each distinct value within the bounds starts as its own bin, unless there are too many for one task.
    is_skewed = has_skewed_groups(counts_df, keys)
    selector = _QuantileSelector(
        counts_df.groupBy(*keys, "cell").agg(*merge_aggs) if is_skewed else counts_df,
        keys,
        fractions,
    )
    candidates_df = counts_df.selectExpr(*keys, "cell", "value", "n AS _times")
    out_of_bounds_df = selector.hiding.join(
        candidates_df.filter(f"value = {_OUTSIDE}"), [*keys, "cell"], "semi"
    )
    if selector.is_open and not out_of_bounds_df.isEmpty():
        candidates_df = selector.hidden(
            reduce(DataFrame.union, dfs).selectExpr(
                *keys, "value", bin_expr, "1 AS _times"
            )
        )
    return (
        counts_df.groupBy(*keys)
        .agg(*merge_aggs)
        .join(selector.finish(candidates_df).hint("merge"), list(keys))
    )


def aggregate_with_medians(
    df: DataFrame,
    keys: Sequence[str],
    aggregates: Sequence[Column],
    medians: Mapping[str, str],
    max_group_size: float = math.inf,
) -> DataFrame:
    """Compute ``aggregates`` and exact ``medians`` per group. Median input values must be finite or null.

    Groups that fit in one task are sorted there; skewed groups use ``compute_exact_quantiles``. Skew detection is
    skipped if ``max_group_size``, a known upper bound on rows per group, is within ``MAX_GROUP_ROWS``.
    """
    if not medians:
        return df.groupBy(*keys).agg(*aggregates)
    skewed_groups = (
        find_skewed_groups(df, keys)
        if max_group_size > MAX_GROUP_ROWS.of(df.sparkSession)
        else None
    )
    if skewed_groups is None:
        return _aggregate_with_sorted_medians(df, keys, aggregates, medians)

    flagged_df = attach(df, skewed_groups, keys, "left")
    non_skewed_medians = {
        name: f"IF(count IS NULL, {column}, NULL)" for name, column in medians.items()
    }
    result_df = _aggregate_with_sorted_medians(
        flagged_df, keys, aggregates, non_skewed_medians
    )
    for name, column in medians.items():
        skewed_df = flagged_df.filter(f"count IS NOT NULL AND {column} IS NOT NULL")
        result_df = _fill_median_from_counts(
            result_df,
            skewed_df.selectExpr(*keys, f"CAST({column} AS DOUBLE) AS value"),
            keys,
            name,
        )
    return result_df


def compute_weighted_medians(counts_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute each group's exact ``median`` from rows with a finite ``value`` and its frequency in ``times``."""

    def compute_with_percentile(df: DataFrame) -> DataFrame:
        return df.groupBy(*keys).agg(*exprs("percentile(value, 0.5, times) AS median"))

    def compute_with_histogram(df: DataFrame) -> DataFrame:
        return compute_exact_quantiles(
            df, build_histogram(df, keys, times="times"), keys, {"median": 0.5}, "times"
        )

    return apply_by_group_size(
        counts_df, keys, compute_with_percentile, compute_with_histogram
    )


class _QuantileSelector:
    """Iteratively refines each group's histogram to find the values at the ranks needed for the quantiles.

    ``hiding`` holds the unresolved bins, in which a target rank is neither the first nor the last. ``is_open`` is true
    while any remain.
    """

    def __init__(
        self,
        histogram_df: DataFrame,
        keys: Sequence[str],
        fractions: Mapping[str, float],
    ):
        self._keys, self._fractions = keys, fractions
        ranks = [
            f"{round_fn}({_place('total', fraction)})"
            for fraction in fractions.values()
            for round_fn in ("floor", "ceil")
        ]
        self._holds_rank = " OR ".join(
            f"{rank} - below BETWEEN 0 AND n - 1" for rank in ranks
        )
        self._hides_rank = f"low < high AND ({' OR '.join(f'{rank} - below BETWEEN 1 AND n - 2' for rank in ranks)})"
        total_expr = f"sum(n) OVER (PARTITION BY {comma_join(keys)}) AS total"
        self._keep(
            self._with_ranks(histogram_df.selectExpr("*", total_expr, "0L AS _start"))
        )

    def hidden(self, values_df: DataFrame) -> DataFrame:
        """Return the distinct values in unresolved bins, from rows with ``cell``, ``value`` and frequency ``_times``."""
        grouped = self._in_hiding_cells(values_df).groupBy(*self._keys, "cell", "value")
        return materialize(grouped.agg(*exprs("sum(_times) AS _times")))

    def finish(self, candidates_df: DataFrame) -> DataFrame:
        """Compute the quantiles. ``candidates_df`` must include every value in the unresolved bins."""
        sub_bin_expr = f"""IF(n <= {MAX_GROUP_ROWS.of(candidates_df.sparkSession)},
            value, floor((value - low) / (high - low) * {_PARTS_OF_A_LARGE_CELL})) AS _part"""
        while self.is_open:
            sub_bins_df = (
                self._in_hiding_cells(candidates_df)
                .groupBy(
                    *exprs(
                        *self._keys, "cell", "total", "below AS _start", sub_bin_expr
                    )
                )
                .agg(*exprs(*_EXTENT, "sum(_times) AS n"))
            )
            self._keep(
                self._cells.filter(f"NOT ({self._hides_rank})").union(
                    self._with_ranks(sub_bins_df)
                )
            )

        value_template = (
            "max(CASE WHEN {rank} = below THEN low WHEN {rank} > below THEN high END)"
        )
        quantile_exprs = (
            f"{_interpolation_expr(value_template, 'total', fraction)} AS {name}"
            for name, fraction in self._fractions.items()
        )
        return (
            self._cells.groupBy(*self._keys, "total")
            .agg(*exprs(*quantile_exprs))
            .drop("total")
        )

    def _keep(self, bins_df: DataFrame) -> None:
        self._cells = materialize(bins_df)
        self.hiding = self._cells.filter(self._hides_rank)
        self.is_open = self.hiding.count() > 0

    def _with_ranks(self, bins_df: DataFrame) -> DataFrame:
        """Return the bins that contain a target rank, with the number of preceding values in ``below``."""
        cumulative_count = f"sum(n) OVER (PARTITION BY {comma_join(self._keys)}, _start ORDER BY low ROWS UNBOUNDED PRECEDING)"
        ranked_df = bins_df.selectExpr(
            *self._keys,
            "cell",
            "total",
            "low",
            "high",
            "n",
            f"_start + {cumulative_count} - n AS below",
        )
        return ranked_df.filter(self._holds_rank)

    def _in_hiding_cells(self, df: DataFrame) -> DataFrame:
        return attach(df, self.hiding, [*self._keys, "cell"]).filter(
            "value >= low AND value <= high"
        )


def _fill_median_from_counts(
    table: DataFrame, values_df: DataFrame, keys: Sequence[str], name: str
) -> DataFrame:
    """Fill nulls in column ``name`` with the exact median of each group present in ``values_df``."""
    medians_df = compute_exact_quantiles(
        values_df, build_histogram(values_df, keys), keys, {"_median": 0.5}
    )
    return (
        attach(table, medians_df, keys, "left")
        .withColumn(name, *exprs(f"coalesce({name}, _median)"))
        .drop("_median")
    )


def _aggregate_with_sorted_medians(
    df: DataFrame,
    keys: Sequence[str],
    aggregates: Sequence[Column],
    medians: Mapping[str, str],
) -> DataFrame:
    sorted_array_exprs = (
        f"sort_array(collect_list(CAST({value} AS DOUBLE))) AS _{name}"
        for name, value in medians.items()
    )
    return (
        df.groupBy(*keys)
        .agg(*aggregates, *exprs(*sorted_array_exprs))
        .selectExpr(
            "*",
            *(f"{sorted_quantile_expr(f'_{name}', 0.5)} AS {name}" for name in medians),
        )
        .drop(*(f"_{name}" for name in medians))
    )


def _place(count: str, fraction: float) -> str:
    return f"({fraction}D * ({count} - 1))"


def _interpolation_expr(value_template: str, count: str, fraction: float) -> str:
    position = _place(count, fraction)
    lower = value_template.format(rank=f"floor({position})")
    upper = value_template.format(rank=f"ceil({position})")
    return f"({lower} + ({upper} - {lower}) * ({position} - floor({position})))"
