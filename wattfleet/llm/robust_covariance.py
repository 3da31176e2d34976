"""Minimum covariance determinant (MCD) estimation for many groups at once (Rousseeuw and Van Driessen, 1999).

The estimate is the mean and covariance of the most concentrated subset of a group, which makes it robust to outliers.
A *concentration step* (C-step) refits on the points nearest to the current estimate, reducing the determinant.

A group's points are never sorted or collected. Each step pre-aggregates moments into narrow distance buckets (*shells*)
before the shuffle and keeps the innermost ones. The bucket on the support boundary is weighted by the fraction needed
to reach the support. The estimates stay in Spark as a DataFrame with one row per group.
"""

import itertools
import math
from collections.abc import Callable, Sequence
from statistics import NormalDist

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    expr,
    floor,
    least,
    lit,
    log1p,
    row_number,
    struct,
    zip_with,
)

from wattfleet.functions.sql import array, exprs, literal
from wattfleet.llm.joins import salted_left_join
from wattfleet.scaling.limits import MAX_BROADCAST_ROWS
from wattfleet.scaling.skew import attach, find_skewed_groups
from wattfleet.workspace import materialize

# Number of distance buckets per unit of ln(1 + squared distance).
_NUM_SHELLS = 24

# Iteration stops when no log-determinant improves on its minimum so far by more than this. The variance floors bound
# the log-determinant from below, which guarantees termination.
_TOLERANCE = 0.01

# The final estimate is refitted on the points within this distance quantile of the raw estimate, to improve accuracy.
_REFIT_QUANTILE = 0.975


class RobustCovariance:
    """MCD estimator for ``points`` with a non-null ``group`` and a non-null vector ``x`` of finite numbers.

    ``std_floors`` gives a small standard deviation per dimension, whose square is added to that dimension's variance.
    This keeps the covariance invertible when a dimension is mostly constant, and defined for groups of any size.
    """

    def __init__(self, std_floors: Sequence[float], support: float = 0.75):
        if not std_floors or min(std_floors) <= 0 or not 0.5 <= support < 1:
            raise ValueError("Give positive floors, and a support from 0.5 to below 1")
        self._floors, self._support = std_floors, support
        self._axes = range(len(std_floors))
        self._pairs = [(i, j) for i in self._axes for j in self._axes if i <= j]

    def distances(
        self, points: DataFrame, levels: Sequence[str], even_points: float
    ) -> DataFrame:
        """Add a ``distance`` column with each point's squared Mahalanobis distance from its group's estimate.

        ``levels`` lists the grouping columns from coarsest to finest; the last identifies the point's own group. Group
        names must not be shared between levels. Every group is fitted, and the estimate from its n points is shrunk
        towards its parent group's with weights in the ratio n^2 to ``even_points``^2. Large groups therefore rely on
        their own estimate and small groups on their parent's, with a smooth transition in between.

        ``points`` is scanned once per iteration, so it should be materialized.
        """
        fitted_df = self.fit(
            points.select("x", explode(F.array(*levels)).alias("group"))
        )
        hierarchy_df = materialize(points.select(*levels).distinct())
        estimates_df = fitted_df
        for parent, child in itertools.pairwise(levels):
            priors_df = estimates_df.select(
                col("group").alias(parent),
                struct("center", "covariance").alias("prior"),
            )
            groups_df = attach(
                hierarchy_df.select(parent, col(child).alias("group")).distinct(),
                priors_df,
                [parent],
            )
            estimates_df = materialize(
                self._blended(fitted_df.join(groups_df, "group"), even_points)
            )
        keyed_df = points.withColumn("group", col(levels[-1]))
        return self._measured(
            self._joiner(keyed_df, estimates_df)(estimates_df)
        ).select(*points.columns, "distance")

    def fit(self, points: DataFrame) -> DataFrame:
        """Return ``center``, ``covariance``, its inverse ``precision`` (both row-major) and ``log_det`` per ``group``.

        These are computed from the ``n`` points that are inliers under ``raw_fit``.
        """
        raw_df = self.raw_fit(points)
        inliers_df = self._measured(self._joiner(points, raw_df)(raw_df)).filter(
            col("distance") <= self.cutoff(_REFIT_QUANTILE)
        )
        moments_df = inliers_df.groupBy("group").agg(*self._moment_sums())
        return materialize(
            self._estimate(moments_df, ["group"], self._consistency(_REFIT_QUANTILE))
        )

    def raw_fit(self, points: DataFrame) -> DataFrame:
        """Like ``fit``, but use the most concentrated ``support`` fraction of each group, as found by the C-steps."""
        estimates_df = materialize(self._starts(points))
        join_points = self._joiner(points, estimates_df)
        for step in itertools.count():
            # The initial estimates have no correlations. Fit those on half the points first to exclude nearby outliers.
            refitted_df = self._concentrate(
                self._measured(join_points(estimates_df)),
                self._support if step else 0.5,
            )
            min_log_det = least("lowest", "log_det") if step else col("lowest")
            estimates_df = materialize(
                refitted_df.withColumns(
                    {"gain": expr("lowest - log_det"), "lowest": min_log_det}
                )
            )
            if step > 1 and estimates_df.filter(col("gain") > _TOLERANCE).isEmpty():
                break
        is_best = (
            row_number().over(Window.partitionBy("group").orderBy("log_det", "start"))
            == 1
        )
        return (
            estimates_df.withColumn("is_best", is_best)
            .filter("is_best")
            .drop("is_best", "start", "gain", "lowest")
        )

    def cutoff(self, quantile: float) -> float:
        """Return the squared distance at ``quantile`` for normal data (Wilson-Hilferty chi-squared approximation)."""
        variance = 2 / (9 * len(self._axes))
        return (
            len(self._axes)
            * (1 - variance + NormalDist().inv_cdf(quantile) * math.sqrt(variance)) ** 3
        )

    def _starts(self, points: DataFrame) -> DataFrame:
        """Return two initial estimates per group: median with scaled IQR, and mean with standard deviation."""
        agg_templates = {
            "quartiles": "percentile_approx(x[{}], array(0.25, 0.5, 0.75), 200)",
            "means": "avg(x[{}])",
            "deviations": "stddev_pop(x[{}])",
        }
        summary_df = points.groupBy("group").agg(
            *exprs(
                *(
                    f"{array(map(template.format, self._axes))} AS {name}"
                    for name, template in agg_templates.items()
                )
            )
        )
        initial_df = summary_df.selectExpr(
            "group",
            """stack(2, 0, transform(quartiles, q -> q[1]), transform(quartiles, q -> (q[2] - q[0]) / 1.349),
                        1, means, deviations) AS (start, center, scale)""",
        )
        diagonal = array(
            (
                f"1 / (pow(scale[{i}], 2) + {literal(self._floors[i] ** 2)})"
                if i == j
                else "0D"
            )
            for i in self._axes
            for j in self._axes
        )
        return initial_df.selectExpr(
            "group",
            "start",
            "center",
            f"{diagonal} AS precision",
            "double('inf') AS lowest",
        )

    def _concentrate(self, distances_df: DataFrame, support: float) -> DataFrame:
        keys = ["group", "start"]
        bucket = floor(_NUM_SHELLS * log1p("distance")).alias("shell")
        buckets_df = distances_df.groupBy(*keys, bucket).agg(
            F.max("lowest").alias("lowest"), *self._moment_sums()
        )

        window = Window.partitionBy(*keys)
        n_remaining = (
            support * F.sum("n").over(window)
            - F.sum("n").over(window.orderBy("shell"))
            + col("n")
        )
        support_df = buckets_df.withColumn(
            "part", least(n_remaining / col("n"), lit(1.0))
        ).filter("part > 0")
        moments_df = support_df.groupBy(*keys).agg(
            F.max("lowest").alias("lowest"),
            *exprs(*(f"sum(part * {name}) AS {name}" for name in self._moments())),
        )
        return self._estimate(moments_df, [*keys, "lowest"], self._consistency(support))

    def _blended(self, estimates_df: DataFrame, even_points: float) -> DataFrame:
        weight = col("n") ** 2 / (col("n") ** 2 + even_points**2)
        blended_cols = {
            name: zip_with(
                name,
                f"prior.{name}",
                lambda estimate, prior: prior + weight * (estimate - prior),
            )
            for name in ("center", "covariance")
        }
        return self._inverted(
            estimates_df.withColumns(blended_cols).select("group", "n", *blended_cols)
        )

    def _moments(self) -> dict[str, str]:
        first_moments = {f"s{i}": f"x[{i}]" for i in self._axes}
        return {
            "n": "1D",
            **first_moments,
            **{f"s{i}_{j}": f"x[{i}] * x[{j}]" for i, j in self._pairs},
        }

    def _moment_sums(self) -> list[Column]:
        return exprs(
            *(f"sum({term}) AS {name}" for name, term in self._moments().items())
        )

    def _estimate(
        self, moments_df: DataFrame, keys: list[str], consistency_factor: float
    ) -> DataFrame:
        center = array(f"s{i} / n" for i in self._axes)
        covariance = array(
            f"{literal(consistency_factor)} * (s{min(i, j)}_{max(i, j)} - s{i} * s{j} / n) / n"
            + (f" + {literal(self._floors[i] ** 2)}" if i == j else "")
            for i in self._axes
            for j in self._axes
        )
        return self._inverted(
            moments_df.selectExpr(
                *keys, "n", f"{center} AS center", f"{covariance} AS covariance"
            )
        )

    def _inverted(self, estimates_df: DataFrame) -> DataFrame:
        """Add ``precision`` and ``log_det`` using the sweep operator.

        Sweeping every pivot yields the negated inverse, and the product of the pivots is the determinant.
        """
        n_dims = len(self._axes)
        pivot = f"m.cells[k * {n_dims + 1}]"
        row = f"int(at DIV {n_dims})"
        column = f"at % {n_dims}"
        sweep_expr = f"""aggregate(sequence(0, {n_dims - 1}), struct(covariance AS cells, 0D AS log_det), (m, k) -> struct(
            transform(m.cells, (cell, at) -> CASE
                WHEN {row} = k AND {column} = k THEN -1 / {pivot}
                WHEN {row} = k OR {column} = k THEN cell / {pivot}
                ELSE cell - m.cells[{row} * {n_dims} + k] * m.cells[k * {n_dims} + {column}] / {pivot} END) AS cells,
            m.log_det + ln({pivot}) AS log_det))"""
        precision = "transform(swept.cells, cell -> -cell) AS precision"
        return estimates_df.withColumn("swept", expr(sweep_expr)).selectExpr(
            *estimates_df.columns, precision, "swept.log_det"
        )

    def _consistency(self, fraction: float) -> float:
        """Return the consistency factor: a normal distribution's covariance over that of its innermost ``fraction``."""
        half_dof = len(self._axes) / 2
        half_cutoff = self.cutoff(fraction) / 2
        return fraction / (
            fraction
            - half_cutoff**half_dof * math.exp(-half_cutoff) / math.gamma(half_dof + 1)
        )

    def _joiner(
        self, points: DataFrame, estimates_df: DataFrame
    ) -> Callable[[DataFrame], DataFrame]:
        """Return a function that joins ``points`` to a DataFrame the size of ``estimates_df``.

        It uses a broadcast join if the estimates are small enough, and otherwise salts the skewed groups.
        """
        if estimates_df.count() * len(self._pairs) <= MAX_BROADCAST_ROWS.of(
            estimates_df.sparkSession
        ):
            return lambda df: points.join(broadcast(df), "group")
        skewed_groups = find_skewed_groups(points, ["group"])
        return lambda df: salted_left_join(points, df, "group", skewed_groups)

    def _measured(self, joined_df: DataFrame) -> DataFrame:
        deltas = [f"(x[{i}] - center[{i}])" for i in self._axes]
        terms = (
            f"{1 + (i != j)} * precision[{i * len(deltas) + j}] * {deltas[i]} * {deltas[j]}"
            for i, j in self._pairs
        )
        return joined_df.withColumn(
            "distance", expr(f"greatest(0D, {' + '.join(terms)})")
        )
