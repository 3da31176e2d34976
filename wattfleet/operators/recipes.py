"""Exploratory analyses (recipes), each applied to any number of measures in a single query plan.

Each recipe returns a ``measure`` column alongside ``meter_id``. Measures stay in wide format through the shuffle and
sort, and are unpivoted only afterwards. Spectral analyses skip missing values, so they process each measure separately.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import batched

from pyspark.sql import DataFrame

from wattfleet.functions.sql import comma_join, literal
from wattfleet.operators import histograms, resample, smoothing, spectra, steps
from wattfleet.operators.buckets import BucketRule
from wattfleet.readings import resolve_measure_columns, apply_per_measure, project
from wattfleet.scaling.census import TableStats

# With more measures per batch, the step columns make rows too wide for Spark's code generation.
_MEASURES_PER_BATCH = 6


@dataclass(frozen=True)
class Settings:
    """Parameters for all recipes, validated on construction so that invalid values fail before any job runs."""

    rule: str = "5min"
    aggregate: str = "mean"
    window: int = 60
    span: float = 20
    lags: Sequence[int] = steps.LAGS
    bins: histograms.Bins = histograms.WATT_BINS
    noise_limit: float = 50
    spacing_s: float = 5
    segment: int = 1024

    def __post_init__(self) -> None:
        BucketRule.parse(self.rule)
        if self.aggregate not in resample.STATISTICS:
            raise ValueError(
                f"Unknown aggregate {self.aggregate!r}; choose from {', '.join(resample.STATISTICS)}"
            )
        values = vars(self) | {"lags": min(self.lags, default=0)}
        for name, lower_bound in {
            "window": 0,
            "span": 1,
            "lags": 0,
            "noise_limit": 0,
            "spacing_s": 0,
            "segment": 2,
        }.items():
            if not lower_bound < values[name] < float("inf"):
                raise ValueError(
                    f"The {name} must be above {lower_bound}, not {getattr(self, name)}"
                )


def _compute_resampled(
    readings: DataFrame, measures: Sequence[str], given: Settings, census: TableStats
) -> DataFrame:
    resampled_df = resample.resample(
        readings, given.rule, dict.fromkeys(measures, [given.aggregate]), census
    )
    return _unpivot_measures(resampled_df, measures, given.aggregate)


def _compute_rolling_mean(
    readings: DataFrame, measures: Sequence[str], given: Settings, census: TableStats
) -> DataFrame:
    return _unpivot_measures(
        smoothing.compute_rolling_mean(readings, measures, given.window, census),
        measures,
        "rolling",
    )


def _compute_ewma(
    readings: DataFrame, measures: Sequence[str], given: Settings, census: TableStats
) -> DataFrame:
    return _unpivot_measures(
        smoothing.compute_ewma(readings, measures, given.span, census), measures, "ewma"
    )


def _compute_value_histogram(
    readings: DataFrame, measures: Sequence[str], given: Settings, census: TableStats
) -> DataFrame:
    return _unpivot_measures(
        histograms.count_values(readings, measures, given.bins, census), measures, "n"
    )


def _compute_step_histogram(
    readings: DataFrame, measures: Sequence[str], given: Settings, census: TableStats
) -> DataFrame:
    return _unpivot_measures(
        histograms.count_pooled_steps(
            readings, measures, given.lags, given.bins, census
        ),
        measures,
        "n",
    )


def _compute_step_noise(
    readings: DataFrame, measures: Sequence[str], given: Settings, census: TableStats
) -> DataFrame:
    return steps.step_noise(readings, measures, given.noise_limit, given.rule, census)


def _compute_spectrum(
    readings: DataFrame, measures: Sequence[str], given: Settings, census: TableStats
) -> DataFrame:
    def transform(series: DataFrame) -> DataFrame:
        return spectra.compute_power_spectrum(series, "value", given.spacing_s)

    return apply_per_measure(readings, {name: name for name in measures}, transform)


def _compute_spectrogram(
    readings: DataFrame, measures: Sequence[str], given: Settings, census: TableStats
) -> DataFrame:
    def transform(series: DataFrame) -> DataFrame:
        # Segments overlap by one eighth of their length.
        overlap = given.segment // 8
        return spectra.compute_spectrogram(
            series, "value", given.segment, overlap, 60 / given.spacing_s, census
        )

    return apply_per_measure(readings, {name: name for name in measures}, transform)


RECIPES: dict[
    str, Callable[[DataFrame, Sequence[str], Settings, TableStats], DataFrame]
] = {
    "resampled": _compute_resampled,
    "rolling_mean": _compute_rolling_mean,
    "ewma": _compute_ewma,
    "value_histogram": _compute_value_histogram,
    "step_histogram": _compute_step_histogram,
    "step_noise": _compute_step_noise,
    "spectrum": _compute_spectrum,
    "spectrogram": _compute_spectrogram,
}


def apply_recipe(
    name: str,
    readings: DataFrame,
    measures: Sequence[str],
    settings: Settings = Settings(),
    census: TableStats = TableStats(),
) -> DataFrame:
    """Apply the named recipe from ``RECIPES`` to the given measures. Missing values keep their position in the series."""
    batches = batched(resolve_measure_columns(readings, measures), _MEASURES_PER_BATCH)
    batch_dfs = (
        RECIPES[name](project(readings, batch), batch, settings, census)
        for batch in batches
    )
    return reduce(DataFrame.union, batch_dfs)


def _unpivot_measures(df: DataFrame, measures: Sequence[str], suffix: str) -> DataFrame:
    """Unpivot the ``<measure>_<suffix>`` columns into rows with ``measure`` and ``value_<suffix>`` columns."""
    value_columns = {measure: f"{measure}_{suffix}" for measure in measures}
    id_columns = [
        column
        for column in df.columns
        if column not in ("meter_id", *value_columns.values())
    ]
    stack_args = comma_join(
        f"{literal(measure)}, {column}" for measure, column in value_columns.items()
    )
    stacked_df = df.selectExpr(
        "*", f"stack({len(value_columns)}, {stack_args}) AS (measure, _figure)"
    )
    return stacked_df.selectExpr(
        "meter_id", "measure", *id_columns, f"_figure AS value_{suffix}"
    )
