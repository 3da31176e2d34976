"""Fourier analysis to detect periodic loads and ripple. Samples are assumed evenly spaced, regardless of timestamps."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from wattfleet.readings import project
from wattfleet.scaling.census import TableStats
from wattfleet.scaling.long_fft import compute_squared_magnitudes
from wattfleet.scaling.series import PartitionedSeries
from wattfleet.scaling.skew import apply_by_group_size

_SEGMENTS_PER_GROUP = 32


def compute_power_spectrum(
    readings: DataFrame,
    measure: str = "p1",
    spacing_s: float = 5,
    positive_only: bool = False,
) -> DataFrame:
    """Compute the two-sided power spectrum of each meter's series, with no windowing, detrending, padding or scaling.

    A series that fits in one task uses a local FFT. Longer series use a distributed FFT.
    """
    power = apply_by_group_size(
        _select_non_null_samples(readings, measure),
        ["meter_id"],
        _transform_in_tasks,
        _transform_distributed,
    )
    spectrum = power.selectExpr(
        "meter_id",
        "k",
        f"IF(2 * k < n, k, k - n) / ({spacing_s}D * n) AS freq_hz",
        "psd",
        "10 * log10(psd) AS psd_db",
    )
    return spectrum.filter("freq_hz > 0") if positive_only else spectrum


def compute_spectrogram(
    readings: DataFrame,
    measure: str = "v1n",
    segment_size: int = 1024,
    overlap: int = 128,
    samples_per_minute: float = 12,
    table_stats: TableStats = TableStats(),
) -> DataFrame:
    """Compute the one-sided power spectral density of each full, Hann-windowed segment of ``segment_size`` samples."""
    if segment_size < 3 or not 0 <= overlap < segment_size:
        raise ValueError(
            "Segments need at least three values, and must overlap by less than their size"
        )
    hop_size = segment_size - overlap
    group_stride = hop_size * _SEGMENTS_PER_GROUP
    hann_window = np.hanning(segment_size)
    bins = np.arange(segment_size // 2 + 1, dtype=np.int32)
    scale = np.where((bins == 0) | (2 * bins == segment_size), 1, 2) / (
        samples_per_minute * np.sum(hann_window**2)
    )

    def compute_segment_psd(key: tuple, samples: pa.Table) -> pa.Table:
        meter_id, group_id = key
        values = samples.sort_by("place")["value"].to_numpy()
        segment_starts = np.arange(0, len(values) - segment_size + 1, hop_size)
        density = (
            np.abs(
                np.fft.rfft(
                    values[segment_starts[:, None] + np.arange(segment_size)]
                    * hann_window
                )
            )
            ** 2
            * scale
        )
        return pa.table(
            {
                "meter_id": pa.repeat(meter_id, density.size),
                "segment": np.repeat(
                    group_id.as_py() * _SEGMENTS_PER_GROUP + segment_starts // hop_size,
                    len(bins),
                ),
                "k": np.tile(bins, len(segment_starts)),
                "density": density.ravel(),
            }
        )

    # Each group of segments also needs the first ``overlap`` samples of the next group.
    group_ids_expr = f"sequence(greatest(0L, floor((place - {overlap}) / {group_stride})), place DIV {group_stride})"
    return (
        PartitionedSeries.split(
            _select_non_null_samples(readings, measure), census=table_stats
        )
        .numbered("place")
        .selectExpr(
            "meter_id", "place", "value", f"explode({group_ids_expr}) AS _group"
        )
        .groupBy("meter_id", "_group")
        .applyInArrow(
            compute_segment_psd,
            "meter_id STRING, segment BIGINT, k INT, density DOUBLE",
        )
        .selectExpr(
            "meter_id",
            "segment",
            "k",
            f"({hop_size} * segment + {segment_size / 2}D) / {samples_per_minute}D AS centre_min",
            f"{samples_per_minute}D * k / {segment_size} AS freq_per_min",
            "density",
            "10 * log10(density) AS density_db",
        )
    )


def _select_non_null_samples(readings: DataFrame, measure: str) -> DataFrame:
    return (
        project(readings, [measure])
        .withColumnRenamed(measure, "value")
        .filter("value IS NOT NULL")
    )


def _transform_distributed(samples: DataFrame) -> DataFrame:
    return compute_squared_magnitudes(
        PartitionedSeries.split(samples.withColumnRenamed("count", "n")).numbered(
            "place"
        )
    )


def _transform_in_tasks(samples: DataFrame) -> DataFrame:
    def compute_psd(series: pa.Table) -> pa.Table:
        values = series.sort_by([("ts", "ascending"), ("seq", "ascending")])[
            "value"
        ].to_numpy()
        coefficients, n = np.fft.fft(values), len(values)
        psd = coefficients.real**2 + coefficients.imag**2
        return pa.table(
            {
                "meter_id": series["meter_id"],
                "n": np.full(n, n),
                "k": np.arange(n),
                "psd": psd,
            }
        )

    return samples.groupBy("meter_id").applyInArrow(
        compute_psd, "meter_id STRING, n BIGINT, k BIGINT, psd DOUBLE"
    )
