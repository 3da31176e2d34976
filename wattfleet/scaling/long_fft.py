"""Distributed FFT for arbitrary-length series that are too long for one task.

Bluestein's algorithm turns a transform of length n into a circular convolution with a chirp, which can be padded to a
power of two. The padded series is reshaped into a matrix, so the four-step method (Bailey, 1990) needs only short
FFTs over the columns and rows:

1. Each task takes a block of columns and computes the column FFTs of the signal and the chirp.
2. Each task takes a block of rows, finishes both FFTs, multiplies them, and starts the inverse FFT.
3. Each task takes a block of columns again and finishes the inverse FFT.

Between steps, the matrix is transposed by shuffling rectangular tiles.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from wattfleet.scaling.limits import MAX_GROUP_ROWS

_GROUP_KEYS = ("meter_id", "n", "part")
_TILE_SCHEMA = "meter_id STRING, n BIGINT, part BIGINT, sender BIGINT, tile BINARY"


class _MatrixLayout(NamedTuple):
    """Row-major layout for a series of length ``n``. Index p is in row ``p // columns`` and column ``p % columns``."""

    n: int
    rows: int
    columns: int
    parts: int

    @classmethod
    def for_length(cls, n: int, partition_size_bits: int) -> _MatrixLayout:
        total_bits = (2 * n - 1).bit_length()
        row_bits = total_bits // 2
        return cls(
            n,
            1 << row_bits,
            1 << (total_bits - row_bits),
            1 << min(max(total_bits - partition_size_bits, 0), row_bits),
        )

    @staticmethod
    def slab_sql(partition_size_bits: int) -> str:
        """Build SQL for the column block that contains index ``place``. Must match the layout from ``for_length``."""
        total_bits = "length(bin(2 * n - 1))"
        row_bits = f"shiftright({total_bits}, 1)"
        partition_count_bits = (
            f"least(greatest({total_bits} - {partition_size_bits}, 0), {row_bits})"
        )
        return f"shiftright(place % shiftleft(1L, {total_bits} - {row_bits}), {total_bits} - {row_bits} - {partition_count_bits})"

    @property
    def size(self) -> int:
        return self.rows * self.columns

    def share(self, length: int, partition_id: int) -> np.ndarray:
        """Return the row or column indices assigned to a partition."""
        return np.arange(length // self.parts) + partition_id * (length // self.parts)

    def places_in_slab(self, column_block: int) -> np.ndarray:
        return np.add.outer(
            np.arange(self.rows) * self.columns, self.share(self.columns, column_block)
        )

    def twiddles_in_band(self, row_block: int) -> np.ndarray:
        return np.exp(
            -2j
            * np.pi
            / self.size
            * np.outer(self.share(self.rows, row_block), np.arange(self.columns))
        )

    def chirp(self, indices: np.ndarray) -> np.ndarray:
        """Return exp(i*pi*p^2/n) for each index p.

        The square is reduced exactly modulo 2n, in high and low halves, to avoid double rounding errors and int64
        overflow.
        """
        period = 2 * self.n
        high, low = np.divmod(indices, 1 << 20)
        return np.exp(
            1j
            * np.pi
            / self.n
            * ((((indices * high % period) << 20) + indices * low) % period)
        )


def compute_squared_magnitudes(samples: DataFrame) -> DataFrame:
    """Compute the squared FFT magnitude ``psd`` for each frequency bin ``k``.

    ``samples`` must have ``meter_id``, the series length ``n``, the sample index ``place`` and ``value``.
    """
    partition_size_bits = MAX_GROUP_ROWS.of(samples.sparkSession).bit_length() + 1

    def run_stage(
        df: DataFrame,
        stage_fn: Callable[[_MatrixLayout, tuple, pa.Table], pa.Table],
        schema: str,
    ) -> DataFrame:
        def process_group(key: tuple, group: pa.Table) -> pa.Table:
            return stage_fn(
                _MatrixLayout.for_length(key[1].as_py(), partition_size_bits),
                key,
                group,
            )

        return df.groupBy(*_GROUP_KEYS).applyInArrow(process_group, schema)

    column_blocks_df = samples.selectExpr(
        "meter_id",
        "n",
        f"{_MatrixLayout.slab_sql(partition_size_bits)} AS part",
        "place",
        "value",
    )
    convolved_df = run_stage(
        run_stage(column_blocks_df, _fft_columns, _TILE_SCHEMA),
        _convolve_rows,
        _TILE_SCHEMA,
    )
    return run_stage(
        convolved_df,
        _inverse_fft_columns,
        "meter_id STRING, n BIGINT, k BIGINT, psd DOUBLE",
    )


def _fft_columns(matrix: _MatrixLayout, key: tuple, samples: pa.Table) -> pa.Table:
    block_indices = matrix.places_in_slab(key[2].as_py())
    indices = samples["place"].to_numpy()
    values = samples["value"].to_numpy()
    signal = np.zeros(block_indices.shape, complex)
    signal[indices // matrix.columns, indices % block_indices.shape[1]] = (
        values * matrix.chirp(indices).conj()
    )
    circular_distance = np.minimum(block_indices, matrix.size - block_indices)
    kernel = np.where(circular_distance < matrix.n, matrix.chirp(circular_distance), 0)
    column_ffts = np.fft.fft(np.stack([signal, kernel]), axis=1)
    return _serialize_tiles(key, np.split(column_ffts, matrix.parts, axis=1))


def _convolve_rows(matrix: _MatrixLayout, key: tuple, tiles: pa.Table) -> pa.Table:
    twiddles = matrix.twiddles_in_band(key[2].as_py())
    signal, kernel = np.fft.fft(
        np.concatenate(_deserialize_tiles(matrix, tiles), axis=2) * twiddles, axis=2
    )
    product = np.fft.ifft(signal * kernel, axis=1) * twiddles.conj()
    return _serialize_tiles(key, np.split(product, matrix.parts, axis=1))


def _inverse_fft_columns(
    matrix: _MatrixLayout, key: tuple, tiles: pa.Table
) -> pa.Table:
    meter_id, n, column_block = key
    k = matrix.places_in_slab(column_block.as_py())
    # Skip Bluestein's final chirp factor: it has magnitude 1, so it does not affect the power spectrum.
    coefficients = np.fft.ifft(
        np.concatenate(_deserialize_tiles(matrix, tiles), axis=1)[0], axis=0
    )[k < matrix.n]
    return pa.table(
        {
            "meter_id": pa.repeat(meter_id, len(coefficients)),
            "n": pa.repeat(n, len(coefficients)),
            "k": k[k < matrix.n],
            "psd": coefficients.real**2 + coefficients.imag**2,
        }
    )


def _serialize_tiles(key: tuple, tiles: Sequence[np.ndarray]) -> pa.Table:
    meter_id, n, source_partition = (pa.repeat(value, len(tiles)) for value in key)
    serialized = [tile.tobytes() for tile in tiles]
    return pa.table(
        {
            "meter_id": meter_id,
            "n": n,
            "part": np.arange(len(tiles)),
            "sender": source_partition,
            "tile": serialized,
        }
    )


def _deserialize_tiles(matrix: _MatrixLayout, tiles: pa.Table) -> list[np.ndarray]:
    shape = (-1, matrix.rows // matrix.parts, matrix.columns // matrix.parts)
    return [
        np.frombuffer(tile, complex).reshape(shape)
        for tile in tiles.sort_by("sender")["tile"].to_pylist()
    ]
