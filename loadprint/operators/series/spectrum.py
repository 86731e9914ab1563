"""Spectral entropy, from the exact discrete Fourier transform of a whole series.

A split series never meets in one task. Bluestein's identity turns its transform, of any length, into
a convolution with a chirp, and that convolution runs as a two-dimensional FFT: the padded series is
laid out as a matrix, tasks transform strips of columns or of rows, and a shuffle transposes the
matrix in between.
"""

from collections.abc import Callable, Iterator
from itertools import batched
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, posexplode

from loadprint.functions.arrays import collect_in_order
from loadprint.functions.columns import to_aliased_columns
from loadprint.functions.regression import clamp_to_unit_interval
from loadprint.functions.vectors import batch_udf
from loadprint.operators.series.blocks import SplitSeries
from loadprint.operators.series.statistics import Block, Family, Statistic, block_column
from loadprint.session import ARROW_BATCH_BYTES

_POWER_SUMS_SCHEMA = "power double, weighted_logs double"


def spectral_entropy(period: int) -> Family:
    """The entropy of the power spectrum, from 0 for a pure rhythm to 1 for white noise."""
    spectrum = Statistic(
        "spectrum",
        block_column(_spectrum, _POWER_SUMS_SCHEMA),
        across_blocks=_split_spectrum,
    )
    entropy = "ln(spectrum.power) - try_divide(spectrum.weighted_logs, spectrum.power)"
    return Family(
        [spectrum],
        {"entropy": clamp_to_unit_interval(f"try_divide({entropy}, ln(n div 2 + 1))")},
    )


def _power_sums(coefficients: np.ndarray, frequencies: np.ndarray, n: int) -> dict:
    """The sums of power and of power * ln(power). Mirrored frequencies count twice."""
    power = np.abs(coefficients) ** 2 * np.where(
        (frequencies == 0) | (2 * frequencies == n), 1, 2
    )
    power = power[power > 0]
    return {"power": power.sum(), "weighted_logs": power @ np.log(power)}


def _spectrum(block: Block) -> dict:
    return _power_sums(
        np.fft.rfft(block.standardised), np.arange(block.n // 2 + 1), block.n
    )


class _Matrix(NamedTuple):
    """The layout of a series of length ``n``, row after row and padded with zeros."""

    n: int
    rows: int
    columns: int
    strips: int

    @classmethod
    def of(cls, n: int, strip_size: int) -> "_Matrix":
        bits = (n + n // 2).bit_length()
        strip_bits = min(max(bits - strip_size.bit_length(), 0), bits // 2)
        return cls(n, 1 << bits // 2, 1 << bits - bits // 2, 1 << strip_bits)

    def strip_columns(self, strip: int) -> np.ndarray:
        width = self.columns // self.strips
        return np.arange(strip * width, (strip + 1) * width)

    def positions(self, strip: int) -> np.ndarray:
        return np.arange(self.rows)[:, None] * self.columns + self.strip_columns(strip)

    def twiddles(self, strip: int) -> np.ndarray:
        turns = np.outer(np.arange(self.rows), self.strip_columns(strip)) / (
            self.rows * self.columns
        )
        return np.exp(-2j * np.pi * turns)


def _split_spectrum(split: SplitSeries) -> DataFrame:
    dealt = posexplode(
        block_column(_deal_to_columns, "array<binary>", strip_size=split.block_size)
    )
    tiles = split.blocks.select(
        "unique_id", "n", col("block").alias("source"), dealt.alias("strip", "tile")
    )
    for kernel in (_transform_columns, _convolve_rows):
        tiles = _map_strips(_group_tiles_by_strip(tiles), kernel, split.block_size)
    return (
        _group_tiles_by_strip(tiles)
        .select(
            "unique_id",
            _strip_column(_sum_columns, _POWER_SUMS_SCHEMA, split.block_size).alias(
                "sums"
            ),
        )
        .groupBy("unique_id")
        .agg(
            *to_aliased_columns(
                spectrum="named_struct('power', sum(sums.power), 'weighted_logs', sum(sums.weighted_logs))"
            )
        )
    )


def _group_tiles_by_strip(tiles: DataFrame) -> DataFrame:
    """Send each ``tile`` to its ``strip``, where they line up by their ``source``."""
    return (
        tiles.repartition("unique_id", "strip")
        .groupBy("unique_id", "n", "strip")
        .agg(*to_aliased_columns(tiles=collect_in_order("tile", "source")))
    )


def _map_strips(strips: DataFrame, kernel: Callable, strip_size: int) -> DataFrame:
    """The equally large tiles that ``kernel`` makes of each strip, the k-th addressed to strip k.

    Tiles can be twelve times the size of their strip. They therefore leave in small batches before the
    next strip is begun, however many strips have arrived together.
    """

    def tiles_of(
        unique_id: pa.Scalar, n: pa.Scalar, source: pa.Scalar, parts: pa.Scalar
    ) -> Iterator[pa.RecordBatch]:
        tiles = kernel(
            _Matrix.of(n.as_py(), strip_size), source.as_py(), b"".join(parts.as_py())
        )
        for targets in batched(
            range(len(tiles)), max(ARROW_BATCH_BYTES // len(tiles[0]), 1)
        ):
            keys = [pa.repeat(key, len(targets)) for key in (unique_id, n, source)]
            addressed = [
                pa.array(targets, pa.int32()),
                pa.array([tiles[target] for target in targets], pa.binary()),
            ]
            yield pa.record_batch(keys + addressed, names=schema.names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in zip(*batch.columns):
                yield from tiles_of(*row)

    run.__name__ = kernel.__name__.lstrip("_")
    schema = strips.selectExpr(
        "unique_id", "n", "strip AS source", "strip", "tiles[0] AS tile"
    ).schema
    return strips.mapInArrow(run, schema)


def _strip_column(kernel: Callable, result_type: str, strip_size: int) -> Column:
    def run(lengths: pa.Array, strips: pa.Array, tiles: pa.Array) -> list:
        rows = zip(lengths.to_pylist(), strips.to_pylist(), tiles)
        return [
            kernel(_Matrix.of(n, strip_size), strip, b"".join(parts.as_py()))
            for n, strip, parts in rows
        ]

    run.__name__ = kernel.__name__
    return batch_udf(run, result_type)("n", "strip", "tiles")


def _deal_to_columns(block: Block, strip_size: int) -> list[bytes]:
    matrix = _Matrix.of(block.n, strip_size)
    strips = block.own_positions % matrix.columns // (matrix.columns // matrix.strips)
    grouped = block.standardised[block.own][np.argsort(strips, kind="stable")]
    return [
        tile.tobytes()
        for tile in np.split(
            grouped, np.bincount(strips, minlength=matrix.strips).cumsum()[:-1]
        )
    ]


def chirp(lags: np.ndarray, n: int) -> np.ndarray:
    """exp(i * pi * lag^2 / n). Whole turns come off in wrapping integers, so large lags stay exact."""
    turns = (lags * (lags / (2 * n))).astype(np.int64)
    return np.exp(1j * np.pi / n * (lags * lags - turns * (2 * n)))


def _transform_columns(matrix: _Matrix, strip: int, data: bytes) -> list[bytes]:
    positions = matrix.positions(strip)
    values = np.frombuffer(data)
    series = np.pad(values, (0, positions.size - len(values))).reshape(positions.shape)
    wrapped = np.where(
        positions <= matrix.n // 2, positions, positions - matrix.rows * matrix.columns
    )
    operands = np.stack(
        [series * chirp(positions, matrix.n).conj(), chirp(wrapped, matrix.n)]
    )
    transformed = np.fft.fft(operands, axis=1) * matrix.twiddles(strip)
    return [tile.T.tobytes() for tile in np.split(transformed, matrix.strips, axis=1)]


def _convolve_rows(matrix: _Matrix, strip: int, data: bytes) -> list[bytes]:
    series, kernel = np.fft.fft(
        np.frombuffer(data, complex).reshape(matrix.columns, -1, 2).T
    )
    return [
        tile.tobytes()
        for tile in np.split(np.fft.ifft(series * kernel), matrix.strips, axis=1)
    ]


def _sum_columns(matrix: _Matrix, strip: int, data: bytes) -> dict:
    untwisted = (
        np.frombuffer(data, complex).reshape(matrix.rows, -1)
        * matrix.twiddles(strip).conj()
    )
    frequencies = matrix.positions(strip)
    wanted = frequencies <= matrix.n // 2
    return _power_sums(
        np.fft.ifft(untwisted, axis=0)[wanted], frequencies[wanted], matrix.n
    )
