"""Seasonal-trend decomposition using LOESS (STL; Cleveland et al., 1990) and derived features.

Without robustness iterations, STL is a chain of filters with finite support. A block whose margin covers
that support therefore yields exactly the same components as decomposing the whole series.
"""

import math

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame

from loadprint.functions.arrays import let
from loadprint.functions.columns import derive
from loadprint.functions.regression import (
    autocorrelations,
    centred_lagged_products,
    centred_sum_of_squares,
    sum_of_squares,
    clamp_to_unit_interval,
)
from loadprint.operators.series.autocorrelation import ACF_LAGS
from loadprint.operators.series.blocks import BLOCK_SIZE, owned_slice_sql, pack_series
from loadprint.operators.series.lags import lagged_products, lagged_sums
from loadprint.operators.series.statistics import (
    Block,
    Family,
    block_column,
    kernel_statistic,
)

SEASONAL_SPAN = 11
PASSES = 2

_COMPONENT_SUMS_SCHEMA = """
    remainder array<double>, deseasoned array<double>, detrended array<double>, season array<double>,
    products array<double>, sums array<double>, linearity double, curvature double"""
_loess_weights_cache: dict[tuple, np.ndarray] = {}


def validate_period(period: int) -> None:
    """Raise ``ValueError`` unless the seasonal period is an integer of at least 2."""
    if not isinstance(period, int) or period < 2:
        raise ValueError(
            f"The seasonal period must be a whole number from 2, not {period!r}"
        )


def seasonal_decomposition(
    readings: DataFrame, period: int, block_size: int = BLOCK_SIZE
) -> DataFrame:
    """Decompose every value into additive ``trend``, ``seasonal`` and ``remainder`` components.

    All three are null if the series is constant or no longer than two periods.
    """
    validate_period(period)
    blocks = pack_series(
        readings, block_size, lambda n: _required_margin(period), keep_seq=True
    ).union()
    components = block_column(
        _owned_components, "trend array<double>, seasonal array<double>", period=period
    )
    exploded = derive(blocks, parts=components).selectExpr(
        "*", f"posexplode({owned_slice_sql('ys')}) AS (i, y)"
    )
    values = exploded.selectExpr(
        "seqs[own_start + i] AS seq",
        "unique_id",
        "y",
        "parts.trend[i] AS trend",
        "parts.seasonal[i] AS seasonal",
    )
    return derive(values, remainder="y - trend - seasonal")


def decomposition(period: int) -> Family:
    """Build STL features of the standardised series: trend and seasonal strength and shape, and remainder statistics."""

    def sum_of_squares_sql(name: str) -> str:
        return centred_sum_of_squares(f"stl.{name}[0]", f"stl.{name}[1]", "n")

    def strength_sql(name: str) -> str:
        return clamp_to_unit_interval(
            f"1 - try_divide({sum_of_squares_sql('remainder')}, {sum_of_squares_sql(name)})"
        )

    def extremum_position_sql(extremum_func: str) -> str:
        means_sql = f"transform(stl.season, (total, i) -> total / ((n - i - 1) div {period} + 1))"
        return let(
            "means", means_sql, f"int(array_position(means, {extremum_func}(means)))"
        )

    # Leaving a value out lowers the variance in proportion to its squared deviation, so the variance
    # of the leave-one-out variances follows from the remainder's fourth central moment.
    fourth_power_sum_sql = let(
        "r",
        "stl.remainder",
        "r[3] - 4 * r[2] * r[0] / n + 6 * r[1] * pow(r[0] / n, 2) - 3 * n * pow(r[0] / n, 4)",
    )
    spike_sql = f"pow(n / (n - 1) / (n - 2), 2) * {centred_sum_of_squares(sum_of_squares_sql('remainder'), fourth_power_sum_sql, 'n')} / (n - 1)"
    acf_sql = autocorrelations(
        centred_lagged_products("stl.products", "stl.sums", "n"), "n"
    )
    features = {
        "nperiods": "1",
        "seasonal_period": str(period),
        "trend": strength_sql("deseasoned"),
        "seasonal_strength": strength_sql("detrended"),
        "spike": f"if(stl IS NULL, NULL, {spike_sql})",
        "linearity": "stl.linearity",
        "curvature": "stl.curvature",
        "e_acf1": f"{acf_sql}[1]",
        "e_acf10": sum_of_squares(acf_sql, ACF_LAGS),
        "peak": extremum_position_sql("array_max"),
        "trough": extremum_position_sql("array_min"),
    }
    return Family(
        [kernel_statistic(_stl, _COMPONENT_SUMS_SCHEMA, period=period)],
        features,
        lambda n: _required_margin(period),
    )


def trend_span(period: int) -> int:
    """Return the smallest odd LOESS span that prevents seasonality from leaking into the trend."""
    return math.ceil(1.5 * period / (1 - 1.5 / SEASONAL_SPAN)) | 1


def _required_margin(period: int) -> int:
    """Return the margin needed by all STL passes, using full spans because windows are one-sided at a boundary."""
    return PASSES * ((SEASONAL_SPAN + 2) * period + trend_span(period) + 2)


def _get_loess_weights(
    num_points: int, span: int, linear: bool, extend: int
) -> np.ndarray:
    """Return cached tricube regression weights, with one row per point plus ``extend`` rows on each side."""
    key = (num_points, span, linear, extend)
    if key not in _loess_weights_cache:
        offsets = (
            np.arange(num_points) - np.arange(-extend, num_points + extend)[:, None]
        )
        bandwidth = (
            np.abs(offsets).max(axis=1, keepdims=True) + (span - num_points) // 2
        )
        weights = (1 - (np.abs(offsets) / bandwidth) ** 3) ** 3
        weights /= weights.sum(axis=1, keepdims=True)
        if linear:
            mean_offset = (weights * offsets).sum(axis=1, keepdims=True)
            variance = (weights * (offsets - mean_offset) ** 2).sum(
                axis=1, keepdims=True
            )
            weights *= 1 - mean_offset * (offsets - mean_offset) / np.where(
                variance > 0, variance, 1
            )
        _loess_weights_cache[key] = weights
    return _loess_weights_cache[key]


def _loess(
    values: np.ndarray, span: int, linear: bool = True, extend: int = 0
) -> np.ndarray:
    """Apply LOESS smoothing along the first axis. For interior points, this reduces to a convolution."""
    weights = _get_loess_weights(min(len(values), span), span, linear, extend)
    if len(values) <= span:
        return weights @ values
    middle = span // 2 + extend
    if values.ndim == 1:
        interior = np.correlate(values, weights[middle], "valid")
    else:
        interior = sliding_window_view(values, span, axis=0) @ weights[middle]
    return np.concatenate(
        [
            weights[:middle] @ values[:span],
            interior,
            weights[middle + 1 :] @ values[-span:],
        ]
    )


def _smooth_cycle_subseries(values: np.ndarray, period: int) -> np.ndarray:
    """Smooth each cycle-subseries independently and extrapolate it by one cycle at both ends."""
    num_cycles, tail_length = divmod(len(values), period)
    subseries = np.concatenate([values, np.zeros(period - tail_length)]).reshape(
        num_cycles + 1, period
    )
    smoothed = np.zeros((num_cycles + 3, period))
    smoothed[:, :tail_length] = _loess(
        subseries[:, :tail_length], SEASONAL_SPAN, linear=False, extend=1
    )
    smoothed[:-1, tail_length:] = _loess(
        subseries[:-1, tail_length:], SEASONAL_SPAN, linear=False, extend=1
    )
    return smoothed.ravel()[: len(values) + 2 * period]


def _decompose(values: np.ndarray, period: int) -> tuple[np.ndarray, np.ndarray]:
    low_pass = np.convolve(
        np.convolve(np.ones(period), np.ones(period)), np.ones(3)
    ) / (3 * period**2)
    trend = 0
    for _ in range(PASSES):
        cycles = _smooth_cycle_subseries(values - trend, period)
        seasonal = cycles[period:-period] - _loess(
            np.correlate(cycles, low_pass, "valid"), period | 1
        )
        trend = _loess(values - seasonal, trend_span(period))
    return trend, seasonal


def _owned_components(block: Block, period: int) -> dict | None:
    if block.n <= 2 * period:
        return None
    trend, seasonal = _decompose(block.standardised, period)
    return {
        "trend": block.mean + block.std * trend[block.own],
        "seasonal": block.std * seasonal[block.own],
    }


def _stl(block: Block, period: int) -> dict | None:
    if block.n <= 2 * period:
        return None
    values = block.standardised
    owned = block.own
    n = float(block.n)
    trend, seasonal = _decompose(values, period)
    remainder = values - trend - seasonal

    def compute_power_sums(component: np.ndarray, max_power: int) -> np.ndarray:
        return np.cumprod([component[owned]] * max_power, axis=0).sum(axis=1)

    time = block.own_positions - (n - 1) / 2
    return {
        "remainder": compute_power_sums(remainder, 4),
        "deseasoned": compute_power_sums(values - seasonal, 2),
        "detrended": compute_power_sums(values - trend, 2),
        "season": np.bincount(block.own_positions % period, seasonal[owned], period),
        "products": lagged_products(remainder, owned, ACF_LAGS),
        "sums": lagged_sums(remainder, owned, ACF_LAGS),
        "linearity": trend[owned] @ time / math.sqrt(n * (n * n - 1) / 12),
        "curvature": trend[owned]
        @ (time * time - (n * n - 1) / 12)
        / math.sqrt(n * (n * n - 1) * (n * n - 4) / 180),
    }
