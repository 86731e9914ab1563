"""Unit-root statistics: KPSS (Kwiatkowski et al., 1992) and Phillips-Perron (1988)."""

import math

import numpy as np
from pyspark.sql import DataFrame

from loadprint.functions.arrays import total
from loadprint.operators.series.blocks import SplitSeries, owned_slice_sql
from loadprint.operators.series.lags import lagged_products
from loadprint.operators.series.statistics import (
    PRECEDING_BLOCKS_WINDOW,
    Block,
    Family,
    Statistic,
    kernel_statistic,
)

_MIN_PP_LENGTH = 4


def deviation_before() -> Statistic:
    """Build the statistic that sums deviations from the series mean over all preceding blocks."""
    return Statistic("deviation_before", "0D", across_blocks=_sum_preceding_deviations)


def kpss(period: int) -> Family:
    """Build the KPSS test statistic for level stationarity."""
    sums = kernel_statistic(
        _kpss, "walked double, squares double, lagged double", (deviation_before(),)
    )
    statistic = "try_divide(kpss.walked, n * (kpss.squares + 2 * kpss.lagged))"
    return Family([sums], {"unitroot_kpss": statistic}, truncation_lag)


def phillips_perron(period: int) -> Family:
    """Build the Phillips-Perron Z-alpha test statistic for a unit root.

    First differences, rather than levels, are regressed on the lagged level. The slope then measures
    the distance from a unit root directly, avoiding catastrophic cancellation when that distance is small.
    """
    sums = kernel_statistic(
        _steps,
        "levels double, squares double, steps double, products double, changes bigint",
    )
    fit = kernel_statistic(
        _step_fit,
        "slope double, spread double, lagged double",
        (sums,),
        ("slope", "spread"),
    )
    statistic = "(n - 1) * (step_fit.slope - step_fit.lagged / step_fit.spread)"
    return Family([fit], {"unitroot_pp": statistic}, lambda n: truncation_lag(n) + 2)


def truncation_lag(n: int) -> int:
    """Return the number of lags used to estimate the long-run variance of ``n`` values."""
    return int(4 * math.sqrt(math.sqrt(n / 100)))


def _bartlett_weighted_sum(values: np.ndarray, block: Block) -> float:
    lags = truncation_lag(block.n)
    return lagged_products(values, block.own, lags)[1:] @ (
        1 - np.arange(1, lags + 1) / (lags + 1)
    )


def _kpss(block: Block, before: float) -> dict:
    deviations = block.ys - block.mean
    owned_deviations = deviations[block.own]
    partial_sums = before + owned_deviations.cumsum()
    return {
        "walked": partial_sums @ partial_sums,
        "squares": owned_deviations @ owned_deviations,
        "lagged": _bartlett_weighted_sum(deviations, block),
    }


def _steps(block: Block) -> dict:
    values = block.ys[max(block.own_start - 1, 0) : block.own_end]
    levels = values[:-1] - block.mean
    diffs = np.diff(values)
    return {
        "levels": levels.sum(),
        "squares": levels @ levels,
        "steps": diffs.sum(),
        "products": levels @ diffs,
        "changes": np.count_nonzero(
            np.diff(block.ys[max(block.own_start - 2, 0) : block.own_end - 1])
        ),
    }


def _step_fit(block: Block, sums: dict) -> dict | None:
    mean_level = sums["levels"] / (block.n - 1)
    mean_diff = sums["steps"] / (block.n - 1)
    centred_sum_squares = sums["squares"] - mean_level * sums["levels"]
    if block.n < _MIN_PP_LENGTH or not sums["changes"] or centred_sum_squares <= 0:
        return None
    slope = (sums["products"] - mean_level * sums["steps"]) / centred_sum_squares
    residuals = (
        np.diff(block.ys)
        - mean_diff
        - slope * (block.ys[:-1] - block.mean - mean_level)
    )
    return {
        "slope": slope,
        "spread": centred_sum_squares,
        "lagged": _bartlett_weighted_sum(np.concatenate([[0], residuals]), block),
    }


def _sum_preceding_deviations(split: SplitSeries) -> DataFrame:
    return split.blocks.selectExpr(
        "unique_id", "block", f"{total(owned_slice_sql('ys'), 'y', 'y - mean')} AS own"
    ).selectExpr(
        "unique_id",
        "block",
        f"coalesce(sum(own) OVER ({PRECEDING_BLOCKS_WINDOW}), 0D) AS deviation_before",
    )
