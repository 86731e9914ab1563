"""Volatility clustering: Engle's (1982) ARCH regression and residual ARCH effects after a GARCH(1,1) fit."""

import math

import numpy as np

from loadprint.functions.arrays import total
from loadprint.functions.regression import (
    autocorrelations,
    centred_lagged_products,
    r_squared,
    sum_of_squares,
    total_sum_of_squares,
)
from loadprint.operators.series.lags import lagged_gram, lagged_products, lagged_sums
from loadprint.operators.series.statistics import (
    Block,
    Family,
    Statistic,
    kernel_statistic,
)

ARCH_LAGS = 12
MIN_LENGTH = 2 * ARCH_LAGS + 2

# GARCH(1,1) at unit variance is  variance[t] = 1 + share * (EWMA of past squared residuals - 1),  where
# the EWMA decay is the GARCH coefficient and the ARCH coefficient is share * (1 - decay).
GARCH_DECAYS = (0.0, 0.2, 0.4, 0.55, 0.7, 0.8, 0.86, 0.91, 0.95, 0.98)
GARCH_SHARES = (0.0, 0.05, 0.15, 0.3, 0.45, 0.6, 0.72, 0.84, 0.92, 0.97)
# After this many steps, the weights fall below double precision even for the slowest decay.
_GARCH_MEMORY = 2048

_GRAM_SIZE = ARCH_LAGS + 2
# Squared values are constant up to rounding error if their variance is below this fraction of their squared mean.
_ZERO_VARIANCE_TOLERANCE = "1e-26"
# If the AR residual variance is below this fraction of the total, the residuals are only rounding error.
_DETERMINISTIC_TOLERANCE = 1e-8
_RIDGE = 1e-11


def arch_lm(period: int) -> Family:
    """Build the ARCH LM feature: the R-squared from regressing squared deviations on their first twelve lags."""
    start_sql = f"greatest(own_start, {ARCH_LAGS})"
    targets_sql = f"slice(ys, {start_sql} + 1, greatest(own_end - {start_sql}, 0))"
    sum_squares = Statistic(
        "arch_level",
        f"named_struct('total', {total(targets_sql, 'y', '(y - mean) * (y - mean)')})",
    )
    gram = kernel_statistic(_arch, "gram array<double>", (sum_squares,))
    return Family([gram], {"arch_lm": _r_squared_sql("arch.gram")}, lambda n: ARCH_LAGS)


def heterogeneity(period: int) -> Family:
    """Build volatility clustering features of autoregression residuals, before and after a GARCH(1,1) fit.

    The three passes fit the autoregression (least squares, order selected by AIC), score a fixed grid of
    GARCH parameters by Gaussian likelihood, and summarise the squared residuals: the sum of squares of
    their first twelve autocorrelations, and the R-squared from regressing them on twelve lags.
    """
    ar_fit = kernel_statistic(_autoregression, "gram array<double>")
    scores = kernel_statistic(_garch_scores, "deviance array<double>", (ar_fit,))
    stages = ("arch", "garch")
    fields = ", ".join(
        f"{stage}_{suffix} array<double>"
        for stage in stages
        for suffix in ("products", "sums", "gram")
    )
    clustering = kernel_statistic(_clustering, fields, (ar_fit, scores))

    def build_acf_sql(stage: str) -> str:
        count = "autoregression.gram[0]"
        products = centred_lagged_products(
            f"clustering.{stage}_products", f"clustering.{stage}_sums", count
        )
        acf_sum_squares = sum_of_squares(autocorrelations(products, count), ARCH_LAGS)
        return f"if({_has_variance_sql(f'clustering.{stage}_gram')}, {acf_sum_squares}, NULL)"

    features = {f"{stage}_acf": build_acf_sql(stage) for stage in stages}
    features |= {
        f"{stage}_r2": _r_squared_sql(f"clustering.{stage}_gram") for stage in stages
    }
    return Family(
        [ar_fit, clustering],
        features,
        lambda n: max_order(n) + _GARCH_MEMORY + ARCH_LAGS,
    )


def max_order(n: int) -> int:
    """Return the maximum autoregression order to consider for a series of length ``n``."""
    return min(int(10 * math.log10(n)), n // 4)


def _has_variance_sql(gram: str) -> str:
    return f"{total_sum_of_squares(gram, _GRAM_SIZE)} > {_ZERO_VARIANCE_TOLERANCE} * n"


def _r_squared_sql(gram: str) -> str:
    return f"if({_has_variance_sql(gram)}, {r_squared(gram, _GRAM_SIZE)}, NULL)"


def _arch(block: Block, level: dict) -> dict | None:
    if block.n < MIN_LENGTH or not level["total"]:
        return None
    squared_deviations = (block.ys - block.mean) ** 2 / (
        level["total"] / (block.n - ARCH_LAGS)
    )
    return {"gram": lagged_gram(squared_deviations - 1, block.own, ARCH_LAGS)}


def _autoregression(block: Block) -> dict | None:
    lags = max_order(block.n)
    return (
        {"gram": lagged_gram(block.standardised, block.own, lags)}
        if block.n - lags >= MIN_LENGTH
        else None
    )


def _squared_errors(block: Block, ar_fit: dict) -> np.ndarray | None:
    """Return the best AR model's squared residuals scaled to unit mean, using 1 where lags are unavailable."""
    lags = max_order(block.n)
    count = block.n - lags
    factor = np.linalg.cholesky(
        np.reshape(ar_fit["gram"], (lags + 2, -1)) / count + _RIDGE * np.eye(lags + 2)
    )
    # The Cholesky factor's last row gives the variance explained by each added lag, so one factorisation scores all orders.
    variances = np.cumsum(factor[-1, :0:-1] ** 2)[::-1]
    order = int(np.argmin(count * np.log(variances) + 2 * np.arange(lags + 1)))
    if variances[order] < _DETERMINISTIC_TOLERANCE:
        return None
    coefficients = np.linalg.solve(
        factor[: order + 1, : order + 1].T, factor[-1, : order + 1]
    )
    residuals = (
        np.convolve(block.standardised, [1, *-coefficients[1:]])[: len(block.ys)]
        - coefficients[0]
    )
    squared_residuals = residuals**2 / variances[order]
    squared_residuals[:lags] = 1
    return squared_residuals


def _smoothed_excess(squared_residuals: np.ndarray, decay: float) -> np.ndarray:
    """Return the EWMA of past squared residuals, minus 1. Each iteration doubles the window size."""
    smoothed = np.concatenate([[0], (1 - decay) * (squared_residuals[:-1] - 1)])
    window_size = 1
    while window_size < _GARCH_MEMORY and decay**window_size > np.finfo(float).eps:
        smoothed[window_size:] += decay**window_size * smoothed[:-window_size]
        window_size *= 2
    return smoothed


def _garch_scores(block: Block, ar_fit: dict) -> dict | None:
    if (squared_residuals := _squared_errors(block, ar_fit)) is None:
        return None
    deviances = []
    buffer = np.empty((len(GARCH_SHARES), block.own_end - block.own_start))
    for decay in GARCH_DECAYS:
        np.outer(
            GARCH_SHARES,
            _smoothed_excess(squared_residuals, decay)[block.own],
            out=buffer,
        )
        precisions = np.reciprocal(np.add(buffer, 1, out=buffer), out=buffer)
        deviances.append(
            precisions @ squared_residuals[block.own]
            - np.log(precisions, out=buffer).sum(axis=1)
        )
    return {"deviance": np.concatenate(deviances)}


def _clustering(block: Block, ar_fit: dict, scores: dict) -> dict:
    squared_residuals = _squared_errors(block, ar_fit)
    start_index = max_order(block.n)
    decay_index, share_index = divmod(
        int(np.argmin(scores["deviance"])), len(GARCH_SHARES)
    )
    variances = 1 + GARCH_SHARES[share_index] * _smoothed_excess(
        squared_residuals, GARCH_DECAYS[decay_index]
    )
    sums = {}
    for stage, excess in (
        ("arch", squared_residuals - 1),
        ("garch", squared_residuals / variances - 1),
    ):
        sums[f"{stage}_products"] = lagged_products(excess, block.own, ARCH_LAGS)
        sums[f"{stage}_sums"] = lagged_sums(excess, block.own, ARCH_LAGS, start_index)
        sums[f"{stage}_gram"] = lagged_gram(excess, block.own, ARCH_LAGS, start_index)
    return sums
