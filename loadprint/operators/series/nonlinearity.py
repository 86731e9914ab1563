"""Nonlinearity of a series, based on the test of Teräsvirta, Lin and Granger (1993)."""

import numpy as np

from loadprint.functions.arrays import let
from loadprint.functions.regression import residual_sum_of_squares
from loadprint.operators.series.statistics import Block, Family, kernel_statistic

_MIN_LENGTH = 6
# Below this fraction of unexplained variance, the cubic fit is treated as exact and the ratio is numerical noise.
_PERFECT_FIT_TOLERANCE = "1e-9"
_NUM_TERMS = 4


def nonlinearity(period: int) -> Family:
    """Build the nonlinearity feature: 10 * ln(linear RSS / cubic RSS) for regressions on the lag-1 value.

    A single spike makes the powers of a series nearly collinear, so the first pass only finds a
    well-conditioned basis, and the second fits the cubic in that basis.
    """
    max_fields = ("highest", "deepest")
    power_stats = kernel_statistic(
        _powers, "gram array<double>, highest double, deepest double", maxima=max_fields
    )
    cubic_stats = kernel_statistic(
        _cubic,
        "gram array<double>, line_errors double, highest double, deepest double",
        (power_stats,),
        max_fields,
    )
    # A cubic fit needs four distinct values: the minimum, the maximum and two strictly between them.
    is_defined_sql = f"n >= {_MIN_LENGTH} AND cubic.highest > -cubic.deepest AND errors > {_PERFECT_FIT_TOLERANCE} * (n - 1)"
    ratio_sql = f"if({is_defined_sql}, 10 * ln(cubic.line_errors / errors), NULL)"
    return Family(
        [cubic_stats],
        {
            "nonlinearity": let(
                "errors",
                residual_sum_of_squares("cubic.gram", _NUM_TERMS + 1),
                ratio_sql,
            )
        },
    )


def _build_design_matrix(block: Block) -> tuple[np.ndarray, np.ndarray]:
    """Return the owned range's raw lag-1 values, and rows 1, x, x^2, x^3 and target built from z-scores."""
    values = block.ys[max(block.own_start - 1, 0) : block.own_end]
    z_scores = (values - block.mean) / block.std
    x = z_scores[:-1]
    return values[:-1], np.array([np.ones_like(x), x, x * x, x * x * x, z_scores[1:]])


def _compute_extrema(values: np.ndarray) -> dict:
    return {
        "highest": values.max(initial=-np.inf),
        "deepest": -values.min(initial=np.inf),
    }


def _powers(block: Block) -> dict:
    lagged_values, design = _build_design_matrix(block)
    return {"gram": (design @ design.T).ravel(), **_compute_extrema(lagged_values)}


def _cubic(block: Block, powers: dict) -> dict:
    lagged_values, design = _build_design_matrix(block)
    gram = np.reshape(powers["gram"], (_NUM_TERMS + 1, _NUM_TERMS + 1))

    def fit_polynomial(num_terms: int) -> np.ndarray:
        """Return the first ``num_terms`` powers, orthonormalised over the series, followed by the residuals."""
        scale = 1 / np.sqrt(np.maximum(np.diag(gram)[:num_terms], 1e-300))
        eigenvalues, eigenvectors = np.linalg.eigh(
            gram[:num_terms, :num_terms] * scale * scale[:, None]
        )
        whitening = (eigenvectors / np.sqrt(np.maximum(eigenvalues, 1e-15))).T * scale
        basis = whitening @ design[:num_terms]
        return np.vstack(
            [basis, design[-1] - (whitening @ gram[:num_terms, -1]) @ basis]
        )

    linear_residuals = fit_polynomial(2)[-1]
    cubic_fit = fit_polynomial(_NUM_TERMS)
    interior = lagged_values[
        (lagged_values > -powers["deepest"]) & (lagged_values < powers["highest"])
    ]
    return {
        "gram": (cubic_fit @ cubic_fit.T).ravel(),
        "line_errors": linear_residuals @ linear_residuals,
        **_compute_extrema(interior),
    }
