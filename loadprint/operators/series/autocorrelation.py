"""Autocorrelation and partial autocorrelation of a series and of its first and second differences."""

import numpy as np

from loadprint.functions.regression import (
    autocorrelations,
    partial_autocorrelations,
    sum_of_squares,
)
from loadprint.operators.series.lags import lagged_products
from loadprint.operators.series.statistics import (
    Block,
    Family,
    Statistic,
    kernel_statistic,
)

ACF_LAGS = 10
PACF_LAGS = 5

# Names of the sequences to autocorrelate, indexed by differencing order.
_SEQUENCES = ("x", "diff1", "diff2")


def acf(period: int) -> Family:
    """Build the ACF features: lag 1, the sum of squares over the first ten lags, and the seasonal lag."""
    features = {}
    for order, name in enumerate(_SEQUENCES):
        features[f"{name}_acf1"] = f"{_autocorrelations_sql(order)}[1]"
        features[f"{name}_acf10"] = sum_of_squares(
            _autocorrelations_sql(order), ACF_LAGS
        )
    features["seas_acf1"] = f"{_autocorrelations_sql(0)}[{period}]"
    return _build_family(period, features)


def pacf(period: int) -> Family:
    """Build the PACF features: the sum of squares over the first five lags, and the seasonal lag."""
    features = {
        name: sum_of_squares(
            partial_autocorrelations(_autocorrelations_sql(order), PACF_LAGS), PACF_LAGS
        )
        for order, name in enumerate(("x_pacf5", "diff1x_pacf5", "diff2x_pacf5"))
    }
    features["seas_pacf"] = (
        f"{partial_autocorrelations(_autocorrelations_sql(0), period)}[{period}]"
    )
    return _build_family(period, features)


def _build_family(period: int, features: dict[str, str]) -> Family:
    lags = max(period, ACF_LAGS)

    def first_difference_sql(index: str) -> str:
        return f"(get(ys, greatest({index}, 1)) - ys[greatest({index}, 1) - 1])"

    # Differences form a telescoping sum, so only the values at the block boundaries are needed.
    drift = Statistic(
        "drift",
        f"""named_struct(
            'diff1', ys[own_end - 1] - ys[greatest(own_start - 1, 0)],
            'diff2', {first_difference_sql("own_end - 1")} - {first_difference_sql("own_start - 1")})""",
    )
    schema = ", ".join(
        f"{name} array<double>, {name}_changes bigint" for name in _SEQUENCES
    )
    return Family(
        [kernel_statistic(_autocovariance, schema, (drift,), lags=lags)],
        features,
        lambda n: lags + 2,
    )


def _autocorrelations_sql(order: int) -> str:
    name = _SEQUENCES[order]
    return autocorrelations(
        f"if(autocovariance.{name}_changes > 0, autocovariance.{name}, NULL)",
        f"n - {order}",
    )


def _autocovariance(block: Block, drift: dict, lags: int) -> dict:
    """Compute each sequence's mean-centred lagged products and its number of value changes."""
    sums = {}
    for order, name in enumerate(_SEQUENCES):
        sequence = np.diff(block.ys, order)
        mean = drift[name] / max(block.n - order, 1) if order else block.mean
        deviations = np.concatenate([np.zeros(order), sequence - mean])
        changes = np.concatenate([np.zeros(order + 1), np.diff(sequence)])
        sums[name] = lagged_products(deviations, block.own, ACF_LAGS if order else lags)
        sums[f"{name}_changes"] = np.count_nonzero(changes[block.own])
    return sums
