"""Naive reference implementations of the series-level features for a single in-memory series."""

import math
from itertools import groupby

import numpy as np


def is_constant(values):
    return len(set(values)) <= 1


def correlation(values, lag):
    if is_constant(values) or len(values) <= lag:
        return None
    centered = values - values.mean()
    return float(
        centered[lag:] @ centered[: len(centered) - lag] / (centered @ centered)
    )


def partial_correlation(values, lag):
    if correlation(values, lag) is None:
        return None
    r = np.array([correlation(values, k) for k in range(lag + 1)])
    return float(
        np.linalg.solve(r[abs(np.subtract.outer(range(lag), range(lag)))], r[1:])[-1]
    )


def sum_squares_over_lags(correlation_fn, values, lags):
    terms = [correlation_fn(values, lag) for lag in range(1, lags + 1)]
    return None if None in terms else sum(term**2 for term in terms)


def residuals(target, *predictors):
    design = np.column_stack([np.ones(len(target)), *predictors])
    design /= np.maximum(np.linalg.norm(design, axis=0), 1e-300)
    return target - design @ np.linalg.lstsq(design, target)[0]


def lagged_r_squared(values, lags=12):
    target = values[lags:]
    if len(values) < 26 or is_constant(target):
        return None
    errors = residuals(
        target, *(values[lags - lag : -lag] for lag in range(1, lags + 1))
    )
    return float(1 - errors @ errors / (len(target) * target.var()))


def bartlett_weighted_sum(values, n):
    max_lag = math.floor(4 * (n / 100) ** 0.25)
    return sum(
        (1 - k / (max_lag + 1)) * values[k:] @ values[:-k]
        for k in range(1, max_lag + 1)
    )


def acf(y, period):
    features = {"seas_acf1": correlation(y, period)}
    for order, name in enumerate(("x", "diff1", "diff2")):
        features[f"{name}_acf1"] = correlation(np.diff(y, order), 1)
        features[f"{name}_acf10"] = sum_squares_over_lags(
            correlation, np.diff(y, order), 10
        )
    return features


def pacf(y, period):
    names = ("x_pacf5", "diff1x_pacf5", "diff2x_pacf5")
    features = {
        name: sum_squares_over_lags(partial_correlation, np.diff(y, order), 5)
        for order, name in enumerate(names)
    }
    return features | {"seas_pacf": partial_correlation(y, period)}


def crossings(y, period):
    bins = [
        sum(10 * (value - y.min()) > edge * np.ptp(y) for edge in range(1, 10))
        for value in y
    ]
    return {
        "crossing_points": int(np.diff(y <= np.median(y)).sum()),
        "flat_spots": max(len(list(run)) for _, run in groupby(bins)),
    }


def tiles(y, period):
    if is_constant(y) or len(y) < 2 * period:
        return dict.fromkeys(
            ("lumpiness", "stability"), None if is_constant(y) else 0.0
        )
    windows = ((y - y.mean()) / y.std(ddof=1))[: len(y) // period * period].reshape(
        -1, period
    )
    return {
        "lumpiness": windows.var(axis=1, ddof=1).var(ddof=1),
        "stability": windows.mean(axis=1).var(ddof=1),
    }


def kpss(y, period):
    d, n = y - y.mean(), len(y)
    return {
        "unitroot_kpss": (
            None
            if is_constant(y)
            else (d.cumsum() ** 2).sum()
            / (n * (d @ d + 2 * bartlett_weighted_sum(d, n)))
        )
    }


def phillips_perron(y, period):
    if len(y) < 4 or is_constant(y[:-1]):
        return {"unitroot_pp": None}
    lagged = y[:-1] - y[:-1].mean()
    target = y[1:] - y[1:].mean()
    slope = lagged @ target / (lagged @ lagged)
    return {
        "unitroot_pp": len(target)
        * (
            slope
            - 1
            - bartlett_weighted_sum(target - slope * lagged, len(y)) / (lagged @ lagged)
        )
    }


def nonlinearity(y, period):
    if len(y) < 6 or len(set(y[:-1])) < 4:
        return {"nonlinearity": None}
    x = y[:-1] - np.median(y)
    target = y[1:] - y.mean()
    linear_resid = residuals(target, x)
    cubic_resid = residuals(target, x, x**2, x**3)
    is_perfect_fit = cubic_resid @ cubic_resid <= 1e-9 * len(y) * y.var()
    return {
        "nonlinearity": (
            None
            if is_perfect_fit
            else 10
            * math.log(linear_resid @ linear_resid / (cubic_resid @ cubic_resid))
        )
    }


def arch_lm(y, period):
    return {"arch_lm": lagged_r_squared((y - y.mean()) ** 2)}


def spectrum(values):
    """Return the Fourier coefficients up to the Nyquist frequency, using a direct DFT when its matrix is small."""
    n = len(values)
    if n > 3000:
        return np.fft.rfft(values)
    return (
        np.exp(-2j * np.pi * np.arange(n) / n)[
            np.outer(range(n // 2 + 1), range(n)) % n
        ]
        @ values
    )


def entropy(y, period):
    if is_constant(y):
        return {"entropy": None}
    n = len(y)
    frequencies = np.arange(len(y) // 2 + 1)
    power = abs(spectrum(y - y.mean())) ** 2
    power[(frequencies > 0) & (2 * frequencies < n)] *= 2
    normalized_power = power[power > 0] / power.sum()
    return {
        "entropy": -normalized_power
        @ np.log(normalized_power)
        / math.log(len(frequencies))
    }


def hurst(y, period):
    sizes = [
        size
        for size in [2**k for k in range(1, 40) if 2**k < len(y)] + [len(y)]
        if not is_constant(y[:size])
    ]
    rescaled_ranges = [
        np.ptp((y[:size] - y[:size].mean()).cumsum()) / y[:size].std() for size in sizes
    ]
    return {
        "hurst": (
            np.polyfit(np.log(sizes), np.log(rescaled_ranges), 1)[0]
            if len(sizes) > 1
            else None
        )
    }


def component_features(trend, seasonal, remainder, period):
    n = len(trend)
    polynomials = np.linalg.qr(np.vander(np.arange(n) - n / 2, 3, increasing=True))[0]
    polynomials *= np.sign(polynomials[-1])
    seasonal_means = [seasonal[position::period].mean() for position in range(period)]
    return {
        "trend": max(0, 1 - remainder.var() / (trend + remainder).var()),
        "seasonal_strength": max(0, 1 - remainder.var() / (seasonal + remainder).var()),
        "spike": np.var(
            [np.delete(remainder, i).var(ddof=1) for i in range(n)], ddof=1
        ),
        "linearity": trend @ polynomials[:, 1],
        "curvature": trend @ polynomials[:, 2],
        "e_acf1": correlation(remainder, 1),
        "e_acf10": sum_squares_over_lags(correlation, remainder, 10),
        "peak": int(np.argmax(seasonal_means)) + 1,
        "trough": int(np.argmin(seasonal_means)) + 1,
    }


def smoothing_errors(y, period, alpha, beta, gamma):
    """Return the Holt-Winters SSE for arrays of smoothing parameters. Period 1 and gamma 0 give Holt's method."""
    level, slope, sse = y[:period].mean(), 0, 0
    seasonal = list(y[:period] - level)
    for t in range(period, len(y)):
        error = y[t] - (level + slope + seasonal[t % period])
        level = level + slope + alpha * error
        slope = slope + alpha * beta * error
        seasonal[t % period] = seasonal[t % period] + gamma * error
        sse = sse + error**2
    return sse


def heterogeneity(y, lags, garch_params):
    x = (y - y.mean()) / y.std(ddof=1)
    ar_residuals = [
        residuals(x[lags:], *(x[lags - lag : -lag] for lag in range(1, order + 1)))
        for order in range(lags + 1)
    ]
    errors = min(
        enumerate(ar_residuals),
        key=lambda fit: len(fit[1]) * math.log(fit[1] @ fit[1]) + 2 * fit[0],
    )[1]
    squared_errors = errors**2 / np.mean(errors**2)

    arch, garch = np.transpose(garch_params)
    variances = [np.ones(len(arch))]
    for squared_error in squared_errors[:-1]:
        variances.append(
            1 - arch - garch + arch * squared_error + garch * variances[-1]
        )
    best_variance = min(
        np.transpose(variances),
        key=lambda variance: (np.log(variance) + squared_errors / variance).sum(),
    )
    return {
        "arch_acf": sum_squares_over_lags(correlation, squared_errors, 12),
        "garch_acf": sum_squares_over_lags(
            correlation, squared_errors / best_variance, 12
        ),
        "arch_r2": lagged_r_squared(squared_errors),
        "garch_r2": lagged_r_squared(squared_errors / best_variance),
    }
