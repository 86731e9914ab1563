"""Sums of lagged products within a block, computed as dense dot products.

In SQL, each lag would add an interpreted pass over the array, and a seasonal period needs up to
a hundred lags.
"""

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

_GRAM_CHUNK_ROWS = 4096


def lagged_products(
    values: np.ndarray, owned: slice, lags: int, lag_source: np.ndarray | None = None
) -> np.ndarray:
    """Sum ``values[t] * lag_source[t - k]`` over t in ``owned``, for each k from 0 to ``lags``.

    ``lag_source`` defaults to ``values`` and is left-padded with zeros.
    """
    padded = np.concatenate(
        [np.zeros(lags), values if lag_source is None else lag_source]
    )
    return np.correlate(
        padded[owned.start : owned.stop + lags], values[owned], "valid"
    )[::-1].copy()


def lagged_sums(
    values: np.ndarray, owned: slice, lags: int, first_valid: int = 0
) -> np.ndarray:
    """Sum ``values[t] + values[t - k]`` over t in ``owned``, for each k from 0 to ``lags``.

    Only pairs with both indexes at or after ``first_valid`` are included; earlier values must be 0.
    """
    valid_mask = (np.arange(len(values)) >= first_valid).astype(float)
    return lagged_products(values, owned, lags, valid_mask) + lagged_products(
        valid_mask, owned, lags, values
    )


def lagged_gram(
    values: np.ndarray, owned: slice, lags: int, first_valid: int = 0
) -> np.ndarray:
    """Return the flattened Gram matrix of (1, lag 1, ..., last lag, value) over the owned values.

    A value is included only if all its lags are at or after index ``first_valid``.
    """
    gram = np.zeros((lags + 2, lags + 2))
    for start in range(
        max(owned.start, first_valid + lags), owned.stop, _GRAM_CHUNK_ROWS
    ):
        chunk_size = min(_GRAM_CHUNK_ROWS, owned.stop - start)
        shifted = sliding_window_view(
            values[start - lags : start + chunk_size], chunk_size
        )[::-1]
        design = np.vstack([np.ones(chunk_size), shifted[1:], shifted[0]])
        gram += design @ design.T
    return gram.ravel()
