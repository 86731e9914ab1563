"""Spark SQL expression builders that compute regression statistics from pre-aggregated sums.

Their cost depends on the number of lags or predictors, not on the length of a series.
"""

from loadprint.functions.arrays import let, total

# A predictor is collinear if the preceding ones leave less than this fraction of its sum of squares unexplained.
_COLLINEARITY_TOLERANCE = "1e-13"


def centred_sum_of_squares(sum_x: str, sum_sq: str, count: str) -> str:
    """Compute the sum of squared deviations from the mean, given the raw sums."""
    return f"greatest({sum_sq} - try_divide({sum_x} * {sum_x}, {count}), 0D)"


def autocorrelations(products: str, count: str) -> str:
    """Compute autocorrelations starting at lag 0, given the lagged products of ``count`` mean-centred values.

    Lags with no observation pairs are null.
    """
    ratios = f"transform(_products, (_product, _lag) -> if(_lag < {count}, try_divide(_product, _products[0]), NULL))"
    return let("_products", products, ratios)


def centred_lagged_products(products: str, pair_sums: str, count: str) -> str:
    """Compute mean-centred lagged products from the raw products and the sums of their factors."""
    centred = (
        f"_raw - _centre * {pair_sums}[_lag] + ({count} - _lag) * _centre * _centre"
    )
    mean = f"try_divide({pair_sums}[0], 2 * {count})"
    return let("_centre", mean, f"transform({products}, (_raw, _lag) -> {centred})")


def sum_of_squares(array: str, max_lag: int) -> str:
    """Sum the squares of elements 1 to ``max_lag``; null if any of them is null."""
    return total(f"slice({array}, 2, {max_lag})", "_r", "_r * _r")


def partial_autocorrelations(acf: str, max_lag: int) -> str:
    """Compute partial autocorrelations at lags 0 to ``max_lag`` using the Durbin-Levinson recursion."""
    predicted = total("transform(_fit.weights, (_w, _j) -> _w * _acf[_k - 1 - _j])")
    next_state = """named_struct(
        'weights', concat(transform(_fit.weights, (_w, _j) -> _w - _p * _fit.weights[_k - 2 - _j]), array(_p)),
        'unexplained', _fit.unexplained * (1 - _p * _p),
        'partials', concat(_fit.partials, array(_p)))"""
    # The cast makes the accumulator nullable; aggregate() infers nullability from the initial value only.
    recursion = f"""aggregate(
        sequence(1, {max_lag}),
        cast((array(), 1, array(1)) AS struct<weights: array<double>, unexplained: double, partials: array<double>>),
        (_fit, _k) -> {let("_p", f"try_divide(_acf[_k] - {predicted}, _fit.unexplained)", next_state)},
        _fit -> _fit.partials)"""
    return let("_acf", acf, recursion)


def total_sum_of_squares(gram: str, size: int) -> str:
    """Compute the target's total sum of squares from the Gram matrix of (1, predictors..., target)."""
    return centred_sum_of_squares(
        f"{gram}[{size - 1}]", f"{gram}[{size * size - 1}]", f"{gram}[0]"
    )


def residual_sum_of_squares(gram: str, size: int) -> str:
    """Compute the residual sum of squares of a least-squares regression of the last column on all others.

    ``gram`` is the flattened ``size`` by ``size`` Gram matrix of the columns. Each Gaussian
    elimination step removes the first row of its upper triangle; collinear columns are dropped.
    """
    upper_triangle = f"transform(sequence(0, {size - 1}), _i -> slice({gram}, _i * {size + 1} + 1, {size} - _i))"
    multiplier = f"if(_m[0][0] > {_COLLINEARITY_TOLERANCE} * {gram}[_k * {size + 1}], _m[0][_i + 1] / _m[0][0], 0D)"
    reduced_row = let(
        "_weight",
        multiplier,
        f"zip_with(_row, slice(_m[0], _i + 2, {size}), (_a, _b) -> _a - _weight * _b)",
    )
    return f"""aggregate(
        sequence(0, {size - 2}), {upper_triangle},
        (_m, _k) -> transform(slice(_m, 2, {size}), (_row, _i) -> {reduced_row}),
        _m -> _m[0][0])"""


def r_squared(gram: str, size: int) -> str:
    """Compute R-squared from the Gram matrix of (1, predictors..., target)."""
    return clamp_to_unit_interval(
        f"1 - try_divide({residual_sum_of_squares(gram, size)}, {total_sum_of_squares(gram, size)})"
    )


def clamp_to_unit_interval(value: str) -> str:
    """Clamp a value to [0, 1], preserving nulls."""
    return let(
        "_share",
        value,
        "CASE WHEN _share < 0 THEN 0D WHEN _share > 1 THEN 1D ELSE _share END",
    )
