"""Spark SQL expression builders for array columns.

The functions take and return SQL strings, so expressions can be nested inside lambdas and sent
to the JVM in a single call. Lambda variables start with an underscore to avoid collisions with
the caller's column names.
"""

from collections.abc import Iterable

# Any double divided by this can be squared without overflow. It is a power of two, so division loses no precision.
OVERFLOW_SCALE_FACTOR = f"{2.0**600!r}D"


def double(value: float) -> str:
    """Format ``value`` as a full-precision double literal."""
    return f"{float(value)!r}D"


def doubles(values: Iterable[float]) -> str:
    """Format ``values`` as an array literal of doubles."""
    return f"array({', '.join(map(double, values))})"


def null_if_overflow(value: str) -> str:
    """Return a non-negative double unchanged, or null if it overflowed to infinity or NaN."""
    return f"nullif(nanvl({value}, NULL), double('Infinity'))"


def safe_scale_factor(low: str, high: str) -> str:
    """Return a divisor that makes values from ``low`` to ``high`` safe to square; 1 unless readings are corrupt."""
    return f"if(greatest(-{low}, {high}) > 1e100, {OVERFLOW_SCALE_FACTOR}, 1D)"


def let(name: str, value: str, body: str) -> str:
    """Bind ``name`` to ``value`` within ``body``, evaluating ``value`` only once."""
    return f"transform(array({value}), {name} -> {body})[0]"


def index_range(start: str, end: str) -> str:
    """Return the integers from ``start`` (inclusive) to ``end`` (exclusive); empty if ``end <= start``."""
    return f"if({end} > {start}, sequence({start}, {end} - 1), array())"


def total(array: str, element: str = "_element", term: str | None = None) -> str:
    """Sum an array, or sum ``term`` evaluated for each ``element`` of it."""
    return (
        f"aggregate({array}, 0D, (_total, {element}) -> _total + ({term or element}))"
    )


def totals(array: str, element: str, **terms: str) -> str:
    """Compute several sums over an array in a single pass and return them as a struct."""
    zeros = ", ".join("0" for _ in terms)
    fields = ", ".join(f"{name}: double" for name in terms)
    updated_fields = ", ".join(
        f"'{name}', _totals.{name} + ({term})" for name, term in terms.items()
    )
    initial_value = f"cast(struct({zeros}) AS struct<{fields}>)"
    return f"aggregate({array}, {initial_value}, (_totals, {element}) -> named_struct({updated_fields}))"


def median(array: str) -> str:
    """Return the exact median of a non-empty array without nulls."""
    midpoint = "(_sorted[(size(_sorted) - 1) div 2] + _sorted[size(_sorted) div 2]) / 2"
    return let("_sorted", f"sort_array({array})", midpoint)


def differences(column: str) -> str:
    """Return the first-order differences of an array; the first element is null."""
    return f"transform({column}, (_element, _i) -> _element - get({column}, _i - 1))"


def distance(left: str, right: str) -> str:
    """Return the Euclidean distance between two arrays of equal length."""
    return f"sqrt({total(f'zip_with({left}, {right}, (_a, _b) -> (_a - _b) * (_a - _b))')})"


def has_nulls(array: str) -> str:
    """Check a NaN-free double array for nulls: on a miss, ``array_contains`` returns null only if there are any."""
    return f"(array_contains({array}, double('NaN')) IS NULL)"


def collect_in_order(value: str, sort_key: str) -> str:
    """Aggregate a group's values into an array ordered by ``sort_key``, which must be unique."""
    return f"sort_array(collect_list(named_struct('key', {sort_key}, 'value', {value}))).value"
