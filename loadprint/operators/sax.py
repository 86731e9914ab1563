"""Z-normalisation and symbolic encoding of daily profiles (SAX; Lin, Keogh et al., 2003)."""

from statistics import NormalDist
from string import ascii_letters

from pyspark.sql import DataFrame

from loadprint.functions.arrays import (
    differences,
    double,
    safe_scale_factor,
    total,
    null_if_overflow,
)
from loadprint.functions.columns import derive, derive_once, to_aliased_columns

ALPHABET_SIZE = 7


def breakpoints(alphabet_size: int) -> list[float]:
    """Return the z-scores that divide the standard normal distribution into equiprobable levels."""
    if alphabet_size not in range(2, len(ascii_letters) + 1):
        raise ValueError(
            f"The alphabet must have 2 to {len(ascii_letters)} letters, not {alphabet_size!r}"
        )
    return [
        NormalDist().inv_cdf(level / alphabet_size) for level in range(1, alphabet_size)
    ]


def with_z_scores(profiles: DataFrame) -> DataFrame:
    """Add each day's ``low``, ``high``, ``mean``, population ``std`` and ``z_scores`` (null on a constant day)."""
    with_bounds = derive(profiles, low="array_min(loads)", high="array_max(loads)")
    # Special-case constant days: with floating-point rounding, sum / count may differ from the value.
    mean_sql = f"if(low = high, low, {total('loads')} / size(loads))"
    with_mean = derive_once(
        with_bounds, mean=mean_sql, unit=safe_scale_factor("low", "high")
    )
    with_squares = derive_once(
        with_mean, squares=total("loads", "y", "pow((y - mean) / unit, 2)")
    )
    with_std = derive(
        with_squares, std=null_if_overflow("sqrt(squares / size(loads)) * unit")
    )
    return derive(
        with_std, z_scores="if(std > 0, transform(loads, y -> (y - mean) / std), NULL)"
    )


def with_sax_levels(
    normalised: DataFrame, alphabet_size: int = ALPHABET_SIZE
) -> DataFrame:
    """Add ``sax_levels``, the number of breakpoints at or below each z-score, and their ``sax_word``."""
    with_levels = derive(
        normalised,
        sax_levels=f"transform(z_scores, z -> {_sax_level_sql('z', alphabet_size)})",
    )
    letters_sql = (
        f"transform(sax_levels, level -> substr('{ascii_letters}', level + 1, 1))"
    )
    return derive(with_levels, sax_word=f"array_join({letters_sql}, '')")


def encoded_slots(profiles: DataFrame, alphabet_size: int = ALPHABET_SIZE) -> DataFrame:
    """Explode :func:`with_z_scores` to one row per ``slot``, with its load ``y``, z-score ``z`` and ``level``."""
    slots = with_z_scores(profiles).selectExpr("*", "posexplode(loads) AS (slot, y)")
    return derive(
        derive(slots, z="try_divide(y - mean, std)"),
        level=_sax_level_sql("z", alphabet_size),
    )


def sax_transform(profiles: DataFrame, alphabet_size: int = ALPHABET_SIZE) -> DataFrame:
    """Return each day's z-scores, SAX levels and SAX word, and the first differences of levels and loads."""
    return with_sax_levels(with_z_scores(profiles), alphabet_size).select(
        "unique_id",
        "date",
        "z_scores",
        "sax_levels",
        "sax_word",
        *to_aliased_columns(
            sax_diffs=differences("sax_levels"), load_diffs=differences("loads")
        ),
    )


def day_shapes(profiles: DataFrame) -> DataFrame:
    """Return the ``z_scores`` of every non-constant day."""
    return (
        with_z_scores(profiles)
        .filter("std > 0")
        .select("unique_id", "date", "z_scores")
    )


def _sax_level_sql(z_score: str, alphabet_size: int) -> str:
    """Build SQL for the number of breakpoints at or below a z-score, propagating nulls."""
    thresholds = [double(threshold) for threshold in breakpoints(alphabet_size)]
    when_clauses = " ".join(
        f"WHEN {z_score} < {threshold} THEN {level}"
        for level, threshold in enumerate(thresholds)
    )
    return f"CASE {when_clauses} WHEN {z_score} >= {thresholds[-1]} THEN {alphabet_size - 1} END"
