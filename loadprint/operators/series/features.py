"""The whole-series feature vector: 42 generic features per meter, grouped into families."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from loadprint.operators.series.autocorrelation import acf, pacf
from loadprint.operators.series.blocks import BLOCK_SIZE, pack_series
from loadprint.operators.series.decomposition import validate_period, decomposition
from loadprint.operators.series.memory import hurst
from loadprint.operators.series.nonlinearity import nonlinearity
from loadprint.operators.series.shape import (
    crossings_and_flat_spots,
    length,
    lumpiness_stability,
)
from loadprint.operators.series.smoothing import holt, holt_winters
from loadprint.operators.series.spectrum import spectral_entropy
from loadprint.operators.series.stationarity import kpss, phillips_perron
from loadprint.operators.series.statistics import Family, compute_feature_families
from loadprint.operators.series.volatility import arch_lm, heterogeneity

FAMILIES = {
    "length": length,
    "acf": acf,
    "pacf": pacf,
    "crossings": crossings_and_flat_spots,
    "tiles": lumpiness_stability,
    "kpss": kpss,
    "phillips_perron": phillips_perron,
    "nonlinearity": nonlinearity,
    "arch_lm": arch_lm,
    "entropy": spectral_entropy,
    "hurst": hurst,
    "decomposition": decomposition,
    "holt": holt,
    "holt_winters": holt_winters,
    "heterogeneity": heterogeneity,
}
# Unlike the features, the fits' squared errors depend on the scale of the readings.
_FIT_ERRORS = ("holt_sse", "hw_sse")


def series_features(
    readings: DataFrame,
    period: int,
    families: Sequence[str | Family] = tuple(FAMILIES),
    fit_errors: bool = False,
    sizes: DataFrame | None = None,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Compute the selected feature ``families``, returning one row per meter with a non-null reading.

    Pass each family by name, or as an instance with custom settings, such as ``holt(period, steps=20)``.
    Lags are measured in observations rather than time, and ``period`` is the number of observations per
    season. All features are shift- and scale-invariant. A feature that is undefined for a series is null.
    ``fit_errors`` includes the squared errors of the smoothing fits. For ``sizes`` and ``block_size``, see
    :func:`loadprint.operators.series.blocks.pack_series`.
    """
    validate_period(period)
    if not families or any(
        isinstance(family, str) and family not in FAMILIES for family in families
    ):
        raise ValueError(
            f"Choose feature families among {', '.join(FAMILIES)}; got {families!r}"
        )
    selected = [
        FAMILIES[family](period) if isinstance(family, str) else family
        for family in families
    ]
    aligned_block_size = max(block_size // period, 1) * period
    series = pack_series(
        readings,
        aligned_block_size,
        lambda n: max(family.margin(n) for family in selected),
        sizes,
    )
    features = compute_feature_families(series, selected)
    return features if fit_errors else features.drop(*_FIT_ERRORS)
