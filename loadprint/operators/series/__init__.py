"""Features computed over each meter's full time series.

``blocks`` packs series into arrays of bounded length, ``statistics`` evaluates block statistics across
them, and the remaining modules build feature families on top of those two.
"""

from loadprint.operators.series.blocks import series_scale
from loadprint.operators.series.decomposition import seasonal_decomposition
from loadprint.operators.series.features import FAMILIES, series_features

__all__ = ["FAMILIES", "seasonal_decomposition", "series_features", "series_scale"]
