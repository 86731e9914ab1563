"""Long-range dependence of a series: the Hurst exponent from rescaled range (R/S) analysis."""

import numpy as np

from loadprint.functions.arrays import let, totals
from loadprint.operators.series.stationarity import deviation_before
from loadprint.operators.series.statistics import Block, Family, kernel_statistic


def hurst(period: int) -> Family:
    """Build the Hurst feature: the log-log slope of R/S over prefixes of length 2, 4, 8... and the whole series."""
    prefix_stats = kernel_statistic(
        _openings, "sums array<double>, changes array<double>"
    )
    range_stats = kernel_statistic(
        _ranges,
        "highest array<double>, deepest array<double>, squares array<double>",
        (prefix_stats, deviation_before()),
        maxima=("highest", "deepest"),
    )
    length_sql = "least(shiftleft(2L, k), n)"
    points_sql = f"""transform(
        filter(sequence(0, size(ranges.squares) - 1), k -> openings.changes[k] > 0),
        k -> named_struct(
            'x', ln({length_sql}),
            'y', ln(try_divide(ranges.highest[k] + ranges.deepest[k], sqrt(ranges.squares[k] / {length_sql})))))"""
    means_sql = totals("points", "p", x="p.x / size(points)", y="p.y / size(points)")
    sums_sql = totals(
        "points", "p", xy="(p.x - m.x) * (p.y - m.y)", xx="(p.x - m.x) * (p.x - m.x)"
    )
    slope_sql = let(
        "m", means_sql, let("s", sums_sql, "if(size(points) > 1, s.xy / s.xx, NULL)")
    )
    return Family(
        [prefix_stats, range_stats], {"hurst": let("points", points_sql, slope_sql)}
    )


def _get_owned_prefixes(block: Block) -> list[tuple[int, slice]]:
    """Return each prefix length used in the fit, with the slice of that prefix that the block owns."""
    lengths = (min(2 << k, block.n) for k in range((block.n - 1).bit_length()))
    return [
        (
            length,
            slice(block.own_start, min(max(length - block.origin, 0), block.own_end)),
        )
        for length in lengths
    ]


def _openings(block: Block) -> dict:
    diffs = np.diff(block.ys, prepend=block.ys[0])
    prefix_slices = [prefix_slice for _, prefix_slice in _get_owned_prefixes(block)]
    return {
        "sums": [block.ys[prefix_slice].sum() for prefix_slice in prefix_slices],
        "changes": [
            float(np.count_nonzero(diffs[prefix_slice]))
            for prefix_slice in prefix_slices
        ],
    }


def _ranges(block: Block, openings: dict, before: float) -> dict:
    """Compute each prefix's largest cumulative deviations above and below zero, and its sum of squared deviations.

    The cumulative deviation ends at zero, so a block outside the prefix can report zero for both extrema.
    """
    stats = {"highest": [], "deepest": [], "squares": []}
    for (length, prefix_slice), prefix_sum in zip(
        _get_owned_prefixes(block), openings["sums"]
    ):
        mean = prefix_sum / length
        deviations = block.ys[prefix_slice] - mean
        cumulative_deviations = (
            before
            + (block.origin + block.own_start) * (block.mean - mean)
            + deviations.cumsum()
        )
        stats["highest"].append(cumulative_deviations.max(initial=0))
        stats["deepest"].append(-cumulative_deviations.min(initial=0))
        stats["squares"].append(deviations @ deviations)
    return stats
