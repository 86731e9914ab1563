"""Least-squares parameter estimation for Holt and additive Holt-Winters exponential smoothing.

Both methods are linear in the input values and the state, which allows three optimisations:

* Initialising from the first value, or the first cycle, is equivalent to subtracting that initial
  pattern from the series and starting from a zero state.
* One matrix product advances a full cycle for every candidate in the parameter grid.
* The blocks of a split series are first smoothed in parallel from a zero state. A prefix scan over
  their end states then recovers the true initial state of each block.
"""

from dataclasses import dataclass
from functools import partial
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, element_at, expr, posexplode, struct

from loadprint.functions.arrays import collect_in_order, doubles, let
from loadprint.functions.columns import derive, to_aliased_columns
from loadprint.functions.vectors import as_matrix, batch_udf
from loadprint.operators.series.blocks import SplitSeries
from loadprint.operators.series.statistics import (
    Family,
    Statistic,
    as_blocks,
    block_arguments,
)
from loadprint.storage import materialize

# Grid resolution: smoothing parameters are searched in increments of 1 / steps.
HOLT_STEPS = 10
HOLT_WINTERS_STEPS = 5
# Load series rarely trend and their seasonality changes slowly, so Holt-Winters also tries these with beta = 0.
FINE_ALPHAS = (0.0, 0.05, 0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9)
FINE_GAMMAS = (0.0, 0.05, 0.1, 0.2, 0.3)

_HOLT_MIN_LENGTH = 4
# Holt's method is non-seasonal, so its cycle length is the largest divisor of the period up to this limit.
_HOLT_CYCLE = 24
_BLOCKS_PER_BATCH = 12
_SCAN_FAN_IN = 128
_NULL_STATE = "cast(NULL AS array<double>)"


@dataclass(frozen=True)
class _Smoother:
    """A smoothing method and its (alpha, beta, gamma) grid. The state vector is (seasonals..., level, slope)."""

    name: str
    candidates: tuple[tuple[float, float, float], ...]
    cycle: int
    opening: int
    min_length: int

    def cycle_matrices(self) -> np.ndarray:
        """Build each candidate's map from (deseasonalised values..., level, slope) to (errors..., level, slope)."""
        alpha, beta, _ = np.transpose(self.candidates)[:, :, None]
        *values, level, slope = np.tile(
            np.eye(self.cycle + 2)[:, None], (1, len(alpha), 1)
        )
        errors = []
        for value in values:
            errors.append(value - level - slope)
            level = level + slope + alpha * errors[-1]
            slope = slope + alpha * beta * errors[-1]
        return np.stack([*errors, level, slope], axis=-1)

    def run(
        self, matrices: np.ndarray, pieces: list[np.ndarray], states: np.ndarray
    ) -> np.ndarray:
        """Return the sum of squared errors (SSE) per candidate and series segment.

        ``pieces`` must be sorted by descending length. ``states`` is updated in place.
        """
        cycle = self.cycle
        gamma = np.array(self.candidates)[:, 2, None, None]
        lengths = np.array([len(piece) for piece in pieces])
        valid_mask = np.arange(lengths[0] + cycle) < lengths[:, None]
        values = np.zeros(valid_mask.shape)
        values[valid_mask] = np.concatenate(pieces)
        inputs = np.empty_like(states)
        sse = np.zeros(states.shape[:2])
        is_seasonal = gamma.any()
        for start in range(0, lengths[0], cycle):
            num_active = np.count_nonzero(lengths > start)
            window = slice(start, start + cycle)
            np.subtract(
                values[:num_active, window],
                states[:, :num_active, :cycle],
                out=inputs[:, :num_active, :cycle],
            )
            inputs[:, :num_active, cycle:] = states[:, :num_active, cycle:]
            outputs = inputs[:, :num_active] @ matrices
            errors = outputs[..., :cycle]
            if lengths[num_active - 1] < window.stop:
                errors = errors * valid_mask[:num_active, window]
            sse[:, :num_active] += np.einsum("cpt,cpt->cp", errors, errors)
            states[:, :num_active, cycle:] = outputs[..., cycle:]
            if is_seasonal:
                states[:, :num_active, :cycle] += gamma * errors
        return sse

    def transition(self, num_steps: int) -> np.ndarray:
        """Return each candidate's state transition matrix over ``num_steps``, a multiple of the cycle length."""
        states = np.tile(np.eye(self.cycle + 2), (len(self.candidates), 1, 1))
        self.run(
            self.cycle_matrices(), [np.zeros(self.cycle)] * (self.cycle + 2), states
        )
        return np.linalg.matrix_power(states, num_steps // self.cycle)


def holt(period: int, steps: int = HOLT_STEPS) -> Family:
    """Build the Holt linear trend features: the best-fit ``alpha`` and ``beta``, and their SSE (``holt_sse``)."""
    grid = product(range(steps + 1), repeat=2)
    # Beta has no effect when alpha is 0.
    candidates = tuple(
        (alpha / steps, beta / steps, 0.0) for alpha, beta in grid if alpha or not beta
    )
    cycle = max(size for size in range(1, _HOLT_CYCLE + 1) if period % size == 0)
    return _build_family(
        _Smoother("holt", candidates, cycle, 1, _HOLT_MIN_LENGTH), ("alpha", "beta")
    )


def holt_winters(period: int, steps: int = HOLT_WINTERS_STEPS) -> Family:
    """Build the additive Holt-Winters features: the three best-fit parameters and their SSE (``hw_sse``)."""
    grid_values = [step / steps for step in range(steps + 1)]
    grid = sorted(
        {*product(grid_values, repeat=3), *product(FINE_ALPHAS, [0.0], FINE_GAMMAS)}
    )
    candidates = tuple(
        (alpha, beta, gamma)
        for alpha, beta, gamma in grid
        if alpha + gamma <= 1 and (alpha or not beta)
    )
    return _build_family(
        _Smoother("hw", candidates, period, period, 2 * period),
        ("hw_alpha", "hw_beta", "hw_gamma"),
    )


def _build_family(smoother: _Smoother, param_names: tuple[str, ...]) -> Family:
    name = smoother.name
    pattern_length = smoother.opening
    pattern_sql = f"if(block = 0, slice(ys, 1, {pattern_length}), array_repeat(0D, {pattern_length}))"
    initial_pattern = Statistic(
        f"{name}_opening", f"named_struct('pattern', {pattern_sql})"
    )
    initial_state = Statistic(
        f"{name}_entry",
        _NULL_STATE,
        (initial_pattern,),
        across_blocks=partial(_compute_block_initial_states, smoother),
    )
    fit = Statistic(
        name,
        struct(_smooth(smoother, col(initial_state.name)).alias("sse")),
        (initial_pattern, initial_state),
    )

    # Pick the first candidate within rounding error of the minimum, so summation order does not affect the result.
    tie_mask = f"transform({name}.sse, sse -> sse <= lowest * (1 + 1e-9))"
    best_index = let(
        "lowest", f"array_min({name}.sse)", f"int(array_position({tie_mask}, true)) - 1"
    )
    candidate_values = dict(
        zip(param_names, map(doubles, zip(*smoother.candidates)))
    ) | {f"{name}_sse": f"{name}.sse"}
    return Family(
        [fit],
        {
            feature: f"get({values}, {best_index})"
            for feature, values in candidate_values.items()
        },
    )


def _smooth(smoother: _Smoother, entry: Column, end_states: bool = False) -> Column:
    """Smooth each block from the initial state ``entry``.

    Return each candidate's SSE, or its end state if ``end_states`` is set.
    """

    def smooth(
        ys: pa.Array, metadata: pa.Array, patterns: pa.Array, initial_states: pa.Array
    ) -> list:
        pieces = {}
        for row, block in enumerate(as_blocks(ys, metadata)):
            if block.varies and block.n >= smoother.min_length:
                pattern = patterns[row].values.to_numpy()
                pieces[row] = (
                    block.ys[block.own] - pattern[block.own_positions % len(pattern)]
                )

        matrices = smoother.cycle_matrices()
        results = [None] * len(ys)
        sorted_rows = sorted(pieces, key=lambda row: -len(pieces[row]))
        for batch_start in range(0, len(pieces), _BLOCKS_PER_BATCH):
            rows = sorted_rows[batch_start : batch_start + _BLOCKS_PER_BATCH]
            states = np.zeros((len(matrices), len(rows), smoother.cycle + 2))
            for index, row in enumerate(rows):
                if initial_states[row].is_valid:
                    states[:, index] = (
                        initial_states[row].values.to_numpy().reshape(len(matrices), -1)
                    )
            # Unstable parameters overflow on long series. This is safe to ignore, as any finite SSE ranks better.
            with np.errstate(over="ignore", invalid="ignore"):
                sse = smoother.run(matrices, [pieces[row] for row in rows], states)
            for index, row in enumerate(rows):
                results[row] = (states if end_states else sse)[:, index].flatten()
        return results

    return batch_udf(smooth, "array<double>")(
        *block_arguments(), col(f"{smoother.name}_opening.pattern"), entry
    )


def _compute_block_initial_states(smoother: _Smoother, split: SplitSeries) -> DataFrame:
    end_states = split.blocks.select(
        "unique_id",
        "block",
        _smooth(smoother, expr(_NULL_STATE), end_states=True).alias("end"),
    )
    initial_states = _scan(
        smoother, end_states, split.block_size, -(-split.longest // split.block_size)
    )
    return initial_states.withColumnRenamed("entry", f"{smoother.name}_entry")


def _scan(
    smoother: _Smoother, ends: DataFrame, block_size: int, max_blocks: int
) -> DataFrame:
    """Compute each block's initial state (``entry``) with a prefix scan.

    ``ends`` holds the ``end`` state that each block reaches from a zero state. Consecutive blocks are
    scanned in groups of bounded size. The groups' initial states are computed recursively, treating
    each group as one larger block.
    """

    def scan_groups(initial_states: pa.Array, groups: pa.Array) -> list:
        with np.errstate(over="ignore", invalid="ignore"):
            transition = smoother.transition(block_size)
            results = []
            for initial_state, group in zip(initial_states, groups):
                states = [
                    (
                        initial_state.values.to_numpy()
                        if initial_state.is_valid
                        else np.zeros(transition[:, 0].size)
                    )
                ]
                for end_state in as_matrix(group.values):
                    states.append(
                        (
                            states[-1].reshape(len(transition), 1, -1) @ transition
                        ).ravel()
                        + end_state
                    )
                results.append(states)
        return results

    states = batch_udf(scan_groups, "array<array<double>>")("entry", "ends")
    groups = (
        ends.groupBy(
            "unique_id", *to_aliased_columns(group=f"block div {_SCAN_FAN_IN}")
        )
        .agg(*to_aliased_columns(ends=collect_in_order("end", "block")))
        .filter("ends[0] IS NOT NULL")
    )
    if max_blocks <= _SCAN_FAN_IN:
        initialised_groups = derive(groups, entry=_NULL_STATE)
    else:
        groups = materialize(groups, "states", rows_per_file=1)
        zero_state_groups = derive(groups, entry=_NULL_STATE)
        group_end_states = zero_state_groups.select(
            "unique_id", *to_aliased_columns(block="group", end=element_at(states, -1))
        )
        group_initial_states = _scan(
            smoother,
            group_end_states,
            block_size * _SCAN_FAN_IN,
            -(-max_blocks // _SCAN_FAN_IN),
        )
        initialised_groups = groups.join(
            group_initial_states.withColumnRenamed("block", "group"),
            ["unique_id", "group"],
        )
    return initialised_groups.select(
        "unique_id",
        "group",
        posexplode(F.slice(states, 1, F.size("ends"))).alias("place", "entry"),
    ).selectExpr("unique_id", f"group * {_SCAN_FAN_IN} + place AS block", "entry")
