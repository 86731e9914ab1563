"""Features of a series as formulas over statistics that can be taken block by block.

A statistic is defined once, as a column over a block. For a series that fits one block, that column
is already the answer, so all features come out of a chain of projections, of which one calls Python.
For a split series, Spark adds the blocks' results up with a ``groupBy`` and joins them back where a
later statistic needs them.
"""

from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, lit, struct, when
from pyspark.sql.types import ArrayType, StructField

from loadprint.functions.columns import derive_once, to_aliased_columns
from loadprint.functions.vectors import batch_udf, elementwise_max, elementwise_sum
from loadprint.operators.series.blocks import (
    MOMENT_COLUMNS,
    SeriesBlocks,
    SplitSeries,
    join_to_blocks,
)
from loadprint.session import map_concurrently
from loadprint.storage import materialize

OWN_INDEXES = "sequence(own_start, own_end - 1)"
PRECEDING_BLOCKS_WINDOW = "PARTITION BY unique_id ORDER BY block ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"


class Kernel(NamedTuple):
    """A NumPy function of a block and the statistics that it needs. It returns a dict of ``fields``, or None."""

    function: Callable
    fields: str


@dataclass(frozen=True, eq=False)
class Statistic:
    """A column that is computed on each block.

    Attributes:
        name: The column's name, by which formulas refer to it.
        formula: SQL or a column over a block and the statistics that it ``needs``. Unless
            ``across_blocks`` is given, it is a struct whose fields add up over a series' blocks.
        maxima: The fields that combine by their maximum instead.
        across_blocks: For a statistic that does not add up, the job that computes it for split
            series. It returns the column per series, or per series and block.
        kernel: What the formula runs, if :func:`kernel_statistic` made it.
    """

    name: str
    formula: str | Column
    needs: tuple["Statistic", ...] = ()
    maxima: tuple[str, ...] = ()
    across_blocks: Callable[[SplitSeries], DataFrame] | None = None
    kernel: Kernel | None = None

    @property
    def depth(self) -> int:
        return max((need.depth + 1 for need in self.needs), default=0)

    @property
    def inputs(self) -> list[str]:
        return [need.name for need in self.needs]


@dataclass(frozen=True)
class Family:
    """Related features: SQL over the ``statistics`` and the series' moments.

    ``margin`` is how far the statistics look beyond a block's own values, in a series of length n.
    """

    statistics: Sequence[Statistic]
    features: Mapping[str, str]
    margin: Callable[[int], int] = lambda n: 1


class Block(NamedTuple):
    """A block as NumPy kernels see it."""

    ys: np.ndarray
    origin: int
    own_start: int
    own_end: int
    n: int
    mean: float
    std: float | None

    @property
    def own(self) -> slice:
        return slice(self.own_start, self.own_end)

    @property
    def own_positions(self) -> np.ndarray:
        return self.origin + np.arange(self.own_start, self.own_end)

    @property
    def varies(self) -> bool:
        return self.std is not None

    @property
    def standardised(self) -> np.ndarray:
        return (self.ys - self.mean) / self.std


def block_arguments() -> list[Column]:
    """The two columns from which :func:`as_blocks` builds blocks."""
    return [col("ys"), expr(f"struct({', '.join(Block._fields[1:])})")]


def as_blocks(ys: pa.Array, details: pa.Array) -> list[Block]:
    """The blocks of an Arrow batch; their values are not copied."""
    return [
        Block(values.values.to_numpy(), **detail)
        for values, detail in zip(ys, details.to_pylist())
    ]


def block_column(
    kernel: Callable, result_type: str, needs: Sequence[str | Column] = (), **settings
) -> Column:
    """``kernel(block, *needs, **settings)`` as a column. It is null for a constant series or a null need."""

    def run(ys: pa.Array, details: pa.Array, *needed: pa.Array) -> list:
        rows = zip(
            as_blocks(ys, details), *(map(_unpacked, column) for column in needed)
        )
        return [
            (
                kernel(block, *known, **settings)
                if block.varies and None not in known
                else None
            )
            for block, *known in rows
        ]

    run.__name__ = kernel.__name__
    return batch_udf(run, result_type)(*block_arguments(), *needs)


def kernel_statistic(
    kernel: Callable,
    fields: str,
    needs: tuple[Statistic, ...] = (),
    maxima: tuple[str, ...] = (),
    **settings,
) -> Statistic:
    """A statistic named after its NumPy kernel, which returns a dict of the given ``fields``."""
    formula = block_column(kernel, fields, [need.name for need in needs], **settings)
    bound = Kernel(partial(kernel, **settings), fields)
    return Statistic(kernel.__name__.lstrip("_"), formula, needs, maxima, kernel=bound)


def compute_feature_families(
    series: SeriesBlocks, families: Sequence[Family]
) -> DataFrame:
    """One row per series with the features of all ``families``."""
    wanted = {
        statistic.name: statistic
        for family in families
        for statistic in family.statistics
    }
    passes = _group_into_passes(wanted.values())
    measured = _compute_single_block_statistics(series.whole, passes).select(
        *MOMENT_COLUMNS, *wanted
    )

    if series.split:
        tables = _compute_multi_block_statistics(series.split, passes)
        joined = reduce(
            lambda left, right: left.join(right, "unique_id", "left"),
            _select_statistic_columns(tables, wanted),
            series.split.moments,
        )
        measured = measured.unionByName(joined)

    features = {
        name: formula
        for family in families
        for name, formula in family.features.items()
    }
    return measured.select("unique_id", *to_aliased_columns(**features))


def _unpacked(value: pa.Scalar):
    """An Arrow value with its structs as dicts and its arrays as NumPy views."""
    if value.is_valid and isinstance(value, pa.StructScalar):
        return {name: _unpacked(field) for name, field in value.items()}
    return (
        value.values.to_numpy()
        if value.is_valid and isinstance(value, pa.ListScalar)
        else value.as_py()
    )


def _group_into_passes(statistics: Iterable[Statistic]) -> list[list[Statistic]]:
    """The statistics and all that they need, grouped so that each pass needs only earlier ones."""
    found, pending = {}, list(statistics)
    while pending:
        statistic = pending.pop(0)
        found[statistic.name] = statistic
        pending += statistic.needs
    depths = sorted({statistic.depth for statistic in found.values()})
    return [
        [statistic for statistic in found.values() if statistic.depth == depth]
        for depth in depths
    ]


def _compute_single_block_statistics(
    blocks: DataFrame, passes: list[list[Statistic]]
) -> DataFrame:
    """Add all statistics to series of one block.

    No kernel has to wait for other blocks here. With the SQL taken first, all of them therefore share one
    Python worker and one copy of the values.
    """
    pending, known = [
        statistic for statistics in passes for statistic in statistics
    ], set()
    while pending:
        ready = [
            statistic
            for statistic in pending
            if not statistic.kernel and known.issuperset(statistic.inputs)
        ]
        in_sql = [
            statistic for statistic in ready if isinstance(statistic.formula, str)
        ]
        formulas = {statistic.name: statistic.formula for statistic in in_sql or ready}
        if not in_sql and (chain := _resolve_kernel_chain(known, pending)):
            blocks = (
                derive_once(
                    blocks, **formulas, _chain=_build_kernel_chain_column(chain)
                )
                .select("*", "_chain.*")
                .drop("_chain")
            )
            known.update(statistic.name for statistic in chain)
        else:
            blocks = derive_once(blocks, **formulas)
        known.update(formulas)
        pending = [statistic for statistic in pending if statistic.name not in known]
    return blocks


def _resolve_kernel_chain(
    known: set[str], statistics: list[Statistic]
) -> list[Statistic]:
    """The kernel statistics that need only the ``known`` ones and those before them in the result."""
    chain, reached = [], set(known)
    for statistic in statistics:
        if statistic.kernel and reached.issuperset(statistic.inputs):
            chain.append(statistic)
            reached.add(statistic.name)
    return chain


def _build_kernel_chain_column(chain: list[Statistic]) -> Column:
    """A struct of kernel statistics, each of which is handed the results of the earlier ones directly."""
    steps = {
        statistic.name: (statistic.kernel.function, statistic.inputs)
        for statistic in chain
    }
    given = sorted(
        {name for statistic in chain for name in statistic.inputs} - steps.keys()
    )

    def kernels(block: Block, known: dict | None = None) -> dict:
        found = dict(known or {})
        for name, (function, inputs) in steps.items():
            needed = [found[need] for need in inputs]
            found[name] = (
                None
                if any(value is None for value in needed)
                else function(block, *needed)
            )
        return {name: found[name] for name in steps}

    fields = ", ".join(
        f"{statistic.name} struct<{statistic.kernel.fields}>" for statistic in chain
    )
    return block_column(kernels, fields, [struct(*given)] if given else [])


def _compute_multi_block_statistics(
    split: SplitSeries, passes: list[list[Statistic]]
) -> list[DataFrame]:
    """Stored tables of all statistics. Within a pass, those that add up share one aggregation."""
    tables: list[DataFrame] = []

    def measure(statistics: list[Statistic]) -> DataFrame:
        needed = {name for statistic in statistics for name in statistic.inputs}
        blocks = reduce(
            join_to_blocks, _select_statistic_columns(tables, needed), split.blocks
        )
        job = statistics[0].across_blocks
        return materialize(
            (
                job(replace(split, blocks=blocks))
                if job
                else _aggregate_block_statistics(blocks, statistics)
            ),
            "statistics",
        )

    for statistics in passes:
        additive = [
            statistic for statistic in statistics if not statistic.across_blocks
        ]
        jobs = [[statistic] for statistic in statistics if statistic.across_blocks] + (
            [additive] if additive else []
        )
        tables += map_concurrently(split.blocks.sparkSession, measure, jobs)
    return tables


def _select_statistic_columns(
    tables: list[DataFrame], names: Iterable[str]
) -> list[DataFrame]:
    """The tables that hold any of the named statistics, cut down to those and their keys."""
    names = set(names)
    kept = names | {"unique_id", "block"}
    return [
        table.drop(*(set(table.columns) - kept))
        for table in tables
        if names & set(table.columns)
    ]


def _aggregate_block_statistics(
    blocks: DataFrame, statistics: list[Statistic]
) -> DataFrame:
    """Combine the blocks' statistics per series. What is undefined is null in all of a series' blocks."""
    parts = derive_once(
        blocks, **{statistic.name: statistic.formula for statistic in statistics}
    )

    def combined(statistic: Statistic, field: StructField) -> Column:
        value = col(statistic.name)[field.name]
        is_maximum = field.name in statistic.maxima
        if isinstance(field.dataType, ArrayType):
            aggregate = elementwise_max if is_maximum else elementwise_sum
            return when(count(value) > 0, aggregate(coalesce(value, lit([0.0]))))
        return F.max(value) if is_maximum else F.sum(value)

    def merged(statistic: Statistic) -> Column:
        fields = (
            combined(statistic, field).alias(field.name)
            for field in parts.schema[statistic.name].dataType
        )
        return when(count(statistic.name) > 0, struct(*fields)).alias(statistic.name)

    return parts.groupBy("unique_id").agg(*map(merged, statistics))
