"""Element-wise aggregates over array columns, and the bridge from Arrow batches to NumPy."""

import sys
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

# Kernels travel with their tasks, so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__.partition(".")[0]])


def elementwise_sum(array: Column) -> Column:
    """Aggregate: the sum of a group's equally long arrays, combined map-side. Nulls are not allowed."""
    return vector_to_array(Summarizer.sum(array_to_vector(array)))


def elementwise_max(array: Column) -> Column:
    """Aggregate: like :func:`elementwise_sum`, for the maximum."""
    return vector_to_array(Summarizer.max(array_to_vector(array)))


def batch_udf(
    kernel: Callable, result_type: str, /, **settings
) -> Callable[..., Column]:
    """A vectorised column function: ``kernel`` takes Arrow arrays and ``settings``, and returns a value per row."""
    spark_type = DataType.fromDDL(result_type)
    arrow_type = to_arrow_type(spark_type)

    def run(*columns: pa.Array) -> pa.Array:
        result = kernel(*columns, **settings)
        return (
            result.cast(arrow_type)
            if isinstance(result, pa.Array)
            else pa.array(result, arrow_type)
        )

    run.__name__ = kernel.__name__.lstrip("_")
    return arrow_udf(run, spark_type)


def as_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """A non-empty column of equally long arrays as a matrix with one row each."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    return vectors.flatten().to_numpy().reshape(len(vectors), -1)


def squared_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Squared distances between the rows of two matrices, by one matrix product.

    The rounding error is relative to the rows' squared lengths, not to their distance.
    """
    squares = left @ (-2 * right.T)
    squares += np.einsum("ij,ij->i", left, left)[:, None]
    squares += np.einsum("ij,ij->i", right, right)
    return np.maximum(squares, 0, out=squares)
