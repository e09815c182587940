"""Linear algebra on a tall matrix whose rows are arrays of doubles in a DataFrame."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, arrow_udf, expr


def _as_matrix(vectors: pa.ListArray, dimensions: int) -> np.ndarray:
    return vectors.flatten().to_numpy().reshape(-1, dimensions)


def vector_sum(vector_col: str, weight_col: str, dimensions: int) -> Column:
    """Return an aggregate expression for the weighted sum of the vectors, aliased as ``vector_col``."""
    return array(
        *[expr(f"sum({vector_col}[{dim}] * {weight_col})") for dim in range(dimensions)]
    ).alias(vector_col)


def times_matrix(
    vector_col: str, matrix: np.ndarray, unit_length: bool = False
) -> Column:
    """Multiply each vector by a small matrix, L2-normalizing nonzero results if ``unit_length`` is set."""

    @arrow_udf("array<double>")
    def multiply(vectors: pa.Array) -> pa.Array:
        products = _as_matrix(vectors, len(matrix)) @ matrix
        if unit_length:
            products /= np.maximum(
                np.linalg.norm(products, axis=1, keepdims=True), np.finfo(float).tiny
            )
        return pa.ListArray.from_arrays(
            np.arange(len(vectors) + 1) * matrix.shape[1], products.reshape(-1)
        )

    return multiply(vector_col)


def gram_matrix(df: DataFrame, vector_col: str, dimensions: int) -> np.ndarray:
    """Compute the Gram matrix ``A.T @ A`` of the tall matrix from per-partition partial sums."""

    def compute_partial_gram(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        blocks = (_as_matrix(batch[vector_col], dimensions) for batch in batches)
        partial_gram = sum(
            (block.T @ block for block in blocks), np.zeros((dimensions, dimensions))
        )
        yield pa.record_batch(
            {"cell": np.arange(partial_gram.size), "value": partial_gram.reshape(-1)}
        )

    partial_sums = df.select(vector_col).mapInArrow(
        compute_partial_gram, "cell long, value double"
    )
    cell_sums = partial_sums.groupBy("cell").sum("value").toArrow()
    return np.bincount(
        cell_sums[0].to_numpy(), cell_sums[1].to_numpy(), dimensions**2
    ).reshape(dimensions, dimensions)
