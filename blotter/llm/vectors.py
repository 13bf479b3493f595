"""Helpers for validating embedding vectors and converting them to NumPy matrices."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import forall

from blotter.llm.batches import get_lengths


def is_finite_vector(vector: Column) -> Column:
    """Check that a vector is non-null and has no null, NaN or infinite components."""
    return vector.isNotNull() & forall(
        vector, lambda x: x.isNotNull() & (F.abs(x) < np.inf)
    )


def as_matrix(
    vectors: pa.Array | pa.ChunkedArray, width: int | None = None
) -> np.ndarray:
    """Stack vectors as rows of a float64 matrix, zero-padded to `width` or the longest vector."""
    lengths = get_lengths(vectors)
    matrix = np.zeros((len(lengths), width or lengths.max(initial=1)))
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = pc.list_flatten(
        vectors
    ).to_numpy()
    return matrix
