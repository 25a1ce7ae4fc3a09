"""Validation, normalization and cosine similarity for embeddings."""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trawline.plans.staging import CountedRows

# Number of vector components that a task holds in memory at a time.
BLOCK_VALUES = 2**20


def filter_valid_vectors(vectors: DataFrame) -> CountedRows:
    """Return the rows with an id and a finite, non-zero embedding, with their count and maximum `dimensions`."""
    is_finite = F.forall(
        "embedding", lambda value: value.isNotNull() & (F.abs(value) < math.inf)
    )
    is_valid = (
        F.col("vec_id").isNotNull()
        & is_finite
        & F.exists("embedding", lambda value: value != 0)
    )
    valid_df = vectors.select(F.col("vec_id").cast("bigint"), "embedding").where(
        is_valid
    )
    count, dimensions = valid_df.agg(F.count("*"), F.max(F.size("embedding"))).first()
    return CountedRows(valid_df, count, {"dimensions": dimensions or 1})


def unit_vectors(embeddings: pa.Array | pa.ChunkedArray, dimensions: int) -> np.ndarray:
    """Return the embeddings as a zero-padded, L2-normalized float64 matrix."""
    lengths = pc.list_value_length(embeddings).to_numpy()
    matrix = np.zeros((len(lengths), dimensions))
    matrix[np.arange(dimensions) < lengths[:, None]] = pc.list_flatten(
        embeddings
    ).to_numpy()
    # Scaling by a power of two is exact, and avoids overflow and underflow when squaring extreme components.
    matrix = np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])
    return matrix / np.sqrt(np.square(matrix).sum(axis=1, keepdims=True))


def rowwise_cosine(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the row-wise cosine of unit vectors. Unlike a matrix product, results do not depend on row position."""
    return (left * right).sum(axis=1)
