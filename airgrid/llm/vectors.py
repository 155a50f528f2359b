"""Tables of vectors: dropping broken ones and reading columns as matrices."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airgrid.sources.tables import read_table


def embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Id, vector and label of every row of the folder's embeddings."""
    return read_table(spark, folder, "embeddings").select("vec_id", "embedding", "label")


def finite_vectors(vectors: DataFrame) -> DataFrame:
    """Rows whose `embedding` is not null and holds neither null nor non-finite components."""
    broken = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return vectors.where(F.col("embedding").isNotNull() & ~broken)


def as_matrix(column: pa.Array) -> np.ndarray:
    """Equally long vectors as rows of doubles."""
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    width = len(flat) // max(1, len(column))
    if len(column) and not np.all(np.diff(column.offsets.to_numpy()) == width):
        raise ValueError("vectors of different lengths cannot be compared")
    return flat.reshape(len(column), width)
