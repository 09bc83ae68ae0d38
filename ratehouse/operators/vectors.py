"""Date-aligned return vectors, one per currency, for linear algebra within Spark tasks."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import unix_date

from ratehouse.operators.series import MIN_OBSERVATIONS, compute_clean_returns
from ratehouse.operators.series_batches import SeriesBatch, map_series
from ratehouse.sources.scratch import materialize


class Vectors(NamedTuple):
    """`size` rows of (char_code, vector). Each vector packs `length` doubles as binary, so Spark never parses them."""

    rows: DataFrame
    size: int
    length: int


def column_to_matrix(
    vectors: pa.Array | pa.ChunkedArray, dtype: type = np.float64
) -> np.ndarray:
    """Deserialize a non-empty binary column into a matrix with one row per vector."""
    return np.frombuffer(b"".join(vectors.to_pylist()), dtype).reshape(len(vectors), -1)


def matrix_to_column(matrix: np.ndarray) -> pa.Array:
    """Serialize the rows of a matrix into a binary column."""
    return pa.array([row.tobytes() for row in matrix], pa.binary())


def build_return_vectors(quotes: DataFrame) -> Vectors:
    """Build a return vector for each currency with enough observations and at least one nonzero return.

    Missing days are filled with 0. The result is materialized to shared storage because callers scan it repeatedly.
    """
    # Safe to collect: one integer per quoted date, regardless of the number of currencies.
    calendar = np.sort(
        [day for (day,) in quotes.select(unix_date("rate_date")).distinct().collect()]
    )

    def vectorize_batch(batch: SeriesBatch) -> dict:
        series_mask = (batch.lengths >= MIN_OBSERVATIONS) & (
            batch.total(batch.returns != 0) > 0
        )
        row_mask = series_mask[batch.series]
        day_idx = np.searchsorted(calendar, batch.days[row_mask])
        matrix = np.zeros((series_mask.sum(), len(calendar)))
        matrix[(np.cumsum(series_mask) - 1)[batch.series[row_mask]], day_idx] = (
            batch.returns[row_mask]
        )
        return {
            "char_code": batch.codes.filter(series_mask),
            "vector": matrix_to_column(matrix),
        }

    vectors_df = materialize(
        map_series(
            compute_clean_returns(quotes),
            vectorize_batch,
            "char_code string, vector binary",
        )
    )
    return Vectors(vectors_df, vectors_df.count(), len(calendar))
