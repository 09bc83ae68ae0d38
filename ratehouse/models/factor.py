"""Market factor of all rouble rates: the leading singular vector of the currency-by-day return matrix.

The matrix stays distributed. Each task multiplies its rows by a block of basis vectors, and only the sum of the
partial products, whose size depends only on the number of days, is collected to the driver.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from ratehouse.operators.vectors import (
    Vectors,
    matrix_to_column,
    column_to_matrix,
    build_return_vectors,
)
from ratehouse.schemas import STAGE_RATES
from ratehouse.sources.datasets import read_table

# Number of basis vectors per iteration. A calendar of up to this many days is solved exactly in a single pass.
BLOCK_WIDTH = 640

_TOLERANCE = 1e-12
_MAX_ITERATIONS = 1_000


def compute_leading_eigenvector(
    vectors: Vectors, block_width: int = BLOCK_WIDTH
) -> np.ndarray:
    """Compute the leading unit eigenvector of X'X by subspace iteration, where the rows of X are the vectors."""
    initial_basis = np.random.default_rng(0).standard_normal(
        (vectors.length, min(block_width, vectors.length))
    )
    basis = np.linalg.qr(initial_basis).Q
    for _ in range(_MAX_ITERATIONS):
        product = _multiply_gram_matrix(vectors, basis)
        eigenvalues, eigenvectors = np.linalg.eigh(basis.T @ product)
        eigenvalue = eigenvalues[-1]
        eigenvector = eigenvectors[:, -1]
        if (
            np.linalg.norm(product @ eigenvector - eigenvalue * (basis @ eigenvector))
            <= _TOLERANCE * eigenvalue
        ):
            return basis @ eigenvector
        basis = np.linalg.qr(product).Q
    raise RuntimeError("no single factor stands out; try a greater block_width")


def compute_factor_exposures(
    quotes: DataFrame, block_width: int = BLOCK_WIDTH
) -> DataFrame:
    """Compute each currency's exposure to the market factor and the share of its variation that the factor explains."""
    vectors = build_return_vectors(quotes)
    factor = (
        compute_leading_eigenvector(vectors, block_width)
        if vectors.length
        else np.zeros(0)
    )

    def project_onto_factor(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            matrix = column_to_matrix(batch["vector"])
            exposure = matrix @ factor
            share = np.minimum(exposure**2 / np.square(matrix).sum(axis=1), 1.0)
            yield pa.record_batch(
                {
                    "char_code": batch["char_code"],
                    "exposure": exposure,
                    "explained_share": share,
                }
            )

    exposures = vectors.rows.mapInArrow(
        project_onto_factor, "char_code string, exposure double, explained_share double"
    )
    # The sign of a singular vector is arbitrary, so choose it to make the total exposure non-negative.
    sign = exposures.select(when(F.sum("exposure") < 0, -1).otherwise(1)).scalar()
    return exposures.withColumn("exposure", col("exposure") * sign)


def market_factor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the market factor exposure of each currency in the stage table."""
    return compute_factor_exposures(read_table(spark, data_dir, STAGE_RATES))


def _multiply_gram_matrix(vectors: Vectors, basis: np.ndarray) -> np.ndarray:
    """Compute X'X times `basis`, where the rows of X are the vectors."""

    def compute_partial_product(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        total = np.zeros(basis.shape)
        for batch in batches:
            matrix = column_to_matrix(batch["vector"])
            total += matrix.T @ (matrix @ basis)
        yield pa.record_batch(
            {"day": np.arange(len(total)), "vector": matrix_to_column(total)}
        )

    def sum_partials(group: pa.Table) -> pa.Table:
        return pa.table(
            {
                "day": group["day"][:1],
                "vector": [column_to_matrix(group["vector"]).sum(axis=0).tobytes()],
            }
        )

    # Coalesce to one partial product per core to bound the size of each day's group.
    num_cores = vectors.rows.sparkSession.sparkContext.defaultParallelism
    schema = "day bigint, vector binary"
    partials = (
        vectors.rows.select("vector")
        .coalesce(num_cores)
        .mapInArrow(compute_partial_product, schema)
    )
    product = (
        partials.groupBy("day")
        .applyInArrow(sum_partials, schema)
        .toArrow()
        .sort_by("day")
    )
    return (
        column_to_matrix(product["vector"]) if len(product) else np.zeros(basis.shape)
    )
