"""Cosine similarity self-join using locality-sensitive hashing (LSH), with the same false negative bound at any scale.

1. Random hyperplanes give each vector a signature in each of several hash tables (Charikar, STOC 2002). Only vectors
   with equal signatures are compared, and there are enough tables that similar ones likely collide in at least one.
2. Signatures are hashed into buckets, which are split into tiles of bounded size. Skewed buckets get more tiles.
3. Each task prefilters a pair of tiles by matrix multiplication, using half-precision vectors to reduce shuffle size.
4. The few remaining candidates are joined to their full-precision vectors and compared exactly.

Only pairs that meet the threshold are materialized as rows.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    explode,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    xxhash64,
)

from ratehouse.operators.lookups import lookup_join
from ratehouse.operators.vectors import Vectors, matrix_to_column, column_to_matrix
from ratehouse.sources.scratch import materialize

# Maximum vectors per tile, and the block size used when multiplying one tile by another.
TILE_VECTORS = 16_384
STRIP_VECTORS = 256

# Rare signatures share buckets of about this size, at which comparisons cost less than the per-group overhead.
POOL_VECTORS = 256

# Shuffling one vector costs about as much as this many comparisons.
_COPY_COST = 1_000

# Probability that unrelated currencies fall on the same side of a hyperplane; above 0.5 as all are quoted in roubles.
_RANDOM_BIT_MATCH_PROBABILITY = 0.65

# Half precision changes a cosine by at most 2^-10, so with twice that margin the prefilter has no false negatives.
_PREFILTER_MARGIN = 2e-3

_SIGNATURE_BITS = range(8, 63)
_TILE_PAIR_KEY = ("bucket", "low", "high")


class LshConfig(NamedTuple):
    """LSH parameters: the number of hash `tables` and of `bits` (hyperplanes) per signature."""

    bits: int
    tables: int

    @classmethod
    def cheapest(
        cls, count: int, threshold: float, false_negative_rate: float
    ) -> LshConfig:
        """Return the lowest-cost config for `count` vectors that stays within `false_negative_rate` at the threshold.

        Larger inputs get longer signatures, and enough additional tables to maintain that rate.
        """
        bit_match_prob = 1 - math.acos(threshold - _PREFILTER_MARGIN) / math.pi
        tables_by_bits = {
            bits: math.log(false_negative_rate) / math.log1p(-(bit_match_prob**bits))
            for bits in _SIGNATURE_BITS
        }
        configs = [
            cls(bits, math.ceil(tables)) for bits, tables in tables_by_bits.items()
        ]
        return min(
            configs,
            key=lambda config: config.tables
            * (_COPY_COST + count * _RANDOM_BIT_MATCH_PROBABILITY**config.bits / 2),
        )


def find_similar_pairs(
    vectors: Vectors, threshold: float, lsh_config: LshConfig
) -> DataFrame:
    """Return (code_a, code_b, similarity) for pairs whose cosine similarity meets `threshold`, with code_a < code_b.

    To avoid duplicates, each pair is emitted only by the first hash table in which its signatures collide.
    """

    def emit_pairs(
        rows: pa.RecordBatch, idx_a: np.ndarray, idx_b: np.ndarray, cosines: np.ndarray
    ) -> dict:
        signatures = rows["signatures"].flatten().to_numpy().reshape(len(rows), -1)
        for prior_signatures in signatures.T[
            : rows["bucket"][0].as_py() % lsh_config.tables
        ]:
            is_new = prior_signatures[idx_a] != prior_signatures[idx_b]
            idx_a = idx_a[is_new]
            idx_b = idx_b[is_new]
            cosines = cosines[is_new]
        codes = rows["char_code"]
        return {
            "code_a": codes.take(idx_a),
            "code_b": codes.take(idx_b),
            "similarity": np.minimum(cosines, 1.0),
        }

    return _compare_candidates(
        vectors,
        threshold,
        lsh_config,
        emit_pairs,
        "code_a string, code_b string, similarity double",
    )


def find_similarity_edges(
    vectors: Vectors, threshold: float, lsh_config: LshConfig
) -> DataFrame:
    """Return a sparse set of (code_a, code_b) edges with the same connected components as `find_similar_pairs`.

    Each task links a vector only to the lowest reachable code, which avoids emitting every pair in a large cluster.
    """

    def emit_edges(
        rows: pa.RecordBatch, idx_a: np.ndarray, idx_b: np.ndarray, _: np.ndarray
    ) -> dict:
        codes = rows["char_code"]
        roots = _label_connected_components(len(rows), idx_a, idx_b)
        non_root_idx = np.flatnonzero(roots != np.arange(len(codes)))
        return {
            "code_a": codes.take(roots[non_root_idx]),
            "code_b": codes.take(non_root_idx),
        }

    return _compare_candidates(
        vectors, threshold, lsh_config, emit_edges, "code_a string, code_b string"
    )


def _with_signatures(vectors: Vectors, lsh_config: LshConfig) -> Vectors:
    """Add each vector's LSH `signatures` and its `sketch`, an L2-normalized half-precision copy."""
    num_dims = vectors.length
    bits = lsh_config.bits
    tables = lsh_config.tables

    def compute_signatures(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        hyperplanes = np.random.default_rng(0).standard_normal((tables, num_dims, bits))
        for batch in batches:
            unit_vectors = _normalize_rows(batch["vector"])
            signatures = np.column_stack(
                [
                    (unit_vectors @ projection > 0) @ (1 << np.arange(bits))
                    for projection in hyperplanes
                ]
            )
            with_sketch = batch.append_column(
                "sketch", matrix_to_column(unit_vectors.astype(np.float16))
            )
            yield with_sketch.append_column("signatures", pa.array(list(signatures)))

    schema = "char_code string, vector binary, sketch binary, signatures array<bigint>"
    return vectors._replace(
        rows=materialize(vectors.rows.mapInArrow(compute_signatures, schema))
    )


def _assign_buckets(hashed_vectors: Vectors, tables: int) -> DataFrame:
    """Return one row per vector and hash table, with its sketch, `signature`, `bucket` and number of bucket `tiles`."""
    buckets_per_table = hashed_vectors.size // POOL_VECTORS + 1
    exploded = hashed_vectors.rows.select(
        "char_code", "sketch", posexplode("signatures").alias("table", "signature")
    )
    exploded = exploded.withColumn(
        "bucket", pmod(xxhash64("signature"), buckets_per_table) * tables + col("table")
    )
    skewed_buckets = (
        exploded.groupBy("bucket")
        .agg(ceil(F.count("*") / TILE_VECTORS).alias("tiles"))
        .filter("tiles > 1")
    )
    return lookup_join(
        exploded, materialize(skewed_buckets), ["bucket"], "char_code"
    ).fillna(1, "tiles")


def _prefilter_candidates(
    hashed_vectors: Vectors, threshold: float, lsh_config: LshConfig
) -> DataFrame:
    """For each tile pair (`low`, `high`) in a bucket, return the codes that may have a match in the other tile."""

    def filter_tile_pair(rows: pa.Table) -> pa.Table:
        rows, is_candidate = rows.sort_by("signature"), np.zeros(len(rows), dtype=bool)
        for left_idx, right_idx, cosines in _iter_cosine_blocks(
            rows, column_to_matrix(rows["sketch"], np.float16).astype(np.float32)
        ):
            is_match = cosines >= threshold - _PREFILTER_MARGIN
            is_candidate[left_idx[is_match.any(axis=1)]] = is_candidate[
                right_idx[is_match.any(axis=0)]
            ] = True
        return rows.drop_columns("sketch").filter(is_candidate)

    num_tiles = col("tiles")
    tiled = _assign_buckets(hashed_vectors, lsh_config.tables).withColumn(
        "tile", pmod(xxhash64("char_code"), num_tiles)
    )
    paired = tiled.withColumn(
        "partner", explode(sequence(lit(0), num_tiles - 1))
    ).withColumns(
        {"low": least("tile", "partner"), "high": greatest("tile", "partner")}
    )
    # Repartition explicitly: if the rows are already partitioned by bucket, a skewed bucket would stay in one task.
    tile_pair_rows = paired.select(
        *_TILE_PAIR_KEY, "tile", "signature", "char_code", "sketch"
    ).repartition(*_TILE_PAIR_KEY)
    return tile_pair_rows.groupBy(*_TILE_PAIR_KEY).applyInArrow(
        filter_tile_pair, tile_pair_rows.drop("sketch").schema
    )


def _compare_candidates(
    vectors: Vectors,
    threshold: float,
    lsh_config: LshConfig,
    emit: Callable[..., dict],
    schema: str,
) -> DataFrame:
    """Compare candidates exactly. `emit` gets the rows, each match's lower and higher code indices, and the cosines."""

    def compare_tile_pair(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        rows = pa.concat_batches(list(batches)).sort_by(
            [("signature", "ascending"), ("char_code", "ascending")]
        )
        for left_idx, right_idx, cosines in _iter_cosine_blocks(
            rows, _normalize_rows(rows["vector"])
        ):
            i, j = np.nonzero(cosines >= threshold)
            idx_a = np.minimum(left_idx[i], right_idx[j])
            idx_b = np.maximum(left_idx[i], right_idx[j])
            yield pa.record_batch(emit(rows, idx_a, idx_b, cosines[i, j]))

    hashed_vectors = _with_signatures(vectors, lsh_config)
    candidates = _prefilter_candidates(hashed_vectors, threshold, lsh_config).join(
        hashed_vectors.rows.drop("sketch"), "char_code"
    )
    return candidates.groupBy(*_TILE_PAIR_KEY).applyInArrow(compare_tile_pair, schema)


def _iter_cosine_blocks(
    rows: pa.Table | pa.RecordBatch, unit_vectors: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield (row indices, column indices, cosines) for each block of the similarity matrix between two tiles.

    `rows` must be sorted by signature, so that each block is multiplied only by the vectors in its signature range.
    """
    tile_ids = rows["tile"].to_numpy()
    low_tile = rows["low"][0].as_py()
    high_tile = rows["high"][0].as_py()
    signatures = rows["signature"].to_numpy()
    left_idx = np.flatnonzero(tile_ids == low_tile)
    right_idx = np.flatnonzero(tile_ids == high_tile)
    for start in range(0, len(left_idx), STRIP_VECTORS):
        block_idx = left_idx[start : start + STRIP_VECTORS]
        candidate_idx = right_idx[
            (signatures[right_idx] >= signatures[block_idx[0]])
            & (signatures[right_idx] <= signatures[block_idx[-1]])
        ]
        is_pair = signatures[block_idx, None] == signatures[candidate_idx]
        if low_tile == high_tile:
            is_pair &= block_idx[:, None] < candidate_idx
        yield block_idx, candidate_idx, np.where(
            is_pair, unit_vectors[block_idx] @ unit_vectors[candidate_idx].T, -np.inf
        )


def _normalize_rows(vectors: pa.Array) -> np.ndarray:
    matrix = column_to_matrix(vectors)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _label_connected_components(
    count: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Label each of `count` nodes with the lowest index in its connected component, given edges (`src`, `dst`)."""
    roots = np.arange(count)
    while len(src):
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while (roots[roots] != roots).any():
            roots = roots[roots]
        src, dst = roots[src], roots[dst]
        src, dst = src[src != dst], dst[src != dst]
    return roots
