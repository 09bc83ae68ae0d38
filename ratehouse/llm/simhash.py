"""Near-duplicate detection using SimHash fingerprints (Charikar, STOC 2002) and a range join on their bit counts.

Each fingerprint is split into segments, whose popcounts form the coordinates of a grid point. Flipping one bit moves
the point by one step, so the Manhattan distance between two points is a lower bound on the Hamming distance between
their fingerprints. Each point is replicated to the cells within half the maximum distance, so any two points in range
share a cell. Joining on the cell yields candidate pairs, which are then verified exactly, with no false negatives.

Fingerprints are deduplicated before the join. If a cell still has too many, the segment width is halved, which splits
every cell. This bounds the number of candidates per fingerprint without changing the resulting pairs.
"""

from __future__ import annotations

from functools import reduce
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    coalesce,
    col,
    count,
    expr,
    min_by,
    shiftleft,
    shiftrightunsigned,
    struct,
    xxhash64,
)
from xxhash import xxh64_intdigest

from ratehouse.llm.corpus import map_text_batches, row_key, exclude_rows
from ratehouse.operators.components import find_component_roots
from ratehouse.operators.execution import get_shuffle_partitions
from ratehouse.operators.lookups import broadcast_if_small, lookup_join
from ratehouse.sources.scratch import materialize

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
# About 1 in 10^6 unrelated pairs becomes a candidate with 4-bit segments, and 1 in 10^10 with 2-bit segments. Narrower
# segments replicate each fingerprint to more cells.
SEGMENT_BITS = 4
# The segment width is halved if more fingerprints than this map to the same grid point.
MAX_CELL_POINTS = 64

_SEED = 42
_SHINGLE_BATCH_SIZE = 1 << 16


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return (doc_id, fingerprint, component_id) per row, labelling each connected component with its smallest id.

    Words are split on ASCII whitespace, and only A-Z is lowercased. A text shorter than a shingle is a single shingle.
    Null and blank texts have fingerprint 0 and are matched normally. Duplicate rows each produce an output row. Null
    ids sort last, so `component_id` is null only if every id in the group is null.
    """
    members = _assign_groups(docs, shingle_words, max_distance)
    return members.select(
        "key.doc_id",
        "fingerprint",
        coalesce("keeper", "key")["doc_id"].alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep only the row with the smallest id (nulls last) in each group from `find_near_duplicate_groups`.

    Ties are broken by a content hash, so the result is deterministic.
    """
    duplicates = _assign_groups(docs, shingle_words, max_distance).filter(
        "keeper IS NOT NULL"
    )
    key_counts = duplicates.groupBy(
        "key", (col("key") == col("keeper")).alias("stays")
    ).count()
    key_counts = materialize(key_counts.filter("NOT stays OR count > 1"))
    unique_docs = exclude_rows(docs, key_counts)
    tied_keys = key_counts.filter("stays").select("key")
    return (
        unique_docs
        if tied_keys.isEmpty()
        else unique_docs.union(_deduplicate_by_key(docs, broadcast_if_small(tied_keys)))
    )


def compute_fingerprints(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """Return (key, fingerprint) per row. A bit is set if it is set in over half of the shingles' XXH64 hashes."""

    def fingerprint_batch(batch: pa.RecordBatch) -> dict:
        texts = batch["text"].cast(pa.large_binary()).to_pylist()
        packed = b"".join(_compute_fingerprint(text, shingle_words) for text in texts)
        return {"key": batch["key"], "fingerprint": np.frombuffer(packed, "<i8")}

    keyed_docs = docs.select(row_key(docs).alias("key"), "text")
    return map_text_batches(
        keyed_docs,
        fingerprint_batch,
        "key struct<doc_id: long, text_hash: long>, fingerprint long",
    )


def find_near_duplicate_pairs(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    segment_bits: int = SEGMENT_BITS,
    max_cell_points: int = MAX_CELL_POINTS,
) -> DataFrame:
    """Return all (low, high) pairs of distinct `fingerprint` values within Hamming distance `max_distance`."""
    if segment_bits not in (1, 2, 4, 8, 16, 32):
        raise ValueError("a segment has 1, 2, 4, 8, 16 or 32 bits")
    points = materialize(fingerprints.select("fingerprint").distinct())
    while segment_bits > 1 and _max_cell_size(points, segment_bits) > max_cell_points:
        segment_bits //= 2
    # Repartition up front: the input is small, but each point explodes into dozens of rows.
    points = points.repartition(get_shuffle_partitions(points), "fingerprint")
    low_cells = _cells_around(points, max_distance // 2, segment_bits).toDF(
        "low", "cell"
    )
    high_cells = _cells_around(points, (max_distance + 1) // 2, segment_bits).toDF(
        "high", "cell"
    )
    hamming_distance = bit_count(col("low").bitwiseXOR(col("high")))
    candidate_pairs = low_cells.join(high_cells.hint("merge"), "cell").filter(
        "low < high"
    )
    return (
        candidate_pairs.filter(hamming_distance <= max_distance)
        .select("low", "high")
        .distinct()
    )


def grid_point(fingerprint: Column | str, segment_bits: int) -> Column:
    """Pack the fingerprint's grid coordinates into one long by replacing each segment with its popcount."""
    shifts = range(0, 64, segment_bits)
    segments = (
        shiftrightunsigned(fingerprint, shift).bitwiseAND((1 << segment_bits) - 1)
        for shift in shifts
    )
    popcounts = (
        shiftleft(bit_count(segment).cast("long"), shift)
        for segment, shift in zip(segments, shifts)
    )
    return reduce(lambda acc, x: acc.bitwiseOR(x), popcounts)


def _assign_groups(docs: DataFrame, shingle_words: int, max_distance: int) -> DataFrame:
    """Return (key, fingerprint, keeper) per row. `keeper` is the group's smallest key, or null for singletons."""
    fingerprints = materialize(compute_fingerprints(docs, shingle_words))
    roots = find_component_roots(
        find_near_duplicate_pairs(fingerprints, max_distance)
    ).toDF("fingerprint", "root")
    members = lookup_join(fingerprints, roots, ["fingerprint"], "key").withColumn(
        "root", coalesce("root", "fingerprint")
    )
    members = materialize(members)
    canonical_key = min_by("key", struct(col("key.doc_id").isNull(), "key"))
    groups = members.groupBy("root").agg(
        canonical_key.alias("keeper"), count("*").alias("size")
    )
    return lookup_join(
        members, materialize(groups.filter("size > 1").drop("size")), ["root"], "key"
    ).drop("root")


def _compute_fingerprint(text: bytes, shingle_words: int) -> bytes:
    words = text.lower().split()
    shingles = zip(
        *(
            islice(words, offset, None)
            for offset in range(min(shingle_words, len(words)))
        )
    )
    hashes = np.fromiter(
        map(xxh64_intdigest, map(b" ".join, shingles), repeat(_SEED)), "<u8"
    )
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _SHINGLE_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.int32)
    return np.packbits(2 * bit_counts > len(hashes)).tobytes()


def _max_cell_size(points: DataFrame, segment_bits: int) -> int:
    return (
        points.groupBy(grid_point("fingerprint", segment_bits))
        .count()
        .agg(F.max("count"))
        .first()[0]
        or 0
    )


def _cells_around(points: DataFrame, radius: int, segment_bits: int) -> DataFrame:
    """Return (fingerprint, cell) for every cell within Manhattan distance `radius` of the fingerprint's grid point."""
    cells = points.select(
        "fingerprint", grid_point("fingerprint", segment_bits).alias("cell")
    )
    moves = [
        (0, 0),
        *((shift, step) for shift in range(0, 64, segment_bits) for step in (-1, 1)),
    ]
    exploded_moves = expr(
        f"inline(array({', '.join(map(str, moves))})) AS (shift, step)"
    )
    popcount = expr("shiftrightunsigned(cell, shift)").bitwiseAND(
        (1 << segment_bits) - 1
    )
    next_cell = expr("cell ^ shiftleft(count ^ (count + step), shift)")
    for _ in range(radius):
        expanded = cells.select("*", exploded_moves).withColumn("count", popcount)
        cells = expanded.filter(f"count + step BETWEEN 0 AND {segment_bits}").select(
            "fingerprint", next_cell.alias("cell")
        )
        if radius > 1:
            cells = cells.distinct()
    return cells


def _deduplicate_by_key(docs: DataFrame, keys: DataFrame) -> DataFrame:
    duplicates = docs.join(keys, row_key(docs) == keys["key"], "left_semi")
    keyed_rows = duplicates.select(row_key(docs).alias("key"), struct("*").alias("row"))
    canonical_row = min_by("row", xxhash64(col("row").cast("string")))
    return keyed_rows.groupBy("key").agg(canonical_row.alias("row")).select("row.*")
