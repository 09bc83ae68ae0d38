"""Column expressions and DataFrame utilities shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    octet_length,
    struct,
    transform,
    xxhash64,
)

from ratehouse.operators.lookups import broadcast_if_small
from ratehouse.sources.scratch import materialize

# Approximate amount of text a Python worker processes at once. Keeps arrays small regardless of partition size.
MAX_SLICE_BYTES = 1 << 20

# Per-row overhead, so that empty texts also count toward the slice size.
_ROW_BYTES = 16


def sanitize_text(text: Column | str = "text") -> Column:
    """Replace null with an empty string and invalid UTF-8 bytes with U+FFFD."""
    return make_valid_utf8(coalesce(text, lit("")))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once even if `body` references it for each element of an array."""
    return transform(array(value), lambda x: body(x))[0]


def row_key(docs: DataFrame) -> Column:
    """Build a (doc_id, text_hash) key that distinguishes rows with a null or duplicate `doc_id` by their text."""
    return struct(
        docs["doc_id"].cast("long").alias("doc_id"),
        xxhash64(docs["text"]).alias("text_hash"),
    )


def exclude_rows(docs: DataFrame, excluded_df: DataFrame) -> DataFrame:
    """Anti-join `docs` on `row_key` to a materialized table's `key` column. Broadcast if small to avoid a shuffle."""
    keys_df = broadcast_if_small(excluded_df.select("key"))
    return docs.join(keys_df, row_key(docs) == keys_df["key"], "left_anti")


def sample_texts(docs: DataFrame, max_rows: int, max_bytes: int) -> DataFrame:
    """Return (draw, text) for the distinct, untruncated texts with the lowest hashes, up to the row and byte limits.

    A hash threshold first filters the corpus to about twice `max_rows`, so no task collects more than that,
    regardless of the number of partitions.
    """
    fraction = min(1.0, 2 * max_rows / max(docs.count(), 1))
    hashed_df = docs.select(
        xxhash64(sanitize_text()).alias("draw"), sanitize_text().alias("text")
    )
    is_candidate = (col("draw") <= int(fraction * 2**64) - 2**63 - 1) & (
        octet_length("text") <= max_bytes
    )
    candidates_df = materialize(hashed_df.filter(is_candidate).distinct())
    lowest_hashes_df = (
        candidates_df.select("draw", octet_length("text").alias("size"))
        .orderBy("draw")
        .limit(max_rows)
    )
    cumulative_df = lowest_hashes_df.withColumn(
        "total", F.sum("size").over(Window.orderBy("draw"))
    )
    (max_hash,) = (
        cumulative_df.filter(col("total") <= max_bytes).agg(F.max("draw")).first()
    )
    return candidates_df.filter(col("draw") <= lit(max_hash))


def iter_slices(texts: pa.Array, max_bytes: int = MAX_SLICE_BYTES) -> Iterator[slice]:
    """Return contiguous row slices of `texts`, each at most `max_bytes` in size excluding its first text."""
    end_offsets = np.cumsum(
        pc.binary_length(texts).to_numpy().astype(np.int64) + _ROW_BYTES
    )
    starts = np.flatnonzero(np.diff(end_offsets // max_bytes, prepend=-1)).tolist()
    return map(slice, starts, [*starts[1:], len(texts)])


def map_text_batches(
    df: DataFrame,
    batch_fn: Callable[[pa.RecordBatch], Mapping],
    schema: str,
    max_bytes: int = MAX_SLICE_BYTES,
) -> DataFrame:
    """Apply `batch_fn`, which returns the columns of `schema`, to batch slices with a sanitized, non-null `text`."""

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in iter_slices(batch["text"], max_bytes):
                yield pa.RecordBatch.from_pydict(batch_fn(batch[row_slice]))

    return df.withColumn("text", sanitize_text()).mapInArrow(process_partition, schema)
