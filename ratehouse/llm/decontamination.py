"""Benchmark contamination detection using size-partitioned MinHash containment (Broder, 1997).

A short item in a long document has a very low Jaccard similarity, so fixed-length signatures would not collide.
As in LSH Ensemble (Zhu et al., VLDB 2016), items are therefore partitioned by shingle count, and each partition is
tuned to its largest item. An item's sketch is its k smallest shingle hashes. A document's sketch for a partition
is all of its hashes up to the partition's maximum hash, so it grows with the document.

A partition's k exceeds the number of shingles that a matching document may be missing. Every match must therefore
overlap the item's sketch, so there are no false negatives. Candidates are verified against the exact word shingles.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import reduce
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    lit,
    octet_length,
    pmod,
    sort_array,
    xxhash64,
)

from ratehouse.llm.arrays import (
    TokenizedTexts,
    lengths_to_offsets,
    is_group_start,
    segment_ids,
    concat_ranges,
    pad_segments,
    window_hashes,
)
from ratehouse.llm.corpus import map_text_batches, row_key, sanitize_text, exclude_rows
from ratehouse.operators.lookups import broadcast_if_small
from ratehouse.sources.scratch import materialize

SHINGLE_WORDS = 5
MIN_CONTAINMENT = 0.8
# The benchmark is split into blocks of about this much text. Each block requires one scan of the corpus.
BLOCK_BYTES = 16 << 20

# Minimum sketch overlap between a candidate and an item, so that a common phrase alone does not produce a candidate.
_EXTRA_SKETCH_HASHES = 3
_FILTER_BITS = 22
_MATCHES_SCHEMA = (
    "key struct<doc_id: long, text_hash: long>, item_id long, containment double"
)


def find_benchmark_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    min_containment: float = MIN_CONTAINMENT,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return (key, item_id, containment) for each document and each `benchmark` item (item_id, text) it contains.

    `key` is the document's `row_key`, and `containment` is the fraction of the item's distinct shingles found in it.
    Case, punctuation and whitespace are ignored. A text shorter than a shingle is treated as one shingle, so such an
    item matches only a document with exactly those words. Texts without words never match. Items are deduplicated by
    text, keeping the smallest id. The corpus is not shuffled.
    """
    if not 0 < min_containment <= 1:
        raise ValueError("min_containment must be above 0 and at most 1")
    grouped_by_text = benchmark.groupBy(sanitize_text().alias("text"))
    items_df = materialize(
        grouped_by_text.agg(F.min("item_id").cast("long").alias("item_id"))
    )
    num_blocks = (
        items_df.agg(F.sum(octet_length("text"))).first()[0] or 0
    ) // block_bytes + 1
    keyed_df = docs.select(row_key(docs).alias("key"), "text")
    match_dfs = []
    for block_idx in range(num_blocks):
        block_items = items_df.filter(
            pmod(xxhash64("text"), lit(num_blocks)) == block_idx
        ).toArrow()
        index = _ItemIndex(block_items, shingle_words, min_containment)
        match_dfs.append(
            materialize(map_text_batches(keyed_df, index.search, _MATCHES_SCHEMA))
        )
    return reduce(DataFrame.union, match_dfs)


def detect_contamination(
    docs: DataFrame, benchmark: DataFrame, **search_options
) -> DataFrame:
    """Return (doc_id, contaminated, n_items, item_ids, containment) for each row.

    `item_ids` is the sorted list of non-null matching item ids, and `containment` is the maximum over all matches.
    Clean rows get an empty list and 0. Rows with a null or duplicate id are each evaluated on their own text.
    `search_options` are passed to `find_benchmark_matches`.
    """
    matches_df = find_benchmark_matches(docs, benchmark, **search_options).distinct()
    summary_df = matches_df.groupBy("key").agg(
        count("*").alias("n_items"),
        collect_list("item_id").alias("ids"),
        F.max("containment").alias("containment"),
    )
    joined_df = docs.select(row_key(docs).alias("key")).join(
        broadcast_if_small(summary_df), "key", "left"
    )
    item_ids = sort_array(coalesce("ids", array())).alias("item_ids")
    return joined_df.select(
        "key.doc_id",
        col("n_items").isNotNull().alias("contaminated"),
        "n_items",
        item_ids,
        "containment",
    ).fillna(0, ["n_items", "containment"])


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, **search_options
) -> DataFrame:
    """Drop the rows that `detect_contamination` would flag as contaminated."""
    return exclude_rows(docs, find_benchmark_matches(docs, benchmark, **search_options))


class _SizePartition:
    """Inverted index from sorted sketch hashes to the items of one size class."""

    def __init__(
        self,
        items: np.ndarray,
        hashes: np.ndarray,
        offsets: np.ndarray,
        required: np.ndarray,
    ):
        sizes = np.diff(offsets)[items]
        max_missing = sizes - required[items]
        sketch_sizes = np.minimum(sizes, max_missing.max() + _EXTRA_SKETCH_HASHES)
        sketches = hashes[concat_ranges(offsets[items], sketch_sizes)]
        order = np.argsort(sketches)
        self.items = items
        self.hashes = sketches[order]
        self.members = segment_ids(sketch_sizes)[order]
        self.shared_at_least = sketch_sizes - max_missing
        self.smallest_document = required[items].min()

    def candidates(self, doc_hashes: np.ndarray) -> np.ndarray:
        """Return the items whose sketches sufficiently overlap `doc_hashes`, which must be sorted and distinct."""
        sketch = doc_hashes[: np.searchsorted(doc_hashes, self.hashes[-1], "right")]
        starts = np.searchsorted(self.hashes, sketch)
        hits = self.members[
            concat_ranges(
                starts, np.searchsorted(self.hashes, sketch, "right") - starts
            )
        ]
        members, overlap_counts = np.unique(hits, return_counts=True)
        return self.items[members[overlap_counts >= self.shared_at_least[members]]]


class _ItemIndex:
    """Search index over one block of benchmark items, partitioned into power-of-two size classes."""

    def __init__(self, items: pa.Table, shingle_words: int, min_containment: float):
        self.shingle_words = shingle_words
        self.min_containment = min_containment
        self.ids = items["item_id"].combine_chunks()
        self.words = TokenizedTexts.folded(items["text"].combine_chunks())
        item_indices, hashes = _shingle_hashes(self.words, shingle_words)
        order = np.lexsort((hashes, item_indices))
        order = order[is_group_start(item_indices[order], hashes[order])]
        sizes = np.bincount(item_indices[order], minlength=len(self.ids))
        required = np.maximum(
            np.ceil(sizes * min_containment - 1e-9).astype(np.int64), 1
        )
        size_classes = np.frexp(sizes)[1]
        self.partitions = [
            _SizePartition(
                np.flatnonzero(size_classes == size_class),
                hashes[order],
                lengths_to_offsets(sizes),
                required,
            )
            for size_class in np.unique(size_classes[sizes > 0])
        ]
        self.in_a_sketch = np.zeros(1 << _FILTER_BITS, bool)
        for partition in self.partitions:
            self.in_a_sketch[_filter_slots(partition.hashes)] = True

    def search(self, batch: pa.RecordBatch) -> dict:
        """Return the verified matches for a batch of documents."""
        words = TokenizedTexts.folded(batch["text"])
        matches = defaultdict(list)
        for doc_idx, item_indices in self._candidates(words):
            doc_shingles = _shingles(words.of_text(doc_idx), self.shingle_words)
            for item_idx in item_indices:
                item_shingles = _shingles(
                    self.words.of_text(item_idx), self.shingle_words
                )
                containment = len(item_shingles & doc_shingles) / len(item_shingles)
                if containment >= self.min_containment:
                    for name, value in (
                        ("document", doc_idx),
                        ("item", item_idx),
                        ("containment", containment),
                    ):
                        matches[name].append(value)
        return {
            "key": batch["key"].take(pa.array(matches["document"], pa.int64())),
            "item_id": self.ids.take(pa.array(matches["item"], pa.int64())),
            "containment": pa.array(matches["containment"], pa.float64()),
        }

    def _candidates(self, words: TokenizedTexts) -> Iterator[tuple[int, list[int]]]:
        doc_indices, hashes = _shingle_hashes(words, self.shingle_words)
        passes_filter = self.in_a_sketch[_filter_slots(hashes)]
        doc_indices = doc_indices[passes_filter]
        hashes = hashes[passes_filter]
        starts = np.flatnonzero(is_group_start(doc_indices))
        for doc_idx, doc_hashes in zip(
            doc_indices[starts].tolist(), np.split(hashes, starts[1:])
        ):
            unique_hashes = np.unique(doc_hashes)
            eligible_partitions = (
                part
                for part in self.partitions
                if words.counts[doc_idx] >= part.smallest_document
            )
            if items := [
                item
                for part in eligible_partitions
                for item in part.candidates(unique_hashes).tolist()
            ]:
                yield doc_idx, items


def _shingle_hashes(words: TokenizedTexts, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and hash of every shingle. Texts shorter than `width` are zero-padded."""
    padded_hashes, starts = pad_segments(words.hashes(), words.counts, width - 1)
    shingle_counts = np.maximum(words.counts - width + 1, words.counts > 0)
    return (
        segment_ids(shingle_counts),
        window_hashes(padded_hashes, width)[concat_ranges(starts, shingle_counts)],
    )


def _shingles(words: list[bytes], width: int) -> set[bytes]:
    return set(
        map(
            b" ".join,
            zip(
                *(
                    islice(words, offset, None)
                    for offset in range(min(width, len(words)))
                )
            ),
        )
    )


def _filter_slots(hashes: np.ndarray) -> np.ndarray:
    return hashes.view(np.int64) & ((1 << _FILTER_BITS) - 1)
