"""Removing passages that an earlier document already has, by difference-cover anchors.

A difference cover modulo a period holds two residues for every difference (Burkhardt and Kärkkäinen, CPM 2003). So
wherever two copies of a passage start, within one period both stand on a cover position at the same time. Only the
short windows at those positions, the anchors, are hashed and shuffled. Shared anchors are then extended in two steps:

1. Each anchor carries a hash of its reach, which is all the full windows around it. If an earlier document has the
   same reach, the anchor is *settled*: it lies deep inside a copy, and its whole reach goes.
2. Anchors that are shared in different surroundings are *open*. A match may end there, so the windows around them,
   and only these, are compared one by one.

No step pairs occurrences with each other. A passage that recurs within a slice of documents is settled there, and the
slice sends a single row under that passage's key, so the commonest passage doesn't pile up in one task.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial
from math import isqrt

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    flatten,
    lit,
    when,
    xxhash64,
)
from xxhash import xxh3_128_digest

from ratehouse.llm.arrays import (
    TokenizedTexts,
    lengths_to_offsets,
    to_list_array,
    mix64,
    is_group_start,
    segment_ids,
    concat_ranges,
    segment_sums,
    pad_segments,
    window_hashes,
)
from ratehouse.llm.corpus import map_text_batches
from ratehouse.operators.constraints import find_duplicate_keys
from ratehouse.sources.scratch import materialize

WINDOW_WORDS = 13

# Perfect difference sets by their modulus. No cover of these periods is smaller.
_PERFECT_COVERS = {
    3: (0, 1),
    7: (0, 1, 3),
    13: (0, 1, 3, 9),
    21: (0, 1, 4, 14, 16),
    31: (0, 1, 3, 8, 12, 18),
    57: (0, 1, 3, 13, 32, 36, 43, 52),
}

# A row is known by its place in the order of documents, and among rows of one id by a hash of its text.
_ROW_ID_COLUMNS = ["rank", "variant"]
_MAX_RANK = (1 << 63) - 1

# Anchors that collide are merely opened for nothing. With 48 bits, a few percent of them are in 100 TB of text.
_ANCHOR_MASK = np.uint64(0xFFFF_FFFF_FFFF_0000)


@dataclass(frozen=True)
class DifferenceCover:
    """Where anchors stand, and how long they are, so that every pair of equal windows shares an aligned one."""

    window_words: int
    period: int

    @classmethod
    def for_window(cls, window_words: int) -> DifferenceCover:
        """The cover whose anchors are half a window long, and so still rarely meet by chance."""
        return cls(window_words, (window_words + 1) // 2)

    @property
    def anchor_words(self) -> int:
        return self.window_words - self.period + 1

    @property
    def residues(self) -> tuple[int, ...]:
        if self.period in _PERFECT_COVERS:
            return _PERFECT_COVERS[self.period]
        # A run of residues, and the multiples of its length up to half the period.
        run = isqrt(self.period // 2) + 1
        return tuple(
            sorted(
                {
                    each % self.period
                    for each in (*range(run), *range(0, self.period // 2 + run, run))
                }
            )
        )


def remove_repeated_passages(
    docs: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """(doc_id, text, n_words, n_removed, removed) for each row, without the words that an earlier document has.

    A word goes if it lies in a window of `window_words` words that also occurs in a document with a smaller id.
    Words stand between ASCII white space and are compared unchanged, by hashes of 112 or 128 bits. `text` is the kept
    words joined by single spaces, and `removed` lists the (start, end) word positions of what went, end exclusive.

    Null and blank texts have no words. Rows with the same id take nothing from each other, nor does a text from
    itself. A null id comes after all others.
    """
    cover = DifferenceCover.for_window(window_words)
    rows = _with_row_ids(docs)
    anchors = materialize(_find_shared_anchors(rows, cover), free_shuffles=True)
    # Both joins take the same columns from the same side, so that they share one shuffle of the texts.
    windows = _map_sorted_batches(
        rows.join(anchors.where(F.size("open") > 0), _ROW_ID_COLUMNS),
        partial(_hash_candidate_windows, cover),
        "high long, low long, rank long, variant long, settled boolean, positions array<int>",
    )
    earliest = F.min("rank").over(Window.partitionBy("high", "low"))
    repeats = windows.withColumn("later", col("rank") > earliest).where(
        "settled OR later"
    )
    starts = repeats.groupBy(*_ROW_ID_COLUMNS).agg(
        flatten(collect_set("positions")).alias("repeats")
    )
    return map_text_batches(
        rows.join(anchors.drop("open"), _ROW_ID_COLUMNS, "left").join(
            starts, _ROW_ID_COLUMNS, "left"
        ),
        partial(_remove_duplicate_spans, cover),
        "doc_id long, text string, n_words long, n_removed long, removed array<struct<start: long, end: long>>",
    )


def _with_row_ids(docs: DataFrame) -> DataFrame:
    """Add the `_ROW` columns. Every anchor carries them, so the variant is left at zero if all ids differ."""
    rows = docs.select(col("doc_id").cast("long"), "text").withColumn(
        "rank", coalesce("doc_id", lit(_MAX_RANK))
    )
    variant = (
        xxhash64("text")
        if find_duplicate_keys(rows, ["rank"]).count()
        else lit(0).cast("long")
    )
    return rows.withColumn("variant", variant)


def _map_sorted_batches(
    rows: DataFrame, compute: Callable[[pa.RecordBatch], dict], schema: str
) -> DataFrame:
    """Where a slice sends a row depends on its other rows. Sorted, a task that is run again sends each the same way."""
    return map_text_batches(
        rows.sortWithinPartitions(*_ROW_ID_COLUMNS), compute, schema
    )


def _find_shared_anchors(rows: DataFrame, cover: DifferenceCover) -> DataFrame:
    """For each row that has any, the word positions of its `settled` and of its `open` anchors."""
    anchors = _map_sorted_batches(
        rows.drop("doc_id"),
        partial(_extract_anchors, cover),
        "anchor long, reach long, position int, settled boolean, contested boolean, rank long, variant long",
    )
    same_anchor = Window.partitionBy("anchor")
    same_reach = Window.partitionBy("anchor", "reach")
    shared = anchors.withColumn("met", count("*").over(same_anchor) > 1).where(
        "met OR settled OR contested"
    )
    judged = shared.withColumn(
        "settled", col("settled") | (col("rank") > F.min("rank").over(same_reach))
    )
    has_rival = (count_if(~col("settled")).over(same_anchor) > 1) | bool_or(
        "contested"
    ).over(same_anchor)
    marked = judged.withColumn("open", ~col("settled") & has_rival).where(
        "settled OR open"
    )
    positions = [
        collect_set(when(col(state), col("position"))).alias(state)
        for state in ("settled", "open")
    ]
    return marked.groupBy(*_ROW_ID_COLUMNS).agg(*positions)


def _extract_anchors(cover: DifferenceCover, rows: pa.RecordBatch) -> dict:
    """A slice's anchors: `settled` if the slice itself shows it, and `contested` if it has an unsettled rival."""
    words = TokenizedTexts.verbatim(rows["text"])
    places = np.where(
        words.counts >= cover.window_words, words.counts - cover.anchor_words + 1, 0
    )
    row, position = segment_ids(places), concat_ranges(np.zeros_like(places), places)
    on_cover = np.isin(np.arange(cover.period), cover.residues)[position % cover.period]
    row, position = row[on_cover], position[on_cover]
    margin = cover.period - 1
    hashes, starts = pad_segments(words.hashes(), words.counts, margin)
    anchor = (
        window_hashes(hashes, cover.anchor_words)[starts[row] + position] & _ANCHOR_MASK
    )
    reach = window_hashes(hashes, cover.window_words + margin)[
        starts[row] + position - margin
    ]

    rank = rows["rank"].to_numpy()[row]
    settled, contested = np.zeros((2, len(anchor)), bool)
    recurring = np.flatnonzero(pd.Index(anchor).duplicated(keep=False))
    settled[recurring] = _has_earlier_occurrence(
        rank[recurring], anchor[recurring], reach[recurring]
    )
    rivals = recurring[~settled[recurring]]
    contested[rivals] = pd.Index(anchor[rivals]).duplicated(keep=False)
    # One occurrence speaks for the slice. The others know their state already, and are salted to go anywhere.
    spoken_for = np.append(
        np.flatnonzero(settled), rivals[pd.Index(anchor[rivals]).duplicated()]
    )
    anchor[spoken_for] = (
        _compute_salts(rows, row[spoken_for], position[spoken_for]) & _ANCHOR_MASK
    )
    return {
        "anchor": anchor.view(np.int64),
        "reach": reach.view(np.int64),
        "position": position.astype(np.int32),
        "settled": settled,
        "contested": contested,
        **{name: rows[name].take(row) for name in _ROW_ID_COLUMNS},
    }


def _hash_candidate_windows(cover: DifferenceCover, rows: pa.RecordBatch) -> dict:
    """The digests of the windows around open anchors, each under the earliest row of the slice that has it.

    The slice's other occurrences are repeats for certain, and leave as one settled row per document.
    """
    words = TokenizedTexts.verbatim(rows["text"])
    is_open, is_settled = (
        _anchor_window_mask(cover, words, rows[state]) for state in ("open", "settled")
    )
    starts = np.flatnonzero(is_open & ~is_settled)
    row = segment_ids(words.counts)[starts]
    high, low = _compute_digests(words, starts, cover.window_words)
    settled = _has_earlier_occurrence(rows["rank"].to_numpy()[row], high, low)
    high[settled], low[settled] = (
        rows[name].to_numpy()[row[settled]] for name in _ROW_ID_COLUMNS
    )
    order = np.lexsort((low, high, row))
    firsts = np.flatnonzero(is_group_start(row[order], high[order], low[order]))
    sent = order[firsts]
    return {
        "high": high[sent],
        "low": low[sent],
        **{name: rows[name].take(row[sent]) for name in _ROW_ID_COLUMNS},
        "settled": settled[sent],
        "positions": to_list_array(
            (starts - words.bounds[row])[order].astype(np.int32),
            np.append(firsts, len(order)),
        ),
    }


def _remove_duplicate_spans(cover: DifferenceCover, rows: pa.RecordBatch) -> dict:
    words = TokenizedTexts.verbatim(rows["text"])
    repeats = _anchor_window_mask(cover, words, rows["settled"])
    row, position = _explode_positions(rows["repeats"])
    repeats[words.bounds[row] + position] = True
    starts = np.flatnonzero(repeats)
    gone = _interval_mask(starts, starts + cover.window_words, len(words.starts))
    n_removed = segment_sums(gone, words.bounds)
    kept = to_list_array(
        words.strings(np.flatnonzero(~gone)),
        lengths_to_offsets(words.counts - n_removed),
    )
    row = segment_ids(words.counts)
    edges = np.append(np.flatnonzero(is_group_start(gone, row)), len(gone))
    runs = np.flatnonzero(gone[edges[:-1]])
    row = row[edges[runs]]
    spans = [edges[runs] - words.bounds[row], edges[runs + 1] - words.bounds[row]]
    return {
        "doc_id": rows["doc_id"],
        "text": pc.binary_join(kept, " "),
        "n_words": words.counts,
        "n_removed": n_removed,
        "removed": to_list_array(
            pa.StructArray.from_arrays(spans, ["start", "end"]),
            lengths_to_offsets(np.bincount(row, minlength=len(rows))),
        ),
    }


def _compute_digests(
    words: TokenizedTexts, starts: np.ndarray, width: int
) -> np.ndarray:
    """Both halves of the XXH3-128 of the `width` words from each start, joined by single spaces."""
    everything = to_list_array(
        words.strings(np.arange(len(words.starts))), np.array([0, len(words.starts)])
    )
    joined = pc.binary_join(everything, " ")[0].as_buffer().to_pybytes()
    offsets = lengths_to_offsets(words.ends - words.starts + 1)
    windows = map(
        joined.__getitem__,
        map(slice, offsets[starts].tolist(), (offsets[starts + width] - 1).tolist()),
    )
    return (
        np.fromiter(map(xxh3_128_digest, windows), "V16", len(starts))
        .view(np.int64)
        .reshape(-1, 2)
        .T
    )


def _anchor_window_mask(
    cover: DifferenceCover, words: TokenizedTexts, anchors: pa.Array
) -> np.ndarray:
    """For each word, whether a window starts there that holds one of its text's listed anchors."""
    row, anchor = _explode_positions(anchors)
    lowest = words.bounds[row] + np.maximum(anchor - cover.period + 1, 0)
    highest = words.bounds[row] + np.minimum(
        anchor, words.counts[row] - cover.window_words
    )
    return _interval_mask(lowest, highest + 1, len(words.starts))


def _has_earlier_occurrence(rank: np.ndarray, *key: np.ndarray) -> np.ndarray:
    """Whether each element's key also occurs with a lower rank."""
    order = np.lexsort((rank, *key))
    opens = is_group_start(*(part[order] for part in key))
    later = np.empty(len(rank), bool)
    later[order] = rank[order] > rank[order][opens][np.cumsum(opens) - 1]
    return later


def _explode_positions(positions: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The row and the value of every element of a column of lists."""
    return (
        segment_ids(pc.list_value_length(positions).fill_null(0).to_numpy()),
        positions.flatten().to_numpy(),
    )


def _interval_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Whether each of `size` places lies in one of the intervals."""
    return (
        np.cumsum(
            np.bincount(starts, minlength=size + 1)
            - np.bincount(ends, minlength=size + 1)
        )[:size]
        > 0
    )


def _compute_salts(
    rows: pa.RecordBatch, row: np.ndarray, position: np.ndarray
) -> np.ndarray:
    identity = rows["rank"].to_numpy() ^ rows["variant"].to_numpy()
    return mix64(mix64(identity.view(np.uint64))[row] + position.view(np.uint64))
