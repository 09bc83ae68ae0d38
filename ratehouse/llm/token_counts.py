"""Counting tokens without writing them, by dynamic programming over a trie of pre-tokens.

The best segmentation of a prefix doesn't depend on what follows (Kudo, ACL 2018). So the distinct pre-tokens of a
slice of documents are inserted in a trie, and each node gets its unigram forward score, and the number of tokens
behind it, once for all pre-tokens that share that prefix. A text's count is the sum of its pre-tokens' terminal counts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from ratehouse.llm.arrays import (
    lengths_to_offsets,
    segment_ids,
    concat_ranges,
    segment_sums,
)
from ratehouse.llm.corpus import map_text_batches
from ratehouse.llm.piece_model import PieceModel
from ratehouse.llm.transducers import Lexicon, BpeMergeAcceptor, Normaliser, Symbols

# Scores are summed as whole millionths, so that neither ties nor totals depend on how texts are batched.
_SCORE_SCALE = 1_000_000
_CODE_BITS = 21


def count_tokens(docs: DataFrame, model: PieceModel) -> DataFrame:
    """(doc_id, n_tokens, n_unigram_tokens, unigram_score) for each row, without begin or end tokens.

    The last two are the length and the log-probability of the text's likeliest segmentation into the model's pieces;
    of equally likely last pieces, the longest wins. `n_tokens` is what the tokenizer itself writes. For a unigram model
    that is the same number. For a BPE model it comes from the same recursion, kept to what the merges allow.

    Null and empty texts count zero. Rows are counted one by one, whatever their ids, and nothing is shuffled.
    """
    normaliser = Normaliser(model)
    lexicon = Lexicon(model)
    merge_order = BpeMergeAcceptor(model) if model.is_bpe else None

    def compute(rows: pa.RecordBatch) -> dict:
        pre_tokens, which, bounds = lexicon.pre_tokens(normaliser.apply(rows["text"]))
        trie = PrefixTrie(pre_tokens)
        passes = [
            _ViterbiForward(trie, lexicon, None),
            *([_ViterbiForward(trie, lexicon, merge_order)] if merge_order else []),
        ]
        for arcs in trie.pieces_by_depth(lexicon):
            for forward in passes:
                forward.extend(*arcs)
        terminals = trie.terminals[which]
        return {
            "doc_id": rows["doc_id"],
            "n_tokens": segment_sums(passes[-1].counts[terminals], bounds),
            "n_unigram_tokens": segment_sums(passes[0].counts[terminals], bounds),
            "unigram_score": segment_sums(
                passes[0].scores[terminals].astype(np.int64), bounds
            )
            / _SCORE_SCALE,
        }

    texts = docs.select(col("doc_id").cast("long"), "text")
    return map_text_batches(
        texts,
        compute,
        "doc_id long, n_tokens long, n_unigram_tokens long, unigram_score double",
    )


class PrefixTrie:
    """A node for every distinct prefix of some strings. Node 0 is the root, and the others are numbered by depth."""

    def __init__(self, strings: Symbols):
        self.terminals = np.zeros(len(strings.lengths), np.int64)
        self.levels = [1]
        edges = np.zeros(len(strings.codes) + 1, np.int64)
        for members, codes in strings.levels():
            children, distinct = pd.factorize(
                self.terminals[members] << _CODE_BITS | codes
            )
            first = self.levels[-1]
            self.terminals[members] = first + children
            edges[first : first + len(distinct)] = distinct
            self.levels.append(first + len(distinct))
        self.parents, self.codes = np.divmod(edges[: self.levels[-1]], 1 << _CODE_BITS)

    def pieces_by_depth(
        self, lexicon: Lexicon
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """For each depth, (ancestor, node, piece) for every piece that ends at a node, the longest of a node last.

        A node inherits the pieces that are under way at its parent, and one more starts at that parent.
        """
        ancestors = states = holders = np.zeros(0, np.int64)
        for above, first, end in zip([0, *self.levels], self.levels, self.levels[1:]):
            parents = self.parents[first:end]
            held = np.bincount(holders, minlength=first - above)
            order = np.argsort(holders, kind="stable")
            inherited = order[
                concat_ranges(
                    lengths_to_offsets(held)[parents - above], held[parents - above]
                )
            ]
            holders = np.concatenate(
                [np.arange(end - first), segment_ids(held[parents - above])]
            )
            ancestors = np.concatenate([parents, ancestors[inherited]])
            states = np.concatenate(
                [np.full(end - first, Lexicon.ROOT), states[inherited]]
            )
            states, pieces = lexicon.step(states, self.codes[first + holders])
            complete = np.flatnonzero(pieces >= 0)
            alive = np.flatnonzero(states != Lexicon.DEAD)
            yield ancestors[complete], first + holders[complete], pieces[complete]
            ancestors = ancestors[alive]
            states = states[alive]
            holders = holders[alive]


class _ViterbiForward:
    """For each node of a trie: the score, the token count and the last piece of its prefix's best segmentation."""

    def __init__(
        self, trie: PrefixTrie, lexicon: Lexicon, merge_order: BpeMergeAcceptor | None
    ):
        self.codes = trie.codes
        self.lexicon = lexicon
        self.merge_order = merge_order
        self.piece_scores = np.round(-lexicon.costs * _SCORE_SCALE)
        self.scores = np.append(0, np.full(len(trie.codes) - 1, -np.inf))
        self.counts = np.zeros(len(trie.codes), np.int64)
        self.last = np.full(len(trie.codes), lexicon.fallback)
        self.chosen = np.zeros(len(trie.codes), np.int64)

    def extend(
        self, ancestors: np.ndarray, nodes: np.ndarray, pieces: np.ndarray
    ) -> None:
        """Settle the nodes of one depth from the pieces that end there."""
        scores = self.scores[ancestors] + self.piece_scores[pieces]
        if self.merge_order:
            scores -= self.merge_order.costs(self.last[ancestors], pieces)
        np.maximum.at(self.scores, nodes, scores)
        best = np.flatnonzero(scores == self.scores[nodes])
        np.maximum.at(self.chosen, nodes[best], best)
        best = self.chosen[nodes[best]]
        ancestors = ancestors[best]
        nodes = nodes[best]
        pieces = pieces[best]
        self.last[nodes] = pieces
        self.counts[nodes] = self.counts[ancestors] + 1
        if len(unknown := np.flatnonzero(pieces == self.lexicon.fallback)):
            follows = (self.last[ancestors[unknown]] == self.lexicon.fallback) & (
                ancestors[unknown] > 0
            )
            self.counts[nodes[unknown]] += (
                self.lexicon.fallback_sizes(self.codes[nodes[unknown]], follows) - 1
            )
