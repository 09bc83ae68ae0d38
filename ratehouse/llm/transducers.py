"""A SentencePiece model compiled into three finite-state machines, each vectorised over a batch of inputs.

    text -> Normaliser -> symbols -> Lexicon -> weighted pieces -> BpeMergeAcceptor -> valid piece sequences

Weights use the tropical semiring: they add along a path, the lowest total is best, and infinity disallows a path.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from ratehouse.llm.arrays import (
    lengths_to_offsets,
    mix64,
    concat_ranges,
    get_bytes_and_offsets,
)
from ratehouse.llm.piece_model import SPACE_MARKER, PieceType, PieceModel

_SPACE, _MARK = ord(" "), ord(SPACE_MARKER)
_CODE_POINTS = 0x110000
_PAIR_BITS = 22
_MEMO_BITS = 20
# SentencePiece's penalty for an out-of-vocabulary character, relative to the score of the rarest piece.
_UNKNOWN_PENALTY = 10.0


@dataclass(frozen=True)
class Symbols:
    """A batch of strings stored as a flat array of code points with offsets."""

    codes: np.ndarray
    bounds: np.ndarray

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.bounds)

    def levels(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each depth, yield the indices of strings longer than it (longest first) and their code points there."""
        order = np.argsort(-self.lengths, kind="stable")
        starts = self.bounds[order]
        active_counts = len(order) - np.cumsum(np.bincount(self.lengths, minlength=1))
        for depth, count in enumerate(active_counts[:-1].tolist()):
            yield order[:count], self.codes[starts[:count] + depth]


class CharacterMap:
    """Transducer that applies a model's normalisation rules, such as NFKC, using leftmost-longest matching.

    The model file stores the states as a double-array trie over bytes (Aoe, 1989), followed by the replacements.
    """

    def __init__(self, compiled: bytes):
        size = int.from_bytes(compiled[:4], "little")
        units = np.frombuffer(compiled, "<u4", size // 4, 4).astype(np.int64)
        self.labels = units & 0x800000FF
        self.is_final = units & 0x100 > 0
        self.values = units & 0x7FFFFFFF
        self.targets = np.arange(len(units)) ^ (units >> 10 << ((units & 0x200) >> 6))
        self.outputs = np.frombuffer(compiled, np.uint8, offset=4 + size)

    def apply(self, texts: pa.Array) -> pa.Array:
        """Apply the normalisation rules to each text."""
        data, offsets = get_bytes_and_offsets(texts)
        starts, ends, outputs = self._rules(data, offsets)
        terminators = np.flatnonzero(self.outputs == 0)
        sources = np.arange(len(data))
        sizes = np.ones(len(data), np.int64)
        sizes[concat_ranges(starts, ends - starts)] = 0
        sizes[starts] = terminators[np.searchsorted(terminators, outputs)] - outputs
        sources[starts] = len(data) + outputs
        normalised = np.concatenate([data, self.outputs])[concat_ranges(sources, sizes)]
        return pa.LargeStringArray.from_buffers(
            len(texts),
            *map(pa.py_buffer, (lengths_to_offsets(sizes)[offsets], normalised)),
        )

    def _rules(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the start, end and replacement offset of each non-overlapping rule match."""
        text_ends = np.repeat(offsets[1:], np.diff(offsets))
        ends, outputs = np.zeros((2, len(data)), np.int64)
        starts = np.arange(len(data))
        cursors = np.arange(len(data))
        states = self.targets[0]
        while len(starts):
            arcs = states ^ data[cursors]
            is_arc = self.labels[arcs] == data[cursors]
            final = is_arc & self.is_final[arcs]
            ends[starts[final]], outputs[starts[final]] = (
                cursors[final] + 1,
                self.values[self.targets[arcs[final]]],
            )
            active = is_arc & (cursors + 1 < text_ends[starts])
            starts = starts[active]
            cursors = cursors[active] + 1
            states = self.targets[arcs[active]]
        applied, last_end = [], 0
        for start in np.flatnonzero(ends).tolist():
            if start >= last_end:
                applied.append(start)
                last_end = ends[start]
        return np.array(applied, np.int64), ends[applied], outputs[applied]


class Normaliser:
    """Transducer that applies the character map and replaces spaces with the space marker.

    Depending on the model, it also adds a leading marker and collapses repeated spaces.
    """

    START, TEXT, GAP = range(3)

    def __init__(self, model: PieceModel):
        self.character_map = (
            CharacterMap(model.character_map) if model.character_map else None
        )
        # (state, input is a space): (next state, emit a marker, then copy the input). In GAP, a marker is pending.
        arcs = {
            (self.START, False): (self.TEXT, model.adds_prefix, True),
            (self.TEXT, False): (self.TEXT, False, True),
            (self.GAP, False): (self.TEXT, True, True),
        }
        if model.squeezes_spaces:
            arcs[self.START, True] = (self.START, False, False)
            arcs[self.TEXT, True] = arcs[self.GAP, True] = (self.GAP, False, False)
        else:
            arcs |= {(state, True): arc for (state, _), arc in arcs.items()}
        self.targets, self.marks, self.copies = (
            np.array(column) for column in zip(*map(arcs.get, sorted(arcs)))
        )

    def apply(self, texts: pa.Array) -> Symbols:
        """Normalise each text and return its code points."""
        if self.character_map:
            texts = self.character_map.apply(texts)
        codes = np.frombuffer(
            str(get_bytes_and_offsets(texts)[0], "utf-8").encode("utf-32-le"), np.uint32
        )
        offsets = lengths_to_offsets(pc.utf8_length(texts).to_numpy())
        is_space = codes == _SPACE
        arcs = 2 * self._states(texts, is_space, offsets) + is_space
        marked = np.flatnonzero(self.marks[arcs])
        dropped = np.flatnonzero(~self.copies[arcs])
        copied = np.delete(np.where(is_space, np.uint32(_MARK), codes), dropped)
        output = np.insert(copied, marked - np.searchsorted(dropped, marked), _MARK)
        return Symbols(
            output,
            offsets
            + np.searchsorted(marked, offsets)
            - np.searchsorted(dropped, offsets),
        )

    def _states(
        self, texts: pa.Array, is_space: np.ndarray, offsets: np.ndarray
    ) -> np.ndarray:
        """Return the state before each character. After leaving START, it depends only on the previous character."""
        states = np.full(len(is_space), self.TEXT, np.uint8)
        states[1:][is_space[:-1]] = self.targets[2 * self.TEXT + 1]
        lengths = np.diff(offsets)
        leading_spaces = np.zeros_like(lengths)
        if self.targets[2 * self.START + 1] == self.START:
            leading_spaces = (
                lengths - pc.utf8_length(pc.utf8_ltrim(texts, " ")).to_numpy()
            )
        states[concat_ranges(offsets[:-1], np.minimum(leading_spaces + 1, lengths))] = (
            self.START
        )
        return states


class Lexicon:
    """Transducer from symbols to pieces: a trie in which each complete piece leads back to the root.

    An out-of-vocabulary character takes the fallback arc, which emits its UTF-8 bytes, or the unknown piece if the
    model has no byte pieces.
    """

    DEAD, ROOT = 0, 1

    def __init__(self, model: PieceModel):
        pieces = model.ids(PieceType.NORMAL)
        arcs, outputs = {}, {}
        for piece, piece_id in pieces.items():
            state = self.ROOT
            for character in piece:
                state = arcs.setdefault(
                    state * _CODE_POINTS + ord(character), len(arcs) + 2
                )
            outputs[state] = piece_id
        # The arc at index i leads to state i + 1; no arc leads to the root.
        self.arcs = pd.Index([-1, *arcs], np.int64)
        self.outputs = np.array(
            [outputs.get(state, -1) for state in range(len(arcs) + 2)], np.int32
        )

        self.fallback = len(model.pieces)
        costs = -np.array(model.log_probabilities())
        self.costs = np.append(
            costs, max(costs[list(pieces.values())], default=0) + _UNKNOWN_PENALTY
        )
        self.lengths = np.array([*map(len, model.pieces), 1])
        (self.unknown_id,) = model.ids(PieceType.UNKNOWN).values()
        byte_pieces = model.ids(PieceType.BYTE)
        self.byte_ids = (
            np.array([byte_pieces[f"<0x{byte:02X}>"] for byte in range(256)])
            if byte_pieces
            else None
        )

        bigrams = np.array(
            [(ord(a), ord(b)) for piece in pieces for a, b in zip(piece, piece[1:])],
            np.uint32,
        )
        self.inside_a_piece = np.zeros(1 << _PAIR_BITS, bool)
        self.inside_a_piece[_pair_slots(*bigrams.reshape(-1, 2).T)] = True

    def step(
        self, states: np.ndarray, codes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the next state for each code point, and the id of the piece that ends there (-1 if none)."""
        next_states = self.arcs.get_indexer(states * _CODE_POINTS + codes) + 1
        pieces = self.outputs[next_states]
        pieces[(pieces < 0) & (states == self.ROOT)] = self.fallback
        return next_states, pieces

    def fallback_sizes(
        self, codes: np.ndarray, after_fallback: np.ndarray
    ) -> np.ndarray:
        """Return the fallback token count per code point. Without byte pieces, consecutive unknowns are one token."""
        if self.byte_ids is None:
            return (~after_fallback).astype(np.int64)
        return np.searchsorted([0, 0x80, 0x800, 0x10000], codes, "right")

    def pre_tokens(self, texts: Symbols) -> tuple[Symbols, np.ndarray, np.ndarray]:
        """Split the texts wherever every path is at the root: between characters that are never adjacent in a piece.

        Returns the distinct pre-tokens, the dictionary index of each occurrence, and each text's offsets into those
        indices.
        """
        is_boundary = np.ones(len(texts.codes) + 1, bool)
        is_boundary[1:-1] = ~self.inside_a_piece[
            _pair_slots(texts.codes[:-1], texts.codes[1:])
        ]
        if self.byte_ids is None:
            is_unknown = (
                self.step(np.full(len(texts.codes), self.ROOT), texts.codes)[1]
                == self.fallback
            )
            is_boundary[1:-1] &= ~(is_unknown[:-1] & is_unknown[1:])
        is_boundary[texts.bounds] = True
        boundaries = np.flatnonzero(is_boundary)
        buffers = [None, pa.py_buffer(4 * boundaries), pa.py_buffer(texts.codes)]
        encoded = pa.Array.from_buffers(
            pa.large_binary(), len(boundaries) - 1, buffers
        ).dictionary_encode()
        data, offsets = get_bytes_and_offsets(encoded.dictionary)
        unique_pre_tokens = Symbols(data.view(np.uint32), offsets // 4)
        return (
            unique_pre_tokens,
            encoded.indices.to_numpy(),
            np.searchsorted(boundaries, texts.bounds),
        )


class BpeMergeAcceptor:
    """Acceptor for the piece sequences that BPE can produce. Its state is the previous piece.

    BPE merges greedily, which per-piece weights cannot reproduce. However, a sequence is valid BPE output if and only
    if every adjacent pair re-encodes to itself (Berglund et al., CIAA 2024). The number of arcs is quadratic in the
    vocabulary size, so they are computed lazily and stored in a fixed-size cache.
    """

    def __init__(self, model: PieceModel):
        # The start of a text and the fallback arc share one state, since nothing merges with either.
        self.spellings = (*model.pieces, "")
        self.priorities = {
            piece: model.scores[piece_id]
            for piece, piece_id in model.ids(PieceType.NORMAL).items()
        }
        self.memo: np.ndarray | None = None

    def costs(self, prev_pieces: np.ndarray, pieces: np.ndarray) -> np.ndarray:
        """Return 0 where a piece may follow the previous piece, and infinity otherwise."""
        if self.memo is None:
            self.memo = np.full(1 << _MEMO_BITS, -1, np.int64)
        arcs = prev_pieces.astype(np.int64) * len(self.spellings) + pieces
        slots = mix64(arcs.view(np.uint64)).view(np.int64) & (len(self.memo) - 1)
        entries = self.memo[slots]
        cache_misses = np.flatnonzero(entries >> 1 != arcs)
        if len(cache_misses):
            unique_arcs, inverse = np.unique(arcs[cache_misses], return_inverse=True)
            allowed = [
                self._allows(*divmod(arc, len(self.spellings)))
                for arc in unique_arcs.tolist()
            ]
            self.memo[slots[cache_misses]] = entries[cache_misses] = (
                2 * unique_arcs + allowed
            )[inverse]
        return np.where(entries & 1, 0, np.inf)

    def _allows(self, prev_piece: int, piece: int) -> bool:
        left = self.spellings[prev_piece]
        right = self.spellings[piece]
        parts = list(left + right)
        while len(parts) > 1:
            priorities = [
                self.priorities.get(a + b, -math.inf) for a, b in zip(parts, parts[1:])
            ]
            if (best := max(priorities)) == -math.inf:
                break
            merge_index = priorities.index(best)
            parts[merge_index : merge_index + 2] = [
                parts[merge_index] + parts[merge_index + 1]
            ]
        return parts == ([left, right] if left else [right])


def _pair_slots(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Hash code point pairs to lookup table slots. A collision is harmless: it only skips a pre-token split."""
    return (first * np.uint32(0x9E3779B1) + second) & ((1 << _PAIR_BITS) - 1)
