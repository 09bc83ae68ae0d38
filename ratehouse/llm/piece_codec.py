"""SentencePiece encoding and decoding using weighted finite-state transducers.

Each text is composed with the model's normaliser and lexicon to build a lattice of all possible segmentations. The
encoding is the shortest path through the lattice, constrained by merge order for BPE models. Token ids match the
SentencePiece library. Lattices can be split wherever all paths converge, so duplicate segments within a batch are
searched only once.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from ratehouse.llm.arrays import (
    lengths_to_offsets,
    to_list_array,
    concat_ranges,
    segment_sums,
)
from ratehouse.llm.corpus import map_text_batches
from ratehouse.llm.piece_model import SPACE_MARKER, PieceType, PieceModel
from ratehouse.llm.transducers import Lexicon, BpeMergeAcceptor, Normaliser, Symbols

# The text SentencePiece outputs when decoding the unknown piece.
_UNKNOWN_SURFACE = " ⁇ "


def encode_documents(docs: DataFrame, model: PieceModel) -> DataFrame:
    """Tokenize each row and return (doc_id, token_ids, n_tokens, round_trip), without BOS or EOS tokens.

    `round_trip` is true if decoding the ids reproduces the text. It is false only when encoding is lossy: the model
    normalises the text, or a literal U+2581 decodes to a space. Texts that are null, empty or empty after
    normalisation have no tokens. Rows are encoded independently, regardless of their ids, with no shuffle.
    """
    encoder, decoder = Encoder(model), Decoder(model)

    def encode_batch(batch: pa.RecordBatch) -> dict:
        token_ids = encoder.encode(batch["text"])
        return {
            "doc_id": batch["doc_id"],
            "token_ids": token_ids,
            "n_tokens": pc.list_value_length(token_ids).cast(pa.int64()),
            "round_trip": pc.equal(decoder.decode(token_ids), batch["text"]),
        }

    texts_df = docs.select(col("doc_id").cast("long"), "text")
    return map_text_batches(
        texts_df,
        encode_batch,
        "doc_id long, token_ids array<int>, n_tokens long, round_trip boolean",
    )


def decode_documents(encoded_df: DataFrame, model: PieceModel) -> DataFrame:
    """Decode each row of (doc_id, token_ids) to (doc_id, text).

    A null or empty list decodes to an empty string. Control tokens are skipped, null or out-of-vocabulary ids are
    treated as the unknown piece, and invalid UTF-8 bytes are replaced with U+FFFD.
    """
    decoder = Decoder(model)

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_pydict(
                {"doc_id": batch["doc_id"], "text": decoder.decode(batch["token_ids"])}
            )

    tokens_df = encoded_df.select(col("doc_id").cast("long"), "token_ids")
    return tokens_df.mapInArrow(decode_batches, "doc_id long, text string")


@dataclass(frozen=True)
class Lattice:
    """Segmentation lattice for a batch of inputs. Symbol `n` ends in state `n + 1`, and all inputs start in state 0.

    Arcs are sorted by depth (their end position within the input), and `levels` holds the offsets of each depth.
    """

    sources: np.ndarray
    targets: np.ndarray
    pieces: np.ndarray
    levels: list[int]


class Encoder:
    """Encodes text to token ids using the model's transducer cascade."""

    def __init__(self, model: PieceModel):
        self.normaliser = Normaliser(model)
        self.lexicon = Lexicon(model)
        self.merge_order = BpeMergeAcceptor(model) if model.is_bpe else None

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return the list of token ids for each text."""
        inputs, input_indices, text_offsets = self.lexicon.pre_tokens(
            self.normaliser.apply(texts)
        )
        paths = self.shortest_paths(inputs, self.compose(inputs))
        encoded_segments = self._write(inputs, paths).take(input_indices)
        return to_list_array(
            encoded_segments.values, encoded_segments.offsets.to_numpy()[text_offsets]
        )

    def compose(self, inputs: Symbols) -> Lattice:
        """Build the lattice by traversing the lexicon from its root at every position, with one arc per piece match."""
        depths = concat_ranges(np.zeros_like(inputs.lengths), inputs.lengths)
        is_last = depths == np.repeat(inputs.lengths, inputs.lengths) - 1
        positions = np.arange(len(depths))
        sources = np.where(depths > 0, positions, 0)
        states = np.full(len(depths), Lexicon.ROOT)
        arcs = []
        while len(positions) or not arcs:
            states, pieces = self.lexicon.step(states, inputs.codes[positions])
            matched = np.flatnonzero(pieces >= 0)
            arcs.append((sources[matched], positions[matched], pieces[matched]))
            active = np.flatnonzero((states != Lexicon.DEAD) & ~is_last[positions])
            sources = sources[active]
            positions = positions[active] + 1
            states = states[active]
        sources, ends, pieces = map(np.concatenate, zip(*arcs))
        levels = depths[ends].astype(np.min_scalar_type(depths.max(initial=0)))
        order = np.argsort(levels, kind="stable")
        return Lattice(
            sources[order],
            ends[order] + 1,
            pieces[order],
            lengths_to_offsets(np.bincount(levels)).tolist(),
        )

    def shortest_paths(self, inputs: Symbols, lattice: Lattice) -> np.ndarray:
        """Return, for each symbol, the id of the piece that ends there on its input's shortest path, or -1.

        The lattice is acyclic, so one Viterbi pass in depth order is sufficient. Ties between arcs into the same
        state are broken in favour of the longest.
        """
        distance = np.append(0, np.full(len(inputs.codes), np.inf))
        best_pieces = np.full(len(distance), self.lexicon.fallback, np.int32)
        best_arcs = np.zeros(len(distance), np.int64)
        for level in map(slice, lattice.levels, lattice.levels[1:]):
            sources = lattice.sources[level]
            targets = lattice.targets[level]
            pieces = lattice.pieces[level]
            path_costs = distance[sources] + self.lexicon.costs[pieces]
            if self.merge_order:
                # Each prefix has a unique BPE encoding, so each position maps to a single acceptor state.
                path_costs += self.merge_order.costs(best_pieces[sources], pieces)
            np.minimum.at(distance, targets, path_costs)
            min_cost_arcs = np.flatnonzero(path_costs == distance[targets])
            np.maximum.at(best_arcs, targets[min_cost_arcs], min_cost_arcs)
            best_pieces[targets[min_cost_arcs]] = pieces[
                best_arcs[targets[min_cost_arcs]]
            ]
        paths = np.full(len(inputs.codes), -1, np.int32)
        starts = inputs.bounds[:-1]
        states = inputs.bounds[1:]
        while len(states):
            paths[states - 1] = best_pieces[states]
            states = states - self.lexicon.lengths[best_pieces[states]]
            starts, states = starts[states > starts], states[states > starts]
        return paths

    def _write(self, inputs: Symbols, paths: np.ndarray) -> pa.Array:
        """Convert each input's path to a list of token ids."""
        lexicon = self.lexicon
        token_counts = (paths >= 0).astype(np.int64)
        unknown_indices = np.flatnonzero(paths == lexicon.fallback)
        follows_unknown = (paths[unknown_indices - 1] == lexicon.fallback) & ~np.isin(
            unknown_indices, inputs.bounds
        )
        token_counts[unknown_indices] = lexicon.fallback_sizes(
            inputs.codes[unknown_indices], follows_unknown
        )
        ids = np.repeat(paths, token_counts)
        utf8_bytes = np.frombuffer(
            str(inputs.codes[unknown_indices], "utf-32-le").encode(), np.uint8
        )
        ids[ids == lexicon.fallback] = (
            lexicon.unknown_id
            if lexicon.byte_ids is None
            else lexicon.byte_ids[utf8_bytes]
        )
        return to_list_array(ids, lengths_to_offsets(token_counts)[inputs.bounds])


class Decoder:
    """Inverse transducer from token ids to text. Uses two states to drop the normaliser's leading space marker."""

    def __init__(self, model: PieceModel):
        def decode_piece(piece: str, piece_type: int, is_first: bool) -> bytes:
            if piece_type == PieceType.BYTE:
                return bytes.fromhex(piece[3:5])
            if piece_type != PieceType.NORMAL:
                return (
                    _UNKNOWN_SURFACE.encode()
                    if piece_type == PieceType.UNKNOWN
                    else b""
                )
            surface = (
                piece.removeprefix(SPACE_MARKER)
                if is_first and (model.adds_prefix or model.squeezes_spaces)
                else piece
            )
            return surface.replace(SPACE_MARKER, " ").encode()

        self.size = len(model.pieces)
        entries = list(zip(model.pieces, model.kinds))
        self.surfaces = pa.array(
            [
                decode_piece(*entry, is_first)
                for is_first in (False, True)
                for entry in entries
            ]
        )
        self.is_control = np.array(model.kinds) == PieceType.CONTROL
        (self.unknown_id,) = model.ids(PieceType.UNKNOWN).values()

    def decode(self, token_ids: pa.Array) -> pa.Array:
        """Decode each list of token ids to text."""
        ids = token_ids.flatten().fill_null(-1).to_numpy()
        ids = np.where((ids >= 0) & (ids < self.size), ids, self.unknown_id)
        is_emitted = ~self.is_control[ids]
        counts = segment_sums(
            is_emitted,
            lengths_to_offsets(pc.list_value_length(token_ids).fill_null(0).to_numpy()),
        )
        arcs = ids[is_emitted]
        offsets = lengths_to_offsets(counts)
        arcs[offsets[:-1][counts > 0]] += self.size
        texts = pc.binary_join(to_list_array(self.surfaces.take(arcs), offsets), b"")
        return pa.array(
            [text.decode(errors="replace") for text in texts.to_pylist()], pa.string()
        )
