"""Vectorized NumPy helpers for batches of text: ragged arrays, word tokenization and hashing."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# The increment and the two multipliers of the SplitMix64 generator.
_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_NOT_SPACE = np.array([not bytes([byte]).isspace() for byte in range(256)])
_ALPHANUMERIC = np.array([byte > 127 or bytes([byte]).isalnum() for byte in range(256)])


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit values."""
    values = (values ^ (values >> 30)) * _MIX_MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * _MIX_MULTIPLIERS[1]
    return values ^ (values >> 31)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each contiguous segment, followed by the end offset of the last one."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate `arange(start, start + length)` for each (start, length) pair."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def segment_ids(lengths: np.ndarray) -> np.ndarray:
    """Return the segment index of each element, given the lengths of contiguous segments."""
    return np.repeat(np.arange(len(lengths)), lengths)


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the integers in each segment. Empty segments sum to 0."""
    return np.diff(lengths_to_offsets(values)[offsets])


def pad_segments(
    values: np.ndarray, lengths: np.ndarray, pad_width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Insert `pad_width` zeros before, between and after segments. Return the padded array and new start offsets."""
    starts = lengths_to_offsets(lengths + pad_width) + pad_width
    padded = np.zeros((starts[-1], *values.shape[1:]), values.dtype)
    padded[concat_ranges(starts[:-1], lengths)] = values
    return padded, starts[:-1]


def is_group_start(*columns: np.ndarray) -> np.ndarray:
    """Return a mask marking the first row of each group of equal rows in the sorted columns."""
    is_start = np.ones(len(columns[0]), bool)
    is_start[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return is_start


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow list array from flat values and segment offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def get_bytes_and_offsets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes of an Arrow string or binary array and the offsets of its values within them."""
    texts = texts.cast(pa.large_binary())
    _, offsets_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


class TokenizedTexts:
    """Word tokens for a batch of texts, stored as offsets into their concatenated UTF-8 bytes."""

    def __init__(
        self, data: np.ndarray, text_offsets: np.ndarray, token_mask: np.ndarray
    ):
        boundaries = np.flatnonzero(np.diff(token_mask, prepend=False))
        self.data = data.tobytes() + bytes(8)
        self.starts = boundaries[::2]
        self.ends = boundaries[1::2]
        self.bounds = np.searchsorted(self.starts, text_offsets)
        self.counts = np.diff(self.bounds)

    @classmethod
    def verbatim(cls, texts: pa.Array) -> TokenizedTexts:
        """Tokenize on ASCII whitespace without normalization."""
        data, offsets = _space_terminated_bytes(texts)
        return cls(data, offsets, _NOT_SPACE[data])

    @classmethod
    def folded(cls, texts: pa.Array) -> TokenizedTexts:
        """Tokenize into lowercase alphanumeric tokens, ignoring case, punctuation and whitespace."""
        data, offsets = _space_terminated_bytes(pc.utf8_lower(texts))
        token_mask = _ALPHANUMERIC[data]
        # UTF-8 prefixes: C2 for Latin-1 symbols, E2 80 for general punctuation and E3 80 for CJK punctuation.
        symbol_starts = np.flatnonzero(data == 0xC2)
        punct_starts = np.flatnonzero((data | 1) == 0xE3)
        punct_starts = punct_starts[data[punct_starts + 1] == 0x80]
        token_mask[
            np.concatenate(
                [
                    symbol_starts,
                    symbol_starts + 1,
                    punct_starts,
                    punct_starts + 1,
                    punct_starts + 2,
                ]
            )
        ] = False
        return cls(data, offsets, token_mask)

    def of_text(self, text_index: int) -> list[bytes]:
        """Return the tokens of the text at `text_index`."""
        span = slice(self.bounds[text_index], self.bounds[text_index + 1])
        return [
            self.data[start:end]
            for start, end in zip(self.starts[span].tolist(), self.ends[span].tolist())
        ]

    def strings(self, token_indices: np.ndarray) -> pa.Array:
        """Return the tokens at the given indices as an Arrow string array."""
        offsets = np.append(
            np.stack([self.starts, self.ends], axis=1), len(self.data)
        ).astype(np.int32)
        tokens_and_separators = pa.StringArray.from_buffers(
            len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(self.data)
        )
        return tokens_and_separators.take(2 * token_indices)

    def beginnings(self, prefix_length: int) -> np.ndarray:
        """Return the first `prefix_length` bytes (at most 8) of each token, packed into a uint64."""
        return self._load(
            self.starts, np.minimum(self.ends - self.starts, prefix_length)
        )

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each token, computed over all of its bytes."""
        lengths = self.ends - self.starts
        hashes = mix64(self.beginnings(8) - lengths.astype(np.uint64) * _GAMMA)
        long_token_indices = np.flatnonzero(lengths > 8)
        block_counts = (lengths[long_token_indices] - 1) // 8
        token_indices = np.repeat(long_token_indices, block_counts)
        block_indices = concat_ranges(np.ones_like(block_counts), block_counts)
        block_values = self._load(
            self.starts[token_indices] + 8 * block_indices,
            np.minimum(lengths[token_indices] - 8 * block_indices, 8),
        )
        np.add.at(
            hashes,
            token_indices,
            mix64(block_values + block_indices.astype(np.uint64) * _GAMMA),
        )
        return hashes

    def _load(self, offsets: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        sliding_view = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=1)
        return sliding_view[offsets] & _LOW_BYTE_MASKS[sizes]


def window_hashes(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Hash the sliding window of `window_size` values starting at each position, zero-padding past the end."""
    padded = np.concatenate([hashes, np.zeros(window_size, np.uint64)])
    combined_hashes = hashes.copy()
    for offset in range(1, window_size):
        combined_hashes *= _GAMMA
        combined_hashes += padded[offset : offset + len(hashes)]
    return mix64(combined_hashes)


def _space_terminated_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return bytes and offsets with a space appended to each text, so that no token spans two texts."""
    return get_bytes_and_offsets(
        pc.binary_join_element_wise(
            texts, pa.scalar("", texts.type), pa.scalar(" ", texts.type)
        )
    )
