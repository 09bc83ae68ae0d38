"""Minimal, manually serialized SentencePiece models and edge-case texts for tokenizer tests."""

from __future__ import annotations

import random
import struct
from itertools import product

from sentencepiece import SentencePieceNormalizer

from tests.llm.corpora import edge_case_pairs


def _encode_field(field_number: int, value: int | float | bytes) -> bytes:
    if isinstance(value, float):
        return _encode_varint(field_number << 3 | 5) + struct.pack("<f", value)
    if isinstance(value, bytes):
        return (
            _encode_varint(field_number << 3 | 2) + _encode_varint(len(value)) + value
        )
    return _encode_varint(field_number << 3) + _encode_varint(value)


def _encode_varint(value: int) -> bytes:
    return (
        bytes([value])
        if value < 128
        else bytes([value & 127 | 128]) + _encode_varint(value >> 7)
    )


def build_model_bytes(
    is_bpe: bool,
    byte_fallback: bool,
    add_dummy_prefix: bool,
    remove_extra_whitespaces: bool,
    rule_name: str = "identity",
) -> bytes:
    """Serialize a model of random pieces over "abc". Scores sum without rounding error and, for BPE, often tie."""
    rng = random.Random(7)
    candidates = [
        "".join(letters)
        for length in (2, 3, 4)
        for letters in product("▁abc", repeat=length)
    ]
    vocab = [
        *"▁abc",
        *(piece for piece in candidates if rng.random() < 1.5 / len(piece)),
    ]
    entries = [("<unk>", 0.0, 2), ("<s>", 0.0, 3), ("</s>", 0.0, 3)]
    entries += [(f"<0x{byte:02X}>", 0.0, 6) for byte in range(256) if byte_fallback]
    entries += [
        (piece, -rng.randrange(1, 30 if is_bpe else 1 << 17) / 8192, 1)
        for piece in vocab
    ]
    pieces = [
        _encode_field(
            1,
            _encode_field(1, text.encode())
            + _encode_field(2, score)
            + _encode_field(3, piece_type),
        )
        for text, score, piece_type in entries
    ]
    trainer_spec = _encode_field(3, 1 + is_bpe) + _encode_field(35, byte_fallback)
    normalizer_spec = SentencePieceNormalizer(
        rule_name=rule_name
    ).serialized_normalizer_spec()
    normalizer_spec += (
        _encode_field(3, add_dummy_prefix)
        + _encode_field(4, remove_extra_whitespaces)
        + _encode_field(5, True)
    )
    return b"".join(
        [*pieces, _encode_field(2, trainer_spec), _encode_field(3, normalizer_spec)]
    )


# (is_bpe, byte_fallback, add_dummy_prefix, remove_extra_whitespaces)
VARIANTS = [
    (True, True, True, False),
    (True, False, False, True),
    (False, True, True, True),
    (False, False, True, False),
]


def random_texts(alphabet, count: int = 400) -> list[str]:
    rng = random.Random(len(alphabet))
    return ["".join(rng.choices(alphabet, k=rng.randrange(40))) for _ in range(count)]


def edge_case_texts() -> list[str]:
    """Return texts covering multilingual sentences, code, repeated spaces and out-of-vocabulary characters."""
    return [
        *(text or "" for _, text in edge_case_pairs()),
        "The quick brown fox jumps over 13 lazy dogs; unbelievably, it's internationalization!",
        "def f(x):\n        return x ** 2  # <s> is plain text here </s> <0x41>",
        "Курс доллара изменился. 今日は良い天気ですね。 مرحبا بالعالم 🇫🇷👩‍👩‍👧 \U0010ffff",
        *(" " * count + "a" + " " * count for count in range(40)),
        *random_texts(
            [" ", "  ", "e", "t", "h", "in", "=", "-", "\n", "é", "😀", "о", "▁"]
        ),
    ]
