from __future__ import annotations

import os

import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor

from ratehouse.llm import queries
from ratehouse.llm.piece_codec import (
    Decoder,
    Encoder,
    decode_documents,
    encode_documents,
)
from ratehouse.llm.piece_model import DEFAULT_MODEL_FILE, PieceModel
from tests.llm.corpora import (
    edge_case_pairs,
    sort_rows,
    table_rows,
    collect_sorted_tuples,
    with_clashing_columns,
)
from tests.llm.piece_models import (
    VARIANTS,
    build_model_bytes,
    edge_case_texts,
    random_texts,
)


@pytest.fixture(scope="module")
def model():
    return PieceModel.load()


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(
        model_file=os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL_FILE)
    )


def test_query_token_ids_match_sentencepiece(spark, sample_dir, library):
    encoded = [
        (row["doc_id"], library.encode(row["text"]))
        for row in table_rows(sample_dir, "documents")
    ]
    expected = [(doc_id, ids, len(ids), True) for doc_id, ids in encoded]
    assert collect_sorted_tuples(
        queries.sentencepiece_tokens(spark, sample_dir)
    ) == sort_rows(expected)


def test_codec_matches_sentencepiece_on_edge_case_texts(model, library):
    texts = edge_case_texts()
    token_ids = Encoder(model).encode(pa.array(texts))
    assert token_ids.to_pylist() == library.encode(texts)
    assert Decoder(model).decode(token_ids).to_pylist() == [
        text.replace("▁", " ") for text in texts
    ]


@pytest.mark.parametrize("variant", VARIANTS)
def test_codec_matches_sentencepiece_across_model_variants(variant):
    model_bytes = build_model_bytes(*variant)
    texts = random_texts("aabbcc   é😀")
    model = PieceModel.parse(model_bytes)
    reference = SentencePieceProcessor(model_proto=model_bytes)
    token_ids = Encoder(model).encode(pa.array(texts))
    assert token_ids.to_pylist() == reference.encode(texts)
    assert Decoder(model).decode(token_ids).to_pylist() == [
        reference.decode(ids) for ids in token_ids.to_pylist()
    ]


def test_edge_case_rows_round_trip(awkward_docs, no_docs, model):
    encoded_df = encode_documents(awkward_docs, model)
    assert encoded_df.filter("NOT round_trip").isEmpty()
    decoded_df = decode_documents(with_clashing_columns(encoded_df), model)
    assert collect_sorted_tuples(decoded_df) == sort_rows(
        (doc_id, text or "") for doc_id, text in edge_case_pairs()
    )
    assert decode_documents(encode_documents(no_docs, model), model).count() == 0
    assert Encoder(model).encode(pa.array(["", ""])).to_pylist() == [[], []]


def test_decodes_null_special_and_invalid_token_ids(spark, model, library):
    hello_ids = library.encode("Hello")
    sequences = [
        None,
        [],
        [1, *hello_ids, 2],
        [0],
        [None, -7, 10**6],
        [3 + 0xC3],
        [3 + 0xC3, 3 + 0xA9],
    ]
    encoded_df = spark.createDataFrame(
        list(enumerate(sequences)), "doc_id long, token_ids array<int>"
    )
    texts = [
        row.text
        for row in decode_documents(encoded_df, model).orderBy("doc_id").collect()
    ]
    assert texts == ["", "", "Hello", " ⁇ ", " ⁇ " * 3, "\ufffd", "é"]


@pytest.mark.parametrize(
    ("is_bpe", "rules"), [(False, "nmt_nfkc"), (True, "nmt_nfkc_cf")]
)
def test_charsmap_normalization_matches_sentencepiece(is_bpe, rules):
    model_bytes = build_model_bytes(is_bpe, True, True, True, rules)
    texts = [*edge_case_texts(), *random_texts("abcAe \t\n\x01 ̣́̂ＡｂﬁⅣ½ｶﾞ각")]
    token_ids = Encoder(PieceModel.parse(model_bytes)).encode(pa.array(texts))
    assert token_ids.to_pylist() == SentencePieceProcessor(
        model_proto=model_bytes
    ).encode(texts)


def test_rejects_word_level_model():
    word_model = build_model_bytes(*VARIANTS[0]) + bytes([2 << 3 | 2, 2, 3 << 3, 3])
    with pytest.raises(ValueError, match="other than unigram or BPE"):
        PieceModel.parse(word_model)
