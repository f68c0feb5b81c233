import random
import struct
from pathlib import Path

import pyarrow as pa
import pytest
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor

from shopgauge.llm import queries, sentence_pieces
from shopgauge.llm.piece_model import PieceType, PieceModel
from shopgauge.llm.sentence_pieces import PieceCodec
from tests.llm.support import EDGE_CASE_ROWS, documents, sample_rows
from tests.support import assert_same_rows, sample_tables


def _encode_protobuf_field(field_number: int, payload: bytes) -> bytes:
    size, varint_prefix = len(payload), bytearray()
    while size >= 0x80:
        size, low_bits = divmod(size, 0x80)
        varint_prefix.append(low_bits | 0x80)
    return bytes([field_number << 3 | 2, *varint_prefix, size]) + payload


def _build_unigram_model(normalizer: bytes = b"") -> bytes:
    """Build a minimal serialized unigram model that trims spaces and has no byte fallback."""
    scores = {
        "▁": -2.1,
        "a": -3.2,
        "b": -3.3,
        "c": -3.7,
        "▁a": -2.9,
        "ab": -6.9,
        "bc": -1.3,
    }
    pieces = [
        ("<unk>", 0, PieceType.UNKNOWN),
        ("<s>", 0, PieceType.CONTROL),
        ("[x]", 0, PieceType.USER_DEFINED),
    ]
    pieces += [(text, score, PieceType.NORMAL) for text, score in scores.items()]
    serialized_pieces = (
        _encode_protobuf_field(
            1,
            _encode_protobuf_field(1, text.encode())
            + struct.pack("<BfBB", 0x15, score, 0x18, piece_type),
        )
        for text, score, piece_type in pieces
    )
    return b"".join(serialized_pieces) + _encode_protobuf_field(3, normalizer)


def _edge_case_texts() -> list[str]:
    parts = [
        *"abc ab the é Ａ ﬁ 漢 🙂 . 7 <s> <unk> <0x41> [x]".split(),
        *"   \n\t\r\x00",
        " " * 9,
    ]
    rng = random.Random(1)
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 30))) for _ in range(1500)]
    return texts + [f"a{char * n}b" for char in " =-.a" for n in range(70)]


@pytest.fixture(scope="module")
def model_path() -> str:
    return queries.resolve_tokenizer_path(queries.PIECE_MODEL)


@pytest.fixture(scope="module")
def models(model_path) -> dict[str, bytes]:
    nfkc_proto = SentencePieceNormalizer(rule_name="nmt_nfkc").serialized_model_proto()
    nfkc_model = PieceModel.parse(
        _build_unigram_model() + nfkc_proto + _encode_protobuf_field(3, b"\x28\x01")
    )
    return {
        "bpe": Path(model_path).read_bytes(),
        "unigram": _build_unigram_model(),
        "unigram with a character map": _build_unigram_model(
            _encode_protobuf_field(2, nfkc_model.character_map)
        ),
    }


@pytest.mark.parametrize("name", ["bpe", "unigram", "unigram with a character map"])
def test_encode_and_decode_match_sentencepiece(models, name):
    texts = _edge_case_texts()
    reference = SentencePieceProcessor(model_proto=models[name])
    codec = PieceCodec(models[name])
    for _ in range(2):
        ids, parity = codec.encode(texts)
        assert list(zip(texts, ids.to_pylist())) == list(
            zip(texts, reference.encode(texts))
        )
        assert all(parity)
    assert codec.decode(ids) == reference.decode(ids.to_pylist())


def test_parity_check_reports_mismatches(models, monkeypatch):
    monkeypatch.setattr(PieceModel, "_merges", lambda self: [])
    result = PieceCodec(models["bpe"]).encode_and_verify(
        pa.array(["7", "the", "7 7", "7 the"])
    )
    assert result.field("parity").to_pylist() == [True, False, True, False]


@pytest.mark.parametrize("content", [b"", b"not a model", _build_unigram_model()[:-5]])
def test_rejects_invalid_model_file(content):
    with pytest.raises(ValueError):
        PieceModel.parse(content)


def test_edge_case_rows_round_trip(spark, model_path):
    reference = SentencePieceProcessor(model_file=model_path)
    encoded_df = sentence_pieces.encode(
        documents(spark, EDGE_CASE_ROWS, "ids", "result"), model_path
    )
    decoded_df = sentence_pieces.decode(encoded_df.drop("text"), model_path)
    expected = [
        (i, t or "", reference.encode(t or ""), True, True) for i, t in EDGE_CASE_ROWS
    ]
    assert_same_rows(
        decoded_df.select("doc_id", "text", "ids", "parity", "round_trip"), expected
    )

    metaspace_row = sentence_pieces.encode(
        documents(spark, [(1, "a▁b")]), model_path
    ).first()
    assert metaspace_row.parity and not metaspace_row.round_trip
    assert sentence_pieces.encode(documents(spark, []), model_path).collect() == []


def test_invalid_ids_decode_to_null(spark, model_path):
    cases = [([1, 264, 2], "a"), ([], ""), ([258], "\ufffd")]
    cases += [(ids, None) for ids in (None, [264, None], [-1], [32000])]
    ids_df = spark.createDataFrame([(ids,) for ids, _ in cases], "ids array<int>")
    assert_same_rows(sentence_pieces.decode(ids_df, model_path), cases)


def test_piece_ids_query_matches_sentencepiece(spark, model_path):
    reference = SentencePieceProcessor(model_file=model_path)
    actual_df = queries.piece_ids(spark, sample_tables("sf0.01")).where(
        "parity AND round_trip"
    )
    expected = [
        (doc_id, reference.encode(text)) for doc_id, text in sample_rows("sf0.01")
    ]
    assert_same_rows(actual_df.select("doc_id", "ids"), expected)
