"""Tests that token ids and byte offsets match the SentencePiece library."""

import random
from hashlib import sha256
from importlib.resources import files
from itertools import pairwise, product
from pathlib import Path

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor

from stakelens.llm import queries
from stakelens.llm.tokens.pieces import PieceModel, decode_pieces, encode_pieces
from tests.compare import assert_rows_equal
from tests.llm.corpora import read_texts

# Whitespace, characters that normalisation expands, composes or removes, and byte-fallback cases.
EDGE_CASE_FRAGMENTS = [*"  aAe\t\n▁　 ​\x01\0ﬁ㈱½¨ｶﾞ̣́각😀𐍈", "the", "ﬁx"]


@pytest.fixture(scope="module")
def serialized():
    return Path(queries.resolve_tokenizer_path(queries.PIECE_MODEL)).read_bytes()


def encode_protobuf_field(field_number, payload):
    """Encode a length-delimited protobuf field."""
    length_bytes = [len(payload) >> shift & 127 | 128 for shift in (0, 7, 14)]
    return bytes([field_number << 3 | 2, *length_bytes, len(payload) >> 21]) + payload


def test_report_matches_sentencepiece(spark, corpus, serialized):
    processor = SentencePieceProcessor(model_proto=serialized)
    expected = []
    for doc_id, text in read_texts(corpus):
        ids = processor.encode(text, add_bos=True, add_eos=True)
        digests = sha256(np.array(ids, "<u4")), sha256(processor.decode(ids).encode())
        expected.append(
            (doc_id, len(ids), *(d.hexdigest() for d in digests), len(text.encode()))
        )
    assert_rows_equal(queries.piece_round_trip(spark, corpus), expected)


@pytest.mark.parametrize("rules", [None, "nmt_nfkc", "nfkc_cf"])
def test_ids_and_offsets_match_sentencepiece_across_normalisation_settings(
    serialized, rules
):
    charsmap = (
        (files("sentencepiece") / f"package_data/{rules}.bin").read_bytes()
        if rules
        else b""
    )
    user_defined = encode_protobuf_field(
        1, encode_protobuf_field(1, "ﬁx".encode()) + bytes([3 << 3, 4])
    )
    rng = random.Random(0)
    for dummy_prefix, trim_spaces, space_as_suffix in product([0, 1], repeat=3):
        proto = (
            serialized
            + user_defined
            + encode_protobuf_field(2, bytes([24 << 3, 1, space_as_suffix]))
        )
        proto += encode_protobuf_field(
            3,
            encode_protobuf_field(2, charsmap)
            + bytes([3 << 3, dummy_prefix, 4 << 3, trim_spaces]),
        )
        processor = SentencePieceProcessor(model_proto=proto)
        model = PieceModel(proto)
        for _ in range(300):
            text = "".join(
                rng.choices(EDGE_CASE_FRAGMENTS, k=rng.randrange(10))
            ).encode()
            ids, offsets = model.encode(text, add_ends=False)
            expected = processor.encode_as_offset_mapping(text)
            assert ids.tolist() == expected["ids"], text.decode()
            assert (
                list(pairwise(offsets.tolist())) == expected["offsets"]
            ), text.decode()


def test_spans_cover_text_and_ids_round_trip(documents, despite_clashes, serialized):
    model = PieceModel(serialized)
    texts = ["Grüße,  𐍈 world\n", "", None]
    actual = despite_clashes(
        lambda df: decode_pieces(encode_pieces(df, model), model),
        documents(texts),
        ["ids"],
    )
    for row in actual:
        text_bytes = (row.text or "").encode()
        pieces = [text_bytes[start:stop] for start, stop in pairwise(row.offsets)]
        assert (row.ids[0], row.ids[-1], pieces[0], pieces[-1]) == (1, 2, b"", b"")
        assert (
            len(pieces) == len(row.ids)
            and b"".join(pieces) == text_bytes == row.decoded.encode()
        )


def test_decoding_skips_null_and_unknown_ids(frame, serialized):
    model = PieceModel(serialized)
    (token_id,), _ = model.encode(b"the", add_ends=False)
    ids_df = frame([(None,), ([None, int(token_id), -1, 10**6],)], "ids array<int>")
    assert_rows_equal(decode_pieces(ids_df, model).select("decoded"), [("",), ("the",)])
