"""Tests that token files round-trip their contents exactly and in order."""

import random
import zlib
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from stakelens.llm import queries
from stakelens.llm.batches import offsets
from stakelens.llm.tokens.blocks import HEADER_DTYPE, pack_blocks, unpack_blocks
from stakelens.llm.tokens.dataset import read_tokens, write_tokens
from stakelens.llm.tokens.encoder import TextEncoder
from stakelens.llm.tokens.file_format import TokenReader, TokenWriter
from tests.compare import assert_rows_equal
from tests.llm.corpora import read_texts


def test_report_matches_tokenizers_library(spark, corpus):
    tokenizer = Tokenizer.from_file(
        queries.resolve_tokenizer_path(queries.WORD_TOKENIZER)
    )
    docs = sorted(
        read_texts(corpus), key=lambda doc: (doc[0] is None, doc[0] or 0, doc[1])
    )
    ids = [
        [*tokenizer.encode(text, add_special_tokens=False).ids, 2] for _, text in docs
    ]
    expected = [
        (doc_id, start, len(doc_tokens), zlib.crc32(np.array(doc_tokens, "<u4")))
        for (doc_id, _), doc_tokens, start in zip(
            docs, ids, accumulate(map(len, ids), initial=0)
        )
    ]
    assert_rows_equal(queries.token_file_round_trip(spark, corpus), expected)


def test_per_word_encoding_matches_full_text_encoding():
    rng = random.Random(0)
    path = queries.resolve_tokenizer_path(queries.WORD_TOKENIZER)
    fragments = [*" \t\n\v\f\r\x1c\x85 ́'sΣİ1.😀", "the", "'ll", "<|endoftext|>", "<|"]
    texts = pa.array(
        "".join(rng.choices(fragments, k=rng.randrange(15))) for _ in range(3000)
    )
    word_encoder = TextEncoder(path, 2, by_word=True)
    full_text_encoder = TextEncoder(path, 2)
    for batch in (
        texts[5:900],
        texts,
        texts[:9],
        pa.array(["with \U0010ffff a\U0010ffffb"]),
    ):
        assert word_encoder(batch) == full_text_encoder(batch)


@pytest.mark.parametrize("percentile", [0.1, 50, 90, 100])
def test_blocks_round_trip(percentile):
    rng = np.random.default_rng(0)
    for size in (1, 127, 128, 129, 5000):
        full_width = rng.integers(2**32, size=size)
        extremes = rng.choice([0, 2**32 - 1], size)
        for values in (
            full_width,
            full_width >> rng.integers(33, size=size),
            np.full(size, 7),
            extremes,
        ):
            data, sizes = pack_blocks(values, percentile)
            assert (
                unpack_blocks(data, offsets(sizes)[:-1])[:size].tolist()
                == values.tolist()
            )


def test_outliers_are_stored_as_exceptions_without_increasing_bit_width():
    values = 1000 + np.arange(128) % 8
    values[[5, 77]] = 1000 + (300 << 3)
    data, _ = pack_blocks(values, percentile=90)
    assert data[:7].view(HEADER_DTYPE).tolist() == [(1000, 3, 2, 2)]
    assert data[7 + 3 * 16 :].tolist() == [5, 77, 44, 1, 44, 1]


def test_reads_arbitrary_token_ranges_via_index():
    token_ids = list(range(0, 70_000, 70))
    stream = pa.BufferOutputStream()
    writer = TokenWriter(stream, percentile=90)
    for start in range(0, 1000, 100):
        writer.add(pa.array([start]), pa.array([token_ids[start : start + 100]]))
    writer.finish()
    content = stream.getvalue()
    reader = TokenReader(pa.BufferReader(content))
    for start, stop in ((0, 0), (0, 1000), (127, 129), (128, 256), (999, 1000)):
        assert reader.tokens(start, stop).tolist() == token_ids[start:stop]
    with pytest.raises(IndexError):
        reader.tokens(0, 1001)
    with pytest.raises(ValueError, match="complete"):
        TokenReader(pa.BufferReader(content[:-1]))


def test_multi_file_round_trip_ignores_orphan_files(spark, frame, configure, tmp_path):
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 3)
    rows = [(n, list(range(n * 7))) for n in range(40)] + [
        (41, None),
        (None, [5, None, 6]),
    ]
    docs_df = frame(reversed(rows), "doc_id long, ids array<int>")
    docs_df = docs_df.selectExpr("*", "1 AS content", "2 AS start")
    output_dir = tmp_path / "with space"
    assert write_tokens(docs_df, str(output_dir), file_tokens=100).count() > 8
    (output_dir / "000000-left-by-a-lost-executor.tokens").write_bytes(b"half")
    ids = [doc_tokens for _, doc_tokens in rows[:40]] + [[], [5, 6]]
    expected = [
        (doc_id, start, len(doc_tokens), np.array(doc_tokens, "<u4").tobytes())
        for (doc_id, _), doc_tokens, start in zip(
            rows, ids, accumulate(map(len, ids), initial=0)
        )
    ]
    assert_rows_equal(read_tokens(spark, str(output_dir)), expected)
    with pytest.raises(FileExistsError):
        write_tokens(docs_df, str(output_dir))
