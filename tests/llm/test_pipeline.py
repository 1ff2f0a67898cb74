"""End-to-end tests for the corpus pipeline, plus empty-corpus tests for every report."""

from collections import Counter

import pytest
from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from stakelens.llm import queries
from stakelens.llm.dedup.simhash import compute_simhash
from stakelens.llm.privacy.patterns import find_pattern_spans
from stakelens.llm.tables import read_table
from tests.compare import assert_rows_equal
from tests.llm.corpora import read_rows, split_words, write_corpus

REPORTS = [
    queries.personal_data,
    queries.piece_round_trip,
    queries.embedding_duplicates,
    queries.quality_grades,
    queries.repeated_words,
    queries.token_file_round_trip,
    queries.repeated_bytes,
    queries.source_mix,
    queries.simhash_groups,
    queries.rule_verdicts,
    corpus_pipeline.run,
]


@pytest.mark.parametrize("report", REPORTS, ids=lambda report: report.__name__)
def test_empty_corpus_returns_no_rows(spark, tmp_path, report):
    assert report(spark, write_corpus(tmp_path)).collect() == []


def test_each_stage_transforms_previous_stage_output(spark, corpus, tmp_path):
    tokens_df = corpus_pipeline.run(spark, corpus, str(tmp_path))
    stage_names = [name for name, _ in corpus_pipeline.STAGES[:-1]]
    schema = read_table(spark, corpus, "documents").schema
    assert all(
        read_table(spark, tmp_path, name).schema == schema for name in stage_names
    )
    raw = read_rows(corpus)
    filtered, deduplicated, masked, mixed = (
        read_rows(tmp_path, name) for name in stage_names
    )

    assert Counter(deduplicated) < Counter(filtered) < Counter(raw)
    assert len(filtered) > 0.7 * len(raw) and all(
        len(split_words(row[1])) >= 50 for row in filtered
    )
    assert len({compute_simhash(row[1].encode()) for row in deduplicated}) == len(
        deduplicated
    )

    assert Counter(row[0] for row in masked) == Counter(row[0] for row in deduplicated)
    assert all(
        not find_pattern_spans(text) and n_chars == len(text)
        for _, text, _, _, n_chars in masked
    )
    pii_free = {row[:4] for row in deduplicated if not set(row[1]) & set("0123456789@")}
    assert pii_free <= {row[:4] for row in masked}

    assert set(mixed) <= set(masked) and max(Counter(mixed).values()) == 2
    word_counts = [len(split_words(row[1])) for row in masked]
    n_sampled_words = sum(len(split_words(row[1])) for row in mixed)
    assert n_sampled_words == pytest.approx(
        1.5 * sum(word_counts), abs=max(word_counts)
    )

    processor = SentencePieceProcessor(
        model_file=queries.resolve_tokenizer_path(queries.PIECE_MODEL)
    )
    expected = [
        (row[0], processor.encode(row[1], add_bos=True, add_eos=True)) for row in mixed
    ]
    actual = [(row.doc_id, str(row.ids)) for row in tokens_df.collect()]
    assert_rows_equal(actual, [(doc_id, str(ids)) for doc_id, ids in expected])
