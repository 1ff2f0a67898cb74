"""Tests for word-level substring deduplication against a brute-force search of all n-grams."""

import random
from collections import Counter
from hashlib import sha256

import pytest

from stakelens.llm import queries
from stakelens.llm.dedup.substrings import (
    AnchorSampler,
    difference_cover,
    remove_repeated_words,
)
from tests.compare import assert_rows_equal
from tests.llm.corpora import generate_prose, read_texts, split_words


def reference_kept_words(texts, window):
    docs = [split_words(text) for text in texts]
    ngrams_by_doc = [
        [tuple(doc[i : i + window]) for i in range(len(doc) - window + 1)]
        for doc in docs
    ]
    ngram_counts = Counter(ngram for ngrams in ngrams_by_doc for ngram in ngrams)
    for doc, ngrams in zip(docs, ngrams_by_doc):
        removed_indices = {
            i + k
            for i, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for k in range(window)
        }
        yield doc, [word for i, word in enumerate(doc) if i not in removed_indices]


def test_report_matches_brute_force(spark, corpus):
    ids, texts = zip(*read_texts(corpus))
    expected = [
        (
            doc_id,
            len(words),
            len(words) - len(kept_words),
            sha256(" ".join(kept_words).encode()).hexdigest(),
        )
        for doc_id, (words, kept_words) in zip(ids, reference_kept_words(texts, 35))
    ]
    assert any(0 < n_removed < n_words for _, n_words, n_removed, _ in expected)
    assert_rows_equal(queries.repeated_words(spark, corpus), expected)


@pytest.mark.parametrize("period", [1, 2, 7, 13, 21, 32, 50, 99])
def test_difference_cover_generates_all_residues(period):
    cover = difference_cover(period)
    assert {(a - b) % period for a in cover for b in cover} == set(range(period))
    assert len(cover) <= 2 * period**0.5 + 1


def test_only_cover_positions_are_hashed():
    positions, _ = AnchorSampler(35, 21).hash_anchors(
        generate_prose(random.Random(0), 2100 + 14).encode()
    )
    assert len(positions) == 500


def test_detects_minimum_length_match_at_every_alignment(documents):
    texts, expected = [], []
    for length in (34, 35):
        for offsets in ((left, right) for left in range(21) for right in range(21)):
            for offset in offsets:
                unique_words = [f"{len(texts)}:{i}" for i in range(offset + 1)]
                shared_words = [
                    f"{length}/{offsets[0]}/{offsets[1]}/{i}" for i in range(length)
                ]
                expected.append((len(texts), 35 if length == 35 else 0))
                texts.append(
                    " ".join(
                        unique_words[1:] + shared_words + unique_words[: offset % 2]
                    )
                )
    assert_rows_equal(
        remove_repeated_words(documents(texts)).select("doc_id", "n_removed"), expected
    )


def test_preserves_remaining_whitespace_and_input_columns(documents, despite_clashes):
    docs_df = documents([" x\ta b  c\ny\n", "a\nb c", "a  b\n"])
    actual = despite_clashes(
        lambda df: remove_repeated_words(df, 3, 2), docs_df, ["n_words"]
    )
    assert [row.text for row in sorted(actual)] == [" x\ty\n", "", "a  b\n"]


def test_rejects_period_larger_than_window():
    with pytest.raises(ValueError, match="period"):
        AnchorSampler(window=10, period=11)
