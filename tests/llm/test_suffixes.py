"""Tests for external induced suffix sorting and suffix-array substring deduplication."""

import os
import random
import tracemalloc
from collections import Counter
from hashlib import sha256
from itertools import pairwise

import numpy as np
import pytest

from stakelens.llm import queries, tables
from stakelens.llm.dedup import suffixes
from stakelens.llm.dedup.external import SuffixQueue, Workspace
from stakelens.llm.dedup.induced_sort import sort_suffixes
from stakelens.llm.dedup.suffixes import remove_repeated_bytes
from tests.compare import assert_rows_equal
from tests.llm.corpora import generate_prose, read_texts


def reference_kept_bytes(texts, window):
    """Yield the byte length, retained bytes and number of removed spans for each text."""
    docs = [text.encode() for text in texts]
    window_counts = Counter(
        doc[n : n + window] for doc in docs for n in range(len(doc) - window + 1)
    )
    for doc in docs:
        removed_mask = np.zeros(len(doc) + 1, bool)
        for n in range(len(doc) - window + 1):
            if window_counts[doc[n : n + window]] > 1:
                removed_mask[n : n + window] = True
        kept_bytes = np.frombuffer(doc, np.uint8)[~removed_mask[:-1]].tobytes()
        yield len(doc), kept_bytes, int((removed_mask[:-1] & ~removed_mask[1:]).sum())


@pytest.mark.parametrize("few", [0, 2, 12])
@pytest.mark.parametrize("memory_items", [3, 16, 1000])
def test_suffix_and_lcp_arrays_match_naive_sort(
    tmp_path, monkeypatch, memory_items, few
):
    monkeypatch.setattr("stakelens.llm.dedup.induced_sort._FEW", few)
    rng = random.Random(memory_items)
    for _ in range(60):
        pattern = rng.choices(
            range(1, rng.randint(2, 5)), k=rng.choice([0, 1, 3, 9, 40])
        )
        symbols = [
            symbol for symbol in pattern for _ in range(rng.choice([1, 1, 1, 6]))
        ]
        symbols = [*symbols * rng.randint(1, 4), 0]
        max_lcp, workspace = rng.choice([1, 4, 400]), Workspace(
            str(tmp_path), memory_items
        )
        result = sort_suffixes(np.array(symbols, np.uint16), 5, max_lcp, workspace)
        suffix_array = sorted(range(len(symbols)), key=lambda pos: symbols[pos:])
        lcp = [
            len(os.path.commonprefix([symbols[a:], symbols[b:]]))
            for a, b in pairwise(suffix_array)
        ]
        assert result.positions.tolist() == suffix_array
        assert result.common.tolist() == [
            0,
            *(min(length, max_lcp) for length in lcp),
            0,
        ]


def test_sort_peak_memory_is_well_below_suffix_array_size(tmp_path):
    data = np.frombuffer(
        generate_prose(random.Random(0), 50_000).encode() * 2 + b"\0", np.uint8
    )
    tracemalloc.start()
    result = sort_suffixes(data, 256, 400, Workspace(str(tmp_path), memory_items=4096))
    _, peak = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert peak < result.positions.nbytes / 3
    assert np.count_nonzero(result.common == 400) == len(data) // 2 - 399
    assert not list(tmp_path.iterdir())


def test_queue_drains_in_rank_order_and_raises_on_missing_rank(tmp_path):
    ranks = np.random.default_rng(0).permutation(100)
    queue = SuffixQueue(101, np.int64, Workspace(str(tmp_path), memory_items=8))
    popped = []
    for batch in np.split(ranks, 20):
        queue.push(batch, batch * 2, np.zeros(5, np.uint16))
    with pytest.raises(LookupError, match="rank 100"):
        for _, positions, _ in queue.drain(batch_size=3):
            popped += positions.tolist()
    assert popped == list(range(0, 200, 2))


def test_report_matches_brute_force(spark, corpus):
    ids, texts = zip(*read_texts(corpus))
    expected = [
        (doc_id, size, size - len(kept_bytes), n_spans, sha256(kept_bytes).hexdigest())
        for doc_id, (size, kept_bytes, n_spans) in zip(
            ids, reference_kept_bytes(texts, 400)
        )
    ]
    assert any(0 < removed < size for _, size, removed, *_ in expected)
    assert_rows_equal(queries.repeated_bytes(spark, corpus), expected)


def test_resharding_oversized_routes_preserves_result(documents):
    rng = random.Random(2)
    passage = generate_prose(rng, 12)
    texts = [
        f"{generate_prose(rng, 9)} {passage[n % 7 :]} {generate_prose(rng, 9)}"
        for n in range(300)
    ]
    texts += [
        "".join(rng.choices(["a" * 13, "ab", "b"], k=30)) for _ in range(60)
    ] + texts[:5]
    result_df = remove_repeated_bytes(
        documents(texts), window=40, shard_bytes=8000, memory_items=512
    )
    expected = [
        (n, kept_bytes)
        for n, (_, kept_bytes, _) in enumerate(reference_kept_bytes(texts, 40))
    ]
    assert_rows_equal(result_df.select("doc_id", "kept"), expected)


def test_duplicates_on_oversized_route_do_not_cause_join_fan_out(
    documents, monkeypatch
):
    row_counts = []
    original_per_text = suffixes._per_text

    def spy_per_text(df, *columns):
        row_counts.append(df.count())
        return original_per_text(df, *columns)

    monkeypatch.setattr(suffixes, "_per_text", spy_per_text)
    passage = random.Random(3).randbytes(100).hex()
    texts = [passage] * 20 + [passage[:-30]] * 20
    result_df = remove_repeated_bytes(
        documents(texts), window=40, shard_bytes=2 * len(passage)
    )
    assert_rows_equal(result_df.select("doc_id", "kept"), [(n, b"") for n in range(40)])
    assert row_counts[-1] == len(texts)


def test_periodic_text_on_oversized_route_is_not_split_into_single_windows(
    documents, monkeypatch
):
    sizes = []

    def spy_stage(df, **metrics):
        stored = tables.stage(df, **metrics)
        sizes.append(stored.size)
        return stored

    monkeypatch.setattr(suffixes, "stage", spy_stage)
    # Synthetic spam: each text repeats the same phrase a different number of times.
    texts = [f"<{n}>{'buy now. ' * (40 + n)}<{n}>" for n in range(60)]
    result_df = remove_repeated_bytes(documents(texts), window=40, shard_bytes=8000)
    expected = [
        (n, kept_bytes)
        for n, (_, kept_bytes, _) in enumerate(reference_kept_bytes(texts, 40))
    ]
    assert_rows_equal(result_df.select("doc_id", "kept"), expected)
    assert max(sizes) <= 10 * len(texts)


def test_finds_duplicates_across_shards_of_oversized_route(documents):
    rng = random.Random(4)
    passage = rng.randbytes(19).hex()
    alphabet = "ghijklmnopqr"
    affixes = ["".join(rng.choices(alphabet, k=6)) for _ in range(200)]
    texts = [left + passage + right for left, right in zip(affixes[::2], affixes[1::2])]
    result_df = remove_repeated_bytes(
        documents(texts), window=40, shard_bytes=600, memory_items=64
    )
    expected = [
        (n, kept_bytes)
        for n, (_, kept_bytes, _) in enumerate(reference_kept_bytes(texts, 40))
    ]
    assert {len(kept_bytes) for _, kept_bytes in expected} == {7, 8, 9, 10, 50}
    assert_rows_equal(result_df.select("doc_id", "kept"), expected)


def test_texts_without_duplicates_are_not_shuffled(spark, documents, as_if_large):
    def get_shuffle_write_bytes():
        context = spark.sparkContext._jsc.sc()
        context.listenerBus().waitUntilEmpty()
        return context.statusStore().executorSummary("driver").totalShuffleWrite()

    rng = random.Random(5)
    texts = [rng.randbytes(2500).hex() for _ in range(200)]
    bytes_before = get_shuffle_write_bytes()
    result_df = remove_repeated_bytes(documents([*texts, texts[0]])).select(
        "doc_id", "kept"
    )
    assert_rows_equal(
        result_df, list(enumerate([b"", *(text.encode() for text in texts[1:]), b""]))
    )
    assert 0 < get_shuffle_write_bytes() - bytes_before < sum(map(len, texts)) / 2


@pytest.mark.parametrize("most_words", [1, 1000])
def test_bloom_filter_split_preserves_rows_at_any_saturation(
    spark, monkeypatch, most_words
):
    monkeypatch.setattr(tables, "_MAX_FILTER_WORDS", most_words)
    splits = tables.split_by_bloom_filter(
        spark.range(-500, 500), tables.stage(spark.range(-500, 500, 20)), ["id"]
    )
    candidate_ids, unmatched_ids = ([row.id for row in df.collect()] for df in splits)
    assert sorted(candidate_ids + unmatched_ids) == list(range(-500, 500))
    assert set(range(-500, 500, 20)) <= set(candidate_ids)


def test_matches_overlap_but_do_not_cross_document_boundaries(
    documents, despite_clashes
):
    docs_df = documents(["ab", "cd", "abcd", "xzzzzzy", "1234é", "1234è", "wwww"])
    result = despite_clashes(
        lambda df: remove_repeated_bytes(df, window=4), docs_df, ["kept"]
    )
    assert [row.removed for row in sorted(result)] == [
        [],
        [],
        [],
        [(1, 6)],
        [(0, 5)],
        [(0, 5)],
        [],
    ]
