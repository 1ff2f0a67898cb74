"""Tests for SimHash deduplication against a brute-force comparison of all fingerprints."""

import random
from itertools import chain, combinations, product

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from stakelens.llm import queries
from stakelens.llm.dedup import pigeonhole
from stakelens.llm.dedup.pigeonhole import (
    allocate_radii,
    choose_radii,
    group_bits,
    find_hamming_pairs,
)
from stakelens.llm.dedup.simhash import drop_near_duplicates
from stakelens.sources.scratch import store
from tests.compare import assert_rows_equal
from tests.llm.corpora import min_reachable_ids, generate_prose, read_texts, split_words


def plain_fingerprint(text):
    words = split_words("".join(c.lower() if "A" <= c <= "Z" else c for c in text))
    shingles = [words[i : i + 3] for i in range(max(len(words) - 2, bool(words)))]
    hashes = [
        xxh64_intdigest(" ".join(shingle).encode(), seed=42) for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def test_report_matches_brute_force(spark, corpus):
    ids, texts = zip(*read_texts(corpus))
    fingerprints = list(map(plain_fingerprint, texts))
    pairs = combinations(range(len(ids)), 2)
    edges = [
        (a, b) for a, b in pairs if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 2
    ]
    group_ids = min_reachable_ids(ids, edges)
    expected = [
        (doc_id, f"{fingerprint:016x}", group_id)
        for doc_id, fingerprint, group_id in zip(ids, fingerprints, group_ids)
    ]
    assert_rows_equal(queries.simhash_groups(spark, corpus), expected)


@pytest.mark.parametrize(
    ("distance", "probe_cost"), [(0, 8), (2, 8), (2, 0.01), (3, 0.1)]
)
def test_finds_all_hamming_pairs_regardless_of_radii(
    frame, monkeypatch, distance, probe_cost
):
    monkeypatch.setattr(pigeonhole, "PROBE_COST", probe_cost)
    rng = random.Random(distance)
    centres = [rng.getrandbits(64) for _ in range(40)]
    values = {
        centre ^ sum(1 << bit for bit in rng.sample(range(64), rng.randrange(4)))
        for centre in centres * 5 + centres[:1] * 600
    }
    signed = sorted(value - (value >> 63 << 64) for value in values)
    pairs = combinations(signed, 2)
    expected = [(b, a) for a, b in pairs if ((a ^ b) % 2**64).bit_count() <= distance]
    fingerprints_df = store(frame([(value,) for value in signed], "fingerprint long"))
    assert_rows_equal(find_hamming_pairs(fingerprints_df, distance), expected)


def test_radius_allocation_is_optimal_under_pigeonhole_constraint():
    costs = np.random.default_rng(0).random((3, 5, 50)).cumsum(axis=1)
    total_costs, radii = allocate_radii(costs)
    valid_allocations = [
        allocation for allocation in product(range(5), repeat=3) if sum(allocation) == 4
    ]
    min_costs = np.min(
        [costs[range(3), allocation].sum(axis=0) for allocation in valid_allocations],
        axis=0,
    )
    assert (radii.sum(axis=0) == 3 - 3 + 1).all()
    assert total_costs == pytest.approx(min_costs)
    actual_costs = np.take_along_axis(costs, radii[:, None] + 1, 1).sum(axis=(0, 1))
    assert actual_costs == pytest.approx(min_costs)


def test_choose_radii_avoids_hot_buckets():
    layouts = [group_bits(np.zeros((64, 64)), n) for n in (1, 2, 3)]
    bucket_sizes = np.array(
        [[0] * 6, [0, 0, 0, 500, 0, 0], [0, 0, 0, *[500] * 3], [0, *[10**6] * 5]]
    )
    radii = choose_radii(layouts, bucket_sizes.T, n_fingerprints=10**6, distance=2)
    no_skew, one_skewed, narrow_skewed, all_skewed = radii.T.tolist()
    assert no_skew == [-1, -1, -1, 0, 0, 0]
    assert one_skewed[:4] == [-1] * 4 and sorted(one_skewed[4:]) == [0, 1]
    assert sorted(narrow_skewed[1:3]) == [0, 1]
    assert all_skewed == [2, -1, -1, -1, -1, -1]


def test_correlated_bits_share_a_partition(spark):
    even_mask = 0x5555555555555555
    fingerprints_df = spark.range(2000).selectExpr(
        f"xxhash64(id) & ~{even_mask} | id % 2 * {even_mask} fingerprint"
    )
    partitions = group_bits(pigeonhole.bit_correlation(fingerprints_df, 2000), 2)
    assert partitions[0].mask == even_mask
    assert sorted(chain(*(partition.bits for partition in partitions))) == list(
        range(64)
    )


def test_deduplication_keeps_one_row_per_group(frame, despite_clashes):
    text_a, text_b, text_c, text_d = (
        generate_prose(random.Random(seed), 3000) for seed in range(4)
    )
    rows = [(5, text_a), (2, text_a.encode().upper().decode()), (None, text_a + " x")]
    rows += [(7, text_b), (7, text_b), (7, text_c), (None, text_d), (None, text_d)]
    rows += [(8, None), (9, "")]
    actual = despite_clashes(
        drop_near_duplicates, frame(rows, "doc_id long, text string"), []
    )
    assert_rows_equal(
        [row[:2] for row in actual], [rows[1], rows[3], rows[5], rows[6], rows[8]]
    )
