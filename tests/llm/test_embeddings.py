"""Tests for near-duplicate embedding detection against a brute-force pairwise comparison."""

import math

import numpy as np
import pytest

from stakelens.llm import queries
from stakelens.llm.dedup.collisions import CollisionTest
from stakelens.llm.dedup.embeddings import find_near_duplicate_vectors
from stakelens.llm.dedup.groups import find_local_roots
from stakelens.llm.tables import read_table
from tests.compare import assert_rows_equal
from tests.llm.corpora import min_reachable_ids, read_rows, write_corpus


def vector_at_cosine(vector, cosine, rng):
    """Return a random unit vector with the given cosine similarity to ``vector``."""
    unit = vector / np.linalg.norm(vector)
    orthogonal = rng.normal(size=len(vector))
    orthogonal -= (orthogonal @ unit) * unit
    return cosine * unit + math.sqrt(1 - cosine**2) * orthogonal / np.linalg.norm(
        orthogonal
    )


@pytest.fixture(scope="module")
def odd_vectors(tmp_path_factory):
    rng = np.random.default_rng(0)
    vectors = list(rng.normal(size=(200, 16)))
    vectors += [
        vector_at_cosine(v, cosine, rng) * 3
        for v in vectors[:40]
        for cosine in (0.9801, 0.9799)
    ]
    vectors += [vector_at_cosine(vectors[50], 0.991, rng) for _ in range(150)] + [
        vectors[60]
    ] * 50
    for _ in range(25):
        vectors.append(vector_at_cosine(vectors[-1], 0.985, rng))
    rows = [
        (int(vec_id), v.tolist(), 0)
        for vec_id, v in zip(rng.permutation(len(vectors)), vectors)
    ]
    duplicate = rows[70][1]
    invalid_vectors = [
        None,
        [],
        [0.0] * 16,
        *([value, *duplicate[1:]] for value in (None, math.nan, -math.inf)),
    ]
    rows += [(1000 + i, vector, 0) for i, vector in enumerate(invalid_vectors * 2)]
    rows += [
        (-1, duplicate, 1),
        (-2, duplicate, None),
        (-3, duplicate, None),
        (-4, [*duplicate, 0.0], 0),
        rows[71],
    ]
    rows += [
        (None, duplicate, 0),
        (None, None, None),
        (rows[72][0], rows[73][1], 0),
        rows[-12],
    ]
    return write_corpus(tmp_path_factory.mktemp("vectors"), embeddings=rows)


def brute_force_duplicates(rows):
    normalized = {}
    for i, (_, vector, label) in enumerate(rows):
        values = np.array(vector or [], float)
        if label is not None and np.isfinite(values).all() and values.any():
            normalized[i] = (label, len(values)), values / np.linalg.norm(values)
    edges = [
        (src, dst)
        for src, (src_block_key, src_vector) in normalized.items()
        for dst, (dst_block_key, dst_vector) in normalized.items()
        if src != dst
        and src_block_key == dst_block_key
        and src_vector @ dst_vector >= 0.98
    ]
    ids = [row[0] for row in rows]
    degrees = np.bincount([src for src, _ in edges], minlength=len(rows))
    return [
        (vec_id, int(degree), group_id, vec_id is not None and vec_id == group_id)
        for vec_id, degree, group_id in zip(ids, degrees, min_reachable_ids(ids, edges))
    ]


def test_report_matches_brute_force(spark, odd_vectors):
    expected = brute_force_duplicates(read_rows(odd_vectors, "embeddings"))
    assert_rows_equal(queries.embedding_duplicates(spark, odd_vectors), expected)


def test_small_cells_and_split_blocks_count_each_edge_once(spark, odd_vectors):
    embeddings_df = read_table(spark, odd_vectors, "embeddings")
    colliding_cols_df = embeddings_df.selectExpr(
        "*", "1 AS node", "2 AS low", "3 AS n_links", "4 AS kept"
    )
    actual_df = find_near_duplicate_vectors(colliding_cols_df, cell_size=40)
    assert_rows_equal(
        actual_df, brute_force_duplicates(read_rows(odd_vectors, "embeddings"))
    )


def test_collision_count_achieves_calibrated_recall():
    rng, passed = np.random.default_rng(1), []
    for seed in range(400):
        collision_test = CollisionTest(0.98, n_projections=48, miss=0.1, seed=seed)
        query = rng.normal(size=32)
        candidates = np.array(
            [vector_at_cosine(query, cosine, rng) for cosine in (0.98, 0.5)]
        )
        passed.append(
            collision_test.count(query[None], candidates)[0]
            >= collision_test.min_count()
        )
    recall, false_positive_rate = np.mean(passed, axis=0)
    assert 0.88 <= recall < 1 and false_positive_rate == 0


def test_find_local_roots_resolves_long_chain():
    keys = np.random.default_rng(2).permutation(1000) - 500
    roots = find_local_roots(keys, np.arange(998), np.arange(1, 999))
    assert roots.tolist() == [keys[:999].min()] * 999 + [keys[999]]
