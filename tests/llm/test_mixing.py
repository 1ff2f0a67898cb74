"""Tests that source mixing meets its target sizes and planned inclusion probabilities."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from stakelens.llm import queries
from stakelens.llm.mixing import named_weights, plan_mix, replicate_rows, with_sizes
from tests.compare import assert_rows_equal
from tests.llm.corpora import read_rows, split_words


def reference_targets(sizes):
    """Compute per-source targets by iteratively redistributing the excess from capped sources."""
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {source: (3, 1, 2)[i % 3] for i, source in enumerate(sorted_sources)}
    capped = {}
    while True:
        remaining = 1.5 * sum(sizes.values()) - sum(capped.values())
        targets = {
            source: remaining * weights[source] / sum(weights.values())
            for source in weights
        }
        newly_capped = {
            name: 2.0 * sizes[name]
            for name in weights
            if targets[name] > 2 * sizes[name]
        }
        if not newly_capped:
            return targets | capped
        capped |= newly_capped
        weights = {
            source: weight
            for source, weight in weights.items()
            if source not in newly_capped
        }


def test_report_meets_source_targets(spark, corpus):
    docs = [
        (doc_id, len(split_words(text or "")), source)
        for doc_id, text, _, source, _ in read_rows(corpus)
    ]
    sizes, sampled_sizes = Counter(), Counter()
    for _, size, source in docs:
        sizes[source] += size
    targets = reference_targets(sizes)
    actual = queries.source_mix(spark, corpus).collect()
    expected = [
        (doc_id, size, sizes[source], targets[source]) for doc_id, size, source in docs
    ]
    assert_rows_equal([row[:4] for row in actual], expected)
    for row in actual:
        assert row.taken in (0, row.size, 2 * row.size)
        sampled_sizes[row.source] += row.taken
    for source, target in targets.items():
        assert (
            abs(sampled_sizes[source] - target)
            <= max(size for _, size, s in docs if s == source) / 2
        )


def test_samples_have_fixed_size_and_planned_inclusion_probabilities(spark):
    sized_df = spark.range(40_000).selectExpr(
        "'web' source", "64 + id % 4 * 20 size", "id lot"
    )
    plans = [plan_mix(sized_df, F.lit(1), volume=1.4, seed=seed) for seed in (0, 1)]
    first, second = (plan.toPandas().sort_values("lot") for plan in plans)
    assert (
        first.copies.sum() == second.copies.sum() == round(first.expected_copies.sum())
    )
    assert first.copies.tolist() != second.copies.tolist()
    by_size = first.groupby("size")[["copies", "expected_copies"]].mean() - 1
    assert by_size.expected_copies[124] == pytest.approx(
        by_size.expected_copies[64] * 124 / 64
    )
    assert by_size.copies.tolist() == pytest.approx(
        by_size.expected_copies.tolist(), abs=0.02
    )
    repartitioned_plan = plan_mix(sized_df.repartition(5), F.lit(1), volume=1.4, seed=0)
    assert (
        repartitioned_plan.toPandas().sort_values("lot").copies.tolist()
        == first.copies.tolist()
    )


def test_sample_cutoff_can_fall_within_duplicate_rows(frame, despite_clashes, capsys):
    rows = (
        [(1, "a b", "web")] * 100
        + [(2, "c d", None)] * 100
        + [(3, "e f", "spam")] * 200
    )

    def mix_and_explain(df):
        mixed_df = replicate_rows(
            plan_mix(with_sizes(df), named_weights({"web": 1, None: 3}), 0.5)
        )
        mixed_df.explain()
        return mixed_df

    docs_df = frame(rows, "doc_id long, text string, source string")
    actual = despite_clashes(mix_and_explain, docs_df, ["size", "target", "copies"])
    assert Counter((row.doc_id, row.copy) for row in actual) == {
        (1, 1): 50,
        (2, 1): 100,
        (2, 2): 50,
    }
    assert "Python" not in capsys.readouterr().out
