"""Tests for the quality rules' text metrics and the risk bound on their calibrated thresholds."""

import math
import random
from collections import Counter

import numpy as np
import pytest

from stakelens.llm import binomial, queries
from stakelens.llm.quality.rules import (
    THRESHOLD_GRID,
    select_threshold,
    compute_text_metrics,
    calibrate_and_apply_rules,
)
from tests.compare import assert_rows_equal
from tests.llm.corpora import generate_prose, read_texts, split_words


def reference_counts(text):
    words = split_words(text)
    lines = [line for line in text.split("\n") if split_words(line)]
    trigrams = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    trigram_counts = Counter(trigrams)
    n_repeated_words = len(
        {
            i + k
            for i, trigram in enumerate(trigrams)
            if trigram_counts[trigram] > 1
            for k in range(3)
        }
    )
    return (
        len(words),
        sum(map(len, words)),
        sum(character in "#*$%&|<>" for character in text),
        sum(line in lines[:i] for i, line in enumerate(lines)),
        n_repeated_words,
        len(words) < 50 or 100 * n_repeated_words > 50 * len(words),
    )


def test_report_matches_brute_force(spark, corpus):
    actual = queries.rule_verdicts(spark, corpus).collect()
    expected = [
        (doc_id, *reference_counts(text)) for doc_id, text in read_texts(corpus)
    ]
    assert_rows_equal([row[:7] for row in actual], expected)
    assert not any(row.kept and row.base_failed for row in actual)


def test_calibrates_thresholds_per_stratum_with_enough_labels(frame, despite_clashes):
    rng = random.Random(3)
    styles = {
        "plain": str,
        "shouting": str.upper,
        "symbols": lambda text: text.replace(" ", "## "),
    }
    # Uppercase text is low quality in "en" but makes up 20% of the good null-language documents.
    specs = [("en", "plain", True, 1500)]
    specs += [("en", "shouting", False, 40), ("en", "symbols", False, 40)]
    specs += [
        (None, "plain", True, 240),
        (None, "shouting", True, 60),
        (None, "symbols", False, 40),
    ]
    specs += [("rare", "plain", True, 20), ("rare", "symbols", False, 10)]
    doc_attrs = [attrs for *attrs, count in specs for _ in range(count)]
    rows = [
        (doc_id, styles[style](generate_prose(rng, 60)), lang)
        for doc_id, (lang, style, _) in enumerate(doc_attrs)
    ]
    label_rows = [
        (doc_id, is_good)
        for doc_id, (_, _, is_good) in enumerate(doc_attrs)
        if doc_id % 4
    ]
    labels_df = frame(label_rows, "doc_id long, good boolean")
    docs_df = frame(rows, "doc_id long, text string, lang string")
    for row in despite_clashes(
        lambda df: calibrate_and_apply_rules(compute_text_metrics(df), labels_df),
        docs_df,
        ["kept", "n_words"],
    ):
        lang, style, is_good = doc_attrs[row.doc_id]
        assert row.kept == (is_good or lang == "rare")
        assert row.risk_bound is None if lang == "rare" else row.risk_bound <= 0.05
        assert (
            row.kept
            or {"shouting": "capitals", "symbols": "symbols"}[style] in row.failed_rules
        )


def test_selected_threshold_rarely_exceeds_risk_limit():
    rng = np.random.default_rng(0)
    n_thresholds = len(THRESHOLD_GRID)
    # Each step rejects another 0.4% of good documents, and enough bad ones to favour strict thresholds.
    risks = []
    for good_counts in rng.multinomial(
        600, [0.004] * n_thresholds + [1 - 0.004 * n_thresholds], size=300
    ):
        histogram = [
            {"passed": n_passed, "n_good": count, "n_bad": 100}
            for n_passed, count in enumerate(good_counts)
        ]
        risks.append(
            0.004
            * (
                THRESHOLD_GRID.index(
                    select_threshold(histogram, 0.05, level=0.1)["spreads"]
                )
                + 1
            )
        )
    assert np.mean(np.array(risks) > 0.05) <= 0.1
    assert np.mean(risks) > 0.03


@pytest.mark.parametrize(
    ("count", "trials", "chance"), [(0, 59, 0.05), (7, 200, 0.05), (30, 48, 0.87)]
)
def test_binomial_tails_are_exact(count, trials, chance):
    odds = chance / (1 - chance)
    zero_success_prob = (1 - chance) ** trials
    tail_prob = zero_success_prob * sum(
        math.comb(trials, k) * odds**k for k in range(count + 1)
    )
    assert binomial.binomial_cdf(count, trials, chance) == pytest.approx(
        tail_prob, rel=1e-9
    )
    assert binomial.critical_count(trials, chance, tail_prob * 1.001) == count
    assert binomial.critical_count(trials, chance, tail_prob * 0.999) == count - 1
    assert binomial.clopper_pearson_upper_bound(
        count, trials, tail_prob
    ) == pytest.approx(chance)


def test_base_rules_accept_boundary_values(documents):
    def make_text(n_repeated, n_distinct):
        return " ".join(["again"] * n_repeated + [f"w{i}" for i in range(n_distinct)])

    metrics_df = compute_text_metrics(
        documents(
            [make_text(0, 49), make_text(0, 50), make_text(25, 25), make_text(26, 25)]
        )
    )
    assert [row.base_failed for row in sorted(metrics_df.collect())] == [
        True,
        False,
        False,
        True,
    ]
