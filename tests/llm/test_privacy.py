"""Tests for PII patterns, tagging and masking. All addresses and numbers are synthetic."""

import random
import re
from hashlib import sha256
from itertools import pairwise, product

import numpy as np
import pytest

from stakelens.llm import queries
from stakelens.llm.privacy.crf import ViterbiDecoder, loss_and_gradients
from stakelens.llm.privacy.detection import (
    detect_pii,
    fit_tagger,
    mask_pii,
    mask_spans,
)
from stakelens.llm.privacy.lstm import BiLSTM
from stakelens.llm.privacy.patterns import (
    PII_TYPES,
    Span,
    is_plausible_value,
    find_pattern_spans,
)
from stakelens.llm.privacy.surrogates import SPANS_SCHEMA, inject_surrogates
from stakelens.llm.privacy.tagger import STRIDE, Tagger
from tests.compare import assert_rows_equal
from tests.llm.corpora import generate_prose, read_texts

REFERENCE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def reference_spans(text):
    for kind, pattern in REFERENCE_PATTERNS.items():
        for match in re.finditer(pattern, text):
            digits = re.findall("[0-9]", match[0])
            luhn = "".join(
                str(int(d) * (1 + i % 2)) for i, d in enumerate(reversed(digits))
            )
            if (
                kind == "email"
                or (kind == "ip" and max(map(int, match[0].split("."))) <= 255)
                or (
                    kind == "card"
                    and 16 <= len(digits) <= 19
                    and sum(map(int, luhn)) % 10 == 0
                )
                or (kind == "phone" and 8 <= len(digits) <= 15)
            ):
                yield kind, *match.span()


def make_texts_with_pii(count, seed):
    rng = random.Random(seed)
    return [
        inject_surrogates(re.findall(r"\S+\s", generate_prose(rng, 40)), rng)
        for _ in range(count)
    ]


@pytest.fixture(scope="module")
def tagger():
    return Tagger.train(make_texts_with_pii(20_000, seed=0))


def test_patterns_match_reference_regexes():
    rng = random.Random(0)
    parts = [
        "a",
        "_",
        "@",
        "b.c",
        ".",
        " ",
        "-",
        "+1",
        "(",
        "é",
        "٣",
        "255.",
        "256",
        "001.",
        "7",
    ]
    parts += ["4111 1111 1111 1111", "1.2.3", "x@y.z", "202 555"]
    seen_kinds = set()
    for _ in range(20_000):
        text = "".join(rng.choices(parts, k=rng.randrange(12)))
        assert find_pattern_spans(text) == list(reference_spans(text))
        seen_kinds |= {span.kind for span in find_pattern_spans(text)}
    assert seen_kinds == set(PII_TYPES)


def test_patterns_avoid_backtracking_on_long_runs():
    assert find_pattern_spans("a" * 10**6 + " @ " + "1" * 10**6 + ".2.3.4") == []


def test_plausibility_check_accepts_surrogates_and_rejects_plain_words():
    values = [
        (kind, text[start:stop])
        for text, spans in make_texts_with_pii(500, 2)
        for kind, start, stop in spans
    ]
    assert all(
        is_plausible_value(kind, value) for kind, value in values if kind != "card"
    )
    assert not any(
        is_plausible_value(kind, word)
        for kind in PII_TYPES
        for word in ("", "cafe", "漢字" * 40)
    )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    network = BiLSTM(
        *(weight.astype(float) * 1.5 for weight in BiLSTM.random(5, 3, 4, 3, rng))
    )
    transitions, symbols, tags = rng.normal(size=(3, 3)), *rng.integers(
        3, size=(2, 9, 4)
    )
    tape = []
    _, grad_scores, grad_transitions = loss_and_gradients(
        network.scores(symbols, tape), transitions, tags
    )
    gradients = [*network.gradients(symbols, tape, grad_scores), grad_transitions]
    for weight, gradient in zip([*network, transitions], gradients):
        perturbation = rng.normal(size=weight.shape) * 1e-7
        losses = []
        for step in (perturbation, -2 * perturbation, perturbation):
            weight += step
            losses.append(
                loss_and_gradients(network.scores(symbols), transitions, tags)[0]
            )
        assert (losses[0] - losses[1]) / 2 == pytest.approx(
            np.vdot(gradient, perturbation), rel=1e-4
        )


def test_segmented_decoding_matches_exhaustive_search():
    rng, n_pruned = np.random.default_rng(1), 0
    for _ in range(200):
        transitions, scores = rng.normal(size=(3, 3)), rng.normal(
            [3, 0, 0], 2, size=(6, 3)
        )
        path_scores = {
            tags: scores[range(6), tags].sum()
            + sum(map(transitions.item, pairwise([0, *tags, 0])))
            for tags in product(range(3), repeat=6)
        }
        expected = max(path_scores, key=path_scores.get)
        decoder = ViterbiDecoder(transitions)
        actual = np.full(6, -1)
        for start, stop in decoder.open_stretches(
            decoder.gains(scores[..., None]).ravel()
        ):
            actual[start:stop] = decoder.best_path(scores[start:stop])
        n_pruned += np.count_nonzero(actual < 0)
        assert tuple(actual.clip(0)) == expected
    assert n_pruned > 100


def test_tagger_precision_and_recall_on_held_out_spans(tagger):
    texts, true_spans = zip(*make_texts_with_pii(2000, seed=1))
    predicted_spans = tagger.find(texts)
    true_positives = sum(
        len(set(actual) & set(expected))
        for actual, expected in zip(predicted_spans, true_spans)
    )
    assert true_positives > 0.95 * max(
        sum(map(len, predicted_spans)), sum(map(len, true_spans))
    )


def test_span_crossing_window_boundary_is_detected_once_in_full(tagger):
    filler = generate_prose(random.Random(2), 400)
    phone = "(202) 555-0143"
    starts = range(STRIDE - 20, STRIDE + 5)
    actual = tagger.find(
        [f"{filler[: start - 1]} {phone} {filler}" for start in starts]
    )
    assert actual == [[("phone", start, start + len(phone))] for start in starts]


def test_detects_span_at_end_of_long_text(tagger):
    text = generate_prose(random.Random(3), 120_000) + " ann[at]example.org"
    assert tagger.find(["", text]) == [[], [("email", len(text) - 18, len(text))]]


def test_tagger_detects_pii_missed_by_patterns(tagger, documents, despite_clashes):
    masked_by_text = {
        "ask ann[at]example.org or bob@example.org": "ask <EMAIL> or <EMAIL>",
        "on 2021-03-04 call 202-555-0143 about v1.2.3": "on 2021-03-04 call <PHONE> about v1.2.3",
        "pay 4111.1111.1111.1111 for 4111111111111112": "pay <CARD> for 4111111111111112",
        None: "",
    }
    docs_df = documents(masked_by_text)
    assert_rows_equal(mask_pii(docs_df, tagger), enumerate(masked_by_text.values()))
    actual = sorted(
        despite_clashes(lambda df: detect_pii(df, tagger), docs_df, ["spans"])
    )
    assert actual[0].base_spans == [("email", 26, 41)]
    assert actual[0].spans == [("email", 4, 22), ("email", 26, 41)]


def test_overlapping_spans_merge_into_one_placeholder():
    spans = [Span("ip", 2, 5), Span("phone", 1, 4), Span("card", 5, 6)]
    assert mask_spans("abcdefg", spans) == "a<PHONE><CARD>g"


def test_learns_custom_pii_types_from_labelled_spans(frame):
    rng = random.Random(4)
    rows = [(None, None), ("x", [None, (None, 0, 1)])]
    for i in range(300):
        prefix = generate_prose(rng, rng.randint(1, 40))
        span = ("badge", len(prefix) + 1, len(prefix) + 7)
        rows.append((f"{prefix} ID#{i:03} {generate_prose(rng, 20)}", [span]))
    train_df = frame(rows[:-20], f"text string, spans {SPANS_SCHEMA}")
    texts, spans = zip(*rows[-20:])
    assert fit_tagger(train_df, max_examples=600, steps=120).find(texts) == list(spans)


def test_report_retains_pattern_spans_and_does_not_flag_pii_free_texts(spark, corpus):
    expected, pii_free_ids = [], set()
    for doc_id, text in read_texts(corpus):
        spans = list(reference_spans(text))
        counts = [sum(span[0] == kind for span in spans) for kind in PII_TYPES]
        serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
        expected.append(
            (doc_id, *counts, sha256(serialized_spans.encode()).hexdigest())
        )
        pii_free_ids |= set() if re.search("[0-9@]", text) else {doc_id}
    actual = queries.personal_data(spark, corpus).collect()
    assert_rows_equal([row[:6] for row in actual], expected)
    assert all(row.spans.count(":") >= 2 * sum(row[1:5]) for row in actual)
    assert not [row for row in actual if row.doc_id in pii_free_ids and row.spans]
