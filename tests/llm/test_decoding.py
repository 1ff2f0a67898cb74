"""Tests that Viterbi decoding takes one pass, however many segments the model leaves unresolved."""

import numpy as np

from stakelens.llm.privacy.crf import ViterbiDecoder
from stakelens.llm.privacy.tagger import Tagger


def test_batched_decoding_matches_per_segment_decoding():
    rng = np.random.default_rng(0)
    decoder = ViterbiDecoder(rng.normal(size=(5, 5)))
    sizes = rng.integers(1, 9, 200)
    segments = [rng.normal(size=(size, 5)) for size in sizes]
    batched_path = decoder.best_path(np.concatenate(segments), sizes)
    assert (
        batched_path.tolist()
        == np.concatenate(list(map(decoder.best_path, segments))).tolist()
    )


def test_decodes_all_unresolved_segments_in_one_pass(monkeypatch):
    class StubNetwork:
        def scores(self, symbols):
            begin_scores = np.where(symbols == ord("x"), 1.0, -9.0)
            return np.stack(
                [
                    np.zeros_like(begin_scores),
                    begin_scores,
                    np.full_like(begin_scores, -9),
                ],
                axis=1,
            )

    calls, best_path = [], ViterbiDecoder.best_path
    monkeypatch.setattr(
        ViterbiDecoder, "best_path", lambda *args: calls.append(1) or best_path(*args)
    )
    actual = Tagger(("mark",), StubNetwork(), np.zeros((3, 3))).find(
        [" x" * 160, "x", "", "y"]
    )
    assert actual == [
        [("mark", i, i + 1) for i in range(1, 320, 2)],
        [("mark", 0, 1)],
        [],
        [],
    ]
    assert len(calls) == 1
