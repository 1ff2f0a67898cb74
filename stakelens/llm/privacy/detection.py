"""PII detection and masking for full documents.

Regex matches form a baseline that is always retained. A trained character-level tagger adds what
the patterns miss: alternative formats, and values not delimited from the surrounding text.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stakelens.llm.batches import add_columns_by_batch, flat_map_rows
from stakelens.llm.privacy.patterns import (
    PII_TYPES,
    Span,
    is_plausible_value,
    find_pattern_spans,
)
from stakelens.llm.privacy.surrogates import EXAMPLE_CHARS, SPANS_SCHEMA
from stakelens.llm.privacy.tagger import Tagger
from stakelens.llm.tables import sample_by_hash, stage, sanitize_text


def fit_tagger(labelled_df: DataFrame, max_examples: int = 30_000, **options) -> Tagger:
    """Train a tagger on ``(text, spans)`` rows, with spans as ``(kind, start, end)`` in code points.

    Texts are split into 80-character examples. At most ``max_examples`` are sampled by hash and
    collected to the driver: up to half with spans and up to half without. Null texts, lists and
    spans are treated as empty. ``options`` are passed to :meth:`Tagger.train`.
    """
    input_df = labelled_df.select(
        sanitize_text().alias("text"), F.col("spans").cast(SPANS_SCHEMA)
    )
    chunks = stage(
        flat_map_rows(
            input_df,
            [],
            ["text", "spans"],
            f"text string, spans {SPANS_SCHEMA}",
            _split_into_examples,
        )
    )
    sample_key = F.xxhash64("text", "spans")
    examples = []
    for condition in (F.size("spans") > 0, F.size("spans") == 0):
        examples += sample_by_hash(
            chunks.rows.where(condition), sample_key, max_examples // 2
        ).collect()
    chunks.release()
    return Tagger.train(examples, **options)


def detect_pii(docs: DataFrame, tagger: Tagger) -> DataFrame:
    """Add ``base_spans`` (regex matches) and ``spans`` (regex matches plus tagger predictions).

    Both are lists of ``(kind, start, end)`` in code points, sorted by kind and then start. A
    predicted span is added only if it covers a character outside the regex matches and is plausible
    for its PII type: the tagger cannot learn check digits and is unreliable on out-of-domain text.

    Texts are never truncated, and null or empty texts have no spans. Only ``text`` is read, so ids
    and other columns are unconstrained, and duplicate rows get identical spans. Empty input
    returns an empty DataFrame.
    """
    schema = f"base_spans {SPANS_SCHEMA}, spans {SPANS_SCHEMA}"
    return add_columns_by_batch(
        docs, [sanitize_text()], schema, partial(_detect_spans, tagger)
    )


def mask_pii(docs: DataFrame, tagger: Tagger) -> DataFrame:
    """Replace the spans :func:`detect_pii` finds in ``text`` with placeholders like ``<EMAIL>``.

    Overlapping spans merge into one placeholder of the first span's type. Null text becomes empty.
    """

    def mask_batch(texts: Sequence[str]) -> list[tuple[str]]:
        return [
            (mask_spans(text, spans),)
            for text, (_, spans) in zip(texts, _detect_spans(tagger, texts))
        ]

    return add_columns_by_batch(docs, [sanitize_text()], "text string", mask_batch)


def mask_spans(text: str, spans: Sequence[Span]) -> str:
    """Return the text with the spans replaced by placeholders."""
    parts, cursor = [], 0
    for kind, start, end in sorted(spans, key=lambda span: (span.start, -span.end)):
        if start >= cursor:
            parts += [text[cursor:start], f"<{kind.upper()}>"]
        cursor = max(cursor, end)
    return "".join(parts) + text[cursor:]


def format_spans(spans: str) -> Column:
    """Format a span array column as comma-separated ``kind:start:end`` entries."""
    formatted = F.transform(
        spans, lambda span: F.concat_ws(":", *(span[n] for n in Span._fields))
    )
    return F.array_join(formatted, ",")


def _detect_spans(
    tagger: Tagger, texts: Sequence[str]
) -> Iterator[tuple[list[Span], list[Span]]]:
    kind_order = (*PII_TYPES, *tagger.kinds)
    for text, predicted_spans in zip(texts, tagger.find(texts)):
        base_spans = find_pattern_spans(text)
        matched = np.zeros(len(text), bool)
        for span in base_spans:
            matched[span.start : span.end] = True
        extra_spans = [
            Span(kind, start, end)
            for kind, start, end in predicted_spans
            if not matched[start:end].all()
            and is_plausible_value(kind, text[start:end])
        ]
        yield base_spans, sorted(
            base_spans + extra_spans,
            key=lambda span: (kind_order.index(span.kind), *span),
        )


def _split_into_examples(text: str, spans: list[dict] | None) -> tuple[list, list]:
    """Split the text into chunks and list the spans overlapping each, relative to its start."""
    chunks = [
        text[offset : offset + EXAMPLE_CHARS]
        for offset in range(0, len(text), EXAMPLE_CHARS)
    ]
    chunk_spans = [[] for _ in chunks]
    for kind, start, end in (
        s.values() for s in spans or () if s and None not in s.values()
    ):
        first_offset = max(start, 0) // EXAMPLE_CHARS * EXAMPLE_CHARS
        for offset in range(first_offset, min(end, len(text)), EXAMPLE_CHARS):
            chunk_spans[offset // EXAMPLE_CHARS].append(
                Span(kind, start - offset, end - offset)
            )
    return chunks, chunk_spans
