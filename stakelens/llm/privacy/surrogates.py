"""Labelled training data generated by injecting synthetic PII into an unlabelled corpus.

The surrogate values cover more formats than the regex patterns and are mixed with hard negatives
such as dates, prices, versions and hashes. A tagger trained on them learns both what to detect
and what ordinary text in this corpus looks like.
"""

from __future__ import annotations

import math
import re
import string
from functools import partial
from random import Random

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stakelens.llm.batches import flat_map_rows
from stakelens.llm.privacy.patterns import Span
from stakelens.llm.tables import sample_by_hash, stage, sanitize_text

SPANS_SCHEMA = "array<struct<kind: string, start: int, end: int>>"
EXAMPLE_CHARS = 80
_PASSAGE_CHARS = 400

# Templates for surrogate values. N is a digit, S a number of up to three digits, H a group of hex
# digits, W a word from the corpus, U a username and D a domain.
_SURROGATE_TEMPLATES = {
    "email": ["U@D", "U@D", "U@D", "U@D", "U[at]D", "U(at)D", "U [at] D"],
    "ip": ["S.S.S.S", "S.S.S.S", "S.S.S.S", "H:H:H:H:H:H:H:H", "H:H::H:H"],
    "card": [
        "NNNNNNNNNNNNNNNN",
        "NNNNNNNNNNNNNNNN",
        "NNNN NNNN NNNN NNNN",
        "NNNN-NNNN-NNNN-NNNN",
        "NNNN.NNNN.NNNN.NNNN",
        "NNNN NNNNNN NNNNN",
    ],
    "phone": [
        "+N (NNN) NNN-NNNN",
        "+N (NNN) NNN-NNNN",
        "+NN NN NNNN NNNN",
        "+NNNNNNNNNNN",
        "(NNN) NNN-NNNN",
        "NNN-NNN-NNNN",
        "NNN.NNN.NNNN",
        "NNNN/NNNNNNN",
    ],
}
_HARD_NEGATIVE_TEMPLATES = [
    *("S", "S.", "NNNN", "NNNNNN", "S%", "$S.NN", "S,NNN,NNN", "N.NNNNN"),
    *("+S", "(S)", "[S]", "S-S", "WWWW", "WWWWWWWW", "W_W_W"),
    *(
        "NNNN-NN-NN",
        "NN/NN/NNNN",
        "NN.NN.NNNN",
        "NN:NN",
        "NN:NN:NN",
        "NNNN-NNNN",
        "(NNNN)",
    ),
    *(
        "N.N",
        "N.N.",
        "vN.S.N",
        "W-S",
        "W.W",
        "@W",
        "www.D",
        "https://D/W",
        "(c) NNNN",
        "W: W-W",
    ),
    *("HH", "HHHHHHHH", 'W = "HHHHHHHHHH"', '"HHHHHHHHHH"', "HH-H-H-H-HHH"),
]
_USERNAME_TEMPLATES = ["W", "W.W", "W.NN", "WS", "W_W", "W-W", "W+W"]
_HOST_TEMPLATES = ["W", "W.W", "WN.W", "W-W", "mail.W", "mailN.example", "example"]
_TOP_LEVEL_DOMAINS = [
    "com",
    "com",
    "org",
    "net",
    "edu",
    "io",
    "de",
    "fr",
    "es",
    "co.uk",
]
_PUNCTUATION_TEMPLATES = [
    *["{}"] * 12,
    "{}.",
    "{},",
    "{};",
    "({})",
    "<{}>",
    '"{}"',
    "{}!",
    "{}?",
]


def generate_synthetic_examples(
    docs: DataFrame, n_examples: int = 20_000, seed: int = 0
) -> DataFrame:
    """Generate about ``n_examples`` ``(text, spans)`` rows from up to a quarter as many documents.

    Words containing a digit or ``@`` are removed from the passages, as they may be unlabelled PII.
    Documents are sampled by hash. Empty ones are skipped, so an all-empty corpus yields no rows.
    """
    sample_key = F.xxhash64(F.lit(seed), "doc_id", "text")
    start = F.pmod("lot", F.greatest(F.length("text") - _PASSAGE_CHARS, F.lit(1))) + 1
    texts_df = docs.select(sanitize_text().alias("text"), sample_key.alias("lot"))
    excerpts_df = texts_df.select(
        F.substring("text", start, _PASSAGE_CHARS).alias("passage"), "lot"
    )
    sampled_df = sample_by_hash(excerpts_df, F.col("lot"), math.ceil(n_examples / 4))
    passages = stage(sampled_df.where(F.col("passage") != "").distinct())
    generate_examples = partial(
        _generate_passage_examples, math.ceil(n_examples / max(1, passages.size))
    )
    return flat_map_rows(
        passages.rows,
        [],
        ["passage", "lot"],
        f"text string, spans {SPANS_SCHEMA}",
        generate_examples,
    )


def inject_surrogates(words: list[str], rng: Random) -> tuple[str, list[Span]]:
    """Build a short text from consecutive ``words``, replacing some with synthetic values.

    Each word must include its trailing whitespace. Return the text and its PII spans.
    """
    text, spans = "", []
    max_chars = rng.choice([EXAMPLE_CHARS] * 4 + [rng.randrange(EXAMPLE_CHARS)])
    word_offset = rng.randrange(len(words))
    injection_rate = rng.choice([0, 0.15, 0.15, 0.3, 0.6])
    for word in words[word_offset:] + words[:word_offset]:
        kind, value, token = None, "", word
        if rng.random() < injection_rate:
            kind = rng.choice([*_SURROGATE_TEMPLATES, None, None, None])
            value = _render_template(
                rng.choice(_SURROGATE_TEMPLATES.get(kind, _HARD_NEGATIVE_TEMPLATES)),
                words,
                rng,
            )
            value = value.upper() if word.isupper() else value
            token = rng.choice(_PUNCTUATION_TEMPLATES).format(value) + re.sub(
                r"\w", "", word
            )
        if len(text + token.rstrip()) > max_chars:
            break
        if kind:
            start = len(text) + token.index(value)
            spans.append(Span(kind, start, start + len(value)))
        text += token
    return text.rstrip(), spans


def _generate_passage_examples(count: int, passage: str, lot: int) -> tuple[list, list]:
    words = [
        word
        for word in re.findall(r"\S+\s", passage + " ")
        if not re.search(r"[\d@]", word)
    ]
    rng = Random(lot)
    examples = [inject_surrogates(words or ["and "], rng) for _ in range(count)]
    return [text for text, _ in examples], [spans for _, spans in examples]


def _render_template(template: str, words: list[str], rng: Random) -> str:
    generators = {
        "N": lambda: rng.choice(string.digits),
        "S": lambda: str(rng.randrange(rng.choice([10, 256, 256, 256]))),
        "H": lambda: f"{rng.getrandbits(16):04x}",
        "W": lambda: re.sub(r"\W", "", rng.choice(words)).lower()[:12] or "name",
        "U": lambda: _render_template(rng.choice(_USERNAME_TEMPLATES), words, rng),
        "D": lambda: f"{_render_template(rng.choice(_HOST_TEMPLATES), words, rng)}.{rng.choice(_TOP_LEVEL_DOMAINS)}",
    }
    return "".join(
        generators[char]() if char in generators else char for char in template
    )
