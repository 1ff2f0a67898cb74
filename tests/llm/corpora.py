"""Small test corpora. All texts, addresses and numbers are synthetic."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

SCHEMAS = {
    "documents": {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    },
    "labels": {"doc_id": pa.int64(), "quality": pa.int32(), "toxic": pa.int32()},
    "embeddings": {
        "vec_id": pa.int64(),
        "embedding": pa.list_(pa.float32()),
        "label": pa.int32(),
    },
}
SMALLEST_ID, LARGEST_ID = -(2**63), 2**63 - 1
_SYLLABLES = "an ber co de en fa ge hi in jo ka le mi no or pu ré sa th ü ve wo".split()


def write_corpus(corpus_dir: Path, **tables: Iterable[tuple]) -> str:
    """Write a corpus with two Parquet files per table. Omitted tables are written empty."""
    for name, column_types in SCHEMAS.items():
        rows = [dict(zip(column_types, row)) for row in tables.get(name, ())]
        (corpus_dir / f"{name}.parquet").mkdir(parents=True)
        for part in range(2):
            table = pa.Table.from_pylist(rows[part::2], pa.schema(column_types))
            pq.write_table(table, corpus_dir / f"{name}.parquet" / f"{part}.parquet")
    return str(corpus_dir)


def read_rows(corpus_dir: str, table_name: str = "documents") -> list[tuple]:
    """Read a table's rows as tuples without using Spark."""
    return [
        tuple(row.values())
        for row in pq.read_table(f"{corpus_dir}/{table_name}.parquet").to_pylist()
    ]


def read_texts(corpus_dir: str) -> list[tuple[int | None, str]]:
    """Read ``(doc_id, text)`` pairs, replacing null text with an empty string."""
    return [(doc_id, text or "") for doc_id, text, *_ in read_rows(corpus_dir)]


def split_words(text: str) -> list[str]:
    """Split text on ASCII whitespace, using the regex that defines a word."""
    return re.findall(r"[^\x20\x09-\x0D]+", text)


def generate_prose(rng: random.Random, n_words: int) -> str:
    """Generate sentences of random synthetic words."""
    words = [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 3))) for _ in range(n_words)
    ]
    separators = rng.choices([" ", ", ", ". ", ".\n"], [30, 2, 2, 1], k=n_words)
    return (
        "".join(word + sep for word, sep in zip(words, separators)).strip().capitalize()
    )


def make_edge_case_documents() -> list[tuple]:
    """Build rows with duplicates, shared passages, nulls in every column and edge-case texts."""
    rng = random.Random(1)
    base_texts = [generate_prose(rng, rng.randint(20, 400)) for _ in range(40)]
    passage = generate_prose(rng, 120)
    long_text = generate_prose(rng, 40_000)
    texts = [
        *base_texts,
        *base_texts[:3],
        *(text.replace(". ", "! ", 1) for text in base_texts[3:12]),
        *(
            f"{generate_prose(rng, n)} {passage} {generate_prose(rng, 60 - n)}"
            for n in range(1, 60, 5)
        ),
        *(
            None,
            "",
            " \t\r\n\v\f",
            "one",
            "Two WORDS",
            "  padded  out  ",
            "nul\0byte ▁mark <s>",
        ),
        "no break space \x1c\x85 ÀÉ Σίσυφος 😀𐍈 é ́ 漢字 it's <|endoftext|>",
        "write to ann.lee@mail.example.org or call +1 (202) 555-0143 from 192.0.2.17",
        "same line\nother\nsame line\n \n \nsame line\r\n" * 12,
        "buy now " * 300,
        "é" * 30_000,
        long_text,
        long_text[100_000:103_000],
    ]
    langs = ["en", "en", "fr", None]
    sources = ["web", "web", "web", "Books", "ü", "", None]
    rows = [
        (
            doc_id,
            text,
            rng.choice(langs),
            rng.choice(sources),
            text and len(text) or None,
        )
        for doc_id, text in enumerate(texts, start=-5)
    ]
    ids = [None, None, None, 20, SMALLEST_ID, LARGEST_ID]
    rows += [(doc_id, generate_prose(rng, 150), "en", "web", 0) for doc_id in ids]
    rows += [
        rows[30],
        rows[30],
        rows[-6],
        (None, base_texts[31], None, None, None),
        (None,) * 5,
    ]
    rng.shuffle(rows)
    return rows


def min_reachable_ids(
    ids: list[int | None], edges: Iterable[tuple[int, int]]
) -> list[int | None]:
    """Return the minimum non-null id in each node's connected component. Edges are index pairs."""
    components = [{node} for node in range(len(ids))]
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            for node in merged:
                components[node] = merged
    return [
        min({ids[node] for node in component} - {None}, default=None)
        for component in components
    ]
