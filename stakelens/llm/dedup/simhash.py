"""Near-duplicate document detection with SimHash (Charikar, 2002).

Documents match if their fingerprints are within a small Hamming distance, and groups are the
connected components of those matches. Fingerprints are deduplicated before the search, so any
number of exact duplicates costs a single entry.
"""

from __future__ import annotations

from itertools import batched, islice, repeat

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from stakelens.llm.batches import add_columns_by_row
from stakelens.llm.dedup.groups import propagate_component_min
from stakelens.llm.dedup.pigeonhole import BITS, find_hamming_pairs
from stakelens.llm.tables import (
    ROW_KEY,
    join_lookup,
    pack_columns,
    row_key,
    stage,
    text_bytes,
    unpack_columns,
)

HASH_SEED = 42
_SHINGLE_BATCH_SIZE = 50_000


def compute_simhash(text: bytes, shingle_words: int = 3) -> int:
    """Return the signed 64-bit SimHash: the bits set in more than half of the shingle hashes.

    ASCII letters are lowercased, and every occurrence of a shingle counts. A text shorter than
    ``shingle_words`` is treated as one shingle, and a text with no words has fingerprint 0.
    """
    words = text.lower().split()
    width = min(shingle_words, len(words))
    shingles = map(
        b" ".join, zip(*(islice(words, offset, None) for offset in range(width)))
    )
    bit_counts = np.zeros(BITS, np.int64)
    for hashes in batched(
        map(xxh64_intdigest, shingles, repeat(HASH_SEED)), _SHINGLE_BATCH_SIZE
    ):
        bits = np.unpackbits(np.array(hashes, ">u8").view(np.uint8)).reshape(-1, BITS)
        bit_counts += bits.sum(axis=0, dtype=np.uint16)
    majority_bits = 2 * bit_counts > len(words) - width + 1
    return int.from_bytes(np.packbits(majority_bits).tobytes(), signed=True)


def find_near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Return ``(doc_id, fingerprint, component_id)`` for each row.

    ``component_id`` is the group's smallest ID, or null if all its IDs are null. Null texts and
    texts with no words have fingerprint 0 and are matched normally. Rows with null or duplicate
    IDs are matched on their own text. Other columns are ignored. Empty input gives empty output.
    """
    grouped_df = _assign_representatives(docs, shingle_words, max_distance)
    return grouped_df.select(
        "doc_id", "fingerprint", F.col("leader.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep exactly one row, with all its columns, per :func:`find_near_duplicate_groups` group.

    The row with the smallest ID is kept, nulls last. Ties are broken by a hash of the text, and
    arbitrarily among rows with the same ID and text.
    """
    grouped_df = _assign_representatives(docs, shingle_words, max_distance)
    representatives_df = (
        grouped_df.where(F.col("own") == F.col("leader"))
        .select("own.doc", "own.tag")
        .distinct()
    )
    distinct_df = docs.select(pack_columns(), *row_key()).dropDuplicates(list(ROW_KEY))
    return unpack_columns(
        distinct_df.join(representatives_df, list(ROW_KEY), "semi"), {}
    )


def _assign_representatives(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return ``(doc_id, fingerprint, own, leader)`` for each row.

    ``own`` is the row's sort key, ordered by ID, and ``leader`` is the smallest key in its group.
    """
    if shingle_words < 1:
        raise ValueError(f"a shingle has at least one word, got {shingle_words}")
    sort_key = F.struct(F.isnull("doc_id").alias("unnamed"), "doc_id", *row_key())
    fingerprinted_df = add_columns_by_row(
        docs,
        [text_bytes()],
        "fingerprint long",
        lambda text: (compute_simhash(text, shingle_words),),
    )
    keyed_df = stage(
        fingerprinted_df.select("doc_id", "fingerprint", sort_key.alias("own"))
    ).rows
    fingerprints = stage(
        keyed_df.groupBy("fingerprint").agg(F.min("own").alias("leader"))
    )
    edges_df = find_hamming_pairs(fingerprints, max_distance)
    representatives = stage(
        propagate_component_min(fingerprints.rows, "fingerprint", "leader", edges_df)
    )
    return join_lookup(keyed_df, representatives, ["fingerprint"])
