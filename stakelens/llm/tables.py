"""Shared Spark helpers for the corpus operators: text columns, row keys and staging tables."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stakelens.sources.scratch import Stored, store

# Word delimiters: space and the ASCII control characters from tab to carriage return. Python's
# ``bytes.split`` splits on the same characters.
WHITE_SPACE = r"\x20\x09-\x0D"
# Join key that links a result back to its document; see :func:`row_key`.
ROW_KEY = ("doc", "tag")
# Lookup tables have a few numbers per row, and are broadcast up to this many rows.
MAX_BROADCAST_ROWS = 100_000

# Keys per 64-bit Bloom filter word, giving a false positive rate of about 4%.
_KEYS_PER_WORD = 8
# The filter is broadcast, so its size is capped. Beyond the cap, the false positive rate rises.
_MAX_FILTER_WORDS = 1 << 20
_DROP_SHUFFLE_FILES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` from a corpus folder."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def sanitize_text() -> Column:
    """Return ``text`` with nulls replaced by empty strings and invalid UTF-8 by U+FFFD."""
    return F.make_valid_utf8(F.coalesce(F.col("text").cast("string"), F.lit("")))


def text_bytes(column: str = "text") -> Column:
    """Cast a text column to binary, treating null as empty."""
    return F.coalesce(F.col(column).cast("binary"), F.lit(b""))


def stage(rows: DataFrame, **metrics: Column) -> Stored:
    """Materialize rows in the shared scratch folder and clean up the upstream shuffle files.

    Spark would otherwise keep those files until a later garbage collection, so an operator making
    several passes over a corpus would need disk space for all passes at once.
    """
    conf = rows.sparkSession.conf
    previous_value = conf.get(_DROP_SHUFFLE_FILES)
    conf.set(_DROP_SHUFFLE_FILES, "true")
    try:
        return store(rows, **metrics)
    finally:
        conf.set(_DROP_SHUFFLE_FILES, previous_value)


def join_lookup(
    rows: DataFrame, table: Stored, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join rows with a narrow lookup table that has one row per key.

    The table is broadcast if its row count is small enough. Otherwise both sides come directly
    from a shuffle, the plan shape that adaptive query execution needs to split skewed partitions.
    """
    should_broadcast = table.size <= MAX_BROADCAST_ROWS
    return rows.join(
        F.broadcast(table.rows) if should_broadcast else table.rows, list(keys), how
    )


def split_by_bloom_filter(
    rows: DataFrame, table: Stored, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split rows into possible matches in ``table`` and definite non-matches, without a shuffle.

    Uses a Bloom filter of the table's keys, so the possible matches still need the actual join.
    """
    key_hash = f"xxhash64({', '.join(keys)})"
    n_words = min(table.size // _KEYS_PER_WORD + 1, _MAX_FILTER_WORDS)
    word_idx = F.expr(f"pmod({key_hash} >> 18, {n_words})")
    mask = F.expr(
        " | ".join(f"(1L << int(({key_hash} >> {shift}) & 63))" for shift in (0, 6, 12))
    )
    bloom_df = table.rows.groupBy(word_idx.alias("_word")).agg(
        F.bit_or(mask).alias("_bits")
    )
    probed_df = rows.join(F.broadcast(bloom_df), word_idx == F.col("_word"), "left")
    may_match = F.col("_bits").bitwiseAND(mask).eqNullSafe(mask)
    return probed_df.where(may_match).drop(*bloom_df.columns), probed_df.where(
        ~may_match
    ).drop(*bloom_df.columns)


def sample_by_hash(rows: DataFrame, lot: Column, size: int) -> DataFrame:
    """Return a deterministic sample: the ``size`` rows with the lowest ``lot``, a 64-bit hash.

    Hashes far above the expected cutoff are filtered out first. Otherwise every partition would
    send ``size`` rows to the single task that selects the lowest.
    """
    fraction = (2 * size + 100) / max(1, rows.count())
    return rows.where(lot <= (2 * fraction - 1) * 2.0**63).orderBy(lot).limit(size)


def make_unique_column_name(rows: DataFrame, name: str) -> str:
    """Prefix ``name`` with underscores until it does not collide with a column of ``rows``."""
    existing_names = {column.lower() for column in rows.columns}
    while name in existing_names:
        name = f"_{name}"
    return name


def pack_columns() -> Column:
    """Pack all columns into a ``row`` struct to avoid name collisions with temporary columns."""
    return F.struct("*").alias("row")


def unpack_columns(rows: DataFrame, results: Mapping[str, Column]) -> DataFrame:
    """Reverse :func:`pack_columns` and append ``results``, replacing columns of the same name."""
    names = [
        name
        for name in rows.schema["row"].dataType.names
        if name.lower() not in results
    ]
    columns = {name: F.col("row")[name] for name in names} | dict(results)
    return rows.select(*(column.alias(name) for name, column in columns.items()))


def row_key() -> tuple[Column, Column]:
    """Return ``doc`` and ``tag``, a non-null composite key for documents.

    The key is derived from the id and the text, so it is stable across passes over the corpus, and
    rows share it only if both match.
    """
    doc = F.coalesce(F.col("doc_id").cast("long"), F.xxhash64("text"))
    return doc.alias("doc"), F.hash("text").alias("tag")


def keyed_texts(docs: DataFrame) -> DataFrame:
    """Return ``(doc, tag, data)``: each text as bytes, keyed by :func:`row_key`."""
    return docs.select(*row_key(), text_bytes().alias("data"))


def join_results(docs: DataFrame, results: DataFrame) -> DataFrame:
    """Left join results to documents by row key as ``(row, data, ...)``; see :func:`pack_columns`."""
    joined_df = docs.select(pack_columns(), *row_key()).join(
        results, list(ROW_KEY), "left"
    )
    return joined_df.withColumn("data", text_bytes("row.text"))


def join_sparse_results(docs: DataFrame, results: Stored) -> DataFrame:
    """Like :func:`join_results`, but a Bloom filter lets most unmatched documents skip the shuffle.

    The rest use a shuffle hash join, since sorting them would spill their texts to disk again.
    """
    candidates_df, unmatched_df = split_by_bloom_filter(
        docs.select(pack_columns(), *row_key()), results, ROW_KEY
    )
    joined_df = candidates_df.join(
        results.rows.hint("shuffle_hash"), list(ROW_KEY), "left"
    )
    combined_df = joined_df.unionByName(unmatched_df, allowMissingColumns=True)
    return combined_df.withColumn("data", text_bytes("row.text"))
