"""Reports that run the corpus operators with production parameters on a folder of Parquet tables.

Each report reads full tables and returns one row per document or vector. Output texts and token ids
are replaced by their digests so that two runs can be compared cheaply.
"""

from __future__ import annotations

import os
from hashlib import sha256

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stakelens.llm.batches import add_columns_by_row
from stakelens.llm.dedup.embeddings import find_near_duplicate_vectors
from stakelens.llm.dedup.simhash import find_near_duplicate_groups
from stakelens.llm.dedup.substrings import remove_repeated_words
from stakelens.llm.dedup.suffixes import remove_repeated_bytes
from stakelens.llm.mixing import cyclic_weights, plan_mix, with_sizes
from stakelens.llm.privacy.detection import detect_pii, fit_tagger, format_spans
from stakelens.llm.privacy.patterns import PII_TYPES
from stakelens.llm.privacy.surrogates import generate_synthetic_examples
from stakelens.llm.quality.ordinal import fit_quality_model, grade_documents
from stakelens.llm.quality.rules import compute_text_metrics, calibrate_and_apply_rules
from stakelens.llm.tables import WHITE_SPACE, read_table
from stakelens.llm.tokens.dataset import read_tokens, write_tokens
from stakelens.llm.tokens.encoder import TextEncoder
from stakelens.llm.tokens.pieces import PieceModel, encode_pieces
from stakelens.sources.scratch import new_output_folder

PIECE_MODEL = "piece_bpe_32k.model"
WORD_TOKENIZER = "word_bpe_49k.json"
END_ID = 2
# Ordinal grades derived from the two annotator labels. Toxic ranks lowest: a middle grade would
# have to cover texts with one insult and with twenty, forcing the weights of insults to stay small.
TOXIC, JUNK, CLEAN = range(3)


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Report the PII in each document: pattern match counts by type, and all detected spans."""
    docs = _read_texts(spark, folder)
    kinds = F.col("base_spans.kind")
    counts = {
        f"n_{kind}": F.size(kinds) - F.size(F.array_remove(kinds, kind))
        for kind in PII_TYPES
    }
    return detect_pii(docs, fit_tagger(generate_synthetic_examples(docs))).select(
        "doc_id",
        *(count.cast("long").alias(name) for name, count in counts.items()),
        F.sha2(format_spans("base_spans"), 256).alias("base_sha256"),
        format_spans("spans").alias("spans"),
    )


def piece_round_trip(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each text with SentencePiece; report digests and token and byte counts."""
    model = PieceModel.load(resolve_tokenizer_path(PIECE_MODEL, tokenizer_dir))
    encoded_df = encode_pieces(_read_texts(spark, folder), model)

    def compute_digests(ids: np.ndarray) -> tuple[str, str]:
        return (
            sha256(ids.astype("<u4")).hexdigest(),
            sha256(model.decode(ids).encode()).hexdigest(),
        )

    counts_df = encoded_df.select(
        "doc_id",
        "ids",
        F.size("ids").cast("long").alias("n_tokens"),
        (F.element_at("offsets", -1) - F.element_at("offsets", 1))
        .cast("long")
        .alias("n_bytes"),
    )
    return add_columns_by_row(
        counts_df, ["ids"], "ids_sha256 string, decoded_sha256 string", compute_digests
    ).select("doc_id", "n_tokens", "ids_sha256", "decoded_sha256", "n_bytes")


def embedding_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Report each vector's near-duplicate count within its label, and its duplicate group."""
    return find_near_duplicate_vectors(
        read_table(spark, folder, "embeddings"), min_cosine=0.98
    )


def quality_grades(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's expected grade (toxic to clean), marking likely clean ones as kept."""
    docs = _read_texts(spark, folder)
    quality = F.col("quality")
    toxic = F.col("toxic")
    is_clean = (quality == 1) & (toxic == 0)
    grade = F.when(toxic == 1, TOXIC).when(quality == 0, JUNK).when(is_clean, CLEAN)
    ratings_df = read_table(spark, folder, "labels").select(
        "doc_id", grade.alias("grade")
    )
    return grade_documents(
        docs, fit_quality_model(docs, ratings_df), min_grade=CLEAN
    ).drop("text")


def repeated_words(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize each text after removing 35-word sequences that occur more than once."""
    deduped_df = remove_repeated_words(_read_texts(spark, folder), window=35)
    normalized_text = F.trim(
        F.regexp_replace("text", rf"[{WHITE_SPACE}]{{2,}}|[\x09-\x0D]", " ")
    )
    return deduped_df.select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalized_text, 256).alias("kept_sha256"),
    )


def token_file_round_trip(
    spark: SparkSession,
    folder: str,
    tokenizer_dir: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Write all texts as compressed token files, read them back and summarize each document."""
    output = output or new_output_folder(spark)
    encoder = TextEncoder(
        resolve_tokenizer_path(WORD_TOKENIZER, tokenizer_dir), END_ID, by_word=True
    )
    write_tokens(_read_texts(spark, folder), output, encoder)
    return read_tokens(spark, output).select(
        "doc_id", "start", "n_tokens", F.crc32("tokens").alias("ids_crc32")
    )


def repeated_bytes(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize each text after removing 400-byte substrings that occur more than once."""
    return remove_repeated_bytes(_read_texts(spark, folder), window=400).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Report how many words :func:`plan_standard_mix` samples from each document."""
    sized_df = with_sizes(read_table(spark, folder, "documents"))
    return plan_standard_mix(sized_df.select("doc_id", "source", "size", "lot")).select(
        "doc_id",
        "size",
        "source_size",
        "target",
        (F.col("copies") * F.col("size")).alias("taken"),
        "source",
        "copies",
    )


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's SimHash fingerprint and near-duplicate group."""
    groups_df = find_near_duplicate_groups(
        _read_texts(spark, folder), shingle_words=3, max_distance=2
    )
    return groups_df.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def rule_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's text metrics and whether it passes its language's quality rules."""
    metrics_df = compute_text_metrics(
        read_table(spark, folder, "documents").select("doc_id", "text", "lang")
    )
    return calibrate_and_apply_rules(
        metrics_df.drop("text"), read_quality_labels(spark, folder)
    ).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "failed_rules",
        "risk_bound",
    )


def plan_standard_mix(sized_df: DataFrame) -> DataFrame:
    """Plan a mix of 150% of the word count, with cyclic weights 3, 1, 2 and at most two copies."""
    return plan_mix(sized_df, cyclic_weights(3, 1, 2), volume=1.5, max_copies=2)


def read_quality_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Read the annotator labels as ``(doc_id, good)``."""
    return read_table(spark, folder, "labels").selectExpr(
        "doc_id", "quality = 1 AS good"
    )


def resolve_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a tokenizer file. The directory defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def _read_texts(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "documents").select("doc_id", "text")
