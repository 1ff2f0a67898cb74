"""Convert a raw corpus to training tokens: filter, deduplicate, mask, mix and encode.

Each stage reads the previous stage's output and writes its result to Parquet before the next stage
starts, so losing an executor only requires a task retry. All stages except the last preserve their
input columns. The first stage drops null texts; nulls in other columns, duplicate rows and an
empty corpus are handled as documented by each operator in :mod:`stakelens.llm`.

Run it as ``spark-submit corpus_pipeline.py CORPUS_FOLDER OUTPUT_FOLDER``.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stakelens.llm.dedup.simhash import drop_near_duplicates
from stakelens.llm.mixing import replicate_rows, with_sizes
from stakelens.llm.privacy.detection import fit_tagger, mask_pii
from stakelens.llm.privacy.surrogates import generate_synthetic_examples
from stakelens.llm.quality.rules import compute_text_metrics, calibrate_and_apply_rules
from stakelens.llm.queries import (
    PIECE_MODEL,
    read_quality_labels,
    plan_standard_mix,
    resolve_tokenizer_path,
)
from stakelens.llm.tables import pack_columns, read_table, unpack_columns
from stakelens.llm.tokens.pieces import PieceModel, encode_pieces
from stakelens.session import build_session
from stakelens.sources.scratch import new_output_folder, scratch_scope


def filter_by_rules(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Filter documents by quality rules, with thresholds calibrated on the labels in ``folder``."""
    metrics_df = compute_text_metrics(
        docs.select(pack_columns(), "doc_id", "lang", "text")
    ).drop("text")
    return unpack_columns(
        calibrate_and_apply_rules(metrics_df, read_quality_labels(spark, folder)).where(
            "kept"
        ),
        {},
    )


def deduplicate(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document from each group of near duplicates."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def mask(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace PII with placeholders and recompute ``n_chars``."""
    masked_df = mask_pii(docs, fit_tagger(generate_synthetic_examples(docs)))
    return masked_df.withColumn("n_chars", F.length("text").cast("long"))


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Resample sources to their target weights, emitting each document zero, one or two times."""
    sized_df = with_sizes(docs.select(pack_columns(), "doc_id", "source", "text")).drop(
        "text"
    )
    return unpack_columns(replicate_rows(plan_standard_mix(sized_df)), {})


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Tokenize documents into SentencePiece ``ids`` with byte ``offsets`` into the masked text."""
    encoded_df = encode_pieces(
        docs, PieceModel.load(resolve_tokenizer_path(PIECE_MODEL))
    )
    n_tokens = F.size("ids").cast("long").alias("n_tokens")
    return encoded_df.select("doc_id", "lang", "source", n_tokens, "ids", "offsets")


STAGES = [
    ("quality_rules", filter_by_rules),
    ("simhash_dedup", deduplicate),
    ("pii_masking", mask),
    ("source_mixing", mix),
    ("sentencepiece", encode),
]


def run(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``folder`` and return the final stage's output.

    Tables are written to ``output``, which defaults to a new folder on shared cluster storage.
    """
    output = output or new_output_folder(spark)
    docs = read_table(spark, folder, "documents")
    for stage_name, stage_fn in STAGES:
        with scratch_scope():
            stage_fn(spark, docs, folder).write.parquet(
                f"{output}/{stage_name}.parquet"
            )
        docs = read_table(spark, output, stage_name)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("folder", help="holds the tables documents and labels")
    parser.add_argument("output", help="gets one table per stage")
    run(build_session(), **vars(parser.parse_args()))
