"""Mix sources to target weights with Pareto order sampling (Rosén, 1997), without Python UDFs.

Each source's target is first filled with full copies of all its documents. To cover the remaining
words, each document may get one extra copy, with an inclusion probability proportional to its size.
Documents with probability 1 are always selected. The rest are ranked by the odds of a uniform
random number divided by their inclusion odds, and a predetermined number of lowest ranks is taken.

Sample sizes count documents, whereas targets count words. Sampling is therefore stratified by
power-of-two size bucket, and each bucket's rounding error is carried over to the next.
"""

from __future__ import annotations

from collections.abc import Mapping
from itertools import count

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from stakelens.llm.tables import (
    WHITE_SPACE,
    join_lookup,
    pack_columns,
    stage,
    unpack_columns,
    sanitize_text,
)
from stakelens.sources.scratch import Stored

_STRATUM_KEYS = ["origin", "band"]
_RANK_BITS = 52
# Hex digits of a stratum's rank cutoff that are resolved in each selection pass.
_DIGITS_PER_PASS = 2


def with_sizes(docs: DataFrame) -> DataFrame:
    """Add ``size`` (word count, 0 for null text) and ``lot`` (a sampling hash of ID and text)."""
    word_count = F.regexp_count(sanitize_text(), F.lit(f"[^{WHITE_SPACE}]+")).cast(
        "long"
    )
    return docs.withColumns({"size": word_count, "lot": F.xxhash64("doc_id", "text")})


def named_weights(weights: Mapping[str | None, float], default: float = 0.0) -> Column:
    """Look up each source's weight by name, falling back to ``default``."""
    cases = [
        F.when(F.col("source").eqNullSafe(name), weight)
        for name, weight in weights.items()
    ]
    return F.coalesce(*cases, F.lit(default))


def cyclic_weights(*weights: float) -> Column:
    """Assign weights round-robin to the sources, sorted by code point with nulls last."""
    source_idx = (
        F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    )
    return F.lit([float(weight) for weight in weights])[source_idx % len(weights)]


def plan_mix(
    sized_df: DataFrame,
    weight: Column,
    volume: float = 1.0,
    max_copies: int = 2,
    seed: int = 0,
) -> DataFrame:
    """Add ``source_size``, the source's ``target``, ``expected_copies`` and the sampled ``copies``.

    ``sized_df`` needs ``source`` and the columns from :func:`with_sizes`. It is materialized once,
    so drop unused columns first. ``weight`` is evaluated on one ``(source, source_size)`` row per
    source. Only those rows go to a single partition, which scales to a few million sources.

    A budget of ``volume`` times the total word count is split across sources by weight. Each target
    is capped at ``max_copies`` times the source size, with the excess redistributed to the other
    sources. No document gets more than ``max_copies`` copies.

    Null is treated as a regular source. Documents with no words and sources with a null or
    non-positive weight get no copies. Rows with null IDs are sampled by their text. Duplicate rows
    count separately; they tie in rank, and the cutoff may fall between them. Empty input gives
    empty output. The mix is deterministic for the same rows and seed, regardless of partitioning.
    """
    if volume < 0 or max_copies < 1 or max_copies != int(max_copies):
        raise ValueError(
            "volume must not be negative, and max_copies a whole number from 1"
        )
    docs = stage(
        sized_df.select(
            pack_columns(),
            # Wrap the source in a struct to make the join key null-safe.
            F.struct(F.col("source").cast("string").alias("source")).alias("origin"),
            F.coalesce(F.col("size").cast("long"), F.lit(0)).alias("size"),
            F.xxhash64(F.lit(seed), "lot").alias("lot"),
            F.monotonically_increasing_id().alias("number"),
        )
    ).rows
    size_counts = stage(
        docs.groupBy("origin", "size").agg(F.count(F.lit(1)).alias("docs"))
    )
    targets = stage(
        _compute_source_targets(size_counts.rows, weight, volume, max_copies)
    )
    sample_sizes = stage(
        _compute_sample_sizes(
            _add_sampling_rates(join_lookup(size_counts.rows, targets, ["origin"]))
        )
    )

    inclusion_prob = F.least(F.lit(1.0), F.col("chance_per_word") * F.col("size"))
    ranked_df = join_lookup(
        docs.withColumn("band", _size_bucket()), sample_sizes, _STRATUM_KEYS
    ).withColumn(
        "rank",
        F.when(
            (inclusion_prob > 0) & (inclusion_prob < 1), _pareto_rank(inclusion_prob)
        ),
    )
    is_sampled = F.left("rank", F.length("last_rank")) <= F.col("last_rank")
    full_copies = F.when(F.col("size") > 0, F.col("whole")).otherwise(0)
    output_cols = {
        "source_size": F.col("source_size"),
        "target": F.col("target"),
        "expected_copies": full_copies + inclusion_prob,
        "copies": (
            full_copies + F.when((inclusion_prob == 1) | is_sampled, 1).otherwise(0)
        ).cast("int"),
    }
    return unpack_columns(
        join_lookup(ranked_df, _find_rank_cutoffs(ranked_df), _STRATUM_KEYS),
        output_cols,
    )


def replicate_rows(plan_df: DataFrame) -> DataFrame:
    """Repeat each row from :func:`plan_mix` ``copies`` times, adding a 1-based ``copy`` index."""
    selected_df = plan_df.where(F.col("copies") > 0)
    return selected_df.withColumn("copy", F.explode(F.sequence(F.lit(1), "copies")))


def _add_water_fill_level(
    df: DataFrame, group_window: WindowSpec, order_cols: list, budget: Column
) -> DataFrame:
    """Add the water-filling ``level`` at which a group's ``min(cap, level * weight)`` sums to budget.

    ``order_cols`` must sort rows in the order they reach their caps. Each row computes a candidate
    level assuming only the preceding rows are capped. This never overestimates the level, and is
    exact for the first uncapped row.
    """
    ordered_window = group_window.orderBy(*order_cols)
    running_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    full_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    capped_total = F.sum("cap").over(running_window) - F.col("cap")
    uncapped_weight = (
        F.sum("weight").over(full_window)
        - F.sum("weight").over(running_window)
        + F.col("weight")
    )
    candidates_df = df.withColumn(
        "level", F.try_divide(budget - capped_total, uncapped_weight.cast("double"))
    )
    return candidates_df.withColumn(
        "level", F.greatest(F.max("level").over(full_window), F.lit(0.0))
    )


def _compute_source_targets(
    size_counts_df: DataFrame, weight: Column, volume: float, max_copies: int
) -> DataFrame:
    """Return ``(origin, source_size, target, whole)`` for each source.

    ``whole`` is the number of full copies of the source that fit in its target.
    """
    sources_df = (
        size_counts_df.groupBy("origin")
        .agg(F.sum(F.col("size") * F.col("docs")).alias("source_size"))
        .withColumn("source", F.col("origin.source"))
        .withColumn("weight", F.greatest(weight.cast("double"), F.lit(0.0)))
        .withColumn(
            "cap",
            (F.col("weight") > 0).cast("long") * F.col("source_size") * max_copies,
        )
    )
    global_window = Window.partitionBy()
    budget = F.sum("source_size").over(global_window) * float(volume)
    target = F.least(F.col("cap").cast("double"), F.col("level") * F.col("weight"))
    full_copies = F.coalesce(F.floor(F.try_divide(target, "source_size")), F.lit(0))
    levels_df = _add_water_fill_level(
        sources_df, global_window, [F.try_divide("cap", "weight"), "origin"], budget
    )
    return levels_df.select(
        "origin", "source_size", target.alias("target"), full_copies.alias("whole")
    )


def _add_sampling_rates(size_counts_df: DataFrame) -> DataFrame:
    """Add ``chance_per_word``, the sampling rate expected to yield the remaining target words.

    Each row aggregates a source's documents of one size: ``cap`` is the sum of their sizes, and
    ``weight`` is the sum of their squared sizes.
    """
    total_words = F.col("size") * F.col("docs")
    weighted_df = size_counts_df.withColumns(
        {"cap": total_words, "weight": total_words.cast("decimal(20)") * F.col("size")}
    )
    remaining_words = F.col("target") - F.col("whole") * F.col("source_size")
    levels_df = _add_water_fill_level(
        weighted_df, Window.partitionBy("origin"), [F.desc("size")], remaining_words
    )
    return levels_df.withColumnRenamed("level", "chance_per_word")


def _size_bucket() -> Column:
    """Return the power-of-two bucket of ``size``, computed as its bit length."""
    return F.length(F.bin("size"))


def _compute_sample_sizes(rates_df: DataFrame) -> DataFrame:
    """Return the sample size ``wanted`` and the source-level columns per source and size bucket."""
    source_cols = ["origin", "source_size", "target", "whole", "chance_per_word"]
    needs_sampling = (F.col("size") > 0) & (
        F.col("chance_per_word") * F.col("size") < 1
    )
    sum_cols = {"docs": "docs", "words": "cap", "squares": "weight"}
    strata_df = rates_df.groupBy(*source_cols, _size_bucket().alias("band")).agg(
        *(
            F.sum(F.when(needs_sampling, F.col(column)).otherwise(0)).alias(name)
            for name, column in sum_cols.items()
        )
    )

    def allocate_stratum(acc: Column, stratum: Column) -> Column:
        sum_squares = stratum["squares"].cast("double")
        target_words = acc["owed"] + F.col("chance_per_word") * sum_squares
        words_per_draw = sum_squares / F.greatest(stratum["words"], F.lit(1))
        n_draws = F.round(F.try_divide(target_words, words_per_draw)).cast("long")
        sample_size = F.least(F.greatest(n_draws, F.lit(0)), stratum["docs"])
        allocation = F.struct(
            stratum["band"].alias("band"), sample_size.alias("wanted")
        )
        return F.struct(
            (target_words - sample_size * words_per_draw).alias("owed"),
            F.array_append(acc["samples"], allocation).alias("samples"),
        )

    empty_samples = F.array().cast("array<struct<band: int, wanted: long>>")
    initial_acc = F.struct(F.lit(0.0).alias("owed"), empty_samples.alias("samples"))
    return (
        strata_df.groupBy(*source_cols)
        .agg(
            F.sort_array(F.collect_list(F.struct("band", *sum_cols)), asc=False).alias(
                "bands"
            )
        )
        .select(
            *source_cols,
            F.inline(F.aggregate("bands", initial_acc, allocate_stratum)["samples"]),
        )
    )


def _pareto_rank(inclusion_prob: Column) -> Column:
    """Return a hex sort key for random odds divided by inclusion odds, breaking ties by row ID."""
    uniform = (F.shiftrightunsigned("lot", 64 - _RANK_BITS) + 0.5) / 2.0**_RANK_BITS
    odds_ratio = (uniform / (1 - uniform)) / (inclusion_prob / (1 - inclusion_prob))
    scaled_rank = F.floor(odds_ratio / (1 + odds_ratio) * (2.0**_RANK_BITS - 1))
    return F.concat(
        F.lpad(F.hex(scaled_rank), _RANK_BITS // 4, "0"),
        F.lpad(F.hex("number"), 16, "0"),
    )


def _find_rank_cutoffs(ranked_df: DataFrame) -> Stored:
    """Find each stratum's inclusive cutoff prefix ``last_rank`` that selects exactly ``wanted`` rows.

    Uses radix selection to avoid sorting a source. Each pass buckets ranks by their next digits and
    narrows the search to the bucket containing the cutoff, until that bucket is selected in full.
    """
    candidates_df = ranked_df.where(F.col("rank").isNotNull() & (F.col("wanted") > 0))
    pending_df = candidates_df.withColumnRenamed("wanted", "missing")
    rank_window = Window.partitionBy(*_STRATUM_KEYS).orderBy("last_rank")
    for prefix_length in count(_DIGITS_PER_PASS, _DIGITS_PER_PASS):
        cutoffs = stage(
            pending_df.groupBy(
                *_STRATUM_KEYS,
                "missing",
                F.left("rank", F.lit(prefix_length)).alias("last_rank"),
            )
            .agg(F.count(F.lit(1)).alias("docs"))
            .withColumn(
                "missing",
                F.col("missing") - F.sum("docs").over(rank_window) + F.col("docs"),
            )
            .where(F.col("missing").between(1, F.col("docs"))),
            unsettled=F.count_if(F.col("missing") < F.col("docs")),
        )
        if not cutoffs.metrics["unsettled"]:
            return cutoffs
        pending_df = join_lookup(candidates_df, cutoffs, _STRATUM_KEYS).where(
            F.startswith("rank", "last_rank")
        )
