"""Unsupervised anomaly ranking of companies by ownership structure and recent changes.

The model is one histogram per feature (HBOS; Goldstein and Dengel, 2012), fitted per peer group of
companies with similar holder counts: a largest stake of 3% is normal among hundreds of holders but
unusual among two. A company's score sums its bins' rarities, and the rarest are given as reasons.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stakelens.days import DAY_MS
from stakelens.functions.ratios import clamp
from stakelens.models.features import (
    register_features,
    round_for_determinism,
    structure_features,
)
from stakelens.operators.edges import select_day_edges, get_persons, pivot_by_day
from stakelens.operators.graph import Graph, Subgraph
from stakelens.operators.history import diff_edges
from stakelens.operators.signals import detect_bursts
from stakelens.sources.scratch import materialize

# Report a feature as a reason if its bin is at least 2^4 times rarer than the most frequent bin.
_REASON_BITS = 4
_MAX_REASONS = 3
_MAX_BINS = 64


def _log2_bin(name: str) -> Column:
    return F.floor(F.log2(F.col(name) + 1))


def _ratio_bin(name: str) -> Column:
    return F.round(clamp(F.col(name), 0, 3) * 5)


def _feature_bins() -> dict[str, Column]:
    """Return each feature's bin index, always non-negative and below :data:`_MAX_BINS`."""
    count_features = (
        "holders",
        "undisclosed_holders",
        "front_portfolio",
        "holdings",
        "edges_changed",
        "logged_changes",
        "late_changes",
        "largest_burst",
    )
    ratio_features = (
        "held_total",
        "largest_holder",
        "traced_to_persons",
        "ratio_moved",
    )
    return {
        **{name: _log2_bin(name) for name in count_features},
        **{name: _ratio_bin(name) for name in ratio_features},
        "log_capital": F.floor(clamp(F.col("log_capital") + 1, 0, 21)),
        "age": F.floor(F.log2(F.col("age") + 2)),
    }


def build_company_profiles(
    decoded: DataFrame, companies: DataFrame, changes: DataFrame, days: Sequence[str]
) -> DataFrame:
    """Build one row per company with its structure on the last day and its change activity.

    Change features cover the diffs between the snapshots of ``days`` and the entire change log.
    """
    last_day = days[-1]
    history_graph = Graph(pivot_by_day(decoded, days))
    latest_graph = Subgraph(
        history_graph, select_day_edges(history_graph.edges, last_day)
    )
    structure = structure_features(
        latest_graph, get_persons(decoded.where(F.col("dt") == last_day))
    )

    company_id = F.col("dstid").alias("company_id")
    old, new = (
        clamp(F.coalesce(name, F.lit(0.0))) for name in ("old_ratio", "new_ratio")
    )
    diff_stats = (
        diff_edges(history_graph.edges, days)
        .groupBy(company_id)
        .agg(
            F.count(F.lit(1)).alias("edges_changed"),
            round_for_determinism(F.sum(F.abs(new - old))).alias("ratio_moved"),
        )
    )
    change_log = materialize(changes.distinct())
    delay_ms = F.col("logged_ms").cast("double") - F.col("event_ms")
    log_stats = change_log.groupBy(company_id).agg(
        F.count(F.lit(1)).alias("logged_changes"),
        F.count_if(delay_ms > DAY_MS).alias("late_changes"),
    )
    burst_stats = (
        detect_bursts(change_log)
        .groupBy(F.col("company").alias("company_id"))
        .agg(F.max("n_changes").alias("largest_burst"))
    )
    profiles = structure.join(
        register_features(companies, last_day), "company_id", "full"
    )
    for stats in (diff_stats, log_stats, burst_stats):
        profiles = profiles.join(stats, "company_id", "left")
    return profiles.fillna(-1.0, ["log_capital", "age"]).fillna(0)


def rank_anomalies(profiles: DataFrame) -> DataFrame:
    """Return ``(company, rank, score, reasons)`` for every profile; rank 1 is the most anomalous.

    The score is in bits, and is 0 for a company in the most frequent bin of every feature.
    """
    key_cols = _histogram_keys()
    binned = materialize(profiles.withColumns(key_cols).select("company_id", *key_cols))
    rarities = _compute_rarity_scores(binned, list(key_cols))
    rarity_cols = {
        name: _lookup_rarity(F.col(name), rarities[name]) for name in key_cols
    }
    contributions = F.array(
        *(F.expr(f"struct({name} AS bits, '{name}' AS name)") for name in key_cols)
    )
    reasons = F.filter(
        contributions, lambda contribution: contribution["bits"] >= _REASON_BITS
    )
    scores = binned.withColumns(rarity_cols).select(
        F.col("company_id").alias("company"),
        F.round(sum(map(F.col, key_cols)), 2).alias("score"),
        F.slice(F.sort_array(reasons, asc=False), 1, _MAX_REASONS)["name"].alias(
            "reasons"
        ),
    )
    return _with_rank(materialize(scores)).select("company", "rank", "score", "reasons")


def _histogram_keys() -> dict[str, Column]:
    """Encode each feature's peer group and bin as one integer. ``holders`` has a single group."""
    peer_group = F.least(_log2_bin("holders"), F.lit(4))
    return {
        name: (bin_ if name == "holders" else peer_group * _MAX_BINS + bin_).cast("int")
        for name, bin_ in _feature_bins().items()
    }


def _compute_rarity_scores(
    binned: DataFrame, features: Sequence[str]
) -> dict[str, dict[int, float]]:
    """Compute each bin's rarity, ``log2(max count / count)``, within its feature and peer group.

    Only the histograms are collected: at most 64 bins for each of 5 peer groups and 14 features.
    """
    peer_window = Window.partitionBy("feature", F.floor(F.col("cell") / _MAX_BINS))
    histograms = (
        binned.select(F.posexplode(F.array(*features)).alias("feature", "cell"))
        .groupBy("feature", "cell")
        .count()
        .select(
            "feature", "cell", F.log2(F.max("count").over(peer_window) / F.col("count"))
        )
    )
    rarities = {name: {} for name in features}
    for feature_index, bin_key, rarity in histograms.collect():
        rarities[features[feature_index]][bin_key] = rarity
    return rarities


def _lookup_rarity(bin_key: Column, rarities: Mapping[int, float]) -> Column:
    entries = ", ".join(f"{key}, {value!r}D" for key, value in sorted(rarities.items()))
    return F.expr(f"map({entries})").cast("map<int, double>")[bin_key]


def _with_rank(scores: DataFrame) -> DataFrame:
    """Add ``rank`` (1 plus the number of higher scores) without a single-partition sort.

    Scores have two decimals and stay below 14 * 63 bits, so there are fewer than 900 one-bit
    bands to collect and fewer than 90,000 distinct scores to broadcast.
    """
    score_counts = (
        scores.groupBy("score").count().withColumn("band", F.floor("score").cast("int"))
    )
    band_counts = dict(score_counts.groupBy("band").agg(F.sum("count")).collect())
    sizes = [
        band_counts.get(band, 0) for band in range(max(band_counts, default=0) + 1)
    ]
    band_offset = F.lit([sum(sizes) - cumulative for cumulative in accumulate(sizes)])[
        F.col("band")
    ]
    running_count = F.sum("count").over(
        Window.partitionBy("band").orderBy(F.desc("score"))
    )
    ranks = score_counts.select(
        "score", (1 + band_offset + running_count - F.col("count")).alias("rank")
    )
    return scores.join(F.broadcast(ranks), "score")
