"""Banzhaf voting power: the probability that a shareholder's vote is decisive."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stakelens.functions.ratios import DECIMALS, round_ratio
from stakelens.operators.graph import Graph
from stakelens.operators.skew import hot_key_join
from stakelens.sources.scratch import materialize, store

# Number of simulated ballots, giving a standard error of at most 0.004.
NUM_BALLOTS = 2**14
# Target chunk size when splitting a company's holders. It does not affect the result.
HOLDERS_PER_CHUNK = 1_000
# The increment and the two mixing steps of the SplitMix64 generator.
_SPLITMIX_INCREMENT = 0x9E3779B97F4A7C15
_SPLITMIX_STEPS = ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB))


def compute_banzhaf_power(
    edges: DataFrame, bench_size: int = HOLDERS_PER_CHUNK
) -> DataFrame:
    """Return ``(company, holder, power)``: the probability that the holder swings a majority vote.

    All other holders vote yes or no at random. Most companies have a majority holder, who has all
    the power. The rest use a Monte Carlo simulation in which every holder votes in the same
    ballots, seeded by a hash of the holder and company ids. Holders are split into chunks (the
    ``bench`` column) of about ``bench_size``. Yes votes are summed per chunk, then per company, and
    each chunk is evaluated against those totals, so no task needs all of a large company's holders.
    """
    graph = Graph(
        edges.where((F.col("ratio") > 0) & (F.col("srcid") != F.col("dstid")))
    )
    holdings = graph.join_on_company(
        materialize(_compute_company_totals(graph.edges, bench_size))
    )
    majority_powers = holdings.where("majority IS NOT NULL").selectExpr(
        "dstid AS company", "srcid AS holder", "double(ratio = majority) AS power"
    )
    voter = F.struct("srcid", "ratio", F.xxhash64("srcid", "dstid").alias("lot"))
    chunks = store(
        holdings.where("majority IS NULL")
        .groupBy(
            "dstid",
            "half",
            "benches",
            F.pmod(F.hash("srcid"), "benches").alias("bench"),
        )
        .agg(F.sort_array(F.collect_list(voter)).alias("seats"))
    )
    yes_votes_udf, powers_udf = _build_voting_udfs()
    # Chunks are small in bytes but CPU-intensive, so AQE would coalesce them into too few tasks.
    num_partitions = edges.sparkSession.sparkContext.defaultParallelism
    chunk_votes = F.posexplode(yes_votes_udf("seats.lot", "seats.ratio")).alias(
        "ballot", "votes"
    )
    tallies = materialize(
        chunks.rows.where("benches > 1")
        .repartition(num_partitions, "dstid", "bench")
        .select("dstid", chunk_votes)
        .groupBy("dstid", "ballot")
        .agg(F.sum("votes").alias("votes"))
        .groupBy("dstid")
        .agg(
            F.sort_array(F.collect_list(F.struct("ballot", "votes")))["votes"].alias(
                "tally"
            )
        )
    )
    simulated_powers = (
        hot_key_join(chunks, tallies, ["dstid"], spread_by="bench", how="left")
        .repartition(num_partitions, "dstid", "bench")
        .withColumn("power", powers_udf("seats.lot", "seats.ratio", "half", "tally"))
        .select("dstid", F.inline(F.arrays_zip("seats", "power")))
        .selectExpr("dstid AS company", "seats.srcid AS holder", "power")
    )
    return majority_powers.unionByName(simulated_powers)


def _compute_company_totals(edges: DataFrame, bench_size: int) -> DataFrame:
    """Return ``(dstid, half, benches, majority)``, with the majority holder's ratio or null."""
    num_holders = F.count(F.lit(1))
    total = F.sum("ratio")
    max_ratio = F.max("ratio")
    half = round_ratio(total / 2)
    has_majority = (round_ratio(max_ratio) > half) & (
        round_ratio(total - max_ratio) <= half
    )
    return edges.groupBy("dstid").agg(
        half.alias("half"),
        F.ceil(num_holders / bench_size).alias("benches"),
        F.when((num_holders == 1) | has_majority, max_ratio).alias("majority"),
    )


def _build_voting_udfs() -> tuple[Callable[..., Column], Callable[..., Column]]:
    """Build two pandas UDFs over a chunk of holders: yes votes per ballot, and power per holder.

    They are closures, so Spark serializes them by value and executors do not need this package.
    """

    def simulate_votes(seed: int) -> np.ndarray:
        state = (
            np.arange(NUM_BALLOTS // 64, dtype=np.uint64) * _SPLITMIX_INCREMENT
            + int(seed) % 2**64
        )
        for shift, factor in _SPLITMIX_STEPS:
            state = (state ^ state >> shift) * factor
        return np.unpackbits((state ^ state >> 31).view(np.uint8)).view(bool)

    def sum_yes_votes(seeds: np.ndarray, ratios: np.ndarray) -> np.ndarray:
        return sum(ratio * simulate_votes(seed) for seed, ratio in zip(seeds, ratios))

    def estimate_powers(
        seeds, ratios, half: float, tally: np.ndarray | None
    ) -> list[float]:
        """Estimate each holder's power. A motion passes when its margin is positive.

        ``tally`` is ``None`` for a company with a single chunk.
        """
        margin = (
            (sum_yes_votes(seeds, ratios) if tally is None else tally)
            - half
            - 0.5 * 10.0**-DECIMALS
        )
        passes, abs_margin = margin > 0, np.abs(margin)
        return [
            np.count_nonzero((simulate_votes(seed) == passes) & (abs_margin < ratio))
            / NUM_BALLOTS
            for seed, ratio in zip(seeds, ratios)
        ]

    @F.pandas_udf("array<double>")
    def yes_votes_udf(seeds: pd.Series, ratios: pd.Series) -> pd.Series:
        return pd.Series(list(map(sum_yes_votes, seeds, ratios)), dtype=object)

    @F.pandas_udf("array<double>")
    def powers_udf(
        seeds: pd.Series, ratios: pd.Series, halves: pd.Series, tallies: pd.Series
    ) -> pd.Series:
        return pd.Series(
            list(map(estimate_powers, seeds, ratios, halves, tallies)), dtype=object
        )

    return yes_votes_udf, powers_udf
