"""Parse and deduplicate raw edge rows, and report data quality issues.

Raw rows are ``(holder_kind, dt, srcid, dstid, stock_ratio)``; decoded rows have a numeric
``ratio`` in place of the ``stock_ratio`` string.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stakelens.functions.ratios import is_valid_ratio, parse_valid_ratio, read_ratio
from stakelens.operators.skew import repartition_by_size

# Duplicate rows of a pair are restatements of one holding (max) or separate lots of shares (sum).
DEDUP_POLICIES = {"max": F.max, "sum": F.sum}


def _has_ids() -> Column:
    return F.col("srcid").isNotNull() & F.col("dstid").isNotNull()


def _is_person_row() -> Column:
    return F.col("holder_kind") == "person"


def decode(raw: DataFrame, strict: bool = False) -> DataFrame:
    """Parse ``stock_ratio`` into a numeric ``ratio``, keeping only valid rows.

    Rows missing either id are dropped. An undisclosed ratio becomes 0 and its edge is kept. A row
    with an unparseable ratio is dropped or, if ``strict``, fails the job.
    """
    raw_ratio = F.col("stock_ratio")
    if strict:
        error_message = F.format_string(
            "unreadable stock_ratio '%s' on edge %s -> %s",
            "stock_ratio",
            "srcid",
            "dstid",
        )
        is_valid = _has_ids()
        ratio = F.coalesce(read_ratio(raw_ratio), F.raise_error(error_message))
    else:
        is_valid = _has_ids() & is_valid_ratio(raw_ratio)
        ratio = parse_valid_ratio(raw_ratio)
    return raw.where(is_valid).withColumn("ratio", ratio).drop("stock_ratio")


def get_rejected_rows(raw: DataFrame) -> DataFrame:
    """Return the raw rows that :func:`decode` drops, with a ``reason`` column added."""
    is_unparseable = ~is_valid_ratio(F.col("stock_ratio"))
    reason = F.when(_has_ids(), "unreadable_ratio").otherwise("null_id")
    return raw.where(~_has_ids() | is_unparseable).withColumn("reason", reason)


def deduplicate_edges(
    decoded: DataFrame, repeats: str = "max", per: Sequence[str] = ()
) -> DataFrame:
    """Return one ``(*per, srcid, dstid, ratio)`` per pair, using one of :data:`DEDUP_POLICIES`."""
    if repeats not in DEDUP_POLICIES:
        raise ValueError(
            f"repeats must be one of {sorted(DEDUP_POLICIES)}, got {repeats!r}"
        )
    ratio = DEDUP_POLICIES[repeats]("ratio").alias("ratio")
    return decoded.groupBy(*per, "srcid", "dstid").agg(ratio)


def deduplicate_with_flags(raw: DataFrame) -> DataFrame:
    """Deduplicate one day's raw rows into ``(srcid, dstid, ratio, is_disclosed, of_person)``.

    ``is_disclosed`` is true if any of the edge's valid rows has a ratio, and ``of_person`` if any
    comes from the person source.
    """
    return (
        decode(raw.withColumn("is_disclosed", F.col("stock_ratio").isNotNull()))
        .groupBy("srcid", "dstid")
        .agg(
            F.max("ratio").alias("ratio"),
            F.bool_or("is_disclosed").alias("is_disclosed"),
            F.bool_or(_is_person_row()).alias("of_person"),
        )
    )


def ratio_on(day: str) -> str:
    """Return the name of a day's ratio column in :func:`pivot_by_day`."""
    return f"ratio_{day}"


def pivot_by_day(decoded: DataFrame, days: Sequence[str]) -> DataFrame:
    """Pivot to one row per pair with a ratio column per day, null on days without the edge.

    Snapshots change little from day to day, so each additional day adds few rows.
    """
    ratios = [
        F.max(F.when(F.col("dt") == d, F.col("ratio"))).alias(ratio_on(d)) for d in days
    ]
    return (
        decoded.where(F.col("dt").isin(list(days)))
        .groupBy("srcid", "dstid")
        .agg(*ratios)
    )


def select_day_edges(edges: DataFrame, day: str) -> DataFrame:
    """Select one day's ``(srcid, dstid, ratio)`` from the output of :func:`pivot_by_day`."""
    return edges.select("srcid", "dstid", F.col(ratio_on(day)).alias("ratio")).dropna()


def compare_policies(decoded: DataFrame) -> DataFrame:
    """Return the row count, both policies' ratios and a source overlap flag per day and pair."""
    return decoded.groupBy("dt", "srcid", "dstid").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.max("ratio").alias("ratio_max"),
        F.sum("ratio").alias("ratio_sum"),
        (F.bool_or(_is_person_row()) & F.bool_or(~_is_person_row())).alias("in_both"),
    )


def get_persons(decoded: DataFrame) -> DataFrame:
    """Return ``(id)`` for natural persons, identified as the holders in the person source."""
    return decoded.where(_is_person_row()).selectExpr("srcid AS id").distinct()


def get_daily_person_flags(decoded: DataFrame, days: Sequence[str]) -> DataFrame:
    """Return ``(id, is_person)`` with one flag per day, since an id's holder kind may change."""
    flags = F.array(*(F.bool_or(F.col("dt") == day) for day in days)).alias("is_person")
    return (
        decoded.where(_is_person_row()).groupBy(F.col("srcid").alias("id")).agg(flags)
    )


def get_vertices(edges: DataFrame) -> DataFrame:
    """Return ``(id)`` for every distinct edge endpoint."""
    return edges.select(F.explode(F.array("srcid", "dstid")).alias("id")).distinct()


def explode_endpoints(edges: DataFrame, *columns: str) -> DataFrame:
    """Explode each edge into one row per endpoint: ``(id, other, is_holder, *columns)``."""
    endpoints = [
        F.struct(
            F.col(id_col).alias("id"),
            F.col(other_col).alias("other"),
            F.lit(is_holder).alias("is_holder"),
        )
        for id_col, other_col, is_holder in (
            ("srcid", "dstid", True),
            ("dstid", "srcid", False),
        )
    ]
    return edges.select(F.inline(F.array(*endpoints)), *columns)


def compute_degrees(decoded: DataFrame) -> DataFrame:
    """Return ``(id, is_person, holds, held_by)``: out-degree and in-degree over distinct edges."""
    pairs = decoded.groupBy("srcid", "dstid").agg(
        F.bool_or(_is_person_row()).alias("of_person")
    )
    is_holder = F.col("is_holder")
    return (
        explode_endpoints(pairs, "of_person")
        .groupBy("id")
        .agg(
            F.bool_or(is_holder & F.col("of_person")).alias("is_person"),
            F.count_if(is_holder).alias("holds"),
            F.count_if(~is_holder).alias("held_by"),
        )
    )


def count_defects(raw: DataFrame) -> DataFrame:
    """Count each kind of defect per day and source. One row may have several defects."""
    ratio = F.col("ratio")
    checks = {
        "n_rows": F.lit(True),
        "null_ids": ~_has_ids(),
        "null_ratios": F.col("stock_ratio").isNull(),
        "unreadable_ratios": ratio.isNull(),
        "out_of_range": (ratio < 0) | (ratio > 1),
        "self_loops": F.col("srcid") == F.col("dstid"),
    }
    group_keys = ["dt", "holder_kind"]
    edge_keys = ["dt", "holder_kind", "srcid", "dstid"]
    defect_counts = (
        raw.withColumn("ratio", read_ratio(F.col("stock_ratio")))
        .groupBy(*group_keys)
        .agg(*(F.count_if(condition).alias(name) for name, condition in checks.items()))
    )
    # Only the duplicate count needs a pair's rows co-located, and it shuffles only the key columns.
    duplicate_counts = (
        repartition_by_size(raw.where(_has_ids()), edge_keys, raw.count())
        .groupBy(*edge_keys)
        .agg((F.count(F.lit(1)) - 1).alias("surplus_rows"))
        .where(F.col("surplus_rows") > 0)
    )
    totals = [
        F.coalesce(F.sum(name), F.lit(0)).alias(name)
        for name in (*checks, "surplus_rows")
    ]
    return (
        defect_counts.unionByName(duplicate_counts, allowMissingColumns=True)
        .groupBy(*group_keys)
        .agg(*totals)
    )
