"""Quality rules whose cutoffs are certified to reject few good documents.

Two base rules are fixed. The others are calibrated on labels, in the manner of "Learn then Test"
(Angelopoulos and others, 2021):

1. A design fold gives the usual value and the spread of each signal among good documents. That
   lays out a ladder of rule sets, each with all cutoffs so many spreads from the usual.
2. The remaining labels are held out. In each stratum, an exact binomial test asks of each rung
   whether its rules together reject less than the allowed share of good documents. Rungs are
   tested from lax to strict until one fails, and the level is divided among the strata
   (Bonferroni), so that all certificates hold at once.
3. Of the certified rungs, the one that misjudges the fewest held-out documents is used.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stakelens.llm.batches import add_columns_by_row
from stakelens.llm.binomial import critical_count, clopper_pearson_upper_bound
from stakelens.llm.tables import (
    join_lookup,
    pack_columns,
    stage,
    text_bytes,
    unpack_columns,
)
from stakelens.sources.scratch import Stored

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_capitals",
)
# The rungs of the ladder, in spreads from a signal's usual value: from 256 down to 1.
THRESHOLD_GRID = tuple(2 ** (step / 4) for step in range(32, -1, -1))

_SYMBOLS = list(b"#*$%&|<>")
_WHITE_SPACE = list(b" \t\n\v\f\r")
_CAPITALS = slice(ord("A"), ord("Z") + 1)
_CONTINUATION_BYTES = slice(0x80, 0xC0)
_NUM_FOLDS = 4


@dataclass(frozen=True)
class Rule:
    """A signal that is high in junk, as SQL over :data:`COUNTS`; a null signal passes.

    ``least_spread`` stands in for the spread where good documents hardly differ.
    """

    name: str
    signal: str
    least_spread: float


RULES = (
    Rule("symbols", "try_divide(n_symbols, word_chars)", 0.002),
    Rule("capitals", "try_divide(n_capitals, word_chars)", 0.01),
    Rule("duplicate_lines", "try_divide(n_dup_lines, n_lines)", 0.02),
    Rule("repeated_words", "try_divide(n_repeat_words, n_words)", 0.02),
    Rule("long_words", "try_divide(word_chars, n_words)", 0.25),
    Rule("short_words", "try_divide(n_words, word_chars)", 0.01),
)


@dataclass(frozen=True)
class Calibration:
    """Certified cutoffs: a rule's is its usual value plus the stratum's ``spreads`` of its spread.

    ``strata`` has ``(stratum, spreads, n_good, n_rejected, risk_bound)`` for the strata in which a
    rung was certified. ``risk_bound`` is the exact upper bound on its false rejection rate.
    """

    scales: dict[Rule, tuple[float, float]]
    strata: Stored


def compute_text_metrics(docs: DataFrame) -> DataFrame:
    """Add the :data:`COUNTS` of each whole text, all 0 for a null one, and ``base_failed``.

    ``word_chars`` counts code points. ``n_lines`` counts lines with a word, and ``n_dup_lines``
    those equal to an earlier one. ``n_repeat_words`` counts the words in three-word windows that
    the text has twice or more. The base rules fail a text that is short or mostly such repeats.
    """
    schema = ", ".join(f"{name} long" for name in COUNT_COLUMNS)
    repetitive = 100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words")
    return add_columns_by_row(docs, [text_bytes()], schema, _count).withColumn(
        "base_failed", (F.col("n_words") < MIN_WORDS) | repetitive
    )


def calibrate(
    measured: DataFrame,
    labels: DataFrame,
    stratum: str = "lang",
    max_false_rejection: float = 0.05,
    confidence: float = 0.95,
    rules: Sequence[Rule] = RULES,
) -> Calibration:
    """Choose cutoffs from all ``labels (doc_id, good)`` of documents that :func:`measure` has seen.

    With the given confidence, in every stratum at once, the cutoffs reject at most
    ``max_false_rejection`` of the good documents that pass the base rules, provided the labelled
    ones are a random sample of those. Null is a stratum like any other. Labels with a null are
    ignored; an id counts once in a stratum, and as good only if all its labels say so.
    """
    if not (0 < max_false_rejection < 1 and 0 < confidence < 1):
        raise ValueError("max_false_rejection and confidence must lie between 0 and 1")
    verdicts = labels.groupBy("doc_id").agg(F.bool_and("good").alias("good")).dropna()
    in_design = F.pmod(F.xxhash64("doc_id"), F.lit(_NUM_FOLDS)) == 0
    moments = {
        f"{moment.__name__}_{rule.name}": moment(
            F.when(in_design & F.col("good"), _signal(rule))
        )
        for rule in rules
        for moment in (F.avg, F.stddev_pop)
    }
    labelled = stage(
        measured.where(~F.col("base_failed"))
        .select("doc_id", _stratum_key(stratum), *COUNT_COLUMNS)
        .join(verdicts, "doc_id"),
        **moments,
    )
    # Rounding hides the order in which the sums were added up.
    usual = {name: round(value or 0.0, 6) for name, value in labelled.metrics.items()}
    scales = {
        rule: (
            usual[f"avg_{rule.name}"],
            max(usual[f"stddev_pop_{rule.name}"], rule.least_spread),
        )
        for rule in rules
    }
    tallies = stage(
        _count_by_thresholds_passed(labelled.rows.where(~in_design), scales)
    )
    level = (1 - confidence) / max(1, tallies.size)

    def certify(batches):
        for batch in batches:
            for row, tally in enumerate(batch["tally"].to_pylist()):
                if chosen := select_threshold(tally, max_false_rejection, level):
                    columns = {name: [value] for name, value in chosen.items()}
                    yield pa.record_batch(
                        {"stratum": batch["stratum"][row : row + 1], **columns}
                    )

    schema = (
        "stratum struct<name: string>, spreads double, n_good long, n_rejected long"
    )
    strata = stage(tallies.rows.mapInArrow(certify, f"{schema}, risk_bound double"))
    labelled.release()
    return Calibration(scales, strata)


def select_threshold(
    tally: Sequence[dict], max_false_rejection: float, level: float
) -> dict | None:
    """The best certified rung of a stratum, or ``None`` if its labels certify none.

    ``tally`` says how many good and bad held-out documents pass exactly so many rungs. Among
    equally good rungs the middle one is taken, which leaves a margin to both sides.
    """
    good, bad = np.zeros((2, len(THRESHOLD_GRID) + 1), np.int64)
    for cell in tally:
        good[cell["passed"]], bad[cell["passed"]] = cell["n_good"], cell["n_bad"]
    n_good = int(good.sum())
    rejected = np.cumsum(good)[:-1]
    caught = np.cumsum(bad)[:-1]
    certified = rejected <= critical_count(n_good, max_false_rejection, level)
    if not certified.any():
        return None
    gain = (caught - rejected)[certified]
    best = np.flatnonzero(gain == gain.max())
    rung = best[(len(best) - 1) // 2]
    return {
        "spreads": THRESHOLD_GRID[rung],
        "n_good": n_good,
        "n_rejected": int(rejected[rung]),
        "risk_bound": clopper_pearson_upper_bound(int(rejected[rung]), n_good, level),
    }


def apply_rules(
    measured: DataFrame, calibration: Calibration, stratum: str = "lang"
) -> DataFrame:
    """Add ``kept``, the calibrated rules broken as ``failed_rules``, and their ``risk_bound``.

    A stratum with too few good labels for any certificate has only the base rules, and a null
    bound. A signal exactly on its cutoff passes.
    """
    rows = measured.select(
        pack_columns(), _stratum_key(stratum), "base_failed", *COUNT_COLUMNS
    )
    broken = [
        F.when(excess > F.col("spreads"), rule.name)
        for rule, excess in _standardize_signals(calibration.scales).items()
    ]
    failed = F.concat_ws(",", *broken)
    results = {
        "kept": ~F.col("base_failed") & (failed == ""),
        "failed_rules": failed,
        "risk_bound": F.col("risk_bound"),
    }
    return unpack_columns(join_lookup(rows, calibration.strata, ["stratum"]), results)


def calibrate_and_apply_rules(
    measured: DataFrame, labels: DataFrame, stratum: str = "lang", **options
) -> DataFrame:
    """:func:`calibrate` and :func:`apply_rules` in one go, with one result row per input row.

    The input is stored so that it is measured only once; drop the columns that are not needed.
    Rows with null or repeated ids are judged like any other, and no rows give no rows.
    """
    rows = stage(measured).rows
    return apply_rules(rows, calibrate(rows, labels, stratum, **options), stratum)


def _count(text: bytes) -> tuple[int, ...]:
    words = text.split()
    lines = [line for line in text.split(b"\n") if line.strip()]
    histogram = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
    return (
        len(words),
        len(text)
        - histogram[_WHITE_SPACE].sum()
        - histogram[_CONTINUATION_BYTES].sum(),
        histogram[_SYMBOLS].sum(),
        len(lines) - len(set(lines)),
        _count_repeated_words(words),
        len(lines),
        histogram[_CAPITALS].sum(),
    )


def _count_repeated_words(words: list[bytes]) -> int:
    windows = list(zip(words, words[1:], words[2:]))
    seen = Counter(windows)
    if len(seen) == len(windows):
        return 0
    repeated = np.fromiter(map(seen.get, windows), np.int32, len(windows)) > 1
    return np.count_nonzero(np.convolve(repeated, np.ones(3)))


def _stratum_key(column: str) -> Column:
    """Inside a struct, null is equal to null in joins."""
    return F.struct(F.col(column).cast("string").alias("name")).alias("stratum")


def _signal(rule: Rule) -> Column:
    return F.expr(rule.signal).cast("double")


def _standardize_signals(scales: dict[Rule, tuple[float, float]]) -> dict[Rule, Column]:
    """By how many spreads each signal exceeds its usual value."""
    return {
        rule: (_signal(rule) - usual) / spread
        for rule, (usual, spread) in scales.items()
    }


def _count_by_thresholds_passed(
    holdout: DataFrame, scales: dict[Rule, tuple[float, float]]
) -> DataFrame:
    """``(stratum, tally)``: good and bad documents by the number of rungs that they pass."""
    worst = F.greatest(F.lit(0.0), *_standardize_signals(scales).values())
    passed = F.size(
        F.filter(F.lit(list(THRESHOLD_GRID)), lambda spreads: F.col("worst") <= spreads)
    )
    return (
        holdout.groupBy("doc_id", "stratum", "good")
        .agg(F.max(worst).alias("worst"))
        .groupBy("stratum", passed.alias("passed"))
        .agg(
            F.count_if("good").alias("n_good"),
            F.count_if(~F.col("good")).alias("n_bad"),
        )
        .groupBy("stratum")
        .agg(F.collect_list(F.struct("passed", "n_good", "n_bad")).alias("tally"))
    )
