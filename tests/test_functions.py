"""Tests for column functions and business-day parameters."""

import math
import random
import re

import pytest
from pyspark.sql import functions as F

from stakelens import days
from stakelens.functions.dates import date_of_millis, format_day, shift_day
from stakelens.functions.maps import (
    LARGE_MAP_THRESHOLD,
    add_maps,
    collect_map,
    collect_nested_map,
)
from stakelens.functions.ratios import (
    exceeds_threshold,
    meets_threshold,
    read_ratio,
    round_ratio,
)
from tests.registers import VALID_RATIOS, INVALID_RATIOS


@pytest.fixture
def evaluate(frame):
    """Return a helper that applies a column function and maps each input value to its result."""

    def apply(column_fn, values, dtype):
        df = frame([(value,) for value in values], f"x {dtype}")
        return dict(df.select("x", column_fn(F.col("x"))).collect())

    return apply


def reference_parse_ratio(text):
    stripped = text.strip("".join(map(chr, range(33))))
    match = re.fullmatch(
        r"([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)[dDfF]?", stripped
    )
    return float(match[1]) if match and math.isfinite(float(match[1])) else None


@pytest.mark.parametrize("ansi", [True, False])
def test_ratio_parsing_matches_reference_grammar(evaluate, configure, ansi):
    configure("spark.sql.ansi.enabled", ansi)
    # Fuzz with synthetic strings of characters that a numeric parser might mishandle.
    rng = random.Random(3)
    alphabet = "0011599..eE+-dDfFxXp \t\n\x00\x7f  ５_,"
    texts = {"".join(rng.choices(alphabet, k=rng.randint(1, 6))) for _ in range(20_000)}
    texts |= {
        *VALID_RATIOS,
        *INVALID_RATIOS,
        "0." + "3" * 400,
        "9" * 400,
        "1e-999",
        "0X1P0d",
    }
    expected = {text: reference_parse_ratio(text) for text in texts} | {None: 0.0}
    assert evaluate(read_ratio, expected, "string") == expected
    assert all(expected[text] is not None for text in VALID_RATIOS)
    assert all(expected[text] is None for text in INVALID_RATIOS)


@pytest.mark.parametrize("threshold", [0, 0.0001, 0.05, 0.25, 0.5, 0.999, 1.001])
def test_threshold_predicates_match_rounded_comparisons(frame, threshold):
    boundary_values = [threshold + step * 1e-13 for step in range(-20, 21)]
    values = boundary_values + [
        math.nextafter(value, target) for value in boundary_values for target in (-9, 9)
    ]
    x = F.col("x")
    is_mismatch = (meets_threshold(x, threshold) != (round_ratio(x) >= threshold)) | (
        exceeds_threshold(x, threshold) != (round_ratio(x) > threshold)
    )
    assert (
        frame([(value,) for value in values], "x double").where(is_mismatch).collect()
        == []
    )


def test_shift_day_handles_rollover_and_invalid_input(evaluate):
    expected = {
        "20240228": "20240229",
        "20231231": "20240101",
        "20111229": "20111230",
        "20190229": "20190302",
        "20181301": "20190102",
        "20150000": "20141201",
        **dict.fromkeys(
            ["99991231", "15991231", "2016-07-04", " 20200101", "20200101\n", ""]
        ),
        None: None,
    }
    assert evaluate(lambda day: shift_day(day, 1), expected, "string") == expected


def test_converts_epoch_millis_to_utc_date(evaluate):
    expected = {1609459200000: "20210101", 1609459199999: "20201231", -1: "19691231"}
    expected |= {-days.DAY_MS: "19691231", 2**63 - 1: None, -(2**63): None, None: None}
    assert (
        evaluate(lambda ms: format_day(date_of_millis(ms)), expected, "bigint")
        == expected
    )


def test_converts_epoch_millis_to_date_in_named_time_zone(evaluate):
    midnight = days.start_ms("20210101") - 8 * 3_600_000
    expected = {midnight: "20210101", midnight - 1: "20201231", 2**63 - 1: None}
    actual = evaluate(
        lambda ms: format_day(date_of_millis(ms, "Asia/Shanghai")), expected, "bigint"
    )
    assert actual == expected


def test_add_maps_sums_values_by_key(frame):
    pairs = [
        ({1: 0.5, 2: 0.25}, {2: 0.25, 3: 1.0}),
        ({1: 0.5}, None),
        (None, {}),
        (None, None),
    ]
    df = frame(pairs, "a map<bigint,double>, b map<bigint,double>")
    actual = [row[0] for row in df.select(add_maps(F.col("a"), F.col("b"))).collect()]
    assert actual == [{1: 0.5, 2: 0.5, 3: 1.0}, {1: 0.5}, {}, None]


def test_day_parameters():
    assert (days.previous_day("20240301"), days.next_day("20231231")) == (
        "20240229",
        "20240101",
    )
    assert days.add_days("20240301", -40) == "20240121"
    assert days.day_range("20240228", "20240301") == [
        "20240228",
        "20240229",
        "20240301",
    ]
    assert days.end_ms("20201231") == days.start_ms("20210101") == 1609459200000
    with pytest.raises(ValueError, match="lies before"):
        days.day_range("20240302", "20240301")


@pytest.mark.parametrize(
    "text", ["20230229", "2024-03-01", "2024031", "２０２４０３０１", 20240301, None]
)
def test_rejects_invalid_day_parameters(text):
    with pytest.raises(ValueError):
        days.check_day(text)


@pytest.mark.parametrize("size", [3, LARGE_MAP_THRESHOLD + 1])
def test_small_and_large_maps_are_collected_in_key_order(frame, size):
    df = frame([(key, 0.5) for key in [None, *range(size, 0, -1)]], "k long, v double")
    maps_df = df.withColumn("inner", F.create_map(F.lit(0), "v")).agg(
        collect_map("k", "v").alias("flat"),
        collect_nested_map("k", "inner").alias("nested"),
    )
    doubled = add_maps(F.col("flat"), F.col("flat"))
    entries = maps_df.select(*map(F.map_entries, ["flat", "nested", doubled])).first()
    for actual, value in zip(entries, [0.5, {0: 0.5}, 1.0], strict=True):
        assert actual == [(key, value) for key in range(1, size + 1)]
