import datetime as dt
import math

import pandas as pd
import pytest
from pyspark.sql.functions import col, lit
from pyspark.sql.types import DateType, DoubleType, IntegerType, LongType

from rosterlens.functions.bands import Bands
from rosterlens.functions.dates import in_trailing_days, rounded_years_between
from rosterlens.functions.numbers import null_if_not_finite, percent, probability
from rosterlens.functions.parsing import null_if_missing, parse_as
from rosterlens.functions.text import (
    column_name,
    parent_segment,
    recode,
    strip_token,
    normalize_text,
    yes_flag,
)
from rosterlens.plans.pay.cohort import ADJUSTMENT_BANDS, MARKET_BANDS
from rosterlens.sources.tables import create_local_df


@pytest.fixture
def check(spark):
    """Return a helper that asserts an expression over column ``x`` maps each input to its expected value."""

    def assert_cases(expression, input_type, cases):
        df = create_local_df(
            spark, enumerate(cases), f"place int, x {input_type}"
        ).repartition(2)
        results = df.select("place", expression).orderBy("place").collect()
        assert dict(zip(cases, (result for _, result in results))) == cases

    return assert_cases


def test_normalize_text_lowercases_and_collapses_whitespace(check):
    check(
        normalize_text("x"),
        "string",
        {
            " Front\t\nEND ": "front end",
            "ÉTÉ": "été",
            " \t": "",
            "a\xa0b": "a\xa0b",
            None: None,
        },
    )


def test_strip_token_removes_literal_match_and_trims_whitespace(check):
    cases = {
        "Day (Canada)": "Day",
        "(Canada)": "",
        "\tA (Canada) B\xa0": "A  B",
        "Canada (canada)": "Canada (canada)",
    }
    check(strip_token("x", "(Canada)"), "string", cases)


def test_parent_segment_counts_empty_segments_and_handles_short_paths(check):
    cases = {
        "a/b/c": "b",
        "a/b/": "b",
        "a/b": "a",
        "a//c": "",
        "/": "",
        "abc": None,
        "": None,
        None: None,
    }
    check(parent_segment("x"), "string", cases)


def test_column_name_normalizes_headers(check):
    cases = {
        "Cost Center - ID": "cost_center_id",
        "On Leave?": "on_leave",
        "A__B": "a_b",
        "A ? B": "a__b",
    }
    check(column_name("x"), "string", cases)


def test_yes_flag_requires_exact_match(check):
    check(yes_flag("x"), "string", {"Yes": 1, "yes": 0, "Yes ": 0, None: 0})


def test_unknown_values_recode_to_null(check):
    check(recode("x", {1: "one", 2: "two"}), "bigint", {1: "one", 3: None, None: None})
    check(recode("x", {}), "bigint", {1: None})


def test_division_by_zero_and_non_finite_values_return_null(check):
    check(percent(lit(1.0), "x"), "double", {4.0: 25.0, 0.0: None, None: None})
    check(
        null_if_not_finite(col("x")),
        "double",
        {-1.5: -1.5, math.inf: None, -math.inf: None, math.nan: None},
    )


def test_probability_handles_extreme_log_odds(check):
    check(probability(col("x")), "double", {0.0: 0.5, 1000.0: 1.0, -1000.0: 0.0})


def test_years_round_half_to_even_and_ignore_days(check):
    cases = {
        dt.date(2020, 7, 1): 0,
        dt.date(2021, 7, 1): 2,
        dt.date(2022, 7, 31): 2,
        dt.date(2018, 7, 1): -2,
        None: None,
    }
    check(rounded_years_between(lit(dt.date(2020, 1, 31)), "x"), "date", cases)


def test_trailing_days_bounds_are_inclusive(check):
    cases = {
        dt.date(2024, 1, day): in_window
        for day, in_window in {19: False, 20: True, 27: True, 28: False}.items()
    }
    check(in_trailing_days("x", dt.date(2024, 1, 27), 7), "date", cases)


def test_null_markers_are_matched_exactly(check):
    check(
        null_if_missing(col("x")),
        "string",
        {"": None, "NA": None, "N/A": None, "NULL": None, "na": "na", " ": " "},
    )


@pytest.mark.parametrize(
    ("data_type", "fitting", "misfits"),
    [
        (
            LongType(),
            {"7": 7, "+007": 7, "7.0": 7, "7E3": 7000, "9007199254740993": 2**53 + 1},
            ["7.5", "x", " 7", "9" * 20],
        ),
        (IntegerType(), {"-1": -1}, ["3000000000", "1e999", "1e-999"]),
        (
            DoubleType(),
            {".5": 0.5, "1.": 1.0, "-2e-1": -0.2},
            ["0,5", "50%", "1f", "NaN", "1e999", "1\n", "٣"],
        ),
        (
            DateType(),
            {"2020-02-29": dt.date(2020, 2, 29)},
            ["2021-02-29", "2020", "2020-1-5", "0000-01-01", "2020-01-01T"],
        ),
    ],
)
def test_parse_as_casts_valid_values_and_returns_null_otherwise(
    check, data_type, fitting, misfits
):
    check(parse_as(col("x"), data_type), "string", fitting | dict.fromkeys(misfits))


@pytest.mark.parametrize(
    "bands", [ADJUSTMENT_BANDS, MARKET_BANDS, Bands.from_edges(0, 16, 18.2, 22.4, 40)]
)
def test_bands_match_pandas_cut_around_bin_edges(check, bands):
    values = [
        math.nextafter(edge, towards)
        for edge in bands.edges
        for towards in (-math.inf, edge, math.inf)
    ]
    codes = pd.cut(values, bands.edges, right=bands.includes == "upper").codes
    labels = {
        value: bands.labels[code] if code >= 0 else None
        for value, code in zip(values, codes)
    }
    check(bands.label(col("x")), "double", labels | {None: None, math.nan: None})


def test_generated_labels_preserve_edge_formatting():
    assert Bands.from_edges(0, 0.5, 2.5, 10, 65).labels == (
        " <0.5",
        "0.5 - 2.5",
        "2.5 - 10",
        ">10",
    )


@pytest.mark.parametrize(
    "arguments", [((0, 1), ()), ((0, 1, 1), ("a", "b")), ((0, 1), ("a",), "both")]
)
def test_bands_reject_invalid_arguments(arguments):
    with pytest.raises(ValueError):
        Bands(*arguments)
