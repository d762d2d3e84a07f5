import math
import re
from contextlib import suppress
from datetime import UTC, date, datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from meterloom import RunSettings
from meterloom.functions.amounts import first_finite, parse_decimal, safe_divide
from meterloom.functions.dates import (
    month_ends,
    parse_date,
    parse_date_key,
    parse_month_end,
    standard_month_length,
    utc_day,
)
from meterloom.functions.paths import file_name, parent_folder
from meterloom.functions.text import (
    WHITE_SPACE,
    account_key,
    strip_space,
    tidy_rfp_name,
)
from tests.support import frame


def evaluate(spark, column, ddl, rows):
    return [value for (value,) in frame(spark, ddl, rows).select(column).collect()]


def check(spark, function, cases, data_type="string"):
    results = evaluate(
        spark, function("x"), f"x {data_type}", [(value,) for value in cases]
    )
    assert dict(zip(cases, results)) == cases


def test_account_key_zero_pads_after_sign_and_never_truncates(spark):
    cases = {
        "123": "E0000000123",
        "-12": "E-000000012",
        "": "E0000000000",
        "123456789012": "E123456789012",
        None: None,
    }
    check(spark, lambda account: account_key(account, F.lit(10)), cases)


@settings(max_examples=8, deadline=None, database=None)
@given(
    st.lists(
        st.tuples(st.text("+-0 1aé\N{GRINNING FACE}", max_size=8), st.integers(0, 9)),
        min_size=40,
    )
)
def test_account_key_matches_zfill(spark, rows):
    keys = evaluate(
        spark, account_key("account", "width"), "account string, width int", rows
    )
    assert keys == ["E" + account.zfill(width) for account, width in rows]


def test_parse_date_accepts_exactly_four_formats(spark):
    valid = [
        "2023-07-04",
        " 2023-07-04 23:59:59 ",
        "7/4/2023",
        "07/04/2023",
        "20230704",
    ]
    invalid = [
        "",
        "TBD",
        "2023-02-30",
        "13/14/2023",
        "45306",
        "9999-12-31",
        "1677-12-31",
        "2262-01-01",
        "2023-7-4",
    ]
    invalid += [
        "2023-07-04 24:00:00",
        "2023-07-04T00:00:00",
        "2023-07-04\n",
        "\t20230704",
        "7/4/23",
        "２０２３0704",
        None,
    ]
    boundary_cases = {"16780101": date(1678, 1, 1), "12/31/2261": date(2261, 12, 31)}
    check(
        spark,
        parse_date,
        dict.fromkeys(valid, date(2023, 7, 4))
        | dict.fromkeys(invalid)
        | boundary_cases,
    )


def reference_parse_date(text: str) -> date | None:
    text = text.strip(" ")
    formats = {
        r"\d{4}-\d\d-\d\d": "%Y-%m-%d",
        r"\d{4}-\d\d-\d\d \d\d:\d\d:[0-5]\d": "%Y-%m-%d %H:%M:%S",
        r"\d\d?/\d\d?/\d{4}": "%m/%d/%Y",
        r"\d{8}": "%Y%m%d",
    }
    for pattern, fmt in formats.items():
        with suppress(ValueError):
            if (
                re.fullmatch(pattern, text, re.ASCII)
                and 1678 <= (parsed := datetime.strptime(text, fmt)).year <= 2261
            ):
                return parsed.date()
    return None


def test_parse_date_matches_strptime_on_single_character_edits(spark):
    seeds = [
        "2024-02-29",
        "1678-01-01 00:00:00",
        "2261-12-31",
        "2023-7-14",
        "2023-07-4",
        "1/31/2024",
        "20231130",
    ]
    texts = {
        seed[:position] + char + seed[position + n_deleted :]
        for seed in seeds
        for position in range(len(seed) + 1)
        for char in ["", *"0123679-/+: T\n\té٣"]
        for n_deleted in (0, 1)
    }
    check(spark, parse_date, {text: reference_parse_date(text) for text in texts})


def test_parse_month_end(spark):
    check(
        spark,
        parse_month_end,
        {"202402": date(2024, 2, 29), "202413": None, "20240229": None, None: None},
    )


def test_parse_date_key_rejects_other_formats(spark):
    check(
        spark,
        parse_date_key,
        {"20240229": date(2024, 2, 29), "20230229": None, "3/1/2024": None},
    )


def test_tidy_rfp_name_preserves_backslashes_and_repeated_spaces(spark):
    check(
        spark,
        tidy_rfp_name,
        {"a#b\\c": "a b\\c", "Acme, HQ": "Acme  HQ", "#": "", "\t@x?:;/": "x"},
    )


def test_strip_space_handles_all_unicode_whitespace(spark):
    unicode_whitespace = {
        chr(code) for code in range(0x3001) if chr(code).isspace()
    } - set("\x1c\x1d\x1e\x1f")
    assert set(WHITE_SPACE) == unicode_whitespace
    check(
        spark,
        strip_space,
        {f"{WHITE_SPACE}a \tb{WHITE_SPACE}": "a \tb", WHITE_SPACE: ""},
    )


def test_first_finite_skips_nan_and_infinity(spark):
    rows = [
        (1.0, 2.0),
        (math.nan, 2.0),
        (-math.inf, 0.0),
        (None, math.inf),
        (-0.0, 5.0),
    ]
    amounts = evaluate(spark, first_finite("a", "b"), "a double, b double", rows)
    assert list(map(repr, amounts)) == ["1.0", "2.0", "0.0", "None", "0.0"]


def test_parse_decimal(spark):
    invalid = dict.fromkeys(
        ["", "n/a", "NaN", "Infinity", "1e999", "1d", "0x1p3", "1,5"]
    )
    check(spark, parse_decimal, {"12": 12.0, "-.5": -0.5, "1.5E+2": 150.0} | invalid)


def test_safe_divide_returns_null_unless_denominator_is_positive(spark):
    rows = [(1.0, 4.0), (1.0, 0.0), (1.0, -2.0), (1.0, None)]
    assert evaluate(spark, safe_divide("a", "b"), "a double, b double", rows) == [
        0.25,
        None,
        None,
        None,
    ]


def test_month_ends(spark):
    rows = [
        (date(2023, 12, 31), date(2024, 2, 1)),
        (date(2024, 3, 1), date(2024, 2, 29)),
    ]
    expected = [[date(2023, 12, 31), date(2024, 1, 31), date(2024, 2, 29)], []]
    assert evaluate(spark, month_ends("a", "b"), "a date, b date", rows) == expected


def test_standard_february_has_28_days(spark):
    check(spark, standard_month_length, {1: 31, 2: 28, 4: 30, 12: 31}, "int")


def test_utc_day_ignores_session_time_zone(spark):
    timestamps = [
        datetime(2024, 3, 31, 23, 59, 59, 999_999, UTC),
        datetime(1969, 12, 31, 23, tzinfo=UTC),
    ]
    check(
        spark,
        utc_day,
        {timestamp: timestamp.date() for timestamp in timestamps},
        "timestamp",
    )


def test_parent_folder_and_file_name(spark):
    check(spark, parent_folder, {"a/b c/d.xlsx": "a/b c", "d.xlsx": "", "a/": "a"})
    check(spark, file_name, {"a/b c/d.xlsx": "d.xlsx", "d.xlsx": "d.xlsx", "a/": ""})


def test_run_settings_derives_quarter_and_rejects_negative_lookback():
    quarters = [RunSettings(0, date(2024, month, 1)).quarter for month in (1, 3, 4, 12)]
    assert quarters == ["Q1_2024", "Q1_2024", "Q2_2024", "Q4_2024"]
    with pytest.raises(ValueError):
        RunSettings(-1, date(2024, 1, 1))


def test_parse_date_with_extra_formats(spark):
    expected = {
        " 1/15/24 ": date(2024, 1, 15),
        "12/31/69": date(1969, 12, 31),
        "1/1/68": date(2068, 1, 1),
        "15.01.2024 9:05": date(2024, 1, 15),
        "45306": date(2024, 1, 15),
        "1/2/2024": date(2024, 1, 2),
        **dict.fromkeys(
            ["2/30/24", "15x01x2024 9:05", "15.01.2024 9:60", "4530", "", None]
        ),
    }
    df = frame(spark, "text string", [(text,) for text in expected])
    parsed = parse_date("text", ["M/d/yy", "dd.MM.yyyy H:mm", "serial", "d/M/yyyy"])
    assert dict(df.select("text", parsed).collect()) == expected
    with pytest.raises(ValueError, match="needs a year"):
        parse_date("text", ["MMM d"])
