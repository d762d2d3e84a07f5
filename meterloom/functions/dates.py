"""Date parsing and calendar arithmetic. All results are independent of the session time zone."""

import calendar
import re
from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from meterloom.functions import ColumnOrName, as_column

# Default date formats. Years are limited to 1678-2261, which excludes sentinel values like 9999-12-31.
_YEAR_PATTERN = r"(?:167[89]|16[89]\d|1[7-9]\d\d|2[01]\d\d|22[0-5]\d|226[01])"
_TIME_PATTERN = r"(?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d"
_DATE_PATTERN = rf"(\d\d?)/(\d\d?)/({_YEAR_PATTERN})|({_YEAR_PATTERN})(?:(\d\d)(\d\d)|-(\d\d)-(\d\d)(?: {_TIME_PATTERN})?)"

# Format name for spreadsheet serial dates: a five-digit count of days since ``SERIAL_EPOCH``.
SERIAL_FORMAT = "serial"
SERIAL_EPOCH = date(1899, 12, 30)

# Regex for each token in a custom date format. Two-digit years map to 1969-2068.
_FIELD_PATTERNS = {
    "yyyy": f"(?<year>{_YEAR_PATTERN})",
    "yy": r"(?<year>\d\d)",
    "MM": r"(?<month>\d\d)",
    "M": r"(?<month>\d\d?)",
    "dd": r"(?<day>\d\d)",
    "d": r"(?<day>\d\d?)",
    "HH": r"(?:[01]\d|2[0-3])",
    "H": r"(?:[01]?\d|2[0-3])",
    "mm": r"[0-5]\d",
    "ss": r"[0-5]\d",
}
_TWO_DIGIT_YEAR_PIVOT = "69"

_SECONDS_PER_DAY = 86_400


def parse_date(text: ColumnOrName, further_forms: Sequence[str] = ()) -> Column:
    """Parse ``2023-07-04``, ``2023-07-04 09:30:00``, ``7/4/2023`` or ``20230704``, returning null otherwise.

    The string is normalized to year-month-day and cast once. Trying each format in turn would cost an
    exception per mismatch, and a plain cast would interpret a spreadsheet serial such as ``45306`` as a year.

    Unparsed values fall back to the formats in ``further_forms``, such as ``M/d/yy``, ``dd.MM.yyyy H:mm`` or ``serial``.
    """
    text = as_column(text)
    normalized = _replace_full_match(
        text, f" *(?:{_DATE_PATTERN}) *", "$3$4-$1$5$7-$2$6$8"
    )
    parsed = F.when(_is_plain_iso(text), text).otherwise(normalized).try_cast("date")
    return F.coalesce(parsed, *(_parse_with_format(text, fmt) for fmt in further_forms))


def parse_date_key(text: ColumnOrName) -> Column:
    """Parse ``yyyyMMdd``, returning null for any other format."""
    return _replace_full_match(
        text, rf"({_YEAR_PATTERN})(\d\d)(\d\d)", "$1-$2-$3"
    ).try_cast("date")


def parse_month_end(text: ColumnOrName) -> Column:
    """Parse ``yyyyMM`` to the month-end date that labels the month in summaries, returning null otherwise."""
    return F.last_day(parse_date_key(F.concat(text, F.lit("01"))))


def date_key(day: ColumnOrName) -> Column:
    """Format a date as ``yyyyMMdd``, the format used in file names."""
    return F.replace(as_column(day).cast("string"), F.lit("-"), F.lit(""))


def quarter_label(day: ColumnOrName) -> Column:
    """Format a date's quarter as a report folder name, such as ``Q2_2024``."""
    return F.format_string("Q%d_%d", F.quarter(day), F.year(day))


def utc_day(moment: ColumnOrName) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(moment) / _SECONDS_PER_DAY).cast("int")
    )


def utc_midnight(day: date) -> Column:
    """Return the timestamp of midnight UTC on a date. Comparisons with it support Parquet predicate pushdown."""
    return F.timestamp_seconds(F.lit(calendar.timegm(day.timetuple())))


def days_spanned(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Count the days from ``start`` to ``end`` inclusive. The result is zero or negative for an empty range."""
    return F.datediff(end, start) + 1


def month_index(day: ColumnOrName) -> Column:
    """Return a sequential index that increases by one per calendar month."""
    return F.year(day) * 12 + F.month(day)


def previous_month_end(day: ColumnOrName) -> Column:
    """Return the last day of the previous month."""
    return F.date_sub(day, F.dayofmonth(day))


def days_in_month(day: ColumnOrName) -> Column:
    """Return the actual number of days in the date's month."""
    return F.dayofmonth(F.last_day(day))


def standard_month_length(month_number: ColumnOrName) -> Column:
    """Return the length of month 1 to 12 in a non-leap year, so February has 28 days."""
    return days_in_month(F.make_date(F.lit(2001), month_number, F.lit(1)))


def month_offsets(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return ``[0, 1, ...]`` with one entry per month from ``start`` to ``end`` inclusive. Requires ``start <= end``."""
    return F.sequence(F.lit(0), month_index(end) - month_index(start))


def month_ends(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the last day of each month from that of ``start`` to that of ``end`` inclusive. May be empty."""
    end_dates = F.transform(
        month_offsets(start, end),
        lambda offset: F.last_day(F.add_months(start, offset)),
    )
    return F.when(month_index(start) <= month_index(end), end_dates).otherwise(
        F.array().cast("array<date>")
    )


def day_bitmask(start: ColumnOrName, n_days: ColumnOrName) -> Column:
    """Encode a range of days within one month as a bitmask, where bit 0 is the 1st.

    Aggregating these masks with ``bit_or`` computes the union of any number of periods in constant space.
    """
    mask = F.call_function("shiftleft", F.lit(1).cast("long"), as_column(n_days)) - 1
    return F.call_function("shiftleft", mask, F.dayofmonth(start) - 1)


def _parse_with_format(text: Column, fmt: str) -> Column:
    if fmt == SERIAL_FORMAT:
        return F.date_add(
            F.lit(SERIAL_EPOCH),
            _replace_full_match(text, r" *(\d{5}) *", "$1").try_cast("int"),
        )
    tokens = [match[0] for match in re.finditer(r"([A-Za-z])\1*|[^A-Za-z]+", fmt)]
    fields = [token for token in tokens if token.isascii() and token.isalpha()]
    if set(fields) - set(_FIELD_PATTERNS) or sorted(
        field[0] for field in fields if field[0] in "yMd"
    ) != ["M", "d", "y"]:
        raise ValueError(
            f"A date form needs a year, a month and a day, out of {', '.join(_FIELD_PATTERNS)}; got {fmt!r}"
        )
    pattern = "".join(
        _FIELD_PATTERNS.get(token) or re.escape(token) for token in tokens
    )
    normalized = _replace_full_match(text, f" *{pattern} *", "${year}-${month}-${day}")
    if "yy" in fields:
        normalized = F.concat(
            F.when(normalized >= _TWO_DIGIT_YEAR_PIVOT, "19").otherwise("20"),
            normalized,
        )
    return normalized.try_cast("date")


def _replace_full_match(text: ColumnOrName, pattern: str, replacement: str) -> Column:
    """Replace a string that fully matches. Otherwise only the replacement's dashes remain, which cast to null."""
    return F.regexp_replace(text, rf"(?s)\A(?:{pattern}\z|.*)", replacement)


def _is_plain_iso(text: Column) -> Column:
    """Check whether the string can be cast directly. This fast path lets most rows skip the far more expensive regex."""
    num_bytes = F.octet_length(text)
    return (
        ((num_bytes == 10) | ((num_bytes == 19) & text.endswith(" 00:00:00")))
        & (text.substr(5, 1) == "-")
        & (text.substr(8, 1) == "-")
        & text.substr(10, 1).between("0", "9")
        & text.between("1678", "2262")
    )
