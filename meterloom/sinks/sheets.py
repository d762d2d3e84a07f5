"""Cell layout and row order for a report's five sheets."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from meterloom.functions.dates import SERIAL_EPOCH
from meterloom.keys import RFP_KEY
from meterloom.operators.summaries import (
    MONTH_COLUMNS,
    collect_active_months,
    build_history_maps,
)
from meterloom.operators.usage import EXTRA_CELLS_COLUMN
from meterloom.toolkit.joins import join_small, join_skewed, materialize_small_table
from meterloom.toolkit.staging import run_concurrently, stage

# Sheet name -> {fixed header: source column}, in workbook order.
SHEETS = {
    "Acct_Data": {
        "AccountNumber": "account",
        "RFP_Name": "rfp_name",
        "Acct Status": "status",
        "Description": "description",
        "Reason": "reason",
    },
    "867 Data": {
        "AccountNumber": "account",
        "FromDate": "from_date",
        "ToDate": "to_date",
        "ProjectedUsage": "usage",
        "LDC": "ldc",
        "MeterNumber": "meter_no",
        "RateClass": "rate_class",
        "Remark": "remark",
        "RFP_Name": "rfp_name",
        "Broker": "broker",
    },
    "cal_summary": {"RFP_Name": "rfp_name", "AccountNumber": "account"},
    "tab_summary": {"RFP_Name": "rfp_name", "AccountNumber": "account"},
    "ts_data": {
        "RFP_Name": "rfp_name",
        "AccountNumber": "account",
        "attr": "attr",
        "attr_days_sum": "attr_days_sum",
        "month_days": "month_days",
        "prorated_use": "prorated_use",
    },
}

# Sort keys shared by all sheets. Each sheet populates the ones it needs and leaves the rest null.
SORT_COLUMNS = {
    "src_rank": "int",
    "file_date": "date",
    "label": "string",
    "major": "long",
    "minor": "long",
}

# The three usage sheet columns that utility-specific extra columns can replace.
_USAGE_DETAILS_SLICE = slice(5, 8)
# Cell bitmasks: the month columns of a pivoted sheet, and the month column of the time series.
_FROM_THIRD_CELL, _THIRD_CELL = ~0b11, 0b100


@dataclass(frozen=True)
class SheetOptions:
    """Overrides for the default sheet layout.

    ``usage_headers`` lists each utility's ``further_headers``. If set, the usage sheet shows those columns
    from the reads' ``extra`` map instead of meter, rate class and remark. ``real_dates`` writes month-ends
    as native spreadsheet dates instead of text, so they work in filters and formulas.
    """

    usage_headers: DataFrame | None = None
    real_dates: bool = False

    def with_further_cells(self, reads: DataFrame) -> DataFrame:
        """Add the usage sheet's extra cells to the raw reads, if ``usage_headers`` is set."""
        if self.usage_headers is None:
            return reads
        extra_cells = F.transform(
            "further_headers", lambda header: F.try_element_at("extra", header)
        )
        return self.with_headers(reads).select(
            *reads.columns, extra_cells.alias(EXTRA_CELLS_COLUMN)
        )

    def with_headers(self, df: DataFrame) -> DataFrame:
        """Add the ``further_headers`` of each row's utility."""
        return join_small(
            df, self.usage_headers, ["utility"], "further_headers", how="left"
        )


class ReportSheets:
    """Builds report sheet rows: utility, RFP, ``sheet_no`` and ``cells``, an array of strings.

    ``number_cells`` and ``date_cells`` are bitmasks. Bit i is set in the first if cell i is numeric, and
    also in the second if that number represents a date.

    ``get_table`` returns a report table by name. The typical-year sheet has a column for each of the
    utility's ``month_numbers``, and the monthly history sheet has one for each month of the RFP.
    """

    def __init__(
        self,
        get_table: Callable[[str], DataFrame],
        month_numbers: DataFrame,
        options: SheetOptions = SheetOptions(),
    ):
        self.options = options
        self._table = get_table
        self._utility_months, self._rfp_months = run_concurrently(
            month_numbers.sparkSession,
            [
                lambda: materialize_small_table(month_numbers),
                lambda: stage(
                    collect_active_months(get_table("monthly_usage")), "rfp-months"
                ),
            ],
        )

    def headers(self, reports: DataFrame) -> DataFrame:
        """Return five header rows, one per sheet, for each row of ``reports``."""
        enriched_reports = join_skewed(
            self._with_month_numbers(reports), self._rfp_months, RFP_KEY, "left"
        )
        fixed_headers = {
            name: [F.lit(header) for header in layout]
            for name, layout in SHEETS.items()
        }
        cells = {
            name: F.array(*fixed_cells) for name, fixed_cells in fixed_headers.items()
        }
        cells["cal_summary"] = _concat_cells(
            fixed_headers["cal_summary"], F.col("month_numbers")
        )
        cells["tab_summary"] = _concat_cells(
            fixed_headers["tab_summary"], F.transform("months", self._month_end)
        )
        if self.options.usage_headers is not None:
            enriched_reports = self.options.with_headers(enriched_reports)
            cells["867 Data"] = _splice_detail_cells(
                fixed_headers["867 Data"], F.col("further_headers")
            )
        header_rows = enriched_reports.select(
            *reports.columns,
            F.posexplode(F.array(*cells.values())).alias("index", "cells"),
        )
        has_dates = (
            F.col("index") == list(SHEETS).index("tab_summary")
        ) & self.options.real_dates
        date_mask = F.when(has_dates, _FROM_THIRD_CELL).otherwise(0).cast("long")
        rows_with_masks = header_rows.withColumns(
            {
                "sheet_no": F.col("index") + 1,
                "number_cells": date_mask,
                "date_cells": date_mask,
            }
        )
        return rows_with_masks.drop("index")

    def bodies(self) -> DataFrame:
        """Return the data rows of all sheets, including the ``SORT_COLUMNS``."""
        get_table = self._table
        typical_year = self._with_month_numbers(get_table("cal_summary"))
        typical_usage_expr = f"transform(month_numbers, number -> array({', '.join(MONTH_COLUMNS)})[number - 1])"
        history = join_skewed(
            build_history_maps(get_table("monthly_usage")), self._rfp_months, RFP_KEY
        )
        monthly_usage_expr = "transform(months, month -> history[month])"
        delivery_order = dict(
            zip(
                SORT_COLUMNS,
                ("src_rank", "file_date", "path", "row_no", "submission_row"),
            )
        )
        time_series = get_table("ts_summary").withColumns(
            {"day": F.unix_date("attr"), "attr": self._month_end(F.col("attr"))}
        )
        sheets = [
            _build_sheet_body(
                "Acct_Data", get_table("account_status"), {"major": "row_no"}
            ),
            _build_sheet_body("867 Data", get_table("usage_by_rfp"), delivery_order),
            _build_sheet_body(
                "cal_summary", typical_year, {"label": "account"}, typical_usage_expr
            ),
            _build_sheet_body(
                "tab_summary", history, {"label": "account"}, monthly_usage_expr
            ),
            _build_sheet_body(
                "ts_data",
                time_series,
                {"label": "account", "major": "day"},
                dates=_THIRD_CELL * self.options.real_dates,
            ),
        ]
        return reduce(DataFrame.unionByName, sheets)

    def _with_month_numbers(self, df: DataFrame) -> DataFrame:
        return join_small(
            df, self._utility_months, ["utility"], "month_numbers", how="left"
        )

    def _month_end(self, date_col: Column) -> Column:
        """Convert to an Excel serial date if ``real_dates`` is set, allowing for Excel's 1900 leap year bug."""
        days = F.datediff(date_col, F.lit(SERIAL_EPOCH))
        return (
            F.when(days > 60, days).otherwise(days - 1)
            if self.options.real_dates
            else date_col
        )


def _build_sheet_body(
    sheet_name: str,
    df: DataFrame,
    sort_keys: Mapping[str, str],
    amounts_expr: str = "",
    dates: int = 0,
) -> DataFrame:
    columns = list(SHEETS[sheet_name].values())
    number_mask = sum(
        1 << i
        for i, column in enumerate(columns)
        if isinstance(df.schema[column].dataType, NumericType)
    )
    fixed_cells = [F.expr(f"string({column})") for column in columns]
    if amounts_expr:
        cells = _concat_cells(fixed_cells, F.expr(amounts_expr))
        number_mask = _FROM_THIRD_CELL
    else:
        cells = (
            _splice_detail_cells(fixed_cells, F.col(EXTRA_CELLS_COLUMN))
            if EXTRA_CELLS_COLUMN in df.columns
            else F.array(*fixed_cells)
        )
    return df.withColumn("cells", cells).selectExpr(
        *RFP_KEY,
        f"{list(SHEETS).index(sheet_name) + 1} AS sheet_no",
        *[
            f"CAST({sort_keys.get(key, 'NULL')} AS {data_type}) AS {key}"
            for key, data_type in SORT_COLUMNS.items()
        ],
        "cells",
        f"{number_mask}L AS number_cells",
        f"{dates}L AS date_cells",
    )


def _concat_cells(fixed_cells: list[Column], extra_cells: Column) -> Column:
    return F.concat(
        F.array(*fixed_cells), F.coalesce(extra_cells.cast("array<string>"), F.array())
    )


def _splice_detail_cells(usage_cells: list[Column], detail_cells: Column) -> Column:
    return F.concat(
        _concat_cells(usage_cells[: _USAGE_DETAILS_SLICE.start], detail_cells),
        F.array(*usage_cells[_USAGE_DETAILS_SLICE.stop :]),
    )
