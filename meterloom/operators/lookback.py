"""Lookback windows that determine which submissions and feed files a run processes."""

from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterloom.functions.dates import date_key
from meterloom.operators.submissions import compute_sheet_stats
from meterloom.settings import RunSettings
from meterloom.toolkit.joins import join_small


@dataclass(frozen=True)
class Lookback:
    """Per-utility date window, from the latest submission date minus the lookback period through tomorrow.

    The start is anchored to the submission sheet rather than the run date, so a single mistyped future date
    shifts the window and can leave it empty.
    """

    settings: RunSettings
    sheets: DataFrame
    earliest_day: date
    longest_sheet: int

    @classmethod
    def of(
        cls, submissions: DataFrame, profiles: DataFrame, settings: RunSettings
    ) -> "Lookback":
        """Build the lookback from the raw submission sheets, aggregated in one pass to a row per configured utility."""
        sheet_stats = compute_sheet_stats(submissions, profiles)
        stats_rows = sheet_stats.collect()
        min_latest_day = min(
            (row.latest_day for row in stats_rows if row.latest_day),
            default=settings.run_date,
        )
        max_sheet_rows = max((row.n_rows for row in stats_rows), default=0)
        return cls(
            settings,
            sheet_stats,
            min_latest_day - timedelta(days=settings.lookback_days),
            max_sheet_rows,
        )

    def windows(self) -> DataFrame:
        """Return ``first_day`` and ``last_day`` for each utility with a non-empty window."""
        bounds = {
            "first_day": self._first_day(),
            "last_day": F.lit(self.settings.last_file_date),
        }
        return (
            self.sheets.select("utility", "latest_day")
            .withColumns(bounds)
            .filter("first_day <= last_day")
        )

    def days(self) -> DataFrame:
        """Return one row per utility and ``file_date`` in its window."""
        days = self.windows().withColumn(
            "file_date", F.explode(F.sequence("first_day", "last_day"))
        )
        return days.select(
            "utility",
            "file_date",
            date_key("file_date").alias("date_key"),
            "latest_day",
        )

    def may_include(self, file_date: Column) -> Column:
        """Return a predicate for dates in any utility's window. Its bounds are literals, so scans can be pruned."""
        return file_date.between(self.earliest_day, self.settings.last_file_date)

    def since_start(self, df: DataFrame, date_column: str) -> DataFrame:
        """Keep rows whose ``date_column`` is on or after their utility's window start, and add ``latest_day``."""
        candidates = df.filter(F.col(date_column) >= self.earliest_day)
        return join_small(candidates, self.sheets, ["utility"], "latest_day").filter(
            F.col(date_column) >= self._first_day()
        )

    def within(self, df: DataFrame) -> DataFrame:
        """Keep rows whose ``file_date`` falls within their utility's window."""
        candidates = df.filter(F.col("file_date") <= self.settings.last_file_date)
        return self.since_start(candidates, "file_date").drop("latest_day")

    def _first_day(self) -> Column:
        return F.date_sub("latest_day", self.settings.lookback_days)
