"""Configuration for a single pricing run."""

from dataclasses import dataclass, replace
from datetime import date, timedelta


@dataclass(frozen=True)
class RunSettings:
    """The lookback window, run date and additional billing date formats for a run.

    Setting ``run_date`` makes the run reproducible, because the system clock is never read. If it is unset,
    a batch run uses its start date and a stream uses the current date. See ``functions.dates.parse_date``
    for ``date_forms``.
    """

    lookback_days: int
    run_date: date | None = None
    date_forms: tuple[str, ...] = ()

    def __post_init__(self) -> None:
        if self.lookback_days < 0:
            raise ValueError(
                f"lookback_days must not be negative, got {self.lookback_days}"
            )

    def dated(self) -> "RunSettings":
        """Return these settings with ``run_date`` defaulted to today if it is unset."""
        return self if self.run_date else replace(self, run_date=date.today())

    @property
    def quarter(self) -> str:
        """The quarter label that the run's reports are stored under, such as ``Q2_2024``."""
        run_date = self.dated().run_date
        return f"Q{(run_date.month + 2) // 3}_{run_date.year}"

    @property
    def last_file_date(self) -> date:
        """The latest file date the run accepts. Overnight exports are stamped with the next day's date."""
        return self.dated().run_date + timedelta(days=1)
