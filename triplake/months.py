"""Calendar month type, the granularity at which trip files are delivered and loaded."""

from __future__ import annotations

import calendar
from dataclasses import dataclass
from datetime import date


@dataclass(frozen=True, order=True)
class Month:
    """A calendar month, formatted as ``yyyy-MM``."""

    year: int
    month: int

    def __post_init__(self) -> None:
        if not 1 <= self.month <= 12:
            raise ValueError(f"month must be from 1 to 12, not {self.month}")

    def __str__(self) -> str:
        return f"{self.year:04d}-{self.month:02d}"

    @classmethod
    def parse(cls, text: str) -> Month:
        """Parse a ``yyyy-MM`` string."""
        year, month = text.split("-")
        return cls(int(year), int(month))

    @property
    def days(self) -> tuple[date, date]:
        """The first and last day of the month."""
        num_days = calendar.monthrange(self.year, self.month)[1]
        return date(self.year, self.month, 1), date(self.year, self.month, num_days)

    def through(self, last: Month) -> list[Month]:
        """Return every month from this one to ``last``, inclusive."""
        month_indices = range(
            self.year * 12 + self.month - 1, last.year * 12 + last.month
        )
        return [Month(index // 12, index % 12 + 1) for index in month_indices]
