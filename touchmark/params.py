"""Validated job arguments. Invalid values fail fast, before any data is read or written."""

from __future__ import annotations

import re
from collections.abc import Mapping
from dataclasses import dataclass
from datetime import date, datetime, timedelta
from typing import Any

# Year-month-day with a four-digit year; leading zeros are optional for month and day.
DATE_PATTERN = "[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}"


def parse_date(value: date | str) -> date:
    """Parse a calendar date, rejecting time components, surrounding whitespace and invalid dates."""
    if isinstance(value, date) and not isinstance(value, datetime):
        return value
    if not isinstance(value, str) or not re.fullmatch(DATE_PATTERN, value):
        raise ValueError(f"{value!r} is not a date of the form year-month-day")
    try:
        return date(*map(int, value.split("-")))
    except ValueError as error:
        raise ValueError(f"{value!r} is not a date: {error}") from None


@dataclass(frozen=True, init=False)
class DateWindow:
    """An inclusive date range from ``start`` to ``end``. ``end`` defaults to today."""

    start: date
    end: date

    def __init__(self, start: date | str, end: date | str | None = None) -> None:
        object.__setattr__(self, "start", parse_date(start))
        object.__setattr__(
            self, "end", date.today() if end is None else parse_date(end)
        )
        if self.start > self.end:
            raise ValueError(f"the start {self.start} is after the end {self.end}")

    def after_end(self, days: int) -> date | None:
        """Return ``end`` plus ``days``, or None (unbounded) on overflow, such as when ``end`` is 9999-12-31."""
        return (
            self.end + timedelta(days) if days <= (date.max - self.end).days else None
        )


@dataclass(frozen=True)
class ReportParams:
    """Parameters that define the scope of a report run.

    Attributes:
        window: The date range to report on. Cohort reports apply it to the install date.
        advertiser_id: The tenant to filter by, or None for all tenants.
        horizon_days: The number of days past the window's end for which a cohort report includes activity.
            None uses the report's default; reports without a horizon ignore it.
    """

    window: DateWindow
    advertiser_id: int | None = None
    horizon_days: int | None = None

    def __post_init__(self) -> None:
        if self.horizon_days is not None and self.horizon_days < 0:
            raise ValueError(
                f"horizon_days must not be negative, got {self.horizon_days}"
            )

    def to_json(self) -> dict[str, Any]:
        """Serialize the parameters to a JSON-compatible dict for build metadata."""
        date_range = {
            "start": self.window.start.isoformat(),
            "end": self.window.end.isoformat(),
        }
        return {
            **date_range,
            "advertiser_id": self.advertiser_id,
            "horizon_days": self.horizon_days,
        }

    @classmethod
    def from_json(cls, values: Mapping[str, Any]) -> ReportParams:
        """Deserialize parameters from the output of :meth:`to_json`."""
        return cls(
            DateWindow(values["start"], values["end"]),
            values["advertiser_id"],
            values["horizon_days"],
        )
