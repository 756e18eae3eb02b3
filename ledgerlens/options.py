"""Run options shared by every model of one build."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, replace

# The first day of the calendar the daily snapshot can start on.
SPINE_START = dt.date(2010, 1, 1)

# Reporting date of the bundled jobs: the day after the 2023-2024 reporting
# period closes, so the snapshot's last day is 2024-12-31.
REPORTING_AS_OF = dt.date(2025, 1, 1)


@dataclass(frozen=True)
class RunOptions:
    """Options of one build.

    as_of: the run date. The snapshot's calendar stops the day before it (or on
        it with include_as_of). None means today in UTC, read once per run by
        ``resolved()`` so that all models share one date.
    spine_start: earliest snapshot day; older accounts start on this day.
    fan_out: multiply transaction sums by the account's numbers of closures and
        reopenings (and repeated creation rows), as the warehouse SQL's join
        fan-out does. False gives plain sums.
    preceding_days: rows before the current one in the rolling window; 7 gives
        an eight-day window, 6 a seven-day window.
    include_as_of: let the calendar run through as_of itself.
    dedupe_reopened: remove repeated reopenings as closures are removed.
    """

    as_of: dt.date | None = None
    spine_start: dt.date = SPINE_START
    fan_out: bool = True
    preceding_days: int = 7
    include_as_of: bool = False
    dedupe_reopened: bool = False

    def resolved(self) -> "RunOptions":
        """Fix as_of to today's UTC date when it is unset."""
        if self.as_of is not None:
            return self
        return replace(self, as_of=dt.datetime.now(dt.timezone.utc).date())

    @property
    def last_day(self) -> dt.date:
        """Last day of the snapshot calendar."""
        if self.as_of is None:
            raise ValueError("call resolved() first")
        return self.as_of if self.include_as_of else self.as_of - dt.timedelta(days=1)

    def with_(self, **changes) -> "RunOptions":
        return replace(self, **changes)


REPORTING = RunOptions(as_of=REPORTING_AS_OF)
