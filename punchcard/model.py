"""Report options and the bundle of input tables."""

from __future__ import annotations

import dataclasses
import datetime as dt
from dataclasses import dataclass, field

from pyspark.sql import DataFrame


@dataclass(frozen=True)
class Tables:
    """The eight input tables, with their stored column names."""

    log: DataFrame
    employee: DataFrame
    person: DataFrame
    employee_manage: DataFrame
    job_position: DataFrame
    position_translate: DataFrame
    work_schedule: DataFrame
    work_schedule_day_hour: DataFrame

    def replace(self, **changes) -> "Tables":
        return dataclasses.replace(self, **changes)


@dataclass(frozen=True)
class Policy:
    """Everything that parameterizes an attendance report.

    Times of day are minutes after midnight (07:00 is 420). ``None`` for
    ``org_id``, ``name_filter`` or an override means "not restricted" / "not
    overridden". ``period_start``/``period_end`` are inclusive business days;
    both ``None`` means the whole log.
    """

    period_start: dt.date | None = None
    period_end: dt.date | None = None
    # A business day starts at the cutoff: a swipe at 06:59 belongs to the previous day.
    cutoff: int = 420
    office_in: int = 540
    office_out: int = 1080
    start_override: int | None = None
    end_override: int | None = None
    # The report's clock: days before its date are past, its date is "today".
    # The current time unless set.
    as_of: dt.datetime = field(default_factory=lambda: dt.datetime.now().replace(microsecond=0))
    language_id: int | None = None
    org_id: int | None = None
    name_filter: str | None = None
    # Date the roster is tested on; defaults to period_end, then to the clock's date.
    roster_on: dt.date | None = None
    # 'live': dates and delete flag; 'dates': dates only; 'any': every assignment.
    assignment_test: str = "live"
    # Group swipes by the gate's stored date instead of the cutoff day.
    use_stored_date: bool = False
    # Only days whose weekday has a schedule row produce visits.
    require_schedule: bool = False
    # An exit at or before the cutoff (a night exit) is clipped to the schedule end.
    night_exit_to_end: bool = True
    # An exit before the schedule begin is raised to the begin.
    raise_early_exit: bool = True
    # Close a past day's only swipe, an IN, at schedule end or office close.
    close_lone: bool = True
    # Drop same-minute double swipes before sequencing.
    dedupe: bool = False
    # Keep visits with no exit (detail reports).
    keep_open: bool = False
    # Lateness: None/False means off; True keeps visits entered after start_override.
    is_late: bool | None = False
    late_scope: str = "visit"
    # Lunch rule: charge the unused part of a break to the visit before it.
    lunch: bool = False
    lunch_latest_exit: int = 870
    lunch_earliest_return: int = 720
    lunch_minutes: int = 60
    # Width of the entry-time buckets the lunch rule orders a busy day in.
    lunch_bucket_minutes: int = 30
    # Emit the extra open row after a day's last exit (detail reports only).
    trailing_exit_row: bool = False
    # Employee-days with more swipes than this are split into time chunks so that
    # no single task has to sequence them; None disables the split.
    hot_day_rows: int | None = 1_000_000
    # The list of those days is broadcast when it has at most this many rows.
    hot_day_broadcast_rows: int = 100_000
    # The roster is broadcast to the swipe scan when it has at most this many rows.
    broadcast_rows: int = 2_000_000

    def replace(self, **changes) -> "Policy":
        return dataclasses.replace(self, **changes)

    @property
    def roster_date(self) -> dt.date:
        return self.roster_on or self.period_end or self.as_of.date()
