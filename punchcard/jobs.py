"""Ready-to-run jobs: each takes a SparkSession and the folder holding the
tables (``<folder>/<table>.parquet``) and returns a DataFrame.

They run the operators and reports with the standard parameters of the
attendance system: the first quarter of 2024 (business days 2024-01-01 to
2024-03-31), a 07:00 cutoff, office hours 09:00-18:00, the report clock at
2024-03-31 23:59 and position names in language 2.

Single steps (from the business day to the rendered summary) run over every
business day of the log; the reports cover the quarter.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from punchcard.functions import timecols as tc
from punchcard.functions.joins import row_count
from punchcard.model import Policy, Tables
from punchcard.operators import roster as ro
from punchcard.operators import swipes as sw
from punchcard.operators import visits as vi
from punchcard.operators import summary as sm
from punchcard.plans import analytics as an
from punchcard.plans import payroll
from punchcard.plans import publishing as pub
from punchcard.plans import reports
from punchcard.plans import table_functions as tf
from punchcard.plans import workforce as wf
from punchcard.sources import ingest
from punchcard.sources.storage import new_table_path, table_home
from punchcard.sources.tables import load_tables, read_table, table_path

PERIOD_START = dt.date(2024, 1, 1)
PERIOD_END = dt.date(2024, 3, 31)

STANDARD = Policy(
    period_start=PERIOD_START,
    period_end=PERIOD_END,
    cutoff=tc.clock("07:00"),
    office_in=tc.clock("09:00"),
    office_out=tc.clock("18:00"),
    as_of=dt.datetime(2024, 3, 31, 23, 59),
    language_id=2,
)

# Single steps of the pipeline, over every business day of the log.
WHOLE_LOG = STANDARD.replace(period_start=None, period_end=None, roster_on=PERIOD_END)
# The detail report: same-minute double swipes removed, open visits listed.
DETAIL = STANDARD.replace(dedupe=True, keep_open=True)
# Detail without de-duplication and without open visits.
CLOSED_DETAIL = STANDARD.replace(dedupe=False, keep_open=False)
# Lateness: visits entered after a 09:00 start override.
LATE = STANDARD.replace(is_late=True, start_override=tc.clock("09:00"))
LATE_DAY_SCOPE = LATE.replace(late_scope="day")
# The second-schema summary: lunch rule, dates-only roster, early exits not raised.
LUNCH_SUMMARY = STANDARD.replace(assignment_test="dates", lunch=True, raise_early_exit=False)
# Wide per-visit detail with a 05:00 cutoff and the lunch rule over the whole log.
LUNCH_DETAIL = STANDARD.replace(period_start=None, period_end=None, cutoff=tc.clock("05:00"),
                                assignment_test="any", require_schedule=True, close_lone=False,
                                raise_early_exit=False, lunch=True)
# Wide per-visit detail by the gate's stored date.
CALENDAR_DETAIL = STANDARD.replace(period_start=None, period_end=None, use_stored_date=True,
                                   assignment_test="any", require_schedule=True, close_lone=False,
                                   night_exit_to_end=False, raise_early_exit=False)
# Every employee with an assignment, whatever its dates or delete flag.
ALL_ASSIGNED = STANDARD.replace(assignment_test="any")


def _tables(spark: SparkSession, folder: str) -> Tables:
    return load_tables(spark, folder)


def _log(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "employee_turnstile_log")


def _known_swipes(log: DataFrame, cutoff: int) -> DataFrame:
    """Log rows of a card holder (NULL employee dropped) with business day."""
    return sw.assign_work_day(log.where(F.col("employee_id").isNotNull()), cutoff)


# ---------------------------------------------------------------- swipe level

def assign_work_day(spark: SparkSession, folder: str) -> DataFrame:
    """Every distinct log id with business day, weekday, minute and direction."""
    s = sw.assign_work_day(sw.distinct_ids(_log(spark, folder)), STANDARD.cutoff)
    return s.select("id", "employee_id", "event_at", "work_day", "week_day", "event_minute",
                    F.col("direction").cast("int").alias("direction"))


def select_period(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct log rows whose business day lies in February 2024."""
    rows = sw.select_period(_log(spark, folder), dt.date(2024, 2, 1), dt.date(2024, 2, 29), STANDARD.cutoff)
    return sw.distinct_ids(rows).select(*sw.LOG_COLUMNS)


def dedupe_swipes(spark: SparkSession, folder: str) -> DataFrame:
    """One swipe per employee, minute and type."""
    log = _log(spark, folder).where(F.col("employee_id").isNotNull())  # copies of a row share its minute and type
    return sw.dedupe_swipes(log).select("id", "employee_id", "event_at", "employee_turnstile_log_type_id")


def _hot_possible(log: DataFrame, policy: Policy) -> bool:
    """Whether a day of ``log`` could exceed ``policy.hot_day_rows`` swipes."""
    return policy.hot_day_rows is not None and row_count(log) > policy.hot_day_rows


def _sequenced_log(spark: SparkSession, folder: str, policy: Policy = STANDARD) -> DataFrame:
    log = _log(spark, folder)
    return sw.sequence_swipes(_known_swipes(log, policy.cutoff), policy, hot_possible=_hot_possible(log, policy))


def sequence_swipes(spark: SparkSession, folder: str) -> DataFrame:
    """Position and day size of every swipe of a card holder."""
    return _sequenced_log(spark, folder).select("id", "employee_id", "work_day", "seq", "day_count")


def pair_visits(spark: SparkSession, folder: str) -> DataFrame:
    """Candidate visits of every card holder and business day."""
    return vi.pair_visits(_sequenced_log(spark, folder)).select("employee_id", "work_day", "seq", "enter_at",
                                                               "exit_at")


# ------------------------------------------------------------------ HR level

def active_roster(spark: SparkSession, folder: str) -> DataFrame:
    """Roster on the period's last day, every organization."""
    return ro.active_roster(_tables(spark, folder), PERIOD_END)


def localize_positions(spark: SparkSession, folder: str) -> DataFrame:
    """Position display names in language 2."""
    t = _tables(spark, folder)
    return ro.localize_positions(t.job_position, t.position_translate, STANDARD.language_id)


def absent_employees(spark: SparkSession, folder: str) -> DataFrame:
    """Roster members with no swipe in the period."""
    t = _tables(spark, folder)
    roster = ro.roster_for(t, STANDARD)
    swiped = reports.swiped(t, STANDARD, roster, reports.swipe_counts(t, STANDARD))
    return (ro.absent_employees(roster, swiped)
            .select("employee_id", "organization_id", "employee_name", "position_id", "start_on"))


def assignment_history(spark: SparkSession, folder: str) -> DataFrame:
    """Non-deleted assignments with overlaps flagged."""
    t = _tables(spark, folder)
    return ro.assignment_history(t.employee_manage, t.employee)


def assignment_overlap_report(spark: SparkSession, folder: str) -> DataFrame:
    """Employees with several live assignments on the period's end."""
    t = _tables(spark, folder)
    return ro.assignment_overlaps(t.employee_manage, t.employee, PERIOD_END)


def schedule_hours_parse(spark: SparkSession, folder: str) -> DataFrame:
    """Schedule hours in minutes per schedule and weekday, with flags."""
    t = _tables(spark, folder)
    h = ro.schedule_hours(t.work_schedule_day_hour, t.work_schedule)
    return h.select("schedule_id", "day_number", "begin_minute", "end_minute",
                    F.coalesce(F.col("end_minute") < F.col("begin_minute"), F.lit(False)).alias("crosses_midnight"),
                    F.col("duplicate_rows").cast("long").alias("duplicate_rows"), "known_schedule")


# --------------------------------------------------------------- visit level

def resolve_schedule(spark: SparkSession, folder: str) -> DataFrame:
    """Working hours of each roster swipe's business day."""
    t = _tables(spark, folder)
    roster = ro.roster_for(t, STANDARD).select("employee_id", "work_schedule_id")
    s = sw.distinct_ids(_known_swipes(t.log, STANDARD.cutoff)).join(roster, "employee_id", "inner")
    s = ro.resolve_schedule(s, ro.schedule_hours(t.work_schedule_day_hour), STANDARD,
                            bound=t.work_schedule_day_hour)
    return s.select("id", "employee_id", "work_day", "begin_minute", "end_minute", "raw_end_minute",
                    "has_schedule_row")


def _stage_candidates(spark: SparkSession, folder: str, policy: Policy = WHOLE_LOG) -> DataFrame:
    t = _tables(spark, folder)
    roster = ro.roster_for(t, policy).select("employee_id", "work_schedule_id")
    return reports.visit_candidates(t, policy, roster)


def close_lone_entries(spark: SparkSession, folder: str) -> DataFrame:
    """Lone entries of past days closed at schedule end or office close."""
    t = _tables(spark, folder)
    roster = ro.roster_for(t, WHOLE_LOG).select("employee_id", "work_schedule_id")
    v = vi.pair_visits(reports.sequenced_swipes(t, WHOLE_LOG, roster)).where(F.col("lone"))
    v = ro.resolve_schedule(v, ro.schedule_hours(t.work_schedule_day_hour), STANDARD,
                            bound=t.work_schedule_day_hour)
    return (vi.close_lone_entries(v, STANDARD)
            .select("employee_id", "work_day", "enter_at", "exit_at", "clipped_exit_minute"))


ACCRUE_AS_OF = dt.datetime(2024, 3, 25, 12, 0)


def accrue_live_visits(spark: SparkSession, folder: str) -> DataFrame:
    """The lone entries of the report clock's date, counted up to the clock."""
    policy = STANDARD.replace(as_of=ACCRUE_AS_OF)
    log = _log(spark, folder)
    seq = sw.sequence_swipes(
        sw.select_period(_known_swipes(log, policy.cutoff), ACCRUE_AS_OF.date(), ACCRUE_AS_OF.date(),
                         policy.cutoff), policy, hot_possible=_hot_possible(log, policy))
    v = vi.pair_visits(seq).where(F.col("lone") & (F.col("work_day") == tc.date_literal(ACCRUE_AS_OF.date())))
    v = vi.accrue_live_visits(v, policy)
    return v.select("employee_id", "work_day", "enter_at", "exit_at", "shown_exit_at", "clipped_exit_minute",
                    tc.minutes_between("enter_at", "exit_at").alias("minutes"))


CLIPPED_COLUMNS = ["employee_id", "work_day", "seq", "enter_at", "exit_at", "clipped_enter_minute",
                   "clipped_exit_minute"]


def clip_to_schedule(spark: SparkSession, folder: str) -> DataFrame:
    """Candidate visits with entry and exit moved into working hours."""
    return _stage_candidates(spark, folder).select(*CLIPPED_COLUMNS)


def valid_visits(spark: SparkSession, folder: str) -> DataFrame:
    """Clipped candidate visits with both ends, of non-zero length."""
    return vi.valid_visits(_stage_candidates(spark, folder)).select(*CLIPPED_COLUMNS)


def visit_minutes(spark: SparkSession, folder: str) -> DataFrame:
    """Actual and in-schedule minutes of each valid visit."""
    return (vi.valid_visits(_stage_candidates(spark, folder))
            .select("employee_id", "work_day", "seq", "period_minute", "period_minute_schedule"))


def deduct_lunch(spark: SparkSession, folder: str) -> DataFrame:
    """Valid visits' minutes after charging short lunch breaks."""
    return (vi.valid_visits(_stage_candidates(spark, folder, WHOLE_LOG.replace(lunch=True)))
            .select("employee_id", "work_day", "seq", "period_minute", "period_minute_schedule"))


def late_visits(spark: SparkSession, folder: str) -> DataFrame:
    """Valid visits entered after 09:00."""
    policy = WHOLE_LOG.replace(is_late=True, start_override=LATE.start_override)
    v = vi.late_visits(vi.valid_visits(_stage_candidates(spark, folder, policy)), policy)
    return v.select("employee_id", "work_day", "seq", "enter_at", "exit_at")


def summarize_days(spark: SparkSession, folder: str) -> DataFrame:
    """Typed per employee-day summary of the roster's valid visits."""
    return reports.attendance_days(_tables(spark, folder), WHOLE_LOG).select(*sm.SUMMARY_COLUMNS)


def format_report(spark: SparkSession, folder: str) -> DataFrame:
    """The per-day summary rendered as report text."""
    days = reports.attendance_days(_tables(spark, folder), WHOLE_LOG)
    return sm.format_report(days).select(*sm.FORMATTED_COLUMNS)


# ------------------------------------------------------------------- reports

def daily_attendance(spark: SparkSession, folder: str) -> DataFrame:
    """Summary per employee and business day, with absentee rows."""
    return reports.daily_attendance(_tables(spark, folder), STANDARD)


def visit_detail(spark: SparkSession, folder: str) -> DataFrame:
    """Every visit of each roster employee, after removing double swipes."""
    return reports.visit_detail(_tables(spark, folder), DETAIL)


def closed_visit_detail(spark: SparkSession, folder: str) -> DataFrame:
    """Visit detail without de-duplication and without open visits."""
    return reports.visit_detail(_tables(spark, folder), CLOSED_DETAIL)


def visit_detail_with_trailing_row(spark: SparkSession, folder: str) -> DataFrame:
    """Visit detail plus the open row after a day's last exit."""
    return reports.visit_detail(_tables(spark, folder), DETAIL.replace(trailing_exit_row=True))


def late_attendance(spark: SparkSession, folder: str) -> DataFrame:
    """Daily summary of visits entered after 09:00."""
    return reports.daily_attendance(_tables(spark, folder), LATE)


def late_attendance_day_scope(spark: SparkSession, folder: str) -> DataFrame:
    """Lateness summary where the minute sums cover the whole day."""
    return reports.daily_attendance(_tables(spark, folder), LATE_DAY_SCOPE)


def lunch_adjusted_attendance(spark: SparkSession, folder: str) -> DataFrame:
    """Daily summary with the lunch rule and the second-schema options."""
    return reports.daily_attendance(_tables(spark, folder), LUNCH_SUMMARY)


def lunch_adjusted_visits(spark: SparkSession, folder: str) -> DataFrame:
    """Wide per-visit detail, 05:00 cutoff, lunch rule, scheduled days only."""
    return reports.wide_visit_detail(_tables(spark, folder), LUNCH_DETAIL)


def calendar_day_visits(spark: SparkSession, folder: str) -> DataFrame:
    """Wide per-visit detail by the gate's stored date, scheduled days only."""
    return reports.wide_visit_detail(_tables(spark, folder), CALENDAR_DETAIL)


def day_mismatch_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Swipes whose stored date is not their business day under a 05:00 cutoff."""
    return reports.day_mismatch_audit(_log(spark, folder), tc.clock("05:00"))


NAME_SEARCH = "ov"


def employee_name_search_attendance(spark: SparkSession, folder: str) -> DataFrame:
    """Daily summary of employees whose name contains 'ov'."""
    return reports.daily_attendance(_tables(spark, folder), STANDARD.replace(name_filter=NAME_SEARCH))


def deduped_daily_attendance(spark: SparkSession, folder: str) -> DataFrame:
    """Daily summary after removing same-minute double swipes."""
    return reports.daily_attendance(_tables(spark, folder), STANDARD.replace(dedupe=True))


def no_early_raise_attendance(spark: SparkSession, folder: str) -> DataFrame:
    """Daily summary without raising early exits to the schedule begin."""
    return reports.daily_attendance(_tables(spark, folder), STANDARD.replace(raise_early_exit=False))


def scheduled_days_only_attendance(spark: SparkSession, folder: str) -> DataFrame:
    """Daily summary of the days on which the employee's schedule has hours."""
    return reports.daily_attendance(_tables(spark, folder), STANDARD.replace(require_schedule=True))


# ----------------------------------------------------------------- analytics

def _present_days(t: Tables, policy: Policy = STANDARD) -> DataFrame:
    """Typed summary rows of the daily report without absentees, with labels."""
    return reports.daily_summary_rows(t, policy, include_absent=False)


def monthly_employee_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Per employee and month: days present and summed minutes."""
    return an.monthly_employee_totals(_present_days(_tables(spark, folder)))


def weekly_hours_by_employee(spark: SparkSession, folder: str) -> DataFrame:
    """Per employee and ISO week: minutes and days present."""
    return an.weekly_hours_by_employee(_present_days(_tables(spark, folder)))


def overtime_minutes(spark: SparkSession, folder: str) -> DataFrame:
    """Per employee-day, minutes outside and missing inside the schedule."""
    return an.overtime_minutes(_present_days(_tables(spark, folder)))


def early_departure_days(spark: SparkSession, folder: str) -> DataFrame:
    """Days whose last exit is before the schedule end."""
    t = _tables(spark, folder)
    return an.early_departure_days(_present_days(t), ro.schedule_hours(t.work_schedule_day_hour),
                                   STANDARD.office_out, STANDARD.end_override)


def organization_daily_headcount(spark: SparkSession, folder: str) -> DataFrame:
    """Per organization and business day: present, roster size and absent."""
    t = _tables(spark, folder)
    return an.organization_daily_headcount(_present_days(t), ro.roster_for(t, STANDARD))


def approx_daily_headcount(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate distinct employees swiping per organization and business day."""
    t = _tables(spark, folder)
    return an.approx_daily_headcount(_known_swipes(t.log, STANDARD.cutoff), t.employee)


def approx_minutes_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median and 90th percentile of daily minutes per organization."""
    return an.approx_minutes_percentiles(_present_days(_tables(spark, folder)))


def hourly_on_site_count(spark: SparkSession, folder: str) -> DataFrame:
    """Employees on site per organization, date and hour."""
    t = _tables(spark, folder)
    roster = ro.roster_for(t, STANDARD)
    return an.hourly_on_site_count(reports.attendance_visits(t, STANDARD, roster), roster)


LATE_THRESHOLD = tc.clock("09:00")


def late_arrival_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """Top 10 employees per organization by late days."""
    return an.late_arrival_ranking(_present_days(_tables(spark, folder)), LATE_THRESHOLD)


def _workdays(t: Tables) -> DataFrame:
    return an.scheduled_workdays(ro.roster_for(t, STANDARD), ro.schedule_hours(t.work_schedule_day_hour),
                                 PERIOD_START, PERIOD_END)


def absence_days(spark: SparkSession, folder: str) -> DataFrame:
    """Scheduled workdays without a valid visit."""
    t = _tables(spark, folder)
    return an.absence_days(_workdays(t), _present_days(t))


def absence_streaks(spark: SparkSession, folder: str) -> DataFrame:
    """Runs of consecutive missed scheduled workdays."""
    t = _tables(spark, folder)
    return an.absence_streaks(_workdays(t), _present_days(t))


def position_attendance_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per position: roster size, present days, mean minutes, absentees."""
    t = _tables(spark, folder)
    roster = ro.roster_for(t, STANDARD)
    swiped = reports.swiped(t, STANDARD, roster, reports.swipe_counts(t, STANDARD))
    days = reports.daily_summary_rows(t, STANDARD, include_absent=False)
    positions = ro.localize_positions(t.job_position, t.position_translate, STANDARD.language_id)
    return an.position_attendance_summary(days, roster, positions, ro.absent_employees(roster, swiped))


def attendance_calendar_pivot(spark: SparkSession, folder: str) -> DataFrame:
    """Employee-by-day minutes for February 2024."""
    t = _tables(spark, folder)
    return an.attendance_calendar_pivot(_present_days(t), ro.roster_for(t, STANDARD), dt.date(2024, 2, 1))


def continuous_presence_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Each employee's overlapping or touching visits merged into spans."""
    return an.continuous_presence_spans(reports.attendance_visits(_tables(spark, folder), STANDARD))


def double_presence_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Times when one person was on site under two employee records."""
    t = _tables(spark, folder)
    roster = ro.roster_for(t, STANDARD)
    persons = an.shared_persons(roster, t.employee)
    some = roster.join(persons, "employee_id", "left_semi")
    return an.double_presence_spans(reports.attendance_visits(t, STANDARD, some), persons)


def attendance_by_shift(spark: SparkSession, folder: str) -> DataFrame:
    """Minutes of night-shift staff by the date on which the shift starts."""
    return reports.attendance_by_shift(_tables(spark, folder), WHOLE_LOG)


def unreported_employees(spark: SparkSession, folder: str) -> DataFrame:
    """Employees who swiped in the period but are missing from the daily summary, with the reason."""
    t = _tables(spark, folder)
    return an.unreported_employees(reports.period_swipes(t, STANDARD), t.employee, t.employee_manage,
                                   reports.attendance_days(t, STANDARD), PERIOD_END)


def night_shift_visits(spark: SparkSession, folder: str) -> DataFrame:
    """Valid visits crossing midnight, split at midnight."""
    return an.night_shift_visits(reports.attendance_visits(_tables(spark, folder), ALL_ASSIGNED))


def unpaired_swipes(spark: SparkSession, folder: str) -> DataFrame:
    """IN and OUT swipes that end up in no valid visit."""
    t = _tables(spark, folder)
    roster = ro.roster_for(t, ALL_ASSIGNED)
    swipes = sw.distinct_ids(reports.roster_swipes(t, ALL_ASSIGNED, roster.select("employee_id", "work_schedule_id")))
    return an.unpaired_swipes(swipes, reports.attendance_visits(t, ALL_ASSIGNED, roster))


def lone_entry_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """How each lone-IN day is closed by the report."""
    t = _tables(spark, folder)
    policy = ALL_ASSIGNED
    roster = ro.roster_for(t, policy).select("employee_id", "work_schedule_id")
    v = vi.pair_visits(reports.sequenced_swipes(t, policy, roster)).where(F.col("lone"))
    v = ro.resolve_schedule(v, ro.schedule_hours(t.work_schedule_day_hour), policy,
                            bound=t.work_schedule_day_hour)
    v = vi.accrue_live_visits(vi.close_lone_entries(v, policy), policy)
    return an.lone_entry_outcomes(v, policy.as_of, policy.office_out)


def detail_summary_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Employee-days where summary and detail minutes differ."""
    t = _tables(spark, folder)
    summary = reports.attendance_days(t, STANDARD)
    detail = reports.attendance_visits(t, DETAIL)
    return an.detail_summary_reconciliation(summary, detail)


def double_swipe_report(spark: SparkSession, folder: str) -> DataFrame:
    """Same-minute repeat swipes removed by de-duplication, per employee-day."""
    return an.double_swipe_report(_known_swipes(_log(spark, folder), STANDARD.cutoff))


def orphan_card_report(spark: SparkSession, folder: str) -> DataFrame:
    """Swipes no employee can claim, per unknown or missing card holder."""
    t = _tables(spark, folder)
    return an.orphan_card_report(t.log, t.employee, STANDARD.cutoff)


def swipe_pattern_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Per business day, how often swipes pair cleanly or need repair."""
    return an.swipe_pattern_profile(_sequenced_log(spark, folder), STANDARD.cutoff)


LATE_LOAD = dt.timedelta(hours=1)


def late_swipe_impact(spark: SparkSession, folder: str) -> DataFrame:
    """Report rows that change once late-loaded swipes are included."""
    t = _tables(spark, folder)
    late = F.col("loaded_at") > F.timestamp_add("MINUTE", F.lit(int(LATE_LOAD.total_seconds() // 60)),
                                                F.col("event_at"))
    before, after = (reports.summary_text(reports.daily_summary_rows(some, STANDARD)).drop("work_day")
                     for some in (t.replace(log=t.log.where(~late)), t))
    late_rows = sw.distinct_ids(reports.period_swipes(t, STANDARD)).where(late)
    late_counts = (late_rows.groupBy("employee_id", tc.format_date("work_day").alias("event_on"))
                   .agg(F.count(F.lit(1)).alias("late_swipes")))
    return an.late_swipe_impact(before, after, late_counts)


# ------------------------------------------------------------------ planning

def assignment_timeline(spark: SparkSession, folder: str) -> DataFrame:
    """Gapless history of the position and schedule that each employee held."""
    return wf.assignment_timeline(_tables(spark, folder).employee_manage)


def rolling_hours_limit(spark: SparkSession, folder: str) -> DataFrame:
    """Times at which employees had worked over 48 hours within seven days."""
    return wf.rolling_hours_limit(reports.attendance_visits(_tables(spark, folder), STANDARD))


def peak_occupancy(spark: SparkSession, folder: str) -> DataFrame:
    """The highest number of employees on site per organization and date, and when."""
    t = _tables(spark, folder)
    return wf.peak_occupancy(reports.attendance_visits(t, STANDARD), t.employee)


def period_headcount(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate employees per organization and week, month and quarter, from stored daily summaries."""
    t = _tables(spark, folder)
    home = table_home(spark, "period_headcount")
    wf.store_headcounts(_known_swipes(t.log, STANDARD.cutoff), t.employee, home)
    return wf.period_headcount(spark, home, PERIOD_START, PERIOD_END)


FORECAST_FROM = dt.date(2024, 3, 11)


def expected_headcount(spark: SparkSession, folder: str) -> DataFrame:
    """Forecast of the employees on site for next week, and for three weeks that test it."""
    t = _tables(spark, folder)
    return wf.expected_headcount(_known_swipes(t.log, STANDARD.cutoff), t.employee, FORECAST_FROM, PERIOD_END)


def unusual_arrivals(spark: SparkSession, folder: str) -> DataFrame:
    """Arrivals far from the employee's own habit of the last four weeks."""
    return wf.unusual_arrivals(_known_swipes(_log(spark, folder), tc.clock("05:00")))


# ------------------------------------------------------------ stored tables

MERGE_FROM = dt.datetime(2024, 3, 1)


def _loaded_before(log: DataFrame, moment: dt.datetime) -> DataFrame:
    return log.where(F.col("loaded_at") < tc.ntz_literal(moment))


def _loaded_from(log: DataFrame, moment: dt.datetime) -> DataFrame:
    return log.where(F.col("loaded_at") >= tc.ntz_literal(moment))


def swipe_log_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Clean swipe table loaded from the log files, partitioned by business day."""
    t = _tables(spark, folder)
    home = table_home(spark, "swipe_log_ingest")
    ingest.ingest(ingest.read_log_files(spark, table_path(folder, "employee_turnstile_log")), t.employee,
                  STANDARD.cutoff, f"{home}/swipes", f"{home}/quarantine")
    return ingest.read_swipe_table(spark, f"{home}/swipes")


def swipe_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Log rows rejected by ingestion, with the reason."""
    t = _tables(spark, folder)
    home = table_home(spark, "swipe_quarantine")
    ingest.ingest(ingest.read_log_files(spark, table_path(folder, "employee_turnstile_log")), t.employee,
                  STANDARD.cutoff, f"{home}/swipes", f"{home}/quarantine")
    return ingest.read_quarantine(spark, f"{home}/quarantine")


def swipe_log_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Swipe table loaded from rows before March 2024, then merged with the rest."""
    t = _tables(spark, folder)
    home = table_home(spark, "swipe_log_merge")
    log = ingest.read_log_files(spark, table_path(folder, "employee_turnstile_log"))
    ingest.ingest(_loaded_before(log, MERGE_FROM), t.employee, STANDARD.cutoff, f"{home}/swipes",
                  f"{home}/quarantine")
    ingest.merge(_loaded_from(log, MERGE_FROM), t.employee, STANDARD.cutoff, f"{home}/swipes", f"{home}/quarantine")
    return ingest.read_swipe_table(spark, f"{home}/swipes")


def attendance_incremental_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Daily summary stored from rows loaded before March 2024, then refreshed
    for the employee-days that later rows touch."""
    t = _tables(spark, folder)
    home = table_home(spark, "attendance_incremental_refresh")
    pub.store_daily_summary(t.replace(log=_loaded_before(t.log, MERGE_FROM)), STANDARD, home)
    pub.refresh_daily_summary(t, STANDARD, _loaded_from(t.log, MERGE_FROM), home)
    return pub.read_daily_summary(spark, home)


PUBLISHED_MONTHS = [(2024, 1), (2024, 2), (2024, 3)]


def attendance_period_publish(spark: SparkSession, folder: str) -> DataFrame:
    """One daily summary per month of the quarter, partitioned by month."""
    t = _tables(spark, folder)
    home = table_home(spark, "attendance_period_publish")
    for year, month in PUBLISHED_MONTHS:
        pub.publish_month(t, STANDARD, year, month, home)
    return pub.read_published(spark, home)


def monthly_timesheet(spark: SparkSession, folder: str) -> DataFrame:
    """Planned and worked time of the quarter by month and assignment, one partition per month."""
    return pub.publish_timesheet(pub.monthly_timesheet(_tables(spark, folder), STANDARD), table_home(spark, "monthly_timesheet"))


def attendance_month_close(spark: SparkSession, folder: str) -> DataFrame:
    """Close the quarter's months: what became of every log row, by month."""
    t = _tables(spark, folder)
    home = table_home(spark, "attendance_month_close")
    for year, month in PUBLISHED_MONTHS:
        payroll.close_month(t, STANDARD, year, month, home)
    return payroll.read_month_outcomes(spark, home)


PAYROLL_RUNS = [dt.date(2024, 2, 1), dt.date(2024, 3, 1), dt.date(2024, 4, 1), dt.date(2024, 4, 8)]


def monthly_totals_from_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Signed changes of the monthly totals that each payroll run posted, in a table
    of this call's own; the last run takes all that is left."""
    t = _tables(spark, folder)
    home = new_table_path(spark, "monthly-changes")
    for run_on in PAYROLL_RUNS:
        payroll.post_monthly_changes(t, STANDARD, run_on, home, take_rest=run_on == PAYROLL_RUNS[-1])
    return payroll.read_monthly_changes(spark, home)


def employee_directory(spark: SparkSession, folder: str) -> DataFrame:
    """Directory of roster employees, replaced on every run."""
    t = _tables(spark, folder)
    home = table_home(spark, "employee_directory")
    pub.write_directory(pub.employee_directory(t, STANDARD), home)
    return spark.read.parquet(home)


# ---------------------------------------------------------- table functions

def attendance_table_function(spark: SparkSession, folder: str) -> DataFrame:
    """The daily summary of organization 1 through the SQL table function."""
    tf.register_table_functions(spark, _tables(spark, folder), STANDARD.as_of)
    return spark.sql(
        "SELECT * FROM attendance_report(DATE'2024-01-01', DATE'2024-03-31', 1, 2, NULL, NULL, NULL, "
        "'09:00', '18:00', '07:00', false)")


def visit_table_function(spark: SparkSession, folder: str) -> DataFrame:
    """The visit detail of every roster employee through the SQL table function
    (NULL organization and employee select all of them)."""
    tf.register_table_functions(spark, _tables(spark, folder), STANDARD.as_of)
    return spark.sql(
        "SELECT * FROM visit_report(DATE'2024-01-01', DATE'2024-03-31', NULL, NULL, NULL, NULL, "
        "'09:00', '18:00', '07:00')")


def gate_traffic_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Swipes and card holders per hour of day and swipe type."""
    return an.gate_traffic_profile(_log(spark, folder))
