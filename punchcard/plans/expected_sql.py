"""DuckDB SQL stating what the queries return, used to test them.

Each constant is one query over the input tables registered as views under
their own names. The attendance pipeline is written here a second way:
swipe pairing through a self-join and correlated MIN/MAX lookups instead of
window functions, and the lunch rule through correlated lookups of the next
distinct visit, so that the SQL and the DataFrame jobs cannot share a
mistake. ``attendance_sql`` renders the pipeline for one set of report
options; the constants below fix the options of each query.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, replace


@dataclass(frozen=True)
class Options:
    start: dt.date | None = dt.date(2024, 1, 1)
    end: dt.date | None = dt.date(2024, 3, 31)
    cutoff: int = 420
    office_in: int = 540
    office_out: int = 1080
    start_override: int | None = None
    end_override: int | None = None
    as_of: dt.datetime = dt.datetime(2024, 3, 31, 23, 59)
    language: int | None = 2
    roster_on: dt.date | None = None
    roster_test: str = "live"  # 'live', 'dates' or 'any'
    org: int | None = None
    name: str | None = None
    stored_date: bool = False
    require_schedule: bool = False
    night_exit_to_end: bool = True
    raise_early_exit: bool = True
    close_lone: bool = True
    dedupe: bool = False
    lunch: bool = False
    roster_only: bool = True
    log_filter: str | None = None


STANDARD = Options()


def _d(v: dt.date) -> str:
    return f"DATE '{v.isoformat()}'"


def _ts(v: dt.datetime) -> str:
    return f"TIMESTAMP '{v.strftime('%Y-%m-%d %H:%M:%S')}'"


def _tod(x: str) -> str:
    return f"(hour({x}) * 60 + minute({x}))"


def _fmt_minutes(m: str) -> str:
    return f"CASE WHEN {m} IS NOT NULL THEN printf('%02d:%02d:00', CAST(floor({m} / 60) AS INTEGER), CAST({m} - floor({m} / 60) * 60 AS INTEGER)) END"


def _fmt_clock(x: str) -> str:
    return f"strftime({x}, '%H:%M:%S')"


def _fmt_date(x: str) -> str:
    return f"strftime({x}, '%d.%m.%Y')"


def roster_sql(o: Options) -> str:
    """CTEs ``roster`` (one chosen assignment per employee) and ``pos``."""
    on = o.roster_on or o.end
    if o.roster_test == "any":
        cond = "TRUE"
    else:
        cond = f"start_on < {_d(on)} AND (end_on IS NULL OR end_on > {_d(on)})"
        if o.roster_test == "live":
            cond += " AND is_deleted = false"
    org = f" AND e.organization_id = {o.org}" if o.org is not None else ""
    name = (f" AND p.full_name ILIKE '%' || '{o.name}' || '%'" if o.name is not None else "")
    lang = (f"""coalesce((SELECT t.translate_text FROM position_translate t
                     WHERE t.owner_id = j.id AND t.language_id = {o.language} AND t.column_name = 'short_name'
                     ORDER BY t.id LIMIT 1), j.short_name)""" if o.language is not None else "j.short_name")
    return f"""
mg AS (SELECT DISTINCT * FROM employee_manage),
chosen AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY employee_id
                                     ORDER BY start_on DESC, position_id DESC, work_schedule_id DESC, id DESC) AS rn
        FROM mg WHERE {cond}) WHERE rn = 1
),
roster AS (
    SELECT c.employee_id, e.organization_id, p.full_name AS employee_name, c.id AS assignment_id,
           c.position_id, c.work_schedule_id, c.start_on
    FROM chosen c
    JOIN employee e ON e.id = c.employee_id
    LEFT JOIN person p ON p.id = e.person_id
    WHERE TRUE{org}{name}
),
pos AS (SELECT j.id AS position_id, {lang} AS position_name FROM job_position j),
hrs AS (
    SELECT owner_id, day_number,
           CAST(split_part(begin_at, ':', 1) AS INTEGER) * 60 + CAST(split_part(begin_at, ':', 2) AS INTEGER) AS begin_min,
           CAST(split_part(end_at, ':', 1) AS INTEGER) * 60 + CAST(split_part(end_at, ':', 2) AS INTEGER) AS end_min
    FROM (SELECT *, row_number() OVER (PARTITION BY owner_id, day_number ORDER BY id) AS rn
          FROM work_schedule_day_hour) WHERE rn = 1
),"""


def swipes_sql(o: Options) -> str:
    """CTE ``sw``: the period's swipes (of roster employees unless
    ``roster_only`` is off), one row per log id, with business day ``wd``
    and minute ``tm``."""
    wd = "l.event_on" if o.stored_date else f"CAST(l.event_at - to_minutes({o.cutoff}) AS DATE)"
    conds = ["l.employee_id IS NOT NULL"]
    if o.stored_date:
        conds.append("l.event_on IS NOT NULL")
    if o.start is not None:
        conds.append(f"{wd} >= {_d(o.start)}")
    if o.end is not None:
        conds.append(f"{wd} <= {_d(o.end)}")
    join = "JOIN roster r ON r.employee_id = l.employee_id" if o.roster_only else ""
    if o.log_filter:
        conds.append(o.log_filter)
    sched = "r.work_schedule_id" if o.roster_only else "CAST(NULL AS INTEGER)"
    dedupe = ""
    if o.dedupe:
        dedupe = """
    QUALIFY row_number() OVER (PARTITION BY l.employee_id, date_trunc('minute', l.event_at),
                                            l.employee_turnstile_log_type_id ORDER BY l.event_at, l.id) = 1"""
    return f"""
log AS (SELECT DISTINCT * FROM employee_turnstile_log),
sw AS (
    SELECT l.id, l.employee_id, l.event_at, l.employee_turnstile_log_type_id AS dir, {wd} AS wd,
           date_trunc('minute', l.event_at) AS tm, {sched} AS work_schedule_id
    FROM log l {join}
    WHERE {' AND '.join(conds)}{dedupe}
),"""


def pairing_sql() -> str:
    """CTEs ``num`` (positions) and ``v0`` (candidate visits): a self-join on
    the next position and correlated lookups of the next IN and the latest
    earlier OUT."""
    return """
num AS (
    SELECT *, row_number() OVER (PARTITION BY employee_id, wd ORDER BY event_at, id) AS pos,
           count(*) OVER (PARTITION BY employee_id, wd) AS n
    FROM sw
),
cand AS (
    SELECT a.*, b.dir AS ndir, b.tm AS ntm,
           (SELECT min(c.tm) FROM num c
             WHERE c.employee_id = a.employee_id AND c.wd = a.wd AND c.pos > a.pos AND c.dir = 1) AS next_in,
           (SELECT max(c.tm) FROM num c
             WHERE c.employee_id = a.employee_id AND c.wd = a.wd AND c.pos BETWEEN 2 AND a.pos AND c.dir = 2) AS prev_out
    FROM num a
    LEFT JOIN num b ON b.employee_id = a.employee_id AND b.wd = a.wd AND b.pos = a.pos + 1
),
v0 AS (
    SELECT employee_id, wd, pos, n, work_schedule_id, (n = 1 AND dir = 1) AS lone,
           CASE WHEN dir = 1 THEN tm WHEN ndir = 2 THEN prev_out END AS en,
           CASE WHEN dir = 1 AND ndir = 2 THEN ntm WHEN dir = 1 THEN next_in WHEN ndir = 2 THEN ntm END AS ex
    FROM cand
),"""


def visits_sql(o: Options) -> str:
    """CTEs from schedules to ``cands``: candidate visits with exit, shown
    exit, clipped minutes, actual and in-schedule minutes, and the lunch
    charge."""
    ovr_b = f"{o.start_override}, " if o.start_override is not None else ""
    ovr_e = f"{o.end_override}, " if o.end_override is not None else ""
    sched_join = "JOIN" if o.require_schedule else "LEFT JOIN"
    today = _d(o.as_of.date())
    asof = _ts(o.as_of)
    past_exit = f"""CASE WHEN t < raw_end THEN CAST(en AS DATE) + to_minutes(CAST(raw_end AS BIGINT))
                         WHEN raw_end < t AND t < {o.office_out} THEN CAST(en AS DATE) + to_minutes({o.office_out})
                         ELSE en END"""
    if o.close_lone:
        exit_expr = f"CASE WHEN lone AND wd < {today} THEN {past_exit} WHEN lone AND wd = {today} THEN {asof} ELSE ex END"
        shown_expr = f"CASE WHEN lone AND wd < {today} THEN {past_exit} WHEN lone AND wd = {today} THEN NULL ELSE ex END"
        lone_cex = f"""CASE WHEN lone AND wd < {today} THEN
                    CASE WHEN t < raw_end THEN raw_end WHEN raw_end < t AND t < {o.office_out} THEN {o.office_out} ELSE t END
                WHEN lone AND wd = {today} THEN {_tod(asof)} END"""
        closed = f"(lone AND wd <= {today})"
    else:
        exit_expr, shown_expr, lone_cex, closed = "ex", "ex", "NULL", "FALSE"
    night = f" OR {_tod('ex')} <= {o.cutoff}" if o.night_exit_to_end else ""
    early = f"WHEN {_tod('ex')} <= b THEN b" if o.raise_early_exit else ""
    if o.lunch:
        lunch = f"""
lunch AS (
    SELECT d.*,
           CASE WHEN EXISTS (SELECT 1 FROM dv d2 WHERE d2.employee_id = d.employee_id AND d2.wd = d.wd
                                AND d2.en = d.en AND d.ex IS NOT NULL AND (d2.ex IS NULL OR d2.ex > d.ex))
                THEN d.en
                ELSE (SELECT min(d2.en) FROM dv d2 WHERE d2.employee_id = d.employee_id AND d2.wd = d.wd
                        AND d2.en > d.en) END AS next_en
    FROM dv d
),
charges AS (
    SELECT employee_id, wd, en, ex, 60 - date_diff('minute', ex, next_en) AS charge
    FROM lunch
    WHERE {_tod('ex')} <= 870 AND {_tod('next_en')} >= 720
      AND date_diff('minute', ex, next_en) BETWEEN 0 AND 60
),"""
        lunch_pre = "dv AS (SELECT DISTINCT employee_id, wd, en, ex FROM v3),"
        lunch_join = ("LEFT JOIN charges c ON c.employee_id = v.employee_id AND c.wd = v.wd AND c.en = v.en "
                      "AND c.ex = v.ex")
        charge = "coalesce(c.charge, 0)"
    else:
        lunch = lunch_pre = lunch_join = ""
        charge = "0"
    return f"""
v1 AS (
    SELECT v.*, coalesce({ovr_b}h.begin_min, {o.office_in}) AS b, coalesce({ovr_e}h.end_min, {o.office_out}) AS e,
           h.end_min AS raw_end, {_tod('v.en')} AS t
    FROM v0 v
    {sched_join} hrs h ON h.owner_id = v.work_schedule_id AND h.day_number = isodow(v.wd)
    WHERE v.en IS NOT NULL
),
v2 AS (
    SELECT employee_id, wd, pos, n, en, b, e, t, raw_end, lone,
           {exit_expr} AS ex, {shown_expr} AS shown, {lone_cex} AS lone_cex, {closed} AS closed
    FROM v1
),
v3 AS (
    SELECT employee_id, wd, pos, n, en, ex, shown, b, e, raw_end, lone,
           CASE WHEN t IS NULL THEN NULL ELSE least(greatest(t, b), e) END AS cen,
           CASE WHEN closed THEN lone_cex
                WHEN ex IS NULL THEN NULL
                WHEN {_tod('ex')} >= e{night} THEN e
                {early}
                ELSE {_tod('ex')} END AS cex
    FROM v2
),{lunch_pre}{lunch}
cands AS (
    SELECT v.*, date_diff('minute', v.en, v.ex) - {charge} AS pm, v.cex - v.cen AS ps
    FROM v3 v {lunch_join}
),
valid AS (SELECT * FROM cands WHERE ex IS NOT NULL AND en <> ex),"""


def attendance_sql(o: Options) -> str:
    """The pipeline CTEs for options ``o`` (ends with a trailing comma)."""
    return "WITH " + roster_sql(o) + swipes_sql(o) + pairing_sql() + visits_sql(o)


def _days_sql(source: str = "valid", late_start: int | None = None, day_scope: bool = False) -> str:
    if late_start is None:
        return f"""
days AS (
    SELECT employee_id, wd, min(en) AS first_en,
           CASE WHEN max(ex) = max(shown) THEN max(ex) END AS last_ex,
           min(cen) AS first_cen, max(cex) AS last_cex, sum(pm) AS pm, sum(ps) AS ps,
           date_diff('minute', min(en), max(ex)) AS total, count(*) AS enter_count, count(shown) AS exit_count
    FROM {source} GROUP BY employee_id, wd
)"""
    late = f"{_tod('en')} > {late_start}"
    if not day_scope:
        return _days_sql(f"(SELECT * FROM {source} WHERE {late})")
    f = f"FILTER (WHERE {late})"
    return f"""
days AS (
    SELECT employee_id, wd, min(en) {f} AS first_en,
           CASE WHEN max(ex) {f} = max(shown) {f} THEN max(ex) {f} END AS last_ex,
           min(cen) {f} AS first_cen, max(cex) {f} AS last_cex, sum(pm) AS pm, sum(ps) AS ps,
           date_diff('minute', min(en) {f}, max(ex) {f}) AS total,
           count(*) {f} AS enter_count, count(shown) {f} AS exit_count
    FROM {source} GROUP BY employee_id, wd HAVING count(*) {f} > 0
)"""


def _summary_select(with_absent: bool) -> str:
    absent = """
UNION ALL
SELECT CAST(r.employee_id AS BIGINT), r.employee_name, CAST(r.position_id AS INTEGER), p.position_name,
       strftime(r.start_on, '%d.%m.%Y'), NULL, NULL, NULL, NULL, NULL, NULL,
       CAST(NULL AS INTEGER), CAST(NULL AS INTEGER), CAST(NULL AS INTEGER), CAST(0 AS BIGINT), CAST(0 AS BIGINT)
FROM roster r LEFT JOIN pos p ON p.position_id = r.position_id
WHERE NOT EXISTS (SELECT 1 FROM sw s WHERE s.employee_id = r.employee_id)""" if with_absent else ""
    return f"""
SELECT CAST(d.employee_id AS BIGINT) AS employee_id, r.employee_name, CAST(r.position_id AS INTEGER) AS position_id,
       p.position_name, {_fmt_date('r.start_on')} AS start_on, {_fmt_date('d.wd')} AS event_on,
       dayname(d.wd) AS week_day, {_fmt_clock('d.first_en')} AS enter_at, {_fmt_clock('d.last_ex')} AS exit_at,
       {_fmt_minutes('d.first_cen')} AS enter_at_schedule, {_fmt_minutes('d.last_cex')} AS exit_at_schedule,
       CAST(d.pm AS INTEGER) AS period_minute, CAST(d.ps AS INTEGER) AS period_minute_schedule,
       CAST(d.total AS INTEGER) AS period_minute_total,
       CAST(d.enter_count AS BIGINT) AS enter_count, CAST(d.exit_count AS BIGINT) AS exit_count
FROM days d JOIN roster r ON r.employee_id = d.employee_id
LEFT JOIN pos p ON p.position_id = r.position_id{absent}"""


def summary_sql(o: Options, late_start: int | None = None, day_scope: bool = False) -> str:
    """The daily summary report with options ``o``; with ``late_start`` only
    late visits count (per visit, or per day with ``day_scope``)."""
    return attendance_sql(o) + _days_sql(late_start=late_start, day_scope=day_scope) + _summary_select(
        late_start is None)


def detail_sql(o: Options, keep_open: bool, trailing_row: bool = False) -> str:
    """The visit detail report with options ``o``."""
    keep = "ex IS NULL OR en <> ex" if keep_open else "ex IS NOT NULL AND shown IS NOT NULL AND en <> ex"
    trailing = ""
    if trailing_row:
        trailing = f"""
UNION ALL
SELECT CAST(t.employee_id AS BIGINT), t.wd, dayname(t.wd), {_fmt_clock('t.last_out')}, NULL, 0,
       {_fmt_minutes('least(greatest(' + _tod('t.last_out') + ', coalesce(h.begin_min, 540)), coalesce(h.end_min, 1080))')},
       NULL, 0
FROM (
    SELECT a.employee_id, a.wd, max(a.work_schedule_id) AS work_schedule_id,
           max(CASE WHEN a.dir = 2 AND a.pos >= 2 THEN a.tm END) AS last_out,
           bool_and(a.dir IS DISTINCT FROM 1 OR (a.ndir IS NOT NULL AND a.ndir = 2)) AS all_followed
    FROM cand a GROUP BY a.employee_id, a.wd
) t LEFT JOIN hrs h ON h.owner_id = t.work_schedule_id AND h.day_number = isodow(t.wd)
WHERE t.all_followed AND t.last_out IS NOT NULL"""
    return attendance_sql(o) + f"""
shown_visits AS (SELECT * FROM cands WHERE {keep})
SELECT CAST(employee_id AS BIGINT) AS employee_id, wd AS event_on, dayname(wd) AS week_day,
       {_fmt_clock('en')} AS enter_at, {_fmt_clock('shown')} AS exit_at,
       CAST(coalesce(pm, 0) AS INTEGER) AS period_minute,
       {_fmt_minutes('cen')} AS enter_at_schedule, {_fmt_minutes('cex')} AS exit_at_schedule,
       CAST(coalesce(ps, 0) AS INTEGER) AS period_minute_schedule
FROM shown_visits{trailing}"""


def wide_detail_sql(o: Options) -> str:
    """Per-visit rows with employee and position labels."""
    return attendance_sql(o) + f"""
x AS (SELECT 1)
SELECT CAST(v.employee_id AS BIGINT) AS employee_id, r.employee_name, CAST(r.position_id AS INTEGER) AS position_id,
       p.position_name, r.start_on, v.wd AS event_on, dayname(v.wd) AS week_day,
       {_fmt_minutes('v.cen')} AS enter_at_schedule, {_fmt_minutes('v.cex')} AS exit_at_schedule,
       {_fmt_clock('v.en')} AS enter_at, {_fmt_clock('v.ex')} AS exit_at,
       CAST(v.pm AS INTEGER) AS period_minute, CAST(v.ps AS INTEGER) AS period_minute_schedule
FROM valid v JOIN roster r ON r.employee_id = v.employee_id LEFT JOIN pos p ON p.position_id = r.position_id"""


# ----------------------------------------------------------------- reports

DAILY_ATTENDANCE = summary_sql(STANDARD)
DEDUPED_DAILY_ATTENDANCE = summary_sql(replace(STANDARD, dedupe=True))
NO_EARLY_RAISE_ATTENDANCE = summary_sql(replace(STANDARD, raise_early_exit=False))
SCHEDULED_DAYS_ONLY_ATTENDANCE = summary_sql(replace(STANDARD, require_schedule=True))
EMPLOYEE_NAME_SEARCH_ATTENDANCE = summary_sql(replace(STANDARD, name="ov"))
LATE_ATTENDANCE = summary_sql(replace(STANDARD, start_override=540), late_start=540)
LATE_ATTENDANCE_DAY_SCOPE = summary_sql(replace(STANDARD, start_override=540), late_start=540, day_scope=True)
LUNCH_ADJUSTED_ATTENDANCE = summary_sql(replace(STANDARD, roster_test="dates", lunch=True, raise_early_exit=False))
ATTENDANCE_TABLE_FUNCTION = summary_sql(replace(STANDARD, org=1))

VISIT_DETAIL = detail_sql(replace(STANDARD, dedupe=True), keep_open=True)
CLOSED_VISIT_DETAIL = detail_sql(STANDARD, keep_open=False)
VISIT_DETAIL_WITH_TRAILING_ROW = detail_sql(replace(STANDARD, dedupe=True), keep_open=True, trailing_row=True)
VISIT_TABLE_FUNCTION = VISIT_DETAIL

LUNCH_ADJUSTED_VISITS = wide_detail_sql(replace(STANDARD, start=None, end=None, cutoff=300, roster_test="any",
                                                require_schedule=True, close_lone=False, raise_early_exit=False,
                                                lunch=True))
CALENDAR_DAY_VISITS = wide_detail_sql(replace(STANDARD, start=None, end=None, stored_date=True, roster_test="any",
                                              require_schedule=True, close_lone=False, night_exit_to_end=False,
                                              raise_early_exit=False))

# ------------------------------------------------------------ swipe level

ASSIGN_WORK_DAY = """
SELECT DISTINCT id, employee_id, event_at, CAST(event_at - INTERVAL 7 HOUR AS DATE) AS work_day,
       dayname(CAST(event_at - INTERVAL 7 HOUR AS DATE)) AS week_day,
       date_trunc('minute', event_at) AS event_minute, employee_turnstile_log_type_id AS direction
FROM employee_turnstile_log"""

SELECT_PERIOD = """
SELECT DISTINCT * FROM employee_turnstile_log
WHERE event_at >= TIMESTAMP '2024-02-01 07:00:00' AND event_at < TIMESTAMP '2024-03-01 07:00:00'"""

DEDUPE_SWIPES = """
SELECT id, employee_id, event_at, employee_turnstile_log_type_id FROM (SELECT DISTINCT * FROM employee_turnstile_log)
WHERE employee_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY employee_id, date_trunc('minute', event_at), employee_turnstile_log_type_id
                           ORDER BY event_at, id) = 1"""

_ALL_SWIPES = replace(STANDARD, start=None, end=None, roster_only=False)

SEQUENCE_SWIPES = "WITH " + swipes_sql(_ALL_SWIPES) + pairing_sql() + """
x AS (SELECT 1)
SELECT id, employee_id, wd AS work_day, CAST(pos AS INTEGER) AS seq, CAST(n AS BIGINT) AS day_count FROM num"""

PAIR_VISITS = "WITH " + swipes_sql(_ALL_SWIPES) + pairing_sql() + """
x AS (SELECT 1)
SELECT employee_id, wd AS work_day, CAST(pos AS INTEGER) AS seq, en AS enter_at, ex AS exit_at
FROM v0 WHERE en IS NOT NULL"""

DAY_MISMATCH_AUDIT = """
SELECT DISTINCT *, event_at - INTERVAL 5 HOUR AS shifted_at FROM employee_turnstile_log
WHERE event_on IS NOT NULL AND event_on <> CAST(event_at - INTERVAL 5 HOUR AS DATE)"""

# -------------------------------------------------------------- HR level

ACTIVE_ROSTER = "WITH " + roster_sql(STANDARD) + """
x AS (SELECT 1)
SELECT CAST(employee_id AS BIGINT) AS employee_id, CAST(organization_id AS INTEGER) AS organization_id, employee_name,
       CAST(assignment_id AS BIGINT) AS assignment_id, CAST(position_id AS INTEGER) AS position_id,
       CAST(work_schedule_id AS INTEGER) AS work_schedule_id, start_on
FROM roster"""

LOCALIZE_POSITIONS = "WITH " + roster_sql(STANDARD) + """
x AS (SELECT 1)
SELECT CAST(position_id AS INTEGER) AS position_id, position_name FROM pos"""

ABSENT_EMPLOYEES = attendance_sql(STANDARD) + """
x AS (SELECT 1)
SELECT CAST(employee_id AS BIGINT) AS employee_id, CAST(organization_id AS INTEGER) AS organization_id, employee_name,
       CAST(position_id AS INTEGER) AS position_id, start_on
FROM roster r WHERE NOT EXISTS (SELECT 1 FROM sw s WHERE s.employee_id = r.employee_id)"""

ASSIGNMENT_OVERLAP_REPORT = """
WITH live AS (
    SELECT DISTINCT m.* FROM employee_manage m JOIN employee e ON e.id = m.employee_id
    WHERE start_on < DATE '2024-03-31' AND (end_on IS NULL OR end_on > DATE '2024-03-31') AND is_deleted = false
)
SELECT CAST(employee_id AS BIGINT) AS employee_id, CAST(count(*) AS BIGINT) AS live_count,
       CAST(arg_max(id, (start_on, position_id, work_schedule_id, id)) AS BIGINT) AS chosen_assignment_id,
       list(CAST(id AS BIGINT) ORDER BY id) AS assignment_ids
FROM live GROUP BY employee_id HAVING count(*) >= 2"""

ASSIGNMENT_HISTORY = """
WITH a AS (SELECT DISTINCT * FROM employee_manage WHERE is_deleted = false)
SELECT CAST(a.id AS BIGINT) AS assignment_id, CAST(a.employee_id AS BIGINT) AS employee_id,
       CAST(a.position_id AS INTEGER) AS position_id, CAST(a.work_schedule_id AS INTEGER) AS work_schedule_id,
       a.start_on, a.end_on AS valid_to,
       EXISTS (SELECT 1 FROM a b WHERE b.employee_id = a.employee_id AND b.id <> a.id
               AND (a.end_on IS NULL OR b.start_on < a.end_on) AND (b.end_on IS NULL OR b.end_on > a.start_on))
           AS overlaps,
       EXISTS (SELECT 1 FROM employee e WHERE e.id = a.employee_id) AS known_employee
FROM a"""

SCHEDULE_HOURS_PARSE = """
SELECT CAST(owner_id AS INTEGER) AS schedule_id, CAST(day_number AS INTEGER) AS day_number,
       CAST(split_part(arg_min(begin_at, id), ':', 1) AS INTEGER) * 60
         + CAST(split_part(arg_min(begin_at, id), ':', 2) AS INTEGER) AS begin_minute,
       CAST(split_part(arg_min(end_at, id), ':', 1) AS INTEGER) * 60
         + CAST(split_part(arg_min(end_at, id), ':', 2) AS INTEGER) AS end_minute,
       coalesce(end_minute < begin_minute, false) AS crosses_midnight,
       CAST(count(*) AS BIGINT) AS duplicate_rows,
       owner_id IN (SELECT id FROM work_schedule) AS known_schedule
FROM work_schedule_day_hour GROUP BY owner_id, day_number"""

# ------------------------------------------------------------ visit level

_WHOLE_LOG = replace(STANDARD, start=None, end=None, roster_on=dt.date(2024, 3, 31))

RESOLVE_SCHEDULE = "WITH " + roster_sql(STANDARD) + """
s AS (
    SELECT DISTINCT l.id, l.employee_id, CAST(l.event_at - INTERVAL 7 HOUR AS DATE) AS wd, r.work_schedule_id
    FROM employee_turnstile_log l JOIN roster r ON r.employee_id = l.employee_id
)
SELECT CAST(s.id AS BIGINT) AS id, CAST(s.employee_id AS BIGINT) AS employee_id, s.wd AS work_day,
       CAST(coalesce(h.begin_min, 540) AS INTEGER) AS begin_minute,
       CAST(coalesce(h.end_min, 1080) AS INTEGER) AS end_minute,
       CAST(h.end_min AS INTEGER) AS raw_end_minute, h.owner_id IS NOT NULL AS has_schedule_row
FROM s LEFT JOIN hrs h ON h.owner_id = s.work_schedule_id AND h.day_number = isodow(s.wd)"""

_CLIPPED = """
SELECT CAST(employee_id AS BIGINT) AS employee_id, wd AS work_day, CAST(pos AS INTEGER) AS seq,
       en AS enter_at, ex AS exit_at, CAST(cen AS INTEGER) AS clipped_enter_minute,
       CAST(cex AS INTEGER) AS clipped_exit_minute"""

CLIP_TO_SCHEDULE = attendance_sql(_WHOLE_LOG) + "\nx AS (SELECT 1)" + _CLIPPED + "\nFROM cands"
VALID_VISITS = attendance_sql(_WHOLE_LOG) + "\nx AS (SELECT 1)" + _CLIPPED + "\nFROM valid"
VISIT_MINUTES = attendance_sql(_WHOLE_LOG) + """
x AS (SELECT 1)
SELECT CAST(employee_id AS BIGINT) AS employee_id, wd AS work_day, CAST(pos AS INTEGER) AS seq,
       CAST(pm AS INTEGER) AS period_minute, CAST(ps AS INTEGER) AS period_minute_schedule
FROM valid"""
DEDUCT_LUNCH = attendance_sql(replace(_WHOLE_LOG, lunch=True)) + """
x AS (SELECT 1)
SELECT CAST(employee_id AS BIGINT) AS employee_id, wd AS work_day, CAST(pos AS INTEGER) AS seq,
       CAST(pm AS INTEGER) AS period_minute, CAST(ps AS INTEGER) AS period_minute_schedule
FROM valid"""
LATE_VISITS = attendance_sql(replace(_WHOLE_LOG, start_override=540)) + f"""
x AS (SELECT 1)
SELECT CAST(employee_id AS BIGINT) AS employee_id, wd AS work_day, CAST(pos AS INTEGER) AS seq,
       en AS enter_at, ex AS exit_at
FROM valid WHERE {_tod('en')} > 540"""
CLOSE_LONE_ENTRIES = attendance_sql(_WHOLE_LOG) + """
x AS (SELECT 1)
SELECT CAST(employee_id AS BIGINT) AS employee_id, wd AS work_day, en AS enter_at,
       CASE WHEN wd < DATE '2024-03-31' THEN ex END AS exit_at,
       CAST(CASE WHEN wd < DATE '2024-03-31' THEN cex END AS INTEGER) AS clipped_exit_minute
FROM cands WHERE lone"""
ACCRUE_LIVE_VISITS = "WITH " + swipes_sql(replace(STANDARD, start=dt.date(2024, 3, 25), end=dt.date(2024, 3, 25),
                                                  roster_only=False)) + pairing_sql() + """
x AS (SELECT 1)
SELECT CAST(employee_id AS BIGINT) AS employee_id, wd AS work_day, en AS enter_at,
       TIMESTAMP '2024-03-25 12:00:00' AS exit_at, CAST(NULL AS TIMESTAMP) AS shown_exit_at,
       720 AS clipped_exit_minute,
       CAST(date_diff('minute', en, TIMESTAMP '2024-03-25 12:00:00') AS INTEGER) AS minutes
FROM v0 WHERE lone"""
SUMMARIZE_DAYS = attendance_sql(_WHOLE_LOG) + _days_sql() + """
SELECT CAST(employee_id AS BIGINT) AS employee_id, wd AS work_day, first_en AS first_enter_at, last_ex AS last_exit_at,
       CAST(first_cen AS INTEGER) AS first_enter_minute_schedule, CAST(last_cex AS INTEGER) AS last_exit_minute_schedule,
       CAST(pm AS INTEGER) AS period_minute, CAST(ps AS INTEGER) AS period_minute_schedule,
       CAST(total AS INTEGER) AS period_minute_total, CAST(enter_count AS BIGINT) AS enter_count,
       CAST(exit_count AS BIGINT) AS exit_count
FROM days"""
FORMAT_REPORT = attendance_sql(_WHOLE_LOG) + _days_sql() + f"""
SELECT CAST(employee_id AS BIGINT) AS employee_id, {_fmt_date('wd')} AS event_on, dayname(wd) AS week_day,
       {_fmt_clock('first_en')} AS enter_at, {_fmt_clock('last_ex')} AS exit_at,
       {_fmt_minutes('first_cen')} AS enter_at_schedule, {_fmt_minutes('last_cex')} AS exit_at_schedule,
       CAST(pm AS INTEGER) AS period_minute, CAST(ps AS INTEGER) AS period_minute_schedule,
       CAST(total AS INTEGER) AS period_minute_total, CAST(enter_count AS BIGINT) AS enter_count,
       CAST(exit_count AS BIGINT) AS exit_count
FROM days"""

# ------------------------------------------------------------- analytics

_DAYS = attendance_sql(STANDARD) + _days_sql() + ","
_ALL_ASSIGNED = replace(STANDARD, roster_test="any")

MONTHLY_EMPLOYEE_TOTALS = _DAYS + """
x AS (SELECT 1)
SELECT CAST(employee_id AS BIGINT) AS employee_id, strftime(wd, '%Y-%m') AS month,
       CAST(count(*) AS BIGINT) AS days_present, CAST(sum(pm) AS BIGINT) AS period_minute,
       CAST(sum(ps) AS BIGINT) AS period_minute_schedule
FROM days GROUP BY ALL"""



def _monthly_totals_before(moment: str) -> str:
    return MONTHLY_EMPLOYEE_TOTALS.replace(_DAYS, attendance_sql(replace(STANDARD, log_filter=f"l.loaded_at < TIMESTAMP '{moment}'")) + _days_sql() + ",")


# Totals after each run; their differences from run to run are the changes.
MONTHLY_TOTALS_FROM_CHANGES = f"""
WITH after_run AS (
    SELECT DATE '2024-02-01' AS run_on, * FROM ({_monthly_totals_before('2024-02-01')})
    UNION ALL SELECT DATE '2024-03-01', * FROM ({_monthly_totals_before('2024-03-01')})
    UNION ALL SELECT DATE '2024-04-01', * FROM ({_monthly_totals_before('2024-04-01')})
    UNION ALL SELECT DATE '2024-04-08', * FROM ({MONTHLY_EMPLOYEE_TOTALS})
),
grid AS (
    SELECT r.run_on, k.employee_id, k.month, coalesce(a.days_present, 0) AS d, coalesce(a.period_minute, 0) AS m,
           coalesce(a.period_minute_schedule, 0) AS s
    FROM (SELECT DISTINCT run_on FROM after_run) r CROSS JOIN (SELECT DISTINCT employee_id, month FROM after_run) k
    LEFT JOIN after_run a ON a.run_on = r.run_on AND a.employee_id = k.employee_id AND a.month = k.month
)
SELECT run_on, employee_id, month, d - lag(d, 1, 0) OVER w AS days_change, m - lag(m, 1, 0) OVER w AS minute_change,
       s - lag(s, 1, 0) OVER w AS minute_schedule_change
FROM grid
WINDOW w AS (PARTITION BY employee_id, month ORDER BY run_on)
QUALIFY days_change <> 0 OR minute_change <> 0 OR minute_schedule_change <> 0"""

WEEKLY_HOURS_BY_EMPLOYEE = _DAYS + """
x AS (SELECT 1)
SELECT CAST(employee_id AS BIGINT) AS employee_id, strftime(wd, '%G-W%V') AS iso_week,
       CAST(sum(pm) AS BIGINT) AS minutes, CAST(count(*) AS BIGINT) AS days
FROM days GROUP BY ALL"""

OVERTIME_MINUTES = _DAYS + """
x AS (SELECT 1)
SELECT CAST(employee_id AS BIGINT) AS employee_id, wd AS work_day,
       CAST(greatest(pm - ps, 0) AS INTEGER) AS overtime, CAST(greatest(ps - pm, 0) AS INTEGER) AS undertime
FROM days"""

EARLY_DEPARTURE_DAYS = _DAYS + f"""
ends AS (
    SELECT d.*, coalesce(h.end_min, 1080) AS end_minute
    FROM days d JOIN roster r ON r.employee_id = d.employee_id
    LEFT JOIN hrs h ON h.owner_id = r.work_schedule_id AND h.day_number = isodow(d.wd)
)
SELECT CAST(employee_id AS BIGINT) AS employee_id, wd AS work_day, {_fmt_clock('last_ex')} AS exit_at,
       CAST(end_minute AS INTEGER) AS end_minute, CAST(end_minute - {_tod('last_ex')} AS INTEGER) AS minutes_early
FROM ends
WHERE last_ex IS NOT NULL AND CAST(last_ex AS DATE) = wd AND {_tod('last_ex')} < end_minute"""

ORGANIZATION_DAILY_HEADCOUNT = _DAYS + """
size AS (SELECT organization_id, count(*) AS roster_size FROM roster GROUP BY organization_id),
present AS (
    SELECT r.organization_id, d.wd, count(DISTINCT d.employee_id) AS present
    FROM days d JOIN roster r ON r.employee_id = d.employee_id GROUP BY ALL
)
SELECT CAST(p.organization_id AS INTEGER) AS organization_id, p.wd AS work_day, CAST(p.present AS BIGINT) AS present,
       CAST(s.roster_size AS BIGINT) AS roster_size, CAST(s.roster_size - p.present AS BIGINT) AS absent
FROM present p JOIN size s ON s.organization_id IS NOT DISTINCT FROM p.organization_id"""

LATE_ARRIVAL_RANKING = _DAYS + f"""
late AS (
    SELECT r.organization_id, d.employee_id, count(*) AS late_days
    FROM days d JOIN roster r ON r.employee_id = d.employee_id
    WHERE {_tod('d.first_en')} > 540 GROUP BY ALL
)
SELECT CAST(organization_id AS INTEGER) AS organization_id, CAST(rank AS INTEGER) AS rank,
       CAST(employee_id AS BIGINT) AS employee_id, CAST(late_days AS BIGINT) AS late_days
FROM (SELECT *, row_number() OVER (PARTITION BY organization_id ORDER BY late_days DESC, employee_id) AS rank
      FROM late) WHERE rank <= 10"""

_WORKDAYS = _DAYS + """
cal AS (SELECT CAST(d AS DATE) AS d FROM generate_series(DATE '2024-01-01', DATE '2024-03-31', INTERVAL 1 DAY) g(d)),
wdays AS (
    SELECT r.employee_id, c.d,
           NOT EXISTS (SELECT 1 FROM days x WHERE x.employee_id = r.employee_id AND x.wd = c.d) AS absent
    FROM roster r JOIN cal c ON c.d >= r.start_on
    WHERE EXISTS (SELECT 1 FROM hrs h WHERE h.owner_id = r.work_schedule_id AND h.day_number = isodow(c.d))
),"""

ABSENCE_DAYS = _WORKDAYS + """
x AS (SELECT 1)
SELECT CAST(employee_id AS BIGINT) AS employee_id, d AS work_day, dayname(d) AS week_day FROM wdays WHERE absent"""

ABSENCE_STREAKS = _WORKDAYS + """
numbered AS (SELECT *, row_number() OVER (PARTITION BY employee_id ORDER BY d) AS rn FROM wdays),
islands AS (
    SELECT *, rn - row_number() OVER (PARTITION BY employee_id ORDER BY d) AS grp FROM numbered WHERE absent
)
SELECT CAST(employee_id AS BIGINT) AS employee_id, min(d) AS first_day, max(d) AS last_day,
       CAST(count(*) AS BIGINT) AS days
FROM islands GROUP BY employee_id, grp"""

POSITION_ATTENDANCE_SUMMARY = _DAYS + """
x AS (SELECT 1)
SELECT CAST(r.position_id AS INTEGER) AS position_id, p.position_name,
       CAST(count(DISTINCT r.employee_id) AS BIGINT) AS employees,
       CAST((SELECT count(*) FROM days d JOIN roster r2 ON r2.employee_id = d.employee_id
             WHERE r2.position_id = r.position_id) AS BIGINT) AS days_present,
       (SELECT avg(d.pm) FROM days d JOIN roster r2 ON r2.employee_id = d.employee_id
        WHERE r2.position_id = r.position_id) AS avg_period_minute,
       CAST(count(DISTINCT r.employee_id) FILTER (
           WHERE NOT EXISTS (SELECT 1 FROM sw s WHERE s.employee_id = r.employee_id)) AS BIGINT) AS absent_employees
FROM roster r LEFT JOIN pos p ON p.position_id = r.position_id
GROUP BY r.position_id, p.position_name"""

ATTENDANCE_CALENDAR_PIVOT = _DAYS + """
feb AS (SELECT * FROM days WHERE wd BETWEEN DATE '2024-02-01' AND DATE '2024-02-29')
SELECT CAST(r.employee_id AS BIGINT) AS employee_id, """ + ", ".join(
    f"CAST(max(CASE WHEN day(f.wd) = {i} THEN f.pm END) AS INTEGER) AS d{i:02d}" for i in range(1, 30)) + """,
       CAST(sum(f.pm) AS BIGINT) AS total
FROM roster r LEFT JOIN feb f ON f.employee_id = r.employee_id GROUP BY r.employee_id"""

CONTINUOUS_PRESENCE_SPANS = attendance_sql(STANDARD) + """
ordered AS (
    SELECT employee_id, en, ex,
           max(ex) OVER (PARTITION BY employee_id ORDER BY en, ex
                         ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_end
    FROM valid
),
grouped AS (
    SELECT *, sum(CASE WHEN prev_end IS NULL OR en > prev_end THEN 1 ELSE 0 END)
                OVER (PARTITION BY employee_id ORDER BY en, ex ROWS UNBOUNDED PRECEDING) AS grp
    FROM ordered
)
SELECT CAST(employee_id AS BIGINT) AS employee_id, min(en) AS span_start, max(ex) AS span_end,
       CAST(count(*) AS BIGINT) AS visits, CAST(date_diff('minute', min(en), max(ex)) AS BIGINT) AS minutes
FROM grouped GROUP BY employee_id, grp"""

NIGHT_SHIFT_VISITS = attendance_sql(_ALL_ASSIGNED) + """
x AS (SELECT 1)
SELECT CAST(employee_id AS BIGINT) AS employee_id, wd AS work_day, en AS enter_at, ex AS exit_at,
       CAST(date_diff('minute', en, CAST(CAST(en AS DATE) + 1 AS TIMESTAMP)) AS INTEGER) AS minutes_before_midnight,
       CAST(pm - date_diff('minute', en, CAST(CAST(en AS DATE) + 1 AS TIMESTAMP)) AS INTEGER) AS minutes_after_midnight
FROM valid WHERE CAST(ex AS DATE) > CAST(en AS DATE)"""

UNPAIRED_SWIPES = attendance_sql(_ALL_ASSIGNED) + """
used AS (SELECT employee_id, wd, en AS m FROM valid UNION SELECT employee_id, wd, ex FROM valid)
SELECT CAST(s.id AS BIGINT) AS id, CAST(s.employee_id AS BIGINT) AS employee_id, s.wd AS work_day, s.event_at,
       CAST(s.dir AS INTEGER) AS direction,
       CASE WHEN EXISTS (SELECT 1 FROM sw e WHERE e.employee_id = s.employee_id AND e.tm = s.tm AND e.dir = s.dir
                           AND (e.event_at < s.event_at OR (e.event_at = s.event_at AND e.id < s.id)))
            THEN 'double' ELSE 'unmatched' END AS reason
FROM sw s
WHERE s.dir IN (1, 2)
  AND NOT EXISTS (SELECT 1 FROM used u WHERE u.employee_id = s.employee_id AND u.wd = s.wd AND u.m = s.tm)"""

LONE_ENTRY_OUTCOMES = attendance_sql(_ALL_ASSIGNED) + """
x AS (SELECT 1)
SELECT CAST(employee_id AS BIGINT) AS employee_id, wd AS work_day, en AS enter_at, ex AS exit_at,
       CASE WHEN wd > DATE '2024-03-31' THEN 'future' WHEN wd = DATE '2024-03-31' THEN 'live'
            WHEN t < raw_end THEN 'schedule_end' WHEN raw_end < t AND t < 1080 THEN 'office_close'
            ELSE 'dropped' END AS outcome
FROM v2 WHERE lone"""

DETAIL_SUMMARY_RECONCILIATION = f"""
WITH s AS ({attendance_sql(STANDARD) + _days_sql()} SELECT employee_id, wd, pm FROM days),
d AS ({attendance_sql(replace(STANDARD, dedupe=True))}
      x AS (SELECT 1) SELECT employee_id, wd, sum(coalesce(pm, 0)) AS pm FROM cands
      WHERE ex IS NULL OR en <> ex GROUP BY employee_id, wd)
SELECT CAST(coalesce(s.employee_id, d.employee_id) AS BIGINT) AS employee_id, coalesce(s.wd, d.wd) AS work_day,
       CAST(s.pm AS INTEGER) AS summary_minutes, CAST(d.pm AS BIGINT) AS detail_minutes
FROM s FULL JOIN d ON s.employee_id = d.employee_id AND s.wd = d.wd
WHERE s.pm IS DISTINCT FROM d.pm"""

DOUBLE_SWIPE_REPORT = """
WITH s AS (
    SELECT DISTINCT id, employee_id, CAST(event_at - INTERVAL 7 HOUR AS DATE) AS wd,
           date_trunc('minute', event_at) AS tm, employee_turnstile_log_type_id AS dir
    FROM employee_turnstile_log WHERE employee_id IS NOT NULL
),
g AS (SELECT employee_id, wd, tm, dir, count(*) AS n FROM s GROUP BY ALL)
SELECT CAST(employee_id AS BIGINT) AS employee_id, wd AS work_day, CAST(sum(n) AS BIGINT) AS swipes,
       CAST(sum(n) - count(*) AS BIGINT) AS removed
FROM g GROUP BY employee_id, wd HAVING sum(n) - count(*) > 0"""

ORPHAN_CARD_REPORT = """
SELECT CAST(employee_id AS BIGINT) AS employee_id, CAST(count(DISTINCT id) AS BIGINT) AS swipes,
       min(event_at) AS first_event_at, max(event_at) AS last_event_at,
       CAST(count(DISTINCT CAST(event_at - INTERVAL 7 HOUR AS DATE)) AS BIGINT) AS days
FROM employee_turnstile_log l
WHERE employee_id IS NULL OR NOT EXISTS (SELECT 1 FROM employee e WHERE e.id = l.employee_id)
GROUP BY employee_id"""

SWIPE_PATTERN_PROFILE = "WITH " + swipes_sql(_ALL_SWIPES) + """
num AS (
    SELECT *, row_number() OVER (PARTITION BY employee_id, wd ORDER BY event_at, id) AS pos,
           count(*) OVER (PARTITION BY employee_id, wd) AS n,
           row_number() OVER (PARTITION BY employee_id, wd, tm, dir ORDER BY event_at, id) AS k
    FROM sw
),
pairs AS (
    SELECT a.*, b.dir AS ndir, b.id IS NOT NULL AS has_next
    FROM num a LEFT JOIN num b ON b.employee_id = a.employee_id AND b.wd = a.wd AND b.pos = a.pos + 1
)
SELECT wd AS work_day, CAST(count(DISTINCT employee_id) AS BIGINT) AS employee_days,
       CAST(count(*) FILTER (WHERE dir = 1 AND ndir = 2) AS BIGINT) AS in_out,
       CAST(count(*) FILTER (WHERE dir = 1 AND ndir = 1) AS BIGINT) AS in_in,
       CAST(count(*) FILTER (WHERE dir = 2 AND pos >= 2 AND ndir = 2) AS BIGINT) AS out_out,
       CAST(count(*) FILTER (WHERE n = 1 AND dir = 1) AS BIGINT) AS lone_in,
       CAST(count(*) FILTER (WHERE dir IS NULL OR dir NOT IN (1, 2)) AS BIGINT) AS other,
       CAST(count(*) FILTER (WHERE hour(event_at) * 60 + minute(event_at) < 420) AS BIGINT) AS before_cutoff,
       CAST(count(*) FILTER (WHERE k > 1) AS BIGINT) AS same_minute
FROM pairs GROUP BY wd"""

HOURLY_ON_SITE_COUNT = attendance_sql(STANDARD) + """
hours AS (
    SELECT v.employee_id, unnest(generate_series(date_trunc('hour', v.en), date_trunc('hour', v.ex - INTERVAL 1 MINUTE),
                                                 INTERVAL 1 HOUR)) AS h
    FROM valid v
)
SELECT CAST(r.organization_id AS INTEGER) AS organization_id, CAST(h AS DATE) AS date,
       CAST(hour(h) AS INTEGER) AS hour, CAST(count(DISTINCT h.employee_id) AS BIGINT) AS on_site
FROM hours h JOIN roster r ON r.employee_id = h.employee_id GROUP BY ALL"""

PEAK_OCCUPANCY = attendance_sql(STANDARD) + """
minutes AS (
    SELECT DISTINCT employee_id, unnest(generate_series(en, ex - INTERVAL 1 MINUTE, INTERVAL 1 MINUTE)) AS m FROM valid WHERE ex > en
),
present AS (
    SELECT e.organization_id, CAST(m AS DATE) AS d, m, count(*) AS n FROM minutes JOIN employee e ON e.id = employee_id GROUP BY ALL
),
peaks AS (SELECT *, max(n) OVER (PARTITION BY organization_id, d) AS peak FROM present)
SELECT CAST(organization_id AS INTEGER) AS organization_id, d AS date, CAST(peak AS BIGINT) AS peak, min(m) AS peak_at,
       CAST(count(*) AS BIGINT) AS peak_minutes
FROM peaks WHERE n = peak GROUP BY ALL"""

UNUSUAL_ARRIVALS = """
WITH a AS (
    SELECT employee_id, CAST(event_at - INTERVAL 5 HOUR AS DATE) AS d, date_trunc('minute', min(event_at)) AS came,
           CAST(date_diff('minute', CAST(d AS TIMESTAMP), came) AS DOUBLE) AS m
    FROM employee_turnstile_log WHERE employee_id IS NOT NULL AND employee_turnstile_log_type_id = 1 GROUP BY employee_id, d
),
h AS (
    SELECT a.employee_id, a.d, a.came, a.m, list(b.m) AS past, median(b.m) AS usual
    FROM a JOIN a b ON b.employee_id = a.employee_id AND b.d < a.d AND b.d >= a.d - 28 GROUP BY ALL HAVING count(*) >= 10
),
s AS (SELECT *, list_median(list_transform(past, lambda x: abs(x - usual))) AS spread, m - usual AS deviation FROM h)
SELECT employee_id, d AS work_day, came AS arrived_at, usual AS usual_minute, spread, deviation
FROM s WHERE abs(deviation) > 30 AND abs(deviation) > 5 * spread"""

OVERSTAY_ALERTS = """
WITH s AS (
    SELECT DISTINCT id, employee_id AS e, event_at AS at_, employee_turnstile_log_type_id AS dir FROM employee_turnstile_log
    WHERE employee_id IS NOT NULL AND employee_turnstile_log_type_id IN (1, 2)
),
p AS (SELECT *, lag(dir) OVER w AS was, lag(at_) OVER w AS before FROM s WINDOW w AS (PARTITION BY e ORDER BY at_, id)),
outs AS (SELECT e, id, at_ FROM s WHERE dir = 2)
SELECT DISTINCT e AS employee_id, at_ AS entered_at, at_ + INTERVAL 14 HOUR AS alert_at FROM p
WHERE dir = 1 AND (was IS NULL OR was = 2 OR before < at_ - INTERVAL 14 HOUR)
  AND at_ + INTERVAL 14 HOUR <= (SELECT max(event_at) FROM employee_turnstile_log)
  AND NOT EXISTS (SELECT 1 FROM outs o WHERE o.e = p.e AND o.at_ <= p.at_ + INTERVAL 14 HOUR
                  AND (o.at_ > p.at_ OR (o.at_ = p.at_ AND o.id > p.id)))"""

ASSIGNMENT_TIMELINE = """
WITH a AS (
    SELECT DISTINCT *, coalesce(end_on, DATE '2200-01-01') AS until FROM employee_manage
    WHERE is_deleted = false AND (end_on IS NULL OR end_on > start_on)
),
cuts AS (SELECT employee_id, start_on AS d FROM a UNION SELECT employee_id, until FROM a),
steps AS (SELECT employee_id, d, lead(d) OVER (PARTITION BY employee_id ORDER BY d) AS next_d FROM cuts),
held AS (
    SELECT s.*, (SELECT max({'s': a.start_on, 'p': a.position_id, 'w': a.work_schedule_id}) FROM a
                 WHERE a.employee_id = s.employee_id AND a.start_on <= s.d AND a.until > s.d) AS best
    FROM steps s WHERE next_d IS NOT NULL
),
runs AS (
    SELECT *, row_number() OVER (PARTITION BY employee_id ORDER BY d)
              - row_number() OVER (PARTITION BY employee_id, best.p, best.w ORDER BY d) AS run FROM held
)
SELECT employee_id, min(d) AS valid_from, nullif(max(next_d), DATE '2200-01-01') AS valid_to,
       CAST(best.p AS INTEGER) AS position_id, CAST(best.w AS INTEGER) AS work_schedule_id
FROM runs GROUP BY employee_id, best.p, best.w, run"""

EMPLOYEE_DIRECTORY = "WITH " + roster_sql(STANDARD) + """
x AS (SELECT 1)
SELECT CAST(r.employee_id AS BIGINT) AS employee_id, r.employee_name, CAST(r.organization_id AS INTEGER) AS organization_id,
       CAST(r.position_id AS INTEGER) AS position_id, p.position_name, CAST(r.work_schedule_id AS INTEGER) AS work_schedule_id,
       (SELECT min(w.name) FROM work_schedule w WHERE w.id = r.work_schedule_id) AS schedule_name, r.start_on
FROM roster r LEFT JOIN pos p ON p.position_id = r.position_id"""

_CLASSIFIED = """
WITH l AS (SELECT DISTINCT * FROM employee_turnstile_log),
c AS (
    SELECT l.*, CASE WHEN l.employee_id IS NULL THEN 'no_employee'
                     WHEN NOT EXISTS (SELECT 1 FROM employee e WHERE e.id = l.employee_id) THEN 'unknown_employee'
                     WHEN l.employee_turnstile_log_type_id IS NULL OR l.employee_turnstile_log_type_id NOT IN (1, 2, 3)
                         THEN 'bad_type' END AS reason
    FROM l
)"""

SWIPE_LOG_INGEST = _CLASSIFIED + """
SELECT id, employee_id, event_at, event_on, employee_turnstile_log_type_id, loaded_at,
       CAST(event_at - INTERVAL 7 HOUR AS DATE) AS work_day
FROM c WHERE reason IS NULL"""

SWIPE_QUARANTINE = _CLASSIFIED + """
SELECT id, employee_id, event_at, reason FROM c WHERE reason IS NOT NULL"""

ATTENDANCE_PERIOD_PUBLISH = "\nUNION ALL\n".join(
    f"SELECT '{m}' AS period_month, * FROM ({summary_sql(replace(STANDARD, start=a, end=b))})"
    for m, a, b in (("2024-01", dt.date(2024, 1, 1), dt.date(2024, 1, 31)),
                    ("2024-02", dt.date(2024, 2, 1), dt.date(2024, 2, 29)),
                    ("2024-03", dt.date(2024, 3, 1), dt.date(2024, 3, 31))))


def _month_outcomes(label: str, start: dt.date, end: dt.date) -> str:
    day = "CAST(l.event_at - INTERVAL 7 HOUR AS DATE)"
    return f"""
SELECT '{label}' AS period_month, * FROM ({attendance_sql(replace(STANDARD, start=start, end=end))}
ends AS (SELECT employee_id, wd, en AS tm FROM valid UNION SELECT employee_id, wd, ex FROM valid),
month_rows AS (
    SELECT l.*, {day} AS wd, row_number() OVER (PARTITION BY l.id) AS copy_number
    FROM employee_turnstile_log l WHERE {day} BETWEEN {_d(start)} AND {_d(end)}
),
judged AS (
    SELECT m.employee_id,
           CASE WHEN copy_number > 1 THEN 'copy'
                WHEN m.employee_id IS NULL THEN 'no_employee'
                WHEN m.employee_id NOT IN (SELECT id FROM employee) THEN 'unknown_employee'
                WHEN employee_turnstile_log_type_id IS NULL OR employee_turnstile_log_type_id NOT IN (1, 2, 3) THEN 'bad_type'
                WHEN m.employee_id NOT IN (SELECT employee_id FROM roster) THEN 'not_on_roster'
                WHEN employee_turnstile_log_type_id = 3 THEN 'other_passage'
                WHEN x.tm IS NOT NULL THEN 'used' ELSE 'unused' END AS outcome
    FROM month_rows m LEFT JOIN ends x ON x.employee_id = m.employee_id AND x.wd = m.wd AND x.tm = date_trunc('minute', m.event_at)
)
SELECT outcome, CAST(count(*) AS BIGINT) AS log_rows, CAST(count(DISTINCT employee_id) AS BIGINT) AS employees
FROM judged GROUP BY outcome)"""


ATTENDANCE_MONTH_CLOSE = "\nUNION ALL\n".join(
    _month_outcomes(m, a, b) for m, a, b in (("2024-01", dt.date(2024, 1, 1), dt.date(2024, 1, 31)),
                                             ("2024-02", dt.date(2024, 2, 1), dt.date(2024, 2, 29)),
                                             ("2024-03", dt.date(2024, 3, 1), dt.date(2024, 3, 31))))

STREAMING_DAILY_MINUTES = "WITH " + swipes_sql(_ALL_SWIPES) + pairing_sql() + """
valid_pairs AS (SELECT * FROM v0 WHERE en IS NOT NULL AND ex IS NOT NULL AND en <> ex)
SELECT CAST(employee_id AS BIGINT) AS employee_id, wd AS work_day,
       CAST(sum(date_diff('minute', en, ex)) AS INTEGER) AS period_minute, CAST(count(*) AS BIGINT) AS enter_count,
       min(en) AS first_enter_at, max(ex) AS last_exit_at
FROM valid_pairs GROUP BY employee_id, wd"""

LIVE_PRESENCE_STREAM = """
SELECT CAST(employee_id AS BIGINT) AS employee_id,
       arg_max(event_at, (event_at, id)) AS last_event_at,
       CAST(arg_max(employee_turnstile_log_type_id, (event_at, id)) AS INTEGER) AS last_direction,
       arg_max(employee_turnstile_log_type_id, (event_at, id)) = 1 AS on_site
FROM employee_turnstile_log l
WHERE employee_turnstile_log_type_id IN (1, 2) AND EXISTS (SELECT 1 FROM employee e WHERE e.id = l.employee_id)
GROUP BY employee_id"""

_LATE = "l.loaded_at > l.event_at + INTERVAL 1 HOUR"
LATE_SWIPE_IMPACT = f"""
WITH b AS ({summary_sql(replace(STANDARD, log_filter="NOT (" + _LATE + ")"))}),
a AS ({summary_sql(STANDARD)}),
late AS (
    SELECT employee_id, strftime(CAST(event_at - INTERVAL 7 HOUR AS DATE), '%d.%m.%Y') AS event_on, count(*) AS n
    FROM (SELECT DISTINCT * FROM employee_turnstile_log) l
    WHERE employee_id IS NOT NULL AND {_LATE}
      AND CAST(event_at - INTERVAL 7 HOUR AS DATE) BETWEEN DATE '2024-01-01' AND DATE '2024-03-31'
    GROUP BY ALL
),
j AS (
    SELECT coalesce(b.employee_id, a.employee_id) AS employee_id, coalesce(b.event_on, a.event_on) AS event_on,
           b.period_minute AS pb, a.period_minute AS pa, b.enter_count AS eb, a.enter_count AS ea,
           (b.employee_id IS NULL) OR (a.employee_id IS NULL)
           OR (b.employee_name, b.position_id, b.position_name, b.start_on, b.week_day, b.enter_at, b.exit_at,
               b.enter_at_schedule, b.exit_at_schedule, b.period_minute, b.period_minute_schedule,
               b.period_minute_total, b.enter_count, b.exit_count)
              IS DISTINCT FROM
              (a.employee_name, a.position_id, a.position_name, a.start_on, a.week_day, a.enter_at, a.exit_at,
               a.enter_at_schedule, a.exit_at_schedule, a.period_minute, a.period_minute_schedule,
               a.period_minute_total, a.enter_count, a.exit_count) AS changed
    FROM b FULL JOIN a ON a.employee_id = b.employee_id AND a.event_on IS NOT DISTINCT FROM b.event_on
)
SELECT CAST(j.employee_id AS BIGINT) AS employee_id, j.event_on, CAST(pb AS INTEGER) AS period_minute_before,
       CAST(pa AS INTEGER) AS period_minute_after, CAST(eb AS BIGINT) AS enter_count_before,
       CAST(ea AS BIGINT) AS enter_count_after, CAST(coalesce(late.n, 0) AS BIGINT) AS late_swipes
FROM j LEFT JOIN late ON late.employee_id = j.employee_id AND late.event_on = j.event_on
WHERE changed"""

GATE_TRAFFIC_PROFILE = """
SELECT CAST(hour(event_at) AS INTEGER) AS hour, CAST(employee_turnstile_log_type_id AS INTEGER) AS direction,
       CAST(count(DISTINCT id) AS BIGINT) AS swipes, CAST(count(DISTINCT employee_id) AS BIGINT) AS employees
FROM employee_turnstile_log GROUP BY ALL"""

QUERIES: dict[str, str] = {
    "gate_traffic_profile": GATE_TRAFFIC_PROFILE,
    "monthly_employee_totals": MONTHLY_EMPLOYEE_TOTALS,
    "monthly_totals_from_changes": MONTHLY_TOTALS_FROM_CHANGES,
    "attendance_month_close": ATTENDANCE_MONTH_CLOSE,
    "weekly_hours_by_employee": WEEKLY_HOURS_BY_EMPLOYEE,
    "overtime_minutes": OVERTIME_MINUTES,
    "early_departure_days": EARLY_DEPARTURE_DAYS,
    "organization_daily_headcount": ORGANIZATION_DAILY_HEADCOUNT,
    "late_arrival_ranking": LATE_ARRIVAL_RANKING,
    "absence_days": ABSENCE_DAYS,
    "absence_streaks": ABSENCE_STREAKS,
    "position_attendance_summary": POSITION_ATTENDANCE_SUMMARY,
    "attendance_calendar_pivot": ATTENDANCE_CALENDAR_PIVOT,
    "continuous_presence_spans": CONTINUOUS_PRESENCE_SPANS,
    "night_shift_visits": NIGHT_SHIFT_VISITS,
    "unpaired_swipes": UNPAIRED_SWIPES,
    "lone_entry_outcomes": LONE_ENTRY_OUTCOMES,
    "detail_summary_reconciliation": DETAIL_SUMMARY_RECONCILIATION,
    "double_swipe_report": DOUBLE_SWIPE_REPORT,
    "orphan_card_report": ORPHAN_CARD_REPORT,
    "swipe_pattern_profile": SWIPE_PATTERN_PROFILE,
    "hourly_on_site_count": HOURLY_ON_SITE_COUNT,
    "employee_directory": EMPLOYEE_DIRECTORY,
    "peak_occupancy": PEAK_OCCUPANCY,
    "unusual_arrivals": UNUSUAL_ARRIVALS,
    "assignment_timeline": ASSIGNMENT_TIMELINE,
    "swipe_log_ingest": SWIPE_LOG_INGEST,
    "swipe_quarantine": SWIPE_QUARANTINE,
    "swipe_log_merge": SWIPE_LOG_INGEST,
    "attendance_incremental_refresh": DAILY_ATTENDANCE,
    "attendance_period_publish": ATTENDANCE_PERIOD_PUBLISH,
    "late_swipe_impact": LATE_SWIPE_IMPACT,
    "daily_attendance": DAILY_ATTENDANCE,
    "deduped_daily_attendance": DEDUPED_DAILY_ATTENDANCE,
    "no_early_raise_attendance": NO_EARLY_RAISE_ATTENDANCE,
    "scheduled_days_only_attendance": SCHEDULED_DAYS_ONLY_ATTENDANCE,
    "employee_name_search_attendance": EMPLOYEE_NAME_SEARCH_ATTENDANCE,
    "late_attendance": LATE_ATTENDANCE,
    "late_attendance_day_scope": LATE_ATTENDANCE_DAY_SCOPE,
    "lunch_adjusted_attendance": LUNCH_ADJUSTED_ATTENDANCE,
    "attendance_table_function": ATTENDANCE_TABLE_FUNCTION,
    "visit_detail": VISIT_DETAIL,
    "closed_visit_detail": CLOSED_VISIT_DETAIL,
    "visit_detail_with_trailing_row": VISIT_DETAIL_WITH_TRAILING_ROW,
    "visit_table_function": VISIT_TABLE_FUNCTION,
    "lunch_adjusted_visits": LUNCH_ADJUSTED_VISITS,
    "calendar_day_visits": CALENDAR_DAY_VISITS,
    "assign_work_day": ASSIGN_WORK_DAY,
    "select_period": SELECT_PERIOD,
    "dedupe_swipes": DEDUPE_SWIPES,
    "sequence_swipes": SEQUENCE_SWIPES,
    "pair_visits": PAIR_VISITS,
    "day_mismatch_audit": DAY_MISMATCH_AUDIT,
    "active_roster": ACTIVE_ROSTER,
    "localize_positions": LOCALIZE_POSITIONS,
    "absent_employees": ABSENT_EMPLOYEES,
    "assignment_overlap_report": ASSIGNMENT_OVERLAP_REPORT,
    "assignment_history": ASSIGNMENT_HISTORY,
    "schedule_hours_parse": SCHEDULE_HOURS_PARSE,
    "resolve_schedule": RESOLVE_SCHEDULE,
    "clip_to_schedule": CLIP_TO_SCHEDULE,
    "valid_visits": VALID_VISITS,
    "visit_minutes": VISIT_MINUTES,
    "deduct_lunch": DEDUCT_LUNCH,
    "late_visits": LATE_VISITS,
    "close_lone_entries": CLOSE_LONE_ENTRIES,
    "accrue_live_visits": ACCRUE_LIVE_VISITS,
    "summarize_days": SUMMARIZE_DAYS,
    "format_report": FORMAT_REPORT,
}
