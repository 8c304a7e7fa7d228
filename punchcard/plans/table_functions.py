"""The daily summary and the visit detail as SQL table functions.

SQL callers get the reports with the argument lists of the attendance system:

    attendance_report(start_date, end_date, org_id, lang_id, start_work_time,
                      end_work_time, employee_fullname, office_in_time,
                      office_out_time, calc_night_hour, is_late [, as_of])
    visit_report(start_date, end_date, org_id, emp_id, start_work_time,
                 end_work_time, office_in_time, office_out_time,
                 calc_night_hour [, as_of])

Dates are DATE values, times of day 'HH:MM' text, ``as_of`` the report clock
(default: now). NULL for the organization, the employee or the name search
means "all"; NULL overrides mean "not overridden". The bodies are plain Spark
SQL over the eight tables registered as temporary views (``punchcard_<table>``), so Catalyst plans
them like the DataFrame reports: the period reaches the log scan as a pushed
range, and pairing is done with window functions over (employee, business
day). On large logs, a busy card's day is ordered in chunks of time.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import SparkSession

from punchcard.functions.joins import row_count
from punchcard.model import Policy, Tables

# Temporary views the function bodies read, one per input table; prefixed so
# they do not replace views of the caller's own.
TABLE_VIEWS = {
    "log": "punchcard_log",
    "employee": "punchcard_employee",
    "person": "punchcard_person",
    "employee_manage": "punchcard_employee_manage",
    "job_position": "punchcard_job_position",
    "position_translate": "punchcard_position_translate",
    "work_schedule": "punchcard_work_schedule",
    "work_schedule_day_hour": "punchcard_work_schedule_day_hour",
}


def _minutes(text: str) -> str:
    """SQL for 'HH:MM[:SS]' text as minutes after midnight."""
    return f"(CAST(split_part({text}, ':', 1) AS INT) * 60 + CAST(split_part({text}, ':', 2) AS INT))"


def _tod(ts: str) -> str:
    return f"(hour({ts}) * 60 + minute({ts}))"


def _day_at(d: str, minutes: str) -> str:
    return f"timestampadd(MINUTE, {minutes}, CAST({d} AS TIMESTAMP_NTZ))"


def _fmt_date(d: str) -> str:
    return f"CASE WHEN {d} IS NOT NULL THEN format_string('%02d.%02d.%04d', day({d}), month({d}), year({d})) END"


def _fmt_clock(ts: str) -> str:
    return (f"CASE WHEN {ts} IS NOT NULL THEN "
            f"format_string('%02d:%02d:%02d', hour({ts}), minute({ts}), second({ts})) END")


def _fmt_minutes(m: str) -> str:
    return (f"CASE WHEN {m} IS NOT NULL THEN "
            f"format_string('%02d:%02d:00', CAST(floor({m} / 60) AS INT), CAST({m} - floor({m} / 60) * 60 AS INT)) END")


WEEKDAYS = "array('Monday', 'Tuesday', 'Wednesday', 'Thursday', 'Friday', 'Saturday', 'Sunday')"

CUT = _minutes("calc_night_hour")
OFFICE_IN = _minutes("office_in_time")
OFFICE_OUT = _minutes("office_out_time")
START_OVR = _minutes("start_work_time")
END_OVR = _minutes("end_work_time")
CLOCK = "coalesce(as_of, CAST(current_timestamp() AS TIMESTAMP_NTZ))"


def _roster(employee_filter: str, name_filter: str, busy_rows: int | None) -> str:
    """The CTEs up to ``dealt``: the period's swipes of the roster, dealt out by
    employee and day. Days with more than ``busy_rows`` swipes are cut into chunks of time."""
    return f"""
live AS (
  SELECT employee_id, id, position_id, work_schedule_id, start_on
  FROM (SELECT DISTINCT * FROM punchcard_employee_manage)
  WHERE start_on < end_date AND (end_on IS NULL OR end_on > end_date) AND is_deleted = false
),
chosen AS (
  SELECT employee_id, a.id AS assignment_id, a.position_id AS position_id,
         a.work_schedule_id AS work_schedule_id, a.start_on AS start_on
  FROM (SELECT employee_id, max(struct(start_on, position_id, work_schedule_id, id)) AS a
        FROM live GROUP BY employee_id)
),
roster AS (
  SELECT c.*, e.organization_id, p.full_name AS employee_name
  FROM chosen c JOIN punchcard_employee e ON e.id = c.employee_id LEFT JOIN punchcard_person p ON p.id = e.person_id
  WHERE (org_id IS NULL OR e.organization_id = org_id){employee_filter}{name_filter}
),
hrs AS (
  SELECT owner_id, day_number, {_minutes('r.begin_at')} AS begin_min, {_minutes('r.end_at')} AS end_min
  FROM (SELECT owner_id, day_number, min(struct(id, begin_at, end_at)) AS r
        FROM punchcard_work_schedule_day_hour GROUP BY owner_id, day_number)
),
sw AS (
  SELECT l.id, l.employee_id, l.event_at, l.employee_turnstile_log_type_id AS dir,
         CAST(timestampadd(MINUTE, -{CUT}, l.event_at) AS DATE) AS wd,
         make_timestamp_ntz(year(l.event_at), month(l.event_at), day(l.event_at), hour(l.event_at),
                            minute(l.event_at), 0) AS tm,
         r.work_schedule_id
  FROM punchcard_log l JOIN roster r ON r.employee_id = l.employee_id
  WHERE l.event_at >= {_day_at('start_date', CUT)} AND l.event_at < {_day_at('date_add(end_date, 1)', CUT)}
),{_dealt(busy_rows)}"""


def _dealt(busy_rows: int | None) -> str:
    if busy_rows is None:
        return """
dealt AS (SELECT /*+ REPARTITION(employee_id, wd) */ * FROM sw),"""
    return f"""
busy AS (
  SELECT employee_id, wd, greatest(1, CAST(floor({1440 * busy_rows} / count(*)) AS INT)) AS width
  FROM sw GROUP BY employee_id, wd HAVING count(*) > {busy_rows}
),
dealt AS (
  SELECT /*+ REPARTITION(employee_id, wd, chunk) */ sw.*,
         coalesce(CAST(floor(timestampdiff(MINUTE, CAST(sw.wd AS TIMESTAMP_NTZ), sw.tm) / b.width) AS INT), -1) AS chunk
  FROM sw LEFT JOIN busy b ON b.employee_id = sw.employee_id AND b.wd = sw.wd
),"""


# What crosses the edges of a busy day's chunks, from one row for each chunk: the swipes
# before it, the day's size, the next swipe and IN after it and the latest OUT before it.
CHUNK_EDGES = """
chunks AS (
  SELECT employee_id, wd, chunk, count(*) AS size, min(struct(event_at, id, tm, dir)) AS head,
         min(CASE WHEN dir = 1 THEN tm END) AS first_in, max(CASE WHEN dir = 2 AND lpos >= 2 THEN tm END) AS tail_out
  FROM placed WHERE chunk >= 0 GROUP BY employee_id, wd, chunk
),
edges AS (
  SELECT employee_id, wd, chunk, coalesce(sum(size) OVER before, 0) AS skipped, sum(size) OVER (PARTITION BY employee_id, wd) AS day_size,
         lead(head.dir) OVER day AS after_dir, lead(head.tm) OVER day AS after_tm,
         lead(first_in) IGNORE NULLS OVER day AS after_in, last(out_tm, true) OVER before AS before_out
  FROM (SELECT *, coalesce(tail_out, CASE WHEN head.dir = 2 AND lag(size) OVER (PARTITION BY employee_id, wd ORDER BY chunk) > 0
                                          THEN head.tm END) AS out_tm FROM chunks)
  WINDOW day AS (PARTITION BY employee_id, wd ORDER BY chunk),
         before AS (PARTITION BY employee_id, wd ORDER BY chunk ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
),
num0 AS (
  SELECT p.*, lpos + coalesce(skipped, 0) AS pos, coalesce(day_size, lsize) AS n, CASE WHEN lpos = lsize THEN after_dir ELSE ldir END AS ndir,
         CASE WHEN lpos = lsize THEN after_tm ELSE ltm END AS ntm, coalesce(lnext_in, after_in) AS next_in, before_out
  FROM placed p LEFT JOIN edges e ON e.employee_id = p.employee_id AND e.wd = p.wd AND e.chunk = p.chunk
),"""
NO_EDGES = """
num0 AS (
  SELECT *, lpos AS pos, lsize AS n, ldir AS ndir, ltm AS ntm, lnext_in AS next_in, CAST(NULL AS TIMESTAMP_NTZ) AS before_out FROM placed
),"""


def _pipeline(dedupe: bool, busy_rows: int | None) -> str:
    """Sequencing, pairing, closing, clipping and minutes: the CTEs from
    ``once`` (one row per log id) to ``v3`` (candidate visits)."""
    part = "employee_id, wd" if busy_rows is None else "employee_id, wd, chunk"
    minute_pick = (f"""
picked AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY {part}, tm, dir ORDER BY event_at, id) AS k
                 FROM once) WHERE k = 1
),""" if dedupe else """
picked AS (SELECT * FROM once),""")
    return f"""
once AS (
  SELECT * FROM (SELECT *, lag(id) OVER (PARTITION BY {part} ORDER BY event_at, id) AS prev_id FROM dealt)
  WHERE prev_id IS NULL OR prev_id <> id
),{minute_pick}
placed AS (
  SELECT *, row_number() OVER w AS lpos, count(*) OVER (PARTITION BY {part}) AS lsize,
         lead(dir) OVER w AS ldir, lead(tm) OVER w AS ltm,
         lead(CASE WHEN dir = 1 THEN tm END) IGNORE NULLS OVER w AS lnext_in
  FROM picked
  WINDOW w AS (PARTITION BY {part} ORDER BY event_at, id)
),{NO_EDGES if busy_rows is None else CHUNK_EDGES}
num AS (
  SELECT *, coalesce(last(CASE WHEN dir = 2 AND pos >= 2 THEN tm END, true)
              OVER (PARTITION BY {part} ORDER BY event_at, id
                    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), before_out) AS prev_out
  FROM num0
),
v0 AS (
  SELECT employee_id, wd, pos, work_schedule_id, (n = 1 AND dir = 1) AS lone,
         CASE WHEN dir = 1 THEN tm WHEN ndir = 2 THEN prev_out END AS en,
         CASE WHEN dir = 1 AND ndir = 2 THEN ntm WHEN dir = 1 THEN next_in WHEN ndir = 2 THEN ntm END AS ex
  FROM num
),
v1 AS (
  SELECT v.*, coalesce({START_OVR}, h.begin_min, {OFFICE_IN}) AS b, coalesce({END_OVR}, h.end_min, {OFFICE_OUT}) AS e,
         h.end_min AS raw_end, {_tod('v.en')} AS t
  FROM v0 v LEFT JOIN hrs h ON h.owner_id = v.work_schedule_id AND h.day_number = weekday(v.wd) + 1
  WHERE v.en IS NOT NULL
),
v2 AS (
  SELECT *,
    CASE WHEN lone AND wd < CAST({CLOCK} AS DATE) THEN
           CASE WHEN t < raw_end THEN {_day_at('CAST(en AS DATE)', 'raw_end')}
                WHEN raw_end < t AND t < {OFFICE_OUT} THEN {_day_at('CAST(en AS DATE)', OFFICE_OUT)}
                ELSE en END
         WHEN lone AND wd = CAST({CLOCK} AS DATE) THEN {CLOCK}
         ELSE ex END AS ex2,
    CASE WHEN lone AND wd < CAST({CLOCK} AS DATE) THEN
           CASE WHEN t < raw_end THEN {_day_at('CAST(en AS DATE)', 'raw_end')}
                WHEN raw_end < t AND t < {OFFICE_OUT} THEN {_day_at('CAST(en AS DATE)', OFFICE_OUT)}
                ELSE en END
         WHEN lone AND wd = CAST({CLOCK} AS DATE) THEN NULL
         ELSE ex END AS shown,
    CASE WHEN lone AND wd < CAST({CLOCK} AS DATE) THEN
           CASE WHEN t < raw_end THEN raw_end WHEN raw_end < t AND t < {OFFICE_OUT} THEN {OFFICE_OUT} ELSE t END
         WHEN lone AND wd = CAST({CLOCK} AS DATE) THEN {_tod(CLOCK)}
    END AS lone_cex,
    (lone AND wd <= CAST({CLOCK} AS DATE)) AS closed
  FROM v1
),
v3 AS (
  SELECT employee_id, wd, en, ex2 AS ex, shown, work_schedule_id,
         CASE WHEN t IS NOT NULL THEN least(greatest(t, b), e) END AS cen,
         CASE WHEN closed THEN lone_cex
              WHEN ex2 IS NULL THEN NULL
              WHEN {_tod('ex2')} >= e OR {_tod('ex2')} <= {CUT} THEN e
              WHEN {_tod('ex2')} <= b THEN b
              ELSE {_tod('ex2')} END AS cex
  FROM v2
),"""


SUMMARY_COLUMNS_SQL = """employee_id BIGINT, employee_name STRING, position_id INT, position_name STRING,
  start_on STRING, event_on STRING, week_day STRING, enter_at STRING, exit_at STRING, enter_at_schedule STRING,
  exit_at_schedule STRING, period_minute INT, period_minute_schedule INT, period_minute_total INT,
  enter_count BIGINT, exit_count BIGINT"""

DETAIL_COLUMNS_SQL = """employee_id BIGINT, event_on DATE, week_day STRING, enter_at STRING, exit_at STRING,
  period_minute INT, enter_at_schedule STRING, exit_at_schedule STRING, period_minute_schedule INT"""

POSITIONS_SQL = """
pos AS (
  SELECT j.id AS position_id, coalesce(t.txt, j.short_name) AS position_name
  FROM punchcard_job_position j LEFT JOIN (
    SELECT owner_id, min(struct(id, translate_text)).translate_text AS txt FROM punchcard_position_translate
    WHERE language_id = lang_id AND column_name = 'short_name' GROUP BY owner_id) t ON t.owner_id = j.id
),"""


def attendance_report_sql(busy_rows: int | None = None) -> str:
    return f"""
CREATE OR REPLACE TEMPORARY FUNCTION attendance_report(
  start_date DATE, end_date DATE, org_id INT, lang_id INT, start_work_time STRING, end_work_time STRING,
  employee_fullname STRING, office_in_time STRING, office_out_time STRING, calc_night_hour STRING,
  is_late BOOLEAN, as_of TIMESTAMP_NTZ DEFAULT NULL)
RETURNS TABLE ({SUMMARY_COLUMNS_SQL})
RETURN
WITH {_roster('', " AND (employee_fullname IS NULL OR p.full_name ILIKE concat('%', employee_fullname, '%'))", busy_rows)}
{_pipeline(False, busy_rows)}
{POSITIONS_SQL}
valid AS (
  SELECT *, timestampdiff(MINUTE, en, ex) AS pm, cex - cen AS ps
  FROM v3 WHERE en IS NOT NULL AND ex IS NOT NULL AND en <> ex
),
kept AS (
  SELECT * FROM valid WHERE is_late IS NOT NULL AND (NOT is_late OR {_tod('en')} > {START_OVR})
),
days AS (
  SELECT employee_id, wd, min(en) AS first_en, max(ex) AS max_ex, max(shown) AS max_shown,
         min(cen) AS first_cen, max(cex) AS last_cex, sum(pm) AS pm, sum(ps) AS ps,
         count(en) AS enter_count, count(shown) AS exit_count
  FROM kept GROUP BY employee_id, wd
),
present AS (
  SELECT d.employee_id, r.employee_name, r.position_id, r.start_on, d.wd, d.first_en,
         CASE WHEN d.max_ex = d.max_shown THEN d.max_ex END AS last_ex, d.first_cen, d.last_cex,
         d.pm, d.ps, timestampdiff(MINUTE, d.first_en, d.max_ex) AS total, d.enter_count, d.exit_count
  FROM days d JOIN roster r ON r.employee_id = d.employee_id
),
absent AS (
  SELECT r.employee_id, r.employee_name, r.position_id, r.start_on, CAST(NULL AS DATE) AS wd,
         CAST(NULL AS TIMESTAMP_NTZ) AS first_en, CAST(NULL AS TIMESTAMP_NTZ) AS last_ex,
         CAST(NULL AS INT) AS first_cen, CAST(NULL AS INT) AS last_cex, CAST(NULL AS BIGINT) AS pm,
         CAST(NULL AS BIGINT) AS ps, CAST(NULL AS BIGINT) AS total, 0L AS enter_count, 0L AS exit_count
  FROM roster r
  WHERE is_late = false AND NOT EXISTS (SELECT 1 FROM sw s WHERE s.employee_id = r.employee_id)
),
all_rows AS (SELECT * FROM present UNION ALL SELECT * FROM absent)
SELECT CAST(x.employee_id AS BIGINT), x.employee_name, CAST(x.position_id AS INT), p.position_name,
       {_fmt_date('x.start_on')}, {_fmt_date('x.wd')},
       CASE WHEN x.wd IS NOT NULL THEN element_at({WEEKDAYS}, weekday(x.wd) + 1) END,
       {_fmt_clock('x.first_en')}, {_fmt_clock('x.last_ex')},
       {_fmt_minutes('x.first_cen')}, {_fmt_minutes('x.last_cex')},
       CAST(x.pm AS INT), CAST(x.ps AS INT), CAST(x.total AS INT),
       CAST(x.enter_count AS BIGINT), CAST(x.exit_count AS BIGINT)
FROM all_rows x LEFT JOIN pos p ON p.position_id = x.position_id
"""


def visit_report_sql(busy_rows: int | None = None) -> str:
    return f"""
CREATE OR REPLACE TEMPORARY FUNCTION visit_report(
  start_date DATE, end_date DATE, org_id INT, emp_id BIGINT, start_work_time STRING, end_work_time STRING,
  office_in_time STRING, office_out_time STRING, calc_night_hour STRING, as_of TIMESTAMP_NTZ DEFAULT NULL)
RETURNS TABLE ({DETAIL_COLUMNS_SQL})
RETURN
WITH {_roster(" AND (emp_id IS NULL OR c.employee_id = emp_id)", "", busy_rows)}
{_pipeline(True, busy_rows)}
visits AS (
  SELECT *, timestampdiff(MINUTE, en, ex) AS pm, cex - cen AS ps
  FROM v3 WHERE en IS NOT NULL AND (ex IS NULL OR ex <> en)
)
SELECT CAST(employee_id AS BIGINT), wd, element_at({WEEKDAYS}, weekday(wd) + 1),
       {_fmt_clock('en')}, {_fmt_clock('shown')}, CAST(coalesce(pm, 0) AS INT),
       {_fmt_minutes('cen')}, {_fmt_minutes('cex')}, CAST(coalesce(ps, 0) AS INT)
FROM visits
"""


def register_tables(t: Tables) -> None:
    """Expose the input tables as the temporary views the function bodies read."""
    for attr, view in TABLE_VIEWS.items():
        getattr(t, attr).createOrReplaceTempView(view)


def register_table_functions(spark: SparkSession, t: Tables, as_of: dt.datetime | None = None,
                             hot_day_rows: int = Policy.hot_day_rows) -> None:
    """Register the input views and both table functions in the session.

    ``as_of`` is the report clock of calls that pass none; without it, it is the
    time of the call. On a log of more than ``hot_day_rows`` rows the functions look
    for employee-days that have more swipes than that and order them in chunks of time."""
    register_tables(t)
    clock = CLOCK if as_of is None else f"coalesce(as_of, TIMESTAMP_NTZ'{as_of:%Y-%m-%d %H:%M:%S}')"
    busy_rows = hot_day_rows if row_count(t.log) > hot_day_rows else None
    for function in (attendance_report_sql, visit_report_sql):
        spark.sql(function(busy_rows).replace(CLOCK, clock))
