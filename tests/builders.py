"""Small hand-built input tables for worked cases.

The names, cards and times below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import itertools

from pyspark.sql import SparkSession

from punchcard.model import Tables
from punchcard.sources.tables import SCHEMAS

IN, OUT, OTHER = 1, 2, 3
EMPLOYEE = 7
_ids = itertools.count(1)


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


def swipe(when: str, kind: int | None, employee: int | None = EMPLOYEE, loaded: str | None = None,
          stored: dt.date | None = None, row_id: int | None = None):
    t = ts(when)
    return (row_id if row_id is not None else next(_ids), employee, t, stored or t.date(), kind,
            ts(loaded) if loaded else t + dt.timedelta(seconds=5))


def tables(spark: SparkSession, log_rows, employees=((EMPLOYEE, 70, 1),), persons=((70, "Test Person"),),
           assignments=None, hours=None) -> Tables:
    """Tables for one or more employees with a 09:00-18:00 Monday-to-Friday
    schedule (id 5) and one live assignment each."""
    if assignments is None:
        assignments = [(100 + e[0], e[0], 11, 5, dt.date(2023, 1, 1), None, False) for e in employees]
    if hours is None:
        hours = [(500 + d, 5, d, "09:00:00", "18:00:00") for d in range(1, 6)]

    def df(name, data):
        return spark.createDataFrame(list(data), SCHEMAS[name])

    return Tables(
        log=df("employee_turnstile_log", log_rows),
        employee=df("employee", employees),
        person=df("person", persons),
        employee_manage=df("employee_manage", assignments),
        job_position=df("job_position", [(11, "Engineer", "Engineer, grade 2")]),
        position_translate=df("position_translate", [(1, 11, 2, "short_name", "Ingenieur")]),
        work_schedule=df("work_schedule", [(5, "Office")]),
        work_schedule_day_hour=df("work_schedule_day_hour", hours),
    )
