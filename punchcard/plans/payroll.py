"""Months for payroll: closed with an account of every log row, and monthly totals
corrected by signed changes.

A month that is paid stays as it was paid. Swipes that reach the log later change
its totals by rows of their own: each run posts new minus old once, and the changes
of an employee and month add up to the totals over the whole log.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from punchcard.functions import timecols as tc
from punchcard.functions.joins import broadcast_if_bounded
from punchcard.model import Policy, Tables
from punchcard.operators import roster as ro
from punchcard.operators import swipes as sw
from punchcard.plans import reports
from punchcard.plans.analytics import monthly_employee_totals
from punchcard.plans.publishing import month_policy, publish_month, touched_days
from punchcard.sources.ingest import QUARANTINE_COLUMNS, classify
from punchcard.sources.storage import cut_lineage, finish_replacements, replace_partitions, stored

CHANGES = {"days_change": "days_present", "minute_change": "period_minute", "minute_schedule_change": "period_minute_schedule"}
CHANGES_SCHEMA = "employee_id long, month string, days_change long, minute_change long, minute_schedule_change long, run_on date"


def post_monthly_changes(t: Tables, policy: Policy, run_on: dt.date, path: str, take_rest: bool = False) -> None:
    """Post what the log rows loaded since the previous run change in the monthly totals.

    A run takes the rows loaded before its day began, with ``take_rest`` all that
    remain. Only the employee-days that they touch are computed, once with and once
    without them. A run that is posted already is left as it is, so repeating or
    resuming a run posts nothing twice; runs are posted in the order of their dates."""
    spark = t.log.sparkSession
    finish_replacements(spark, path)
    last, posted = _runs(spark, path).agg(F.max("run_on"), F.coalesce(F.bool_or(F.col("run_on") == tc.date_literal(run_on)), F.lit(False))).first()
    if posted:
        return
    if last and last > run_on:
        raise ValueError(f"the run of {last} is posted already; {run_on} comes before it")
    old = F.col("loaded_at") < tc.ntz_literal(dt.datetime.combine(last, dt.time())) if last else F.lit(False)
    old = F.coalesce(old, F.lit(False))
    taken = t.log if take_rest else t.log.where(F.col("loaded_at") < tc.ntz_literal(dt.datetime.combine(run_on, dt.time())))
    swipes = taken
    if last:  # the first run takes every day whole
        touched = touched_days(taken.where(~old), policy)
        swipes = stored(sw.assign_work_day(taken, policy.cutoff).join(touched, sw.DAY, "left_semi").select(*sw.LOG_COLUMNS), "touched-days")
    changes = _totals(t.replace(log=swipes), policy, 1)
    if last:
        changes = changes.unionByName(_totals(t.replace(log=swipes.where(old)), policy, -1))
    changes = changes.groupBy("employee_id", "month").agg(*(F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in CHANGES))
    changes = changes.where(" or ".join(f"{c} <> 0" for c in CHANGES))
    # A row of nulls marks the run as posted, also where nothing changed.
    mark = spark.range(1).select(F.lit(None).cast("long").alias("employee_id"))
    replace_partitions(changes.unionByName(mark, allowMissingColumns=True).withColumn("run_on", tc.date_literal(run_on)), path, "run_on")


def _totals(t: Tables, policy: Policy, sign: int) -> DataFrame:
    totals = monthly_employee_totals(reports.daily_summary_rows(t, policy, include_absent=False))
    return totals.select("employee_id", "month", *((F.col(total) * sign).alias(change) for change, total in CHANGES.items()))


def _runs(spark: SparkSession, path: str) -> DataFrame:
    spark.createDataFrame([], CHANGES_SCHEMA).write.mode("append").partitionBy("run_on").parquet(path)  # so that there is a table to read
    return spark.read.schema(CHANGES_SCHEMA).parquet(path)


def read_monthly_changes(spark: SparkSession, path: str) -> DataFrame:
    """All posted changes: one row per run, employee and month whose totals changed."""
    return spark.read.schema(CHANGES_SCHEMA).parquet(path).where("employee_id is not null").select("run_on", "employee_id", "month", *CHANGES)


def _accounted_swipes(t: Tables, policy: Policy, roster: DataFrame, visits: DataFrame) -> DataFrame:
    """One row per log id of the period with the number of its ``copies`` in the log and its outcome."""
    log = sw.select_period(t.log, policy.period_start, policy.period_end, policy.cutoff)
    one = log.groupBy(*sw.LOG_COLUMNS).agg(F.count("*").alias("copies"))  # rows with the same id are equal
    swipes = sw.assign_work_day(classify(one, t.employee, policy.cutoff, policy.broadcast_rows), policy.cutoff)
    members = roster.select("employee_id", F.lit(True).alias("_member"))
    used = (visits.select(*sw.DAY, F.explode(F.array("enter_at", "exit_at")).alias("event_minute")).distinct().withColumn("_used", F.lit(True)))
    outcome = (F.when(F.col("reason").isNotNull(), F.col("reason"))
               .when(F.col("_member").isNull(), "not_on_roster")
               .when(F.col("employee_turnstile_log_type_id") == 3, "other_passage")
               .when(F.col("_used"), "used").otherwise("unused"))
    return (swipes.join(broadcast_if_bounded(members, t.employee, policy.broadcast_rows), "employee_id", "left")
            .join(used, [*sw.DAY, "event_minute"], "left")
            .select(*QUARANTINE_COLUMNS, "copies", outcome.alias("outcome")))


def close_month(t: Tables, policy: Policy, year: int, month: int, path: str) -> None:
    """Publish one month's attendance and account for every log row of the month.

    Each row has one outcome, the first that applies: a copy of another row; rejected
    as in ingestion; not_on_roster on the month's last day; other_passage; used as the
    entry or exit of a visit; unused. The outcomes must add up to the rows in the log,
    or the month is not published. Rejected rows go to a quarantine table. Closing a
    month again replaces that month alone."""
    p, label = month_policy(policy, year, month), F.lit(f"{year:04d}-{month:02d}")
    roster, counts = ro.roster_for(t, p), reports.swipe_counts(t, p)
    visits = stored(reports.attendance_visits(t, p, roster.select("employee_id", "work_schedule_id"), counts), "visits")
    swipes = stored(_accounted_swipes(t, p, roster, visits), "accounted-swipes")
    counted = F.array(F.struct("outcome", F.lit(1).cast("long").alias("n")), F.struct(F.lit("copy").alias("outcome"), (F.col("copies") - 1).alias("n")))
    outcomes = cut_lineage(swipes.select("employee_id", F.inline(counted)).where("n > 0").groupBy("outcome")
                           .agg(F.sum("n").alias("log_rows"), F.count_distinct("employee_id").alias("employees")))
    accounted = outcomes.agg(F.coalesce(F.sum("log_rows"), F.lit(0))).first()[0]
    rows = sw.select_period(t.log, p.period_start, p.period_end, p.cutoff).count()
    if accounted != rows:
        raise RuntimeError(f"{year:04d}-{month:02d} is not published: {accounted} of {rows} log rows are accounted for")
    publish_month(t, policy, year, month, f"{path}/attendance", counts, visits)
    # A row of nulls replaces what was stored, also where the month has no rows any more.
    for name, table in (("quarantine", swipes.where("reason is not null").select(*QUARANTINE_COLUMNS)), ("outcomes", outcomes)):
        mark = t.log.sparkSession.range(1).select(F.lit(None).cast(table.schema[0].dataType).alias(table.columns[0]))
        replace_partitions(table.unionByName(mark, allowMissingColumns=True).withColumn("period_month", label), f"{path}/{name}", "period_month")


def read_month_outcomes(spark: SparkSession, path: str) -> DataFrame:
    """Log rows and employees per closed month and outcome."""
    table = spark.read.schema("outcome string, log_rows long, employees long, period_month string").parquet(f"{path}/outcomes")
    return table.where("outcome is not null").select("period_month", "outcome", "log_rows", "employees")
