"""Per-day summaries and the text rendering of report columns."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from punchcard.functions import timecols as tc
from punchcard.operators.swipes import DAY

SUMMARY_COLUMNS = ["employee_id", "work_day", "first_enter_at", "last_exit_at", "first_enter_minute_schedule",
                   "last_exit_minute_schedule", "period_minute", "period_minute_schedule", "period_minute_total",
                   "enter_count", "exit_count"]


def summarize_days(visits: DataFrame, focus: str | None = None) -> DataFrame:
    """One row per employee-day of valid visits with minutes (``visit_minutes``).

    ``first_enter_at`` is the earliest entry; ``last_exit_at`` the latest exit
    if it equals the latest shown exit, else NULL (a live visit shows none).
    The schedule columns are the earliest clipped entry and latest clipped exit;
    minutes are sums; ``period_minute_total`` spans first entry to last exit.
    Counts count visits and visits with a shown exit.

    With ``focus`` naming a boolean column, only days with a focused visit are
    kept and everything but the two minute sums comes from focused visits.
    """
    sel = F.col(focus) if focus else F.lit(True)

    def only(c):
        return F.when(sel, F.col(c))

    max_exit = F.max(only("exit_at"))
    g = visits.groupBy(*DAY).agg(
        F.min(only("enter_at")).alias("first_enter_at"),
        max_exit.alias("_max_exit"),
        F.max(only("shown_exit_at")).alias("_max_shown"),
        F.min(only("clipped_enter_minute")).alias("first_enter_minute_schedule"),
        F.max(only("clipped_exit_minute")).alias("last_exit_minute_schedule"),
        F.sum("period_minute").alias("period_minute"),
        F.sum("period_minute_schedule").alias("period_minute_schedule"),
        F.count(only("enter_at")).alias("enter_count"),
        F.count(only("shown_exit_at")).alias("exit_count"),
    )
    if focus:
        g = g.where(F.col("enter_count") > 0)
    return g.select(
        *DAY, "first_enter_at",
        F.when(F.col("_max_exit") == F.col("_max_shown"), F.col("_max_exit")).alias("last_exit_at"),
        F.col("first_enter_minute_schedule").cast("int").alias("first_enter_minute_schedule"),
        F.col("last_exit_minute_schedule").cast("int").alias("last_exit_minute_schedule"),
        F.col("period_minute").cast("int").alias("period_minute"),
        F.col("period_minute_schedule").cast("int").alias("period_minute_schedule"),
        tc.minutes_between("first_enter_at", "_max_exit").alias("period_minute_total"),
        F.col("enter_count").cast("long").alias("enter_count"),
        F.col("exit_count").cast("long").alias("exit_count"),
    )


def format_report(days: DataFrame) -> DataFrame:
    """Render summary values as text: dates 'dd.MM.yyyy', times 'HH:mm:ss',
    schedule minutes 'HH:MM:00'. NULL stays NULL; minutes and counts pass
    through. Extra input columns are kept."""
    return (days
            .withColumn("event_on", tc.format_date("work_day"))
            .withColumn("week_day", tc.weekday_name("work_day"))
            .withColumn("enter_at", tc.format_clock("first_enter_at"))
            .withColumn("exit_at", tc.format_clock("last_exit_at"))
            .withColumn("enter_at_schedule", tc.format_minutes("first_enter_minute_schedule"))
            .withColumn("exit_at_schedule", tc.format_minutes("last_exit_minute_schedule")))


FORMATTED_COLUMNS = ["employee_id", "event_on", "week_day", "enter_at", "exit_at", "enter_at_schedule",
                     "exit_at_schedule", "period_minute", "period_minute_schedule", "period_minute_total",
                     "enter_count", "exit_count"]
