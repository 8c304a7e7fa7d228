"""Workforce planning from visits and swipes: who held which post, how long people
worked in any seven days, how full the sites were and how full they will be.

Spans of time are never compared in pairs. Each span adds a change at its start and
takes it back at its end; changes are summed per minute first, so a running total
has at most one row for each minute, however many swipes a card or site has.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from punchcard.functions import timecols as tc
from punchcard.operators.swipes import DAY
from punchcard.plans.analytics import continuous_presence_spans
from punchcard.sources.storage import replace_partitions

DAY_MINUTES = 1440
# Sketches of this size (2**14 buckets) are off by 0.8 % on average.
SKETCH_SIZE = 14


def assignment_timeline(assignments: DataFrame) -> DataFrame:
    """One gapless history per employee of the position and schedule held.

    An assignment that is not deleted is in force from start_on to the day before
    end_on. The latest start counts, then the highest position and schedule. The
    history is cut where any assignment starts or ends and joined again where
    nothing changed. Days without an assignment in between form rows with NULLs."""
    ends_later = F.col("end_on").isNull() | (F.col("end_on") > F.col("start_on"))
    a = assignments.where(~F.col("is_deleted") & ends_later).dropDuplicates(["id"])
    a = a.select("employee_id", "start_on", "end_on", "position_id", "work_schedule_id")
    days = a.select("employee_id", F.explode(F.array("start_on", "end_on")).alias("day")).where("day is not null").distinct()
    spans = a.withColumnRenamed("employee_id", "_e")
    in_force = (F.col("employee_id") == F.col("_e")) & (F.col("start_on") <= F.col("day")) & (F.col("end_on").isNull() | (F.col("end_on") > F.col("day")))
    held = (days.join(spans, in_force, "left").groupBy("employee_id", "day")
            .agg(F.max(F.when(F.col("_e").isNotNull(), F.struct("start_on", "position_id", "work_schedule_id"))).alias("_a"))
            .select("employee_id", "day", F.struct("_a.position_id", "_a.work_schedule_id").alias("_post")))
    order = Window.partitionBy("employee_id").orderBy("day")
    turns = held.withColumn("_was", F.lag("_post").over(order)).where(~F.col("_post").eqNullSafe(F.col("_was")))
    return (turns.select("employee_id", F.col("day").alias("valid_from"), F.lead("day").over(order).alias("valid_to"), "_post.*")
            .where("position_id is not null or valid_to is not null"))


def _minute(ts: str) -> Column:
    """Minutes since 1970 of a wall-clock time."""
    return F.timestamp_diff("MINUTE", tc.ntz_literal(dt.datetime(1970, 1, 1)), F.col(ts)).cast("long")


def _at(minute: Column) -> Column:
    return F.timestamp_add("MINUTE", minute, tc.ntz_literal(dt.datetime(1970, 1, 1)))


def rolling_hours_limit(visits: DataFrame, window_hours: int = 168, limit_hours: int = 48) -> DataFrame:
    """Spans of time at which an employee had worked more than ``limit_hours`` within
    the ``window_hours`` before, with the highest number of minutes in each.

    A stretch of presence raises that load by a minute each minute, and lowers it
    again when it leaves the window. So the load is a line with a corner at each of
    those moments, and crosses the limit at most once between two corners. A span ends
    where the load is exactly the limit."""
    window, limit = window_hours * 60, limit_hours * 60
    s = continuous_presence_spans(visits.where(F.col("exit_at") > F.col("enter_at")))
    start, end = _minute("span_start"), _minute("span_end")
    corners = F.explode(F.array(*(F.struct(at.alias("at"), F.lit(turn).alias("turn")) for at, turn in
                                  ((start, 1), (end, -1), (start + window, -1), (end + window, 1)))))
    c = s.select("employee_id", corners.alias("c")).groupBy("employee_id", "c.at").agg(F.sum("c.turn").alias("turn"))
    order = Window.partitionBy("employee_id").orderBy("at")
    c = c.select("employee_id", "at", F.lead("at").over(order).alias("next_at"), F.sum("turn").over(order).alias("slope"))
    rise = F.col("slope") * (F.col("next_at") - F.col("at"))
    c = c.withColumn("next_load", F.sum(rise).over(order)).withColumn("load", F.col("next_load") - rise)
    over = (c.withColumn("_opens", ((F.col("load") <= limit) & (F.col("next_load") > limit)).cast("int"))
            .withColumn("_span", F.sum("_opens").over(order)).where((F.col("load") > limit) | (F.col("next_load") > limit)))
    opened = F.when(F.col("_opens") == 1, F.col("at") + limit - F.col("load"))
    closed = F.when(F.col("next_load") <= limit, F.col("at") + F.col("load") - limit)
    return (over.groupBy("employee_id", "_span").agg(F.min(opened).alias("_from"), F.max(closed).alias("_to"),
                                                     F.max(F.greatest("load", "next_load")).alias("peak_minutes"))
            .select("employee_id", _at(F.col("_from")).alias("over_from"), _at(F.col("_to")).alias("over_to"), "peak_minutes"))


def peak_occupancy(visits: DataFrame, employees: DataFrame) -> DataFrame:
    """The highest number of employees on site per organization and calendar date, the
    first minute with that number, and how many minutes have it.

    Every date starts anew at midnight with those who stay over it, so a date of an
    organization is a running total over at most 1,440 minutes."""
    s = continuous_presence_spans(visits.where(F.col("exit_at") > F.col("enter_at")))
    s = s.join(employees.select(F.col("id").alias("employee_id"), "organization_id"), "employee_id")
    first, last = F.col("span_start").cast("date"), tc.shift_minutes("span_end", -1).cast("date")
    s = s.select("organization_id", "span_start", "span_end", F.explode(F.sequence(first, last)).alias("date"))
    midnight = F.col("date").cast("timestamp_ntz")
    came = F.greatest(F.lit(0), tc.minutes_between(midnight, "span_start"))
    left = F.least(F.lit(DAY_MINUTES), tc.minutes_between(midnight, "span_end"))
    change = F.explode(F.array(F.struct(came.alias("minute"), F.lit(1).alias("n")), F.struct(left.alias("minute"), F.lit(-1).alias("n"))))
    c = s.select("organization_id", "date", change.alias("c")).groupBy("organization_id", "date", "c.minute").agg(F.sum("c.n").alias("n"))
    order = Window.partitionBy("organization_id", "date").orderBy("minute")
    levels = c.select("organization_id", "date", "minute", F.sum("n").over(order).alias("peak"),
                      (F.lead("minute", 1, DAY_MINUTES).over(order) - F.col("minute")).alias("lasts"))
    sums = levels.groupBy("organization_id", "date", "peak").agg(F.min(F.when(F.col("lasts") > 0, F.col("minute"))).alias("minute"), F.sum("lasts").alias("minutes"))
    top = sums.where("minutes > 0").groupBy("organization_id", "date").agg(F.max(F.struct("peak", "minute", "minutes")).alias("t"))
    return top.select("organization_id", "date", F.col("t.peak").cast("long").alias("peak"), tc.day_at_minute("date", F.col("t.minute")).alias("peak_at"),
                      F.col("t.minutes").cast("long").alias("peak_minutes"))


def store_headcounts(swipes: DataFrame, employees: DataFrame, path: str) -> None:
    """Store a sketch of the employees with a swipe for each organization and business
    day of ``swipes``. Days that are stored already are replaced."""
    org = employees.select(F.col("id").alias("employee_id"), "organization_id")
    sketches = (swipes.join(org, "employee_id").groupBy("organization_id", "work_day")
                .agg(F.hll_sketch_agg("employee_id", F.lit(SKETCH_SIZE)).alias("employees")))
    replace_partitions(sketches, path, "work_day")


def period_headcount(spark: SparkSession, path: str, start: dt.date, end: dt.date) -> DataFrame:
    """Approximate number of different employees per organization for the whole period
    and each ISO week and calendar month in it, from the stored sketches alone."""
    first, last = tc.date_literal(start), tc.date_literal(end)
    d = F.col("work_day")

    def within(a: Column, b: Column) -> Column:
        return F.struct(F.greatest(a, first).alias("period_start"), F.least(b, last).alias("period_end"))
    monday = F.date_sub(d, F.weekday(d))
    periods = F.array_distinct(F.array(within(first, last), within(monday, F.date_add(monday, 6)), within(F.trunc(d, "month"), F.last_day(d))))
    days = spark.read.parquet(path).where(d.between(first, last))
    return (days.select("organization_id", "employees", F.explode(periods).alias("p")).groupBy("organization_id", "p.period_start", "p.period_end")
            .agg(F.hll_sketch_estimate(F.hll_union_agg("employees")).cast("double").alias("approx_employees")))


def expected_headcount(swipes: DataFrame, employees: DataFrame, first: dt.date, today: dt.date, weight: float = 0.3) -> DataFrame:
    """Forecast of the employees on site per organization and date, from the Monday
    ``first`` to the end of the week after ``today``, with the true number up to then.

    The forecast for a date is the smoothed number of the same weekday in the weeks
    before: each week moves it by ``weight`` of its error. So it uses nothing from its
    own week. Days without a swipe count as zero."""
    org = employees.select(F.col("id").alias("employee_id"), "organization_id")
    known = swipes.where(F.col("work_day") <= tc.date_literal(today)).select("employee_id", "work_day").distinct().join(org, "employee_id")
    present = known.groupBy("organization_id", F.col("work_day").alias("date")).agg(F.count(F.lit(1)).alias("n"))
    last = today + dt.timedelta(days=7 - today.weekday() + 6)
    grid = present.groupBy("organization_id").agg(F.min("date").alias("_first")).select(
        "organization_id", F.explode(F.sequence(F.least("_first", tc.date_literal(first)), tc.date_literal(last))).alias("date"), F.lit(0).cast("long").alias("n"))
    days = present.unionByName(grid).groupBy("organization_id", "date").agg(F.sum("n").alias("n"))
    weekday = Window.partitionBy("organization_id", F.weekday("date")).orderBy("date").rowsBetween(Window.unboundedPreceding, -1)
    past = F.collect_list(F.col("n").cast("double")).over(weekday)
    smoothed = F.aggregate(F.slice("past", 2, F.greatest(F.size("past"), F.lit(1))), F.coalesce(F.get("past", F.lit(0)), F.lit(0.0)),
                           lambda level, n: level + weight * (n - level))
    return (days.withColumn("past", past).where(F.col("date") >= tc.date_literal(first))
            .select("organization_id", "date", smoothed.alias("expected"), F.when(F.col("date") <= tc.date_literal(today), F.col("n")).alias("present")))


def _median(sorted_values: Column) -> Column:
    n = F.size(sorted_values)
    return (F.get(sorted_values, F.floor((n - 1) / 2).cast("int")) + F.get(sorted_values, F.floor(n / 2).cast("int"))) / 2


def unusual_arrivals(swipes: DataFrame, history_days: int = 28, least_arrivals: int = 10, least_minutes: int = 30, spreads: int = 5) -> DataFrame:
    """First entries far from the employee's own habit of the ``history_days`` before.

    The habit is the median arrival, its spread the median distance from it. An
    arrival is unusual if it is off by more than ``least_minutes`` and more than
    ``spreads`` times the spread. Days with fewer than ``least_arrivals`` before them
    are not judged."""
    first = swipes.where(F.col("direction") == 1).groupBy(*DAY).agg(F.min("event_minute").alias("arrived_at"))
    minute = tc.minutes_between(F.col("work_day").cast("timestamp_ntz"), "arrived_at").cast("double")
    before = Window.partitionBy("employee_id").orderBy(F.unix_date("work_day")).rangeBetween(-history_days, -1)
    a = first.withColumn("minute", minute).withColumn("_past", F.sort_array(F.collect_list("minute").over(before)))
    a = a.where(F.size("_past") >= least_arrivals).withColumn("usual_minute", _median(F.col("_past")))
    a = a.withColumn("_off", F.sort_array(F.transform("_past", lambda m: F.abs(m - F.col("usual_minute"))))).withColumn("spread", _median(F.col("_off")))
    a = a.withColumn("deviation", F.col("minute") - F.col("usual_minute"))
    return (a.where((F.abs("deviation") > least_minutes) & (F.abs("deviation") > spreads * F.col("spread")))
            .select(*DAY, "arrived_at", "usual_minute", "spread", "deviation"))
