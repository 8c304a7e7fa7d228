"""Declared schemas of the input tables and a loader for a folder of Parquet files."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from punchcard.model import Tables

LOG_SCHEMA = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("employee_id", T.LongType()),
    T.StructField("event_at", T.TimestampNTZType()),
    T.StructField("event_on", T.DateType()),
    T.StructField("employee_turnstile_log_type_id", T.IntegerType()),
    T.StructField("loaded_at", T.TimestampNTZType()),
])

EMPLOYEE_SCHEMA = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("person_id", T.LongType()),
    T.StructField("organization_id", T.IntegerType()),
])

PERSON_SCHEMA = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("full_name", T.StringType()),
])

EMPLOYEE_MANAGE_SCHEMA = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("employee_id", T.LongType()),
    T.StructField("position_id", T.IntegerType()),
    T.StructField("work_schedule_id", T.IntegerType()),
    T.StructField("start_on", T.DateType()),
    T.StructField("end_on", T.DateType()),
    T.StructField("is_deleted", T.BooleanType()),
])

JOB_POSITION_SCHEMA = T.StructType([
    T.StructField("id", T.IntegerType()),
    T.StructField("short_name", T.StringType()),
    T.StructField("full_name", T.StringType()),
])

POSITION_TRANSLATE_SCHEMA = T.StructType([
    T.StructField("id", T.IntegerType()),
    T.StructField("owner_id", T.IntegerType()),
    T.StructField("language_id", T.IntegerType()),
    T.StructField("column_name", T.StringType()),
    T.StructField("translate_text", T.StringType()),
])

WORK_SCHEDULE_SCHEMA = T.StructType([
    T.StructField("id", T.IntegerType()),
    T.StructField("name", T.StringType()),
])

WORK_SCHEDULE_DAY_HOUR_SCHEMA = T.StructType([
    T.StructField("id", T.IntegerType()),
    T.StructField("owner_id", T.IntegerType()),
    T.StructField("day_number", T.IntegerType()),
    T.StructField("begin_at", T.StringType()),
    T.StructField("end_at", T.StringType()),
])

SCHEMAS = {
    "employee_turnstile_log": LOG_SCHEMA,
    "employee": EMPLOYEE_SCHEMA,
    "person": PERSON_SCHEMA,
    "employee_manage": EMPLOYEE_MANAGE_SCHEMA,
    "job_position": JOB_POSITION_SCHEMA,
    "position_translate": POSITION_TRANSLATE_SCHEMA,
    "work_schedule": WORK_SCHEDULE_SCHEMA,
    "work_schedule_day_hour": WORK_SCHEDULE_DAY_HOUR_SCHEMA,
}


def table_path(folder: str, name: str) -> str:
    return os.path.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one table with its declared schema (no inference)."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(folder, name))


def read_catalog_table(spark: SparkSession, name: str, database: str | None = None) -> DataFrame:
    """Read one table from the session catalog, cast to its declared schema
    (columns in declared order; types coerced where the catalog differs)."""
    df = spark.table(f"{database}.{name}" if database else name)
    return df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in SCHEMAS[name].fields])


def load_catalog_tables(spark: SparkSession, database: str | None = None) -> Tables:
    """Load the log and the HR dimensions from catalog tables of the same names."""
    return _bundle({name: read_catalog_table(spark, name, database) for name in SCHEMAS})


def load_tables(spark: SparkSession, folder: str) -> Tables:
    """Load the log and the HR dimensions from ``<folder>/<table>.parquet``."""
    return _bundle({name: read_table(spark, folder, name) for name in SCHEMAS})


def _bundle(t: dict[str, DataFrame]) -> Tables:
    return Tables(
        log=t["employee_turnstile_log"],
        employee=t["employee"],
        person=t["person"],
        employee_manage=t["employee_manage"],
        job_position=t["job_position"],
        position_translate=t["position_translate"],
        work_schedule=t["work_schedule"],
        work_schedule_day_hour=t["work_schedule_day_hour"],
    )


def split_employee_names(employees_with_names: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Adapt an employee table that carries ``full_name`` itself (and has no
    person table) to the ``employee`` and ``person`` inputs: each employee
    becomes its own person, so every report runs unchanged on that layout."""
    e = employees_with_names
    employee = e.select(e["id"].cast("long").alias("id"), e["id"].cast("long").alias("person_id"),
                        e["organization_id"].cast("int").alias("organization_id"))
    person = e.select(e["id"].cast("long").alias("id"), e["full_name"].cast("string").alias("full_name"))
    return employee, person
