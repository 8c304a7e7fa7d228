"""Attendance analytics over turnstile swipe logs, built on Spark DataFrames.

The package turns a gate log (one row per passage) plus HR dimensions into
attendance reports: swipes are assigned to business days, paired into visits,
repaired where a swipe was forgotten, clipped to work schedules and totalled
per employee and day.

Layout:

* ``sources``   -- table schemas, loading, ingestion into a clean swipe table.
* ``functions`` -- column helpers (time of day, formatting, sized broadcasts).
* ``operators`` -- the composable steps: swipes, roster, visits, summaries.
* ``plans``     -- reports assembled from the operators, and derived analytics.
* ``streaming`` -- Structured Streaming jobs over the same log.
* ``jobs``      -- ready-to-run jobs taking ``(spark, folder)``.
"""

from punchcard.model import Policy, Tables

__all__ = ["Policy", "Tables"]
