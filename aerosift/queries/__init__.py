"""Predefined queries over a folder of tables. Each takes ``(spark, folder)``.

The folder holds one ``<table>.parquet`` per raw, log, replica or reference table and is never
modified. Queries derive the clean and gold tables they need. Dry-run queries run a job against
a temporary warehouse and report what it wrote there.

A ``.sql`` file next to a query holds the equivalent DuckDB SQL used by the tests; see ``sql``.
"""

from datetime import date

# Default reference date for future-date checks, fixed so that results are reproducible.
AS_OF = date(2026, 1, 15)
