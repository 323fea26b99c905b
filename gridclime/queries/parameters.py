"""Date parameters shared by the predefined queries."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame

# Inclusive date ranges: the full history, and the period covered by dashboards and the standard backfill.
HISTORY = ("2022-01-01", "2024-12-31")
REPORTING_PERIOD = ("2022-03-01", "2023-04-01")

# Run date for single-day jobs, and the start time of the next morning's load.
RUN_DAY = "2023-04-12"
MORNING_LOAD_TIME = datetime(2023, 4, 13, 7, tzinfo=UTC)

# As-of timestamp used to reproduce a past dashboard from the history.
AUDIT_TIMESTAMP = datetime(2024, 7, 1, 7, tzinfo=UTC)

# Models are trained on data before this date.
HOLDOUT_START = "2024-01-01"


def split_at_morning_load(deliveries: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split deliveries into rows that landed before `MORNING_LOAD_TIME` and rows that landed at or after it."""
    is_before_cutoff = deliveries["landed_at"] < MORNING_LOAD_TIME
    return deliveries.filter(is_before_cutoff), deliveries.filter(~is_before_cutoff)
