"""Validation predicates for the fields of a stored passage.

They compare columns directly with literals so that Spark can push them down to the Parquet scan.
"""

from pyspark.sql import Column
from pyspark.sql.functions import col

# The last second of 2099. Larger values are clock errors, usually timestamps in milliseconds.
MAX_EPOCH_SECOND = 4_102_444_799
MAX_SPEED = 300.0
# Maximum number of seconds a camera's clock may be ahead of the arrival time and still be valid.
CLOCK_SKEW_TOLERANCE = 60


def all_not_null(*columns: str) -> Column:
    """Check that all of the columns are non-null."""
    condition = col(columns[0]).isNotNull()
    for column in columns[1:]:
        condition &= col(column).isNotNull()
    return condition


def is_null_or_empty(column: str) -> Column:
    """Check whether a string column is null or empty."""
    return col(column).isNull() | (col(column) == "")


def plate() -> Column:
    """Check that the plate is neither null nor empty."""
    return col("car") != ""


def time() -> Column:
    """Check that the event time is between 1970 and 2099."""
    return col("time_s").between(0, MAX_EPOCH_SECOND)


def is_valid_speed() -> Column:
    """Check that the speed is physically plausible, including zero."""
    return col("speed").between(0.0, MAX_SPEED)


def is_moving() -> Column:
    """Check that the speed is physically plausible and greater than zero."""
    return (col("speed") > 0.0) & (col("speed") <= MAX_SPEED)


def is_valid_sighting() -> Column:
    """Check that the passage has a plate, a checkpoint ID and a valid event time."""
    return plate() & all_not_null("card") & time()
