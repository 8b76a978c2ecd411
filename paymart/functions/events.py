"""Status constants and column expressions for filtering, validating and ordering events."""

from collections.abc import Iterable
from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql import functions as F

# Operation statuses. Comparisons are exact and case-sensitive: 'Done' does not match 'done'.
QUEUED = "queued"
IN_PROGRESS = "in_progress"
DONE = "done"
BLOCKED = "blocked"
REVERSED = "reversed"


def has_status(*statuses: str) -> Column:
    """Check whether an event has one of the given statuses."""
    return F.col("status").isin(*statuses)


def fact_has_status(*statuses: str) -> Column:
    """Check whether a fact row has one of the given statuses."""
    return F.col("transaction_status").isin(*statuses)


def is_valid_account(account_col: str) -> Column:
    """Check that an account number is positive. The source uses 0 or less for missing accounts."""
    return F.col(account_col) > 0


def has_valid_accounts() -> Column:
    """Check whether an event has valid sender and receiver accounts."""
    return is_valid_account("account_number_from") & is_valid_account(
        "account_number_to"
    )


def all_not_null(columns: Iterable[str]) -> Column:
    """Check whether all the given columns are non-null."""
    return reduce(and_, (F.col(name).isNotNull() for name in columns))


def first_status_time(*statuses: str) -> Column:
    """Return an aggregate for the earliest timestamp of events with one of the given statuses."""
    return F.min(F.when(has_status(*statuses), F.col("transaction_dt")))


def status_sort_order() -> Column:
    """Return a tiebreaker for equal timestamps: queued, then in progress, then other statuses."""
    return F.when(has_status(QUEUED), 0).when(has_status(IN_PROGRESS), 1).otherwise(2)
