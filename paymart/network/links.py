"""Helpers to build the account graph from payments and assign group ids to its accounts."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paymart.functions.events import DONE, has_status, has_valid_accounts
from paymart.storage.scratch import save


def build_payment_links(events: DataFrame) -> DataFrame:
    """Return completed payments between distinct accounts as edges from `source` to `target`."""
    return (
        events.where(has_status(DONE) & has_valid_accounts())
        .withColumnsRenamed(
            {"account_number_from": "source", "account_number_to": "target"}
        )
        .where(F.col("source") != F.col("target"))
    )


def assign_group_ids(
    members: DataFrame, group_cols: Sequence[str], prefix: str
) -> DataFrame:
    """Replace `group_cols` with `<prefix>_id` (the lowest account number) and `<prefix>_size`."""
    members = save(members).rows
    groups = members.groupBy(*group_cols).agg(
        F.min("vertex").alias(f"{prefix}_id"), F.count("*").alias(f"{prefix}_size")
    )
    # Checkpoint both sides so adaptive query execution can split a join skewed by a large group.
    return members.join(save(groups).rows, list(group_cols)).select(
        F.col("vertex").alias("account_number"), f"{prefix}_id", f"{prefix}_size"
    )
