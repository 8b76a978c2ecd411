"""Trace funds forward in time from the accounts that received a reversed payment."""

from functools import reduce
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paymart.functions.events import REVERSED, has_status, has_valid_accounts
from paymart.network.links import build_payment_links
from paymart.operators.joins import broadcast_if_few_rows
from paymart.storage.scratch import Checkpoint, ScratchSpace, save

# After this many iterations, most payments can no longer affect the result and only chains remain.
ITERATIONS_BEFORE_SHORTCUTS = 6
PATH_COLUMNS = ["source", "target", "sent_at", "received_at"]


def trace_funds(
    events: DataFrame, patience: int = ITERATIONS_BEFORE_SHORTCUTS
) -> DataFrame:
    """Return every account that reversed funds could have reached, with its earliest exposure time.

    A completed payment exposes its receiver if its sender was exposed strictly earlier. Each
    iteration propagates only from accounts whose exposure time just changed, until convergence.
    After `patience` iterations, and periodically after that, payments that cannot affect the result
    are pruned and shortcuts are built from the rest. This only affects performance.
    """
    events = events.dropna(subset="transaction_dt")
    sources = (
        events.where(has_status(REVERSED) & has_valid_accounts())
        .groupBy(F.col("account_number_to").alias("account_number"))
        .agg(F.min("transaction_dt").alias("exposed_at"))
        .withColumns({"is_source": F.lit(True), "moved": F.lit(True)})
    )
    payments = build_payment_links(events).where(F.col("amount") > 0)
    with ScratchSpace(events.sparkSession) as scratch:
        payments = scratch.save(
            payments.select("source", "target", "transaction_dt")
        ).rows
        paths = payments = payments.select("*", "transaction_dt").toDF(*PATH_COLUMNS)
        exposed = scratch.save(sources, moved=F.count_if("moved"))
        next_rebuild = patience
        for iteration in count():
            if not exposed.figures["moved"]:
                return save(exposed.rows.drop("moved")).rows
            if iteration == next_rebuild:
                payments = scratch.save(
                    _filter_pre_exposure_payments(payments, exposed.rows)
                ).rows
                shortcuts = _build_shortcuts(payments, scratch)
                paths = reduce(DataFrame.union, shortcuts, payments)
                next_rebuild += patience + 2 * len(shortcuts)
            exposed = scratch.save(
                _propagate_exposure(exposed, paths), moved=F.count_if("moved")
            )


def _propagate_exposure(exposed: Checkpoint, paths: DataFrame) -> DataFrame:
    frontier = exposed.rows.where("moved")
    senders = frontier.select(F.col("account_number").alias("source"), "exposed_at")
    reached = (
        paths.join(broadcast_if_few_rows(senders, exposed.figures["moved"]), "source")
        .where(F.col("exposed_at") < F.col("sent_at"))
        .select(F.col("target").alias("account_number"), "received_at")
    )
    earliest_exposure = F.least(F.min("exposed_at"), F.min("received_at"))
    return (
        exposed.rows.unionByName(reached, allowMissingColumns=True)
        .groupBy("account_number")
        .agg(
            earliest_exposure.alias("exposed_at"),
            (F.count_if("is_source") > 0).alias("is_source"),
            (~F.equal_null(earliest_exposure, F.min("exposed_at"))).alias("moved"),
        )
    )


def _filter_pre_exposure_payments(payments: DataFrame, exposed: DataFrame) -> DataFrame:
    """Drop payments that arrive at or after their receiver's known exposure time."""
    receivers = exposed.select(F.col("account_number").alias("receiver"), "exposed_at")
    is_exposed = [
        F.col("target") == F.col("receiver"),
        F.col("exposed_at") <= F.col("received_at"),
    ]
    return payments.join(receivers, is_exposed, "left_anti")


def _build_shortcuts(payments: DataFrame, scratch: ScratchSpace) -> list[DataFrame]:
    """Build paths of 2, 4, 8, ... payments so a chain is traversed in O(log n) iterations.

    "out" paths follow each account's last outgoing payment and "in" paths its first incoming one,
    so a chain is found whether side payments leave it or enter it. There is at most one path of
    each kind and length per account.
    """
    path = F.struct("sent_at", "received_at", "source", "target")
    last_out = payments.groupBy("source").agg(
        F.max(path).alias("path"), F.lit("out").alias("kind")
    )
    first_in = payments.groupBy("target").agg(
        F.min(path).alias("path"), F.lit("in").alias("kind")
    )
    shortcuts = []
    paths = scratch.save(last_out.union(first_in).select("kind", "path.*"))
    while paths.count:
        first = paths.rows.withColumnsRenamed(
            {"target": "via", "received_at": "arrived_at"}
        )
        second = paths.rows.withColumnsRenamed({"source": "via", "sent_at": "left_at"})
        joined = first.join(second, ["kind", "via"]).where(
            F.col("arrived_at") < F.col("left_at")
        )
        paths = scratch.save(joined.select("kind", *PATH_COLUMNS))
        shortcuts.append(paths.rows.select(PATH_COLUMNS))
    return shortcuts
