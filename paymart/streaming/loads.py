"""Streaming loads for the warehouse's staging, detail and mart layers."""

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from paymart import schema
from paymart.functions import money
from paymart.functions.events import (
    DONE,
    QUEUED,
    all_not_null,
    has_status,
    has_valid_accounts,
)
from paymart.functions.times import date_of
from paymart.operators.history import TableHistory
from paymart.operators.insert_only import Audit
from paymart.operators.joins import (
    broadcast_if_few_rows,
    prefilter_history,
    find_new_rows,
)
from paymart.plans import turnover
from paymart.plans.detail import Intake, load_clean_rows
from paymart.plans.rebuild import rejection_reason
from paymart.plans.staging import EVENT_FEED, stage_lines
from paymart.plans.turnover import DAY_AND_CURRENCY
from paymart.session import run_concurrently
from paymart.storage.manifest import IdempotencyToken
from paymart.storage.scratch import ScratchSpace
from paymart.storage.spec import Field, TableSpec
from paymart.storage.warehouse import TableSource, Warehouse
from paymart.streaming.run import DeduplicatedBatch, StreamRun

# Number of micro-batches between purges of released events from the held events table.
BATCHES_PER_CLEARING = 100

DISTINCT_EVENTS = TableSpec(
    "distinct_events", schema.EVENTS.fields, dated_by="transaction_dt"
)
HELD_EVENTS = TableSpec(
    "held_events",
    schema.EVENTS.fields,
    key=(*(link.source for link in schema.FACT_GRAIN), "status"),
)
SEEN_PAYMENTS = TableSpec(
    "seen_payments",
    schema.EVENTS.fields_except("country", "status", "transaction_type"),
    dated_by="transaction_dt",
)
# The mart plus the two pre-conversion aggregates needed to update a row incrementally.
RUNNING_MART = replace(
    schema.MART,
    name="running_global_metrics",
    bookkeeping=(
        Field("native_total", money.NATIVE_TOTAL_TYPE),
        Field("payments", schema.INTEGER),
    ),
)


def stream_stage_extracts(
    warehouse: Warehouse, lines: DataFrame, run: StreamRun
) -> StreamingQuery:
    """Load each extract file into staging once as it arrives, rejecting malformed lines."""
    return run.for_each_batch(lines, partial(stage_lines, warehouse, EVENT_FEED))


def stream_dedup_events(
    warehouse: Warehouse, events: DataFrame, run: StreamRun
) -> StreamingQuery:
    """Append deduplicated events, dropping duplicates no matter how late they arrive."""
    return run.for_new_rows(events, warehouse.table(DISTINCT_EVENTS))


def stream_detail_load(
    warehouse: Warehouse,
    events: DataFrame,
    run: StreamRun,
    load_src: str = Audit.load_src,
) -> StreamingQuery:
    """Load dimensions and status facts continuously.

    Events are held in a table until their operation is queued. Invalid events are quarantined.
    """
    held_table = warehouse.table(HELD_EVENTS)
    key_cols = list(HELD_EVENTS.key)
    quarantine = warehouse.table(schema.QUARANTINED_EVENTS)
    is_valid = F.col("reason").isNull()

    def load_valid_events(
        valid_df: DataFrame, token: IdempotencyToken, scratch: ScratchSpace
    ) -> None:
        # For duplicate keys, the event from the earliest batch takes precedence.
        load_clean_rows(
            warehouse, Intake(valid_df), Audit(load_src), token, first_by=["is_new"]
        )
        early_df = _exclude_queued_operations(
            _find_events_missing_queued(valid_df.where("is_new"), scratch), warehouse
        )
        early_df = early_df.join(valid_df.where("NOT is_new"), key_cols, "left_anti")
        held_table.append(early_df.dropDuplicates(key_cols), token, gather=False)
        if (token.sequence + 1) % BATCHES_PER_CLEARING == 0:
            held_table.replace(get_held_events(warehouse))

    def load_batch(batch_df: DataFrame, token: IdempotencyToken) -> None:
        held_df = prefilter_history(
            held_table.read(), batch_df, ["operation_id"]
        ).withColumn("is_new", F.lit(False))
        incoming_df = batch_df.withColumns(
            {"reason": rejection_reason(), "is_new": F.lit(True)}
        )
        with ScratchSpace(warehouse.spark, compact=True) as scratch:
            combined_df = scratch.save(
                held_df.unionByName(incoming_df, allowMissingColumns=True)
            ).rows
            steps = [
                partial(quarantine.append, combined_df.where(~is_valid), token),
                partial(load_valid_events, combined_df.where(is_valid), token, scratch),
            ]
            run_concurrently(warehouse.spark, steps)

    return run.for_each_batch(events, load_batch)


def get_held_events(warehouse: Warehouse) -> DataFrame:
    """Return the events held by `stream_detail_load` whose operation is not queued yet."""
    return _exclude_queued_operations(warehouse.read(HELD_EVENTS), warehouse)


def stream_global_metrics(
    warehouse: Warehouse,
    events: DataFrame,
    run: StreamRun,
    staging: TableSource | None = None,
) -> StreamingQuery:
    """Update the mart incrementally at same-day rates, overwriting the days each batch affects.

    Exchange rates are reloaded per batch from `staging`, or by default the warehouse's staging table.
    """
    seen_table = warehouse.table(SEEN_PAYMENTS)
    mart_table = warehouse.table(RUNNING_MART)
    metric_cols = ["native_total", "payments", "transactions", "senders"]

    def update_mart(batch: DeduplicatedBatch) -> None:
        existing_df = mart_table.read(batch.days).withColumnsRenamed(
            {
                "cnt_transactions": "transactions",
                "cnt_accounts_make_transactions": "senders",
            }
        )
        totals_df = (
            existing_df.select(*DAY_AND_CURRENCY, *metric_cols)
            .unionByName(
                _compute_daily_increments(batch.rows, seen_table.read(batch.days))
            )
            .groupBy(DAY_AND_CURRENCY)
            .agg(*(F.sum(name).alias(name) for name in metric_cols))
        )
        quotes_df = (
            (staging or warehouse).read(schema.STAGED_QUOTES, batch.days).dropna()
        )
        rates_df = turnover.get_quotes_to_base(quotes_df)
        mart_df = turnover.with_mart_metrics(
            totals_df, rates_df, turnover.RateMatch.SAME_DAY
        )
        mart_table.replace(mart_df, batch.days, batch.stamp)

    is_valid_payment = (
        has_status(DONE) & has_valid_accounts() & all_not_null(schema.EVENTS.columns)
    )
    return run.for_new_rows(events.where(is_valid_payment), seen_table, update_mart)


def _find_events_missing_queued(events: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Return the events of operations with no 'queued' event in `events`; few are expected."""
    operations_df = events.groupBy("operation_id").agg(
        F.bool_or(has_status(QUEUED)).alias("queued")
    )
    unqueued = scratch.save(operations_df.where("NOT queued").drop("queued"))
    candidates_df = prefilter_history(events, unqueued.rows, ["operation_id"])
    matched_df = candidates_df.join(
        broadcast_if_few_rows(unqueued.rows, unqueued.count),
        "operation_id",
        "left_semi",
    )
    return scratch.save(matched_df).rows


def _exclude_queued_operations(events: DataFrame, warehouse: Warehouse) -> DataFrame:
    queued_df = TableHistory.of(warehouse, schema.TRANSACTIONS).keys_like(events)
    return events.join(queued_df.select("operation_id"), "operation_id", "left_anti")


def _compute_daily_increments(new_df: DataFrame, history_df: DataFrame) -> DataFrame:
    """Compute daily increments from new payments, counting each operation and sender once a day."""
    group_cols = {
        "date_update": date_of("transaction_dt"),
        "currency_from": F.col("currency_code"),
    }
    new_df = new_df.withColumns(group_cols)
    history_df = history_df.withColumns(group_cols)
    increments_df = new_df.groupBy(DAY_AND_CURRENCY).agg(
        money.total(money.to_decimal("amount")).alias("native_total"),
        F.count("*").alias("payments"),
    )
    for metric, column in {
        "transactions": "operation_id",
        "senders": "account_number_from",
    }.items():
        new_keys_df = find_new_rows(
            new_df.select(*DAY_AND_CURRENCY, column), history_df
        )
        counts_df = new_keys_df.groupBy(DAY_AND_CURRENCY).agg(
            F.count("*").alias(metric)
        )
        increments_df = increments_df.unionByName(counts_df, allowMissingColumns=True)
    return increments_df
