"""Operation reports: lifecycles, status transitions and latency."""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paymart import schema
from paymart.functions.events import (
    BLOCKED,
    DONE,
    IN_PROGRESS,
    QUEUED,
    REVERSED,
    all_not_null,
    fact_has_status,
    first_status_time,
    has_status,
    status_sort_order,
    has_valid_accounts,
)
from paymart.functions.times import (
    MICROS_PER_SECOND,
    MICROSECOND,
    date_of,
    explode_date_range,
    micros_between,
)
from paymart.operators.lookup import with_dimension_values
from paymart.operators.ordered import OrderedGroups
from paymart.operators.percentiles import exact_percentiles
from paymart.operators.runs import DailyRuns
from paymart.operators.skew import summarise_groups
from paymart.storage.scratch import ScratchSpace, save
from paymart.storage.warehouse import TableSource

STATUS_EVENT_COLUMNS = ["operation_id", "status", "transaction_dt"]
MILESTONE_STATUSES = {
    "queued_at": QUEUED,
    "started_at": IN_PROGRESS,
    "done_at": DONE,
    "blocked_at": BLOCKED,
    "reversed_at": REVERSED,
}


def get_status_events(events: DataFrame) -> DataFrame:
    """Select operation ID, status and timestamp where all are non-null, keeping duplicates."""
    return events.where(all_not_null(STATUS_EVENT_COLUMNS)).select(STATUS_EVENT_COLUMNS)


def build_lifecycles(events: DataFrame) -> DataFrame:
    """Return one row per operation with the time it first reached each status."""

    def aggregate_milestones(df: DataFrame) -> DataFrame:
        milestone_times = [
            first_status_time(status).alias(name)
            for name, status in MILESTONE_STATUSES.items()
        ]
        operations = df.distinct().groupBy("operation_id")
        return operations.agg(*milestone_times, F.count("*").alias("event_count"))

    return summarise_groups(
        get_status_events(events), ["operation_id"], aggregate_milestones
    ).withColumn("micros_to_done", micros_between(F.col("queued_at"), F.col("done_at")))


def build_status_history(events: DataFrame) -> DataFrame:
    """Build contiguous status intervals per operation, merging consecutive identical statuses."""
    status_changes = _get_status_changes(events).with_running_sums(step_no=F.lit(1))
    return status_changes.with_next(valid_to="transaction_dt").rows.select(
        "operation_id",
        F.col("step_no").cast("int"),
        "status",
        F.col("transaction_dt").alias("valid_from"),
        "valid_to",
    )


def compute_status_transitions(events: DataFrame) -> DataFrame:
    """Compute the transition count and mean duration for each pair of statuses."""
    transitions = (
        _get_status_changes(events).with_previous(entered_at="transaction_dt").rows
    )
    duration_micros = micros_between(F.col("entered_at"), F.col("transaction_dt"))
    return (
        transitions.dropna(subset="previous_status")
        .groupBy(
            F.col("previous_status").alias("from_status"),
            F.col("status").alias("to_status"),
        )
        .agg(
            F.count("*").alias("moves"),
            F.count_distinct("operation_id").alias("operations"),
            (F.avg(duration_micros) / MICROS_PER_SECOND).alias("mean_seconds"),
        )
    )


def compute_open_backlog(
    events: DataFrame, first_day: date, last_day: date
) -> DataFrame:
    """Compute the end-of-day count and age of operations queued but not yet done or blocked."""
    operations = (
        events.where(
            all_not_null(STATUS_EVENT_COLUMNS) & has_status(QUEUED, DONE, BLOCKED)
        )
        .groupBy("operation_id")
        .agg(
            first_status_time(QUEUED).alias("opened"),
            first_status_time(DONE, BLOCKED).alias("closed"),
        )
        .dropna(subset="opened")
    )
    # Pre-aggregate operations with the same open interval before exploding it into days.
    last_open_day = F.least(F.date_sub(date_of("closed"), 1), F.lit(last_day))
    intervals = operations.groupBy(
        date_of("opened").alias("since"), last_open_day.alias("until")
    ).agg(F.count("*").alias("operations"), F.min("opened").alias("opened"))
    open_days = explode_date_range(
        F.greatest("since", F.lit(first_day)), F.col("until")
    )
    open_over_24h = F.when(F.col("since") < F.col("report_date"), F.col("operations"))
    backlog = (
        intervals.withColumn("report_date", open_days)
        .groupBy("report_date")
        .agg(
            F.sum("operations").alias("open_operations"),
            F.sum(open_over_24h).alias("open_over_24h"),
            F.min("opened").alias("oldest_queued_at"),
        )
    )
    calendar = (
        DailyRuns(first_day, last_day).calendar(events.sparkSession).toDF("report_date")
    )
    return calendar.join(backlog, "report_date", "left").fillna(0)


def find_duplicate_payments(
    events: DataFrame, max_gap: timedelta = timedelta(minutes=1)
) -> DataFrame:
    """Find operations queued within `max_gap` after one with equal accounts, currency and amount."""
    payment_keys = [
        "account_number_from",
        "account_number_to",
        "currency_code",
        "amount",
    ]
    has_required_fields = all_not_null(
        ["operation_id", *payment_keys, "transaction_dt"]
    )
    queued = events.where(
        has_status(QUEUED) & has_valid_accounts() & has_required_fields
    )

    def deduplicate_submissions(df: DataFrame) -> DataFrame:
        first_queued_at = F.min("transaction_dt").alias("queued_at")
        return df.groupBy("operation_id", *payment_keys).agg(first_queued_at)

    return (
        OrderedGroups.of(
            queued, payment_keys, ["queued_at", "operation_id"], deduplicate_submissions
        )
        .with_previous(previous_operation_id="operation_id", previous_at="queued_at")
        .rows.withColumn(
            "gap_micros", micros_between(F.col("previous_at"), F.col("queued_at"))
        )
        .where(F.col("gap_micros") <= max_gap // MICROSECOND)
        .select(
            "operation_id",
            *payment_keys,
            "queued_at",
            "previous_operation_id",
            "gap_micros",
        )
    )


def compute_completion_funnel(tables: TableSource) -> DataFrame:
    """Count started, completed, blocked and unfinished transactions per start date and type."""
    stages = {"started": IN_PROGRESS, "completed": DONE, "blocked": BLOCKED}
    stage_flags = (
        tables.read(schema.FACTS)
        .where(fact_has_status(*stages.values()))
        .groupBy("transaction_id")
        .agg(
            *(
                F.bool_or(fact_has_status(status)).alias(name)
                for name, status in stages.items()
            )
        )
    )
    return (
        _get_transactions_with_type(tables)
        .join(stage_flags, "transaction_id", "left")
        .fillna(False)
        .groupBy(date_of("trans_start_ts").alias("start_date"), "trans_type")
        .agg(
            F.count("*").alias("transactions"),
            *(F.count_if(name).alias(name) for name in stages),
            F.count_if(~F.col("completed") & ~F.col("blocked")).alias("unfinished"),
        )
        .withColumn("completion_rate", F.col("completed") / F.col("transactions"))
    )


def compute_settlement_latencies(
    transactions: DataFrame, facts: DataFrame
) -> DataFrame:
    """Return completed transactions with `latency` in microseconds, dropping negative latencies."""
    completions = facts.where(fact_has_status(DONE)).groupBy("transaction_id")
    return (
        transactions.join(
            completions.agg(F.min("transaction_dt").alias("done_at")), "transaction_id"
        )
        .withColumn(
            "latency", micros_between(F.col("trans_start_ts"), F.col("done_at"))
        )
        .where(F.col("latency") >= 0)
    )


def settlement_latency(tables: TableSource) -> DataFrame:
    """Compute exact percentiles of queue-to-completion latency per transaction type."""
    settled = compute_settlement_latencies(
        _get_transactions_with_type(tables), tables.read(schema.FACTS)
    )
    percentile_levels = {
        "p50_micros": 50,
        "p95_micros": 95,
        "p99_micros": 99,
        "max_micros": 100,
    }
    with ScratchSpace(tables.spark) as scratch:
        latencies = scratch.save(settled.select("trans_type", "latency")).rows
        percentiles = exact_percentiles(
            latencies, ["trans_type"], "latency", percentile_levels
        )
        return save(percentiles.withColumnRenamed("row_count", "transactions")).rows


def _get_status_changes(events: DataFrame) -> OrderedGroups:
    status_events = get_status_events(events).withColumn("stage", status_sort_order())
    order_cols = ["transaction_dt", "stage", "status"]
    return (
        OrderedGroups.of(
            status_events, ["operation_id"], order_cols, lambda df: df.distinct()
        )
        .with_previous(previous_status="status")
        .where(~F.equal_null("status", "previous_status"))
    )


def _get_transactions_with_type(tables: TableSource) -> DataFrame:
    transactions = with_dimension_values(
        tables.read(schema.TRANSACTIONS), tables, [schema.TYPE_FK]
    )
    return transactions.withColumnRenamed("transaction_type", "trans_type")
