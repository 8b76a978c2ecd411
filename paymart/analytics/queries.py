"""Entry points for running each report against a snapshot or a live warehouse."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from paymart import schema
from paymart.analytics import accounts, dashboard, operations, rates
from paymart.periods import CATCH_UP
from paymart.sources.snapshot import open_tables, read_events, read_facts, read_quotes

# Operations


def operation_lifecycle(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per operation with the timestamp of each milestone."""
    return operations.build_lifecycles(read_events(spark, folder))


def status_history(spark: SparkSession, folder: str) -> DataFrame:
    """Build validity intervals for point-in-time lookups of operation status."""
    return operations.build_status_history(read_events(spark, folder))


def status_transitions(spark: SparkSession, folder: str) -> DataFrame:
    """Compute status transition counts and durations to reveal unusual paths and slow stages."""
    return operations.compute_status_transitions(read_events(spark, folder))


def open_operation_backlog(
    spark: SparkSession,
    folder: str,
    first_day: date = CATCH_UP.first_day,
    last_day: date = CATCH_UP.last_day,
) -> DataFrame:
    """Compute the count and age of operations still open at the end of each day."""
    return operations.compute_open_backlog(
        read_events(spark, folder), first_day, last_day
    )


def duplicate_payments(spark: SparkSession, folder: str) -> DataFrame:
    """Find operations that are likely duplicate submissions."""
    return operations.find_duplicate_payments(read_events(spark, folder))


def completion_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """Count started, completed, blocked and unfinished transactions per start date and type."""
    return operations.compute_completion_funnel(open_tables(spark, folder))


def settlement_latency(spark: SparkSession, folder: str) -> DataFrame:
    """Compute exact percentiles of queue-to-completion latency per transaction type."""
    return operations.settlement_latency(open_tables(spark, folder))


# Accounts


def account_balances(spark: SparkSession, folder: str) -> DataFrame:
    """Compute daily inflows, outflows and balances per account and currency."""
    return accounts.compute_account_balances(read_facts(spark, folder))


def bilateral_netting(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the daily net settlement amount per account pair and currency."""
    return accounts.compute_bilateral_netting(read_facts(spark, folder))


def top_senders(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top ten senders by amount per month and currency."""
    return accounts.get_top_senders(open_tables(spark, folder))


def sender_velocity(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each sender's peak hourly operation count, used to set velocity limits."""
    return accounts.compute_sender_velocity(read_events(spark, folder))


def unusual_amounts(spark: SparkSession, folder: str) -> DataFrame:
    """Find completed payments far above the sender's historical average."""
    return accounts.find_unusual_amounts(read_facts(spark, folder))


def rolling_active_senders(
    spark: SparkSession,
    folder: str,
    first_day: date = CATCH_UP.first_day,
    last_day: date = CATCH_UP.last_day,
) -> DataFrame:
    """Compute exact daily, seven-day and 28-day active sender counts per currency."""
    return accounts.count_rolling_active_senders(
        read_events(spark, folder), first_day, last_day
    )


def sender_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Compute sender retention by weekly cohort."""
    return accounts.compute_sender_retention(read_events(spark, folder))


# Exchange rates


def check_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Flag conflicts, non-positive rates and jumps in staged quotes before they reach the mart."""
    return rates.find_suspect_quotes(read_quotes(spark, folder))


def rate_calendar(spark: SparkSession, folder: str) -> DataFrame:
    """Return forward-filled daily closing rates for every currency pair."""
    return rates.build_rate_calendar(read_quotes(spark, folder))


def convert_as_of(spark: SparkSession, folder: str) -> DataFrame:
    """Convert each completed payment at the latest rate as of its timestamp."""
    return rates.convert_as_of(open_tables(spark, folder))


def rate_fanout_impact(spark: SparkSession, folder: str) -> DataFrame:
    """Measure turnover overstatement from joining all rates in the window versus one per day."""
    return rates.compute_rate_fanout_impact(open_tables(spark, folder))


def missing_rate_exposure(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the turnover that the mart values at zero because of missing rates."""
    return rates.estimate_missing_rate_exposure(open_tables(spark, folder))


def convert_via_cross_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Convert daily turnover, using same-day cross rates where no direct quote exists."""
    return rates.convert_via_cross_rates(open_tables(spark, folder))


# Dashboards


def turnover_cube(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate converted turnover by month, country and transaction type, with all subtotals."""
    return dashboard.turnover_cube(open_tables(spark, folder))


def period_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Compute weekly and monthly transaction and sender metrics per currency."""
    return dashboard.compute_period_metrics(open_tables(spark, folder))


def net_turnover(spark: SparkSession, folder: str) -> DataFrame:
    """Compute daily turnover per currency, net of reversed payments."""
    return dashboard.compute_net_turnover(open_tables(spark, folder))


def dashboard_trends(spark: SparkSession, folder: str) -> DataFrame:
    """Compute seven-day turnover, week-over-week change and daily share from the published mart."""
    return dashboard.compute_turnover_trends(
        open_tables(spark, folder).read(schema.MART)
    )


def audit_sample(spark: SparkSession, folder: str) -> DataFrame:
    """Draw a deterministic sample of completed payments, stratified by day and currency."""
    return dashboard.draw_audit_sample(read_facts(spark, folder))
