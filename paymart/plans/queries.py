"""Entry points that run each warehouse job on a working copy of a snapshot and return its output."""

from datetime import date, datetime
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paymart import schema
from paymart.operators.insert_only import Audit, InsertOnlyLoader
from paymart.operators.runs import DailyRuns
from paymart.periods import CATCH_UP, CUTOVER, LATE_CATCH_UP, REFRESHED_DAY
from paymart.plans import (
    catch_up,
    detail,
    distribution,
    exports,
    mart,
    rebuild,
    rollback,
    staging,
    turnover,
)
from paymart.plans.turnover import RateMatch
from paymart.sources import text_files
from paymart.sources.snapshot import Snapshot, open_tables, read_events
from paymart.storage.catalog import Namespaces, register_tables
from paymart.storage.scratch import new_scratch_location, save
from paymart.storage.spec import TableSpec
from paymart.storage.warehouse import Warehouse

# Staging


def stage_transactions(
    spark: SparkSession, folder: str, runs: DailyRuns = CATCH_UP
) -> DataFrame:
    """Stage one validated extract per day and return the staged rows with their `load_day`."""
    snapshot, warehouse = _open(spark, folder)
    staging.stage_transactions(warehouse, snapshot.read(schema.EVENTS), runs)
    return warehouse.read(schema.STAGED_EVENTS).select(
        "load_day", *schema.EVENTS.columns
    )


def load_counts(
    spark: SparkSession, folder: str, runs: DailyRuns = CATCH_UP
) -> DataFrame:
    """Return the staging run log: each day's row counts and outcome (loaded, empty or invalid)."""
    return staging.build_run_log(read_events(spark, folder), runs)


def stage_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Append the pending rate file and return the staged rate history."""
    snapshot, warehouse = _open(spark, folder, schema.STAGED_QUOTES)
    staging.stage_rates(warehouse, _as_files(snapshot, schema.RATE_LINES))
    return warehouse.read(schema.STAGED_QUOTES).select(schema.QUOTES.columns)


def load_transactions_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Bulk load the pending CSV extracts and return the staging table."""
    snapshot, warehouse = _open(spark, folder)
    staging.load_transactions_csv(warehouse, _as_files(snapshot, schema.EXTRACT_LINES))
    return warehouse.read(schema.STAGED_EVENTS).select(schema.EVENTS.columns)


def csv_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Return each malformed line in the pending extracts with its location and rejection reason."""
    snapshot, warehouse = _open(spark, folder)
    staging.reject_lines(
        warehouse, staging.EVENT_FEED, snapshot.read(schema.EXTRACT_LINES)
    )
    return warehouse.read(schema.REJECTED_EVENT_LINES)


def resend_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Return the events recovered from the reject table by fixing delimiters and line endings."""
    snapshot, warehouse = _open(spark, folder)
    staging.reject_lines(
        warehouse, staging.EVENT_FEED, snapshot.read(schema.EXTRACT_LINES)
    )
    staging.reprocess_rejects(warehouse, staging.EVENT_FEED)
    return warehouse.read(schema.STAGED_EVENTS).select(
        "file_name", *schema.EVENTS.columns
    )


# Detail


def dim_accounts(
    spark: SparkSession, folder: str, runs: DailyRuns = CATCH_UP
) -> DataFrame:
    """Load new senders and receivers and return the account dimension."""
    return _load_single_table(spark, folder, schema.ACCOUNTS, runs)


def dim_countries(
    spark: SparkSession, folder: str, runs: DailyRuns = CATCH_UP
) -> DataFrame:
    """Load and return the country dimension. A null or too-long name fails that day's load."""
    return _load_single_table(spark, folder, schema.COUNTRIES, runs)


def dim_currencies(
    spark: SparkSession, folder: str, runs: DailyRuns = CATCH_UP
) -> DataFrame:
    """Load new codes from events and midnight quotes and return the currency dimension."""
    return _load_single_table(spark, folder, schema.CURRENCIES, runs)


def dim_trans_types(
    spark: SparkSession, folder: str, runs: DailyRuns = CATCH_UP
) -> DataFrame:
    """Load and return the type dimension. A null or too-long type fails that day's load."""
    return _load_single_table(spark, folder, schema.TYPES, runs)


def dim_transactions(
    spark: SparkSession, folder: str, runs: DailyRuns = CATCH_UP
) -> DataFrame:
    """Load queued operations against the existing type dimension and return the inserted rows."""
    return _load_single_table(spark, folder, schema.TRANSACTIONS, runs).dropna(
        subset="load_day"
    )


def fact_exchange_rates(
    spark: SparkSession, folder: str, runs: DailyRuns = CATCH_UP
) -> DataFrame:
    """Load rates against the existing currency dimension and return the inserted rows."""
    return _load_single_table(spark, folder, schema.RATES, runs).dropna(
        subset="load_day"
    )


def fact_transaction_status(
    spark: SparkSession, folder: str, runs: DailyRuns = LATE_CATCH_UP
) -> DataFrame:
    """Load new and late status events against existing dimensions and return the inserted rows."""
    return _load_single_table(spark, folder, schema.FACTS, runs).dropna(
        subset="load_day"
    )


def load_detail(spark: SparkSession, folder: str, day: date = CUTOVER) -> DataFrame:
    """Load one day and return each detail table's outcome, rows inserted and final row count."""
    snapshot, warehouse = _open(spark, folder, *schema.DETAIL_TABLES)
    results = {
        result.table_name: result
        for result in detail.load_detail(warehouse, day, staging=snapshot)
    }
    reports = [
        warehouse.read(spec).select(
            F.lit(spec.name).alias("table_name"),
            F.lit(results[spec.name].outcome(day).value).alias("outcome"),
            F.lit(results[spec.name].rows_added).cast("bigint").alias("rows_added"),
            F.count("*").alias("rows_after"),
        )
        for spec in schema.DETAIL_TABLES
    ]
    return reduce(DataFrame.union, reports)


def backfill_detail(
    spark: SparkSession, folder: str, runs: DailyRuns = CATCH_UP
) -> DataFrame:
    """Backfill the whole detail layer and return the inserted facts with natural keys."""
    snapshot, warehouse = _open(spark, folder, *schema.DETAIL_TABLES)
    detail.backfill_detail(warehouse, runs, staging=snapshot)
    inserted_df = warehouse.read(schema.FACTS, runs.days_read).dropna(subset="load_day")
    return detail.facts_to_events(inserted_df, warehouse, "load_day")


# Mart


def completed_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Return the payments that feed the mart, in their original currency and dated by completion."""
    return turnover.get_completed_payments(open_tables(spark, folder)).select(
        "id", "date_update", "currency_from", "transaction_id", "account_from", "amount"
    )


def global_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Return daily turnover per currency for all history, converted at every rate in the window."""
    return turnover.global_metrics(open_tables(spark, folder), RateMatch.WINDOW)


def global_metrics_same_day(spark: SparkSession, folder: str) -> DataFrame:
    """Return daily turnover per currency, converting each payment once at its day's latest rate."""
    return turnover.global_metrics(open_tables(spark, folder), RateMatch.SAME_DAY)


def convert_to_base(spark: SparkSession, folder: str) -> DataFrame:
    """Return the converted payments that the mart aggregates, for drill-down and audit."""
    return turnover.convert_to_base(
        open_tables(spark, folder), RateMatch.WINDOW
    ).select(
        "id", "rate_dt", "date_update", "currency_from", "amount", "rate", "amount_base"
    )


def refresh_mart(
    spark: SparkSession, folder: str, day: date = REFRESHED_DAY
) -> DataFrame:
    """Rebuild and swap in one day, then return the live mart."""
    snapshot, warehouse = _open(spark, folder, schema.MART)
    mart.refresh_mart(warehouse, day, RateMatch.WINDOW, detail=snapshot)
    return warehouse.read(schema.MART)


def backfill_mart(
    spark: SparkSession,
    folder: str,
    first_day: date = date(2022, 9, 1),
    last_day: date = date(2022, 9, 30),
) -> DataFrame:
    """Rebuild a date range and return the live mart."""
    snapshot, warehouse = _open(spark, folder, schema.MART)
    mart.backfill_mart(
        warehouse, first_day, last_day, RateMatch.WINDOW, detail=snapshot
    )
    return warehouse.read(schema.MART)


def repair_stopped_refreshes(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild every day that has a placeholder row and return the live mart."""
    snapshot, warehouse = _open(spark, folder, schema.MART)
    mart.repair_interrupted_refreshes(warehouse, RateMatch.WINDOW, detail=snapshot)
    return warehouse.read(schema.MART)


# All layers


def source_to_mart(spark: SparkSession, folder: str) -> DataFrame:
    """Build a warehouse from only the raw events and rates and return its live mart."""
    snapshot, warehouse = _open(spark, folder)
    events = snapshot.read(schema.EVENTS)
    quotes = snapshot.read(schema.QUOTES)
    rebuild.source_to_mart(warehouse, events, quotes, RateMatch.WINDOW)
    return warehouse.read(schema.MART)


def backfill_all_layers(
    spark: SparkSession, folder: str, runs: DailyRuns = CATCH_UP
) -> DataFrame:
    """Run a strict backfill and return its log of outcomes and rows written per day and table."""
    snapshot, warehouse = _open(spark, folder, *schema.STATE_TABLES)
    events = snapshot.read(schema.EVENTS)
    return catch_up.backfill_all_layers(warehouse, events, runs, RateMatch.WINDOW).log(
        warehouse
    )


def reload_late_days(
    spark: SparkSession, folder: str, loaded_until: date = CUTOVER
) -> DataFrame:
    """Rerun all layers for loaded days that have late-arriving events and return the run log."""
    snapshot, warehouse = _open(spark, folder, *schema.STATE_TABLES)
    events = snapshot.read(schema.EVENTS)
    result = catch_up.reload_late_days(
        warehouse, events, loaded_until, RateMatch.WINDOW
    )
    return result.log(warehouse)


def unattended_upkeep(spark: SparkSession, folder: str) -> DataFrame:
    """Run four jobs across a year boundary and return stats for every catalog table after each."""
    snapshot, warehouse = _open(spark, folder, *schema.STATE_TABLES)
    namespaces = Namespaces.unused()
    year_end = date(2022, 12, 31)
    next_year_start = date(2023, 1, 1)
    register_tables(warehouse, namespaces)
    extracts_path, rates_path = map(
        partial(_as_files, snapshot), (schema.EXTRACT_LINES, schema.RATE_LINES)
    )
    audit = Audit(load_dt=datetime.combine(next_year_start, datetime.min.time()))
    jobs = [
        partial(
            staging.load_transactions_csv, warehouse, extracts_path, as_of=year_end
        ),
        partial(staging.stage_rates, warehouse, rates_path, as_of=year_end),
        partial(
            detail.load_detail, warehouse, CUTOVER, audit=audit, as_of=next_year_start
        ),
        partial(
            mart.refresh_mart,
            warehouse,
            REFRESHED_DAY,
            RateMatch.WINDOW,
            as_of=next_year_start,
        ),
    ]
    specs = [spec for layer in schema.LAYERS.values() for spec in layer]
    specs += [schema.REJECTED_EVENT_LINES, schema.REJECTED_QUOTE_LINES]
    reports = []
    for job in jobs:
        job()
        table_stats = [
            spark.table(namespaces.name_of(spec)).select(
                F.lit(job.func.__name__).alias("job_name"),
                F.lit(spec.name).alias("table_name"),
                F.count("*").alias("row_count"),
                F.lit(len(warehouse.table(spec).periods()))
                .cast("bigint")
                .alias("date_groups"),
                _sum_amounts(spec).alias("amount_sum"),
            )
            for spec in specs
        ]
        reports.append(save(reduce(DataFrame.union, table_stats)).rows)
    return reduce(DataFrame.union, reports)


def roll_back_loads(
    spark: SparkSession, folder: str, cutoff: datetime = datetime(2022, 9, 28)
) -> DataFrame:
    """Roll back loads made after `cutoff` and report each table's removed and remaining rows."""
    snapshot, warehouse = _open(spark, folder, *schema.DETAIL_TABLES, schema.MART)
    days = rollback.roll_back_loads(warehouse, cutoff, RateMatch.WINDOW)
    removed_counts = {
        spec: snapshot.read(spec).count() - F.count("*")
        for spec in schema.DETAIL_TABLES
    }
    removed_counts[schema.MART] = F.lit(snapshot.read(schema.MART, days).count())
    reports = [
        warehouse.read(spec).select(
            F.lit(spec.name).alias("table_name"),
            rows_removed.cast("bigint").alias("rows_removed"),
            F.count("*").alias("rows_after"),
            _sum_amounts(spec).alias("amount_after"),
        )
        for spec, rows_removed in removed_counts.items()
    ]
    return reduce(DataFrame.union, reports)


def distribute_by_key(
    spark: SparkSession, folder: str, segments: int | None = None
) -> DataFrame:
    """Return each account, transaction and status fact with its segment and matching event count."""
    snapshot, warehouse = _open(
        spark, folder, schema.CURRENCIES, *distribution.DISTRIBUTED_TABLES
    )
    distribution.distribute_by_key(warehouse, segments)
    return distribution.match_events(warehouse, snapshot.read(schema.EVENTS))


# Updates and derived tables


def denormalize_facts(spark: SparkSession, folder: str) -> DataFrame:
    """Return the denormalized fact table for dashboards, with values from all five dimensions."""
    snapshot, warehouse = _open(spark, folder)
    exports.denormalize_facts(warehouse, snapshot)
    return warehouse.table(exports.FLAT_FACTS).read()


def portable_hash_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Return the mapping from stored fact ids to hash keys that any engine can recompute."""
    snapshot, warehouse = _open(spark, folder)
    exports.write_key_map(warehouse, snapshot)
    return warehouse.read(exports.KEY_MAP).select(exports.KEY_MAP.columns)


def _open(
    spark: SparkSession, folder: str, *tables_to_copy: TableSpec
) -> tuple[Snapshot, Warehouse]:
    snapshot = Snapshot(spark, folder)
    return snapshot, Warehouse.working_copy(snapshot, *tables_to_copy)


def _as_files(snapshot: Snapshot, lines: TableSpec) -> str:
    location = new_scratch_location(snapshot.spark, lines.name)
    text_files.write_lines(snapshot.read(lines), location)
    return location


def _sum_amounts(spec: TableSpec) -> Column:
    """Return an expression that sums the table's amount column, or 0 if there are no amounts."""
    amount_columns = [
        name for name in ("amount", "amount_total") if name in spec.columns
    ]
    totals = [F.sum(F.col(name).cast("decimal(28,2)")) for name in amount_columns]
    return F.coalesce(*totals, F.lit(0).cast("decimal(38,2)"))


def _load_single_table(
    spark: SparkSession, folder: str, spec: TableSpec, runs: DailyRuns
) -> DataFrame:
    """Load and return one table, leaving the rest unchanged. Existing rows have a null `load_day`."""
    snapshot, warehouse = _open(spark, folder, spec)
    candidates_df = detail.Intake.of_runs(snapshot, runs).offers(spec)
    InsertOnlyLoader(warehouse.table(spec), snapshot, Audit()).append_strictly(
        candidates_df, runs
    )
    return warehouse.read(spec).select(*spec.key, spec.id, *spec.attributes, "load_day")
