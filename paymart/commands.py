"""CLI command handlers. Commands that run daily loads return whether any day failed."""

import json
from argparse import Namespace
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from datetime import date

from pyspark.sql import DataFrame

from paymart import schema
from paymart.operators.insert_only import Audit
from paymart.operators.runs import DailyRuns, RunOutcome
from paymart.plans import (
    catch_up,
    detail,
    distribution,
    mart,
    merges,
    rollback,
    staging,
)
from paymart.plans.rebuild import source_to_mart
from paymart.registry import DATED_TABLES, STREAMS, all_queries
from paymart.session import build_session
from paymart.sources import csv_export
from paymart.sources.database import Connection, extract_events
from paymart.sources.snapshot import Snapshot
from paymart.storage import catalog, maintenance
from paymart.storage.scratch import ScratchSpace
from paymart.storage.warehouse import Warehouse
from paymart.streaming.run import StreamRun

Command = Callable[[Namespace], bool | None]


def create_tables(args: Namespace) -> None:
    """Create any missing tables in all layers and register them in the Spark catalog."""
    catalog.register_tables(_open_warehouse(args))


def restore(args: Namespace) -> None:
    """Restore the rates, detail layer and mart from a snapshot into a new warehouse."""
    warehouse = _open_warehouse(args)
    warehouse.restore(Snapshot(warehouse.spark, args.location), *schema.STATE_TABLES)


def rebuild(args: Namespace) -> None:
    """Build a new warehouse from a snapshot's raw events and rates, quarantining bad rows."""
    warehouse = _open_warehouse(args)
    snapshot = Snapshot(warehouse.spark, args.location)
    events_df = snapshot.read(schema.EVENTS)
    quotes_df = snapshot.read(schema.QUOTES)
    source_to_mart(
        warehouse,
        events_df,
        quotes_df,
        args.rate_match,
        Audit(args.load_src),
        _get_as_of_date(args),
    )


def stage_events(args: Namespace) -> bool:
    """Extract each day's events from the source, validate them and append them to staging."""
    with _open_source_events(args) as events_df:
        report = staging.stage_transactions(
            _open_warehouse(args),
            events_df,
            _get_daily_runs(args),
            args.again,
            as_of=_get_as_of_date(args),
        )
    return any(run.outcome is RunOutcome.FAILED for run in report)


def stage_extracts(args: Namespace) -> None:
    """Bulk-load a folder of CSV extracts into staging, quarantining malformed lines."""
    staging.load_transactions_csv(
        _open_warehouse(args), args.location, _get_as_of_date(args)
    )


def stage_rates(args: Namespace) -> None:
    """Append a rate history file to staging, quarantining malformed lines."""
    staging.stage_rates(_open_warehouse(args), args.location, _get_as_of_date(args))


def resend_rejects(args: Namespace) -> None:
    """Reprocess rejected event and quote lines, staging those that can be fixed automatically."""
    for feed in (staging.EVENT_FEED, staging.QUOTE_FEED):
        staging.reprocess_rejects(_open_warehouse(args), feed)


def export_events(args: Namespace) -> None:
    """Export source events as one CSV extract per day."""
    with _open_source_events(args) as events_df:
        csv_export.export_events(events_df, args.location, _get_daily_runs(args))


def load_detail(args: Namespace) -> bool:
    """Load the dimensions and facts from staging."""
    loads = detail.backfill_detail(
        _open_warehouse(args),
        _get_daily_runs(args),
        audit=Audit(args.load_src),
        as_of=_get_as_of_date(args),
    )
    return any(load.failures for load in loads)


def refresh_mart(args: Namespace) -> None:
    """Rebuild the mart partitions for a date range in a separate location, then swap them in."""
    mart.backfill_mart(
        _open_warehouse(args),
        *_get_date_range(args),
        args.rate_match,
        as_of=_get_as_of_date(args),
    )


def repair_mart(args: Namespace) -> None:
    """Rebuild the mart partitions that still have an active placeholder row."""
    mart.repair_interrupted_refreshes(_open_warehouse(args), args.rate_match)


def roll_back_mart(args: Namespace) -> None:
    """Roll back the most recently published version of the mart."""
    mart.roll_back(_open_warehouse(args))


def roll_back_loads(args: Namespace) -> None:
    """Delete detail rows loaded after a timestamp and rebuild the affected mart partitions."""
    rollback.roll_back_loads(_open_warehouse(args), args.after, args.rate_match)


def distribute_by_key(args: Namespace) -> None:
    """Index accounts, transactions and facts by key so that loads avoid shuffling existing rows."""
    distribution.distribute_by_key(_open_warehouse(args), args.segments)


def run_all_layers(args: Namespace) -> bool:
    """Run the staging, detail and mart loads for a day or a date range."""
    warehouse = _open_warehouse(args)
    audit = Audit(args.load_src)
    with _open_source_events(args) as events_df:
        return catch_up.backfill_all_layers(
            warehouse,
            events_df,
            _get_daily_runs(args),
            args.rate_match,
            audit,
            args.again,
            as_of=_get_as_of_date(args),
        ).has_failures


def reload_late_days(args: Namespace) -> bool:
    """Reload the days in a previously loaded range that have late-arriving events."""
    warehouse = _open_warehouse(args)
    audit = Audit(args.load_src)
    with _open_source_events(args) as events_df:
        return catch_up.reload_late_days(
            warehouse,
            events_df,
            _get_daily_runs(args).end,
            args.rate_match,
            audit,
            _get_as_of_date(args),
        ).has_failures


def merge_corrections(args: Namespace) -> None:
    """Merge source corrections into the fact table and print the dates of stale mart partitions."""
    warehouse = _open_warehouse(args)
    with _open_source_events(args) as events_df:
        stale_days = merges.merge_corrections(
            warehouse.table(schema.FACTS), events_df, warehouse
        )
    for day in sorted(stale_days):
        print(day)


def run_stream(args: Namespace) -> None:
    """Run a streaming query over a landing folder, resuming from its last checkpoint."""
    warehouse = _open_warehouse(args)
    stream = STREAMS[args.name]
    stream_df = stream.watch(warehouse.spark, args.location, args.files_per_batch)
    run = StreamRun(
        f"{warehouse.root}/streams/{args.name}",
        args.interval,
        upkeep=lambda: maintenance.regroup_written_tables(warehouse, date.today()),
    )
    stream.start(warehouse, stream_df, run).awaitTermination()


def drop_days(args: Namespace) -> None:
    """Drop a table's partitions for a date range."""
    maintenance.drop_partitions(
        _open_warehouse(args).table(DATED_TABLES[args.table]), *_get_date_range(args)
    )


def compact(args: Namespace) -> None:
    """Compact each daily partition and merge older ones into monthly and yearly partitions."""
    table = _open_warehouse(args).table(DATED_TABLES[args.table])
    maintenance.compact_by_age(table, args.as_of, args.months, args.years)


def list_unused(args: Namespace) -> None:
    """Print orphaned data folders that no table references. Nothing is deleted."""
    for folder in maintenance.find_orphaned_folders(_open_warehouse(args)):
        print(folder)


def list_queries(args: Namespace) -> None:
    """Print the name and summary of every registered query."""
    lines = [
        f"{name}: {query.__doc__.splitlines()[0]}\n"
        for name, query in all_queries().items()
    ]
    print("".join(lines), end="")


def run_query(args: Namespace) -> None:
    """Run a registered query and show its first rows or write the full result as Parquet."""
    result_df = all_queries()[args.name](build_session(), args.location)
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show(truncate=False)


def _open_warehouse(args: Namespace) -> Warehouse:
    return Warehouse(build_session(), args.warehouse)


def _get_date_range(args: Namespace) -> tuple[date, date]:
    return args.day, args.through or args.day


def _get_as_of_date(args: Namespace) -> date:
    """Return the reference date for data age: `as_of`, else the job's end date, else today."""
    return args.as_of or (_get_date_range(args)[1] if "day" in args else date.today())


def _get_daily_runs(args: Namespace) -> DailyRuns:
    return DailyRuns(*_get_date_range(args), args.window_days)


@contextmanager
def _open_source_events(args: Namespace) -> Iterator[DataFrame]:
    """Yield the source events for the daily runs. Any database extract is cleaned up on exit."""
    spark = build_session()
    runs = _get_daily_runs(args)
    if not args.connection:
        events_df = spark.read.schema(schema.EVENTS.schema).parquet(args.source)
        yield events_df.where(runs.covers("transaction_dt"))
        return
    connection = Connection(**json.loads(args.connection.read_text()))
    with ScratchSpace(spark) as scratch:
        extract_window = runs.first_day, runs.end
        yield extract_events(
            spark, connection, args.source, *extract_window, keep=scratch.save
        ).rows
