"""Insert-only, idempotent load of the detail layer: five dimensions and two fact tables."""

from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass, replace
from datetime import date
from functools import partial
from hashlib import blake2s
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paymart import schema
from paymart.functions.events import (
    QUEUED,
    has_status,
    is_valid_account,
    has_valid_accounts,
)
from paymart.functions.keys import content_digest
from paymart.functions.times import midnight
from paymart.operators.insert_only import Audit, InsertOnlyLoader, TableLoadResult
from paymart.operators.lookup import with_dimension_values
from paymart.operators.runs import DailyRuns
from paymart.session import run_concurrently
from paymart.storage.maintenance import run_maintenance
from paymart.storage.manifest import IdempotencyToken
from paymart.storage.spec import TableSpec
from paymart.storage.warehouse import TableSource, Warehouse

# Tables within a stage load concurrently and depend only on tables from earlier stages.
STAGES = (
    (schema.ACCOUNTS, schema.COUNTRIES, schema.CURRENCIES, schema.TYPES),
    (schema.TRANSACTIONS,),
    (schema.RATES, schema.FACTS),
)


@dataclass(frozen=True)
class Intake:
    """The staged input rows for a load.

    When `runs` is set, each row is tagged with the `load_day` of the run that reads it.
    """

    events: DataFrame
    quotes: DataFrame | None = None
    runs: DailyRuns | None = None

    @classmethod
    def of_runs(cls, staging: TableSource, runs: DailyRuns) -> Self:
        events = runs.assign(
            staging.read(schema.STAGED_EVENTS, runs.days_read), "transaction_dt"
        )
        quotes = runs.assign(
            staging.read(schema.STAGED_QUOTES, runs.days_read), "date_update"
        )
        return cls(events, quotes, runs)

    def offers(self, spec: TableSpec) -> DataFrame:
        """Return a detail table's candidate rows, before deduplication and surrogate key lookup."""
        return _EXTRACTORS[spec](self)


def load_detail(
    warehouse: Warehouse,
    day: date,
    window_days: int = 1,
    staging: TableSource | None = None,
    audit: Audit | None = None,
    as_of: date | None = None,
) -> list[TableLoadResult]:
    """Run `backfill_detail` for a single day. Rerun a day to pick up late-arriving rows."""
    return backfill_detail(
        warehouse, DailyRuns(day, day, window_days), staging, audit, as_of=as_of
    )


def backfill_detail(
    warehouse: Warehouse,
    runs: DailyRuns,
    staging: TableSource | None = None,
    audit: Audit | None = None,
    skip: Collection[date] = (),
    as_of: date | None = None,
) -> list[TableLoadResult]:
    """Load a date range with one write per table, matching the result of daily runs in date order.

    If a table fails for a day, that day's later stages are skipped; its earlier stages are kept and
    later days still load. Rerunning the same range resumes an interrupted load and otherwise adds
    nothing, unless the staged rows have changed. Input is read from `staging`, which defaults to
    the warehouse's own staging tables. If `as_of` is set, partitions are then regrouped by age.
    """
    runs = with_input_fingerprint(runs, staging or warehouse)
    batch, audit = Intake.of_runs(staging or warehouse, runs), audit or Audit()

    def load_table(spec: TableSpec, skipped_days: Collection[date]) -> TableLoadResult:
        loader = InsertOnlyLoader(warehouse.table(spec), warehouse, audit)
        return loader.append_strictly(batch.offers(spec), runs, skipped_days)

    results = []
    for stage in STAGES:
        skipped_days = set(skip).union(*(result.failures for result in results))
        results += run_concurrently(
            warehouse.spark, [partial(load_table, spec, skipped_days) for spec in stage]
        )
    run_maintenance(warehouse, as_of)
    return results


def with_input_fingerprint(runs: DailyRuns, staging: TableSource) -> DailyRuns:
    """Return `runs` with `input_version` set to a content hash of the staged rows they read.

    The hash ignores storage location, duplicates and unrelated staged rows, so a restart resumes
    the same backfill. Once a day is corrected or receives late rows, the hash changes and all
    previously loaded rows count as history, since that day must see the dimension rows added by
    later days. A single-day run needs no fingerprint because it already sees all stored rows.
    """
    if runs.input_version or runs.first_day == runs.last_day:
        return runs

    def compute_digest(spec: TableSpec) -> str | None:
        staged_df = staging.read(spec, runs.days_read).where(runs.covers(spec.dated_by))
        return staged_df.agg(content_digest(*spec.columns)).first()[0]

    staging_specs = (schema.STAGED_EVENTS, schema.STAGED_QUOTES)
    digests = str(
        run_concurrently(
            staging.spark, [partial(compute_digest, spec) for spec in staging_specs]
        )
    )
    return replace(
        runs, input_version=blake2s(digests.encode(), digest_size=8).hexdigest()
    )


def load_clean_rows(
    warehouse: Warehouse,
    intake: Intake,
    audit: Audit,
    token: IdempotencyToken,
    first_by: Sequence[str] = (),
) -> None:
    """Load rows known to satisfy the null and length constraints, deduplicating by key.

    See `InsertOnlyLoader.append_first` for `first_by`.
    """

    def load_table(spec: TableSpec) -> None:
        if spec is not schema.RATES or intake.quotes is not None:
            loader = InsertOnlyLoader(warehouse.table(spec), warehouse, audit)
            loader.append_first(intake.offers(spec), token, first_by)

    for stage in STAGES:
        run_concurrently(warehouse.spark, [partial(load_table, spec) for spec in stage])


def facts_to_events(
    facts: DataFrame, dimensions: TableSource, *extra_columns: str
) -> DataFrame:
    """Join facts to their dimensions to reconstruct events, keeping the facts' `extra_columns`."""
    # Look up string columns last to keep them out of the other lookups' shuffles.
    foreign_keys = (
        schema.SENDER_FK,
        schema.RECEIVER_FK,
        schema.OPERATION_FK,
        schema.CURRENCY_FK,
        schema.COUNTRY_FK,
    )
    return with_dimension_values(facts, dimensions, foreign_keys).select(
        *(fk.source for fk in schema.FACT_GRAIN),
        F.col("transaction_status").alias("status"),
        "country",
        "amount",
        "transaction_dt",
        *extra_columns,
    )


def _extract_accounts(intake: Intake) -> DataFrame:
    """Extract valid sender and receiver accounts, even when the counterparty is invalid."""
    account_numbers = F.explode(F.array("account_number_from", "account_number_to"))
    return intake.events.withColumn("account_number", account_numbers).where(
        is_valid_account("account_number")
    )


def _extract_countries(intake: Intake) -> DataFrame:
    return intake.events.withColumnRenamed("country", "country_name")


def _extract_types(intake: Intake) -> DataFrame:
    return intake.events.withColumnRenamed("transaction_type", "trans_type")


def _extract_currencies(intake: Intake) -> DataFrame:
    """Extract currency codes from events and quotes. A run uses only its day's midnight quotes."""
    quotes = intake.quotes
    run_columns = ["load_day"] if intake.runs else []
    if quotes is None:
        return intake.events
    if intake.runs:
        quotes = quotes.where(F.col("date_update") == midnight(F.col("load_day")))
    codes = F.explode(F.array("currency_code", "currency_code_with")).alias(
        "currency_code"
    )
    return intake.events.select(*run_columns, "currency_code").unionByName(
        quotes.select(*run_columns, codes)
    )


def _extract_transactions(intake: Intake) -> DataFrame:
    queued_df = intake.events.where(has_status(QUEUED) & has_valid_accounts())
    return queued_df.withColumnRenamed("transaction_dt", "trans_start_ts")


def _extract_rates(intake: Intake) -> DataFrame:
    return intake.quotes.withColumnRenamed("date_update", "update_dt")


def _extract_facts(intake: Intake) -> DataFrame:
    """Extract events of any status. The lookup later drops those whose operation was never queued."""
    return intake.events.where(has_valid_accounts()).withColumnRenamed(
        "status", "transaction_status"
    )


_EXTRACTORS: dict[TableSpec, Callable[[Intake], DataFrame]] = {
    schema.ACCOUNTS: _extract_accounts,
    schema.COUNTRIES: _extract_countries,
    schema.CURRENCIES: _extract_currencies,
    schema.TYPES: _extract_types,
    schema.TRANSACTIONS: _extract_transactions,
    schema.RATES: _extract_rates,
    schema.FACTS: _extract_facts,
}
