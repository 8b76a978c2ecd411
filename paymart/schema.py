"""Table definitions for the source, staging, detail and mart layers."""

from dataclasses import replace

from paymart.storage.spec import Field, ForeignKey, TableSpec

# The code of the currency into which turnover is converted.
BASE_CURRENCY = 420

# Maximum lengths, in characters, of operation IDs and labels (country, status and type).
STAGED_ID_WIDTH, STAGED_LABEL_WIDTH = 100, 50
DETAIL_ID_WIDTH, DETAIL_LABEL_WIDTH = 60, 30

TEXT = "string"
INTEGER = "bigint"
TIME = "timestamp_ntz"
DATE = "date"
RATE = "decimal(5,3)"


def _event_fields(
    id_width: int | None = None, label_width: int | None = None
) -> tuple[Field, ...]:
    return (
        Field("operation_id", TEXT, id_width),
        Field("account_number_from", INTEGER),
        Field("account_number_to", INTEGER),
        Field("currency_code", INTEGER),
        Field("country", TEXT, label_width),
        Field("status", TEXT, label_width),
        Field("transaction_type", TEXT, label_width),
        Field("amount", INTEGER),
        Field("transaction_dt", TIME),
    )


def _make_nullable(*fields: Field) -> tuple[Field, ...]:
    return tuple(replace(field, nullable=True) for field in fields)


_LOAD_DAY = Field("load_day", DATE, nullable=True)
_FILE_NAME = Field("file_name", TEXT, nullable=True)
_REASON = Field("reason", TEXT)

# Inputs

EVENTS = TableSpec("payment_events", _event_fields())
# The event schema with the detail layer's length limits applied.
LOADABLE_EVENTS = TableSpec(
    "loadable_events", _event_fields(DETAIL_ID_WIDTH, DETAIL_LABEL_WIDTH)
)
QUOTES = TableSpec(
    "currency_rates",
    (
        Field("date_update", TIME),
        Field("currency_code", INTEGER),
        Field("currency_code_with", INTEGER),
        # Despite the name, an amount is multiplied by this rate.
        Field("currency_with_div", RATE),
    ),
)
EXTRACT_LINES = TableSpec(
    "extract_lines",
    (_FILE_NAME, Field("line_no", INTEGER, nullable=True), Field("raw_line", TEXT)),
)
RATE_LINES = replace(EXTRACT_LINES, name="rate_lines")

# Staging: append-only, preserving duplicates and nulls from the source

STAGED_EVENTS = TableSpec(
    "transactions",
    _make_nullable(*_event_fields(STAGED_ID_WIDTH, STAGED_LABEL_WIDTH)),
    dated_by="transaction_dt",
    sorted_by=("transaction_dt", "operation_id"),
    bookkeeping=(_LOAD_DAY, _FILE_NAME),
)
STAGED_QUOTES = TableSpec(
    "currencies",
    _make_nullable(*QUOTES.fields),
    dated_by="date_update",
    partition_name="rate_date",
    sorted_by=("date_update", "currency_code", "currency_code_with"),
    small_days=True,
)
REJECTED_EVENT_LINES = TableSpec("transactions_rej", (*EXTRACT_LINES.fields, _REASON))
REJECTED_QUOTE_LINES = replace(REJECTED_EVENT_LINES, name="currencies_rej")
QUARANTINED_EVENTS = TableSpec(
    "transactions_quarantine",
    (*_make_nullable(*EVENTS.fields), _REASON),
    bookkeeping=(_LOAD_DAY,),
)
QUARANTINED_QUOTES = TableSpec(
    "currencies_quarantine", (*STAGED_QUOTES.fields, _REASON)
)

# Detail: insert-only dimensions and facts


def _build_detail_spec(name: str, *fields: Field, **spec_options) -> TableSpec:
    audit_fields = (Field("load_dt", TIME), Field("load_src", TEXT, 20))
    metadata_fields = (_LOAD_DAY, Field("load_range", TEXT, nullable=True))
    return TableSpec(
        name, fields + audit_fields, bookkeeping=metadata_fields, **spec_options
    )


def _build_dimension_spec(
    name: str, id_column: str, natural_key: Field, *attributes: Field, **spec_options
) -> TableSpec:
    key = (natural_key.name,)
    fields = (Field(id_column, INTEGER), natural_key, *attributes)
    return _build_detail_spec(name, *fields, key=key, sorted_by=key, **spec_options)


_LARGE_DIMENSION_OPTIONS = {
    "dated_by": "load_dt",
    "partition_name": "load_date",
    "indexed": True,
}

ACCOUNTS = _build_dimension_spec(
    "dm_accounts",
    "account_id",
    Field("account_number", INTEGER),
    **_LARGE_DIMENSION_OPTIONS,
)
COUNTRIES = _build_dimension_spec(
    "dm_countries", "country_id", Field("country_name", TEXT, DETAIL_LABEL_WIDTH)
)
CURRENCIES = _build_dimension_spec(
    "dm_currencies", "currency_id", Field("currency_code", INTEGER)
)
TYPES = _build_dimension_spec(
    "dm_trans_types", "trans_type_id", Field("trans_type", TEXT, DETAIL_LABEL_WIDTH)
)

TYPE_FK = ForeignKey("trans_type_id", TYPES, "transaction_type")
TRANSACTIONS = _build_dimension_spec(
    "dm_transactions",
    "transaction_id",
    Field("operation_id", TEXT, DETAIL_ID_WIDTH),
    Field("trans_type_id", INTEGER),
    Field("trans_start_ts", TIME),
    foreign_keys=(TYPE_FK,),
    **_LARGE_DIMENSION_OPTIONS,
)

OPERATION_FK = ForeignKey("transaction_id", TRANSACTIONS, "operation_id")
SENDER_FK = ForeignKey("account_from", ACCOUNTS, "account_number_from")
RECEIVER_FK = ForeignKey("account_to", ACCOUNTS, "account_number_to")
CURRENCY_FK = ForeignKey("currency_id", CURRENCIES, "currency_code")
TARGET_CURRENCY_FK = ForeignKey("currency_id_with", CURRENCIES, "currency_code_with")
COUNTRY_FK = ForeignKey("country_id", COUNTRIES, "country")

RATES = _build_detail_spec(
    "fct_currency_exchange",
    Field("id", INTEGER),
    Field("currency_id", INTEGER),
    Field("currency_id_with", INTEGER),
    Field("update_dt", TIME),
    Field("currency_with_div", RATE),
    key=("currency_id", "currency_id_with", "update_dt"),
    foreign_keys=(CURRENCY_FK, TARGET_CURRENCY_FK),
    dated_by="update_dt",
    partition_name="rate_date",
    sorted_by=("update_dt",),
    small_days=True,
)
FACTS = _build_detail_spec(
    "fct_trans_amount_status",
    Field("id", INTEGER),
    Field("transaction_id", INTEGER),
    Field("account_from", INTEGER),
    Field("account_to", INTEGER),
    Field("currency_id", INTEGER),
    Field("country_id", INTEGER),
    Field("transaction_dt", TIME),
    Field("amount", INTEGER),
    Field("transaction_status", TEXT, DETAIL_LABEL_WIDTH, nullable=True),
    key=(
        "transaction_id",
        "account_from",
        "account_to",
        "currency_id",
        "transaction_status",
    ),
    foreign_keys=(OPERATION_FK, SENDER_FK, RECEIVER_FK, CURRENCY_FK, COUNTRY_FK),
    dated_by="transaction_dt",
    sorted_by=("transaction_dt", "transaction_status"),
    indexed=True,
)
# The foreign keys that, together with the status, define the fact table's grain.
FACT_GRAIN = (OPERATION_FK, SENDER_FK, RECEIVER_FK, CURRENCY_FK)

# Mart: the live table, and the shadow table where each day is built before it is published

MART = TableSpec(
    "global_metrics",
    (
        Field("date_update", DATE),
        Field("currency_from", INTEGER),
        Field("amount_total", "decimal(16,2)"),
        Field("cnt_transactions", INTEGER),
        Field("avg_transactions_per_account", "decimal(10,2)"),
        Field("cnt_accounts_make_transactions", INTEGER),
    ),
    key=("date_update", "currency_from"),
    dated_by="date_update",
    partition_name="metric_date",
    sorted_by=("date_update", "currency_from"),
    small_days=True,
)
MART_SHADOW = replace(MART, name="global_metrics_copy")
# Sentinel currency: a mart row with this code has no metrics and marks an incomplete daily refresh.
PLACEHOLDER_CURRENCY = 0

DIMENSIONS = (ACCOUNTS, COUNTRIES, CURRENCIES, TYPES, TRANSACTIONS)
DETAIL_TABLES = (*DIMENSIONS, RATES, FACTS)
# The tables required to resume incremental loading in another warehouse.
STATE_TABLES = (STAGED_QUOTES, *DETAIL_TABLES, MART)
ERROR_TABLES = (
    REJECTED_EVENT_LINES,
    REJECTED_QUOTE_LINES,
    QUARANTINED_EVENTS,
    QUARANTINED_QUOTES,
)
LAYERS = {
    "staging": (STAGED_EVENTS, STAGED_QUOTES),
    "detail": DETAIL_TABLES,
    "mart": (MART, MART_SHADOW),
}
