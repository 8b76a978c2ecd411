from decimal import Decimal

import pytest

from paymart import schema
from paymart.operators.runs import DailyRuns
from paymart.plans import detail, mart, turnover
from paymart.plans.turnover import RateMatch
from paymart.storage.warehouse import Warehouse
from tests import two_days
from tests.rows import make_df, collect_sorted, october

ZERO_METRICS = (Decimal(0), 0, Decimal(0), 0)
STALE_MART_ROWS = [
    (october(1), 999, Decimal(1), 1, Decimal(1), 1),
    (october(2), schema.PLACEHOLDER_CURRENCY, *ZERO_METRICS),
    (october(3), schema.PLACEHOLDER_CURRENCY, *ZERO_METRICS),
    (october(3), 999, Decimal(3), 1, Decimal(1), 1),
]


@pytest.fixture(scope="module")
def loaded(spark, tmp_path_factory) -> Warehouse:
    """Return a warehouse with the two-day dataset loaded into the detail layer."""
    warehouse = Warehouse(spark, str(tmp_path_factory.mktemp("detail")))
    warehouse.table(schema.STAGED_EVENTS).append(make_df(spark, two_days.EVENTS))
    warehouse.table(schema.STAGED_QUOTES).append(
        make_df(spark, two_days.QUOTES, schema.QUOTES)
    )
    detail.backfill_detail(warehouse, DailyRuns(october(1), october(2)))
    return warehouse


@pytest.fixture
def stale(spark, warehouse) -> Warehouse:
    warehouse.table(schema.MART).append(make_df(spark, STALE_MART_ROWS, schema.MART))
    return warehouse


def read_mart_rows(warehouse) -> list[tuple]:
    return collect_sorted(warehouse.read(schema.MART))


@pytest.mark.parametrize(
    ("rule", "expected"),
    [
        (RateMatch.WINDOW, two_days.EXPECTED_WINDOW_MART),
        (RateMatch.SAME_DAY, two_days.EXPECTED_SAME_DAY_MART),
    ],
)
def test_metrics_match_hand_calculated_values_for_both_rate_rules(
    loaded, rule, expected
):
    assert collect_sorted(turnover.global_metrics(loaded, rule)) == expected


def test_base_currency_is_configurable(loaded):
    metrics_df = turnover.global_metrics(
        loaded, RateMatch.SAME_DAY, [october(1)], base=410
    )
    expected = [(410, Decimal("800")), (420, Decimal("555.50")), (430, Decimal("1400"))]
    assert collect_sorted(metrics_df, "currency_from", "amount_total") == expected


def test_refresh_moves_old_partition_to_shadow_table_and_is_rerunnable(stale, loaded):
    other_partition_files = set(
        stale.read(schema.MART, [october(2), october(3)]).inputFiles()
    )
    mart.refresh_mart(stale, october(1), RateMatch.WINDOW, loaded)
    assert collect_sorted(stale.read(schema.MART_SHADOW)) == STALE_MART_ROWS[:1]
    mart.refresh_mart(stale, october(1), RateMatch.WINDOW, loaded)
    assert (
        read_mart_rows(stale) == two_days.EXPECTED_WINDOW_MART[:3] + STALE_MART_ROWS[1:]
    )
    assert other_partition_files < set(stale.read(schema.MART).inputFiles())


def test_backfill_clears_days_without_payments_and_can_be_rolled_back(stale, loaded):
    mart.backfill_mart(stale, october(1), october(3), RateMatch.WINDOW, loaded)
    assert read_mart_rows(stale) == two_days.EXPECTED_WINDOW_MART
    assert mart.roll_back(stale) == [october(1), october(2), october(3)]
    assert read_mart_rows(stale) == STALE_MART_ROWS


@pytest.mark.parametrize(
    "table", [schema.MART_SHADOW, schema.MART], ids=lambda spec: spec.name
)
def test_failure_before_publish_leaves_mart_unchanged(
    stale, loaded, stopping_before, table
):
    with stopping_before(table.name):
        mart.backfill_mart(stale, october(1), october(3), RateMatch.WINDOW, loaded)
    assert read_mart_rows(stale) == STALE_MART_ROWS
    mart.backfill_mart(stale, october(1), october(3), RateMatch.WINDOW, loaded)
    assert read_mart_rows(stale) == two_days.EXPECTED_WINDOW_MART


def test_repairs_only_days_with_placeholder_row(spark, stale, loaded):
    stale_shadow_row = (october(2), 888, *ZERO_METRICS)
    stale.table(schema.MART_SHADOW).append(
        make_df(spark, [stale_shadow_row], schema.MART)
    )
    repaired_days = mart.repair_interrupted_refreshes(stale, RateMatch.WINDOW, loaded)
    assert repaired_days == [october(2), october(3)]
    assert (
        read_mart_rows(stale) == STALE_MART_ROWS[:1] + two_days.EXPECTED_WINDOW_MART[3:]
    )
    assert mart.repair_interrupted_refreshes(stale, RateMatch.WINDOW, loaded) == []


@pytest.mark.parametrize(
    ("rows", "fault"),
    [
        (STALE_MART_ROWS[:1] * 2, "not unique"),
        ([(october(1), 410, None, *ZERO_METRICS[1:])], "total is null"),
    ],
)
def test_publish_rejects_constraint_violations(spark, stale, rows, fault):
    with pytest.raises(mart.ConstraintError, match=fault):
        mart.publish_days(stale, make_df(spark, rows, schema.MART), [october(1)])
    assert read_mart_rows(stale) == STALE_MART_ROWS
