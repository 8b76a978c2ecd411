from datetime import datetime

import pytest

from paymart import schema
from paymart.operators.insert_only import Audit
from paymart.operators.runs import DailyRuns
from paymart.plans import catch_up
from paymart.plans.rollback import roll_back_loads
from paymart.plans.turnover import RateMatch
from paymart.quality.warehouse import find_broken_foreign_keys
from tests.rows import make_event, make_df, collect_sorted, october

EVENTS = [
    make_event("good", "queued", "01 09:00"),
    make_event("good", "done", "01 09:05"),
    make_event("bad", "queued", "02 09:00", sender=7, country="south"),
    make_event("bad", "done", "02 09:05", sender=7, country="south"),
]
FIRST_LOAD_TIME = datetime(2022, 10, 2)


def load(warehouse, day: int) -> None:
    source = make_df(warehouse.spark, EVENTS)
    runs = DailyRuns(october(day), october(day))
    audit = Audit(load_dt=FIRST_LOAD_TIME.replace(day=day + 1))
    catch_up.backfill_all_layers(warehouse, source, runs, RateMatch.WINDOW, audit)


def tables(warehouse) -> list[list[tuple]]:
    return [
        collect_sorted(warehouse.read(spec))
        for spec in (*schema.DETAIL_TABLES, schema.MART)
    ]


@pytest.mark.parametrize(
    "stop", [schema.TRANSACTIONS, schema.MART], ids=lambda spec: spec.name
)
def test_interrupted_rollback_resumes_and_day_can_be_reloaded(
    warehouse, stopping_before, stop
):
    load(warehouse, 1)
    after_first_load = tables(warehouse)
    first_load_files = warehouse.read(schema.FACTS).inputFiles()
    load(warehouse, 2)
    after_second_load = tables(warehouse)
    with stopping_before(stop.name):
        roll_back_loads(warehouse, FIRST_LOAD_TIME, RateMatch.WINDOW)
    assert find_broken_foreign_keys(warehouse).isEmpty()
    assert roll_back_loads(warehouse, FIRST_LOAD_TIME, RateMatch.WINDOW) == [october(2)]
    assert roll_back_loads(warehouse, FIRST_LOAD_TIME, RateMatch.WINDOW) == []
    assert tables(warehouse) == after_first_load
    assert warehouse.read(schema.FACTS).inputFiles() == first_load_files
    load(warehouse, 2)
    assert tables(warehouse) == after_second_load
