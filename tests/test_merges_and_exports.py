import pytest
from pyspark.sql import functions as F

from paymart import schema
from paymart.operators.insert_only import Audit
from paymart.plans import detail, exports
from paymart.storage.manifest import IdempotencyToken
from paymart.storage.warehouse import Warehouse
from tests.rows import at, make_event, make_df, collect_sorted

STORED_EVENTS = [
    make_event("a", "queued", "01 09:00"),
    make_event("a", None, "02 09:00"),
    make_event("b", "queued", "05 09:00"),
]


@pytest.fixture(scope="module")
def loaded(spark, tmp_path_factory) -> Warehouse:
    warehouse = Warehouse(spark, str(tmp_path_factory.mktemp("detail")))
    detail.load_clean_rows(
        warehouse,
        detail.Intake(make_df(spark, STORED_EVENTS)),
        Audit(),
        IdempotencyToken("test"),
    )
    return warehouse


def test_exported_hash_keys_match_loaded_ids(warehouse, loaded):
    assert exports.write_key_map(warehouse, loaded) == 0
    keys = collect_sorted(warehouse.read(exports.KEY_MAP), "old_id", "fact_key")
    assert keys == collect_sorted(loaded.read(schema.FACTS), "id", "id")


def test_reports_key_collisions(warehouse, loaded):
    assert (
        exports.write_key_map(warehouse, loaded, key_of=lambda *columns: F.lit(7)) == 3
    )
    assert collect_sorted(warehouse.read(exports.KEY_COLLISIONS)) == [
        ("dm_accounts", 7, 2),
        ("dm_transactions", 7, 2),
        ("fct_trans_amount_status", 7, 2),
    ]
