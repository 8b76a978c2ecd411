import os
from collections.abc import Mapping
from contextlib import contextmanager
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter

from paymart import limits
from paymart.session import build_session
from paymart.storage.table import Table
from paymart.storage.warehouse import Warehouse
from tests.rows import collect_sorted
from tests.small_snapshot import write_small_snapshot

# Lower the thresholds so that small inputs exercise the large-table and data-skew code paths.
LARGE_DATA_CONFIG = {
    limits.BROADCAST_ROWS.setting: "0",
    limits.SKEWED_GROUP_ROWS.setting: "10",
    limits.LARGE_TABLE_BYTES.setting: "100",
    limits.SMALL_TABLE_BYTES.setting: "0",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "local[*]",
        {
            "spark.checkpoint.dir": str(spark_dir / "checkpoints"),
            "spark.driver.extraJavaOptions": f"-Dderby.system.home={spark_dir}",
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(spark_dir / "catalog"),
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_dir() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample(data_dir) -> str:
    """Return the path of the snapshot used for end-to-end query tests."""
    return str(data_dir / "sf0.01")


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def answer(spark, tmp_path):
    """Return a function that collects a query's sorted rows over a snapshot of the given tables."""
    return lambda query, **tables: collect_sorted(
        query(spark, write_small_snapshot(tmp_path, **tables))
    )


@pytest.fixture
def configure(spark):
    """Yield a function that overrides Spark session settings until the test ends."""
    original_settings = {}

    def override_settings(settings: Mapping[str, str]) -> None:
        for name, value in settings.items():
            original_settings.setdefault(name, spark.conf.get(name, None))
            spark.conf.set(name, value)

    yield override_settings
    for name, value in original_settings.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture
def as_if_large(configure) -> None:
    configure(LARGE_DATA_CONFIG)


@pytest.fixture
def plan_of(capsys, configure):
    """Return a function that gets a DataFrame's physical plan (the final AQE plan, if executed)."""
    configure({"spark.sql.maxMetadataStringLength": "2000"})

    def get_physical_plan(df) -> str:
        df.explain()
        return capsys.readouterr().out.split("== Initial Plan ==")[0]

    return get_physical_plan


@pytest.fixture
def written_plans(configure, monkeypatch) -> list[str]:
    """Capture the physical plan of every Parquet write."""
    configure({"spark.sql.maxMetadataStringLength": "2000"})
    plans = []
    original_write = DataFrameWriter.parquet

    def record_plan_and_write(writer, path):
        plans.append(writer._df._jdf.queryExecution().executedPlan().toString())
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_plan_and_write)
    return plans


@pytest.fixture
def stopping_before():
    """Return a context manager that injects and expects a failure before a table's next data commit."""

    @contextmanager
    def fail_before_commit(table_name: str):
        original_publish = Table.publish

        def publish_or_fail(table, base, **changes):
            if table.spec.name == table_name and changes.keys() & {"add", "remove"}:
                raise RuntimeError("stopped by the test")
            return original_publish(table, base, **changes)

        with pytest.MonkeyPatch.context() as patch:
            patch.setattr(Table, "publish", publish_or_fail)
            with pytest.raises(Exception, match="stopped by the test"):
                yield

    return fail_before_commit
