"""Expose a table version as a SQL view.

The view selects from an external table with one partition per data directory. Partitions are added
first and the view is then switched in a single statement, so readers see each change atomically.
"""

from collections.abc import Collection
from hashlib import blake2s

from pyspark.sql import SparkSession

from paymart.storage.manifest import NULL_DATE_PARTITION, Partition
from paymart.storage.spec import TableSpec

SOURCE_PROPERTY = "paymart.source"


def show_folders(
    spark: SparkSession,
    namespace: str,
    spec: TableSpec,
    location: str,
    partitions: Collection[Partition],
    previous_partitions: Collection[Partition],
) -> None:
    """Point the view `<namespace>.<spec.name>` at `partitions`, creating missing catalog objects.

    `previous_partitions` stay registered so that in-flight queries can still read them.
    """
    view = f"`{namespace}`.`{spec.name}`"
    external_table = f"`{namespace}`.`{spec.name}__folders`"
    view_exists = spark.catalog.tableExists(view)
    if not view_exists:
        _create_table(spark, namespace, external_table, spec, location)
    if _get_table_source(spark, external_table) != location:
        raise ValueError(f"{view} exists already and is not the table at {location}")

    registered = {
        name for (name,) in spark.sql(f"SHOW PARTITIONS {external_table}").collect()
    }
    if missing := [p for p in partitions if _name(spec, p) not in registered]:
        add_clauses = [
            f"{_partition_clause(_name(spec, p))} LOCATION {to_sql_literal(p.path)}"
            for p in missing
        ]
        spark.sql(
            f"ALTER TABLE {external_table} ADD IF NOT EXISTS {' '.join(add_clauses)}"
        )
    ddl_command = "ALTER" if view_exists else "CREATE"
    spark.sql(
        f"{ddl_command} VIEW {view} AS {_build_view_query(external_table, spec, partitions)}"
    )
    if stale := registered - {
        _name(spec, p) for p in (*partitions, *previous_partitions)
    }:
        spark.sql(
            f"ALTER TABLE {external_table} DROP IF EXISTS {', '.join(map(_partition_clause, stale))}"
        )


def to_sql_literal(text: str) -> str:
    """Escape and quote `text` as a Spark SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _create_table(
    spark: SparkSession, namespace: str, name: str, spec: TableSpec, location: str
) -> None:
    namespace_location = to_sql_literal(f"{location.rpartition('/')[0]}/{namespace}.db")
    spark.sql(
        f"CREATE NAMESPACE IF NOT EXISTS `{namespace}` LOCATION {namespace_location}"
    )
    date_column_ddl = f"{spec.partition_name} date, " if spec.dated_by else ""
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {name} ({spec.schema}) USING parquet"
        f" PARTITIONED BY ({date_column_ddl}folder string) LOCATION {to_sql_literal(location)}"
        f" TBLPROPERTIES ('{SOURCE_PROPERTY}' = {to_sql_literal(location)})"
    )


def _get_table_source(spark: SparkSession, name: str) -> str | None:
    if not spark.catalog.tableExists(name):
        return None
    return dict(spark.sql(f"SHOW TBLPROPERTIES {name}").collect()).get(SOURCE_PROPERTY)


def _build_view_query(
    external_table: str, spec: TableSpec, partitions: Collection[Partition]
) -> str:
    """Build the view's query. Monthly and yearly partitions derive the date from each row."""

    def build_select(selected_partitions: list[Partition], date_expr: str) -> str:
        columns = {field.name: field.name for field in spec.stored_fields}
        columns |= {spec.date_column: date_expr} if spec.dated_by else {}
        folder_ids = (
            ", ".join(to_sql_literal(_folder_id(p)) for p in selected_partitions)
            or "NULL"
        )
        select_list = ", ".join(f"{expr} AS {name}" for name, expr in columns.items())
        return (
            f"SELECT {select_list} FROM {external_table} WHERE folder IN ({folder_ids})"
        )

    query = build_select([p for p in partitions if not p.is_group], spec.partition_name)
    if compacted := [p for p in partitions if p.is_group]:
        query += (
            f" UNION ALL {build_select(compacted, f'CAST({spec.dated_by} AS date)')}"
        )
    return query


def _folder_id(partition: Partition) -> str:
    return blake2s(partition.path.encode(), digest_size=8).hexdigest()


def _name(spec: TableSpec, partition: Partition) -> str:
    """Return the partition name in SHOW PARTITIONS format."""
    first_day = partition.days[0] if partition.days else NULL_DATE_PARTITION
    date_prefix = f"{spec.partition_name}={first_day}/" if spec.dated_by else ""
    return f"{date_prefix}folder={_folder_id(partition)}"


def _partition_clause(name: str) -> str:
    pairs = (part.split("=") for part in name.split("/"))
    values = (
        f"{key} = {'null' if value == NULL_DATE_PARTITION else to_sql_literal(value)}"
        for key, value in pairs
    )
    return f"PARTITION ({', '.join(values)})"
