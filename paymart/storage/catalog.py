"""Registration of warehouse tables in the Spark catalog, for SQL users and dashboards."""

from dataclasses import dataclass
from functools import partial
from typing import Self
from uuid import uuid4

from paymart import schema
from paymart.session import run_concurrently
from paymart.storage.spec import TableSpec
from paymart.storage.warehouse import Warehouse

STAGING_TABLES = (*schema.LAYERS["staging"], *schema.ERROR_TABLES)
CATALOG_TABLES = (*STAGING_TABLES, *schema.LAYERS["detail"], *schema.LAYERS["mart"])


@dataclass(frozen=True)
class Namespaces:
    """Catalog namespaces: one for the staging layer, and one shared by detail and mart."""

    staging: str = "stg"
    warehouse: str = "dwh"

    @classmethod
    def unused(cls) -> Self:
        """Return unique namespaces, so a working copy cannot collide with the live warehouse."""
        suffix = uuid4().hex
        return cls(f"{cls.staging}_{suffix}", f"{cls.warehouse}_{suffix}")

    def of(self, spec: TableSpec) -> str:
        return self.staging if spec in STAGING_TABLES else self.warehouse

    def name_of(self, spec: TableSpec) -> str:
        return f"`{self.of(spec)}`.`{spec.name}`"


def register_tables(
    warehouse: Warehouse, namespaces: Namespaces = Namespaces()
) -> None:
    """Register the warehouse tables in the catalog, creating any missing namespaces and tables.

    The registration is stored with each table, so later commits sync to the catalog automatically.
    Only a reader session without a metastore needs to call this again.
    """
    registrations = [
        partial(warehouse.table(spec).register, namespaces.of(spec))
        for spec in CATALOG_TABLES
    ]
    run_concurrently(warehouse.spark, registrations)
