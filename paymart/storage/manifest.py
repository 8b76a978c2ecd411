"""Versioned manifest files that list the partition folders in each version of a table."""

import json
from collections.abc import Collection, Iterable
from dataclasses import dataclass, field
from datetime import date
from typing import Any, NamedTuple
from urllib.parse import urlparse

from pyspark.sql import SparkSession

from paymart.functions.times import days_between
from paymart.storage.files import Folder

Days = Collection[date | None]

MANIFESTS_FOLDER = "manifests"
# Spark's folder name for a null partition value.
NULL_DATE_PARTITION = "__HIVE_DEFAULT_PARTITION__"
# A period is identified by an ISO date prefix: 2022, 2022-10 or 2022-10-05.
PERIOD_LENGTHS = {"year": 4, "month": 7, "day": 10}


class Partition(NamedTuple):
    """A data folder for one period: a day or, after compaction, a month or year."""

    period: str
    path: str

    @property
    def is_group(self) -> bool:
        return len(self.period) < PERIOD_LENGTHS["day"]

    @property
    def days(self) -> list[date]:
        """The days in the period; empty for the null-date partition."""
        if self.period == NULL_DATE_PARTITION:
            return []
        if not self.is_group:
            return [date.fromisoformat(self.period)]
        year = int(self.period[: PERIOD_LENGTHS["year"]])
        days_in_year = days_between(date(year, 1, 1), date(year, 12, 31))
        return [day for day in days_in_year if day.isoformat().startswith(self.period)]


class IdempotencyToken(NamedTuple):
    """Identifies a commit, so that a restarted writer does not apply it twice."""

    writer: str
    sequence: int = 0


@dataclass(frozen=True)
class Manifest:
    """One version of a table: its partitions and the metadata (`notes`) committed by writers.

    `rows_version` is the last version that changed data, rather than only layout or metadata.
    """

    version: int = 0
    partitions: tuple[Partition, ...] = ()
    notes: dict[str, Any] = field(default_factory=dict)
    rows_version: int = 0

    def covering(self, days: Days | None) -> list[Partition]:
        """Return the partitions that may contain rows for `days`, or all if `days` is None."""
        if days is None:
            return list(self.partitions)
        periods = {
            day.isoformat()[:length] if day else NULL_DATE_PARTITION
            for day in days
            for length in PERIOD_LENGTHS.values()
        }
        return [
            partition for partition in self.partitions if partition.period in periods
        ]

    def has(self, token: IdempotencyToken | None) -> bool:
        return token is not None and self.notes.get(token.writer, -1) >= token.sequence


class ManifestLog:
    """The log of immutable manifests for the table at `location`. Versions start at 1."""

    def __init__(self, spark: SparkSession, location: str):
        self._folder = Folder(spark, f"{location}/{MANIFESTS_FOLDER}")
        self.location = self._folder.location.removesuffix(f"/{MANIFESTS_FOLDER}")
        # Manifests store paths relative to this root, so that a warehouse can be moved or copied.
        self._root = self.location.rpartition("/")[0] + "/"
        self._newest = Manifest()

    def current(self) -> Manifest:
        """Return the latest manifest, using exponential search to avoid listing older versions."""
        version, step = self._newest.version, 1
        while step:
            if self._folder.has(_file_name(version + step)):
                version, step = version + step, 2 * step
            else:
                step //= 2
        self._newest = self.read(version)
        return self._newest

    def read(self, version: int) -> Manifest:
        """Read the manifest for `version`. Version 0 is the empty state before the table exists."""
        if version in (0, (cached := self._newest).version):
            return cached if version else Manifest()
        payload = json.loads(self._folder.read_text(_file_name(version)))
        partitions = tuple(
            Partition(period, path if urlparse(path).scheme else self._root + path)
            for period, path in payload["partitions"]
        )
        return Manifest(
            version, partitions, payload["notes"], payload.get("rows_version", version)
        )

    def write(self, manifest: Manifest) -> None:
        """Commit a new version. Raises FileExistsError if another writer committed it first."""
        partitions = [
            (period, path.removeprefix(self._root))
            for period, path in manifest.partitions
        ]
        manifest_json = json.dumps(
            {
                "partitions": partitions,
                "notes": manifest.notes,
                "rows_version": manifest.rows_version,
            }
        )
        self._folder.create_text(_file_name(manifest.version), manifest_json)
        self._newest = manifest


def get_partition_days(partitions: Iterable[Partition]) -> list[date]:
    """Return the sorted, distinct days covered by the partitions."""
    return sorted({day for partition in partitions for day in partition.days})


def _file_name(version: int) -> str:
    return f"{version:012}.json"
