"""Read and write sharded WARC archives of web pages.

An archive is a folder containing a manifest and `.warc.gz` files sorted by URL, with one gzip member
per record. The same pages and settings produce identical bytes regardless of input partitioning.
Each file is written to a temporary path and renamed once complete, so task retries are idempotent.
Spark commits the manifest last, and readers open only the files it lists.

Tasks access the folder through `pyarrow.fs`: a shared mount, HDFS, S3 or Google Cloud Storage.
"""

import gzip
import hashlib
import io
import re
from bisect import bisect_right
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby
from operator import attrgetter
from typing import NamedTuple
from uuid import uuid4

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paymart.limits import MEBIBYTE, SHUFFLE_PARTITIONS
from paymart.llm.frames import (
    CHUNK_SIZE,
    ROW_OVERHEAD,
    Columns,
    map_batches,
    sanitise_text,
    with_fields,
)
from paymart.llm.warc_records import (
    Capture,
    CorruptArchiveError,
    build_info_record,
    build_page_record,
    read_records,
)
from paymart.storage.files import Folder
from paymart.storage.scratch import Checkpoint, ScratchSpace

MANIFEST = "manifest"
MANIFEST_FIELDS = (
    "file_name string, records long, file_bytes long, sha256 string, first_url string, "
    "last_url string"
)
RECORD_FIELDS = (
    "page_id long, url string, record_id string, record_type string, payload_bytes long, "
    "payload_digest string, refers_to long, payload binary, file_name string"
)

_SAMPLES_PER_SHARD = 16


@dataclass(frozen=True)
class ArchiveSettings:
    """Archive layout settings.

    A shard is a URL range written by one task. It holds about `shard_bytes` of payload, or more if
    needed to stay within `max_shards`. A file rolls over before exceeding `file_bytes` compressed,
    but always contains at least one page. Identical payloads of at least `revisit_bytes` are
    deduplicated. Pages have no timestamp, so every record uses `date`.
    """

    shard_bytes: int = 16 * MEBIBYTE
    max_shards: int = 20_000
    file_bytes: int = 1000 * MEBIBYTE
    revisit_bytes: int = 1000
    compression_level: int = 3
    date: str = "1970-01-01T00:00:00Z"


def write_archive(
    pages: DataFrame, folder: str, settings: ArchiveSettings = ArchiveSettings()
) -> DataFrame:
    """Write one record per (page_id, url, html) row and return the manifest.

    Among pages sharing a large payload, the highest page_id is written as the response and the rest
    as revisits. Rows tied for that id and rows with a null id are responses. Duplicate rows each get
    a record. Null html becomes an empty payload, a missing url becomes `about:blank`, and spaces and
    control characters in a url are percent-encoded. Other columns are ignored. Empty input produces
    an empty manifest. Raises FileExistsError if the folder already has a manifest.
    """
    spark = pages.sparkSession
    target = Folder(spark, folder)
    if target.has(MANIFEST):
        raise FileExistsError(f"{target.location} already holds an archive")
    page_id = F.col("page_id").cast("long")
    url = sanitise_text("url")
    pages = pages.select(
        F.concat_ws(" ", url, page_id).alias("sort_key"),
        page_id.alias("page_id"),
        url.alias("url"),
        sanitise_text("html").cast("binary").alias("payload"),
    )
    with ScratchSpace(spark) as scratch:
        digests = pages.withColumns(
            {"digest": F.sha1("payload"), "size": F.length("payload")}
        )
        page_metadata = scratch.save(
            digests.drop("payload"), payload_bytes=F.sum("size")
        )
        # Flag each revisit with a narrow marker row that sorts just before its page. This keeps
        # the payloads out of a join, so they are shuffled only once.
        revisit_markers = _build_revisit_entries(
            page_metadata.rows, settings.revisit_bytes
        )
        entries = pages.unionByName(revisit_markers, allowMissingColumns=True)
        sorted_entries = _range_sort(
            entries, _compute_shard_boundaries(page_metadata, settings)
        )
        write_partition = partial(
            _write_shards, folder=target.location, settings=settings
        )
        manifest = map_batches(
            sorted_entries.select(*_Entry._fields), write_partition, MANIFEST_FIELDS
        )
        manifest_dir = f"{MANIFEST}-{uuid4().hex}"
        manifest.write.json(f"{target.location}/{manifest_dir}")
    target.create_text(MANIFEST, manifest_dir)
    return read_manifest(spark, folder)


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per file in a committed archive, with its size, checksum and URL range."""
    source = Folder(spark, folder)
    if not source.has(MANIFEST):
        raise FileNotFoundError(f"{source.location} holds no finished archive")
    return spark.read.json(
        f"{source.location}/{source.read_text(MANIFEST)}", MANIFEST_FIELDS
    )


def read_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Read all responses and revisits. A revisit has a null `payload` and references its response.

    Files are streamed. A digest or record count mismatch fails the job.
    """
    files = read_manifest(spark, folder).select("file_name", "records")
    repartitioned = files.repartition(SHUFFLE_PARTITIONS.of(spark), "file_name")
    read_partition = partial(_read_files, folder=Folder(spark, folder).location)
    return map_batches(repartitioned, read_partition, RECORD_FIELDS)


class _Entry(NamedTuple):
    """A page, or a revisit marker linking pages with this sort key and digest to (page_id, url)."""

    shard: int
    sort_key: str
    digest: str | None
    page_id: int | None
    url: str
    payload: bytes | None


def _build_revisit_entries(page_metadata: DataFrame, revisit_bytes: int) -> DataFrame:
    large_pages = page_metadata.where(
        (F.col("size") >= revisit_bytes) & F.col("page_id").isNotNull()
    )
    latest_per_digest = (
        large_pages.groupBy("digest")
        .agg(F.max("page_id").alias("page_id"), F.min("page_id").alias("earliest"))
        .where(F.col("earliest") < F.col("page_id"))
    )
    responses = (
        large_pages.join(latest_per_digest, ["digest", "page_id"])
        .groupBy("digest", "page_id")
        .agg(F.min("url").alias("url"))
    )
    return (
        large_pages.select("sort_key", "digest", F.col("page_id").alias("own_id"))
        .join(responses, "digest")
        .where(F.col("own_id") < F.col("page_id"))
        .drop("own_id")
    )


def _compute_shard_boundaries(
    page_metadata: Checkpoint, settings: ArchiveSettings
) -> list[str]:
    """Return the starting sort key of each shard after the first.

    Spark's range partitioner resamples on every run. This uses hash-based sampling weighted by
    size, so the boundaries are deterministic for the same pages.
    """
    total_bytes = (
        page_metadata.figures["payload_bytes"] or 0
    ) + ROW_OVERHEAD * page_metadata.count
    bytes_per_sample = (
        max(settings.shard_bytes, total_bytes // settings.max_shards)
        // _SAMPLES_PER_SHARD
        + 1
    )
    is_sampled = (
        F.pmod(F.xxhash64("sort_key"), F.lit(bytes_per_sample))
        < F.col("size") + ROW_OVERHEAD
    )
    sample = (
        page_metadata.rows.where(is_sampled).select("sort_key").distinct().collect()
    )
    return sorted(key for (key,) in sample)[_SAMPLES_PER_SHARD::_SAMPLES_PER_SHARD]


def _range_sort(entries: DataFrame, boundaries: list[str]) -> DataFrame:
    def assign_shards(keys: pa.Array) -> Columns:
        return [[bisect_right(boundaries, key) for key in keys.to_pylist()]]

    return (
        with_fields(entries, assign_shards, [F.col("sort_key")], "shard int")
        .repartitionById(len(boundaries) + 1, "shard")
        .sortWithinPartitions("sort_key", F.asc_nulls_first("payload"), "page_id")
    )


def _write_shards(
    batches: Iterator[Columns], folder: str, settings: ArchiveSettings
) -> Iterator[Columns]:
    compress = partial(gzip.compress, compresslevel=settings.compression_level, mtime=0)
    entries = (
        _Entry(*values)
        for columns in batches
        for values in zip(*(column.to_pylist() for column in columns))
    )
    for shard, shard_entries in groupby(entries, attrgetter("shard")):
        members = (
            (url, compress(record))
            for url, record in _records(shard_entries, settings.date)
        )
        next_member, file_number = next(members, None), 0
        while next_member:
            name = f"part-{shard:05d}-{file_number:05d}.warc.gz"
            file = _PendingFile(
                folder, name, compress(build_info_record(name, settings.date))
            )
            while next_member and file.has_room(
                len(next_member[1]), settings.file_bytes
            ):
                file.add(*next_member)
                next_member = next(members, None)
            yield [[value] for value in file.commit()]
            file_number += 1


def _records(entries: Iterable[_Entry], date: str) -> Iterator[tuple[str, bytes]]:
    for _, group in groupby(entries, attrgetter("sort_key")):
        originals: dict[str, Capture] = {}
        digest_counts: Counter[str] = Counter()
        for entry in group:
            if entry.payload is None:
                originals[entry.digest] = Capture(
                    entry.page_id, entry.url, entry.digest
                )
                continue
            digest = hashlib.sha1(entry.payload).hexdigest()
            page = Capture(entry.page_id, entry.url, digest, digest_counts[digest])
            digest_counts[digest] += 1
            yield entry.url, build_page_record(
                page, entry.payload, originals.get(digest), date
            )


class _PendingFile:
    """An archive file written to a temporary path until it is committed."""

    def __init__(self, folder: str, name: str, header: bytes):
        self._files, path = _resolve_file_system(folder)
        self._name, self._path = name, f"{path}/{name}"
        self._draft = f"{path}/_{name}.{uuid4().hex}.open"
        self._stream = self._files.open_output_stream(self._draft, None, CHUNK_SIZE)
        self._stream.write(header)
        self._checksum = hashlib.sha256(header)
        self._size = len(header)
        self._records = 0
        self._first_url = ""
        self._last_url = ""

    def has_room(self, size: int, limit: int) -> bool:
        return not self._records or self._size + size <= limit

    def add(self, url: str, member: bytes) -> None:
        self._stream.write(member)
        self._checksum.update(member)
        self._first_url, self._last_url = self._first_url if self._records else url, url
        self._records += 1
        self._size += len(member)

    def commit(self) -> tuple:
        """Move the file to its final path and return its manifest row."""
        self._stream.close()
        self._files.move(self._draft, self._path)
        checksum = self._checksum.hexdigest()
        return (
            self._name,
            self._records,
            self._size,
            checksum,
            self._first_url,
            self._last_url,
        )


def _read_files(batches: Iterator[Columns], folder: str) -> Iterator[Columns]:
    for names, counts in batches:
        for name, count in zip(names.to_pylist(), counts.to_pylist()):
            yield from _read_file(folder, name, count)


def _read_file(folder: str, name: str, expected_count: int) -> Iterator[Columns]:
    fs, path = _resolve_file_system(folder)
    rows, batch_bytes, record_count = [], 0, 0
    with fs.open_input_stream(f"{path}/{name}", "gzip") as stream:
        for record in read_records(io.BufferedReader(stream, CHUNK_SIZE)):
            rows.append((*record, name))
            batch_bytes, record_count = (
                batch_bytes + record.payload_bytes + ROW_OVERHEAD,
                record_count + 1,
            )
            if batch_bytes >= CHUNK_SIZE:
                yield list(zip(*rows))
                rows, batch_bytes = [], 0
    if record_count != expected_count:
        raise CorruptArchiveError(
            f"{name} holds {record_count} records, but the manifest says {expected_count}"
        )
    if rows:
        yield list(zip(*rows))


def _resolve_file_system(location: str) -> tuple[FileSystem, str]:
    """Resolve a Hadoop-style URI, which uses `s3a` for S3 and leaves local paths unescaped."""
    return FileSystem.from_uri(re.sub("^s3a:", "s3:", location.removeprefix("file:")))
