import gzip
import hashlib
import zlib
from pathlib import Path

import pytest

from paymart.llm import queries, sql
from paymart.llm.warc import ArchiveSettings, read_archive, write_archive
from tests.llm.corpus import PAGE_SCHEMA, prose, table, add_conflicting_columns
from tests.rows import collect_sorted
from tests.sql_check import assert_same_rows, run_sql

SMALL_FILE_SETTINGS = ArchiveSettings(shard_bytes=40_000, file_bytes=6000)


def read_archive_files(folder: Path) -> dict[str, bytes]:
    return {file.name: file.read_bytes() for file in sorted(folder.glob("*.warc.gz"))}


def members(content: bytes) -> list[bytes]:
    decompressed_members = []
    while content:
        decompressor = zlib.decompressobj(wbits=31)
        decompressed_members.append(decompressor.decompress(content))
        content = decompressor.unused_data
    return decompressed_members


def test_output_files_are_deterministic_sorted_and_rolled_by_size(spark, tmp_path):
    rows = [
        (n, f"http://example.org/{n * 37 % 200:03}", prose(n % 150, 100))
        for n in range(200)
    ]
    manifest = collect_sorted(
        write_archive(
            table(spark, rows, PAGE_SCHEMA), str(tmp_path / "a"), SMALL_FILE_SETTINGS
        )
    )
    write_archive(
        table(spark, rows[::-1], PAGE_SCHEMA).repartition(5),
        str(tmp_path / "b"),
        SMALL_FILE_SETTINGS,
    )
    files = read_archive_files(tmp_path / "a")
    assert files == read_archive_files(tmp_path / "b") and not list(
        tmp_path.glob("*/*.open")
    )
    assert 2 < len({name.split("-")[1] for name in files}) < len(files)
    assert [row[:4] for row in manifest] == [
        (
            name,
            len(members(content)) - 1,
            len(content),
            hashlib.sha256(content).hexdigest(),
        )
        for name, content in files.items()
    ]
    assert max(map(len, files.values())) <= SMALL_FILE_SETTINGS.file_bytes
    records = [record for content in files.values() for record in members(content)[1:]]
    assert all(record.startswith(b"WARC/1.1\r\nWARC-Type: re") for record in records)
    urls = [
        record.split(b"WARC-Target-URI: ")[1].split()[0].decode() for record in records
    ]
    assert urls == sorted(url for _, url, _ in rows)


def test_handles_edge_case_rows(spark, tmp_path):
    large_body = "é" * 500
    small_body = "x" * 999
    warc_like_body = "\r\n\r\nWARC/1.1\r\n" + prose(1, 200_000)
    rows = [
        (None, "u", large_body),
        (1, None, None),
        (2, "a b\r\nInjected: é", ""),
        (3, "u", warc_like_body),
    ]
    rows += [
        (4, "u", small_body),
        (5, "u", small_body),
        *[(6, "z", large_body), (7, "u", large_body)] * 2,
    ]
    archive_dir = str(tmp_path / "an archive, 100% é")
    write_archive(add_conflicting_columns(table(spark, rows, PAGE_SCHEMA)), archive_dir)
    records = read_archive(spark, archive_dir)
    assert collect_sorted(
        records, "page_id", "url", "payload_bytes", "refers_to", "payload"
    ) == [
        (None, "u", 1000, None, large_body.encode()),
        (1, "about:blank", 0, None, b""),
        (2, "a%20b%0D%0AInjected:%20é", 0, None, b""),
        (3, "u", len(warc_like_body), None, warc_like_body.encode()),
        (4, "u", 999, None, small_body.encode()),
        (5, "u", 999, None, small_body.encode()),
        *[(6, "z", 1000, 7, None)] * 2,
        *[(7, "u", 1000, None, large_body.encode())] * 2,
    ]
    assert len(set(collect_sorted(records, "record_id"))) == len(rows)


def test_archive_exists_only_when_manifest_is_present(spark, tmp_path):
    (tmp_path / "part-00000-00000.warc.gz").write_bytes(
        b"left by a job that was stopped"
    )
    with pytest.raises(FileNotFoundError):
        read_archive(spark, str(tmp_path))
    assert (
        collect_sorted(write_archive(table(spark, [], PAGE_SCHEMA), str(tmp_path)))
        == []
    )
    assert collect_sorted(read_archive(spark, str(tmp_path))) == []
    with pytest.raises(FileExistsError):
        write_archive(table(spark, [], PAGE_SCHEMA), str(tmp_path))


def test_read_fails_on_corrupt_or_truncated_file(spark, tmp_path):
    write_archive(
        table(spark, [(1, "u", "first"), (2, "v", "second")], PAGE_SCHEMA),
        str(tmp_path),
    )
    ((name, content),) = read_archive_files(tmp_path).items()
    # Deliberately inject two faults: a modified payload and a missing final record.
    faults = {
        "is damaged": gzip.decompress(content).replace(b"first", b"First"),
        "the manifest says 2": b"".join(members(content)[:-1]),
    }
    for expected_error, records in faults.items():
        (tmp_path / name).write_bytes(gzip.compress(records))
        with pytest.raises(Exception, match=expected_error):
            read_archive(spark, str(tmp_path)).collect()


def test_query_matches_sql(spark, sample):
    assert_same_rows(
        queries.warc_round_trip(spark, sample), run_sql(sample, sql.ARCHIVE_RECORDS)
    )
