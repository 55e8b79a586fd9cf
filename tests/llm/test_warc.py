from __future__ import annotations

import gzip
import hashlib
import random
import re
from datetime import datetime

import pytest

from strongroom.llm import queries
from strongroom.llm.warc import read_manifest, read_warc, write_warc
from tests.llm.corpus import generate_text, table, sort_rows

PAGE_SCHEMA = "page_id bigint, url string, html string"
CAPTURE_TIME = datetime(2025, 1, 2, 3, 4, 5)
FIRST_FILE = "00000-00000.warc.gz"
DUPLICATE_HTML = "<p>" + "é" * 47 + "</p>"

# Synthetic pages: many duplicates, small identical payloads, nulls, a duplicate row, and adversarial content.
ROWS = [
    *(
        (
            n,
            f"http://a.example/{n}",
            DUPLICATE_HTML if n % 3 == 1 else generate_text(n, 150),
        )
        for n in range(90)
    ),
    (100, None, None),
    (101, "", ""),
    (102, "http://a.example/small", "x" * 99),
    (103, "http://a.example/small", "x" * 99),
    (104, "http://a.example/twice", "y" * 100),
    (104, "http://a.example/twice", "y" * 100),
    (105, "http://a.example/é\r\nWARC-Type: revisit", "\r\n\r\nWARC/1.1\r\n\x00"),
    (106, "http://a.example/long", generate_text(0, 50_000)),
    (None, "http://a.example/no-id", DUPLICATE_HTML),
]


def write(pages, archive_dir) -> dict[str, bytes]:
    write_warc(
        pages, str(archive_dir), CAPTURE_TIME, file_bytes=6000, shard_bytes=100_000
    )
    return {
        file.name: file.read_bytes() for file in sorted(archive_dir.glob("*.warc.gz"))
    }


@pytest.fixture(scope="module")
def archive(strained, tmp_path_factory):
    archive_dir = tmp_path_factory.mktemp("warc") / "with space"
    return archive_dir, write(table(strained, ROWS, PAGE_SCHEMA), archive_dir)


def test_production_settings_roll_files_within_a_shard(spark, tmp_path):
    # Synthetic pages of random hex digits that fill less than half a shard.
    rows = [(n, None, random.Random(n).randbytes(100_000).hex()) for n in range(50)]
    table(spark, rows, PAGE_SCHEMA).write.parquet(str(tmp_path / "pages.parquet"))
    records = queries.archive_pages(
        spark, str(tmp_path), str(tmp_path / "archive")
    ).collect()
    assert sorted(record.page_id for record in records) == list(range(50))
    sizes = {
        file.name: file.stat().st_size
        for file in (tmp_path / "archive").glob("*.warc.gz")
    }
    assert sorted(sizes) == [FIRST_FILE, "00000-00001.warc.gz"]
    assert max(sizes.values()) <= queries.ARCHIVE_FILE_BYTES


def test_all_pages_round_trip(spark, archive):
    records = read_warc(spark, str(archive[0])).collect()
    responses = {
        row.page_id: row.payload for row in records if row.record_type == "response"
    }
    resolved = [
        (r, responses[r.refers_to] if r.payload is None else r.payload) for r in records
    ]
    assert sort_rows((row.page_id, payload) for row, payload in resolved) == sort_rows(
        (page_id, (html or "").encode()) for page_id, _, html in ROWS
    )
    for row, payload in resolved:
        assert row.payload_bytes == len(payload)
        assert row.payload_digest == hashlib.sha256(payload).hexdigest()
    assert sort_rows(
        (r.page_id, r.refers_to) for r in records if r.record_type == "revisit"
    ) == (sort_rows([*((n, 1) for n in range(4, 90, 3)), (None, 1), (104, 104)]))
    urls = {row.page_id: row.url for row in records}
    assert urls[100] == "about:blank"
    assert urls[105] == "http://a.example/%C3%A9%0D%0AWARC-Type:%20revisit"


def test_files_are_sorted_rolled_and_listed_in_manifest(spark, archive):
    archive_dir, files = archive
    manifest = read_manifest(spark, str(archive_dir)).orderBy("file").collect()
    assert {row.file: row.sha256 for row in manifest} == {
        name: hashlib.sha256(data).hexdigest() for name, data in files.items()
    }
    assert all(row.bytes <= 6000 or row.records == 1 for row in manifest)
    assert 1 < len({name[:5] for name in files}) < len(files)
    content = b"".join(map(gzip.decompress, files.values()))
    page_ids = [int(page_id) for page_id in re.findall(rb"\nPage-ID: (\d+)", content)]
    assert page_ids == sorted(page_ids)
    record_ids = set(re.findall(rb"WARC-Record-ID: (\S+)", content))
    assert len(record_ids) == len(ROWS)
    assert set(re.findall(rb"WARC-Refers-To: (\S+)", content)) < record_ids


def test_rerun_after_crash_writes_identical_bytes(spark, archive, tmp_path):
    # Simulate partial output from a killed run.
    (tmp_path / FIRST_FILE).write_bytes(archive[1][FIRST_FILE])
    (tmp_path / "_00000-00001.warc.gz.1.open").write_bytes(b"cut off")
    assert (
        write(table(spark, ROWS[::-1], PAGE_SCHEMA).repartition(5), tmp_path)
        == archive[1]
    )
    with pytest.raises(FileExistsError):
        write(table(spark, ROWS, PAGE_SCHEMA), tmp_path)


def test_conflicting_file_is_not_overwritten(spark, tmp_path):
    (tmp_path / FIRST_FILE).write_bytes(b"foreign")
    with pytest.raises(Exception, match="holds another file"):
        write(table(spark, ROWS[:1], PAGE_SCHEMA), tmp_path)
    assert (tmp_path / FIRST_FILE).read_bytes() == b"foreign"


def test_detects_corrupted_payload(spark, tmp_path):
    ((name, data),) = write(
        table(spark, [(1, "u", "hello")], PAGE_SCHEMA), tmp_path
    ).items()
    # Simulate corruption by changing one payload byte.
    (tmp_path / name).write_bytes(
        gzip.compress(gzip.decompress(data).replace(b"hello", b"jello"))
    )
    with pytest.raises(Exception, match="is damaged"):
        read_warc(spark, str(tmp_path)).collect()


def test_empty_table(spark, tmp_path):
    assert write(table(spark, [], PAGE_SCHEMA), tmp_path) == {}
    assert read_warc(spark, str(tmp_path)).collect() == []
