"""A deterministic sharded writer and a reader for WARC 1.1 archives of web pages.

An archive is a folder of ``<shard>-<serial>.warc.gz`` files and a ``manifest`` that lists them.
Each record is a separate gzip member. The same pages produce the same file names and bytes
regardless of input partitioning, so task retries are idempotent.
"""

from __future__ import annotations

import gzip
import hashlib
import string
from collections.abc import Iterable, Iterator
from datetime import datetime
from io import BufferedReader
from itertools import groupby
from math import ceil
from operator import itemgetter
from typing import BinaryIO
from urllib.parse import quote
from uuid import NAMESPACE_URL, uuid4, uuid5

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem, FileType
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    expr,
    isnotnull,
    lit,
    pmod,
    sha2,
    unhex,
    xxhash64,
)

from strongroom.operators.frames import repartition_small_input, union_all
from strongroom.operators.skew import join_dimension
from strongroom.storage import files
from strongroom.storage.scratch import staged

MANIFEST_SCHEMA = (
    "file string, records bigint, bytes bigint, sha256 string, "
    "first_page_id bigint, last_page_id bigint"
)
MAX_SHARDS = 16_384

_SAMPLES_PER_SHARD = 32
_HEADER_BYTES = 500
_BATCH_BYTES = 2**22
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_PLACEHOLDER_URL = "about:blank"
_RECORD_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "record_type": pa.string(),
        "refers_to": pa.int64(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "payload": pa.binary(),
        "file": pa.string(),
    }
)


def _sha256(data: bytes) -> str:
    return f"sha256:{hashlib.sha256(data).hexdigest()}"


def _record_id(page_id: int | None, digest: str, occurrence: int = 0) -> str:
    return f"<{uuid5(NAMESPACE_URL, f'{page_id}/{digest}/{occurrence}').urn}>"


def _serialize_record(
    page: dict, original_id: int | None, occurrence: int, date: str
) -> bytes:
    """Build a gzipped response record, or a revisit of ``original_id``. All headers are generated."""
    payload = page["payload"]
    digest = _sha256(payload)
    block = (
        "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
        f"Content-Length: {len(payload)}\r\n\r\n"
    ).encode() + (payload if original_id is None else b"")
    headers = {
        "WARC-Type": "response" if original_id is None else "revisit",
        "WARC-Record-ID": _record_id(page["page_id"], digest, occurrence),
        "WARC-Date": date,
        "WARC-Target-URI": quote(
            page["url"] or _PLACEHOLDER_URL, safe=string.punctuation
        ),
        "WARC-Payload-Digest": digest,
        "WARC-Block-Digest": _sha256(block),
        "Page-ID": page["page_id"],
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if original_id is not None:
        headers["WARC-Profile"] = _REVISIT_PROFILE
        headers["WARC-Refers-To"] = _record_id(original_id, digest)
        headers["Refers-To-Page-ID"] = original_id
    lines = "".join(
        f"{name}: {value}\r\n" for name, value in headers.items() if value is not None
    )
    return gzip.compress(
        f"WARC/1.1\r\n{lines}\r\n".encode() + block + b"\r\n\r\n", 6, mtime=0
    )


def _serialize_records(
    rows: Iterable[dict], date: str
) -> Iterator[tuple[int | None, bytes]]:
    """Serialize sorted pages, yielding ``(page_id, record)``.

    A page with a duplicated payload is preceded by a marker row holding the original page's id.
    """
    for (page_id, _), group in groupby(rows, itemgetter("page_id", "digest")):
        original_id, occurrence = None, 0
        for row in group:
            if row["payload"] is None:
                original_id = row["original"]
                continue
            is_original = original_id == page_id and not occurrence
            yield page_id, _serialize_record(
                row, None if is_original else original_id, occurrence, date
            )
            occurrence += 1


def _assign_file_numbers(records: Iterable[tuple], file_bytes: int) -> Iterator[tuple]:
    """Prefix each record with its file number, rolling over before exceeding ``file_bytes``."""
    file_number = size = 0
    for page_id, record in records:
        if size and size + len(record) > file_bytes:
            file_number, size = file_number + 1, 0
        size += len(record)
        yield file_number, page_id, record


def _write_file(folder: str, name: str, records: Iterable[tuple]) -> dict:
    """Write to a per-attempt temporary file, rename it into place, and return its manifest row."""
    fs, path = FileSystem.from_uri(folder)
    temp_path = f"{path}/_{name}.{uuid4().hex}.open"
    digest = hashlib.sha256()
    count = 0
    size = 0
    first_page_id = None
    with fs.open_output_stream(temp_path, compression=None) as stream:
        for _, page_id, record in records:
            stream.write(record)
            digest.update(record)
            count, size = count + 1, size + len(record)
            first_page_id = page_id if first_page_id is None else first_page_id
    if fs.get_file_info(f"{path}/{name}").type != FileType.NotFound:
        with fs.open_input_stream(f"{path}/{name}", compression=None) as stream:
            if hashlib.file_digest(stream, "sha256").digest() != digest.digest():
                raise FileExistsError(f"{folder} holds another file named {name}")
    fs.move(temp_path, f"{path}/{name}")
    return {
        "file": [name],
        "records": [count],
        "bytes": [size],
        "sha256": [digest.hexdigest()],
        "first_page_id": pa.array([first_page_id], pa.int64()),
        "last_page_id": pa.array([page_id], pa.int64()),
    }


def _compute_shard_boundaries(page_metadata: DataFrame, shard_bytes: int) -> np.ndarray:
    """Return the page ids that split the pages into ranges of roughly equal byte size.

    Spark's range partitioning resamples on every run. To stay deterministic, this samples pages by
    id hash, with probability proportional to size. About 32 ids per shard are collected.
    """
    weight = col("bytes") + _HEADER_BYTES
    total_bytes = page_metadata.agg(F.sum(weight)).first()[0] or 1
    num_samples = _SAMPLES_PER_SHARD * min(ceil(total_bytes / shard_bytes), MAX_SHARDS)
    sample_hash = pmod(xxhash64("page_id"), lit(max(1, total_bytes // num_samples)))
    sample = (
        page_metadata.filter(sample_hash < weight)
        .select("page_id")
        .dropna()
        .distinct()
        .toArrow()
    )
    ids = np.sort(sample["page_id"].to_numpy())
    split_indexes = (
        np.arange(_SAMPLES_PER_SHARD, num_samples, _SAMPLES_PER_SHARD)
        * len(ids)
        // num_samples
    )
    return np.unique(ids[split_indexes]) if len(ids) else ids


def _find_original_pages(page_metadata: DataFrame, revisit_bytes: int) -> DataFrame:
    """Map each page with a duplicated payload to the smallest page id sharing that payload."""
    large_pages = page_metadata.filter(col("bytes") >= revisit_bytes)
    digest_stats = large_pages.groupBy("digest").agg(
        F.min("page_id").alias("original"), F.count("*").alias("n")
    )
    duplicates = join_dimension(
        large_pages, digest_stats.filter("n > 1"), "digest", "inner"
    )
    return duplicates.select("page_id", "digest", "original").distinct()


def write_warc(
    pages: DataFrame,
    folder: str,
    captured_at: datetime,
    file_bytes: int = 10**9,
    shard_bytes: int = 32 * 2**20,
    revisit_bytes: int = 100,
) -> None:
    """Write one WARC record per ``(page_id, url, html)`` row, ordered by ``page_id``.

    Pages are range-partitioned into shards of about ``shard_bytes``, or into ``MAX_SHARDS`` larger
    ones. A shard rolls over to a new file before the compressed size would exceed ``file_bytes``;
    an oversized record gets its own file. Payloads of at least ``revisit_bytes`` are deduplicated:
    the smallest id gets the response record and the others get revisits. ``captured_at`` is in UTC.

    The archive becomes readable only once the manifest is committed by a final rename. A failed
    run can be retried, but a folder that has a manifest is rejected, and no file is overwritten with
    different content. ``folder`` must be accessible to both Spark and Arrow from every executor.

    Null html becomes an empty payload. A null or empty url is written as ``about:blank``, and
    characters invalid in a header are percent-encoded. Null ids sort first and are never referenced
    by a revisit. Duplicate rows each get a record. Other columns are ignored, and empty input
    produces an empty archive.
    """
    spark = pages.sparkSession
    if files.exists(spark, f"{folder}/manifest"):
        raise FileExistsError(f"{folder} already holds an archive")
    fs, folder_path = files.resolve_hadoop_path(spark, folder)
    fs.mkdirs(folder_path)
    uri = files.to_qualified_uri(spark, folder)
    date = f"{captured_at:%Y-%m-%dT%H:%M:%SZ}"

    def write_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in batches
            for offset in range(0, len(batch), 256)
            for row in batch.slice(offset, 256).to_pylist()
        )
        for shard, shard_rows in groupby(rows, itemgetter("shard")):
            numbered_records = _assign_file_numbers(
                _serialize_records(shard_rows, date), file_bytes
            )
            for file_number, records in groupby(numbered_records, itemgetter(0)):
                yield pa.record_batch(
                    _write_file(uri, f"{shard:05}-{file_number:05}.warc.gz", records)
                )

    @arrow_udf("bigint")
    def assign_shard(ids: pa.Array) -> pa.Array:
        return pa.array(np.searchsorted(boundaries, ids.fill_null(-(2**63)).to_numpy()))

    payloads = repartition_small_input(
        pages.selectExpr(
            "BIGINT(page_id) AS page_id",
            "STRING(url) AS url",
            "BINARY(nvl(html, '')) AS payload",
        )
    ).withColumn("digest", unhex(sha2("payload", 256)))
    temp_path = f"{folder}/_manifest.{uuid4().hex}"
    with staged(
        payloads.selectExpr("page_id", "digest", "length(payload) AS bytes")
    ) as page_metadata:
        boundaries = _compute_shard_boundaries(page_metadata, shard_bytes)
        # Union and sort the marker rows with the pages to avoid shuffling the payloads twice.
        (
            union_all([payloads, _find_original_pages(page_metadata, revisit_bytes)])
            .withColumn("shard", assign_shard("page_id").cast("int"))
            .repartitionById(len(boundaries) + 1, "shard")
            .sortWithinPartitions(
                "shard", "page_id", "digest", isnotnull("payload"), "url"
            )
            .mapInArrow(write_shards, MANIFEST_SCHEMA)
            .write.json(temp_path)
        )
    if not fs.rename(
        files.resolve_hadoop_path(spark, temp_path)[1], folder_path.suffix("/manifest")
    ):
        raise OSError(f"the manifest of {folder} could not be committed")


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(MANIFEST_SCHEMA).json(f"{folder}/manifest")


def _parse_headers(lines: Iterable[bytes]) -> dict[str, str]:
    pairs = (line.decode().partition(":") for line in lines)
    return {name: value.strip() for name, _, value in pairs}


def _parse_records(stream: BinaryIO, name: str) -> Iterator[dict]:
    while stream.readline():
        warc_headers = _parse_headers(iter(lambda: stream.readline().rstrip(), b""))
        block = stream.read(int(warc_headers["Content-Length"]) + 4)[:-4]
        if _sha256(block) != warc_headers["WARC-Block-Digest"]:
            raise ValueError(
                f"record {warc_headers['WARC-Record-ID']} of {name} is damaged"
            )
        http_headers, _, payload = block.partition(b"\r\n\r\n")
        page_id = warc_headers.get("Page-ID")
        refers_to = warc_headers.get("Refers-To-Page-ID")
        yield {
            "page_id": page_id and int(page_id),
            "url": warc_headers["WARC-Target-URI"],
            "record_type": warc_headers["WARC-Type"],
            "refers_to": refers_to and int(refers_to),
            "payload_bytes": int(
                _parse_headers(http_headers.splitlines())["Content-Length"]
            ),
            "payload_digest": warc_headers["WARC-Payload-Digest"].removeprefix(
                "sha256:"
            ),
            "payload": payload if refers_to is None else None,
            "file": name,
        }


def read_warc(spark: SparkSession, folder: str) -> DataFrame:
    """Read the records of the files listed in an archive's manifest, streaming file by file.

    Returns ``page_id``, ``url``, ``record_type``, ``refers_to`` (a revisit's original page),
    ``payload_bytes`` and ``payload_digest`` (both from the headers), ``payload`` (null for a
    revisit) and ``file``. A corrupt record or a file with missing records raises an error.
    """
    uri = files.to_qualified_uri(spark, folder)

    def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, path = FileSystem.from_uri(uri)
        for entry in (row for batch in batches for row in batch.to_pylist()):
            rows, size, count = [], 0, 0
            with fs.open_input_stream(f"{path}/{entry['file']}", "gzip") as stream:
                for count, row in enumerate(
                    _parse_records(BufferedReader(stream), entry["file"]), 1
                ):
                    rows.append(row)
                    size += row["payload_bytes"] + _HEADER_BYTES
                    if size > _BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)
                        rows, size = [], 0
            if count != entry["records"]:
                raise ValueError(
                    f"{entry['file']} has {count} of {entry['records']} records"
                )
            yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)

    manifest = read_manifest(spark, folder).select("file", "records")
    shard = expr("INT(substring_index(file, '-', 1))")
    num_shards = manifest.agg(F.max(shard) + 1).first()[0] or 1
    ddl = ", ".join(f"{field.name} {field.type}" for field in _RECORD_SCHEMA).replace(
        "int64", "bigint"
    )
    return manifest.repartitionById(num_shards, shard).mapInArrow(read_files, ddl)
