"""Write pages to deterministic WARC 1.1 archives and read them back.

Records are range-partitioned by URL into sorted shards, and a shard's files roll over at a
compressed size limit. Each record is a separate gzip member with generated headers, IDs and digests.
Payloads are deduplicated: the page with the largest ID is stored and the rest become revisit records.

Each file is written to a temporary path and renamed when complete. Retried or speculative tasks
write identical bytes, so it does not matter which attempt commits last. The ``manifest`` table lists
each file's size and checksum and is committed by a final rename. Readers only open files in the
manifest, so they never see partial output from a failed run.

A null payload is treated as empty. Null IDs and URLs are omitted from the headers and read back as
null, and a null ID sorts first. Whitespace and control characters in URLs are percent-encoded. Rows
with the same ID, URL and payload each get a record with a unique record ID, and all but the first
are revisits. Other columns are ignored. The folder must be accessible to executors through
``pyarrow.fs``: a shared mount, HDFS, S3 or GCS.
"""

import base64
import gzip
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from barolake.llm import arrays
from barolake.llm.corpus import get_shuffle_partitions, text_or_empty
from barolake.llm.ranges import Ranges
from barolake.llm.repeats import limit_duplicates
from barolake.operators.joins import join_skewed
from barolake.sources.folders import Folder
from barolake.sources.scratch import Step, passing_steps, shuffles_released

RESPONSE, REVISIT = "response", "revisit"
MANIFEST = "manifest"
SORTED_URL_CHARACTERS = 200
# Approximate size of a record, excluding its payload.
_HEADER_BYTES = 500

# WARC format constants.
_VERSION = b"WARC/1.1\r\n"
_END_OF_HEADERS = b"\r\n\r\n"
_HTTP_HEADERS = (
    b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d"
)
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_UNSAFE_IN_HEADER = re.compile(rb"[\x00-\x20\x7f]")

_MANIFEST_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "n_records": pa.int64(),
        "n_bytes": pa.int64(),
        "sha256": pa.string(),
    }
)
_RECORDS_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "page_id": pa.int64(),
        "url": pa.string(),
        "record_type": pa.string(),
        "record_id": pa.string(),
        "refers_to": pa.string(),
        "payload_digest": pa.string(),
        "stored_bytes": pa.int64(),
        "payload": pa.binary(),
    }
)


@dataclass(frozen=True)
class ArchiveLayout:
    """Sharding, file size and compression settings for an archive.

    Each shard holds about ``shard_bytes`` of payload. Files are limited to ``file_bytes`` unless a
    single record is larger. ``date`` is written to every record because pages have no timestamp.
    """

    shard_bytes: int = 64 * 2**20
    file_bytes: int = 16 * 2**20
    compression_level: int = 4
    date: str = "1970-01-01T00:00:00Z"


def write_warc(
    pages: DataFrame,
    folder: str,
    layout: ArchiveLayout = ArchiveLayout(),
    min_revisit_bytes: int = 0,
) -> DataFrame:
    """Write ``page_id``, ``url`` and ``html`` to a WARC archive and return the manifest.

    The folder must not already contain an archive. Payloads smaller than ``min_revisit_bytes`` are
    not deduplicated.
    """
    spark = pages.sparkSession
    target = Folder(spark, folder)
    if (target / MANIFEST).exists():
        raise FileExistsError(f"{folder} already holds an archive")
    target.create()

    writer = _ShardWriter(target.qualified(), layout, min_revisit_bytes)
    staged_manifest = target / f"_{MANIFEST}-{uuid.uuid4().hex}"
    with shuffles_released(spark), passing_steps(spark) as step:
        sharded = _partition_into_shards(
            pages, layout.shard_bytes, min_revisit_bytes, step
        )
        sharded.mapInArrow(
            writer.write, from_arrow_schema(_MANIFEST_SCHEMA)
        ).write.parquet(staged_manifest.uri)
    staged_manifest.move_to(target / MANIFEST)
    return read_manifest(spark, folder)


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per archive ``file`` with its ``n_records``, ``n_bytes`` and ``sha256``."""
    return spark.read.parquet((Folder(spark, folder) / MANIFEST).uri)


def read_warc(spark: SparkSession, folder: str, with_payload: bool = True) -> DataFrame:
    """Read records from the files in the manifest, failing on a digest or record count mismatch.

    Revisits have a null payload and ``stored_bytes``; ``refers_to`` is the original's ``record_id``.
    """
    uri = Folder(spark, folder).qualified()
    schema = (
        _RECORDS_SCHEMA
        if with_payload
        else _RECORDS_SCHEMA.remove(_RECORDS_SCHEMA.get_field_index("payload"))
    )

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entry in (entry for batch in batches for entry in batch.to_pylist()):
            buffer, buffer_bytes = [], 0
            for record in _read_file(uri, entry["file"], entry["n_records"]):
                buffer.append(record)
                buffer_bytes += _HEADER_BYTES + (record["stored_bytes"] or 0)
                if buffer_bytes > 2**22:
                    yield pa.RecordBatch.from_pylist(buffer, schema)
                    buffer, buffer_bytes = [], 0
            yield pa.RecordBatch.from_pylist(buffer, schema)

    manifest = read_manifest(spark, folder)
    n_tasks = min(manifest.count(), get_shuffle_partitions(manifest)) or 1
    return manifest.repartition(n_tasks).mapInArrow(
        read_partition, from_arrow_schema(schema)
    )


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Add the full payload size as ``payload_bytes`` and, for revisits, the ``original_page_id``."""
    is_revisit = F.col("record_type") == REVISIT
    responses = records.where(~is_revisit).withColumn(
        "payload_bytes", F.col("stored_bytes")
    )
    originals = responses.select("record_id", "page_id", "payload_bytes")
    originals = originals.toDF("refers_to", "original_page_id", "payload_bytes")
    revisits = join_skewed(records.where(is_revisit), originals, ["refers_to"], "left")
    return responses.unionByName(revisits, allowMissingColumns=True)


def _partition_into_shards(
    pages: DataFrame, shard_bytes: int, min_revisit_bytes: int, step: Step
) -> DataFrame:
    """Return the distinct pages and their metadata rows, in one sorted partition per shard.

    Shard boundaries, duplicate rows and revisits are computed from an index that excludes payloads.
    """
    payload = text_or_empty("html").cast("binary")
    page = F.struct(
        F.col("page_id").cast("bigint").alias("page_id"),
        F.col("url").cast("binary").alias("url"),
        F.sha2(payload, 256).alias("sha256"),
    )
    records = pages.select(page.alias("page"), payload.alias("payload"))
    index = step(
        records.groupBy("page", F.octet_length("payload").alias("size")).count()
    )
    size, count = F.col("size"), F.col("count")
    stored_bytes = F.when(size < min_revisit_bytes, size * count).otherwise(size)
    ranges = Ranges.of(
        index, _sort_key(), stored_bytes + _HEADER_BYTES * count, shard_bytes
    )
    if not (duplicates := index.where(count > 1).select("page", "count")).isEmpty():
        records = limit_duplicates(records, step(duplicates.select("page")))

    # Metadata rows sort just before each revisit or duplicate page, so payloads are shuffled only once.
    return (
        records.unionByName(
            _find_revisits(index, min_revisit_bytes), allowMissingColumns=True
        )
        .unionByName(duplicates, allowMissingColumns=True)
        .withColumn("position", _sort_key())
        .withColumn("shard", ranges.number(F.col("position")))
        .repartitionById(len(ranges.cuts) + 1, "shard")
        .sortWithinPartitions("position", "page", F.col("payload").isNotNull())
    )


def _sort_key() -> Column:
    """Build a sort key from the URL prefix and page ID, so pages sharing a URL can span shards."""
    url = F.make_valid_utf8(F.col("page.url").cast("string"))
    url_prefix = F.coalesce(F.left(url, F.lit(SORTED_URL_CHARACTERS)), F.lit(""))
    return F.concat_ws(" ", url_prefix, F.lpad(F.hex("page.page_id"), 16, "0"))


def _find_revisits(index: DataFrame, min_bytes: int) -> DataFrame:
    """Map each ``page`` with a duplicate payload to the ``original`` page that stores it."""
    pages = index.where(F.col("size") >= min_bytes).select("page", "page.sha256")
    originals = pages.groupBy("sha256").agg(F.max("page"), F.count("*"))
    originals = originals.toDF("sha256", "original", "n")
    matches = join_skewed(pages, originals.where(F.col("n") > 1), ["sha256"])
    return matches.where(F.col("page") != F.col("original")).select("page", "original")


@dataclass(frozen=True)
class _ShardWriter:
    folder: str
    layout: ArchiveLayout
    min_revisit_bytes: int

    def write(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Stream sorted rows to WARC files and yield a manifest entry for each file."""
        for shard, rows in groupby(_rows(batches), itemgetter("shard")):
            members = _assign_file_numbers(self._members(rows), self.layout.file_bytes)
            for file_number, file_members in groupby(members, itemgetter(0)):
                file_name = f"shard-{shard:05d}-{file_number:05d}.warc.gz"
                entry = self._commit(file_name, map(itemgetter(1), file_members))
                yield pa.RecordBatch.from_pylist([entry], _MANIFEST_SCHEMA)

    def _members(self, rows: Iterable[dict]) -> Iterator[bytes]:
        for page, page_rows in groupby(rows, itemgetter("page")):
            original, count = None, 1
            for row in page_rows:
                original = original or row["original"]
                count = row["count"] or count
            payload = row["payload"]
            digest = _digest(row["payload"])
            for copy_index in range(count):
                record = _serialize_record(
                    page, copy_index, payload, digest, original, self.layout.date
                )
                yield zlib.compress(record, self.layout.compression_level, wbits=31)
                if len(payload) >= self.min_revisit_bytes:
                    original = original or page

    def _commit(self, file_name: str, members: Iterable[bytes]) -> dict:
        file_system, folder = _resolve_file_system(self.folder)
        temp_path = f"{folder}/_{file_name}.{uuid.uuid4().hex}"
        checksum = hashlib.sha256()
        entry = {"file": file_name, "n_records": 0, "n_bytes": 0}
        with file_system.open_output_stream(
            temp_path, compression=None, buffer_size=2**20
        ) as file:
            for member in members:
                checksum.update(member)
                entry["n_records"] += 1
                entry["n_bytes"] += file.write(member)
        file_system.move(temp_path, f"{folder}/{file_name}")
        return entry | {"sha256": checksum.hexdigest()}


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for row_offset, chunk in arrays.iter_chunks(batch["payload"]):
            yield from batch.slice(row_offset, len(chunk)).to_pylist()


def _assign_file_numbers(
    members: Iterable[bytes], max_file_bytes: int
) -> Iterator[tuple[int, bytes]]:
    file_number = size = 0
    for member in members:
        if size and size + len(member) > max_file_bytes:
            file_number, size = file_number + 1, 0
        size += len(member)
        yield file_number, member


def _serialize_record(
    page: dict,
    copy_index: int,
    payload: bytes,
    digest: str,
    original: dict | None,
    date: str,
) -> bytes:
    block = (
        _HTTP_HEADERS % len(payload) + _END_OF_HEADERS + (b"" if original else payload)
    )
    headers = {
        "WARC-Type": REVISIT if original else RESPONSE,
        "WARC-Record-ID": _record_id(page, copy_index),
        "WARC-Date": date,
        "WARC-Target-URI": _target_uri(page),
        "WARC-Page-ID": page["page_id"],
        "WARC-Payload-Digest": digest,
        "WARC-Block-Digest": _digest(block),
    }
    if original:
        headers["WARC-Profile"] = _REVISIT_PROFILE
        headers["WARC-Refers-To"] = _record_id(original)
        headers["WARC-Refers-To-Target-URI"] = _target_uri(original)
        headers["WARC-Refers-To-Date"] = date
    headers |= {
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    header_text = "\r\n".join(
        f"{name}: {value}" for name, value in headers.items() if value is not None
    )
    return b"".join(
        [_VERSION, header_text.encode(), _END_OF_HEADERS, block, _END_OF_HEADERS]
    )


def _read_file(folder: str, file_name: str, n_records: int) -> Iterator[dict]:
    file_system, path = _resolve_file_system(folder)
    with file_system.open_input_stream(
        f"{path}/{file_name}", compression=None
    ) as raw, gzip.open(raw) as file:
        for _ in range(n_records):
            if file.readline() != _VERSION:
                raise ValueError(
                    f"{file_name} has fewer records than the manifest says"
                )
            headers = {}
            while line := file.readline().removesuffix(b"\r\n"):
                field, _, value = line.decode().partition(": ")
                headers[field] = value
            block = file.read(int(headers["Content-Length"]))
            file.read(len(_END_OF_HEADERS))
            yield _parse_and_verify_record(headers, block) | {"file": file_name}
        if file.read(1):
            raise ValueError(f"{file_name} has more records than the manifest says")


def _parse_and_verify_record(headers: dict[str, str], block: bytes) -> dict:
    is_response = headers["WARC-Type"] == RESPONSE
    payload = block.partition(_END_OF_HEADERS)[2] if is_response else None
    digest = _digest(payload) if is_response else headers["WARC-Payload-Digest"]
    if (_digest(block), digest) != (
        headers["WARC-Block-Digest"],
        headers["WARC-Payload-Digest"],
    ):
        raise ValueError(
            f"record {headers['WARC-Record-ID']} does not match its digests"
        )
    return {
        "page_id": int(headers["WARC-Page-ID"]) if "WARC-Page-ID" in headers else None,
        "url": headers.get("WARC-Target-URI"),
        "record_type": headers["WARC-Type"],
        "record_id": headers["WARC-Record-ID"],
        "refers_to": headers.get("WARC-Refers-To"),
        "payload_digest": digest.removeprefix("sha1:"),
        "stored_bytes": len(payload) if is_response else None,
        "payload": payload,
    }


def _record_id(page: dict, copy_index: int = 0) -> str:
    name = f"{page['page_id']} {page['url']!r} {page['sha256']}" + (
        f" {copy_index}" if copy_index else ""
    )
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"


def _target_uri(page: dict) -> str | None:
    if page["url"] is None:
        return None
    escaped = _UNSAFE_IN_HEADER.sub(
        lambda match: b"%%%02X" % ord(match[0]), page["url"]
    )
    return escaped.decode(errors="replace")


def _digest(data: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def _resolve_file_system(uri: str) -> tuple[fs.FileSystem, str]:
    """Return the PyArrow file system and path for a Hadoop-style URI, which is not percent-encoded."""
    if uri.startswith("file:"):
        return fs.LocalFileSystem(), uri.removeprefix("file:")
    return fs.FileSystem.from_uri(re.sub(r"^s3a:", "s3:", uri))
