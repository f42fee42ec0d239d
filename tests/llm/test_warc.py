"""Tests for WARC round trips, partition-independent output and atomic writes."""

import base64
import gzip
import hashlib
import random
import zlib

import pytest
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from barolake.llm import warc
from barolake.llm.warc import ArchiveLayout, read_warc, resolve_revisits, write_warc
from barolake.sources.folders import Folder
from barolake.sources.scratch import materialize
from tests.compare import assert_same_rows, collect_dicts
from tests.llm.texts import generate_text, with_conflicting_columns

PAGES_SCHEMA = "page_id bigint, url string, html string"
SMALL_LAYOUT = ArchiveLayout(shard_bytes=40_000, file_bytes=6_000)


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(3)
    texts = [
        "<p>popular</p>" if n % 3 == 0 else generate_text(rng, 80) for n in range(150)
    ]
    return [
        (n, f"http://{rng.choice('abc')}.example/{n % 7}", t)
        for n, t in enumerate(texts)
    ]


def files(folder):
    return {path.name: path.read_bytes() for path in sorted(folder.glob("*.warc.gz"))}


def read_record_summaries(spark, folder):
    records_df = resolve_revisits(read_warc(spark, str(folder)))
    payload = F.col("payload").cast("string")
    return records_df.select(
        "page_id", "url", payload, "payload_bytes", "original_page_id"
    )


def test_round_trip_in_sorted_files_of_bounded_size(spark, rows, tmp_path):
    manifest = collect_dicts(
        write_warc(
            spark.createDataFrame(rows, PAGES_SCHEMA), str(tmp_path), SMALL_LAYOUT
        )
    )
    warc_files = files(tmp_path)
    assert {e["file"]: (e["n_bytes"], e["sha256"]) for e in manifest} == {
        name: (len(data), hashlib.sha256(data).hexdigest())
        for name, data in warc_files.items()
    }
    assert 1 < len({name.split("-")[1] for name in warc_files}) < len(warc_files)
    assert max(map(len, warc_files.values())) <= SMALL_LAYOUT.file_bytes
    assert not list(tmp_path.glob("_*"))

    lines = gzip.decompress(b"".join(warc_files.values())).split(b"\r\n")
    urls = [
        line.split()[1].decode()
        for line in lines
        if line.startswith(b"WARC-Target-URI")
    ]
    assert urls == sorted(url for _, url, _ in rows)
    expected = [
        (
            (n, url, None, 14, 147)
            if n % 3 == 0 and n < 147
            else (n, url, t, len(t.encode()), None)
        )
        for n, url, t in rows
    ]
    assert_same_rows(read_record_summaries(spark, tmp_path), expected)


def test_record_is_one_gzip_member_with_standard_headers(spark, tmp_path):
    write_warc(
        spark.createDataFrame([(1, "a://a", "é"), (2, "a://b", "b")], PAGES_SCHEMA),
        str(tmp_path),
    )
    decompressor = zlib.decompressobj(wbits=31)
    raw_headers, block = decompressor.decompress(*files(tmp_path).values()).split(
        b"\r\n\r\n", 1
    )
    version, *fields = raw_headers.decode().split("\r\n")
    headers = dict(field.split(": ") for field in fields)
    digest = base64.b32encode(hashlib.sha1("é".encode()).digest()).decode()
    assert (version, headers["WARC-Type"]) == ("WARC/1.1", "response")
    assert headers["WARC-Payload-Digest"] == f"sha1:{digest}"
    assert block[int(headers["Content-Length"]) - 2 :] == "é\r\n\r\n".encode()
    assert decompressor.unused_data


def test_retry_with_different_partitioning_writes_identical_bytes(
    spark, rows, tmp_path, monkeypatch
):
    def raise_os_error(*_):
        raise OSError("lost")

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(Folder, "move_to", raise_os_error)
        write_warc(
            spark.createDataFrame(rows, PAGES_SCHEMA), str(tmp_path), SMALL_LAYOUT
        )
    assert not (tmp_path / "manifest").exists()
    first_attempt_files = files(tmp_path)

    pages_df = spark.createDataFrame(rows[::-1], PAGES_SCHEMA).repartition(5)
    assert write_warc(pages_df, str(tmp_path), SMALL_LAYOUT).count() == len(
        first_attempt_files
    )
    assert files(tmp_path) == first_attempt_files
    with pytest.raises(FileExistsError):
        write_warc(pages_df, str(tmp_path))


def test_read_fails_on_corrupt_record(spark, tmp_path):
    write_warc(
        spark.createDataFrame([(1, "a://a", "right")], PAGES_SCHEMA), str(tmp_path)
    )
    # Simulate corruption by altering the stored payload.
    for name, data in files(tmp_path).items():
        (tmp_path / name).write_bytes(
            gzip.compress(gzip.decompress(data).replace(b"ri", b"mi"))
        )
    with pytest.raises(PythonException, match="does not match its digests"):
        read_warc(spark, str(tmp_path)).collect()


def test_edge_case_rows(spark, tmp_path):
    delimiter_text = "\r\n\r\nWARC/1.1\r\n\0"
    long_text = "long é " * 500_000
    rows = [
        (1, None, None),
        (2, "", ""),
        (3, "a b\r\nX: y", delimiter_text),
        (None, "u", delimiter_text),
    ]
    rows += [(-4, "u", long_text), (-4, "u", long_text), (-4, "u", "other")]
    pages_df = with_conflicting_columns(spark.createDataFrame(rows, PAGES_SCHEMA))
    folder = tmp_path / "a b%20"
    write_warc(pages_df, str(folder), SMALL_LAYOUT, min_revisit_bytes=1)
    expected = [(1, None, "", 0, None), (2, "", "", 0, None), (None, "u", None, 15, 3)]
    expected += [
        (3, "a%20b%0D%0AX:%20y", delimiter_text, 15, None),
        (-4, "u", "other", 5, None),
    ]
    expected += [(-4, "u", None, 4_000_000, -4)]
    assert_same_rows(
        read_record_summaries(spark, folder),
        [*expected, (-4, "u", long_text, 4_000_000, None)],
    )


def test_empty_table(spark, tmp_path):
    assert (
        write_warc(spark.createDataFrame([], PAGES_SCHEMA), str(tmp_path)).collect()
        == []
    )
    assert read_record_summaries(spark, tmp_path).collect() == []


def test_duplicate_rows_each_get_a_record_but_payload_is_shuffled_once(
    spark, rows, tmp_path
):
    skewed_df = spark.createDataFrame(rows + rows[:2] * 200, PAGES_SCHEMA)
    write_warc(skewed_df, str(tmp_path / "flooded"), SMALL_LAYOUT)
    write_warc(skewed_df.repartition(5), str(tmp_path / "shuffled"), SMALL_LAYOUT)
    assert files(tmp_path / "flooded") == files(tmp_path / "shuffled")
    assert (
        max(map(len, files(tmp_path / "flooded").values())) <= SMALL_LAYOUT.file_bytes
    )

    records_df = materialize(
        resolve_revisits(read_warc(spark, str(tmp_path / "flooded")))
    )
    expected = [(n, 147 if n % 3 == 0 and n < 147 else None) for n, _, _ in rows]
    expected += [(0, 147), (1, 1)] * 200
    assert_same_rows(records_df.select("page_id", "original_page_id"), expected)
    assert records_df.select("record_id").distinct().count() == len(expected)

    sharded_df = warc._partition_into_shards(
        skewed_df, SMALL_LAYOUT.shard_bytes, 0, materialize
    )
    assert sharded_df.filter(F.col("payload").isNotNull()).count() == len(rows)


def test_small_payloads_are_not_deduplicated(spark, tmp_path):
    pages_df = spark.createDataFrame(
        [(1, "u", "ab"), (None, None, "abc")] * 3, PAGES_SCHEMA
    )
    write_warc(pages_df, str(tmp_path), min_revisit_bytes=3)
    expected = [(1, "u", "ab", 2, None)] * 3 + [(None, None, None, 3, None)] * 2
    assert_same_rows(
        read_record_summaries(spark, tmp_path),
        [*expected, (None, None, "abc", 3, None)],
    )
