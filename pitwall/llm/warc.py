"""Write pages to WARC files with payload deduplication, and read them back.

Each task attempt writes uniquely named files and lists them in a manifest, which Spark commits like
any other table. Only files in the manifest belong to the archive, so a lost executor can leave an
orphan file but never a missing or duplicate record. The folder must be on a file system that
PyArrow supports: a shared mount, HDFS, S3, GCS or Azure.
"""

from __future__ import annotations

import re
import uuid
from base64 import b32encode
from collections.abc import Iterator, Sequence
from datetime import UTC, datetime
from hashlib import sha1
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.llm.expressions import null_to_empty
from pitwall.llm.tasks import rows_to_columns, map_partitions, slice_texts
from pitwall.llm.warc_format import (
    CorruptArchiveError,
    Record,
    compress_record,
    read_records,
)
from pitwall.plans.joins import split_by_keys, union_by_name
from pitwall.plans.sizes import fits_broadcast
from pitwall.session import shuffle_partitions
from pitwall.sources.files import Folder
from pitwall.sources.scratch import materialize

# Extension headers specific to this library. The standard allows them and other readers ignore them.
PAGE_ID = "Page-ID"
REFERS_TO_PAGE = "Refers-To-Page-ID"
PAYLOAD_LENGTH = "Payload-Length"

_IDENTITY_HEADERS = ("WARC-Record-ID", "WARC-Target-URI", "WARC-Date")
_REFERS_TO_HEADERS = (
    "WARC-Refers-To",
    "WARC-Refers-To-Target-URI",
    "WARC-Refers-To-Date",
)
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER_TEMPLATE = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_NO_URL = "about:blank"
_UNSAFE_IN_URL = re.compile(r"[\x00-\x20\x7f]")
_MANIFEST = "manifest"
_MANIFEST_SCHEMA = "file string, n_records bigint, n_bytes bigint"
_BATCH_BYTES = 4 * 2**20


def write_archive(
    pages: DataFrame,
    folder: str,
    fetched_at: datetime | str,
    min_revisit_bytes: int = 1000,
    file_bytes: int = 2**30,
) -> DataFrame:
    """Write one record per row of `pages` (page_id, url, html) to a new folder and return the manifest.

    `fetched_at` is either one time for all captures (UTC if naive) or the name of a timestamp column.
    Identical payloads of at least `min_revisit_bytes` are deduplicated: the page with the largest id is
    stored as a response and the others as revisits. Duplicate rows each get a record, and a page with a
    null id is always a response. Null html defaults to empty, a null timestamp to the Unix epoch, and a
    null or empty url to `about:blank`. Payloads are never truncated, other columns are ignored, and
    empty input produces an archive with no files.
    """
    spark = pages.sparkSession
    uri = Folder(spark, folder).uri
    if isinstance(fetched_at, datetime):
        timestamp = F.lit(
            fetched_at if fetched_at.tzinfo else fetched_at.replace(tzinfo=UTC)
        )
    else:
        timestamp = pages[fetched_at].cast("timestamp")
    captures = pages.select(
        F.col("page_id").cast("bigint"),
        F.make_valid_utf8("url").alias("url"),
        F.coalesce(F.unix_seconds(timestamp), F.lit(0)).alias("second"),
        null_to_empty("html").cast("binary").alias("payload"),
    ).withColumn("digest", F.sha2("payload", 256))

    resolved_captures = _with_responses(
        captures, materialize(_find_revisits(captures, min_revisit_bytes))
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Sequence]:
        rows = (
            row
            for batch in batches
            for row_slice in slice_texts(batch["payload"])
            for row in batch[row_slice].to_pylist()
        )
        records = map(_build_capture_record, rows)
        for first_record in records:
            yield rows_to_columns(
                [_write_file(uri, chain([first_record], records), file_bytes)], 3
            )

    map_partitions(resolved_captures, write_partition, _MANIFEST_SCHEMA).write.parquet(
        f"{uri}/{_MANIFEST}"
    )
    return read_manifest(spark, folder)


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per archive file: its URI (`file`), page count (`n_records`) and size (`n_bytes`)."""
    uri = Folder(spark, folder).uri
    manifest = spark.read.schema(_MANIFEST_SCHEMA).parquet(f"{uri}/{_MANIFEST}")
    return manifest.withColumn("file", F.concat(F.lit(f"{uri}/"), "file"))


def read_pages(files: DataFrame) -> DataFrame:
    """Read `page_id`, `url`, `fetched_at` and `html` for every capture from the URIs in the `file` column.

    A revisit gets the html of the response it references, or null if that response is not in these files.
    """

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Sequence]:
        rows, batch_bytes = [], 0
        for _, _, length, record in read_captures(batches):
            is_response = record.get("WARC-Type") == "response"
            fields = [
                record.get(name) for name in (PAGE_ID, "WARC-Target-URI", "WARC-Date")
            ]
            response_id = record.get(
                "WARC-Record-ID" if is_response else "WARC-Refers-To"
            )
            rows.append(
                (
                    *fields,
                    response_id,
                    record.payload.decode(errors="replace") if is_response else None,
                )
            )
            if (
                batch_bytes := batch_bytes + length + len(record.block)
            ) >= _BATCH_BYTES:
                yield rows_to_columns(rows, 5)
                rows, batch_bytes = [], 0
        yield rows_to_columns(rows, 5)

    schema = "page_id string, url string, fetched_at string, holder string, html string"
    records = materialize(
        map_partitions(repartition_files(files), read_partition, schema)
    )
    responses = records.filter("html IS NOT NULL")
    revisits = records.filter("html IS NULL").drop("html")
    referenced_payloads = responses.select("holder", "html").join(
        revisits.select("holder").distinct(), "holder"
    )
    resolved_revisits = revisits.join(
        materialize(referenced_payloads.dropDuplicates(["holder"])), "holder", "left"
    )
    return responses.unionByName(resolved_revisits).select(
        F.col("page_id").try_cast("bigint"),
        "url",
        F.col("fetched_at").try_cast("timestamp"),
        "html",
    )


def repartition_files(files: DataFrame) -> DataFrame:
    """Repartition distinct file URIs across tasks. Spark would otherwise size partitions by the URIs alone."""
    uris = files.select("file").distinct()
    return uris.repartition(
        max(1, min(files.count(), shuffle_partitions(files.sparkSession)))
    )


def read_captures(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[str, int, int, Record]]:
    """Yield (file URI, offset, length, record) for each response and revisit in the files. Runs in a task."""
    for uri in (uri for batch in batches for uri in batch["file"].to_pylist()):
        filesystem, path = _locate(uri)
        with filesystem.open_input_stream(
            path, compression=None, buffer_size=2**20
        ) as stream:
            try:
                for offset, length, record in read_records(stream):
                    if record.get("WARC-Type") in ("response", "revisit"):
                        yield uri, offset, length, record
            except CorruptArchiveError as error:
                error.add_note(f"in {uri}")
                raise


def _locate(uri: str) -> tuple[FileSystem, str]:
    """Resolve a Hadoop URI to a file system and path. PyArrow needs percent-encoding and `s3` for `s3a`."""
    return FileSystem.from_uri(quote(re.sub("^s3a:", "s3:", uri), safe=":/@"))


def _find_revisits(captures: DataFrame, min_bytes: int) -> DataFrame:
    """Return the `page_id` and `digest` of each revisit, with the `response` it references."""
    candidates = captures.filter(
        F.col("page_id").isNotNull() & (F.length("payload") >= min_bytes)
    )
    digests = materialize(candidates.drop("payload"))
    groups = digests.groupBy("digest").agg(
        F.max(F.struct("page_id", "url", "second")).alias("response"),
        F.min("page_id").alias("lowest"),
    )
    duplicate_groups = materialize(groups.filter("lowest < response.page_id"))
    revisits = digests.join(duplicate_groups, "digest").filter(
        "page_id < response.page_id"
    )
    return revisits.select("page_id", "digest", "response").distinct()


def _with_responses(captures: DataFrame, revisits: DataFrame) -> DataFrame:
    """Add the referenced `response` to each revisit. Pages known not to be revisits skip the shuffle."""
    join_keys = ["page_id", "digest"]
    if fits_broadcast(revisits):
        return captures.join(F.broadcast(revisits), join_keys, "left")
    candidates, unmatched = split_by_keys(
        captures.filter("page_id IS NOT NULL"), revisits, ["page_id"]
    )
    return union_by_name(
        [
            candidates.join(revisits, join_keys, "left"),
            unmatched,
            captures.filter("page_id IS NULL"),
        ]
    )


def _build_record_identity(capture: dict, digest: str) -> tuple[str, str, str]:
    """Return a capture's record id, target URI and date. The id is deterministic across reruns."""
    url = _UNSAFE_IN_URL.sub(lambda match: quote(match[0]), capture["url"] or _NO_URL)
    date = (
        datetime.fromtimestamp(capture["second"], UTC)
        .isoformat()
        .replace("+00:00", "Z")
    )
    record_id = uuid.uuid5(
        uuid.NAMESPACE_URL, f"{url} {date} {capture['page_id']} {digest}"
    )
    return f"<{record_id.urn}>", url, date


def _build_capture_record(capture: dict) -> bytes:
    payload = capture["payload"]
    response = capture["response"]
    fields = {"WARC-Type": "revisit" if response else "response"}
    fields.update(
        zip(_IDENTITY_HEADERS, _build_record_identity(capture, capture["digest"]))
    )
    fields["WARC-Payload-Digest"] = f"sha1:{b32encode(sha1(payload).digest()).decode()}"
    fields["Content-Type"] = "application/http; msgtype=response"
    if capture["page_id"] is not None:
        fields[PAGE_ID] = str(capture["page_id"])
    if not response:
        return compress_record(fields, _HTTP_HEADER_TEMPLATE % len(payload) + payload)
    fields.update(
        zip(_REFERS_TO_HEADERS, _build_record_identity(response, capture["digest"]))
    )
    fields["WARC-Profile"] = _REVISIT_PROFILE
    fields[REFERS_TO_PAGE], fields[PAYLOAD_LENGTH] = str(response["page_id"]), str(
        len(payload)
    )
    return compress_record(fields, _HTTP_HEADER_TEMPLATE % len(payload))


def _write_file(
    folder: str, records: Iterator[bytes], target_bytes: int
) -> tuple[str, int, int]:
    """Write records to a new file until it reaches `target_bytes`, and return its manifest row."""
    file_id = uuid.uuid4()
    filename = f"{file_id.hex}.warc.gz"
    warcinfo_fields = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": f"<{file_id.urn}>",
        "WARC-Date": f"{datetime.now(UTC):%Y-%m-%dT%H:%M:%SZ}",
        "WARC-Filename": filename,
        "Content-Type": "application/warc-fields",
    }
    warcinfo = compress_record(
        warcinfo_fields, b"software: pitwall\r\nformat: WARC File Format 1.1\r\n"
    )
    filesystem, path = _locate(f"{folder}/{filename}")
    with filesystem.open_output_stream(
        path, compression=None, buffer_size=2**20
    ) as stream:
        num_records, num_bytes = 0, stream.write(warcinfo)
        for record in records:
            num_records, num_bytes = num_records + 1, num_bytes + stream.write(record)
            if num_bytes >= target_bytes:
                break
    return filename, num_records, num_bytes
