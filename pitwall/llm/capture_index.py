"""Build a single index of all captures in a set of WARC files, sorted by URL key and timestamp.

Each task reads its files once and sorts their captures into runs of CDXJ lines, the index format of
web archives. `run_merge` merges the runs, so each page's captures are contiguous and in chronological
order. Payloads are never shuffled, and a URL with very many captures is split across several tasks.
"""

from __future__ import annotations

import json
import re
from base64 import b32decode
from collections.abc import Iterator, Sequence
from hashlib import sha1
from itertools import batched
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.llm.run_merge import RUN_SCHEMA, merge_runs, sorted_run
from pitwall.llm.tasks import map_partitions
from pitwall.llm.warc import (
    PAGE_ID,
    PAYLOAD_LENGTH,
    REFERS_TO_PAGE,
    repartition_files,
    read_captures,
)
from pitwall.llm.warc_format import CorruptArchiveError, Record
from pitwall.plans.ordered import ordered_groups, previous_non_null, row_number
from pitwall.sources.scratch import materialize

_DETAILS_SCHEMA = """page_id bigint, url string, record_type string, payload_bytes bigint, payload_digest string,
    refers_to bigint, file string, offset bigint, length bigint"""
_WEB_URL = re.compile(
    r"https?://(?:[^/?#@]*@)?(?:www\d*\.)?([^/?#:]*)(?::(\d*))?([^?#]*)(?:\?([^#]*))?"
)
_SHA1 = re.compile(r"sha1:(?:([A-Z2-7]{32})|([0-9a-f]{40}))", re.IGNORECASE)
_SPACE_OR_CONTROL = re.compile(r"[\x00-\x20]")
_NON_DIGIT = re.compile(r"[^0-9]")


def url_key(url: str) -> str:
    """Return a URL's SORT key in SURT form.

    For example, `https://www.Example.org/a?y=1&x=2#top` becomes `org,example)/a?x=2&y=1`.
    """
    normalized = _SPACE_OR_CONTROL.sub(
        lambda match: quote(match[0]), url.strip("<>")
    ).lower()
    if not (url_match := _WEB_URL.match(normalized)):
        return normalized
    host, port, path, query = url_match.groups()
    port_suffix = "" if port in (None, "", "80", "443") else f":{port}"
    sorted_query = f"?{'&'.join(sorted(query.split('&')))}" if query else ""
    return f"{','.join(reversed(host.strip('.').split('.')))}{port_suffix}){path or '/'}{sorted_query}"


def index_captures(files: DataFrame, run_captures: int = 100_000) -> DataFrame:
    """Return one row per response or revisit record in the files whose URIs are in the `file` column.

    `position` is zero-based and ordered by `url_key` and `timestamp` (14 digits, UTC); ties are broken
    by page_id as a string, then by location in the files. The other columns are page_id, url,
    record_type, payload_bytes, payload_digest (hexadecimal SHA-1), refers_to (the page_id of a
    revisit's original response), and the record's file, offset and length. Missing fields are null.
    A payload that does not match its digest raises `CorruptArchiveError`.
    """

    def build_sorted_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[Sequence]:
        lines = (_format_index_line(*capture) for capture in read_captures(batches))
        return map(sorted_run, batched(lines, run_captures))

    merged = merge_runs(
        materialize(
            map_partitions(repartition_files(files), build_sorted_runs, RUN_SCHEMA)
        )
    )
    return merged.select("position", F.split("line", " ", 3).alias("fields")).select(
        "position",
        F.expr("fields[0] AS url_key"),
        F.expr("fields[1] AS timestamp"),
        F.inline_outer(F.array(F.from_json(F.col("fields")[2], _DETAILS_SCHEMA))),
    )


def add_capture_history(index: DataFrame) -> DataFrame:
    """Add a one-based `visit` number per URL key and a flag for whether the payload has `changed`."""
    captures_by_url = ordered_groups(index, ["url_key"], ["position"])
    visits = captures_by_url.add(
        visit=row_number(), before=previous_non_null(F.col("payload_digest"))
    ).rows
    return visits.withColumn(
        "changed", F.expr("(payload_digest != before) IS TRUE")
    ).drop("before")


def _format_index_line(file: str, offset: int, length: int, record: Record) -> str:
    record_type = record.get("WARC-Type")
    url = record.get("WARC-Target-URI") or ""
    digest = _sha1_to_hex(record.get("WARC-Payload-Digest"))
    if record_type == "response":
        payload, expected_digest = record.payload, digest
        size = len(payload)
        digest = sha1(payload).hexdigest()
        refers_to = None
        if expected_digest not in (None, digest):
            raise CorruptArchiveError(
                f"the payload at byte {offset} of {file} contradicts its digest"
            )
    else:
        size = _number(record.get(PAYLOAD_LENGTH))
        refers_to = _number(record.get(REFERS_TO_PAGE))
    details = {
        "page_id": _number(record.get(PAGE_ID)),
        "url": url,
        "record_type": record_type,
        "payload_bytes": size,
        "payload_digest": digest,
        "refers_to": refers_to,
        "file": file,
        "offset": offset,
        "length": length,
    }
    timestamp = _NON_DIGIT.sub("", record.get("WARC-Date") or "")[:14].ljust(14, "0")
    return f"{url_key(url)} {timestamp} {json.dumps(details)}"


def _number(value: str | None) -> int | None:
    return None if value is None else int(value)


def _sha1_to_hex(digest: str | None) -> str | None:
    """Normalize a Base32 or hexadecimal SHA-1 digest to lowercase hex. Return None for anything else."""
    if not (match := _SHA1.fullmatch(digest or "")):
        return None
    return b32decode(match[1].upper()).hex() if match[1] else match[2].lower()
