"""Tests that WARC archives round-trip their pages and that the capture index matches a global sort."""

import gzip
import io
import random
from datetime import UTC, datetime
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from pitwall.llm import queries
from pitwall.llm.capture_index import add_capture_history, index_captures, url_key
from pitwall.llm.run_merge import RUN_SCHEMA, loser_tree_merge, merge_runs, sorted_run
from pitwall.llm.warc import read_manifest, read_pages, write_archive
from pitwall.llm.warc_format import CorruptArchiveError, compress_record, read_records
from tests.compare import assert_same_rows
from tests.llm import corpora
from tests.work import measuring

NOON = datetime(2024, 3, 5, 12)
FAKE_HEADER_PAYLOAD = "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n" * 40
PAYLOADS = [
    None,
    "",
    "é" * 500,
    "é" * 499 + "x",
    FAKE_HEADER_PAYLOAD,
    corpora.generate_text("long", corpora.LONG_DOC_WORD_COUNT),
]


@settings(deadline=None, database=None)
@given(st.lists(st.lists(st.integers(0, 20)), max_size=9))
def test_loser_tree_merges_any_number_of_runs(runs):
    merged = loser_tree_merge([iter(sorted(run)) for run in runs])
    assert list(merged) == sorted(item for run in runs for item in run)


def test_merges_multi_block_runs_across_ranges(spark):
    rng = random.Random(8)
    lines = [
        f"{rng.choice(['hot'] * 3 + ['a', 'é', '￿', '😀'])} {n}" for n in range(5000)
    ]
    rng.shuffle(lines)
    bounds = [0, 1, 1, 700, 720, 3000, 5000]
    blocks = [
        block
        for start, end in zip(bounds, bounds[1:])
        for block in zip(*sorted_run(lines[start:end], block_lines=7))
    ]
    assert_same_rows(
        merge_runs(spark.createDataFrame(blocks, RUN_SCHEMA)), enumerate(sorted(lines))
    )


def test_runs_merged_per_task_are_bounded(spark):
    lines = [f"line {n}" for n in range(4000)]
    runs = spark.createDataFrame(
        [block for line in lines for block in zip(*sorted_run([line]))], RUN_SCHEMA
    )
    with measuring(spark) as metrics:
        merged = merge_runs(runs, range_lines=100)
    assert metrics.busiest_task <= 200
    assert_same_rows(merged, enumerate(sorted(lines)))


@pytest.mark.parametrize(
    ("url", "key"),
    [
        ("https://www.Example.org/a?y=1&x=2#top", "org,example)/a?x=2&y=1"),
        ("http://user@m.example.org:80", "org,example,m)/"),
        ("<http://example.org:8080/a b>", "org,example:8080)/a%20b"),
        ("about:blank", "about:blank"),
    ],
)
def test_url_key_canonicalizes_urls(url, key):
    assert url_key(url) == key


def test_archived_pages_match_reference_sql_on_sample_crawl(spark, sample_dir):
    corpora.assert_rows_match_sql(
        queries.archived_pages(spark, sample_dir), sample_dir, queries.REVISITS_SQL
    )


def test_only_large_duplicate_payloads_become_revisits(spark, tmp_path):
    data_dir = corpora.write(
        tmp_path, pages=[(n - 5, None, html) for n, html in enumerate(PAYLOADS * 3)]
    )
    corpora.assert_rows_match_sql(
        queries.archived_pages(spark, data_dir), data_dir, queries.REVISITS_SQL
    )


def test_definite_responses_skip_shuffle_when_revisits_exceed_broadcast_threshold(
    spark, tmp_path, configure
):
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})
    rows = [
        (n, "x", html) for n, html in enumerate([*PAYLOADS * 3, *map(str, range(3000))])
    ]
    rows += [
        rows[2],
        (None, "x", FAKE_HEADER_PAYLOAD),
        (2, "x", "another page with a revisit's id"),
    ]
    with measuring(spark) as metrics:
        manifest = write_archive(corpora.table(spark, "pages", rows), tmp_path, NOON)
    assert metrics.shuffled < 100
    revisits = (
        index_captures(manifest)
        .filter("record_type = 'revisit'")
        .select("page_id", "refers_to")
    )
    assert_same_rows(revisits, [(n, n % 6 + 12) for n in (2, 2, 4, 5, 8, 10, 11)])
    actual = read_pages(manifest).select("page_id", "html")
    assert_same_rows(actual, [(n, html or "") for n, _, html in rows])


def test_edge_case_pages_round_trip_using_only_manifest_files(spark, tmp_path):
    rows = [
        (n, f"http://example.org/é{n}", html) for n, html in enumerate(PAYLOADS * 2)
    ]
    rows += [
        rows[4],
        rows[-1],
        (None, "x", FAKE_HEADER_PAYLOAD),
        (None, "x", FAKE_HEADER_PAYLOAD),
        (-1, "a\r\nWARC-Type: b", FAKE_HEADER_PAYLOAD),
    ]
    pages = corpora.with_conflicting_columns(
        corpora.table(spark, "pages", rows), "payload digest response second"
    )
    archive_dir = tmp_path / "crawl 100%"
    write_archive(pages, archive_dir, NOON, file_bytes=2000)
    warc_files = sorted(archive_dir.glob("*.warc.gz"))
    assert len(warc_files) > 3 and all(
        gzip.decompress(file.read_bytes()).startswith(b"WARC/1.1\r\n")
        for file in warc_files
    )
    (archive_dir / "left-by-a-lost-executor.warc.gz").write_bytes(
        warc_files[0].read_bytes()
    )

    actual = read_pages(read_manifest(spark, archive_dir)).withColumn(
        "fetched_at", F.unix_seconds("fetched_at")
    )
    escaped_urls = {"a\r\nWARC-Type: b": "a%0D%0AWARC-Type:%20b"}
    epoch_seconds = NOON.replace(tzinfo=UTC).timestamp()
    assert_same_rows(
        actual,
        [
            (n, escaped_urls.get(url, url), int(epoch_seconds), html or "")
            for n, url, html in rows
        ],
    )


def test_capture_history_is_sorted_with_correct_record_offsets(
    spark, tmp_path, as_if_huge
):
    rng = random.Random(9)
    hosts = [
        "https://www.hot.example",
        "http://hot.example/",
        "http://a.example/",
        "http://z.example/",
    ]
    rows = [
        (n, rng.choice(hosts), rng.choice("aaab") * 1000, epoch_seconds)
        for n, epoch_seconds in enumerate(rng.sample(range(10**9), 900))
    ]
    pages = spark.createDataFrame(
        rows, "page_id bigint, url string, html string, at bigint"
    ).repartition(3)
    manifest = write_archive(
        pages.withColumn("at", F.timestamp_seconds("at")), tmp_path, "at"
    )
    captures = (
        add_capture_history(index_captures(manifest, run_captures=100))
        .sort("position")
        .collect()
    )

    expected, latest_by_key = [], {}
    for position, (page_id, url, html, _) in enumerate(
        sorted(rows, key=lambda row: (url_key(row[1]), row[3]))
    ):
        visit, previous_html = latest_by_key.get(url_key(url), (0, html))
        expected.append((position, page_id, visit + 1, html != previous_html))
        latest_by_key[url_key(url)] = visit + 1, html
    assert [
        (row.position, row.page_id, row.visit, row.changed) for row in captures
    ] == expected
    for row in captures[::100]:
        gzip_member = Path(row.file.removeprefix("file:")).read_bytes()[row.offset :][
            : row.length
        ]
        assert f"\r\nPage-ID: {row.page_id}\r\n".encode() in gzip.decompress(
            gzip_member
        )


def test_corrupt_archives_raise_errors(spark, tmp_path):
    # Synthetic record with a deliberately incorrect digest.
    record = compress_record(
        {"WARC-Type": "response", "WARC-Payload-Digest": f"sha1:{'A' * 32}"}, b"altered"
    )
    for content in (record[:-3], record + b"junk", gzip.compress(b"not a record")):
        with pytest.raises(CorruptArchiveError):
            list(read_records(io.BytesIO(content)))
    (tmp_path / "a.warc.gz").write_bytes(record)
    with pytest.raises(PythonException, match="contradicts its digest"):
        index_captures(
            spark.createDataFrame([(f"file:{tmp_path}/a.warc.gz",)], "file string")
        )


def test_empty_input_produces_empty_archive(spark, tmp_path):
    manifest = write_archive(corpora.table(spark, "pages", []), tmp_path, NOON)
    assert index_captures(manifest).isEmpty() and read_pages(manifest).isEmpty()
