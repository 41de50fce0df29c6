import hashlib

import pytest
import zstandard

from tallyflow.llm.queries import WARC_RECORDS_SQL, warc_round_trip
from tallyflow.llm.warc import (
    fetch_records,
    read_archive_index,
    read_archive,
    write_archive,
)
from tests.llm.support import EDGE_CASE_TEXTS, generate_text
from tests.support import assert_matches_sql, assert_rows_equal, data_dir, make_df

PAGE_SCHEMA = "page_id long, url string, html string, digest string"


def test_pages_round_trip_across_frames_and_bundles(spark, tmp_path):
    # The last payload is synthetic and mimics a WARC record boundary.
    payloads = [
        "é" * 50,
        "x" * 99,
        *EDGE_CASE_TEXTS,
        generate_text(1, 60_000),
        "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n" * 3,
    ]
    rows = [
        (
            page_id,
            f"http://a.test/{page_id} é\r\n",
            payloads[page_id % len(payloads)],
            "mine",
        )
        for page_id in range(45)
    ]
    rows += [rows[0], rows[20], (None, None, payloads[0], None)]
    index_df = write_archive(
        make_df(spark, PAGE_SCHEMA, rows),
        f"{tmp_path}/with space",
        frame_bytes=1_000,
        bundle_bytes=5_000,
    )

    expected = []
    for page_id, _, html, _ in rows:
        payload = (html or "").encode()
        refers_to = (
            None
            if page_id is None or page_id < len(payloads) or len(payload) < 100
            else page_id % len(payloads)
        )
        record_fields = (
            ("response", None, payload)
            if refers_to is None
            else ("revisit", refers_to, None)
        )
        expected.append(
            (page_id, len(payload), hashlib.sha256(payload).hexdigest(), *record_fields)
        )
    columns = [
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "payload",
    ]
    assert_rows_equal(read_archive(index_df).select(*columns), expected)
    assert_rows_equal(
        fetch_records(index_df.where("page_id % 7 = 3")).select(*columns),
        expected[3:45:7],
    )

    bundles = list((tmp_path / "with space").glob("*.warc.zst"))
    assert len(bundles) > 2 and index_df.where("frame > 0 AND offset > 0").count() > 0
    decompressed = [
        zstandard.ZstdDecompressor()
        .stream_reader(file.read_bytes(), read_across_frames=True)
        .read()
        for file in bundles
    ]
    assert sum(map(len, decompressed)) == index_df.groupBy().sum("length").first()[0]
    assert all(content.startswith(b"WARC/1.1\r\n") for content in decompressed)


def test_moved_archive_is_readable_and_orphan_bundle_is_ignored(spark, tmp_path):
    for page_id in (1, 2):
        write_archive(
            make_df(spark, PAGE_SCHEMA, [(page_id, "u", f"page {page_id}", None)]),
            str(tmp_path / "written"),
        )
    archive_dir = (tmp_path / "written").rename(tmp_path / "moved")
    # Simulate a partial bundle left by a failed task.
    (archive_dir / "stray.warc.zst").write_bytes(b"half a bundle")
    index_df = read_archive_index(spark.newSession(), str(archive_dir))
    assert_rows_equal(
        fetch_records(index_df.where("page_id = 2")).select("payload"), [(b"page 2",)]
    )
    assert read_archive(index_df).count() == 2


def test_truncated_bundle_raises(spark, tmp_path):
    index_df = write_archive(
        make_df(spark, PAGE_SCHEMA, [(1, "u", "text", None)]), str(tmp_path)
    )
    (bundle,) = tmp_path.glob("*.warc.zst")
    bundle.write_bytes(bundle.read_bytes()[:-1])
    with pytest.raises(Exception, match="seek table"):
        read_archive(index_df).collect()


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert (
        read_archive(
            write_archive(make_df(spark, PAGE_SCHEMA, []), str(tmp_path))
        ).count()
        == 0
    )


def test_round_trip_query_matches_reference_sql(spark):
    assert_matches_sql(
        warc_round_trip(spark, data_dir("sf0.01")), data_dir("sf0.01"), WARC_RECORDS_SQL
    )
