"""Read and write WARC 1.1 archives as seekable Zstandard bundles.

A bundle is a sequence of independent frames, each containing whole records, followed by a seek table in
the Zstandard seekable format. Any Zstandard tool can decompress it to a plain WARC file. With the index
stored alongside the bundles, fetching a record only requires reading the footer and one frame.

Executors access the bundles through pyarrow file systems, so the folder must be a URI that pyarrow
supports, such as `hdfs:`, `s3:` (or `s3a:`), `gs:` or a `file:` mount shared by all executors.
"""

from __future__ import annotations

import hashlib
import re
import struct
import uuid
from collections.abc import Iterable, Iterator
from datetime import datetime, timezone
from itertools import accumulate, groupby
from typing import NamedTuple
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat, length, lit, sha2
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyflow.functions.columns import column
from tallyflow.llm.tasks import BatchIterator, map_text_batches
from tallyflow.operators.skew import get_shuffle_partitions
from tallyflow.storage import Location, spill

# Magic numbers of the seekable format: the skippable frame that holds the seek table, and its footer.
_SKIPPABLE_MAGIC = 0x184D2A5E
_SEEKABLE_MAGIC = 0x8F92EAB1
_FRAME_HEADER = "<II"
_ENTRY = "<II"
_FOOTER = "<IBI"
_ENTRY_BYTES = struct.calcsize(_ENTRY)
_FOOTER_BYTES = struct.calcsize(_FOOTER)
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_BLANK_LINE = b"\r\n\r\n"

_INDEX_SCHEMA = (
    "record_id string, page_id long, bundle string, frame int, offset long, length long"
)
_RECORD_SCHEMA = """
    record_id string, page_id long, url string, record_type string, refers_to long, payload_bytes long,
    payload_digest string, payload binary
"""


class _Record(NamedTuple):
    record_id: str
    page_id: int | None
    content: bytes


def write_archive(
    pages: DataFrame,
    folder: str,
    *,
    min_revisit_bytes: int = 100,
    frame_bytes: int = 256 << 10,
    bundle_bytes: int = 256 << 20,
    captured_at: datetime | None = None,
    id_col: str = "page_id",
    url_col: str = "url",
    html_col: str = "html",
) -> DataFrame:
    """Append one record per page to the archive in `folder` and return the full, updated index.

    Payloads of at least `min_revisit_bytes` are deduplicated: the page with the smallest id is stored as a response
    and the others as revisit records. A null payload is treated as empty and a null URL as `about:blank`. Rows
    with the same id and payload are written the same way, and a page with a null id is always a response.
    Large pages are never split; the frame grows to fit them.
    """
    payload = coalesce(column(html_col).cast("binary"), lit(b""))
    pages = pages.select(
        column(id_col).cast("long").alias("id"),
        column(url_col).alias("url"),
        payload.alias("text"),
    )
    pages = pages.withColumn("digest", sha2("text", 256))
    eligible = pages.where(
        col("id").isNotNull() & (length("text") >= min_revisit_bytes)
    )
    digests = spill(eligible.select("id", "digest"))
    originals = spill(digests.groupBy("digest").agg(F.min("id").alias("original")))
    revisits = digests.join(originals, "digest").where("id != original").distinct()

    target = Location(pages.sparkSession, folder)
    target.make_folder()
    uri = target.uri
    date = (
        (captured_at or datetime.now())
        .astimezone(timezone.utc)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )

    def write_partition(batches: BatchIterator) -> Iterator[list]:
        rows = (row for batch in batches for row in batch.to_pylist())
        frames = _group_into_frames(
            (_record(date=date, **row) for row in rows), frame_bytes
        )
        while (first_frame := next(frames, None)) is not None:
            yield list(zip(*_write_bundle(uri, first_frame, frames, bundle_bytes)))

    map_text_batches(
        pages.join(revisits, ["id", "digest"], "left"), write_partition, _INDEX_SCHEMA
    ).write.parquet(f"{uri}/index", "append")
    return read_archive_index(pages.sparkSession, uri)


def read_archive_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read the index of the archive in `folder`. The archive may have been moved since it was written.

    The index maps `record_id` and `page_id` to `bundle`, `frame`, and the `offset` and `length` within the
    decompressed frame. It lists only bundles from successful task attempts, so always use it to locate
    bundles: an executor lost mid-task may leave an orphan file in the folder.
    """
    uri = Location(spark, folder).uri
    return (
        spark.read.schema(_INDEX_SCHEMA)
        .parquet(f"{uri}/index")
        .withColumn("bundle", concat(lit(f"{uri}/"), "bundle"))
    )


def read_archive(index: DataFrame) -> DataFrame:
    """Read all records from the bundles listed in `index`, using only their seek tables to locate frames.

    A revisit record has a null `payload`. Its `payload_bytes` and `payload_digest` describe the original
    payload, and `refers_to` is the page that stores it. A corrupt frame or payload raises an error.
    """
    schema = to_arrow_schema(StructType.fromDDL(_RECORD_SCHEMA))

    def scan_bundles(batches: BatchIterator) -> BatchIterator:
        for bundle in (uri for batch in batches for uri in batch["bundle"].to_pylist()):
            with _open_input_file(bundle) as file:
                frame_offsets = _read_frame_offsets(file)
                for frame_index in range(len(frame_offsets) - 1):
                    yield pa.RecordBatch.from_pylist(
                        list(
                            _parse_records(
                                _read_frame(file, frame_offsets, frame_index)
                            )
                        ),
                        schema,
                    )

    bundles = index.select("bundle").distinct()
    return bundles.repartition(get_shuffle_partitions(index)).mapInArrow(
        scan_bundles, _RECORD_SCHEMA
    )


def fetch_records(entries: DataFrame) -> DataFrame:
    """Fetch the records for the given index entries. Like `read_archive`, but decompresses only the required frames."""
    schema = to_arrow_schema(StructType.fromDDL(_RECORD_SCHEMA))

    def fetch_partition(batches: BatchIterator) -> BatchIterator:
        rows = (row for batch in batches for row in batch.to_pylist())
        for bundle, bundle_rows in groupby(rows, lambda row: row["bundle"]):
            with _open_input_file(bundle) as file:
                frame_offsets = _read_frame_offsets(file)
                for frame_index, frame_rows in groupby(
                    bundle_rows, lambda row: row["frame"]
                ):
                    frame = _read_frame(file, frame_offsets, frame_index)
                    raw_records = (
                        frame[row["offset"] : row["offset"] + row["length"]]
                        for row in frame_rows
                    )
                    yield pa.RecordBatch.from_pylist(
                        [
                            next(_parse_records(raw_record))
                            for raw_record in raw_records
                        ],
                        schema,
                    )

    locations = entries.select("bundle", "frame", "offset", "length").repartition(
        get_shuffle_partitions(entries), "bundle"
    )
    return locations.sortWithinPartitions("bundle", "frame").mapInArrow(
        fetch_partition, _RECORD_SCHEMA
    )


def _record(
    id: int | None,
    digest: str,
    url: str | None,
    text: bytes,
    original: int | None,
    date: str,
) -> _Record:
    def make_record_id(page_id: int | None) -> str:
        return uuid.uuid5(uuid.NAMESPACE_URL, f"{date}/{page_id}/{digest}").urn

    block = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
        % len(text)
    )
    record_id = make_record_id(id)
    fields = {
        "WARC-Type": "response",
        "WARC-Record-ID": f"<{record_id}>",
        "WARC-Date": date,
        "WARC-Target-URI": quote(url or "about:blank", safe="%:/?#[]@!$&'()*+,;="),
        "WARC-Payload-Digest": f"sha256:{digest}",
        "Page-ID": id,
        "Content-Type": "application/http; msgtype=response",
    }
    if original is None:
        block += text
    else:
        fields["WARC-Type"], fields["WARC-Profile"] = "revisit", _REVISIT_PROFILE
        fields["WARC-Refers-To"], fields["Refers-To-Page-ID"] = (
            f"<{make_record_id(original)}>",
            original,
        )
    fields["Content-Length"] = len(block)
    header = "\r\n".join(
        [
            "WARC/1.1",
            *(
                f"{name}: {value}"
                for name, value in fields.items()
                if value is not None
            ),
        ]
    )
    return _Record(record_id, id, header.encode() + _BLANK_LINE + block + _BLANK_LINE)


def _group_into_frames(
    records: Iterable[_Record], frame_bytes: int
) -> Iterator[list[_Record]]:
    frame, size = [], 0
    for record in records:
        frame.append(record)
        size += len(record.content)
        if size >= frame_bytes:
            yield frame
            frame, size = [], 0
    if frame:
        yield frame


def _write_bundle(
    folder: str,
    frame: list[_Record],
    remaining_frames: Iterator[list[_Record]],
    bundle_bytes: int,
) -> list[tuple]:
    """Write frames until the uncompressed size reaches `bundle_bytes`, append the seek table and return index rows."""
    bundle = f"{uuid.uuid4().hex}.warc.zst"
    filesystem, path = _resolve_uri(f"{folder}/{bundle}")
    compressor = zstandard.ZstdCompressor(level=3, write_checksum=True)
    seek_entries, index_rows, total_bytes = [], [], 0
    with filesystem.open_output_stream(path, compression=None) as file:
        while frame:
            size = 0
            for record in frame:
                index_rows.append(
                    (
                        record.record_id,
                        record.page_id,
                        bundle,
                        len(seek_entries),
                        size,
                        len(record.content),
                    )
                )
                size += len(record.content)
            compressed = compressor.compress(
                b"".join(record.content for record in frame)
            )
            file.write(compressed)
            seek_entries.append(struct.pack(_ENTRY, len(compressed), size))
            total_bytes += size
            frame = next(remaining_frames, None) if total_bytes < bundle_bytes else None
        seek_table = b"".join(seek_entries) + struct.pack(
            _FOOTER, len(seek_entries), 0, _SEEKABLE_MAGIC
        )
        file.write(
            struct.pack(_FRAME_HEADER, _SKIPPABLE_MAGIC, len(seek_table)) + seek_table
        )
    return index_rows


def _resolve_uri(uri: str) -> tuple[fs.FileSystem, str]:
    # Hadoop paths are not URL-encoded and use the `s3a` scheme for S3.
    return fs.FileSystem.from_uri(quote(re.sub("^s3a:", "s3:", uri), safe=":/@"))


def _open_input_file(uri: str) -> pa.NativeFile:
    filesystem, path = _resolve_uri(uri)
    return filesystem.open_input_file(path)


def _read_frame_offsets(file: pa.NativeFile) -> list[int]:
    footer_offset = file.size() - _FOOTER_BYTES
    num_frames, _, magic = struct.unpack(
        _FOOTER, file.read_at(_FOOTER_BYTES, footer_offset)
    )
    if magic != _SEEKABLE_MAGIC:
        raise ValueError("the bundle does not end in a seek table")
    seek_table = file.read_at(
        num_frames * _ENTRY_BYTES, footer_offset - num_frames * _ENTRY_BYTES
    )
    return [
        0,
        *accumulate(
            compressed_size
            for compressed_size, _ in struct.iter_unpack(_ENTRY, seek_table)
        ),
    ]


def _read_frame(
    file: pa.NativeFile, frame_offsets: list[int], frame_index: int
) -> bytes:
    return zstandard.decompress(
        file.read_at(
            frame_offsets[frame_index + 1] - frame_offsets[frame_index],
            frame_offsets[frame_index],
        )
    )


def _parse_records(content: bytes) -> Iterator[dict]:
    def parse_header(start: int) -> tuple[dict[str, str], int]:
        end = content.index(_BLANK_LINE, start)
        lines = content[start:end].decode().split("\r\n")[1:]
        return dict(line.split(": ", 1) for line in lines), end + len(_BLANK_LINE)

    offset = 0
    while offset < len(content):
        fields, block_offset = parse_header(offset)
        http_headers, payload_offset = parse_header(block_offset)
        end = block_offset + int(fields["Content-Length"])
        digest = fields["WARC-Payload-Digest"].removeprefix("sha256:")
        payload = (
            content[payload_offset:end] if fields["WARC-Type"] == "response" else None
        )
        if payload is not None and hashlib.sha256(payload).hexdigest() != digest:
            raise ValueError(
                f"the payload of {fields['WARC-Record-ID']} does not match its digest"
            )
        yield {
            "record_id": fields["WARC-Record-ID"].strip("<>"),
            "page_id": int(fields["Page-ID"]) if "Page-ID" in fields else None,
            "url": fields["WARC-Target-URI"],
            "record_type": fields["WARC-Type"],
            "refers_to": (
                int(fields["Refers-To-Page-ID"])
                if "Refers-To-Page-ID" in fields
                else None
            ),
            "payload_bytes": int(http_headers["Content-Length"]),
            "payload_digest": digest,
            "payload": payload,
        }
        offset = end + len(_BLANK_LINE)
