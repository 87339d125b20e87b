"""Web archives as seekable Zstandard bundles.

A bundle is a run of independent frames, each with a group of WARC records,
closed by a seek table in a skippable frame, so any Zstandard tool reads it
from start to end and a reader with the table jumps to one frame. The index
maps each page to its bundle, frame and offset in the unpacked frame. Equal
payloads are stored once; the other captures are revisit records.
"""

from __future__ import annotations

import hashlib
import struct
import uuid
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame, functions as F

from dailyvitals.llm.components import stored
from dailyvitals.llm.vocabulary import small_batches
from dailyvitals.session import new_run_folder

FRAME_BYTES = 1 << 20
BUNDLE_BYTES = 1 << 30
REVISIT_BYTES = 1000
DATE = "1970-01-01T00:00:00Z"  # pages carry no capture time
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

# Numbers of the seekable Zstandard format.
SKIPPABLE, SEEKABLE = 0x184D2A5E, 0x8F92EAB1

INDEX = "page_id long, path string, frame int, offset long, length long"
RECORDS = (
    "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long"
)


class BundleWriter:
    """Writes records to one bundle after another under a folder. A bundle gets
    its final name only when it is complete."""

    def __init__(self, folder: str):
        self.files, self.folder = fs.FileSystem.from_uri(folder)
        self.files.create_dir(self.folder, recursive=True)
        self.packer = zstandard.ZstdCompressor(level=3)
        self.out = None
        self.group: list[bytes] = []
        self.group_bytes = 0

    def add(self, record: bytes) -> tuple[str, int, int, int]:
        """Bundle, frame, offset in the frame and length of the record."""
        if self.out is None:
            self.path = f"{self.folder}/pages-{uuid.uuid4().hex}.warc.zst"
            self.out = self.files.open_output_stream(self.path + ".part", compression=None)
            self.sizes: list[tuple[int, int]] = []
        place = (self.path, len(self.sizes), self.group_bytes, len(record))
        self.group.append(record)
        self.group_bytes += len(record)
        if self.group_bytes >= FRAME_BYTES:
            self._end_frame()
            if sum(packed for packed, _ in self.sizes) >= BUNDLE_BYTES:
                self.close()
        return place

    def _end_frame(self) -> None:
        packed = self.packer.compress(b"".join(self.group))
        self.out.write(packed)
        self.sizes.append((len(packed), self.group_bytes))
        self.group, self.group_bytes = [], 0

    def close(self) -> None:
        if self.out is None:
            return
        if self.group:
            self._end_frame()
        table = b"".join(struct.pack("<II", *sizes) for sizes in self.sizes)
        table += struct.pack("<IBI", len(self.sizes), 0, SEEKABLE)
        self.out.write(struct.pack("<II", SKIPPABLE, len(table)) + table)
        self.out.close()
        self.files.move(self.path + ".part", self.path)
        self.out = None


@lru_cache(maxsize=64)
def seek_table(folder: str, path: str) -> list[tuple[int, int]]:
    """Position and packed size of each frame of a bundle."""
    files, _ = fs.FileSystem.from_uri(folder)
    with files.open_input_file(path) as file:
        end = file.size()
        count, _, magic = struct.unpack("<IBI", file.read_at(9, end - 9))
        if magic != SEEKABLE:
            raise ValueError(f"{path} has no seek table")
        table = file.read_at(8 * count, end - 9 - 8 * count)
    frames, position = [], 0
    for packed, _ in struct.iter_unpack("<II", table):
        frames.append((position, packed))
        position += packed
    return frames


def read_frame(folder: str, path: str, frame: int) -> bytes:
    """The unpacked records of one frame."""
    position, packed = seek_table(folder, path)[frame]
    files, _ = fs.FileSystem.from_uri(folder)
    with files.open_input_file(path) as file:
        return zstandard.ZstdDecompressor().decompress(file.read_at(packed, position))


def warc_record(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None) -> bytes:
    """A response record, or a revisit record without payload if it refers to
    another page. The HTTP header keeps the length of the full payload."""
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    block = http + (payload if refers_to is None else b"")
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<urn:page:{'' if page_id is None else page_id}>",
        "WARC-Date": DATE,
        "WARC-Target-URI": " ".join((url or "").split()),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(block)),
    }
    if refers_to is not None:
        fields |= {"WARC-Refers-To": f"<urn:page:{refers_to}>", "WARC-Profile": PROFILE}
    head = "WARC/1.1\r\n" + "".join(f"{name}: {value}\r\n" for name, value in fields.items())
    return head.encode() + b"\r\n" + block + b"\r\n\r\n"


def parse_records(data: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields and block of each record in an unpacked frame."""
    at = 0
    while at < len(data):
        body = data.index(b"\r\n\r\n", at) + 4
        fields = _fields(data[at : body - 4])
        end = body + int(fields["Content-Length"])
        yield fields, data[body:end]
        at = end + 4


def _fields(head: bytes) -> dict[str, str]:
    lines = head.decode().split("\r\n")[1:]
    return dict(line.split(": ", 1) for line in lines)


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Write a record for each row of `pages` (`page_id`, `url`, `html`) to
    bundles under `folder` and return the index.

    Of rows with equal payloads of at least 1000 bytes, the one with the
    largest id holds the payload and the others refer to it; rows that repeat
    that id hold it too. A null html is an empty payload. Rows without an id
    are written without one. `folder` must be one that all executors share.
    Bundles of failed task attempts stay behind, but the index never names
    them.
    """
    payloads = pages.select(
        F.col("page_id").cast("long").alias("page_id"),
        F.col("url").cast("string").alias("url"),
        F.coalesce(F.col("html"), F.lit("")).cast("binary").alias("payload"),
    ).withColumn("digest", F.sha1("payload"))
    shared = (
        payloads.where(F.octet_length("payload") >= REVISIT_BYTES)
        .groupBy("digest").agg(F.max("page_id").alias("holder"), F.count("*").alias("copies"))
        .where("copies > 1").select("digest", "holder")
    )
    planned = payloads.join(shared, "digest", "left").select(
        "page_id", "url", "payload", "digest",
        F.expr("if(page_id <=> holder, null, holder)").alias("refers_to"),
    )
    return stored(planned.mapInArrow(lambda batches: _written_rows(batches, folder), INDEX), "page-index")


def _written_rows(batches: Iterator[pa.RecordBatch], folder: str) -> Iterator[pa.RecordBatch]:
    writer = BundleWriter(folder)
    for batch in small_batches(batches):
        places = [writer.add(warc_record(**{**row})) for row in _record_parts(batch)]
        path, frame, offset, length = zip(*places)
        yield pa.RecordBatch.from_arrays(
            [
                batch.column("page_id"), pa.array(path), pa.array(frame, pa.int32()),
                pa.array(offset, pa.int64()), pa.array(length, pa.int64()),
            ],
            ["page_id", "path", "frame", "offset", "length"],
        )
    writer.close()


def _record_parts(batch: pa.RecordBatch) -> Iterator[dict]:
    names = ("page_id", "url", "payload", "digest", "refers_to")
    for values in zip(*(batch.column(name).to_pylist() for name in names)):
        yield dict(zip(names, values))


def read_archives(index: DataFrame, folder: str) -> DataFrame:
    """Every record of the bundles that the index names: `page_id`,
    `payload_bytes`, `payload_digest`, `record_type` and `refers_to`. Stored
    payloads are measured and hashed again, and a digest that differs from the
    record's own raises an error."""
    # Index rows are small and frames are not, so the number of tasks is set;
    # dealing them by another expression than distinct() keeps it.
    tasks = int(index.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    frames = index.select("path", "frame").distinct().repartition(tasks, F.xxhash64("path", "frame"))
    return frames.mapInArrow(lambda batches: _read_rows(batches, folder), RECORDS)


def _read_rows(batches: Iterator[pa.RecordBatch], folder: str) -> Iterator[pa.RecordBatch]:
    names = [field.split()[0] for field in RECORDS.split(", ")]
    for batch in batches:
        for path, frame in zip(batch.column("path").to_pylist(), batch.column("frame").to_pylist()):
            rows = [_described(*record) for record in parse_records(read_frame(folder, path, frame))]
            kinds = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64()]
            yield pa.RecordBatch.from_arrays(
                [pa.array(values, kind) for values, kind in zip(zip(*rows), kinds)], names
            )


def _page_number(urn: str | None) -> int | None:
    number = (urn or "")[len("<urn:page:") : -1]
    return int(number) if number else None


def _described(fields: dict[str, str], block: bytes) -> tuple:
    split = block.index(b"\r\n\r\n")
    size = int(_fields(block[:split])["Content-Length"])
    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    if fields["WARC-Type"] == "response":
        payload = block[split + 4 :]
        if (len(payload), hashlib.sha1(payload).hexdigest()) != (size, digest):
            raise ValueError(f"damaged record {fields['WARC-Record-ID']}")
    return (
        _page_number(fields["WARC-Record-ID"]), size, digest, fields["WARC-Type"],
        _page_number(fields.get("WARC-Refers-To")),
    )


def read_page(index_row, folder: str) -> bytes:
    """The record of one index row, read from its frame alone."""
    data = read_frame(folder, index_row["path"], index_row["frame"])
    return data[index_row["offset"] : index_row["offset"] + index_row["length"]]


def archived_pages(spark, root: str) -> DataFrame:
    """All pages written to archives and read back from them."""
    folder = new_run_folder(spark, "web-archive")
    folder = folder if "://" in folder else f"file://{folder.removeprefix('file:')}"
    return read_archives(write_archives(spark.read.parquet(f"{root}/pages.parquet"), folder), folder)
