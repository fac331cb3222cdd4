"""Web pages as WARC records in seekable Zstandard bundles.

A bundle is one file of independently compressed frames, each with some whole
records.  It ends with two frames that decompressors skip: an index of where
each record begins within its frame, and the seek table of the Zstandard
seekable format, which says where each frame lies.  So any record can be read
by decompressing one frame, and any Zstandard tool reads a bundle from start
to end.

Spark writes the files through its text writer, one row per file.  That works
on every store Spark can write to, and a lost task leaves no half bundle.  The
writer ends each row with a separator; here that is the magic number with
which every seek table ends.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import re
import struct
from collections.abc import Iterator
from dataclasses import dataclass, field
from urllib.parse import unquote

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adrecon.llm.tables import written
from adrecon.session import ship_package

#: Bytes of records after which a frame is closed, and of frames after which a bundle is.
FRAME_BYTES = 1 << 20
BUNDLE_BYTES = 64 << 20

#: Equal payloads from this length on are stored once.
REVISIT_BYTES = 100

#: A group of equal payloads is large if it holds over this part of all rows, so there are at most this many large groups.
LARGE_GROUPS = 100_000

#: Numbers fixed by the Zstandard frame format and its seekable extension.
INDEX_MAGIC, SEEK_TABLE_MAGIC, SEEKABLE_MAGIC = 0x184D2A50, 0x184D2A5E, 0x8F92EAB1
END = struct.pack("<I", SEEKABLE_MAGIC)

RECORD_SCHEMA = ("record_id string, record_type string, url string, refers_to string, payload_bytes long, "
                 "payload_digest string, payload binary")
INDEX_SCHEMA = "record_id string, path string, frame int, frame_at long, frame_bytes long, record_at long, record_bytes long"


# ---- writing ---------------------------------------------------------------------

def write_bundles(pages: DataFrame, path: str, id_col: str = "page_id", url_col: str = "url", html_col: str = "html",
                  revisit_bytes: int = REVISIT_BYTES, frame_bytes: int = FRAME_BYTES, bundle_bytes: int = BUNDLE_BYTES,
                  at: dt.datetime | None = None) -> None:
    """Write one WARC record per row of ``pages`` to new bundles in the folder ``path``, which must not exist yet.

    Of rows with equal payloads of at least ``revisit_bytes``, the one with the
    smallest id becomes a response, and the others revisits that refer to it.
    All other rows are responses, and so are rows that repeat the response's
    id and payload.  A null html counts as empty, a null id as the text
    "null".  Other columns are ignored.  ``at`` is the records' date, now by default.
    """
    spark = pages.sparkSession
    ship_package(spark)
    html = F.coalesce(F.col(html_col), F.lit(""))
    rows = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"), html.alias("html"), F.sha2(html, 256).alias("digest"))
    copies = rows.where(F.octet_length("html") >= revisit_bytes).groupBy("digest").agg(
        F.min("id").alias("first_id"), F.count(F.lit(1)).alias("copies")).where("copies > 1")
    copies, n = written(spark, copies, "equal-payloads", limit=LARGE_GROUPS)
    if n <= LARGE_GROUPS:
        rows = rows.join(copies, "digest", "left")
    else:  # a much-repeated page needn't meet its copies in one task
        is_large = F.col("copies") > pages.count() / LARGE_GROUPS
        large = F.broadcast(copies.where(is_large))
        rows = rows.join(large, "digest").unionByName(
            rows.join(large, "digest", "left_anti").join(copies.where(~is_large), "digest", "left"))
    refers_to = F.when(F.col("first_id").isNotNull() & ~F.col("id").eqNullSafe(F.col("first_id")), F.col("first_id"))
    records = rows.select(F.coalesce(F.col("id").cast("string"), F.lit("null")).alias("id"), "url", "digest",
                          refers_to.cast("string").alias("refers_to"), F.octet_length("html").alias("size"),
                          F.when(refers_to.isNull(), F.col("html")).alias("html"))
    date = (at or dt.datetime.now(dt.timezone.utc)).strftime("%Y-%m-%dT%H:%M:%SZ")
    bundles = records.mapInArrow(lambda batches: _bundles(batches, date, frame_bytes, bundle_bytes), "bundle binary")
    bundles.select(F.col("bundle").cast("string")).write.option("maxRecordsPerFile", 1).option("compression", "none") \
        .option("encoding", "ISO-8859-1").option("lineSep", END.decode("latin-1")).text(path)


def _bundles(batches: Iterator[pa.RecordBatch], date: str, frame_bytes: int, bundle_bytes: int) -> Iterator[pa.RecordBatch]:
    bundle = Bundle(frame_bytes)
    for batch in batches:
        for values in zip(*(batch[name] for name in ("id", "url", "digest", "refers_to", "size", "html"))):
            record_id, *rest = (v.as_py() for v in values)
            bundle.add(record_id, warc_record(date, record_id, *rest))
            if bundle.size >= bundle_bytes:
                yield pa.RecordBatch.from_pydict({"bundle": [bundle.close()]})
                bundle = Bundle(frame_bytes)
    if bundle.places:
        yield pa.RecordBatch.from_pydict({"bundle": [bundle.close()]})


def warc_record(date: str, record_id: str, url: str | None, digest: str, refers_to: str | None, size: int, html: str | None) -> bytes:
    """One WARC 1.1 record; a revisit has the headers of its response, but no payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n".encode()
    block = http + (html or "").encode()
    fields = [("WARC-Type", "revisit" if refers_to is not None else "response"), ("WARC-Record-ID", _uri(record_id)), ("WARC-Date", date),
              ("WARC-Payload-Digest", f"sha256:{digest}"), ("Content-Type", "application/http;msgtype=response"),
              ("Content-Length", str(len(block)))]
    if url is not None:
        fields.append(("WARC-Target-URI", _escaped(url)))
    if refers_to is not None:
        fields += [("WARC-Refers-To", _uri(refers_to)), ("WARC-Profile", "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")]
    return "".join(["WARC/1.1\r\n", *(f"{name}: {value}\r\n" for name, value in fields), "\r\n"]).encode() + block + b"\r\n\r\n"


def _escaped(text: str) -> str:
    """Spaces and control characters would break a header line, so they are percent-encoded."""
    return re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", text)


def _uri(record_id: str) -> str:
    return f"<urn:x-page:{_escaped(record_id.replace('%', '%25'))}>"


@dataclass
class Bundle:
    """Collects records into frames, and keeps where they lie."""

    frame_bytes: int
    frames: list[bytes] = field(default_factory=list)
    sizes: list[tuple[int, int]] = field(default_factory=list)
    places: list[tuple[str, int, int, int]] = field(default_factory=list)
    open: bytearray = field(default_factory=bytearray)
    size: int = 0

    def add(self, record_id: str, record: bytes) -> None:
        self.places.append((record_id, len(self.frames), len(self.open), len(record)))
        self.open += record
        if len(self.open) >= self.frame_bytes:
            self._close_frame()

    def _close_frame(self) -> None:
        self._append(zstandard.ZstdCompressor(write_checksum=True).compress(bytes(self.open)), len(self.open))
        self.open = bytearray()

    def _append(self, frame: bytes, content: int) -> None:
        self.frames.append(frame)
        self.sizes.append((len(frame), content))
        self.size += len(frame)

    def close(self) -> bytes:
        """The whole file but for the number it ends with."""
        if self.open:
            self._close_frame()
        columns = zip(["record_id", "frame", "record_at", "record_bytes"], zip(*self.places))
        index = pa.table({name: list(values) for name, values in columns})
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, index.schema) as out:
            out.write_table(index)
        packed = zstandard.ZstdCompressor().compress(sink.getvalue().to_pybytes())
        self._append(struct.pack("<II", INDEX_MAGIC, len(packed)) + packed, 0)
        table = b"".join(struct.pack("<II", *sizes) for sizes in self.sizes)
        table += struct.pack("<IB", len(self.sizes), 0)
        return b"".join([*self.frames, struct.pack("<II", SEEK_TABLE_MAGIC, len(table) + len(END)), table])


# ---- reading ---------------------------------------------------------------------

def read_bundles(spark: SparkSession, path: str, payload: bool = True) -> DataFrame:
    """Every record of the bundles in ``path``, with the columns of ``RECORD_SCHEMA``.

    A response's payload is checked against its digest.  A revisit has none,
    but the length and digest of the payload it refers to.  Without
    ``payload`` that column stays null, which spares moving it.
    """
    ship_package(spark)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, content in _files(batches):
            for at, size, length in seek_table(content):
                if length:
                    yield _batch(parse_records(_frame(content, at, size)), payload)

    return _bundle_files(spark, path).select("path", "content").mapInArrow(read, RECORD_SCHEMA)


def read_index(spark: SparkSession, path: str) -> DataFrame:
    """Where every record lies: ``record_id``, the bundle's path, the frame and its place, and the record's place in the frame."""
    ship_package(spark)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for name, content in _files(batches):
            frames = seek_table(content)
            at, size, _ = frames[-1]
            packed = zstandard.ZstdDecompressor().decompress(content[at + 8:at + size])
            for batch in pa.ipc.open_stream(packed):
                places = [frames[i] for i in batch["frame"].to_pylist()]
                yield pa.RecordBatch.from_pydict({
                    "record_id": batch["record_id"], "path": [name] * len(places), "frame": batch["frame"].cast(pa.int32()),
                    "frame_at": [p[0] for p in places], "frame_bytes": [p[1] for p in places],
                    "record_at": batch["record_at"], "record_bytes": batch["record_bytes"]})

    return _bundle_files(spark, path).select("path", "content").mapInArrow(read, INDEX_SCHEMA)


def read_records(spark: SparkSession, path: str, wanted: DataFrame) -> DataFrame:
    """The records whose ids are in the one-column table ``wanted``, decompressing only the frames that hold them."""
    index = read_index(spark, path).join(wanted.toDF("record_id").select(F.col("record_id").cast("string")).distinct(), "record_id", "left_semi")
    frames = index.groupBy("path", "frame_at", "frame_bytes").agg(F.collect_list(F.struct("record_at", "record_bytes")).alias("records"))
    by_file = frames.groupBy("path").agg(F.collect_list(F.struct("frame_at", "frame_bytes", "records")).alias("frames"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content, frames in zip(batch["content"], batch["frames"]):
                content = content.as_buffer()
                for f in frames.as_py():
                    frame = _frame(content, f["frame_at"], f["frame_bytes"])
                    records = [frame[r["record_at"]:r["record_at"] + r["record_bytes"]] for r in f["records"]]
                    yield _batch((found for r in records for found in parse_records(r)), True)

    return _bundle_files(spark, path).join(by_file, "path").select("content", "frames").mapInArrow(read, RECORD_SCHEMA)


def _bundle_files(spark: SparkSession, path: str) -> DataFrame:
    """The files of a folder; Spark writes an empty one where there was no record."""
    return spark.read.format("binaryFile").load(path).where("length > 0")


def _files(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, memoryview]]:
    for batch in batches:
        for name, content in zip(batch["path"], batch["content"]):
            yield name.as_py(), memoryview(content.as_buffer())


def seek_table(content: memoryview) -> list[tuple[int, int, int]]:
    """Place, compressed size and content size of every frame, read from the end of a bundle."""
    n, _, magic = struct.unpack("<IBI", content[-9:])
    if magic != SEEKABLE_MAGIC:
        raise ValueError("this file has no seek table at its end")
    frames, at = [], 0
    for size, length in struct.iter_unpack("<II", content[len(content) - 9 - 8 * n:-9]):
        frames.append((at, size, length))
        at += size
    return frames


def _frame(content, at: int, size: int) -> bytes:
    return zstandard.ZstdDecompressor().decompress(content[at:at + size])


def parse_records(data: bytes) -> Iterator[dict]:
    """The WARC records in ``data``, one after the other."""
    at = 0
    while at < len(data):
        head_end = data.index(b"\r\n\r\n", at)
        fields = dict(line.split(": ", 1) for line in data[at:head_end].decode().split("\r\n")[1:])
        begin = head_end + 4
        end = begin + int(fields["Content-Length"])
        body = data.index(b"\r\n\r\n", begin) + 4
        payload = data[body:end]
        digest = fields["WARC-Payload-Digest"].removeprefix("sha256:")
        revisit = fields["WARC-Type"] == "revisit"
        if not revisit and hashlib.sha256(payload).hexdigest() != digest:
            raise ValueError(f"the payload of {fields['WARC-Record-ID']} doesn't match its digest")
        size = int(re.search(rb"Content-Length: (\d+)", data[begin:body])[1])
        yield {"record_id": _id(fields["WARC-Record-ID"]), "record_type": fields["WARC-Type"], "url": fields.get("WARC-Target-URI"),
               "refers_to": _id(fields["WARC-Refers-To"]) if revisit else None, "payload_bytes": size, "payload_digest": digest,
               "payload": None if revisit else payload}
        at = end + 4


def _id(uri: str) -> str:
    return unquote(uri.removeprefix("<urn:x-page:").removesuffix(">"))


def _batch(records, payload: bool) -> pa.RecordBatch:
    rows = [r if payload else r | {"payload": None} for r in records]
    types = {"payload_bytes": pa.int64(), "payload": pa.binary()}
    names = ["record_id", "record_type", "url", "refers_to", "payload_bytes", "payload_digest", "payload"]
    return pa.RecordBatch.from_pydict({n: pa.array([r[n] for r in rows], types.get(n, pa.string())) for n in names})
