"""WARC archives compressed with Zstandard: one frame per record, one shared dictionary.

An archive starts with a skippable frame that holds the dictionary; every record is a
frame of its own, so archives can be read record by record. Pages with equal payloads are
stored once: the others are ``revisit`` records that name the stored one. Spark's own
writer commits the files, so any file system that Spark knows will do and a lost task
leaves nothing behind; the empty skippable frame that it puts after each record is valid
Zstandard, which readers pass over.
"""

from __future__ import annotations

import hashlib
import re
import struct
from base64 import b32encode
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import scratch_path, stage

DICTIONARY_MAGIC = 0x184D2A5D
SKIPPABLE = range(0x184D2A50, 0x184D2A60)
EMPTY_FRAME = struct.pack("<II", SKIPPABLE[0], 0).decode("ascii")

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

#: Pages that the dictionary is trained on, and how many characters of each.
SAMPLE_PAGES, SAMPLE_CHARS = 500, 20_000

RECORD = "record_id string, record_type string, target_uri string, refers_to string, payload_digest string, payload_bytes long, payload binary"


def digest(payload: bytes) -> str:
    return b32encode(hashlib.sha1(payload).digest()).decode()


def record(page: str, url: str | None, payload: bytes, original: str | None, date: str) -> bytes:
    """A response record, or a revisit of the page ``original`` if there is one."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if original is not None else http + payload
    fields = {
        "WARC-Type": "response" if original is None else "revisit",
        "WARC-Record-ID": f"<urn:page:{page}>",
        "WARC-Date": date,
        "WARC-Target-URI": None if url is None else re.sub(r"[\x00-\x20\x7f]", lambda c: f"%{ord(c[0]):02X}", url),
        "WARC-Payload-Digest": f"sha1:{digest(payload)}",
        "WARC-Refers-To": None if original is None else f"<urn:page:{original}>",
        "WARC-Profile": None if original is None else REVISIT_PROFILE,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(block)),
    }
    lines = "".join(f"{name}: {value}\r\n" for name, value in fields.items() if value is not None)
    return b"WARC/1.1\r\n" + lines.encode() + b"\r\n" + block + b"\r\n\r\n"


def _fields(head: bytes) -> dict[str, str]:
    pairs = (line.partition(": ") for line in head.decode("utf-8", "replace").split("\r\n")[1:])
    return {name.lower(): value for name, _, value in pairs}


def parse(data: bytes) -> dict[str, object]:
    """One record, checked: its version, lengths, end, and for a response its digest."""
    head, found, rest = data.partition(b"\r\n\r\n")
    if not found or not head.startswith(b"WARC/1.1\r\n"):
        raise ValueError("a frame does not start with a WARC 1.1 header")
    fields = _fields(head)
    name = fields.get("warc-record-id", "")
    size = int(fields.get("content-length", "-1"))
    if len(rest) != size + 4 or not rest.endswith(b"\r\n\r\n"):
        raise ValueError(f"record {name}: its block has {len(rest) - 4} bytes, its header says {size}")
    http, _, payload = rest[:size].partition(b"\r\n\r\n")
    stored = int(_fields(http).get("content-length", "-1"))
    checksum = fields.get("warc-payload-digest", "").removeprefix("sha1:")
    kind = fields.get("warc-type")
    if kind == "response" and (len(payload) != stored or digest(payload) != checksum):
        raise ValueError(f"record {name}: its payload doesn't have the length and digest of its header")
    page = lambda uri: None if uri is None else uri.removeprefix("<urn:page:").removesuffix(">")
    return {
        "record_id": page(name),
        "record_type": kind,
        "target_uri": fields.get("warc-target-uri"),
        "refers_to": page(fields.get("warc-refers-to")),
        "payload_digest": checksum,
        "payload_bytes": stored,
        "payload": payload if kind == "response" else None,
    }


def read_frames(data: bytes, step: int = 65_536) -> Iterator[bytes]:
    """The content of each Zstandard frame of an archive, under its own dictionary."""
    view, at = memoryview(data), 0
    reader = zstandard.ZstdDecompressor()
    while at < len(view):
        if len(view) - at < 8:
            raise ValueError(f"the archive ends within a frame, at byte {at}")
        magic, size = struct.unpack_from("<II", view, at)
        if magic in SKIPPABLE:
            if at == 0 and magic == DICTIONARY_MAGIC:
                reader = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(data[8 : 8 + size]))
            at += 8 + size
            continue
        frame, parts = reader.decompressobj(), []
        while not frame.eof:
            if at >= len(view):
                raise ValueError("the archive ends within a record")
            fed = view[at : at + step]
            parts.append(frame.decompress(fed))
            at += len(fed) - len(frame.unused_data)
        yield b"".join(parts)


def _dictionary(pages: DataFrame) -> bytes:
    """A dictionary trained on a bounded sample of payloads; empty if they are too few."""
    full = pages.where("html <> ''")
    chosen = full.select("page_id").orderBy(F.xxhash64("page_id")).limit(SAMPLE_PAGES).distinct()
    sample = full.join(F.broadcast(chosen), "page_id").select(F.left("html", F.lit(SAMPLE_CHARS)).alias("html"))
    texts = [r["html"].encode() for r in sample.limit(SAMPLE_PAGES).collect()]
    try:
        return zstandard.train_dictionary(32_768, texts).as_bytes() if len(texts) >= 16 else b""
    except zstandard.ZstdError:  # texts too short or too alike to train on
        return b""


def write_archives(pages: DataFrame, path: str, min_bytes: int = 0, date: str = "1970-01-01T00:00:00Z") -> None:
    """Write each row of ``pages`` (``page_id``, ``url``, ``html``) as a record under ``path``.

    The payload is the HTML in UTF-8, empty for null. Of the rows with one payload of at
    least ``min_bytes`` bytes, that with the largest id is stored; the others revisit it.
    Rows that repeat the stored id are stored again, and rows without an id are stored if
    no row of their payload has one. Other columns are not archived."""
    source = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html"))
    keyed = source.withColumn("sha", F.sha1("html"))
    alike = keyed.where(F.octet_length("html") >= min_bytes).groupBy("sha").agg(F.max("page_id").alias("stored"), F.count("*").alias("n"))
    stored = stage(alike.where("n > 1").select("sha", "stored"), "warc-payloads")
    rows = keyed.join(stored, "sha", "left").select(
        F.coalesce(F.col("page_id").cast("string"), F.lit("none")).alias("page"),
        "url",
        F.encode("html", "UTF-8").alias("payload"),
        F.when(~F.col("page_id").eqNullSafe(F.col("stored")), F.col("stored")).cast("string").alias("original"),
    )
    dictionary = _dictionary(source)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        writer = zstandard.ZstdCompressor(level=6, dict_data=zstandard.ZstdCompressionDict(dictionary) if dictionary else None)
        frames = [struct.pack("<II", DICTIONARY_MAGIC, len(dictionary)) + dictionary] if dictionary else []
        for batch in batches:
            for k in range(0, len(batch), 500):
                columns = (c.to_pylist() for c in batch.slice(k, 500).columns)
                frames += [writer.compress(record(*row, date)) for row in zip(*columns, strict=True)]
                yield pa.RecordBatch.from_arrays([pa.array(frames, pa.binary())], names=["value"])
                frames = []

    rows.mapInArrow(run, "value binary").select(F.col("value").cast("string")).write.text(path, lineSep=EMPTY_FRAME)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """The records of all archives under ``path``; the payload of a revisit is null.

    Fails on an archive whose frames, headers, lengths or digests don't agree."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").option("pathGlobFilter", "part-*").load(path)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([(f.split()[0], {"long": pa.int64(), "binary": pa.binary()}.get(f.split()[1], pa.string())) for f in RECORD.split(", ")])
        for batch in batches:
            for content in batch.column(0):
                found = []
                for data in read_frames(content.as_py()):
                    found.append(parse(data))
                    if len(found) == 500:
                        yield pa.RecordBatch.from_pylist(found, schema)
                        found = []
                yield pa.RecordBatch.from_pylist(found, schema)

    return files.select("content").mapInArrow(run, RECORD)


def archived_pages(pages: DataFrame) -> DataFrame:
    """Archive the pages under the shared folder, read the archives back, and list what
    they hold of each page."""
    path = scratch_path(pages.sparkSession, "warc")
    write_archives(pages, path)
    return read_archives(pages.sparkSession, path).select(
        F.expr("try_cast(record_id AS bigint)").alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        F.expr("try_cast(refers_to AS bigint)").alias("refers_to"),
    )
