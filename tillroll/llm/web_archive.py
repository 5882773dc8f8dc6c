"""Web pages as WARC records in seekable Zstandard bundles.

Records are grouped into frames that are compressed on their own, and each
bundle ends with a seek table of its frames (the public seekable format, so
other tools can read it). An index maps every record to its bundle, frame and
offset inside the frame: one record is read by decompressing one frame.

A page whose payload equals that of an earlier page is written as a revisit
record that refers to it and has no payload of its own.
"""

from __future__ import annotations

import hashlib
import struct
import uuid
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.storage import small_side, stored

_SKIPPABLE, _SEEKABLE = 0x184D2A5E, 0x8F92EAB1  # magic numbers of the seek table
_FOOTER, _FOOTER_BYTES = "<IBI", 9  # number of frames, flags, magic number
_RECORD_ID = "<urn:page:{}>"


def _record(page_id, url: str | None, digest: str, size: int, payload: bytes | None, refers_to, date: str) -> bytes:
    """A response record, or a revisit record if ``refers_to`` is given."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n".encode()
    block = http + (payload or b"") if refers_to is None else http
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": _RECORD_ID.format("" if page_id is None else page_id),
        "WARC-Date": date,
        "WARC-Target-URI": quote(url or "", safe="%/:=&?~#+!$,;'@()*[]"),
        "WARC-Payload-Digest": f"sha256:{digest}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if refers_to is not None:
        fields["WARC-Refers-To"] = _RECORD_ID.format(refers_to)
        fields["WARC-Profile"] = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
    head = "".join(f"{k}: {v}\r\n" for k, v in fields.items())
    return f"WARC/1.1\r\n{head}\r\n".encode() + block + b"\r\n\r\n"


def parse_record(data: bytes, at: int = 0) -> tuple[dict[str, str], bytes, int]:
    """The header fields, the block and the end of the record that starts at ``at``."""
    body = data.index(b"\r\n\r\n", at) + 4
    fields = dict(line.split(": ", 1) for line in data[at : body - 4].decode().split("\r\n")[1:])
    end = body + int(fields["Content-Length"])
    return fields, data[body:end], end + 4


def seek_table(file: pa.NativeFile) -> list[tuple[int, int]]:
    """(start, compressed size) of each frame of an open bundle."""
    size = file.size()
    file.seek(size - _FOOTER_BYTES)
    frames, _, magic = struct.unpack(_FOOTER, file.read())
    if magic != _SEEKABLE:
        raise ValueError("the file has no seek table")
    file.seek(size - _FOOTER_BYTES - 8 * frames)
    entries = list(struct.iter_unpack("<II", file.read(8 * frames)))
    table, start = [], 0
    for compressed, _ in entries:
        table.append((start, compressed))
        start += compressed
    return table


def read_frame(file: pa.NativeFile, start: int, size: int) -> bytes:
    """The records of one frame."""
    file.seek(start)
    return zstandard.ZstdDecompressor().decompress(file.read(size))


def write_archive(pages: DataFrame, folder: str, date: str = "1970-01-01T00:00:00Z", least_revisit: int = 100, frame_bytes: int = 1 << 20, bundle_frames: int = 512) -> DataFrame:
    """Write ``pages`` (page_id, url, html) to bundles in ``folder``; return their index.

    Of pages with equal payloads of ``least_revisit`` bytes or more, the one
    with the smallest id is stored and the others refer to it. A null html is
    an empty payload; rows without an id are always stored. ``folder`` must be
    reachable from all executors. Every attempt of a task writes files of its
    own, and the index, which is stored, names only those of finished tasks.
    """
    payload = F.coalesce(F.col("html").cast("binary"), F.lit(b""))
    sized = pages.select("page_id", "url", F.sha2(payload, 256).alias("digest"), F.octet_length(payload).cast("long").alias("size"), payload.alias("payload"))
    repeated = sized.where((F.col("size") >= least_revisit) & F.col("page_id").isNotNull()).groupBy("digest")
    repeated = stored(repeated.agg(F.min("page_id").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n"), "repeated-pages")
    refers = F.when(F.col("first") < F.col("page_id"), F.col("first"))
    records = sized.join(small_side(repeated), "digest", "left").withColumn("refers_to", refers)
    # The payload of a revisit is not even sent to the writer.
    records = records.select("page_id", "url", "digest", "size", F.when(F.col("refers_to").isNull(), F.col("payload")).alias("payload"), "refers_to")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = fs.FileSystem.from_uri(folder)
        store.create_dir(path, recursive=True)
        compressor = zstandard.ZstdCompressor(level=3, write_checksum=True)
        file, name, table, frame, index = None, "", [], bytearray(), []

        def end_frame() -> None:
            compressed = compressor.compress(bytes(frame))
            file.write(compressed)
            table.append((len(compressed), len(frame)))
            frame.clear()

        def end_bundle() -> pa.RecordBatch:
            if frame:
                end_frame()
            file.write(struct.pack("<II", _SKIPPABLE, 8 * len(table) + _FOOTER_BYTES))
            file.write(b"".join(struct.pack("<II", *entry) for entry in table) + struct.pack(_FOOTER, len(table), 0, _SEEKABLE))
            file.close()
            table.clear()
            done = pa.RecordBatch.from_pylist(index, _INDEX)
            index.clear()
            return done

        for batch in batches:
            for page_id, *rest in zip(*[column.to_pylist() for column in batch.columns]):
                if file is None:
                    name = f"{uuid.uuid4().hex}.warc.zst"
                    file = store.open_output_stream(f"{path}/{name}", compression=None)
                record = _record(page_id, *rest, date)
                index.append({"page_id": page_id, "bundle": name, "frame": len(table), "offset": len(frame), "length": len(record)})
                frame += record
                if len(frame) >= frame_bytes:
                    end_frame()
                    if len(table) >= bundle_frames:
                        yield end_bundle()
                        file = None
        if file is not None:
            yield end_bundle()

    return stored(records.mapInArrow(write, "page_id long, bundle string, frame int, offset long, length long"), "archive-index")


_INDEX = pa.schema([("page_id", pa.int64()), ("bundle", pa.string()), ("frame", pa.int32()), ("offset", pa.int64()), ("length", pa.int64())])
_PAGE = pa.schema([("page_id", pa.int64()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64())])


def read_record(folder: str, bundle: str, frame: int, offset: int, length: int) -> bytes:
    """One record, by its row in the index."""
    store, path = fs.FileSystem.from_uri(folder)
    with store.open_input_file(f"{path}/{bundle}") as file:
        return read_frame(file, *seek_table(file)[frame])[offset : offset + length]


def _page(fields: dict[str, str], block: bytes) -> dict:
    """What a record says about its page; a stored payload is measured itself."""
    head, payload = block.split(b"\r\n\r\n", 1)
    ids = [fields.get(k, "")[len("<urn:page:") : -1] for k in ("WARC-Record-ID", "WARC-Refers-To")]
    row = {"page_id": int(ids[0]) if ids[0] else None, "record_type": fields["WARC-Type"], "refers_to": int(ids[1]) if ids[1] else None}
    if fields["WARC-Type"] == "revisit":
        size = int(head.rpartition(b"Content-Length: ")[2])
        return row | {"payload_bytes": size, "payload_digest": fields["WARC-Payload-Digest"].removeprefix("sha256:")}
    return row | {"payload_bytes": len(payload), "payload_digest": hashlib.sha256(payload).hexdigest()}


def read_archive(index: DataFrame, folder: str) -> DataFrame:
    """Every record of the indexed bundles: its page, payload size and digest, type and reference."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = fs.FileSystem.from_uri(folder)
        for batch in batches:
            frames: dict[str, list[int]] = {}
            for bundle, frame in zip(*[column.to_pylist() for column in batch.columns]):
                frames.setdefault(bundle, []).append(frame)
            for bundle, numbers in frames.items():
                with store.open_input_file(f"{path}/{bundle}") as file:
                    table = seek_table(file)
                    for number in numbers:
                        data, at, rows = read_frame(file, *table[number]), 0, []
                        while at < len(data):
                            fields, block, at = parse_record(data, at)
                            rows.append(_page(fields, block))
                        yield pa.RecordBatch.from_pylist(rows, _PAGE)

    schema = "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long"
    return index.select("bundle", "frame").distinct().mapInArrow(read, schema)
