"""Spark data source `warc`: reads and writes folders of WARC 1.1 archives.

Every record is a gzip member of its own.  A member's extra field gives its
length, so a reader that does not want a record inflates only its headers and
skips the payload; archives from elsewhere, without that field, are read
through.  Each task writes one archive, and a list of the finished archives is
written last, so what a lost task leaves behind is never read."""

from __future__ import annotations

import hashlib
import json
import posixpath
import struct
import uuid
import zlib
from base64 import b32encode
from dataclasses import dataclass

import pyarrow as pa
from pyarrow import fs
from pyspark.sql.datasource import (DataSource, DataSourceArrowWriter, DataSourceReader, EqualTo, In, InputPartition,
                                    WriterCommitMessage)

SCHEMA = ("record_id string, record_type string, target_uri string, refers_to string, payload_digest string, "
          "payload_length long, payload binary")
#: Columns that can be tested on the headers alone, and their header lines.
HEADERS = {"record_id": "WARC-Record-ID", "record_type": "WARC-Type", "target_uri": "WARC-Target-URI",
           "refers_to": "WARC-Refers-To", "payload_digest": "WARC-Payload-Digest"}
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
DATE = "1970-01-01T00:00:00Z"
LIST = "_archives.json"
_READ = 1 << 16
_BATCH_BYTES = 8 << 20


def payload_digest(payload: bytes) -> str:
    return b32encode(hashlib.sha1(payload).digest()).decode()


def _member(record: bytes) -> bytes:
    """A gzip member whose extra field `sl` holds its length and that of the
    record."""
    deflate = zlib.compressobj(4, zlib.DEFLATED, -15)
    body = deflate.compress(record) + deflate.flush()
    extra = b"sl" + struct.pack("<HII", 8, 12 + 12 + len(body) + 8, len(record) & 0xFFFFFFFF)
    return (b"\x1f\x8b\x08\x04\0\0\0\0\0\xff" + struct.pack("<H", len(extra)) + extra + body
            + struct.pack("<II", zlib.crc32(record), len(record) & 0xFFFFFFFF))


def _record(headers: dict[str, str | None], block: bytes) -> bytes:
    lines = [f"{k}: {v}" for k, v in headers.items() if v is not None]
    return "\r\n".join(["WARC/1.1", *lines, f"Content-Length: {len(block)}", "", ""]).encode() + block + b"\r\n\r\n"


def _one_line(value: str | None) -> str | None:
    return None if value is None else " ".join(value.split())


def _page_record(row: dict) -> bytes:
    payload = row["payload"] or b""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    revisit = row["record_type"] == "revisit"
    return _record({"WARC-Type": row["record_type"], "WARC-Record-ID": f"<{row['record_id']}>", "WARC-Date": DATE,
                    "WARC-Target-URI": _one_line(row["target_uri"]), "WARC-Payload-Digest": f"sha1:{payload_digest(payload)}",
                    "WARC-Refers-To": f"<{row['refers_to']}>" if revisit else None,
                    "WARC-Profile": REVISIT_PROFILE if revisit else None,
                    "Content-Type": "application/http; msgtype=response"}, http if revisit else http + payload)


@dataclass
class _Written(WriterCommitMessage):
    archive: str
    records: int


class WarcWriter(DataSourceArrowWriter):
    def __init__(self, path: str):
        self.path = path

    def write(self, batches) -> _Written:
        store, folder = fs.FileSystem.from_uri(self.path)
        name, records = f"{uuid.uuid4().hex}.warc.gz", 0
        store.create_dir(folder)
        with store.open_output_stream(posixpath.join(folder, name), compression=None) as out:
            out.write(_member(_record({"WARC-Type": "warcinfo", "WARC-Record-ID": f"<urn:uuid:{uuid.uuid4()}>",
                                       "WARC-Date": DATE, "WARC-Filename": name,
                                       "Content-Type": "application/warc-fields"}, b"format: WARC File Format 1.1\r\n")))
            for batch in batches:
                for i in range(batch.num_rows):
                    out.write(_member(_page_record(batch.slice(i, 1).to_pylist()[0])))
                records += batch.num_rows
        return _Written(name, records)

    def commit(self, messages) -> None:
        store, folder = fs.FileSystem.from_uri(self.path)
        with store.open_output_stream(posixpath.join(folder, LIST)) as out:
            out.write(json.dumps(sorted(m.archive for m in messages if m)).encode())


@dataclass
class _Archive(InputPartition):
    name: str


def read_records(source, size: int, wanted):
    """Headers and block of every record whose headers `wanted` accepts."""
    at = 0
    while at < size:
        source.seek(at)
        data = source.read(_READ)
        length = struct.unpack("<I", data[16:20])[0] if data[3] & 4 and data[12:14] == b"sl" else None
        inflate = zlib.decompressobj(31)
        text = inflate.decompress(data, 1024)
        while b"\r\n\r\n" not in text and not inflate.eof:
            text += inflate.decompress(inflate.unconsumed_tail or source.read(_READ), 1024)
        head, _, rest = text.partition(b"\r\n\r\n")
        headers = dict(line.split(": ", 1) for line in head.decode("utf-8", "replace").split("\r\n")[1:] if ": " in line)
        keep = wanted(headers)
        if not keep and length:
            at += length
            continue
        parts = [rest]
        while not inflate.eof:
            more = inflate.unconsumed_tail or source.read(_READ)
            if not more:
                raise EOFError("the archive ends within a record")
            parts.append(inflate.decompress(more) if keep else inflate.decompress(more)[:0])
        at = source.tell() - len(inflate.unused_data)
        if keep:
            yield headers, b"".join(parts)[:int(headers["Content-Length"])]


def _value(headers: dict[str, str], column: str) -> str | None:
    value = headers.get(HEADERS[column])
    return value and value.strip("<>").removeprefix("sha1:")


class WarcReader(DataSourceReader):
    def __init__(self, path: str, columns: list[str]):
        self.path, self.columns, self.tests = path, columns, []

    def pushFilters(self, filters):
        """Takes equality and membership tests on header columns; returns the rest."""
        for f in filters:
            if isinstance(f, (EqualTo, In)) and len(f.attribute) == 1 and f.attribute[0] in HEADERS:
                self.tests.append((f.attribute[0], {f.value} if isinstance(f, EqualTo) else set(f.value)))
            else:
                yield f

    def partitions(self):
        store, folder = fs.FileSystem.from_uri(self.path)
        with store.open_input_stream(posixpath.join(folder, LIST)) as names:
            return [_Archive(name) for name in json.loads(names.read())]

    def read(self, partition):
        if partition is None:
            return
        store, folder = fs.FileSystem.from_uri(self.path)
        types = {"payload_length": pa.int64(), "payload": pa.binary()}
        schema = pa.schema([(c, types.get(c, pa.string())) for c in self.columns])
        rows, size = [], 0
        with store.open_input_file(posixpath.join(folder, partition.name)) as source:
            for headers, block in read_records(source, source.size(), self._wanted):
                row = {c: _value(headers, c) for c in HEADERS}
                if headers.get("Content-Type", "").startswith("application/http"):
                    http, _, payload = block.partition(b"\r\n\r\n")
                    declared = dict(x.split(b": ", 1) for x in http.split(b"\r\n")[1:] if b": " in x)
                else:
                    payload, declared = block, {}
                full = row["record_type"] != "revisit"
                row["payload"] = payload if full else None
                row["payload_length"] = len(payload) if full else int(declared.get(b"Content-Length", 0))
                rows.append(row)
                size += len(payload)
                if size > _BATCH_BYTES or len(rows) == 10_000:
                    yield pa.RecordBatch.from_pylist(rows, schema)
                    rows, size = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, schema)

    def _wanted(self, headers: dict[str, str]) -> bool:
        return all(_value(headers, column) in values for column, values in self.tests)


class WarcSource(DataSource):
    """`spark.read.format("warc").load(folder)`, and writing likewise.  Folders
    are local paths or addresses of any store that pyarrow opens."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema) -> WarcReader:
        return WarcReader(self.options["path"], schema.names)

    def writer(self, schema, overwrite: bool) -> WarcWriter:
        return WarcWriter(self.options["path"])
