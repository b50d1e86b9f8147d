"""WARC archives as a Spark data source: ``spark.read.format("warc")`` and ``df.write.format("warc")``.

Reading plans partitions of whole files.  Filters on header columns are decided
from a record's headers alone; the payload of a record that they reject is
skipped, not read.  With option ``payload`` set to ``false`` no payload is read.
Reading needs ``spark.sql.python.filterPushdown.enabled`` set to ``true``.

The folder may be in any file system that pyarrow opens (local or mounted paths,
HDFS, S3, GCS); on a cluster it must be one that all executors share.
"""

from __future__ import annotations

import io
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from urllib.parse import quote

from pyarrow import fs
from pyspark.sql.datasource import (
    DataSource, DataSourceReader, DataSourceWriter, EqualTo, In, InputPartition, IsNotNull, WriterCommitMessage,
)

SCHEMA = (
    "record_id string, record_type string, target_uri string, refers_to string, "
    "payload_digest string, payload_length bigint, payload binary"
)
COLUMNS = [column.split()[0] for column in SCHEMA.split(", ")]
HEADERS = {
    "record_id": "WARC-Record-ID", "record_type": "WARC-Type", "target_uri": "WARC-Target-URI",
    "refers_to": "WARC-Refers-To", "payload_digest": "WARC-Payload-Digest",
}
PARTITION_BYTES = 64 << 20


def _header_value(text: str) -> str:
    """Text that fits on one header line; what doesn't is percent-encoded."""
    return "".join(c if c.isprintable() and c != " " else quote(c) for c in text)


def record_bytes(record: dict) -> bytes:
    """One WARC record with an HTTP response.

    A revisit has the response's headers alone: they and the digest describe the
    payload of the record that it refers to.  Null columns have no header.
    """
    payload = b"" if record["record_type"] == "revisit" else bytes(record["payload"] or b"")
    http = (
        "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
        f"Content-Length: {record['payload_length'] or 0}\r\n\r\n"
    ).encode()
    lines = ["WARC/1.1", "WARC-Date: 1970-01-01T00:00:00Z", "Content-Type: application/http; msgtype=response"]
    lines += [f"{name}: {_header_value(record[column])}" for column, name in HEADERS.items() if record[column] is not None]
    if record["record_type"] == "revisit":
        lines.append("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")
    lines.append(f"Content-Length: {len(http) + len(payload)}")
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + http + payload + b"\r\n\r\n"


def _headers(file) -> tuple[str, dict[str, str], int]:
    """The first line, the other header lines by lower-case name, and the bytes they took."""
    first, found, size = None, {}, 0
    while line := file.readline():
        size += len(line)
        text = line.decode("utf-8", "replace").strip()
        if not text:
            break
        if first is None:
            first = text
        else:
            name, _, value = text.partition(":")
            found[name.strip().lower()] = value.strip()
    return first or "", found, size


def read_records(file, wanted, with_payload: bool) -> Iterator[tuple]:
    """The records of an open archive for which ``wanted`` holds, given their header columns."""
    while True:
        first, headers, size = _headers(file)
        if not first:
            if not size:
                return
            continue
        if not first.startswith("WARC/"):
            raise ValueError(f"not a WARC record: {first[:80]!r}")
        length = int(headers["content-length"])
        row = {column: headers.get(name.lower()) for column, name in HEADERS.items()}
        if not wanted(row):
            file.seek(length + 4, 1)
            continue
        payload, payload_length = None, length
        if headers.get("content-type", "").startswith("application/http"):
            _, http, size = _headers(file)
            length -= size
            payload_length = int(http.get("content-length", length))
        if with_payload and row["record_type"] != "revisit":
            payload = file.read(length)
        else:
            file.seek(length, 1)
        file.seek(4, 1)
        yield (*row.values(), payload_length, payload)


@dataclass
class Files(InputPartition):
    paths: list[str]


class WarcReader(DataSourceReader):
    def __init__(self, options: dict):
        self.path = options["path"]
        self.with_payload = str(options.get("payload", "true")).lower() != "false"
        self.allowed: list[tuple[str, tuple]] = []

    def pushFilters(self, filters):
        for f in filters:
            column = f.attribute[0] if isinstance(f, (EqualTo, In, IsNotNull)) and len(f.attribute) == 1 else None
            if column not in HEADERS:
                yield f
            elif not isinstance(f, IsNotNull):
                self.allowed.append((column, tuple(f.value) if isinstance(f, In) else (f.value,)))
            else:
                yield f

    def partitions(self) -> list[Files]:
        store, folder = fs.FileSystem.from_uri(self.path)
        found = store.get_file_info(fs.FileSelector(folder, recursive=True))
        groups, size = [[]], 0
        for file in sorted((f for f in found if f.path.endswith(".warc")), key=lambda f: f.path):
            if groups[-1] and size + file.size > PARTITION_BYTES:
                groups.append([])
                size = 0
            groups[-1].append(file.path)
            size += file.size
        return [Files(g) for g in groups]

    def read(self, partition: Files) -> Iterator[tuple]:
        store, _ = fs.FileSystem.from_uri(self.path)

        def wanted(row: dict) -> bool:
            return all(row[column] in values for column, values in self.allowed)

        for path in partition.paths:
            with store.open_input_file(path) as raw:
                yield from read_records(io.BufferedReader(raw, 1 << 20), wanted, self.with_payload)


@dataclass
class Written(WriterCommitMessage):
    temporary: str


class WarcWriter(DataSourceWriter):
    """Each task writes one file, which gets its final name when the whole write succeeds."""

    def __init__(self, options: dict):
        self.path = options["path"]

    def write(self, rows) -> Written:
        store, folder = fs.FileSystem.from_uri(self.path)
        store.create_dir(folder)
        path = f"{folder}/{uuid.uuid4().hex}.warc.part"
        with store.open_output_stream(path, buffer_size=1 << 20) as out:
            for row in rows:
                out.write(record_bytes(row.asDict()))
        return Written(path)

    def commit(self, messages: list[Written | None]) -> None:
        store, _ = fs.FileSystem.from_uri(self.path)
        for message in filter(None, messages):
            store.move(message.temporary, message.temporary.removesuffix(".part"))

    def abort(self, messages: list[Written | None]) -> None:
        store, _ = fs.FileSystem.from_uri(self.path)
        for message in filter(None, messages):
            store.delete_file(message.temporary)


class WarcDataSource(DataSource):
    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema) -> WarcReader:
        return WarcReader(self.options)

    def writer(self, schema, overwrite: bool) -> WarcWriter:
        return WarcWriter(self.options)
