"""Write web pages to WARC archives and read the archives back.

Every record is a gzip member of its own. Records of equal payload are written
once, as a response; the others are revisits that refer to it. The reader goes
through an archive record by record, holds one record at a time, and checks the
digest of each payload.
"""

from __future__ import annotations

import base64
import hashlib
import uuid
import zlib
from collections.abc import Iterator
from dataclasses import dataclass, field
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadfacts.llm import words
from roadfacts.llm.storage import shuffle_partitions, stored

#: A new archive begins after so many compressed bytes.
ARCHIVE_BYTES = 1 << 30
READ_BYTES = 1 << 16
COMPRESSION = 4

_HTTP = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
_RECORD_ID = "<urn:page:{}>"


@dataclass
class Record:
    """One WARC record: its named fields, in lower case, and its block."""

    fields: dict[str, str] = field(default_factory=dict)
    block: bytes = b""

    @property
    def payload(self) -> bytes:
        """The block without the HTTP head of a response."""
        return self.block.partition(b"\r\n\r\n")[2] if self.fields.get("warc-type") == "response" else self.block


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload, usedforsecurity=False).digest()).decode()


def packed_record(fields: dict[str, str], block: bytes) -> bytes:
    """A record as one gzip member."""
    head = "".join(f"{k}: {v}\r\n" for k, v in (*fields.items(), ("Content-Length", len(block))))
    pack = zlib.compressobj(COMPRESSION, wbits=31)
    return pack.compress(b"WARC/1.1\r\n" + head.encode() + b"\r\n" + block + b"\r\n\r\n") + pack.flush()


def _members(stream: BinaryIO) -> Iterator[Iterator[bytes]]:
    """Per gzip member, its contents piece by piece, as the stream is read."""
    rest = stream.read(READ_BYTES)
    while rest:
        unpack = zlib.decompressobj(wbits=31)

        def pieces() -> Iterator[bytes]:
            nonlocal rest
            while not unpack.eof:
                if not rest and not (rest := stream.read(READ_BYTES)):
                    raise ValueError("the archive ends within a record")
                data = unpack.decompress(rest, READ_BYTES)
                rest = unpack.unused_data if unpack.eof else unpack.unconsumed_tail
                yield data

        yield pieces()
        rest = rest or stream.read(READ_BYTES)


def read_records(stream: BinaryIO) -> Iterator[Record]:
    """The records of an archive in order. A record that is cut off or has a wrong length raises ``ValueError``."""
    for pieces in _members(stream):
        data = bytearray()
        while (end := data.find(b"\r\n\r\n")) < 0:
            if (piece := next(pieces, None)) is None:
                raise ValueError("a record has no end of its head")
            data += piece
        version, *lines = data[:end].decode().split("\r\n")
        if not version.startswith("WARC/"):
            raise ValueError(f"not a WARC record: {version[:40]!r}")
        fields = {name.strip().lower(): value.strip() for name, _, value in (line.partition(":") for line in lines)}
        del data[: end + 4]
        for piece in pieces:
            data += piece
        length = int(fields["content-length"])
        if data[length:] != b"\r\n\r\n":
            raise ValueError(f"the length of record {fields.get('warc-record-id')} is wrong")
        yield Record(fields, bytes(data[:length]))


def write_archives(
    pages: DataFrame,
    folder: str,
    date: str,
    id_column: str = "page_id",
    url_column: str = "url",
    payload_column: str = "html",
) -> DataFrame:
    """Write a record per row below ``folder``; return the archives as ``path, records``.

    Of rows with equal payloads, that with the largest id becomes the response.
    Ids must not repeat; null payloads are empty, null addresses are left out,
    other columns are ignored. ``date`` is the time of the records, as in
    ``2024-05-01T00:00:00Z``. ``folder`` is an address that all executors can
    write to. Files of failed attempts are never listed in the result.
    """
    rows = pages.select(
        F.col(id_column).alias("id"), F.col(url_column).alias("url"), F.coalesce(payload_column, F.lit("")).alias("text")
    ).withColumn("digest", F.sha1(F.encode("text", "utf-8")))
    first = rows.groupBy("digest").agg(F.max("id").alias("response"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        store.create_dir(root, recursive=True)
        path, out, records = "", None, 0
        for batch in batches:
            for part in words.slices(batch, "text"):
                for row in part.to_pylist():
                    if out is None:
                        path = f"{uuid.uuid4().hex}.warc.gz"
                        out, records = store.open_output_stream(f"{root}/{path}", compression=None), 0
                    out.write(_page_record(row, date))
                    records += 1
                    if out.tell() >= ARCHIVE_BYTES:
                        out.close()
                        out = None
                        yield pa.record_batch([[path], [records]], names=["path", "records"])
        if out is not None:
            out.close()
            yield pa.record_batch([[path], [records]], names=["path", "records"])

    listed = rows.join(first, "digest").select("id", "url", "text", "response").mapInArrow(write, "path string, records long")
    return stored(listed, "archives").select(F.concat(F.lit(folder + "/"), "path").alias("path"), "records")


def _page_record(row: dict, date: str) -> bytes:
    payload = row["text"].encode()
    fields = {"WARC-Record-ID": _RECORD_ID.format(row["id"]), "WARC-Date": date}
    if row["url"] is not None:
        fields["WARC-Target-URI"] = quote(row["url"], safe=":/?#[]@!$&'()*+,;=%~")
    fields |= {"WARC-Payload-Digest": "sha1:" + payload_digest(payload), "WARC-Payload-Length": str(len(payload))}
    if row["id"] == row["response"]:
        kind = {"WARC-Type": "response", "Content-Type": "application/http; msgtype=response"}
        return packed_record(kind | fields, _HTTP + payload)
    profile = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
    kind = {"WARC-Type": "revisit", "WARC-Profile": profile, "WARC-Refers-To": _RECORD_ID.format(row["response"])}
    return packed_record(kind | fields, b"")


def read_archives(archives: DataFrame, with_payload: bool = True) -> DataFrame:
    """Read page archives: one row per record, with ``payload`` if asked for.

    Returns ``page_id, url, payload_bytes, payload_digest, record_type,
    refers_to``; ``archives`` has ``path``. A revisit has the length and digest
    of the payload it refers to, and a null payload. A response whose payload
    doesn't have its digest raises ``ValueError``.
    """
    schema = (
        "page_id long, url string, payload_bytes long, payload_digest string, record_type string, refers_to long"
        + ", payload string" * with_payload
    )

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch.column("path").to_pylist():
                store, name = fs.FileSystem.from_uri(path)
                with store.open_input_stream(name, compression=None) as stream:
                    yield from _batches(read_records(stream), with_payload)

    return archives.select("path").repartition(shuffle_partitions(archives.sparkSession)).mapInArrow(read, schema)


def _batches(records: Iterator[Record], with_payload: bool) -> Iterator[pa.RecordBatch]:
    names = ["page_id", "url", "payload_bytes", "payload_digest", "record_type", "refers_to"] + ["payload"] * with_payload
    kinds = [pa.int64(), pa.string(), pa.int64(), pa.string(), pa.string(), pa.int64()] + [pa.string()] * with_payload
    rows, size = [], 0
    for record in records:
        own, payload = record.fields, record.payload
        digest, response = own["warc-payload-digest"].removeprefix("sha1:"), own["warc-type"] == "response"
        if response and payload_digest(payload) != digest:
            raise ValueError(f"the payload of record {own['warc-record-id']} doesn't have its digest")
        length = len(payload) if response else int(own["warc-payload-length"])
        row = (_page(own["warc-record-id"]), own.get("warc-target-uri"), length, digest, own["warc-type"])
        row += (_page(own["warc-refers-to"]) if "warc-refers-to" in own else None,)
        rows.append(row + ((payload.decode() if response else None,) if with_payload else ()))
        size += length if with_payload else 0
        if len(rows) >= 10_000 or size >= words.SLICE_BYTES:
            yield pa.record_batch([pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)], names=names)
            rows, size = [], 0
    if rows:
        yield pa.record_batch([pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)], names=names)


def _page(record_id: str) -> int:
    return int(record_id.rpartition(":")[2].rstrip(">"))
