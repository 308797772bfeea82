"""Web archives in ZIP packages: records are written, found by directory and index, and range-read."""

from __future__ import annotations

import base64
import gzip
import hashlib
import json
import struct
import uuid
import zipfile
from collections.abc import Iterator
from typing import BinaryIO

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kilowatch.session import materialize, run_dir, ship_by_value

ship_by_value(__name__)

ARCHIVE, INDEX = "archive/data.warc.gz", "indexes/index.cdxj"
#: A package is closed when its archive reaches this size.
PACKAGE_BYTES = 256 << 20
WRITTEN_AT = "2024-01-01T00:00:00Z"
RECORD_ID = "<urn:page:{}>"


def _record(page_id: int, url: str | None, payload: bytes, refers_to: int | None) -> tuple[bytes, str]:
    """One WARC record and its payload digest; a revisit keeps the HTTP headers, not the payload."""
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    fields = {"WARC-Type": "response" if refers_to is None else "revisit", "WARC-Record-ID": RECORD_ID.format(page_id) if page_id is not None else uuid.uuid4().urn.join("<>"), "WARC-Date": WRITTEN_AT}
    if url:
        fields["WARC-Target-URI"] = "".join(url.split())
    if refers_to is not None:
        fields |= {"WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest", "WARC-Refers-To": RECORD_ID.format(refers_to)}
    fields |= {"WARC-Payload-Digest": f"sha1:{digest}", "Content-Type": "application/http; msgtype=response", "Content-Length": str(len(block))}
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items()) + "\r\n"
    return head.encode() + block + b"\r\n\r\n", digest


def _write_packages(folder: str):
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = fs.FileSystem.from_uri(folder)
        store.create_dir(path, recursive=True)
        rows = (row for batch in batches for row in batch.to_pylist())
        row = next(rows, None)
        while row is not None:
            # A name of its own per attempt: what a lost task leaves behind is never listed.
            name = f"{uuid.uuid4().hex}.wacz"
            index, at = [], 0
            with store.open_output_stream(f"{path}/{name}") as out, zipfile.ZipFile(out, "w", zipfile.ZIP_STORED) as package:
                with package.open(ARCHIVE, "w", force_zip64=True) as archive:
                    while row is not None and at < PACKAGE_BYTES:
                        record, digest = _record(row["id"], row["url"], row["payload"], row["refers_to"])
                        packed = gzip.compress(record, 1, mtime=0)
                        archive.write(packed)
                        index.append(json.dumps({"id": row["id"], "offset": at, "length": len(packed), "digest": digest}))
                        at += len(packed)
                        row = next(rows, None)
                package.writestr(INDEX, "\n".join(index))
            yield pa.RecordBatch.from_pydict({"package": [name], "records": [len(index)]})

    return write


def write_archives(pages: DataFrame, folder: str, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """Write one record per page into packages under ``folder``; returns their names and records.

    The payload is the html in UTF-8 (NULL: empty). Of pages with equal payloads the one with the
    largest id becomes a response and the others revisits of it. Rows without an id are responses
    with a record id of their own, and read back without one; rows that repeat the largest id are
    responses each. An empty table writes no package."""
    payload = F.coalesce(F.col(html_col), F.lit("")).cast("binary")
    pages = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"), payload.alias("payload"), F.sha1(payload).alias("digest"))
    shared = materialize(pages.groupBy("digest").agg(F.max("id").alias("last"), F.min("id").alias("least")).where("last > least").drop("least"))
    refers_to = F.when(F.col("last") != F.col("id"), F.col("last"))  # NULL without an id
    rows = pages.join(shared, "digest", "left").select("id", "url", "payload", refers_to.alias("refers_to"))
    return materialize(rows.mapInArrow(_write_packages(folder), "package string, records long"))


def members(file: BinaryIO, size: int) -> dict[str, tuple[int, int]]:
    """Where each stored member's bytes start in a ZIP file, and how many there are.

    Reads the end of the file, the central directory and the members' local headers, with their
    ZIP64 forms. Compressed members are left out, since they cannot be range-read."""
    tail_at = max(size - 65_557, 0)
    file.seek(tail_at)
    tail = file.read(size - tail_at)
    end = tail.rfind(b"PK\x05\x06")
    if end < 0:
        raise ValueError("not a ZIP file: no end of central directory")
    length, start = struct.unpack_from("<II", tail, end + 12)
    if end >= 20 and tail[end - 20 : end - 16] == b"PK\x06\x07":
        file.seek(struct.unpack_from("<Q", tail, end - 12)[0])
        length, start = struct.unpack_from("<QQ", file.read(56), 40)
    file.seek(start)
    directory, found, at = file.read(length), {}, 0
    while at < length:
        method, = struct.unpack_from("<H", directory, at + 10)
        packed, full, n_name, n_extra, n_comment = struct.unpack_from("<IIHHH", directory, at + 20)
        header, = struct.unpack_from("<I", directory, at + 42)
        name = directory[at + 46 : at + 46 + n_name].decode()
        extra, k = directory[at + 46 + n_name : at + 46 + n_name + n_extra], 0
        while k + 4 <= len(extra):
            kind, n = struct.unpack_from("<HH", extra, k)
            if kind == 1:  # ZIP64: only the fields that overflowed, in this order
                wide = iter(struct.unpack_from(f"<{n // 8}Q", extra, k + 4))
                full, packed, header = (next(wide) if x == 0xFFFFFFFF else x for x in (full, packed, header))
            k += 4 + n
        at += 46 + n_name + n_extra + n_comment
        if method == 0:
            file.seek(header)
            n_name, n_extra = struct.unpack_from("<HH", file.read(30), 26)
            found[name] = header + 30 + n_name + n_extra, packed
    return found


def parse_record(record: bytes) -> dict:
    """The fields of one WARC record; a response's digest is taken anew from its payload."""
    head, block = record.split(b"\r\n\r\n", 1)
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, payload = block[: int(fields["Content-Length"])].split(b"\r\n\r\n", 1)
    page = lambda name: int(fields[name].rpartition(":")[2][:-1]) if fields.get(name, "").startswith(RECORD_ID[:10]) else None
    digest, size = fields["WARC-Payload-Digest"].removeprefix("sha1:"), int(http.rpartition(b"Content-Length: ")[2])
    if fields["WARC-Type"] == "response" and (size != len(payload) or base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest):
        raise ValueError(f"damaged record {fields['WARC-Record-ID']}")
    return {
        "page_id": page("WARC-Record-ID"), "url": fields.get("WARC-Target-URI"), "payload_bytes": size, "payload_digest": digest,
        "record_type": fields["WARC-Type"], "refers_to": page("WARC-Refers-To"), "payload": payload if fields["WARC-Type"] == "response" else None,
    }


RECORD = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()), ("payload", pa.binary())])


def _read_packages(folder: str, columns: list[str]):
    schema = pa.schema([RECORD.field(c) for c in columns])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = fs.FileSystem.from_uri(folder)
        for name in (name for batch in batches for name in batch.column("package").to_pylist()):
            with store.open_input_file(f"{path}/{name}") as file:
                found = members(file, file.size())
                archive, (index_at, index_bytes) = found[ARCHIVE][0], found[INDEX]
                file.seek(index_at)
                rows, held = [], 0
                for line in file.read(index_bytes).splitlines():
                    entry = json.loads(line)
                    file.seek(archive + entry["offset"])
                    row = parse_record(gzip.decompress(file.read(entry["length"])))
                    rows.append({c: row[c] for c in columns})
                    held += len(row["payload"] or b"") if "payload" in columns else 0
                    if len(rows) == 4096 or held > 8 << 20:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, held = [], 0
                yield pa.RecordBatch.from_pylist(rows, schema)

    return read


def read_archives(packages: DataFrame, folder: str, columns: list[str] | None = None) -> DataFrame:
    """The records of the packages that ``write_archives`` listed, a package per task.

    ``columns`` picks from ``page_id, url, payload_bytes, payload_digest, record_type, refers_to,
    payload``; a revisit's ``payload`` is NULL, its size and digest are those of the full payload."""
    columns = columns or RECORD.names
    kinds = {"page_id": "long", "url": "string", "payload_bytes": "long", "payload_digest": "string", "record_type": "string", "refers_to": "long", "payload": "binary"}
    names = packages.select("package").repartition(max(packages.count(), 1))
    return names.mapInArrow(_read_packages(folder, columns), ", ".join(f"{c} {kinds[c]}" for c in columns))


def archive_folder(spark: SparkSession) -> str:
    """A new folder for packages under the session's shared work folder."""
    return run_dir(spark, "archives")
