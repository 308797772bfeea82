"""History archives: ZIP files whose sheet member is Latin-1, tab-separated text.

Unzipping needs Python, so it runs in ``mapInPandas`` on the executors, one archive at a time;
everything after the lines are emitted is built-in Spark.
"""

from __future__ import annotations

import io
import zipfile
import zlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kilowatch.session import ship_by_value

SHEET_SUFFIXES = (".xls", ".xlsx")

UNPACKED = "archive_id long, file_name string, member string, reason string, line_no int, line string"
MEMBERS = "archive_id long, file_name string, member string, reason string"

# Lines are handed back to Spark in chunks of this many rows.
_CHUNK = 20_000


def _sheet_member(archive: zipfile.ZipFile) -> str | None:
    for info in archive.infolist():
        if info.filename.lower().endswith(SHEET_SUFFIXES):
            return info.filename
    return None


def _open(content: bytes) -> zipfile.ZipFile | None:
    try:
        return zipfile.ZipFile(io.BytesIO(content))
    except (zipfile.BadZipFile, ValueError, TypeError):
        return None


def _read_member(archive: zipfile.ZipFile, member: str) -> bytes | None:
    """The member's bytes; None if they are damaged, encrypted or packed in an unknown way."""
    try:
        return archive.read(member)
    except (zipfile.BadZipFile, zlib.error, EOFError, RuntimeError, NotImplementedError):
        return None


def split_lines(text: str) -> list[str]:
    """Split at line feeds, dropping one carriage return before each; text after the final
    line feed does not form a line."""
    pieces = text.split("\n")
    pieces.pop()
    return [p[:-1] if p.endswith("\r") else p for p in pieces]


def _members(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pdf in batches:
        rows = []
        for archive_id, file_name, content in zip(pdf["archive_id"], pdf["file_name"], pdf["content"]):
            zf = _open(content)
            if zf is None:
                rows.append((archive_id, file_name, None, "not a ZIP archive"))
                continue
            member = _sheet_member(zf)
            rows.append((archive_id, file_name, member, None if member else "no sheet member"))
        yield pd.DataFrame(rows, columns=["archive_id", "file_name", "member", "reason"])


def _unpacked(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    cols = ["archive_id", "file_name", "member", "reason", "line_no", "line"]
    for pdf in batches:
        rejects = []
        for archive_id, file_name, content in zip(pdf["archive_id"], pdf["file_name"], pdf["content"]):
            zf = _open(content)
            member = _sheet_member(zf) if zf is not None else None
            sheet = _read_member(zf, member) if member is not None else None
            if sheet is None:
                reason = "not a ZIP archive" if zf is None else "no sheet member" if member is None else "damaged sheet member"
                rejects.append((archive_id, file_name, member, reason, None, None))
                continue
            lines = split_lines(sheet.decode("latin-1"))
            for start in range(0, len(lines), _CHUNK):
                chunk = lines[start : start + _CHUNK]
                yield pd.DataFrame(
                    {
                        "archive_id": archive_id,
                        "file_name": file_name,
                        "member": member,
                        "reason": None,
                        "line_no": range(start + 1, start + 1 + len(chunk)),
                        "line": chunk,
                    },
                    columns=cols,
                )
        if rejects:
            yield pd.DataFrame(rejects, columns=cols)


def sheet_members(archives: DataFrame) -> DataFrame:
    """The sheet member chosen in each archive, or the reason there is none."""
    return archives.select("archive_id", "file_name", "content").mapInPandas(_members, MEMBERS)


def rejected_archives(archives: DataFrame) -> DataFrame:
    """Archives without a sheet member, named."""
    return sheet_members(archives).filter(F.col("member").isNull()).select("archive_id", "file_name", "reason")


def unpack_archives(archives: DataFrame) -> DataFrame:
    """One pass over the archives: a row per sheet line (``reason`` NULL) and a row per archive
    without a sheet member (its ``reason``, no line). Split it with :func:`lines_of` and
    :func:`rejects_of`."""
    return archives.select("archive_id", "file_name", "content").mapInPandas(_unpacked, UNPACKED)


def lines_of(unpacked: DataFrame) -> DataFrame:
    return unpacked.filter(F.col("reason").isNull()).select("archive_id", "member", "line_no", "line")


def rejects_of(unpacked: DataFrame) -> DataFrame:
    return unpacked.filter(F.col("reason").isNotNull()).select("archive_id", "file_name", "reason")


def read_history_archives(archives: DataFrame) -> DataFrame:
    """One row per line of each archive's sheet: archive_id, member, line_no (1 = header), line."""
    return lines_of(unpack_archives(archives))


def sheet_headers(lines: DataFrame) -> DataFrame:
    """Per archive, the header fields (raw, untrimmed); an empty last field is not a column."""
    fields = F.split(F.col("line"), "\t", -1)
    return lines.filter(F.col("line_no") == 1).select(
        "archive_id",
        F.when(F.element_at(fields, -1) == "", F.slice(fields, 1, F.size(fields) - 1))
        .otherwise(fields)
        .alias("headers"),
    )


def data_lines(lines: DataFrame) -> DataFrame:
    """Data lines (line_no >= 2) with their tab-separated fields and their sheet's headers."""
    body = lines.filter(F.col("line_no") >= 2).select(
        "archive_id", "line_no", F.split(F.col("line"), "\t", -1).alias("fields")
    )
    return body.join(sheet_headers(lines), "archive_id")


def read_history_tsv(lines: DataFrame) -> DataFrame:
    """One row per data line and header column: archive_id, line_no, col_no, header, cell.

    ``cell`` is NULL for an empty field or a field the line does not have; fields past the
    last header column are ignored; nothing is trimmed or converted.
    """
    exploded = data_lines(lines).select(
        "archive_id", "line_no", "fields", F.posexplode("headers").alias("i", "header")
    )
    return exploded.select(
        "archive_id",
        "line_no",
        (F.col("i") + 1).cast("int").alias("col_no"),
        "header",
        F.nullif(F.try_element_at("fields", (F.col("i") + 1).cast("int")), F.lit("")).alias("cell"),
    )


ship_by_value(__name__)
