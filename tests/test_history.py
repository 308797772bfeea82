"""History archives: unzipping sheets, cells, canonical headers and the bootstrap readings."""

import datetime as dt
import io
import zipfile

import pyarrow.parquet as pq

from pyspark.sql import functions as F
from kilowatch.operators.normalize import history_readings
from kilowatch.operators.versioning import version_readings
from kilowatch.schemas import HISTORY_ARCHIVES
from kilowatch.sources import history
from tests.helpers import t

SHEET = (
    "Périmètre\tNature\tDate\tHeures\tConsommation\tPrévision J-1\tEch. physiques\n"
    "France\tarchive\t2024-01-01\t00:00\t55000\t54000\t-1200\n"
    "France\tarchive\t2024-01-01\t00:15\t\t53900\tND\n"
    "France\tarchive\t2024-01-03\t00:00\t56000\t55500\t-900\n"
    "Footer text\n"
)


def zipped(members):
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        for name, data in members:
            z.writestr(name, data)
    return buf.getvalue()


def archives_df(spark, contents):
    rows = [(i, f"a{i}.zip", t("2024-05-01T00:00:00"), c) for i, c in enumerate(contents)]
    return spark.createDataFrame(rows, HISTORY_ARCHIVES)


def test_fixture_sheet(spark):
    arch = archives_df(spark, [zipped([("notes.txt", b"hello"), ("sheet.XLS", SHEET.encode("latin-1"))])])
    lines = history.read_history_archives(arch)
    assert lines.count() == 5 and lines.first().member == "sheet.XLS"
    readings = history_readings(lines, "2024-01-03T00:00:00Z").collect()
    got = sorted((r.ts.isoformat(), r.metric, r.value) for r in readings)
    assert got == [
        ("2024-01-01T00:00:00", "consommation", 55000.0),
        ("2024-01-01T00:00:00", "ech_physiques", -1200.0),
        ("2024-01-01T00:00:00", "prevision_j1", 54000.0),
        ("2024-01-01T00:15:00", "consommation", None),
        ("2024-01-01T00:15:00", "prevision_j1", 53900.0),
    ]
    versions, _ = version_readings(history_readings(lines, "2024-01-03T00:00:00Z"), None, "2024-05-01T00:00:00",
                                   order=["archive_id", "line_no", "col_no"], segment=[F.col("archive_id")])
    assert versions.count() == 4


def test_archives_without_sheet_are_rejected(spark):
    arch = archives_df(spark, [zipped([("only.csv", b"a;b\n")]), zipped([("x.xlsx", b"h\n")]), b"not a zip"])
    rejected = sorted((r.archive_id, r.reason) for r in history.rejected_archives(arch).collect())
    assert rejected == [(0, "no sheet member"), (2, "not a ZIP archive")]
    unpacked = history.unpack_archives(arch)
    assert sorted((r.archive_id, r.reason) for r in history.rejects_of(unpacked).collect()) == rejected
    assert [r.archive_id for r in history.lines_of(unpacked).collect()] == [1]
    assert [r.archive_id for r in history.read_history_archives(arch).collect()] == [1]


def test_crlf_trailing_tabs_and_short_lines(spark):
    text = "H1\tH2\tH3\t\r\na\t\tc\td\r\n\r\nonly\n"
    arch = archives_df(spark, [zipped([("s.xls", text.encode("latin-1"))])])
    lines = history.read_history_archives(arch)
    assert [r.line for r in lines.orderBy("line_no").collect()] == ["H1\tH2\tH3\t", "a\t\tc\td", "", "only"]
    cells = sorted((r.line_no, r.col_no, r.header, r.cell) for r in history.read_history_tsv(lines).collect())
    assert cells == [
        (2, 1, "H1", "a"), (2, 2, "H2", None), (2, 3, "H3", "c"),
        (3, 1, "H1", None), (3, 2, "H2", None), (3, 3, "H3", None),
        (4, 1, "H1", "only"), (4, 2, "H2", None), (4, 3, "H3", None),
    ]


def test_lines_match_python_over_table(spark, sf001):
    path = f"{sf001}/history_archives.parquet"
    expected = []
    for _, row in pq.read_table(path).to_pandas().iterrows():
        z = zipfile.ZipFile(io.BytesIO(row.content))
        member = next((n for n in z.namelist() if n.lower().endswith((".xls", ".xlsx"))), None)
        if member is None:
            continue
        text = z.read(member).decode("latin-1")
        for i, line in enumerate(text.split("\n")[:-1], start=1):
            expected.append((int(row.archive_id), i, line[:-1] if line.endswith("\r") else line))
    got = [(r.archive_id, r.line_no, r.line) for r in history.read_history_archives(spark.read.parquet(path)).collect()]
    assert sorted(got) == sorted(expected) and len(got) > 0
