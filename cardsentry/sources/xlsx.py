"""Reading the first sheet of XLSX workbooks on the executors.

Workbooks are zip archives of XML parts.  Spark lists and reads them as
binary files, one row per workbook, and ``mapInPandas`` turns each into rows
of cell text with the standard library's ``zipfile`` and XML parser, so
workbooks are parsed in parallel across the cluster and no spreadsheet
library is needed.  The first row is the header; columns bind by header
name.  Shared strings, inline strings and numbers are read as text; date
cells arrive as their serial day numbers and are typed in Spark by
:func:`excel_date`.
"""

from __future__ import annotations

import io
import posixpath
import re
import sys
import zipfile
from collections.abc import Iterator
from xml.etree import ElementTree

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_NS = {
    "m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main",
    "r": "http://schemas.openxmlformats.org/officeDocument/2006/relationships",
    "rel": "http://schemas.openxmlformats.org/package/2006/relationships",
}
_CELL_REF = re.compile(r"([A-Z]+)([0-9]+)")


def _column_index(letters: str) -> int:
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def _first_sheet_path(z: zipfile.ZipFile) -> str:
    wb = ElementTree.fromstring(z.read("xl/workbook.xml"))
    sheet = wb.find("m:sheets/m:sheet", _NS)
    rid = sheet.get(f"{{{_NS['r']}}}id") if sheet is not None else None
    if rid and "xl/_rels/workbook.xml.rels" in z.namelist():
        rels = ElementTree.fromstring(z.read("xl/_rels/workbook.xml.rels"))
        for rel in rels.findall("rel:Relationship", _NS):
            if rel.get("Id") == rid:
                target = rel.get("Target", "")
                if target.startswith("/"):
                    return target.lstrip("/")
                return posixpath.normpath(posixpath.join("xl", target))
    return "xl/worksheets/sheet1.xml"


def _shared_strings(z: zipfile.ZipFile) -> list[str]:
    if "xl/sharedStrings.xml" not in z.namelist():
        return []
    root = ElementTree.fromstring(z.read("xl/sharedStrings.xml"))
    return ["".join(t.text or "" for t in si.iter(f"{{{_NS['m']}}}t")) for si in root.findall("m:si", _NS)]


def sheet_rows(content: bytes) -> list[list[str | None]]:
    """Cell text of the first sheet, row by row; skipped cells are NULL."""
    with zipfile.ZipFile(io.BytesIO(content)) as z:
        strings = _shared_strings(z)
        root = ElementTree.fromstring(z.read(_first_sheet_path(z)))
    rows: list[list[str | None]] = []
    for row in root.iter(f"{{{_NS['m']}}}row"):
        values: dict[int, str | None] = {}
        for pos, cell in enumerate(row.findall("m:c", _NS)):
            ref = cell.get("r")
            m = _CELL_REF.match(ref or "")
            col = _column_index(m.group(1)) if m else pos
            kind = cell.get("t")
            if kind == "inlineStr":
                text = "".join(t.text or "" for t in cell.iter(f"{{{_NS['m']}}}t"))
            else:
                v = cell.find("m:v", _NS)
                text = v.text if v is not None else None
                if kind == "s" and text is not None:
                    text = strings[int(text)]
            values[col] = text
        width = max(values) + 1 if values else 0
        rows.append([values.get(i) for i in range(width)])
    return rows


def _parse(batches: Iterator[pd.DataFrame], columns: tuple[str, ...]) -> Iterator[pd.DataFrame]:
    """One frame per workbook, so that memory follows the largest workbook; empty files have no rows."""
    for batch in batches:
        for name, content in zip(batch["file_name"], batch["content"], strict=True):
            rows = sheet_rows(bytes(content)) if content else []
            if not rows:
                continue
            header = [(h or "").strip() for h in rows[0]]
            places = [header.index(c) if c in header else None for c in columns]
            values = [[r[i] if i is not None and i < len(r) else None for i in places] for r in rows[1:]]
            yield pd.DataFrame(values, columns=[*columns]).assign(file_name=name)


def parse_workbooks(files: DataFrame, columns: tuple[str, ...]) -> DataFrame:
    """The first sheet of workbooks given as ``file_name`` and ``content``, the file's bytes."""
    schema = T.StructType([T.StructField(c, T.StringType()) for c in (*columns, "file_name")])
    # Ship the parser with the task, so executors need not have this package installed.
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    return files.select("file_name", "content").mapInPandas(lambda it: _parse(it, columns), schema)


def read_workbooks(spark: SparkSession, paths: str | list[str], columns: tuple[str, ...]) -> DataFrame:
    """The first sheet of every workbook as text columns ``columns`` plus ``file_name``."""
    name = F.element_at(F.split("path", "/"), -1).alias("file_name")
    return parse_workbooks(spark.read.format("binaryFile").load(paths).select(name, "content"), columns)


def excel_date(text: str | Column) -> Column:
    """A workbook date cell: a serial day number (1900 date system) or ``YYYY-MM-DD`` text."""
    c = F.col(text) if isinstance(text, str) else text
    serial = c.try_cast("double")
    return F.when(
        serial.isNotNull(),
        F.date_add(F.lit("1899-12-30").cast("date"), F.floor(serial).cast("int")),
    ).otherwise(F.try_to_date(c, "yyyy-MM-dd"))


TERMINAL_COLUMNS = ("terminal_id", "terminal_type", "terminal_city", "terminal_address")
BLACKLIST_COLUMNS = ("date", "passport")


def read_terminal_workbooks(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Terminal snapshot workbooks as ``terminal_snapshots`` rows."""
    return read_workbooks(spark, paths, TERMINAL_COLUMNS)


def read_blacklist_workbooks(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Passport blacklist workbooks as ``blacklist_feed`` rows, the date typed."""
    raw = read_workbooks(spark, paths, BLACKLIST_COLUMNS)
    return raw.select(excel_date("date").alias("entry_date"), "passport", "file_name")
