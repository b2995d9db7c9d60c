"""Reading delivered .xlsx workbooks into sheet rows, decoded on the executors.

A workbook is a zip of XML parts and cannot be split, so parallelism comes from the number of files:
``binaryFile`` lists and reads them, and ``mapInArrow`` decodes each file's named sheet into rows of
``delivery_id, row_idx, cells, sheet_name, source_file, received_at`` — the ``lab_sheets`` schema.
Row positions come from the sheet's own row numbers (blank rows keep their place), cells from the
column letters of their references (missing cells are null), shared and inline strings are resolved,
and whole numbers are written without a fraction, as a person reading the sheet sees them.
``scan_workbooks`` does the same for workbooks that a table holds, each with the name of its sheet.
"""

from __future__ import annotations

import io
import math
import posixpath
import re
import zipfile
import zlib
import xml.etree.ElementTree as ET
from collections.abc import Iterable
from decimal import Decimal
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edaphic.sources.tables import LAB_SHEETS

_NS = {"m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main",
       "r": "http://schemas.openxmlformats.org/officeDocument/2006/relationships",
       "p": "http://schemas.openxmlformats.org/package/2006/relationships"}
_REF = re.compile(r"^([A-Z]+)([0-9]+)$")
BATCH_ROWS = 5_000
#: Texts that stand for an empty cell.
NULL_TOKENS = ("", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN", "<NA>", "N/A",
               "NA", "NULL", "NaN", "n/a", "nan", "null")
UNREADABLE, MISSING_SHEET = "unreadable", "missing_sheet"
#: What a file that broke off or was damaged raises while it is decoded.
DAMAGED = (zipfile.BadZipFile, zlib.error, ET.ParseError, EOFError, LookupError, ValueError, RuntimeError)


def column_number(letters: str) -> int:
    """'A' -> 1, 'Z' -> 26, 'AA' -> 27."""
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n


def number_text(raw: str) -> str:
    """A numeric cell as text, without exponent: '7.0' and '7' give '7', '1E-5' gives '0.00001'; other
    numbers keep the fewest digits that read back as the same number."""
    try:
        value = float(raw)
    except ValueError:
        return raw
    if not math.isfinite(value):
        return raw
    return format(Decimal(repr(value + 0.0)), "f").removesuffix(".0")


def _text(node) -> str:
    return "".join(t.text or "" for t in node.iter(f"{{{_NS['m']}}}t"))


def _sheet_part(zf: zipfile.ZipFile, sheet_name: str) -> str | None:
    book = ET.fromstring(zf.read("xl/workbook.xml"))
    rels = ET.fromstring(zf.read("xl/_rels/workbook.xml.rels"))
    targets = {r.get("Id"): r.get("Target") for r in rels.findall("p:Relationship", _NS)}
    for sheet in book.iter(f"{{{_NS['m']}}}sheet"):
        if sheet.get("name") == sheet_name:
            target = targets[sheet.get(f"{{{_NS['r']}}}id")]
            return target.lstrip("/") if target.startswith("/") else posixpath.join("xl", target)
    return None


def find_sheet(content: bytes, sheet_name: str) -> tuple[zipfile.ZipFile | None, str | None, str | None]:
    """The opened workbook, the part that holds the named sheet, and what is wrong where there is none."""
    try:
        zf = zipfile.ZipFile(io.BytesIO(content))
        part = _sheet_part(zf, sheet_name)
    except (zipfile.BadZipFile, KeyError, ET.ParseError):
        return None, None, "not a workbook"
    return zf, part, None if part else f"no sheet named {sheet_name}"


def sheet_rows(zf: zipfile.ZipFile, part: str, null_tokens: frozenset[str] = frozenset(), null_errors: bool = False):
    """(row_idx, cells) of every row of a sheet. Rows and cells without a reference follow the one before
    them; cells that hold one of ``null_tokens`` are null, and with ``null_errors`` those that hold an error."""
    shared = []
    if "xl/sharedStrings.xml" in zf.namelist():
        sst = ET.fromstring(zf.read("xl/sharedStrings.xml"))
        shared = [_text(si) for si in sst.findall("m:si", _NS)]
    row_idx = -1
    for row in ET.fromstring(zf.read(part)).iter(f"{{{_NS['m']}}}row"):
        row_idx = int(row.get("r")) - 1 if row.get("r") else row_idx + 1
        values, column = {}, 0
        for c in row.findall("m:c", _NS):
            match = _REF.match(c.get("r", ""))
            column = column_number(match.group(1)) if match else column + 1
            kind = c.get("t")
            v = c.find("m:v", _NS)
            if kind == "inlineStr":
                text = _text(c)
            elif v is None or v.text is None:
                continue
            elif kind == "s":
                text = shared[int(v.text)]
            elif kind in ("str", "b", "e"):
                text = v.text
            else:
                text = number_text(v.text)
            values[column] = None if text in null_tokens or null_errors and kind == "e" else text
        yield row_idx, [values.get(i) for i in range(1, max(values, default=0) + 1)]


def delivery_from_path(path: str) -> str:
    """The delivery ID of a workbook: its file name without the extension."""
    return posixpath.splitext(posixpath.basename(path))[0]


def _decoder(sheet_name: str, null_tokens: frozenset[str]):
    schema = pa.schema([("delivery_id", pa.string()), ("row_idx", pa.int32()),
                        ("cells", pa.list_(pa.string())), ("sheet_name", pa.string()),
                        ("source_file", pa.string()), ("received_at", pa.timestamp("us"))])

    def decode(batches):
        for batch in batches:
            for file in range(batch.num_rows):
                path, modified, content = (batch.column(i)[file].as_py() for i in range(3))
                zf, part, problem = find_sheet(content, sheet_name)
                rows = sheet_rows(zf, part, null_tokens) if problem is None else iter(())
                about = (sheet_name, path, modified.replace(tzinfo=None) if modified else None)
                while some := list(islice(rows, BATCH_ROWS)):
                    yield pa.RecordBatch.from_pylist(
                        [dict(zip(schema.names, (delivery_from_path(path), *row, *about))) for row in some],
                        schema=schema)

    return decode


def _files(spark: SparkSession, path: str, glob: str) -> DataFrame:
    return (spark.read.format("binaryFile").option("pathGlobFilter", glob)
            .option("recursiveFileLookup", "true").load(path)
            .select("path", F.col("modificationTime").cast("timestamp_ntz").alias("modificationTime"),
                    "content"))


def read_workbooks(spark: SparkSession, path: str, sheet_name: str, glob: str = "*.xlsx",
                   null_tokens: Iterable[str] = ()) -> DataFrame:
    """Sheet rows of every workbook under ``path`` (one delivery per file), in the lab_sheets schema.

    Cells that hold one of ``null_tokens``, such as NA, are null. Files that give no rows because they lack
    the sheet or are no workbooks are listed by ``workbook_problems``."""
    return _files(spark, path, glob).mapInArrow(_decoder(sheet_name, frozenset(null_tokens)), LAB_SHEETS)


def workbook_problems(spark: SparkSession, path: str, sheet_name: str, glob: str = "*.xlsx") -> DataFrame:
    """``delivery_id``, ``source_file`` and ``problem`` of each file that ``read_workbooks`` can't read."""

    def check(batches):
        for batch in batches:
            for path, content in zip(batch.column(0).to_pylist(), batch.column(1)):
                problem = find_sheet(content.as_py(), sheet_name)[2]
                if problem:
                    yield pa.RecordBatch.from_pydict(
                        {"delivery_id": [delivery_from_path(path)], "source_file": [path], "problem": [problem]})

    return _files(spark, path, glob).select("path", "content").mapInArrow(
        check, "delivery_id string, source_file string, problem string")


def _scanned(content: bytes | None, sheet_name: str | None, null_tokens: frozenset[str]) -> list[tuple]:
    """(row_idx, cells, problem) of each row with a cell that isn't null, or the one problem of the file."""
    try:
        zf = zipfile.ZipFile(io.BytesIO(content or b""))
        part = _sheet_part(zf, sheet_name)
        if part is None:
            return [(None, None, MISSING_SHEET)]
        found = []
        for row_idx, cells in sheet_rows(zf, part, null_tokens, null_errors=True):
            while cells and cells[-1] is None:
                cells.pop()
            if cells:
                found.append((row_idx, cells, None))
        return found
    except DAMAGED:
        return [(None, None, UNREADABLE)]


def scan_workbooks(workbooks: DataFrame, null_tokens: Iterable[str] = NULL_TOKENS) -> DataFrame:
    """Rows of the sheet ``sheet_name`` of each workbook in ``content``, repeated workbooks once.

    Rows without a value are left out. Error cells and cells that hold one of ``null_tokens`` are null. A file
    that can't be read or lacks the sheet gives one row that has only its ``problem``."""
    tokens = frozenset(null_tokens)
    names = ["delivery_id", "received_at", "source_file", "sheet_name"]
    schema = pa.schema([("delivery_id", pa.string()), ("received_at", pa.timestamp("us")), ("source_file", pa.string()),
                        ("sheet_name", pa.string()), ("row_idx", pa.int32()), ("cells", pa.list_(pa.string())),
                        ("problem", pa.string())])

    def decode(batches):
        for batch in batches:
            for file in range(batch.num_rows):
                *about, content = (batch.column(i)[file].as_py() for i in range(5))
                rows = iter(_scanned(content, about[3], tokens))
                while some := list(islice(rows, BATCH_ROWS)):
                    yield pa.RecordBatch.from_pylist([dict(zip(schema.names, (*about, *row))) for row in some],
                                                     schema=schema)

    return workbooks.select(*names, "content").distinct().mapInArrow(
        decode, "delivery_id string, received_at timestamp_ntz, source_file string, sheet_name string, row_idx int, "
                "cells array<string>, problem string")
