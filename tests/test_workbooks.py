"""Round trip: workbooks written here (made-up sheet content) are read back cell for cell."""

import datetime as dt
import os
import re
import tempfile
import zipfile
from xml.sax.saxutils import escape

from pyspark.sql import functions as F

from edaphic.functions import values
from edaphic.plans import jobs
from edaphic.plans.load import SoilLoad
from edaphic.sources.tables import LAB_WORKBOOKS
from edaphic.sources.workbooks import column_number, number_text, read_workbooks, scan_workbooks, workbook_problems
from tests import fixtures

N = None


def _letters(n):
    out = ""
    while n:
        n, r = divmod(n - 1, 26)
        out = chr(65 + r) + out
    return out


def _write_xlsx(path, sheet_name, rows, other_sheet=True):
    """rows: {row_idx: cells}; str cells go to shared strings, ('n', text) cells are numbers,
    ('i', text) cells are inline strings."""
    shared, sheet_rows = [], []
    for row_idx in sorted(rows):
        cells = []
        for col, cell in enumerate(rows[row_idx], start=1):
            if cell is None:
                continue
            ref = f"{_letters(col)}{row_idx + 1}"
            if isinstance(cell, tuple) and cell[0] == "n":
                cells.append(f'<c r="{ref}"><v>{cell[1]}</v></c>')
            elif isinstance(cell, tuple):
                cells.append(f'<c r="{ref}" t="inlineStr"><is><t>{escape(cell[1])}</t></is></c>')
            else:
                shared.append(cell)
                cells.append(f'<c r="{ref}" t="s"><v>{len(shared) - 1}</v></c>')
        sheet_rows.append(f'<row r="{row_idx + 1}">{"".join(cells)}</row>')
    main = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
    rel = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
    sheets = [(sheet_name, "worksheets/sheet1.xml")]
    if other_sheet:
        sheets.append(("Other", "worksheets/sheet2.xml"))
    with zipfile.ZipFile(path, "w") as zf:
        zf.writestr("xl/workbook.xml",
                    f'<workbook xmlns="{main}" xmlns:r="{rel}"><sheets>'
                    + "".join(f'<sheet name="{escape(n)}" sheetId="{i + 1}" r:id="rId{i + 1}"/>'
                              for i, (n, _) in enumerate(sheets)) + "</sheets></workbook>")
        zf.writestr("xl/_rels/workbook.xml.rels",
                    '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
                    + "".join(f'<Relationship Id="rId{i + 1}" Target="{t}"/>'
                              for i, (_, t) in enumerate(sheets)) + "</Relationships>")
        zf.writestr("xl/sharedStrings.xml",
                    f'<sst xmlns="{main}">' + "".join(f"<si><t xml:space=\"preserve\">{escape(s)}</t></si>"
                                                       for s in shared) + "</sst>")
        zf.writestr("xl/worksheets/sheet1.xml",
                    f'<worksheet xmlns="{main}"><sheetData>{"".join(sheet_rows)}</sheetData></worksheet>')
        if other_sheet:
            zf.writestr("xl/worksheets/sheet2.xml",
                        f'<worksheet xmlns="{main}"><sheetData><row r="1"><c r="A1"><v>1</v></c>'
                        '</row></sheetData></worksheet>')


def test_helpers():
    assert [column_number(x) for x in ("A", "Z", "AA", "AB")] == [1, 26, 27, 28]
    assert [number_text(x) for x in ("7.0", "7", "6.25", "-3.0", "-0.0")] == ["7", "7", "6.25", "-3", "0"]
    assert [number_text(x) for x in ("1E-5", "7.0999999999999996", "2e16", "1.25e-7", "x")] == [
        "0.00001", "7.1", "20000000000000000", "0.000000125", "x"]


def test_workbook_round_trip(spark):
    folder = tempfile.mkdtemp(prefix="edaphic-xlsx-")
    first = {0: ["Report"], 2: [N, N, "L1", "ABCD_001_20240704_BD", ("n", "6.5"), "Sandy Loam"],
             3: [N, N, "L2", ("i", "ABCD_002_20240705_BD "), ("n", "7.0"), "< 0.5"]}
    second = {0: ["Lab #", "Sample ID"], 1: ["R1", "ABCD_003_20240706_CM", ("n", "12")]}
    _write_xlsx(os.path.join(folder, "edd-2024-000-000001.xlsx"), "Results", first)
    _write_xlsx(os.path.join(folder, "edd-2021-000-000002.xlsx"), "Results", second,
                other_sheet=False)
    rows = read_workbooks(spark, folder, "Results").collect()
    got = {(r.delivery_id, r.row_idx): r.cells for r in rows}
    assert got == {
        ("edd-2024-000-000001", 0): ["Report"],
        ("edd-2024-000-000001", 2): [N, N, "L1", "ABCD_001_20240704_BD", "6.5", "Sandy Loam"],
        ("edd-2024-000-000001", 3): [N, N, "L2", "ABCD_002_20240705_BD ", "7", "< 0.5"],
        ("edd-2021-000-000002", 0): ["Lab #", "Sample ID"],
        ("edd-2021-000-000002", 1): ["R1", "ABCD_003_20240706_CM", "12"],
    }
    assert {r.sheet_name for r in rows} == {"Results"}
    assert all(r.received_at is not None for r in rows)


def test_cells_without_references_null_tokens_and_unreadable_files(spark):
    folder = tempfile.mkdtemp(prefix="edaphic-xlsx-")
    rows = {0: ["L1", "NA", ("n", "3")], 1: ["L2", ("i", "N/A"), "x"]}
    whole = os.path.join(folder, "whole.xlsx")
    _write_xlsx(whole, "Results", rows)
    with zipfile.ZipFile(whole) as zf, zipfile.ZipFile(os.path.join(folder, "bare.xlsx"), "w") as bare:
        for name in zf.namelist():
            bare.writestr(name, re.sub(r'<(row|c) r="[A-Z]*[0-9]+"', r"<\1", zf.read(name).decode()))
    _write_xlsx(os.path.join(folder, "elsewhere.xlsx"), "Notes", rows)
    with open(os.path.join(folder, "broken.xlsx"), "w") as f:
        f.write("not a zip file")  # made up: a damaged upload
    read = read_workbooks(spark, folder, "Results", null_tokens=["NA", "N/A"]).collect()
    assert {(r.delivery_id, r.row_idx): r.cells for r in read} == {
        (d, i): cells for d in ("whole", "bare") for i, cells in enumerate([["L1", N, "3"], ["L2", N, "x"]])}
    problems = workbook_problems(spark, folder, "Results").collect()
    assert {r.delivery_id: r.problem for r in problems} == {
        "elsewhere": "no sheet named Results", "broken": "not a workbook"}


def _workbook(rows, sheet_name="Results"):
    path = os.path.join(tempfile.mkdtemp(prefix="edaphic-xlsx-"), "made.xlsx")
    _write_xlsx(path, sheet_name, rows)
    with open(path, "rb") as f:
        return f.read()


def test_workbooks_in_a_table_are_scanned_and_the_latest_is_loaded(spark):
    # Made up: the sheets of the load tests as workbooks, one of them re-issued as a damaged file.
    sheets = {}
    for delivery, row, cells, *_, received in fixtures.SHEETS:
        sheets.setdefault((delivery, received), {})[row] = cells
    books = [(d, at, f"{d}.xlsx", "Results", _workbook(rows)) for (d, at), rows in sheets.items()]
    later = fixtures.T0 + dt.timedelta(days=1)
    odd = _workbook({0: ["NA", N], 2: [N, "None", ("n", "7.0999999999999996"), "NA"]})
    broken = ("edd-2021-000-000003", later, "again.xlsx", "Results", books[0][4][:200])
    books += [books[0], ("odd", later, "odd.xlsx", "Results", odd), ("case", later, "case.xlsx", "results", odd)]
    rows = scan_workbooks(spark.createDataFrame([*books, broken], LAB_WORKBOOKS)).collect()
    assert len({(r.delivery_id, r.received_at, r.row_idx) for r in rows}) == len(rows)
    assert {(r.delivery_id, r.problem) for r in rows if r.problem} == {
        ("case", "missing_sheet"), ("edd-2021-000-000003", "unreadable")}
    assert [(r.row_idx, r.cells) for r in rows if r.delivery_id == "odd"] == [(2, [N, "None", "7.1"])]

    tables = fixtures.tables(spark)
    tables = tables.with_table("workbook_layouts", tables.sheet_layouts)
    tables = tables.with_table("lab_workbooks", spark.createDataFrame([*books, broken], LAB_WORKBOOKS))
    expected = [r for r in SoilLoad(tables).load_all().collect() if r.delivery_id != "edd-2021-000-000003"]
    assert expected and sorted(map(str, jobs.load_workbook_tables(spark, tables).collect())) == sorted(map(str, expected))


def test_month_day_year_dates(spark):
    df = spark.createDataFrame([("7/4/2024",), ("12/31/2023",), ("2024-07-04",)], "d string")
    got = [r.s for r in df.select(values.parse_start_date(F.col("d")).alias("s")).collect()]
    assert [None if s is None else s.strftime("%Y-%m-%d") for s in got] == ["2024-07-04", "2023-12-31", None]
