"""Workbook decoding: a small .xlsx written here (shared and inline
strings, numbers, skipped cells and rows) read back as a grid and run
through the county pipeline.  The figures are made up."""

from __future__ import annotations

import os
import zipfile

from laborlens.plans import labor
from laborlens.sources.workbooks import read_workbooks

_NS = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
_R = 'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships"'


def _cell(ref, value):
    if value is None:
        return ""
    if isinstance(value, str):
        return f'<c r="{ref}" t="inlineStr"><is><t>{value}</t></is></c>'
    return f'<c r="{ref}"><v>{value}</v></c>'


def write_xlsx(path, rows, shared_first=True):
    """Write a minimal one-sheet workbook; ``rows`` maps row number to cells."""
    shared = ["LAUS Code"]
    body = []
    for r, cells in sorted(rows.items()):
        parts = []
        for i, v in enumerate(cells):
            ref = f"{chr(65 + i)}{r + 1}"
            if shared_first and v == "LAUS Code":
                parts.append(f'<c r="{ref}" t="s"><v>0</v></c>')
            else:
                parts.append(_cell(ref, v))
        body.append(f'<row r="{r + 1}">{"".join(parts)}</row>')
    sheet = f'<worksheet {_NS}><sheetData>{"".join(body)}</sheetData></worksheet>'
    sst = f'<sst {_NS}>' + "".join(f"<si><t>{s}</t></si>" for s in shared) + "</sst>"
    book = (f'<workbook {_NS} {_R}><sheets><sheet name="Data" sheetId="1" r:id="rId1"/>'
            f"</sheets></workbook>")
    rels = ('<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
            '<Relationship Id="rId1" Type="worksheet" Target="worksheets/sheet1.xml"/>'
            "</Relationships>")
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with zipfile.ZipFile(path, "w") as z:
        z.writestr("xl/workbook.xml", book)
        z.writestr("xl/_rels/workbook.xml.rels", rels)
        z.writestr("xl/worksheets/sheet1.xml", sheet)
        z.writestr("xl/sharedStrings.xml", sst)


def test_workbook_to_grid_and_county_table(spark, tmp_dir):
    header = ["LAUS Code", "State FIPS Code", "County FIPS Code",
              "County Name/State Abbreviation", "Year", None, "Labor Force", "Employed",
              "Unemployed", "Unemployment Rate (%)"]
    rows = {0: ["Title"], 1: header,
            2: ["CN1", "1", "1", "A County, XX", 2015, None, 1000, 950, 50, 5.0],
            4: ["CN2", "01", "3", "B County, XX", 2015, None, 3000.0, 2910, 90, 3],
            5: ["n1"], 6: ["n2"], 7: ["n3"], 8: ["n4"]}
    root = os.path.join(tmp_dir, "books")
    write_xlsx(os.path.join(root, "lau", "laucnty15.xlsx"), rows)
    grid = read_workbooks(spark, root)
    got = {r.row_no: r.cells for r in grid.collect()}
    assert sorted(got) == list(range(9))
    assert got[1][0] == "LAUS Code" and got[1][5] is None
    assert got[3] == [None] * 10
    assert got[4][6] == "3000.0"
    assert {r.path for r in grid.collect()} == {"lau/laucnty15.xlsx"}
    state = labor.state_totals(labor.county_labor(grid)).collect()
    assert [(r.state_fips, r.total_labor_force, r.total_unemployed) for r in state] == [("01", 4000, 140)]
