"""The .xlsx reader on workbooks written by the test, then through the typed loader."""

from __future__ import annotations

import datetime as dt
import io
import os
import zipfile

from pyspark.sql import functions as F
from starmold.streaming.arrival import current_raw_layer, run_workbook_ingest

MAIN = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
REL = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
PKG = "http://schemas.openxmlformats.org/package/2006/relationships"

HEADERS = ["Retailer", "Retailer ID", "Invoice Date", "Region", "State", "City", "Product",
           "Price per Unit", "Units Sold", "Total Sales", "Operating Proft", "Operating Margin",
           "Sales Method"]


def _col(n: int) -> str:
    s = ""
    while n:
        n, r = divmod(n - 1, 26)
        s = chr(65 + r) + s
    return s


def _cell(ref: str, spec) -> str:
    kind, value = spec
    if kind == "s":
        return f'<c r="{ref}" t="s"><v>{value}</v></c>'
    if kind == "inline":
        return f'<c r="{ref}" t="inlineStr"><is><t>{value}</t></is></c>'
    if kind == "n":
        return f'<c r="{ref}"><v>{value}</v></c>'
    if kind == "date":
        return f'<c r="{ref}" s="1"><v>{value}</v></c>'
    if kind == "b":
        return f'<c r="{ref}" t="b"><v>{value}</v></c>'
    if kind == "e":
        return f'<c r="{ref}" t="e"><v>{value}</v></c>'
    if kind == "f":
        formula, cached = value
        return f'<c r="{ref}"><f>{formula}</f><v>{cached}</v></c>'
    if kind == "z":
        return f'<c r="{ref}" s="1"/>'
    raise ValueError(kind)


def _sheet(rows: dict[int, list]) -> str:
    body = []
    for r in sorted(rows):
        cells = "".join(_cell(f"{_col(c)}{r}", spec) for c, spec in enumerate(rows[r], start=1) if spec)
        body.append(f'<row r="{r}">{cells}</row>')
    return f'<worksheet xmlns="{MAIN}"><sheetData>{"".join(body)}</sheetData></worksheet>'


def write_workbook(path: str, strings: list[str], sheets: list[dict], date1904: bool = False) -> None:
    """A minimal workbook: shared strings, one date style (numFmtId 14) and the given sheets."""
    sheet_entries = "".join(
        f'<sheet name="Sheet{i}" sheetId="{i}" r:id="rId{i}"/>' for i in range(1, len(sheets) + 1))
    rels = "".join(
        f'<Relationship Id="rId{i}" Type="{REL}/worksheet" Target="worksheets/sheet{i}.xml"/>'
        for i in range(1, len(sheets) + 1))
    sst = "".join(f"<si><t>{s}</t></si>" for s in strings)
    with zipfile.ZipFile(path, "w") as z:
        z.writestr("[Content_Types].xml", "<Types/>")
        z.writestr("xl/workbook.xml",
                   f'<workbook xmlns="{MAIN}" xmlns:r="{REL}"><workbookPr date1904="{int(date1904)}"/>'
                   f"<sheets>{sheet_entries}</sheets></workbook>")
        z.writestr("xl/_rels/workbook.xml.rels", f'<Relationships xmlns="{PKG}">{rels}</Relationships>')
        z.writestr("xl/sharedStrings.xml", f'<sst xmlns="{MAIN}">{sst}</sst>')
        z.writestr("xl/styles.xml", f'<styleSheet xmlns="{MAIN}"><cellXfs count="2"><xf numFmtId="0"/>'
                                    f'<xf numFmtId="14"/></cellXfs></styleSheet>')
        for i, rows in enumerate(sheets, start=1):
            z.writestr(f"xl/worksheets/sheet{i}.xml", _sheet(rows))


def _sales_book(path: str, date1904: bool = False) -> None:
    # Made-up sales rows: one full row, one with tokens, errors and a cached formula,
    # an interior blank row and a trailing row of styled empty cells.
    strings = HEADERS + ["Acme", "West", "Oregon", "Salem", "Shoes", "Online", "NA"]
    s = {name: ("s", i) for i, name in enumerate(strings)}
    rows = {
        1: [("s", i) for i in range(len(HEADERS))],
        2: [s["Acme"], ("n", "100"), ("date", "43985"), s["West"], s["Oregon"], s["Salem"], s["Shoes"],
            ("n", "12.5"), ("n", "4"), ("n", "50"), ("n", "10"), ("n", "0.2"), s["Online"]],
        3: [("inline", "Bolt"), ("inline", "200"), ("inline", "2020-08-23"), s["NA"], s["Oregon"], None,
            s["Shoes"], ("n", "-2.5"), ("b", "1"), ("f", ("H3*I3", "-2.5")), ("e", "#DIV/0!"), ("e", "#N/A"),
            s["Online"]],
        5: [None, None, None, None, None, None, ("inline", "Caps")],
        6: [("z", None), ("z", None)],
    }
    notes = {1: [("inline", "free text notes")]}
    write_workbook(path, strings, [rows, notes], date1904)


def test_damaged_sheet_is_unreadable_and_iso_dates_are_read():
    # Made-up workbooks: one cell with an ISO date, and one that refers to a shared string that isn't there.
    from starmold.sources.xlsx import decode_workbook

    def records(cell: str, date1904: bool = False) -> list[dict]:
        content = io.BytesIO()
        write_workbook(content, ["only"], [{}], date1904)
        with zipfile.ZipFile(content) as old, zipfile.ZipFile(new := io.BytesIO(), "w") as book:
            for part in old.namelist():
                body = old.read(part).decode()
                book.writestr(part, body.replace("<sheetData>", f'<sheetData><row r="1">{cell}</row>') if "sheet1" in part else body)
        return list(decode_workbook("a.xlsx", 1, new.getvalue()))

    _, cell = records('<c r="A1" t="d"><v>2020-06-03T12:00:00Z</v></c>')
    assert (cell["kind"], cell["number"]) == ("d", 43985.5)
    assert records('<c r="A1" t="d"><v>1904-01-02</v></c>', True)[1]["number"] == 1.0
    damaged = records('<c r="A1" t="s"><v>0</v></c><c r="B1" t="s"><v>9</v></c>')
    assert len(damaged) == 1 and damaged[0]["sheet_names"] == []


def test_workbooks_stream_in_across_restarts(spark, tmp_path):
    landing, log, checkpoint = tmp_path / "landing", str(tmp_path / "log"), str(tmp_path / "checkpoint")
    own_path = F.regexp_extract("path", "landing/[^/]+/(.*)", 1)  # one folder for each delivery
    expected = {}
    for delivery, name, date1904 in (("1", "a.xlsx", False), ("2", "b.xlsx", False), ("3", "a.xlsx", True), ("4", "broken.xlsx", False)):
        (landing / delivery).mkdir(parents=True)
        if name == "broken.xlsx":
            (landing / delivery / name).write_bytes(b"not a zip")
        else:
            _sales_book(str(landing / delivery / name), date1904)
            expected[name] = dt.date(2024, 6, 4) if date1904 else dt.date(2020, 6, 3)
        os.utime(landing / delivery / name, (1_700_000_000 + int(delivery),) * 2)
        for _ in range(2):  # the second start finds nothing new
            run_workbook_ingest(spark, str(landing), log, checkpoint, own_path)
        rows = current_raw_layer(spark, log).collect()
        assert {r.source_file: r.invoice_date for r in rows if r.source_row == 2} == expected and len(rows) == 4 * len(expected)
