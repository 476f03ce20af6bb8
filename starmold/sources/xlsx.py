"""Reading .xlsx workbooks with Spark: binary files in, cells and a drop catalogue out.

``spark.read.format("binaryFile")`` lists and reads the workbooks; each file
is decoded on an executor (a workbook cannot be split, so parallelism is one
task per file at least) by ``mapInArrow``, which emits Arrow batches of
cells in the schema the workbook loader reads (file_id, sheet_no, row_no,
col_no, kind, text, number, formula) plus one catalogue record per file
(path, date system, sheet names). A workbook is a zip of XML parts; only
the standard library is used to read it: shared strings, inline strings,
cell types, cached formula values, and date styles (built-in date formats and
custom formats with date tokens) that mark a number as a day serial.
"""

from __future__ import annotations

import datetime as dt
import io
import re
import sys
import zipfile
import zlib
from collections.abc import Iterator
from xml.etree import ElementTree

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Ship this module's functions by value, so executors need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

MAIN_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
REL_NS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
PKG_REL_NS = "http://schemas.openxmlformats.org/package/2006/relationships"

# Built-in number formats that display dates or times.
BUILTIN_DATE_FORMATS = frozenset([14, 15, 16, 17, 18, 19, 20, 21, 22, 45, 46, 47])

# What reading a damaged or encrypted workbook raises.
DAMAGE = (zipfile.BadZipFile, zlib.error, EOFError, ElementTree.ParseError, LookupError, ValueError, RuntimeError)

RECORD_SCHEMA = pa.schema([
    ("record", pa.string()),
    ("path", pa.string()),
    ("file_id", pa.int64()),
    ("sheet_no", pa.int32()),
    ("row_no", pa.int32()),
    ("col_no", pa.int32()),
    ("kind", pa.string()),
    ("text", pa.string()),
    ("number", pa.float64()),
    ("formula", pa.string()),
    ("date1904", pa.bool_()),
    ("sheet_names", pa.list_(pa.string())),
    ("modified_micros", pa.int64()),
    ("size_bytes", pa.int64()),
])
RECORD_DDL = (
    "record string, path string, file_id bigint, sheet_no int, row_no int, col_no int, kind string, "
    "text string, number double, formula string, date1904 boolean, sheet_names array<string>, "
    "modified_micros bigint, size_bytes bigint"
)

_REF = re.compile(r"([A-Z]+)(\d+)")
_QUOTED = re.compile(r'"[^"]*"|\[[^\]]*\]|\\.')


def _q(tag: str) -> str:
    return f"{{{MAIN_NS}}}{tag}"


def _column_number(letters: str) -> int:
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n


def _is_date_format(code: str) -> bool:
    stripped = _QUOTED.sub("", code).lower()
    return any(tok in stripped for tok in ("y", "d", "m", "h", "s")) and "general" not in stripped


def _text_of(elem) -> str:
    return "".join(t.text or "" for t in elem.iter(_q("t")))


def _shared_strings(book: zipfile.ZipFile) -> list[str]:
    if "xl/sharedStrings.xml" not in book.namelist():
        return []
    root = ElementTree.fromstring(book.read("xl/sharedStrings.xml"))
    return [_text_of(si) for si in root.iter(_q("si"))]


def _date_styles(book: zipfile.ZipFile) -> set[int]:
    if "xl/styles.xml" not in book.namelist():
        return set()
    root = ElementTree.fromstring(book.read("xl/styles.xml"))
    custom = {}
    numfmts = root.find(_q("numFmts"))
    if numfmts is not None:
        for nf in numfmts.iter(_q("numFmt")):
            custom[int(nf.get("numFmtId"))] = nf.get("formatCode", "")
    dates = set()
    xfs = root.find(_q("cellXfs"))
    if xfs is not None:
        for i, xf in enumerate(xfs.iter(_q("xf"))):
            fmt = int(xf.get("numFmtId", "0"))
            if fmt in BUILTIN_DATE_FORMATS or (fmt in custom and _is_date_format(custom[fmt])):
                dates.add(i)
    return dates


def _sheets(book: zipfile.ZipFile) -> tuple[list[tuple[str, str]], bool]:
    """(sheet name, part path) in workbook order, and whether dates count from 1904."""
    wb = ElementTree.fromstring(book.read("xl/workbook.xml"))
    pr = wb.find(_q("workbookPr"))
    date1904 = pr is not None and pr.get("date1904", "0").lower() in ("1", "true")
    rels = ElementTree.fromstring(book.read("xl/_rels/workbook.xml.rels"))
    targets = {r.get("Id"): r.get("Target") for r in rels.iter(f"{{{PKG_REL_NS}}}Relationship")}
    out = []
    for sheet in wb.iter(_q("sheet")):
        target = targets.get(sheet.get(f"{{{REL_NS}}}id"), "")
        part = target.lstrip("/") if target.startswith("/") else f"xl/{target}"
        out.append((sheet.get("name"), part))
    return out, date1904


def decode_workbook(path: str, file_id: int, content: bytes, modified_micros: int | None = None,
                    size_bytes: int | None = None) -> Iterator[dict]:
    """Records of one workbook: a catalogue record, then one record per non-empty cell.

    An unreadable file yields its catalogue record only (no sheets, no cells).
    So does one with any damaged part: a first pass over all cells finds the
    damage before a cell is passed on, without holding the cells in memory.
    """
    file_rec = dict(record="file", path=path, file_id=file_id, modified_micros=modified_micros,
                    size_bytes=size_bytes)
    try:
        book = zipfile.ZipFile(io.BytesIO(content))
        sheets, date1904 = _sheets(book)
        parts = [part for _, part in sheets], _shared_strings(book), _date_styles(book), date1904
        for _ in _cells(book, *parts):
            pass
    except DAMAGE:
        yield dict(file_rec, date1904=False, sheet_names=[])
        return
    yield dict(file_rec, date1904=date1904, sheet_names=[name for name, _ in sheets])
    for cell in _cells(book, *parts):
        yield dict(cell, record="cell", path=path, file_id=file_id)


def _iso_serial(text: str, date1904: bool) -> float:
    """An ISO date or time stamp as a day serial of the workbook's date system."""
    start = dt.datetime(1904, 1, 1) if date1904 else dt.datetime(1899, 12, 30)
    return (dt.datetime.fromisoformat(text).replace(tzinfo=None) - start) / dt.timedelta(days=1)


def _cells(book: zipfile.ZipFile, parts: list[str], shared: list[str], dates: set[int], date1904: bool) -> Iterator[dict]:
    """Every non-empty cell of the sheets stored in ``parts``."""
    for sheet_no, part in enumerate(parts, start=1):
        if part not in book.namelist():
            continue
        with book.open(part) as stream:
            for _, elem in ElementTree.iterparse(stream):
                if elem.tag != _q("c"):
                    continue
                m = _REF.fullmatch(elem.get("r", ""))
                if m is None:
                    elem.clear()
                    continue
                t = elem.get("t", "n")
                v = elem.find(_q("v"))
                f = elem.find(_q("f"))
                value = v.text if v is not None else None
                formula = ("=" + f.text) if f is not None and f.text else None
                rec = dict(sheet_no=sheet_no, row_no=int(m.group(2)), col_no=_column_number(m.group(1)),
                           text=None, number=None, formula=formula)
                if t == "inlineStr":
                    rec.update(kind="s", text=_text_of(elem))
                elif value is None:
                    rec.update(kind="z")
                elif t == "s":
                    rec.update(kind="s", text=shared[int(value)])
                elif t == "str":
                    rec.update(kind="s", text=value)
                elif t == "b":
                    rec.update(kind="b", number=float(value))
                elif t == "e":
                    rec.update(kind="e", text=value)
                elif t == "d":
                    rec.update(kind="d", number=_iso_serial(value, date1904))
                else:
                    style = int(elem.get("s", "0"))
                    rec.update(kind="d" if style in dates else "n", number=float(value))
                yield rec
                elem.clear()


def _decode_batches(batches: Iterator[pa.RecordBatch], rows_per_batch: int = 50_000) -> Iterator[pa.RecordBatch]:
    names = RECORD_SCHEMA.names
    buffer: list[dict] = []
    for batch in batches:
        for row in batch.to_pylist():
            for rec in decode_workbook(row["path"], row["file_id"], row["content"],
                                       row["modified_micros"], row["size_bytes"]):
                buffer.append(rec)
                if len(buffer) >= rows_per_batch:
                    yield pa.RecordBatch.from_pylist([{k: r.get(k) for k in names} for r in buffer],
                                                     schema=RECORD_SCHEMA)
                    buffer = []
    if buffer:
        yield pa.RecordBatch.from_pylist([{k: r.get(k) for k in names} for r in buffer], schema=RECORD_SCHEMA)


BINARY_FILES = "path string, modificationTime timestamp, length long, content binary"


def decode_files(files: DataFrame, workbook_path: Column | None = None) -> DataFrame:
    """Catalogue and cell records of workbooks read as binary files.

    ``workbook_path`` says which workbook a file is a drop of, if that isn't its own path. file_id is a
    hash of the file's path and modification time, so a workbook dropped again gets a new id.
    """
    named = files.select(
        (F.col("path") if workbook_path is None else workbook_path).alias("path"), "content",
        F.abs(F.xxhash64("path", "modificationTime")).alias("file_id"),
        F.unix_micros("modificationTime").alias("modified_micros"), F.col("length").alias("size_bytes"))
    return named.mapInArrow(_decode_batches, RECORD_DDL)


def workbook_records(spark: SparkSession, folder: str, glob: str = "*.xlsx") -> DataFrame:
    """Decode every workbook under ``folder`` into catalogue and cell records."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", glob).option("recursiveFileLookup", "true").load(folder)
    return decode_files(files)


def store_records(records: DataFrame, out_dir: str) -> tuple[DataFrame, DataFrame]:
    """Write decoded records to ``out_dir`` and return (drop catalogue, cells) as the loader reads them."""
    records.write.mode("overwrite").partitionBy("record").parquet(out_dir)
    stored = records.sparkSession.read.schema(records.schema).parquet(out_dir)
    catalogue = stored.filter(F.col("record") == "file").select(
        "file_id", "path", F.element_at(F.split("path", "/"), -1).alias("file_name"),
        F.timestamp_micros("modified_micros").alias("dropped_at"),
        F.timestamp_micros("modified_micros").alias("modified_at"),
        "size_bytes", "date1904", "sheet_names",
    )
    cells = stored.filter(F.col("record") == "cell").select(
        "file_id", "sheet_no", "row_no", "col_no", "kind", "text", "number", "formula"
    )
    return catalogue, cells


def land_workbooks(spark: SparkSession, folder: str, out_dir: str, glob: str = "*.xlsx") -> tuple[DataFrame, DataFrame]:
    """Decode all workbooks under ``folder`` once into ``out_dir`` and return (drop catalogue, cells)."""
    return store_records(workbook_records(spark, folder, glob), out_dir)
