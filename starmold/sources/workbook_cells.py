"""Workbook source: decoded spreadsheet cells to untyped and typed sheet rows.

Input is a cell table (one row per non-empty cell: file_id, sheet_no, row_no,
col_no, kind, text, number, formula) and a drop catalogue (file_id, path,
dropped_at, date1904). Cell kinds: s text, n number, d number with a date
style (a day serial), b boolean (1/0), e error, z styled but empty. Formula
cells carry their cached value, so they are read like any other cell.

Only the first sheet holds data; its row 1 is the header row. Everything is a
Spark job over cells: headers are joined to data cells by (file_id, col_no),
each cell is typed by built-in expressions, and sheet rows are assembled with
one hash-partitioned aggregate per (file_id, row_no). Interior rows without
cells come from a per-file frame of row numbers joined on the same keys.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmold.functions.conform import (
    NULL_TOKENS,
    conform_header_col,
    fits_int32,
    serial_to_date,
    shortest_decimal_text,
    text_date,
    text_number,
)
from starmold.operators.sequence import broadcast_if_small, materialize

DATA_SHEET = 1
HEADER_ROW = 1

CELL_COLUMNS = ["file_id", "sheet_no", "row_no", "col_no", "kind", "text", "number"]


def current_drops(files: DataFrame) -> DataFrame:
    """The latest drop per path (latest dropped_at, ties: larger file_id)."""
    latest = files.groupBy("path").agg(
        F.max_by(F.col("file_id"), F.struct("dropped_at", "file_id")).alias("file_id")
    )
    return files.join(latest.select("file_id"), "file_id", "inner")


def render_cell(kind: Column, text: Column, number: Column, date1904: Column) -> Column:
    """A cell's value as text: s/e text, numbers in shortest decimal form, d as ISO
    dates (as numbers where there is no such date), b as TRUE/FALSE; NULL for z cells."""
    return (
        F.when(kind.isin("s", "e"), text)
        .when(kind == "n", shortest_decimal_text(number))
        .when(kind == "d", F.coalesce(F.date_format(serial_to_date(number, date1904), "yyyy-MM-dd"), shortest_decimal_text(number)))
        .when(kind == "b", F.when(number != 0, F.lit("TRUE")).otherwise(F.lit("FALSE")))
    )


def _with_date_system(cells: DataFrame, drops: DataFrame, drop_rows: int) -> DataFrame:
    meta = broadcast_if_small(drops.select("file_id", "date1904"), drop_rows)
    return cells.join(meta, "file_id", "inner")


def _row_frame(last_rows: DataFrame) -> DataFrame:
    """One (file_id, row_no) per sheet row 2..last_row of each file."""
    return last_rows.filter(F.col("last_row") >= 2).select(
        "file_id", F.explode(F.sequence(F.lit(2), F.col("last_row"))).alias("row_no")
    )


def file_stats(cells: DataFrame, *more: Column) -> DataFrame:
    """Per file with cells: cell count, header cells, the last data row with a non-z cell, and ``more`` aggregates."""
    sheet1 = F.col("sheet_no") == DATA_SHEET
    real = F.col("kind") != "z"
    return cells.groupBy("file_id").agg(
        F.count(F.lit(1)).alias("cells"),
        F.count_if(sheet1 & (F.col("row_no") == HEADER_ROW) & real).cast("int").alias("header_cells"),
        F.max(F.when(sheet1 & (F.col("row_no") > HEADER_ROW) & real, F.col("row_no"))).alias("last_row"),
        *more,
    )


def header_cells(cells: DataFrame, date1904: Column | None = None) -> DataFrame:
    """(file_id, col_no, header) for the non-empty cells of row 1 of the data sheet."""
    d1904 = date1904 if date1904 is not None else F.lit(False)
    return cells.filter(
        (F.col("sheet_no") == DATA_SHEET) & (F.col("row_no") == HEADER_ROW) & (F.col("kind") != "z")
    ).select(
        "file_id", "col_no",
        render_cell(F.col("kind"), F.col("text"), F.col("number"), d1904).alias("header"),
    ).filter(F.col("header").isNotNull())


def scan_workbooks(files: DataFrame, cells: DataFrame, broadcast_rows: int | None = None) -> DataFrame:
    """Untyped rows of every drop's first sheet: (file_id, source_row, cells map).

    The map takes each header, as written, to the text of the row's cell in
    that column; absent and z cells are left out, and interior rows without
    cells give an empty map. A header written twice keeps its first column.
    """
    drops = files.select("file_id", "date1904")
    n = broadcast_rows if broadcast_rows is not None else drops.count()
    sheet = _with_date_system(
        cells.select(*CELL_COLUMNS).filter(F.col("sheet_no") == DATA_SHEET), drops, n
    )
    headers = header_cells(sheet, F.col("date1904"))
    first_col = Window.partitionBy("file_id", "header").orderBy("col_no")
    headers = headers.withColumn("_k", F.row_number().over(first_col)).filter("_k = 1").drop("_k")
    headers = broadcast_if_small(*materialize(headers))
    data = sheet.filter((F.col("row_no") > HEADER_ROW) & (F.col("kind") != "z")).join(
        headers, ["file_id", "col_no"], "inner"
    )
    values = data.select(
        "file_id", "row_no",
        F.struct(
            F.col("header").alias("key"),
            render_cell(F.col("kind"), F.col("text"), F.col("number"), F.col("date1904")).alias("value"),
        ).alias("_e"),
    ).filter(F.col("_e.value").isNotNull())
    rows = values.groupBy("file_id", "row_no").agg(F.map_from_entries(F.collect_list("_e")).alias("cells"))
    frame = _row_frame(file_stats(cells.filter(F.col("sheet_no") == DATA_SHEET)))
    empty = F.create_map().cast("map<string,string>")
    return frame.join(rows, ["file_id", "row_no"], "left").select(
        "file_id", F.col("row_no").alias("source_row"), F.coalesce(F.col("cells"), empty).alias("cells")
    )


# Typed loading ---------------------------------------------------------------

@dataclass(frozen=True)
class SheetSchema:
    """Declared columns of a sheet: source headers, conformed names and types.

    ``extra`` columns are kept when present and never required; a header
    matches one when its conformed form, with runs of '_' collapsed, equals
    the column name.
    """

    declared: Mapping[str, str]  # source header -> conformed column name
    types: Mapping[str, str]  # conformed column name -> Spark type
    extra: Sequence[str] = ()

    @property
    def required(self) -> list[str]:
        return list(self.declared.values())

    @property
    def columns(self) -> list[str]:
        return [*self.required, *self.extra]


def target_column(conformed: Column, schema: SheetSchema) -> Column:
    """The schema column a conformed header maps to, or NULL."""
    out: Column = F.lit(None).cast("string")
    collapsed = F.regexp_replace(conformed, "_+", "_")
    for extra in reversed(list(schema.extra)):
        out = F.when(collapsed == F.lit(extra), F.lit(extra)).otherwise(out)
    return F.when(conformed.isin(*schema.required), conformed).otherwise(out)


def _parse_cells(cells: DataFrame) -> DataFrame:
    """Add each cell's readings once: missing-value flag, and only the reading its
    column's type needs (rendered text, number or date)."""
    kind, text, number, dtype = F.col("kind"), F.col("text"), F.col("number"), F.col("_dtype")
    numeric_kind = kind.isin("n", "d", "b")
    return (
        cells.withColumn("_tok", kind.isin("e", "z") | ((kind == "s") & text.isin(*NULL_TOKENS)))
        .withColumn("_txt", F.when(dtype == "string", render_cell(kind, text, number, F.col("date1904"))))
        .withColumn("_num", F.when(dtype.isin("int", "double"),
                                   F.when(kind == "s", text_number(text)).when(numeric_kind, number)))
        .withColumn("_dt", F.when(dtype == "date",
                                  F.when(kind == "s", text_date(text))
                                  .when(numeric_kind, serial_to_date(number, F.col("date1904")))))
    )


def _typed_value(dtype: str):
    """(canonical text of the typed value, cell is untypeable) for one target type,
    over the readings added by :func:`_parse_cells`."""
    tok, num, dt = F.col("_tok"), F.col("_num"), F.col("_dt")
    if dtype == "string":
        return F.when(~tok, F.col("_txt")), F.lit(False)
    if dtype in ("int", "double"):
        unusable = num.isNull() | F.isnan(num) | (F.abs(num) == F.lit(float("inf")))
        if dtype == "int":
            unusable = unusable | ~fits_int32(num)
            value = F.round(num, 0).cast("long").cast("string")
        else:
            value = num.cast("string")
        bad = ~tok & unusable
        return F.when(~tok & ~unusable, value), bad
    if dtype == "date":
        return F.when(~tok & dt.isNotNull(), F.date_format(dt, "yyyy-MM-dd")), ~tok & dt.isNull()
    raise ValueError(f"unsupported declared type {dtype}")


def _cast_back(value: Column, dtype: str) -> Column:
    if dtype == "date":
        return F.to_date(value, "yyyy-MM-dd")
    return value.cast(dtype)


@dataclass
class LoadResult:
    """Typed rows of loaded files plus per-file status and quarantined cells."""

    rows: DataFrame  # schema columns + other_columns, source_file, source_row (+ file_id)
    files: DataFrame  # file_id, path, dropped_at, status, reasons, bad_cells, rows, header_cells
    rejected_cells: DataFrame  # file_id, row_no, col_no, column, kind, text


def load_workbooks(drops: DataFrame, cells: DataFrame, schema: SheetSchema) -> LoadResult:
    """Type the first sheet of each given drop under ``schema``.

    A file is rejected, loading no rows, when it has no cells, lacks a required
    column, or holds a cell that cannot take its column's type. Columns that the
    schema doesn't know are kept as text in ``other_columns``, by header as written.

    The header map and the per-file status are checkpointed once. The cells of the
    drops' files are read for the headers, for the status, and by whoever writes the
    rows, which stay lazy.
    """
    meta, n = materialize(drops.select("file_id", "path", "dropped_at", "date1904"))
    first, last = meta.agg(F.min("file_id"), F.max("file_id")).first()
    in_scope = _with_date_system(
        cells.select(*CELL_COLUMNS).filter(F.col("file_id").between(F.lit(first), F.lit(last))), meta, n
    )

    # A header that the schema doesn't know never equals one of its column names.
    headers = header_cells(in_scope, F.col("date1904")).withColumn(
        "column", F.coalesce(target_column(conform_header_col(F.col("header")), schema), F.col("header"))
    )
    first_col = Window.partitionBy("file_id", "column").orderBy("col_no")
    type_of = F.create_map(*[x for c in schema.columns for x in (F.lit(c), F.lit(schema.types[c]))])
    col_map, columns = materialize(headers.withColumn("_k", F.row_number().over(first_col)).filter("_k = 1").select(
        "file_id", "col_no", "column", F.coalesce(type_of[F.col("column")], F.lit("string")).alias("_dtype")
    ))
    present = col_map.groupBy("file_id").agg(F.collect_set("column").alias("_present"))
    missing = F.array_except(
        F.array(*[F.lit(c) for c in schema.required]), F.coalesce(F.col("_present"), F.array())
    )

    is_data = (F.col("sheet_no") == DATA_SHEET) & (F.col("row_no") > HEADER_ROW) & (F.col("kind") != "z")
    placed = in_scope.join(broadcast_if_small(col_map, columns), ["file_id", "col_no"], "left")
    value: Column = F.lit(None).cast("string")
    bad: Column = F.lit(False)
    for dtype in sorted(set(schema.types[c] for c in schema.columns)):
        v, b = _typed_value(dtype)
        value = F.when(F.col("_dtype") == F.lit(dtype), v).otherwise(value)
        bad = F.when(F.col("_dtype") == F.lit(dtype), b).otherwise(bad)
    typed = _parse_cells(placed).withColumn("_value", value).withColumn("_bad", is_data & F.coalesce(bad, F.lit(False)))
    stats = file_stats(typed, F.count_if("_bad").alias("bad_cells"))

    rejected_cells = typed.filter("_bad").select(
        "file_id", "row_no", "col_no", "column", "kind",
        F.when(F.col("kind").isin("s", "e"), F.col("text"))
        .otherwise(shortest_decimal_text(F.col("number"))).alias("text"),
    )

    status = (
        meta.join(stats, "file_id", "left")
        .join(present, "file_id", "left")
        .withColumn("bad_cells", F.coalesce(F.col("bad_cells"), F.lit(0)).cast("bigint"))
        .withColumn("unreadable", F.coalesce(F.col("cells"), F.lit(0)) == 0)
        .withColumn("missing", F.when(F.col("unreadable"), F.array().cast("array<string>")).otherwise(missing))
        .withColumn(
            "reasons",
            F.array_sort(F.array_compact(F.array(
                F.when(F.col("unreadable"), F.lit("unreadable")),
                F.when(~F.col("unreadable") & (F.size("missing") > 0), F.lit("missing column")),
                F.when(F.col("bad_cells") > 0, F.lit("bad value")),
            ))),
        )
        .withColumn("status", F.when(F.size("reasons") > 0, F.lit("rejected")).otherwise(F.lit("loaded")))
        .withColumn("header_cells", F.coalesce(F.col("header_cells"), F.lit(0)).cast("int"))
        .withColumn(
            "rows",
            F.when((F.col("status") == "loaded") & (F.col("last_row") >= 2), F.col("last_row") - 1)
            .otherwise(F.lit(0)).cast("bigint"),
        )
        .select("file_id", "path", "dropped_at", "status", "reasons", "missing", "bad_cells",
                "rows", "header_cells", "last_row")
    )
    status, _ = materialize(status)

    loaded = status.filter(F.col("status") == "loaded").select("file_id", "path", "dropped_at", "last_row")
    frame = _row_frame(loaded)
    # Missing values are left out of the lists: a filter on the rows would type each cell twice.
    entries = typed.filter(is_data & F.col("column").isNotNull()).select(
        "file_id", "row_no", F.struct(F.col("column").alias("key"), F.col("_value").alias("value")).alias("_e")
    )
    filled = F.filter(F.collect_list("_e"), lambda e: e["value"].isNotNull())
    per_row = entries.groupBy("file_id", "row_no").agg(F.map_from_entries(filled).alias("_m"))
    others = F.map_filter("_m", lambda name, _: ~name.isin(*schema.columns))
    rows = (
        frame.join(per_row, ["file_id", "row_no"], "left")
        .join(broadcast_if_small(loaded.select("file_id", "path", "dropped_at"), n), "file_id", "inner")
        .select(
            *[_cast_back(F.col("_m").getItem(c), schema.types[c]).alias(c) for c in schema.columns],
            F.coalesce(others, F.create_map().cast("map<string,string>")).alias("other_columns"),
            F.col("path").alias("source_file"),
            F.col("row_no").cast("int").alias("source_row"),
            "file_id",
            "dropped_at",
        )
    )
    return LoadResult(rows=rows, files=status, rejected_cells=rejected_cells)
