"""Header and value conforming: names, missing-value tokens and typed casts.

All functions return Spark Columns (JVM-side, inside whole-stage codegen) or
work on plain header strings on the driver; header lists are tiny.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# Source headers of the sales sheet, in declared order, with the conformed
# column name each one maps to. "Operating Proft" is the sheet's own spelling.
SALES_HEADERS: dict[str, str] = {
    "Retailer": "retailer",
    "Retailer ID": "retailer_id",
    "Invoice Date": "invoice_date",
    "Region": "region",
    "State": "state",
    "City": "city",
    "Product": "product",
    "Price per Unit": "price_per_unit",
    "Units Sold": "units_sold",
    "Total Sales": "total_sales",
    "Operating Proft": "operating_profit",
    "Operating Margin": "operating_margin",
    "Sales Method": "sales_method",
}

# Exact-match header repairs applied before the generic normalisation.
HEADER_REPAIRS: dict[str, str] = {"Operating Proft": "operating_profit"}

# Cell texts read as missing values (the spreadsheet reader's defaults used by
# the workbook loader), compared exactly.
NULL_TOKENS: tuple[str, ...] = ("", "NA", "N/A", "n/a", "NULL", "null", "None", "nan", "#N/A")


def conform_header(name: str, repairs: Mapping[str, str] = HEADER_REPAIRS) -> str:
    """Exact repair first, else strip, lower-case and turn each space into '_'."""
    if name in repairs:
        return repairs[name]
    return name.strip().lower().replace(" ", "_")


def conform_header_col(col: Column, repairs: Mapping[str, str] = HEADER_REPAIRS) -> Column:
    """Column form of :func:`conform_header`, for header cells stored as rows."""
    generic = F.replace(F.lower(F.btrim(col)), F.lit(" "), F.lit("_"))
    out = generic
    for raw, fixed in repairs.items():
        out = F.when(col == F.lit(raw), F.lit(fixed)).otherwise(out)
    return out


def conform_names(columns: Iterable[str], repairs: Mapping[str, str] = HEADER_REPAIRS) -> list[str]:
    """Conform a list of headers, failing when two headers collide."""
    names = [conform_header(c, repairs) for c in columns]
    seen: dict[str, int] = {}
    for n in names:
        seen[n] = seen.get(n, 0) + 1
    dupes = sorted(n for n, k in seen.items() if k > 1)
    if dupes:
        raise ValueError(f"headers conform to the same column name: {dupes}")
    return names


def null_tokens(col: Column, tokens: Iterable[str] = NULL_TOKENS) -> Column:
    """NULL when the text is one of the missing-value tokens, else the text."""
    return F.when(~col.isin(*tokens), col)


def to_int32(col: Column) -> Column:
    """Round half away from zero and cast to int; NULL when outside 32 bits or NaN."""
    r = F.round(col.cast("double"), 0)
    ok = (~F.isnan(r)) & (r >= F.lit(-2147483648.0)) & (r <= F.lit(2147483647.0))
    return F.when(ok, r.cast("int"))


def fits_int32(col: Column) -> Column:
    """True when the rounded value fits 32 bits."""
    r = F.round(col.cast("double"), 0)
    return (~F.isnan(r)) & (r >= F.lit(-2147483648.0)) & (r <= F.lit(2147483647.0))


# A plain decimal number, optionally signed, with an optional exponent.
NUMBER_PATTERN = r"^\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*$"
# An ISO calendar date, optionally followed by a time part.
ISO_DATE_PATTERN = r"^\s*\d{4}-\d{2}-\d{2}([T ][0-9:.]+)?\s*$"


def text_number(col: Column) -> Column:
    """Parse number text to double; NULL when the text is not a plain number."""
    return F.when(col.rlike(NUMBER_PATTERN), F.btrim(col).cast("double"))


def text_date(col: Column) -> Column:
    """Parse ISO date text (a time part is ignored); NULL when not a valid date."""
    return F.when(
        col.rlike(ISO_DATE_PATTERN), F.try_to_date(F.substring(F.btrim(col), 1, 10), "yyyy-MM-dd")
    )


#: 0001-01-01 and 9999-12-31 as days since 1970-01-01.
FIRST_DAY, LAST_DAY = -719162, 2932896
#: Day 0 of the two date systems, 1904-01-01 and 1899-12-30, as days since 1970-01-01.
DAY_ZERO_1904, DAY_ZERO_1900 = -24107, -25569


def serial_to_date(serial: Column, date1904: Column) -> Column:
    """A spreadsheet day serial to a date, in the 1900 or the 1904 date system; NULL outside the years 1 to 9999."""
    day = F.floor(serial).cast("double") + F.when(date1904, DAY_ZERO_1904).otherwise(DAY_ZERO_1900)
    return F.when(serial.between(-1e7, 1e7) & day.between(FIRST_DAY, LAST_DAY), F.date_from_unix_date(day.cast("int")))


def utc_date(moment: Column) -> Column:
    """The calendar date of a timestamp in UTC, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(moment) / 86400).cast("int"))


def shortest_decimal_text(col: Column) -> Column:
    """Render a double as its shortest round-trip decimal, without exponent;
    whole numbers have no decimal point."""
    java = col.cast("string")
    whole_text = F.coalesce(col.try_cast("decimal(38,0)").cast("string"), java)
    # Java prints 1.0E-4-style text below 1e-3; expand it through a decimal.
    expanded = F.regexp_replace(
        F.regexp_replace(java.try_cast("decimal(38,30)").cast("string"), r"0+$", ""), r"\.$", ""
    )
    fraction_text = F.when(java.contains("E"), F.coalesce(expanded, java)).otherwise(java)
    return (
        F.when(col.isNull(), F.lit(None).cast("string"))
        .when(F.isnan(col) | (F.abs(col) == F.lit(float("inf"))), java)
        .when(col == F.floor(col), whole_text)
        .otherwise(fraction_text)
    )
