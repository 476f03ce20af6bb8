"""Made-up workbooks as catalogue and cell tables, for tests that need their own."""

from __future__ import annotations

import datetime as dt

FILES = "file_id long, path string, file_name string, dropped_at timestamp, modified_at timestamp, size_bytes long, date1904 boolean, sheet_names array<string>, channel string"
CELLS = "file_id long, sheet_no int, row_no int, col_no int, kind string, text string, number double, formula string"
DEFAULTS = {"retailer": "Shop", "retailer_id": 7, "invoice_date": 45000, "region": "West", "state": "S", "city": "C", "product": "Tent",
            "price_per_unit": 10, "units_sold": 2, "total_sales": 20, "operating_profit": 5, "operating_margin": 0.25, "sales_method": "Online"}


def utc(year: int, month: int, day: int, hour: int = 12, minute: int = 0) -> dt.datetime:
    return dt.datetime(year, month, day, hour, minute, tzinfo=dt.timezone.utc)
