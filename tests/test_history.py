"""The history of all drops, what resent workbooks changed, and what was known when."""

from __future__ import annotations

import pytest

from starmold.plans import history
from tests.made_up_workbooks import utc
from tests.oracle import assert_same_rows

QUERIES = ["raw_audit_trail", "resend_revenue_changes", "revenue_as_known", "version_at_closing"]


@pytest.mark.parametrize("name", QUERIES)
def test_matches_reference_sql(spark, large_dir, name):
    assert assert_same_rows(getattr(history, name)(spark, large_dir), large_dir, getattr(history, name.upper() + "_SQL")) > 0


@pytest.mark.parametrize("name", QUERIES)
def test_matches_reference_sql_odd(spark, odd_dir, name):
    assert_same_rows(getattr(history, name)(spark, odd_dir), odd_dir, getattr(history, name.upper() + "_SQL"))


def _same(a, b) -> bool:
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def _drops():
    """Made-up drops: one path sent four times (once unreadable, once unchanged), another once."""
    first = [{"total_sales": 20}, {"total_sales": None}, {"invoice_date": None, "total_sales": 3}]
    return [(1, "a.xlsx", utc(2023, 3, 20), first), (2, "a.xlsx", utc(2023, 3, 25), None), (3, "a.xlsx", utc(2023, 5, 1, 0), first),
            (4, "a.xlsx", utc(2023, 5, 2), first), (5, "a.xlsx", utc(2023, 6, 2), [{"total_sales": 50, "invoice_date": 45040}]), (6, "b.xlsx", utc(2023, 4, 2), [{}])]
