"""The cleaned sales table and its reports: reference SQL, laws and made-up rows."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from starmold.functions.text import fold_text
from starmold.plans import processed
from starmold.plans.publish import Warehouse
from starmold.plans.quality import NAME_ATTRIBUTES
from starmold.plans.sales_model import RAW_SCHEMA
from tests.oracle import assert_same_rows

QUERIES = ["sales_processed", "selling_streaks", "revenue_change_drivers", "missing_amounts_filled"]
SCHEMA = ", ".join(f"{c} {t}" for c, t in RAW_SCHEMA)


def _raw(spark, *rows: dict):
    """Made-up raw rows; columns not given are NULL."""
    names = [c for c, _ in RAW_SCHEMA]
    return spark.createDataFrame([tuple({"source_file": "f", "source_row": n + 2, **r}.get(c) for c in names) for n, r in enumerate(rows)], SCHEMA)


@pytest.mark.parametrize("name", QUERIES)
def test_matches_reference_sql(spark, medium_dir, name):
    assert assert_same_rows(getattr(processed, name)(spark, medium_dir), medium_dir, getattr(processed, name.upper() + "_SQL")) > 0


@pytest.mark.parametrize("name", QUERIES)
def test_matches_reference_sql_odd(spark, odd_dir, name):
    assert_same_rows(getattr(processed, name)(spark, odd_dir), odd_dir, getattr(processed, name.upper() + "_SQL"))


def test_most_frequent_spelling_wins(spark):
    names = ["Café", "Café ", "CAFÉ", "CAFÉ", " CAFÉ", "Tent", "TENT", None, " "]
    raw = _raw(spark, *({"product": n} for n in names))
    got = [r.product for r in processed.with_standard_names(raw).orderBy("source_row").collect()]
    assert got == ["CAFÉ"] * 5 + ["TENT"] * 2 + [None, ""]


def test_cleaning_twice_changes_nothing(spark, medium_dir, scratch_dir):
    raw = spark.read.parquet(f"{medium_dir}/invoice_rows.parquet")
    warehouse = Warehouse(scratch_dir)
    once = processed.publish_processed(spark, raw, warehouse)
    again = processed.with_standard_names(once)
    assert processed.standard_spellings(once).count() == 0
    assert again.exceptAll(once).count() == 0 and once.count() == again.count() == raw.count()
    sums = [F.sum(c) for c in ("units_sold", "total_sales", "operating_profit")]
    assert once.agg(*sums).first() == raw.agg(*sums).first()
    for name in NAME_ATTRIBUTES:
        values = [r[0] for r in once.select(name).dropna().distinct().collect()]
        assert len({fold_text(v) for v in values}) == len(values)


def test_streaks_and_gaps_fill_the_time_between_first_and_last_sale(spark, medium_dir):
    streaks = processed.selling_streaks(spark, medium_dir).toPandas()
    assert not (streaks.gap_before == 0).any()
    for _, own in streaks.groupby("product", dropna=False):
        span = (own.last_date.max() - own.first_date.min()).days + 1
        assert own.days.sum() + own.gap_before.sum() == span and own.gap_before.isna().sum() == 1


def test_streaks_on_made_up_days(spark):
    day = lambda n: dt.date(2024, 2, 27) + dt.timedelta(days=n)
    rows = [{"product": "a", "invoice_date": day(n), "units_sold": u} for n, u in [(0, 1), (1, 2), (1, 2), (2, 5), (3, 0), (5, 1), (9, None)]]
    got = processed.selling_streaks_of(_raw(spark, *rows, {"product": None, "invoice_date": day(0), "units_sold": 4}, {"product": "b", "units_sold": 4})).collect()
    assert sorted(tuple(r) for r in got if r.product) == [("a", day(0), day(2), 3, 10, None), ("a", day(5), day(5), 1, 1, 2)]
    assert [tuple(r) for r in got if not r.product] == [(None, day(0), day(0), 1, 4, None)]


def test_effects_add_up(spark, medium_dir):
    rows = processed.revenue_change_drivers(spark, medium_dir).collect()
    for r in rows:
        assert abs(r.volume_effect + r.price_effect + r.range_effect - (r.revenue - r.prior_revenue)) < 0.01
    steady = _raw(spark, *({"product": "a", "invoice_date": dt.date(y, 1, 1), "units_sold": n, "total_sales": 7 * n} for y, n in ((2020, 3), (2021, 9))))
    (only,) = processed.revenue_change_drivers_of(steady).collect()
    assert (only.volume_effect, only.price_effect, only.range_effect) == (42.0, 0.0, 0.0)


def test_fills_match_a_plain_loop(spark):
    """Made-up rows with ties, repeated dates and missing values."""
    import random

    rng = random.Random(3)
    pick = lambda *values: rng.choice(values)
    rows = [{"product": pick("a", "b", "b ", None), "invoice_date": pick(None, *(dt.date(2024, 1, d) for d in range(1, 9))), "price_per_unit": pick(None, 3, 4, 5, 6),
             "units_sold": pick(None, 0, 2, 3), "total_sales": pick(None, None, 100), "operating_profit": pick(None, None, 7),
             "operating_margin": pick(None, 0.25, -0.5, float("nan"), float("inf")), "source_file": pick("x", "y"), "source_row": n} for n in range(250)]
    got = {r.source_row: r for r in processed.missing_amounts_filled_of(_raw(spark, *rows)).collect()}
    assert len(got) == len(rows)
    for r in rows:
        earlier = [e for e in rows if r["product"] and r["invoice_date"] and e["product"] == r["product"] and e["invoice_date"]
                   and e["invoice_date"] < r["invoice_date"] and e["price_per_unit"] is not None]
        force = max(earlier, key=lambda e: (e["invoice_date"], e["source_file"], e["source_row"]))["price_per_unit"] if earlier else None
        price = force if r["price_per_unit"] is None else r["price_per_unit"]
        sales = r["total_sales"] if r["total_sales"] is not None else None if None in (price, r["units_sold"]) else price * r["units_sold"]
        profit = r["operating_profit"]
        if profit is None and sales is not None and r["operating_margin"] in (0.25, -0.5):
            exact = sales * r["operating_margin"]
            profit = int(abs(exact) + 0.5) * (1 if exact > 0 else -1)
        new = {"price_per_unit": price, "total_sales": sales, "operating_profit": profit}
        out = got[r["source_row"]]
        assert (out.price_in_force, out.filled) == (force, sorted(c for c, v in new.items() if r[c] is None and v is not None))
        assert all(out[c] == v for c, v in new.items())
