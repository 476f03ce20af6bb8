"""Quality reports against reference SQL, plus brute-force checks of the approximate parts."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from starmold.functions.text import fold_text
from starmold.plans import quality
from tests.oracle import assert_same_rows

QUERIES = [
    "duplicate_source_rows", "state_region_fanout", "revenue_conservation_check",
    "retailer_id_conflicts", "city_name_collisions", "name_variant_groups", "product_name_typos",
    "product_price_history", "referential_integrity_check", "null_member_report",
    "sales_arithmetic_check", "raw_table_scan", "raw_column_profile",
]


@pytest.mark.parametrize("name", QUERIES)
def test_matches_reference_sql(spark, odd_dir, name):
    df = getattr(quality, name)(spark, odd_dir)
    assert_same_rows(df, odd_dir, getattr(quality, name.upper() + "_SQL"))


def test_rows_with_wrong_sums_are_stored_apart(spark, scratch_dir):
    # Made-up rows: right, wrong sales, wrong profit, and no price to compare with.
    rows = [(1, 5, 2, 10, 3, 0.3), (2, 5, 2, 11, 3, 0.3), (3, 5, 2, 10, 9, 0.3), (4, None, 2, 10, 3, 0.3)]
    raw = spark.createDataFrame(rows, "source_row int, price_per_unit int, units_sold int, total_sales int, operating_profit int, operating_margin double")
    for name, own, expected in (("some", raw, [2, 3]), ("clean", raw.filter("source_row = 1"), []), ("none", raw.filter("false"), [])):
        split = quality.write_arithmetic_split(own, f"{scratch_dir}/{name}")
        assert sorted(r.source_row for r in split.filter("has_mismatch").collect()) == expected
        assert split.count() == own.count()
    stored = spark.read.parquet(f"{scratch_dir}/some/has_mismatch=true")
    assert {(r.source_row, r.total_mismatch, r.profit_mismatch) for r in stored.collect()} == {(2, True, False), (3, False, True)}


def _levenshtein(a: str, b: str) -> int:
    prev = list(range(len(b) + 1))
    for i, ca in enumerate(a, 1):
        cur = [i]
        for j, cb in enumerate(b, 1):
            cur.append(min(prev[j] + 1, cur[j - 1] + 1, prev[j - 1] + (ca != cb)))
        prev = cur
    return prev[-1]


def test_typo_pairs_equal_brute_force(spark):
    # Made-up product names: case and space variants, one and two edits, and a far name.
    names = ["Trail Shoe", "trail shoe ", "Trail Shoes", "Trial Shoe", "Trail Sho", "Tent", "Tant",
             "Cap", "Caps", "Hat", "Backpack XL"]
    raw = spark.createDataFrame([(n,) for n in names for _ in range(2)], "product string")
    got = {(r.name_a, r.name_b, r.distance) for r in quality.product_name_typos_of(raw).collect()}
    want = set()
    for a in names:
        for b in names:
            if a < b:
                fa, fb = fold_text(a), fold_text(b)
                d = _levenshtein(fa, fb)
                if fa != fb and 1 <= d <= 2:
                    want.add((a, b, d))
    assert got == want


def test_profile_counts_every_column(spark, odd_dir):
    prof = quality.raw_column_profile(spark, odd_dir)
    raw = spark.read.parquet(f"{odd_dir}/invoice_rows.parquet")
    assert prof.count() == 16
    row = prof.filter("column_name = 'region'").first()
    assert row["nulls"] == raw.filter(F.col("region").isNull()).count()
    assert row["distinct_values"] == raw.select("region").dropna().distinct().count()
    assert row["rows"] == raw.count()
