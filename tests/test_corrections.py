"""Landing order, channel health, price changes and NULL members on rows with known answers."""

import datetime as dt

from pyspark.sql import functions as F

from starmold.plans import incremental, quality
from starmold.plans.sales_model import RAW_SCHEMA
from starmold.streaming import arrival


def test_watermark_follows_the_order_of_landing(spark):
    day = dt.date
    # Made-up rows: the third workbook holds a row from January, long after June was seen.
    rows = [(1, dt.datetime(2024, 6, 1), day(2024, 6, 1), 5), (2, dt.datetime(2024, 6, 20), day(2024, 6, 15), 7),
            (3, dt.datetime(2024, 7, 2), day(2024, 1, 9), 100), (3, dt.datetime(2024, 7, 2), day(2024, 5, 1), 9)]
    frame = spark.createDataFrame(rows, "file_id long, dropped_at timestamp, invoice_date date, total_sales int")
    expected = {day(2024, 6, 1): (1, 5), day(2024, 6, 15): (1, 7), day(2024, 5, 1): (1, 9)}
    for parts in (1, 4):
        out = arrival.daily_revenue_in_drop_order(frame.repartition(parts)).collect()
        assert {r.invoice_date: (r.rows, r.revenue) for r in out} == expected


def _raw(spark, rows):
    names = [f.split()[0] if isinstance(f, str) else f[0] for f in RAW_SCHEMA] if isinstance(RAW_SCHEMA, (list, tuple)) else RAW_SCHEMA.names
    types = spark.createDataFrame([], ", ".join(f"{n} {t}" for n, t in RAW_SCHEMA) if isinstance(RAW_SCHEMA, (list, tuple)) else RAW_SCHEMA).schema
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], types)


def test_price_changes(spark):
    rows = [dict(product="a", price_per_unit=p, units_sold=u, source_file="f", source_row=i)
            for i, (p, u) in enumerate([(10, 1), (12, 2), (None, 5), (9, None)], 2)]
    rows += [dict(product=None, price_per_unit=None, units_sold=3, source_file="f", source_row=8),
             dict(product=None, price_per_unit=4, units_sold=3, source_file="f", source_row=9)]
    out = {r[0]: tuple(r)[1:] for r in quality.price_change_impact_of(_raw(spark, rows)).collect()}
    assert out == {"a": (10, 34, 30, 4), None: (None, 12, None, None)}


def test_null_and_empty_members_do_not_drift_into_each_other(spark):
    rows = [dict(product=p, source_file="f", source_row=i) for i, p in enumerate([None, "", "x"], 2)]
    raw = _raw(spark, rows)
    later = raw.limit(0).withColumns({"dropped_at": F.lit(None).cast("timestamp"), "file_id": F.lit(None).cast("long")})
    assert incremental.key_drift_of(raw, later).count() == 0
