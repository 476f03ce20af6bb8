"""Approximate and sampled measures over the raw layer.

Sketches keep the shuffle small when groups are huge: a theta sketch per
month instead of a (month, product) distinct, quantile sketches per product
instead of sorting every product's rows.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmold.plans.publish import Warehouse, publish_set
from starmold.plans.sales_model import raw_sales
from starmold.session import scratch_path

#: Size of a theta sketch as a power of two; counts below it are exact.
SKETCH_BITS = 14


def approx_distinct_products_by_month_of(raw: DataFrame) -> DataFrame:
    """Distinct products per (year, month) from one theta sketch a month.

    Sketches skip empty strings, so each name gets a character in front.
    """
    sketch = F.theta_sketch_agg(F.concat(F.lit("="), F.col("product")), SKETCH_BITS)
    return raw.groupBy(F.year("invoice_date").cast("int").alias("year"), F.month("invoice_date").cast("int").alias("month")).agg(
        F.theta_sketch_estimate(sketch).cast("bigint").alias("products"))


#: Where a product is sold: the columns whose combinations count as distribution points.
POINT_COLUMNS = ("retailer_id", "state", "city", "product")
MONTHLY_POINTS = "monthly_points"


def _point(columns=POINT_COLUMNS) -> Column:
    """One number for each combination of exact values, where NULL is a value of its own."""
    return F.xxhash64(*(part for c in columns for part in (F.col(c).isNull(), c)))


def summarise_months(spark: SparkSession, warehouse: Warehouse, raw: DataFrame) -> int:
    """Store a row count and a sketch of distribution points for every month that has none yet.

    Returns the number of months added. Stored months are neither read again nor changed.
    """
    rows = raw.filter(F.col("invoice_date").isNotNull()).withColumn("month", F.trunc("invoice_date", "month"))
    if MONTHLY_POINTS in warehouse.current(spark, "processed").tables:
        known = [r.month for r in warehouse.read(spark, "processed", MONTHLY_POINTS).select("month").collect()]  # one row a month
        rows = rows.filter(~F.col("month").isin(known))
    months = rows.groupBy("month").agg(F.count(F.lit(1)).alias("rows"), F.theta_sketch_agg(_point(), SKETCH_BITS).alias("points"))
    return publish_set(spark, warehouse, "processed", {MONTHLY_POINTS: months}, [MONTHLY_POINTS], add_as=uuid.uuid4().hex)[MONTHLY_POINTS]


def distribution_points_of(months: DataFrame) -> DataFrame:
    """Rows and estimated distribution points of every period, from the months' stored summaries.

    A period's points are its months' sketches joined, so a point that sold in several months
    counts once. From each first month on, one running union serves all last months.
    """
    starts = F.collect_list("month").over(Window.partitionBy(F.lit(0)).orderBy("month"))  # one row a month
    upto = Window.partitionBy("from_month").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    return months.withColumn("starts", starts).withColumn("from_month", F.explode("starts")).select(
        "from_month", F.col("month").alias("to_month"), F.sum("rows").over(upto).cast("bigint").alias("rows"),
        F.theta_sketch_estimate(F.theta_union_agg("points", SKETCH_BITS).over(upto)).cast("bigint").alias("points"))


def approx_units_quantiles_of(raw: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Median, 90th and 99th percentile of units per product from a quantile sketch.

    Rank error is at most 1/accuracy of each product's row count.
    """
    q = F.percentile_approx("units_sold", [0.5, 0.9, 0.99], accuracy)
    return (
        raw.filter(F.col("units_sold").isNotNull())
        .groupBy(F.col("product").alias("product_name"))
        .agg(F.count(F.lit(1)).alias("rows"), q.alias("_q"))
        .select("product_name", F.col("rows").cast("bigint"),
                F.col("_q")[0].cast("int").alias("p50"), F.col("_q")[1].cast("int").alias("p90"),
                F.col("_q")[2].cast("int").alias("p99"))
    )


def approx_heavy_cities_of(raw: DataFrame, share: float = 0.01) -> DataFrame:
    """(state, city) groups holding at least ``share`` of all raw rows.

    Counting is a hash aggregate with map-side combine: each task sends one
    partial count per group it saw, so a hot city costs no more than a cold
    one, and the output has one row per group. The counts are therefore exact,
    well inside any estimate tolerance.
    """
    per_city = raw.groupBy(F.col("state").alias("state_name"), F.col("city").alias("city_name")).agg(
        F.count(F.lit(1)).alias("rows_estimate")
    )
    total = per_city.agg(F.sum("rows_estimate")).scalar()
    return per_city.filter(F.col("rows_estimate") >= total * F.lit(share)).select(
        "state_name", "city_name", F.col("rows_estimate").cast("bigint")
    )


def sampled_revenue_by_region_of(raw: DataFrame, fraction: float = 0.01, seed: int = 17) -> DataFrame:
    """Revenue per region estimated from a uniform Bernoulli row sample."""
    scale = 1.0 / fraction
    return (
        raw.sample(withReplacement=False, fraction=fraction, seed=seed)
        .groupBy(F.col("region").alias("region_name"))
        .agg(
            F.count(F.lit(1)).alias("sample_rows"),
            F.sum("total_sales").alias("_s"),
        )
        .select("region_name", F.col("sample_rows").cast("bigint"),
                F.round(F.col("_s") * F.lit(scale)).cast("bigint").alias("revenue_estimate"))
    )


def approx_distinct_products_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct products sold per month."""
    return approx_distinct_products_by_month_of(raw_sales(spark, tables_dir))


def approx_units_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated median, 90th and 99th percentile of units per product."""
    return approx_units_quantiles_of(raw_sales(spark, tables_dir))


def approx_heavy_cities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cities holding at least 1% of raw rows."""
    return approx_heavy_cities_of(raw_sales(spark, tables_dir))


def sampled_revenue_by_region(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw revenue per region from a 1% row sample."""
    return sampled_revenue_by_region_of(raw_sales(spark, tables_dir))


# Exact reference statements (DuckDB): the tolerances are checked against these.
APPROX_DISTINCT_PRODUCTS_BY_MONTH_EXACT_SQL = """
SELECT CAST(year(invoice_date) AS INTEGER) AS year, CAST(month(invoice_date) AS INTEGER) AS month,
       CAST(COUNT(DISTINCT product) AS BIGINT) AS products
FROM invoice_rows GROUP BY 1, 2"""
def distribution_points_by_period(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many retailer, city and product combinations sold in any period of months."""
    warehouse = Warehouse(scratch_path(spark, "warehouse"))
    summarise_months(spark, warehouse, raw_sales(spark, tables_dir))
    return distribution_points_of(warehouse.read(spark, "processed", MONTHLY_POINTS))


APPROX_HEAVY_CITIES_EXACT_SQL = """
SELECT state AS state_name, city AS city_name, CAST(COUNT(*) AS BIGINT) AS rows_estimate
FROM invoice_rows GROUP BY 1, 2
HAVING COUNT(*) >= 0.01 * (SELECT COUNT(*) FROM invoice_rows)"""
