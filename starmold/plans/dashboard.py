"""Dashboard metrics and reporting measures over the sales model.

An order is one fact row; revenue sums total_sales, skipping NULLs, and is
NULL when no value exists. Every measure aggregates the fact on its surrogate
keys first (partial aggregation happens before the shuffle) and only then
joins the small dimensions to attach names, so no fact-sized join is planned.
Names compare exactly and NULL members form their own groups.

Each ``(spark, tables_dir)`` function builds the model from the raw layer in
``tables_dir`` without numbering the fact: these measures do not read
transaction_id, so the numbering shuffle is skipped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmold.plans.sales_model import SALES_MODEL_SQL, SalesModel, build_model, raw_sales


def _model(spark: SparkSession, tables_dir: str, keys=(), dimensions=()) -> SalesModel:
    """The parts of the model a measure reads: the fact without transaction_id,
    with only the listed foreign keys, and the listed dimensions."""
    return build_model(raw_sales(spark, tables_dir), numbered=False, keys=keys, dimensions=dimensions)


def _orders() -> Column:
    return F.count(F.lit(1)).alias("orders")


def _revenue() -> Column:
    return F.sum("total_sales").cast("bigint").alias("revenue")


def _year_month(date_col: str = "invoice_date") -> list[Column]:
    return [F.year(date_col).cast("int").alias("year"), F.month(date_col).cast("int").alias("month")]


def _desc_nulls_last(col: str) -> Column:
    return F.col(col).desc_nulls_last()


def _asc_nulls_last(col: str) -> Column:
    return F.col(col).asc_nulls_last()


def _geography(model: SalesModel) -> DataFrame:
    """city_id -> city_name, state_id, state_name (small: one row per city)."""
    return model.city.join(
        model.state.select("state_id", "state_name"), "state_id", "left"
    ).select("city_id", "city_name", "state_id", "state_name")


# Four headline metrics -----------------------------------------------------

def orders_total_of(model: SalesModel) -> DataFrame:
    return model.fact.agg(_orders())


def revenue_total_of(model: SalesModel) -> DataFrame:
    return model.fact.agg(_revenue())


def avg_units_sold_of(model: SalesModel) -> DataFrame:
    return model.fact.agg(F.avg("units_sold").cast("double").alias("avg_units_sold"))


def _orders_by_method(model: SalesModel) -> DataFrame:
    per_id = model.fact.groupBy("sales_method_id").agg(_orders())
    return per_id.join(model.sales_method, "sales_method_id", "left").select("method_name", "orders")


def best_sales_method_of(model: SalesModel) -> DataFrame:
    return (
        _orders_by_method(model)
        .orderBy(F.col("orders").desc(), _asc_nulls_last("method_name"))
        .limit(1)
    )


def dashboard_metrics_of(model: SalesModel) -> DataFrame:
    """All four metrics from one aggregate of the fact by sales method."""
    per_method = (
        model.fact.groupBy("sales_method_id")
        .agg(
            _orders(),
            F.sum("total_sales").alias("_rev"),
            F.sum("units_sold").alias("_units"),
            F.count("units_sold").alias("_units_n"),
        )
        .join(model.sales_method, "sales_method_id", "left")
    )
    best = F.min_by(
        F.struct("method_name", "orders"),
        F.struct((-F.col("orders")).alias("o"), F.col("method_name").isNull().alias("n"),
                 F.col("method_name").alias("m")),
    )
    return per_method.agg(
        F.coalesce(F.sum("orders"), F.lit(0)).cast("bigint").alias("orders"),
        F.sum("_rev").cast("bigint").alias("revenue"),
        (F.sum("_units") / F.sum("_units_n")).cast("double").alias("avg_units_sold"),
        best.alias("_best"),
    ).select(
        "orders", "revenue", "avg_units_sold",
        F.col("_best.method_name").alias("best_method"),
        F.col("_best.orders").cast("bigint").alias("best_method_orders"),
    )


# Charts ----------------------------------------------------------------------

def revenue_by_month_of(model: SalesModel) -> DataFrame:
    return (
        model.fact.groupBy(*_year_month())
        .agg(_revenue())
        .orderBy(_asc_nulls_last("year"), _asc_nulls_last("month"))
    )


def sales_by_region_of(model: SalesModel) -> DataFrame:
    per_id = model.fact.groupBy("region_id").agg(_revenue())
    return per_id.join(model.region, "region_id", "left").select("region_name", "revenue")


def _revenue_by_product(model: SalesModel) -> DataFrame:
    per_id = model.fact.groupBy("product_id").agg(_revenue())
    return per_id.join(model.product, "product_id", "left").select("product_name", "revenue")


def top_products_by_sales_of(model: SalesModel, n: int = 5) -> DataFrame:
    return (
        _revenue_by_product(model)
        .orderBy(_desc_nulls_last("revenue"), _asc_nulls_last("product_name"))
        .limit(n)
    )


# Breakdowns ------------------------------------------------------------------

def revenue_by_state_of(model: SalesModel) -> DataFrame:
    per_city = model.fact.groupBy("city_id").agg(
        F.count(F.lit(1)).alias("_n"), F.sum("total_sales").alias("_rev")
    )
    per_state = (
        per_city.join(model.city.select("city_id", "state_id"), "city_id", "left")
        .groupBy("state_id")
        .agg(F.sum("_n").cast("bigint").alias("orders"), F.sum("_rev").cast("bigint").alias("revenue"))
    )
    return (
        per_state.join(model.state, "state_id", "left")
        .join(model.region, "region_id", "left")
        .select("state_id", "state_name", "region_name", "orders", "revenue")
    )


def revenue_by_city_of(model: SalesModel) -> DataFrame:
    per_city = model.fact.groupBy("city_id").agg(
        _orders(), _revenue(), F.sum("units_sold").cast("bigint").alias("units")
    )
    return per_city.join(_geography(model), "city_id", "left").select(
        "city_id", "city_name", "state_name", "orders", "revenue", "units"
    )


def revenue_by_retailer_of(model: SalesModel) -> DataFrame:
    return model.fact.groupBy("retailer_id").agg(
        _orders(),
        _revenue(),
        F.sum("units_sold").cast("bigint").alias("units"),
        F.sum("operating_profit").cast("bigint").alias("profit"),
    )


def revenue_by_retailer_name_of(model: SalesModel) -> DataFrame:
    """Fact joined to the retailer table on its id; an id with two names counts twice."""
    per_id = model.fact.groupBy("retailer_id").agg(_orders(), _revenue())
    ids = per_id.select(F.col("retailer_id").alias("_rid"), "orders", "revenue")
    return (
        model.retailer.join(ids, F.col("retailer_id").eqNullSafe(F.col("_rid")), "left")
        .select(
            "retailer_id", "retailer_name",
            F.coalesce(F.col("orders"), F.lit(0)).cast("bigint").alias("orders"), "revenue",
        )
    )


def monthly_revenue_by_method_of(model: SalesModel) -> DataFrame:
    per_id = model.fact.groupBy(*_year_month(), "sales_method_id").agg(_orders(), _revenue())
    return per_id.join(model.sales_method, "sales_method_id", "left").select(
        "year", "month", "method_name", "orders", "revenue"
    )


def top_products_per_region_of(model: SalesModel, n: int = 3) -> DataFrame:
    per_ids = model.fact.groupBy("region_id", "product_id").agg(_revenue())
    named = (
        per_ids.join(model.region, "region_id", "left")
        .join(model.product.select("product_id", "product_name"), "product_id", "left")
    )
    rank = F.row_number().over(
        Window.partitionBy("region_name").orderBy(
            _desc_nulls_last("revenue"), _asc_nulls_last("product_name")
        )
    )
    return (
        named.withColumn("rank", rank.cast("int"))
        .filter(F.col("rank") <= n)
        .select("region_name", "rank", "product_name", "revenue")
    )


def revenue_yoy_by_month_of(model: SalesModel) -> DataFrame:
    monthly = (
        model.fact.filter(F.col("invoice_date").isNotNull())
        .groupBy(*_year_month())
        .agg(_revenue())
    )
    prior = monthly.select(
        (F.col("year") + 1).alias("_y"), F.col("month").alias("_m"),
        F.col("revenue").alias("prior_revenue"),
    )
    growth = F.when(
        F.col("prior_revenue").isNotNull() & (F.col("prior_revenue") != 0)
        & F.col("revenue").isNotNull(),
        F.col("revenue") / F.col("prior_revenue") - 1,
    ).cast("double")
    return (
        monthly.join(prior, (F.col("year") == F.col("_y")) & (F.col("month") == F.col("_m")), "left")
        .select("year", "month", "revenue", "prior_revenue", growth.alias("growth"))
    )


def running_revenue_by_month_of(model: SalesModel) -> DataFrame:
    per_ids = (
        model.fact.filter(F.col("invoice_date").isNotNull())
        .groupBy("region_id", *_year_month())
        .agg(F.sum("total_sales").alias("_rev"))
    )
    per_region = (
        per_ids.join(model.region, "region_id", "left")
        .groupBy("region_name", "year", "month")
        .agg(F.sum("_rev").cast("bigint").alias("revenue"))
    )
    upto = Window.partitionBy("region_name").orderBy("year", "month").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return per_region.withColumn(
        "running_revenue", F.sum(F.coalesce(F.col("revenue"), F.lit(0))).over(upto).cast("bigint")
    )


def margin_by_product_of(model: SalesModel) -> DataFrame:
    per_id = model.fact.groupBy("product_id").agg(
        F.avg("operating_margin").cast("double").alias("avg_margin"),
        F.sum("operating_profit").cast("bigint").alias("profit"),
        _revenue(),
    )
    return per_id.join(model.product.select("product_id", "product_name"), "product_id", "left").select(
        "product_id", "product_name", "avg_margin", "profit", "revenue"
    )


def revenue_rollup_geography_of(model: SalesModel) -> DataFrame:
    """Region, state and city totals plus a grand total; ``level`` tells them apart."""
    per_ids = model.fact.groupBy("region_id", "city_id").agg(
        F.count(F.lit(1)).alias("_n"), F.sum("total_sales").alias("_rev")
    )
    named = (
        per_ids.join(model.region, "region_id", "left")
        .join(_geography(model).select("city_id", "city_name", "state_name"), "city_id", "left")
    )
    level = (
        F.when(F.grouping_id() == 0, F.lit("city"))
        .when(F.grouping_id() == 1, F.lit("state"))
        .when(F.grouping_id() == 3, F.lit("region"))
        .otherwise(F.lit("total"))
    )
    return (
        named.rollup("region_name", "state_name", "city_name")
        .agg(
            level.alias("level"),
            F.sum("_n").cast("bigint").alias("orders"),
            F.sum("_rev").cast("bigint").alias("revenue"),
        )
        .select("level", "region_name", "state_name", "city_name", "orders", "revenue")
    )


def units_by_product_month_of(model: SalesModel) -> DataFrame:
    per_ids = model.fact.groupBy("product_id", *_year_month()).agg(
        F.sum("units_sold").cast("bigint").alias("units"), _orders()
    )
    return per_ids.join(model.product.select("product_id", "product_name"), "product_id", "left").select(
        "product_name", "year", "month", "units", "orders"
    )


# Queries over a tables folder ------------------------------------------------

def orders_total(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total number of orders (fact rows)."""
    return orders_total_of(_model(spark, tables_dir))


def revenue_total(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total revenue over the fact."""
    return revenue_total_of(_model(spark, tables_dir))


def avg_units_sold(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Average units sold per order."""
    return avg_units_sold_of(_model(spark, tables_dir))


def best_sales_method(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The sales method with the most orders."""
    return best_sales_method_of(_model(spark, tables_dir, ("sales_method_id",)))


def dashboard_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The four headline metrics in one row."""
    return dashboard_metrics_of(_model(spark, tables_dir, ("sales_method_id",)))


def revenue_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue per calendar month, in time order."""
    return revenue_by_month_of(_model(spark, tables_dir))


def sales_by_region(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue per region through the fact's region key."""
    return sales_by_region_of(_model(spark, tables_dir, ("region_id",)))


def top_products_by_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five products with the highest revenue."""
    return top_products_by_sales_of(_model(spark, tables_dir, ("product_id",)))


def revenue_by_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue and orders per state row reached through the fact's city."""
    return revenue_by_state_of(_model(spark, tables_dir, ("city_id",)))


def revenue_by_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue, orders and units per city key."""
    return revenue_by_city_of(_model(spark, tables_dir, ("city_id",)))


def revenue_by_retailer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue, orders, units and profit per retailer id."""
    return revenue_by_retailer_of(_model(spark, tables_dir))


def revenue_by_retailer_name(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders and revenue per retailer table row, joined on the id."""
    return revenue_by_retailer_name_of(_model(spark, tables_dir, (), ("retailer",)))


def monthly_revenue_by_method(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue and orders per month and sales method."""
    return monthly_revenue_by_method_of(_model(spark, tables_dir, ("sales_method_id",)))


def top_products_per_region(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The three highest-revenue products within each region."""
    return top_products_per_region_of(_model(spark, tables_dir, ("region_id", "product_id")))


def revenue_yoy_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly revenue against the same month a year earlier."""
    return revenue_yoy_by_month_of(_model(spark, tables_dir))


def running_revenue_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cumulative revenue per region, month by month."""
    return running_revenue_by_month_of(_model(spark, tables_dir, ("region_id",)))


def margin_by_product(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Average margin, profit and revenue per product."""
    return margin_by_product_of(_model(spark, tables_dir, ("product_id",)))


def revenue_rollup_geography(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue at city, state, region and total level in one result."""
    return revenue_rollup_geography_of(_model(spark, tables_dir, ("region_id", "city_id")))


def units_by_product_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Units and orders per product and month."""
    return units_by_product_month_of(_model(spark, tables_dir, ("product_id",)))


# Reference statements (DuckDB dialect) over the model SQL ----------------------

ORDERS_TOTAL_SQL = SALES_MODEL_SQL + "SELECT CAST(COUNT(*) AS BIGINT) AS orders FROM fact"
REVENUE_TOTAL_SQL = SALES_MODEL_SQL + "SELECT CAST(SUM(total_sales) AS BIGINT) AS revenue FROM fact"
AVG_UNITS_SOLD_SQL = SALES_MODEL_SQL + "SELECT AVG(units_sold) AS avg_units_sold FROM fact"
BEST_SALES_METHOD_SQL = SALES_MODEL_SQL + """
SELECT m.method_name, CAST(COUNT(*) AS BIGINT) AS orders
FROM fact f JOIN sales_method_dim m USING (sales_method_id)
GROUP BY m.method_name ORDER BY orders DESC, m.method_name ASC NULLS LAST LIMIT 1"""
DASHBOARD_METRICS_SQL = SALES_MODEL_SQL + """,
best AS (
  SELECT m.method_name, CAST(COUNT(*) AS BIGINT) AS orders
  FROM fact f JOIN sales_method_dim m USING (sales_method_id)
  GROUP BY m.method_name ORDER BY orders DESC, m.method_name ASC NULLS LAST LIMIT 1)
SELECT CAST(COUNT(*) AS BIGINT) AS orders, CAST(SUM(total_sales) AS BIGINT) AS revenue,
       AVG(units_sold) AS avg_units_sold,
       (SELECT method_name FROM best) AS best_method,
       (SELECT orders FROM best) AS best_method_orders
FROM fact"""
REVENUE_BY_MONTH_SQL = SALES_MODEL_SQL + """
SELECT CAST(year(invoice_date) AS INTEGER) AS year, CAST(month(invoice_date) AS INTEGER) AS month,
       CAST(SUM(total_sales) AS BIGINT) AS revenue
FROM fact GROUP BY 1, 2 ORDER BY 1 ASC NULLS LAST, 2 ASC NULLS LAST"""
SALES_BY_REGION_SQL = SALES_MODEL_SQL + """
SELECT r.region_name, CAST(SUM(f.total_sales) AS BIGINT) AS revenue
FROM fact f JOIN region_dim r USING (region_id) GROUP BY r.region_name"""
TOP_PRODUCTS_BY_SALES_SQL = SALES_MODEL_SQL + """
SELECT p.product_name, CAST(SUM(f.total_sales) AS BIGINT) AS revenue
FROM fact f JOIN product_dim p USING (product_id) GROUP BY p.product_name
ORDER BY revenue DESC NULLS LAST, p.product_name ASC NULLS LAST LIMIT 5"""
REVENUE_BY_STATE_SQL = SALES_MODEL_SQL + """
SELECT s.state_id, s.state_name, r.region_name, CAST(COUNT(*) AS BIGINT) AS orders,
       CAST(SUM(f.total_sales) AS BIGINT) AS revenue
FROM fact f JOIN city_dim c USING (city_id) JOIN state_dim s ON s.state_id = c.state_id
JOIN region_dim r ON r.region_id = s.region_id
GROUP BY s.state_id, s.state_name, r.region_name"""
REVENUE_BY_CITY_SQL = SALES_MODEL_SQL + """
SELECT c.city_id, c.city_name, s.state_name, CAST(COUNT(*) AS BIGINT) AS orders,
       CAST(SUM(f.total_sales) AS BIGINT) AS revenue, CAST(SUM(f.units_sold) AS BIGINT) AS units
FROM fact f JOIN city_dim c USING (city_id) JOIN state_dim s ON s.state_id = c.state_id
GROUP BY c.city_id, c.city_name, s.state_name"""
REVENUE_BY_RETAILER_SQL = SALES_MODEL_SQL + """
SELECT retailer_id, CAST(COUNT(*) AS BIGINT) AS orders, CAST(SUM(total_sales) AS BIGINT) AS revenue,
       CAST(SUM(units_sold) AS BIGINT) AS units, CAST(SUM(operating_profit) AS BIGINT) AS profit
FROM fact GROUP BY retailer_id"""
REVENUE_BY_RETAILER_NAME_SQL = SALES_MODEL_SQL + """
SELECT r.retailer_id, r.retailer_name, CAST(COUNT(f.transaction_id) AS BIGINT) AS orders,
       CAST(SUM(f.total_sales) AS BIGINT) AS revenue
FROM retailer_dim r LEFT JOIN fact f ON f.retailer_id IS NOT DISTINCT FROM r.retailer_id
GROUP BY r.retailer_id, r.retailer_name"""
MONTHLY_REVENUE_BY_METHOD_SQL = SALES_MODEL_SQL + """
SELECT CAST(year(f.invoice_date) AS INTEGER) AS year, CAST(month(f.invoice_date) AS INTEGER) AS month,
       m.method_name, CAST(COUNT(*) AS BIGINT) AS orders, CAST(SUM(f.total_sales) AS BIGINT) AS revenue
FROM fact f JOIN sales_method_dim m USING (sales_method_id) GROUP BY 1, 2, 3"""
TOP_PRODUCTS_PER_REGION_SQL = SALES_MODEL_SQL + """,
rp AS (
  SELECT r.region_name, p.product_name, CAST(SUM(f.total_sales) AS BIGINT) AS revenue
  FROM fact f JOIN region_dim r USING (region_id) JOIN product_dim p USING (product_id)
  GROUP BY r.region_name, p.product_name),
ranked AS (
  SELECT region_name, CAST(ROW_NUMBER() OVER (PARTITION BY region_name
           ORDER BY revenue DESC NULLS LAST, product_name ASC NULLS LAST) AS INTEGER) AS rank,
         product_name, revenue FROM rp)
SELECT * FROM ranked WHERE rank <= 3"""
REVENUE_YOY_BY_MONTH_SQL = SALES_MODEL_SQL + """,
monthly AS (
  SELECT CAST(year(invoice_date) AS INTEGER) AS year, CAST(month(invoice_date) AS INTEGER) AS month,
         CAST(SUM(total_sales) AS BIGINT) AS revenue
  FROM fact WHERE invoice_date IS NOT NULL GROUP BY 1, 2)
SELECT a.year, a.month, a.revenue, b.revenue AS prior_revenue,
       CASE WHEN b.revenue IS NULL OR b.revenue = 0 OR a.revenue IS NULL THEN NULL
            ELSE a.revenue / b.revenue - 1 END AS growth
FROM monthly a LEFT JOIN monthly b ON b.year = a.year - 1 AND b.month = a.month"""
RUNNING_REVENUE_BY_MONTH_SQL = SALES_MODEL_SQL + """,
monthly AS (
  SELECT r.region_name, CAST(year(f.invoice_date) AS INTEGER) AS year,
         CAST(month(f.invoice_date) AS INTEGER) AS month, CAST(SUM(f.total_sales) AS BIGINT) AS revenue
  FROM fact f JOIN region_dim r USING (region_id) WHERE f.invoice_date IS NOT NULL GROUP BY 1, 2, 3)
SELECT region_name, year, month, revenue,
       CAST(SUM(COALESCE(revenue, 0)) OVER (PARTITION BY region_name ORDER BY year, month
            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS running_revenue
FROM monthly"""
MARGIN_BY_PRODUCT_SQL = SALES_MODEL_SQL + """
SELECT f.product_id, p.product_name, AVG(f.operating_margin) AS avg_margin,
       CAST(SUM(f.operating_profit) AS BIGINT) AS profit, CAST(SUM(f.total_sales) AS BIGINT) AS revenue
FROM fact f JOIN product_dim p USING (product_id) GROUP BY f.product_id, p.product_name"""
REVENUE_ROLLUP_GEOGRAPHY_SQL = SALES_MODEL_SQL + """,
geo AS (
  SELECT r.region_name, s.state_name, c.city_name, f.total_sales
  FROM fact f JOIN region_dim r USING (region_id) JOIN city_dim c USING (city_id)
  JOIN state_dim s ON s.state_id = c.state_id)
SELECT CASE GROUPING(region_name, state_name, city_name) WHEN 0 THEN 'city' WHEN 1 THEN 'state'
         WHEN 3 THEN 'region' ELSE 'total' END AS level,
       region_name, state_name, city_name, CAST(COUNT(*) AS BIGINT) AS orders,
       CAST(SUM(total_sales) AS BIGINT) AS revenue
FROM geo GROUP BY ROLLUP (region_name, state_name, city_name)"""
UNITS_BY_PRODUCT_MONTH_SQL = SALES_MODEL_SQL + """
SELECT p.product_name, CAST(year(f.invoice_date) AS INTEGER) AS year,
       CAST(month(f.invoice_date) AS INTEGER) AS month, CAST(SUM(f.units_sold) AS BIGINT) AS units,
       CAST(COUNT(*) AS BIGINT) AS orders
FROM fact f JOIN product_dim p USING (product_id) GROUP BY 1, 2, 3"""
