"""The cleaned, flat sales table that analysts read, and reports over it.

Names come in many spellings: other case, spaces around them, composed or decomposed accents.
Spellings that fold to the same form are one group, and the group's most frequent spelling
replaces them all. Only distinct values are counted and folded; the rows then take a lookup for
each name column, which holds just the spellings that change.

The reports reduce the rows to one per product and day (or year) before they look at neighbours in
time, so a product that holds a large part of all rows costs no more than any other.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmold.functions.text import fold_name, tidy_name
from starmold.operators.sequence import broadcast_if_small, materialize
from starmold.plans.publish import Warehouse, publish_set
from starmold.plans.quality import NAME_ATTRIBUTES, name_values
from starmold.plans.sales_model import BUSINESS_COLUMNS, LINEAGE, raw_sales
from starmold.session import scratch_path

PROCESSED_TABLE = "sales_processed"
PROCESSED_COLUMNS = [*BUSINESS_COLUMNS, *LINEAGE]


def standard_spellings(raw: DataFrame, attributes=NAME_ATTRIBUTES) -> DataFrame:
    """(attribute, value, standard) for every spelling that isn't its group's standard one.

    The standard spelling is the most frequent value of the group, counted over all rows after
    Unicode NFC and trimming; of equally frequent ones the least by code point.
    """
    values = name_values(raw, attributes).withColumns({"folded": fold_name("value"), "tidy": tidy_name("value")})
    votes = values.groupBy("attribute", "folded", "tidy").agg(F.sum("rows").alias("rows"))
    chosen = votes.groupBy("attribute", "folded").agg(F.min(F.struct(-F.col("rows"), "tidy")).getField("tidy").alias("standard"))
    return values.join(chosen, ["attribute", "folded"]).filter("value != standard").select("attribute", "value", "standard")


def with_standard_names(rows: DataFrame, attributes=NAME_ATTRIBUTES) -> DataFrame:
    """``rows`` with each name column in standard spelling; NULL stays NULL."""
    changes, count = materialize(standard_spellings(rows, attributes))
    for name in attributes:
        own = changes.filter(F.col("attribute") == name).select(F.col("value").alias("_value"), F.col("standard").alias("_standard"))
        rows = (rows.join(broadcast_if_small(own, count), F.col(name) == F.col("_value"), "left")
                .withColumn(name, F.coalesce("_standard", name)).drop("_value", "_standard"))
    return rows


def publish_processed(spark: SparkSession, raw: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Replace the processed layer's flat sales table by the cleaned rows of ``raw``, and return it as stored."""
    publish_set(spark, warehouse, "processed", {PROCESSED_TABLE: with_standard_names(raw).select(*PROCESSED_COLUMNS)}, [PROCESSED_TABLE])
    return warehouse.read(spark, "processed", PROCESSED_TABLE)


def selling_streaks_of(rows: DataFrame) -> DataFrame:
    """Each product's unbroken runs of days with sales, and the days without sales before each."""
    days = (rows.filter(F.col("invoice_date").isNotNull() & (F.col("units_sold") > 0))
            .groupBy("product", "invoice_date").agg(F.sum("units_sold").alias("units")))
    # Within a streak, the date and the day's number among the product's selling days rise together.
    in_time = Window.partitionBy("product").orderBy("invoice_date")
    streaks = (days.withColumn("_start", F.date_sub("invoice_date", F.row_number().over(in_time)))
               .groupBy("product", "_start").agg(F.min("invoice_date").alias("first_date"), F.max("invoice_date").alias("last_date"),
                                                 F.count(F.lit(1)).cast("int").alias("days"), F.sum("units").cast("bigint").alias("units")))
    before = F.lag("last_date").over(Window.partitionBy("product").orderBy("first_date"))
    return streaks.select("product", "first_date", "last_date", "days", "units",
                          (F.datediff("first_date", before) - 1).cast("int").alias("gap_before"))


def revenue_change_drivers_of(rows: DataFrame) -> DataFrame:
    """Per product and year, the change of revenue since the year before, by cause.

    With units sold in both years, the change in units at the old average price is the volume
    effect and the change of the average price the price effect. Otherwise the product came or
    went, and all of the change is the range effect.
    """
    years = rows.filter(F.col("invoice_date").isNotNull()).groupBy("product", F.year("invoice_date").alias("year")).agg(
        F.coalesce(F.sum("total_sales"), F.lit(0)).cast("bigint").alias("revenue"), F.coalesce(F.sum("units_sold"), F.lit(0)).cast("bigint").alias("units"))
    years, _ = materialize(years)
    first, last = years.agg(F.min("year"), F.max("year")).first()
    nothing = F.lit(0).cast("bigint")
    own = years.select("product", "year", "revenue", nothing.alias("prior_revenue"), "units", nothing.alias("prior_units"))
    prior = years.select("product", (F.col("year") + 1).alias("year"), nothing.alias("revenue"), F.col("revenue").alias("prior_revenue"),
                         nothing.alias("units"), F.col("units").alias("prior_units"))
    sums = own.unionByName(prior).filter((F.col("year") > F.lit(first)) & (F.col("year") <= F.lit(last))).groupBy("product", "year").agg(
        *(F.sum(c).alias(c) for c in ("revenue", "prior_revenue", "units", "prior_units")))
    both = (F.col("units") > 0) & (F.col("prior_units") > 0)
    old_price = F.try_divide(F.col("prior_revenue").cast("double"), F.col("prior_units").cast("double"))
    new_price = F.try_divide(F.col("revenue").cast("double"), F.col("units").cast("double"))
    return sums.select(
        "product", F.col("year").cast("int"), "revenue", "prior_revenue", "units", "prior_units",
        F.when(both, (F.col("units") - F.col("prior_units")) * old_price).otherwise(0.0).alias("volume_effect"),
        F.when(both, (new_price - old_price) * F.col("units")).otherwise(0.0).alias("price_effect"),
        F.when(both, 0.0).otherwise((F.col("revenue") - F.col("prior_revenue")).cast("double")).alias("range_effect"))


def prices_in_force(raw: DataFrame) -> DataFrame:
    """(product, invoice_date, price_in_force): each product's latest price before each of its dates.

    A day's price is that of its last row in source order that has one.
    """
    in_order = F.when(F.col("price_per_unit").isNotNull(), F.struct("source_file", "source_row"))
    days = (raw.filter(F.col("product").isNotNull() & F.col("invoice_date").isNotNull())
            .groupBy("product", "invoice_date").agg(F.max_by("price_per_unit", in_order).alias("price")))
    earlier = Window.partitionBy("product").orderBy("invoice_date").rowsBetween(Window.unboundedPreceding, -1)
    return days.select("product", "invoice_date", F.last("price", ignorenulls=True).over(earlier).alias("price_in_force"))


def missing_amounts_filled_of(raw: DataFrame) -> DataFrame:
    """Every row with its missing price, sales and profit filled where the other values allow it.

    The price comes from the product's latest earlier row, sales from price and units, profit from
    sales and margin. ``filled`` names the columns that were filled.
    """
    prices, days = materialize(prices_in_force(raw))
    prices = prices.filter(F.col("price_in_force").isNotNull()).select(F.col("product").alias("_product"), F.col("invoice_date").alias("_date"), "price_in_force")
    rows = raw.join(broadcast_if_small(prices, days), (F.col("product") == F.col("_product")) & (F.col("invoice_date") == F.col("_date")), "left")
    margin = F.when(~F.isnan("operating_margin") & (F.abs("operating_margin") < float("inf")), F.col("operating_margin"))
    steps = {
        "price_per_unit": F.col("price_in_force"),
        "total_sales": F.col("price_per_unit").cast("bigint") * F.col("units_sold"),
        "operating_profit": F.round(F.col("total_sales").cast("double") * margin, 0).try_cast("bigint"),
    }
    for name, value in steps.items():  # each step may use what the one before filled
        rows = rows.withColumns({f"_no_{name}": F.col(name).isNull(), name: F.coalesce(F.col(name), value)})
    filled = F.array_compact(F.array(*(F.when(F.col(f"_no_{name}") & F.col(name).isNotNull(), F.lit(name)) for name in sorted(steps))))
    return rows.select("source_file", "source_row", "product", "invoice_date", "price_in_force", "price_per_unit",
                       F.col("total_sales").cast("bigint"), F.col("operating_profit").cast("bigint"), filled.alias("filled"))


# Queries over a tables folder ------------------------------------------------

def sales_processed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All raw rows with names in standard spelling, published to the processed layer."""
    return publish_processed(spark, raw_sales(spark, tables_dir), Warehouse(scratch_path(spark, "warehouse")))


def selling_streaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unbroken runs of selling days per product, to spot stock-outs."""
    return selling_streaks_of(with_standard_names(raw_sales(spark, tables_dir), ["product"]))


def revenue_change_drivers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Volume, price and range effects behind each product's yearly change of revenue."""
    return revenue_change_drivers_of(with_standard_names(raw_sales(spark, tables_dir), ["product"]))


def missing_amounts_filled(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing prices, sales and profits filled from the price in force at each sale."""
    return missing_amounts_filled_of(raw_sales(spark, tables_dir))


# Reference statements (DuckDB dialect) -----------------------------------------

_TRIMMED = "regexp_replace(nfc_normalize({0}), '^\\s+|\\s+$', '', 'g')"


def _standard_names_cte(attribute: str) -> str:
    tidy = _TRIMMED.format(attribute)
    return (f"names_{attribute} AS (SELECT lower(tidy) AS folded, arg_min(tidy, (-n, tidy)) AS standard "
            f"FROM (SELECT {tidy} AS tidy, COUNT(*) AS n FROM invoice_rows WHERE {attribute} IS NOT NULL GROUP BY 1) GROUP BY 1)")


_CTES = "WITH " + ", ".join(map(_standard_names_cte, NAME_ATTRIBUTES))
_JOINS = " ".join(f"LEFT JOIN names_{a} ON names_{a}.folded = lower({_TRIMMED.format('r.' + a)})" for a in NAME_ATTRIBUTES)
_COLUMNS = ", ".join(f"names_{c}.standard AS {c}" if c in NAME_ATTRIBUTES else f"r.{c}" for c in PROCESSED_COLUMNS)
SALES_PROCESSED_SQL = f"{_CTES} SELECT {_COLUMNS} FROM invoice_rows r {_JOINS}"

SELLING_STREAKS_SQL = f"""
WITH rows AS ({SALES_PROCESSED_SQL}),
days AS (
  SELECT product, invoice_date, SUM(units_sold) AS units FROM rows
  WHERE invoice_date IS NOT NULL AND units_sold > 0 GROUP BY ALL),
starts AS (
  SELECT *, COALESCE(invoice_date - LAG(invoice_date) OVER (PARTITION BY product ORDER BY invoice_date) <> 1, TRUE) AS new FROM days),
streaks AS (
  SELECT *, SUM(new::INT) OVER (PARTITION BY product ORDER BY invoice_date) AS streak FROM starts)
SELECT product, MIN(invoice_date) AS first_date, MAX(invoice_date) AS last_date, COUNT(*)::INT AS days, SUM(units)::BIGINT AS units,
       (MIN(invoice_date) - LAG(MAX(invoice_date)) OVER (PARTITION BY product ORDER BY streak) - 1)::INT AS gap_before
FROM streaks GROUP BY product, streak"""

REVENUE_CHANGE_DRIVERS_SQL = f"""
WITH rows AS ({SALES_PROCESSED_SQL}),
sums AS (
  SELECT product, year(invoice_date) AS y, SUM(COALESCE(total_sales, 0)) AS revenue, SUM(COALESCE(units_sold, 0)) AS units
  FROM rows WHERE invoice_date IS NOT NULL GROUP BY ALL),
pairs AS (
  SELECT COALESCE(a.product, b.product) AS product, COALESCE(a.y, b.y + 1) AS year,
         COALESCE(a.revenue, 0)::BIGINT AS revenue, COALESCE(b.revenue, 0)::BIGINT AS prior_revenue,
         COALESCE(a.units, 0)::BIGINT AS units, COALESCE(b.units, 0)::BIGINT AS prior_units
  FROM sums a FULL JOIN sums b ON a.product IS NOT DISTINCT FROM b.product AND a.y = b.y + 1)
SELECT product, year::INT AS year, revenue, prior_revenue, units, prior_units,
       CASE WHEN units > 0 AND prior_units > 0 THEN (units - prior_units) * (prior_revenue / prior_units) ELSE 0.0::DOUBLE END AS volume_effect,
       CASE WHEN units > 0 AND prior_units > 0 THEN (revenue / units - prior_revenue / prior_units) * units ELSE 0.0::DOUBLE END AS price_effect,
       CASE WHEN units > 0 AND prior_units > 0 THEN 0.0::DOUBLE ELSE revenue - prior_revenue END AS range_effect
FROM pairs WHERE year > (SELECT MIN(y) FROM sums) AND year <= (SELECT MAX(y) FROM sums)"""

MISSING_AMOUNTS_FILLED_SQL = """
WITH prices AS (
  SELECT product, invoice_date, arg_max(price_per_unit, (source_file, source_row)) AS price FROM invoice_rows
  WHERE product IS NOT NULL AND invoice_date IS NOT NULL AND price_per_unit IS NOT NULL GROUP BY ALL),
priced AS (
  SELECT r.*, (SELECT arg_max(p.price, p.invoice_date) FROM prices p WHERE p.product = r.product AND p.invoice_date < r.invoice_date) AS price_in_force
  FROM invoice_rows r),
p AS (SELECT *, COALESCE(price_per_unit, price_in_force) AS price FROM priced),
s AS (SELECT *, COALESCE(total_sales, price::BIGINT * units_sold) AS sales FROM p),
f AS (SELECT *, COALESCE(operating_profit, CASE WHEN isfinite(operating_margin) THEN round(sales * operating_margin)::BIGINT END) AS profit FROM s)
SELECT source_file, source_row, product, invoice_date, price_in_force, price AS price_per_unit, sales::BIGINT AS total_sales, profit::BIGINT AS operating_profit,
       list_filter([CASE WHEN operating_profit IS NULL AND profit IS NOT NULL THEN 'operating_profit' END,
                    CASE WHEN price_per_unit IS NULL AND price IS NOT NULL THEN 'price_per_unit' END,
                    CASE WHEN total_sales IS NULL AND sales IS NOT NULL THEN 'total_sales' END], lambda x: x IS NOT NULL) AS filled
FROM f"""
