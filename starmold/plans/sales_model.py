"""The retail sales model: six dimensions and one fact over the raw sales layer.

Source order is (source_file, source_row). Values compare exactly; NULL is a
member of every dimension and matches NULL in lookups, so every generated
foreign key is non-NULL. A state is stored per (state, region) pair but, by
default, looked up by name alone: a state seen under k regions repeats its
cities and fact rows k times. ``full_path=True`` looks states up by the full
(state, region) path instead, giving exactly one fact row per raw row.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmold.operators.dimension import (
    SET_COL,
    FIRST_MAJOR,
    FIRST_MINOR,
    MemberSet,
    first_seen_members,
    member_frame,
    number_members,
)
from starmold.operators.sequence import broadcast_if_small, dense_sequence, number_in_order
from starmold.plans.publish import Warehouse, publish_set
from starmold.session import scratch_path
from starmold.sources.tables import read_table

# Raw layer: the thirteen conformed source columns, the extra promo column and lineage.
RAW_SCHEMA: list[tuple[str, str]] = [
    ("retailer", "string"),
    ("retailer_id", "string"),
    ("invoice_date", "date"),
    ("region", "string"),
    ("state", "string"),
    ("city", "string"),
    ("product", "string"),
    ("price_per_unit", "int"),
    ("units_sold", "int"),
    ("total_sales", "int"),
    ("operating_profit", "int"),
    ("operating_margin", "double"),
    ("sales_method", "string"),
    ("promo_code", "string"),
    ("source_file", "string"),
    ("source_row", "int"),
]
RAW_COLUMNS = [c for c, _ in RAW_SCHEMA]
BUSINESS_COLUMNS = RAW_COLUMNS[:13]
LINEAGE = ("source_file", "source_row")

FACT_SCHEMA: list[tuple[str, str]] = [
    ("transaction_id", "bigint"),
    ("retailer_id", "string"),
    ("invoice_date", "date"),
    ("city_id", "int"),
    ("product_id", "int"),
    ("units_sold", "int"),
    ("total_sales", "int"),
    ("operating_profit", "int"),
    ("operating_margin", "double"),
    ("sales_method_id", "int"),
    ("region_id", "int"),
]
FACT_COLUMNS = [c for c, _ in FACT_SCHEMA]

# Model tables in publish order; the fact comes last.
MODEL_TABLES = ("retailer", "region", "state", "city", "product", "sales_method", "sales_transaction")

MODEL_INPUT_COLUMNS = [
    "retailer", "retailer_id", "invoice_date", "region", "state", "city", "product",
    "price_per_unit", "units_sold", "total_sales", "operating_profit", "operating_margin",
    "sales_method", "source_file", "source_row",
]

MEMBER_SETS = (
    MemberSet("region", ("region",)),
    MemberSet("state", ("state", "region")),
    MemberSet("city", ("city", "state")),
    MemberSet("product", ("product",), ("price_per_unit",)),
    MemberSet("sales_method", ("sales_method",)),
    MemberSet("retailer", ("retailer_id", "retailer"), ordered=False),
)


@dataclass
class SalesModel:
    """The six dimensions, the fact and internal lookup frames of one build."""

    retailer: DataFrame
    region: DataFrame
    state: DataFrame
    city: DataFrame
    product: DataFrame
    sales_method: DataFrame
    fact: DataFrame
    state_paths: DataFrame
    dimension_rows: dict[str, int]

    def tables(self) -> dict[str, DataFrame]:
        return {
            "retailer": self.retailer,
            "region": self.region,
            "state": self.state,
            "city": self.city,
            "product": self.product,
            "sales_method": self.sales_method,
            "sales_transaction": self.fact,
        }


def require_columns(df: DataFrame, needed: list[str], what: str) -> None:
    """Fail before any work when a needed column is absent."""
    missing = [c for c in needed if c not in df.columns]
    if missing:
        raise ValueError(f"{what} lacks required columns: {missing}")


@dataclass
class Dimensions:
    retailer: DataFrame
    region: DataFrame
    state_paths: DataFrame
    city: DataFrame
    product: DataFrame
    sales_method: DataFrame
    rows: dict[str, int]  # members of each set, cities after fan-out

    @property
    def state(self) -> DataFrame | None:
        if self.state_paths is None:
            return None
        return self.state_paths.select("state_name", "region_id", "state_id")


ALL_DIMENSIONS = ("retailer", "region", "state", "city", "product", "sales_method")
# Dimensions another one is built from.
DIMENSION_PARENTS = {"state": ("region",), "city": ("state",)}
# Fact key columns and the dimension each one is looked up in.
FACT_KEYS = {"city_id": "city", "product_id": "product", "sales_method_id": "sales_method",
             "region_id": "state"}


def _with_parents(names) -> set[str]:
    wanted = set(names)
    todo = list(wanted)
    while todo:
        for parent in DIMENSION_PARENTS.get(todo.pop(), ()):
            if parent not in wanted:
                wanted.add(parent)
                todo.append(parent)
    return wanted


def build_dimensions(raw: DataFrame, only=ALL_DIMENSIONS) -> Dimensions:
    """Dimensions from one pass over the raw layer; ``only`` limits which are built
    (their parents are built too). Dimensions not built are None."""
    require_columns(raw, MODEL_INPUT_COLUMNS, "raw sales layer")
    wanted = _with_parents(only)
    sets = [m for m in MEMBER_SETS if m.name in wanted]
    needed = sorted({c for m in sets for c in (*m.keys, *m.carry)} | {"source_file", "source_row"})
    members = first_seen_members(raw.select(*needed), sets)
    numbered, _ = number_members(members, "_id")
    rows = {r[SET_COL]: r["count"] for r in numbered.groupBy(SET_COL).count().collect()}  # one row a set

    region = state_paths = city = product = sales_method = retailer = None
    if "region" in wanted:
        region = member_frame(numbered, "region", {"region": "region_name", "_id": "region_id"})
    if "state" in wanted:
        small_region = broadcast_if_small(region, rows.get("region", 0))
        state_members = member_frame(
            numbered, "state",
            {"state": "state_name", "region": "region_name", "_id": "state_id",
             FIRST_MAJOR: FIRST_MAJOR, FIRST_MINOR: FIRST_MINOR},
        )
        state_paths = state_members.join(
            small_region, state_members["region_name"].eqNullSafe(small_region["region_name"]), "left"
        ).select(
            state_members["state_name"], state_members["region_name"], small_region["region_id"],
            state_members["state_id"],
        )
    if "city" in wanted:
        small_states = broadcast_if_small(state_paths, rows.get("state", 0))
        city_pairs = member_frame(
            numbered, "city",
            {"city": "city_name", "state": "state_key", FIRST_MAJOR: FIRST_MAJOR,
             FIRST_MINOR: FIRST_MINOR},
        )
        city_fanned = city_pairs.join(
            small_states, city_pairs["state_key"].eqNullSafe(small_states["state_name"]), "inner"
        ).select(
            "city_name", small_states["state_id"], FIRST_MAJOR, FIRST_MINOR,
        )
        city_numbered, rows["city"] = dense_sequence(city_fanned, [FIRST_MAJOR, FIRST_MINOR, "state_id"], "city_id")
        city = city_numbered.select("city_name", "state_id", F.col("city_id").cast("int").alias("city_id"))
    if "product" in wanted:
        product = member_frame(
            numbered, "product",
            {"product": "product_name", "price_per_unit": "price_per_unit", "_id": "product_id"},
        )
    if "sales_method" in wanted:
        sales_method = member_frame(
            numbered, "sales_method", {"sales_method": "method_name", "_id": "sales_method_id"}
        )
    if "retailer" in wanted:
        retailer = member_frame(
            numbered, "retailer", {"retailer_id": "retailer_id", "retailer": "retailer_name"}
        )
    return Dimensions(retailer, region, state_paths, city, product, sales_method, rows)


def build_fact(raw: DataFrame, dims: Dimensions, full_path: bool = False,
               numbered: bool = True, keys=tuple(FACT_KEYS)) -> DataFrame:
    """Swap natural keys for surrogates and number rows 1..N in source order.

    Name-only state lookup (the default) can give several fact rows per raw
    row; they are ordered by state_id after source order. ``numbered=False``
    skips the numbering (and its shuffle) for consumers that only aggregate:
    the rows are the same, without transaction_id. ``keys`` limits which
    foreign keys are looked up; the state lookup always runs, since it
    decides how many fact rows each raw row gives.
    """
    require_columns(raw, MODEL_INPUT_COLUMNS, "raw sales layer")
    rows = dims.rows
    states = broadcast_if_small(
        dims.state_paths.select(
            F.col("state_name").alias("_s_name"), F.col("region_name").alias("_s_region"),
            F.col("region_id"), F.col("state_id"),
        ),
        rows.get("state", 0),
    )
    src = raw.select(*MODEL_INPUT_COLUMNS)
    state_on = F.col("state").eqNullSafe(F.col("_s_name"))
    if full_path:
        state_on = state_on & F.col("region").eqNullSafe(F.col("_s_region"))
    keyed = src.join(states, state_on, "left")
    if "city_id" in keys:
        cities = broadcast_if_small(
            dims.city.select(F.col("city_name").alias("_c_name"), F.col("state_id").alias("_c_state"),
                             "city_id"),
            rows.get("city", 0),
        )
        keyed = keyed.join(cities, F.col("city").eqNullSafe(F.col("_c_name"))
                           & F.col("state_id").eqNullSafe(F.col("_c_state")), "left")
    if "product_id" in keys:
        products = broadcast_if_small(
            dims.product.select(F.col("product_name").alias("_p_name"), "product_id"), rows.get("product", 0)
        )
        keyed = keyed.join(products, F.col("product").eqNullSafe(F.col("_p_name")), "left")
    if "sales_method_id" in keys:
        methods = broadcast_if_small(
            dims.sales_method.select(F.col("method_name").alias("_m_name"), "sales_method_id"), rows.get("sales_method", 0)
        )
        keyed = keyed.join(methods, F.col("sales_method").eqNullSafe(F.col("_m_name")), "left")
    present = [(c, t) for c, t in FACT_SCHEMA[1:] if c not in FACT_KEYS or c in keys]
    if not numbered:
        return keyed.select(*[F.col(c).cast(t).alias(c) for c, t in present])
    fanned = src.select("source_file", "source_row", "state", "region").join(states, state_on, "left")
    ids = number_in_order(keyed, ["source_file"], "source_row", ["state_id"], "transaction_id",
                          count_source=fanned.select("source_file", "source_row"))
    return ids.select(*[F.col(c).cast(t).alias(c) for c, t in [FACT_SCHEMA[0], *present]])


def build_model(raw: DataFrame, full_path: bool = False, numbered: bool = True,
                keys=tuple(FACT_KEYS), dimensions=ALL_DIMENSIONS) -> SalesModel:
    """Dimensions and fact of one raw layer; ``numbered=False`` leaves out transaction_id.

    ``keys`` and ``dimensions`` restrict the build to what a consumer reads;
    the defaults build the whole model.
    """
    needed = set(dimensions) | {FACT_KEYS[k] for k in keys} | {"state"}
    dims = build_dimensions(raw, only=tuple(needed))
    fact = build_fact(raw, dims, full_path=full_path, numbered=numbered, keys=keys)
    return SalesModel(
        retailer=dims.retailer, region=dims.region, state=dims.state if dims.state_paths is not None else None,
        city=dims.city, product=dims.product, sales_method=dims.sales_method, fact=fact,
        state_paths=dims.state_paths, dimension_rows=dims.rows,
    )


def raw_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw sales layer stored as ``invoice_rows`` in a tables folder."""
    return read_table(spark, tables_dir, "invoice_rows")


# Queries over a tables folder: each builds what it needs from invoice_rows.

def _published(spark: SparkSession, tables: dict[str, DataFrame]) -> DataFrame:
    """Publish model tables in the given order and return the last one as stored."""
    warehouse, order = Warehouse(scratch_path(spark, "warehouse")), list(tables)
    publish_set(spark, warehouse, "processed", tables, order)
    return warehouse.read(spark, "processed", order[-1])


def _published_dimension(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return _published(spark, {name: getattr(build_dimensions(raw_sales(spark, tables_dir), only=(name,)), name)})


def region_dimension(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the distinct regions, numbered 1..n by first appearance."""
    return _published_dimension(spark, tables_dir, "region")


def state_dimension(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the distinct (state, region) pairs, numbered by first appearance, with the region key."""
    return _published_dimension(spark, tables_dir, "state")


def city_dimension(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the cities, keyed by (name, state key); the state is matched by name alone."""
    return _published_dimension(spark, tables_dir, "city")


def product_dimension(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the distinct products, numbered by first appearance, with their first row's price."""
    return _published_dimension(spark, tables_dir, "product")


def sales_method_dimension(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the distinct sales methods, numbered by first appearance."""
    return _published_dimension(spark, tables_dir, "sales_method")


def retailer_dimension(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the distinct (retailer_id, retailer_name) pairs, without a surrogate key."""
    return _published_dimension(spark, tables_dir, "retailer")


def sales_fact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the dimensions, then the fact with name-only state lookup, numbered 1..N; returns the fact."""
    return _published(spark, build_model(raw_sales(spark, tables_dir)).tables())


def fact_full_path_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fact table with states looked up by (state, region): one row per raw row."""
    raw = raw_sales(spark, tables_dir)
    return build_fact(raw, build_dimensions(raw), full_path=True)


# Reference statement of the model in plain SQL (DuckDB dialect), over a view
# named invoice_rows. Queries over the model append a final SELECT to it.
SALES_MODEL_SQL = """
WITH
region_first AS (
  SELECT region, source_file AS f, source_row AS r,
         ROW_NUMBER() OVER (PARTITION BY region ORDER BY source_file, source_row) AS rn
  FROM invoice_rows),
region_dim AS (
  SELECT region AS region_name, CAST(ROW_NUMBER() OVER (ORDER BY f, r) AS INTEGER) AS region_id
  FROM region_first WHERE rn = 1),
state_first AS (
  SELECT state, region, source_file AS f, source_row AS r,
         ROW_NUMBER() OVER (PARTITION BY state, region ORDER BY source_file, source_row) AS rn
  FROM invoice_rows),
state_path AS (
  SELECT s.state AS state_name, s.region AS region_name, g.region_id,
         CAST(ROW_NUMBER() OVER (ORDER BY s.f, s.r) AS INTEGER) AS state_id
  FROM state_first s JOIN region_dim g ON s.region IS NOT DISTINCT FROM g.region_name
  WHERE s.rn = 1),
state_dim AS (SELECT state_name, region_id, state_id FROM state_path),
city_first AS (
  SELECT city, state, source_file AS f, source_row AS r,
         ROW_NUMBER() OVER (PARTITION BY city, state ORDER BY source_file, source_row) AS rn
  FROM invoice_rows),
city_dim AS (
  SELECT c.city AS city_name, s.state_id,
         CAST(ROW_NUMBER() OVER (ORDER BY c.f, c.r, s.state_id) AS INTEGER) AS city_id
  FROM city_first c JOIN state_dim s ON c.state IS NOT DISTINCT FROM s.state_name
  WHERE c.rn = 1),
product_first AS (
  SELECT product, price_per_unit, source_file AS f, source_row AS r,
         ROW_NUMBER() OVER (PARTITION BY product ORDER BY source_file, source_row) AS rn
  FROM invoice_rows),
product_dim AS (
  SELECT product AS product_name, price_per_unit,
         CAST(ROW_NUMBER() OVER (ORDER BY f, r) AS INTEGER) AS product_id
  FROM product_first WHERE rn = 1),
method_first AS (
  SELECT sales_method, source_file AS f, source_row AS r,
         ROW_NUMBER() OVER (PARTITION BY sales_method ORDER BY source_file, source_row) AS rn
  FROM invoice_rows),
sales_method_dim AS (
  SELECT sales_method AS method_name,
         CAST(ROW_NUMBER() OVER (ORDER BY f, r) AS INTEGER) AS sales_method_id
  FROM method_first WHERE rn = 1),
retailer_dim AS (
  SELECT DISTINCT retailer_id, retailer AS retailer_name FROM invoice_rows),
fact AS (
  SELECT CAST(ROW_NUMBER() OVER (ORDER BY i.source_file, i.source_row, s.state_id) AS BIGINT)
           AS transaction_id,
         i.retailer_id, i.invoice_date, c.city_id, p.product_id, i.units_sold, i.total_sales,
         i.operating_profit, i.operating_margin, m.sales_method_id, s.region_id
  FROM invoice_rows i
  JOIN state_dim s ON i.state IS NOT DISTINCT FROM s.state_name
  JOIN city_dim c ON i.city IS NOT DISTINCT FROM c.city_name AND c.state_id = s.state_id
  JOIN product_dim p ON i.product IS NOT DISTINCT FROM p.product_name
  JOIN sales_method_dim m ON i.sales_method IS NOT DISTINCT FROM m.method_name),
full_path_fact AS (
  SELECT CAST(ROW_NUMBER() OVER (ORDER BY i.source_file, i.source_row) AS BIGINT)
           AS transaction_id,
         i.retailer_id, i.invoice_date, c.city_id, p.product_id, i.units_sold, i.total_sales,
         i.operating_profit, i.operating_margin, m.sales_method_id, s.region_id
  FROM invoice_rows i
  JOIN state_path s ON i.state IS NOT DISTINCT FROM s.state_name
                   AND i.region IS NOT DISTINCT FROM s.region_name
  JOIN city_dim c ON i.city IS NOT DISTINCT FROM c.city_name AND c.state_id = s.state_id
  JOIN product_dim p ON i.product IS NOT DISTINCT FROM p.product_name
  JOIN sales_method_dim m ON i.sales_method IS NOT DISTINCT FROM m.method_name)
"""

REGION_DIMENSION_SQL = SALES_MODEL_SQL + "SELECT * FROM region_dim"
STATE_DIMENSION_SQL = SALES_MODEL_SQL + "SELECT * FROM state_dim"
CITY_DIMENSION_SQL = SALES_MODEL_SQL + "SELECT * FROM city_dim"
PRODUCT_DIMENSION_SQL = SALES_MODEL_SQL + "SELECT * FROM product_dim"
SALES_METHOD_DIMENSION_SQL = SALES_MODEL_SQL + "SELECT * FROM sales_method_dim"
RETAILER_DIMENSION_SQL = SALES_MODEL_SQL + "SELECT * FROM retailer_dim"
SALES_FACT_SQL = SALES_MODEL_SQL + "SELECT * FROM fact"
FACT_FULL_PATH_LOOKUP_SQL = SALES_MODEL_SQL + "SELECT * FROM full_path_fact"
