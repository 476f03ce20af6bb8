"""Data-quality reports over the raw sales layer and its model.

These reports explain why dashboard numbers look the way they do: repeated
source rows, states recorded under several regions (which the name-only state
lookup turns into extra fact rows), id/name conflicts, name variants and
typos, price changes the model drops, NULL members and arithmetic that does
not add up. Every report aggregates with built-in functions; the few that need
Python (Unicode folding) apply it to distinct values only.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmold.functions.conform import shortest_decimal_text
from starmold.functions.text import fold_name, segment_keys
from starmold.operators.dimension import MemberSet, first_seen_members
from starmold.operators.sequence import broadcast_if_small, materialize
from starmold.plans.publish import AuditLog, write_counted
from starmold.plans.sales_model import (
    BUSINESS_COLUMNS,
    RAW_SCHEMA,
    SALES_MODEL_SQL,
    SalesModel,
    build_dimensions,
    build_model,
    raw_sales,
)
from starmold.session import scratch_path

NAME_ATTRIBUTES = ("retailer", "region", "state", "city", "product", "sales_method")


def _sum_or_null(col: str) -> Column:
    return F.sum(col).cast("bigint")


def _first_in_source_order(df: DataFrame, keys: list[str]) -> DataFrame:
    """Per group of ``keys`` (NULL equal to NULL): first (source_file, source_row) and row count.

    The first stage is a hash aggregate per (keys, file); only its output
    reaches the sort-based second stage.
    """
    per_file = df.groupBy(*keys, "source_file").agg(
        F.min("source_row").alias("_row"), F.count(F.lit(1)).alias("_n")
    )
    return per_file.groupBy(*keys).agg(
        F.min(F.struct("source_file", "_row")).alias("_first"), F.sum("_n").alias("copies")
    )


def duplicate_source_rows_of(raw: DataFrame) -> DataFrame:
    """Groups of raw rows equal in all business columns, with their first row.

    Nearly all rows are unique, so rows are first counted by a hash of those
    columns. Only rows whose hash repeats are grouped by the columns themselves.
    """
    hashed = raw.select(*BUSINESS_COLUMNS, "source_file", "source_row", F.xxhash64(*BUSINESS_COLUMNS).alias("_hash"))
    repeated, n = materialize(hashed.groupBy("_hash").agg(F.count(F.lit(1)).alias("_n")).filter("_n > 1").select("_hash"))
    groups = _first_in_source_order(hashed.join(broadcast_if_small(repeated, n), "_hash", "left_semi"), list(BUSINESS_COLUMNS))
    return groups.filter(F.col("copies") > 1).select(
        F.col("_first.source_file").alias("first_file"),
        F.col("_first._row").alias("first_row"),
        F.col("copies").cast("bigint").alias("copies"),
    )


def _fact_by_state_name(model: SalesModel) -> DataFrame:
    """Fact rows and revenue per state name reached through city_id."""
    per_city = model.fact.groupBy("city_id").agg(
        F.count(F.lit(1)).alias("_n"), F.sum("total_sales").alias("_rev")
    )
    return (
        per_city.join(model.city.select("city_id", "state_id"), "city_id", "left")
        .join(model.state.select("state_id", "state_name"), "state_id", "left")
        .groupBy("state_name")
        .agg(F.sum("_n").cast("bigint").alias("fact_rows"),
             F.sum("_rev").cast("bigint").alias("fact_revenue"))
    )


def _raw_by_state(raw: DataFrame) -> DataFrame:
    return raw.groupBy(F.col("state").alias("state_name")).agg(
        F.count(F.lit(1)).alias("raw_rows"), _sum_or_null("total_sales").alias("raw_revenue")
    )


def revenue_conservation_check_of(raw: DataFrame, model: SalesModel) -> DataFrame:
    """Rows and revenue per state in the raw layer against the fact."""
    r = _raw_by_state(raw)
    f = _fact_by_state_name(model).withColumnRenamed("state_name", "_fs")
    return r.join(f, r["state_name"].eqNullSafe(f["_fs"]), "full").select(
        F.coalesce(r["state_name"], f["_fs"]).alias("state_name"),
        F.coalesce(F.col("raw_rows"), F.lit(0)).cast("bigint").alias("raw_rows"),
        "raw_revenue",
        F.coalesce(F.col("fact_rows"), F.lit(0)).cast("bigint").alias("fact_rows"),
        "fact_revenue",
    )


def state_region_fanout_of(raw: DataFrame, model: SalesModel) -> DataFrame:
    """States under several regions, with the fact rows and revenue the name-only lookup adds."""
    regions = (
        raw.select("state", "region").distinct()
        .groupBy(F.col("state").alias("state_name"))
        .agg(F.count(F.lit(1)).cast("int").alias("regions"))
        .filter(F.col("regions") > 1)
    )
    per_state = revenue_conservation_check_of(raw, model).withColumnRenamed("state_name", "_s")
    extra = F.coalesce(F.col("fact_revenue"), F.lit(0)) - F.coalesce(F.col("raw_revenue"), F.lit(0))
    return regions.join(per_state, regions["state_name"].eqNullSafe(per_state["_s"]), "left").select(
        "state_name", "regions", "raw_rows", "fact_rows", extra.cast("bigint").alias("extra_revenue")
    )


def _conflicts(pairs: DataFrame, key: str, other: str, kind: str) -> DataFrame:
    return (
        pairs.groupBy(key)
        .agg(
            F.count(F.lit(1)).alias("_k"),
            F.sort_array(F.collect_list(other)).alias("others"),
            F.sum("_n").cast("bigint").alias("rows"),
        )
        .filter(F.col("_k") > 1)
        .select(F.lit(kind).alias("kind"), F.col(key).alias("value"), "others", "rows")
    )


def retailer_id_conflicts_of(raw: DataFrame) -> DataFrame:
    """Ids used by several names, and names used with several ids."""
    pairs = (
        raw.filter(F.col("retailer_id").isNotNull() & F.col("retailer").isNotNull())
        .groupBy("retailer_id", "retailer")
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    return _conflicts(pairs, "retailer_id", "retailer", "id").unionByName(
        _conflicts(pairs, "retailer", "retailer_id", "name")
    )


def city_name_collisions_of(raw: DataFrame) -> DataFrame:
    """City names shared by different states."""
    pairs = (
        raw.filter(F.col("city").isNotNull() & F.col("state").isNotNull())
        .groupBy("city", "state")
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    return (
        pairs.groupBy(F.col("city").alias("city_name"))
        .agg(
            F.count(F.lit(1)).alias("_k"),
            F.sort_array(F.collect_list("state")).alias("states"),
            F.sum("_n").cast("bigint").alias("rows"),
        )
        .filter(F.col("_k") > 1)
        .drop("_k")
    )


def name_values(raw: DataFrame, attributes=NAME_ATTRIBUTES) -> DataFrame:
    """(attribute, value, rows) for every non-NULL value of the name columns, each column counted on its own."""
    counts = [raw.filter(F.col(a).isNotNull()).groupBy(F.lit(a).alias("attribute"), F.col(a).alias("value"))
              .agg(F.count(F.lit(1)).alias("rows")) for a in attributes]
    return reduce(DataFrame.unionByName, counts)


def name_variant_groups_of(raw: DataFrame) -> DataFrame:
    """Names that differ only in case, surrounding space or Unicode form."""
    values = name_values(raw).withColumn("folded", fold_name("value"))
    return (
        values.groupBy("attribute", "folded")
        .agg(
            F.count(F.lit(1)).alias("_k"),
            F.sort_array(F.collect_list("value")).alias("variants"),
            F.sum("rows").cast("bigint").alias("rows"),
        )
        .filter(F.col("_k") > 1)
        .drop("_k")
    )


def product_name_typos_of(raw: DataFrame, max_distance: int = 2) -> DataFrame:
    """Pairs of product names whose folded forms lie 1..max_distance edits apart.

    Candidates come from an equi-join of each folded form's segments with the
    substrings of the others; each candidate is then verified with
    ``levenshtein``.
    """
    names = (
        raw.filter(F.col("product").isNotNull())
        .groupBy(F.col("product").alias("name"))
        .agg(F.count(F.lit(1)).alias("rows"))
        .withColumn("folded", fold_name("name"))
    )
    forms = names.select("folded").distinct()
    a = forms.select(F.col("folded").alias("fa"), F.explode(segment_keys(F.col("folded"), max_distance)).alias("key"))
    b = forms.select(F.col("folded").alias("fb"), F.explode(segment_keys(F.col("folded"), max_distance, inside=True)).alias("key"))
    candidates = a.join(b, "key").filter(F.col("fa") < F.col("fb")).select("fa", "fb").distinct()
    close = candidates.withColumn("distance", F.levenshtein("fa", "fb").cast("int")).filter(
        (F.col("distance") >= 1) & (F.col("distance") <= max_distance)
    )
    na = names.select(F.col("name").alias("n1"), F.col("folded").alias("f1"), F.col("rows").alias("r1"))
    nb = names.select(F.col("name").alias("n2"), F.col("folded").alias("f2"), F.col("rows").alias("r2"))
    pairs = (
        close.join(na, F.col("f1") == F.col("fa"))
        .join(nb, F.col("f2") == F.col("fb"))
    )
    swap = F.col("n1") > F.col("n2")
    return pairs.select(
        F.when(swap, F.col("n2")).otherwise(F.col("n1")).alias("name_a"),
        F.when(swap, F.col("n1")).otherwise(F.col("n2")).alias("name_b"),
        "distance",
        F.when(swap, F.col("r2")).otherwise(F.col("r1")).cast("bigint").alias("rows_a"),
        F.when(swap, F.col("r1")).otherwise(F.col("r2")).cast("bigint").alias("rows_b"),
    )


def product_price_history_of(raw: DataFrame) -> DataFrame:
    """Every (product, price) pair with its dates, against the model's first-seen price."""
    first_price = first_seen_members(
        raw, [MemberSet("product", ("product",), ("price_per_unit",))]
    ).select(F.col("product").alias("_p"), F.col("price_per_unit").alias("_model_price"))
    pairs = raw.groupBy(F.col("product").alias("product_name"), "price_per_unit").agg(
        F.min("invoice_date").alias("first_date"),
        F.max("invoice_date").alias("last_date"),
        F.count(F.lit(1)).alias("rows"),
    )
    return pairs.join(first_price, pairs["product_name"].eqNullSafe(first_price["_p"]), "left").select(
        "product_name", "price_per_unit", "first_date", "last_date",
        F.col("rows").cast("bigint").alias("rows"),
        F.col("price_per_unit").eqNullSafe(F.col("_model_price")).alias("is_model_price"),
    )


FOREIGN_KEYS = (
    ("city_id", "city", "city_id"),
    ("product_id", "product", "product_id"),
    ("sales_method_id", "sales_method", "sales_method_id"),
    ("region_id", "region", "region_id"),
)


def referential_integrity_check_of(model: SalesModel) -> DataFrame:
    """Per fact foreign key: rows with no dimension row and rows with several."""
    tables = model.tables()
    parts = []
    for fk, table, key in FOREIGN_KEYS:
        used = model.fact.groupBy(F.col(fk).alias("_v")).agg(F.count(F.lit(1)).alias("_n"))
        keys = tables[table].groupBy(F.col(key).alias("_k")).agg(F.count(F.lit(1)).alias("_m"))
        joined = used.join(keys, F.col("_v") == F.col("_k"), "left")
        parts.append(
            joined.agg(
                F.coalesce(F.sum(F.when(F.col("_m").isNull(), F.col("_n"))), F.lit(0)).alias("orphans"),
                F.coalesce(F.sum(F.when(F.col("_m") > 1, F.col("_n"))), F.lit(0)).alias("ambiguous"),
            ).select(F.lit(fk).alias("fk_column"), F.col("orphans").cast("bigint"),
                     F.col("ambiguous").cast("bigint"))
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def assert_referential_integrity(model: SalesModel) -> None:
    """Raise when any fact foreign key is orphaned or ambiguous."""
    bad = [r for r in referential_integrity_check_of(model).collect() if r.orphans or r.ambiguous]
    if bad:
        raise ValueError(f"fact foreign keys do not resolve: {[r.asDict() for r in bad]}")


def null_member_report_of(raw: DataFrame) -> DataFrame:
    """Rows with a NULL in each business column, and their share of all rows."""
    counts = raw.agg(
        F.count(F.lit(1)).alias("_all"),
        *[F.count_if(F.col(c).isNull()).alias(c) for c in BUSINESS_COLUMNS],
    )
    stacked = counts.select(
        "_all",
        F.explode(F.array(*[F.struct(F.lit(c).alias("attribute"), F.col(c).alias("null_rows"))
                            for c in BUSINESS_COLUMNS])).alias("_a"),
    )
    return stacked.select(
        F.col("_a.attribute").alias("attribute"),
        F.col("_a.null_rows").cast("bigint").alias("null_rows"),
        F.when(F.col("_all") > 0, F.col("_a.null_rows") / F.col("_all")).cast("double").alias("share"),
    )


def arithmetic_flags(raw: DataFrame) -> DataFrame:
    """Every raw row with its total_mismatch and profit_mismatch flags."""
    total = F.col("price_per_unit").cast("bigint") * F.col("units_sold").cast("bigint")
    total_bad = F.coalesce(F.col("total_sales").cast("bigint") != total, F.lit(False))
    profit_gap = F.abs(
        F.col("operating_profit").cast("double")
        - F.col("total_sales").cast("double") * F.col("operating_margin")
    )
    profit_bad = F.coalesce(profit_gap > F.lit(1.0), F.lit(False))
    return raw.withColumn("total_mismatch", total_bad).withColumn("profit_mismatch", profit_bad)


def write_arithmetic_split(raw: DataFrame, path: str) -> DataFrame:
    """Write rows breaking a rule apart from clean rows, in one pass, and return all as stored.

    Below the new folder ``path`` they lie in folders of their own, by the column has_mismatch.
    """
    flags = arithmetic_flags(raw).withColumn("has_mismatch", F.col("total_mismatch") | F.col("profit_mismatch"))
    flags.write.partitionBy("has_mismatch").parquet(path)
    return raw.sparkSession.read.schema(flags.schema).parquet(path)


def sales_arithmetic_check_of(raw: DataFrame) -> DataFrame:
    flags = arithmetic_flags(raw)
    return flags.filter(F.col("total_mismatch") | F.col("profit_mismatch")).select(
        "source_file", "source_row", "total_mismatch", "profit_mismatch"
    )


def _as_text(col: str, dtype: str) -> Column:
    if dtype == "double":
        return shortest_decimal_text(F.col(col))
    return F.col(col).cast("string")


def raw_column_profile_of(raw: DataFrame) -> DataFrame:
    """Per raw column: rows, NULLs, exact distinct values, minimum and maximum as text.

    Each column is read and counted by value on its own, so no row is copied per column.
    """
    def profile(column: str, dtype: str) -> DataFrame:
        values = raw.groupBy(F.col(column).alias("_v")).agg(F.count(F.lit(1)).alias("_n"))
        return values.agg(
            F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("rows"),
            F.coalesce(F.sum(F.when(F.col("_v").isNull(), F.col("_n"))), F.lit(0)).cast("bigint").alias("nulls"),
            F.count("_v").alias("distinct_values"), F.min("_v").alias("_min"), F.max("_v").alias("_max"),
        ).select(F.lit(column).alias("column_name"), "rows", "nulls", "distinct_values",
                 _as_text("_min", dtype).alias("min_value"), _as_text("_max", dtype).alias("max_value"))

    return reduce(DataFrame.unionByName, [profile(c, t) for c, t in RAW_SCHEMA])


def raw_table_scan_of(raw: DataFrame, audit: AuditLog) -> DataFrame:
    """Every raw row and column under the declared raw types; ``audit`` gets their numbers."""
    typed = raw.select(*[F.col(c).cast(t).alias(c) for c, t in RAW_SCHEMA])
    audit.record("scan", "invoice_rows", typed.count(), len(typed.columns), None, "read")
    return typed


# Queries over a tables folder ------------------------------------------------

def price_change_impact_of(raw: DataFrame) -> DataFrame:
    """Revenue per product at each row's own price and at the first-seen price that the model keeps."""
    first = build_dimensions(raw, only=("product",)).product.select(
        F.col("product_name"), F.col("price_per_unit").cast("int").alias("model_price"))
    both = F.col("price_per_unit").isNotNull() & F.col("units_sold").isNotNull()
    price, units = F.col("price_per_unit").cast("bigint"), F.col("units_sold").cast("bigint")
    sums = raw.groupBy("product").agg(F.coalesce(F.sum(F.when(both, price * units)), F.lit(0)).alias("own_revenue"),
                                      F.coalesce(F.sum(F.when(both, units)), F.lit(0)).alias("units"))
    return (sums.join(first, F.col("product").eqNullSafe(F.col("product_name")))
            .withColumn("model_revenue", F.col("model_price") * F.col("units"))
            .select("product_name", "model_price", "own_revenue", "model_revenue",
                    (F.col("own_revenue") - F.col("model_revenue")).alias("difference")))


def price_change_impact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What keeping each product's first price does to its revenue."""
    return price_change_impact_of(raw_sales(spark, tables_dir))


def duplicate_source_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw rows repeated in every business column, with their first occurrence."""
    return duplicate_source_rows_of(raw_sales(spark, tables_dir))


def state_region_fanout(spark: SparkSession, tables_dir: str) -> DataFrame:
    """States under several regions and what the name-only lookup adds."""
    raw = raw_sales(spark, tables_dir)
    return state_region_fanout_of(raw, build_model(raw, numbered=False, keys=("city_id",), dimensions=()))


def revenue_conservation_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and revenue per state: raw layer against fact."""
    raw = raw_sales(spark, tables_dir)
    return revenue_conservation_check_of(raw, build_model(raw, numbered=False, keys=("city_id",), dimensions=()))


def retailer_id_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Retailer ids with several names and names with several ids."""
    return retailer_id_conflicts_of(raw_sales(spark, tables_dir))


def city_name_collisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """City names shared by different states."""
    return city_name_collisions_of(raw_sales(spark, tables_dir))


def name_variant_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Names split into several members by case, space or Unicode form."""
    return name_variant_groups_of(raw_sales(spark, tables_dir))


def product_name_typos(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Product names one or two edits apart."""
    return product_name_typos_of(raw_sales(spark, tables_dir))


def product_price_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each product's prices over time against the price the model keeps."""
    return product_price_history_of(raw_sales(spark, tables_dir))


def referential_integrity_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orphaned and ambiguous fact foreign keys (all zero for a correct model)."""
    return referential_integrity_check_of(build_model(raw_sales(spark, tables_dir), numbered=False))


def null_member_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """NULL counts and shares per business column."""
    return null_member_report_of(raw_sales(spark, tables_dir))


def sales_arithmetic_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw rows whose sales or profit disagree with price, units and margin.

    Flagged and clean rows are written apart under the session's shared
    checkpoint folder; the flagged rows are returned.
    """
    split = write_arithmetic_split(raw_sales(spark, tables_dir), scratch_path(spark, "arithmetic-check"))
    return split.filter("has_mismatch").select("source_file", "source_row", "total_mismatch", "profit_mismatch")


def raw_column_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, NULLs, distinct values, minimum and maximum per raw column."""
    return raw_column_profile_of(raw_sales(spark, tables_dir))


def raw_table_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole raw layer under its declared types; rows and columns read are stored as an audit table."""
    audit = AuditLog()
    rows = raw_table_scan_of(raw_sales(spark, tables_dir), audit)
    write_counted(audit.to_frame(spark), scratch_path(spark, "scan-audit"))
    return rows


# Reference statements (DuckDB dialect) ---------------------------------------

_BUSINESS = ", ".join(BUSINESS_COLUMNS)

DUPLICATE_SOURCE_ROWS_SQL = f"""
WITH g AS (
  SELECT {_BUSINESS}, source_file, source_row,
         ROW_NUMBER() OVER (PARTITION BY {_BUSINESS} ORDER BY source_file, source_row) AS rn,
         COUNT(*) OVER (PARTITION BY {_BUSINESS}) AS copies
  FROM invoice_rows)
SELECT source_file AS first_file, source_row AS first_row, CAST(copies AS BIGINT) AS copies
FROM g WHERE rn = 1 AND copies > 1"""

_STATE_COMPARE_SQL = SALES_MODEL_SQL + """,
raw_s AS (
  SELECT state AS state_name, COUNT(*) AS raw_rows, SUM(total_sales) AS raw_revenue
  FROM invoice_rows GROUP BY state),
fact_s AS (
  SELECT s.state_name, COUNT(*) AS fact_rows, SUM(f.total_sales) AS fact_revenue
  FROM fact f JOIN city_dim c USING (city_id) JOIN state_dim s ON s.state_id = c.state_id
  GROUP BY s.state_name),
cmp AS (
  SELECT COALESCE(r.state_name, f.state_name) AS state_name,
         CAST(COALESCE(r.raw_rows, 0) AS BIGINT) AS raw_rows, CAST(r.raw_revenue AS BIGINT) AS raw_revenue,
         CAST(COALESCE(f.fact_rows, 0) AS BIGINT) AS fact_rows,
         CAST(f.fact_revenue AS BIGINT) AS fact_revenue
  FROM raw_s r FULL JOIN fact_s f ON r.state_name IS NOT DISTINCT FROM f.state_name)
"""
REVENUE_CONSERVATION_CHECK_SQL = _STATE_COMPARE_SQL + "SELECT * FROM cmp"
STATE_REGION_FANOUT_SQL = _STATE_COMPARE_SQL + """,
regions AS (
  SELECT state AS state_name, CAST(COUNT(*) AS INTEGER) AS regions
  FROM (SELECT DISTINCT state, region FROM invoice_rows) GROUP BY state HAVING COUNT(*) > 1)
SELECT g.state_name, g.regions, c.raw_rows, c.fact_rows,
       CAST(COALESCE(c.fact_revenue, 0) - COALESCE(c.raw_revenue, 0) AS BIGINT) AS extra_revenue
FROM regions g JOIN cmp c ON g.state_name IS NOT DISTINCT FROM c.state_name"""

RETAILER_ID_CONFLICTS_SQL = """
WITH f AS (SELECT * FROM invoice_rows WHERE retailer_id IS NOT NULL AND retailer IS NOT NULL)
SELECT 'id' AS kind, retailer_id AS value, list_sort(list(DISTINCT retailer)) AS others,
       CAST(COUNT(*) AS BIGINT) AS rows
FROM f GROUP BY retailer_id HAVING COUNT(DISTINCT retailer) > 1
UNION ALL
SELECT 'name', retailer, list_sort(list(DISTINCT retailer_id)), CAST(COUNT(*) AS BIGINT)
FROM f GROUP BY retailer HAVING COUNT(DISTINCT retailer_id) > 1"""

CITY_NAME_COLLISIONS_SQL = """
SELECT city AS city_name, list_sort(list(DISTINCT state)) AS states, CAST(COUNT(*) AS BIGINT) AS rows
FROM invoice_rows WHERE city IS NOT NULL AND state IS NOT NULL
GROUP BY city HAVING COUNT(DISTINCT state) > 1"""

PRODUCT_PRICE_HISTORY_SQL = SALES_MODEL_SQL + """
SELECT i.product AS product_name, i.price_per_unit, MIN(i.invoice_date) AS first_date,
       MAX(i.invoice_date) AS last_date, CAST(COUNT(*) AS BIGINT) AS rows,
       bool_and(i.price_per_unit IS NOT DISTINCT FROM p.price_per_unit) AS is_model_price
FROM invoice_rows i JOIN product_dim p ON i.product IS NOT DISTINCT FROM p.product_name
GROUP BY i.product, i.price_per_unit"""

REFERENTIAL_INTEGRITY_CHECK_SQL = SALES_MODEL_SQL + """
SELECT 'city_id' AS fk_column,
       CAST(COUNT(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM city_dim d WHERE d.city_id = f.city_id))
            AS BIGINT) AS orphans,
       CAST(COUNT(*) FILTER (WHERE (SELECT COUNT(*) FROM city_dim d WHERE d.city_id = f.city_id) > 1)
            AS BIGINT) AS ambiguous
FROM fact f
UNION ALL
SELECT 'product_id',
       COUNT(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM product_dim d WHERE d.product_id = f.product_id)),
       COUNT(*) FILTER (WHERE (SELECT COUNT(*) FROM product_dim d WHERE d.product_id = f.product_id) > 1)
FROM fact f
UNION ALL
SELECT 'sales_method_id',
       COUNT(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM sales_method_dim d
                                          WHERE d.sales_method_id = f.sales_method_id)),
       COUNT(*) FILTER (WHERE (SELECT COUNT(*) FROM sales_method_dim d
                               WHERE d.sales_method_id = f.sales_method_id) > 1)
FROM fact f
UNION ALL
SELECT 'region_id',
       COUNT(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM region_dim d WHERE d.region_id = f.region_id)),
       COUNT(*) FILTER (WHERE (SELECT COUNT(*) FROM region_dim d WHERE d.region_id = f.region_id) > 1)
FROM fact f"""

NULL_MEMBER_REPORT_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS attribute, CAST(COUNT(*) FILTER (WHERE {c} IS NULL) AS BIGINT) AS null_rows, "
    f"COUNT(*) FILTER (WHERE {c} IS NULL) / COUNT(*) AS share FROM invoice_rows"
    for c in BUSINESS_COLUMNS
)

SALES_ARITHMETIC_CHECK_SQL = """
WITH f AS (
  SELECT source_file, source_row,
         COALESCE(CAST(total_sales AS BIGINT)
                  <> CAST(price_per_unit AS BIGINT) * CAST(units_sold AS BIGINT), FALSE) AS total_mismatch,
         COALESCE(abs(operating_profit - CAST(total_sales AS DOUBLE) * operating_margin) > 1, FALSE)
           AS profit_mismatch
  FROM invoice_rows)
SELECT * FROM f WHERE total_mismatch OR profit_mismatch"""

RAW_TABLE_SCAN_SQL = "SELECT * FROM invoice_rows"

PRODUCT_NAME_TYPOS_SQL = """
WITH n AS (
  SELECT product AS name, lower(trim(nfc_normalize(product))) AS folded, COUNT(*) AS rows
  FROM invoice_rows WHERE product IS NOT NULL GROUP BY product)
SELECT a.name AS name_a, b.name AS name_b, CAST(levenshtein(a.folded, b.folded) AS INTEGER) AS distance,
       CAST(a.rows AS BIGINT) AS rows_a, CAST(b.rows AS BIGINT) AS rows_b
FROM n a JOIN n b ON a.name < b.name AND a.folded <> b.folded
WHERE levenshtein(a.folded, b.folded) BETWEEN 1 AND 2"""

NAME_VARIANT_GROUPS_SQL = " UNION ALL ".join(
    f"SELECT '{a}' AS attribute, lower(trim(nfc_normalize({a}))) AS folded, "
    f"list_sort(list(DISTINCT {a})) AS variants, CAST(COUNT(*) AS BIGINT) AS rows "
    f"FROM invoice_rows WHERE {a} IS NOT NULL GROUP BY 2 HAVING COUNT(DISTINCT {a}) > 1"
    for a in NAME_ATTRIBUTES
)


def _profile_text(expr: str, dtype: str) -> str:
    if dtype == "double":
        return (f"CASE WHEN {expr} = floor({expr}) THEN CAST(CAST({expr} AS BIGINT) AS VARCHAR) "
                f"ELSE CAST({expr} AS VARCHAR) END")
    return f"CAST({expr} AS VARCHAR)"


RAW_COLUMN_PROFILE_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, CAST(COUNT(*) AS BIGINT) AS rows, "
    f"CAST(COUNT(*) - COUNT({c}) AS BIGINT) AS nulls, CAST(COUNT(DISTINCT {c}) AS BIGINT) AS distinct_values, "
    f"{_profile_text(f'MIN({c})', t)} AS min_value, {_profile_text(f'MAX({c})', t)} AS max_value "
    f"FROM invoice_rows"
    for c, t in RAW_SCHEMA
)
