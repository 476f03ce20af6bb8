"""Extending a published model with new rows, and measuring key drift on rebuilds.

New rows arrive after every base row, ordered by their drop (dropped_at, then
file_id) and sheet row. An incremental update keeps every existing surrogate
key and transaction id: members first seen in new rows take the next ids in
new-row order, and new fact rows are numbered after the base maximum.

Name-only state lookup makes fan-out depend on arrival: a new row fans out
over the state rows known once its own drop is applied (base states and
states first seen in this or an earlier drop), and earlier rows never gain
fact rows. Applying drops one at a time therefore gives the same result as
applying them together.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmold.operators.dimension import (
    FIRST_MAJOR,
    FIRST_MINOR,
    MemberSet,
    first_seen_members,
    member_frame,
)
from starmold.operators.sequence import broadcast_if_small, dense_sequence, materialize, number_in_order
from starmold.plans.publish import AuditLog, Warehouse, publish_set, write_counted
from starmold.plans.sales_model import (
    FACT_SCHEMA,
    MODEL_INPUT_COLUMNS,
    MODEL_TABLES,
    SalesModel,
    build_dimensions,
    raw_sales,
)
from starmold.plans.workbooks import load_current, publish_model
from starmold.session import scratch_path
from starmold.sources.tables import read_table

BASE_BATCH = ""


def arrival_key(dropped_at: Column, file_id: Column) -> Column:
    """Text that sorts drops by (dropped_at, file_id)."""
    return F.format_string("%020d:%020d", F.unix_micros(dropped_at), file_id.cast("long"))


@dataclass
class ModelTables:
    """Published model tables (dimension columns as published)."""

    retailer: DataFrame
    region: DataFrame
    state: DataFrame
    city: DataFrame
    product: DataFrame
    sales_method: DataFrame
    fact: DataFrame

    @classmethod
    def of(cls, model: SalesModel) -> "ModelTables":
        return cls(model.retailer, model.region, model.state, model.city, model.product,
                   model.sales_method, model.fact)

    @classmethod
    def read(cls, spark: SparkSession, warehouse: Warehouse) -> "ModelTables":
        tables = [warehouse.read(spark, "processed", t) for t in
                  ("retailer", "region", "state", "city", "product", "sales_method", "sales_transaction")]
        return cls(*tables)


def _max_id(df: DataFrame, col: str) -> int:
    return int(df.agg(F.coalesce(F.max(col), F.lit(0))).first()[0])


def _new_members(members: DataFrame, set_name: str, base: DataFrame, pairs: list[tuple[str, str]],
                 base_max: int, id_col: str, keep: dict[str, str]) -> DataFrame:
    """Members of one set absent from ``base``, numbered after ``base_max`` by first appearance."""
    fresh = member_frame(members, set_name, {**keep, FIRST_MAJOR: FIRST_MAJOR, FIRST_MINOR: FIRST_MINOR})
    renamed = base.select(*[F.col(b).alias(f"_b_{b}") for _, b in pairs])
    cond = None
    for mine, theirs in pairs:
        c = F.col(mine).eqNullSafe(F.col(f"_b_{theirs}"))
        cond = c if cond is None else cond & c
    absent = fresh.join(renamed, cond, "left_anti")
    numbered, _ = dense_sequence(absent, [FIRST_MAJOR, FIRST_MINOR], "_seq")
    return numbered.withColumn(id_col, (F.col("_seq") + F.lit(base_max)).cast("int")).drop("_seq")


@dataclass
class Increment:
    """Rows to append to each published table."""

    retailer: DataFrame
    region: DataFrame
    state: DataFrame
    city: DataFrame
    product: DataFrame
    sales_method: DataFrame
    fact: DataFrame


def model_increment(base: ModelTables, new_rows: DataFrame) -> Increment:
    """Members and fact rows contributed by ``new_rows`` (which carry file_id and dropped_at).

    Several jobs read the new rows, so they are stored first: rows typed from cells are typed once.
    """
    spark = new_rows.sparkSession
    stored = scratch_path(spark, "new-rows")
    new_rows.withColumn("_batch", arrival_key(F.col("dropped_at"), F.col("file_id"))).select(
        *[c for c in MODEL_INPUT_COLUMNS if c != "source_file"], "_batch",
    ).write.parquet(stored)
    rows = spark.read.parquet(stored)
    sets = (
        MemberSet("region", ("region",)),
        MemberSet("state", ("state", "region")),
        MemberSet("product", ("product",), ("price_per_unit",)),
        MemberSet("sales_method", ("sales_method",)),
        MemberSet("retailer", ("retailer_id", "retailer"), ordered=False),
    )
    members, _ = materialize(first_seen_members(rows, sets, major="_batch", minor="source_row"))

    region_new = _new_members(members, "region", base.region, [("region_name", "region_name")],
                              _max_id(base.region, "region_id"), "region_id", {"region": "region_name"})
    region_all = base.region.unionByName(region_new.select("region_name", "region_id"))

    # States: base states have paths only through their region id; new ones carry their first drop.
    base_state_paths = base.state.join(region_all, "region_id", "left").select(
        "state_name", "region_name", "region_id", "state_id", F.lit(BASE_BATCH).alias("_from"))
    state_new = _new_members(
        members, "state", base_state_paths, [("state_name", "state_name"), ("region_name", "region_name")],
        _max_id(base.state, "state_id"), "state_id", {"state": "state_name", "region": "region_name"},
    )
    state_new = state_new.join(
        region_all.select(F.col("region_name").alias("_rn"), "region_id"),
        F.col("region_name").eqNullSafe(F.col("_rn")), "left",
    ).select("state_name", "region_name", "region_id", "state_id", F.col(FIRST_MAJOR).alias("_from"))
    state_paths, state_rows = materialize(base_state_paths.unionByName(state_new))

    product_new = _new_members(
        members, "product", base.product, [("product_name", "product_name")],
        _max_id(base.product, "product_id"), "product_id",
        {"product": "product_name", "price_per_unit": "price_per_unit"},
    )
    method_new = _new_members(
        members, "sales_method", base.sales_method, [("method_name", "method_name")],
        _max_id(base.sales_method, "sales_method_id"), "sales_method_id", {"sales_method": "method_name"},
    )
    retailer_new = member_frame(members, "retailer", {"retailer_id": "retailer_id", "retailer": "retailer_name"}) \
        .join(base.retailer.select(F.col("retailer_id").alias("_i"), F.col("retailer_name").alias("_n")),
              F.col("retailer_id").eqNullSafe(F.col("_i")) & F.col("retailer_name").eqNullSafe(F.col("_n")),
              "left_anti")

    # Fan-out: each new row meets the state rows known once its drop is applied.
    visible = broadcast_if_small(
        state_paths.select(F.col("state_name").alias("_s_name"), F.col("region_id"), F.col("state_id"),
                           F.col("_from")),
        state_rows,
    )
    fanned = rows.join(
        visible, F.col("state").eqNullSafe(F.col("_s_name")) & (F.col("_from") <= F.col("_batch")), "inner"
    )
    city_first = fanned.groupBy("city", "state_id", "_batch").agg(
        F.min("source_row").alias("source_row")
    ).groupBy("city", "state_id").agg(
        F.min(F.struct("_batch", "source_row")).alias("_f")
    ).select(F.col("city").alias("city_name"), "state_id",
             F.col("_f._batch").alias(FIRST_MAJOR), F.col("_f.source_row").alias(FIRST_MINOR))
    city_absent = city_first.join(
        base.city.select(F.col("city_name").alias("_c"), F.col("state_id").alias("_sid")),
        F.col("city_name").eqNullSafe(F.col("_c")) & (F.col("state_id") == F.col("_sid")), "left_anti",
    )
    city_numbered, _ = dense_sequence(city_absent, [FIRST_MAJOR, FIRST_MINOR, "state_id"], "_seq")
    city_new = city_numbered.select(
        "city_name", "state_id",
        (F.col("_seq") + F.lit(_max_id(base.city, "city_id"))).cast("int").alias("city_id"),
    )
    city_all, city_rows = materialize(base.city.unionByName(city_new))
    product_all = broadcast_if_small(*materialize(base.product.select("product_name", "product_id").unionByName(
        product_new.select("product_name", "product_id"))))
    method_all = broadcast_if_small(*materialize(
        base.sales_method.unionByName(method_new.select("method_name", "sales_method_id"))))

    keyed = (
        fanned.join(
            broadcast_if_small(city_all.select(F.col("city_name").alias("_c_name"),
                                               F.col("state_id").alias("_c_state"), "city_id"), city_rows),
            F.col("city").eqNullSafe(F.col("_c_name")) & (F.col("state_id") == F.col("_c_state")), "left")
        .join(product_all.withColumnRenamed("product_name", "_p_name"),
              F.col("product").eqNullSafe(F.col("_p_name")), "left")
        .join(method_all.withColumnRenamed("method_name", "_m_name"),
              F.col("sales_method").eqNullSafe(F.col("_m_name")), "left")
    )
    base_tid = _max_id(base.fact, "transaction_id")
    numbered = number_in_order(keyed, ["_batch"], "source_row", ["state_id"], "_tid")
    fact_new = numbered.withColumn("transaction_id", F.col("_tid") + F.lit(base_tid)).select(
        *[F.col(c).cast(t).alias(c) for c, t in FACT_SCHEMA]
    )
    return Increment(
        retailer=retailer_new,
        region=region_new.select("region_name", "region_id"),
        state=state_new.select("state_name", "region_id", "state_id"),
        city=city_new,
        product=product_new.select("product_name", "price_per_unit", "product_id"),
        sales_method=method_new.select("method_name", "sales_method_id"),
        fact=fact_new,
    )


def append_increment(increment: Increment, warehouse: Warehouse, batch: str | None = None) -> dict[str, int]:
    """Add new members and fact rows to the published tables, all at once.

    A named ``batch`` is added once: after a failure, the same call can be made again.
    """
    tables = {"retailer": increment.retailer, "region": increment.region, "state": increment.state, "city": increment.city,
              "product": increment.product, "sales_method": increment.sales_method, "sales_transaction": increment.fact}
    return publish_set(increment.fact.sparkSession, warehouse, "processed", tables, list(MODEL_TABLES), add_as=batch or uuid.uuid4().hex)


def incremental_model_update(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Base model over invoice_rows, extended with the current workbooks' rows."""
    warehouse = Warehouse(scratch_path(spark, "warehouse"))
    publish_model(spark, raw_sales(spark, tables_dir), warehouse)
    base = ModelTables.read(spark, warehouse)
    files = read_table(spark, tables_dir, "workbook_files")
    cells = read_table(spark, tables_dir, "sheet_cells")
    new_rows = load_current(files, cells).rows
    append_increment(model_increment(base, new_rows), warehouse)
    return warehouse.read(spark, "processed", "sales_transaction")


# Key drift ---------------------------------------------------------------------

def _combined_order(old_rows: DataFrame, new_rows: DataFrame) -> DataFrame:
    """Old rows in source order, then new rows in arrival order, as (source_file, source_row)."""
    old = old_rows.select(*[c for c in MODEL_INPUT_COLUMNS if c != "source_file"],
                          F.concat(F.lit("0"), F.col("source_file")).alias("source_file"))
    new = new_rows.select(*[c for c in MODEL_INPUT_COLUMNS if c != "source_file"],
                          F.concat(F.lit("1"), arrival_key(F.col("dropped_at"), F.col("file_id")))
                          .alias("source_file"))
    return old.unionByName(new)


def _member_text(*cols: str) -> Column:
    """The member as shown, and as a key that tells NULL from an empty name."""
    return F.struct(F.concat_ws(" | ", *[F.coalesce(F.col(c), F.lit("")) for c in cols]).alias("shown"),
                    F.to_json(F.array(*cols)).alias("key"))


def _dimension_members(raw: DataFrame) -> DataFrame:
    """(dimension, key columns..., member text, id) for every numbered dimension."""
    dims = build_dimensions(raw)
    paths = dims.state_paths
    city = dims.city.join(paths.select("state_id", F.col("state_name").alias("_s"),
                                       F.col("region_name").alias("_r")), "state_id", "left")
    parts = [
        dims.region.select(F.lit("region").alias("dimension"), _member_text("region_name").alias("member"),
                           F.col("region_id").alias("id")),
        paths.select(F.lit("state").alias("dimension"), _member_text("state_name", "region_name").alias("member"),
                     F.col("state_id").alias("id")),
        city.select(F.lit("city").alias("dimension"), _member_text("city_name", "_s", "_r").alias("member"),
                    F.col("city_id").alias("id")),
        dims.product.select(F.lit("product").alias("dimension"), _member_text("product_name").alias("member"),
                            F.col("product_id").alias("id")),
        dims.sales_method.select(F.lit("sales_method").alias("dimension"),
                                 _member_text("method_name").alias("member"),
                                 F.col("sales_method_id").alias("id")),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def key_drift_of(old_rows: DataFrame, new_rows: DataFrame) -> DataFrame:
    """Members present in both builds whose surrogate key differs."""
    old = _dimension_members(old_rows).withColumnRenamed("id", "old_id")
    new = _dimension_members(_combined_order(old_rows, new_rows)).withColumnRenamed("id", "new_id")
    old = old.select("dimension", "member.key", "old_id")
    return old.join(new.select("dimension", "member.key", "member.shown", "new_id"), ["dimension", "key"]).filter(
        F.col("old_id") != F.col("new_id")
    ).select("dimension", F.col("shown").alias("member"), F.col("old_id").cast("int"), F.col("new_id").cast("int"))


def key_drift_after_reload(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dimension members whose key changes when the model is rebuilt with the current workbooks."""
    files = read_table(spark, tables_dir, "workbook_files")
    cells = read_table(spark, tables_dir, "sheet_cells")
    return key_drift_of(raw_sales(spark, tables_dir), load_current(files, cells).rows)


def model_transform(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the seven model tables built from invoice_rows; returns the published fact.

    The counts of rows read and written are stored beside them, as the table load_counts.
    """
    warehouse, audit = Warehouse(scratch_path(spark, "warehouse")), AuditLog()
    publish_model(spark, raw_sales(spark, tables_dir), warehouse, audit)
    write_counted(audit.to_frame(spark), warehouse.path("audit", "load_counts"))
    return warehouse.read(spark, "processed", "sales_transaction")
