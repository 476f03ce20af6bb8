"""Publishing layers, with row counts recorded on the way.

Two targets:

* Folders (``publish_set``): every table of the set is written once, into a
  folder of its own run under ``<root>/<layer>/<table>``, the fact last. After
  they are validated, one small file names the folders that are current, for
  all tables at once. So readers see the old set or the new one, and a failure
  at any point leaves the published set whole.
* Catalog tables (``publish_catalog``): every table is written once into a new
  folder of its run, validated, and the catalog table is then repointed to it
  (fact last), so nothing is copied.

Row counts come from ``DataFrame.observe`` on the writes, so no extra pass
over the data is needed.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, Row, SparkSession
from pyspark.sql import functions as F


#: One published set: the runs whose folders make up each table, and the named batches added to it.
VERSION = "version long, tables map<string,array<string>>, batches array<string>"


@dataclass
class Warehouse:
    """Folder layout of the raw and processed layers."""

    root: str

    def path(self, layer: str, table: str) -> str:
        return f"{self.root.rstrip('/')}/{layer}/{table}"

    def current(self, spark: SparkSession, layer: str) -> Row:
        """The latest published version of a layer; version 0, without tables, before the first."""
        try:
            latest = spark.read.schema(VERSION).parquet(self.path("versions", layer)).orderBy(F.desc("version")).first()
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            latest = None
        return latest or Row(version=0, tables={}, batches=[])

    def switch(self, spark: SparkSession, layer: str, tables: Mapping[str, list[str]], batches: list[str]) -> None:
        """Make these runs current for their tables, all at once; the layer's other tables stay."""
        now = self.current(spark, layer)
        version = spark.createDataFrame([(now.version + 1, {**now.tables, **tables}, batches)], VERSION)
        version.coalesce(1).write.mode("append").parquet(self.path("versions", layer))

    def read(self, spark: SparkSession, layer: str, table: str) -> DataFrame:
        """A published table, or one stored without versions."""
        runs = self.current(spark, layer).tables.get(table)
        return spark.read.parquet(*[f"{self.path(layer, table)}/{run}" for run in runs] if runs else [self.path(layer, table)])


@dataclass
class AuditLog:
    """Rows and columns read and written per step; ``tables`` holds steps that Spark counted itself."""

    rows: list[dict] = field(default_factory=list)
    tables: list[DataFrame] = field(default_factory=list)

    def record(self, stage: str, name: str, rows_read: int | None, columns_read: int | None,
               rows_written: int | None, status: str) -> None:
        self.rows.append(dict(stage=stage, name=name, rows_read=rows_read, columns_read=columns_read,
                              rows_written=rows_written, status=status))

    def to_frame(self, spark: SparkSession) -> DataFrame:
        schema = "stage string, name string, rows_read bigint, columns_read int, rows_written bigint, status string"
        own = spark.createDataFrame(
            [(r["stage"], r["name"], r["rows_read"], r["columns_read"], r["rows_written"], r["status"])
             for r in self.rows],
            schema,
        )
        return reduce(DataFrame.unionByName, [*self.tables, own])


def write_counted(df: DataFrame, path: str, partition_by: list[str] | None = None) -> int:
    """Write ``df`` to ``path``, replacing it, and return the rows written."""
    obs = Observation(f"write-{uuid.uuid4().hex}")
    writer = df.observe(obs, F.count(F.lit(1)).alias("rows")).write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return int(obs.get["rows"])


def write_counted_partitioned(df: DataFrame, path: str, column: str, touched_only: bool = False) -> int:
    """Write ``df`` partitioned by ``column`` and return the rows written.

    With ``touched_only`` only the partitions present in ``df`` are replaced
    (dynamic partition overwrite); otherwise the whole table is.
    """
    obs = Observation(f"write-{uuid.uuid4().hex}")
    writer = df.observe(obs, F.count(F.lit(1)).alias("rows")).write.mode("overwrite").partitionBy(column)
    if touched_only:
        writer = writer.option("partitionOverwriteMode", "dynamic")
    writer.parquet(path)
    return int(obs.get["rows"])


def publish_set(
    spark: SparkSession,
    warehouse: Warehouse,
    layer: str,
    tables: Mapping[str, DataFrame],
    order: list[str],
    validate: Callable[[Mapping[str, DataFrame]], None] | None = None,
    audit: AuditLog | None = None,
    rows_read: int | None = None,
    add_as: str | None = None,
) -> dict[str, int]:
    """Write every table of ``tables`` in ``order``, validate them, then replace all at once.

    With ``add_as``, the name of a batch, the rows are added to the published
    tables instead. A batch that is part of them already is not added again.
    """
    before = warehouse.current(spark, layer)
    batch = f"{order[-1]}/{add_as}"  # batches belong to the set that ends with this table
    if add_as is not None and batch in before.batches:
        return dict.fromkeys(order, 0)
    run = uuid.uuid4().hex
    written: dict[str, DataFrame] = {}
    counts: dict[str, int] = {}
    for name in order:
        path = f"{warehouse.path(layer, name)}/{run}"
        counts[name] = write_counted(tables[name], path)
        written[name] = spark.read.parquet(path)
    if validate is not None:
        validate(written)
    if add_as is None:
        kept = [b for b in before.batches if b.partition("/")[0] not in order]
        warehouse.switch(spark, layer, {name: [run] for name in order}, kept)
    else:
        warehouse.switch(spark, layer, {name: [*before.tables.get(name, []), run] for name in order}, [*before.batches, batch])
    if audit is not None:
        for name in order:
            audit.record("publish", name, rows_read, len(written[name].columns), counts[name], "published")
    return counts


def publish_catalog(
    spark: SparkSession,
    database: str,
    tables: Mapping[str, DataFrame],
    order: list[str],
    root: str,
    validate: Callable[[Mapping[str, DataFrame]], None] | None = None,
    audit: AuditLog | None = None,
    rows_read: int | None = None,
) -> dict[str, str]:
    """Publish into catalog tables ``<database>.<table>`` without copying data.

    Each run writes every table once, into a new folder under ``root``;
    after all are written and validated, each catalog table is pointed at its
    new folder in ``order`` (the fact last). Repointing is a metadata change,
    so readers of a table see its old rows or its new ones, never a mix.
    Folders of earlier runs are left in place. Returns the new locations.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    run = uuid.uuid4().hex
    locations: dict[str, str] = {}
    counts: dict[str, int] = {}
    written: dict[str, DataFrame] = {}
    for name in order:
        path = f"{root.rstrip('/')}/{database}/{name}/{run}"
        counts[name] = write_counted(tables[name], path)
        locations[name] = path
        written[name] = spark.read.parquet(path)
    if validate is not None:
        validate(written)
    for name in order:
        qualified = f"{database}.{name}"
        if spark.catalog.tableExists(qualified):
            spark.sql(f"ALTER TABLE {qualified} SET LOCATION '{locations[name]}'")
            spark.catalog.refreshTable(qualified)
        else:
            spark.sql(f"CREATE TABLE {qualified} USING parquet LOCATION '{locations[name]}'")
        if audit is not None:
            audit.record("publish", name, rows_read, len(written[name].columns), counts[name], "published")
    return locations
