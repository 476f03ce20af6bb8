"""Publishing model tables into a relational database over JDBC.

Each table is written in parallel by Spark into a staging table with inserts
of ``batch_size`` rows, then swapped in by renaming inside one transaction,
so readers see either the old contents or the full new ones. The layer
schema is created when absent. Statements that Spark's writer cannot issue
(schema creation and the swap) go through one driver-side JDBC connection.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession


def _connection(spark: SparkSession, url: str, properties: Mapping[str, str]):
    jvm = spark.sparkContext._jvm
    props = jvm.java.util.Properties()
    for key, value in properties.items():
        props.setProperty(key, value)
    return jvm.java.sql.DriverManager.getConnection(url, props)


def _execute(conn, statements: list[str]) -> None:
    conn.setAutoCommit(False)
    stmt = conn.createStatement()
    try:
        for sql in statements:
            stmt.execute(sql)
        conn.commit()
    except Exception:
        conn.rollback()
        raise
    finally:
        stmt.close()


def publish_jdbc(
    spark: SparkSession,
    tables: Mapping[str, DataFrame],
    order: list[str],
    url: str,
    schema: str = "processed",
    batch_size: int = 1000,
    properties: Mapping[str, str] | None = None,
) -> dict[str, int]:
    """Replace ``schema.<table>`` for every table, in ``order`` (the fact last)."""
    props = dict(properties or {})
    conn = _connection(spark, url, props)
    try:
        _execute(conn, [f"CREATE SCHEMA IF NOT EXISTS {schema}"])
        counts: dict[str, int] = {}
        for name in order:
            staging = f"{schema}.{name}__staging"
            df = tables[name]
            writer = (
                df.write.format("jdbc").mode("overwrite")
                .option("url", url).option("dbtable", staging)
                .option("batchsize", str(batch_size))
            )
            for key, value in props.items():
                writer = writer.option(key, value)
            writer.save()
            counts[name] = spark.read.format("jdbc").option("url", url).option(
                "query", f"SELECT COUNT(*) AS n FROM {staging}").options(**props).load().first()[0]
            _execute(conn, [
                f"DROP TABLE IF EXISTS {schema}.{name}",
                f"ALTER TABLE {staging} RENAME TO {name}",
            ])
        return counts
    finally:
        conn.close()


def read_jdbc_fact(spark: SparkSession, url: str, schema: str = "processed",
                   properties: Mapping[str, str] | None = None) -> DataFrame:
    """The published fact table read back, split by transaction_id ranges."""
    props = dict(properties or {})
    bounds = spark.read.format("jdbc").option("url", url).option(
        "query", f"SELECT MIN(transaction_id) AS lo, MAX(transaction_id) AS hi FROM {schema}.sales_transaction"
    ).options(**props).load().first()
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", f"{schema}.sales_transaction")
    if bounds and bounds[0] is not None:
        reader = (reader.option("partitionColumn", "transaction_id").option("lowerBound", str(bounds[0]))
                  .option("upperBound", str(bounds[1])).option("numPartitions", "8"))
    return reader.options(**props).load()
