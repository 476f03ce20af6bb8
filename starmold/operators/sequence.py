"""Gapless numbering and running offsets without moving all rows into one task.

A global ``row_number()`` over an unpartitioned window collects every row in
one task. ``running_offset`` first checkpoints its input and counts it while
doing so. Up to ``SMALL_ROWS`` rows (a counted bound) one window per group
does the work. Beyond that the rows are range-partitioned by the order
columns and checkpointed again (range bounds are sampled, so two jobs over an
uncheckpointed plan could disagree); each row's offset is the sum of the
weights of earlier range partitions plus a running sum inside its own
partition, and only the per-partition totals, one row per partition and
group, are combined in a single task.

``number_in_order`` applies this to large tables ordered by a coarse key and a
fine integer key (a file and a row in it): rows are bucketed into chunks of at
most ``chunk_rows`` fine keys, only the chunk table is ranked this way, and the
rows themselves take one hash shuffle into their chunk. A single hot file is
split into many chunks, so no task holds more than one chunk.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F

from starmold.session import checkpoint_dir

BROADCAST_BYTE_LIMIT = 64 * 1024 * 1024
# Assumed width of variable-length values when estimating a broadcast's size.
VARIABLE_WIDTH_BYTES = 64
DEFAULT_CHUNK_ROWS = 100_000
# Largest input numbered by one window per group instead of by range partitions.
SMALL_ROWS = 200_000


def _partitions(df: DataFrame, requested: int | None) -> int:
    if requested:
        return requested
    spark = df.sparkSession
    return max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))



def materialize(df: DataFrame) -> tuple[DataFrame, int]:
    """Checkpoint ``df`` reliably and return it with its row count (observed while writing)."""
    checkpoint_dir(df.sparkSession)
    obs = Observation(f"rows-{uuid.uuid4().hex}")
    saved = df.observe(obs, F.count(F.lit(1)).alias("rows")).checkpoint(eager=True)
    return saved, int(obs.get["rows"])


def running_offset(
    df: DataFrame,
    order_by: Sequence[str],
    name: str,
    weight: str | None = None,
    group_by: Sequence[str] = (),
    num_partitions: int | None = None,
    small_rows: int = SMALL_ROWS,
) -> tuple[DataFrame, int]:
    """Add ``name``: the sum of ``weight`` (1 per row when None) over rows before
    this one in ``order_by`` order, within ``group_by``.

    ``group_by`` + ``order_by`` must identify each row. The input is
    checkpointed once; when it holds at most ``small_rows`` rows (a checked
    bound) one window per group does the work, otherwise the rows are
    range-partitioned and only per-partition totals meet in one task.
    Returns the result and its row count.
    """
    saved, rows = materialize(df)
    group_by = list(group_by)
    w = F.col(weight).cast("long") if weight else F.lit(1).cast("long")
    if rows <= small_rows:
        before = Window.partitionBy(*group_by).orderBy(*order_by).rowsBetween(
            Window.unboundedPreceding, -1
        )
        numbered, _ = materialize(
            saved.withColumn(name, F.coalesce(F.sum(w).over(before), F.lit(0)).cast("long"))
        )
        return numbered, rows
    keys = group_by + list(order_by)
    n = _partitions(df, num_partitions)
    ranged = (
        saved.withColumn("_w", w)
        .repartitionByRange(n, *keys)
        .withColumn("_pid", F.spark_partition_id())
        .checkpoint(eager=True)
    )
    totals = ranged.groupBy("_pid", *group_by).agg(F.sum("_w").alias("_pw"))
    before = Window.partitionBy(*group_by).orderBy("_pid").rowsBetween(
        Window.unboundedPreceding, -1
    )
    pid_offsets = totals.withColumn("_po", F.coalesce(F.sum("_pw").over(before), F.lit(0)))
    collected = pid_offsets.collect()
    offsets = df.sparkSession.createDataFrame(
        [tuple(r[c] for c in ["_pid", *group_by, "_po"]) for r in collected],
        pid_offsets.select("_pid", *group_by, "_po").schema,
    )
    local = Window.partitionBy("_pid", *group_by).orderBy(*order_by).rowsBetween(
        Window.unboundedPreceding, -1
    )
    join_cond = [ranged["_pid"] == offsets["_pid"]] + [
        ranged[g].eqNullSafe(offsets[g]) for g in group_by
    ]
    result = (
        ranged.withColumn("_lo", F.coalesce(F.sum("_w").over(local), F.lit(0)))
        .join(F.broadcast(offsets), join_cond, "inner")
        .select(ranged["*"], (offsets["_po"] + F.col("_lo")).alias(name))
        .drop("_w", "_pid", "_lo")
    )
    return result, rows


def dense_sequence(
    df: DataFrame,
    order_by: Sequence[str],
    name: str,
    group_by: Sequence[str] = (),
    num_partitions: int | None = None,
) -> tuple[DataFrame, int]:
    """Number rows 1..n by ``order_by`` within ``group_by``, gapless, distributed."""
    result, rows = running_offset(df, order_by, "_before", None, group_by, num_partitions)
    return result.withColumn(name, (F.col("_before") + 1)).drop("_before"), rows


# Widths of fixed-size column types, in bytes.
FIXED_WIDTH_BYTES = {"byte": 1, "boolean": 1, "short": 2, "integer": 4, "float": 4, "date": 4,
                     "long": 8, "double": 8, "timestamp": 8, "timestamp_ntz": 8}


def estimated_row_bytes(df: DataFrame) -> int:
    """A row's size from its schema: fixed widths, and a set width for strings and nested values."""
    return 16 + sum(FIXED_WIDTH_BYTES.get(f.dataType.typeName(), VARIABLE_WIDTH_BYTES)
                    for f in df.schema.fields)


def broadcast_if_small(df: DataFrame, rows: int, limit_bytes: int = BROADCAST_BYTE_LIMIT) -> DataFrame:
    """Hint a broadcast only when ``rows`` (a counted bound) times the row size fits ``limit_bytes``;
    otherwise leave the join to a shuffle (and to adaptive execution)."""
    return F.broadcast(df) if rows * estimated_row_bytes(df) <= limit_bytes else df


def number_in_order(
    df: DataFrame,
    major: Sequence[str],
    minor: str,
    ties: Sequence[str],
    name: str,
    chunk_rows: int = DEFAULT_CHUNK_ROWS,
    count_source: DataFrame | None = None,
) -> DataFrame:
    """Number every row 1..N, gapless, in (major..., minor, ties...) order.

    ``minor`` must be an integer column; rows sharing (major, minor) are told
    apart by ``ties``. Works for any table size and any skew in ``major``.
    ``count_source``, when given, must hold the same (major, minor) rows as
    ``df`` with fewer columns; chunk sizes are counted from it, so the
    counting pass reads only what it needs.
    """
    chunk: Column = F.floor(F.col(minor) / F.lit(chunk_rows))
    tagged = df.withColumn("_chunk", chunk)
    chunk_cols = [*major, "_chunk"]
    source = (count_source if count_source is not None else df).withColumn("_chunk", chunk)
    counts = source.groupBy(*chunk_cols).agg(F.count(F.lit(1)).alias("_rows"))
    offsets, chunks = running_offset(counts, chunk_cols, "_offset", weight="_rows")
    renamed = [f"_k{i}" for i in range(len(chunk_cols))]
    offsets = broadcast_if_small(
        offsets.select(*[F.col(c).alias(r) for c, r in zip(chunk_cols, renamed)], "_offset"),
        chunks,
    )
    cond = [F.col(c).eqNullSafe(F.col(r)) for c, r in zip(chunk_cols, renamed)]
    in_chunk = Window.partitionBy(*chunk_cols).orderBy(minor, *ties)
    return (
        tagged.join(offsets, cond, "inner")
        .drop(*renamed)
        .withColumn(name, F.col("_offset") + F.row_number().over(in_chunk))
        .drop("_chunk", "_offset")
    )
