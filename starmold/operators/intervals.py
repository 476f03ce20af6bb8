"""Interval join: what was in force at a moment, without comparing every moment with every span.

Time is cut into buckets. A span is copied into each bucket that it touches, a moment lies in one, and
the two meet by key and bucket. The exact bounds are then compared only within a bucket.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmold.operators.sequence import broadcast_if_small, materialize

BUCKET_SECONDS = 30 * 24 * 3600


def join_in_force(moments: DataFrame, spans: DataFrame, keys: Sequence[str], at: str, start: str, end: str,
                  bucket_seconds: int = BUCKET_SECONDS) -> DataFrame:
    """Each row of ``moments`` with the other columns of the span of equal ``keys`` that holds its time ``at``.

    A span holds its start but not its end; one without an end goes on. Rows without such a span, or
    without a time, get NULLs. Spans of one key that overlap each give a row. Keys compare exactly,
    and NULL equals NULL. Both sides' other columns need different names.
    """
    bucket = lambda time: F.floor(F.unix_seconds(time) / bucket_seconds)
    last = moments.agg(F.max(at)).first()[0]
    until = F.least(F.coalesce(end, F.lit(last).cast("timestamp")), F.lit(last).cast("timestamp"))
    placed = spans.filter(F.col(start) <= until).withColumn("_bucket", F.explode(F.sequence(bucket(F.col(start)), bucket(until))))
    placed = placed.select(*(F.col(c).alias(f"_{c}") for c in keys), F.col("_bucket").alias("_own_bucket"), *(c for c in spans.columns if c not in keys))
    equal: list[Column] = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in keys]
    within = (F.col(start) <= F.col(at)) & (F.col(end).isNull() | (F.col(at) < F.col(end)))
    joined = moments.withColumn("_bucket", bucket(F.col(at))).join(
        broadcast_if_small(*materialize(placed)), [*equal, F.col("_bucket") == F.col("_own_bucket"), within], "left")
    return joined.drop("_bucket", "_own_bucket", *(f"_{c}" for c in keys))
